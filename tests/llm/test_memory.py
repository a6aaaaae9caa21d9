"""Tests for the off-heap memory usage of corpus operators. All texts are synthetic."""

import subprocess
import sys
from types import SimpleNamespace

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark import cloudpickle

import corpus_pipeline
from lumigrid.llm import corpus, latent
from lumigrid.llm.corpus import read_table
from lumigrid.llm.quality import quality_rules
from lumigrid.llm.tokens import tokenize_documents
from lumigrid.llm.words import slices
from tests.llm.helpers import documents, generate_text

BATCH_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"
NUM_TEXTS = 120

WORKER_SCRIPT = """
import gc, pickle, re, sys

def held():
    with open("/proc/self/status") as status:
        return int(re.search(r"RssAnon:\\s+(\\d+)", status.read())[1])

kernel, batch, tasks = pickle.load(sys.stdin.buffer)
list(kernel([batch[:1]]))
before = held()
during = max(held() for _ in range(tasks) for _ in kernel([batch]))
gc.collect()
print(before, during, held())
"""


@pytest.fixture(scope="module")
def long_texts(tmp_path_factory):
    """Write tables with 12 MB of distinct, clean text in one row group, read by a single task."""
    data_dir = tmp_path_factory.mktemp("long_texts")
    texts = [generate_text(i, 100).replace(" ", " " * 1000) for i in range(NUM_TEXTS)]
    tables = {
        "documents": {"doc_id": list(range(NUM_TEXTS)), "text": texts},
        "labels": {"doc_id": [0], "quality": [1]},
        "benchmark": {"item_id": [1], "text": [generate_text("item", 30)]},
    }
    for name, columns in tables.items():
        pq.write_table(pa.table(columns), data_dir / f"{name}.parquet")
    return str(data_dir)


@pytest.fixture
def no_large_batches(spark, monkeypatch):
    def slice_with_size_check(texts, *args):
        if texts.nbytes > 8 << 20:
            raise ValueError(f"a task was handed {texts.nbytes} bytes at once")
        return slices(texts, *args)

    for module in (corpus, latent):
        monkeypatch.setattr(module, "slices", slice_with_size_check)
    yield
    assert spark.conf.get(BATCH_SETTING, None) is None


def test_pipeline_processes_all_documents_in_small_batches(
    spark, long_texts, no_large_batches, tmp_path
):
    plan = corpus_pipeline.run(spark, long_texts, str(tmp_path / "out"))
    assert {row.doc_id for row in plan.collect()} == set(range(NUM_TEXTS))


@pytest.mark.parametrize("stage", ["deduplicate", "decontaminate", "pack_sequences"])
def test_standalone_stage_uses_small_batches(
    spark, long_texts, no_large_batches, stage
):
    docs = read_table(spark, long_texts, "documents")
    result = getattr(corpus_pipeline, stage)(spark, docs, long_texts)
    assert {row.doc_id for row in result.select("doc_id").collect()} == set(
        range(NUM_TEXTS)
    )


def test_quality_rules_use_small_batches(spark, long_texts, no_large_batches):
    assert [row.n_words for row in quality_rules(spark, long_texts).collect()] == [
        100
    ] * NUM_TEXTS


def measure_tokeniser_memory(spark, monkeypatch, rows, tasks):
    """Return a fresh process's anonymous RSS (kB) before, during and after tokenisation tasks."""
    docs = documents(spark, [])
    monkeypatch.setattr(
        spark.sparkContext, "broadcast", lambda value: SimpleNamespace(value=value)
    )
    monkeypatch.setattr(type(docs), "mapInArrow", lambda df, kernel, schema: kernel)
    texts = [generate_text(i, 300) for i in range(rows)]
    batch = pa.record_batch({"doc_id": list(range(rows)), "text": texts})
    payload = cloudpickle.dumps((tokenize_documents(docs), batch, tasks))
    return map(
        int,
        subprocess.check_output(
            [sys.executable, "-c", WORKER_SCRIPT], input=payload
        ).split(),
    )


def test_worker_releases_most_memory_after_tokenising(spark, monkeypatch):
    before, peak, after = measure_tokeniser_memory(
        spark, monkeypatch, rows=1000, tasks=1
    )
    assert after - before < (peak - before) / 3


def test_worker_does_not_leak_memory_across_tokenisation_tasks(spark, monkeypatch):
    before, _, after = measure_tokeniser_memory(spark, monkeypatch, rows=150, tasks=15)
    assert after - before < 15_000
