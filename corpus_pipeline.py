"""Pipeline that turns raw documents into packed training sequences.

Each stage takes the session, the previous stage's output, and the directory of the other input
tables. Every stage but the last preserves its input columns, whatever their names. Null text is
treated as empty, rows with a null id get no special handling, duplicate rows are treated
identically until deduplication keeps one, and every stage accepts an empty table.
"""

from pyspark.sql import DataFrame, SparkSession

from lumigrid.llm.corpus import read_table, small_arrow_batches
from lumigrid.llm.credentials import redact_secrets
from lumigrid.llm.decontamination import drop_contaminated
from lumigrid.llm.packing import build_packing_plan
from lumigrid.llm.quality import drop_low_quality
from lumigrid.llm.simhash import drop_near_duplicates
from lumigrid.session import new_output_path


def filter_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that are short, repetitive or anomalous.

    Null and empty texts count as short. Long texts are scored without truncation, and length alone
    is never anomalous. A score equal to a threshold is rejected, and identical texts get the same
    result.
    """
    return drop_low_quality(docs, read_table(spark, sf_dir, "labels"))


def deduplicate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the document with the smallest id in each cluster of near duplicates.

    Texts are fingerprinted without truncation, and null and blank texts form one cluster. Null ids
    sort last, ties on id are broken by a hash of the text, and identical rows are reduced to one.
    """
    return drop_near_duplicates(docs, shingle_words=3, max_distance=3)


def decontaminate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain one or more benchmark items anywhere in their full text.

    Null and empty texts count as clean, thresholds are inclusive, and duplicate rows are either
    all kept or all dropped.
    """
    return drop_contaminated(docs, read_table(spark, sf_dir, "benchmark"))


def mask_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace secrets with redaction markers, keeping every document.

    Texts are scanned without truncation, and null, empty and clean texts are unchanged.
    Overlapping secrets merge into one marker, and duplicate rows are masked identically.
    """
    return redact_secrets(docs)


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Assign each document chunk a position in a 2048-token sequence.

    A null or empty text becomes a single end token, and long texts are split without losing tokens.
    Chunks of equal length are placed in read order, and duplicate rows are packed separately.
    """
    return build_packing_plan(docs)


STAGES = [
    ("quality_rules", filter_quality),
    ("simhash_near_dedup", deduplicate),
    ("benchmark_decontamination", decontaminate),
    ("secret_scan", mask_secrets),
    ("best_fit_packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str, output_dir: str | None = None) -> DataFrame:
    """Run all stages on the ``documents`` table and return the last stage's output.

    Each stage writes to ``<output_dir>/<stage>``, which must not exist yet, and the next stage
    reads from there. ``output_dir`` defaults to a new path under the session's shared directory.
    """
    base_dir = output_dir or new_output_path(spark)
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        with small_arrow_batches(spark):
            stage(spark, docs, sf_dir).write.parquet(f"{base_dir}/{name}")
        docs = spark.read.parquet(f"{base_dir}/{name}")
    return docs
