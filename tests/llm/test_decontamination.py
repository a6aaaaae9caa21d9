"""Test latent retrieval against brute-force alignment of every benchmark item and document."""

import random
import re
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from lumigrid.llm import decontamination
from lumigrid.llm.decontamination import (
    benchmark_decontamination,
    lcs_length,
    drop_contaminated,
    flag_contaminated,
    find_low_information_items,
)
from lumigrid.llm.latent import (
    PASSAGE_WORDS,
    SLOTS,
    Passages,
    fit_latent_space,
    randomised_svd,
    hashes_to_slots,
)
from lumigrid.llm.words import TokenizedTexts
from tests.llm.helpers import (
    assert_rows_preserved,
    row_multiset,
    documents,
    edge_case_rows,
    generate_text,
    stored,
)


def benchmark(spark, rows):
    return spark.createDataFrame(
        rows, "item_id long, text string, answer string"
    ).coalesce(1)


def flagged_pairs(flags):
    return {
        (row.doc_id, item_id) for row in flags.collect() for item_id in row.item_ids
    }


def aligned_pairs(docs, items):
    """Yield each ID pair where a window of the document has 70% of the item's words in order."""
    tokenized = [
        [(key, re.findall(r"\w+", text.lower())) for key, text in rows]
        for rows in (docs, items)
    ]
    for doc_id, doc_words in tokenized[0]:
        vocabulary = set(doc_words)
        for item_id, item_words in tokenized[1]:
            threshold = 0.7 * len(item_words)
            if sum(word in vocabulary for word in item_words) >= threshold:
                windows = (
                    doc_words[i : i + 2 * len(item_words)]
                    for i in range(0, len(doc_words), 4)
                )
                if any(
                    lcs_length(item_words, window) >= threshold for window in windows
                ):
                    yield doc_id, item_id


def perturb_text(text, fraction, rng):
    words = text.split()
    for i in rng.sample(range(len(words)), int(fraction * len(words))):
        words[i] = rng.choice(
            ["", generate_text(rng.random(), 1), generate_text(rng.random(), 2)]
        )
    return " ".join(words)


@given(st.text("abc", max_size=15), st.text("abc", max_size=15))
@settings(deadline=None)
def test_lcs_length_matches_dynamic_programming(first, second):
    row = [0] * (len(second) + 1)
    for first_char in first:
        prev_row, row = row, [0]
        for j, second_char in enumerate(second):
            row.append(
                prev_row[j] + 1
                if first_char == second_char
                else max(prev_row[j + 1], row[-1])
            )
    assert lcs_length(first, second) == row[-1]


def test_randomised_svd_finds_leading_singular_values(spark):
    rng = np.random.default_rng(0)
    terms = rng.integers(1, 200, (12, PASSAGE_WORDS))[rng.integers(0, 12, 300)]
    scale = rng.uniform(0.5, 1, len(terms))
    idf = np.append(0, rng.uniform(1, 5, 199))
    dense = (
        np.array([np.bincount(row, minlength=200) for row in terms])
        * idf
        * scale[:, None]
    )
    passages = spark.createDataFrame(
        pa.table({"terms": terms.tolist(), "scale": scale})
    )
    singular_values, components = randomised_svd(passages.repartition(3), idf, rank=5)
    _, expected_values, expected_components = np.linalg.svd(dense)
    assert singular_values == pytest.approx(expected_values[:5], rel=1e-3)
    assert np.abs(expected_components[:5] @ components) == pytest.approx(
        np.eye(5), abs=1e-2
    )


def test_latent_space_matches_exact_svd_of_full_corpus(spark):
    rng = random.Random(0)
    vocabulary = [f"w{i}" for i in range(30)]
    texts = [
        " ".join(rng.choices(vocabulary, k=rng.randint(0, 70))) for _ in range(4000)
    ]
    texts += [f"only{i}" for i in range(20)]
    item = " ".join(vocabulary[:20])
    docs_df = documents(spark, list(enumerate(texts)))
    space = fit_latent_space(
        benchmark(spark, [(1, item, None)]), docs_df, corpus_weight=500.0
    )

    words = TokenizedTexts.terms_of(pa.array([item, *texts]))
    slots = hashes_to_slots(words.hashes())
    used_slots, terms = np.unique(slots, return_inverse=True)
    passages = Passages.cut(terms + 1, words.counts).terms()
    idf = space.idf[used_slots]
    dense = (
        np.array(
            [np.bincount(row, minlength=len(used_slots) + 1)[1:] for row in passages]
        )
        * idf
    )
    dense /= np.linalg.norm(dense, axis=1, keepdims=True)
    dense[1:] *= (500 / (len(dense) - 1)) ** 0.5
    _, singular_values, components = np.linalg.svd(dense, full_matrices=False)
    expected = components.T / np.maximum(singular_values, 1)
    actual = space.term_vectors[space.term_of_slot[used_slots]] / idf[:, None]
    assert actual @ actual.T == pytest.approx(expected @ expected.T, abs=1e-3)


def test_decontamination_job_matches_brute_force_alignment(spark, small_dir):
    docs = stored(small_dir, "documents", "doc_id", "text")
    expected = set(
        aligned_pairs(docs, stored(small_dir, "benchmark", "item_id", "text"))
    )
    assert (
        expected
        and flagged_pairs(benchmark_decontamination(spark, small_dir)) == expected
    )


def test_paraphrase_recall_with_far_more_passages_than_dimensions(spark):
    rng = random.Random(0)
    items = [(i, generate_text(f"item {i}", rng.randint(12, 60))) for i in range(1500)]
    docs = [(1000 + i, generate_text(i, 200)) for i in range(100)]
    for i, text in items[:200]:
        paraphrase = perturb_text(text, rng.choice([0, 0.1, 0.25]), rng).upper()
        docs.append(
            (
                i,
                f"{generate_text(-i, i % 50)}\n{paraphrase}, {generate_text(i + 0.5, 40)}",
            )
        )
    items_df = benchmark(spark, [(*item, None) for item in items])
    actual = flagged_pairs(
        flag_contaminated(documents(spark, docs), items_df, block_bytes=200_000)
    )
    expected = set(aligned_pairs(docs, items))
    assert len(expected) == 200 and actual <= expected
    assert len(actual) >= 0.97 * len(expected)


def test_loose_paraphrase_is_dropped_only_when_answer_is_present(spark):
    question = [f"q{i}" for i in range(30)]
    paraphrase = " ".join(
        word if i % 5 < 3 else "other" for i, word in enumerate(question)
    )
    long_item = generate_text("long item", 600)
    excerpt = " ".join(long_item.split()[300:380])
    contaminated_rows = [
        (1, f"{paraphrase}? It is Forty-Two."),
        (4, f"{generate_text(4, 50)} {excerpt}"),
    ]
    contaminated_rows += [(None, " ".join(question))] * 2
    clean_rows = [
        (2, f"{paraphrase}? Nobody knows."),
        (3, "It is forty two."),
        *edge_case_rows(),
    ]
    items = [(7, " ".join(question), "forty two"), (None, long_item, None)] * 2
    items_df = benchmark(
        spark, [*items, (8, None, "x"), (9, "", None), (10, " ?! ", "")]
    )
    assert_rows_preserved(
        drop_contaminated(documents(spark, contaminated_rows + clean_rows), items_df),
        clean_rows,
    )


def test_long_quote_is_flagged_regardless_of_item_coverage(spark):
    items = [
        (n, generate_text(f"item {n}", 200 if n % 2 else 59), None) for n in range(120)
    ]
    rng, docs, expected = random.Random(0), [], set()
    for i, text, _ in items:
        words = text.split()
        length = [12, 13, 20, 30, 40][i % 5]
        start = rng.choice([0, rng.randrange(len(words) - length), len(words) - length])
        quote = " ".join(words[start : start + length]).upper()
        docs.append(
            (i, f"{generate_text(i, i)} says: {quote}. End {generate_text(-i, 40)}")
        )
        if length >= 13:
            expected.add((i, i))
    docs_df = documents(spark, docs)
    items_df = benchmark(spark, items)
    assert flagged_pairs(flag_contaminated(docs_df, items_df)) == expected
    assert_rows_preserved(drop_contaminated(docs_df, items_df), docs[::5])


def paraphrased(spark):
    rng = random.Random(1)
    items = [
        (n, generate_text(f"item {n}", rng.randint(12, 60)), None) for n in range(300)
    ]
    docs = [
        (n, f"{generate_text(n, 200)} {perturb_text(text, 0.25, rng)}")
        for n, text, _ in items[:100]
    ]
    return documents(spark, docs), benchmark(spark, items)


def test_results_are_independent_of_block_size_and_scan_count(spark, monkeypatch):
    docs_df, items_df = paraphrased(spark)
    expected = flag_contaminated(docs_df, items_df).orderBy("doc_id").collect()
    monkeypatch.setattr(decontamination, "KEPT_BLOCKS", 2)
    monkeypatch.setattr(decontamination, "MAX_BROADCAST_BYTES", 40_000)
    actual = (
        flag_contaminated(docs_df, items_df, block_bytes=6_000)
        .orderBy("doc_id")
        .collect()
    )
    assert [row[:4] for row in actual] == [row[:4] for row in expected]
    assert [row.cosine for row in actual] == pytest.approx(
        [row.cosine for row in expected], abs=1e-3
    )


def test_sharing_vectors_among_rare_words_preserves_recall(spark):
    docs_df, items_df = paraphrased(spark)
    exact_pairs = flagged_pairs(
        flag_contaminated(docs_df, items_df, corpus_terms=SLOTS)
    )
    approx_pairs = flagged_pairs(flag_contaminated(docs_df, items_df))
    assert len(exact_pairs) >= 97 and len(approx_pairs & exact_pairs) >= 0.98 * len(
        exact_pairs
    )


def test_low_information_items_are_reported_and_flag_no_documents(spark):
    canary = "Zyxx quorble vantrix plugh"
    rows = [(i, f"{generate_text(i, 80)} it was the") for i in range(150)]
    docs_df = documents(
        spark, [*rows, (500, "The."), (501, f"{generate_text(501, 50)} {canary}")]
    )
    texts = ["The.", "it was the", None, canary, generate_text("item", 20)]
    items_df = benchmark(
        spark, [(item_id, text, None) for item_id, text in enumerate(texts)]
    )
    assert flagged_pairs(flag_contaminated(docs_df, items_df)) == {(501, 3)}
    assert row_multiset(
        find_low_information_items(docs_df, items_df), "item_id"
    ).keys() == {(0,), (1,), (2,)}


def test_empty_inputs_flag_no_documents(spark):
    flags = flag_contaminated(documents(spark, edge_case_rows()), benchmark(spark, []))
    assert row_multiset(flags, "doc_id", "contaminated") == Counter(
        (doc_id, False) for doc_id, _ in edge_case_rows()
    )
    items_df = benchmark(spark, [(1, generate_text(1, 20), None)])
    assert flag_contaminated(documents(spark, []), items_df).collect() == []
