"""Tests for normalising spelling variants to their canonical form. Misspellings are intentional."""

import pytest

from lumigrid.llm.respelling import normalise_spelling
from lumigrid.llm.spelling import group_variants, word_occurrences
from tests.llm.helpers import (
    assert_rows_preserved,
    row_multiset,
    documents,
    edge_case_rows,
)


def make_variants_df(spark, *rows):
    return spark.createDataFrame(list(rows), "word string, root string").coalesce(1)


def test_chained_variants_resolve_to_canonical_spelling(spark):
    counts = {
        "necessary": 200,
        "neccessary": 20,
        "neccesary": 2,
        "separate": 5,
        "seperate": 5,
    }
    docs = documents(spark, [(n, f"{word}, " * n) for word, n in counts.items()])
    result = normalise_spelling(docs, group_variants(word_occurrences(docs)))
    roots = {word: "necessary" if word[0] == "n" else word for word in counts}
    assert_rows_preserved(
        result, [(n, f"{roots[word]}, " * n) for word, n in counts.items()]
    )


@pytest.mark.parametrize("broadcasts", [True, False])
def test_replaces_only_whole_words_and_preserves_case(spark, monkeypatch, broadcasts):
    if not broadcasts:
        monkeypatch.setattr("lumigrid.distribution.MAX_BROADCAST_ROWS", -1)
    cases = [
        (
            1,
            "😀Recieve,RECIEVE\nrecieve_7 reCieve",
            "😀Receive,RECEIVE\nreceive_7 receive",
        ),
        (1, "recieved érecieve Éclaiirs", "recieved érecieve Éclairs"),
        *[(None, "recieve " * 50_000, "receive " * 50_000)] * 2,
        *((doc_id, text, text) for doc_id, text in edge_case_rows()),
    ]
    variants = [
        ("recieve", "relieve"),
        ("recieve", "receive"),
        ("Éclaiirs", "Éclairs"),
        (None, "x"),
    ]
    result = normalise_spelling(
        documents(spark, [case[:2] for case in cases]),
        make_variants_df(spark, *variants),
    )
    assert_rows_preserved(result, [(doc_id, expected) for doc_id, _, expected in cases])


def test_updates_n_chars_and_handles_empty_inputs(spark):
    rows = [(1, "tommorrow", 9), (2, "today", 99)]
    docs = spark.createDataFrame(
        rows, "doc_id long, text string, n_chars int"
    ).coalesce(1)
    variants_df = make_variants_df(spark, ("tommorrow", "tomorrow"))
    assert set(row_multiset(normalise_spelling(docs, variants_df))) == {
        (1, "tomorrow", 8),
        rows[1],
    }
    assert set(row_multiset(normalise_spelling(docs, make_variants_df(spark)))) == set(
        rows
    )
    assert normalise_spelling(documents(spark, []), variants_df).collect() == []
