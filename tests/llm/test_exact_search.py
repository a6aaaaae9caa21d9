"""Test exact top-k search against a brute-force ranking of all inner products."""

import math
import random
from collections import Counter

import pytest
from pyspark.sql import functions as F

from lumigrid.llm import exact_search
from lumigrid.llm.exact_search import exact_top_k_search, quantise, top_k_search
from tests.llm.helpers import row_multiset, stored

MAX_LONG = 2**63 - 1
INTERNAL_COLUMNS = [
    "key",
    "terms",
    "weights",
    "block",
    "shard",
    "is_query",
    "rank",
    "score",
    "a.b",
]


def reference_search(queries, corpus, k, skip_own=True):
    results = Counter()
    for query_id, query in queries:
        candidates = [row for row in corpus if not (skip_own and row[0] == query_id)]
        scores = [
            (sum(w * v.get(term, 0) for term, w in query.items()), i)
            for i, v in candidates
        ]
        ranked = sorted(
            (-max(min(score, MAX_LONG), -MAX_LONG), i) for score, i in scores
        )
        results.update(
            (query_id, rank, i, -neg_score)
            for rank, (neg_score, i) in enumerate(ranked[:k], 1)
        )
    return results


def reference_vectors(rows):
    return [
        (vec_id, {dim: math.floor(64 * x) for dim, x in enumerate(values)})
        for vec_id, values in rows
        if vec_id is not None and values is not None
        if all(x is not None and math.isfinite(x) for x in values)
    ]


def table(spark, rows, column_ddl="vector map<int, long>"):
    extra_columns = {name: F.lit(name) for name in INTERNAL_COLUMNS}
    return (
        spark.createDataFrame(rows, f"vec_id long, {column_ddl}")
        .coalesce(3)
        .withColumns(extra_columns)
    )


def test_sample_embeddings_match_reference_ranking(spark, small_dir):
    result = exact_top_k_search(spark, small_dir)
    vectors = reference_vectors(stored(small_dir, "embeddings", "vec_id", "embedding"))
    assert result.dtypes == [
        ("query_id", "bigint"),
        ("rank", "int"),
        ("vec_id", "bigint"),
        ("score", "bigint"),
    ]
    assert row_multiset(result) == reference_search(
        [row for row in vectors if row[0] % 20 == 0], vectors, 20
    )


@pytest.mark.parametrize("tile_entries", [150, 1_000_000])
def test_sparse_vectors_with_many_duplicates(spark, monkeypatch, tile_entries):
    monkeypatch.setattr(exact_search, "FAN_IN", 4)
    monkeypatch.setattr(exact_search, "SCORES_AT_ONCE", 300)
    rng = random.Random(3)

    def make_sparse_vector():
        return {int(rng.paretovariate(0.4)) % 500: rng.randint(-9, 9) for _ in range(6)}

    duplicate_vector = make_sparse_vector()
    rows = [
        (i, duplicate_vector if i % 3 == 0 else make_sparse_vector())
        for i in range(-100, 800)
    ]
    queries = [*rows[::11], (5000, {9999: 4})]
    result = top_k_search(
        table(spark, queries), table(spark, rows), 7, tile_entries=tile_entries
    )
    assert row_multiset(result) == reference_search(queries, rows, 7)


@pytest.mark.parametrize("size", [100, 20_000, 10**9, 2**62])
def test_scores_are_exact_for_large_weights(spark, size):
    rng = random.Random(size)
    rows = [
        (i, {t: rng.randint(-size, size) for t in rng.sample(range(5), 3)})
        for i in range(90)
    ]
    rows += [(100, {0: size, 1: size}), (101, {0: size, 1: 1 - size}), (102, {0: 1})]
    result = top_k_search(
        table(spark, rows[-8:]), table(spark, rows), 60, skip_own=False
    )
    assert row_multiset(result) == reference_search(rows[-8:], rows, 60, skip_own=False)


def test_large_k_increases_tile_count_not_tile_size(spark, monkeypatch):
    assign_tiles, captured = exact_search._dealt, {}

    def spy(df, partition_column, *args):
        return captured.setdefault(
            partition_column, assign_tiles(df, partition_column, *args)
        )

    monkeypatch.setattr(exact_search, "_dealt", spy)
    rows = [(i, {0: i % 17 - 8}) for i in range(300)]
    result = top_k_search(
        table(spark, rows), table(spark, rows), 100, tile_entries=5000
    )
    assert row_multiset(result) == reference_search(rows, rows, 100)
    max_tile_rows = (
        captured["block"]
        .groupBy("block", "shard")
        .count()
        .agg(F.max("count"))
        .first()[0]
    )
    assert 100 * max_tile_rows < 1.5 * 5000


def test_edge_case_embeddings(spark):
    invalid = [None, [0.5, None], [math.nan, 0.5], [math.inf], [0.5, -math.inf]]
    valid = [
        [],
        [0.0, -0.0],
        [-(2**-30), 1 / 64],
        [0.5],
        [0.5],
        [0.25, -3.0, 2.0],
        [0.125] * 9000,
    ]
    rows = [
        *enumerate(invalid + valid),
        (20, [1.0]),
        (20, [1.0]),
        (20, [-1.0]),
        (None, [9.0]),
    ]
    vectors = quantise(table(spark, rows, "embedding array<float>"))
    expected = reference_search(reference_vectors(rows), reference_vectors(rows), 20)
    assert row_multiset(top_k_search(vectors, vectors)) == expected
    assert {query_id for query_id, *_ in expected} == {*range(5, 12), 20}


def test_nulls_and_empty_tables(spark):
    vectors_df = table(spark, [(1, {0: 2, 1: None}), (3, None)])
    empty_df = table(spark, [])
    assert row_multiset(top_k_search(vectors_df, vectors_df, skip_own=False)) == {
        (1, 1, 1, 4): 1
    }
    for queries, corpus in (
        (vectors_df, vectors_df),
        (vectors_df, empty_df),
        (empty_df, vectors_df),
    ):
        assert top_k_search(queries, corpus).collect() == []
    with pytest.raises(ValueError, match="at least 1"):
        top_k_search(vectors_df, vectors_df, k=0)
