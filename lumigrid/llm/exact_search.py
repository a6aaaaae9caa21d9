"""Exact top-k search by integer inner product, using term-at-a-time scoring.

The corpus is partitioned into shards and the queries into blocks, both of bounded size, and each
block-shard pair forms one tile. A tile builds an inverted index of its shard. For each query term,
the posting list is multiplied by the term's weight and accumulated into a dense array of per-row
scores, from which partition selection takes the top k. Only those hits leave the tile, to be
merged per query.

Nothing is broadcast or pruned, so there may be as many queries as rows, and recall is 1.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lumigrid.distribution import spread
from lumigrid.llm.corpus import FAN_IN, read_table
from lumigrid.llm.words import sizes_to_offsets, run_start_mask
from lumigrid.session import materialize

# Queries are scored in small batches of about this many scores, so they stay in the CPU cache.
SCORES_AT_ONCE = 1 << 18
# A posting list covering at least one row in this many is densified once, not scattered per query.
LONG_POSTING_LIST_DIVISOR = 8

_INT64_MAX = 2**63 - 1
_HITS_SCHEMA = "query long, query_id long, shard long, hits array<struct<loss: long, vec_id: long>>"


def quantise(embeddings: DataFrame, scale: float = 64) -> DataFrame:
    """Return ``vec_id`` and the sparse ``vector`` of ``floor(scale * x)`` for each ``embedding``.

    A vector maps component indices to weights and omits zeros. Embeddings that are null or contain
    a null or non-finite component are dropped. Weights are clamped to the range of a long.
    """
    is_finite = F.forall("embedding", lambda x: F.abs(x) < math.inf)
    entries = F.transform(
        "embedding",
        lambda x, index: F.struct(
            index, F.floor(x.cast("double") * scale).alias("weight")
        ),
    )
    vector = F.map_from_entries(F.filter(entries, lambda entry: entry.weight != 0))
    return embeddings.filter(is_finite).select("vec_id", vector.alias("vector"))


def _narrowest_int_type(bound: float) -> type:
    """Return the narrowest dtype that fits ``bound``, or ``object`` for unbounded Python ints."""
    safe_dtypes = (
        dtype
        for dtype in (np.int16, np.int32, np.int64)
        if 1.01 * bound < np.iinfo(dtype).max
    )
    return next(safe_dtypes, object)


@dataclass(frozen=True)
class _TableSize:
    """A table's row count, and its entry count plus one per row. Both are at least 1."""

    rows: int
    entries: int


@dataclass(frozen=True)
class _SparseVectors:
    """Sparse vectors sorted by id, in coordinate (COO) format: row, term and weight per entry."""

    keys: np.ndarray
    ids: np.ndarray
    rows: np.ndarray
    terms: np.ndarray
    weights: np.ndarray

    @classmethod
    def of(cls, table: pa.Table) -> _SparseVectors:
        table = table.sort_by("vec_id")
        terms = table["terms"].combine_chunks()
        weights = table["weights"].combine_chunks()
        entries = terms.value_parent_indices(), terms.flatten(), weights.flatten()
        return cls(
            *(column.to_numpy() for column in (table["key"], table["vec_id"], *entries))
        )

    def greatest_norm(self) -> float:
        squared_norms = np.bincount(self.rows, self.weights.astype(np.float64) ** 2)
        return math.sqrt(squared_norms.max(initial=1))


class _InvertedShard:
    """Inverted index of a shard, with weights in a dtype that no score can overflow."""

    def __init__(self, vectors: _SparseVectors, score_type: type) -> None:
        order = np.argsort(vectors.terms, kind="stable")
        starts = np.flatnonzero(run_start_mask(vectors.terms[order]))
        self._size = len(vectors.ids)
        self._type = score_type
        self._terms = vectors.terms[order[starts]]
        self._bounds = np.append(starts, len(order))
        self._rows = vectors.rows[order]
        self._weights = vectors.weights[order].astype(score_type)
        self._scattered = {}
        for list_id in np.flatnonzero(
            np.diff(self._bounds) * LONG_POSTING_LIST_DIVISOR >= self._size
        ):
            rows, weights = self._postings(list_id)
            self._scattered[list_id] = np.zeros(self._size, score_type)
            self._scattered[list_id][rows] = weights

    def _postings(self, list_id: int) -> tuple[np.ndarray, np.ndarray]:
        list_slice = slice(*self._bounds[list_id : list_id + 2])
        return self._rows[list_slice], self._weights[list_slice]

    def _lists_of(self, terms: np.ndarray) -> Iterator[tuple[int, np.ndarray]]:
        """Return the id of each matching posting list, with its term's indices in ``terms``."""
        list_ids = np.searchsorted(self._terms, terms)
        matched = np.flatnonzero(
            list_ids < np.searchsorted(self._terms, terms, "right")
        )
        matched = matched[np.argsort(list_ids[matched], kind="stable")]
        boundaries = [*np.flatnonzero(run_start_mask(list_ids[matched])), len(matched)]
        return (
            (list_ids[matched[low]], matched[low:high])
            for low, high in pairwise(boundaries)
        )

    def scores(self, queries: _SparseVectors, first: int, count: int) -> np.ndarray:
        """Compute the inner products of ``count`` consecutive queries with every shard row."""
        scores = np.zeros((count, self._size), self._type)
        entries = slice(*np.searchsorted(queries.rows, [first, first + count]))
        query_rows = queries.rows[entries] - first
        query_weights = queries.weights[entries].astype(self._type)
        for list_id, matched in self._lists_of(queries.terms[entries]):
            if list_id in self._scattered:
                scores[query_rows[matched]] += (
                    query_weights[matched, None] * self._scattered[list_id]
                )
            else:
                rows, weights = self._postings(list_id)
                scores[query_rows[matched, None], rows] += (
                    query_weights[matched, None] * weights
                )
        return scores.clip(-_INT64_MAX, _INT64_MAX) if self._type is object else scores


def _top_k_in_shard(
    queries: _SparseVectors, shard: _SparseVectors, k: int, skip_own: bool
) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Yield the query index, row id and score of each query's top ``k`` rows, in query order."""
    shard_size = len(shard.ids)
    # By the Cauchy-Schwarz inequality, this bounds every score and all of its partial sums.
    bound = queries.greatest_norm() * shard.greatest_norm()
    index = _InvertedShard(shard, _narrowest_int_type(bound))
    rank_type = _narrowest_int_type((bound + 2) * shard_size)
    tie_breaker = np.arange(shard_size).astype(rank_type)
    batch_size = max(SCORES_AT_ONCE // shard_size, 1)
    kth = max(shard_size - k, 0)
    for batch_start in range(0, len(queries.ids), batch_size):
        query_ids = queries.ids[batch_start : batch_start + batch_size, None]
        scores = index.scores(queries, batch_start, len(query_ids))
        # Break ties in favour of earlier rows, so ranks are unique however many scores are equal.
        ranks = scores.astype(rank_type) * shard_size - tie_breaker
        excluded = (shard.ids == query_ids) & skip_own
        ranks[excluded] = ranks.min() - 1
        threshold = np.partition(ranks, kth, axis=1)[:, kth, None]
        query_rows, rows = np.nonzero((ranks >= threshold) & ~excluded)
        yield query_rows + batch_start, shard.ids[rows], scores[
            query_rows, rows
        ].astype(np.int64)


def _search_tile(tile: pa.Table, k: int, skip_own: bool) -> pa.Table:
    queries = _SparseVectors.of(tile.filter(tile["is_query"]))
    shard = _SparseVectors.of(tile.filter(pc.invert(tile["is_query"])))
    hit_batches = _top_k_in_shard(queries, shard, k, skip_own) if len(shard.ids) else ()
    query_rows, ids, scores = np.hstack([np.zeros((3, 0), np.int64), *hit_batches])
    offsets = sizes_to_offsets(
        np.bincount(query_rows, minlength=len(queries.ids))
    ).astype(np.int32)
    hits = pa.StructArray.from_arrays([-scores, ids], ["loss", "vec_id"])
    return pa.table(
        {
            "query": queries.keys,
            "query_id": queries.ids,
            "shard": np.full(len(queries.ids), tile["shard"][0].as_py()),
            "hits": pa.ListArray.from_arrays(offsets, hits),
        }
    )


def _add_vector_keys(vectors: DataFrame) -> tuple[DataFrame, _TableSize]:
    """Return the rows with a non-null id and vector, each with a unique ``key``, and their size."""
    rows = vectors.dropna(subset=["vec_id", "vector"]).select(
        F.monotonically_increasing_id().alias("key"),
        F.col("vec_id").cast("long"),
        F.map_keys("vector").alias("terms"),
        F.expr(
            "transform(map_values(vector), w -> coalesce(bigint(w), 0L)) AS weights"
        ),
    )
    rows = materialize(rows)
    counts = rows.agg(F.count("*"), F.sum(F.size("terms") + 1)).first()
    return rows, _TableSize(*(count or 1 for count in counts))


def _plan_tiles(
    query_size: _TableSize,
    corpus_size: _TableSize,
    k: int,
    tile_entries: int,
    cores: int,
) -> tuple[int, int]:
    """Choose block and shard counts that bound both the input and output size of a tile."""
    max_hits = query_size.rows * min(k, corpus_size.rows)
    num_blocks = min(
        math.ceil(max(query_size.entries, max_hits) / tile_entries), query_size.rows
    )
    return num_blocks, max(
        math.ceil(corpus_size.entries / tile_entries), math.ceil(cores / num_blocks)
    )


def _dealt(rows: DataFrame, own: str, parts: int, other: str, copies: int) -> DataFrame:
    """Hash each row into one of ``parts`` buckets and replicate it ``copies`` times.

    The bucket id is written to the ``own`` column and the replica id to the ``other`` column.
    """
    rows = rows.withColumn(own, F.pmod(F.xxhash64("key"), F.lit(parts)))
    return rows.withColumn(other, F.explode(F.expr(f"sequence(0L, {copies - 1}L)")))


def top_k_search(
    queries: DataFrame,
    corpus: DataFrame,
    k: int = 20,
    skip_own: bool = True,
    tile_entries: int = 1_000_000,
) -> DataFrame:
    """Return each query's top ``k`` rows: ``query_id``, 1-based ``rank``, ``vec_id`` and ``score``.

    Both tables have a ``vec_id`` and a ``vector`` that maps integer terms to integer weights. Query
    blocks and corpus shards each hold about ``tile_entries`` weights, and a tile produces at most
    about that many hits. The tile size does not affect results.

    Ties go to the smaller id. With ``skip_own``, rows that have the query's id are excluded. A
    query with fewer than ``k`` candidates returns them all. A missing or null weight is 0, so an
    empty vector scores 0 and vectors may differ in length. Scores are clamped to the range of a
    long. Rows with a null id or vector are dropped. Duplicate rows are separate candidates and each
    get their own ranking. Other columns are ignored, and an empty table returns no rows.
    """
    if k < 1:
        raise ValueError("k must be at least 1")
    (queries, query_size), (corpus, corpus_size) = _add_vector_keys(
        queries
    ), _add_vector_keys(corpus)
    cores = corpus.sparkSession.sparkContext.defaultParallelism
    num_blocks, num_shards = _plan_tiles(
        query_size, corpus_size, k, tile_entries, cores
    )
    queries = _dealt(queries, "block", num_blocks, "shard", num_shards).withColumn(
        "is_query", F.lit(True)
    )
    corpus = _dealt(corpus, "shard", num_shards, "block", num_blocks).withColumn(
        "is_query", F.lit(False)
    )

    def search_tile(tile: pa.Table) -> pa.Table:
        return _search_tile(tile, k, skip_own)

    tiles = spread(queries.unionByName(corpus), "block", "shard")
    top_hits = tiles.groupBy(F.xxhash64("block", "shard")).applyInArrow(
        search_tile, _HITS_SCHEMA
    )
    merged_hits = F.slice(F.sort_array(F.flatten(F.collect_list("hits"))), 1, k).alias(
        "hits"
    )
    while num_shards > 1:
        num_shards = math.ceil(num_shards / FAN_IN)
        top_hits = top_hits.groupBy(
            "query", "query_id", F.expr(f"shard % {num_shards} AS shard")
        ).agg(merged_hits)
    ranked = top_hits.select("query_id", F.posexplode("hits"))
    return ranked.selectExpr(
        "query_id", "pos + 1 AS rank", "col.vec_id", "-col.loss AS score"
    )


def exact_top_k_search(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Find the top 20 other embeddings for each id divisible by 20, quantised in steps of 1/64."""
    vectors = quantise(read_table(spark, sf_dir, "embeddings"))
    return top_k_search(vectors.filter(F.col("vec_id") % 20 == 0), vectors)
