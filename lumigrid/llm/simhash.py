"""SimHash near-duplicate detection, with candidates pruned by the pigeonring principle.

Split the 64 bits into a ring of m segments. If two fingerprints differ in at most t bits, there is
a segment from which every chain of l consecutive segments differs in at most l * t / m bits (Qin
and Xiao, 2018). This prunes more than the pigeonhole principle, which is the case l = 1, and has no
false negatives.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial
from itertools import accumulate, combinations, pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lumigrid.distribution import lookup, lookup_wide, skewed_join, task_count
from lumigrid.llm.components import (
    EDGE_SCHEMA,
    EDGES_PER_MERGE,
    connected_components,
    to_edge_batch,
    to_star_edges,
)
from lumigrid.llm.corpus import (
    Batches,
    materialize_narrow,
    make_text_udf,
    read_table,
    row_key,
    small_arrow_batches,
    unique_column_name,
)
from lumigrid.llm.words import TokenizedTexts, concat_ranges, run_start_mask

FINGERPRINT_BITS = 64
HASH_SEED = 42
# Buckets are split into blocks of about this many fingerprints. A tile compares two blocks.
BLOCK_ROWS = 1024
# Bucket sizes only affect load balancing, so they are estimated from a 1-in-N sample.
COUNTED_ONE_IN = 32

_BYTE_TO_BITS = (np.arange(256)[:, None] >> np.arange(8) & 1).astype(np.float64)


def _compute_fingerprints(texts: pa.Array, shingle_words: int) -> pa.Array:
    words = TokenizedTexts.of(pc.ascii_lower(texts))
    data, offsets = words.joined()
    widths = np.minimum(words.counts, shingle_words)
    shingle_counts = np.where(widths > 0, words.counts - widths + 1, 0)
    first_words = concat_ranges(words.bounds[:-1], shingle_counts)
    starts = offsets[first_words]
    ends = offsets[first_words + np.repeat(widths, shingle_counts)] - 1
    text_bytes = data.tobytes()
    digest = xxhash.xxh64_intdigest
    spans = zip(starts.tolist(), ends.tolist())
    hashes = np.array(
        [digest(text_bytes[start:end], HASH_SEED) for start, end in spans], "<u8"
    )

    bin_offsets = np.repeat(np.arange(len(texts)) * 256, shingle_counts)
    bit_counts = [
        np.bincount(bin_offsets + byte, minlength=256 * len(texts)).reshape(-1, 256)
        @ _BYTE_TO_BITS
        for byte in hashes.view(np.uint8).reshape(-1, 8).T
    ]
    majority_bits = 2 * np.hstack(bit_counts) > shingle_counts[:, None]
    return pa.array(np.packbits(majority_bits, bitorder="little").view("<i8"))


def simhash(text: Column | str, shingle_words: int = 3) -> Column:
    """Return a text's fingerprint as a long: the bitwise majority of its shingles' XXH64 hashes.

    A-Z are lowercased, and words are joined by a single space. A text shorter than
    ``shingle_words`` is one shingle, and a null or blank text has fingerprint 0.
    """
    return make_text_udf(
        partial(_compute_fingerprints, shingle_words=shingle_words), "long"
    )(text)


@dataclass(frozen=True)
class Pigeonring:
    """Hash tables such that any two close fingerprints collide and pass the chain filter in one.

    There is one table per chain start and per allocation of the chain's bit-difference budget. Its
    key is the segments that must match under that allocation. The defaults give 24 tables with
    32-bit keys.
    """

    max_distance: int
    key_masks: np.ndarray
    # Bitmasks for each prefix of each table's chain, and how many bits may differ in that prefix.
    chain_masks: np.ndarray
    budgets: tuple[int, ...]

    @classmethod
    def of(cls, max_distance: int = 3, chain_length: int = 5) -> Pigeonring:
        """Build the tables for a Hamming distance.

        Longer chains give more tables with more selective keys.
        """
        num_segments = 2 * (max_distance + 1)
        if not 0 < num_segments <= FINGERPRINT_BITS or chain_length < 1:
            raise ValueError(
                "the distance must be from 0 to 31, and the chain length positive"
            )
        boundaries = [
            1 << FINGERPRINT_BITS * pos // num_segments
            for pos in range(num_segments + 1)
        ]
        segment_masks = [high - low for low, high in pairwise(boundaries)]
        positions = range(min(chain_length, num_segments))
        budgets = tuple((pos + 1) * max_distance // num_segments for pos in positions)
        allocations = [
            mismatches
            for mismatches in combinations(positions, budgets[-1])
            if all(used <= budgets[pos] for used, pos in enumerate(mismatches, 1))
        ]
        key_masks, chain_masks = [], []
        for start in range(num_segments):
            chain = [segment_masks[(start + pos) % num_segments] for pos in positions]
            for mismatches in allocations:
                key_masks.append(sum(chain) - sum(chain[pos] for pos in mismatches))
                chain_masks.append(list(accumulate(chain)))
        return cls(
            max_distance, np.uint64(key_masks), np.uint64(chain_masks).T, budgets
        )

    def viable(self, differences: np.ndarray, tables: np.ndarray) -> np.ndarray:
        """Return the indices of XOR differences that pass their table's key and chain filters."""
        indices = np.flatnonzero(differences & self.key_masks[tables] == 0)
        for masks, budget in zip(self.chain_masks[::-1], self.budgets[::-1]):
            within_budget = (
                np.bitwise_count(differences[indices] & masks[tables[indices]])
                <= budget
            )
            indices = indices[within_budget]
        return indices

    def first_table(self, differences: np.ndarray) -> np.ndarray:
        """Return the first table that finds each pair, so that the other tables can skip it."""
        distinct, inverse = np.unique(differences, return_inverse=True)
        first_tables = np.zeros(len(distinct), np.intp)
        for table in reversed(range(len(self.key_masks))):
            first_tables[self.viable(distinct, np.full(len(distinct), table))] = table
        return first_tables[inverse]


def _find_close_pairs(
    ring: Pigeonring, fingerprints: np.ndarray, tables: np.ndarray, groups: np.ndarray
) -> Iterator[np.ndarray]:
    """Yield index pairs of close fingerprints within each sorted group, in bounded batches."""
    groups = np.append(groups, -1)
    left = np.arange(len(fingerprints))
    lag = 1
    buffer = []
    pair_count = 0
    while len(left := left[groups[left] == groups[left + lag]]):
        differences = fingerprints[left] ^ fingerprints[left + lag]
        candidates = ring.viable(differences, tables[left])
        matches = left[
            candidates[np.bitwise_count(differences[candidates]) <= ring.max_distance]
        ]
        buffer.append(np.stack([matches, matches + lag]))
        lag = lag + 1
        pair_count = pair_count + len(matches)
        if pair_count >= EDGES_PER_MERGE:
            yield np.hstack(buffer)
            buffer, pair_count = [], 0
    if buffer:
        yield np.hstack(buffer)


def _rebatch_by_tile(batches: Batches) -> Iterator[tuple[pa.RecordBatch, np.ndarray]]:
    """Realign sorted batches to tile boundaries, yielding each with its rows' tile numbers."""
    remainder = []
    for batch in batches:
        batch = pa.concat_batches([*remainder, batch])
        is_tile_start = run_start_mask(
            *(batch[name].to_numpy() for name in ("table", "key", "tile"))
        )
        last_start = np.flatnonzero(is_tile_start)[-1]
        yield batch[:last_start], np.cumsum(is_tile_start[:last_start])
        remainder = [batch[last_start:]]
    for batch in remainder:
        yield batch, np.zeros(batch.num_rows, np.int64)


def _assign_tiles(
    fingerprints: DataFrame, ring: Pigeonring, at_most: int | None = None
) -> DataFrame:
    """Bucket each fingerprint in every table, replicating it per other block in skewed buckets."""
    masks = F.array(
        *(F.lit(mask).cast("long") for mask in ring.key_masks.view(np.int64).tolist())
    )
    tables = F.explode(F.lit(list(range(len(ring.key_masks))))).alias("table")
    key = F.col("fingerprint").bitwiseAND(masks[F.col("table")])

    sample_df = fingerprints.filter(
        F.pmod(F.hash("fingerprint"), F.lit(COUNTED_ONE_IN)) == 0
    )
    buckets = sample_df.select("fingerprint", tables).groupBy("table", key.alias("key"))
    bucket_sizes = buckets.agg(
        F.ceil(F.count("*") * COUNTED_ONE_IN / BLOCK_ROWS).alias("blocks")
    )
    skewed_buckets = materialize_narrow(
        bucket_sizes.filter(F.col("blocks") > 2), at_most
    )

    keyed_df = fingerprints.select("fingerprint", tables).withColumn("key", key)
    num_blocks = F.coalesce("blocks", F.lit(2))
    block = F.pmod(F.xxhash64("fingerprint"), num_blocks)
    other_block = (block + F.col("shift")) % num_blocks
    tile = F.least(block, other_block) * num_blocks + F.greatest(block, other_block)
    return (
        lookup(keyed_df, skewed_buckets, ["table", "key"], "left")
        .withColumn("shift", F.explode(F.sequence(F.lit(1), num_blocks - 1)))
        .select("fingerprint", "table", tile.alias("tile"))
        .repartition(task_count(fingerprints.sparkSession), "table", key, "tile")
        .withColumn("key", key)
        .sortWithinPartitions("table", "key", "tile")
    )


def link_fingerprints(
    fingerprints: DataFrame, ring: Pigeonring, at_most: int | None = None
) -> DataFrame:
    """Return edges between distinct fingerprints with the same connectivity as all close pairs."""

    def emit_edges(batches: Batches) -> Batches:
        for batch, tiles in _rebatch_by_tile(batches):
            signed = batch["fingerprint"].to_numpy()
            tables = batch["table"].to_numpy()
            unsigned = signed.view(np.uint64)
            for pairs in _find_close_pairs(ring, unsigned, tables, tiles):
                is_first_table = (
                    ring.first_table(unsigned[pairs[0]] ^ unsigned[pairs[1]])
                    == tables[pairs[0]]
                )
                yield to_edge_batch(to_star_edges(signed[pairs[:, is_first_table]]))

    return _assign_tiles(fingerprints, ring, at_most).mapInArrow(
        emit_edges, EDGE_SCHEMA
    )


def _fingerprint_documents(
    docs: DataFrame, shingle_words: int, *columns: Column
) -> tuple[DataFrame, int]:
    """Return ``doc_id``, ``fingerprint`` and ``columns`` for every row, along with the row count."""
    fingerprint = simhash("text", shingle_words).alias("fingerprint")
    count = docs.count()
    with small_arrow_batches(docs.sparkSession):
        return (
            materialize_narrow(docs.select("doc_id", fingerprint, *columns), count),
            count,
        )


def _cluster_fingerprints(
    rows: DataFrame, count: int, max_distance: int, rank: Column | str
) -> DataFrame:
    """Return each distinct ``fingerprint`` with its minimum rank (``least``) and its ``group``.

    ``group`` is the smallest fingerprint in its connected component.
    """
    fingerprints = materialize_narrow(
        rows.groupBy("fingerprint").agg(F.min(rank).alias("least")), count
    )
    edges = link_fingerprints(fingerprints, Pigeonring.of(max_distance), count)
    components = connected_components(edges, count).toDF("fingerprint", "group")
    clusters = fingerprints.join(components.hint("merge"), "fingerprint", "left")
    return clusters.withColumn("group", F.coalesce("group", "fingerprint"))


def near_duplicate_groups(
    docs: DataFrame, shingle_words: int = 3, max_distance: int = 3
) -> DataFrame:
    """Return each row's ``doc_id``, ``fingerprint`` and ``component_id`` (its group's smallest id).

    Fingerprints are linked if they differ in at most ``max_distance`` bits. Null and blank texts
    share fingerprint 0 and are linked like any other. Duplicate rows are preserved. Rows with a
    null id are linked too, and a group with only null ids has a null ``component_id``. Other
    columns are ignored, and empty input returns no rows.
    """
    rows, count = _fingerprint_documents(docs, shingle_words)
    clusters = materialize_narrow(
        _cluster_fingerprints(rows, count, max_distance, "doc_id"), count
    )
    component_ids = clusters.groupBy("group").agg(F.min("least").alias("component_id"))
    joined_df = skewed_join(
        rows, skewed_join(clusters, component_ids, ["group"]), ["fingerprint"]
    )
    return joined_df.select("doc_id", "fingerprint", "component_id")


def drop_near_duplicates(
    docs: DataFrame, shingle_words: int = 3, max_distance: int = 3
) -> DataFrame:
    """Keep exactly one row, with all its columns, from each of the ``near_duplicate_groups``.

    The row with the smallest id is kept, nulls last. Ties are broken by a hash of the text, and
    arbitrarily among rows with the same id and text.
    """
    rows, count = _fingerprint_documents(docs, shingle_words, row_key().alias("row"))
    rank = F.struct(F.col("doc_id").isNull().alias("unnamed"), "row")
    survivors = (
        _cluster_fingerprints(rows, count, max_distance, rank)
        .groupBy("group")
        .agg(F.min("least").row)
    )
    all_keys = survivors.toDF("won", "row").unionByName(
        rows.select("row"), allowMissingColumns=True
    )
    key_counts = all_keys.groupBy("row").agg(
        F.count("won").alias("stays"), F.count("*").alias("votes")
    )
    # A surviving row with no exact duplicates appears twice in the union and needs no handling.
    duplicate_keys = materialize_narrow(
        key_counts.filter("stays = 0 OR votes > 2"), count
    )
    duplicate_key_count, repeated_survivor_count = duplicate_keys.agg(
        F.count("*"), F.sum("stays")
    ).first()

    key_col = unique_column_name(docs, "row")
    keyed_df = docs.withColumn(key_col, row_key())
    join_key = F.col("row").alias(key_col)
    deduplicated_df = lookup_wide(
        keyed_df,
        duplicate_keys.select(join_key),
        key_col,
        "left_anti",
        duplicate_key_count,
    )
    if repeated_survivor_count:
        repeated_survivors = duplicate_keys.filter("stays = 1").select(join_key)
        exact_duplicates = lookup_wide(
            keyed_df, repeated_survivors, key_col, "left_semi", repeated_survivor_count
        )
        deduplicated_df = deduplicated_df.union(
            exact_duplicates.dropDuplicates([key_col])
        )
    return deduplicated_df.drop(key_col)


def simhash_near_dedup(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the hexadecimal fingerprint and near-duplicate group of every document."""
    groups = near_duplicate_groups(read_table(spark, sf_dir, "documents"))
    return groups.withColumn(
        "fingerprint", F.lpad(F.lower(F.hex("fingerprint")), FINGERPRINT_BITS // 4, "0")
    )
