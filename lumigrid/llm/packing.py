"""Bin packing of document pieces into training sequences, with a bound on the optimality gap.

Pieces are hashed into partitions of bounded size, and each is packed with best-fit decreasing. The
number of sequences in a partition is compared with a lower bound from dual feasible functions. In
partitions that exceed their bound, sequences with spare capacity are reshuffled and repacked.
"""

import math
from collections import defaultdict
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lumigrid.distribution import spread
from lumigrid.llm.corpus import read_table, small_arrow_batches, unique_column_name
from lumigrid.llm.tokens import tokenize_documents
from lumigrid.llm.words import sizes_to_offsets, run_start_mask
from lumigrid.session import materialize

SEQUENCE_TOKENS = 2048
PLACEMENT_SCHEMA = (
    "item long, length long, sequence_id long, offset long, has_room boolean, gap long"
)

# Orders of the Fekete-Schepers dual feasible functions evaluated for the lower bound.
ROUNDING_ORDERS = range(1, 11)


def best_fit_decreasing(lengths: np.ndarray, capacity: int) -> np.ndarray:
    """Return each item's bin index, placing items longest first into the fullest bin that fits."""
    order = np.argsort(-lengths, kind="stable")
    bins_by_free_space = defaultdict(list)
    assignments = []
    bin_count = 0
    # Bitmask in which bit r is set while some bin has a remaining capacity of exactly r.
    free_space_mask = 0
    for length in lengths[order].tolist():
        if fit_mask := free_space_mask >> length:
            free_space = length + (fit_mask & -fit_mask).bit_length() - 1
            bin_id = bins_by_free_space[free_space].pop()
            if not bins_by_free_space[free_space]:
                free_space_mask ^= 1 << free_space
        else:
            free_space = capacity
            bin_id = bin_count
            bin_count = bin_count + 1
        assignments.append(bin_id)
        bins_by_free_space[free_space - length].append(bin_id)
        free_space_mask |= 1 << free_space - length
    bins = np.empty(len(lengths), np.int64)
    bins[order] = assignments
    return bins


def bin_count_lower_bound(
    lengths: np.ndarray, counts: np.ndarray, capacity: int
) -> int:
    """Return a lower bound on the bins needed to pack ``counts`` items of the given ``lengths``.

    A dual feasible function maps lengths so that items that fit in one bin still fit, which makes
    the mapped total a lower bound. This drops items below a cut-off and counts items above
    ``capacity`` minus the cut-off as full bins (Martello and Toth), both with and without
    subsequent rounding (Fekete and Schepers). Every cut-off up to half the capacity is evaluated
    using prefix sums, so ``lengths`` must be sorted in ascending order.
    """
    cut_offs = np.arange(capacity // 2 + 1)
    medium_start = np.searchsorted(lengths, cut_offs)
    large_start = np.searchsorted(lengths, capacity - cut_offs, "right")
    full_bins = counts.sum() - sizes_to_offsets(counts)[large_start]

    def compute_bound(mapped_lengths: np.ndarray, bin_size: int) -> int:
        cumsum = sizes_to_offsets(mapped_lengths * counts)
        return int(
            (full_bins - (cumsum[medium_start] - cumsum[large_start]) // bin_size).max()
        )

    def round_lengths(order: int) -> np.ndarray:
        quotient, remainder = np.divmod(lengths * (order + 1), capacity)
        return np.where(remainder == 0, lengths * order, quotient * capacity)

    bounds = (
        compute_bound(round_lengths(order), order * capacity)
        for order in ROUNDING_ORDERS
    )
    return max(compute_bound(lengths, capacity), *bounds)


def _pack_partition(rows: pa.Table, capacity: int) -> pa.Table:
    """Repack a partition of whole sequences, keeping the current packing if it uses fewer bins."""
    rows = rows.sort_by("item")
    items = rows["item"].to_numpy()
    lengths = rows["length"].to_numpy()
    current_bins = np.unique(rows["sequence_id"].to_numpy(), return_inverse=True)[1]
    bins = min(best_fit_decreasing(lengths, capacity), current_bins, key=np.max)
    lower_bound = bin_count_lower_bound(
        *np.unique(lengths, return_counts=True), capacity
    )

    order = np.argsort(bins, kind="stable")
    items = items[order]
    lengths = lengths[order]
    bins = bins[order]
    bin_starts = np.flatnonzero(run_start_mask(bins))
    offsets = sizes_to_offsets(lengths)[:-1]
    return pa.table(
        {
            "item": items,
            "length": lengths,
            "sequence_id": items[bin_starts][bins],
            "offset": offsets - offsets[bin_starts][bins],
            "has_room": (np.add.reduceat(lengths, bin_starts) < capacity)[bins],
            "gap": np.full(len(items), len(bin_starts) - lower_bound),
        }
    )


def _repack(
    rows: DataFrame, num_partitions: int, salt: int, capacity: int
) -> DataFrame:
    def pack_partition(partition: pa.Table) -> pa.Table:
        return _pack_partition(partition, capacity)

    part = F.pmod(F.xxhash64("sequence_id", F.lit(salt)), F.lit(num_partitions)).alias(
        "part"
    )
    shuffled = spread(rows.select("item", "length", "sequence_id", part), "part")
    return materialize(
        shuffled.groupBy(F.xxhash64("part")).applyInArrow(
            pack_partition, PLACEMENT_SCHEMA
        )
    )


def pack_pieces(
    pieces: DataFrame,
    capacity: int = SEQUENCE_TOKENS,
    pieces_per_partition: int = 100_000,
    max_repack_rounds: int = 3,
) -> DataFrame:
    """Pack rows by ``length`` into sequences with a total length of at most ``capacity``.

    Adds or replaces three columns: ``sequence_id``; ``offset``, contiguous from 0 within a
    sequence; and ``gap``, the optimality gap, in sequences, of the partition that last packed the
    row. A gap of 0 proves that partition's packing is optimal. Repacking never adds a sequence, and
    stops early when a round saves none. Duplicate rows are packed separately, and empty input gives
    no rows. Raises ``ValueError`` if a length is null or not between 1 and ``capacity``.
    """
    id_col = unique_column_name(pieces, "item")
    length = F.col("length").cast("long")
    with small_arrow_batches(pieces.sparkSession):
        indexed = materialize(
            pieces.withColumn(id_col, F.monotonically_increasing_id())
        )
    n_rows, n_valid = indexed.agg(
        F.count("*"), F.count_if(length.between(1, capacity))
    ).first()
    if n_valid < n_rows:
        raise ValueError(f"{n_rows - n_valid} rows have no length from 1 to {capacity}")

    pending = indexed.select(id_col, length, id_col).toDF(
        "item", "length", "sequence_id"
    )
    needs_repack = (F.col("gap") > 0) & F.col("has_room")
    is_first = F.col("offset") == 0
    completed, n_pending_sequences = [], n_rows
    for iteration in range(max_repack_rounds + 1):
        num_partitions = max(math.ceil(n_rows / pieces_per_partition), 1)
        packed = _repack(pending, num_partitions, iteration, capacity)
        completed.append(packed.filter(~needs_repack))
        pending = packed.filter(needs_repack)
        n_input_sequences = n_pending_sequences
        counts = (
            F.count_if(is_first),
            F.count_if(needs_repack),
            F.count_if(needs_repack & is_first),
        )
        n_output_sequences, n_rows, n_pending_sequences = packed.agg(*counts).first()
        if not n_rows or num_partitions == 1 or n_output_sequences == n_input_sequences:
            break

    new_cols = ["sequence_id", "offset", "gap"]
    placements = reduce(DataFrame.union, completed, pending).select(
        F.col("item").alias(id_col), *new_cols
    )
    return indexed.drop(*new_cols).join(placements, id_col).drop(id_col)


def assemble_sequences(packed: DataFrame) -> DataFrame:
    """Aggregate packed token pieces into each sequence's ``ids``, ``doc_ids`` and ``offsets``."""
    pieces = F.sort_array(F.collect_list(F.struct("offset", "doc_id", "ids")))
    return packed.groupBy("sequence_id").agg(
        F.aggregate(pieces.ids, F.lit(b""), lambda acc, ids: F.concat(acc, ids)).alias(
            "ids"
        ),
        pieces.doc_id.alias("doc_ids"),
        pieces.offset.alias("offsets"),
    )


def build_packing_plan(
    docs: DataFrame, tokenizer_path: str | None = None, capacity: int = SEQUENCE_TOKENS
) -> DataFrame:
    """Tokenize documents and return each piece's placement, replacing its ids with their CRC-32."""
    pieces = tokenize_documents(docs, tokenizer_path, capacity)
    return pack_pieces(
        pieces.withColumn("ids_crc32", F.crc32("ids")).drop("ids"), capacity
    )


def best_fit_packing(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Build the packing plan for the documents table, using sequences of 2048 tokens."""
    return build_packing_plan(read_table(spark, sf_dir, "documents"))
