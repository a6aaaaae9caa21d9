"""Join and partitioning helpers: size-checked broadcasts, skewed keys and CPU-heavy stages."""

import uuid
from collections.abc import Callable, Sequence
from itertools import pairwise

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import (
    ArrayType,
    BinaryType,
    DataType,
    MapType,
    StringType,
    StructType,
)

from lumigrid.session import materialize

# In-memory size limit for a broadcast table, and the equivalent count of narrow numeric rows.
MAX_BROADCAST_BYTES = 64 << 20
MAX_BROADCAST_ROWS = 500_000
# Approximate hash table overhead per row, excluding the row and its key.
_ENTRY_BYTES = 80
# A Bloom filter uses one 64-bit word for every few ids, capped so that it can be broadcast.
MAX_FILTER_WORDS = 1_600_000
_IDS_PER_WORD = 4
# Above this many ids, the filter's false positive rate exceeds 50%.
MAX_FILTERED_IDS = 32 * MAX_FILTER_WORDS

SHUFFLE_PARTITIONS = "spark.sql.shuffle.partitions"


def is_broadcastable(row_count: int) -> bool:
    """Return whether this many narrow numeric rows are within the broadcast limit."""
    return row_count <= MAX_BROADCAST_ROWS


def _estimate_value_bytes(value: Column, kind: DataType) -> Column | int:
    """Estimate a value's in-memory size in bytes, as a plain int for fixed-width types."""
    if isinstance(kind, StringType | BinaryType):
        return 16 + F.coalesce(F.octet_length(value), F.lit(0)).cast("long")
    if isinstance(kind, StructType):
        return 16 + sum(
            _estimate_value_bytes(value[field.name], field.dataType) for field in kind
        )
    if isinstance(kind, MapType):
        key_bytes = _estimate_value_bytes(F.map_keys(value), ArrayType(kind.keyType))
        return key_bytes + _estimate_value_bytes(
            F.map_values(value), ArrayType(kind.valueType)
        )
    if isinstance(kind, ArrayType):
        zero = F.lit(0).cast("long")
        element_bytes = F.aggregate(
            value, zero, lambda acc, x: acc + _estimate_value_bytes(x, kind.elementType)
        )
        return 24 + F.coalesce(element_bytes, zero)
    return 8


def fits_broadcast(
    table: DataFrame, keys: Sequence[str], at_most: int | None = None
) -> bool:
    """Return whether a hash table of these rows fits within ``MAX_BROADCAST_BYTES``.

    ``at_most`` is a known upper bound on the row count, which avoids counting the rows. Strings
    and arrays are always measured, since a single value can be arbitrarily large.
    """
    if at_most is not None and not is_broadcastable(at_most):
        return False
    sizes = {
        f.name: _estimate_value_bytes(F.col(f"`{f.name}`"), f.dataType)
        for f in table.schema
    }
    row_bytes = _ENTRY_BYTES + sum(sizes.values()) + sum(sizes[key] for key in keys)
    if at_most is not None and isinstance(row_bytes, int):
        return at_most * row_bytes <= MAX_BROADCAST_BYTES
    row_count, total_bytes = table.agg(F.count("*"), F.sum(F.lit(row_bytes))).first()
    return is_broadcastable(row_count) and (total_bytes or 0) <= MAX_BROADCAST_BYTES


def _prune_join_columns(table: DataFrame, keys: Sequence[str], how: str) -> DataFrame:
    return table.select(*keys) if how in ("left_semi", "left_anti") else table


def lookup(
    rows: DataFrame,
    table: DataFrame,
    on: str | Sequence[str],
    how: str = "inner",
    at_most: int | None = None,
) -> DataFrame:
    """Join rows to a lookup table, broadcasting it if it fits and otherwise via ``skewed_join``."""
    keys = [on] if isinstance(on, str) else list(on)
    table = _prune_join_columns(table, keys, how)
    if fits_broadcast(table, keys, at_most):
        return rows.join(F.broadcast(table), keys, how)
    return skewed_join(rows, table, keys, how)


def lookup_wide(
    rows: DataFrame,
    table: DataFrame,
    key: str,
    how: str = "inner",
    at_most: int | None = None,
) -> DataFrame:
    """Like ``lookup``, for wide rows that cost more to shuffle than to scan twice.

    If the table is too large to broadcast, a Bloom filter on its join keys prefilters the rows so
    that only candidate matches are shuffled. ``how`` is inner, left, left_semi or left_anti.
    """
    table = _prune_join_columns(table, [key], how)
    if fits_broadcast(table, [key], at_most):
        return rows.join(F.broadcast(table), key, how)
    table = materialize(table)
    if (row_count := table.count()) > MAX_FILTERED_IDS:
        return skewed_join(rows, table, [key], how)
    keys_df = table.select(F.col(key).cast(dict(rows.dtypes)[key]).alias(key))
    bloom_filter = build_bloom_filter(keys_df, key, row_count)
    joined_df = skewed_join(bloom_filter(rows), table, [key], how)
    if how in ("inner", "left_semi"):
        return joined_df
    return joined_df.unionByName(
        bloom_filter(rows, "left_anti"), allowMissingColumns=True
    )


def skewed_join(
    left: DataFrame, right: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Run a shuffle join that tolerates arbitrarily skewed join keys.

    Adaptive query execution (AQE) splits a skewed partition across tasks, but only if both sides
    come directly from a shuffle and no downstream step relies on the join's partitioning. Adding a
    hash of the keys to the join condition, then dropping it, guarantees both.
    """
    dtypes = dict(left.dtypes)
    hash_name = f"key_hash_{uuid.uuid4().hex[:8]}"
    key_hash = {hash_name: F.xxhash64(*(F.col(key).cast(dtypes[key]) for key in keys))}
    right = right.withColumns(key_hash).hint("merge")
    return (
        left.withColumns(key_hash).join(right, [*key_hash, *keys], how).drop(*key_hash)
    )


def build_bloom_filter(
    ids: DataFrame, name: str, count: int
) -> Callable[..., DataFrame]:
    """Build a Bloom filter over ``count`` ids that are too many to broadcast directly.

    The returned function filters rows without a shuffle, keeping every row whose column ``name``
    is among the ids. The false positive rate is under 1% up to 6 million ids and grows beyond that.
    Call it with "left_anti" to get the rejected rows instead.
    """
    num_words = min(count // _IDS_PER_WORD + 1, MAX_FILTER_WORDS)
    word_index = F.pmod(F.hash(name), F.lit(num_words))
    bit_positions = (
        f"shiftright(xxhash64(`{name}`), {shift}) & 63" for shift in (0, 6, 12, 18)
    )
    mask = F.expr(
        " | ".join(f"shiftleft(1L, int({position}))" for position in bit_positions)
    )
    word_col, bits_col = (
        f"bloom_{part}_{uuid.uuid4().hex[:8]}" for part in ("word", "bits")
    )
    bloom_df = materialize(
        ids.groupBy(word_index).agg(F.bit_or(mask)).toDF(word_col, bits_col)
    )
    might_contain = (word_index == F.col(word_col)) & (
        F.col(bits_col).bitwiseAND(mask) == mask
    )
    return lambda rows, how="left_semi": rows.join(
        F.broadcast(bloom_df), might_contain, how
    )


def task_count(spark: SparkSession) -> int:
    """Return the partition count for a stage that is CPU-heavy relative to its input size.

    AQE sizes partitions by bytes and would give such a stage too few tasks. This uses one partition
    per core, or the session's shuffle partition count if that is explicitly set and greater.
    """
    shuffle_partitions = int(spark.conf.get(SHUFFLE_PARTITIONS, "1"))
    return max(shuffle_partitions, spark.sparkContext.defaultParallelism)


def spread(rows: DataFrame, *keys: str) -> DataFrame:
    """Repartition rows across all cores by ``keys``, even if already partitioned by them."""
    return rows.repartition(task_count(rows.sparkSession), F.xxhash64(*keys))


def split_by_id_range(rows: DataFrame, name: str, parts: int) -> list[DataFrame]:
    """Split rows into at most ``parts`` ascending id ranges with similar row counts."""
    if parts <= 1:
        return [rows]
    quantiles = [i / parts for i in range(1, parts)]
    bounds = sorted(
        set(rows.agg(F.percentile_approx(name, quantiles)).first()[0] or [])
    )
    if not bounds:
        return [rows]
    key = F.col(name)
    inner_ranges = [(key > low) & (key <= high) for low, high in pairwise(bounds)]
    return [
        rows.filter(in_range)
        for in_range in (key <= bounds[0], *inner_ranges, key > bounds[-1])
    ]
