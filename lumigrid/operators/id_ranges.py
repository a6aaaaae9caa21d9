"""Overlap detection, intersection counts and gap detection for ranges of integer ids."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lumigrid.distribution import lookup, task_count
from lumigrid.functions.aggregates import id_bitmap_agg, id_bitmap_bucket
from lumigrid.operators.ordered import with_neighbours
from lumigrid.session import materialize

# Target number of range starts per salt bucket. A block's buckets can be joined by separate tasks.
STARTS_PER_BUCKET = 32


def find_overlapping_ranges(ranges: DataFrame, group_col: str) -> DataFrame:
    """Find pairs of rows in a group whose inclusive ranges ``first_id`` to ``last_id`` overlap.

    Returns each pair once, as the structs ``a`` and ``b``. Input rows must be distinct.

    Two ranges overlap if and only if one starts inside the other. Each range is decomposed into
    maximal aligned blocks of 1, 2, 4, ... ids, and each start is joined to the block of each size
    that contains it. Every match is an overlap, so the cost scales with the output size instead of
    quadratically with the group size. Blocks with many starts are salted, which distributes the
    pairs from many identical ranges across tasks.
    """
    max_span = ranges.agg(
        F.max(F.col("last_id").cast("decimal(20)") - F.col("first_id"))
    ).first()[0]
    max_level = min(int((max_span or 0) + 1).bit_length() - 1, 63)
    row = F.struct("first_id", *(name for name in ranges.columns if name != "first_id"))
    levels = ranges.select(
        "*", F.expr(f"explode(sequence(0, {max_level}))").alias("level")
    )

    # Find the first and last block of each size fully contained in the range. Two contained sibling
    # blocks are covered by the next level, so only an odd first and an even last block are kept.
    offset_mask = "~shiftleft(-1L, level)"
    first = F.expr(
        f"shiftright(first_id, level) + int((first_id & {offset_mask}) != 0)"
    )
    last = F.expr(f"shiftright(last_id, level) - int((~last_id & {offset_mask}) != 0)")
    boundary_blocks = F.array(
        F.when(first % 2 != 0, first), F.when(last % 2 == 0, last)
    )
    blocks = levels.filter(first <= last).select(
        group_col, "level", F.explode(boundary_blocks).alias("block"), row.alias("a")
    )
    starts = levels.select(
        group_col,
        "level",
        F.expr("shiftright(first_id, level)").alias("block"),
        row.alias("b"),
    )
    block_key = [group_col, "level", "block"]
    salt_counts = starts.groupBy(block_key).agg(
        F.ceil(F.count("*") / STARTS_PER_BUCKET).alias("lanes")
    )
    hot_keys = materialize(salt_counts.filter(F.col("lanes") > 1))
    num_salts = F.coalesce("lanes", F.lit(1))
    hot_key_count = hot_keys.count()

    def add_salt(df: DataFrame, salt: Column) -> DataFrame:
        df = lookup(df, hot_keys, block_key, "left", at_most=hot_key_count).withColumn(
            "lane", salt
        )
        return df.drop("lanes").repartition(
            task_count(df.sparkSession), *block_key, "lane"
        )

    blocks = add_salt(
        blocks.dropna(subset="block"), F.explode(F.sequence(F.lit(0), num_salts - 1))
    )
    starts = add_salt(starts, F.pmod(F.xxhash64("b"), num_salts))
    pairs = blocks.join(starts.hint("merge"), [*block_key, "lane"])
    return pairs.filter(F.col("a") < F.col("b")).select("a", "b")


def build_id_bitmaps(df: DataFrame, key_col: str, id_col: str) -> DataFrame:
    """Pack the ids of each key into 64-bit bitmaps, with one row of ``bits`` per ``word``."""
    return df.groupBy(key_col, id_bitmap_bucket(id_col)).agg(
        id_bitmap_agg(id_col).alias("bits")
    )


def count_shared_ids(
    pairs: DataFrame, bitmaps: DataFrame, key_col: str, size: str
) -> DataFrame:
    """Count the ids common to each pair of structs ``a`` and ``b``, as ``shared``.

    The bitmap words of the side with the smaller ``size`` field are looked up in the other side,
    so a key with very many ids is not replicated for every pair it appears in.
    """
    a, b = F.col("a"), F.col("b")
    smaller = F.when(a[size] <= b[size], a[key_col]).otherwise(b[key_col])
    larger = F.when(a[size] <= b[size], b[key_col]).otherwise(a[key_col])
    shared_count = F.bit_count(F.col("bits").bitwiseAND(F.col("other_bits")))
    bitmaps = materialize(bitmaps)
    row_count = bitmaps.count()
    other_bitmaps = bitmaps.toDF("larger", "word", "other_bits")
    return (
        pairs.select(a, b, smaller.alias("smaller"), larger.alias("larger"))
        .transform(
            lookup,
            bitmaps.toDF("smaller", "word", "bits"),
            "smaller",
            at_most=row_count,
        )
        .transform(lookup, other_bitmaps, ["larger", "word"], "left", at_most=row_count)
        .groupBy(a, b)
        .agg(F.sum(F.coalesce(shared_count, F.lit(0))).alias("shared"))
    )


def find_missing_ranges(numbers: DataFrame, group_col: str) -> DataFrame:
    """Return the maximal ranges of integers that are not ``present``, as ``first`` and ``last``.

    ``numbers`` has one row per group and ``number``. Gaps are found between each group's minimum
    and maximum, inclusive, without generating the full sequence.
    """
    number = F.col("number")
    sentinels = numbers.groupBy(group_col).agg(
        F.array(F.min(number) - 1, F.max(number) + 1).alias("ends")
    )
    boundaries = numbers.filter("present").select(group_col, number)
    boundaries = boundaries.union(sentinels.select(group_col, F.explode("ends")))
    return (
        with_neighbours(boundaries, [group_col], "number")
        .filter(F.col("next") > number + 1)
        .select(
            group_col, (number + 1).alias("first"), (F.col("next") - 1).alias("last")
        )
    )
