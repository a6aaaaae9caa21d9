"""Partial aggregates ``n``, ``sum_q`` and ``sum_q2``, mergeable in any order and grouping."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lumigrid.functions.numeric import finite_or_zero, relative_std_percent

MOMENT_COLUMNS = ["n", "sum_q", "sum_q2"]

# A percent spread below this threshold is floating-point error on a variance of 0.
SPREAD_NOISE_FLOOR = 0.001


def partial_moments(samples: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Compute the count, sum and sum of squares of the samples for each key."""
    light, copies = F.col("light"), F.col("copies")
    return samples.groupBy(*keys).agg(
        F.sum(copies).alias("n"),
        F.sum(copies * light).alias("sum_q"),
        F.sum(copies * light * light).alias("sum_q2"),
    )


def merge_moments(partials: DataFrame, keys: Sequence[Column | str]) -> DataFrame:
    """Merge partial aggregates. A null or non-finite sum adds 0, but its ``n`` still counts.

    Omitting an axis from ``keys`` aggregates over it, weighting each slice by its count.
    """
    return partials.groupBy(*keys).agg(
        F.sum("n").alias("n"),
        F.sum(finite_or_zero("sum_q")).alias("sum_q"),
        F.sum(finite_or_zero("sum_q2")).alias("sum_q2"),
    )


def mean_light() -> Column:
    """Return ``sum_q / n``, or null if ``n`` is not positive."""
    return F.when(F.col("n") > 0, F.try_divide("sum_q", "n")).alias("mean_light")


def finalize_moments(moments: DataFrame) -> DataFrame:
    """Add ``mean_light`` and ``spread`` (relative population std in percent, 0 if undefined)."""
    mean = F.col("mean_light")
    variance = F.greatest(F.try_divide("sum_q2", "n") - mean * mean, F.lit(0.0))
    spread = relative_std_percent(F.sqrt(variance), mean)
    return moments.select("*", mean_light()).withColumn(
        "spread", F.when(spread >= SPREAD_NOISE_FLOOR, spread).otherwise(0.0)
    )


def populated_cells(moments: DataFrame) -> DataFrame:
    """Filter to cells with a positive event count and positive total light."""
    return moments.filter((F.col("n") > 0) & (F.col("sum_q") > 0))


def current_batches(batches: DataFrame) -> DataFrame:
    """Return the latest batch for each task, which supersedes its earlier batches."""
    newest_first = Window.partitionBy("task_id").orderBy(
        F.desc("written_at"), F.desc("batch_id")
    )
    ranked = batches.withColumn("place", F.row_number().over(newest_first))
    return ranked.filter(F.col("place") == 1).drop("place")
