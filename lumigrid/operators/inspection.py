"""Data profiling for output tables: missing values, axes and histograms."""

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lumigrid.functions.binning import Grid
from lumigrid.operators.ordered import with_neighbours


def count_missing_values(table: DataFrame) -> int:
    """Count the null and NaN values in a numeric table."""
    missing_per_row = " + ".join(
        f"int(`{name}` IS NULL OR isnan(`{name}`))" for name in table.columns
    )
    return table.agg(F.sum(F.expr(missing_per_row))).first()[0] or 0


def column_profile(table: DataFrame) -> DataFrame:
    """Return summary statistics for each column of a numeric table, even if the table is empty."""
    values = table.unpivot([], table.columns, "column_name", "value")
    value_or_null = F.when(~F.isnan("value"), F.col("value")).alias("value")
    profile = (
        values.groupBy("column_name", value_or_null)
        .count()
        .groupBy("column_name")
        .agg(
            F.sum("count").alias("row_count"),
            F.sum(F.when(F.col("value").isNull(), F.col("count"))).alias("missing"),
            F.count("value").alias("distinct_values"),
            F.min("value").alias("min_value"),
            F.max("value").alias("max_value"),
        )
    )
    column_names = table.sparkSession.tvf.explode(F.lit(table.columns)).toDF(
        "column_name"
    )
    count_cols = ["row_count", "missing", "distinct_values"]
    return column_names.join(profile, "column_name", "left").fillna(0, count_cols)


def distinct_axis_values(
    table: DataFrame, keys: Sequence[str], axes: Sequence[str]
) -> DataFrame:
    """Return the distinct finite coordinates as rows of ``keys``, ``axis`` and ``centre``."""
    values = table.unpivot(list(keys), list(axes), "axis", "centre")
    return values.filter(F.abs("centre") < math.inf).distinct()


def bin_edges(centres: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Number the distinct bin centres of each key and compute edges at their midpoints.

    The outermost bins are symmetric about their centres. A key with one centre has null edges.
    """
    centre = F.col("centre")
    low_edge = (F.col("previous") + centre) / 2
    high_edge = (centre + F.col("next")) / 2
    return with_neighbours(centres, keys, "centre").select(
        *keys,
        F.col("place").cast("int").alias("bin_no"),
        centre,
        F.coalesce(low_edge, centre - (high_edge - centre)).alias("low_edge"),
        F.coalesce(high_edge, centre + (centre - low_edge)).alias("high_edge"),
    )


def weighted_histogram2d(
    table: DataFrame, keys: Sequence[str], grid: Grid, weight_cols: Sequence[str]
) -> DataFrame:
    """Sum the weight columns per key and ``cell`` of ``grid``, binning rows by ``x`` and ``y``.

    Bins follow the histogram convention, unlike light table bins: they are left-closed, and the
    last is closed on both sides.
    """
    binned = table.filter(grid.contains())
    for name, axis in grid.axes.items():
        bin_col = f"{name}_bin"
        on_next_edge = (F.col(name) == axis.low_edge(f"{bin_col} + 1")) & (
            F.col(name) < axis.high
        )
        binned = binned.withColumn(bin_col, axis.index(name))
        binned = binned.withColumn(bin_col, F.col(bin_col) + on_next_edge.cast("long"))
    cell = F.expr(f"x_bin * {grid.y.bins} + y_bin AS cell")
    return binned.groupBy(*keys, cell).agg(
        *(F.sum(name).alias(name) for name in weight_cols)
    )


def shared_bin_histograms(
    old: DataFrame, new: DataFrame, key: str, bins: int
) -> DataFrame:
    """Compute old and new densities of ``value`` on equal-width bins spanning the old range.

    Bins are left-closed, and the last is closed on both sides. Keys whose old values are all equal
    have a zero-width range and are omitted.
    """
    value = F.col("value")
    low = F.col("low")
    high = F.col("high")
    ranges = old.groupBy(key).agg(F.min(value).alias("low"), F.max(value).alias("high"))
    ranges = ranges.filter(low < high)
    width = (high - low) / bins

    nearest_edge = F.rint(F.try_divide(value - low, width))
    bin_index = nearest_edge - (value < low + nearest_edge * width).cast("int")
    combined = old.select(key, value, F.lit(True).alias("is_old")).union(
        new.select(key, value, F.lit(False))
    )
    counts = (
        combined.join(ranges, key)
        .filter(value.between(low, high))
        .groupBy(key, F.least(bin_index, F.lit(bins - 1)).cast("int").alias("bin_no"))
        .agg(
            F.count_if("is_old").alias("old"), F.count_if(~F.col("is_old")).alias("new")
        )
    )

    def density(version: str) -> Column:
        total = F.sum(version).over(Window.partitionBy(key))
        return F.try_divide(F.col(version), total * width).alias(f"{version}_density")

    return (
        ranges.withColumn("bin_no", F.explode(F.sequence(F.lit(0), F.lit(bins - 1))))
        .join(counts, [key, "bin_no"], "left")
        .fillna(0, ["old", "new"])
        .withColumn("low_edge", low + F.col("bin_no") * width)
        .select(key, "bin_no", "low_edge", density("old"), density("new"))
    )
