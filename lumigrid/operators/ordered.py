"""Running totals and lag/lead values for groups that may be too large for one task.

A window partitioned only by the group key would send the whole group to a single task. Instead,
rows are split into range partitions of similar size. Windows run within each partition, and a
summary with one row per partition propagates results across the boundaries. Group keys must not
be null.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lumigrid.session import materialize

_RANGE_COLUMN = "range_no"


def _range_partition(df: DataFrame, order_by: Sequence[Column | str]) -> DataFrame:
    # Range boundaries are sampled, so materialize to keep them stable across repeated reads.
    return materialize(
        df.repartitionByRange(*order_by).withColumn(
            _RANGE_COLUMN, F.spark_partition_id()
        )
    )


def running_total(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[Column | str], value: Column
) -> DataFrame:
    """Add the cumulative sum of ``value``, including the current row, and its total per group.

    The new columns are ``running_total`` and ``group_total``. ``order_by`` must have no ties.
    """
    partitioned = _range_partition(df, [*keys, *order_by])
    group_window = Window.partitionBy(*keys)
    subtotals = partitioned.groupBy(*keys, _RANGE_COLUMN).agg(
        F.sum(value).alias("subtotal")
    )
    offsets = subtotals.select(
        *keys,
        _RANGE_COLUMN,
        (
            F.sum("subtotal").over(group_window.orderBy(_RANGE_COLUMN))
            - F.col("subtotal")
        ).alias("carried"),
        F.sum("subtotal").over(group_window).alias("group_total"),
    )
    local_cumsum = F.sum(value).over(
        Window.partitionBy(*keys, _RANGE_COLUMN).orderBy(*order_by)
    )
    return (
        partitioned.join(offsets, [*keys, _RANGE_COLUMN])
        .withColumn("running_total", F.col("carried") + local_cumsum)
        .drop(_RANGE_COLUMN, "carried")
    )


def with_neighbours(df: DataFrame, keys: Sequence[str], value_col: str) -> DataFrame:
    """Add each value's zero-based rank in its group (``place``) and its ``previous`` and ``next``.

    Values in ``value_col`` must be distinct within a group.
    """
    partitioned = _range_partition(df, [*keys, value_col])
    summary = partitioned.groupBy(*keys, _RANGE_COLUMN).agg(
        F.count("*").alias("size"),
        F.min(value_col).alias("first"),
        F.max(value_col).alias("last"),
    )
    summary_window = Window.partitionBy(*keys).orderBy(_RANGE_COLUMN)
    boundaries = summary.select(
        *keys,
        _RANGE_COLUMN,
        (F.sum("size").over(summary_window) - F.col("size")).alias("place"),
        F.lag("last").over(summary_window).alias("previous"),
        F.lead("first").over(summary_window).alias("next"),
    )
    local_window = Window.partitionBy(*keys, _RANGE_COLUMN).orderBy(value_col)
    neighbours = {
        "place": F.col("place") + F.row_number().over(local_window) - 1,
        "previous": F.coalesce(F.lag(value_col).over(local_window), "previous"),
        "next": F.coalesce(F.lead(value_col).over(local_window), "next"),
    }
    return (
        partitioned.join(boundaries, [*keys, _RANGE_COLUMN])
        .withColumns(neighbours)
        .drop(_RANGE_COLUMN)
    )
