"""Per-cell statistics and reshaping between long and wide formats.

A *samples* table has a ``light`` value and a frequency weight ``copies``, which is the number of
particles the event has in the cell. The value is counted once per particle.
"""

from collections.abc import Mapping, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import LongType

from lumigrid.functions.aggregates import weighted_mean, weighted_stddev
from lumigrid.functions.binning import Grid
from lumigrid.functions.numeric import is_finite, relative_std_percent, row_sum
from lumigrid.settings import Detector

SENSOR_CELL_KEYS = ["sensor_id", "cell"]


def cell_statistics(
    samples: DataFrame, keys: Sequence[str] = SENSOR_CELL_KEYS
) -> DataFrame:
    """Compute ``n``, ``mean_light``, ``std_light`` (ddof=1) and percent ``spread`` per key."""
    statistics = samples.groupBy(*keys).agg(
        F.sum("copies").alias("n"),
        weighted_mean("light", "copies").alias("mean_light"),
        weighted_stddev("light", "copies").alias("std_light"),
    )
    return statistics.withColumn(
        "spread", relative_std_percent(F.col("std_light"), F.col("mean_light"))
    )


def _gcd(charge: pa.Array, nphotons: pa.Array) -> pa.Array:
    return pa.array(np.gcd(charge.to_numpy(), nphotons.to_numpy()))


def count_distinct_per_cell(
    samples: DataFrame, keys: Sequence[str] = SENSOR_CELL_KEYS
) -> DataFrame:
    """Compute ``n`` and the number of ``distinct_values`` per key.

    Values are compared as fractions ``charge / nphotons`` in lowest terms, so rounding never merges
    distinct values. Identical pairs are pre-aggregated, so only distinct pairs are reduced.
    """
    gcd = F.arrow_udf(_gcd, LongType())("charge", "nphotons")
    return (
        samples.groupBy(*keys, "charge", "nphotons")
        .agg(F.sum("copies").alias("copies"))
        .withColumn("factor", gcd)
        .groupBy(*keys, F.expr("charge div factor"), F.expr("nphotons div factor"))
        .agg(F.sum("copies").alias("copies"))
        .groupBy(*keys)
        .agg(F.sum("copies").alias("n"), F.count("*").alias("distinct_values"))
    )


def densify(cells: DataFrame, grid: Grid, groups: DataFrame | None = None) -> DataFrame:
    """Add a null-filled row for each missing grid cell, per row of ``groups`` if given."""
    if groups is None:
        all_cells = cells.sparkSession.range(grid.size).toDF("cell")
    else:
        all_cells = groups.withColumn(
            "cell", F.explode(F.expr(f"sequence(0L, {grid.size - 1}L)"))
        )
    return all_cells.join(cells, all_cells.columns, "left")


def with_centres(cells: DataFrame, grid: Grid) -> DataFrame:
    """Replace the ``cell`` column with the cell's centre coordinates, preserving column order."""
    cell_idx = cells.columns.index("cell")
    return cells.select(
        *cells.columns[:cell_idx], *grid.centres(), *cells.columns[cell_idx + 1 :]
    )


def sensor_columns(detector: Detector) -> dict[int, str]:
    """Map each PMT id to its column name in a wide table."""
    return {i: f"{detector.sensor_prefix}_{i}" for i in detector.pmt_ids}


def pivot(
    df: DataFrame, index: Sequence[str], key: str, value: str, names: Mapping[int, str]
) -> DataFrame:
    """Pivot to one row per ``index`` with a non-null value and one column per key in ``names``.

    The input must have at most one row per index and key, so a single aggregation is enough.
    """
    agg_exprs = [
        f"max(if(`{key}` = {i:d}, `{value}`, NULL)) AS `{name}`"
        for i, name in names.items()
    ]
    valid_df = df.filter(
        f"`{value}` IS NOT NULL AND `{key}` IN ({', '.join(map(str, names))})"
    )
    wide_df = valid_df.groupBy(*index).agg(
        F.expr(f"struct({', '.join(agg_exprs)}) AS picks")
    )
    return wide_df.select(*index, "picks.*")


def pivot_sensors(
    cells: DataFrame, index: Sequence[str], value: str, detector: Detector
) -> DataFrame:
    """Pivot to a wide table with one column per PMT, including PMTs with no response."""
    return pivot(cells, index, "sensor_id", value, sensor_columns(detector))


def with_pmt_total(wide_df: DataFrame, detector: Detector) -> DataFrame:
    """Add the sum of the PMT columns. For an error table, this is not a propagated uncertainty."""
    total = row_sum(list(sensor_columns(detector).values()))
    return wide_df.withColumn(f"{detector.sensor_prefix}_total", total)


def unpivot(
    wide_df: DataFrame,
    index: Sequence[str],
    key: str,
    value: str,
    names: Mapping[int, str],
) -> DataFrame:
    """Reverse ``pivot``, returning one row per finite value in the named columns."""
    stack_args = ", ".join(f"{i:d}L, `{name}`" for i, name in names.items())
    long_df = wide_df.select(
        *index, F.expr(f"stack({len(names)}, {stack_args})").alias(key, value)
    )
    return long_df.filter(is_finite(value))
