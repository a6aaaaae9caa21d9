"""Sigma clipping: iteratively remove outliers from each group until convergence."""

from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lumigrid.distribution import lookup
from lumigrid.functions.aggregates import weighted_mean, weighted_stddev
from lumigrid.session import materialize

# Groups with more distinct values than this are never collected into a single task.
MAX_GATHERED_VALUES = 20_000

# Keep values exactly on the threshold, even if floating-point error puts them slightly beyond it.
_ROUNDING_MARGIN = 1 + 1e-12
_RESULT_COLUMNS = ["n", "kept_n", "mean_light", "rounds"]


def sigma_clip(samples: DataFrame, keys: Sequence[str], sigmas: float) -> DataFrame:
    """Sigma-clip each group and return its ``n``, ``kept_n``, ``mean_light`` and ``rounds``.

    ``n`` is the count before clipping, ``kept_n`` and ``mean_light`` describe the remaining values,
    and ``rounds`` is the number of iterations that removed any.

    Equal values are pre-aggregated. Charges are integers, so even a dense cell usually reduces to a
    short list that a single task clips to convergence. Larger groups stay distributed and need one
    aggregation per iteration.
    """
    if sigmas < 1:
        raise ValueError("a limit below one standard deviation could drop every value")
    keys, threshold = list(keys), sigmas * _ROUNDING_MARGIN
    values = materialize(
        samples.groupBy(*keys, "light").agg(F.sum("copies").alias("copies"))
    )
    large_groups = (
        values.groupBy(keys).count().filter(F.col("count") > MAX_GATHERED_VALUES)
    )
    large_groups = materialize(large_groups)
    if large_groups.isEmpty():
        return _clip_collected(values, keys, threshold)
    small_df, large_df = (
        lookup(values, large_groups, keys, how) for how in ("left_anti", "left_semi")
    )
    return _clip_collected(small_df, keys, threshold).union(
        _clip_iteratively(materialize(large_df), keys, threshold)
    )


def _clip_collected(values: DataFrame, keys: list[str], threshold: float) -> DataFrame:
    @F.arrow_udf("n long, kept_n long, mean_light double, rounds int")
    def clip(groups: pa.Array) -> pa.Array:
        light, copies = (field.to_numpy() for field in groups.flatten().flatten())
        results = _clip_lists(
            groups.value_lengths().to_numpy(), light, copies, threshold
        )
        return pa.StructArray.from_arrays(results, _RESULT_COLUMNS)

    collected = values.groupBy(keys).agg(
        F.collect_list(F.struct("light", "copies")).alias("values")
    )
    return collected.select(*keys, clip("values").alias("clipped")).select(
        *keys, "clipped.*"
    )


def _clip_lists(
    lengths: np.ndarray, light: np.ndarray, copies: np.ndarray, threshold: float
) -> list[np.ndarray]:
    """Sigma-clip many lists at once, stored contiguously in ``light`` and ``copies``."""
    starts = np.cumsum(lengths) - lengths
    weights = copies.copy()
    rounds = np.zeros(len(lengths), dtype=np.int32)
    while True:
        count = np.add.reduceat(weights, starts)
        mean = np.add.reduceat(weights * light, starts) / count
        deviation = light - np.repeat(mean, lengths)
        std = np.sqrt(
            np.add.reduceat(weights * deviation**2, starts) / np.maximum(count - 1, 1)
        )
        is_outlier = (weights > 0) & (
            np.abs(deviation) > threshold * np.repeat(std, lengths)
        )
        if not is_outlier.any():
            return [np.add.reduceat(copies, starts), count, mean, rounds]
        rounds += np.logical_or.reduceat(is_outlier, starts)
        weights[is_outlier] = 0


def _clip_iteratively(
    values: DataFrame, keys: list[str], threshold: float
) -> DataFrame:
    """Iteratively tighten each group's clipping bounds, materializing only the per-group state."""
    light, copies = F.col("light"), F.col("copies")
    mean = weighted_mean("light", "copies")
    max_deviation = threshold * F.nullif(weighted_stddev("light", "copies"), F.lit(0.0))
    low = F.greatest(F.min(light), mean - max_deviation)
    high = F.least(F.max(light), mean + max_deviation)
    bounds_aggs = [
        F.sum(copies).alias("kept_n"),
        mean.alias("mean_light"),
        low.alias("low"),
        high.alias("high"),
        ((low > F.min(light)) | (high < F.max(light))).alias("drops"),
    ]
    initial_bounds = values.groupBy(keys).agg(F.sum(copies).alias("n"), *bounds_aggs)
    bounds = materialize(initial_bounds.withColumn("rounds", F.lit(0)))
    group_count = bounds.count()
    while not bounds.filter("drops").isEmpty():
        rounds = (F.col("rounds") + F.col("drops").cast("int")).alias("rounds")
        bounds = materialize(
            lookup(values, bounds, keys, at_most=group_count)
            .filter(light.between(F.col("low"), F.col("high")))
            .groupBy(*keys, "n", rounds)
            .agg(*bounds_aggs)
        )
    return bounds.select(*keys, *_RESULT_COLUMNS)
