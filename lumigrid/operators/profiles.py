"""Least-squares fitting of the profile ``peak / (1 + (distance / width)^2)^1.5``.

The profile and its square can be expanded as power series in the squared distance. Within a thin
ring, a few terms are accurate almost to machine precision, so a few power sums per ring summarize
all its pairs for any width. The whole search therefore needs only one aggregation, regardless of
the number of pairs.
"""

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

_EXPONENT = -1.5
_SERIES_TERMS = 7
_RINGS_PER_MIN_WIDTH = 16
# Points per grid search pass. The first covers all widths; the rest each narrow the interval 8x.
_SCAN_POINTS = (129, 17, 17, 17, 17, 17, 17, 17)


def fit_profile(
    pairs: DataFrame, responses: DataFrame, key: str, width_bounds: tuple[float, float]
) -> DataFrame:
    """Fit each integer ``key``, returning ``pair_count``, ``peak``, ``width`` and ``rmse``.

    ``pairs`` must have a bounded ``distance``. ``responses`` is the subset of those pairs that have
    a ``value``; the rest count as 0, which needs no join. The peak is non-negative, and the width
    is constrained to ``width_bounds``.
    """
    ring_width = width_bounds[0] / _RINGS_PER_MIN_WIDTH
    distance = F.col("distance")
    value = F.col("value")

    def power_sums(factor: str) -> Column:
        products = (" * ".join([factor] + ["excess"] * k) for k in range(_SERIES_TERMS))
        return F.array(*(F.expr(f"sum({product})") for product in products))

    rings = (
        pairs.selectExpr(key, "distance", "1 AS pair", "0d AS value")
        .union(responses.selectExpr(key, "distance", "0", "value"))
        .withColumn("middle", F.pow(F.rint(distance / ring_width) * ring_width, 2))
        .withColumn("excess", distance * distance - F.col("middle"))
        .groupBy(key, "middle")
        .agg(
            F.sum("pair").alias("pair_count"),
            F.sum(value * value).alias("squares"),
            power_sums("double(pair)").alias("plain"),
            power_sums("value").alias("valued"),
        )
    )

    def fit_group(group: pd.DataFrame) -> pd.DataFrame:
        return pd.DataFrame(
            [{key: group[key].iloc[0], **_find_best_fit(group, width_bounds)}]
        )

    schema = f"{key} int, pair_count long, peak double, width double, rmse double"
    return rings.groupBy(key).applyInPandas(fit_group, schema)


def _series_sum(
    radii_sq: np.ndarray, power_sums: np.ndarray, widths: np.ndarray, exponent: float
) -> np.ndarray:
    """Sum ``(1 + distance^2 / width^2)^exponent`` over all pairs, for each of ``widths``."""
    base = widths[:, None] ** 2 + radii_sq
    term = (base / widths[:, None] ** 2) ** exponent
    total = np.zeros(len(widths))
    for k in range(_SERIES_TERMS):
        total += term @ power_sums[:, k]
        term = term * (exponent - k) / ((k + 1) * base)
    return total


def _find_best_fit(
    rings: pd.DataFrame, width_bounds: tuple[float, float]
) -> dict[str, float]:
    """Run a coarse-to-fine grid search over widths, solving for each peak in closed form."""
    radii_sq = rings.middle.to_numpy()
    unweighted_sums = np.stack(rings.plain)
    weighted_sums = np.stack(rings.valued)
    low, high = width_bounds
    for num_points in _SCAN_POINTS:
        widths = np.clip(np.geomspace(low, high, num_points), *width_bounds)
        dot_products = _series_sum(radii_sq, weighted_sums, widths, _EXPONENT)
        peaks = np.maximum(dot_products, 0) / _series_sum(
            radii_sq, unweighted_sums, widths, 2 * _EXPONENT
        )
        best_idx = np.argmax(peaks * dot_products)
        low = widths[max(best_idx - 1, 0)]
        high = widths[min(best_idx + 1, num_points - 1)]
    pair_count = rings.pair_count.sum()
    squared_error = max(
        rings.squares.sum() - peaks[best_idx] * dot_products[best_idx], 0.0
    )
    return {
        "pair_count": pair_count,
        "peak": peaks[best_idx],
        "width": widths[best_idx],
        "rmse": np.sqrt(squared_error / pair_count),
    }
