"""Mergeable summary statistics with numerically stable variance.

``sum_q2 / n - mean^2`` loses all precision when the standard deviation is below 1e-8 of the mean.
Each summary therefore stores ``sum_d2``, the sum of squared deviations from its own mean, alongside
the raw sums. Partial summaries are merged by adding their ``sum_d2`` to the weighted squared
deviations of their means (Chan, Golub and LeVeque, 1983).
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lumigrid.distribution import lookup
from lumigrid.functions.aggregates import sum_squared_deviations
from lumigrid.functions.numeric import relative_std_percent
from lumigrid.operators.moments import MOMENT_COLUMNS, mean_light

# A relative standard deviation (in percent) below this is rounding error and is treated as zero.
SPREAD_TOLERANCE = 1e-9


def summarise(samples: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Compute ``n``, ``sum_q``, ``sum_q2`` and ``sum_d2`` of the light per key and photon count.

    Charges are integers, so they are summed first and only then divided by the photon count.
    """
    photons = F.col("nphotons").cast("double")
    charge = F.col("charge")
    weight = F.col("copies")
    grouped = samples.withColumn("charge", charge.cast("double")).groupBy(
        *keys, "nphotons"
    )
    return grouped.agg(
        F.sum(weight).alias("n"),
        (F.sum(weight * charge) / photons).alias("sum_q"),
        (F.sum(weight * charge * charge) / photons**2).alias("sum_q2"),
        (sum_squared_deviations("charge", "copies") / photons**2).alias("sum_d2"),
    ).drop("nphotons")


def merge_summaries(
    partials: DataFrame, keys: Sequence[str], at_most: int | None = None
) -> DataFrame:
    """Merge partial summaries into one per key. The result can be merged again.

    ``at_most`` is an upper bound on the number of keys. ``part_count`` is the number of partials,
    and ``sum_d2`` is the total of the ``within`` and ``between`` sums of squares. The input is read
    twice: once for the pooled mean, and once for each partial's small deviation from it.
    """
    n = F.col("n")
    pooled_means = partials.groupBy(*keys).agg(
        (F.sum("sum_q") / F.sum(n)).alias("centre")
    )
    delta = F.col("sum_q") / n - F.col("centre")
    # The second term corrects the first for rounding error in the pooled mean.
    between_ss = F.sum(n * delta * delta) - F.sum(n * delta) ** 2 / F.sum(n)
    grouped = lookup(partials, pooled_means, keys, at_most=at_most).groupBy(*keys)
    return grouped.agg(
        *(F.sum(name).alias(name) for name in MOMENT_COLUMNS),
        F.count("*").alias("part_count"),
        F.sum("sum_d2").alias("within"),
        F.greatest(between_ss, F.lit(0.0)).alias("between"),
    ).withColumn("sum_d2", F.col("within") + F.col("between"))


def percent_spread(sum_sq_col: str = "sum_d2", ddof: int = 0) -> Column:
    """Return ``sqrt(sum_sq_col / (n - ddof))`` as a percentage of the mean, or null if undefined."""
    relative_std = relative_std_percent(
        F.sqrt(F.try_divide(sum_sq_col, F.col("n") - ddof)), mean_light()
    )
    return F.when(F.abs(relative_std) < SPREAD_TOLERANCE, 0.0).otherwise(relative_std)
