"""Bootstrap standard errors of means, computed without collecting each group's values."""

import math
from collections.abc import Sequence
from itertools import accumulate

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lumigrid.distribution import lookup, spread
from lumigrid.functions.aggregates import weighted_mean
from lumigrid.operators.cells import cell_statistics
from lumigrid.session import materialize

# Minimum sample size for a meaningful bootstrap error estimate.
MIN_VALUES = 10

# Target number of values per shard. A group's shards can be resampled by separate tasks.
_VALUES_PER_SHARD = 1000


def bootstrap_mean(
    samples: DataFrame, keys: Sequence[str], id_cols: Sequence[str], num_resamples: int
) -> DataFrame:
    """Return ``n``, ``mean_light`` and its bootstrap standard error ``boot_error`` for each key.

    Uses the Poisson bootstrap: each resample includes each value a Poisson-distributed number of
    times, independently of the other values. Draws are derived by hashing a row's ``keys`` and
    ``id_cols``, so they are deterministic across runs and partitionings. A row with multiple
    ``copies`` gets a weight with the same mean and variance as the sum of that many draws.
    """
    keys, copies = list(keys), F.col("copies")
    seed = F.xxhash64(*keys, *id_cols).alias("seed")
    samples = materialize(samples.select(*keys, "light", copies, seed))
    group_stats = materialize(cell_statistics(samples, keys))
    has_min_values = F.col("n") >= MIN_VALUES

    eligible_groups = group_stats.filter(
        has_min_values & (F.col("std_light") > 0)
    ).select(*keys, "n")
    shard = F.pmod("seed", F.ceil(F.col("n") / _VALUES_PER_SHARD))
    sharded = lookup(samples, eligible_groups, keys).withColumn("shard", shard)
    errors = (
        spread(sharded, *keys, "shard")
        .withColumn("resample", F.explode(F.sequence(F.lit(1), F.lit(num_resamples))))
        .withColumn(
            "uniform", F.shiftrightunsigned(F.xxhash64("seed", "resample"), 11) / 2**53
        )
        .withColumn("weight", copies + (_poisson_draw("uniform") - 1) * F.sqrt(copies))
        .groupBy(*keys, "resample")
        .agg(weighted_mean("light", "weight").alias("mean"))
        .groupBy(keys)
        .agg(F.stddev_samp("mean").alias("boot_error"))
    )
    boot_error = F.when(has_min_values, F.coalesce("boot_error", F.lit(0.0))).alias(
        "boot_error"
    )
    return group_stats.join(errors, keys, "left").select(
        *keys, "n", "mean_light", boot_error
    )


def _poisson_draw(uniform_col: str, max_value: int = 14) -> Column:
    """Map a uniform variate to Poisson(1), capped at ``max_value``. P(X > 14) is about 3e-13."""
    cdf = accumulate(math.exp(-1) / math.factorial(k) for k in range(max_value))
    cases = " ".join(
        f"WHEN {uniform_col} < {prob}d THEN {k}" for k, prob in enumerate(cdf)
    )
    return F.expr(f"CASE {cases} ELSE {max_value} END")
