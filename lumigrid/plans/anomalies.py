"""Anomaly detection: rank runs by their deviation from a typical run of the same production."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lumigrid.distribution import lookup
from lumigrid.functions.binning import Axis
from lumigrid.functions.numeric import EMISSION_RADIUS
from lumigrid.operators.events import attach_position, single_points
from lumigrid.operators.ordered import running_total
from lumigrid.operators.runs import FileSet, photon_counts
from lumigrid.session import materialize
from lumigrid.sources.schemas import EVENT_KEY
from lumigrid.sources.tables import TableSource, Tables


def _charge_weighted_mean(expr: str) -> str:
    return f"sum(charge * ({expr})) / sum(if(({expr}) IS NULL, NULL, charge))"


_POSITION_VARIANCE = " + ".join(
    f"{_charge_weighted_mean(f'{name} * {name}')} - pow({_charge_weighted_mean(name)}, 2)"
    for name in ("sensor_x", "sensor_y")
)
# Per-event features. All are log-scaled or fractions, so their differences are dimensionless.
_FEATURE_EXPRESSIONS = {
    "light": "ln(sum(charge))",
    "timing": f"asinh({_charge_weighted_mean('time_bin')})",
    "pmt_share": "sum(if(is_pmt, charge, 0d)) / sum(charge)",
    "readings": "ln(count(*))",
    "width": f"log1p(sqrt(greatest({_POSITION_VARIANCE}, 0d)))",
}
FEATURES = tuple(_FEATURE_EXPRESSIONS)

# Light depends on position, so events are compared with others emitted in the same zone.
_ZONE_RADIUS = Axis.covering(0, 600, 100)
_ZONE_HEIGHT = Axis.covering(-100, 1300, 100)

# The interquartile range of a normal distribution, in standard deviations.
_NORMAL_IQR = 1.349
# Scale floor, so a difference of about 1% is never anomalous, however similar the other runs are.
_MIN_SCALE = 0.01
_QUANTILE_ACCURACY = 1000


def anomalous_runs(
    spark: SparkSession, data_dir: TableSource, threshold: float = 5.0
) -> DataFrame:
    """Rank the listed runs of each production by anomaly score, highest first.

    Each ``<feature>_z`` is the robust z-score of a run's median event relative to its production,
    adjusted for emission position and the run's event count:

    - ``light``: charge per emitted photon;
    - ``timing``: charge-weighted mean arrival time;
    - ``pmt_share``: fraction of the charge detected by PMTs;
    - ``readings``: number of readings with positive charge;
    - ``width``: charge-weighted spread of the sensor positions.

    ``score`` is the largest absolute z-score and ``main_feature`` is the corresponding feature. A
    run without any charge has a null score, is ranked last, and is flagged as anomalous.
    """
    tables = Tables(spark, data_dir)
    abs_z = F.abs("z")
    scored = (
        _run_z_scores(materialize(_event_features(tables)))
        .groupBy("file_id")
        .agg(
            F.max("events").alias("event_count"),
            *(
                F.max(F.when(F.col("feature") == f, F.col("z"))).alias(f"{f}_z")
                for f in FEATURES
            ),
            F.max(abs_z).alias("score"),
            F.max(F.struct(abs_z, "feature"))["feature"].alias("main_feature"),
        )
    )
    runs = (
        tables["run_files"]
        .select("production", "file_id")
        .join(scored, "file_id", "left")
    )
    ranked = running_total(runs, ["production"], [F.desc("score"), "file_id"], F.lit(1))
    return ranked.fillna({"event_count": 0, "main_feature": "no_charge"}).select(
        "production",
        F.col("running_total").alias("rank"),
        *scored.columns,
        F.coalesce(F.col("score") > threshold, F.lit(True)).alias("is_anomalous"),
    )


def compute_event_features(tables: Tables, file_set: FileSet) -> DataFrame:
    """Compute ``FEATURES`` for each event with charge in ``file_set``, using its detector's catalogue.

    Raw readings are never shuffled: if the file set is too large to broadcast, events are
    aggregated separately for each detector and then joined to it.
    """
    catalogue = tables["sensors"].selectExpr(
        "detector", "sensor_id", "kind = 'PMT' AS is_pmt", "sensor_x", "sensor_y"
    )
    readings = tables["sns_response"].filter(F.col("charge") > 0)

    def aggregate_features(df: DataFrame) -> DataFrame:
        return (
            df.withColumn("charge", F.col("charge").cast("double"))
            .transform(lookup, catalogue, ["detector", "sensor_id"], "left")
            .groupBy(EVENT_KEY)
            .agg(
                *(
                    F.expr(expr).alias(name)
                    for name, expr in _FEATURE_EXPRESSIONS.items()
                )
            )
        )

    return file_set.reduce_labelled(readings, "detector", aggregate_features)


def _event_features(tables: Tables) -> DataFrame:
    """Return the ``zone`` and features of each event with charge; ``light`` needs a photon count."""
    files = tables["run_files"].join(
        photon_counts(tables["run_config"]), "file_id", "left"
    )
    file_set = FileSet(
        materialize(files.select("file_id", "detector", "production", "nphotons"))
    )
    events = compute_event_features(tables, file_set)
    radius_bin = _ZONE_RADIUS.index(EMISSION_RADIUS)
    height_bin = _ZONE_HEIGHT.index("initial_z")
    zone = F.coalesce(radius_bin * _ZONE_HEIGHT.bins + height_bin, F.lit(-1)).alias(
        "zone"
    )
    with_position = attach_position(events, single_points(tables["particles"]), "left")
    return (
        file_set.label(with_position, "production", "nphotons")
        .withColumn("light", F.col("light") - F.log("nphotons"))
        .select("production", "file_id", zone, *FEATURES)
    )


def _approx_median(col_name: str) -> Column:
    return F.percentile_approx(col_name, 0.5, _QUANTILE_ACCURACY)


def _run_z_scores(events: DataFrame) -> DataFrame:
    """Compute ``z`` per run and feature: the median residual over the robust spread across runs."""
    zone_keys = ["production", "zone"]
    zone_medians = events.groupBy(zone_keys).agg(
        *(_approx_median(f).alias(f"usual_{f}") for f in FEATURES)
    )
    zone_medians = materialize(zone_medians)
    zone_count = zone_medians.count()
    residuals = lookup(events, zone_medians, zone_keys, at_most=zone_count).withColumns(
        {f: F.col(f) - F.col(f"usual_{f}") for f in FEATURES}
    )
    runs = materialize(
        residuals.groupBy("file_id", "production")
        .agg(
            F.count("*").alias("events"),
            *(_approx_median(f).alias(f) for f in FEATURES),
        )
        .unpivot(
            ["production", "file_id", "events"], list(FEATURES), "feature", "residual"
        )
        .dropna(subset="residual")
        .withColumn("pull", F.col("residual") * F.sqrt("events"))
    )
    quartiles = F.percentile_approx("pull", [0.25, 0.75], _QUANTILE_ACCURACY)
    robust_std = ((quartiles[1] - quartiles[0]) / _NORMAL_IQR).alias("scatter")
    feature_scales = runs.groupBy("production", "feature").agg(robust_std)
    scale = F.hypot(F.col("scatter") / F.sqrt("events"), _MIN_SCALE)
    runs = lookup(
        runs,
        feature_scales,
        ["production", "feature"],
        at_most=zone_count * len(FEATURES),
    )
    return runs.withColumn("z", F.col("residual") / scale)
