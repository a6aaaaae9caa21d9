"""Models trained on the runs and evaluated on held-out events."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lumigrid.distribution import lookup
from lumigrid.functions.binning import Axis
from lumigrid.functions.numeric import EMISSION_RADIUS, array_sum, is_finite
from lumigrid.operators.events import attach_position, explode_charges
from lumigrid.operators.matching import robust_match
from lumigrid.operators.sensors import join_sensor_positions, sensor_distance
from lumigrid.operators.surfaces import PolynomialSurface
from lumigrid.plans.production import Production
from lumigrid.session import materialize
from lumigrid.settings import LARGE, LARGE_S1, LARGE_S2, LARGE_S2_GRID
from lumigrid.sources.schemas import EVENT_KEY, POINT_COLUMNS
from lumigrid.sources.tables import TableSource, Tables

# Log of a PMT's S1 light as a function of the point's distance from the PMT, height and radius.
_S1_RESPONSE = PolynomialSurface(
    {
        "distance": Axis.covering(0, 1000, 50),
        "initial_z": Axis.covering(0, 1200, 60),
        "radius": Axis.covering(0, 500, 50),
    },
    degree=3,
)
# Log of a PMT's share of the S2 light as a function of position.
_S2_SHARE = PolynomialSurface(
    {"initial_x": LARGE_S2_GRID.x, "initial_y": LARGE_S2_GRID.y}, degree=6
)

# Fallback share for a PMT with no response in the training set.
_MIN_SHARE = 1e-9


def is_held_out() -> Column:
    """Return whether an event is in the 20% holdout set; the rest form the training set."""
    return F.col("event_id") % 5 == 0


def light_response_model(spark: SparkSession, data_dir: TableSource) -> DataFrame:
    """Fit each PMT's S1 light as a smooth function of the emission point and predict the holdout.

    Fitting in log space limits the influence of bright outliers. A PMT with no light in the
    training set falls back to a pooled model fitted to all PMTs.
    """
    production = Production.of(Tables(spark, data_dir), LARGE_S1)
    pmts = production.pmts
    points = production.single_points()
    for name in POINT_COLUMNS:
        points = points.filter(is_finite(name))
    samples = join_sensor_positions(production.pmt_light(points), pmts).withColumns(
        {"distance": sensor_distance(), "radius": F.expr(EMISSION_RADIUS)}
    )
    train_df = samples.filter(~is_held_out() & (F.col("light") > 0))
    train_df = train_df.withColumn("log_light", F.log("light"))
    models = materialize(_S1_RESPONSE.fit(train_df, "sensor_id", "log_light"))

    pooled_model = models.filter(F.col("sensor_id").isNull()).select("model")
    holdout_df = (
        samples.filter(is_held_out())
        .transform(lookup, models, "sensor_id", "left", at_most=pmts.size + 1)
        .withColumn("model", F.coalesce("model", pooled_model.scalar()))
    )
    return _S1_RESPONSE.predict(holdout_df, "log_light").select(
        *EVENT_KEY,
        "sensor_id",
        F.col("light").alias("observed"),
        F.coalesce(F.exp("log_light"), F.lit(0.0)).alias("predicted"),
    )


def position_model(spark: SparkSession, data_dir: TableSource) -> DataFrame:
    """Fit each PMT's share of the S2 light across the plane and reconstruct event positions.

    Each event is assigned to the maximum-likelihood cell for its charges. PMTs with no signal or
    far from that cell's pattern are then excluded and the search is repeated, so that a dead
    channel or a doubled reading does not bias the result. Finally, the position is refined within
    the cell. Only shares matter, so the photon count cancels. Without training data, every event
    is placed at the origin.
    """
    production = Production.of(Tables(spark, data_dir), LARGE_S2)
    points = production.single_points().filter(LARGE_S2_GRID.contains("initial_"))
    pmt_ids = production.pmts.ids
    events = materialize(attach_position(production.pmt_patterns(pmt_ids), points))
    patterns = _fit_patterns(events.filter(~is_held_out()), pmt_ids)
    matched = robust_match(events.filter(is_held_out()), patterns, LARGE_S2_GRID)
    predicted_cols = [
        F.coalesce(f"match.{c}", F.lit(0.0)).alias(f"predicted_{c}") for c in "xy"
    ]
    return matched.select(*EVENT_KEY, "initial_x", "initial_y", *predicted_cols)


def _fit_patterns(events: DataFrame, pmt_ids: list[int]) -> DataFrame:
    """Return the fitted light shares of all PMTs at the centre of each cell in the active disc."""
    grid = LARGE_S2_GRID
    shares = (
        explode_charges(events.withColumn("total", array_sum("charges")), pmt_ids)
        .filter(F.col("charge") > 0)
        .withColumn("log_share", F.log(F.try_divide("charge", "total")))
    )
    cells = (
        _S2_SHARE.fit(shares, "sensor_id", "log_share")
        .filter(F.col("sensor_id").isNotNull())
        .withColumn("cell", F.explode(F.sequence(F.lit(0), F.lit(grid.size - 1))))
        .filter(grid.within(LARGE.active_radius))
        .select("*", *grid.centres("initial_"))
    )
    share_by_sensor = F.map_from_entries(
        F.collect_list(F.struct("sensor_id", F.exp("log_share")))
    )
    id_array = F.lit(pmt_ids).cast("array<bigint>")
    pattern = F.transform(
        id_array, lambda i: F.coalesce(F.col("shares")[i], F.lit(_MIN_SHARE))
    )
    return (
        _S2_SHARE.predict(cells, "log_share")
        .groupBy("cell")
        .agg(share_by_sensor.alias("shares"))
        .select(*grid.centres(), pattern.alias("pattern"))
    )
