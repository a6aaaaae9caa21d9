"""Position reconstruction from sensor charges alone, used to validate the released tables."""

import math

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lumigrid.functions.numeric import is_finite, planar_distance
from lumigrid.operators.cells import sensor_columns
from lumigrid.operators.deconvolution import DeconvolutionConfig, deconvolve
from lumigrid.operators.events import attach_position, single_points
from lumigrid.operators.matching import best_match
from lumigrid.plans.production import Production
from lumigrid.settings import LARGE, LARGE_PSF, LARGE_S2
from lumigrid.sources.schemas import EVENT_KEY
from lumigrid.sources.tables import TableSource, Tables


def best_matching_cell(spark: SparkSession, data_dir: TableSource) -> DataFrame:
    """Find each large S2 event's maximum-likelihood cell in the released table.

    ``miss_distance`` is the distance from that cell to the true emission point.
    """
    tables = Tables(spark, data_dir)
    production = Production.of(tables, LARGE_S2)
    pattern = F.array(*sensor_columns(LARGE).values()).alias("pattern")
    patterns = tables["old_light_table"].select("x", "y", pattern)
    patterns = patterns.filter(
        F.forall("pattern", lambda light: (light > 0) & (light < math.inf))
    )
    events = production.pmt_patterns().filter(F.array_max("charges") > 0)
    true_positions = production.listing.reduce(tables["particles"], single_points)

    matched = best_match(attach_position(events, true_positions, "left"), patterns)
    distance = planar_distance("match.x", "match.y", "initial_x", "initial_y")
    distance = F.when(is_finite("initial_x") & is_finite("initial_y"), distance).alias(
        "miss_distance"
    )
    return matched.select(*EVENT_KEY, "match.x", "match.y", "match.score", distance)


def psf_deconvolution(
    spark: SparkSession, data_dir: TableSource, depth_column: str = "z_m5"
) -> DataFrame:
    """Reconstruct each large PSF event's position by deconvolving with one released PSF slice."""
    tables = Tables(spark, data_dir)
    production = Production.of(tables, LARGE_PSF)
    psf = tables["old_psf"].select("dist_xy", F.col(depth_column).alias("value"))
    return deconvolve(
        production.charges(production.sipms),
        production.sipms,
        psf,
        DeconvolutionConfig(),
    )
