"""Cell width selection for light tables, and rebinning of aggregates between grids."""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lumigrid.distribution import lookup, skewed_join, task_count
from lumigrid.functions.binning import Axis, Grid
from lumigrid.functions.numeric import charge_per_photon
from lumigrid.operators.cells import SENSOR_CELL_KEYS, with_centres
from lumigrid.operators.events import charge_vectors, repeat_for_points
from lumigrid.operators.runs import union_tables
from lumigrid.plans.delivered_sums import current_moment_rows
from lumigrid.plans.light_tables import table_statistics
from lumigrid.plans.production import Production, deduplicate_with_counts
from lumigrid.plans.two_step import merge_cell_moments
from lumigrid.session import materialize
from lumigrid.settings import LARGE_S1, LARGE_S2, TWO_STEP_S1
from lumigrid.sources.tables import TableSource, Tables, empty_table

Transform = Callable[[DataFrame], DataFrame]

# Maximum number of PMT charges packed into one row. Larger PMT sets are scored in batches.
PMTS_PER_ROW = 40
# Target events per task. Files with more than a quarter of this are split across tasks.
EVENTS_PER_TASK = 20_000
_ENTRY_KEYS = ["cell_width", "cell"]
_ERROR_SCHEMA = "cell_width int, n bigint, uncovered_n bigint, miss double"


def regrid(
    sums: DataFrame, source: Grid, target: Grid, value_cols: Sequence[str]
) -> DataFrame:
    """Redistribute per-PMT cell sums onto the target grid, weighted by overlapping volume."""
    cell, weight = F.lit(0), F.lit(1.0)
    for name, axis in source.axes.items():
        overlaps = axis.overlaps(target.axes[name])[source.index(name).cast("int")]
        sums = sums.withColumn(f"along_{name}", F.explode(overlaps))
        cell += F.col(f"along_{name}.index") * target.stride(name)
        weight *= F.col(f"along_{name}.share")
    weighted_sums = [F.sum(weight * F.col(name)).alias(name) for name in value_cols]
    return sums.groupBy("sensor_id", cell.alias("cell")).agg(*weighted_sums)


def regrid_archive_s1(spark: SparkSession, data_dir: TableSource) -> DataFrame:
    """Compare archived S1 sums with the current table, after rebinning their misaligned voxels."""
    tables = Tables(spark, data_dir)
    grid = LARGE_S1.grid
    rows = current_moment_rows(tables, TWO_STEP_S1).filter(
        TWO_STEP_S1.grid.is_centre() & (F.col("n") > 0)
    )
    rebinned = regrid(
        merge_cell_moments(rows, TWO_STEP_S1), TWO_STEP_S1.grid, grid, ["n", "sum_q"]
    )
    old = rebinned.selectExpr(*SENSOR_CELL_KEYS, "n AS old_n", "sum_q / n AS old_light")
    new = table_statistics(tables, LARGE_S1).selectExpr(
        *SENSOR_CELL_KEYS, "mean_light AS new_light"
    )
    joined = old.join(new, SENSOR_CELL_KEYS, "full").fillna(0.0, ["old_n"])
    joined = joined.filter(F.col("sensor_id").isin(list(LARGE_S1.detector.pmt_ids)))
    return with_centres(
        joined.withColumn("ratio", F.try_divide("new_light", "old_light")), grid
    )


def _sum_per_pmt(
    template: str, pmt_count: int, name: str, over_clause: str = ""
) -> Column:
    """Build an array of per-PMT sums of ``template``, skipping rows where the PMT's charge is null.

    ``{}`` in the template is replaced by the PMT's charge.
    """
    charges = (f"charges[{index}]" for index in range(pmt_count))
    sums = (
        f"sum(if({c} IS NULL, NULL, {template.format(c)})) {over_clause}"
        for c in charges
    )
    return F.expr(f"array({', '.join(sums)}) AS {name}")


def _group_sums(
    pmt_count: int, prefix: str, partition_cols: Sequence[str] = ()
) -> list[Column]:
    """Build per-PMT sample counts and charge sums, windowed by ``partition_cols`` if given."""
    over_clause = (
        f"OVER (PARTITION BY {', '.join(partition_cols)})" if partition_cols else ""
    )
    return [
        _sum_per_pmt("copies", pmt_count, f"{prefix}_n", over_clause),
        _sum_per_pmt("double(copies) * {}", pmt_count, f"{prefix}_charge", over_clause),
    ]


def _total_sums(pmt_count: int) -> list[Column]:
    light = "double(copies) * {} / nphotons"
    return [
        _sum_per_pmt("copies", pmt_count, "all_n"),
        _sum_per_pmt(light, pmt_count, "all_light"),
    ]


def _leave_one_out_mean(held_out_n: str, held_out_charge: str) -> Column:
    """Return the other files' mean light for the PMT at ``place``, or null if they have no samples."""
    light = f"all_light[place] - {held_out_charge} / nphotons"
    return F.expr(f"try_divide({light}, all_n[place] - {held_out_n})")


def _explode_cells(events: DataFrame) -> DataFrame:
    return events.select("*", F.inline("cells")).drop("cells")


def _explode_samples(binned: DataFrame) -> DataFrame:
    """Explode to one row per responding PMT, with its ``light`` and leave-one-out ``local`` mean."""
    samples = binned.select("*", F.posexplode("charges").alias("place", "charge"))
    local_mean = _leave_one_out_mean(
        "coalesce(own_n[place], copies)",
        "coalesce(own_charge[place], double(copies) * charge)",
    )
    samples = samples.filter("charge IS NOT NULL").withColumns(
        {"light": charge_per_photon("charge"), "local": local_mean}
    )
    return samples.drop("all_n", "all_light")


def _score_files_in_partition(
    events: DataFrame, pmt_count: int, tasks: int, with_totals: Transform
) -> DataFrame:
    """Score each file within one partition, so the per-file sums need no further shuffle."""
    binned = _explode_cells(events.repartition(tasks, "file_id"))
    binned = binned.select(
        "*", *_group_sums(pmt_count, "own", ["file_id", *_ENTRY_KEYS])
    )
    binned = binned.select(
        "*", *_group_sums(pmt_count, "file", ["file_id", "cell_width"])
    )
    abs_error = F.expr("copies * abs(light - local)")
    return _explode_samples(with_totals(binned)).withColumns(
        {"n": F.col("copies"), "miss": abs_error}
    )


def _score_large_files(
    events: DataFrame, pmt_count: int, with_totals: Transform
) -> DataFrame:
    """Score files of any size by joining per-file sums back. Shuffles one row per event and width."""
    binned = _explode_cells(events)
    keys = ["file_id", *_ENTRY_KEYS]
    # A file's only event in a cell already holds that file's sums, so it needs no join match.
    cell_sums = binned.groupBy(keys).agg(
        F.count("*").alias("events"), *_group_sums(pmt_count, "own")
    )
    samples = _explode_samples(
        with_totals(skewed_join(binned, cell_sums.filter("events > 1"), keys, "left"))
    )
    # Only uncovered samples keep separate groups. For each PMT and cell, they come from at most one file.
    is_uncovered = F.col("local").isNull()
    uncovered_keys = [
        F.when(is_uncovered, F.col(name)).alias(name)
        for name in ("file_id", "place", "light")
    ]
    error_sums = samples.groupBy("cell_width", *uncovered_keys).agg(
        F.sum("copies").alias("n"), F.expr("sum(copies * abs(light - local)) AS miss")
    )
    file_sums = events.groupBy("file_id", "nphotons").agg(
        *_group_sums(pmt_count, "file")
    )
    return skewed_join(error_sums, file_sums, ["file_id"], "left")


def _partial_residuals(events: DataFrame, pmt_count: int, cell_count: int) -> DataFrame:
    """Compute partial ``n``, ``uncovered_n`` and ``miss`` sums per width for ``pmt_count`` PMTs.

    Each event is shuffled as a single row with a ``charges`` array. It is exploded to one row per
    PMT only after the cell sums are joined, and the exploded rows are aggregated map-side.
    """
    cell_totals = materialize(
        _explode_cells(events).groupBy(_ENTRY_KEYS).agg(*_total_sums(pmt_count))
    )
    global_totals = F.broadcast(events.agg(*_total_sums(pmt_count)))

    def with_totals(binned: DataFrame) -> DataFrame:
        return lookup(binned, cell_totals, _ENTRY_KEYS, at_most=cell_count)

    def score_uncovered(scored: DataFrame) -> DataFrame:
        global_mean = F.coalesce(
            _leave_one_out_mean("file_n[place]", "file_charge[place]"), F.lit(0.0)
        )
        return scored.crossJoin(global_totals).select(
            "cell_width",
            "n",
            F.when(F.col("miss").isNull(), F.col("n")).alias("uncovered_n"),
            F.coalesce("miss", F.col("n") * F.abs(F.col("light") - global_mean)).alias(
                "miss"
            ),
        )

    file_sizes = events.groupBy("file_id").count()
    is_large = F.col("count") > EVENTS_PER_TASK // 4
    event_count, has_large_files = file_sizes.agg(
        F.sum("count"), F.bool_or(is_large)
    ).first()
    tasks = max(
        task_count(events.sparkSession), (event_count or 0) // EVENTS_PER_TASK + 1
    )
    if not has_large_files:
        return score_uncovered(
            _score_files_in_partition(events, pmt_count, tasks, with_totals)
        )
    large_files = materialize(file_sizes.filter(is_large))
    small_df, large_df = (
        lookup(events, large_files, "file_id", how)
        for how in ("left_anti", "left_semi")
    )
    small_df = _score_files_in_partition(small_df, pmt_count, tasks, with_totals)
    return score_uncovered(small_df).union(
        score_uncovered(_score_large_files(large_df, pmt_count, with_totals))
    )


def choose_cell_width(
    spark: SparkSession,
    data_dir: TableSource,
    widths: Sequence[int] = (5, 10, 20, 50, 100),
) -> DataFrame:
    """Evaluate candidate S2 cell widths with leave-one-run-out cross-validation.

    Each sample is predicted by the other runs' mean in its cell. If they have no samples there, it
    counts as uncovered and falls back to their mean over all cells. The best width has the lowest
    mean absolute error, ``mean_miss``.
    """
    production = Production.of(Tables(spark, data_dir), LARGE_S2)
    x_axis = LARGE_S2.grid.x
    grids = {
        width: Grid.square(Axis.covering(x_axis.low, x_axis.high, width))
        for width in widths
    }
    cells = [
        F.struct(F.lit(w).alias("cell_width"), g.cell("initial_"))
        for w, g in grids.items()
    ]
    points = production.points().filter(LARGE_S2.grid.contains("initial_"))
    points = deduplicate_with_counts(points, F.array(*cells).alias("cells"))
    cell_count = sum(grid.size for grid in grids.values())

    def score_batch(batch_ids: list[int]) -> DataFrame:
        readings = production.scan("sns_response").filter(
            F.col("sensor_id").isin(batch_ids)
        )
        events = repeat_for_points(charge_vectors(readings, batch_ids), points).drop(
            "event_id"
        )
        return _partial_residuals(materialize(events), len(batch_ids), cell_count)

    pmt_ids = production.pmts.ids
    partials = [
        score_batch(pmt_ids[i : i + PMTS_PER_ROW])
        for i in range(0, len(pmt_ids), PMTS_PER_ROW)
    ]
    residuals = (
        union_tables(partials) if partials else empty_table(spark, _ERROR_SCHEMA)
    )
    scores = residuals.groupBy("cell_width").agg(
        F.sum("n").alias("n"),
        F.sum("uncovered_n").alias("uncovered_n"),
        (F.sum("miss") / F.sum("n")).alias("mean_miss"),
    )
    all_widths = spark.tvf.explode(F.lit(list(grids))).toDF("cell_width")
    return all_widths.join(scores, "cell_width", "left").fillna(0, ["n", "uncovered_n"])
