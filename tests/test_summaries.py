"""Numerical stability tests for small spreads in stored and merged summaries, using exact fractions."""

import math
import random
from fractions import Fraction
from statistics import mean, variance

import pytest
from pyspark.sql import functions as F

from lumigrid.operators.summaries import merge_summaries, percent_spread, summarise
from lumigrid.plans import light_tables_sql
from lumigrid.plans.production import GridMismatchError
from lumigrid.plans.spreads import spread_breakdown, summarised_error_table
from lumigrid.plans.two_step import RunMomentStore
from lumigrid.settings import LARGE_S1, LARGE_S2, SMALL_S2
from lumigrid.sources.tables import Tables
from tests.comparing import assert_same_rows, make_df, run_sql
from tests.toy_data import ToyData

EMISSION_POINT = (5.0, 5.0, 0.0)


def exact_spreads(runs):
    """Return the within-run, between-run and total relative standard deviation, in percent."""
    samples = [(value, mean(run)) for run in runs for value in run]
    grand_mean = mean(value for value, _ in samples)
    deviations = zip(
        *(
            (x - run_mean, run_mean - grand_mean, x - grand_mean)
            for x, run_mean in samples
        )
    )
    return [
        100 * math.sqrt(mean(d * d for d in component) / grand_mean**2)
        for component in deviations
    ]


@pytest.mark.parametrize("batches, groups", [(1, 1), (7, 3), (400, 20)])
def test_merge_preserves_small_spread_regardless_of_batching(spark, batches, groups):
    rng = random.Random(batches)
    photons = [rng.choice((7, 21)) for _ in range(400)]
    charges = [count * 10**8 + round(rng.gauss(0, 10 * count)) for count in photons]
    copies = [rng.choice((1, 1, 2, 9)) for _ in photons]
    batch_ids = [rng.randrange(batches) for _ in photons]
    samples_df = make_df(
        spark, batch=batch_ids, nphotons=photons, charge=charges, copies=copies
    )

    partial_df = summarise(samples_df, ["batch"]).withColumn(
        "group", F.col("batch") % groups
    )
    merged_df = merge_summaries(
        merge_summaries(partial_df, ["group"]).withColumn("all", F.lit(0)), ["all"]
    )
    values = [
        Fraction(c, p)
        for c, p, count in zip(charges, photons, copies)
        for _ in range(count)
    ]
    *_, expected = exact_spreads([[value] for value in values])
    assert expected == pytest.approx(1e-5, rel=0.2)
    assert merged_df.select(percent_spread()).first()[0] == pytest.approx(
        expected, rel=1e-7, abs=0
    )


def test_spread_breakdown_adds_new_runs_without_rereading_old_runs(spark, tmp_path):
    rng, data, runs = random.Random(0), ToyData(), []
    data.sensor(0)
    for file_id in range(6):
        data.run(file_id, "large_s2", nphotons=3000)
        charges = [
            10**9 + 50 * file_id + rng.randrange(300) for _ in range(1 + 3 * file_id)
        ]
        for event_id, charge in enumerate(charges):
            data.event(file_id, event_id, EMISSION_POINT, [(0, charge - 5), (0, 5)])
        data.event(file_id, 0, EMISSION_POINT)
        runs.append([Fraction(charge, 3000) for charge in (charges[0], *charges)])

    tables = Tables(spark, data.write(tmp_path))
    output_dir = str(tmp_path)
    initial_tables = tables.replace(run_files=tables["run_files"].filter("file_id < 4"))
    spread_breakdown(spark, initial_tables, output_dir)
    incremental_tables = tables.replace(
        sns_response=tables["sns_response"].filter("file_id >= 4")
    )
    [row] = spread_breakdown(spark, incremental_tables, output_dir).collect()
    assert (row.n, row.run_count) == (sum(map(len, runs)), 6)
    assert list(row[-3:]) == pytest.approx(exact_spreads(runs), rel=1e-7, abs=0)
    with pytest.raises(GridMismatchError):
        RunMomentStore(spark, f"{output_dir}/large_s2_summaries", LARGE_S2)


def test_error_table_preserves_small_spread_after_reprocessing(spark, tmp_path):
    def publish(name, runs, **options):
        data = ToyData()
        data.sensor(0)
        for file_id, charges in runs.items():
            data.run(file_id, "large_s2", nphotons=3000)
            for event_id, charge in enumerate(charges):
                data.event(file_id, event_id, EMISSION_POINT, [(0, charge)])
        return summarised_error_table(
            spark, data.write(tmp_path / name), str(tmp_path), **options
        )

    unchanged, reprocessed, added = (
        [10**9 + step * i for i in range(5)] for step in (40, -70, 25)
    )
    publish("first", {1: unchanged, 2: [5, 10**12], 3: [7]})
    error = publish("second", {1: [], 2: reprocessed, 4: added}, redo=[2]).first().pmt_0
    values = [Fraction(charge, 3000) for charge in (*unchanged, *reprocessed, *added)]
    expected = 100 * math.sqrt(variance(values) / mean(values) ** 2)
    assert expected < 2e-5 and error == pytest.approx(expected, rel=1e-7, abs=0)


@pytest.mark.parametrize(
    ("settings", "sql"),
    [
        (LARGE_S1, light_tables_sql.LARGE_S1_SPREADS),
        (SMALL_S2, light_tables_sql.SMALL_S2_SPREADS),
    ],
    ids=["voxels", "cut in depth"],
)
def test_summarised_error_table_matches_sql_on_other_grids(
    spark, odd_dir, settings, sql
):
    error_df = summarised_error_table(spark, odd_dir, settings=settings)
    assert_same_rows(error_df, run_sql(sql, odd_dir))


def test_spread_is_zero_for_constant_light_and_null_for_zero_mean(spark, tmp_path):
    data = ToyData()
    data.sensor(0)
    data.sensor(1)
    for file_id, nphotons in ((1, 70), (2, 210)):
        data.run(file_id, "large_s2", nphotons)
        for event_id, charge in enumerate((1, 2, -3)):
            data.event(
                file_id,
                event_id,
                EMISSION_POINT,
                [(0, nphotons // 7 + nphotons // 10), (1, charge)],
            )
    rows = spread_breakdown(spark, data.write(tmp_path)).orderBy("sensor_id").collect()
    assert [row[-3:] for row in rows] == [(0, 0, 0), (None, None, None)]
