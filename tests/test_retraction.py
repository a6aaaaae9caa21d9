"""Tests that streaming totals match each task's latest batch, regardless of order or restarts."""

import math
import random
from collections import defaultdict
from datetime import timedelta
from pathlib import Path

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from lumigrid.cli import main
from lumigrid.functions.reversible import exponent_band, sum_of_bands, to_fixed_point
from lumigrid.sources.tables import Tables
from lumigrid.sources.versions import DraftVersion, VersionedFolder
from lumigrid.streaming.deliveries import read_file_stream
from lumigrid.streaming.retraction import follow_redone_tasks
from tests.comparing import assert_same_rows, make_df
from tests.faults import stop_at_commit
from tests.toy_data import INF, MONDAY, NAN, make_odd_data, write_rows

STREAM_TABLES = ("moment_batches", "moment_rows")


def deliver(folder, file_index, batches=(), rows=()):
    for table, table_rows in zip(STREAM_TABLES, (batches, rows)):
        write_rows(folder / table / f"{file_index}.parquet", table, table_rows)


def follow(spark, folder):
    streams = (
        read_file_stream(spark, str(folder / table), table, 1)
        for table in STREAM_TABLES
    )
    return follow_redone_tasks(
        *streams, Tables(spark, str(folder)), str(folder / "output")
    )


def reference_totals(batches, rows):
    sorted_batches = sorted(batches, key=lambda batch: (batch[4], batch[0]))
    latest_batch_ids = {
        task_id: batch_id for batch_id, _, task_id, *_ in sorted_batches
    }.values()
    signals = {batch[0]: batch[1] for batch in batches}
    totals = defaultdict(lambda: [0, 0, 0, 0])
    for batch_id, sensor_id, *voxel, n, sum_q, sum_q2 in (
        row for row in rows if row[0] in signals
    ):
        sums = [
            value if value and math.isfinite(value) else 0 for value in (sum_q, sum_q2)
        ]
        key = signals[batch_id], sensor_id, *(repr(value + 0.0) for value in voxel)
        terms = [n, *sums, 0] if batch_id in latest_batch_ids else [0, 0, 0, n]
        totals[key] = [total + term for total, term in zip(totals[key], terms)]
    return totals


def test_totals_are_identical_regardless_of_arrival_order_and_restarts(spark, tmp_path):
    batches, rows = (make_odd_data().rows[table] for table in STREAM_TABLES)
    deliver(tmp_path / "whole", 0, batches, rows)
    full_load_df = follow(spark, tmp_path / "whole")
    actual = {
        (*row[:2], *map(repr, row[2:5])): list(row[5:9])
        for row in full_load_df.collect()
    }
    assert actual == {
        key: pytest.approx(sums)
        for key, sums in reference_totals(batches, rows).items()
    }

    random.Random(0).shuffle(batches)
    for i in range(3):
        deliver(tmp_path, i, batches[i::3], rows[i::3])
    with stop_at_commit(2, after=True):
        follow(spark, tmp_path)
    with stop_at_commit(1):
        follow(spark, tmp_path)
    assert_same_rows(follow(spark, tmp_path), full_load_df, tolerance=0)


def test_rows_are_buffered_until_batch_arrives_and_retracted_exactly(spark, tmp_path):
    def make_batch(batch_id, task_id, day, signal="S2"):
        return batch_id, signal, task_id, None, MONDAY + timedelta(day)

    def make_row(batch_id, n, light):
        return batch_id, 0, 10.0, 10.0, -0.5, n, light, light

    def ingest_and_get_totals(file_index, batches=(), rows=()):
        deliver(tmp_path, file_index, batches, rows)
        cli_args = [
            "--input",
            tmp_path,
            "--inbox",
            tmp_path,
            "--output",
            tmp_path / "output",
        ]
        assert main(["follow", "redone_tasks", *map(str, cli_args)]) == 0
        totals_df = VersionedFolder(spark, str(tmp_path / "output")).read("table")
        return totals_df.select("n", "sum_q", "replaced_n", "mean_light").collect()

    assert (
        ingest_and_get_totals(
            0, rows=[make_row(1, 1, 0.1), make_row(2, 3, 1e30), make_row(99, 5, 1.0)]
        )
        == []
    )
    assert ingest_and_get_totals(1, [make_batch(1, 1, 0), make_batch(2, 2, 1)]) == [
        (4, 1e30, 0, 2.5e29)
    ]
    late_rows = [make_row(2, 10, 7e29), make_row(4, 100, 1.0)]
    assert ingest_and_get_totals(
        2, [make_batch(3, 2, 2, "S1"), make_batch(4, 2, 0)], late_rows
    ) == [(1, 0.1, 113, 0.1)]
    assert ingest_and_get_totals(3, [make_batch(5, 1, 0)]) == [(0, 0.0, 114, None)]


def test_banded_sums_preserve_precision_across_magnitudes(spark):
    values = [
        0.0,
        5e-324 * 2**20,
        -1e-300,
        3e-7,
        1 / 3,
        1.0,
        2.0**20,
        -(2.0**20) + 1e-9,
        1.7e308,
    ]
    value, band = F.col("value"), F.col("band")
    banded_df = make_df(spark, value=values).withColumn("band", exponent_band(value))
    banded_df = banded_df.withColumn("units", to_fixed_point(value, band))
    restored = dict(banded_df.groupBy(value).agg(sum_of_bands("units")).collect())
    assert restored == pytest.approx(dict(zip(values, values)), rel=3e-16, abs=0)


def test_merges_edge_case_rows_and_writes_table_without_shuffle(
    spark, tmp_path, monkeypatch
):
    plans, original_write = {}, DraftVersion.write

    def capture_plan_and_write(draft, member, df):
        plans[member] = df._jdf.queryExecution().executedPlan().toString()
        original_write(draft, member, df)

    monkeypatch.setattr(DraftVersion, "write", capture_plan_and_write)
    large_value = 2.0**60
    initial_rows = [
        (1, 0, 0.0, NAN, 0.0, 1, large_value, 1.0),
        (1, None, None, 0.0, 0.0, None, None, INF),
    ]
    initial_rows += [(2, 0, -0.0, NAN, 0.0, 5, 3.0, large_value)] * 2
    deliver(
        tmp_path,
        0,
        [(1, "S2", 1, None, MONDAY), (2, "S2", 2, None, MONDAY)],
        initial_rows,
    )
    follow(spark, tmp_path)
    replacement_rows = [
        (3, 0, 0.0, NAN, 0.0, 1, -large_value, 0.5),
        (3, 0, 0.0, NAN, 0.0, 2, 0.25, 0.25),
    ]
    deliver(tmp_path, 1, [(3, "S2", 2, None, MONDAY)], replacement_rows)
    totals = (
        follow(spark, tmp_path)
        .drop("signal_type", "y", "z")
        .orderBy("sensor_id")
        .collect()
    )
    assert totals == [
        (None, None, None, 0.0, 0.0, None, None),
        (0, 0.0, 4, 0.25, 1.75, 10, 0.0625),
    ]
    assert "Exchange" not in plans["table"]
    assert plans["bands"].count("Exchange") == 2


def test_windowed_banded_sums_exactly_match_grouped_sums(spark):
    rng, value = random.Random(0), F.col("value")
    values = [rng.uniform(-1, 1) * 10.0 ** rng.randrange(-20, 20) for _ in range(500)]
    df = make_df(spark, key=[i % 50 for i in range(500)], value=values)
    units = F.sum(to_fixed_point(value, exponent_band(value))).alias("units")
    bands_df = df.groupBy("key", exponent_band(value).alias("band")).agg(units)
    windowed_df = bands_df.select(
        "key", sum_of_bands("units", over=Window.partitionBy("key"))
    )
    assert set(windowed_df.collect()) == set(
        bands_df.groupBy("key").agg(sum_of_bands("units")).collect()
    )
