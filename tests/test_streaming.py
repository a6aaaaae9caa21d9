"""Tests that streaming jobs match batch results regardless of micro-batch splits or restarts."""

from datetime import timedelta

import pytest

from lumigrid.operators.cells import with_centres
from lumigrid.operators.moments import current_batches, mean_light, merge_moments
from lumigrid.plans.light_tables import table_statistics
from lumigrid.plans.point_spread import psf_cells, ring_sums
from lumigrid.plans.production import Production
from lumigrid.settings import LARGE_PSF, LARGE_S2
from lumigrid.sources.tables import Tables
from lumigrid.sources.versions import VersionedFolder
from lumigrid.streaming import arrivals
from lumigrid.streaming.deliveries import read_file_stream
from lumigrid.streaming.light_table import follow_light_table
from lumigrid.streaming.moments import follow_moments
from tests.comparing import assert_same_rows
from tests.faults import stop_at_commit
from tests.toy_data import MONDAY, ToyData, make_odd_data, write_rows


class StreamHarness:
    """Test harness that writes one table's rows to a directory and runs a streaming job on it."""

    def __init__(self, spark, folder, data, table, job):
        self.folder = folder
        self.table = table
        self.job = job
        self.tables = Tables(spark, data.write(folder / "tables"))
        self.output = VersionedFolder(spark, str(folder / "output"))
        self.delivered = 0

    def deliver(self, rows):
        self.delivered += 1
        write_rows(self.folder / f"inbox/{self.delivered}.parquet", self.table, rows)

    def follow(self):
        stream_df = read_file_stream(
            self.tables.spark, str(self.folder / "inbox"), self.table, 1
        )
        return self.job(stream_df, self.tables, self.output.path)

    def follow_with_stops(self, rows):
        """Run three micro-batches, restarting after the second commit and before the third."""
        for offset in range(3):
            self.deliver(rows[offset::3])
        with stop_at_commit(2, after=True):
            self.follow()
        with stop_at_commit(1):
            self.follow()
        result_df = self.follow()
        assert self.output.versions() == [1, 2, 4]
        return result_df


def test_streaming_moments_match_batch_merge(spark, tmp_path):
    data = make_odd_data()
    harness = StreamHarness(spark, tmp_path, data, "moment_rows", follow_moments)
    current_batches_df = current_batches(harness.tables["moment_batches"])
    moments_df = harness.tables["moment_rows"].join(current_batches_df, "batch_id")
    merged_df = merge_moments(moments_df, ["signal_type", "sensor_id", "x", "y", "z"])
    streamed_df = harness.follow_with_stops(data.rows["moment_rows"])
    assert_same_rows(streamed_df, merged_df.select("*", mean_light()))


def test_events_split_across_micro_batches_match_batch_table(spark, tmp_path):
    data = make_odd_data()
    harness = StreamHarness(spark, tmp_path, data, "sns_response", follow_light_table)
    expected_df = with_centres(
        table_statistics(harness.tables, LARGE_S2), LARGE_S2.grid
    )
    assert_same_rows(
        harness.follow_with_stops(data.rows["sns_response"]),
        expected_df.drop("std_light"),
    )


def test_late_reading_updates_sample_without_precision_loss(spark, tmp_path):
    data = ToyData()
    data.sensor(0)
    data.run(1, "large_s2", nphotons=7)
    data.event(1, 1, (1.0, 1.0, 0.0))
    data.event(1, 2, (1.0, 1.0, 0.0))
    harness = StreamHarness(spark, tmp_path, data, "sns_response", follow_light_table)

    harness.deliver([(1, 1, 0, 0, 7 * 10**10), (1, 2, 0, 0, 3)])
    assert harness.follow().first().spread == pytest.approx(100 * 2**0.5)
    harness.deliver([(1, 2, 0, 1, 7 * 10**10 - 3)])
    assert harness.follow().collect() == [(0, 10, 10, 2, 10**10, 0)]


def test_late_row_scans_only_its_run_bucket(spark, tmp_path):
    data = ToyData()
    file_ids = [0, 100, 101, 200, 300]
    data.sensor(0)
    for file_id in file_ids:
        data.run(file_id, "large_s2")
        data.event(file_id, 1, (1.0, 1.0, 0.0))
    harness = StreamHarness(spark, tmp_path, data, "sns_response", follow_light_table)
    for file_id in file_ids[:-1]:
        harness.deliver([(file_id, 1, 0, 0, 10)])
        harness.follow()

    # Corrupt files that must not be read: the other buckets and the version superseded by run 101.
    for version in (1, 2, 4):
        for file in (tmp_path / f"output/charges/version={version}").glob("*.parquet"):
            file.write_bytes(b"not to be opened")
    harness.deliver([(300, 1, 0, 0, 10), (100, 1, 0, 1, 50)])
    assert harness.follow().select("n", "mean_light").collect() == [(5, 0.2)]


def test_streaming_psf_matches_batch_until_photon_counts_differ(spark, tmp_path):
    data = make_odd_data()
    data.run(500, "large_psf", nphotons=7)
    *uniform_runs, mismatched_run = data.rows["run_files"]
    harness = StreamHarness(spark, tmp_path, data, "run_files", arrivals.follow_psf)
    sums_df = ring_sums(Production.of(harness.tables, LARGE_PSF), LARGE_PSF)
    assert_same_rows(
        harness.follow_with_stops(uniform_runs), psf_cells(sums_df, LARGE_PSF, 1000)
    )
    harness.deliver([mismatched_run])
    assert_same_rows(harness.follow(), psf_cells(sums_df, LARGE_PSF, None))


def test_late_file_is_counted_on_its_completion_date(spark, tmp_path):
    data = ToyData()
    hour = timedelta(hours=1)
    day = timedelta(days=1)
    data.run(1, "large_s1", arrived=MONDAY + hour, finished=MONDAY)
    data.run(2, "large_s1", arrived=MONDAY + 20 * day + 23 * hour)
    data.run(3, "large_s1", arrived=MONDAY + 21 * day, finished=MONDAY + 23 * hour)
    for event_id in (1, 1, 2):
        data.event(3, event_id, (None, None, None))
    harness = StreamHarness(
        spark, tmp_path, data, "run_files", arrivals.follow_production_progress
    )
    assert sorted(harness.follow_with_stops(data.rows["run_files"]).collect()) == [
        ("large_s1", MONDAY.date(), 2, 1, 2, 1),
        ("large_s1", (MONDAY + 20 * day).date(), 1, 0, 0, 1),
    ]


def test_out_of_order_run_moves_cell_readiness_earlier(spark, tmp_path):
    data = ToyData()
    for file_id in range(14):
        data.run(file_id, "large_s2", arrived=MONDAY + timedelta(days=file_id // 2))
        for _ in range(4 if file_id == 0 else 1):
            data.event(file_id, 1, (1.0, 1.0, None))
    data.event(5, 2, (21.0, 1.0, None))
    earliest_run, *later_runs = data.rows["run_files"]
    harness = StreamHarness(
        spark, tmp_path, data, "run_files", arrivals.follow_cell_readiness
    )

    def collect_readiness(cells_df):
        return sorted(cells_df.select("x", "point_count", "ready_file_id").collect())

    assert collect_readiness(harness.follow_with_stops(later_runs)) == [
        (10, 13, 10),
        (30, 1, None),
    ]
    harness.deliver([earliest_run])
    assert collect_readiness(harness.follow()) == [(10, 17, 6), (30, 1, None)]
