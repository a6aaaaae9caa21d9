"""Tests for path-identified runs and the run archive, which is organised by production and run."""

import re
from datetime import timedelta
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from lumigrid.cli import main
from lumigrid.plans import light_tables_sql, stored_runs_sql
from lumigrid.plans.intake import RunWarehouse
from lumigrid.plans.light_tables import light_table_s2
from lumigrid.plans.stored_runs import archive_overview, curate_run_archive
from lumigrid.sources import run_archive, run_folders
from lumigrid.sources.run_archive import RunArchive
from lumigrid.sources.run_folders import RunLayout, scan_runs
from lumigrid.sources.schemas import EVENT_KEY, RUN_TABLES
from lumigrid.sources.tables import Tables
from tests.comparing import assert_same_rows, make_df, run_sql
from tests.faults import corrupt_files, stop_at_commit
from tests.toy_data import MONDAY, ToyData, write_run

# Covers two submissions with the same job number, and paths that differ only in case or escaping.
PATHS = {
    1: "march/job_7.h5",
    2: "april/job_7.h5",
    3: "April/job_7.h5",
    4: "a b+/7",
    5: "a%20b+/7",
}


@pytest.fixture
def data():
    """Build runs that each contain event 0, with x = run number and charge = 10 * run number."""
    data = ToyData()
    data.sensor(0)
    for run_number, path in PATHS.items():
        data.run(run_number, "large_s2" if run_number < 5 else "large_s1", path=path)
        data.event(
            run_number,
            0,
            (float(run_number), 1.0, 0.0),
            [(0, 4 * run_number), (0, 6 * run_number)],
        )
    return data


class ArchiveHarness:
    """Test harness that writes run files to a directory and loads them into an archive."""

    def __init__(self, spark, data, folder):
        self.data, self.root = data, folder / "run files"
        self.tables = Tables(spark, data.write(folder / "tables"))
        self.archive = RunArchive(spark, str(folder / "archive"))

    def deliver(self, run_number, suffix=".{}.parquet", tables=RUN_TABLES[:3]):
        write_run(
            self.data, run_number, f"{self.root}/{PATHS[run_number]}{suffix}", tables
        )

    def load(self, *paths, listed="true"):
        paths = [str(self.root / path) for path in paths or [""]]
        manifest_df = self.tables["run_files"].filter(listed)
        self.archive.load_files(paths, RunLayout(str(self.root)), manifest_df)

    def overview(self):
        rows = archive_overview(self.archive, self.tables).collect()
        return {
            row.file_path: (row.reading_rows, row.n, row.mean_light) for row in rows
        }

    def ids(self):
        return dict(self.archive.runs().select("file_path", "file_id").collect())


@pytest.fixture
def store(spark, data, tmp_path):
    return ArchiveHarness(spark, data, tmp_path)


def test_tables_without_file_id_join_within_same_run(spark, store):
    for run_number in PATHS:
        store.deliver(run_number, "/{}.parquet" if run_number % 2 else ".{}.parquet")
    (store.root / "march/notes.txt").write_text("not a table")
    particles_df, readings_df = (
        scan_runs(spark, [str(store.root)], table, RunLayout(f"file://{store.root}/"))
        for table in ("particles", "sns_response")
    )
    joined_df = (
        particles_df.join(readings_df, EVENT_KEY)
        .groupBy("initial_x")
        .agg(F.sum("charge"))
    )
    assert sorted(joined_df.collect()) == [
        (run_number, 10 * run_number) for run_number in PATHS
    ]
    with pytest.raises(ValueError, match="is not below"):
        scan_runs(
            spark, [str(store.root)], "particles", RunLayout(str(store.root / "april"))
        )


def test_incremental_loads_are_idempotent_and_keep_run_ids_stable(store, tmp_path):
    for run_number in (1, 2, 4, 5):
        store.deliver(run_number)
    store.deliver(3, tables=["run_config", "particles"])
    store.load("march", "April", "april/job_7.h5.particles.parquet", "march")
    initial_ids = store.ids()
    runs_without_readings = dict.fromkeys([PATHS[2], PATHS[3]], (0, 0, None))
    assert store.overview() == {PATHS[1]: (2, 1, 0.1), **runs_without_readings}

    for part in (0, 1):
        store.deliver(3, f".part-{part}.{{}}.parquet", ["sns_response"])
    store.load(listed="file_id != 4")
    assert PATHS[4] not in store.ids()
    store.root = store.root.rename(tmp_path / "moved")
    for _ in range(2):
        store.load()
    expected = {path: (2, 1, run_number / 10) for run_number, path in PATHS.items()}
    assert store.overview() == expected | {PATHS[3]: (4, 1, 0.6)}
    assert store.ids().items() > initial_ids.items()
    assert len(list((tmp_path / "archive/_versions").glob("*.json"))) == 3


def test_warehouse_validates_and_ingests_files_without_file_id(spark, store, tmp_path):
    warehouse = RunWarehouse(spark, str(tmp_path / "warehouse"))
    root = str(store.root)
    manifest_df = store.tables["run_files"].filter("file_id != 3")
    for run_numbers in ([1], [2, 3]):
        for run_number in run_numbers:
            store.deliver(run_number)
        warehouse.ingest(
            manifest_df, dict.fromkeys(RUN_TABLES, [root]), RunLayout(root)
        )
    loaded_tables = warehouse.as_tables(store.tables)
    charges_df = loaded_tables["sns_response"].groupBy("file_id").agg(F.sum("charge"))
    assert sorted(charges_df.collect()) == [(1, 10), (2, 20)]
    assert light_table_s2(spark, loaded_tables).first().pmt_0 == pytest.approx(0.15)
    quarantined_df = warehouse.quarantine("particles").select("initial_x", "status")
    assert quarantined_df.collect() == [(3, "unlisted_file")]

    io_args = ["--input", store.tables.folder, "--output", str(tmp_path / "warehouse")]
    assert main(["ingest", root, "--root", root, *io_args, "--recheck"]) == 0
    charges_df = (
        warehouse.as_tables(store.tables)["sns_response"]
        .groupBy("file_id")
        .sum("charge")
    )
    assert sorted(charges_df.collect()) == [(1, 10), (2, 20), (3, 30)]
    assert warehouse.quarantine("particles").isEmpty()


def test_load_uses_distributed_file_listing(store, monkeypatch):
    monkeypatch.setattr(
        run_folders, "_read", lambda *_, **__: pytest.fail("listed in one process")
    )
    store.deliver(4)
    store.load()
    assert store.overview() == {PATHS[4]: (2, 1, 0.4)}


def test_spark_reader_fallback_returns_same_rows(spark, store, monkeypatch):
    for run_number in PATHS:
        store.deliver(run_number)
    scan_args = spark, [str(store.root)], "sns_response", RunLayout(str(store.root))
    task_scan_df = scan_runs(*scan_args)
    monkeypatch.setattr(run_folders, "tasks_can_open", lambda *_: False)
    assert_same_rows(task_scan_df, scan_runs(*scan_args))


def test_interrupted_load_commits_nothing_and_can_be_retried(store):
    store.deliver(1)
    with stop_at_commit(1):
        store.load()
    assert store.overview() == {}
    store.load()
    assert store.overview() == {PATHS[1]: (2, 1, 0.1)}


def test_rejects_path_hash_collisions(store, monkeypatch):
    for module in (run_archive, run_folders):
        monkeypatch.setattr(module, "run_id", lambda path: F.xxhash64(F.lower(path)))
    store.deliver(2)
    store.deliver(3)
    with pytest.raises(ValueError, match="same id"):
        store.load()
    assert store.ids() == {}


def test_light_table_prunes_partitions_by_production(spark, odd_dir, tmp_path):
    tables = Tables(spark, odd_dir)
    archive = RunArchive(spark, str(tmp_path / "archive"))
    manifest_df = tables["run_files"]
    for runs_df in (manifest_df.filter("file_id % 2 = 0"), manifest_df, manifest_df):
        archive.load_tables(tables.replace(run_files=runs_df))
    archived = archive.as_tables(tables)
    for name in (*RUN_TABLES, "run_files"):
        assert_same_rows(
            archived[name], tables[name].join(manifest_df, "file_id", "left_semi"), 0
        )

    files = tmp_path.glob("archive/*/*/production=*/*.parquet")
    corrupt_files(file for file in files if file.parent.name != "production=large_s2")
    light_table_df = light_table_s2(spark, archived)
    assert_same_rows(light_table_df, run_sql(light_tables_sql.LARGE_S2_MEANS, odd_dir))


def test_index_prunes_files_for_non_adjacent_runs(
    spark, odd_dir, tmp_path, many_partitions
):
    tables = Tables(spark, odd_dir)
    archive = RunArchive(spark, str(tmp_path))
    single_production_df = tables["run_files"].withColumn(
        "production", F.lit("odd name/50%")
    )
    archive.load_tables(tables.replace(run_files=single_production_df))
    index_rows = archive.index().filter("table_name = 'sns_response'").collect()
    boundary_ids = [agg_fn(row.file_id for row in index_rows) for agg_fn in (min, max)]
    required_files = {
        Path(row.part).name for row in index_rows if row.file_id in boundary_ids
    }
    corrupt_files(
        file
        for file in tmp_path.glob("sns_response/**/*.parquet")
        if file.name not in required_files
    )

    selected = archive.as_tables(tables, only=make_df(spark, file_id=boundary_ids))
    for name in ("sns_response", "particles"):
        assert_same_rows(
            selected[name], tables[name].filter(F.col("file_id").isin(boundary_ids))
        )
    assert len(required_files) == 2
    assert archive.as_tables(tables, make_df(spark, file_id=[-99]))[
        "sns_response"
    ].isEmpty()


def resubmit_run(store, run_number, charge):
    """Overwrite a run's files to simulate a resubmitted job that produces a single reading."""
    readings = store.data.rows["sns_response"]
    readings[:] = [row for row in readings if row[0] != run_number] + [
        (run_number, 0, 0, 0, charge)
    ]
    store.deliver(run_number)


def scanned_versions(df):
    return {int(re.search(r"version=(\d+)", file)[1]) for file in df.inputFiles()}


def test_overwritten_source_files_replace_archived_run(spark, store):
    for run_number in (1, 2):
        store.deliver(run_number)
    store.load()
    ids = store.ids()
    resubmit_run(store, 1, 70)
    store.load()
    assert store.overview() == {PATHS[1]: (1, 1, 0.7), PATHS[2]: (2, 1, 0.2)}

    store.archive.withdraw(make_df(spark, file_id=[ids[PATHS[2]], 404]))
    store.archive.compact(everything=True)
    store.deliver(2, ".part-1.{}.parquet", ["sns_response"])
    store.load()
    assert store.overview() == {PATHS[1]: (1, 1, 0.7)}

    resubmit_run(store, 2, 30)
    store.load()
    assert store.overview() == {PATHS[1]: (1, 1, 0.7), PATHS[2]: (3, 1, 0.5)}
    assert store.ids() == ids and store.archive.withdrawn().isEmpty()


def test_compaction_merges_small_loads_without_rewriting_large_load(
    spark, data, tmp_path
):
    data.event(5, 1, None, [(0, 1)] * 200)
    tables = Tables(spark, data.write(tmp_path / "in"))
    archive = RunArchive(spark, str(tmp_path))
    archive.load_tables(tables)
    snapshot_df = archive.as_tables(tables)["sns_response"]

    def sum_charges(df):
        return dict(df.groupBy("file_id").sum("charge").collect())

    expected = initial_charges = sum_charges(snapshot_df)
    for factor, run in enumerate([1, -2, 1, -3, 2], 2):
        selected = make_df(spark, file_id=[abs(run)])
        if run > 0:
            scaled_df = tables["sns_response"].withColumn(
                "charge", F.col("charge") * factor
            )
            archive.load_tables(tables.replace(sns_response=scaled_df), redo=selected)
            expected = expected | {run: initial_charges[run] * factor}
        else:
            archive.withdraw(selected)
            expected = {
                file_id: charge
                for file_id, charge in expected.items()
                if file_id != -run
            }
    with stop_at_commit(1):
        archive.compact()
    assert sum_charges(archive.as_tables(tables)["sns_response"]) == expected

    archive.compact()
    assert sum_charges(snapshot_df) == initial_charges
    corrupt_files(
        file
        for folder in archive.unused_folders()
        for file in Path(folder).rglob("*.parquet")
    )
    readings_df = archive.as_tables(tables)["sns_response"]
    assert sum_charges(readings_df) == expected and scanned_versions(readings_df) == {
        1,
        8,
    }
    selected = archive.as_tables(tables, only=make_df(spark, file_id=[1, 3, 4]))
    assert sum_charges(selected["sns_response"]) == {
        run: expected[run] for run in (1, 4)
    }

    archive.compact(everything=True)
    archive.load_tables(tables)
    readings_df = archive.as_tables(tables)["sns_response"]
    assert sum_charges(readings_df) == expected and scanned_versions(readings_df) == {9}
    assert (
        sum_charges(spark.read.parquet(f"{tmp_path}/sns_response/version=9"))
        == expected
    )
    index_total_df = (
        archive.index().filter("table_name = 'sns_response'").agg(F.sum("row_count"))
    )
    assert index_total_df.first()[0] == readings_df.count()
    assert archive.withdrawn().collect() == [(3,)]


@pytest.mark.parametrize("broadcast_rows", [-1, 100])
def test_withdrawing_runs_preserves_partition_pruning(
    spark, store, monkeypatch, broadcast_rows
):
    store.archive.load_tables(store.tables)
    store.archive.withdraw(make_df(spark, file_id=[1]))
    corrupt_files(store.root.parent.glob("archive/*/*/production=large_s1/*.parquet"))
    monkeypatch.setattr("lumigrid.distribution.MAX_BROADCAST_ROWS", broadcast_rows)
    readings_df = store.archive.as_tables(store.tables).of_production("large_s2")[
        "sns_response"
    ]
    assert_same_rows(
        readings_df, store.tables["sns_response"].filter("file_id IN (2, 3, 4)")
    )


@pytest.fixture
def weekly_dir(tmp_path):
    """Write three weeks of runs, with ids interleaved at 64-id block edges, and two unlisted runs."""
    data = ToyData()
    for i, file_id in enumerate(
        [-(2**63), -65, -64, -1, 0, 31, 32, 63, 64, 127, 2**63 - 1]
    ):
        arrived_at = MONDAY + timedelta(weeks=i % 3)
        data.run(
            file_id, f"large_s{1 + i % 2}", 100 if file_id else None, arrived=arrived_at
        )
        data.event(file_id, 0, (1.0, 1.0, 0.0), [(0, i), (1, 2)])
    for unlisted_id in (62, 500):
        data.event(unlisted_id, 0, None, [(0, 9)])
    return data.write(tmp_path / "tables")


def test_weekly_loads_read_each_row_once(spark, weekly_dir, tmp_path):
    tables = Tables(spark, weekly_dir)
    rows_read = spark.sparkContext.accumulator(0)

    def count_rows(batches):
        for batch in batches:
            rows_read.add(batch.num_rows)
            yield batch

    readings_df = tables["sns_response"]
    instrumented = tables.replace(
        sns_response=readings_df.mapInArrow(count_rows, readings_df.schema)
    )
    report_df = curate_run_archive(spark, instrumented, str(tmp_path))
    assert_same_rows(
        report_df, run_sql(stored_runs_sql.ARCHIVED_ROWS_PER_RUN, weekly_dir)
    )
    assert rows_read.value == readings_df.count()


def test_committed_weekly_loads_survive_interruption(spark, weekly_dir, tmp_path):
    tables = Tables(spark, weekly_dir)
    archive = RunArchive(spark, f"{tmp_path}/curated_archive")
    with stop_at_commit(2):
        curate_run_archive(spark, tables, str(tmp_path))
    manifest_df = tables["run_files"]
    assert_same_rows(archive.runs(), manifest_df.filter(F.col("arrived_at") == MONDAY))

    archive.load_tables(tables, per=F.col("arrived_at"))
    readings_df = archive.as_tables(tables)["sns_response"]
    assert_same_rows(
        readings_df, tables["sns_response"].join(manifest_df, "file_id", "left_semi")
    )
    assert len(scanned_versions(readings_df)) == 3 and 1 in scanned_versions(
        readings_df
    )
    index_df = (
        archive.index()
        .filter("table_name = 'sns_response'")
        .select("file_id", "row_count")
    )
    assert sorted(index_df.collect()) == sorted(
        readings_df.groupBy("file_id").count().collect()
    )
