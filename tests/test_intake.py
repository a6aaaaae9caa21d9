"""Tests for ingesting directories of run files."""

import os
import re
from pathlib import Path

import pytest

from lumigrid.cli import main
from lumigrid.plans.intake import RunWarehouse
from lumigrid.plans.light_tables import table_statistics
from lumigrid.plans.production import Production
from lumigrid.settings import LARGE_S2
from lumigrid.sources.run_folders import RunLayout
from lumigrid.sources.schemas import RUN_TABLES
from lumigrid.sources.tables import Tables
from tests.comparing import assert_same_rows
from tests.faults import corrupt_files, stop_at_commit
from tests.toy_data import INF, ToyData, write_rows, write_run


@pytest.fixture
def data():
    data = ToyData()
    data.sensor(0)
    data.run(1, "large_s2")
    data.run(2, "small_s1", nphotons=0)
    data.run(4, "large_s2")
    data.event(1, 1, (1.0, 1.0, None), [(0, 5), (0, 5)])
    data.event(1, 2, (INF, 1.0, 0.0), [(0, 6)])
    data.event(1, 3, None, [(0, 7)])
    data.event(2, 3, (None, 1.0, 0.0), [(0, 8)])
    data.event(3, 1, (1.0, 1.0, 0.0), [(0, 9)])
    data.event(4, 1, (1.0, 1.0, 0.0), [(0, 30)])
    return data


def write_mixed_layout(data, root):
    """Write runs 1 and 2 to one file, run 3 to a nested folder and run 4 to a directly listed file."""
    runs_by_path = {
        "flat/a.parquet": (1, 2),
        "jobs/job é 3/out/b.parquet": (3,),
        "c.parquet": (4,),
    }
    for table in RUN_TABLES:
        for path, file_ids in runs_by_path.items():
            write_rows(
                root / table / path,
                table,
                (r for r in data.rows[table] if r[0] in file_ids),
            )
        (root / table / "flat/job.log").write_text("not a table")
    source_names = ("flat", "jobs", "c.parquet", "flat/a.parquet")
    return {
        table: [str(root / table / name) for name in source_names]
        for table in RUN_TABLES
    }


EXPECTED_REPORT = {
    ("run_config", "loaded"): (2, 2),
    ("run_config", "no_photons"): (1, 1),
    ("particles", "loaded"): (2, 2),
    ("particles", "no_position"): (1, 1),
    ("particles", "no_photons"): (1, 1),
    ("particles", "unlisted_file"): (1, 1),
    ("sns_response", "loaded"): (4, 2),
    ("sns_response", "no_event"): (1, 1),
    ("sns_response", "no_photons"): (1, 1),
    ("sns_response", "unlisted_file"): (1, 1),
}


def report(warehouse):
    return {row[:2]: row[2:] for row in warehouse.report().collect()}


def test_ingest_is_idempotent_and_quarantines_invalid_rows(
    spark, data, tmp_path, capsys
):
    tables = Tables(spark, data.write(tmp_path / "in"))
    sources = write_mixed_layout(data, tmp_path / "runs")
    warehouse = RunWarehouse(spark, str(tmp_path / "out"))
    with stop_at_commit(1, folder="sns_response"):
        warehouse.ingest(tables["run_files"], sources)
    for _ in range(2):
        warehouse.ingest(tables["run_files"], sources)
        assert report(warehouse) == EXPECTED_REPORT

    quarantined = (
        warehouse.quarantine("sns_response").select("charge", "status").collect()
    )
    assert sorted(quarantined) == [
        (7, "no_event"),
        (8, "no_photons"),
        (9, "unlisted_file"),
    ]
    assert list(
        tmp_path.glob("out/particles/rows/*/zone=loaded/production=large_s2/*.parquet")
    )
    stats_df = table_statistics(warehouse.as_tables(tables), LARGE_S2)
    stats_df.explain("formatted")
    assert re.search(
        r"PartitionFilters: .*production#\d+ = large_s2", capsys.readouterr().out
    )
    assert_same_rows(stats_df, table_statistics(tables, LARGE_S2))


def test_late_file_is_validated_against_stored_rows(spark, data, tmp_path):
    tables = Tables(spark, data.write(tmp_path / "in"))
    sources = write_mixed_layout(data, tmp_path / "runs")
    warehouse = RunWarehouse(spark, str(tmp_path / "out"))
    warehouse.ingest(tables["run_files"], sources)

    late_file = tmp_path / "runs/sns_response/flat/late.parquet"
    write_rows(late_file, "sns_response", [(1, 2, 0, 9, 1), (4, 2, 0, 9, 1)])
    os.utime(late_file, (0, 0))
    warehouse.ingest(tables["run_files"], sources)
    updated_counts = {
        ("sns_response", "loaded"): (5, 2),
        ("sns_response", "no_event"): (2, 2),
    }
    assert report(warehouse) == EXPECTED_REPORT | updated_counts


def test_quarantined_second_particle_still_excludes_event(spark, data, tmp_path):
    data.event(1, 1, (None, None, None))
    tables = Tables(spark, data.write(tmp_path / "in"))
    sources = write_mixed_layout(data, tmp_path / "runs")
    warehouse = RunWarehouse(spark, str(tmp_path / "out"))
    warehouse.ingest(tables["run_files"], sources)
    stored, raw = (
        Production.of(t, LARGE_S2) for t in (warehouse.as_tables(tables), tables)
    )
    assert_same_rows(stored.single_points(), raw.single_points())


def test_recheck_after_out_of_order_ingest_matches_full_load(spark, odd_dir, tmp_path):
    run_files_df = Tables(spark, odd_dir)["run_files"]
    sources = {name: [f"{odd_dir}/{name}.parquet"] for name in RUN_TABLES}
    full_load, incremental = (
        RunWarehouse(spark, str(tmp_path / name)) for name in ("one", "many")
    )
    full_load.ingest(run_files_df, sources)

    empty_sources = {
        name: [str(tmp_path / f"{name}.parquet")]
        for name in ("run_config", "particles")
    }
    for name, (path,) in empty_sources.items():
        write_rows(Path(path), name, [])
    incremental.ingest(run_files_df.filter("file_id < 30"), sources | empty_sources)
    incremental.ingest(run_files_df.filter("file_id < 45"), sources)
    assert incremental.rows("sns_response").filter("zone = 'loaded'").isEmpty()
    with stop_at_commit(1, folder="sns_response"):
        incremental.recheck(run_files_df)
    incremental.recheck(run_files_df)
    assert_same_rows(incremental.report(), full_load.report())

    assert main(["compact", str(tmp_path / "many")]) == 0
    superseded = [
        f
        for folder in incremental.unused_folders()
        for f in Path(folder).rglob("*.parquet")
    ]
    corrupt_files(superseded)
    incremental.ingest(run_files_df, sources)
    for name in RUN_TABLES:
        assert_same_rows(incremental.rows(name), full_load.rows(name), 0)


def overwrite_run_file(path, table, rows):
    """Overwrite a file and backdate its mtime to simulate a resubmitted job with clock skew."""
    earlier_mtime = path.stat().st_mtime - 60
    write_rows(path, table, rows)
    os.utime(path, (earlier_mtime, earlier_mtime))


def assert_same_tables(warehouse, expected):
    for name in RUN_TABLES:
        assert_same_rows(warehouse.rows(name), expected.rows(name), 0)


@pytest.mark.parametrize("broadcast_rows", [-1, 100])
def test_reingesting_overwritten_files_matches_fresh_load(
    spark, data, tmp_path, monkeypatch, broadcast_rows
):
    run_files_df = Tables(spark, data.write(tmp_path / "in"))["run_files"]
    sources = write_mixed_layout(data, root := tmp_path / "runs")
    warehouse, fresh = (
        RunWarehouse(spark, str(tmp_path / name)) for name in ("out", "fresh")
    )
    warehouse.ingest(run_files_df, sources)
    snapshot_df = warehouse.report()

    # Run 2 gains a photon count and loses its particle, and run 1's particles change events.
    config_rows = [(*row[:2], "100") for row in data.rows["run_config"] if row[0] < 3]
    overwrite_run_file(root / "run_config/flat/a.parquet", "run_config", config_rows)
    overwrite_run_file(
        root / "particles/flat/a.parquet",
        "particles",
        [(1, 3, 1, "photon", 1.0, 1.0, 0.0)],
    )
    fresh.ingest(run_files_df, sources)
    monkeypatch.setattr("lumigrid.distribution.MAX_BROADCAST_ROWS", broadcast_rows)
    with stop_at_commit(1, folder="sns_response"):
        warehouse.ingest(run_files_df, sources)
    warehouse.ingest(run_files_df, sources)

    assert_same_tables(warehouse, fresh)
    loaded = warehouse.rows("sns_response").filter("zone = 'loaded'").collect()
    assert sorted(row.charge for row in loaded) == [7, 30]
    rewritten_df = spark.read.parquet(f"{tmp_path}/out/sns_response/rows/version=3")
    assert {row.file_id for row in rewritten_df.collect()} == {1, 2}
    assert {row[:2]: row[2:] for row in snapshot_df.collect()} == EXPECTED_REPORT


def test_run_identified_by_path_is_reingested_after_recheck_and_compaction(
    spark, data, tmp_path
):
    run_files_df = Tables(spark, data.write(tmp_path / "in"))["run_files"]
    root = tmp_path / "runs"
    warehouse = RunWarehouse(spark, str(tmp_path / "out"))
    path_templates = {
        run[0]: f"{root}/{run[1]}.{{}}.parquet" for run in data.rows["run_files"]
    }

    def ingest(files_df):
        warehouse.ingest(
            files_df, dict.fromkeys(RUN_TABLES, [str(root)]), RunLayout(str(root))
        )

    def overwrite_and_ingest(charges, mtime):
        data.rows["sns_response"] = [(4, 1, 0, 0, charge) for charge in charges]
        write_run(data, 4, path_templates[4], ["sns_response"])
        os.utime(path_templates[4].format("sns_response"), (mtime, mtime))
        ingest(run_files_df)

    def get_charge_by_run():
        loaded_df = warehouse.rows("sns_response").filter("zone = 'loaded'")
        return dict(loaded_df.groupBy("file_id").sum("charge").collect())

    for file_id, template in path_templates.items():
        write_run(data, file_id, template)
    ingest(run_files_df.filter("file_id != 4"))
    warehouse.recheck(run_files_df)
    overwrite_and_ingest([1, 2], mtime=10)
    assert get_charge_by_run() == {1: 16, 4: 3}

    warehouse.compact()
    corrupt_files(
        file
        for folder in warehouse.unused_folders()
        for file in Path(folder).rglob("*.parquet")
    )
    assert get_charge_by_run() == {1: 16, 4: 3}
    overwrite_and_ingest([], mtime=20)
    versions = sorted(tmp_path.glob("out/*/_versions/*"))
    ingest(run_files_df)
    assert (
        get_charge_by_run() == {1: 16}
        and sorted(tmp_path.glob("out/*/_versions/*")) == versions
    )
