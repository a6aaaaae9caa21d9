"""Tests for batch job idempotency and recovery after interruption."""

from dataclasses import replace
from datetime import timedelta

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from lumigrid.plans import (
    archive,
    archive_sql,
    delivered_sums,
    delivered_sums_sql,
    incremental,
    incremental_sql,
    release,
    two_step,
    two_step_sql,
)
from lumigrid.plans.production import GridMismatchError
from lumigrid.settings import (
    LARGE_S2,
    SMALL_S1,
    SMALL_S2,
    TWO_STEP_S1_GRID,
    TWO_STEP_S2,
)
from lumigrid.sources.keyed_store import KeyedStore
from lumigrid.sources.products import read_product
from lumigrid.sources.schemas import RUN_TABLES
from lumigrid.sources.tables import Tables
from lumigrid.sources.versions import VersionedFolder
from tests.comparing import assert_same_rows, run_sql
from tests.faults import stop_at_commit
from tests.toy_data import MONDAY, PHOTONS_KEY, ToyData


def versions(spark, folder):
    return VersionedFolder(spark, str(folder)).versions()


def test_archive_is_exact_compressed_copy_after_rerun(spark, odd_dir, tmp_path):
    for _ in range(2):
        archive.compact_runs(spark, odd_dir, str(tmp_path))
    store = VersionedFolder(spark, str(tmp_path / "archive"))
    for name in RUN_TABLES:
        original = pq.read_table(f"{odd_dir}/{name}.parquet")
        assert_same_rows(store.read(name), original, tolerance=0)
    for file in tmp_path.rglob("*.parquet"):
        assert pq.read_metadata(file).row_group(0).column(0).compression == "ZSTD"


def test_slim_archive_replaces_only_reprocessed_run(spark, odd_dir, tmp_path):
    tables = Tables(spark, odd_dir)
    store = KeyedStore(spark, str(tmp_path), "file_id")
    expected = run_sql(archive_sql.PMT_CHARGE_PER_POINT, odd_dir)
    reprocessed_id = expected["file_id"][0].as_py()
    archive.write_slim_archive(tables, store)
    updated_tables = tables.replace(
        run_files=tables["run_files"].filter(F.col("file_id") == reprocessed_id),
        sns_response=tables["sns_response"].withColumn("charge", 2 * F.col("charge")),
    )
    archive.write_slim_archive(updated_tables, store)

    sql = f"""SELECT * EXCLUDE (nphotons, num_events)
        REPLACE (if(file_id = {reprocessed_id}, 2, 1) * charge AS charge)
        FROM ({archive_sql.PMT_CHARGE_PER_POINT})"""
    assert_same_rows(store.rows(), run_sql(sql, odd_dir))


def test_partial_sums_resume_and_reprocess_without_duplicates(
    spark, odd_dir, tmp_path, monkeypatch
):
    monkeypatch.setattr(two_step, "FILES_PER_COMMIT", 5)
    tables = Tables(spark, odd_dir)
    store = two_step.RunMomentStore(spark, str(tmp_path), TWO_STEP_S2)
    expected = run_sql(two_step_sql.S2_SUMS_PER_RUN, odd_dir)
    with stop_at_commit(2):
        store.update(tables)
    assert 0 < store.read().count() < expected.num_rows

    store.update(tables)
    store.update(tables)
    assert versions(spark, tmp_path) == [1, 3]
    entries_df = (
        VersionedFolder(spark, str(tmp_path)).read_all("entries").select("file_id")
    )
    assert entries_df.count() == entries_df.distinct().count()
    assert_same_rows(store.read(), expected)

    store.update(tables, redo=[expected["file_id"][0].as_py()])
    assert versions(spark, tmp_path) == [1, 3, 4]
    assert_same_rows(store.read(), expected)

    with pytest.raises(GridMismatchError):
        two_step.RunMomentStore(
            spark, str(tmp_path), replace(TWO_STEP_S2, grid=TWO_STEP_S1_GRID)
        )


def make_two_runs(production, second_photons=100):
    data = ToyData()
    data.sensor(0, detector=production.split("_")[0])
    data.run(1, production)
    data.run(2, production, nphotons=second_photons)
    data.event(1, 1, (5.0, 5.0, 0.0), [(0, 10)])
    data.event(2, 1, (5.0, 5.0, 0.0), [(0, 90)])
    return data


def test_two_step_table_excludes_withdrawn_run_until_relisted(spark, tmp_path):
    data = make_two_runs("large_s1")

    def compute_max_light(name):
        table_df = two_step.two_step_light_table_s1(
            spark, data.write(tmp_path / name), str(tmp_path)
        )
        return table_df.filter("member = 'light'").agg(F.max("pmt_0")).first()[0]

    assert compute_max_light("both") == 0.5
    withdrawn_run = data.rows["run_files"].pop()
    assert compute_max_light("one") == 0.1
    data.add("run_files", withdrawn_run)
    assert compute_max_light("again") == 0.5


def test_stored_sums_reflect_late_photon_count_reprocessing_and_withdrawal(
    spark, tmp_path
):
    data = make_two_runs("large_s2", second_photons=None)

    def update_sums(name, **options):
        input_dir = data.write(tmp_path / name)
        moments_df = two_step.write_partial_moments(
            spark, input_dir, str(tmp_path), **options
        )
        return dict(moments_df.select("file_id", "sum_q").collect())

    assert update_sums("early") == {1: 0.1}
    data.add("run_config", (2, PHOTONS_KEY, "100"))
    data.event(1, 1, None, [(0, 10)])
    assert update_sums("late") == {1: 0.1, 2: 0.9}
    assert update_sums("repaired", redo=[1, 2], withdraw=[2]) == {1: 0.2}


def test_repair_reports_changed_cells_and_reads_only_requested_runs(spark, tmp_path):
    data = make_two_runs("large_s2")
    path = str(tmp_path / "sums")
    data.run(3, "large_s2")
    data.event(2, 2, (25.0, 5.0, 0.0), [(0, 40)])
    data.event(3, 1, (45.0, 5.0, 0.0), [(0, 70)])
    store = two_step.RunMomentStore(spark, path, TWO_STEP_S2)
    store.update(Tables(spark, data.write(tmp_path / "before")))

    data.add("run_config", (1, PHOTONS_KEY, "200"))
    del data.rows["sns_response"][1:]
    reprocess_df, withdraw_df = (spark.range(i, i + 1).toDF("file_id") for i in (1, 2))
    tables = Tables(spark, data.write(tmp_path / "after"))
    changes_df = two_step.repair_moments(
        tables, TWO_STEP_S2, path, reprocess_df, withdraw_df
    )
    assert sorted(changes_df.collect()) == [
        (0, 10, 10, 2, 0.5, 1, 0.05),
        (0, 30, 10, 1, 0.4, 0, None),
    ]
    assert dict(store.read().select("file_id", "sum_q").collect()) == {1: 0.05, 3: 0.7}


def test_batch_upserts_are_idempotent_and_order_independent(spark, odd_dir, tmp_path):
    tables = Tables(spark, odd_dir)
    store = KeyedStore(spark, str(tmp_path), "task_id")

    def upsert(condition):
        batches_df = tables["moment_batches"].filter(condition)
        delivered_sums.upsert_batches(store, batches_df, tables["moment_rows"])

    upsert("batch_id >= 20")
    snapshot = store.rows().toArrow()
    with stop_at_commit(1):
        upsert("batch_id < 10")
    assert_same_rows(store.rows(), snapshot)

    for condition in ("batch_id < 10", "batch_id BETWEEN 5 AND 25", "batch_id < 10"):
        upsert(condition)
    assert versions(spark, tmp_path) == [1, 3, 4]
    assert_same_rows(
        store.rows(), run_sql(delivered_sums_sql.CURRENT_SUMS_PER_TASK, odd_dir)
    )


def test_off_grid_sums_are_quarantined(spark, tmp_path):
    data = ToyData()
    data.sensor(0)
    data.add("moment_batches", (1, "S2", 1, None, MONDAY))
    off_grid_row = (1, 0, 12.5, 10.0, -0.5, 2, 9.0, 50.0)
    data.add("moment_rows", (1, 0, 10.0, 10.0, -0.5, 2, 1.0, 0.5), off_grid_row)
    table_df = delivered_sums.merged_light_table_s2(
        spark, data.write(tmp_path / "in"), str(tmp_path)
    )
    assert table_df.agg(F.sum("pmt_total")).first()[0] == 0.5
    path = str(tmp_path / "merged_light_table_s2")
    assert read_product(spark, path, "quarantine").collect() == [off_grid_row]


def test_incremental_table_resumes_without_double_counting(spark, odd_dir, tmp_path):
    with stop_at_commit(2):
        incremental.incremental_light_table(spark, odd_dir, str(tmp_path))
    for _ in range(2):
        history_df = incremental.incremental_light_table(spark, odd_dir, str(tmp_path))
        assert_same_rows(history_df, run_sql(incremental_sql.WEEKLY_HISTORY, odd_dir))


def test_incremental_table_commits_one_version_per_week(spark, tmp_path):
    data = ToyData()
    data.sensor(0)
    for week in range(12):
        data.run(week, "large_s2", arrived=MONDAY + timedelta(weeks=week))
        data.event(week, 1, (5.0, 5.0, 0.0), [(0, 10)])
    history_df = incremental.incremental_light_table(
        spark, data.write(tmp_path / "in"), str(tmp_path)
    )
    assert sorted(row.n for row in history_df.collect()) == list(range(1, 13))
    assert versions(spark, tmp_path / "incremental_light_table") == list(range(1, 13))


def test_update_skips_processed_runs_and_backfills_late_run_into_its_week(
    spark, tmp_path
):
    data = ToyData()
    table = incremental.IncrementalLightTable(spark, str(tmp_path / "out"), LARGE_S2)
    data.sensor(0)
    data.run(1, "large_s2")
    data.event(1, 1, (5.0, 5.0, 0.0), [(0, 10)])
    table.update(Tables(spark, data.write(tmp_path / "first")))

    data.rows["sns_response"].clear()
    data.run(2, "large_s2", arrived=MONDAY - timedelta(days=30))
    data.event(2, 1, (5.0, 5.0, 0.0), [(0, 30)])
    table.update(Tables(spark, data.write(tmp_path / "second")))

    assert sorted(table.history().collect()) == [
        (MONDAY.date() - timedelta(weeks=5), 0, 10, 10, 1, 1, 0.3),
        (MONDAY.date(), 0, 10, 10, 1, 2, 0.2),
    ]
    current_row = table.current().first()
    assert (current_row.n, current_row.mean_light, current_row.spread) == pytest.approx(
        (2, 0.2, 50)
    )


def test_resumed_release_builds_only_unfinished_or_stale_products(
    spark, odd_dir, tmp_path
):
    tables = Tables(spark, odd_dir)
    products = [SMALL_S1, SMALL_S2]
    run_files_df = tables["run_files"]
    dropped_id = run_files_df.filter("production = 'small_s1'").first().file_id
    filtered_tables = tables.replace(
        run_files=run_files_df.filter(F.col("file_id") != dropped_id)
    )

    def list_product_versions():
        return [
            versions(spark, tmp_path / f"small_light_table_{s}") for s in ("s1", "s2")
        ]

    for input_tables in (tables, filtered_tables):
        with stop_at_commit(1, folder="small_light_table_s2"):
            release.build_release(input_tables, str(tmp_path), products)
    assert list_product_versions() == [[1, 2], []]
    release.build_release(filtered_tables, str(tmp_path), products)
    assert list_product_versions() == [[1, 2], [3]]


def test_completed_release_is_rebuilt_on_rerun(spark, tmp_path):
    data = make_two_runs("small_s1", second_photons=None)
    data.event(2, 2, (45.0, 5.0, 0.0), [(0, 90)])

    def run_release(name):
        input_dir = data.write(tmp_path / name)
        return release.build_products(
            spark, input_dir, str(tmp_path), [("small", "S1")]
        ).first()

    assert run_release("early").table_rows == 1
    data.add("run_config", (2, PHOTONS_KEY, "100"))
    assert run_release("late").table_rows == 2


def test_unknown_product_raises_before_any_write(spark, odd_dir, tmp_path):
    with pytest.raises(ValueError, match="no product for large S3"):
        release.build_products(
            spark, odd_dir, str(tmp_path), [("large", "S1"), ("large", "S3")]
        )
    assert not list(tmp_path.iterdir())
