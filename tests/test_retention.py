"""Tests for product version pinning and retention."""

from pathlib import Path

import pytest
from pyspark.sql import functions as F

from lumigrid.plans import light_tables_sql, weekly_releases_sql
from lumigrid.plans.weekly_releases import retire_product_versions
from lumigrid.sources.products import Product, publish_product, read_product
from lumigrid.sources.retention import ProductVersions
from tests.comparing import assert_same_rows, run_sql
from tests.faults import stop_at_commit


def publish_versions(versions, *values):
    for value in values:
        df = versions.spark.range(value, value + 1, numPartitions=1)
        publish_product(versions, Product({"table": df}, ["id"], {"k": "v"}))


def read_available_values(versions):
    dfs = (
        read_product(versions.spark, versions.path, version=n)
        for n in versions.versions()
    )
    return [df.first().id for df in dfs]


def list_versions_on_disk(folder):
    return sorted(
        {int(path.name.partition("=")[2]) for path in folder.glob("*/version=*")}
    )


@pytest.fixture
def versions(spark, tmp_path):
    return ProductVersions(spark, str(tmp_path))


def test_cleanup_retains_latest_and_pinned_versions(spark, versions, tmp_path):
    publish_versions(versions, 10, 20, 30)
    with stop_at_commit(1):
        publish_versions(versions, 40)
    with pytest.raises(Exception, match="made-up fault"):
        versions.commit(
            {"table": spark.range(1).filter(F.raise_error("made-up fault").isNull())}
        )
    publish_versions(versions, 60, 70)
    for version in (1, 2, 7):
        versions.pin(version)
    versions.unpin(2)
    assert list_versions_on_disk(tmp_path) == [1, 2, 3, 4, 5, 6, 7]

    assert versions.clean_up(keep=2) == [] and list_versions_on_disk(tmp_path) == [
        1,
        6,
        7,
    ]
    assert versions.statuses() == {
        1: "pinned",
        2: "removed",
        3: "removed",
        6: "kept",
        7: "current",
    }
    assert read_available_values(versions) == [10, 60, 70]
    for operation in (
        versions.pin,
        lambda version: read_product(spark, versions.path, version=version),
    ):
        with pytest.raises(FileNotFoundError, match="no version 2"):
            operation(2)

    mtimes_before = {path: path.stat().st_mtime_ns for path in tmp_path.rglob("*")}
    versions.clean_up(keep=2)
    assert {
        path: path.stat().st_mtime_ns for path in tmp_path.rglob("*")
    } == mtimes_before
    publish_versions(versions, 80)
    assert versions.versions() == [1, 6, 7, 8]


def test_cleanup_deletes_only_files_written_by_same_instance(spark, versions, tmp_path):
    publish_versions(ProductVersions(spark, str(tmp_path)), 10)
    existing_files = set(tmp_path.glob("*/version=1/*"))
    publish_versions(versions, 20, 30)
    notes_file = tmp_path / "table/version=2/analysis notes.txt"
    notes_file.write_text("keep me")

    remaining_dirs = versions.clean_up(keep=1)
    assert read_available_values(versions) == [30]
    assert set(tmp_path.glob("*/version=[12]/*")) == {*existing_files, notes_file}
    assert set(map(Path, remaining_dirs)) == {
        file.parent for file in (*existing_files, notes_file)
    }


def test_interrupted_cleanup_does_not_expose_partial_versions(
    versions, tmp_path, monkeypatch
):
    def fail_delete(version):
        raise RuntimeError("stopped by the test")

    publish_versions(versions, 10, 20, 30)
    with monkeypatch.context() as patch, pytest.raises(RuntimeError):
        patch.setattr(versions, "_delete_written", fail_delete)
        versions.clean_up(keep=1)
    assert read_available_values(versions) == [30] and list_versions_on_disk(
        tmp_path
    ) == [1, 2, 3]
    assert versions.clean_up(keep=3) == [] and list_versions_on_disk(tmp_path) == [3]


def test_aborted_draft_cannot_be_committed(spark, versions):
    draft = versions.draft()
    draft.write("table", spark.range(1))
    with pytest.raises(ValueError, match="current version"):
        versions.clean_up(keep=0)
    versions.clean_up(keep=1)
    with pytest.raises(OSError, match="given up"):
        draft.commit()
    assert versions.statuses() == {}


def test_weekly_releases_resume_and_publish_complete_product(spark, odd_dir, tmp_path):
    with stop_at_commit(3):
        retire_product_versions(spark, odd_dir, str(tmp_path))
    for _ in range(2):
        history_df = retire_product_versions(spark, odd_dir, str(tmp_path))
    assert_same_rows(
        history_df, run_sql(weekly_releases_sql.RELEASES_AFTER_CLEANUP, odd_dir)
    )
    queries = {
        "table": light_tables_sql.LARGE_S2_MEANS,
        "error": light_tables_sql.LARGE_S2_SPREADS,
    }
    for member, sql in queries.items():
        latest_df = read_product(spark, str(tmp_path / "weekly_light_table_s2"), member)
        assert_same_rows(latest_df, run_sql(sql, odd_dir))
