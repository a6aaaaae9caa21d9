"""Tests for versioned folders, product storage and the shared folder."""

from types import SimpleNamespace

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from lumigrid import session
from lumigrid.sources.keyed_store import KeyedStore
from lumigrid.sources.products import Product, read_product, write_product
from lumigrid.sources.tables import Tables
from lumigrid.sources.versions import VersionedFolder
from tests.comparing import make_df


def ids(df):
    return [row.id for row in df.collect()]


def test_failed_write_preserves_previous_version(spark, tmp_path):
    folder = VersionedFolder(spark, str(tmp_path))
    folder.commit({"a": spark.range(1), "b": spark.range(1)}, label="first")
    failing_df = spark.range(1).select(
        F.raise_error(F.lit("made-up fault")).cast("long").alias("id")
    )
    with pytest.raises(Exception, match="made-up fault"):
        folder.commit({"a": spark.range(5, 6), "b": failing_df}, label="second")
    assert (ids(folder.read("a")), folder.notes()) == ([0], {"label": "first"})

    folder.commit({"a": spark.range(7, 8), "b": spark.range(0)})
    assert (ids(folder.read("a")), ids(folder.read("b"))) == ([7], [])
    assert sorted(folder.read_all("a").collect()) == [(0, 1), (7, 3)]
    with pytest.raises(FileNotFoundError, match="no version 2"):
        folder.read("a", version=2)


def test_folder_name_is_not_treated_as_glob_pattern(spark, tmp_path):
    folder = VersionedFolder(spark, str(tmp_path / "take [2] {é}*"))
    for _ in range(2):
        folder.commit({"a": spark.range(1)})
    assert (ids(folder.read("a")), ids(folder.read_all("a"))) == ([0], [0, 0])


def test_write_replaces_entire_product_and_preserves_unrelated_files(spark, tmp_path):
    path = str(tmp_path)
    unrelated_file = tmp_path / "notes.txt"
    unrelated_file.write_text("keep me")
    initial_tables = {"table": spark.range(3), "error": spark.range(3)}
    write_product(spark, path, Product(initial_tables, ["id"], {"k": "old"}))
    write_product(spark, path, Product({"table": spark.range(1)}, ["id"], {"k": "new"}))

    assert ids(read_product(spark, path)) == [0]
    assert read_product(spark, path, "config").collect() == [("k", "new")]
    with pytest.raises(FileNotFoundError, match="no 'error'"):
        read_product(spark, path, "error")
    assert ids(read_product(spark, path, "error", version=1)) == [0, 1, 2]
    assert unrelated_file.read_text() == "keep me"


def test_multi_file_product_is_written_and_read_in_sort_order(
    spark, tmp_path, many_partitions
):
    unsorted_df = spark.range(500).select((F.col("id") * 37 % 500).alias("id"))
    write_product(
        spark, str(tmp_path), Product({"table": unsorted_df}, ["id"], {"k": "v"})
    )
    files = sorted(tmp_path.glob("table/version=1/*.parquet"))
    assert len(files) > 1
    assert [i for file in files for i in pq.read_table(file)["id"].to_pylist()] == list(
        range(500)
    )
    assert ids(read_product(spark, str(tmp_path))) == list(range(500))


def test_upsert_replaces_key_even_when_it_has_no_new_rows(spark, tmp_path):
    store = KeyedStore(spark, str(tmp_path), "owner")
    store.put(
        make_df(spark, owner=[1, 2, 3]),
        make_df(spark, id=[10, 20, 30], owner=[1, 2, 3]),
    )
    store.put(
        make_df(spark, owner=[2, 3, 4]), make_df(spark, id=[21, 41], owner=[2, 4])
    )
    assert sorted(store.rows().collect()) == [(10, 1), (21, 2), (41, 4)]
    assert sorted(store.entries().collect()) == [(1,), (2,), (3,), (4,)]


def test_output_path_uses_session_checkpoint_dir(spark, tmp_path):
    new_session = spark.newSession()
    new_session.conf.set("spark.sql.legacy.setCommandRejectsSparkCoreConfs", "false")
    new_session.conf.set(session.CHECKPOINT_SETTING, str(tmp_path))
    assert session.new_output_path(new_session).startswith(f"{tmp_path}/")


def test_rejects_cluster_without_shared_folder():
    cluster_session = SimpleNamespace(
        conf={},
        sparkContext=SimpleNamespace(master="yarn", getCheckpointDir=lambda: None),
    )
    with pytest.raises(RuntimeError, match=session.CHECKPOINT_SETTING):
        session.get_shared_folder(cluster_session)


def test_only_declared_tables_can_be_replaced(spark, empty_dir):
    with pytest.raises(ValueError, match="unknown tables"):
        Tables(spark, empty_dir).replace(particle=spark.range(1))
