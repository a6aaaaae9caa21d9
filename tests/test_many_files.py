"""Tests comparing distributed file listing and reading with Spark's built-in reader."""

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql.types import StructType

from lumigrid.sources import many_files
from lumigrid.sources.many_files import list_files, read_files
from lumigrid.sources.run_folders import list_sources
from tests.comparing import assert_same_rows


def write(path, **columns):
    path.parent.mkdir(parents=True, exist_ok=True)
    with path.open("wb") as file:
        pq.write_table(pa.table(columns), file, row_group_size=100)


def test_distributed_listing_matches_spark_file_discovery(spark, tmp_path):
    job_names = [f"jobs/{i}/deep/a" for i in range(many_files.FOLDERS_PER_STEP + 20)]
    special_names = ["año 2/a+b", "50%/a%20b", "#?[x]{y}/it's", " ~;/a", "_a=1/a"]
    for name in (*job_names, *special_names, "_temporary/a", ".hidden/a", "_a", ".a"):
        write(tmp_path / f"{name}.parquet", n=[1])
    (tmp_path / "empty.parquet").touch()
    (tmp_path / "notes.txt").write_text("not a table")
    paths = [
        str(tmp_path),
        f"{tmp_path}/jobs/1*",
        f"file://{tmp_path}/año 2/a+b.parquet",
    ]
    files_df = list_files(spark, paths)
    assert files_df.count() == len(job_names) + len(special_names)
    assert_same_rows(files_df.drop("size"), list_sources(spark, paths[:1]))
    with pytest.raises(FileNotFoundError):
        list_files(spark, [f"{tmp_path}/absent"])


def test_read_files_splits_large_files_and_validates_types(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(many_files, "PIECE_BYTES", 2_000)
    write(tmp_path / "large.parquet", n=range(1_050), name=["x"] * 1_050)
    write(
        tmp_path / "narrow.parquet",
        extra=[1.5, 2.5],
        N=pa.array([None, -1], pa.int32()),
    )
    schema = StructType.fromDDL("n bigint, name string")
    df = read_files(list_files(spark, [str(tmp_path)]), schema, ["size"])
    assert_same_rows(df.drop("size"), spark.read.schema(schema).parquet(str(tmp_path)))
    assert df.filter("n >= 0").selectExpr("spark_partition_id()").distinct().count() > 1

    write(tmp_path / "text.parquet", n=["7"])
    with pytest.raises(Exception, match="n is string"):
        read_files(list_files(spark, [str(tmp_path)]), schema, ["size"]).collect()
