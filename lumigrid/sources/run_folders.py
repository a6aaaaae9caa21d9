"""Read a table from many run files, with each run identified by a column or by its file path."""

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from lumigrid.distribution import lookup, task_count
from lumigrid.session import materialize, unless_set
from lumigrid.sources.many_files import list_files, read_files, tasks_can_open
from lumigrid.sources.schemas import RUN_TABLES, SCHEMAS
from lumigrid.sources.versions import resolve_hadoop_path

_LISTING_PARALLELISM_KEY = "spark.sql.sources.parallelPartitionDiscovery.parallelism"
_SOURCE_COLUMNS = ("source_path", "modified_at")
_TABLE_FILE_PATTERN = (
    rf"(?s)\A(.*?)(?:\.part-[0-9]+)?[./]({'|'.join(RUN_TABLES)})\.parquet\z"
)


@dataclass(frozen=True)
class RunLayout:
    """The directory layout of run files that have no ``file_id`` column.

    Each table of the run at ``<path>`` is stored as ``<root>/<path>.<table>.parquet``,
    ``<root>/<path>/<table>.parquet``, or multiple ``<root>/<path>.part-<n>.<table>.parquet`` files.
    ``listed_as`` maps that path to the one in the listing, if they differ. Spark ignores names
    that start with a dot or an underscore.
    """

    root: str
    listed_as: Callable[[Column], Column] = lambda path: path


def run_id(file_path: Column | str) -> Column:
    """Hash a run's full path into a ``file_id`` that is independent of other runs."""
    return F.xxhash64(file_path)


def _read(
    spark: SparkSession, paths: Sequence[str], names: str, **source: str
) -> DataFrame:
    reader = spark.read.options(recursiveFileLookup=True, pathGlobFilter=names)
    # Cap listing parallelism: with one folder per job, Spark would launch a task to list each one.
    with unless_set(spark, {_LISTING_PARALLELISM_KEY: str(task_count(spark))}):
        df = reader.load(list(paths), **source)
    return df.select(
        "*",
        F.col("_metadata.file_path").alias("source_path"),
        F.col("_metadata.file_modification_time").alias("modified_at"),
    )


def list_sources(spark: SparkSession, paths: Sequence[str]) -> DataFrame:
    """List the ``source_path`` and ``modified_at`` of each file that ``scan_runs`` would read."""
    files = _read(spark, paths, "*.parquet", format="binaryFile")
    return files.select("source_path", "modified_at")


def find_run_files(
    spark: SparkSession, paths: Sequence[str], layout: RunLayout
) -> DataFrame:
    """Return the ``list_sources`` entries that are run table files, without opening them.

    Each row includes the file's ``name`` relative to the root, its ``table_name``, and its run's
    ``file_path`` and ``file_id``. Raises ``ValueError`` if a file is outside the root.

    Listing is distributed across tasks, so no process holds the full result. File systems that
    only Spark's reader can access fall back to it, which keeps every file status on the driver.
    """
    root = (
        resolve_hadoop_path(spark, layout.root)[1].toUri().getPath().rstrip("/") + "/"
    )
    encoded_path = F.regexp_replace("source_path", r"^[\w+.-]+:(//[^/]*)?", "")
    decoded_path = F.url_decode(F.replace(encoded_path, F.lit("+"), F.lit("%2B")))
    relative_path = F.when(
        decoded_path.startswith(root), F.substr(decoded_path, F.lit(len(root) + 1))
    )
    list_fn = list_files if tasks_can_open(spark, paths) else list_sources
    files = materialize(list_fn(spark, paths).withColumn("name", relative_path))
    if (
        invalid_path := files.filter(F.col("name").isNull())
        .agg(F.min("source_path"))
        .first()[0]
    ):
        raise ValueError(
            f"{invalid_path} is not below {layout.root}, so its run has no path"
        )
    run_path, table = (
        F.regexp_extract("name", _TABLE_FILE_PATTERN, group) for group in (1, 2)
    )
    file_path = layout.listed_as(run_path)
    columns = {
        "table_name": table,
        "file_path": file_path,
        "file_id": run_id(file_path),
    }
    return files.filter(table != "").withColumns(columns)


def scan_found_runs(
    paths: Sequence[str], table: str, found: DataFrame, *labels: str
) -> DataFrame:
    """Read a table from a subset of ``find_run_files`` results, adding ``file_id`` and ``labels``.

    The labels are columns of ``found``. Paths are parsed once per file, never per row.
    """
    spark = found.sparkSession
    table_files = found.filter(F.col("table_name") == table)
    schema = StructType.fromDDL(SCHEMAS[table])
    file_schema = StructType([field for field in schema if field.name != "file_id"])
    if tasks_can_open(spark, paths):
        return read_files(table_files, file_schema, [*labels, "file_id"]).select(
            *schema.names, *labels
        )

    file_glob = f"{{*.{table},{table}}}.parquet"
    df = _read(spark, paths, file_glob, format="parquet", schema=SCHEMAS[table])
    min_mtime = table_files.agg(F.unix_micros(F.min("modified_at"))).first()[0]
    df = df.filter(
        F.col("modified_at") >= F.timestamp_micros(F.lit(min_mtime).cast("long"))
    )
    path_hash = F.xxhash64("source_path").alias("source")
    runs = table_files.select(path_hash, "file_id", *labels)
    return lookup(df.select(*file_schema.names, path_hash), runs, "source").select(
        *schema.names, *labels
    )


def scan_runs(
    spark: SparkSession,
    paths: Sequence[str],
    table: str,
    layout: RunLayout | None = None,
) -> DataFrame:
    """Read a table from flat folders, nested folders and explicit file paths in a single scan.

    Non-Parquet extensions are ignored. Each row includes its file's ``source_path`` and
    ``modified_at``. Without a ``layout``, filters on either prune files without opening them.

    With a ``layout``, the folders may contain all tables, and ``file_id`` is the ``run_id`` of each
    file's path. Runs then stay distinct even if they share base names, job numbers and event ids.
    """
    if layout:
        return scan_found_runs(
            paths, table, find_run_files(spark, paths, layout), *_SOURCE_COLUMNS
        )
    return _read(spark, paths, "*.parquet", format="parquet", schema=SCHEMAS[table])
