"""Distributed Parquet listing and reading, for stores with too many files for the Spark driver.

Spark's built-in reader holds the status of every scanned file on the driver. Here the listing is a
regular DataFrame, and tasks open the files with PyArrow.
"""

import os
import re
from collections.abc import Iterator, Sequence
from functools import lru_cache, reduce
from urllib.parse import quote, unquote

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from lumigrid.distribution import task_count
from lumigrid.session import materialize
from lumigrid.sources.versions import resolve_hadoop_path

Batches = Iterator[pa.RecordBatch]

# A task traverses this many subdirectories per input directory and defers the rest to the next step.
FOLDERS_PER_STEP = 100
# Files larger than this are split by row group across several tasks.
PIECE_BYTES = 32 << 20
# Target number of rows and maximum number of source files per output batch.
BATCH_ROWS = 65_536
BATCH_FILES = 2_000

_LISTING_SCHEMA = pa.schema(
    {
        "source_path": pa.string(),
        "millis": pa.int64(),
        "size": pa.int64(),
        "is_folder": pa.bool_(),
    }
)
_URI_PATTERN = re.compile(r"([\w+.-]+):(?://([^/]*))?(.*)", re.DOTALL)
# File names that Spark ignores, and characters that it escapes in file URIs.
_HIDDEN_FILE_PATTERN = re.compile(r"\..*|_[^=]*|.*\._COPYING_", re.DOTALL)
_UNSAFE_URI_CHARS = re.compile(r"[\s\x00-\x1f\x7f-\x9f\"#%<>?\[\\\]^`{|}]")


@lru_cache
def _get_file_system(scheme: str, authority: str) -> tuple[fs.FileSystem, str]:
    return fs.FileSystem.from_uri(f"{scheme}://{authority}/")


def _resolve_uri(uri: str) -> tuple[fs.FileSystem, str]:
    scheme, authority, path = _URI_PATTERN.fullmatch(uri).groups("")
    file_system, root = _get_file_system(scheme, authority)
    return file_system, root.rstrip("/") + unquote(path)


def tasks_can_open(spark: SparkSession, paths: Sequence[str]) -> bool:
    """Check whether PyArrow supports these paths' file systems. Some require Spark's reader."""
    try:
        for path in paths:
            _resolve_uri(resolve_hadoop_path(spark, path)[1].toUri().toString())
    except (OSError, pa.ArrowException):
        return False
    return True


def _children(uri: str) -> Iterator[tuple[str, int, int, bool]]:
    """Yield ``(name, mtime_ms, size, is_folder)`` for each entry in a directory."""
    file_system, folder = _resolve_uri(uri)
    if isinstance(file_system, fs.LocalFileSystem):
        # Unlike PyArrow, scandir never loads the whole directory listing into memory.
        with os.scandir(folder) as entries:
            for entry in entries:
                if entry.is_dir():
                    yield entry.name, 0, 0, True
                elif entry.is_file():
                    status = entry.stat()
                    yield entry.name, status.st_mtime_ns // 10**6, status.st_size, False
    else:
        for info in file_system.get_file_info(fs.FileSelector(folder)):
            yield info.base_name, (
                info.mtime_ns or 0
            ) // 10**6, info.size or 0, not info.is_file


def _list_entries(uri: str) -> Iterator[tuple[str, int, int, bool]]:
    """Yield the files under a directory and any subdirectories deferred to the next step."""
    folders = [uri]
    for folder in folders:
        for name, mtime_ms, size, is_folder in _children(folder):
            if not _HIDDEN_FILE_PATTERN.fullmatch(name):
                child_uri = f"{folder.rstrip('/')}/{_UNSAFE_URI_CHARS.sub(lambda match: quote(match[0]), name)}"
                if is_folder and len(folders) <= FOLDERS_PER_STEP:
                    folders.append(child_uri)
                else:
                    yield child_uri, mtime_ms, size, is_folder


def _to_record_batch(entries: Sequence[tuple]) -> pa.RecordBatch:
    columns = [[entry[i] for entry in entries] for i in range(len(_LISTING_SCHEMA))]
    return pa.record_batch(columns, schema=_LISTING_SCHEMA)


def _expand_folders(batches: Batches) -> Batches:
    entries = []
    for uri in (uri for batch in batches for uri in batch["source_path"].to_pylist()):
        for entry in _list_entries(uri):
            entries.append(entry)
            if len(entries) == BATCH_FILES:
                yield _to_record_batch(entries)
                entries = []
    yield _to_record_batch(entries)


def _glob_entries(
    spark: SparkSession, pattern: str
) -> Iterator[tuple[str, int, int, bool]]:
    file_system, path = resolve_hadoop_path(spark, pattern)
    if not (statuses := file_system.globStatus(path)):
        raise FileNotFoundError(f"{pattern} does not exist")
    for status in statuses:
        path = status.getPath()
        is_folder = status.isDirectory()
        if is_folder or not _HIDDEN_FILE_PATTERN.fullmatch(path.getName()):
            uri = path.toUri().toString().replace(":///", ":/", 1)
            yield uri, status.getModificationTime(), status.getLen(), is_folder


def list_files(spark: SparkSession, paths: Sequence[str]) -> DataFrame:
    """Recursively list the ``source_path``, ``modified_at`` and ``size`` of each Parquet file.

    Returns the same files and URIs that Spark's reader would find for ``paths``, deduplicated.
    """
    root_entries = _to_record_batch(
        [entry for path in paths for entry in _glob_entries(spark, path)]
    )
    listings = [spark.createDataFrame(pa.table(root_entries))]
    while not (folders := listings[-1].where("is_folder")).isEmpty():
        num_tasks = (
            task_count(spark)
            if len(listings) > 1
            else min(len(root_entries), task_count(spark))
        )
        listings.append(
            materialize(
                folders.repartition(num_tasks).mapInArrow(
                    _expand_folders, folders.schema
                )
            )
        )
    files = reduce(DataFrame.union, listings).where("NOT is_folder AND size > 0")
    files = files.where(F.col("source_path").endswith(".parquet")).dropDuplicates(
        ["source_path"]
    )
    return files.select(
        "source_path", F.timestamp_millis("millis").alias("modified_at"), "size"
    )


def _conform_to_schema(
    rows: pa.RecordBatch, schema: pa.Schema, uri: str
) -> pa.RecordBatch:
    """Cast a batch to ``schema``. Missing columns become null; incompatible types raise TypeError."""
    if rows.schema.equals(schema):
        return rows
    source_columns = dict(zip(map(str.lower, rows.schema.names), rows.columns))
    columns = []
    for field in schema:
        column = source_columns.get(field.name, pa.nulls(len(rows)))
        dtype = (
            column.type.value_type
            if pa.types.is_dictionary(column.type)
            else column.type
        )
        dtype = (
            pa.string()
            if dtype in (pa.large_string(), pa.string_view(), pa.binary())
            else dtype
        )
        numeric_checks = (pa.types.is_integer, pa.types.is_floating)
        same_numeric_kind = any(
            check(dtype) and check(field.type) for check in numeric_checks
        )
        can_widen = same_numeric_kind and dtype.bit_width <= field.type.bit_width
        fits_in_double = (
            pa.types.is_integer(dtype)
            and dtype.bit_width <= 32
            and field.type == pa.float64()
        )
        if not (dtype in (field.type, pa.null()) or can_widen or fits_in_double):
            raise TypeError(f"{field.name} is {dtype} in {uri}, not {field.type}")
        columns.append(column.cast(field.type))
    return pa.record_batch(columns, schema=schema)


def _read_file_split(
    uri: str, piece: int, num_splits: int, schema: pa.Schema
) -> Batches:
    file_system, path = _resolve_uri(uri)
    with file_system.open_input_file(path) as source:
        try:
            parquet_file = pq.ParquetFile(source)
        except pa.ArrowInvalid as error:
            raise ValueError(f"{uri} is not a Parquet file") from error
        columns = [
            name for name in parquet_file.schema.names if name.lower() in schema.names
        ]
        for row_group in range(piece, parquet_file.num_row_groups, num_splits):
            for batch in parquet_file.iter_batches(
                BATCH_ROWS, [row_group], columns, use_threads=False
            ):
                yield _conform_to_schema(batch, schema, uri)


def read_files(
    files: DataFrame, schema: StructType, labels: Sequence[str]
) -> DataFrame:
    """Read the files in a ``list_files`` listing, adding each file's ``labels`` columns to its rows.

    Only the listed files are opened. Splits are range-partitioned and sorted by ``labels``.
    """
    arrow_schema = to_arrow_schema(schema)

    def combine_with_labels(
        batch: pa.RecordBatch, buffer: list[tuple[int, pa.RecordBatch]]
    ) -> Batches:
        split_indices, chunks = zip(*buffer)
        table = pa.Table.from_batches(chunks, arrow_schema).combine_chunks()
        split_indices = np.repeat(split_indices, [len(chunk) for chunk in chunks])
        for name in labels:
            table = table.append_column(name, batch[name].take(split_indices))
        yield from table.to_batches()

    def read_splits(batches: Batches) -> Batches:
        for batch in batches:
            buffer, row_count = [], 0
            split_columns = (
                batch.select(["source_path", "piece", "pieces"]).to_pydict().values()
            )
            for split_index, split in enumerate(zip(*split_columns)):
                for rows in _read_file_split(*split, arrow_schema):
                    buffer.append((split_index, rows))
                    row_count += len(rows)
                    if row_count >= BATCH_ROWS or len(buffer) >= BATCH_FILES:
                        yield from combine_with_labels(batch, buffer)
                        buffer, row_count = [], 0
            if buffer:
                yield from combine_with_labels(batch, buffer)

    total_bytes = files.agg(F.sum("size")).first()[0] or 0
    num_tasks = max(
        files.sparkSession.sparkContext.defaultParallelism, total_bytes // PIECE_BYTES
    )
    sort_cols = list(dict.fromkeys([*labels, "source_path"]))
    splits = files.select(
        *sort_cols, F.ceil(F.col("size") / PIECE_BYTES).alias("pieces")
    )
    splits = splits.withColumn(
        "piece", F.explode(F.sequence(F.lit(0), F.col("pieces") - 1))
    )
    partitioned = splits.repartitionByRange(
        num_tasks, *sort_cols, "piece"
    ).sortWithinPartitions(*sort_cols, "piece")
    return partitioned.mapInArrow(
        read_splits, StructType([*schema, *files.select(*labels).schema])
    )
