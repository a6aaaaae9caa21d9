"""Read WARC records directly from ZIP packages (WACZ) without extracting them.

Reading runs in three distributed stages: locate a package's members from its central directory,
locate the records from its CDXJ indexes, and fetch each record by byte range. Indexes and records
are partitioned into splits, so a large package is read by many tasks in parallel.
"""

import json
import os
import posixpath
import zlib
from collections.abc import Iterator
from itertools import groupby, islice
from operator import itemgetter
from urllib.parse import quote, urlsplit

import pyarrow as pa
import pyarrow.fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from lumigrid.distribution import spread
from lumigrid.llm.corpus import Batches
from lumigrid.llm.zip_members import (
    READ_CHUNK_BYTES,
    STORED,
    ArchiveError,
    Member,
    is_splittable,
    list_members,
    read_lines,
)

INDEX_SPLIT_BYTES = 2 << 20
ROWS_PER_BATCH = 256

_WARC_SUFFIXES = (".warc", ".warc.gz")
_INDEX_SUFFIXES = (".cdxj", ".cdx", ".cdxj.gz", ".cdx.gz")
_GZIP_MAGIC = b"\x1f\x8b"

_INDEX_SPLIT_SCHEMA = (
    "path string, index struct<name: string, method: int, start: long, size: long>, "
    "low long, high long, warcs map<string, array<long>>"
)
_RANGE_SCHEMA = "path string, start long, length long"
RECORD_SCHEMA = (
    "path string, start long, record_type string, record_id string, target_uri string, "
    "headers map<string, string>, http_headers string, payload binary"
)


def resolve_filesystem(path: str) -> tuple[pyarrow.fs.FileSystem, str]:
    """Resolve a Spark-style path to a PyArrow filesystem and the path within it."""
    if not urlsplit(path).scheme:
        return pyarrow.fs.LocalFileSystem(), os.path.abspath(path)
    return pyarrow.fs.FileSystem.from_uri(
        quote(path.replace("s3a://", "s3://", 1), safe=":/@")
    )


def _open_input_file(path: str) -> pa.NativeFile:
    filesystem, fs_path = resolve_filesystem(path)
    return filesystem.open_input_file(fs_path)


def _map_packages(df: DataFrame, read_fn, schema: str) -> DataFrame:
    """Open the package for each run of rows with the same ``path`` and apply ``read_fn``."""
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))

    def iter_rows(batches: Batches) -> Iterator[dict]:
        input_rows = (row for batch in batches for row in batch.to_pylist())
        for path, package_rows in groupby(input_rows, itemgetter("path")):
            with _open_input_file(path) as file:
                try:
                    yield from (
                        {"path": path, **row} for row in read_fn(file, package_rows)
                    )
                except (ValueError, KeyError, zlib.error) as error:
                    raise ArchiveError(f"cannot read {path}: {error!r}") from error

    def map_partition(batches: Batches) -> Batches:
        output_rows = iter_rows(batches)
        while batch_rows := list(islice(output_rows, ROWS_PER_BATCH)):
            yield pa.RecordBatch.from_pylist(batch_rows, arrow_schema)

    return df.mapInArrow(map_partition, schema)


def _plan_index_splits(file: pa.NativeFile, split_bytes: int) -> Iterator[dict]:
    members = list(list_members(file))
    warcs = [member for member in members if member.name.endswith(_WARC_SUFFIXES)]
    indexes = [member for member in members if member.name.endswith(_INDEX_SUFFIXES)]
    if any(member.method != STORED for member in warcs):
        raise ArchiveError(
            "a WARC member is not stored, so its records have no byte ranges"
        )
    if warcs and not indexes:
        raise ArchiveError("the package has no index")
    warc_ranges = {
        posixpath.basename(member.name): [member.start, member.size] for member in warcs
    }
    for index in indexes:
        starts = range(0, index.size, split_bytes)
        splits = (
            [(low, low + split_bytes) for low in starts]
            if is_splittable(index)
            else [(0, 2**62)]
        )
        for low, high in splits:
            yield {
                "index": index._asdict(),
                "low": low,
                "high": high,
                "warcs": warc_ranges,
            }


def _read_record_ranges(file: pa.NativeFile, parts: Iterator[dict]) -> Iterator[dict]:
    for split in parts:
        warc_ranges = dict(split["warcs"])
        for line in read_lines(
            file, Member(**split["index"]), split["low"], split["high"]
        ):
            if not line.strip() or line.startswith(b"!"):
                continue
            entry = json.loads(line[line.index(b" {") :])
            start, size = warc_ranges[posixpath.basename(entry["filename"])]
            offset = int(entry["offset"])
            length = int(entry["length"])
            if not 0 <= offset < offset + length <= size:
                raise ArchiveError(f"an index entry points outside {entry['filename']}")
            yield {"start": start + offset, "length": length}


def parse_record(data: bytes) -> dict:
    """Parse one WARC record, optionally gzipped. WARC header names are lowercased."""
    if data.startswith(_GZIP_MAGIC):
        data = zlib.decompress(data, 16 + zlib.MAX_WBITS)
    raw_header, _, body = data.partition(b"\r\n\r\n")
    unfolded = raw_header.replace(b"\r\n ", b" ").replace(b"\r\n\t", b" ")
    version, *lines = unfolded.decode(errors="replace").split("\r\n")
    fields = (line.partition(":") for line in lines)
    headers = {name.lower(): value.strip() for name, _, value in fields}
    if not version.startswith("WARC/") or len(body) < int(headers["content-length"]):
        raise ArchiveError("a record is cut short or is not WARC")
    payload = body[: int(headers["content-length"])]
    http_headers = None
    if headers.get("content-type", "").startswith("application/http"):
        raw_http_header, _, payload = payload.partition(b"\r\n\r\n")
        http_headers = raw_http_header.decode("latin-1")
    return {
        "record_type": headers.get("warc-type"),
        "record_id": headers.get("warc-record-id"),
        "target_uri": headers.get("warc-target-uri"),
        "headers": headers,
        "http_headers": http_headers,
        "payload": payload,
    }


def _iter_records(file: pa.NativeFile, ranges: Iterator[dict]) -> Iterator[dict]:
    """Yield the parsed record at each byte range, buffering so adjacent records share a read."""
    buffer, buf_start = b"", 0
    for start, length in map(itemgetter("start", "length"), ranges):
        if start < buf_start or start + length > buf_start + len(buffer):
            buffer = file.read_at(max(length, READ_CHUNK_BYTES), start)
            buf_start = start
        yield {
            "start": start,
            **parse_record(buffer[start - buf_start : start - buf_start + length]),
        }


def list_packages(
    spark: SparkSession, directory: str, pattern: str = "*.{wacz,zip}"
) -> DataFrame:
    """Recursively list the ``path`` of every package under ``directory``."""
    reader = spark.read.options(pathGlobFilter=pattern, recursiveFileLookup=True)
    return reader.load(directory, format="binaryFile").select("path")


def locate_records(
    packages: DataFrame, stretch_bytes: int = INDEX_SPLIT_BYTES
) -> DataFrame:
    """Return the ``path``, ``start`` and ``length`` of every indexed record in the packages."""
    paths = spread(packages.select("path").dropna().distinct(), "path")
    splits = _map_packages(
        paths,
        lambda file, _: _plan_index_splits(file, stretch_bytes),
        _INDEX_SPLIT_SCHEMA,
    )
    return _map_packages(
        spread(splits, "path", "index", "low"), _read_record_ranges, _RANGE_SCHEMA
    )


def read_records(
    packages: DataFrame, stretch_bytes: int = INDEX_SPLIT_BYTES
) -> DataFrame:
    """Read every indexed record from the packages at ``path``, using ``RECORD_SCHEMA``.

    The payload is returned as stored, without the HTTP header. Null paths are ignored, and paths
    and index entries are deduplicated. Empty input returns no rows. Raises ``ArchiveError`` if a
    package is corrupt, has no index, or has ZIP-compressed WARC members.
    """
    ranges = locate_records(packages, stretch_bytes).distinct()
    ranges = ranges.withColumn("stretch", F.floor(F.col("start") / stretch_bytes))
    sorted_ranges = spread(ranges, "path", "stretch").sortWithinPartitions(
        "path", "start"
    )
    return _map_packages(sorted_ranges.drop("stretch"), _iter_records, RECORD_SCHEMA)
