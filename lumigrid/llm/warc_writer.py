"""Archive web pages as WARC records in ZIP packages (WACZ), deduplicating payloads."""

import base64
import hashlib
import json
import posixpath
import string
import uuid
import zipfile
import zlib
from collections.abc import Iterator
from datetime import datetime, timezone
from itertools import chain
from urllib.parse import quote

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lumigrid.distribution import lookup, lookup_wide
from lumigrid.llm.corpus import Batches, read_table, text_or_empty
from lumigrid.llm.warc_reader import resolve_filesystem, read_records
from lumigrid.session import materialize, new_output_path

MAX_PACKAGE_BYTES = 256 << 20
MAX_PACKAGE_RECORDS = 200_000
UNKNOWN_URI = "about:blank"
PAGE_HEADER = "Page-ID"

_WARC_MEMBER = "archive/data.warc.gz"
_INDEX_MEMBER = "indexes/index.cdxj"
_REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_HTTP_HEADER_TEMPLATE = b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: %d\r\n\r\n"


def _record_id(*parts: Column) -> Column:
    """Build a name-based UUID, so a revisit can reference its response before either is written."""
    digest = F.md5(F.concat_ws("/", *parts))
    uuid_pattern = "(.{8})(.{4}).(.{3}).(.{3})(.{12})"
    return F.regexp_replace(digest, uuid_pattern, "<urn:uuid:$1-$2-3$3-8$4-$5>")


def _drop_duplicate_pages(pages: DataFrame, duplicates: DataFrame) -> DataFrame:
    """Drop the pages in ``duplicates``, keeping one row where the canonical row itself repeats."""
    duplicate_count = duplicates.count()
    unique_pages = lookup_wide(
        pages, duplicates.select("row").distinct(), "row", "left_anti", duplicate_count
    )
    repeated_keys = (
        duplicates.filter(F.col("row") == F.col("first.row")).select("row").distinct()
    )
    if repeated_keys.isEmpty():
        return unique_pages
    return unique_pages.unionByName(
        lookup_wide(
            pages, repeated_keys, "row", "left_semi", duplicate_count
        ).dropDuplicates(["row"])
    )


def plan_records(pages: DataFrame, min_revisit_bytes: int = 0) -> DataFrame:
    """Return one row per page, with a ``payload`` (response) or a ``response`` reference (revisit).

    Revisits are identified from digests alone and then anti-joined out of the pages. Payloads are
    never grouped, so even a page that makes up a third of the crawl causes no task skew.
    """
    crawl_id = F.lit(uuid.uuid4().hex)
    payload = text_or_empty("html").cast("binary")
    page_id = F.col("page_id").cast("long")
    url = F.col("url")
    digest = F.xxhash64(page_id.isNull(), url.isNull(), url, payload).alias("digest")
    pages = pages.select(
        F.struct(F.coalesce(page_id, F.lit(0)).alias("id"), digest).alias("row"),
        F.struct(
            page_id.isNull().alias("unnamed"), page_id.alias("page_id"), url
        ).alias("page"),
        F.unhex(F.sha2(payload, 256)).alias("content"),
        F.unhex(F.sha1(payload)).alias("sha1"),
        F.length(payload).alias("size"),
        payload.alias("payload"),
    )
    candidates = pages.filter(F.col("size") >= min_revisit_bytes)
    revisit_id = _record_id(crawl_id, F.col("number"))
    response_id = _record_id(crawl_id, F.hex("content"))

    numbered = candidates.withColumn("number", F.monotonically_increasing_id())
    metadata = materialize(numbered.drop("payload"))
    first = F.min(F.struct("page", "number", "row")).alias("first")
    canonical = (
        metadata.groupBy("content")
        .agg(first, F.count("*").alias("pages"))
        .filter("pages > 1")
    )
    with_canonical = lookup(metadata, canonical, "content")
    duplicates = materialize(
        with_canonical.filter(F.col("number") != F.col("first.number"))
    )
    response = F.struct(response_id.alias("record_id"), "first.page.url").alias(
        "response"
    )
    revisits = duplicates.select(
        "page", "sha1", "size", revisit_id.alias("record_id"), response
    )
    responses = _drop_duplicate_pages(candidates, duplicates).select(
        "page", "sha1", "size", "payload", response_id.alias("record_id")
    )

    records = responses.unionByName(revisits, allowMissingColumns=True)
    if min_revisit_bytes > 0:
        small_pages = pages.filter(F.col("size") < min_revisit_bytes).drop(
            "row", "content"
        )
        small_pages = small_pages.withColumn("record_id", _record_id(F.expr("uuid()")))
        records = records.unionByName(small_pages, allowMissingColumns=True)
    return records.select("page.page_id", "page.url", *records.columns[1:])


def _encode_uri(url: str | None) -> str:
    return quote(url, safe=string.punctuation) if url else UNKNOWN_URI


def _surt_key(uri: str) -> str:
    """Convert a URI to the SURT form used as the index sort key: ``com,example)/path``."""
    host, _, path = uri.lower().partition("#")[0].split("://", 1)[-1].partition("/")
    return (
        ",".join(reversed(quote(host, safe=":").removeprefix("www.").split(".")))
        + ")/"
        + path
    )


def _format_record(record: dict, uri: str, digest: str, date: str) -> bytes:
    block = _HTTP_HEADER_TEMPLATE % record["size"] + (record["payload"] or b"")
    headers = {
        "WARC-Type": "revisit" if record["response"] else "response",
        "WARC-Record-ID": record["record_id"],
        "WARC-Date": date,
        "WARC-Target-URI": uri,
        "WARC-Payload-Digest": digest,
        PAGE_HEADER: record["page_id"],
        "Content-Type": "application/http; msgtype=response",
        "Content-Length": len(block),
    }
    if response := record["response"]:
        headers["WARC-Profile"] = _REVISIT_PROFILE
        headers["WARC-Refers-To"] = response["record_id"]
        headers["WARC-Refers-To-Target-URI"] = _encode_uri(response["url"])
        headers["WARC-Refers-To-Date"] = date
    header_text = "".join(
        f"{name}: {value}\r\n" for name, value in headers.items() if value is not None
    )
    return b"WARC/1.1\r\n%b\r\n%b\r\n\r\n" % (header_text.encode(), block)


def _write_package(
    path: str, records: Iterator[dict], fetched_at: datetime, max_bytes: int
) -> int:
    """Write records until the package is full, and return the number written."""
    date = f"{fetched_at:%Y-%m-%dT%H:%M:%SZ}"
    timestamp = f"{fetched_at:%Y%m%d%H%M%S}"
    filesystem, fs_path = resolve_filesystem(path)
    filesystem.create_dir(posixpath.dirname(fs_path))
    entries = []
    offset = 0
    checksum = hashlib.sha256()
    with (
        filesystem.open_output_stream(
            fs_path, compression=None, buffer_size=1 << 20
        ) as stream,
        zipfile.ZipFile(stream, "w", zipfile.ZIP_STORED) as package,
    ):
        with package.open(_WARC_MEMBER, "w", force_zip64=True) as member:
            for record in records:
                uri = _encode_uri(record["url"])
                digest = "sha1:" + base64.b32encode(record["sha1"]).decode()
                compressor = zlib.compressobj(1, wbits=16 + zlib.MAX_WBITS)
                data = (
                    compressor.compress(_format_record(record, uri, digest, date))
                    + compressor.flush()
                )
                location = {
                    "offset": offset,
                    "length": len(data),
                    "filename": "data.warc.gz",
                }
                fields = {
                    "url": uri,
                    "mime": "text/html",
                    "status": 200,
                    "digest": digest,
                    **location,
                }
                entries.append(f"{_surt_key(uri)} {timestamp} {json.dumps(fields)}\n")
                member.write(data)
                checksum.update(data)
                offset += len(data)
                if offset >= max_bytes or len(entries) >= MAX_PACKAGE_RECORDS:
                    break
        index = "".join(sorted(entries)).encode()
        package.writestr(_INDEX_MEMBER, index)
        resources = [
            _resource_descriptor(_WARC_MEMBER, checksum.hexdigest(), offset),
            _resource_descriptor(
                _INDEX_MEMBER, hashlib.sha256(index).hexdigest(), len(index)
            ),
        ]
        metadata = {"profile": "data-package", "wacz_version": "1.1.1", "created": date}
        package.writestr(
            "datapackage.json", json.dumps({**metadata, "resources": resources})
        )
    return len(entries)


def _resource_descriptor(member_path: str, sha256: str, size: int) -> dict:
    name = posixpath.basename(member_path)
    return {
        "name": name,
        "path": member_path,
        "hash": f"sha256:{sha256}",
        "bytes": size,
    }


def write_packages(
    pages: DataFrame,
    output_dir: str,
    min_revisit_bytes: int = 0,
    fetched_at: datetime | None = None,
    package_bytes: int = MAX_PACKAGE_BYTES,
) -> DataFrame:
    """Write one record per row (``page_id``, ``url``, ``html``) and return the package manifest.

    Among pages with identical payloads of at least ``min_revisit_bytes``, the one with the smallest
    id becomes the response and the rest become revisits. Null ids sort last, ties are broken by
    URL, and exactly one of any duplicate rows is the response. Null HTML is treated as empty, a
    null or empty URL becomes ``UNKNOWN_URI``, and other columns are ignored. Empty input writes no
    packages.

    Each task attempt writes its own files. Only those whose ``path`` is listed in the table
    ``<output_dir>/manifest`` belong to the archive. Spark commits that table, and it must not
    already exist.
    """
    fetched_at = (fetched_at or datetime.now(timezone.utc)).astimezone(timezone.utc)

    def write_partition(batches: Batches) -> Batches:
        chunks = (
            batch[i : i + 256] for batch in batches for i in range(0, len(batch), 256)
        )
        records = (record for chunk in chunks for record in chunk.to_pylist())
        for first_record in records:
            path = f"{output_dir}/packages/{uuid.uuid4().hex}.wacz"
            count = _write_package(
                path, chain([first_record], records), fetched_at, package_bytes
            )
            yield pa.record_batch({"path": [path], "records": [count]})

    manifest = plan_records(pages, min_revisit_bytes).mapInArrow(
        write_partition, "path string, records long"
    )
    manifest.write.parquet(f"{output_dir}/manifest")
    return pages.sparkSession.read.parquet(f"{output_dir}/manifest")


def _hex_to_base32(hex_digest: Column) -> Column:
    """Convert a 160-bit hex digest to base32, 40 bits at a time."""
    groups = [
        F.conv(F.substring(hex_digest, pos, 10), 16, 32) for pos in range(1, 40, 10)
    ]
    digits = F.concat(*(F.lpad(group, 8, "0") for group in groups))
    alphabet = string.ascii_uppercase + "234567"
    return F.translate(digits, (string.digits + string.ascii_uppercase)[:32], alphabet)


def describe_pages(records: DataFrame) -> DataFrame:
    """Return each page's payload size, digest and revisit target from ``read_records`` output.

    Size and SHA-1 are computed from the bytes read back. A revisit uses its response's payload.
    """
    headers = F.col("headers")
    metadata = records.select(
        headers[PAGE_HEADER.lower()].cast("long").alias("page_id"),
        "record_type",
        F.coalesce(headers["warc-refers-to"], "record_id").alias("response_id"),
        F.length("payload").cast("long").alias("payload_bytes"),
        F.sha1("payload").alias("sha1"),
    )
    metadata = materialize(metadata)
    responses = metadata.filter(F.col("record_type") == "response").drop("record_type")
    responses = responses.withColumnRenamed("page_id", "holder")
    pages = metadata.select("page_id", "record_type", "response_id")
    return lookup(pages, responses, "response_id", "left").select(
        "page_id",
        "payload_bytes",
        _hex_to_base32(F.col("sha1")).alias("payload_digest"),
        "record_type",
        F.when(F.col("record_type") == "revisit", F.col("holder")).alias("refers_to"),
    )


def warc_round_trip(
    spark: SparkSession, sf_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Archive every page, read the packages back, and summarize their contents."""
    pages = read_table(spark, sf_dir, "pages")
    return describe_pages(
        read_records(write_packages(pages, output_dir or new_output_path(spark)))
    )
