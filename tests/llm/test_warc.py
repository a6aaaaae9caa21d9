"""Test WACZ packages against the zipfile module, and exact round trips of synthetic pages."""

import base64
import gzip
import hashlib
import io
import json
import zipfile
from collections import Counter

import pyarrow as pa
import pytest
from pyspark.errors import PythonException

from lumigrid.llm.warc_reader import list_packages, read_records
from lumigrid.llm.warc_writer import describe_pages, warc_round_trip, write_packages
from lumigrid.llm.zip_members import ArchiveError, list_members, read_lines
from tests.llm.helpers import row_multiset, generate_text, stored

PAGE_SCHEMA = "page_id long, url string, html string, payload string"


def measured(html):
    payload = (html or "").encode()
    return len(payload), base64.b32encode(hashlib.sha1(payload).digest()).decode()


def make_zip(members, comment=b""):
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w") as package:
        package.comment = comment
        for name, data, method in members:
            package.writestr(name, data, method)
    return buffer.getvalue()


@pytest.mark.parametrize("wide", [False, True])
def test_list_members_supports_zip_and_zip64(monkeypatch, wide):
    if wide:
        monkeypatch.setattr(zipfile, "ZIP64_LIMIT", 20)
    contents = {
        "small": b"abc",
        "é/large": b"PK\x05\x06" * 50,
        "late": b"x",
        "empty": b"",
    }
    data = make_zip(
        [(*member, 0) for member in contents.items()], b"PK\x05\x06" + b"?" * 30
    )
    assert (b"PK\x06\x06" in data) == wide
    members = list_members(pa.BufferReader(data))
    assert {
        name: data[start : start + size] for name, _, start, size in members
    } == contents


@pytest.mark.parametrize(
    "data", [b"", b"not a package" * 9, make_zip([("a", b"b", 0)])[:-5]]
)
def test_corrupt_packages_raise_archive_error(data):
    with pytest.raises(ArchiveError):
        list(list_members(pa.BufferReader(data)))


@pytest.mark.parametrize("stretch", [1, 2, 3, 7, 100])
def test_index_splits_yield_each_line_once(stretch):
    lines = [b"a", b"", b"bc", b"defghijk", b"l"]
    file = pa.BufferReader(
        make_zip([("index.cdxj", b"\n".join(lines), 0), ("next", b"zz\n", 0)])
    )
    member = next(list_members(file))
    offsets = range(0, member.size, stretch)
    assert [
        line for i in offsets for line in read_lines(file, member, i, i + stretch)
    ] == lines


def test_reads_third_party_packages_in_place(spark, tmp_path):
    def make_record(body):
        header = (
            b"WARC/1.0\r\nWARC-Type:\r\n resource\r\ncontent-length: %d\r\n\r\n"
            % len(body)
        )
        return header + body + b"\r\n\r\n"

    def make_entry(name, offset, data):
        location = {"filename": name, "offset": str(offset), "length": str(len(data))}
        return f"org,example)/ 2030 {json.dumps(location)}\n".encode()

    first = make_record(b"one")
    second = make_record(b"two\r\n\r\n")
    third = gzip.compress(make_record(b"three"))
    entries = [
        make_entry("a.warc", len(first), second),
        make_entry("b.warc.gz", 0, third),
    ]
    members = [
        ("archive/a.warc", first + second, zipfile.ZIP_STORED),
        ("archive/b.warc.gz", third, zipfile.ZIP_STORED),
        (
            "indexes/a.cdx",
            b"!meta 0 {}\n" + make_entry("a.warc", 0, first) * 2,
            zipfile.ZIP_DEFLATED,
        ),
        ("indexes/b.cdx.gz", b"".join(map(gzip.compress, entries)), zipfile.ZIP_STORED),
    ]
    (tmp_path / "a crawl é.wacz").write_bytes(make_zip(members))
    rows = read_records(list_packages(spark, str(tmp_path))).collect()
    assert sorted(row.payload for row in rows) == [b"one", b"three", b"two\r\n\r\n"]
    assert {row.record_type for row in rows} == {"resource"}

    (tmp_path / "bare.zip").write_bytes(make_zip(members[:2]))
    with pytest.raises(PythonException, match="bare.zip.*no index"):
        read_records(list_packages(spark, str(tmp_path))).collect()


@pytest.mark.parametrize("broadcast", [True, False])
def test_round_trip_preserves_edge_case_pages(spark, tmp_path, monkeypatch, broadcast):
    if not broadcast:
        monkeypatch.setattr("lumigrid.distribution.MAX_BROADCAST_ROWS", -1)
    nested_warc = "é😀\r\n\r\nWARC/1.1\r\nContent-Length: 0\r\n\r\n"
    long_text = generate_text(0, 300_000)
    pages = [
        (
            5,
            "http://a.example/ü b\r\nWARC-Type: revisit",
            nested_warc,
            "response",
            None,
        ),
        (9, None, nested_warc, "revisit", 5),
        (None, "", nested_warc, "revisit", 5),
        (2, "http://b.example", None, "response", None),
        (3, "http://b.example", "", "revisit", 2),
        (7, "x", long_text, "response", None),
        (7, "x", long_text, "revisit", 7),
        (7, "y", long_text, "revisit", 7),
        (7, "x", "another page with this id", "response", None),
        (None, None, "unnamed", "response", None),
        *(
            (n, f"http://c.example/{n}", f"page {n}", "response", None)
            for n in range(100, 140)
        ),
    ]
    pages_df = spark.createDataFrame(
        [(*page[:3], "clash") for page in pages], PAGE_SCHEMA
    )
    packages = write_packages(pages_df, f"file:{tmp_path}/out put", package_bytes=4_000)
    result = describe_pages(read_records(packages, stretch_bytes=1_000))
    assert row_multiset(result) == Counter(
        (key, *measured(html), *rest) for key, _, html, *rest in pages
    )

    files = list(tmp_path.rglob("*.wacz"))
    assert len(files) == packages.count() > 2
    with zipfile.ZipFile(files[0]) as package:
        for member in json.loads(package.read("datapackage.json"))["resources"]:
            digest = hashlib.sha256(package.read(member["path"])).hexdigest()
            assert member["hash"] == f"sha256:{digest}"


def test_small_payloads_are_not_deduplicated(spark, tmp_path):
    rows = [
        (key, "u", html, None) for key, html in enumerate(["ab", "ab", "abc", "abc"])
    ]
    packages = write_packages(
        spark.createDataFrame(rows, PAGE_SCHEMA), str(tmp_path), 3
    )
    actual = row_multiset(
        describe_pages(read_records(packages)), "page_id", "refers_to"
    )
    assert actual == Counter([(0, None), (1, None), (2, None), (3, 2)])


def test_job_describes_every_page(spark, tiny_dir):
    first_id_by_html, expected = {}, Counter()
    for key, html in sorted(stored(tiny_dir, "pages", "page_id", "html")):
        original_id = first_id_by_html.setdefault(html, key)
        record_fields = (
            ("response", None) if original_id == key else ("revisit", original_id)
        )
        expected[(key, *measured(html), *record_fields)] += 1
    assert row_multiset(warc_round_trip(spark, tiny_dir)) == expected


def test_empty_input_returns_no_rows(spark, tmp_path):
    packages = write_packages(spark.createDataFrame([], PAGE_SCHEMA), str(tmp_path))
    assert describe_pages(read_records(packages)).collect() == []
