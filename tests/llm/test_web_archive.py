"""Packages written here and by the standard library, read back in place. Pages and damage are made up for the tests."""

import base64
import gzip
import hashlib
import io
import json
import zipfile
from pathlib import Path

import pytest
from pyspark.errors import PySparkException

from basketry.llm.kernels import zip_directory
from basketry.llm.web_archive import (
    list_packages,
    locate_records,
    read_records,
    resolve_revisits,
    write_packages,
)
from basketry.plans.sizing import create_local_df
from tests.llm.corpora import (
    sort_rows,
    generate_text,
    collect_sorted_rows,
    with_conflicting_columns,
)

PAGES = [
    *(
        (n, f"https://www.example.org/{n}#top", "<p>the same</p>")
        for n in range(100, 140)
    ),
    (1, None, None),
    (2, "", ""),
    (
        3,
        "http://example.org/ä b\r\nWARC-Type: revisit",
        "é\r\n\r\nWARC/1.1\r\nContent-Length: 1\r\n\r\nPK\x05\x06",
    ),
    (4, "!no url", generate_text(1, 200_000)),
    (5, "https://example.org/twice", "twice"),
    (5, "https://example.org/twice", "twice"),
    (None, "https://example.org/no-id", "<p>the same</p>"),
]


def pages(spark, rows: list[tuple]):
    return with_conflicting_columns(
        create_local_df(
            spark, rows, "page_id bigint, url string, html string"
        ).repartition(3)
    )


def base32_sha1(payload: bytes) -> str:
    return base64.b32encode(hashlib.sha1(payload).digest()).decode()


def make_external_record(block: bytes, *headers: str) -> bytes:
    lines = ["WARC/1.0", *headers, f"content-length: {len(block)}", "", ""]
    return "\r\n".join(lines).encode() + block + b"\r\n\r\n"


def write_external_package(
    path: Path, archives: dict[str, list[bytes]], compression: int = zipfile.ZIP_STORED
) -> None:
    """Write a WACZ package that mimics third-party output, with a multi-member gzip index."""
    with zipfile.ZipFile(path, "w") as package:
        index_lines = [b'!meta 0 {"format": "cdxj"}\n']
        for name, records in archives.items():
            package.writestr(f"archive/{name}", b"".join(records), compression)
            for n, record in enumerate(records):
                location = {
                    "filename": name,
                    "offset": str(sum(map(len, records[:n]))),
                    "length": str(len(record)),
                }
                index_lines.append(
                    f"org,example)/ 20240101000000 {json.dumps(location)}\n".encode()
                )
        package.writestr(
            "indexes/index.cdx.gz", b"".join(map(gzip.compress, index_lines))
        )


@pytest.mark.parametrize("zip64", [False, True])
def test_zip_directory_reads_stdlib_archives(monkeypatch, zip64):
    if zip64:
        monkeypatch.setattr(zipfile, "ZIP64_LIMIT", 50)
    buffer = io.BytesIO()
    files = {"a.txt": b"stored" * 30, "dir/größe": b"deflated" * 400_000, "empty": b""}
    with zipfile.ZipFile(buffer, "w") as package:
        for index, (name, content) in enumerate(files.items()):
            package.writestr(name, content, zipfile.ZIP_DEFLATED * (index % 2))
        package.comment = b"PK\x05\x06 is no record here, but part of a long comment"
    content = buffer.getvalue()

    def read_range(size: int, offset: int) -> bytes:
        return content[offset : offset + size]

    assert (b"PK\x06\x06" in content) == zip64
    assert {
        member.name: b"".join(member.chunks(read_range))
        for member in zip_directory.members(read_range, len(content))
    } == files


def test_round_trip_with_revisits(spark, tmp_path, either_plan):
    packages_df = write_packages(
        pages(spark, PAGES), f"file://{tmp_path}/a folder", records_per_package=7
    )
    records_df = resolve_revisits(
        read_records(locate_records(packages_df)), ["payload", "payload_digest"]
    )
    expected = []
    for page_id, _, html in PAGES:
        record_type = "revisit" if page_id in (1, *range(100, 139)) else "response"
        payload = (html or "").encode()
        expected.append(
            (page_id and str(page_id), record_type, payload, base32_sha1(payload), None)
        )
    assert collect_sorted_rows(
        records_df.select(
            "page_id", "record_type", "payload", "payload_digest", "error"
        )
    ) == sort_rows(expected)
    assert locate_records(list_packages(spark, str(tmp_path))).count() == len(PAGES)


def test_small_payloads_skip_deduplication_and_packages_are_stdlib_readable(
    spark, tmp_path
):
    package_rows = write_packages(
        pages(spark, PAGES), str(tmp_path), min_revisit_bytes=16
    ).collect()
    warc_bytes = b""
    for row in package_rows:
        with zipfile.ZipFile(row.package.removeprefix("file:")) as package:
            for resource in json.loads(package.read("datapackage.json"))["resources"]:
                assert (
                    resource["hash"]
                    == f"sha256:{hashlib.sha256(package.read(resource['path'])).hexdigest()}"
                )
            warc_bytes += gzip.decompress(package.read("archive/data.warc.gz"))
    assert (
        warc_bytes.count(b"\r\nWARC-Type: response\r\n")
        == warc_bytes.count(b"\r\nWARC-Type")
        == len(PAGES)
    )


def test_external_zip64_package_with_corrupt_records(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(zipfile, "ZIP64_LIMIT", 50)
    response_headers = (
        "WARC-Type: response",
        "Content-Type: application/http;\r\n msgtype=response",
    )
    chunked_response = b"HTTP/1.1 200 OK\r\nTransfer-Encoding: chunked\r\n\r\n2\r\nin\r\n7;x=y\r\n chunks\r\n0\r\n\r\n"
    gzipped_record = gzip.compress(
        make_external_record(chunked_response, *response_headers)
    )
    uncompressed_records = [
        make_external_record(b"plain\r\n\r\ntext", "WARC-Type: resource"),
        make_external_record(
            b"changed",
            "WARC-Type: resource",
            f"WARC-Payload-Digest: sha1:{base32_sha1(b'original')}",
        ),
        make_external_record(
            b"", "WARC-Type: revisit", "WARC-Refers-To: <urn:uuid:elsewhere>"
        ),
        b"no record at all",
    ]
    write_external_package(
        tmp_path / "crawl.wacz",
        {
            "a.warc.gz": [gzipped_record, gzipped_record[:-9], gzipped_record],
            "b.warc": uncompressed_records,
        },
    )
    packages_df = create_local_df(
        spark, [(str(tmp_path / "crawl.wacz"),)] * 2 + [(None,)], "package string"
    )
    records_df = resolve_revisits(
        read_records(locate_records(packages_df)), ["payload"]
    )
    assert collect_sorted_rows(
        records_df.selectExpr("record_type", "payload", "error IS NULL")
    ) == sort_rows(
        [
            *[("response", b"in chunks", True), (None, None, False)] * 2,
            ("resource", b"plain\r\n\r\ntext", True),
            ("resource", b"changed", False),
            ("revisit", None, True),
        ]
    )


@pytest.mark.parametrize(
    ("method", "cut", "reason"), [(0, 5, "cut short"), (8, 0, "no stored member")]
)
def test_unreadable_package_error_includes_filename(
    spark, tmp_path, method, cut, reason
):
    path = tmp_path / "broken.wacz"
    write_external_package(path, {"a.warc": [make_external_record(b"text")]}, method)
    path.write_bytes(path.read_bytes()[: path.stat().st_size - cut])
    with pytest.raises(PySparkException, match=f"broken.wacz.*{reason}"):
        locate_records(list_packages(spark, str(tmp_path))).collect()


def test_empty_table(spark, tmp_path):
    assert (
        read_records(
            locate_records(write_packages(pages(spark, []), str(tmp_path)))
        ).collect()
        == []
    )
    assert list(tmp_path.iterdir()) == []
