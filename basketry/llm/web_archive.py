"""Read and write ZIP-packaged web archives (WACZ).

A package holds WARC files under ``archive/``, stored without ZIP compression, and CDXJ indexes under ``indexes/``.
Reading takes two steps. Tasks parse each package's directory and indexes into record byte ranges; Spark then
repartitions those ranges, so a large package is read in parallel and filtering the ranges avoids I/O.
Packages are read without extraction. Tasks open files through PyArrow, so paths must be local, HDFS, S3, GCS or Azure.
"""

import base64
import hashlib
import json
import posixpath
import uuid
import zipfile
import zlib
from collections.abc import Iterator, Sequence
from datetime import UTC, datetime
from functools import partial
from itertools import chain, groupby, islice
from operator import itemgetter
from string import punctuation
from urllib.parse import quote

import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    encode,
    expr,
    lit,
    octet_length,
    sha1,
    struct,
    unhex,
    when,
)
from pyspark.sql.pandas.types import from_arrow_schema

from basketry.llm.columns import unique_column_name
from basketry.llm.kernels import warc, zip_directory
from basketry.llm.skew import salted_lookup_join
from basketry.plans.lineage import materialize_table
from basketry.plans.sizing import prepare_lookup, get_max_partitions
from basketry.sources.files import Location

_RANGE_SCHEMA = pa.schema(
    {"package": pa.string(), "offset": pa.int64(), "length": pa.int64()}
)
# Maps each output column to its source WARC header.
_WARC_HEADER_BY_COLUMN = {
    "record_id": "warc-record-id",
    "record_type": "warc-type",
    "url": "warc-target-uri",
    "date": "warc-date",
    "page_id": "warc-page-id",
    "refers_to": "warc-refers-to",
}
_RECORD_SCHEMA = pa.schema(
    [
        *_RANGE_SCHEMA,
        *(
            (name, pa.string())
            for name in (*_WARC_HEADER_BY_COLUMN, "error", "payload_digest")
        ),
        ("payload", pa.binary()),
    ]
)
_REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_HTTP_HEAD = b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: %d\r\n\r\n"
_ARCHIVE = "archive/data.warc.gz"
_INDEX = "indexes/index.cdxj"
_SPAN_BYTES = 4 << 20
_RANGES_PER_BATCH = 10_000


def list_packages(spark: SparkSession, path: str) -> DataFrame:
    """Recursively list the ``.wacz`` files under a directory or glob pattern as a ``package`` column of paths."""
    files = (
        spark.read.format("binaryFile")
        .options(pathGlobFilter="*.wacz", recursiveFileLookup=True)
        .load(path)
    )
    return files.select(col("path").alias("package"))


def locate_records(packages: DataFrame) -> DataFrame:
    """Return the byte range of each indexed record in its ZIP file as ``package, offset, length``.

    Null paths are skipped and duplicate paths are read once. A corrupt ZIP directory or index raises an error,
    because there is no way to determine which records are missing.
    """
    paths = (
        packages.select("package")
        .dropna()
        .repartition(get_max_partitions(packages.sparkSession), "package")
        .distinct()
    )
    return paths.mapInArrow(_locate_record_batches, from_arrow_schema(_RANGE_SCHEMA))


def read_records(ranges: DataFrame) -> DataFrame:
    """Read one row per range from `locate_records`, with the main headers, ``payload`` and ``payload_digest``.

    The digest is computed from the bytes read. Revisit records have no payload; see `resolve_revisits`. Corrupt
    records and SHA-1 mismatches are reported in ``error``. Empty input returns an empty result.
    """
    spans = ranges.select(_RANGE_SCHEMA.names).withColumn(
        "span", expr(f"offset DIV {_SPAN_BYTES}")
    )
    spans = spans.repartition(
        get_max_partitions(ranges.sparkSession), "package", "span"
    )
    return spans.sortWithinPartitions("package", "offset").mapInArrow(
        _fetch_records, from_arrow_schema(_RECORD_SCHEMA)
    )


def resolve_revisits(records: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Populate ``columns`` of each revisit record from the record it references, or with nulls if that is missing."""
    original_col = unique_column_name(records, "original")
    is_revisit = col("record_type").eqNullSafe("revisit")
    records = materialize_table(records)
    originals = records.where(~is_revisit).groupBy(col("record_id").alias("refers_to"))
    joined = salted_lookup_join(
        records,
        originals.agg(F.min(struct(*columns)).alias(original_col)),
        "refers_to",
        "record_id",
    )
    resolved_cols = {
        name: when(is_revisit, col(original_col)[name]).otherwise(col(name))
        for name in columns
    }
    return joined.withColumns(resolved_cols).select(records.columns)


def write_packages(
    pages: DataFrame,
    folder: str,
    min_revisit_bytes: int = 0,
    captured_at: datetime | None = None,
    records_per_package: int = 100_000,
) -> DataFrame:
    """Archive ``page_id, url, html`` rows in a folder shared by all executors and return the package URIs.

    Identical payloads of at least ``min_revisit_bytes`` are deduplicated: the page with the largest ID is written as
    a response and the others as revisit records that reference it. Null HTML becomes an empty payload, and a null or
    empty URL becomes ``about:blank``. Duplicate rows each get a record, a page without an ID is always a response,
    and empty input writes nothing.

    Each task attempt writes to new file names, so only the returned URIs identify valid output files.
    """
    payload = encode(coalesce("html", lit("")), "UTF-8")
    hashed_pages = pages.select("page_id", "url", payload.alias("payload")).withColumn(
        "sha1", unhex(sha1("payload"))
    )
    digests = materialize_table(
        hashed_pages.where(octet_length("payload") >= min_revisit_bytes).select(
            "page_id", "sha1"
        )
    )
    originals = digests.groupBy("sha1").agg(
        F.max("page_id").alias("original"), F.min("page_id").alias("first")
    )
    revisits = salted_lookup_join(
        digests, originals.where("first < original").drop("first"), "sha1", "page_id"
    )
    revisits = prepare_lookup(revisits.where("page_id < original").distinct())

    captured_at_utc = (captured_at or datetime.now(UTC)).astimezone(UTC)
    output_uri = Location(pages.sparkSession, folder).uri()
    write_partition = partial(
        _write,
        folder=output_uri,
        moment=captured_at_utc,
        records_per_package=records_per_package,
    )
    return materialize_table(
        hashed_pages.join(revisits, ["page_id", "sha1"], "left").mapInArrow(
            write_partition, "package string"
        )
    )


def _open_package(package: str) -> pa.NativeFile:
    fs, path = _resolve_file_system(package)
    return fs.open_input_file(path)


def _resolve_file_system(path: str) -> tuple[FileSystem, str]:
    """Return the file system and path. URIs are escaped first, since PyArrow expects that and Spark does not do it."""
    return FileSystem.from_uri(
        path if path.startswith("/") else quote(path, safe=":/@")
    )


def _locate_record_batches(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    for package in chain.from_iterable(
        batch["package"].to_pylist() for batch in batches
    ):
        with _open_package(package) as file:
            ranges = _iter_indexed_ranges(file)
            try:
                while range_batch := list(islice(ranges, _RANGES_PER_BATCH)):
                    yield pa.record_batch(
                        [[package] * len(range_batch), *zip(*range_batch)],
                        schema=_RANGE_SCHEMA,
                    )
            except (ValueError, LookupError, zlib.error) as error:
                raise ValueError(f"Cannot read {package}: {error!r}") from error


def _iter_indexed_ranges(file: pa.NativeFile) -> Iterator[tuple[int, int]]:
    members = list(zip_directory.members(file.read_at, file.size()))
    archives = {
        member.name.removeprefix("archive/"): (
            member.data_offset(file.read_at),
            member.size,
        )
        for member in members
        if member.name.startswith("archive/") and member.method == zip_directory.STORED
    }
    suffixes = (".cdx", ".cdxj", ".cdx.gz", ".cdxj.gz")
    indexes = [
        member
        for member in members
        if member.name.startswith("indexes/") and member.name.endswith(suffixes)
    ]
    if not indexes:
        raise ValueError("The package has no index")
    for index in indexes:
        chunks = index.chunks(file.read_at)
        if index.name.endswith(".gz"):
            chunks = zip_directory.decompress_chunks(chunks, zip_directory.GZIP)
        for name, offset, length in warc.parse_index_entries(chunks):
            start, size = archives.get(name, (0, 0))
            if not 0 <= offset < offset + length <= size:
                raise ValueError(
                    f"The index points outside {name}, or that is no stored member"
                )
            yield start + offset, length


def _fetch_records(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Fetch and parse records, using a single read for all that start in the same span of a package."""
    rows = chain.from_iterable(batch.to_pylist() for batch in batches)
    for package, package_rows in groupby(rows, itemgetter("package")):
        with _open_package(package) as file:
            for _, span_rows in groupby(package_rows, itemgetter("span")):
                ranges = list(span_rows)
                start = ranges[0]["offset"]
                content = memoryview(
                    file.read_at(
                        max(row["offset"] + row["length"] for row in ranges) - start,
                        start,
                    )
                )
                records = [
                    row
                    | _parse_record_row(
                        bytes(content[row["offset"] - start :][: row["length"]])
                    )
                    for row in ranges
                ]
                yield pa.RecordBatch.from_pylist(records, _RECORD_SCHEMA)


def _parse_record_row(content: bytes) -> dict:
    try:
        headers, payload = warc.parse_record(content)
    except (ValueError, zlib.error) as error:
        return {"error": str(error)}
    fields = {
        column: headers.get(name) for column, name in _WARC_HEADER_BY_COLUMN.items()
    }
    if fields["record_type"] == "revisit":
        return fields
    digest = warc.payload_digest(payload)
    algorithm, _, expected_digest = (
        headers.get("warc-payload-digest", "").upper().partition(":")
    )
    is_mismatch = (
        algorithm == "SHA1"
        and len(expected_digest) == len(digest)
        and expected_digest != digest
    )
    return fields | {
        "payload": payload,
        "payload_digest": digest,
        "error": "Wrong digest" if is_mismatch else None,
    }


def _write(
    batches: Iterator[pa.RecordBatch],
    folder: str,
    moment: datetime,
    records_per_package: int,
) -> Iterator[pa.RecordBatch]:
    fs, directory = _resolve_file_system(folder)
    slices = (
        batch.slice(start, 256)
        for batch in batches
        for start in range(0, len(batch), 256)
    )
    pages = chain.from_iterable(batch_slice.to_pylist() for batch_slice in slices)
    for first_page in pages:
        name = f"{uuid.uuid4().hex}.wacz"
        fs.create_dir(directory)
        with fs.open_output_stream(f"{directory}/{name}") as file, zipfile.ZipFile(
            file, "w"
        ) as package:
            _write_package_contents(
                package,
                chain([first_page], islice(pages, records_per_package - 1)),
                moment,
            )
        yield pa.record_batch({"package": [posixpath.join(folder, name)]})


def _write_package_contents(
    package: zipfile.ZipFile, pages: Iterator[dict], moment: datetime
) -> None:
    date = f"{moment:%Y-%m-%dT%H:%M:%SZ}"
    timestamp = f"{moment:%Y%m%d%H%M%S}"
    index_lines, size, checksum = [], 0, hashlib.sha256()
    with package.open(_ARCHIVE, "w", force_zip64=True) as archive:
        for page in pages:
            headers, block = _build_record(page, date)
            record = zlib.compress(
                warc.serialize_record(headers, block), 1, zip_directory.GZIP
            )
            location = {
                "filename": posixpath.basename(_ARCHIVE),
                "offset": size,
                "length": len(record),
            }
            mime = "warc/revisit" if headers["WARC-Type"] == "revisit" else "text/html"
            metadata = {
                "mime": mime,
                "status": 200,
                "digest": headers["WARC-Payload-Digest"],
            }
            index_lines.append(
                warc.format_index_line(
                    headers["WARC-Target-URI"], timestamp, **metadata, **location
                )
            )
            archive.write(record)
            checksum.update(record)
            size += len(record)
    index = "".join(sorted(index_lines)).encode()
    package.writestr(_INDEX, index, zipfile.ZIP_DEFLATED)
    resources = [
        {
            "name": posixpath.basename(path),
            "path": path,
            "bytes": length,
            "hash": f"sha256:{digest.hexdigest()}",
        }
        for path, length, digest in [
            (_ARCHIVE, size, checksum),
            (_INDEX, len(index), hashlib.sha256(index)),
        ]
    ]
    manifest = {
        "profile": "data-package",
        "wacz_version": "1.1.1",
        "created": date,
        "resources": resources,
    }
    package.writestr("datapackage.json", json.dumps(manifest))


def _build_record(page: dict, date: str) -> tuple[dict[str, str], bytes]:
    digest = base64.b32encode(page["sha1"]).decode()
    headers = {
        "WARC-Type": "response",
        "WARC-Record-ID": _make_record_id(page["page_id"], digest),
        "WARC-Date": date,
        "WARC-Target-URI": quote(
            page["url"] or "about:blank", safe=punctuation.replace("!", "")
        ),
        "WARC-Payload-Digest": f"sha1:{digest}",
        "Content-Type": "application/http; msgtype=response",
    }
    if page["page_id"] is not None:
        headers["WARC-Page-ID"] = str(page["page_id"])
    http_head = _HTTP_HEAD % len(page["payload"])
    if page["original"] is None:
        return headers, http_head + page["payload"]
    refers_to = _make_record_id(page["original"], digest)
    return (
        headers
        | {
            "WARC-Type": "revisit",
            "WARC-Profile": _REVISIT_PROFILE,
            "WARC-Refers-To": refers_to,
        },
        http_head,
    )


def _make_record_id(page_id: int | None, digest: str) -> str:
    return f"<{uuid.uuid5(uuid.NAMESPACE_OID, f'{page_id}.{digest}').urn}>"
