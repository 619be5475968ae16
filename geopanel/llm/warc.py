"""Read and write deduplicated web archives in the WARC 1.1 format.

Among captures with the same payload, one is stored as a ``response`` and the rest become
``revisit`` records that reference it. Only headers are shuffled by payload digest, and skewed
digests are handled with map-side aggregation and a salted join. Payloads are not shuffled unless
the revisit ids are too numerous to broadcast.

Spark handles the file I/O, so archives work on any file system it supports and retried tasks leave
no partial output. Python only compresses records and parses files into records.
"""

from __future__ import annotations

import gzip
import io
import re
import sys
import zlib
from collections.abc import Iterator
from datetime import UTC, datetime

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    coalesce,
    col,
    concat,
    concat_ws,
    conv,
    first,
    format_string,
    length,
    lit,
    lpad,
    md5,
    nullif,
    regexp_extract,
    regexp_replace,
    sha1,
    substring,
    substring_index,
    translate,
    upper,
    when,
)

from geopanel.functions.columns import named_exprs
from geopanel.llm.expressions import bind
from geopanel.operators.keyed import distinct_join_keys, salted_join
from geopanel.session import materialize, repartition_for_parsing
from geopanel.sources.files import HadoopDirectory, escape_glob_path

cloudpickle.register_pickle_by_value(sys.modules[__name__])

RESPONSE, REVISIT = "response", "revisit"
REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
UNKNOWN_URL = "about:blank"

_RAW_RECORD_SCHEMA = pa.schema([("header", pa.string()), ("payload", pa.binary())])
_BATCH_BYTES = 4 * 2**20
_CONTENT_LENGTH = re.compile(rb"(?im)^content-length:[ \t]*([0-9]+)[ \t\r]*$")
_HTTP_BLOCK = re.compile(rb"(?im)^content-type:[ \t]*application/http")
_BLANK_LINE = re.compile(rb"\r?\n\r?\n|\Z")


def write_archives(
    pages: DataFrame,
    output_dir: str,
    *,
    captured_at: datetime | None = None,
    min_revisit_bytes: int = 0,
    archive_bytes: int = 64 * 2**20,
    id_column: str = "page_id",
    url_column: str = "url",
    payload_column: str = "html",
) -> None:
    """Write one record per page to ``*.warc.gz`` files in a new directory, one gzip member each.

    Among identical payloads of at least ``min_revisit_bytes``, the page with the largest integer id
    becomes the response; null ids sort lowest, and ties are broken by record id. Each file holds
    about ``archive_bytes`` before compression. Records are dated ``captured_at`` (default: now).

    Payloads are bytes or UTF-8 text of any length, and null is treated as empty. A null URL is
    written as `UNKNOWN_URL`, and line breaks in URLs are percent-encoded. Rows with the same id,
    URL and payload are deduplicated into one record. Empty input produces no records, and other
    columns are ignored.
    """
    spark = pages.sparkSession
    captures = _build_captures(
        repartition_for_parsing(pages), id_column, url_column, payload_column
    )
    headers = materialize(captures.groupBy(*captures.drop("payload").columns).count())
    revisits = materialize(
        _find_revisits(headers.filter(col("payload_bytes") >= min_revisit_bytes))
    )
    responses = _select_responses(captures, revisits, headers.filter("count > 1"))
    records = responses.unionByName(revisits.drop("count"), allowMissingColumns=True)

    date = (
        (captured_at or datetime.now(UTC))
        .astimezone(UTC)
        .strftime("%Y-%m-%dT%H:%M:%SZ")
    )
    avg_record_bytes = headers.selectExpr(
        "coalesce(avg(payload_bytes), 0) + 512"
    ).first()[0]
    gzip_member = arrow_udf(_compress_records, "binary")(_serialize_record(date))
    records.select(gzip_member.cast("string")).write.options(
        lineSep="\0",
        compression="none",
        maxRecordsPerFile=max(int(archive_bytes / avg_record_bytes), 1),
    ).text(output_dir)

    directory = HadoopDirectory(spark, output_dir)
    for name in directory.names(""):
        if name.endswith(".txt"):
            directory.rename(name, f"{name.removesuffix('.txt')}.warc.gz")


def read_archives(spark: SparkSession, input_dir: str) -> DataFrame:
    """Read the ``*.warc`` and ``*.warc.gz`` files in a directory, without resolving revisits.

    The columns are ``record_id``, ``record_type``, ``page_id``, ``url``, ``date``,
    ``payload_digest`` (Base32), ``payload_bytes`` and ``payload``; missing fields are null.
    Revisits use the digest declared in their header; all other digests are computed from the payload.

    Each task loads one compressed file of up to 2 GB and streams its records. A truncated or
    malformed file fails the job.
    """
    files = (
        spark.read.format("binaryFile")
        .option("pathGlobFilter", "*.{warc,warc.gz}")
        .load(escape_glob_path(input_dir))
    )
    raw_records = files.select("content").mapInArrow(
        _parse_record_batches, "header string, payload binary"
    )

    def extract_field(name: str) -> Column:
        value = regexp_extract("header", rf"(?i)\n{name}:[ \t]*([^\r\n]*)", 1)
        return nullif(value, lit(""))

    declared_digest = upper(
        substring_index(extract_field("WARC-Payload-Digest"), ":", -1)
    )
    digest = when(extract_field("WARC-Type") == REVISIT, declared_digest).otherwise(
        payload_digest("payload")
    )
    return raw_records.select(
        extract_field("WARC-Record-ID").alias("record_id"),
        extract_field("WARC-Type").alias("record_type"),
        extract_field("Page-ID").try_cast("long").alias("page_id"),
        extract_field("WARC-Target-URI").alias("url"),
        extract_field("WARC-Date").alias("date"),
        digest.alias("payload_digest"),
        length("payload").cast("long").alias("payload_bytes"),
        "payload",
    )


def resolve_revisits(records: DataFrame) -> DataFrame:
    """Join revisits to responses on digest, filling in the payload and the id as ``refers_to``.

    ``records`` comes from `read_archives` and is scanned several times, so persist it first. If it
    has no ``payload`` column, only sizes are resolved. When several responses match, the one with
    the largest id is used. Unmatched revisits get nulls, and other records pass through unchanged
    with a null ``refers_to``.
    """
    payload_columns = [
        name for name in ("payload_bytes", "payload") if name in records.columns
    ]
    responses = (
        records.filter(col("record_type") == RESPONSE)
        .groupBy("payload_digest")
        .agg(
            F.max("page_id").alias("refers_to"),
            *(first(c).alias(c) for c in payload_columns),
        )
    )
    is_revisit = col("record_type").eqNullSafe(REVISIT)
    revisits = records.filter(is_revisit).drop("refers_to", *payload_columns)
    resolved = salted_join(revisits, responses, ["payload_digest"], "record_id", "left")
    non_revisits = records.filter(~is_revisit).drop("refers_to")
    return non_revisits.unionByName(resolved, allowMissingColumns=True)


def payload_digest(payload: Column | str) -> Column:
    """Return the payload's SHA-1 digest in RFC 4648 Base32, converted 40 bits at a time."""

    def hex_to_base32(hex_digest: Column) -> Column:
        groups = (
            conv(substring(hex_digest, start, 10), 16, 32) for start in (1, 11, 21, 31)
        )
        return translate(
            concat(*(lpad(group, 8, "0") for group in groups)),
            "0123456789ABCDEFGHIJKLMNOPQRSTUV",
            "ABCDEFGHIJKLMNOPQRSTUVWXYZ234567",
        )

    return bind(sha1(payload), hex_to_base32)


def _build_captures(
    pages: DataFrame, id_column: str, url_column: str, payload_column: str
) -> DataFrame:
    """Return pages with their ``digest`` and a deterministic, name-based UUID as ``record_id``."""
    url = coalesce(url_column, lit(UNKNOWN_URL))
    captures = pages.select(
        col(id_column).cast("long").alias("page_id"),
        regexp_replace(regexp_replace(url, "\r", "%0D"), "\n", "%0A").alias("url"),
        coalesce(col(payload_column).cast("binary"), lit(b"")).alias("payload"),
    ).withColumns(
        {"payload_bytes": length("payload"), "digest": payload_digest("payload")}
    )
    capture_hash = md5(format_string("%s %s %s", "page_id", "digest", "url"))
    uuid = regexp_replace(
        capture_hash, "(.{8})(.{4}).(.{3}).(.{3})(.{12})", "$1-$2-3$3-8$4-$5"
    )
    return captures.withColumn("record_id", concat(lit("<urn:uuid:"), uuid, lit(">")))


def _find_revisits(headers: DataFrame) -> DataFrame:
    """Return headers whose payload is stored by another capture, referenced in ``original``."""
    originals = (
        headers.groupBy("digest")
        .agg(
            *named_exprs(
                original="max(struct(page_id, record_id, url))", captures="count(*)"
            )
        )
        .filter("captures > 1")
        .drop("captures")
    )
    joined = salted_join(headers, originals, ["digest"], "record_id")
    return joined.filter("record_id != original.record_id")


def _select_responses(
    captures: DataFrame, revisits: DataFrame, duplicates: DataFrame
) -> DataFrame:
    """Return the captures that are not revisits, deduplicating those listed in ``duplicates``."""
    responses = captures.join(
        distinct_join_keys(revisits, "record_id"), "record_id", "left_anti"
    )
    if duplicates.isEmpty():
        return responses
    duplicate_ids = distinct_join_keys(duplicates, "record_id")
    deduplicated = responses.join(
        duplicate_ids, "record_id", "left_semi"
    ).dropDuplicates(["record_id"])
    return responses.join(duplicate_ids, "record_id", "left_anti").union(deduplicated)


def _serialize_record(date: str) -> Column:
    """Serialize a capture to WARC record bytes, as a revisit if it has an ``original``."""
    is_revisit = col("original").isNotNull()
    body = when(is_revisit, lit(b"")).otherwise(col("payload"))
    http_header = _serialize_header(
        "HTTP/1.1 200 OK",
        {
            "Content-Type": "text/html; charset=utf-8",
            "Content-Length": col("payload_bytes"),
        },
    )
    warc_header = _serialize_header(
        "WARC/1.1",
        {
            "WARC-Type": when(is_revisit, REVISIT).otherwise(RESPONSE),
            "WARC-Record-ID": col("record_id"),
            "WARC-Date": date,
            "WARC-Target-URI": col("url"),
            "WARC-Payload-Digest": concat(lit("sha1:"), "digest"),
            "WARC-Profile": when(is_revisit, REVISIT_PROFILE),
            "WARC-Refers-To": col("original.record_id"),
            "WARC-Refers-To-Target-URI": col("original.url"),
            "WARC-Refers-To-Date": when(is_revisit, date),
            "Page-ID": col("page_id"),
            "Content-Type": "application/http; msgtype=response",
            "Content-Length": length(http_header) + length(body),
        },
    )
    return concat(warc_header, http_header, body, lit(b"\r\n\r\n"))


def _serialize_header(first_line: str, fields: dict[str, Column | str]) -> Column:
    """Serialize a header to bytes, including the trailing blank line. Null fields are omitted."""
    lines = (concat(lit(f"{name}: "), lit(value)) for name, value in fields.items())
    return concat_ws("\r\n", lit(first_line), *lines, lit("\r\n")).cast("binary")


def _compress_records(records: pa.Array) -> pa.Array:
    """Gzip each record and strip its final zero byte, which the text writer restores as a separator.

    A gzip member ends with the most significant byte of its uncompressed length. That byte is
    nonzero for records of 16 MB or more, so an empty member is appended to supply the zero.
    """

    def compress_record(record: bytes) -> bytes:
        compressed = zlib.compress(record, level=4, wbits=31)
        return (
            compressed + zlib.compress(b"", wbits=31) if compressed[-1] else compressed
        )[:-1]

    return pa.array(
        (compress_record(record.as_py()) for record in records), pa.binary()
    )


def _parse_record_batches(files: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    buffer, buffered_bytes = [], 0
    for content in (content for batch in files for content in batch["content"]):
        for header, payload in _parse_records(content.as_py()):
            buffer.append(
                {"header": header.decode(errors="replace"), "payload": payload}
            )
            buffered_bytes += len(header) + len(payload)
            if buffered_bytes >= _BATCH_BYTES:
                yield pa.RecordBatch.from_pylist(buffer, _RAW_RECORD_SCHEMA)
                buffer, buffered_bytes = [], 0
    yield pa.RecordBatch.from_pylist(buffer, _RAW_RECORD_SCHEMA)


def _parse_records(content: bytes) -> Iterator[tuple[bytes, bytes]]:
    """Yield the header and payload of each record in a WARC file."""
    stream = io.BytesIO(content)
    if content.startswith(b"\x1f\x8b"):
        stream = io.BufferedReader(gzip.GzipFile(fileobj=stream), 2**16)
    while first_line := stream.readline():
        if not first_line.strip():
            continue
        lines = [first_line]
        while (line := stream.readline()).strip():
            lines.append(line)
        header = b"".join(lines)
        length_match = _CONTENT_LENGTH.search(header)
        if not header.startswith(b"WARC/") or not length_match:
            raise ValueError(f"not a WARC record: {header[:80]!r}")
        block = stream.read(int(length_match[1]))
        if len(block) < int(length_match[1]):
            raise ValueError(f"a WARC record is cut off: {header[:200]!r}")
        yield header, block[
            _BLANK_LINE.search(block).end() if _HTTP_BLOCK.search(header) else 0 :
        ]
