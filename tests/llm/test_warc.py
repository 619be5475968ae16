import base64
import hashlib
import zlib
from datetime import UTC, datetime

import pytest
from pyspark.errors import AnalysisException

from geopanel.llm import warc
from geopanel.session import materialize
from tests.llm.corpus import generate_text, add_conflicting_columns
from tests.support import JOB_FAILURE_EXCEPTIONS, assert_same_rows, create_df

SCHEMA = "page_id bigint, url string, html string"
# A synthetic payload that mimics the boundary between two WARC records.
ADVERSARIAL_PAYLOAD = "\r\n\r\nWARC/1.1\r\nContent-Length: 0\r\n\r\n\0é😀"


def compute_digest(payload):
    return base64.b32encode(hashlib.sha1(payload).digest()).decode()


def iter_gzip_members(path):
    data = path.read_bytes()
    while data:
        decompressor = zlib.decompressobj(31)
        yield decompressor.decompress(data)
        assert decompressor.eof
        data = decompressor.unused_data


@pytest.fixture(scope="module")
def rows():
    pages = [
        (n, f"http://a.test/{n}", generate_text(n if n % 3 else 0, 30))
        for n in range(90)
    ]
    edge_cases = [
        (100, None, None),
        (101, "http://b.test/\r\nPage-ID: 7", ""),
        (None, "x", ADVERSARIAL_PAYLOAD),
    ]
    return [*pages, *edge_cases, (-5, "http://é.test/", ADVERSARIAL_PAYLOAD)]


@pytest.mark.parametrize("least", [0, 100])
def test_payloads_round_trip_after_resolving_revisits(spark, tmp_path, rows, least):
    pages = add_conflicting_columns(
        create_df(spark, rows + rows[:9], SCHEMA), "digest", "payload", "original"
    )
    warc.write_archives(
        pages, str(tmp_path / "a"), min_revisit_bytes=least, archive_bytes=9000
    )
    assert len(list((tmp_path / "a").glob("*.warc.gz"))) > 5

    expected = []
    for page_id, _, html in rows:
        payload = (html or "").encode()
        original_id = max(
            n for n, _, other in rows if (other or "") == (html or "") and n is not None
        )
        type_and_ref = (
            ("revisit", original_id)
            if original_id != page_id and len(payload) >= least
            else (
                "response",
                None,
            )
        )
        expected.append(
            (page_id, *type_and_ref, compute_digest(payload), len(payload), payload)
        )
    records = warc.resolve_revisits(
        materialize(warc.read_archives(spark, str(tmp_path / "a")))
    )
    columns = [
        "page_id",
        "record_type",
        "refers_to",
        "payload_digest",
        "payload_bytes",
        "payload",
    ]
    assert_same_rows(records.select(*columns), expected)


def test_each_gzip_member_is_one_well_formed_record(spark, tmp_path, rows):
    captured_at = datetime(2024, 2, 29, 1, 2, 3, tzinfo=UTC)
    warc.write_archives(
        create_df(spark, rows, SCHEMA), str(tmp_path / "a"), captured_at=captured_at
    )
    records = {}
    for member in (
        m
        for path in (tmp_path / "a").glob("*.warc.gz")
        for m in iter_gzip_members(path)
    ):
        header, block = member.split(b"\r\n\r\n", 1)
        version, *lines = header.decode().split("\r\n")
        fields = dict(line.split(": ", 1) for line in lines)
        assert version == "WARC/1.1" and fields["WARC-Date"] == "2024-02-29T01:02:03Z"
        assert block[int(fields["Content-Length"]) :] == b"\r\n\r\n"
        records[fields["WARC-Record-ID"]] = fields, block[:-4].split(b"\r\n\r\n", 1)[1]
    assert len(records) == len(rows)
    for fields, payload in records.values():
        if fields["WARC-Type"] == "revisit":
            assert payload == b"" and fields["WARC-Profile"] == warc.REVISIT_PROFILE
            original, payload = records[fields["WARC-Refers-To"]]
            assert fields["WARC-Refers-To-Target-URI"] == original["WARC-Target-URI"]
        assert fields["WARC-Payload-Digest"] == f"sha1:{compute_digest(payload)}"


def test_handles_record_larger_than_16_mb(spark, tmp_path):
    pages = spark.range(2).selectExpr(
        "id AS page_id", "'u' AS url", "repeat(string(id < 2), 4500000) AS html"
    )
    warc.write_archives(pages, str(tmp_path / "a"))
    stored = warc.read_archives(spark, str(tmp_path / "a")).select(
        "page_id", "payload_bytes"
    )
    assert_same_rows(stored, [(0, 0), (1, 18_000_000)])


def test_reads_external_records_and_orphan_revisits_but_fails_on_truncation(
    spark, tmp_path
):
    # A synthetic uncompressed archive that simulates output from another WARC writer.
    content = (
        b"WARC/1.0\r\nwarc-type: warcinfo\r\ncontent-length: 2\r\n\r\nhi\r\n\r\n"
        b"WARC/1.0\r\nWARC-Type: revisit\r\nWARC-Payload-Digest: sha1:abc\r\n"
        b"Content-Length: 0\r\n\r\n\r\n\r\n"
    )
    (tmp_path / "other.warc").write_bytes(content)
    records = warc.resolve_revisits(warc.read_archives(spark, str(tmp_path)))
    actual = records.select("record_type", "payload_bytes", "refers_to")
    assert_same_rows(actual, [("warcinfo", 2, None), ("revisit", None, None)])

    (tmp_path / "cut.warc").write_bytes(content[: content.index(b"hi") + 1])
    with pytest.raises(JOB_FAILURE_EXCEPTIONS, match="cut off"):
        warc.read_archives(spark, str(tmp_path)).collect()


def test_writes_empty_input_and_rejects_existing_output_path(spark, tmp_path):
    warc.write_archives(create_df(spark, [], SCHEMA), str(tmp_path / "a"))
    assert warc.resolve_revisits(
        warc.read_archives(spark, str(tmp_path / "a"))
    ).isEmpty()
    with pytest.raises(AnalysisException, match="already exists"):
        warc.write_archives(create_df(spark, [], SCHEMA), str(tmp_path / "a"))
