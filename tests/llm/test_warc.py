from __future__ import annotations

import gzip
import hashlib
from datetime import datetime, timezone

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.errors import AnalysisException, PySparkException

from epiledger.llm.warc import read_warc_files, write_warc_files
from epiledger.llm.warc_archive import WarcArchive
from tests.llm.corpora import to_multiset, create_df, pages, with_conflicting_columns

DATE = datetime(2024, 2, 29, 12, tzinfo=timezone.utc)
SHARED, SMALL = "é" * 50, "x" * 99
EMBEDDED_WARC_HEADER = (
    "\r\n\r\nWARC/1.1\r\nWARC-Type: revisit\r\nContent-Length: 0\r\n\r\n\x00"
)
PAGES = [
    (7, "http://a.example/7", SHARED),
    (-3, "http://a.example/é", SHARED),
    (None, "http://a.example/none", SHARED),
    (8, "http://a.example/8", SMALL),
    (9, "http://a.example/9", SMALL),
    (10, None, None),
    (11, "http://a.example/\r\nWARC-Type: revisit", ""),
    (12, "http://a.example/12", EMBEDDED_WARC_HEADER * 3),
    (12, "http://a.example/12", EMBEDDED_WARC_HEADER * 3),
    (13, "http://a.example/13", "long " * 500_000),
]


@pytest.fixture(scope="module")
def archive(spark, tmp_path_factory):
    warc_archive = WarcArchive(spark, str(tmp_path_factory.mktemp("warc") / "archive"))
    warc_archive.write_pages(with_conflicting_columns(pages(spark, PAGES)), DATE)
    return warc_archive


def test_pages_round_trip_with_large_duplicates_as_revisits(archive):
    revisits = dict.fromkeys([7, None], ("revisit", -3))
    assert to_multiset(archive.pages().drop("url")) == to_multiset(
        (page_id, (html or "").encode(), *revisits.get(page_id, ("response", None)))
        for page_id, _, html in PAGES
    )


def test_deduplicates_payloads_by_digest(archive):
    stored_rows = pq.read_table(f"{archive.path}/payloads").to_pylist()
    payloads = {(html or "").encode() for _, _, html in PAGES}
    assert sorted(row["payload"] for row in stored_rows) == sorted(payloads)
    assert all(
        row["digest"] == hashlib.sha256(row["payload"]).hexdigest()
        for row in stored_rows
    )


def test_record_format_conforms_to_warc_spec(archive):
    (record,) = [
        row for row in archive.records().collect() if b"a.example/8" in row.head
    ]
    warc_header, http_header, _ = record.head.decode().split("\r\n\r\n")
    version, *lines = warc_header.split("\r\n")
    fields = dict(line.split(": ", 1) for line in lines)
    assert version == "WARC/1.1" and http_header.startswith("HTTP/1.1 200 OK\r\n")
    assert fields.pop("WARC-Record-ID").startswith("<urn:page:8:")
    assert fields == {
        "WARC-Type": "response",
        "WARC-Date": "2024-02-29T12:00:00Z",
        "WARC-Target-URI": "http://a.example/8",
        "WARC-Payload-Digest": "sha256:" + hashlib.sha256(SMALL.encode()).hexdigest(),
        "Content-Type": "application/http; msgtype=response",
        "Content-Length": str(len(http_header) + 4 + len(SMALL)),
    }


@pytest.mark.parametrize("compression", ["gzip", "none"])
def test_warc_file_round_trip_preserves_record_bytes(
    spark, archive, tmp_path, compression
):
    write_warc_files(archive.records(), str(tmp_path / "files"), compression)
    restored_archive = WarcArchive(spark, str(tmp_path / "copy"))
    restored_archive.write_records(read_warc_files(spark, str(tmp_path / "files")))
    assert to_multiset(restored_archive.records()) == to_multiset(archive.records())


def test_external_records_with_binary_payloads_round_trip(spark, tmp_path):
    payload = bytes(range(256))
    header = (
        b"WARC/1.0\r\nwarc-type: resource\r\nX-Odd: \xff\r\ncontent-length:256\r\n\r\n"
    )
    (tmp_path / "in.warc.gz").write_bytes(
        gzip.compress(header + payload + b"\r\n\r\n") * 2
    )
    archive = WarcArchive(spark, str(tmp_path / "archive"))
    archive.write_records(read_warc_files(spark, str(tmp_path / "in.warc.gz")))
    write_warc_files(archive.records().coalesce(1), str(tmp_path / "out"), "none")
    (output_file,) = (tmp_path / "out").glob("part-*")
    assert output_file.read_bytes() == (header + payload + b"\r\n\r\n") * 2


def test_truncated_file_raises(spark, tmp_path):
    # Deliberately truncated: the payload is shorter than its Content-Length.
    (tmp_path / "cut.warc").write_bytes(b"WARC/1.1\r\nContent-Length: 10\r\n\r\nabc")
    with pytest.raises(PySparkException, match="cut short"):
        read_warc_files(spark, str(tmp_path)).collect()


def test_write_rejects_digest_mismatch(spark, tmp_path):
    header = b"WARC/1.1\r\nWARC-Payload-Digest: sha256:" + b"0" * 64 + b"\r\n\r\n"
    records_df = create_df(spark, [(header, b"other")], head="binary", payload="binary")
    with pytest.raises(Exception, match="does not have its digest"):
        WarcArchive(spark, str(tmp_path / "archive")).write_records(records_df)


@pytest.mark.parametrize(
    ("rows", "message"), [(1, "does not have its digest"), (0, "lacks")]
)
def test_read_detects_corrupt_or_missing_payload(spark, tmp_path, rows, message):
    archive = WarcArchive(spark, str(tmp_path))
    archive.write_pages(pages(spark, [(1, "http://a.example/", "original")]), DATE)
    # Deliberately corrupt the data, then delete the .crc file to bypass the filesystem checksum.
    (payload_file,) = (tmp_path / "payloads").glob("part-*")
    pq.write_table(
        pq.read_table(payload_file).set_column(1, "payload", pa.array([b"bad"]))[:rows],
        payload_file,
    )
    payload_file.with_name(f".{payload_file.name}.crc").unlink()
    with pytest.raises(PySparkException, match=message):
        archive.pages().collect()


def test_write_to_existing_archive_raises(spark, archive):
    with pytest.raises(AnalysisException, match="already exists"):
        archive.write_pages(pages(spark, []), DATE)


def test_deduplicates_payload_shared_by_many_pages(spark, tmp_path):
    archive = WarcArchive(spark, str(tmp_path))
    rows = [(n, f"http://a.example/{n}", SHARED) for n in range(3000)]
    archive.write_pages(pages(spark, rows), DATE)
    assert to_multiset(archive.pages().select("content", "refers_to")) == {
        (SHARED.encode(), None): 1,
        (SHARED.encode(), 0): 2999,
    }


def test_handles_empty_input(spark, tmp_path):
    archive = WarcArchive(spark, str(tmp_path))
    archive.write_pages(pages(spark, []), DATE)
    assert archive.pages().collect() == []
