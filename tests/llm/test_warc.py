"""Tests for WARC round trips, third-party archives and corruption handling. All pages are synthetic."""

import base64
import hashlib
import io
import random
from collections import Counter
from datetime import datetime, timezone

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
import zstandard
from pyspark.errors import PythonException

from tests.llm.support import (
    EDGE_CASE_TEXTS,
    rows_to_arrow,
    generate_text,
    no_broadcast_session,
    add_conflicting_columns,
)
from tests.support import assert_same_rows, collect_records
from tillsight.llm import queries, warc
from tillsight.llm.warc_format import (
    DICTIONARY_MAGIC,
    EXTENSION_MAGIC,
    format_record,
    scan_archive,
    skippable_frame,
)

PAGES_SCHEMA = pa.schema(
    {"page_id": pa.int64(), "url": pa.string(), "html": pa.string()}
)
HEADER_FIELDS = {
    "WARC-Type": "resource",
    "WARC-Record-ID": "<urn:test:1>",
    "WARC-Date": "2024-01-02T03:04:05Z",
    "WARC-Target-URI": "http://example.org/",
}


def crawl():
    rng = random.Random(2)
    nested_record = (
        "\r\n\r\n" + format_record(HEADER_FIELDS, b"a record inside a page").decode()
    )
    bodies = [*EDGE_CASE_TEXTS, "x" * 99, "x" * 100, "é" * 50, nested_record] * 2
    bodies += [generate_text(rng, 80)] * 400 + [
        generate_text(rng, 80) for _ in range(300)
    ]
    ids = rng.sample(range(-500, 5000), len(bodies))
    return [(n, f"http://example.org/{n}", body) for n, body in zip(ids, bodies)]


def reference_report(rows):
    first_id_by_payload = {}
    for page_id, _, html in sorted(rows):
        payload = (html or "").encode()
        first_id = (
            first_id_by_payload.setdefault(payload, page_id)
            if len(payload) >= 100
            else page_id
        )
        yield {
            "page_id": page_id,
            "payload_bytes": len(payload),
            "payload_digest": hashlib.sha256(payload).hexdigest(),
            "record_type": "response" if first_id == page_id else "revisit",
            "refers_to": None if first_id == page_id else first_id,
        }


def compress_frame(content, **options):
    return zstandard.ZstdCompressor(write_checksum=True, **options).compress(content)


def scan_bytes(data, limit=1 << 20):
    return list(scan_archive(io.BytesIO(data), limit))


@pytest.mark.parametrize("data", ["sample", "odd and hot", "empty"])
def test_job_matches_python_reference(spark, medium_data, tmp_path, data):
    sample = pq.read_table(f"{medium_data}/pages.parquet").to_pylist()
    datasets = {
        "sample": [tuple(row.values()) for row in sample],
        "odd and hot": crawl(),
        "empty": [],
    }
    pq.write_table(
        rows_to_arrow(datasets[data], PAGES_SCHEMA), tmp_path / "pages.parquet"
    )
    report_df = queries.archive_round_trip(no_broadcast_session(spark), str(tmp_path))
    assert_same_rows(report_df, reference_report(datasets[data]))


@pytest.mark.parametrize(
    "whole_file_bytes", [0, 1 << 26], ids=["streamed", "handed over whole"]
)
def test_pages_round_trip_across_multiple_archives(spark, tmp_path, whole_file_bytes):
    settings = warc.ArchiveSettings(
        archive_bytes=20_000, whole_file_bytes=whole_file_bytes
    )
    rows, output_dir = crawl(), tmp_path / "a crawl"
    pages = add_conflicting_columns(
        spark.createDataFrame(rows_to_arrow(rows, PAGES_SCHEMA))
    ).repartition(2)
    warc.write_archives(pages, str(output_dir), settings=settings)
    assert len(list(output_dir.glob("*.warc.zst"))) > 4
    records = collect_records(
        warc.resolve_revisits(
            warc.read_records(spark, str(output_dir), settings=settings)
        )
    )
    actual = Counter(
        (row["page_id"], row["url"], row["payload"].decode()) for row in records
    )
    assert actual == Counter((page_id, url, html or "") for page_id, url, html in rows)
    with pytest.raises(FileExistsError):
        warc.write_archives(pages, str(output_dir))


def test_handles_null_ids_ties_duplicates_and_unsafe_urls(spark, tmp_path):
    body = "y" * 200
    # The URL containing an injected header is synthetic test data.
    rows = [(None, None, body), (7, "b", body), (7, "a", body), (7, "a", body)]
    rows += [(8, "http://é/ x\r\nWARC-Type: evil", body), (None, "", None)]
    warc.write_archives(
        spark.createDataFrame(rows_to_arrow(rows, PAGES_SCHEMA)), f"{tmp_path}/crawl"
    )
    records_df = warc.resolve_revisits(
        warc.read_records(spark, f"{tmp_path}/crawl")
    ).drop("payload")
    assert Counter(map(tuple, records_df.collect())) == {
        (7, "a", "response", None): 2,
        (7, "b", "revisit", 7): 1,
        (8, "http://%C3%A9/%20x%0D%0AWARC-Type:%20evil", "revisit", 7): 1,
        (None, "about:blank", "revisit", 7): 1,
        (None, "about:blank", "response", None): 1,
    }


def test_standard_zstd_decoder_reads_full_archive_and_individual_frames(
    spark, tmp_path
):
    rows = crawl()[-300:]
    timestamp = datetime(2024, 5, 6, 7, 8, 9, tzinfo=timezone.utc)
    pages = spark.createDataFrame(rows_to_arrow(rows, PAGES_SCHEMA)).coalesce(1)
    warc.write_archives(pages, f"{tmp_path}/crawl", timestamp)
    data = (tmp_path / "crawl" / "pages-000000.warc.zst").read_bytes()
    assert data[:4] == bytes.fromhex("5d2a4d18")
    dictionary_end = 8 + int.from_bytes(data[4:8], "little")
    dictionary = zstandard.ZstdCompressionDict(
        zstandard.decompress(data[8:dictionary_end])
    )
    decoder = zstandard.ZstdDecompressor(dictionary)
    decompressed = decoder.stream_reader(data, read_across_frames=True).read()
    assert decompressed.count(b"\r\nWARC-Date: 2024-05-06T07:08:09Z\r\n") == len(rows)
    for row in collect_records(warc.read_records(spark, f"{tmp_path}/crawl")):
        frame = data[row["offset"] : row["offset"] + row["length"]]
        assert zstandard.get_frame_parameters(frame).dict_id == dictionary.dict_id()
        assert decoder.decompress(frame).endswith(row["payload"] + b"\r\n\r\n")


@pytest.mark.parametrize("kind", ["none", "plain", "compressed"])
def test_reads_third_party_archives(kind):
    rng = random.Random(3)
    payloads = [generate_text(rng, 60).encode() for _ in range(50)] + [
        b"",
        b"\0" * 400_000,
    ]
    digests = (
        base64.b32encode(hashlib.sha1(payload).digest()).decode()
        for payload in payloads
    )
    raw_records = [
        format_record(
            HEADER_FIELDS | {"warc-block-DIGEST": f"sha1:{digest}", "Note": "a\r\n\tb"},
            payload,
        )
        for payload, digest in zip(payloads, digests)
    ]
    dictionary = zstandard.train_dictionary(2000, raw_records[:50])
    dictionary_bytes = {
        "plain": dictionary.as_bytes(),
        "compressed": compress_frame(dictionary.as_bytes()),
    }.get(kind)
    options = {
        "dict_data": dictionary if dictionary_bytes else None,
        "write_content_size": False,
    }
    frames = [compress_frame(raw_record, **options) for raw_record in raw_records]
    dictionary_frame = (
        skippable_frame(DICTIONARY_MAGIC, dictionary_bytes) if dictionary_bytes else b""
    )
    records = scan_bytes(
        dictionary_frame + skippable_frame(EXTENSION_MAGIC + 1, b"note").join(frames)
    )
    assert [record.payload for record in records] == payloads
    assert {record.headers["note"] for record in records} == {"a b"}


VALID_RECORD = format_record(HEADER_FIELDS, b"hello")
# Deliberately corrupt archives, keyed by a substring of the expected error message.
CORRUPT_ARCHIVES = {
    "no known WARC version": compress_frame(
        VALID_RECORD.replace(b"WARC/1.1", b"WARC/9.9")
    ),
    "no header field": compress_frame(
        VALID_RECORD.replace(b"WARC-Date:", b"WARC Date:")
    ),
    "warc-date is missing": compress_frame(
        VALID_RECORD.replace(b"2024-01-02T", b"yesterday ")
    ),
    "warc-record-id is missing": compress_frame(
        format_record(HEADER_FIELDS | {"WARC-Record-ID": None}, b"")
    ),
    "content-length is missing": compress_frame(
        format_record(HEADER_FIELDS | {"content-length": 0}, b"")
    ),
    "needs the field warc-profile": compress_frame(
        format_record(HEADER_FIELDS | {"WARC-Type": "revisit"}, b"")
    ),
    "Content-Length is 4": compress_frame(
        VALID_RECORD.replace(b"Length: 5", b"Length: 4")
    ),
    "Content-Length is 6": compress_frame(
        VALID_RECORD.replace(b"Length: 5", b"Length: 6")
    ),
    "Content-Length is 5": compress_frame(VALID_RECORD + VALID_RECORD),
    "payload does not match": compress_frame(
        format_record(HEADER_FIELDS | {"WARC-Payload-Digest": "md5:0"}, b"")
    ),
    "checksum": compress_frame(VALID_RECORD)[:-4] + bytes(4),
    "larger than": compress_frame(format_record(HEADER_FIELDS, bytes(2 << 20))),
    "no frame starts here": b"noise" * 30_000,
}


@pytest.mark.parametrize("message", CORRUPT_ARCHIVES)
def test_reports_corrupt_record_without_losing_adjacent_records(message):
    before, corrupt, after = scan_bytes(
        compress_frame(VALID_RECORD)
        + CORRUPT_ARCHIVES[message]
        + compress_frame(VALID_RECORD)
    )
    assert (before.payload, after.payload) == (b"hello", b"hello")
    assert (corrupt.offset, corrupt.length) == (
        before.length,
        len(CORRUPT_ARCHIVES[message]),
    )
    assert message in corrupt.error


def test_truncation_or_bit_flips_never_yield_incorrect_payload():
    frame = compress_frame(VALID_RECORD)
    for offset in range(1, len(frame)):
        assert [
            bool(record.error) for record in scan_bytes(frame + frame[:offset])
        ] == [False, True]
        corrupt_frame = (
            frame[:offset] + bytes([frame[offset] ^ 0x55]) + frame[offset + 1 :]
        )
        assert [record.payload for record in scan_bytes(corrupt_frame + frame)] == [
            None,
            b"hello",
        ]


def test_corruption_raises_in_strict_mode_and_yields_error_row_otherwise(
    spark, tmp_path
):
    (tmp_path / "cut.warc.zst").write_bytes(
        compress_frame(VALID_RECORD) + compress_frame(VALID_RECORD)[:-9]
    )
    records = collect_records(warc.read_records(spark, str(tmp_path), strict=False))
    assert [row["error"] for row in records] == [
        None,
        "the archive ends inside a frame",
    ]
    with pytest.raises(PythonException, match="cut.warc.zst at byte"):
        warc.read_records(spark, str(tmp_path)).collect()
