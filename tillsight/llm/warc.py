"""Write crawled pages to Zstandard WARC archives with payload deduplication, and read them back.

Archives are written with Spark's file writer, so they can go to any storage that Spark supports,
and a failed or retried task leaves no partial or duplicate files.
"""

from __future__ import annotations

import io
import string
from collections.abc import Iterable, Iterator
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass
from datetime import datetime, timezone
from itertools import chain
from typing import BinaryIO
from urllib.parse import quote, unquote

import pyarrow as pa
import pyarrow.compute as pc
import zstandard
from pyarrow.fs import FileSystem
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillsight.llm import warc_format
from tillsight.llm.text import iter_block_slices
from tillsight.llm.warc_format import (
    RESPONSE,
    REVISIT,
    CorruptArchiveError,
    skippable_frame,
)
from tillsight.operators.reports import union_by_name
from tillsight.operators.skew import find_hot_keys, salted_join
from tillsight.sources import storage

SUFFIX = ".warc.zst"
PAGE_ID_FIELD = "Page-ID"
NO_URL = "about:blank"

# The WARC profile for a revisit whose payload is identical to that of an earlier record.
_IDENTICAL_PAYLOAD_PROFILE = (
    "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
)
_HTTP_HEADER_TEMPLATE = b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: %d\r\n\r\n"
# Spark's text writer appends a newline to each row, which becomes this extension frame's content.
_TRUNCATED_TRAILER_FRAME = skippable_frame(warc_format.EXTENSION_MAGIC, b"\n")[:-1]
_BATCH_BYTES = 1 << 22
_PARALLEL_RENAMES = 64
_SCAN_SCHEMA = pa.schema(
    {
        "archive": pa.string(),
        "offset": pa.int64(),
        "length": pa.int64(),
        "headers": pa.map_(pa.string(), pa.string()),
        "payload": pa.binary(),
        "error": pa.string(),
    }
)
_SCAN_SCHEMA_DDL = (
    "archive string, offset long, length long, headers map<string, string>, payload binary, "
    "error string"
)


@dataclass(frozen=True)
class ArchiveSettings:
    """Settings for writing and reading WARC archives.

    Payloads of at least ``min_revisit_bytes`` are stored once; duplicates become revisit records.
    A new archive starts once the current one reaches ``archive_bytes``. Each task trains its
    dictionary on its first ``training_bytes`` of records. Spark loads archives of up to
    ``whole_file_bytes`` in full; larger ones are streamed through Arrow's file systems. A frame
    whose compressed or decompressed size exceeds ``max_record_bytes`` is treated as corrupt.
    """

    min_revisit_bytes: int = 100
    archive_bytes: int = 1 << 24
    compression_level: int = 3
    dictionary_bytes: int = 1 << 15
    training_bytes: int = 1 << 20
    whole_file_bytes: int = 1 << 26
    max_record_bytes: int = 1 << 30


DEFAULTS = ArchiveSettings()


def write_archives(
    pages: DataFrame,
    folder: str,
    captured_at: datetime | None = None,
    settings: ArchiveSettings = DEFAULTS,
) -> None:
    """Write one record per (``page_id``, ``url``, ``html``) row to archives in a new folder.

    Among pages with the same payload, the one with the smallest ID is the response and the rest
    are revisits; null IDs sort last, and the URL breaks ties. Duplicate rows produce duplicate
    records. Null HTML is written as empty, a null or empty URL becomes ``about:blank``, and invalid
    URL characters are percent-encoded. Pages are never split across records. Extra columns are
    ignored, and empty input produces a folder with no archives. The folder only appears once the
    write is complete.
    """
    spark = pages.sparkSession
    if storage.exists(spark, folder):
        raise FileExistsError(f"{folder} exists already")
    captured_at_utc = (captured_at or datetime.now()).astimezone(timezone.utc)
    warc_date = captured_at_utc.strftime("%Y-%m-%dT%H:%M:%SZ")

    def encode_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        records = (
            _format_page_record(page, warc_date)
            for batch in batches
            for row_slice in iter_block_slices(
                pc.binary_length(batch["payload"]), _BATCH_BYTES
            )
            for page in batch[row_slice].to_pylist()
        )
        for archive in _build_archives(records, settings):
            yield pa.record_batch({"archive": pa.array([archive], pa.binary())})

    archives = _mark_revisits(pages, settings).mapInArrow(
        encode_partition, "archive binary"
    )
    with storage.staging_folder(
        spark, storage.get_parent_path(spark, folder)
    ) as staging:
        text_df = archives.select(F.col("archive").cast("string"))
        text_df.write.options(maxRecordsPerFile=1, compression="none").text(
            staging, lineSep="\n"
        )
        _rename_part_files(spark, staging, f"{staging}/whole")
        storage.write_text(spark, f"{staging}/whole/_SUCCESS", "")
        storage.move(spark, f"{staging}/whole", folder)


def read_records(
    spark: SparkSession,
    path: str,
    strict: bool = True,
    settings: ArchiveSettings = DEFAULTS,
) -> DataFrame:
    """Read one row per record from the ``*.warc.zst`` files at a path, including third-party ones.

    Each row has ``page_id``, ``url``, ``record_type``, ``record_id``, ``original_id``, the stored
    ``payload``, all ``headers``, and the ``archive``, ``offset`` and ``length`` of its frame.
    Checksums, header fields, lengths and digests are validated. If ``strict``, corrupt data fails
    the job; otherwise it produces a row with an ``error`` and reading resumes at the next frame.
    """

    def scan_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for archive_uri, content in zip(
                batch["path"].to_pylist(), batch["content"]
            ):
                with _open(archive_uri, content) as stream:
                    records = warc_format.scan_archive(
                        stream, settings.max_record_bytes
                    )
                    yield from _record_batches(archive_uri, records, strict)

    reader = spark.read.options(pathGlobFilter=f"*{SUFFIX}", recursiveFileLookup=True)
    files = reader.format("binaryFile").load(path)
    is_small = F.col("length") <= settings.whole_file_bytes
    uri = "_metadata.file_path AS path"
    archive_files = union_by_name(
        files.filter(is_small).selectExpr(uri, "content"),
        files.filter(~is_small).selectExpr(uri),
    )
    headers = F.col("headers")
    return archive_files.mapInArrow(scan_partition, _SCAN_SCHEMA_DDL).select(
        headers[PAGE_ID_FIELD.lower()].try_cast("long").alias("page_id"),
        headers["warc-target-uri"].alias("url"),
        headers["warc-type"].alias("record_type"),
        headers["warc-record-id"].alias("record_id"),
        headers["warc-refers-to"].alias("original_id"),
        *("payload", "headers", "archive", "offset", "length", "error"),
    )


def resolve_revisits(records: DataFrame, **payload_exprs: Column) -> DataFrame:
    """Return responses and revisits with ``page_id``, ``url``, ``record_type``, ``refers_to`` and
    the given expressions over the full ``payload`` (by default, the payload itself).

    A revisit gets these values from the response it refers to, or nulls if that response is not in
    ``records``. Expressions are evaluated before the join, so selecting only lengths or digests
    avoids shuffling payloads.
    """
    payload_exprs = payload_exprs or {"payload": F.col("payload")}
    base_cols = ("page_id", "url", "record_type")
    is_response = F.col("record_type") == RESPONSE
    captures = storage.materialize(
        records.filter(F.col("record_type").isin(RESPONSE, REVISIT)).select(
            *base_cols,
            "record_id",
            "original_id",
            *(expr.alias(name) for name, expr in payload_exprs.items()),
        )
    )
    revisits = captures.filter(~is_response).select(
        *base_cols, "record_id", "original_id"
    )
    revisit_counts = storage.materialize(revisits.groupBy("original_id").count())
    first_response = F.first(
        F.struct(F.col("page_id").alias("refers_to"), *payload_exprs)
    )
    originals = storage.materialize(
        captures.filter(is_response)
        .withColumn("original_id", F.col("record_id"))
        .join(revisit_counts, "original_id", "left_semi")
        .groupBy("original_id")
        .agg(first_response.alias("original"))
        .select("original_id", "original.*")
    )
    hot_keys = find_hot_keys(revisit_counts, ["original_id"])
    resolved = salted_join(
        revisits, originals, ["original_id"], hot_keys, ["record_id"], "left"
    )
    return union_by_name(captures.filter(is_response), resolved).select(
        *base_cols, "refers_to", *payload_exprs
    )


def _rename_part_files(spark: SparkSession, source_dir: str, target_dir: str) -> None:
    """Rename Spark's part files to archive names, in parallel because renames are I/O-bound."""
    names = storage.list_dir(spark, source_dir, skip_empty=True)

    def rename_from(start: int) -> None:
        for index in range(start, len(names), _PARALLEL_RENAMES):
            storage.move(
                spark,
                f"{source_dir}/{names[index]}",
                f"{target_dir}/pages-{index:06}{SUFFIX}",
            )

    with ThreadPoolExecutor(_PARALLEL_RENAMES) as pool:
        list(pool.map(rename_from, range(min(len(names), _PARALLEL_RENAMES))))


def _mark_revisits(pages: DataFrame, settings: ArchiveSettings) -> DataFrame:
    """Link each revisit to its ``original`` page. Only digests are shuffled to find duplicates."""
    payload = F.coalesce(F.col("html").cast("string"), F.lit("")).cast("binary")
    hashed_pages = pages.select(
        F.col("page_id").cast("long"),
        F.col("url").cast("string").cast("binary"),
        payload.alias("payload"),
    ).withColumns(
        {"n_bytes": F.octet_length("payload"), "digest": F.sha2("payload", 256)}
    )
    capture_key = F.struct(
        F.col("page_id").isNull().alias("lacks_id"), "page_id", "url"
    )
    duplicates = storage.materialize(
        hashed_pages.filter(F.col("n_bytes") >= settings.min_revisit_bytes)
        .groupBy("digest")
        .agg(F.count("*").alias("count"), F.min(capture_key).alias("original"))
        .filter(F.col("count") > 1)
    )
    hot_keys = find_hot_keys(duplicates, ["digest"])
    joined = salted_join(
        hashed_pages, duplicates, ["digest"], hot_keys, ["page_id", "url"], "left"
    )
    is_revisit = F.col("original").isNotNull() & (F.col("original") != capture_key)
    return joined.select(
        *("page_id", "url", "n_bytes", "digest"),
        _record_id(capture_key).alias("record_id"),
        F.when(is_revisit, _record_id(F.col("original"))).alias("original_id"),
        F.col("original.url").alias("original_url"),
        F.when(~is_revisit, F.col("payload")).alias("payload"),
    )


def _record_id(capture_key: Column) -> Column:
    """Build a name-based UUID, so a revisit can derive its original's ID without a lookup."""
    name = F.format_string(
        "%s %s %s", capture_key["page_id"], "digest", F.hex(capture_key["url"])
    )
    uuid_pattern = "(.{8})(.{4}).(.{3}).(.{3})(.{12}).*"
    return F.regexp_replace(
        F.sha2(name, 256), uuid_pattern, "<urn:uuid:$1-$2-8$3-8$4-$5>"
    )


def _format_page_record(page: dict, warc_date: str) -> bytes:
    headers = {
        "WARC-Type": REVISIT if page["original_id"] else RESPONSE,
        "WARC-Record-ID": page["record_id"],
        "WARC-Date": warc_date,
        "WARC-Target-URI": _target_uri(page["url"]),
        "WARC-Payload-Digest": f"sha256:{page['digest']}",
        PAGE_ID_FIELD: page["page_id"],
        "Content-Type": "application/http; msgtype=response",
    }
    if page["original_id"]:
        headers |= {
            "WARC-Profile": _IDENTICAL_PAYLOAD_PROFILE,
            "WARC-Refers-To": page["original_id"],
            "WARC-Refers-To-Target-URI": _target_uri(page["original_url"]),
            "WARC-Refers-To-Date": warc_date,
        }
    block = _HTTP_HEADER_TEMPLATE % page["n_bytes"] + (page["payload"] or b"")
    return warc_format.format_record(headers, block)


def _target_uri(url: bytes | None) -> str:
    return quote(url, safe=string.punctuation) if url else NO_URL


def _build_archives(
    records: Iterator[bytes], settings: ArchiveSettings
) -> Iterator[bytes]:
    """Compress each record as a frame and group the frames into archives sharing a dictionary."""
    sample = _take_bytes(records, settings.training_bytes)
    dictionary = _train_dictionary(sample, settings)
    compressed_dict = dictionary and zstandard.compress(dictionary.as_bytes())
    dict_frame = (
        skippable_frame(warc_format.DICTIONARY_MAGIC, compressed_dict)
        if compressed_dict
        else b""
    )
    compressor = zstandard.ZstdCompressor(
        settings.compression_level, dictionary, write_checksum=True
    )
    frames = map(compressor.compress, chain(sample, records))
    while archive_frames := _take_bytes(frames, settings.archive_bytes):
        yield b"".join((dict_frame, *archive_frames, _TRUNCATED_TRAILER_FRAME))


def _train_dictionary(
    sample: list[bytes], settings: ArchiveSettings
) -> zstandard.ZstdCompressionDict | None:
    """Train a compression dictionary, or return None for too few records to train or need one."""
    try:
        return zstandard.train_dictionary(
            settings.dictionary_bytes, sample, k=256, d=8, f=18
        )
    except zstandard.ZstdError:
        return None


def _take_bytes(chunks: Iterator[bytes], n_bytes: int) -> list[bytes]:
    """Consume and return whole chunks until they total at least ``n_bytes`` or the input ends."""
    batch = []
    for chunk in chunks:
        batch.append(chunk)
        n_bytes -= len(chunk)
        if n_bytes <= 0:
            break
    return batch


def _open(uri: str, content: pa.BinaryScalar) -> BinaryIO:
    if content.is_valid:
        return io.BytesIO(content.as_py())
    file_system, path = FileSystem.from_uri(uri.replace("s3a://", "s3://", 1))
    return io.BufferedReader(file_system.open_input_file(path), _BATCH_BYTES)


def _record_batches(
    uri: str, records: Iterable[warc_format.Record], strict: bool
) -> Iterator[pa.RecordBatch]:
    archive, rows, n_bytes = unquote(uri), [], 0
    for record in records:
        if strict and record.error:
            raise CorruptArchiveError(
                f"{archive} at byte {record.offset}: {record.error}"
            )
        rows.append({"archive": archive, **record._asdict()})
        n_bytes += record.length + len(record.payload or b"")
        if n_bytes >= _BATCH_BYTES:
            yield pa.RecordBatch.from_pylist(rows, _SCAN_SCHEMA)
            rows, n_bytes = [], 0
    yield pa.RecordBatch.from_pylist(rows, _SCAN_SCHEMA)
