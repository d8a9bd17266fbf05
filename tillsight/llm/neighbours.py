"""Compare each document's fingerprint with those of the next document and an edited copy."""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillsight.llm.winnowing import jaccard_similarity, winnow

TASK_BYTES = 32 << 20

_RANGES_PER_TASK = 64
# Every task receives the start id of each range, so this caps that payload at about 32 MB.
_MAX_RANGES = 1 << 22
# Minimum average number of documents per range, so that few texts are shuffled twice.
_MIN_RANGE_ROWS = 64
_MIN_ID = -(2**63)


def compare_with_next(
    docs: DataFrame,
    edit_fn: Callable[[Column, Column], Column],
    task_bytes: int = TASK_BYTES,
) -> DataFrame:
    """Return each row's original and edited fingerprint digests, and its Jaccard similarity to
    the edited text (``near_edited``) and to the next document (``near_next``).

    ``edit_fn`` builds the edited text from a text and the next one. Documents are ordered by id,
    wrapping around from the last to the first. Null texts are treated as empty, null ids sort
    first, and duplicate ids are ordered by text. Every row is processed on its full text, extra
    columns are ignored, and empty input gives empty output. Texts are shuffled once, into
    partitions of at most about ``task_bytes``, so task count scales with the corpus, not task size.
    """
    range_window = Window.partitionBy("range").orderBy("visiting", "place", "text")
    text = F.col("text")
    next_text = F.col("next_text")
    paired = _assign_id_ranges(docs, task_bytes).withColumn(
        "next_text", F.lead(text).over(range_window)
    )
    edited = paired.filter(F.col("visiting") == 0).withColumn(
        "edited", edit_fn(text, next_text)
    )
    # Recompute the next fingerprint: reading it from a second window would reshuffle all texts.
    fingerprinted = edited.withColumns(
        {
            "own": winnow(text),
            "of_edited": winnow(F.col("edited")),
            "of_next": winnow(next_text),
        }
    )
    return fingerprinted.select(
        "doc_id",
        F.length(text).cast("long").alias("n_chars"),
        F.sha2("edited", 256).alias("edited_sha256"),
        _fingerprint_digest("own").alias("fingerprint"),
        _fingerprint_digest("of_edited").alias("edited_fingerprint"),
        jaccard_similarity(F.col("own"), F.col("of_edited")).alias("near_edited"),
        jaccard_similarity(F.col("own"), F.col("of_next")).alias("near_next"),
        F.size("own.hashes").alias("n_hashes"),
    )


def _fingerprint_digest(fingerprint_col: str) -> Column:
    """Return a 16-digit hex digest of a fingerprint's hashes and positions."""
    return F.lower(F.lpad(F.hex(F.xxhash64(fingerprint_col)), 16, "0"))


def _assign_id_ranges(docs: DataFrame, task_bytes: int) -> DataFrame:
    """Partition documents into id ranges, many per task, using hash-sampled boundaries.

    The first document of each range is replicated into the previous range and flagged as
    ``visiting``, which avoids a global window.
    """
    rows = docs.select(
        "doc_id",
        F.coalesce("text", F.lit("")).alias("text"),
        F.coalesce("doc_id", F.lit(_MIN_ID)).alias("place"),
    )
    total_bytes = F.coalesce(F.sum(F.octet_length("text")), F.lit(0))
    n_rows, n_bytes, min_id = rows.agg(
        F.count("*"), total_bytes, F.min("place")
    ).first()
    n_cores = docs.sparkSession.sparkContext.defaultParallelism
    n_tasks = n_cores * (n_bytes // (n_cores * task_bytes) + 1)
    rows_per_range = max(
        n_rows // min(_RANGES_PER_TASK * n_tasks, _MAX_RANGES), _MIN_RANGE_ROWS
    )
    is_boundary = F.pmod(F.xxhash64("place"), F.lit(rows_per_range)) == 0
    sampled_ids = (
        rows.select("place")
        .filter(is_boundary)
        .distinct()
        .toArrow()["place"]
        .to_numpy()
    )
    starts = np.union1d(sampled_ids, [min_id or 0])

    @F.arrow_udf("home int, visits int")
    def lookup_ranges(ids: pa.Array) -> pa.Array:
        ranges = (np.searchsorted(starts, ids.to_numpy(), "right") - 1).astype(np.int32)
        replica_ranges = pa.array(
            (ranges - 1) % len(starts), mask=starts[ranges] != ids.to_numpy()
        )
        return pa.StructArray.from_arrays(
            [pa.array(ranges), replica_ranges], ["home", "visits"]
        )

    return (
        rows.withColumn("at", lookup_ranges.asNondeterministic()("place"))
        .select(
            "*",
            F.posexplode(F.array("at.home", "at.visits")).alias("visiting", "range"),
        )
        .filter(F.col("range").isNotNull())
        .repartition(n_tasks, "range")
    )
