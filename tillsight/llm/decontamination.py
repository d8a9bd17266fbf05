"""Benchmark decontamination using a prefix-filtered set join, in pure Spark SQL.

Each window of a benchmark item is a set of word shingles, and a document can contain the window
only if it contains all of them. At that threshold, the prefix of the set, ordered by ascending
corpus frequency, is its single rarest shingle. Only those shingles are joined. Length and position
filters then prune windows that cannot fit, and the remaining candidates are verified by exact match.
"""

from __future__ import annotations

from collections.abc import Iterable
from dataclasses import dataclass
from functools import reduce
from math import ceil

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillsight.llm.documents import ascii_lower, document_key
from tillsight.operators.skew import find_hot_keys, salted_join
from tillsight.sources.storage import materialize, release_materialized

# After lowercasing, a word is a run of anything but ASCII control characters, spaces and punctuation.
# Characters are listed individually: Java regex uses a lookup table for those, but tests ranges in turn.
WORD_PATTERN = (
    "[^"
    + "".join(rf"\x{code:02X}" for code in range(128) if not chr(code).isalnum())
    + "]+"
)

# Texts are split into overlapping chunks of about this many words to bound the row size.
_CHUNK_WORDS = 512
# Sentinel position of the extra row that carries each document's word count through the join.
_COUNT_ROW_POSITION = -1


@dataclass(frozen=True)
class OverlapSettings:
    """Settings for benchmark overlap detection.

    A document is contaminated if at least one in ``words_per_hit`` of its words is a hit.

    The search does not shuffle document text: benchmark shingles are broadcast in blocks of about
    ``block_rows``, one block per scan. Neither the block size nor the shingle size affects results.
    """

    window_words: int = 13
    words_per_hit: int = 20
    shingle_words: int = 3
    block_rows: int = 4_000_000


def compute_benchmark_overlap(
    docs: DataFrame, benchmark: DataFrame, settings: OverlapSettings = OverlapSettings()
) -> DataFrame:
    """Return ``doc_id``, ``n_words``, ``n_hit``, ``spans``, ``item_ids`` and ``contaminated`` per row.

    A word is a hit if it is part of a match for a benchmark window: ``window_words`` consecutive
    words of an item, or the whole item if it is shorter. ``spans`` holds the runs of hits as
    zero-based ranges from ``start`` to ``end`` (exclusive). ``item_ids`` holds the sorted, distinct
    ids of the matching items.

    Null and empty texts have no words and are never contaminated. Duplicate documents each get a
    row; duplicate items count once. An item with a null id produces hits but is not listed. An
    empty benchmark produces no hits. Only the id and ``text`` columns are read.
    """
    return _compute_overlap(docs, benchmark, settings).select(
        "key.doc_id", "n_words", "n_hit", "spans", "item_ids", "contaminated"
    )


def drop_contaminated(
    docs: DataFrame, benchmark: DataFrame, settings: OverlapSettings = OverlapSettings()
) -> DataFrame:
    """Return the uncontaminated rows, preserving all columns."""
    overlap = _compute_overlap(docs, benchmark, settings)
    contaminated_keys = materialize(
        overlap.filter("contaminated").select("key").distinct()
    )
    keyed_docs = docs.select(document_key().alias("key"), F.struct("*").alias("row"))
    return keyed_docs.join(contaminated_keys, "key", "left_anti").select("row.*")


def _compute_overlap(
    docs: DataFrame, benchmark: DataFrame, settings: OverlapSettings
) -> DataFrame:
    windows = materialize(_build_windows(benchmark, settings))
    shingles = materialize(_build_window_shingles(windows, settings))
    widths = [row.width for row in shingles.select("width").distinct().collect()]
    positions = _explode_shingle_positions(
        _split_into_chunks(docs, document_key(), settings), widths, settings
    )
    frequencies = _count_shingle_frequencies(positions, shingles, settings)
    prefixes = materialize(_select_rarest_shingles(shingles, frequencies))
    scan_results = _candidates(positions, prefixes, settings)
    release_materialized(shingles, frequencies, prefixes)
    word_counts = scan_results.filter(F.col("passage").isNull()).select(
        "key", "n_words"
    )
    candidates = scan_results.filter(F.col("passage").isNotNull())
    hot_keys = find_hot_keys(candidates.groupBy("passage").count(), ["passage"])
    verified = salted_join(
        candidates, windows, ["passage"], hot_keys, by=["key", "start"]
    )
    n_hit = F.coalesce(F.array_size("hit"), F.lit(0)).cast("long")
    return word_counts.join(_aggregate_hits(verified), "key", "left").select(
        "key",
        F.col("n_words").cast("long"),
        n_hit.alias("n_hit"),
        F.coalesce(_positions_to_spans(F.col("hit")), F.array()).alias("spans"),
        F.coalesce("item_ids", F.array()).alias("item_ids"),
        ((n_hit > 0) & (n_hit * settings.words_per_hit >= F.col("n_words"))).alias(
            "contaminated"
        ),
    )


def _split_into_chunks(
    texts: DataFrame, key: Column, settings: OverlapSettings
) -> DataFrame:
    """Split each text into overlapping chunks of ``words``, each starting at word offset ``first``.

    A window belongs to the chunk in which it starts.
    """
    words = F.regexp_extract_all(
        ascii_lower(F.coalesce("text", F.lit(""))), F.lit(WORD_PATTERN), 0
    )
    chunk_starts = F.sequence(
        F.lit(0), F.greatest(F.size("all") - 1, F.lit(0)), F.lit(_CHUNK_WORDS)
    )

    def build_chunk(start: Column) -> Column:
        chunk_words = F.slice(
            "all", start + 1, _CHUNK_WORDS + settings.window_words - 1
        )
        return F.struct(
            start.alias("first"),
            chunk_words.alias("words"),
            F.size("all").alias("n_words"),
        )

    tokenized = texts.select(key.alias("key"), words.alias("all"))
    return tokenized.select("key", F.inline(F.transform(chunk_starts, build_chunk)))


def _build_windows(benchmark: DataFrame, settings: OverlapSettings) -> DataFrame:
    """Return the distinct windows of each item, as a ``passage`` of ``length`` words."""
    length = F.least("n_words", F.lit(settings.window_words))
    last_start = F.least(F.size("words") - length, F.lit(_CHUNK_WORDS - 1))
    return (
        _split_into_chunks(benchmark, F.col("item_id"), settings)
        .filter((length > 0) & (last_start >= 0))
        .withColumns(
            {"start": F.explode(F.sequence(F.lit(0), last_start)), "length": length}
        )
        .select(
            F.col("key").alias("item_id"), _passage_text().alias("passage"), "length"
        )
        .distinct()
    )


def _build_window_shingles(windows: DataFrame, settings: OverlapSettings) -> DataFrame:
    """Return the shingles of each distinct window. A window shorter than a shingle is used whole."""
    return (
        windows.select("passage", "length")
        .distinct()
        .withColumn("words", F.split("passage", " "))
        .withColumn("width", F.least("length", F.lit(settings.shingle_words)))
        .withColumn(
            "place", F.explode(F.sequence(F.lit(0), F.col("length") - F.col("width")))
        )
        .select(
            "passage",
            "length",
            "width",
            _shingle_hash(settings),
            F.col("place").alias("offset"),
        )
    )


def _explode_shingle_positions(
    chunks: DataFrame, widths: list[int], settings: OverlapSettings
) -> DataFrame:
    """Explode chunks to one row per position and shingle width, plus a word-count row per document."""
    widths = sorted(widths) or [settings.shingle_words]
    min_position = F.when(F.col("first") == 0, _COUNT_ROW_POSITION).otherwise(0)
    in_bounds = F.col("place") + F.col("width") <= F.size("words")
    return (
        chunks.withColumn("width", F.explode(F.lit(widths)))
        .withColumn("place", F.explode(F.sequence(min_position, F.size("words") - 1)))
        .filter(
            F.when(
                F.col("place") == _COUNT_ROW_POSITION, F.col("width") == widths[0]
            ).otherwise(in_bounds)
        )
        .withColumn(
            "shingle",
            F.when(F.col("place") != _COUNT_ROW_POSITION, _shingle_hash(settings)),
        )
    )


def _count_shingle_frequencies(
    places: DataFrame, shingles: DataFrame, settings: OverlapSettings
) -> DataFrame:
    """Count the corpus occurrences of each benchmark shingle, omitting those that never occur."""
    corpus_shingles = places.filter(F.col("place") < _CHUNK_WORDS).select("shingle")
    benchmark_shingles = materialize(shingles.select("shingle").distinct())
    frequencies = _materialize_sequentially(
        corpus_shingles.join(block, "shingle")
        .groupBy("shingle")
        .agg(F.count("*").alias("frequency"))
        for block in _split_broadcast_blocks(benchmark_shingles, settings)
    )
    release_materialized(benchmark_shingles)
    return frequencies


def _select_rarest_shingles(shingles: DataFrame, frequencies: DataFrame) -> DataFrame:
    """Return the rarest shingle of each window, with its ``offset`` and the window's ``length``."""
    sort_key = F.struct(
        F.coalesce("frequency", F.lit(0)), "shingle", "offset", "length"
    )
    hot_keys = find_hot_keys(shingles.groupBy("shingle").count(), ["shingle"])
    return (
        salted_join(shingles, frequencies, ["shingle"], hot_keys, ["passage"], "left")
        .groupBy("passage")
        .agg(F.min(sort_key).alias("rarest"))
        .select("rarest.shingle", "rarest.offset", "rarest.length")
        .distinct()
    )


def _candidates(
    places: DataFrame, prefixes: DataFrame, settings: OverlapSettings
) -> DataFrame:
    """Return the candidate passages that contain a prefix shingle at the expected offset.

    Each document also gets one word-count row with a null ``passage``.
    """
    start = F.col("start")
    is_long_enough = F.col("length") <= F.col("n_words")
    in_bounds = start.between(0, _CHUNK_WORDS - 1) & (
        start + F.col("length") <= F.size("words")
    )
    return _materialize_sequentially(
        places.join(block, "shingle", "inner" if block_index else "left")
        .withColumn("start", F.col("place") - F.col("offset"))
        .filter((F.col("place") == _COUNT_ROW_POSITION) | (is_long_enough & in_bounds))
        .withColumn("passage", _passage_text())
        .select("key", "n_words", (F.col("first") + start).alias("start"), "passage")
        for block_index, block in enumerate(_split_broadcast_blocks(prefixes, settings))
    )


def _aggregate_hits(verified: DataFrame) -> DataFrame:
    """Return each document's matched word positions (``hit``) and ``item_ids``, both sorted."""
    matches = F.collect_set(F.struct("start", "length"))
    matched_positions = F.transform(
        matches, lambda m: F.sequence(m.start, m.start + m.length - 1)
    )
    return verified.groupBy("key").agg(
        F.sort_array(F.array_distinct(F.flatten(matched_positions))).alias("hit"),
        F.sort_array(F.collect_set("item_id")).alias("item_ids"),
    )


def _positions_to_spans(places: Column) -> Column:
    """Collapse sorted positions into half-open spans of consecutive positions."""
    run_starts = F.filter(
        places, lambda pos, i: ~F.get(places, i - 1).eqNullSafe(pos - 1)
    )
    run_ends = F.filter(
        places, lambda pos, i: ~F.get(places, i + 1).eqNullSafe(pos + 1)
    )
    return F.zip_with(
        run_starts,
        run_ends,
        lambda a, b: F.struct(a.alias("start"), (b + 1).alias("end")),
    )


def _split_broadcast_blocks(
    df: DataFrame, settings: OverlapSettings
) -> list[DataFrame]:
    """Split a DataFrame by shingle hash into broadcast blocks of about ``block_rows`` rows.

    This triggers a count. The input should be materialized and have only a few numeric columns.
    """
    n_blocks = max(ceil(df.count() / settings.block_rows), 1)
    block_id = F.pmod("shingle", F.lit(n_blocks))
    return [F.broadcast(df.filter(block_id == i)) for i in range(n_blocks)]


def _materialize_sequentially(scans: Iterable[DataFrame]) -> DataFrame:
    """Materialize the scans one at a time and union the results.

    A single query plan would hold all of their broadcast blocks in memory at once.
    """
    return reduce(DataFrame.union, map(materialize, scans))


def _shingle_hash(settings: OverlapSettings) -> Column:
    """Hash the ``width`` words starting at ``place``. Relies on ``xxhash64`` skipping nulls."""
    offsets = range(settings.shingle_words)
    words = (
        F.when(F.col("width") > offset, F.get("words", F.col("place") + offset))
        for offset in offsets
    )
    return F.xxhash64(*words).alias("shingle")


def _passage_text() -> Column:
    return F.array_join(F.slice("words", F.col("start") + 1, F.col("length")), " ")
