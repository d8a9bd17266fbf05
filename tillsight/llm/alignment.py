"""Token alignment between two tokenizers, for cross-vocabulary distillation.

Byte offsets where both an A token and a B token end split the two id lists into groups that decode
to the same bytes. Within a group, tokens with overlapping byte ranges are linked. Counting the
linked id pairs over a corpus produces a mapping table from one vocabulary to the other.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from itertools import count
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillsight.llm.text import BLOCK_BYTES, iter_block_slices, to_list_array, record
from tillsight.llm.tokenizer_pair import (
    TokenizerPair,
    WordEncoder,
    dictionary_encode_words,
)
from tillsight.operators.skew import find_hot_keys, salted_join
from tillsight.sources.storage import materialize

COUNT_COLUMNS = ("n_a", "n_b", "n_groups", "n_links")
DETAIL_TYPES = {
    "groups": "array<struct<a: array<int>, b: array<int>>>",
    "links": "array<struct<a_at: int, b_at: int>>",
    "notation": "string",
    "pairs": "array<struct<a: int, b: int, n_links: int>>",
}
# This many id pairs take about 100 MB as a broadcast hash table.
MAX_BROADCAST_PAIRS = 2_000_000

# Distinct words are tokenized once per block of text, and aligned in chunks that fit the CPU cache.
_BLOCK_BYTES = 1 << 24
_CHUNK_BYTES = 1 << 15


class Alignment(NamedTuple):
    """Group boundaries in each id list, and the indices of the linked tokens."""

    a_cuts: np.ndarray
    b_cuts: np.ndarray
    a_linked: np.ndarray
    b_linked: np.ndarray


def align_end_offsets(a_ends: np.ndarray, b_ends: np.ndarray) -> Alignment:
    """Align two tokenizations of the same bytes, given their token end offsets."""
    a_index, b_index = (dict(zip(ends.tolist(), count(1))) for ends in (a_ends, b_ends))
    shared_ends = sorted(a_index.keys() & b_index.keys())
    a_bounds, b_bounds = (
        np.array([0, *map(index.get, shared_ends)]) for index in (a_index, b_index)
    )
    # Within a group, each A token links to a contiguous range of B tokens, and the ranges together
    # span the group. No interior end offset is shared, so adjacent ranges overlap by one B token.
    last_b = np.full(len(a_ends), -1)
    last_b[a_bounds[1:] - 1] = b_bounds[1:] - 1
    is_interior = last_b < 0
    last_b[is_interior] = np.searchsorted(b_ends, a_ends[is_interior])
    first_b = np.roll(last_b, 1)
    first_b[a_bounds[:-1]] = b_bounds[:-1]
    link_counts = last_b - first_b + 1
    a_linked = np.repeat(np.arange(len(a_ends)), link_counts)
    b_linked = (
        np.arange(len(a_linked)) + (last_b + 1 - np.cumsum(link_counts))[a_linked]
    )
    return Alignment(a_bounds, b_bounds, a_linked, b_linked)


def align_tokens(
    docs: DataFrame,
    tokenizers: TokenizerPair,
    details: Sequence[str] = ("groups", "links"),
) -> DataFrame:
    """Return ``doc_id``, ``n_a``, ``n_b``, ``n_groups``, ``n_links`` and the requested details per row.

    The available details are ``groups`` (the grouped ids), ``links`` (indices into the two id
    lists), ``notation`` (the groups formatted as ``a1,a2|b1;a3|b2,b3``) and ``pairs`` (the distinct
    linked id pairs with their counts).

    Both tokenizers receive the full text with one leading space, without truncation. A text has no
    tokens if it is null or empty, or does not round-trip byte for byte through both tokenizers.
    Duplicate rows each get a result, extra columns are ignored, and empty input gives empty output.
    No shuffle is required.
    """
    fields = [f"{name} long" for name in COUNT_COLUMNS] + [
        f"{name} {DETAIL_TYPES[name]}" for name in details
    ]

    def align_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        a_encoder, b_encoder = tokenizers.load()
        for batch in batches:
            for row_slice in iter_block_slices(
                pc.binary_length(batch["text"]), _BLOCK_BYTES
            ):
                yield from _align_block(batch[row_slice], a_encoder, b_encoder, details)

    texts = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string"))
    return texts.mapInArrow(align_batches, ", ".join(["doc_id long", *fields]))


def count_token_pairs(aligned: DataFrame) -> DataFrame:
    """Return each linked id pair (``a``, ``b``) with its document frequency, ``n_documents``.

    ``is_best`` marks the most frequent pairs of each A id. Each input row counts as one document.
    """
    pair_counts = aligned.select(F.inline("pairs")).groupBy("a", "b").count()
    # Each window partition holds at most one row per B id.
    is_best = F.col("count") == F.max("count").over(Window.partitionBy("a"))
    return pair_counts.select(
        "a", "b", F.col("count").alias("n_documents"), is_best.alias("is_best")
    )


def add_link_frequencies(
    aligned: DataFrame, max_broadcast_pairs: int = MAX_BROADCAST_PAIRS
) -> DataFrame:
    """Replace each row's ``pairs`` with corpus-wide frequency statistics for its links.

    ``n_best`` counts the links whose pair is the most frequent for its A id, including ties.
    ``count_sum`` sums the document frequency of each link's pair. Pair counts are broadcast up to
    ``max_broadcast_pairs``; above that, a salted join spreads the hot pairs across tasks.
    """
    rows = materialize(
        aligned.select(F.monotonically_increasing_id().alias("serial"), "*")
    )
    pair_counts = materialize(count_token_pairs(rows))
    pair_key = (F.shiftleft(F.col("a").cast("long"), 32) + F.col("b")).alias("pair")
    pair_lookup = pair_counts.select(pair_key, "n_documents", "is_best")
    links = rows.select("serial", F.inline("pairs")).select(
        "serial", pair_key, "n_links"
    )
    if pair_counts.count() <= max_broadcast_pairs:
        joined = links.join(F.broadcast(pair_lookup), "pair")
    else:
        hot_keys = find_hot_keys(pair_lookup, ["pair"], "n_documents")
        joined = salted_join(links, pair_lookup, ["pair"], hot_keys, by=["serial"])
    row_totals = joined.groupBy("serial").agg(
        F.sum(F.when(F.col("is_best"), F.col("n_links"))).alias("n_best"),
        F.sum(F.col("n_links") * F.col("n_documents")).alias("count_sum"),
    )
    enriched = rows.drop("pairs").join(row_totals, "serial", "left").drop("serial")
    return enriched.fillna(0, ["n_best", "count_sum"])


def _align_block(
    docs: pa.RecordBatch,
    a_encoder: WordEncoder,
    b_encoder: WordEncoder,
    details: Sequence[str],
) -> Iterator[pa.RecordBatch]:
    """Align each distinct word once, then concatenate the word alignments for each document."""
    words, word_indices = dictionary_encode_words(docs["text"])
    # Arrow's memory pool retains freed buffers, which soon exceed the peak usage of any one step.
    pa.default_memory_pool().release_unused()
    chunks = iter_block_slices(pc.binary_length(words), _CHUNK_BYTES)
    word_lookup = pa.concat_batches(
        [_align_words(words[chunk], a_encoder, b_encoder, details) for chunk in chunks]
    )
    pa.default_memory_pool().release_unused()
    round_trips = word_lookup["n_a"].to_numpy() > 0
    for row_slice in iter_block_slices(pc.binary_length(docs["text"]), BLOCK_BYTES):
        doc_words = to_list_array(
            word_indices[row_slice].flatten(), word_indices[row_slice].value_lengths()
        )
        doc_words = _mask_lists(
            doc_words,
            _segment_sums(~round_trips[doc_words.values.to_numpy()], doc_words.offsets)
            == 0,
        )
        alignments = word_lookup.take(doc_words.values)
        result = {
            name: _segment_sums(alignments[name].to_numpy(), doc_words.offsets)
            for name in COUNT_COLUMNS
        }
        builders = {
            "groups": lambda: to_list_array(
                alignments["groups"].flatten(), result["n_groups"]
            ),
            "links": lambda: _offset_links(alignments, result),
            "notation": lambda: _joined(alignments["notation"], doc_words.offsets, ";"),
            "pairs": lambda: _count_distinct_pairs(
                alignments["pairs"].flatten(), result["n_links"], a_encoder, b_encoder
            ),
        }
        result |= {name: builders[name]() for name in details}
        yield pa.record_batch({"doc_id": docs["doc_id"][row_slice], **result})


def _align_words(
    words: pa.BinaryArray,
    a_encoder: WordEncoder,
    b_encoder: WordEncoder,
    details: Sequence[str],
) -> pa.RecordBatch:
    """Return the counts and details for each word.

    Both tokenizations have a boundary at every word end, so the words are aligned as one text.
    """
    strings = [word.decode(errors="replace") for word in words.to_pylist()]
    a_ids, b_ids = a_encoder.ids(strings), b_encoder.ids(strings)
    round_trips = pc.and_(
        pc.equal(a_encoder.spell(a_ids), words), pc.equal(b_encoder.spell(b_ids), words)
    )
    a_ids, b_ids = (_mask_lists(ids, np.asarray(round_trips)) for ids in (a_ids, b_ids))
    a_starts = a_ids.offsets.to_numpy()
    b_starts = b_ids.offsets.to_numpy()
    alignment = align_end_offsets(
        a_encoder.ends(a_ids.values), b_encoder.ends(b_ids.values)
    )
    group_starts = np.searchsorted(alignment.a_cuts, a_starts)
    n_links = np.diff(np.searchsorted(alignment.a_linked, a_starts))
    sides = {
        "a": (a_ids.values, alignment.a_cuts),
        "b": (b_ids.values, alignment.b_cuts),
    }

    def build_groups() -> pa.Array:
        grouped_ids = {
            side: to_list_array(ids, np.diff(bounds))
            for side, (ids, bounds) in sides.items()
        }
        return to_list_array(record(**grouped_ids), np.diff(group_starts))

    def build_links() -> pa.Array:
        a_pos = alignment.a_linked - np.repeat(a_starts[:-1], n_links)
        b_pos = alignment.b_linked - np.repeat(b_starts[:-1], n_links)
        return to_list_array(
            record(a_at=a_pos.astype(np.int32), b_at=b_pos.astype(np.int32)), n_links
        )

    def build_notation() -> pa.Array:
        group_strings = (
            _joined(ids.cast(pa.string()), bounds, ",")
            for ids, bounds in sides.values()
        )
        return _joined(
            pc.binary_join_element_wise(*group_strings, "|"), group_starts, ";"
        )

    def build_pairs() -> pa.Array:
        linked_a_ids = a_ids.values.to_numpy()[alignment.a_linked].astype(np.int64)
        return to_list_array(
            linked_a_ids << _id_bit_width(b_encoder)
            | b_ids.values.to_numpy()[alignment.b_linked],
            n_links,
        )

    counts = (np.diff(a_starts), np.diff(b_starts), np.diff(group_starts), n_links)
    builders = {
        "groups": build_groups,
        "links": build_links,
        "notation": build_notation,
        "pairs": build_pairs,
    }
    columns = {
        name: values.astype(np.int32) for name, values in zip(COUNT_COLUMNS, counts)
    }
    return pa.record_batch(columns | {name: builders[name]() for name in details})


def _offset_links(
    word_alignments: pa.RecordBatch, doc_counts: dict[str, np.ndarray]
) -> pa.ListArray:
    """Convert link indices from word-relative to document-relative positions."""

    def compute_positions(side: str) -> np.ndarray:
        word_lengths = word_alignments[f"n_{side}"].to_numpy()
        doc_lengths = doc_counts[f"n_{side}"]
        word_starts = np.repeat(
            np.cumsum(word_lengths) - word_lengths,
            word_alignments["n_links"].to_numpy(),
        )
        doc_starts = np.repeat(
            np.cumsum(doc_lengths) - doc_lengths, doc_counts["n_links"]
        )
        pos_in_word = word_alignments["links"].flatten().field(f"{side}_at").to_numpy()
        return (pos_in_word + word_starts - doc_starts).astype(np.int32)

    return to_list_array(
        record(a_at=compute_positions("a"), b_at=compute_positions("b")),
        doc_counts["n_links"],
    )


def _count_distinct_pairs(
    packed_pairs: pa.Array,
    n_links: np.ndarray,
    a_encoder: WordEncoder,
    b_encoder: WordEncoder,
) -> pa.ListArray:
    """Count the occurrences of each distinct id pair in each document's links."""
    a_bits = _id_bit_width(a_encoder)
    b_bits = _id_bit_width(b_encoder)
    doc_prefixes = np.repeat(np.arange(len(n_links)) << a_bits + b_bits, n_links)
    unique_keys, counts = np.unique(
        doc_prefixes | packed_pairs.to_numpy(), return_counts=True
    )
    pairs = record(
        a=(unique_keys >> b_bits & (1 << a_bits) - 1).astype(np.int32),
        b=(unique_keys & (1 << b_bits) - 1).astype(np.int32),
        n_links=counts.astype(np.int32),
    )
    return to_list_array(
        pairs, np.bincount(unique_keys >> a_bits + b_bits, minlength=len(n_links))
    )


def _id_bit_width(encoder: WordEncoder) -> int:
    return len(encoder.token_bytes).bit_length()


def _mask_lists(lists: pa.ListArray, keep_mask: np.ndarray) -> pa.ListArray:
    """Replace the lists where ``keep_mask`` is false with empty lists."""
    if keep_mask.all():
        return lists
    lengths = lists.value_lengths().to_numpy()
    return to_list_array(
        lists.values.filter(np.repeat(keep_mask, lengths)), lengths * keep_mask
    )


def _segment_sums(values: np.ndarray, offsets: pa.Array) -> np.ndarray:
    return np.diff(np.append(0, np.cumsum(values, dtype=np.int64))[offsets.to_numpy()])


def _joined(
    parts: pa.Array, offsets: np.ndarray | pa.Array, separator: str
) -> pa.Array:
    return pc.binary_join(
        pa.ListArray.from_arrays(np.asarray(offsets, np.int32), parts), separator
    )
