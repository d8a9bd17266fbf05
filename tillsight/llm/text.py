"""Vectorized text processing within a task, in blocks of bounded size."""

import re
import unicodedata
from collections.abc import Callable, Iterator
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql import functions as F

# Sized so that the arrays derived from one block fit in the CPU cache.
BLOCK_BYTES = 1 << 17
PART_CHARS = 1 << 17
# A block fits in a single slice unless it contains a long text.
SLICE_CHARS = 3 << 16

# Character classes. Classes >= DIGIT are word characters.
SPACE, NEWLINE, STOP, PAUSE, SYMBOL, DIGIT, MARK, LOWER, UPPER = KINDS = range(9)

_CHUNK_PATTERN = re.compile(rb".{1,%d}\S*" % BLOCK_BYTES, re.DOTALL)
_HASH_BASE = 0x9E3779B97F4A7C15
_INVERSE_HASH_BASE = pow(_HASH_BASE, -1, 1 << 64)
_MIX_MULTIPLIER = 0xD6E8FEB86659FD93


def text_udf(func: Callable[..., pa.Array], return_type: str) -> Callable[..., Column]:
    """Wrap ``func`` in an Arrow UDF that applies it to blocks of texts and any extra columns."""

    @F.arrow_udf(return_type)
    def apply_in_blocks(*columns: pa.Array) -> pa.Array:
        slices = iter_block_slices(pc.binary_length(columns[0]), BLOCK_BYTES)
        return pa.concat_arrays(
            [func(*(column[rows] for column in columns)) for rows in slices]
        )

    # Prevent the optimizer from duplicating the expensive UDF call during filter pushdown.
    udf = apply_in_blocks.asNondeterministic()
    return lambda text, *extra_columns: udf(text.cast("string"), *extra_columns)


def iter_block_slices(sizes: pa.Array, limit: int) -> Iterator[slice]:
    """Yield contiguous row slices, each no larger than ``limit`` plus the size of its first row."""
    cumulative_sizes = np.cumsum(sizes.fill_null(0).to_numpy() + 1, dtype=np.int64)
    split_points = np.flatnonzero(np.diff(cumulative_sizes // limit)) + 1
    return (
        slice(*bounds) for bounds in pairwise([0, *split_points.tolist(), len(sizes)])
    )


def to_utf8(texts: pa.Array) -> list[bytes]:
    """Return the UTF-8 bytes of each text, treating nulls as empty."""
    return texts.fill_null("").cast(pa.large_binary()).to_pylist()


def split_at_whitespace(text: bytes) -> list[bytes]:
    """Split text between words into roughly block-sized chunks. Empty text gives one chunk."""
    return _CHUNK_PATTERN.findall(text) if len(text) > BLOCK_BYTES else [text]


def to_list_array(
    values: np.ndarray | pa.Array, lengths: np.ndarray | list[int]
) -> pa.ListArray:
    """Split flat values into consecutive lists of the given lengths."""
    return pa.ListArray.from_arrays(
        np.append(0, np.cumsum(lengths)).astype(np.int32), values
    )


def record(**fields: np.ndarray | pa.Array) -> pa.StructArray:
    """Combine equal-length columns into a struct array."""
    return pa.StructArray.from_arrays(list(fields.values()), list(fields))


def count_pairs(row_indices: np.ndarray, values: np.ndarray) -> tuple[np.ndarray, ...]:
    """Return the sorted distinct pairs from two 32-bit integer arrays, with their counts."""
    packed = row_indices.astype(np.int64) << 32 | values.astype(np.int64)
    distinct, counts = np.unique(packed, return_counts=True)
    return distinct >> 32, distinct & 0xFFFFFFFF, counts


def mix_hashes(hashes: np.ndarray) -> np.ndarray:
    """Mix 64-bit hashes so that each output bit depends on every input bit."""
    mixed = (hashes ^ (hashes >> 32)) * _MIX_MULTIPLIER
    return mixed ^ (mixed >> 32)


class RollingHash:
    """Karp-Rabin hashing of any span of a sequence in constant time, using prefix sums."""

    def __init__(self, values: np.ndarray):
        powers = np.cumprod(np.full(len(values), _HASH_BASE, np.uint64))
        self._sums = np.zeros(len(values) + 1, np.uint64)
        np.cumsum((values + 1).astype(np.uint64) * powers, out=self._sums[1:])
        self._inverse_powers = np.cumprod(
            np.full(len(values), _INVERSE_HASH_BASE, np.uint64)
        )

    def between(
        self, starts: np.ndarray | slice, ends: np.ndarray | slice
    ) -> np.ndarray:
        """Return the hash of each ``[start, end)`` span."""
        return mix_hashes(self.polynomials(starts, ends))

    def polynomials(
        self, starts: np.ndarray | slice, ends: np.ndarray | slice
    ) -> np.ndarray:
        """Return the unmixed polynomial hashes, which can be combined across adjacent spans."""
        return (self._sums[ends] - self._sums[starts]) * self._inverse_powers[starts]


class Words(NamedTuple):
    """Words in reading order, with each word's text index (``owners``), block offsets and hash."""

    owners: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    hashes: np.ndarray


class TextBlock:
    """Texts stored as one code point array, with a newline before each and after the last.

    ``starts`` holds the offset of each text's leading newline. Null texts are treated as empty.
    """

    def __init__(self, texts: pa.Array | list[str]):
        joined, self.lengths, self.starts = _concat_texts(texts)
        self.codes = _to_code_points(joined)

    def __len__(self) -> int:
        return len(self.lengths)

    def characters(self) -> tuple[np.ndarray, np.ndarray]:
        """Return the character class and lowercase form of every code point."""
        return _classify_and_lowercase(self.codes)

    def words(self, char_classes: np.ndarray, lowercased: np.ndarray) -> Words:
        """Extract the block's runs of letters and digits and hash their lowercase forms."""
        is_word_char = char_classes >= DIGIT
        boundaries = np.flatnonzero(is_word_char[1:] != is_word_char[:-1]) + 1
        starts, ends = boundaries[::2], boundaries[1::2]
        text_indices = np.searchsorted(self.starts, starts) - 1
        return Words(
            text_indices, starts, ends, RollingHash(lowercased).between(starts, ends)
        )

    def totals(self, values: np.ndarray) -> np.ndarray:
        """Sum per-code-point values for each text, including its leading newline."""
        return np.add.reduceat(values[:-1], self.starts, dtype=np.float64)


class TextSlice(NamedTuple):
    """The code points in ``[start, end)`` and the complete words that end in that range.

    ``kinds`` also includes the character class of one lookahead code point.
    """

    start: int
    end: int
    kinds: np.ndarray
    words: Words
    is_last: bool


class TextStream:
    """Streaming version of :class:`TextBlock` that yields the same offsets and words in slices."""

    def __init__(self, texts: pa.Array | list[str]):
        self._joined, self.lengths, self.starts = _concat_texts(texts)

    def __iter__(self) -> Iterator[TextSlice]:
        total, partial_word = len(self._joined) - 1, None
        for start in range(0, total, SLICE_CHARS):
            end = min(start + SLICE_CHARS, total)
            char_classes, lowercased = _classify_and_lowercase(
                _to_code_points(self._joined[start : end + 1])
            )
            is_word_char = char_classes >= DIGIT
            boundaries = np.flatnonzero(
                np.diff(is_word_char[:-1], prepend=False, append=False)
            )
            hashes = RollingHash(lowercased).polynomials(
                boundaries[::2], boundaries[1::2]
            )
            starts = boundaries[::2] + start
            ends = boundaries[1::2] + start
            if partial_word:
                word_start, prefix_hash = partial_word
                suffix_hash = int(hashes[0]) * pow(
                    _HASH_BASE, start - word_start, 1 << 64
                )
                starts[0], hashes[0], partial_word = (
                    word_start,
                    (prefix_hash + suffix_hash) % (1 << 64),
                    None,
                )
            if is_word_char[-2:].all():
                partial_word = int(starts[-1]), int(hashes[-1])
                starts = starts[:-1]
                ends = ends[:-1]
                hashes = hashes[:-1]
            words = Words(
                np.searchsorted(self.starts, starts) - 1,
                starts,
                ends,
                mix_hashes(hashes),
            )
            yield TextSlice(start, end, char_classes, words, end == total)

    def kind_counts(self, text_slice: TextSlice) -> np.ndarray:
        """Count a slice's code points by text and character class, including leading newlines."""
        sizes = np.diff(
            np.clip(self.starts, text_slice.start, text_slice.end),
            append=text_slice.end,
        )
        bins = (
            np.repeat(np.arange(len(sizes)) * len(KINDS), sizes) + text_slice.kinds[:-1]
        )
        return np.bincount(bins, minlength=len(sizes) * len(KINDS)).reshape(
            -1, len(KINDS)
        )


class TextChunks(NamedTuple):
    """A block of text chunks, with each chunk's source row and offset in the source text.

    Chunks overlap; the ``own`` mask selects each text's code points and leading newline only once.
    """

    rows: np.ndarray
    offsets: np.ndarray
    block: TextBlock
    own: np.ndarray


def iter_text_chunks(texts: pa.Array, overlap: int) -> Iterator[TextChunks]:
    """Yield bounded blocks of chunks, with ``overlap`` code points of context around each split."""
    strings = _decode_texts(texts)
    chunks = [
        (row, start, min(start + PART_CHARS, len(text)))
        for row, text in enumerate(strings)
        for start in range(0, max(len(text), 1), PART_CHARS)
    ]
    for batch in iter_block_slices(
        pa.array([end - start for _, start, end in chunks]), PART_CHARS
    ):
        rows, starts, ends = np.array(chunks[batch]).T
        offsets = np.maximum(starts - overlap, 0)
        spans = zip(rows, offsets, ends + overlap)
        block = TextBlock([strings[row][first:end] for row, first, end in spans])
        core_mask = np.zeros(len(block.codes), bool)
        shifts = block.starts + 1 - offsets
        for first, end in zip(shifts + starts - (starts == 0), shifts + ends):
            core_mask[first:end] = True
        yield TextChunks(rows, offsets, block, core_mask)


def _decode_texts(texts: pa.Array) -> list[str]:
    return [text.decode(errors="replace") for text in to_utf8(texts)]


def _concat_texts(texts: pa.Array | list[str]) -> tuple[str, np.ndarray, np.ndarray]:
    """Return the newline-delimited texts, their lengths and the offset of each leading newline."""
    strings = texts if isinstance(texts, list) else _decode_texts(texts)
    lengths = np.fromiter(map(len, strings), np.intp, len(strings))
    return "\n".join(["", *strings, ""]), lengths, np.cumsum(lengths + 1) - lengths - 1


def _to_code_points(text: str) -> np.ndarray:
    return np.frombuffer(text.encode("utf-32-le"), np.uint32).astype(np.intp)


def _classify_and_lowercase(codes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    unique_codes = np.flatnonzero(np.bincount(codes))
    char_classes = np.zeros(unique_codes[-1] + 1, np.uint8)
    lowercased = np.zeros(unique_codes[-1] + 1, np.uint32)
    char_classes[unique_codes] = [
        _classify_character(chr(code)) for code in unique_codes.tolist()
    ]
    lowercased[unique_codes] = [
        ord(chr(code).lower()[0]) for code in unique_codes.tolist()
    ]
    return char_classes.take(codes), lowercased.take(codes)


def _classify_character(character: str) -> int:
    if character.isalpha():
        return UPPER if character.isupper() else LOWER
    if character.isspace():
        return NEWLINE if character == "\n" else SPACE
    if character.isdigit():
        return DIGIT
    if character in ".!?":
        return STOP
    if character in ",;:'\"()-":
        return PAUSE
    return MARK if unicodedata.category(character).startswith("M") else SYMBOL
