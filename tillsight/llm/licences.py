"""Licence detection using the Dice coefficient over word bigrams.

A licence may be a whole document or one sentence of a long one, so every sentence, line and
paragraph is compared with the templates, as is the whole text. A statement may also wrap across
lines inside a longer paragraph, so each template is also compared with sliding windows of the same
length.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillsight.llm.licence_templates import ALL_RIGHTS_RESERVED, default_templates
from tillsight.llm.text import (
    DIGIT,
    NEWLINE,
    STOP,
    TextBlock,
    TextStream,
    count_pairs,
    text_udf,
)

MIN_DICE = 0.8

# Spelling variants and the canonical forms they are normalised to.
_SPELLING_VARIANTS = {
    "licence": "license",
    "licenced": "licensed",
    "licences": "licenses",
}
_MATCH_FIELDS = {
    "licence": pa.string(),
    "dice": pa.float64(),
    "start": pa.int32(),
    "end": pa.int32(),
}
_MATCHES_SCHEMA = "array<struct<licence string, dice double, start int, end int>>"
# Windows are scored in batches whose matrices have about this many cells.
_BATCH_CELLS = 1 << 18
# Fields of a word record. The last two are running counts of preceding line breaks and full stops.
_WORD_FIELDS = "number,owner,start,end,hash,breaks,stops"
_N_PASSAGE_KINDS = 4


class _Match(NamedTuple):
    """A licence match, with its first and last word indices and its position in the block."""

    dice: float
    licence: str
    first: int
    last: int
    owner: int
    start: int
    end: int

    @classmethod
    def between(
        cls, dice: float, licence: str, first: np.record, last: np.record
    ) -> _Match:
        positions = first.number, last.number, first.owner, first.start, last.end
        return cls(dice, licence, *map(int, positions))


class _WordChunk(NamedTuple):
    """Consecutive words. Bigrams from index ``n_own`` on are lookahead and start the next chunk."""

    words: np.recarray
    n_own: int
    is_last: bool


@dataclass(frozen=True)
class WindowTemplates:
    """Templates of ``width`` bigrams, with masks of the ``bigrams`` each contains and requires."""

    width: int
    licences: np.ndarray
    sizes: np.ndarray
    bigrams: np.ndarray
    holds: np.ndarray
    needs: np.ndarray

    @classmethod
    def of(
        cls, width: int, licences: np.ndarray, entries: np.ndarray
    ) -> WindowTemplates:
        """Build the masks from rows of (index into ``licences``, bigram id, required flag)."""
        template_ids, bigram_ids, required = entries.T
        unique_ids, columns, sizes = np.unique(
            template_ids, return_inverse=True, return_counts=True
        )
        bigrams, rows = np.unique(bigram_ids, return_inverse=True)
        contains, requires = np.zeros((2, len(bigrams), len(unique_ids)), bool)
        contains[rows, columns], requires[rows, columns] = True, required
        return cls(width, licences[unique_ids], sizes, bigrams, contains, requires)

    def matches(
        self,
        chunk: _WordChunk,
        bigrams: np.ndarray,
        positions: np.ndarray,
        text_ends: np.ndarray,
        min_dice: float,
    ) -> Iterator[_Match]:
        """Yield the matching windows in a chunk.

        ``positions`` locates the in-vocabulary bigrams and ``text_ends`` the ends of their texts.
        A window needs t / (2 - t) of a template's bigrams to reach the threshold t.
        """
        in_templates = np.isin(bigrams[positions], self.bigrams)
        starts = positions[in_templates]
        ends = np.minimum(starts + self.width, text_ends[in_templates])
        max_overlap = np.searchsorted(starts, ends) - np.arange(len(starts))
        can_match = 2 * max_overlap / (max_overlap + self.sizes.min()) >= min_dice
        candidates = np.flatnonzero(can_match & (starts < chunk.n_own))
        batch_size = _BATCH_CELLS // max(self.width, *self.holds.shape) + 1
        for offset in range(0, len(candidates), batch_size):
            batch = candidates[offset : offset + batch_size]
            dice = self._dice(bigrams, starts[batch], ends[batch])
            best_dice = dice.max(axis=1)
            for row in np.flatnonzero(best_dice >= min_dice):
                best_licences = set(self.licences[dice[row] == best_dice[row]])
                if len(best_licences) == 1:
                    first = chunk.words[starts[batch[row]]]
                    last = chunk.words[ends[batch[row]]]
                    yield _Match.between(
                        float(best_dice[row]), best_licences.pop(), first, last
                    )

    def _dice(
        self, bigrams: np.ndarray, starts: np.ndarray, ends: np.ndarray
    ) -> np.ndarray:
        positions = np.minimum(
            starts[:, None] + np.arange(self.width), ends[:, None] - 1
        )
        windows = np.sort(bigrams[positions], axis=1)
        sizes = 1 + np.count_nonzero(np.diff(windows, axis=1), axis=1)
        rows, columns = np.nonzero(np.isin(windows, self.bigrams))
        present = np.zeros((len(windows), len(self.bigrams)))
        present[rows, np.searchsorted(self.bigrams, windows[rows, columns])] = 1
        has_required = (1 - present) @ self.needs == 0
        return has_required * 2 * (present @ self.holds) / (sizes[:, None] + self.sizes)


@dataclass(frozen=True)
class TemplateIndex:
    """Licence templates stored as bigram sets, sorted by ascending size.

    ``members`` concatenates each template's bigrams as indices into ``vocabulary``, and ``needed``
    flags the required bigrams that identify its licence.
    """

    licences: list[str]
    sizes: np.ndarray
    members: np.ndarray
    needed: np.ndarray
    vocabulary: np.ndarray
    by_width: list[WindowTemplates]

    @classmethod
    def of(cls, templates: Iterable[tuple[str, ...]]) -> TemplateIndex:
        """Index (licence, text, required phrases...) tuples. Single-word templates never match."""
        templates = sorted(set(templates))
        text_ids, bigrams = _extract_bigrams([text for _, text, *_ in templates])
        vocabulary, inverse = np.unique(bigrams, return_inverse=True)
        template_ids, bigram_ids, _ = count_pairs(text_ids, inverse)
        phrase_ids, required_bigrams = _extract_bigrams(
            [phrase for template in templates for phrase in template[2:]]
        )
        phrase_to_template = np.array(
            [i for i, template in enumerate(templates) for _ in template[2:]], np.int64
        )
        required_bigrams = phrase_to_template[phrase_ids] << 32 | np.searchsorted(
            vocabulary, required_bigrams
        )
        required = np.isin(template_ids << 32 | bigram_ids, required_bigrams)
        unique_ids, sizes = np.unique(template_ids, return_counts=True)
        order = np.argsort(sizes, kind="stable")
        by_size = np.argsort(np.repeat(sizes, sizes), kind="stable")
        licences = [templates[i][0] for i in unique_ids[order]]
        names = np.array([licence for licence, *_ in templates], object)
        widths = np.bincount(text_ids)[template_ids]
        entries = np.column_stack([template_ids, bigram_ids, required])
        by_width = [
            WindowTemplates.of(width, names, entries[widths == width])
            for width in np.unique(widths).tolist()
        ]
        return cls(
            licences,
            sizes[order],
            bigram_ids[by_size],
            required[by_size],
            vocabulary,
            by_width,
        )

    def closest(
        self, vocab_ids: np.ndarray, size: int, min_dice: float
    ) -> tuple[str, float] | None:
        """Return the best match for a passage of ``size`` bigrams, given its in-vocabulary ones.

        Only templates whose size is within a factor of (2 - t) / t can reach the threshold t.
        """
        ratio = _max_size_ratio(min_dice)
        lo, hi = np.searchsorted(self.sizes, [size / ratio, size * ratio])
        if lo == hi:
            return None
        present = np.zeros(len(self.vocabulary), bool)
        present[vocab_ids] = True
        sizes = self.sizes[lo:hi]
        start = self.sizes[:lo].sum()
        span = slice(start, start + sizes.sum())
        offsets = np.cumsum(sizes) - sizes
        matched = present[self.members[span]]
        has_required = np.add.reduceat(self.needed[span] & ~matched, offsets) == 0
        dice = has_required * 2 * np.add.reduceat(matched, offsets) / (sizes + size)
        if dice.max() < min_dice:
            return None
        best_licences = {
            self.licences[i] for i in lo + np.flatnonzero(dice == dice.max())
        }
        return (
            (best_licences.pop(), float(dice.max()))
            if len(best_licences) == 1
            else None
        )


class _PassageMatcher:
    """Incrementally match one kind of passage (text, paragraph, line or sentence) across chunks.

    A passage that crosses a chunk boundary is carried over as its first word and distinct bigrams.
    The bigrams are capped, since a passage too large for the largest template can never match.
    """

    def __init__(self, index: TemplateIndex, min_dice: float):
        self.carried = np.zeros(0, np.uint64)
        self._first_word: np.record | None = None
        self._templates, self._min_dice = index, min_dice
        self._too_many = int(index.sizes.max(initial=0) * _max_size_ratio(min_dice)) + 1

    def matches(
        self,
        chunk: _WordChunk,
        is_boundary: np.ndarray,
        bigrams: np.ndarray,
        hashes: np.ndarray,
    ) -> list[_Match]:
        """Return the matches that end in this chunk.

        ``bigrams`` holds the carried-over bigrams, then the chunk's, as indices into ``hashes``.
        """
        bounds = np.flatnonzero(np.concatenate([[True], is_boundary, [True]]))
        split_mask = np.append(np.zeros(len(self.carried), bool), is_boundary)
        passage_ids, bigram_ids, _ = count_pairs(
            np.cumsum(split_mask)[~split_mask], bigrams[~split_mask]
        )
        sizes = np.bincount(passage_ids, minlength=len(bounds) - 1)
        n_in_vocab = np.bincount(
            passage_ids, bigram_ids < len(self._templates.vocabulary), len(sizes)
        )
        offsets, matches = np.cumsum(sizes) - sizes, []
        initial_word = chunk.words[0] if self._first_word is None else self._first_word
        # Prune by upper bound: the score against a template of exactly the in-vocabulary bigrams.
        is_candidate = (
            2 * n_in_vocab / np.maximum(sizes + n_in_vocab, 1) >= self._min_dice
        )
        is_candidate[-1] &= chunk.is_last
        for i in np.flatnonzero(is_candidate):
            vocab_ids = bigram_ids[offsets[i] : offsets[i] + int(n_in_vocab[i])]
            if match := self._templates.closest(vocab_ids, sizes[i], self._min_dice):
                first = chunk.words[bounds[i]] if i else initial_word
                last = chunk.words[bounds[i + 1] - 1]
                matches.append(_Match.between(match[1], match[0], first, last))
        self._first_word = (
            chunk.words[bounds[-2]].copy() if is_boundary.any() else initial_word.copy()
        )
        self.carried = hashes[bigram_ids[offsets[-1] :][: self._too_many]]
        return matches


def scan_licences(
    docs: DataFrame,
    templates: Iterable[tuple[str, ...]] | None = None,
    min_dice: float = MIN_DICE,
) -> DataFrame:
    """Return ``doc_id``, the best ``licence``, its ``dice`` score and all ``matches`` for each row.

    Each of the ``templates`` is a tuple of a licence, a template text, and any required phrases
    from that text that identify the licence. Notices for different licences share most of their
    words, so a passage matches only if it contains every bigram of the required phrases. Case,
    punctuation and whitespace are ignored.

    A passage matches only its closest template, and is discarded if two licences tie. ``matches``
    holds the best passage per licence, with ``start`` and exclusive ``end`` offsets in code points.
    It is sorted by descending score, except that "all rights reserved" always comes last. Ties go
    to the licence that sorts first, then to the earliest, shortest passage. Null or unmatched texts
    get a null licence and a score of 0. Duplicate rows are preserved, texts are scanned in full,
    and extra columns are ignored. Empty input gives an empty result. No shuffle is required.

    A sliding window starts at any bigram found in the templates of its length. It can cross
    sentence, line and paragraph breaks, but not the end of its text. It counts as a passage unless
    more than half of its words are covered by matches with an equal or higher score.

    Very long texts are streamed in chunks, with identical results. Only their matches are retained.
    """
    if not 0 < min_dice <= 1:
        raise ValueError("min_dice must be above 0 and at most 1")
    index = TemplateIndex.of(default_templates() if templates is None else templates)
    matches_udf = text_udf(
        lambda texts: _find_matches(texts, index, min_dice), _MATCHES_SCHEMA
    )
    best_match = F.get("matches", 0)
    return docs.select("doc_id", matches_udf(F.col("text")).alias("matches")).select(
        "doc_id",
        best_match["licence"].alias("licence"),
        F.coalesce(best_match["dice"], F.lit(0.0)).alias("dice"),
        "matches",
    )


def _find_matches(texts: pa.Array, index: TemplateIndex, min_dice: float) -> pa.Array:
    stream = TextStream(texts)
    matches = []
    windows = []
    matchers = [_PassageMatcher(index, min_dice) for _ in range(_N_PASSAGE_KINDS)]
    for chunk in _iter_word_chunks(
        stream, max((group.width for group in index.by_width), default=0)
    ):
        # Dictionary-encode the vocabulary first so template bigrams keep their vocabulary indices.
        arrays = [
            index.vocabulary,
            _hash_bigrams(chunk.words.hash),
            *(matcher.carried for matcher in matchers),
        ]
        encoded = pc.dictionary_encode(np.concatenate(arrays))
        split_points = np.cumsum([len(array) for array in arrays[:-1]])
        _, bigrams, *carryovers = np.split(encoded.indices.to_numpy(), split_points)
        for matcher, carryover, is_boundary in zip(
            matchers, carryovers, _find_passage_starts(chunk), strict=True
        ):
            passage_bigrams = np.append(carryover, bigrams[: chunk.n_own])
            matches += matcher.matches(
                chunk, is_boundary, passage_bigrams, encoded.dictionary.to_numpy()
            )
        text_ids = np.ascontiguousarray(chunk.words.owner)
        positions = np.flatnonzero(
            (bigrams < len(index.vocabulary)) & (np.diff(text_ids) == 0)
        )
        text_ends = np.searchsorted(text_ids, text_ids[positions], side="right") - 1
        for group in index.by_width:
            windows += group.matches(chunk, bigrams, positions, text_ends, min_dice)
    matches += _drop_covered_windows(windows, matches)
    best_matches = [{} for _ in range(len(texts))]
    matches.sort(
        key=lambda match: (
            match.licence == ALL_RIGHTS_RESERVED,
            -match.dice,
            *match[1:],
        )
    )
    for dice, licence, _, _, text_id, start, end in matches:
        text_start = stream.starts[text_id] + 1
        best_matches[text_id].setdefault(
            licence, (licence, dice, start - text_start, end - text_start)
        )
    return pa.array(
        [list(by_licence.values()) for by_licence in best_matches],
        pa.list_(pa.struct(_MATCH_FIELDS)),
    )


def _iter_word_chunks(stream: TextStream, lookahead: int) -> Iterator[_WordChunk]:
    """Yield chunks of normalised words, overlapping by ``lookahead`` bigrams."""
    remainder = []
    n_words = 0
    n_breaks = 0
    n_stops = 0
    for start, _, char_classes, (text_ids, starts, ends, hashes), is_last in stream:
        breaks = np.flatnonzero(char_classes[:-1] == NEWLINE) + start
        stops = (
            np.flatnonzero((char_classes[:-1] == STOP) & (char_classes[1:] < DIGIT))
            + start
        )
        fields = [
            n_words + np.arange(len(text_ids)),
            text_ids,
            starts,
            ends,
            _normalise_spelling(hashes),
        ]
        fields += [
            n_breaks + breaks.searchsorted(starts),
            n_stops + stops.searchsorted(starts),
        ]
        words = np.rec.fromarrays(fields, names=_WORD_FIELDS)
        n_words += len(words)
        n_breaks += len(breaks)
        n_stops += len(stops)
        if len(remainder):
            words = np.concatenate([remainder, words]).view(np.recarray)
        if len(words):
            n_consumed = max(len(words) - 1 - (0 if is_last else lookahead), 0)
            yield _WordChunk(words, n_consumed, is_last)
            remainder = words[n_consumed:].copy()


def _drop_covered_windows(
    windows: list[_Match], passages: list[_Match]
) -> list[_Match]:
    """Drop windows that mostly overlap higher-ranked matches, and return the rest.

    This stops one statement from also being reported as a similar licence. On equal scores,
    passages rank first, then longer windows, then earlier ones.
    """
    ranked = sorted(
        (-match.dice, is_window, match.first - match.last, match.first, match)
        for is_window, matches in enumerate((passages, windows))
        for match in matches
    )
    covered = np.zeros(max((match.last + 1 for *_, match in ranked), default=0), bool)
    selected_windows = []
    for _, is_window, _, _, match in ranked:
        span_covered = covered[match.first : match.last + 1]
        if is_window:
            if 2 * np.count_nonzero(span_covered) > len(span_covered):
                continue
            selected_windows.append(match)
        span_covered[:] = True
    return selected_windows


def _find_passage_starts(chunk: _WordChunk) -> list[np.ndarray]:
    """Return masks of the non-lookahead bigrams that cross a passage boundary.

    There is one mask each for texts, paragraphs, lines and sentences.
    """
    words = chunk.words[: chunk.n_own + 1]
    is_new_text = np.diff(words.owner) > 0
    breaks = np.diff(words.breaks)
    stops = np.diff(words.stops)
    return [is_new_text, is_new_text | (breaks > 1), breaks > 0, breaks + stops > 0]


def _max_size_ratio(min_dice: float) -> float:
    return (2 - min_dice) / min_dice + 1e-9


def _normalise_spelling(hashes: np.ndarray) -> np.ndarray:
    pairs = TextBlock([word for pair in _SPELLING_VARIANTS.items() for word in pair])
    for variant, canonical in pairs.words(*pairs.characters()).hashes.reshape(-1, 2):
        hashes = np.where(hashes == variant, canonical, hashes)
    return hashes


def _extract_bigrams(texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """Return the text index and hash of each bigram."""
    block = TextBlock(texts)
    words = block.words(*block.characters())
    same_text = np.diff(words.owners) == 0
    return (
        words.owners[1:][same_text],
        _hash_bigrams(_normalise_spelling(words.hashes))[same_text],
    )


def _hash_bigrams(hashes: np.ndarray) -> np.ndarray:
    return hashes[:-1] * 3 + hashes[1:]
