"""Byte-pair encoding (BPE) by traversing a trie of the distinct words.

Dropping the last token of an encoding gives the encoding of the remaining prefix, so it is enough
to store the last token of each prefix. That token is the only one ending at that position that is
compatible with the preceding token, meaning that BPE would not merge across their boundary
(Berglund and van der Merwe 2023). A depth-first traversal computes it once per trie node,
regardless of how many words share the prefix.
"""

from __future__ import annotations

import json
import re
from array import array
from bisect import bisect_left
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from tillsight.llm.text import iter_block_slices, to_list_array

# A word's symbols are its bytes, with this offset added to the last one to mark the end of the word.
WORD_END = 256

# Byte-level vocabularies map these bytes to themselves, and the rest to code points from U+0100 up.
_PRINTABLE_BYTES = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
_CODE_POINT_TO_BYTE = dict(
    enumerate((byte for byte in range(256) if byte not in _PRINTABLE_BYTES), 0x100)
)
# A run of these letters is already a single word, so it can skip normalization and pre-tokenization.
_LOWERCASE_LETTERS = "".join(
    filter(str.islower, map(chr, [*range(0x80), *range(0xDF, 0x100)]))
)

_TOKEN_IDS_TYPE = pa.list_(pa.int32())
_BLOCK_BYTES = 1 << 21
_BLOCK_TOKENS = 1 << 20
# Per-task caches are cleared when they outgrow these limits. This does not affect results.
_MEMORY_BYTES = 1 << 25
_MEMORY_ENTRIES = 400_000


@dataclass(frozen=True)
class WordTrie:
    """A trie stored in depth-first order as arrays of node symbols and depths."""

    symbols: np.ndarray
    depths: np.ndarray

    @classmethod
    def of_sorted(cls, words: pa.Array) -> WordTrie:
        """Build a trie from sorted, distinct words. Each adds the nodes after its shared prefix."""
        lengths = pc.binary_length(words).to_numpy()
        ends = np.cumsum(lengths)
        symbols = np.frombuffer(b"".join(words.to_pylist()), np.uint8).astype(np.int16)
        symbols[ends - 1] += WORD_END
        positions = np.arange(len(symbols))
        depths = positions - np.repeat(ends - lengths, lengths)
        prev_word_positions = positions - np.repeat(np.roll(lengths, 1), lengths)
        is_mismatch = (symbols != symbols[prev_word_positions]) | (positions == depths)
        last_mismatch = np.maximum.accumulate(positions * is_mismatch)
        is_new_node = last_mismatch >= positions - depths
        return cls(symbols[is_new_node], depths[is_new_node])


class WordBpeTokenizer:
    """A byte-level BPE tokenizer with an end-of-word suffix, loaded from a ``tokenizers`` JSON file.

    The library's normalizer and pre-tokenizer are used as configured in the file, so both
    implementations agree on every code point. Truncation and padding are ignored. No special tokens
    are added, but any that appear literally in the text are encoded to their ids.
    """

    def __init__(self, path: str):
        config_json = Path(path).read_text(encoding="utf-8")
        config = json.loads(config_json)
        hf_tokenizer = Tokenizer.from_str(config_json)
        model = config["model"]
        self._normalizer = hf_tokenizer.normalizer
        self._splitter = hf_tokenizer.pre_tokenizer
        self._special = {
            token["content"]: token["id"] for token in config["added_tokens"]
        }
        longest_first = sorted(self._special, key=len, reverse=True)
        self._around_special = re.compile(
            f"({'|'.join(map(re.escape, longest_first)) or '(?!)'})"
        )
        if (
            not model.get("end_of_word_suffix")
            or config["decoder"]
            or not self._splits_at_spaces()
        ):
            raise ValueError(f"{path} is not a byte-level BPE tokenizer with word ends")
        token_to_id = model["vocab"] | self._special
        id_to_token = {token_id: token for token, token_id in token_to_id.items()}
        self._names = pa.array(
            [id_to_token.get(token_id) for token_id in range(max(id_to_token) + 1)],
            pa.string(),
        )
        self._merges = MergeRules(model)

    def encoder(self) -> Callable[[pa.Array], pa.ListArray]:
        """Return a function that encodes texts to ids, with a bounded cache of encoded pieces."""
        trie_encoder = TrieEncoder(self._merges)
        cached_pieces, cached_ids = pa.array([], pa.string()), pa.array(
            [], _TOKEN_IDS_TYPE
        )

        def encode_texts(texts: pa.Array) -> pa.ListArray:
            nonlocal cached_pieces, cached_ids
            if cached_pieces.nbytes + cached_ids.nbytes > _MEMORY_BYTES:
                cached_pieces, cached_ids = cached_pieces[:0], cached_ids[:0]
            pieces = pc.ascii_split_whitespace(texts.cast(pa.string()).fill_null(""))
            dict_array = pa.concat_arrays(
                [cached_pieces, pieces.flatten()]
            ).dictionary_encode()
            new_pieces, indices = (
                dict_array.dictionary[len(cached_pieces) :],
                dict_array.indices[len(cached_pieces) :],
            )
            cached_pieces = dict_array.dictionary
            cached_ids = pa.concat_arrays(
                [cached_ids, self._encode_pieces(new_pieces, trie_encoder)]
            )
            return _concat_lists_by_group(cached_ids.take(indices), pieces)

        return encode_texts

    def decode(self, ids: pa.ListArray) -> pa.Array:
        """Decode each id list to space-separated tokens, skipping null and unknown ids."""
        flat_ids = ids.flatten().fill_null(-1).to_numpy()
        tokens = self._names.take(
            pa.array(flat_ids, mask=(flat_ids < 0) | (flat_ids >= len(self._names)))
        )
        valid_offsets = np.append(
            0, np.cumsum(tokens.is_valid().to_numpy(zero_copy_only=False))
        )
        ends = np.cumsum(ids.value_lengths().fill_null(0).to_numpy())
        return pc.binary_join(
            to_list_array(tokens.drop_null(), np.diff(valid_offsets[ends], prepend=0)),
            " ",
        )

    def _encode_pieces(
        self, pieces: pa.Array, trie_encoder: TrieEncoder
    ) -> pa.ListArray:
        """Return the token ids of each whitespace-delimited piece of text."""
        is_simple = pc.match_substring_regex(pieces, f"^[{_LOWERCASE_LETTERS}]+$")
        simple_words = pieces.filter(is_simple).cast(pa.binary())
        other_pieces = pieces.filter(pc.invert(is_simple)).cast(pa.binary()).to_pylist()
        pre_tokenized = pa.array(
            map(self._words, other_pieces),
            pa.list_(pa.binary()),
            size=len(other_pieces),
        )
        words = pa.concat_arrays(
            [
                pre_tokenized,
                to_list_array(simple_words, np.ones(len(simple_words), int)),
            ]
        )
        special_tokens = pa.array(list(self._special), pa.binary())
        distinct_words = words.flatten().unique()
        regular_words = distinct_words.filter(
            pc.invert(pc.is_in(distinct_words, special_tokens))
        ).sort()
        special_ids = pa.array(
            [[token_id] for token_id in self._special.values()], _TOKEN_IDS_TYPE
        )
        ids = pa.concat_arrays(
            [trie_encoder.encode(WordTrie.of_sorted(regular_words)), special_ids]
        )
        indices = pc.index_in(
            words.flatten(), pa.concat_arrays([regular_words, special_tokens])
        )
        return _concat_lists_by_group(ids.take(indices), words).take(
            pc.sort_indices(pc.sort_indices(is_simple))
        )

    def _words(self, piece: bytes) -> list[bytes]:
        words = []
        for part in self._around_special.split(piece.decode(errors="replace")):
            if part in self._special:
                words.append(part.encode())
                continue
            normalized = (
                self._normalizer.normalize_str(part) if self._normalizer else part
            )
            for pre_token, _ in self._splitter.pre_tokenize_str(normalized):
                words.append(pre_token.translate(_CODE_POINT_TO_BYTE).encode("latin-1"))
        return words

    def _splits_at_spaces(self) -> bool:
        word = _LOWERCASE_LETTERS.encode()
        return self._splitter is not None and self._words(word + b" \n" + word) == [
            word,
            word,
        ]


class MergeRules:
    """The tokens BPE can produce, indexed by symbol sequence, with a check for which can be adjacent."""

    def __init__(self, model: dict):
        vocab = model["vocab"]
        suffix = model["end_of_word_suffix"]
        byte_to_char = {byte: chr(code) for code, byte in _CODE_POINT_TO_BYTE.items()}
        base_tokens = [
            byte_to_char.get(byte, chr(byte)) + end
            for end in ("", suffix)
            for byte in range(256)
        ]
        if not all(name in vocab for name in base_tokens):
            raise ValueError(
                "the vocabulary must hold every byte, with and without a word end"
            )
        id_to_symbols = {
            vocab[name]: chr(symbol) for symbol, name in enumerate(base_tokens)
        }
        self.size = max(vocab.values()) + 1
        self.ranks, self.lefts, self.rights = ([-1] * self.size for _ in range(3))
        self.pair_ranks: dict[int, int] = {}
        defined_ids = set(id_to_symbols)
        for rank, merge in enumerate(model["merges"]):
            first, second = merge.split(" ") if isinstance(merge, str) else merge
            left, right, token_id = vocab[first], vocab[second], vocab[first + second]
            if (
                left not in defined_ids
                or right not in defined_ids
                or token_id in defined_ids
            ):
                raise ValueError(
                    "every token must be made once, from tokens made before it"
                )
            defined_ids.add(token_id)
            if (
                left in id_to_symbols
                and right in id_to_symbols
                and self.stay_apart(left, right)
            ):
                id_to_symbols[token_id] = id_to_symbols[left] + id_to_symbols[right]
                self.ranks[token_id], self.lefts[token_id], self.rights[token_id] = (
                    rank,
                    left,
                    right,
                )
                self.pair_ranks[left * self.size + right] = rank
        self.tokens = {symbols: token_id for token_id, symbols in id_to_symbols.items()}
        self.spellings = sorted(self.tokens)
        self.lengths = [
            len(id_to_symbols.get(token_id, "")) for token_id in range(self.size)
        ]

    def stay_apart(self, left: int, right: int) -> bool:
        """Return whether no merge crosses the boundary of two tokens at any step of building them."""
        ranks, rank_limit = self.ranks, self.size
        while self.pair_ranks.get(left * self.size + right, rank_limit) >= rank_limit:
            if ranks[left] > ranks[right]:
                rank_limit, left = ranks[left], self.rights[left]
            elif ranks[right] >= 0:
                # Equal-rank merges apply left to right, so the cross-boundary merge wins a tie here.
                rank_limit = ranks[right] + 1
                right = self.lefts[right]
            else:
                return True
        return False

    def begins_token(self, symbols: str) -> bool:
        """Return whether ``symbols`` is a prefix of any token."""
        index = bisect_left(self.spellings, symbols)
        return index < len(self.spellings) and self.spellings[index].startswith(symbols)


class TrieEncoder:
    """Encodes the words in a trie by propagating last-token state from each node to its children."""

    def __init__(self, rules: MergeRules):
        self._rules = rules
        self._endings = _BoundedCache(self._find_endings)
        self._apart = _BoundedCache(
            lambda pair: pair < 0 or rules.stay_apart(*divmod(pair, rules.size))
        )

    def encode(self, trie: WordTrie) -> pa.ListArray:
        """Return the token ids of each word, in leaf order."""
        vocab_size = self._rules.size
        lengths = self._rules.lengths
        suffix_cache = self._endings
        is_compatible = self._apart
        # State at each depth of the current path: the last token, and the suffix a token may extend.
        height = int(trie.depths.max(initial=0)) + 2
        last_tokens = [-1] * height
        suffixes = [""] * height
        reversed_ids, word_ends = array("i"), array("i")
        for depth, symbol in zip(trie.depths.tolist(), map(chr, trie.symbols.tolist())):
            end = depth + 1
            suffixes[end], candidates = suffix_cache[suffixes[depth] + symbol]
            for token_id in candidates:
                if is_compatible[
                    last_tokens[end - lengths[token_id]] * vocab_size + token_id
                ]:
                    last_tokens[end] = token_id
                    break
            if ord(symbol) >= WORD_END:
                while end:
                    reversed_ids.append(last_tokens[end])
                    end -= lengths[last_tokens[end]]
                word_ends.append(len(reversed_ids))
        counts = np.diff(np.asarray(word_ends, np.int64), prepend=0)
        reversal_offsets = np.repeat(2 * np.cumsum(counts) - counts - 1, counts)
        return to_list_array(
            np.asarray(reversed_ids, np.int32)[
                reversal_offsets - np.arange(len(reversal_offsets))
            ],
            counts,
        )

    def _find_endings(self, symbols: str) -> tuple[str, tuple[int, ...]]:
        """Return the longest suffix that is a token prefix, and the tokens ending here, longest first."""
        suffix, token_ids = self._endings[symbols[1:]] if len(symbols) > 1 else ("", ())
        if symbols in self._rules.tokens:
            return symbols, (self._rules.tokens[symbols], *token_ids)
        return (symbols if self._rules.begins_token(symbols) else suffix), token_ids


class _BoundedCache(dict):
    """A cache that computes missing values on lookup and is cleared when full."""

    def __init__(self, compute: Callable):
        super().__init__()
        self._compute = compute

    def __missing__(self, key):
        if len(self) >= _MEMORY_ENTRIES:
            self.clear()
        value = self[key] = self._compute(key)
        return value


def encode(
    docs: DataFrame, tokenizer: WordBpeTokenizer, with_decoded: bool = False
) -> DataFrame:
    """Tokenize each full text, returning ``doc_id``, ``ids`` and optionally the ``decoded`` text.

    Every row is encoded, including duplicates. A null or empty text has no ids and decodes to an
    empty string. No other columns are read, empty input gives empty output, and no shuffle is
    required.
    """

    def encode_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode_texts = tokenizer.encoder()
        pool = pa.default_memory_pool()
        for batch in batches:
            for row_slice in iter_block_slices(
                pc.binary_length(batch["text"]), _BLOCK_BYTES
            ):
                # Arrow's memory pool retains buffers freed by each step and by this worker's earlier tasks.
                pool.release_unused()
                ids = encode_texts(batch["text"][row_slice])
                pool.release_unused()
                decoded = {"decoded": tokenizer.decode(ids)} if with_decoded else {}
                yield pa.record_batch(
                    {"doc_id": batch["doc_id"][row_slice], "ids": ids, **decoded}
                )

    texts = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string"))
    schema = "doc_id long, ids array<int>" + (
        ", decoded string" if with_decoded else ""
    )
    return texts.mapInArrow(encode_batches, schema)


def decode(encoded: DataFrame, tokenizer: WordBpeTokenizer) -> DataFrame:
    """Return ``doc_id`` and the ``decoded`` text of its ``ids``, including special tokens.

    A null id list decodes to an empty string.
    """

    def decode_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row_slice in iter_block_slices(
                batch["ids"].value_lengths(), _BLOCK_TOKENS
            ):
                decoded = tokenizer.decode(batch["ids"][row_slice])
                yield pa.record_batch(
                    {"doc_id": batch["doc_id"][row_slice], "decoded": decoded}
                )

    ids = encoded.select(F.col("doc_id").cast("long"), F.col("ids").cast("array<long>"))
    return ids.mapInArrow(decode_batches, "doc_id long, decoded string")


def _concat_lists_by_group(parts: pa.ListArray, groups: pa.ListArray) -> pa.ListArray:
    """Concatenate ``parts``, which has one list per element of ``groups``, into one list per group."""
    return pa.ListArray.from_arrays(parts.offsets.take(groups.offsets), parts.values)
