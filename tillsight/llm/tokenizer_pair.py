"""A byte-level BPE tokenizer and a SentencePiece tokenizer, applied word by word.

Neither produces tokens that span a non-whitespace character and a following space. Texts are split
at these boundaries, so each distinct word in a block of texts is tokenized only once.
"""

from __future__ import annotations

import json
from collections.abc import Callable
from dataclasses import dataclass
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from tillsight.llm.text import BLOCK_BYTES, iter_block_slices, to_list_array, to_utf8

SPACE_MARK = "\u2581"

_WHITE_SPACE = [chr(code).encode() for code in range(0x3001) if chr(code).isspace()]
# Byte-level vocabularies map these bytes to themselves and the rest to code points from U+0100 up.
_PRINTABLE_BYTES = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
_CODE_POINT_TO_BYTE = dict(
    enumerate(sorted({*range(0x100)} - {*_PRINTABLE_BYTES}), start=0x100)
)


@dataclass(frozen=True)
class WordEncoder:
    """A loaded tokenizer and its lookup table from token ID to bytes."""

    encode: Callable[[list[str]], list[list[int]]]
    token_bytes: pa.BinaryArray

    def ids(self, words: list[str]) -> pa.ListArray:
        """Return the token IDs of each word."""
        return pa.array(self.encode(words), pa.list_(pa.int32()))

    def spell(self, token_ids: pa.ListArray) -> pa.BinaryArray:
        """Decode each list of token IDs to bytes."""
        tokens = pa.ListArray.from_arrays(
            token_ids.offsets, self.token_bytes.take(token_ids.values)
        )
        return pc.binary_join(tokens, pa.scalar(b""))

    def ends(self, token_ids: pa.Array) -> np.ndarray:
        """Return the end byte offset of each token in a sequence."""
        return np.cumsum(
            pc.binary_length(self.token_bytes).take(token_ids).to_numpy(),
            dtype=np.int64,
        )


class TokenizerPair:
    """Tokenizers A (a ``tokenizers`` file) and B (a SentencePiece model that adds a prefix space).

    The files are read on the driver and serialized with the tasks, so executors need no local copy.
    """

    def __init__(self, byte_bpe_path: str, sp_model_path: str):
        self._byte_bpe = Path(byte_bpe_path).read_text(encoding="utf-8")
        self._piece_model = Path(sp_model_path).read_bytes()
        config = json.loads(self._byte_bpe)
        pre_tokenizer = config["pre_tokenizer"] or {}
        if pre_tokenizer.get("type") != "ByteLevel" or not pre_tokenizer.get(
            "use_regex", True
        ):
            raise ValueError(
                f"{byte_bpe_path} is no byte-level tokenizer that splits words"
            )
        if not all(token["special"] for token in config["added_tokens"]):
            raise ValueError(
                f"{byte_bpe_path} adds ordinary tokens, which may span words"
            )
        self._a_bytes = _byte_level_token_bytes(config["model"]["vocab"])
        self._b_bytes = _sentencepiece_token_bytes(
            SentencePieceProcessor(model_proto=self._piece_model)
        )
        if any(b" " in piece.lstrip(b" ") for piece in self._b_bytes.to_pylist()):
            raise ValueError(f"{sp_model_path} has pieces that span words")

    def load(self) -> tuple[WordEncoder, WordEncoder]:
        """Load both encoders for space-prefixed words. Special tokens are treated as plain text."""
        byte_bpe = Tokenizer.from_str(self._byte_bpe)
        byte_bpe.encode_special_tokens = True
        byte_bpe.no_truncation()
        byte_bpe.no_padding()
        sp_model = SentencePieceProcessor(model_proto=self._piece_model)

        def encode_byte_bpe(words: list[str]) -> list[list[int]]:
            return [
                byte_bpe.encode(word, add_special_tokens=False).ids for word in words
            ]

        def encode_sentencepiece(words: list[str]) -> list[list[int]]:
            return sp_model.encode([word[1:] for word in words], num_threads=1)

        return WordEncoder(encode_byte_bpe, self._a_bytes), WordEncoder(
            encode_sentencepiece, self._b_bytes
        )


def dictionary_encode_words(texts: pa.Array) -> tuple[pa.BinaryArray, pa.ListArray]:
    """Prefix each text with a space and return the distinct words and each text's word indices.

    A word is a leading space plus at least one more character. Null and empty texts have no words.
    """
    slices = iter_block_slices(pc.binary_length(texts), BLOCK_BYTES)
    words, n_words = zip(*(_split_into_words(texts[rows]) for rows in slices))
    encoded = pa.chunked_array(words).dictionary_encode()
    indices = pa.chunked_array([chunk.indices for chunk in encoded.chunks], pa.int32())
    dictionary = encoded.chunks[-1].dictionary if len(indices) else words[0]
    return dictionary, to_list_array(indices.combine_chunks(), np.concatenate(n_words))


def _split_into_words(texts: pa.Array) -> tuple[pa.BinaryArray, np.ndarray]:
    prefixed = [text and b" " + text for text in to_utf8(texts)]
    text_offsets = np.cumsum([0, *map(len, prefixed)])
    data = np.frombuffer(b"".join(prefixed), np.uint8)
    is_word_start = np.append(data == ord(" "), True)
    space_offsets = np.flatnonzero(is_word_start[:-1])
    is_word_start[space_offsets[_follows_white_space(data, space_offsets)]] = False
    is_word_start[text_offsets[text_offsets > 0] - 1] = False
    is_word_start[text_offsets] = True
    word_offsets = np.flatnonzero(is_word_start).astype(np.int32)
    buffers = [None, pa.py_buffer(word_offsets), pa.py_buffer(data)]
    words = pa.Array.from_buffers(pa.binary(), len(word_offsets) - 1, buffers)
    return words, np.diff(np.searchsorted(word_offsets, text_offsets))


def _follows_white_space(data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    matches = np.zeros(len(offsets), bool)
    preceding_bytes = np.zeros(len(offsets), np.int32)
    for width in (1, 2, 3):
        preceding_bytes |= data.take(offsets - width, mode="clip").astype(
            np.int32
        ) << 8 * (width - 1)
        whitespace = [
            int.from_bytes(code, "big") for code in _WHITE_SPACE if len(code) == width
        ]
        matches |= np.isin(preceding_bytes, whitespace)
    return matches


def _byte_level_token_bytes(vocabulary: dict[str, int]) -> pa.BinaryArray:
    token_bytes = [b""] * (max(vocabulary.values()) + 1)
    for token, token_id in vocabulary.items():
        token_bytes[token_id] = token.translate(_CODE_POINT_TO_BYTE).encode("latin-1")
    return pa.array(token_bytes, pa.binary())


def _sentencepiece_token_bytes(model: SentencePieceProcessor) -> pa.BinaryArray:
    def decode_token(token_id: int) -> bytes:
        piece = model.id_to_piece(token_id)
        if model.is_byte(token_id):
            return bytes([int(piece.strip("<>"), 16)])
        return piece.replace(SPACE_MARK, " ").encode()

    return pa.array(map(decode_token, range(model.get_piece_size())), pa.binary())
