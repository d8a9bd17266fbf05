"""Test the trie-based BPE tokenizer against the `tokenizers` library."""

import hashlib
import json
import os
import random

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from tests.llm.support import (
    documents,
    frame,
    make_edge_case_rows,
    add_conflicting_columns,
)
from tests.support import collect_by_key, collect_records
from tillsight.llm import bpe, queries

EDGE_CASE_FRAGMENTS = [
    *(
        "<|endoftext|>",
        "<|startoftext|>",
        "<|ENDOFTEXT|>",
        "<|end",
        "'s",
        "'LL",
        "e\u0301",
        "ΟΔΟΣ",
    ),
    *(
        " ",
        "\n",
        "\x0b",
        "\x1c",
        "\x85",
        "\xa0",
        "\u2003",
        "\u200b",
        "İ",
        "ß",
        "µ",
        "÷",
        "½",
        "12",
    ),
    *("the", "ing", "aaaa", "!!!", "...", "🎁", "雑貨", "\0", "</w>"),
]


@pytest.fixture(scope="module")
def path():
    return os.path.join(os.environ["TOKENIZER_DIR"], queries.TOKENIZER_FILE)


@pytest.fixture(scope="module")
def library(path):
    return Tokenizer.from_file(path)


@pytest.fixture(scope="module")
def tokenizer(path):
    return bpe.WordBpeTokenizer(path)


def expected_ids(reference_tokenizer, texts):
    return [
        reference_tokenizer.encode(text or "", add_special_tokens=False).ids
        for text in texts
    ]


def test_trie_stores_shared_prefixes_once():
    trie = bpe.WordTrie.of_sorted(pa.array([b"car", b"card", b"care", b"do"]))
    nodes = [
        (d, chr(s % 256), s >= bpe.WORD_END) for d, s in zip(trie.depths, trie.symbols)
    ]
    assert nodes == [
        *((0, "c", False), (1, "a", False), (2, "r", True), (2, "r", False)),
        *((3, "d", True), (3, "e", True), (0, "d", False), (1, "o", True)),
    ]


@settings(max_examples=300, deadline=None, database=None, derandomize=True)
@given(
    st.lists(
        st.lists(st.sampled_from(EDGE_CASE_FRAGMENTS) | st.text(max_size=6)).map(
            "".join
        ),
        min_size=1,
    )
)
def test_encode_and_decode_match_library_on_arbitrary_text(tokenizer, library, texts):
    ids = tokenizer.encoder()(pa.array(texts))
    assert ids.to_pylist() == expected_ids(library, texts)
    assert tokenizer.decode(ids).to_pylist() == library.decode_batch(
        ids.to_pylist(), False
    )


def test_concatenated_tokens_match_library_with_small_cache(
    tokenizer, library, monkeypatch
):
    monkeypatch.setattr(bpe, "_MEMORY_BYTES", 50_000)
    monkeypatch.setattr(bpe, "_MEMORY_ENTRIES", 500)
    rng = random.Random(1)
    encode = tokenizer.encoder()
    subwords = sorted(token.removesuffix("</w>") for token in library.get_vocab())
    words = ["".join(rng.choices(subwords, k=rng.randint(1, 4))) for _ in range(6000)]
    words += [char * count for char in "a!.é" for count in range(1, 70)]
    for _ in range(8):
        texts = [" ".join(rng.choices(words, k=50)) for _ in range(30)]
        assert encode(pa.array(texts)).to_pylist() == expected_ids(library, texts)


@pytest.mark.parametrize("seed", range(6))
def test_random_merge_rules_with_ties_and_unreachable_tokens(path, tmp_path, seed):
    rng = random.Random(seed)
    with open(path, encoding="utf-8") as file:
        config = json.load(file)
    vocabulary = {
        token: token_id
        for token, token_id in config["model"]["vocab"].items()
        if token_id < 512
    }
    tokens, merges = ["a", "b", "a</w>", "b</w>"], []
    while len(merges) < 25:
        left, right = rng.choices(tokens, k=2)
        if "</w>" not in left and left + right not in tokens:
            merges.append([left, right])
            tokens.append(left + right)
            vocabulary[left + right] = len(vocabulary)
    config["model"] |= {"vocab": vocabulary, "merges": merges}
    custom_path = tmp_path / "tokenizer.json"
    custom_path.write_text(json.dumps({**config, "added_tokens": []}))
    texts = ["".join(rng.choices("aab", k=rng.randint(1, 14))) for _ in range(1500)]
    actual = bpe.WordBpeTokenizer(str(custom_path)).encoder()(pa.array(texts))
    assert actual.to_pylist() == expected_ids(
        Tokenizer.from_file(str(custom_path)), texts
    )


def test_rejects_unsupported_tokenizer_type():
    with pytest.raises(ValueError, match="word ends"):
        bpe.WordBpeTokenizer(
            os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
        )


def test_edge_case_round_trip_matches_library(spark, tokenizer, library):
    rows = [*make_edge_case_rows(), (99, "ab" * 40_000, None, None, None)]
    encoded_df = bpe.encode(add_conflicting_columns(documents(spark, rows)), tokenizer)
    ids = expected_ids(library, [row[1] for row in rows])
    assert encoded_df.collect() == [
        (row[0], token_ids) for row, token_ids in zip(rows, ids)
    ]
    decoded = [
        row["decoded"] for row in collect_records(bpe.decode(encoded_df, tokenizer))
    ]
    assert decoded == library.decode_batch(ids, False)
    assert bpe.decode(bpe.encode(documents(spark, []), tokenizer), tokenizer).isEmpty()


def test_decode_skips_null_and_unknown_ids(spark, tokenizer):
    rows = [(1, None), (2, [0, None, 10**9, -4, 49407]), (3, [None])]
    decoded_df = bpe.decode(
        frame(spark, rows, doc_id="int64", ids=pa.list_(pa.int64())), tokenizer
    )
    assert collect_by_key(decoded_df, "doc_id", "decoded") == {
        1: "",
        2: "! <|endoftext|>",
        3: "",
    }


def test_job_digests_match_library(spark, library, medium_data):
    def digest(text):
        return hashlib.sha256(text.encode()).hexdigest()

    texts = collect_by_key(
        pq.read_table(f"{medium_data}/documents.parquet").to_pylist(), "doc_id", "text"
    )
    result = queries.bpe_round_trip(spark, medium_data)
    assert collect_by_key(
        result, "doc_id", "n_tokens", "ids_sha256", "decoded_sha256"
    ) == {
        doc_id: (
            len(ids),
            digest(" ".join(map(str, ids))),
            digest(library.decode(ids, False)),
        )
        for doc_id, ids in zip(texts, expected_ids(library, texts.values()))
    }
