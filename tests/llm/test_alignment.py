"""Test token alignment against a reference that tokenizes whole texts and aligns byte by byte."""

import os
import random
from collections import Counter
from itertools import pairwise

import numpy as np
import pyarrow.parquet as pq
import pytest
from hypothesis import given
from hypothesis import strategies as st
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from tests.llm.support import (
    rows_to_arrow,
    make_document,
    documents,
    make_edge_case_rows,
    sha256_hex,
    no_broadcast_session,
    add_conflicting_columns,
)
from tests.support import assert_same_rows, collect_records
from tillsight.llm import alignment, queries
from tillsight.llm.tokenizer_pair import TokenizerPair

TEXT_FRAGMENTS = [
    *(
        " ",
        " ",
        " ",
        "  ",
        "\n",
        "\r\n",
        "\t",
        "\x1c",
        "\x85",
        "\xa0",
        "\u2003",
        "\u3000",
    ),
    *(
        "the",
        "unbelievable",
        "'s",
        "'",
        "12345",
        "...",
        "à",
        "Å",
        "雑貨",
        "🎁",
        "\0",
        "\ufffd",
    ),
    *(
        "<|endoftext|>",
        "<s>",
        "</s>",
        "<unk>",
        "<0x41>",
        "\u180e",
        "\u200b",
        "\ufeff",
        ";\r",
    ),
]


def get_tokenizer_path(name):
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def reference_alignment(a_lengths, b_lengths):
    """Compute group boundaries and token links by mapping each byte to its token index."""
    token_indices = (
        [i for i, n in enumerate(lengths) for _ in range(n)]
        for lengths in (a_lengths, b_lengths)
    )
    links = list(dict.fromkeys(zip(*token_indices)))
    transitions = pairwise([(-1, -1), *links, (len(a_lengths), len(b_lengths))])
    boundaries = [
        curr for prev, curr in transitions if prev[0] < curr[0] and prev[1] < curr[1]
    ]
    return boundaries, links


@pytest.fixture(scope="module")
def plain():
    tokenizer_a = Tokenizer.from_file(get_tokenizer_path("byte_bpe_50k.json"))
    tokenizer_a.encode_special_tokens = True
    tokenizer_b = SentencePieceProcessor(
        model_file=get_tokenizer_path("piece_bpe_32k.model")
    )

    def piece_bytes(token_id):
        piece = tokenizer_b.id_to_piece(token_id)
        return (
            bytes.fromhex(piece[3:5])
            if tokenizer_b.is_byte(token_id)
            else piece.replace("▁", " ").encode()
        )

    def align(doc_id, text):
        b_ids = tokenizer_b.encode(text or "")
        is_lossless = text and b"".join(map(piece_bytes, b_ids)) == f" {text}".encode()
        encoded = tokenizer_a.encode(
            f" {text}" if is_lossless else "", add_special_tokens=False
        )
        a_ids, b_ids = encoded.ids, b_ids if is_lossless else []
        lengths = [len(token) for token in encoded.tokens], [
            len(piece_bytes(token_id)) for token_id in b_ids
        ]
        boundaries, links = reference_alignment(*lengths)
        groups = [
            {"a": a_ids[i:k], "b": b_ids[j:m]}
            for (i, j), (k, m) in pairwise(boundaries)
        ]
        pairs = sorted(Counter((a_ids[i], b_ids[j]) for i, j in links).items())
        serialized_groups = (
            "|".join(",".join(map(str, ids)) for ids in group.values())
            for group in groups
        )
        counts = (len(a_ids), len(b_ids), len(groups), len(links))
        return {
            "doc_id": doc_id,
            **dict(zip(alignment.COUNT_COLUMNS, counts)),
            "groups": groups,
            "links": [{"a_at": i, "b_at": j} for i, j in links],
            "notation": ";".join(serialized_groups),
            "pairs": [{"a": i, "b": j, "n_links": n} for (i, j), n in pairs],
        }

    return lambda rows: [align(*row[:2]) for row in rows]


def reference_pair_counts(aligned):
    counts = Counter((pair["a"], pair["b"]) for row in aligned for pair in row["pairs"])
    max_counts = {a: n for (a, _), n in reversed(counts.most_common())}
    return {pair: (n, n == max_counts[pair[0]]) for pair, n in counts.items()}


def reference_report(aligned):
    counts = reference_pair_counts(aligned)
    for row in aligned:
        pair_stats = [
            (pair["n_links"], *counts[pair["a"], pair["b"]]) for pair in row["pairs"]
        ]
        yield {name: row[name] for name in ("doc_id", *alignment.COUNT_COLUMNS)} | {
            "n_best": sum(n * is_best for n, _, is_best in pair_stats),
            "count_sum": sum(n * n_documents for n, n_documents, _ in pair_stats),
            "groups_sha256": row["notation"] and sha256_hex(row["notation"]),
        }


def make_alignment_edge_case_rows():
    rng = random.Random(4)
    texts = [
        "".join(rng.choices(TEXT_FRAGMENTS, k=rng.randint(1, 12))) for _ in range(3000)
    ]
    texts += [" ", "a ", " a", "has a ▁ mark", "ab" * 20_000, " " * 100]
    return make_edge_case_rows() + [
        make_document(100 + n, text) for n, text in enumerate(texts)
    ]


@given(st.lists(st.tuples(st.booleans(), st.booleans())))
def test_aligns_arbitrary_byte_segmentations(boundary_flags):
    a_ends, b_ends = (
        np.flatnonzero(flags) + 1 for flags in zip(*boundary_flags, (True, True))
    )
    actual = alignment.align_end_offsets(a_ends, b_ends)
    boundaries, links = reference_alignment(
        np.diff(a_ends, prepend=0), np.diff(b_ends, prepend=0)
    )
    assert list(zip(actual.a_cuts, actual.b_cuts)) == boundaries
    assert list(zip(actual.a_linked, actual.b_linked)) == links


def test_per_word_alignment_matches_whole_text_alignment(spark, plain):
    rows = make_alignment_edge_case_rows()
    docs = add_conflicting_columns(documents(spark, rows))
    aligned_df = alignment.align_tokens(
        docs, queries.load_tokenizer_pair(), tuple(alignment.DETAIL_TYPES)
    )
    assert_same_rows(aligned_df, plain(rows))


@pytest.mark.parametrize("data", ["sample", "troublesome", "no tokens", "empty"])
def test_jobs_match_python_reference(spark, plain, small_data, tmp_path, data):
    sample = pq.read_table(f"{small_data}/documents.parquet").to_pylist()
    rows = {
        "sample": [tuple(row.values()) for row in sample],
        "troublesome": make_alignment_edge_case_rows(),
        "no tokens": [make_document(1, None), make_document(2, "")],
        "empty": [],
    }[data]
    pq.write_table(rows_to_arrow(rows), tmp_path / "documents.parquet")
    aligned = plain(rows)
    assert_same_rows(
        queries.token_alignment(spark, str(tmp_path)), reference_report(aligned)
    )
    mapping = queries.vocabulary_mapping(spark, str(tmp_path)).collect()
    assert {row[:2]: row[2:] for row in mapping} == reference_pair_counts(aligned)


def test_link_frequencies_match_reference_above_broadcast_limit(spark, plain):
    rows = [make_document(n, f"the same words and {n % 40}") for n in range(700)] + [
        make_document(0, None)
    ]
    docs = documents(no_broadcast_session(spark), rows)
    aligned_df = alignment.align_tokens(docs, queries.load_tokenizer_pair(), ("pairs",))
    expected = [dict(list(row.items())[:-1]) for row in reference_report(plain(rows))]
    assert_same_rows(
        alignment.add_link_frequencies(aligned_df, max_broadcast_pairs=0), expected
    )


def test_invalid_utf8_yields_no_tokens(spark):
    docs = spark.sql("SELECT 1 AS doc_id, string(x'6120ff') AS text")
    (row,) = collect_records(
        alignment.align_tokens(docs, queries.load_tokenizer_pair())
    )
    assert (row["n_a"], row["n_b"], row["groups"], row["links"]) == (0, 0, [], [])


def test_rejects_non_byte_level_tokenizer():
    with pytest.raises(ValueError, match="no byte-level tokenizer"):
        TokenizerPair(
            get_tokenizer_path("word_bpe_49k.json"),
            get_tokenizer_path("piece_bpe_32k.model"),
        )
