"""Tests for the text and sampling helpers shared by the operators."""

import numpy as np
import pyarrow as pa

from tests.llm.support import make_document, documents
from tests.support import collect_records
from tillsight.llm import text
from tillsight.llm.training import sample_training_data


def extract_words(*texts):
    block = text.TextBlock(pa.array(texts, pa.string()))
    return block.words(*block.characters())


def test_block_slices_cover_all_rows_in_order_with_bounded_size():
    sizes = [5, None, 90, 3, 3, 400, 0, 7, 7]
    blocks = list(text.iter_block_slices(pa.array(sizes), 20))
    assert [i for block in blocks for i in range(block.start, block.stop)] == list(
        range(len(sizes))
    )
    assert all(sum(size or 0 for size in sizes[block][1:]) <= 20 for block in blocks)


def test_word_hash_is_independent_of_position_and_case():
    words = extract_words("Über, ab", None, "ba über9", "ÜBER")
    assert words.owners.tolist() == [0, 0, 2, 2, 3]
    assert words.hashes[0] == words.hashes[4] == extract_words("über").hashes[0]
    assert len(np.unique(words.hashes)) == 4


def test_text_block_tolerates_invalid_utf8():
    # Deliberately invalid UTF-8.
    invalid_utf8 = pa.array([b"ab\xff\xfecd"]).view(pa.string())
    assert text.TextBlock(invalid_utf8).lengths.tolist() == [6]


def test_sample_is_bounded_balanced_and_independent_of_order_and_partitioning(spark):
    rows = [
        make_document(n, f"text {n}", "rare" if n % 50 == 0 else "common")
        for n in range(1000)
    ]
    rows += [
        *rows[:300],
        make_document(None, "no id"),
        make_document(5000, "no label", None),
    ]

    def collect_sample(docs):
        docs = docs.select("doc_id", "lang", "text")
        sampled = collect_records(
            sample_training_data(docs, docs.drop("text"), 60, balance="lang")
        )
        return sorted((row["doc_id"], row["lang"], row["text"]) for row in sampled)

    sampled = collect_sample(documents(spark, rows))
    assert len(set(sampled)) == len(sampled) == 60
    assert sum(lang == "rare" for _, lang, _ in sampled) == 20
    assert collect_sample(documents(spark, rows[::-1]).repartition(5)) == sampled
