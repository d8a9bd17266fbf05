"""Tests for the factorisation machine against a brute-force reference and for held-out quality scores."""

import math
import random
import re
import zlib
from collections import Counter
from itertools import combinations, pairwise

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from tests.llm.support import (
    make_document,
    documents,
    frame,
    make_edge_case_rows,
    measure_peak_memory,
    generate_text,
    add_conflicting_columns,
)
from tests.support import collect_by_key, collect_records
from tillsight.llm import quality, queries

SETTINGS = quality.QualitySettings(word_buckets=256, steps=300)


@pytest.fixture
def machine_and_rows():
    rng = np.random.default_rng(1)
    machine = quality.FactorisationMachine(
        *(rng.normal(size=size) for size in (1, 9, (9, 3)))
    )
    features = np.array([0, 3, 4, 8, 2, 1, 3, 7])
    return machine, quality.SparseRows(
        np.array([4, 1, 3]), features, rng.normal(size=8)
    )


def test_margins_match_explicit_pairwise_interactions(machine_and_rows):
    machine, rows = machine_and_rows
    entries = iter(zip(rows.features, rows.values))
    for length, margin in zip(rows.lengths, machine.margins(rows), strict=True):
        row_entries = [next(entries) for _ in range(length)]
        linear = sum(machine.weights[i] * x for i, x in row_entries)
        pairs = combinations(row_entries, 2)
        interactions = sum(
            machine.factors[i] @ machine.factors[j] * x * y for (i, x), (j, y) in pairs
        )
        assert margin == pytest.approx(machine.bias[0] + linear + interactions)


def test_gradients_match_finite_differences(machine_and_rows):
    machine, rows = machine_and_rows
    targets = np.array([1.0, 0.0, 1.0])

    def compute_loss():
        return np.log1p(np.exp(-(2 * targets - 1) * machine.margins(rows))).mean()

    parameters = (machine.bias, machine.weights, machine.factors)
    for parameter, gradient in zip(parameters, machine.gradients(rows, targets)):
        for index in np.ndindex(parameter.shape):
            base_loss = compute_loss()
            parameter[index] += 1e-7
            assert (compute_loss() - base_loss) / 1e-7 == pytest.approx(
                gradient[index], abs=1e-4
            )


def reference_word_hash(word):
    value = 0
    for char in reversed(word):
        value = (value * 0x9E3779B97F4A7C15 + ord(char) + 1) % 2**64
    value = (value ^ value >> 32) * 0xD6E8FEB86659FD93 % 2**64
    return value ^ value >> 32


def reference_features(text, metadata):
    """Compute the statistics and hash bucket values of one text using regexes and counters."""
    char_classes = (
        "[ \t]",
        "\n",
        "[.!?]",
        "[,;-]",
        "[🎁#]",
        "[0-9]",
        "\u0301",
        "[a-zé]",
        "[A-Z]",
    )
    words = re.findall("[a-zé0-9\u0301]+", text.lower())
    n = max(len(words), 1)
    buckets = Counter(
        reference_word_hash(word) % SETTINGS.word_buckets for word in words
    )
    statistics = [
        *(
            math.sqrt(len(re.findall(pattern, "\n" + text)) / (len(text) + 1))
            for pattern in char_classes
        ),
        math.log(n),
        n**-0.5,
        math.log1p(sum(map(len, words)) / n),
        sum(len(word) <= 3 for word in words) / n,
        math.sqrt(sum(a == b for a, b in pairwise(words)) / n),
        len(buckets) / n,
        math.hypot(*buckets.values()) / n,
    ]
    bucket_values = {bucket: math.sqrt(count / n) for bucket, count in buckets.items()}
    return statistics, bucket_values | {
        SETTINGS.word_buckets + bucket: 1 for bucket in metadata
    }


@pytest.mark.parametrize("slice_chars", [1, 7, 200, 1 << 17])
def test_features_match_reference_for_any_slice_size(monkeypatch, slice_chars):
    monkeypatch.setattr("tillsight.llm.text.SLICE_CHARS", slice_chars)
    rng, fragments = random.Random(3), [
        *"aAbé7\u0301  \t\n.!,-🎁#",
        " kalo ",
        " KALO ",
        "x" * 30,
    ]
    texts = [
        None,
        "",
        "kalo",
        "kalo",
        *("".join(rng.choices(fragments, k=n)) for n in range(40)),
        "",
    ]
    metadata = [rng.choices(range(3), k=rng.randrange(3)) for _ in texts]
    actual = quality._extract_features(
        pa.array(texts), pa.array(metadata), SETTINGS
    ).to_pylist()
    for text, row_metadata, row in zip(texts, metadata, actual, strict=True):
        statistics, bucket_values = reference_features(text or "", row_metadata)
        assert row["statistics"] == pytest.approx(statistics)
        assert row["buckets"] == sorted(bucket_values)
        assert dict(zip(row["buckets"], row["amounts"])) == pytest.approx(bucket_values)


@pytest.mark.parametrize("unit", ["kalo mi ", "kalominu", "a b.c\nd "])
def test_feature_extraction_memory_is_bounded_for_long_text(unit):
    texts = pa.array([unit * 500_000])
    metadata = pa.array([[1]])
    assert (
        measure_peak_memory(
            lambda: quality._extract_features(texts, metadata, SETTINGS)
        )
        < 50e6
    )


def test_learns_nonlinear_interaction_between_words_and_metadata(spark):
    cases = [(word, source) for word in ("kalo", "minu") for source in ("x", None)] * 50
    docs = documents(
        spark, [make_document(n, w, source=s) for n, (w, s) in enumerate(cases)]
    )
    true_labels = {
        n: int((word == "kalo") == (source == "x"))
        for n, (word, source) in enumerate(cases)
    }
    labels = frame(spark, true_labels.items(), doc_id="int64", quality="int32")
    model = quality.fit_quality_model(docs, labels, [F.col("source")], SETTINGS)
    scored_df = quality.score_quality(docs, model, [F.col("source")])
    assert collect_by_key(scored_df, "doc_id", "predicted") == true_labels


def test_scores_stay_in_range_for_edge_case_rows_and_labels(spark):
    rng = random.Random(2)
    texts = [generate_text(rng, 40) if n % 2 else "BUY!! " * 30 for n in range(40)]
    trailing_spam_doc = make_document(500, texts[1] + " BUY!!" * 20_000)
    rows = [
        *make_edge_case_rows(),
        *(make_document(100 + n, text) for n, text in enumerate(texts)),
        trailing_spam_doc,
    ]
    label_rows = [(100 + n, n % 2) for n in range(40)] * 2 + [
        (0, 0),
        (1, None),
        (None, 1),
        (999, 1),
    ]
    docs = add_conflicting_columns(documents(spark, rows))
    labels = add_conflicting_columns(
        frame(spark, label_rows, doc_id="int64", quality="int32")
    )
    model = quality.fit_quality_model(docs, labels, settings=SETTINGS)
    actual = collect_records(quality.score_quality(docs, model))
    assert len(actual) == len(rows)
    assert all(0 <= row["score"] <= 1 for row in actual)
    assert all(row["predicted"] == (row["score"] >= 0.7) for row in actual)
    scores = collect_by_key(actual, "doc_id", "score")
    assert scores[0] == scores[1]
    assert scores[500] < 0.7 < scores[101]


def test_score_defaults_to_one_half_without_labels(spark):
    empty_df = documents(spark, [])
    model = quality.fit_quality_model(
        empty_df, frame(spark, [], doc_id="int64", quality="int32")
    )
    assert quality.score_quality(documents(spark, ["kalo"]), model).collect() == [
        (0, 0.5, 0)
    ]
    assert quality.score_quality(empty_df, model).isEmpty()


def test_job_is_accurate_on_held_out_labels(spark, medium_data, tmp_path):
    labels = pq.read_table(f"{medium_data}/labels.parquet")
    true_labels = collect_by_key(labels.to_pylist(), "doc_id", "quality")
    held_out_ids = {
        doc_id for doc_id in true_labels if zlib.crc32(str(doc_id).encode()) % 4 == 2
    }
    flipped_labels = [
        1 - label if doc_id in held_out_ids else label
        for doc_id, label in true_labels.items()
    ]
    pq.write_table(
        labels.set_column(1, "quality", [flipped_labels]), tmp_path / "labels.parquet"
    )
    (tmp_path / "documents.parquet").symlink_to(f"{medium_data}/documents.parquet")
    actual = collect_by_key(
        queries.quality_scores(spark, str(tmp_path)), "doc_id", "held_out", "predicted"
    )
    assert {doc_id for doc_id in true_labels if actual[doc_id][0]} == held_out_ids
    assert (
        np.mean([actual[doc_id][1] == true_labels[doc_id] for doc_id in held_out_ids])
        >= 0.97
    )
