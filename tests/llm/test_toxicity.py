"""Tests for the toxicity classifier chain on held-out documents. All abusive texts are synthetic."""

import math
import random
from collections import Counter
from functools import partial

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
from tillsight.llm import queries, toxicity
from tillsight.llm.training import sigmoid

KEYWORD_BY_CATEGORY = {
    "insult": "idiot",
    "contempt": "worthless",
    "uncued": "grrzk",
    "clean": "kalo",
}
SCORE_COLUMNS = ("p_insult", "p_contempt", "score")


def make_labelled_texts(seed, size):
    rng = random.Random(seed)
    categories = rng.choices(list(KEYWORD_BY_CATEGORY), [1, 1, 1, 9], k=size)
    return [
        (
            category,
            f"{generate_text(rng, 60)} {KEYWORD_BY_CATEGORY[category]}, {KEYWORD_BY_CATEGORY[category].upper()}!",
        )
        for category in categories
    ]


def fit_locally(texts, targets, n_kinds=0):
    settings = toxicity.ToxicitySettings()
    folds = np.arange(len(texts)) % 5
    count_hits = partial(toxicity._count_vocabulary_hits, texts, settings=settings)
    return toxicity._fit_chain(
        toxicity._build_word_sets(texts), count_hits, targets, folds, settings, n_kinds
    )


@pytest.fixture(scope="module")
def chain(spark):
    training_data = make_labelled_texts(1, 400)
    docs = documents(
        spark, [text for _, text in training_data] + [make_document(900, None)]
    )
    label_rows = [
        (n, int(category != "clean")) for n, (category, _) in enumerate(training_data)
    ]
    edge_case_labels = [*label_rows[:9], (900, 0), (901, 1), (None, 1), (3, None)]
    labels = frame(spark, label_rows + edge_case_labels, doc_id="int64", toxic="int32")
    categories = {
        category: F.col("text").contains(KEYWORD_BY_CATEGORY[category])
        for category in ("insult", "contempt")
    }
    categories["toxic"] = F.col("toxic") == 1
    return toxicity.fit_toxicity_chain(
        add_conflicting_columns(docs), add_conflicting_columns(labels), categories
    )


def test_detects_each_category_in_unseen_texts(spark, chain):
    unseen = make_labelled_texts(2, 200)
    actual = collect_records(
        toxicity.score_toxicity(documents(spark, [text for _, text in unseen]), chain)
    )
    for (category, _), row in zip(unseen, actual, strict=True):
        expected = [category == "insult", category == "contempt", category != "clean"]
        assert [row[name] > 0.5 for name in SCORE_COLUMNS] == expected
        assert row["toxic"] == expected[-1]


def test_final_classifier_uses_earlier_category_probabilities(chain):
    assert [len(link.dense_weights) for link in chain.links] == [1, 2, 3]
    assert (chain.links[-1].dense_weights[1:] > 1).all()


def test_later_classifiers_train_on_out_of_fold_probabilities(monkeypatch):
    """A word that predicts the first category in only one fold is unseen by that fold's model."""
    folds = np.arange(200) % 5
    positive_mask = (folds == 0) & (np.arange(200) < 100)
    texts = pa.array(
        ["grrzk mi" if is_positive else "kalo mi" for is_positive in positive_mask]
    )
    dense_inputs = []
    original_fit_link = toxicity._fit_link

    def spy_fit_link(examples, *args):
        dense_inputs.append(examples.dense)
        return original_fit_link(examples, *args)

    monkeypatch.setattr(toxicity, "_fit_link", spy_fit_link)
    model = fit_locally(texts, {"a": positive_mask, "b": positive_mask})
    assert model.probabilities(texts)[positive_mask, 0].min() > 0.9
    assert dense_inputs[-1][positive_mask, -1].max() < 0.1


def test_classifier_minimises_log_loss_for_varying_feature_values():
    rng = np.random.default_rng(0)
    feature_values = rng.uniform(0.1, 3, 4000)
    target = rng.random(4000) < sigmoid(2 * feature_values - 3)
    rows = np.arange(4000)
    examples = toxicity.PassageFeatures(
        rows, np.zeros(4000, int), feature_values, rows, np.ones((4000, 1))
    )
    settings = toxicity.ToxicitySettings(steps=1000)
    link = toxicity._fit_link(
        examples, target, np.ones(4000, bool), np.ones(1), settings
    )
    assert [*link.word_weights, *link.dense_weights] == pytest.approx([2, -3], abs=0.2)


def test_flags_trailing_abuse_but_not_edge_case_rows(spark, chain):
    trailing_abuse_doc = make_document(
        77, generate_text(random.Random(3), 20_000) + " idiot" * 2
    )
    rows = [*make_edge_case_rows(), trailing_abuse_doc]
    actual = collect_records(
        toxicity.score_toxicity(add_conflicting_columns(documents(spark, rows)), chain)
    )
    assert [row["toxic"] for row in actual] == [
        row is trailing_abuse_doc for row in rows
    ]
    assert all(0 <= row[name] <= 1 for row in actual for name in SCORE_COLUMNS)


def test_learns_latent_categories_from_binary_labels():
    categories, texts = zip(*make_labelled_texts(4, 600))
    model = fit_locally(
        pa.array(texts), {"toxic": np.array(categories) != "clean"}, n_kinds=3
    )
    assert model.categories == ("kind_1", "kind_2", "kind_3", "toxic")
    predictions = (
        model.probabilities(
            pa.array([f"{word} mi {word}" for word in KEYWORD_BY_CATEGORY.values()])
        )
        > 0.5
    )
    assert sorted(predictions.tolist()) == [
        [0, 0, 0, 0],
        [0, 0, 1, 1],
        [0, 1, 0, 1],
        [1, 0, 0, 1],
    ]


def test_scores_match_reference_chain_over_all_passages(chain, monkeypatch):
    def reference_probabilities(words):
        probabilities = [1.0]
        passages = [
            Counter(words[max(start, 0) : start + 300])
            for start in range(-150, len(words), 150)
        ]
        for link in chain.links:
            weights = dict(zip(chain.vocabulary, link.word_weights))
            passage_scores = (
                sum(
                    weights.get(hashes[word], 0) * n**0.5 for word, n in passage.items()
                )
                for passage in passages
                if any(hashes[word] in weights for word in passage)
            )
            margin = max(passage_scores, default=0) + np.dot(
                probabilities, link.dense_weights
            )
            probabilities.append(1 / (1 + math.exp(-margin)))
        return probabilities[1:]

    rng = random.Random(5)
    keywords = list(KEYWORD_BY_CATEGORY.values())
    hashes = dict(zip(keywords, toxicity._hash_words(pa.array(keywords))[1]))
    texts = [
        rng.choices(keywords, [1, 1, 1, 600], k=size) for size in range(0, 3000, 100)
    ]
    monkeypatch.setattr("tillsight.llm.text.PART_CHARS", 999)
    actual = chain.probabilities(pa.array(map(" ".join, texts)))
    np.testing.assert_allclose(
        actual, [reference_probabilities(words) for words in texts], atol=1e-12
    )


@pytest.mark.parametrize("filler", ["kalo mi ", "kalomi.,"])
def test_clean_padding_leaves_scores_unchanged_and_memory_bounded(chain, filler):
    short, padded = (pa.array([f"idiot kalo idiot {filler * n}"]) for n in (0, 500_000))
    assert chain.probabilities(padded).tolist() == chain.probabilities(short).tolist()
    assert measure_peak_memory(lambda: chain.probabilities(padded)) < 50e6


def test_flags_nothing_without_labels(spark):
    empty_df = documents(spark, [])
    labels = frame(spark, [], doc_id="int64", toxic="int32")
    untrained_chain = toxicity.fit_toxicity_chain(
        empty_df, labels, {"toxic": F.col("toxic") == 1}
    )
    assert (
        not toxicity.score_toxicity(documents(spark, ["idiot"]), untrained_chain)
        .first()
        .toxic
    )
    assert toxicity.score_toxicity(empty_df, untrained_chain).isEmpty()


def test_job_has_high_recall_and_low_false_positive_rate_on_held_out_documents(
    spark, large_data
):
    true_labels = collect_by_key(
        pq.read_table(f"{large_data}/labels.parquet").to_pylist(), "doc_id", "toxic"
    )
    predictions = collect_by_key(
        queries.toxicity_scores(spark, large_data).filter("held_out"), "doc_id", "toxic"
    )
    flag_rates = [
        np.mean([predictions[n] for n in predictions if true_labels.get(n) == label])
        for label in (0, 1)
    ]
    assert flag_rates[0] <= 0.01 and flag_rates[1] >= 0.85
