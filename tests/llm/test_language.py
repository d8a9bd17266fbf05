"""Test language identification: held-out accuracy, calibration and edge cases."""

import random
import re
import zlib
from collections import Counter
from dataclasses import replace

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from tests.llm.support import (
    SYLLABLES,
    make_document,
    documents,
    make_edge_case_rows,
    measure_peak_memory,
    generate_text,
    add_conflicting_columns,
)
from tests.support import collect_by_key, collect_records
from tillsight.llm import language, queries
from tillsight.llm.text import TextBlock

SETTINGS = language.LanguageSettings(steps=300)


def make_labelled_documents(seed, n_docs, n_words=40):
    rng = random.Random(seed)
    langs = rng.choices(list(SYLLABLES), [8, 1, 1], k=n_docs)
    return [
        make_document(i, generate_text(rng, n_words, lang), lang)
        for i, lang in enumerate(langs)
    ]


@pytest.fixture(scope="module")
def model(spark):
    train_df = documents(
        spark,
        make_labelled_documents(1, 300)
        + make_edge_case_rows()[-2:]
        + [make_document(900, None)],
    )
    return language.fit_language_model(add_conflicting_columns(train_df), SETTINGS)


def collect_predictions(spark, model, rows):
    predictions_df = language.identify_languages(
        add_conflicting_columns(documents(spark, rows)), model
    )
    return [
        (row["lang_pred"], row["score"], row["rejected"])
        for row in collect_records(predictions_df)
    ]


def test_subwords_are_char_ngrams_of_padded_words():
    texts = ["Ab, aB c", "", "übermaß 42 x"]
    buckets, _ = language._hash_subwords(
        TextBlock(pa.array(texts)), replace(SETTINGS, bucket_bits=30)
    )
    padded = [
        f" {word} " for text in texts for word in re.findall(r"[^\W\d]+", text.lower())
    ]
    expected = [
        w[i : i + n] for w in padded for n in range(1, 5) for i in range(len(w) - n + 1)
    ]
    expected = [subword for subword in expected if subword != " "]
    counts = [
        np.unique(values, return_counts=True)[1]
        for values in (buckets[buckets > 0], expected)
    ]
    assert sorted(counts[0]) == sorted(counts[1])


def test_classifies_unseen_texts_correctly_without_rejection(spark, model):
    rows = make_labelled_documents(2, 200)
    predictions = collect_predictions(spark, model, rows)
    assert [lang for lang, _, _ in predictions] == [row[2] for row in rows]
    assert not any(rejected for _, _, rejected in predictions)


def test_single_word_scores_are_calibrated(spark, model):
    rows = make_labelled_documents(3, 2000, n_words=1)
    langs, scores, _ = zip(*collect_predictions(spark, model, rows))
    accuracy = np.mean([lang == row[2] for lang, row in zip(langs, rows)])
    assert np.mean(scores) == pytest.approx(accuracy, abs=0.05)


def test_rejects_unknown_script(spark, model):
    [(lang, score, rejected)] = collect_predictions(
        spark, model, ["это совсем другой язык, которого нет"]
    )
    assert lang in SYLLABLES and score < 0.65 and rejected


def test_prediction_uses_full_text(spark, model):
    rng = random.Random(4)
    text = f"{generate_text(rng, 5000, 'aa')} {generate_text(rng, 50_000, 'bb')}"
    assert collect_predictions(spark, model, [text])[0][0] == "bb"


def test_chunked_embedding_matches_unchunked(model, monkeypatch):
    rng = random.Random(5)
    mixed_text = " ".join(generate_text(rng, 20_000, lang) for lang in SYLLABLES)
    texts = pa.array(
        [
            "kalo",
            mixed_text,
            None,
            "1 " * 100_000 + "über",
            "2 " * 100_000,
            "ka" * 99_999,
        ]
    )
    chunked = model._embed(texts)
    monkeypatch.setattr("tillsight.llm.text.PART_CHARS", 1 << 30)
    for actual, expected in zip(chunked, model._embed(texts), strict=True):
        np.testing.assert_allclose(actual, expected, rtol=1e-9)


def test_prediction_is_scaled_softmax_of_mean_embedding(model):
    for text in ("kalo", "Über oi!", generate_text(random.Random(8), 30, "cc")):
        buckets = [
            bucket
            for bucket in language._hash_subwords(TextBlock([text]), SETTINGS)[0].flat
            if bucket
        ]
        mean_embedding = sum(model.embeddings[bucket] for bucket in buckets) / len(
            buckets
        )
        scale = model.sharpness * len(buckets) / (len(buckets) + model.half_length)
        exp_logits = np.exp(mean_embedding.astype(float) @ model.weights * scale)
        [prediction] = model._predict(pa.array([text])).to_pylist()
        assert prediction["lang_pred"] == model.languages[exp_logits.argmax()]
        assert prediction["score"] == pytest.approx(
            exp_logits.max() / exp_logits.sum(), rel=1e-4
        )


def test_training_uses_every_subword_of_sampled_text(spark):
    texts = {"aa": f"{'kalo ' * 30_011}ыюя {'kalo ' * 9000}", "bb": "über " * 9}
    rows = [
        make_document(n, text, lang) for n, (lang, text) in enumerate(texts.items())
    ]
    fitted_model = language.fit_language_model(documents(spark, rows), SETTINGS)
    buckets, _ = language._hash_subwords(TextBlock([texts["aa"]]), SETTINGS)
    [example] = map(
        language._TrainingExample.unpack,
        language._build_examples(pa.array([texts["aa"]]), SETTINGS),
    )
    assert dict(zip(example.buckets, example.counts)) == Counter(buckets[buckets > 0])
    assert set(example.excerpt) < set(example.buckets)
    assert fitted_model.embeddings[example.buckets].any(axis=1).all()


@pytest.mark.parametrize("filler", ["kalo mi ", "kalominu"])
def test_peak_memory_is_bounded_for_long_text(model, filler):
    texts = pa.array([filler * 1_000_000])
    assert measure_peak_memory(lambda: model._predict(texts)) < 8 * texts.nbytes
    assert (
        measure_peak_memory(lambda: language._build_examples(texts, SETTINGS))
        < 8 * texts.nbytes
    )


@pytest.mark.parametrize(("runs", "length"), [(4, 24), (16, 48), (40, 64)])
def test_training_excerpt_size_is_configurable(spark, runs, length):
    settings = replace(SETTINGS, excerpt_runs=runs, run_length=length)
    train_rows = make_labelled_documents(6, 100, n_words=300)
    test_rows = make_labelled_documents(7, 30)
    examples = language._build_examples(
        pa.array([row[1] for row in train_rows]), settings
    )
    assert {
        len(language._TrainingExample.unpack(packed).excerpt) for packed in examples
    } == {runs * length}
    fitted_model = language.fit_language_model(documents(spark, train_rows), settings)
    assert [
        lang for lang, *_ in collect_predictions(spark, fitted_model, test_rows)
    ] == [row[2] for row in test_rows]


def test_returns_prediction_for_every_edge_case_row(spark, model):
    rows = make_edge_case_rows()
    for row, (lang, score, rejected) in zip(
        rows, collect_predictions(spark, model, rows), strict=True
    ):
        if any(map(str.isalpha, row[1] or "")):
            assert lang in SYLLABLES and 0 < score <= 1
        else:
            assert (lang, score, rejected) == ("und", 0, True)


def test_untrained_model_rejects_only_texts_without_letters(spark):
    untrained_model = language.fit_language_model(documents(spark, []), SETTINGS)
    assert collect_predictions(spark, untrained_model, ["kalo", "12"]) == [
        ("und", 0, False),
        ("und", 0, True),
    ]
    assert collect_predictions(spark, untrained_model, []) == []


def test_job_is_accurate_on_held_out_documents_without_label_leakage(
    spark, medium_data, tmp_path
):
    table = pq.read_table(f"{medium_data}/documents.parquet")
    true_labels = collect_by_key(table.to_pylist(), "doc_id", "lang")
    held_out_ids = {
        doc_id for doc_id in true_labels if zlib.crc32(str(doc_id).encode()) % 5 == 0
    }
    masked_labels = [
        "leak" if doc_id in held_out_ids else lang
        for doc_id, lang in true_labels.items()
    ]
    pq.write_table(
        table.set_column(2, "lang", [masked_labels]), tmp_path / "documents.parquet"
    )
    predictions = collect_records(queries.language_id(spark, str(tmp_path)))
    assert {row["doc_id"] for row in predictions if row["held_out"]} == held_out_ids
    assert all(row["lang_pred"] != "leak" for row in predictions)
    is_correct = [
        row["lang_pred"] == true_labels[row["doc_id"]]
        for row in predictions
        if row["held_out"]
    ]
    assert np.mean(is_correct) >= 0.98
