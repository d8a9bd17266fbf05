"""Multi-label toxicity classification with a chain of linear classifiers (Read et al. 2011).

Each classifier scores every passage of a document by its words and takes the maximum, so
surrounding clean text cannot mask abuse. It also uses the probabilities of the preceding categories
as features. During training these are out-of-fold predictions, so their weights reflect how well
they generalize to unseen text.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillsight.llm.text import (
    count_pairs,
    iter_text_chunks,
    to_list_array,
    record,
    text_udf,
)
from tillsight.llm.training import collect_columns, sigmoid, sample_training_data
from tillsight.sources.storage import materialize, release_materialized

_HITS_SCHEMA = "passages array<int>, words array<int>, counts array<int>"
# Longer words may be truncated, and so hashed as a different word, at a chunk boundary.
_MAX_WORD_LENGTH = 256
_KMEANS_ITERATIONS = 10


@dataclass(frozen=True)
class ToxicitySettings:
    """Hyperparameters for the toxicity classifier chain.

    The chain is fitted on the distinct words of at most ``sample_size`` labelled documents. Each
    classifier selects the ``max_words`` words most associated with its category. A word is eligible
    if its likelihood-ratio statistic is at least ``min_evidence`` and it closes at least
    ``min_gain`` of the gap between the category's base rate and 1. Passages are sliding windows of
    ``passage_words`` words with 50% overlap.
    """

    sample_size: int = 12_000
    folds: int = 5
    max_words: int = 2000
    min_evidence: float = 12.0
    min_gain: float = 0.4
    steps: int = 100
    learning_rate: float = 6.0
    penalty: float = 0.001
    threshold: float = 0.5
    passage_words: int = 300


@dataclass(frozen=True)
class PassageFeatures:
    """Sparse bag-of-words features per passage, plus a dense feature matrix with one row per
    document. ``owns`` maps each passage to its document row.
    """

    passages: np.ndarray
    words: np.ndarray
    amounts: np.ndarray
    owns: np.ndarray
    dense: np.ndarray

    def extended(self, probabilities: np.ndarray) -> PassageFeatures:
        """Return a copy with ``probabilities`` added as a dense feature for the next classifier."""
        return replace(self, dense=np.column_stack([self.dense, probabilities]))


@dataclass(frozen=True)
class CategoryClassifier:
    """Logistic regression on dense features and the top-scoring passage with a vocabulary word."""

    word_weights: np.ndarray
    dense_weights: np.ndarray

    def judge(self, examples: PassageFeatures) -> tuple[np.ndarray, np.ndarray]:
        """Return each row's category probability and each passage's max-pooling weight."""
        terms = self.word_weights[examples.words] * examples.amounts
        passage_scores = np.bincount(examples.passages, terms, len(examples.owns))
        max_scores = np.zeros(len(examples.dense))
        max_scores[examples.owns] = -np.inf
        np.maximum.at(max_scores, examples.owns, passage_scores)
        is_max = passage_scores == max_scores[examples.owns]
        pool_weights = is_max / np.bincount(examples.owns, is_max)[examples.owns]
        return (
            sigmoid(max_scores + (examples.dense * self.dense_weights).sum(axis=1)),
            pool_weights,
        )


@dataclass(frozen=True)
class ToxicityChain:
    """A fitted chain with one classifier per category and a shared vocabulary of word hashes."""

    categories: tuple[str, ...]
    vocabulary: np.ndarray
    links: tuple[CategoryClassifier, ...]
    settings: ToxicitySettings

    def probabilities(self, texts: pa.Array) -> np.ndarray:
        """Return probabilities with one row per document and one column per category, in order."""
        examples = _build_passage_features(
            _count_vocabulary_hits(texts, self.vocabulary, self.settings)
        )
        for classifier in self.links:
            examples = examples.extended(classifier.judge(examples)[0])
        return examples.dense[:, -len(self.links) :]


def fit_toxicity_chain(
    docs: DataFrame,
    labels: DataFrame,
    categories: Mapping[str, Column],
    label_columns: Sequence[str] = ("toxic",),
    settings: ToxicitySettings = ToxicitySettings(),
    n_kinds: int = 0,
) -> ToxicityChain:
    """Fit one classifier per category, in order. The last category is the overall toxicity label.

    Each category is a predicate on ``text`` and ``label_columns``; null counts as false. If only
    the overall label is available, toxic documents can be clustered by their keywords into
    ``n_kinds`` clusters, which are prepended to the chain as ``kind_1`` and so on. Label rows with
    a null or no matching document are ignored, and duplicate IDs are deduplicated, keeping the
    highest labels. Identical texts share a fold. With no labels, nothing is classified as toxic.
    """
    texts = docs.select("doc_id", "text")
    labels = labels.select("doc_id", *label_columns)
    sample = materialize(sample_training_data(texts, labels, settings.sample_size))
    collected = collect_columns(
        sample,
        words=text_udf(_build_word_sets, "array<int>")(F.col("text")),
        fold=F.pmod(F.xxhash64("text"), F.lit(settings.folds)),
        marks=F.array(
            *(F.coalesce(predicate, F.lit(False)) for predicate in categories.values())
        ),
    )

    def collect_hits(vocabulary: np.ndarray) -> pa.StructArray:
        hits_udf = text_udf(
            lambda texts: _count_vocabulary_hits(texts, vocabulary, settings),
            _HITS_SCHEMA,
        )
        return collect_columns(sample, hits=hits_udf(F.col("text")))["hits"]

    label_matrix = (
        collected["marks"]
        .flatten()
        .to_numpy(zero_copy_only=False)
        .reshape(-1, len(categories))
    )
    targets = dict(zip(categories, label_matrix.T))
    folds = collected["fold"].to_numpy()
    chain = _fit_chain(
        collected["words"], collect_hits, targets, folds, settings, n_kinds
    )
    release_materialized(sample)
    return chain


def score_toxicity(docs: DataFrame, chain: ToxicityChain) -> DataFrame:
    """Return ``doc_id``, ``toxic``, ``score`` and a ``p_<name>`` column per preceding category.

    A document is toxic if its score exceeds the threshold. Every row, including duplicates, is
    scored on its full text, and null text is treated as empty. Only ``doc_id`` and ``text`` are
    read. Empty input returns no rows.
    """

    def predict_probabilities(texts: pa.Array) -> pa.Array:
        probs = chain.probabilities(texts)
        return to_list_array(probs.ravel(), [len(chain.links)] * len(texts))

    probs = text_udf(predict_probabilities, "array<double>")(F.col("text"))
    *category_probs, score = (F.col("chances")[i] for i in range(len(chain.links)))
    return docs.select("doc_id", probs.alias("chances")).select(
        "doc_id",
        (score > chain.settings.threshold).alias("toxic"),
        score.alias("score"),
        *(
            prob.alias(f"p_{name}")
            for name, prob in zip(chain.categories, category_probs)
        ),
    )


def _hash_words(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the row index and hash of every word, in reading order."""
    row_indices, hashes = [], []
    for rows, _, block, core_mask in iter_text_chunks(texts, _MAX_WORD_LENGTH):
        words = block.words(*block.characters())
        row_indices.append(rows[words.owners[core_mask[words.starts]]].astype(np.int32))
        hashes.append((words.hashes[core_mask[words.starts]] >> 33).astype(np.int32))
    return np.concatenate(row_indices), np.concatenate(hashes)


def _build_word_sets(texts: pa.Array) -> pa.ListArray:
    row_indices, hashes, _ = count_pairs(*_hash_words(texts))
    return to_list_array(
        hashes.astype(np.int32), np.bincount(row_indices, minlength=len(texts))
    )


def _count_vocabulary_hits(
    texts: pa.Array, vocabulary: np.ndarray, settings: ToxicitySettings
) -> pa.StructArray:
    """Count the occurrences of each vocabulary word in each passage of each text."""
    row_indices, hashes = _hash_words(texts)
    vocab_indices = pc.index_in(hashes, pa.array(vocabulary, pa.int32()))
    hit_positions = np.flatnonzero(
        vocab_indices.is_valid().to_numpy(zero_copy_only=False)
    )
    rows = row_indices[hit_positions]
    words = vocab_indices.drop_null().to_numpy()
    first_passage = (
        (hit_positions - np.searchsorted(row_indices, rows))
        * 2
        // settings.passage_words
    )
    hits = np.hstack(
        [[rows, first_passage, words], [rows, first_passage + 1, words]]
    ).astype(np.int32)
    (rows, passages, words), counts = np.unique(hits, axis=1, return_counts=True)
    lengths = np.bincount(rows, minlength=len(texts))
    columns = {"passages": passages, "words": words, "counts": counts}
    return record(
        **{
            name: to_list_array(values.astype(np.int32), lengths)
            for name, values in columns.items()
        }
    )


def _build_passage_features(hits: pa.StructArray) -> PassageFeatures:
    """Build passage features with square-root term frequency weighting."""
    passages, words, counts = (field.flatten().to_numpy() for field in hits.flatten())
    rows = np.repeat(
        np.arange(len(hits)), hits.field("words").value_lengths().to_numpy()
    )
    passage_keys, passage_ids = np.unique(rows << 32 | passages, return_inverse=True)
    return PassageFeatures(
        passage_ids, words, np.sqrt(counts), passage_keys >> 32, np.ones((len(hits), 1))
    )


def _fit_chain(
    word_sets: pa.ListArray,
    collect_hits: Callable[[np.ndarray], pa.StructArray],
    targets: Mapping[str, np.ndarray],
    folds: np.ndarray,
    settings: ToxicitySettings,
    n_kinds: int = 0,
) -> ToxicityChain:
    positive_word_sets = word_sets.filter(np.any(list(targets.values()), axis=0))
    vocabulary, counts = np.unique(
        positive_word_sets.flatten().to_numpy(), return_counts=True
    )
    vocabulary = vocabulary[counts > 1]

    def count_doc_freqs(mask: np.ndarray) -> np.ndarray:
        indices = pc.index_in(
            word_sets.filter(mask).flatten(), pa.array(vocabulary, pa.int32())
        )
        return np.bincount(indices.drop_null().to_numpy(), minlength=len(vocabulary))

    def count_training_doc_freqs(mask: np.ndarray) -> np.ndarray:
        fold_freqs = np.array(
            [count_doc_freqs(mask & (folds == i)) for i in range(settings.folds + 1)]
        )
        return fold_freqs.sum(axis=0) - fold_freqs

    # The extra last fold is empty, so holding it out trains the final classifier on all rows.
    train_masks = [folds != i for i in range(settings.folds + 1)]
    total_doc_freqs = count_training_doc_freqs(train_masks[-1])

    def compute_fold_strengths(target: np.ndarray) -> list[np.ndarray]:
        fold_stats = zip(train_masks, count_training_doc_freqs(target), total_doc_freqs)
        return [
            _compute_word_strengths(hits, totals, target[mask], settings)
            for mask, hits, totals in fold_stats
        ]

    *_, is_toxic = targets.values()
    cluster_ids = _cluster_toxic_rows(
        word_sets,
        is_toxic,
        vocabulary[compute_fold_strengths(is_toxic)[-1] > 0],
        n_kinds,
    )
    targets = {f"kind_{k + 1}": cluster_ids == k for k in range(n_kinds)} | dict(
        targets
    )
    strengths = np.array(
        [compute_fold_strengths(target) for target in targets.values()]
    )
    is_selected = strengths.any(axis=(0, 1))
    examples, classifiers = (
        _build_passage_features(collect_hits(vocabulary[is_selected])),
        [],
    )
    for target, fold_strengths in zip(targets.values(), strengths[:, :, is_selected]):
        fold_models = [
            _fit_link(examples, target, *fold, settings)
            for fold in zip(train_masks, fold_strengths)
        ]
        probs = np.array([model.judge(examples)[0] for model in fold_models])
        examples = examples.extended(probs[folds, np.arange(len(folds))])
        classifiers.append(fold_models[-1])
    return ToxicityChain(
        tuple(targets), vocabulary[is_selected], tuple(classifiers), settings
    )


def _cluster_toxic_rows(
    word_sets: pa.ListArray, toxic: np.ndarray, keywords: np.ndarray, n_kinds: int
) -> np.ndarray:
    """Cluster toxic rows by their keywords with spherical k-means; all other rows get -1.

    Uses farthest-first initialization: each new centroid is the row least similar to earlier ones.
    """
    matches = pc.index_in(word_sets.flatten(), pa.array(keywords, pa.int32()))
    keyword_indices = matches.fill_null(-1).to_numpy()
    rows = np.repeat(
        np.arange(len(toxic), dtype=np.int32), word_sets.value_lengths().to_numpy()
    )
    mask = toxic[rows] & (keyword_indices >= 0)
    (members, rows), words = (
        np.unique(rows[mask], return_inverse=True),
        keyword_indices[mask],
    )
    cluster_ids = np.full(len(toxic), -1)
    weights = np.bincount(rows)[rows] ** -0.5
    if not n_kinds or not len(members):
        return cluster_ids

    def cosine_similarity(in_cluster: np.ndarray) -> np.ndarray:
        centroid = np.bincount(words, weights * in_cluster[rows])
        return np.bincount(rows, weights * centroid[words]) / max(
            np.linalg.norm(centroid), 1e-9
        )

    scores = [cosine_similarity(np.arange(len(members)) == np.bincount(rows).argmax())]
    while len(scores) < n_kinds:
        scores.append(
            cosine_similarity(
                np.arange(len(members)) == np.max(scores, axis=0).argmin()
            )
        )
    for _ in range(_KMEANS_ITERATIONS):
        cluster_ids[members] = np.argmax(scores, axis=0)
        scores = [cosine_similarity(cluster_ids[members] == k) for k in range(n_kinds)]
    return cluster_ids


def _compute_word_strengths(
    hits: np.ndarray, totals: np.ndarray, target: np.ndarray, settings: ToxicitySettings
) -> np.ndarray:
    """Return each word's normalized gain over the category's base rate, or 0 if not significant."""
    base_rate = (target.sum() + 1) / (len(target) + 2)
    misses = totals - hits
    g_statistic = 2 * sum(
        observed * np.log(np.maximum(observed, 1) / np.maximum(totals * rate, 1e-9))
        for observed, rate in ((hits, base_rate), (misses, 1 - base_rate))
    )
    gains = ((hits + 2 * base_rate) / (totals + 2) - base_rate) / (1 - base_rate)
    g_statistic[gains < settings.min_gain] = 0
    top_words = np.argsort(-g_statistic, kind="stable")[: settings.max_words]
    strengths = np.zeros(len(hits), np.float32)
    strengths[top_words] = gains[top_words] * (
        g_statistic[top_words] >= settings.min_evidence
    )
    return strengths


def _fit_link(
    examples: PassageFeatures,
    target: np.ndarray,
    training: np.ndarray,
    strengths: np.ndarray,
    settings: ToxicitySettings,
) -> CategoryClassifier:
    """Fit one classifier on the training rows with AdaGrad, regularizing weaker words more."""
    n_words = len(strengths)
    scales = np.append(strengths**2, np.ones(examples.dense.shape[1]))
    params = np.zeros(len(scales))
    squared_grad_sum = np.full(len(scales), 1e-6)
    for _ in range(settings.steps):
        probs, pool_weights = CategoryClassifier(
            *np.split(params * scales, [n_words])
        ).judge(examples)
        errors = (probs - target) * training
        term_errors = (errors[examples.owns] * pool_weights)[examples.passages]
        word_grad = np.bincount(examples.words, term_errors * examples.amounts, n_words)
        grad = (
            np.append(word_grad, errors @ examples.dense) * scales
            + settings.penalty * params
        )
        squared_grad_sum += grad**2
        params -= settings.learning_rate * grad / np.sqrt(squared_grad_sum)
    return CategoryClassifier(*np.split(params * scales, [n_words]))
