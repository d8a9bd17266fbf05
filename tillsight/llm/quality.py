"""Score document quality with a factorisation machine (Rendle 2010) on words, structure and metadata."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillsight.llm.text import (
    KINDS,
    TextStream,
    Words,
    count_pairs,
    to_list_array,
    record,
    text_udf,
)
from tillsight.llm.training import collect_columns, sigmoid, sample_training_data

_FEATURES_SCHEMA = "statistics array<float>, buckets array<int>, amounts array<float>"
_N_STATISTICS = len(KINDS) + 7
_SHORT_WORD_LENGTH = 3
# Clip standardised statistics so that out-of-distribution texts stay in range.
_MAX_Z_SCORE = 4.0


@dataclass(frozen=True)
class QualitySettings:
    """Hyperparameters for a model fitted on at most ``sample_size`` labelled documents.

    Each document contributes at most one value per bucket, regardless of length. Word features are
    regularised more strongly than statistics and metadata, as there are enough of them to overfit.
    """

    sample_size: int = 8000
    word_buckets: int = 1 << 14
    metadata_buckets: int = 1 << 10
    rank: int = 8
    steps: int = 600
    batch_size: int = 64
    learning_rate: float = 0.1
    penalty: float = 0.002
    word_penalty: float = 0.01
    threshold: float = 0.7
    seed: int = 0


@dataclass(frozen=True)
class SparseRows:
    """A sparse feature matrix in row-major order. No row is empty."""

    lengths: np.ndarray
    features: np.ndarray
    values: np.ndarray

    def sums(self, terms: np.ndarray) -> np.ndarray:
        """Sum per-feature terms within each row."""
        return np.add.reduceat(terms, np.cumsum(self.lengths) - self.lengths)


@dataclass
class FactorisationMachine:
    """A linear model plus all pairwise interactions, each the dot product of two factor rows."""

    bias: np.ndarray
    weights: np.ndarray
    factors: np.ndarray

    def margins(self, rows: SparseRows) -> np.ndarray:
        """Return the log odds of each row, in time linear in its number of features."""
        return self._forward(rows)[0]

    def gradients(self, rows: SparseRows, targets: np.ndarray) -> list[np.ndarray]:
        """Return the mean log loss gradients with respect to the bias, weights and factors."""
        margins, terms, totals = self._forward(rows)
        errors = (sigmoid(margins) - targets) / len(targets)
        weight_grads = np.repeat(errors, rows.lengths) * rows.values
        factor_grads = (
            np.repeat(totals, rows.lengths, axis=0) - terms
        ).T * weight_grads
        sums = [
            np.bincount(rows.features, grads, len(self.weights))
            for grads in (weight_grads, *factor_grads)
        ]
        return [errors.sum(keepdims=True), sums[0], np.stack(sums[1:], axis=1)]

    def _forward(self, rows: SparseRows) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        terms = self.factors.take(rows.features, axis=0) * rows.values[:, None]
        totals = rows.sums(terms)
        # The sum over all pairs equals (square of the sum - sum of the squares) / 2.
        interactions = (
            (totals**2).sum(axis=1) - rows.sums(np.einsum("ij,ij->i", terms, terms))
        ) / 2
        linear = rows.sums(self.weights.take(rows.features) * rows.values)
        return self.bias + linear + interactions, terms, totals


@dataclass(frozen=True)
class QualityModel:
    """A fitted factorisation machine with each statistic's training mean and standard deviation."""

    machine: FactorisationMachine
    means: np.ndarray
    spreads: np.ndarray
    settings: QualitySettings

    def probabilities(self, features: pa.StructArray) -> np.ndarray:
        """Predict the probability that each document is high quality."""
        return sigmoid(self.machine.margins(self.inputs(features)))

    def inputs(self, features: pa.StructArray) -> SparseRows:
        """Assemble the model input: standardised statistics, then hashed words and metadata."""
        standardised = (_get_statistics_matrix(features) - self.means) / self.spreads
        dense = np.clip(standardised, -_MAX_Z_SCORE, _MAX_Z_SCORE) / 2
        lengths = features.field("buckets").value_lengths().to_numpy()
        offsets = np.repeat(np.cumsum(lengths) - lengths, _N_STATISTICS)
        buckets = (
            features.field("buckets").flatten().to_numpy().astype(np.intp)
            + _N_STATISTICS
        )
        return SparseRows(
            lengths + _N_STATISTICS,
            np.insert(
                buckets, offsets, np.tile(np.arange(_N_STATISTICS), len(features))
            ),
            np.insert(
                features.field("amounts").flatten().to_numpy(), offsets, dense.ravel()
            ),
        )


def fit_quality_model(
    docs: DataFrame,
    labels: DataFrame,
    metadata: Sequence[Column] = (),
    settings: QualitySettings = QualitySettings(),
) -> QualityModel:
    """Fit a model of ``labels.quality`` (1 is good) from ``text`` and categorical ``metadata``.

    Null and unmatched labels are ignored; duplicate ids count once, with their highest label.
    If there are no labels, the model scores every document 0.5.
    """
    inputs = docs.select(
        "doc_id", "text", _hash_metadata(metadata, settings).alias("metadata")
    )
    targets = labels.select(
        "doc_id", (F.col("quality") == 1).cast("double").alias("good")
    )
    sample = sample_training_data(inputs, targets, settings.sample_size)
    features_udf = text_udf(
        lambda *columns: _extract_features(*columns, settings), _FEATURES_SCHEMA
    )
    collected = collect_columns(
        sample, good=F.col("good"), features=features_udf(F.col("text"), "metadata")
    )
    return _fit_model(collected["features"], collected["good"].to_numpy(), settings)


def score_quality(
    docs: DataFrame, model: QualityModel, metadata: Sequence[Column] = ()
) -> DataFrame:
    """Return ``doc_id``, ``score`` (0 to 1) and ``predicted`` (1 at or above the threshold, else 0).

    Pass the same metadata the model was fitted with; null is its own category. Every row,
    including duplicates, is scored on its full text, and null text is treated as empty. Extra
    columns are ignored, and empty input gives no rows. Very long texts are processed in chunks.
    """

    def predict_proba(texts: pa.Array, hashed_metadata: pa.Array) -> pa.Array:
        return pa.array(
            model.probabilities(
                _extract_features(texts, hashed_metadata, model.settings)
            )
        )

    score = text_udf(predict_proba, "double")(
        F.col("text"), _hash_metadata(metadata, model.settings)
    )
    predicted = (F.col("score") >= model.settings.threshold).cast("int")
    return docs.select("doc_id", score.alias("score")).withColumn(
        "predicted", predicted
    )


def _hash_metadata(metadata: Sequence[Column], settings: QualitySettings) -> Column:
    hashes = (
        F.xxhash64(F.lit(i), value.cast("string")) for i, value in enumerate(metadata)
    )
    buckets = (F.pmod(value, F.lit(settings.metadata_buckets)) for value in hashes)
    return F.array(*buckets).cast("array<int>")


def _extract_features(
    texts: pa.Array, metadata: pa.ListArray, settings: QualitySettings
) -> pa.Array:
    """Return text statistics and bucket values: 1 for metadata, sqrt(term frequency) for words."""
    stream, n_texts = TextStream(texts), len(texts)
    metadata_rows = np.repeat(np.arange(n_texts), metadata.value_lengths().to_numpy())
    pair_counts = count_pairs(
        metadata_rows, metadata.flatten().to_numpy() + settings.word_buckets
    )
    kind_counts = np.zeros((n_texts, len(KINDS)))
    word_stats = np.zeros((4, n_texts))
    previous_word = None
    for chunk in stream:
        words = chunk.words
        kind_counts += stream.kind_counts(chunk)
        if len(words.owners):
            word_stats += _count_word_statistics(words, previous_word, n_texts)
            chunk_counts = count_pairs(
                words.owners, words.hashes % settings.word_buckets
            )
            pair_counts = _merge_pair_counts(pair_counts, chunk_counts)
            previous_word = (words.owners[-1], words.hashes[-1])
    row_indices, buckets, counts = pair_counts
    is_word = buckets < settings.word_buckets
    n_words = np.maximum(word_stats[0], 1)
    mean_word_length, short_word_ratio, repeat_ratio = word_stats[1:] / n_words
    term_freqs = counts / n_words[row_indices] * is_word
    statistics = np.column_stack(
        [
            np.sqrt(kind_counts / (stream.lengths + 1)[:, None]),
            np.log(n_words),
            n_words**-0.5,
            np.log1p(mean_word_length),
            short_word_ratio,
            np.sqrt(repeat_ratio),
            np.bincount(row_indices, is_word, n_texts) / n_words,
            np.sqrt(np.bincount(row_indices, term_freqs**2, n_texts)),
        ]
    )
    lengths = np.bincount(row_indices, minlength=n_texts)
    return record(
        statistics=to_list_array(
            statistics.astype(np.float32).ravel(), [_N_STATISTICS] * n_texts
        ),
        buckets=to_list_array(buckets.astype(np.int32), lengths),
        amounts=to_list_array(
            np.where(is_word, np.sqrt(term_freqs), 1).astype(np.float32), lengths
        ),
    )


def _count_word_statistics(
    words: Words, previous_word: tuple | None, n_texts: int
) -> np.ndarray:
    """Count each text's words, word code points, short words and consecutive repeated words.

    ``previous_word`` is the row index and hash of the last word before this chunk, if any.
    """
    word_lengths = words.ends - words.starts
    repeats_in_chunk = (words.hashes[1:] == words.hashes[:-1]) & (
        np.diff(words.owners) == 0
    )
    is_repeat = np.append(
        previous_word == (words.owners[0], words.hashes[0]), repeats_in_chunk
    )
    weights = (None, word_lengths, word_lengths <= _SHORT_WORD_LENGTH, is_repeat)
    return np.array([np.bincount(words.owners, weight, n_texts) for weight in weights])


def _merge_pair_counts(*pair_counts: tuple[np.ndarray, ...]) -> tuple[np.ndarray, ...]:
    """Sum several sets of counts by (row index, bucket), returning them sorted by that key."""
    row_indices, buckets, counts = map(np.concatenate, zip(*pair_counts))
    packed_keys = row_indices << 32 | buckets
    order = np.argsort(packed_keys, kind="stable")
    group_starts = np.flatnonzero(np.diff(packed_keys[order], prepend=-1))
    return (
        row_indices[order[group_starts]],
        buckets[order[group_starts]],
        np.add.reduceat(counts[order], group_starts),
    )


def _get_statistics_matrix(features: pa.StructArray) -> np.ndarray:
    return features.field("statistics").flatten().to_numpy().reshape(-1, _N_STATISTICS)


def _fit_model(
    features: pa.StructArray, targets: np.ndarray, settings: QualitySettings
) -> QualityModel:
    """Minimise the L2-regularised log loss with AdaGrad on random mini-batches."""
    n_features = _N_STATISTICS + settings.word_buckets + settings.metadata_buckets
    fm = FactorisationMachine(
        np.zeros(1), np.zeros(n_features), np.zeros((n_features, settings.rank))
    )
    if not len(targets):
        return QualityModel(
            fm, np.zeros(_N_STATISTICS), np.ones(_N_STATISTICS), settings
        )
    statistics = _get_statistics_matrix(features)
    model = QualityModel(
        fm, statistics.mean(axis=0), statistics.std(axis=0) + 0.02, settings
    )
    rng = np.random.default_rng(settings.seed)
    fm.bias += np.log((targets.sum() + 1) / ((1 - targets).sum() + 1))
    fm.factors += rng.normal(0, 0.02, fm.factors.shape)
    penalties = np.full(n_features, settings.penalty)
    penalties[_N_STATISTICS : _N_STATISTICS + settings.word_buckets] = (
        settings.word_penalty
    )
    parameters = [fm.bias, fm.weights, fm.factors]
    decays = [0.0, penalties, penalties[:, None]]
    accumulators = [np.full_like(parameter, 1e-3) for parameter in parameters]
    for _ in range(settings.steps):
        batch_indices = rng.integers(len(targets), size=settings.batch_size)
        gradients = fm.gradients(
            model.inputs(features.take(batch_indices)), targets[batch_indices]
        )
        for parameter, gradient, decay, accumulator in zip(
            parameters, gradients, decays, accumulators
        ):
            gradient += decay * parameter
            accumulator += gradient**2
            parameter -= settings.learning_rate * gradient / np.sqrt(accumulator)
    return model
