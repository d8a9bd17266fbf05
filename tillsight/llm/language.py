"""Language identification from averaged subword embeddings (Joulin et al. 2017)."""

from __future__ import annotations

import zlib
from dataclasses import dataclass
from itertools import product
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillsight.llm.text import (
    LOWER,
    MARK,
    TextBlock,
    iter_text_chunks,
    record,
    text_udf,
)
from tillsight.llm.training import collect_columns, sample_training_data

UNDETERMINED = "und"

_PREDICTION_SCHEMA = "lang_pred string, score double, rejected boolean"
_HASH_MULTIPLIER = 0x9E3779B1
# Lengths range from a word to a few sentences, so the model also learns to classify short texts.
_EXAMPLE_LENGTHS = (12, 24, 48, 96, 192)
_CALIBRATION_INTERVAL = 5


@dataclass(frozen=True)
class LanguageSettings:
    """Hyperparameters for training and applying the language classifier.

    The model is fitted on at most ``sample_size`` documents, balanced across languages. Training
    and calibration use every subword of these documents. To improve accuracy on short texts, each
    document also supplies short examples, drawn from ``excerpt_runs`` evenly spaced spans of
    ``run_length`` subwords.
    """

    sample_size: int = 4000
    longest_subword: int = 4
    bucket_bits: int = 17
    dimensions: int = 16
    steps: int = 1500
    batch_size: int = 32
    learning_rate: float = 1.0
    min_confidence: float = 0.65
    seed: int = 0
    excerpt_runs: int = 16
    run_length: int = 48

    @property
    def excerpt_size(self) -> int:
        """Maximum number of subwords in a sampled document's excerpt."""
        return self.excerpt_runs * self.run_length


@dataclass(frozen=True)
class LanguageModel:
    """A linear classifier over hash bucket embeddings, with a calibrated softmax.

    Logits are scaled by ``sharpness * n / (n + half_length)`` for a text of n subwords, since the
    average of a few subwords is much weaker evidence than that of many.
    """

    languages: tuple[str, ...]
    embeddings: np.ndarray
    weights: np.ndarray
    sharpness: float
    half_length: float
    settings: LanguageSettings

    def predict(self, text: Column) -> Column:
        """Return a struct of ``lang_pred``, its calibrated probability ``score``, and ``rejected``.

        A text is rejected if its score is below ``min_confidence``. Null texts and texts without
        letters are rejected as ``und`` with score 0. Ties go to the language that sorts first. A
        model fitted on no data labels all other texts ``und`` too, but does not reject them.
        """
        return text_udf(self._predict, _PREDICTION_SCHEMA)(text)

    def _predict(self, texts: pa.Array) -> pa.Array:
        sums, counts, has_letter = self._embed(texts)
        if not self.languages:
            labels = pa.array([UNDETERMINED] * len(texts), pa.string())
            return record(
                lang_pred=labels, score=np.zeros(len(texts)), rejected=~has_letter
            )
        logits = np.einsum("td,dl->tl", sums / np.maximum(counts, 1), self.weights)
        probs = _softmax(logits * self.sharpness * counts / (counts + self.half_length))
        labels = np.where(
            has_letter, np.take(self.languages, probs.argmax(axis=1)), UNDETERMINED
        )
        scores = probs.max(axis=1) * has_letter
        rejected = ~has_letter | (scores < self.settings.min_confidence)
        return record(
            lang_pred=pa.array(labels, pa.string()), score=scores, rejected=rejected
        )

    def _embed(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return each text's embedding sum, its subword count, and whether it contains a letter."""
        sums = np.zeros((len(texts), self.embeddings.shape[1]))
        counts = np.zeros((len(texts), 1))
        has_letter = np.zeros(len(texts), bool)
        for rows, _, block, chunk_mask in iter_text_chunks(
            texts, self.settings.longest_subword
        ):
            buckets, chunk_has_letter = _hash_subwords(block, self.settings)
            buckets *= chunk_mask
            has_letter[rows[chunk_has_letter]] = True
            np.add.at(
                counts[:, 0],
                rows,
                block.totals((buckets > 0).sum(axis=0, dtype=np.uint8)),
            )
            if self.languages:
                embedded = sum(self.embeddings.take(row, axis=0) for row in buckets)
                np.add.at(sums, rows, block.totals(embedded))
        return sums, counts, has_letter


def fit_language_model(
    docs: DataFrame, settings: LanguageSettings = LanguageSettings()
) -> LanguageModel:
    """Fit a model that predicts ``lang`` from ``text``, using a bounded sample of the documents.

    A fifth of the sample is held out to calibrate the scores. Rows without an id, a language or
    any letters are ignored, and duplicate ids count once. The model does not depend on row order
    or partitioning.
    """
    labelled_df = docs.select("doc_id", F.col("lang").cast("string"), "text")
    sample_df = sample_training_data(
        labelled_df, labelled_df.drop("text"), settings.sample_size, balance="lang"
    )
    examples_udf = text_udf(lambda texts: _build_examples(texts, settings), "binary")
    collected = collect_columns(
        sample_df, lang=F.col("lang"), examples=examples_udf(F.col("text"))
    )
    model = _fit_model(collected.pop("examples"), collected.pop("lang"), settings)
    pa.default_memory_pool().release_unused()
    return model


def identify_languages(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Return ``doc_id`` and the fields of :meth:`LanguageModel.predict` for every row.

    Duplicate rows are preserved. Texts of any length are processed in full, chunk by chunk, and
    extra columns are not read. Empty input gives an empty result. No shuffle is required.
    """
    predictions_df = docs.select(
        "doc_id", model.predict(F.col("text")).alias("prediction")
    )
    return predictions_df.select("doc_id", "prediction.*")


def _hash_subwords(
    block: TextBlock, settings: LanguageSettings
) -> tuple[np.ndarray, np.ndarray]:
    """Return the hash bucket per subword length and position, and which texts contain a letter.

    A subword lies within one word and may include its boundaries. Bucket 0 means no subword.
    """
    char_classes, lowered = block.characters()
    n_chars = len(char_classes)
    padding = (0, settings.longest_subword)
    in_word = np.pad(char_classes >= MARK, padding)
    symbols = np.pad(lowered, padding) * in_word + 1
    buckets = np.empty((settings.longest_subword, n_chars), np.intp)
    hashes = np.zeros(n_chars, np.uint32)
    valid = in_word[:n_chars]
    for offset in range(settings.longest_subword):
        hashes = (
            (hashes ^ (hashes >> 15)) + symbols[offset : offset + n_chars]
        ) * _HASH_MULTIPLIER
        if offset == 1:
            valid = valid | in_word[1 : 1 + n_chars]
        elif offset > 1:
            valid = valid & in_word[offset - 1 : offset - 1 + n_chars]
        buckets[offset] = ((hashes >> (32 - settings.bucket_bits)) + 1) * valid
    return buckets, block.totals(char_classes >= LOWER) > 0


class _TrainingExample(NamedTuple):
    """A sampled text's bucket counts and excerpt. The number of hash buckets bounds its size."""

    buckets: np.ndarray
    counts: np.ndarray
    excerpt: np.ndarray

    def shares(self) -> np.ndarray:
        """Return each bucket's weight in the text's average embedding."""
        return (self.counts / self.counts.sum()).astype(np.float32)

    def pack(self) -> bytes:
        """Delta-encode, byte-shuffle and compress the example so a whole sample fits in memory."""
        deltas = np.diff(self.buckets, prepend=0)
        indices = np.searchsorted(self.buckets, self.excerpt)
        values = np.concatenate([[len(deltas)], deltas, self.counts, indices]).astype(
            "<u4"
        )
        return zlib.compress(values.view(np.uint8).reshape(-1, 4).T.tobytes(), 1)

    @staticmethod
    def unpack(packed: pa.BinaryScalar) -> _TrainingExample:
        """Deserialise an example produced by :meth:`pack`."""
        byte_planes = np.frombuffer(zlib.decompress(packed.as_py()), np.uint8).reshape(
            4, -1
        )
        values = np.frombuffer(byte_planes.T.tobytes(), "<u4").astype(np.intp)
        deltas, counts, indices = np.split(values[1:], [values[0], 2 * values[0]])
        return _TrainingExample(np.cumsum(deltas), counts, np.cumsum(deltas)[indices])


def _build_examples(texts: pa.Array, settings: LanguageSettings) -> pa.Array:
    """Return a packed training example for each text, or null if the text has no letters."""
    empty = np.empty(0, np.intp)
    histograms = [(empty, empty)] * len(texts)
    spans = [[] for _ in range(len(texts))]
    for rows, _, block, chunk_mask in iter_text_chunks(texts, settings.longest_subword):
        buckets, has_letter = _hash_subwords(block, settings)
        buckets *= chunk_mask
        for row, start, length in zip(
            rows, block.starts, (block.lengths + 1) * has_letter
        ):
            row_buckets = buckets[:, start : start + length].T
            subwords, (seen, counts) = row_buckets[row_buckets > 0], histograms[row]
            seen, inverse = np.unique(np.append(seen, subwords), return_inverse=True)
            histograms[row] = seen, np.bincount(
                inverse, np.append(counts, np.ones(len(subwords)))
            )
            spans[row].append(_sample_subword_spans(subwords, settings))
    examples = (
        _TrainingExample(
            *histogram, _sample_subword_spans(np.concatenate(text_spans), settings)
        )
        for histogram, text_spans in zip(histograms, spans)
    )
    return pa.array(
        [example.pack() if len(example.buckets) else None for example in examples],
        pa.binary(),
    )


def _sample_subword_spans(
    subwords: np.ndarray, settings: LanguageSettings
) -> np.ndarray:
    if len(subwords) <= settings.excerpt_size:
        return subwords
    starts = np.linspace(
        0, len(subwords) - settings.run_length, settings.excerpt_runs
    ).astype(int)
    return subwords[(starts[:, None] + np.arange(settings.run_length)).ravel()]


def _fit_model(
    examples: pa.BinaryArray, labels: pa.Array, settings: LanguageSettings
) -> LanguageModel:
    labels = labels.filter(examples.is_valid())
    examples = examples.drop_null()
    if not len(examples):
        return LanguageModel((), np.empty((0, 0)), np.empty((0, 0)), 1.0, 1.0, settings)
    languages, targets = np.unique(labels.to_pylist(), return_inverse=True)
    holdout = np.zeros(len(examples), bool)
    for language in range(len(languages)):
        holdout[np.flatnonzero(targets == language)[1::_CALIBRATION_INTERVAL]] = True
    embeddings, weights = _run_sgd(
        examples.filter(~holdout), targets[~holdout], len(languages), settings
    )
    # Only the column space of the weights affects the logits, so project the embeddings onto it.
    # With few languages, this reduces their dimensionality.
    basis, weights = np.linalg.qr(weights)
    embeddings = embeddings @ basis
    holdout = holdout if holdout.any() else ~holdout
    scaling = _calibrate(
        embeddings, weights, examples.filter(holdout), targets[holdout]
    )
    return LanguageModel(
        tuple(languages.tolist()), embeddings, weights, *scaling, settings
    )


def _run_sgd(
    examples: pa.BinaryArray,
    targets: np.ndarray,
    n_languages: int,
    settings: LanguageSettings,
) -> tuple[np.ndarray, np.ndarray]:
    """Minimise cross-entropy by stochastic gradient descent, with one epoch over the full texts.

    Each step also trains on a mini-batch of short spans.
    """
    rng = np.random.default_rng(settings.seed)
    n_dims = settings.dimensions
    embeddings = np.zeros(((1 << settings.bucket_bits) + 1, n_dims), np.float32)
    weights = rng.normal(0, n_dims**-0.5, (n_dims, n_languages)).astype(np.float32)
    excerpts = np.empty((len(examples), settings.excerpt_size), np.int32)
    for row, example in zip(excerpts, examples):
        row[:] = np.resize(_TrainingExample.unpack(example).excerpt, len(row))
    order = rng.permutation(len(examples))
    for step in range(settings.steps):
        lr = settings.learning_rate * (1 - step / settings.steps)
        for row in order[step :: settings.steps]:
            example = _TrainingExample.unpack(examples[row])
            average = example.shares() @ embeddings[example.buckets]
            error = _softmax(average[None] @ weights)[0]
            error[targets[row]] -= 1
            embeddings[example.buckets] -= np.outer(
                example.shares(), weights @ error * lr
            )
            weights -= np.outer(average, error * (lr / settings.batch_size))
        length = min(_EXAMPLE_LENGTHS[step % len(_EXAMPLE_LENGTHS)], excerpts.shape[1])
        rows = rng.integers(len(excerpts), size=settings.batch_size)
        starts = rng.integers(excerpts.shape[1] - length + 1, size=settings.batch_size)
        buckets = excerpts[rows[:, None], starts[:, None] + np.arange(length)]
        averages = embeddings.take(buckets, axis=0).mean(axis=1)
        errors = _softmax(averages @ weights)
        errors[np.arange(len(rows)), targets[rows]] -= 1
        updates = np.repeat(errors @ weights.T * (lr / length), length, axis=0)
        flat_indices = buckets.reshape(-1, 1) * n_dims + np.arange(n_dims)
        np.subtract.at(embeddings.reshape(-1), flat_indices.ravel(), updates.ravel())
        weights -= averages.T @ errors * (lr / len(rows))
    return embeddings, weights


def _calibrate(
    embeddings: np.ndarray,
    weights: np.ndarray,
    examples: pa.BinaryArray,
    targets: np.ndarray,
) -> tuple[float, float]:
    """Grid-search sharpness and half length to minimise log loss on held-out texts and excerpts."""
    averages, lengths = [], []
    for example in map(_TrainingExample.unpack, examples):
        prefixes = [example.excerpt[:length] for length in _EXAMPLE_LENGTHS]
        averages += [embeddings[subwords].mean(axis=0) for subwords in prefixes]
        averages.append(example.shares() @ embeddings[example.buckets])
        lengths += [*map(len, prefixes), example.counts.sum()]
    logits = np.array(averages, np.float64) @ weights
    counts = np.array(lengths)[:, None]
    labels = np.repeat(targets, len(_EXAMPLE_LENGTHS) + 1)[:, None]

    def log_loss(scaling: tuple[float, float]) -> float:
        probs = _softmax(logits * scaling[0] * counts / (counts + scaling[1]))
        # The epsilon stops a few mislabelled examples from making the model underconfident.
        return -np.log(np.take_along_axis(probs, labels, axis=1) + 1e-3).mean()

    return min(product(np.geomspace(0.5, 8, 13), np.geomspace(1, 256, 9)), key=log_loss)


def _softmax(logits: np.ndarray) -> np.ndarray:
    exp_logits = np.exp(logits - logits.max(axis=1, keepdims=True))
    return exp_logits / exp_logits.sum(axis=1, keepdims=True)
