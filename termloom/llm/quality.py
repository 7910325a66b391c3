"""A quality classifier: a factorisation machine (Rendle, 2010) over hashed words, text statistics and metadata.

Each feature has a weight and a low-rank latent vector, and each pairwise interaction is the dot product of two such
vectors. The sum over all pairs is half of (the square of the sum minus the sum of the squares), so scoring is
linear in the number of features in a text.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import NumericType

from termloom.llm.batches import (
    hash_words,
    mix64,
    find_run_starts,
    iter_text_chunks,
    to_byte_buffer,
)
from termloom.llm.labelled import sample_labelled_docs, sigmoid

# Character classes whose relative frequency in a text is used as a feature.
CHARACTER_CLASSES = (
    b"ABCDEFGHIJKLMNOPQRSTUVWXYZ",
    b"0123456789",
    b".",
    b",;:",
    b"!?",
    b"#$%&*+/<=>@[\\]^_{|}~",
    b"\n",
)

# Feature index layout: text statistics, then word buckets, then metadata buckets.
NUM_STATISTICS = len(CHARACTER_CLASSES) + 6
WORD_BUCKETS = 4096
METADATA_BUCKETS = 256
NUM_FEATURES = NUM_STATISTICS + WORD_BUCKETS + METADATA_BUCKETS

# Clip standardised statistics to this magnitude so that outliers cannot blow up the interaction terms.
_MAX_Z_SCORE = 4.0

# Sparse feature vector for one text: (unique feature indices, values).
FeatureRow = tuple[np.ndarray, np.ndarray]


@dataclass(frozen=True)
class QualityModel:
    """Factorisation machine parameters, means and scales for standardising the statistics, and metadata column names."""

    bias: float
    weights: np.ndarray
    factors: np.ndarray
    means: np.ndarray
    spreads: np.ndarray
    metadata: tuple[str, ...]


def train_quality_model(
    docs: DataFrame,
    labels: DataFrame,
    metadata: Sequence[str] = (),
    max_rows: int = 10_000,
    rank: int = 8,
    steps: int = 600,
    seed: int = 0,
) -> QualityModel:
    """Train the factorisation machine on the documents for at most ``max_rows`` of the ``(doc_id, label)`` rows.

    ``metadata`` lists extra feature columns of ``docs``: numbers are binned by order of magnitude, other values are
    categorical, and null is its own category. Features are extracted on the executors, and only the sample's features
    (at most ``NUM_FEATURES`` per row) are collected for training. Rows with null ids or labels are dropped, and texts
    are deduplicated. If there are no labelled rows, the model scores every text 0.5.
    """
    inputs = docs.select(
        "doc_id", "text", _hash_metadata(docs, metadata).alias("metadata")
    )
    sample = sample_labelled_docs(inputs, labels, max_rows).withColumn(
        "doc_id", F.xxhash64("doc_id", "text")
    )

    def featurize(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in iter_text_chunks(batches):
            features, values = zip(*_extract_features(chunk))
            columns = {
                "features": [row.astype(np.int16) for row in features],
                "values": list(values),
            }
            yield pa.record_batch(
                {"doc_id": chunk["doc_id"], "label": chunk["label"], **columns}
            )

    table = sample.mapInArrow(
        featurize, "doc_id long, label int, features array<short>, values array<float>"
    ).toArrow()
    order = np.argsort(table["doc_id"].to_numpy())
    rows = [
        (table["features"][i].values.to_numpy(), table["values"][i].values.to_numpy())
        for i in order
    ]
    if not rows:
        defaults = (
            np.zeros(NUM_FEATURES),
            np.zeros((rank, NUM_FEATURES)),
            np.zeros(NUM_STATISTICS),
            np.ones(NUM_STATISTICS),
        )
        return QualityModel(0.0, *defaults, tuple(metadata))
    statistics = np.array([values[:NUM_STATISTICS] for _, values in rows])
    means = statistics.mean(axis=0)
    scales = statistics.std(axis=0) + 0.01
    params = _fit_factorization_machine(
        _standardise_rows(rows, means, scales),
        table["label"].to_numpy()[order],
        rank,
        steps,
        seed,
    )
    return QualityModel(*params, means, scales, tuple(metadata))


def score_quality(docs: DataFrame, model: QualityModel) -> DataFrame:
    """Add or replace the ``score`` column with the predicted probability of label 1.

    The score depends only on the untruncated ``text`` and the model's metadata columns. Null text is treated as
    empty. Duplicate rows get equal scores, and empty input yields an empty result. No shuffle is required.
    """

    @F.arrow_udf("double")
    def predict_proba(texts: pa.Array, metadata: pa.Array) -> pa.Array:
        logits = [np.empty(0)]
        for chunk in iter_text_chunks(
            [pa.record_batch({"text": texts, "metadata": metadata})]
        ):
            rows = _standardise_rows(
                _extract_features(chunk), model.means, model.spreads
            )
            logits.append(
                model.bias + SparseRows(rows).respond(model.weights, model.factors)[0]
            )
        return pa.array(sigmoid(np.concatenate(logits)))

    return docs.withColumn(
        "score", predict_proba("text", _hash_metadata(docs, model.metadata))
    )


class SparseRows:
    """A CSR-style sparse matrix. Each row must be non-empty and have unique feature indices."""

    def __init__(self, rows: Sequence[FeatureRow]):
        self.features, self.values = map(np.concatenate, zip(*rows))
        self.features = self.features.astype(np.intp)
        self.lengths = np.array([len(features) for features, _ in rows])
        self._firsts = np.cumsum(self.lengths) - self.lengths

    def respond(
        self, weights: np.ndarray, factors: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Run the forward pass, returning each row's logit (without the bias) and the sum of its scaled factors."""
        scaled_factors = factors.take(self.features, axis=1) * self.values
        factor_sums = np.add.reduceat(scaled_factors, self._firsts, axis=1)
        feature_terms = weights[self.features] * self.values - 0.5 * np.square(
            scaled_factors
        ).sum(axis=0)
        return (
            np.add.reduceat(feature_terms, self._firsts)
            + 0.5 * sum(np.square(factor_sums)),
            factor_sums,
        )

    def transposed_times(self, row_weights: np.ndarray, power: int = 1) -> np.ndarray:
        """Compute ``(X ** power).T @ row_weights``, where ``X`` is this matrix and the power is element-wise."""
        return np.bincount(
            self.features,
            np.repeat(row_weights, self.lengths) * self.values**power,
            NUM_FEATURES,
        )


def _hash_metadata(docs: DataFrame, metadata: Sequence[str]) -> Column:
    def hash_column(name: str) -> Column:
        value = F.col(name)
        if isinstance(docs.schema[name].dataType, NumericType):
            value = F.rint(F.signum(value) * F.log1p(F.abs(value.cast("double"))))
        return F.pmod(F.xxhash64(F.lit(name), value), F.lit(METADATA_BUCKETS))

    return F.array_distinct(F.array(*map(hash_column, metadata)).cast("array<bigint>"))


def _extract_features(chunk: pa.RecordBatch) -> Iterator[FeatureRow]:
    """Yield a sparse feature vector for each row. The word features are L2-normalised."""
    data, byte_offsets = to_byte_buffer(chunk["text"])
    hashes, offsets = hash_words(chunk["text"])
    bigram_hashes = mix64(hashes[:-1]) ^ hashes[1:]
    buckets = (hashes % WORD_BUCKETS).astype(np.int32)
    class_masks = np.array(
        [
            np.bincount(list(char_class), minlength=256)
            for char_class in CHARACTER_CLASSES
        ],
        float,
    )
    for i, metadata in enumerate(chunk["metadata"].to_pylist()):
        text = data[byte_offsets[i] : byte_offsets[i + 1]]
        start = offsets[i]
        end = offsets[i + 1]
        class_ratios = class_masks @ np.bincount(text, minlength=256) / (len(text) + 20)
        statistics = _compute_word_statistics(
            hashes[start:end], bigram_hashes[start : max(start, end - 1)], len(text)
        )
        active_buckets, counts = np.unique(buckets[start:end], return_counts=True)
        features = [
            np.arange(NUM_STATISTICS),
            NUM_STATISTICS + active_buckets,
            NUM_STATISTICS + WORD_BUCKETS + np.array(metadata, int),
        ]
        values = [
            np.sqrt(class_ratios),
            statistics,
            np.sqrt(counts / max(end - start, 1)),
            np.ones(len(metadata)),
        ]
        yield np.concatenate(features), np.concatenate(values, dtype=np.float32)


def _compute_word_statistics(
    words: np.ndarray, bigrams: np.ndarray, text_bytes: int
) -> list[float]:
    """Return the log word count, log mean word length and four repetition ratios.

    The ratios cover duplicate words, duplicate bigrams, consecutive repeats and the most frequent word.
    """
    counts = np.unique(words, return_counts=True)[1]
    smoothed_total = len(words) + 4
    return [
        np.log1p(len(words)),
        np.log((text_bytes + 24) / smoothed_total),
        (len(words) - len(counts)) / smoothed_total,
        (len(bigrams) - len(find_run_starts(np.sort(bigrams)))) / smoothed_total,
        np.count_nonzero(words[1:] == words[:-1]) / smoothed_total,
        (counts.max(initial=1) - 1) / smoothed_total,
    ]


def _standardise_rows(
    rows: Iterable[FeatureRow], means: np.ndarray, scales: np.ndarray
) -> list[FeatureRow]:
    def standardise(values: np.ndarray) -> np.ndarray:
        z_scores = np.clip(
            (values[:NUM_STATISTICS] - means) / scales, -_MAX_Z_SCORE, _MAX_Z_SCORE
        )
        return np.concatenate([z_scores, values[NUM_STATISTICS:]])

    return [(features, standardise(values)) for features, values in rows]


def _fit_factorization_machine(
    rows: list[FeatureRow], labels: np.ndarray, rank: int, steps: int, seed: int
) -> tuple[float, np.ndarray, np.ndarray]:
    """Minimise the logistic loss with mini-batch Adam, using stronger L2 regularisation for the factors."""
    rng = np.random.default_rng(seed)
    bias, weights, factors = params = (
        np.zeros(1),
        np.zeros(NUM_FEATURES),
        rng.normal(0, 0.01, (rank, NUM_FEATURES)),
    )
    moments = [(np.zeros_like(param), np.zeros_like(param)) for param in params]
    l2_penalties = (0.01, 0.3, 3.0)
    for step in range(steps):
        batch_indices = rng.choice(len(rows), min(len(rows), 64), replace=False)
        batch = SparseRows([rows[i] for i in batch_indices])
        raw_scores, factor_sums = batch.respond(weights, factors)
        errors = (sigmoid(bias + raw_scores) - labels[batch_indices]) / len(
            batch_indices
        )
        all_pairs_gradient = np.array(
            [batch.transposed_times(errors * factor_sum) for factor_sum in factor_sums]
        )
        gradients = (
            errors.sum(),
            batch.transposed_times(errors),
            all_pairs_gradient - factors * batch.transposed_times(errors, 2),
        )
        for param, gradient, l2_penalty, (first_moment, second_moment) in zip(
            params, gradients, l2_penalties, moments
        ):
            gradient = gradient + l2_penalty / len(rows) * param
            first_moment += 0.1 * (gradient - first_moment)
            second_moment += 0.01 * (np.square(gradient) - second_moment)
            param -= (
                0.03
                * (1 - step / steps)
                * first_moment
                / (np.sqrt(second_moment) + 1e-4)
            )
    return float(bias[0]), weights, factors
