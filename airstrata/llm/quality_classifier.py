"""Document quality classifier: kernel ridge regression on document statistics, with calibrated output.

Random Fourier features (Rahimi and Recht, 2007) approximate a Gaussian kernel with a fixed-size linear model. Its
normal equations are summed over partitions, so training uses all labelled documents regardless of dataset size.
Isotonic regression then maps the ridge scores to probabilities.
"""

import operator
import string
from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from airstrata.limits import task_count
from airstrata.llm.arrays import sum_over_partitions
from airstrata.llm.documents import KEY, mean_labels, select_texts
from airstrata.storage.checkpoints import checkpoint, checkpoint_with_metrics

STATISTICS = (
    "log_words",
    "log_word_length",
    "punctuation",
    "capitals",
    "digits",
    "repeated_words",
    "echoed_words",
    "repeated_triples",
    "repeated_lines",
    "open_lines",
)

_CHARACTER_CLASSES = [
    characters.encode()
    for characters in (string.punctuation, string.ascii_uppercase, string.digits)
]
_SENTENCE_ENDS = tuple(mark.encode() for mark in '.!?"”»。')
# Ridge scores are binned for calibration. The outermost bins collect all out-of-range scores.
_SCORE_BIN_EDGES = np.linspace(-0.5, 1.5, 1001)
# Prevents a feature that is nearly constant in the training set from making all other documents outliers.
_MIN_STDDEV = 0.1
_ROWS_PER_BATCH = 2048


def compute_statistics(text: bytes) -> list[float]:
    """Compute the ``STATISTICS`` of a UTF-8 text. All but the first two are ratios; all are 0 if it has no words."""
    words = text.split()
    if not words:
        return [0.0] * len(STATISTICS)
    word_bytes = b"".join(words)
    lines = [line for line in map(bytes.strip, text.split(b"\n")) if line]
    num_trigrams = max(len(words) - 2, 0)
    return [
        np.log1p(len(words)),
        np.log(len(word_bytes) / len(words)),
        *(
            1 - len(word_bytes.translate(None, characters)) / len(word_bytes)
            for characters in _CHARACTER_CLASSES
        ),
        1 - len(set(words)) / len(words),
        sum(map(operator.eq, words, words[1:])) / len(words),
        (num_trigrams - len(set(map(hash, zip(words, words[1:], words[2:])))))
        / len(words),
        1 - len(set(lines)) / len(lines),
        sum(not line.endswith(_SENTENCE_ENDS) for line in lines[:-1]) / len(lines),
    ]


def document_statistics(docs: DataFrame) -> DataFrame:
    """Return ``doc_id``, ``text_hash`` and the ``STATISTICS`` columns for every row."""

    def compute_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            values = np.array(
                [compute_statistics(text.as_py()) for text in batch["text"]]
            ).reshape(-1, len(STATISTICS))
            yield pa.record_batch(
                [*batch.select(KEY).columns, *values.T], [*KEY, *STATISTICS]
            )

    schema = ", ".join(
        ["doc_id bigint, text_hash bigint", *(f"{name} double" for name in STATISTICS)]
    )
    return select_texts(docs, "binary").mapInArrow(compute_batches, schema)


def _feature_matrix(batch: pa.RecordBatch) -> np.ndarray:
    return np.column_stack([batch[name].to_numpy() for name in STATISTICS])


def _slice_batch(batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
    return (
        batch.slice(offset, _ROWS_PER_BATCH)
        for offset in range(0, len(batch), _ROWS_PER_BATCH)
    )


@dataclass(frozen=True)
class FourierMap:
    """Features whose inner product approximates ``1 + exp(-|(x - y) / widths|² / 2)``; the 1 is an intercept."""

    frequencies: np.ndarray

    @classmethod
    def draw(cls, widths: np.ndarray, count: int, seed: int) -> "FourierMap":
        """Sample a map with ``count`` random frequencies, each producing a sine and a cosine feature."""
        return cls(
            np.random.default_rng(seed).normal(size=(len(widths), count))
            / widths[:, None]
        )

    @property
    def size(self) -> int:
        """The number of features."""
        return 2 * self.frequencies.shape[1] + 1

    def __call__(self, statistics: np.ndarray) -> np.ndarray:
        angles = statistics @ self.frequencies
        features = np.hstack([np.cos(angles), np.sin(angles)]) / np.sqrt(
            angles.shape[1]
        )
        return np.column_stack([features, np.ones(len(features))])


def isotonic_regression(totals: np.ndarray, weights: np.ndarray) -> np.ndarray:
    """Return the non-decreasing weighted least-squares fit to ``totals / weights`` (pool adjacent violators)."""
    pools = []
    for total, weight in zip(totals, weights):
        pool = np.array([total, weight, 1.0])
        while pools and pools[-1][0] * pool[1] >= pool[0] * pools[-1][1]:
            pool += pools.pop()
        pools.append(pool)
    return np.concatenate(
        [np.full(int(size), total / weight) for total, weight, size in pools]
    )


@dataclass(frozen=True)
class QualityModel:
    """Ridge ``weights`` on Fourier features, and a calibration curve from ascending ``scores`` to ``probabilities``."""

    features: FourierMap
    weights: np.ndarray
    scores: np.ndarray
    probabilities: np.ndarray

    def score(self, statistics: DataFrame) -> DataFrame:
        """Return ``doc_id``, ``text_hash`` and a ``score`` in [0, 1] for each row of ``document_statistics``."""

        def score_batches(
            batches: Iterable[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for batch in (
                chunk for input_batch in batches for chunk in _slice_batch(input_batch)
            ):
                scores = np.interp(
                    self.features(_feature_matrix(batch)) @ self.weights,
                    self.scores,
                    self.probabilities,
                )
                yield batch.select(KEY).append_column(
                    "score", pa.array(scores.round(9))
                )

        return statistics.mapInArrow(
            score_batches, "doc_id bigint, text_hash bigint, score double"
        )


def _feature_stddevs(examples: DataFrame, count: int) -> np.ndarray:
    """Return the standard deviation of each statistic, floored at ``_MIN_STDDEV``."""

    def accumulate_moments(acc: np.ndarray, batch: pa.RecordBatch) -> None:
        acc += [
            _feature_matrix(batch).sum(axis=0),
            np.square(_feature_matrix(batch)).sum(axis=0),
        ]

    mean, mean_square = sum_over_partitions(
        examples, accumulate_moments, (2, len(STATISTICS))
    ) / max(count, 1)
    return np.sqrt(np.maximum(mean_square - mean**2, _MIN_STDDEV**2))


def fit_quality_model(
    statistics: DataFrame,
    labels: DataFrame,
    *,
    frequencies: int = 256,
    bandwidth: float = 3.0,
    ridge: float = 0.1,
    seed: int = 42,
) -> QualityModel:
    """Fit the model to the rows of ``document_statistics`` that have ``labels`` (``doc_id``, ``label``).

    ``bandwidth`` is the kernel width in standard deviations. Calibration uses the leave-one-out score of
    every example, so it is not biased by overfitting.
    """
    examples, metrics = checkpoint_with_metrics(
        statistics.join(mean_labels(labels), "doc_id"), count="count(1)"
    )
    examples = examples.coalesce(task_count(examples, metrics["count"]))
    feature_map = FourierMap.draw(
        bandwidth * _feature_stddevs(examples, metrics["count"]), frequencies, seed
    )

    def accumulate_equations(acc: np.ndarray, batch: pa.RecordBatch) -> None:
        for chunk in _slice_batch(batch):
            features = feature_map(_feature_matrix(chunk))
            acc[:-1] += features.T @ features
            acc[-1] += chunk["label"].to_numpy() @ features

    equations = sum_over_partitions(
        examples, accumulate_equations, (feature_map.size + 1, feature_map.size)
    )
    # Invert by eigendecomposition: the OpenBLAS LU routine can deadlock in a process that has forked the JVM.
    inverse = np.linalg.pinv(
        equations[:-1] + ridge * np.eye(feature_map.size), hermitian=True
    )
    weights = inverse @ equations[-1]

    def accumulate_bins(acc: np.ndarray, batch: pa.RecordBatch) -> None:
        for chunk in _slice_batch(batch):
            features = feature_map(_feature_matrix(chunk))
            label = chunk["label"].to_numpy()
            leverage = (features @ inverse * features).sum(axis=1)
            loo_scores = (features @ weights - leverage * label) / (1 - leverage)
            np.add.at(
                acc,
                np.searchsorted(_SCORE_BIN_EDGES, loo_scores),
                np.column_stack([np.ones(len(chunk)), loo_scores, label]),
            )

    bins = sum_over_partitions(
        examples, accumulate_bins, (len(_SCORE_BIN_EDGES) + 1, 3)
    )
    counts, score_sums, label_sums = (
        bins[bins[:, 0] > 0].T if metrics["count"] else np.array([[1], [0], [0.5]])
    )
    return QualityModel(
        feature_map,
        weights,
        score_sums / counts,
        isotonic_regression(label_sums, counts),
    )


def score_quality(docs: DataFrame, labels: DataFrame, **options: float) -> DataFrame:
    """Train on the labelled documents and return ``doc_id``, ``text_hash`` and ``score`` for every row.

    The score depends only on the text, which is read once. Null, empty and blank texts are scored with all-zero
    statistics, and long texts are not truncated. Duplicate rows are each scored and each used for training.
    Rows with null ids are scored but never labelled. Null labels are ignored and conflicting ones averaged;
    with no labels every score is 0.5. Other columns are ignored, and empty input yields an empty result.
    """
    statistics = checkpoint(document_statistics(docs))
    return fit_quality_model(statistics, labels, **options).score(statistics)
