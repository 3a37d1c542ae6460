"""Toxicity scores from character n-grams scaled by naive Bayes log-count ratios (Wang and Manning, 2012).

One pass computes the document frequency of each hashed n-gram in the toxic and clean classes. The most
discriminative n-grams become the features of a logistic regression, each scaled by its log-count ratio. Features
with strong naive Bayes evidence are thus penalized less, while the regression corrects for overlapping n-grams.
"""

import math
from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from airstrata.functions.sql import aggregate
from airstrata.llm.arrays import distinct, sum_over_partitions
from airstrata.llm.documents import KEY, mean_labels, select_texts
from airstrata.llm.logistic import fit_logistic, sigmoid
from airstrata.llm.words import slice_text_batches
from airstrata.operators.joins import join_lookup, measure
from airstrata.storage.checkpoints import checkpoint_with_metrics

_SLICE_BYTES = 128 << 10
_BUCKET_BITS = 22
_MIN_LOG_RATIO = 1.0
_HASH_MULTIPLIER = np.uint32(0x9E3779B1)


def _ngram_buckets(
    texts: Sequence[bytes], sizes: Sequence[int]
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield the text index and hash bucket of every n-gram, as one pair of arrays per n-gram size.

    Texts are case-folded, and their words are delimited by single spaces. N-grams that cross into the next
    text go to bucket 0, which is never used as a feature.
    """
    normalized_texts = [
        b" ".join([b"", *text.split(), b""]).decode(errors="replace").casefold()
        for text in texts
    ]
    code_points = np.frombuffer("".join(normalized_texts).encode("utf-32-le"), "<u4")
    text_indices = np.repeat(
        np.arange(len(normalized_texts), dtype=np.int32),
        list(map(len, normalized_texts)),
    )
    hashes = np.zeros(len(code_points) + 1, np.uint32)
    for size in range(1, min(max(sizes), len(code_points)) + 1):
        hashes = (
            (hashes ^ hashes >> 15)[:-1] + code_points[size - 1 :]
        ) * _HASH_MULTIPLIER
        if size in sizes:
            ngram_text_indices = text_indices[: len(hashes)]
            yield ngram_text_indices, (hashes >> 32 - _BUCKET_BITS) * (
                ngram_text_indices == text_indices[size - 1 :]
            )


def _distinct_pairs(
    pairs: Iterable[tuple[np.ndarray, np.ndarray]],
) -> tuple[np.ndarray, np.ndarray]:
    """Deduplicate and sort (text index, bucket) pairs."""
    packed_keys = [
        text_indices.astype(np.int64) << _BUCKET_BITS | buckets
        for text_indices, buckets in pairs
    ]
    unique_keys = distinct(np.concatenate([np.zeros(0, np.int64), *packed_keys]))
    return unique_keys >> _BUCKET_BITS, unique_keys & (1 << _BUCKET_BITS) - 1


class _Vocabulary:
    """Maps texts to feature indices, given a sorted array of selected hash buckets."""

    def __init__(self, buckets: np.ndarray, sizes: Sequence[int]) -> None:
        self._buckets, self._sizes = buckets, sizes
        self._wanted = np.zeros(1 << _BUCKET_BITS, bool)
        self._wanted[buckets] = True

    def find(self, texts: Sequence[bytes]) -> tuple[np.ndarray, np.ndarray]:
        """Return sorted, distinct (text index, feature index) pairs for the features present in ``texts``."""
        matches = []
        for text_indices, buckets in _ngram_buckets(texts, self._sizes):
            match_indices = np.flatnonzero(self._wanted.take(buckets))
            matches.append((text_indices[match_indices], buckets[match_indices]))
        text_indices, buckets = _distinct_pairs(matches)
        return text_indices, np.searchsorted(self._buckets, buckets)


@dataclass(frozen=True)
class ToxicityModel:
    """Logistic model in which each bucket present adds its effect (weight times log-count ratio) to the log odds."""

    sizes: Sequence[int]
    buckets: np.ndarray
    effects: np.ndarray
    intercept: float

    def score(self, docs: DataFrame) -> DataFrame:
        """Return ``doc_id``, ``text_hash`` and a ``score`` from 0 to 1 for every row, without a shuffle."""

        def score_batches(
            batches: Iterable[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            vocabulary = _Vocabulary(self.buckets, self.sizes)
            for batch in slice_text_batches(batches, _SLICE_BYTES):
                text_indices, feature_indices = vocabulary.find(
                    batch["text"].to_pylist()
                )
                log_odds = self.intercept + np.bincount(
                    text_indices, self.effects[feature_indices], len(batch)
                )
                yield batch.select(KEY).append_column(
                    "score", pa.array(sigmoid(log_odds).round(9))
                )

        return select_texts(docs, "binary").mapInArrow(
            score_batches, "doc_id bigint, text_hash bigint, score double"
        )


def select_features(
    counts: np.ndarray, totals: np.ndarray, most: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return up to ``most`` top-ranked buckets in ascending order, with their smoothed log-count ratios.

    ``counts[label, bucket]`` is a bucket's document frequency among ``totals[label]`` documents. Buckets are ranked
    by the G statistic. Those at chance level are dropped, unless there are too few examples for any to score higher.
    Buckets with similar rates in both classes are also dropped: with enough examples, any difference is significant.
    """
    nonempty_buckets = np.flatnonzero(counts.any(axis=0))
    g_statistic = np.zeros(len(nonempty_buckets))
    for cell_counts in (
        counts[:, nonempty_buckets],
        totals[:, None] - counts[:, nonempty_buckets],
    ):
        for observed, total in zip(cell_counts, totals):
            expected = cell_counts.sum(axis=0) * (total / max(totals.sum(), 1))
            g_statistic += (
                2
                * observed
                * np.log(np.maximum(observed, 1e-9) / np.maximum(expected, 1e-9))
            )
    threshold = min(
        1.5 * math.log(max(len(nonempty_buckets), 1)), g_statistic.max(initial=0) / 3
    )
    clean_rates, toxic_rates = (
        counts[:, nonempty_buckets] + (totals[:, None] + 1) / (totals.sum() + 2)
    ) / (totals[:, None] + 1)
    log_ratios = np.log(toxic_rates / clean_rates)
    candidates = np.flatnonzero(
        (g_statistic > max(threshold, 1e-6)) & (np.abs(log_ratios) >= _MIN_LOG_RATIO)
    )
    selected = np.sort(
        candidates[np.argsort(-g_statistic[candidates], kind="stable")[:most]]
    )
    return nonempty_buckets[selected], log_ratios[selected]


def fit_toxicity_model(
    docs: DataFrame,
    labels: DataFrame,
    *,
    sizes: Sequence[int] = (3, 4, 5, 6),
    max_features: int = 50_000,
    penalty: float = 1.0,
    shard_cells: int = 4_000_000,
) -> ToxicityModel:
    """Fit the model to all ``docs`` that have ``labels`` (``doc_id``, ``label``).

    Examples are hash-partitioned into shards of about ``shard_cells`` nonzero feature values. Each shard is fitted
    within one task, and the weights are averaged (Mann et al., 2009). Texts are deduplicated for the regression.
    """
    examples_df = join_lookup(
        select_texts(docs, "binary"), measure(mean_labels(labels)), ["doc_id"]
    )

    def accumulate_counts(acc: np.ndarray, batch: pa.RecordBatch) -> None:
        for chunk in slice_text_batches([batch], _SLICE_BYTES):
            is_toxic = (chunk["label"].to_numpy() >= 0.5).astype(np.int64)
            text_indices, buckets = _distinct_pairs(
                _ngram_buckets(chunk["text"].to_pylist(), sizes)
            )
            flat_indices = np.concatenate(
                [
                    (is_toxic[text_indices] << _BUCKET_BITS | buckets)[buckets > 0],
                    is_toxic << _BUCKET_BITS,
                ]
            )
            np.add.at(acc.ravel(), flat_indices, np.uint32(1))

    # Bucket 0 holds the document count of each class.
    counts = sum_over_partitions(
        examples_df, accumulate_counts, (2, 1 << _BUCKET_BITS), np.uint32
    )
    totals, counts[:, 0] = counts[:, 0].astype(np.int64), 0
    buckets, log_ratios = select_features(counts, totals, max_features)

    def extract_features(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        vocabulary = _Vocabulary(buckets, sizes)
        for batch in slice_text_batches(batches, _SLICE_BYTES):
            text_indices, feature_indices = vocabulary.find(batch["text"].to_pylist())
            feature_lists = pa.ListArray.from_arrays(
                np.searchsorted(text_indices, np.arange(len(batch) + 1)),
                feature_indices.astype(np.int32),
            )
            yield batch.select(["text_hash", "label"]).append_column(
                "features", feature_lists
            )

    def fit_shard(table: pa.Table) -> pa.Table:
        table = table.sort_by("text_hash")
        feature_lists = table["features"].combine_chunks()
        row_indices = feature_lists.value_parent_indices().to_numpy()
        feature_indices = feature_lists.flatten().to_numpy()
        return pa.table(
            {
                "weights": [
                    fit_logistic(
                        row_indices,
                        feature_indices,
                        log_ratios,
                        table["label"].to_numpy(),
                        penalty,
                    )
                ]
            }
        )

    def accumulate_weights(acc: np.ndarray, batch: pa.RecordBatch) -> None:
        acc += np.append(
            batch["weights"].flatten().to_numpy().reshape(len(batch), -1).sum(axis=0),
            len(batch),
        )

    features_df = examples_df.mapInArrow(
        extract_features, "text_hash bigint, label double, features array<int>"
    )
    deduped_df = aggregate(
        features_df, ["text_hash"], "avg(label) AS label", "first(features) AS features"
    )
    deduped_df, metrics = checkpoint_with_metrics(
        deduped_df, cells="coalesce(sum(size(features) + 8), 1)"
    )
    sharded_df = deduped_df.selectExpr(
        "*", f"pmod(text_hash, {math.ceil(metrics['cells'] / shard_cells)}) AS shard"
    )
    shard_weights_df = sharded_df.groupBy("shard").applyInArrow(
        fit_shard, "weights array<double>"
    )
    *weight_sums, shard_count = sum_over_partitions(
        shard_weights_df, accumulate_weights, (len(buckets) + 2,)
    )
    mean_weights = np.array(weight_sums) / max(shard_count, 1)
    return ToxicityModel(
        sizes, buckets, mean_weights[:-1] * log_ratios, mean_weights[-1]
    )


def score_toxicity(docs: DataFrame, labels: DataFrame, **options: object) -> DataFrame:
    """Train on the labelled documents and return ``doc_id``, ``text_hash`` and ``score`` for every row.

    The score depends only on the text. Null, empty and blank texts get the intercept-only score. Long texts are
    not truncated, and since features are binary, clean text around an insult does not dilute it. Duplicate rows
    are preserved. Rows with a null id are scored but not used for training. Null labels are ignored and conflicting
    ones averaged. With no labels every score is 0.5, and with a single class all scores are biased towards it.
    Other columns are ignored, and empty input returns no rows.
    """
    return fit_toxicity_model(docs, labels, **options).score(docs)
