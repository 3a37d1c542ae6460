"""Tests for the quality and toxicity classifiers: held-out accuracy, numerical routines and edge cases."""

import random
import zlib

import numpy as np
import pytest

from airstrata.llm import queries
from airstrata.llm.arrays import sum_over_partitions
from airstrata.llm.logistic import fit_logistic, sigmoid
from airstrata.llm.quality_classifier import (
    STATISTICS,
    FourierMap,
    compute_statistics,
    fit_quality_model,
    isotonic_regression,
    score_quality,
)
from airstrata.llm.toxicity import fit_toxicity_model, score_toxicity, select_features
from tests.llm.corpus import (
    LONG_TEXT,
    EDGE_CASE_ROWS,
    make_docs_df,
    generate_text,
    read_rows,
    with_conflicting_columns,
    write_tables,
)
from tests.tables import assert_same_rows, make_df, collect_rows

JOBS = [
    (queries.quality_scores, "quality", 4, 2, 0.7),
    (queries.toxicity_scores, "toxic", 5, 0, 0.5),
]
SCORERS = [score_quality, score_toxicity]


def make_labels_df(spark, rows):
    return make_df(spark, rows, "doc_id bigint, label int")


@pytest.mark.parametrize(("job", "column", "folds", "held", "threshold"), JOBS)
def test_held_out_recall_is_high_for_both_classes(
    spark, data_root, job, column, folds, held, threshold
):
    data_dir = str(data_root / "sf0.1")
    scored = job(spark, data_dir).toPandas().set_index("doc_id")
    assert sorted(scored.index) == sorted(
        i for (i,) in read_rows(data_dir, "documents", "doc_id")
    )
    assert scored.held_out.tolist() == [
        zlib.crc32(str(i).encode()) % folds == held for i in scored.index
    ]
    assert (
        scored.score.between(0, 1).all()
        and (scored.predicted == (scored.score >= threshold)).all()
    )
    held_out_pairs = [
        (label, scored.predicted[i])
        for i, label in read_rows(data_dir, "labels", "doc_id", column)
        if scored.held_out[i]
    ]
    recalls = [
        np.mean(
            [
                predicted == target
                for label, predicted in held_out_pairs
                if label == target
            ]
        )
        for target in (0, 1)
    ]
    assert min(recalls) > 0.85 and max(recalls) > 0.99


@pytest.mark.parametrize(("job", "column", "folds", "held", "threshold"), JOBS)
def test_scores_ignore_held_out_labels_language_and_source(
    spark, small_data, tmp_path, job, column, folds, held, threshold
):
    documents = [
        (i, text, None, "other", 0)
        for i, text in read_rows(small_data, "documents", "doc_id", "text")
    ]
    labels = [
        (
            (i, 1 - quality, 1 - toxic)
            if zlib.crc32(str(i).encode()) % folds == held
            else (i, quality, toxic)
        )
        for i, quality, toxic in read_rows(
            small_data, "labels", "doc_id", "quality", "toxic"
        )
    ]
    assert_same_rows(
        job(spark, write_tables(tmp_path, documents=documents, labels=labels)),
        job(spark, small_data),
    )


@pytest.mark.parametrize("scorer", SCORERS)
def test_every_edge_case_row_is_scored_by_its_text(spark, scorer):
    labels_df = make_labels_df(
        spark,
        [
            (1, 0),
            (2, None),
            (4, 0),
            (4, 1),
            (6, 1),
            (7, 0),
            (8, 1),
            (8, 1),
            (None, 1),
            (77, 0),
            (9, 5),
        ],
    )
    scored = collect_rows(
        scorer(
            with_conflicting_columns(make_docs_df(spark, EDGE_CASE_ROWS)),
            with_conflicting_columns(labels_df),
        )
    )
    assert_same_rows([row[:1] for row in scored], [row[:1] for row in EDGE_CASE_ROWS])
    assert all(0 <= score <= 1 for _, _, score in scored)
    assert len({(text_hash, score) for _, text_hash, score in scored}) == len(
        {text or "" for _, text in EDGE_CASE_ROWS}
    )
    assert len({score for doc_id, _, score in scored if doc_id in (1, 2, 3)}) == 1


@pytest.mark.parametrize("scorer", SCORERS)
def test_handles_missing_documents_labels_or_classes(spark, scorer):
    docs_df = make_docs_df(spark, [(n, generate_text(n)) for n in range(6)])
    assert scorer(make_docs_df(spark, []), make_labels_df(spark, [(1, 1)])).count() == 0
    assert {
        row.score for row in scorer(docs_df, make_labels_df(spark, [])).collect()
    } == {0.5}
    assert all(
        row.score < 0.1
        for row in scorer(docs_df, make_labels_df(spark, [(1, 0), (2, 0)])).collect()
    )


def test_arrays_are_summed_over_all_partitions(spark):
    def add_batch(acc, batch):
        np.add.at(acc, (batch["id"].to_numpy() % 2, batch["id"].to_numpy() % 50_001), 1)

    expected = np.zeros((2, 50_001), np.int64)
    np.add.at(expected, (np.arange(70_000) % 2, np.arange(70_000) % 50_001), 1)
    assert (
        sum_over_partitions(
            spark.range(70_000, numPartitions=5), add_batch, expected.shape, np.int64
        )
        == expected
    ).all()


def test_statistics_match_hand_computed_values():
    actual = dict(zip(STATISTICS, compute_statistics(b"A a a a\nb1.\nb1.")))
    expected = [np.log(7), np.log(10 / 6), 0.2, 0.1, 0.2, 3 / 6, 3 / 6, 0, 1 / 3, 1 / 3]
    assert actual == pytest.approx(dict(zip(STATISTICS, expected)))


def test_fourier_features_approximate_the_gaussian_kernel():
    points = np.random.default_rng(1).normal(size=(30, 3))
    bandwidths = np.array([1.0, 2.0, 4.0])
    features = FourierMap.draw(bandwidths, 20_000, seed=1)(points)
    kernel = np.exp(-np.square((points[:, None] - points) / bandwidths).sum(axis=2) / 2)
    np.testing.assert_allclose(features @ features.T, 1 + kernel, atol=0.03)


def test_isotonic_regression_pools_violators_by_weight():
    assert isotonic_regression(
        np.array([0, 3, 0, 1, 2]), np.array([1, 3, 1, 2, 2])
    ) == pytest.approx([0, 2 / 3, 2 / 3, 2 / 3, 1])


def test_quality_scores_are_calibrated_with_nonlinear_class_boundary(spark):
    rng = np.random.default_rng(2)
    padding = [0.0] * (len(STATISTICS) - 1)
    x = rng.uniform(-2, 2, 6000)
    true_probs = np.where(abs(x) < 1, 0.8, 0.1)
    schema = ", ".join(
        ["doc_id bigint, text_hash bigint", *(f"{name} double" for name in STATISTICS)]
    )
    stats_df = make_docs_df(
        spark, [(n, 0, value, *padding) for n, value in enumerate(x)], schema
    )
    labels_df = make_labels_df(
        spark, [(n, int(rng.random() < true_probs[n])) for n in range(4000)]
    )
    scores = dict(
        collect_rows(
            fit_quality_model(stats_df, labels_df, bandwidth=1)
            .score(stats_df)
            .drop("text_hash")
        )
    )
    assert np.mean([abs(scores[n] - true_probs[n]) for n in range(4000, 6000)]) < 0.05


def test_log_count_ratios_favour_the_class_that_has_the_feature():
    buckets, ratios = select_features(
        np.array([[0, 50, 0, 40], [0, 50, 40, 0]]), np.array([100, 100]), most=10
    )
    assert buckets.tolist() == [2, 3]
    assert ratios == pytest.approx([np.log(40.5 / 0.5), -np.log(40.5 / 0.5)])


def test_logistic_regression_converges_to_optimum():
    rng = np.random.default_rng(3)
    feature_mask = rng.random((200, 12)) < 0.3
    scales = rng.normal(size=12)
    labels = rng.integers(0, 2, 200)
    *weights, intercept = fit_logistic(
        *np.nonzero(feature_mask), scales, labels, penalty=2.0
    )
    residuals = sigmoid(feature_mask * scales @ weights + intercept) - labels
    np.testing.assert_allclose(
        residuals @ (feature_mask * scales), -2.0 * np.array(weights), atol=0.05
    )


@pytest.mark.parametrize("shard_cells", [4_000_000, 3000])
def test_detects_insults_in_unseen_variants_and_at_end_of_long_text(spark, shard_cells):
    # The insults are synthetic.
    rng = random.Random(4)
    rows = [
        (
            n,
            generate_text(n)
            + (f" {rng.choice(['zorkface', 'blugwit'])}" if n % 4 == 0 else ""),
        )
        for n in range(400)
    ]
    labels_df = make_labels_df(spark, [(n, int(n % 4 == 0)) for n in range(400)])
    model = fit_toxicity_model(
        make_docs_df(spark, rows), labels_df, shard_cells=shard_cells
    )
    unseen_rows = [
        (0, generate_text("a")),
        (1, LONG_TEXT),
        (2, f"{LONG_TEXT} blugwit"),
        (3, f"{generate_text('a')} ZORKFACES!"),
    ]
    assert {
        row.doc_id
        for row in model.score(make_docs_df(spark, unseen_rows)).collect()
        if row.score >= 0.5
    } == {2, 3}
