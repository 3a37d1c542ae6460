"""Tests for approximate algorithms against exact results, and for the season model on held-out readings."""

from types import SimpleNamespace

import numpy as np
import pytest

from airstrata import limits
from airstrata.functions.metrics import EUCLIDEAN
from airstrata.operators import estimates as operators
from airstrata.operators.outlines import approx_farthest_neighbors
from airstrata.operators.sampling import build_coreset
from airstrata.plans import estimates, kmeans, peaks_sql, per_file
from airstrata.sources.center_sets import SEASON_CENTERS, read_centers
from airstrata.sources.readings import FEATURES, read_points
from tests import brute_force
from tests.awkward_network import write_unclusterable_network, write_edge_case_network
from tests.tables import (
    assert_same_rows,
    make_df,
    make_points_df,
    collect_rows,
    run_sql,
)

EDGE_CASE_POINTS = brute_force.make_edge_case_points(seed=20)


@pytest.fixture(scope="module")
def network(spark, medium_data):
    """Load a table several times larger than the samples and select evenly spaced points for exact checks."""
    points_pdf = read_points(spark, medium_data).orderBy("id").toPandas()
    return SimpleNamespace(
        table=points_pdf,
        x=np.stack(points_pdf.features),
        checked=np.arange(0, len(points_pdf), 19),
    )


def pairwise_distances(a, b):
    return EUCLIDEAN.between(np.asarray(a)[:, None], np.asarray(b)[None])


@pytest.fixture(scope="module")
def checked_distances(network):
    return np.vstack(
        [
            pairwise_distances(network.x[chunk], network.x)
            for chunk in np.array_split(network.checked, 100)
        ]
    )


def test_approx_cutoff_yields_target_neighbor_percentage(
    spark, medium_data, network, checked_distances
):
    cutoffs = estimates.approx_cutoff(spark, medium_data).collect()
    assert [(row.percent, row.points) for row in cutoffs] == [
        (percent, len(network.x)) for percent in (1, 2, 5)
    ]
    for row in cutoffs:
        assert 100 * (checked_distances < row.cutoff).mean() == pytest.approx(
            row.percent, rel=0.1
        )


def test_percentiles_are_exact_for_small_table(spark):
    distances = sorted(
        distance
        for _, _, distance in brute_force.pairs_within_cutoff(
            EDGE_CASE_POINTS, float("inf")
        )
    )
    actual = operators.distance_percentiles(
        make_points_df(spark, EDGE_CASE_POINTS), [25, 50], seed=1
    ).collect()
    assert [row.distance for row in actual] == [
        distances[len(distances) // 4 - 1],
        distances[len(distances) // 2 - 1],
    ]
    assert collect_rows(
        operators.distance_percentiles(make_points_df(spark, {1: [0.0]}), [5], seed=1)
    ) == [(5, 1, None)]


def test_estimated_densities_are_within_tolerance_for_nearly_all_points(
    spark, medium_data, network, checked_distances
):
    ids, estimated_rho = np.array(
        sorted(collect_rows(estimates.approx_local_density(spark, medium_data)))
    ).T
    rho = (checked_distances < 15).sum(axis=1) - 1
    assert ids.tolist() == network.table.id.tolist()
    assert (
        np.abs(estimated_rho[network.checked] - rho) <= 0.1 * rho + 0.005 * len(ids)
    ).mean() >= 0.99


@pytest.mark.parametrize("sample_size", [len(EDGE_CASE_POINTS), 20])
def test_estimated_density_peaks_match_brute_force_given_same_densities(
    spark, either_limits, sample_size
):
    actual = collect_rows(
        operators.estimate_density_peaks(
            make_points_df(spark, EDGE_CASE_POINTS), 5, 4, 1, sample_size
        )
    )
    rho = {point_id: estimate for point_id, estimate, *_ in actual}
    assert_same_rows(
        actual,
        [
            (point_id, *result)
            for point_id, result in brute_force.density_peaks_from_rho(
                EDGE_CASE_POINTS, rho, 4
            ).items()
        ],
    )
    if sample_size == len(EDGE_CASE_POINTS):
        assert all(
            int(rho[point_id]) == exact
            for point_id, (exact, *_) in brute_force.density_peaks(
                EDGE_CASE_POINTS, 5, 4
            ).items()
        )


def test_estimated_density_peaks_recover_blobs_from_small_sample(spark):
    blob_centers = np.array([[0, 0], [40, 0], [0, 40]])
    noise = np.random.default_rng(21).normal(
        scale=[[3], [4], [5]] * 2000, size=(6000, 2)
    )
    vectors = blob_centers[np.arange(6000) % 3] + noise
    points_df = make_points_df(spark, dict(enumerate(vectors.tolist())))
    labeled_df = operators.estimate_density_peaks(
        points_df, 4, 3, seed=1, sample_size=600
    )
    majority_df = (
        labeled_df.selectExpr("id % 3 AS blob", "cluster")
        .groupBy("blob", "cluster")
        .count()
        .where("count > 1980")
    )
    assert {row.cluster for row in majority_df.collect()} == {1, 2, 3}


def test_readings_inherit_cluster_from_nearest_denser_neighbor(
    spark, medium_data, network, checked_distances
):
    rows_by_id = {
        row.reading_id: row
        for row in estimates.approx_density_peaks(spark, medium_data).collect()
    }
    assert sorted(rows_by_id) == network.table.id.tolist()
    assert sorted(row.cluster for row in rows_by_id.values() if row.is_center) == [
        1,
        2,
        3,
        4,
    ]
    child_rows = [
        row
        for row in rows_by_id.values()
        if row.parent_id is not None and not row.is_center
    ]
    assert all(row.cluster == rows_by_id[row.parent_id].cluster for row in child_rows)
    assert len({row.parent_id for row in child_rows}) > 8192
    rows = [rows_by_id[reading_id] for reading_id in network.table.id]
    rho = np.array([row.rho_estimate for row in rows])
    for i, distances in zip(network.checked, checked_distances):
        if rho[i] < rho.max():
            nearest = np.where(rho > rho[i], distances, np.inf).argmin()
            assert (rows[i].parent_id, rows[i].delta) == (
                rows[nearest].reading_id,
                distances[nearest],
            )


def test_approx_decision_graph_is_within_tolerance_of_exact(spark, medium_data):
    exact = {
        row["point_id"]: row
        for row in run_sql(medium_data, peaks_sql.DECISION_GRAPH).to_pylist()
    }
    actual = estimates.approx_nearest_denser(spark, medium_data).collect()
    assert len(actual) == len(exact)
    for row in actual:
        expected = exact[row.point_id]
        assert (row.rho, row.is_root) == (
            expected["rho"],
            expected["parent_id"] is None,
        )
        assert (
            row.delta is None if row.is_root else row.delta <= 1.25 * expected["delta"]
        )


def test_approx_farthest_reading_is_within_tolerance_and_from_same_station(
    spark, medium_data, network, checked_distances
):
    result_pdf = (
        estimates.approx_farthest_distance(spark, medium_data)
        .orderBy("reading_id")
        .toPandas()
    )
    stations = network.table.station_id.to_numpy()
    farthest_idx = np.searchsorted(network.table.id, result_pdf.farthest_id)
    assert result_pdf.reading_id.tolist() == network.table.id.tolist()
    for i, distances in zip(network.checked, checked_distances):
        assert result_pdf.distance[i] >= 0.95 * distances[stations == stations[i]].max()
        if result_pdf.distance[i]:
            assert (stations[farthest_idx[i]], distances[farthest_idx[i]]) == (
                stations[i],
                result_pdf.distance[i],
            )


def test_approx_farthest_neighbors_merge_across_blocks_and_meet_tolerance_on_sphere(
    spark, tiny_limits
):
    directions = np.random.default_rng(22).normal(size=(700, 3))
    sphere = directions / np.linalg.norm(directions, axis=1, keepdims=True)
    groups = {
        "sphere": dict(enumerate(sphere.tolist())),
        "stuck": dict.fromkeys(range(70), [1.0] * 3),
        None: {5: [0.0] * 3},
    }
    rows = [
        (name, *point) for name, points in groups.items() for point in points.items()
    ]
    points_df = make_df(spark, rows, "name string, id bigint, features array<double>")
    actual = approx_farthest_neighbors(points_df, 3, 0.9, ["name"]).collect()
    assert len(actual) == len(rows)
    for name, point_id, farthest_id, distance in actual:
        exact_farthest_id, exact_distance = brute_force.farthest_point(
            groups[name], point_id
        )
        assert farthest_id != point_id and (farthest_id is None) == (
            exact_farthest_id is None
        )
        assert 0.9 * exact_distance <= distance <= exact_distance


def test_coreset_preserves_rare_outliers_and_total_weight(spark):
    vectors = np.random.default_rng(23).normal(size=(20_000, 2)).tolist() + [[1e4, 0.0]]
    x, weights = build_coreset(
        make_points_df(spark, dict(enumerate(vectors))), 2, size=1000, seed=1
    )
    assert weights[x[0] == 1e4].tolist() == [1]
    assert weights.sum() == pytest.approx(len(vectors), rel=0.1)


def test_approx_kmeans_cost_is_close_to_full_run(spark, medium_data, network):
    reference_centers = np.array(SEASON_CENTERS)
    for _ in range(100):
        labels = pairwise_distances(network.x, reference_centers).argmin(axis=1)
        reference_centers = np.array(
            [network.x[labels == label].mean(axis=0) for label in range(4)]
        )
    result_pdf = estimates.approx_kmeans(spark, medium_data).toPandas()
    distances = pairwise_distances(network.x, result_pdf[list(FEATURES)].to_numpy())
    assert result_pdf.members.tolist() == np.bincount(distances.argmin(axis=1)).tolist()
    assert result_pdf.cost.sum() == pytest.approx((distances.min(axis=1) ** 2).sum())
    assert (
        result_pdf.cost.sum()
        <= 1.03
        * (pairwise_distances(network.x, reference_centers).min(axis=1) ** 2).sum()
    )


def silhouettes(distances, sample_labels, labels):
    """Compute each sample point's silhouette score from its label and its distances to all points."""
    clusters, sizes = np.unique(labels, return_counts=True)
    is_member = clusters == sample_labels[:, None]
    mean_distances = (
        distances @ (labels[:, None] == clusters) / np.maximum(sizes - is_member, 1)
    )
    intra_dist = mean_distances[is_member]
    inter_dist = np.where(is_member, np.inf, mean_distances).min(axis=1)
    return np.where(
        is_member @ sizes > 1,
        (inter_dist - intra_dist) / np.maximum(intra_dist, inter_dist),
        0,
    )


def test_approx_silhouette_is_close_to_exact_score_on_separate_sample(
    spark, medium_data, network, checked_distances
):
    stored_centers = sorted(
        read_centers(spark, medium_data, only_in_use=False).collect()
    )
    actual = estimates.approx_silhouette(spark, medium_data).collect()
    assert {row.set_id for row in actual} == {row.set_id for row in stored_centers}
    for set_id, num_clusters, silhouette in actual:
        labels = pairwise_distances(
            network.x, [row.center for row in stored_centers if row.set_id == set_id]
        ).argmin(axis=1)
        assert num_clusters == len(set(labels))
        exact = silhouettes(checked_distances, labels[network.checked], labels).mean()
        assert silhouette == pytest.approx(exact, abs=0.02)


def test_silhouettes_are_exact_for_small_table(spark, tiny_limits):
    vectors = np.vstack([np.random.default_rng(24).normal(size=(200, 2)), [[90, 90]]])
    center_sets = [
        np.array([[-1.0, 0], [1, 0], [99, 99], [-99, 0]]),
        np.array([[0.0, 0]]),
    ]
    labels = pairwise_distances(vectors, center_sets[0]).argmin(axis=1)
    points_df = make_points_df(spark, dict(enumerate(vectors.tolist())))
    actual = sorted(
        operators.estimate_silhouettes(points_df, center_sets, seed=1).collect()
    )
    exact = silhouettes(pairwise_distances(vectors, vectors), labels, labels).mean()
    assert actual == [(0, 3, pytest.approx(exact)), (1, 1, None)]


def test_season_holdout_accuracy_is_comparable_to_nearest_centroid_baseline(
    spark, medium_data, network, tmp_path
):
    is_train = (network.table.ts < "2024-01-01").to_numpy()
    seasons = network.table.season.to_numpy()
    centroids = [
        network.x[is_train & (seasons == season)].mean(axis=0)
        for season in (1, 2, 3, 4)
    ]
    baseline = (
        pairwise_distances(network.x[~is_train], centroids).argmin(axis=1) + 1
        == seasons[~is_train]
    ).mean()
    predictions_pdf = (
        kmeans.predict_season_holdout(spark, medium_data, tmp_path)
        .orderBy("reading_id")
        .toPandas()
    )
    accuracy = (predictions_pdf.predicted_season == predictions_pdf.season).mean()
    assert predictions_pdf.reading_id.tolist() == network.table.id[~is_train].tolist()
    assert accuracy >= 0.95 * baseline
    assert spark.read.parquet(
        str(tmp_path / "score")
    ).first().accuracy == pytest.approx(accuracy)
    model_df = spark.read.parquet(str(tmp_path / "model")).select(
        "season", "cluster", "converged"
    )
    assert_same_rows(
        model_df,
        [(season, cluster, True) for season in (1, 2, 3, 4) for cluster in (1, 2, 3)],
    )


@pytest.mark.parametrize("job", [estimates.approx_silhouette, kmeans.kmeans_start_sets])
def test_results_are_unchanged_when_centers_exceed_collect_limit(
    spark, set_limits, tmp_path, job
):
    data_dir = write_edge_case_network(tmp_path)
    expected = collect_rows(job(spark, data_dir))
    set_limits({limits.COLLECTED_ROWS: 2})
    assert_same_rows(job(spark, data_dir), expected)


@pytest.mark.parametrize(
    "job, on_odd_rows, without_valid_rows",
    [
        (estimates.approx_cutoff, 3, 3),
        (estimates.approx_local_density, 184, 0),
        (estimates.approx_nearest_denser, 200, 0),
        (estimates.approx_farthest_distance, 184, 0),
        (estimates.approx_density_peaks, 184, 0),
        (estimates.approx_kmeans, 4, 4),
        (estimates.approx_silhouette, 3, 3),
        (per_file.kmeans_random_restarts, 6 * 10 * 4, 0),
    ],
)
def test_jobs_return_expected_row_counts_for_edge_case_and_invalid_input(
    spark, tmp_path_factory, job, on_odd_rows, without_valid_rows
):
    actual = collect_rows(
        job(spark, write_edge_case_network(tmp_path_factory.mktemp("odd")))
    )
    assert len(actual) == on_odd_rows
    assert all(
        np.isfinite(value)
        for row in actual
        for value in row
        if isinstance(value, float)
    )
    assert (
        len(
            collect_rows(
                job(
                    spark,
                    write_unclusterable_network(tmp_path_factory.mktemp("barren")),
                )
            )
        )
        == without_valid_rows
    )


def test_predicted_season_is_null_without_training_data(spark, tmp_path):
    predictions_df = kmeans.predict_season_holdout(
        spark, write_edge_case_network(tmp_path), before="2000-01-01"
    )
    assert [row.predicted_season for row in predictions_df.collect()] == [None] * 184
