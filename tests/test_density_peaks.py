"""Tests for density peaks clustering against hand-computed examples and a brute-force reference."""

import random
from dataclasses import asdict

import pytest

from airstrata import limits
from airstrata.operators import density_peaks as peaks
from airstrata.operators.chains import propagate_labels
from airstrata.operators.density_peaks import PeakRules
from tests import brute_force
from tests.tables import (
    assert_same_rows,
    make_df,
    max_partition_size,
    make_points_df,
    collect_rows,
)

RESULT_COLUMNS = ("id", "rho", "parent_id", "delta", "is_center", "cluster")
LEGACY_RULES = PeakRules(count_self=True, farthest_delta=True)


def make_1d_points(*positions):
    return {point_id: [float(position)] for point_id, position in enumerate(positions)}


def make_grouped_df(spark, groups):
    rows = [
        (name, *point) for name, points in groups.items() for point in points.items()
    ]
    return make_df(spark, rows, "name string, id bigint, features array<double>")


def test_clusters_two_blobs_with_outlier(spark):
    labeled_df = peaks.density_peaks(
        make_points_df(spark, make_1d_points(0, 1, 2, 3, 4, 20, 22, 24, 50)),
        cutoff=3,
        clusters=2,
    )
    _, rho, parents, deltas, _, clusters = zip(
        *sorted(collect_rows(labeled_df.select(*RESULT_COLUMNS)))
    )
    assert rho == (2, 3, 4, 3, 2, 1, 2, 1, 0)
    assert parents == (1, 2, None, 2, 3, 6, 3, 6, 7)
    assert deltas == (1, 1, 48, 1, 1, 2, 19, 2, 26)
    assert clusters == (1, 1, 1, 1, 1, 2, 2, 2, 2)


def test_legacy_rules_can_place_both_centers_in_one_blob(spark):
    points_df = make_grouped_df(
        spark, {"line": make_1d_points(0, 1, 2, 3, 4, 20, 22, 24, 50)}
    )
    labeled_df = peaks.density_peaks(points_df, 3, 2, ["name"], LEGACY_RULES)
    _, gammas, clusters = zip(
        *sorted(collect_rows(labeled_df.select("id", "gamma", "cluster")))
    )
    assert gammas == (150, 196, 240, 188, 138, 60, 84, 52, 50)
    assert clusters == (2, 2, 1, 1, 1, 1, 1, 1, 1)


def test_points_under_non_center_root_are_unassigned(spark):
    graph_df = peaks.decision_graph(
        make_points_df(spark, make_1d_points(0, 1, 2, 10, 11, 12)), 1.5
    )
    expected = {
        1: (1, 1, 1, None, None, None),
        2: (1, 1, 1, 2, 2, 2),
        9: (3, 1, 4, 5, 2, 6),
    }
    assert_same_rows(
        peaks.cut_for_each_count(graph_df, list(expected)),
        [
            (count, *assignment)
            for count, clusters in expected.items()
            for assignment in enumerate(clusters)
        ],
    )


@pytest.mark.parametrize("keys", [[], ["name"]], ids=["tiled", "in one task"])
def test_outlier_with_overflowing_distances_is_not_a_center(spark, keys):
    labeled_df = peaks.density_peaks(
        make_grouped_df(spark, {"line": make_1d_points(1e300, 0, 1, 2)}), 1.5, 1, keys
    )
    assert_same_rows(
        labeled_df.where("is_center OR gamma = 0").select("id", "is_center"),
        [(0, False), (2, True)],
    )


@pytest.mark.parametrize(
    "rules", [PeakRules(), LEGACY_RULES], ids=["standard", "legacy"]
)
def test_groups_of_any_size_match_brute_force(spark, either_limits, rules):
    groups = {
        "large": brute_force.make_edge_case_points(seed=6),
        None: dict(
            enumerate(brute_force.make_edge_case_points(seed=7, count=90).values())
        ),
        "small": dict(
            enumerate(brute_force.make_edge_case_points(seed=8, count=20).values())
        ),
        "isolated": {point_id: [100.0 * point_id, 0.0, 0.0] for point_id in range(40)},
        "stuck": dict.fromkeys(range(50), [1.0, -0.0, 1.0]) | {50: [1.0, 0.0, 1.0]},
        "lone": {3: [1.0, 2.0, 3.0]},
    }
    expected = [
        (name, point_id, *result)
        for name, points in groups.items()
        for point_id, result in brute_force.density_peaks(
            points, 5, 4, **asdict(rules)
        ).items()
    ]
    labeled_df = peaks.density_peaks(
        make_grouped_df(spark, groups), 5, 4, ["name"], rules
    )
    assert_same_rows(labeled_df.select("name", *RESULT_COLUMNS), expected)


def test_cutoff_sweep_matches_separate_runs(spark, tiny_limits):
    points = brute_force.make_edge_case_points(seed=9, count=150)
    cutoffs = [2.0, 4.5]
    sweep_df = peaks.cut_by_rank(
        peaks.decision_graphs(make_points_df(spark, points), cutoffs), 3, ["cutoff"]
    )
    expected = [
        (cutoff * 2, point_id, *result)
        for cutoff in cutoffs
        for point_id, result in brute_force.density_peaks(points, cutoff, 3).items()
    ]
    assert_same_rows(
        sweep_df.selectExpr("int(cutoff * 2)", *RESULT_COLUMNS),
        [(int(key), *rest) for key, *rest in expected],
    )


def test_approximate_parents_are_exact_below_cutoff_and_within_tolerance_above(
    spark, set_limits
):
    set_limits({limits.TILE_POINTS: 4})
    points = brute_force.make_edge_case_points(seed=10)
    exact = brute_force.density_peaks(points, 3, 1)
    actual = peaks.find_approximate_parents(
        make_points_df(spark, points), 3, tolerance=1.25
    ).collect()
    assert len(actual) == len(points)
    for point_id, rho, parent_id, delta in actual:
        exact_rho, exact_parent_id, exact_delta, *_ = exact[point_id]
        assert rho == exact_rho
        if exact_parent_id is None or exact_delta < 3:
            assert parent_id == exact_parent_id
        else:
            assert exact[parent_id][0] > rho
            assert (
                delta
                == brute_force.euclidean(points[point_id], points[parent_id])
                <= 1.25 * exact_delta
            )


def test_labels_propagate_through_long_shuffled_chains(spark, set_limits):
    set_limits({limits.TASK_ROWS: 100})
    labels = {100: "upper", 350: "lower"}
    edges = [
        (point_id, point_id - 1 if point_id else None, labels.get(point_id))
        for point_id in range(600)
    ] + [(900, 901, None)]
    random.Random(11).shuffle(edges)

    def get_label_and_hops(point_id):
        source_id = max(
            (labeled_id for labeled_id in labels if labeled_id <= point_id < 600),
            default=None,
        )
        return (
            (None, None)
            if source_id is None
            else (labels[source_id], point_id - source_id)
        )

    result_df = propagate_labels(
        make_df(spark, edges, "id bigint, parent_id bigint, name string"), "name"
    )
    assert_same_rows(
        result_df.select("id", "name", "hops"),
        [(point_id, *get_label_and_hops(point_id)) for point_id, _, _ in edges],
    )


def test_partition_size_stays_bounded_with_multiple_cutoffs(spark, set_limits):
    set_limits({limits.TASK_ROWS: 100})
    graphs_df = peaks.build_decision_graphs(
        make_points_df(spark, make_1d_points(*range(200))), [2, 3, 4, 5, 6]
    )
    assert max_partition_size(graphs_df) <= 150


def test_each_fold_matches_separate_run_and_includes_full_run_labels(spark):
    groups = {
        None: brute_force.make_edge_case_points(seed=12, count=60),
        "lone": {3: [1.0, 2.0, 3.0]},
    }
    expected = []
    for name, points in groups.items():
        full_run = brute_force.density_peaks(points, 5, 4)
        for fold in range(3):
            fold_run = brute_force.density_peaks(
                {
                    point_id: points[point_id]
                    for point_id in points
                    if point_id % 3 != fold
                },
                5,
                4,
            )
            expected += [
                (name, fold, point_id, *result, *full_run[point_id][-2:])
                for point_id, result in fold_run.items()
            ]
    folds_df = peaks.density_peaks(
        make_grouped_df(spark, groups), 5, 4, ["name"], folds=3
    )
    assert_same_rows(
        folds_df.select(
            "name", "fold", *RESULT_COLUMNS, "full_is_center", "full_cluster"
        ),
        expected,
    )
