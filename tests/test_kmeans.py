"""Tests for k-means and nearest-center assignment against brute-force implementations."""

import json
import random
from dataclasses import asdict

import numpy as np
import pytest

from airstrata import limits
from airstrata.functions.metrics import NAMED_METRICS, Metric, as_metric
from airstrata.operators import centers, kmeans, starts
from airstrata.operators.lloyd import Block, KMeansRun, UpdateRules
from airstrata.operators.passes import Border, Outlook
from airstrata.plans import per_file
from airstrata.plans.ingest import load_readings
from tests import brute_force
from tests.tables import assert_same_rows, make_df, max_partition_size, make_points_df

MODEL_FIELDS = ("centers", "members", "updates", "converged")
INITIAL_CENTERS = [[-20, 5, 0], [0, 0, 0], [10, 10, 10], [10, 10, 10], [9999, 0, 0]]
LEGACY_RULES = UpdateRules(moving=(0, 2), sequential=True)


def cloud(seed, count):
    """Generate a wide, integer-valued Gaussian blob on which k-means converges slowly, plus a zero vector."""
    rng = random.Random(seed)
    return [
        [float(round(rng.gauss(5, 12))) for _ in range(3)] for _ in range(count - 1)
    ] + [[0.0, 0.0, 0.0]]


def make_block(vectors):
    return Block.unweighted(np.array(vectors, dtype=float).T)


def finished(vectors, initial_centers, **options):
    run = KMeansRun(initial_centers, **options)
    run.finish_on(make_block(vectors))
    return run


def test_empty_clusters_and_frozen_coordinates_are_not_updated():
    vectors = [[0, 0], [2, 4], [10, 10], [12, 14]]
    init = [[0, 0], [9, 9], [99, 99]]
    assert finished(vectors, init).centers.tolist() == [[1, 2], [11, 12], [99, 99]]
    assert finished(vectors, init, rules=UpdateRules(moving=(0,))).centers.tolist() == [
        [1, 0],
        [11, 9],
        [99, 99],
    ]


def test_sequential_and_batch_updates_can_converge_to_different_centers():
    vectors, init = [[0], [4], [6], [10]], [[0], [11]]
    batch_run = finished(vectors, init)
    sequential_run = finished(vectors, init, rules=UpdateRules(sequential=True))
    assert (batch_run.centers.tolist(), batch_run.updates) == ([[2], [8]], 1)
    assert (sequential_run.centers.tolist(), sequential_run.updates) == (
        [[10 / 3], [10]],
        2,
    )


@pytest.mark.parametrize("max_updates", [1, 2, 3, 4, 299, 300])
def test_oscillating_run_returns_centers_from_last_update(max_updates):
    def negative_distance(a, b):
        return -abs(a[0] - b[0])

    vectors, init = [[0], [1], [10]], [[2], [7]]
    run = finished(
        vectors,
        init,
        metric=as_metric(negative_distance),
        rules=UpdateRules(max_updates),
    )
    expected, _, updates, converged = brute_force.kmeans(
        vectors, init, negative_distance, max_updates
    )
    assert (run.centers.tolist(), run.updates, run.converged) == (
        expected,
        updates,
        converged,
    )
    assert not converged


@pytest.mark.parametrize(
    "rules", [UpdateRules(), LEGACY_RULES], ids=["standard", "legacy"]
)
@pytest.mark.parametrize("metric", NAMED_METRICS.values(), ids=NAMED_METRICS)
def test_updates_using_only_border_points_match_full_run(metric, rules):
    num_passes = num_steps = 0
    for seed in range(10):
        vectors = cloud(seed, 3000)
        run = KMeansRun(INITIAL_CENTERS, metric, rules)
        with np.errstate(all="ignore"):
            while not run.finished:
                outlook = Outlook.of(run)
                Border.merge(
                    [Border.of(make_block(vectors), outlook, 1200)], 800
                ).advance(run, outlook)
                run.restore(json.loads(json.dumps(run.state())))
                num_passes += 1
        assert (
            run.state() | {"horizon": 0}
            == finished(vectors, INITIAL_CENTERS, metric=metric, rules=rules).state()
        )
        num_steps += run.updates * (len(INITIAL_CENTERS) if rules.sequential else 1)
    assert num_passes < num_steps / 2


def test_runs_with_different_metrics_can_be_fitted_together(spark, set_limits):
    set_limits({limits.BORDER_POINTS: 100})
    vectors = cloud(12, 400) + [[7.0, 7.0, 7.0]] * 200
    unoptimized_metric = Metric("cityblock", NAMED_METRICS["cityblock"].between)
    runs = [KMeansRun(INITIAL_CENTERS, metric) for metric in NAMED_METRICS.values()]
    runs += [
        KMeansRun(INITIAL_CENTERS[:3], unoptimized_metric, UpdateRules(max_updates=4))
    ]
    expected = [
        (
            run_id,
            *brute_force.kmeans(
                vectors,
                run.centers,
                brute_force.METRICS[run.metric.name],
                **asdict(run.rules),
            ),
        )
        for run_id, run in enumerate(runs)
    ]
    assert_same_rows(
        kmeans.fit(make_points_df(spark, dict(enumerate(vectors))), runs).select(
            "run", *MODEL_FIELDS
        ),
        expected,
    )


def test_fit_tolerates_cache_eviction(spark, set_limits):
    set_limits({limits.BORDER_POINTS: 100})
    vectors = cloud(13, 400)
    rules = UpdateRules(max_updates=3)
    points_df = make_points_df(spark, dict(enumerate(vectors)))
    model_df = kmeans.fit(
        points_df,
        [KMeansRun(INITIAL_CENTERS, rules=rules)],
        after_pass=spark.catalog.clearCache,
    )
    assert_same_rows(
        model_df.select(*MODEL_FIELDS),
        [brute_force.kmeans(vectors, INITIAL_CENTERS, **asdict(rules))],
    )


def test_border_points_are_tree_reduced_across_many_partitions(spark, set_limits):
    set_limits({limits.FANOUT: 2, limits.BORDER_POINTS: 200})
    vectors = cloud(13, 900)
    rules = UpdateRules(max_updates=3)
    model_df = kmeans.fit(
        make_points_df(spark, dict(enumerate(vectors))).repartition(8),
        [KMeansRun(INITIAL_CENTERS, rules=rules)],
    )
    assert_same_rows(
        model_df.select(*MODEL_FIELDS),
        [brute_force.kmeans(vectors, INITIAL_CENTERS, **asdict(rules))],
    )


def test_groups_of_any_size_are_fitted_independently(spark, either_limits):
    groups = {
        "large": cloud(14, 200),
        None: cloud(15, 70),
        "small": cloud(16, 30),
        "zero": cloud(17, 1),
    }
    rows = [
        (name, *point)
        for name, vectors in groups.items()
        for point in enumerate(vectors)
    ]
    metric_names = ["euclidean", "cosine"]
    models_df = kmeans.fit_groups(
        make_df(spark, rows, "name string, id bigint, features array<double>"),
        ["name"],
        make_df(
            spark,
            [(name, INITIAL_CENTERS) for name in [*groups, "no points"]],
            "name string, start array<array<double>>",
        ),
        [NAMED_METRICS[name] for name in metric_names],
    )
    expected = [
        (
            group,
            name,
            *brute_force.kmeans(vectors, INITIAL_CENTERS, brute_force.METRICS[name]),
        )
        for group, vectors in groups.items()
        for name in metric_names
    ]
    assert_same_rows(models_df.select("name", "metric", *MODEL_FIELDS), expected)


@pytest.mark.parametrize("extra_centers", [0, 40], ids=["inlined", "in a UDF"])
def test_assign_nearest_skips_undefined_distances_and_breaks_ties_by_lowest_id(
    spark, either_limits, extra_centers
):
    points = dict(enumerate(cloud(18, 60)))
    center_sets = {
        "many": INITIAL_CENTERS + cloud(19, 41)[:extra_centers],
        None: [[0, 0, 0]],
    }
    rows = [
        (name, 10 * i, center)
        for name, center_set in center_sets.items()
        for i, center in enumerate(center_set, start=1)
    ]
    centers_df = make_df(
        spark, rows[::-1], "name string, cluster int, center array<double>"
    )
    assigned_df = centers.assign_nearest(
        make_points_df(spark, points), centers_df, 3, ["name"], NAMED_METRICS
    )

    def find_nearest(vector, center_set):
        for metric in brute_force.METRICS.values():
            distance, cluster_no = brute_force.nearest_center(
                vector, center_set, metric
            )
            yield from (cluster_no and 10 * cluster_no, distance)

    expected = [
        (i, name, *find_nearest(vector, center_set))
        for i, vector in points.items()
        for name, center_set in center_sets.items()
    ]
    assert_same_rows(
        assigned_df.select(
            "id", "name", *(f"{name}.*" for name in NAMED_METRICS)
        ).collect(),
        expected,
    )


def test_assign_nearest_falls_back_to_neighbor_search_for_many_centers(
    spark, set_limits
):
    set_limits({limits.COLLECTED_ROWS: 10, limits.TILE_POINTS: 20})
    points = dict(enumerate(cloud(18, 60)))
    center_sets = {"many": INITIAL_CENTERS + cloud(19, 40), None: [[0, 0, 0]]}
    rows = [
        (name, *entry)
        for name, center_set in center_sets.items()
        for entry in enumerate(center_set, start=1)
    ]
    centers_df = make_df(spark, rows, "name string, cluster int, center array<double>")
    assigned_df = centers.assign_nearest(
        make_points_df(spark, points), centers_df, 3, ["name"]
    )
    expected = [
        (i, name, *brute_force.nearest_center(points[i], center_sets[name]))
        for i in points
        for name in center_sets
    ]
    assert_same_rows(
        assigned_df.select("id", "name", "nearest.distance", "nearest.cluster"),
        expected,
    )


def test_random_centers_cover_rounded_range_excluding_upper_bound(spark):
    ranges_df = starts.feature_ranges(
        make_points_df(spark, {1: [-2.5, 7.4], 2: [2.5, 6.5]}), [], 2
    )
    centers_expr = starts.random_centers_expr(
        2, ["wide", "narrow"], starts.make_independent_rng(1, ["attempt"])
    )
    rows = (
        ranges_df.selectExpr("*", "explode(sequence(1, 100)) AS attempt")
        .selectExpr(f"explode({centers_expr})")
        .collect()
    )
    assert {tuple(center) for (center,) in rows} == {
        (value, 7) for value in range(-3, 3)
    }


def test_random_restarts_match_brute_force_and_flag_lowest_cost_run(
    spark, small_data, tmp_path
):
    vectors_by_file = {}
    for row in load_readings(spark, small_data).orderBy("id").collect():
        vectors_by_file.setdefault(row.file_id, []).append(row.features)
    result = sorted(
        per_file.kmeans_random_restarts(spark, small_data, tmp_path, runs=3).collect()
    )
    assert len(result) == len(vectors_by_file) * 3 * 4
    for offset in range(0, len(result), 4):
        run_rows = result[offset : offset + 4]
        vectors = vectors_by_file[run_rows[0].file_id]
        final_centers, cluster_sizes, *_ = brute_force.kmeans(
            vectors, [row.start_center for row in run_rows]
        )
        cost = sum(
            brute_force.nearest_center(vector, final_centers)[0] ** 2
            for vector in vectors
        )
        assert [(row.center, row.members) for row in run_rows] == list(
            zip(final_centers, cluster_sizes)
        )
        assert {row.points for row in run_rows} == {len(vectors)}
        assert run_rows[0].cost == pytest.approx(cost)
    min_costs = [
        (file_id, min(row.cost for row in result if row.file_id == file_id))
        for file_id in vectors_by_file
    ]
    assert_same_rows(
        [(row.file_id, row.cost) for row in result if row.is_best], min_costs * 4
    )
    assert_same_rows(
        spark.read.parquet(str(tmp_path / "best_centers")).select("file_id", "cost"),
        min_costs * 4,
    )


def test_blocks_from_large_input_split_are_repartitioned(spark, set_limits):
    set_limits({limits.TASK_ROWS: 50})
    vectors = cloud(13, 400)
    rules = UpdateRules(max_updates=3)
    points_df = make_points_df(spark, dict(enumerate(vectors))).coalesce(1)
    assert (
        max_partition_size(kmeans._pack_blocks(points_df, "NULL", group=None), "size")
        <= 50
    )
    model_df = kmeans.fit(points_df, [KMeansRun(INITIAL_CENTERS, rules=rules)])
    assert_same_rows(
        model_df.select(*MODEL_FIELDS),
        [brute_force.kmeans(vectors, INITIAL_CENTERS, **asdict(rules))],
    )
