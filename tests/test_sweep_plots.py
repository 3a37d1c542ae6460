"""Tests for the plot data of sweeps that distribute cutoffs across tasks. All survey points are synthetic."""

from airstrata import limits
from airstrata.operators import density_peaks
from airstrata.plans import peaks
from airstrata.plans.peaks import sweep_scatter_bins
from tests.tables import assert_same_rows, max_partition_size, write_table


def test_cutoff_outside_sweep_is_partitioned_separately(
    spark, set_limits, tmp_path, monkeypatch
):
    set_limits({limits.TASK_ROWS: 6})
    points = [
        (point_id, None, [x, 0, 3, -0.5])
        for point_id, x in enumerate([0, 10, 20, 100, 110, 120])
    ]
    graphs = []
    original_fn = density_peaks.decision_graphs
    monkeypatch.setattr(
        density_peaks,
        "decision_graphs",
        lambda *args: graphs.append(original_fn(*args)) or graphs[0],
    )
    data = write_table(tmp_path, "survey_points", points)
    bins_df = sweep_scatter_bins(
        spark, data, cutoffs=(12, 13, 1), counts=(2, 2, 1), clusters=2, cutoff=14.5
    )
    runs = [("cutoff", 12), ("cutoff", 13), ("clusters", 2)]
    assert_same_rows(
        bins_df, [(*run, cluster, 1, -1, 3) for run in runs for cluster in (1, 2)]
    )
    assert max_partition_size(graphs[0]) == len(points)


def test_labels_from_all_runs_are_binned_with_bounded_partition_size(
    spark, set_limits, tmp_path, monkeypatch
):
    set_limits({limits.TASK_ROWS: 400})
    points = [
        (point_id, None, [point_id * 7 % 401, point_id * point_id % 23, 3, 5])
        for point_id in range(400)
    ]
    captured_dfs, original_fn = [], peaks.scatter_bins
    monkeypatch.setattr(
        peaks,
        "scatter_bins",
        lambda df, *args: captured_dfs.append(df) or original_fn(df, *args),
    )
    bins_df = sweep_scatter_bins(
        spark, write_table(tmp_path, "survey_points", points), cutoffs=(15, 15, 1)
    )
    runs = [("cutoff", 15), *(("clusters", count) for count in range(1, 9))]
    assert_same_rows(
        bins_df.groupBy("sweep", "setting").sum("n"),
        [(*run, len(points)) for run in runs],
    )
    assert max_partition_size(captured_dfs[0]) <= 600


def test_labels_are_exploded_by_cluster_count_after_shuffle(
    spark, tmp_path, monkeypatch
):
    points = [(point_id, None, [point_id, 0, 3, 5]) for point_id in range(20)]
    captured_dfs, original_fn = [], peaks.scatter_bins
    monkeypatch.setattr(
        peaks,
        "scatter_bins",
        lambda df, *args: captured_dfs.append(df) or original_fn(df, *args),
    )
    sweep_scatter_bins(
        spark, write_table(tmp_path, "survey_points", points), cutoffs=(15, 15, 1)
    )
    count_sweep_plan = (
        captured_dfs[0]
        ._jdf.queryExecution()
        .optimizedPlan()
        .children()
        .last()
        .toString()
    )
    assert count_sweep_plan.rindex("Generate") < count_sweep_plan.index("Repartition")


def test_duplicate_ids_count_as_neighbors_and_invalid_vectors_are_dropped(
    spark, tmp_path
):
    vectors = [
        (1, [0, 0, 3, 5]),
        (1, [0, 0, 3, 5]),
        (2, [9, 0, 3, 5]),
        (3, [18, 0, 3, 5]),
        (3, [18, 0, 5, 5]),
    ]
    vectors += [
        (4, None),
        (5, []),
        (6, [0, None, 3, 5]),
        (7, [0, 0, float("nan"), 5]),
        (8, [0, 0, 3, 1e30]),
    ]
    data = write_table(
        tmp_path,
        "survey_points",
        [(point_id, None, vector) for point_id, vector in vectors],
    )
    bins_df = sweep_scatter_bins(
        spark, data, cutoffs=(15, 15, 1), counts=(1, 1, 1), clusters=1
    )
    expected_bins = [(1, 0, 5), (2, 0, 2), (1, None, 1)]
    assert_same_rows(
        bins_df,
        [
            (*run, 1, *row)
            for run in [("cutoff", 15), ("clusters", 1)]
            for row in expected_bins
        ],
    )
