"""Tests for tracing k-means convergence per iteration."""

from airstrata.operators.kmeans import trace_convergence
from airstrata.operators.lloyd import KMeansRun
from tests.tables import assert_same_rows, with_read_counter, make_points_df


def test_trace_reuses_fitted_blocks_without_rereading_input(spark):
    points_df, read_counter = with_read_counter(
        make_points_df(spark, {1: [0.0], 2: [2.0], 3: [10.0], 4: [12.0]})
    )
    assert_same_rows(
        trace_convergence(points_df, KMeansRun([[0], [10]])), [(0, 4, 8.0), (1, 0, 4.0)]
    )
    assert read_counter.value == 4
