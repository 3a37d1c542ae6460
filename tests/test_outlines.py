"""Tests for partitioning in approximate farthest-neighbor search."""

from airstrata import limits
from airstrata.operators.outlines import approx_farthest_neighbors
from tests.tables import assert_same_rows, max_partition_size, make_points_df


def test_points_per_partition_are_bounded(spark, set_limits):
    set_limits({limits.TASK_ROWS: 100})
    farthest_df = approx_farthest_neighbors(
        make_points_df(spark, {i: [float(i)] for i in range(600)}), 1, 0.95
    )
    assert_same_rows(
        farthest_df,
        [(i, 599 if i < 300 else 0, float(max(i, 599 - i))) for i in range(600)],
    )
    assert max_partition_size(farthest_df) <= 150
