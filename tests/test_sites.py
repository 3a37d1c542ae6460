"""Tests for propagating results from deduplicated points to their duplicates."""

from airstrata import limits
from airstrata.operators.neighbors import expand_to_duplicates
from tests.tables import assert_same_rows, with_read_counter, make_df, make_points_df


def test_points_are_read_once_when_low_weight_unique_points_exceed_broadcast_limit(
    spark, set_limits
):
    set_limits({limits.BROADCAST_BYTES: 0})
    points_df, read_counter = with_read_counter(
        make_points_df(spark, {1: [0.0], 2: [-0.0], 3: [5.0], 4: [7.0], 5: [7.0]})
    )
    rows = [(1, 2, [0.0], 10), (3, 1, [5.0], 30), (4, 2, [7.0], 40)]
    unique_df = make_df(
        spark, rows, "id bigint, weight bigint, features array<double>, rho bigint"
    )
    assert_same_rows(
        expand_to_duplicates(unique_df, points_df, []),
        [(1, 10), (2, 10), (3, 30), (4, 40), (5, 40)],
    )
    assert read_counter.value == 5
