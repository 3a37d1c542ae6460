"""Tests for sweeps that distribute cutoffs across tasks. All survey points are synthetic."""

from airstrata import limits
from airstrata.plans.peaks import sweep_cutoffs
from tests import brute_force
from tests.tables import assert_same_rows, max_partition_size, write_table


def test_each_cutoff_matches_brute_force_and_is_partitioned_separately(
    spark, set_limits, tmp_path
):
    points = {
        point_id: [point_id * 7 % 61, point_id * point_id % 23, 0, 0]
        for point_id in range(60)
    }
    set_limits({limits.TASK_ROWS: len(points), limits.TILE_POINTS: 12})
    data = write_table(
        tmp_path,
        "survey_points",
        [(point_id, None, vector) for point_id, vector in points.items()],
    )
    sweep_df = sweep_cutoffs(spark, data, first=12, last=14)
    expected = [
        (cutoff, point_id, rho, is_center, cluster)
        for cutoff in (12, 13, 14)
        for point_id, (rho, _, _, is_center, cluster) in brute_force.density_peaks(
            points, cutoff, 4
        ).items()
    ]
    assert_same_rows(sweep_df, expected)
    assert max_partition_size(sweep_df) == len(points)
