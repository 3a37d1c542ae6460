"""Tests for partitioning and shuffles in the per-file jobs. All export lines are synthetic."""

import pyarrow.parquet as pq

from airstrata import limits
from airstrata.plans.per_file import density_peaks_stability, kmeans_job
from airstrata.plans.per_file_sql import FOLD_STABILITY
from tests.tables import assert_matches_sql, export_line_rows, write_table
from tests.test_plans import get_final_plan


def make_export_lines(num_readings):
    rows = (
        f"2023-{i % 12 + 1}-1T0:0:0;{i * 7 % 41};{i * i % 53};100000;9;9;9"
        for i in range(num_readings)
    )
    return ["time;temperature;humidity;pressure;pm1;pm25;pm10", *rows]


def test_listing_and_plot_partitions_are_sized_by_row_count(
    spark, set_limits, tmp_path
):
    set_limits({limits.TASK_ROWS: 150})
    header = "time;temperature;humidity;pressure;pm1;pm25;pm10"
    lines = [
        header,
        *(
            f"2023-{month}-1T0:0:0;{3 * month};{8 * month};100000;9;9;9"
            for month in (1, 7)
        ),
    ]
    data_dir = write_table(
        tmp_path, "export_lines", export_line_rows(dict.fromkeys(range(200), lines))
    )
    assert (
        kmeans_job(
            spark, data_dir, tmp_path / "out", metrics=["euclidean", "cosine"]
        ).count()
        == 800
    )
    for table in ("listing", "plots/by_cluster", "plots/by_season"):
        assert (
            max(
                pq.read_metadata(part).num_rows
                for part in (tmp_path / "out" / table).glob("*.parquet")
            )
            <= 300
        )


def test_all_folds_of_a_file_share_one_shuffle(spark, tmp_path):
    data_dir = write_table(
        tmp_path,
        "export_lines",
        export_line_rows({1: make_export_lines(30), 2: make_export_lines(12)}),
    )
    scoring_plan, clustering_plan = get_final_plan(
        density_peaks_stability(spark, data_dir)
    ).split("FlatMapGroupsInArrow")
    assert clustering_plan.count("Exchange") == 1 and "Generate" not in clustering_plan
    assert scoring_plan.count("Exchange") <= 2 and "Window" not in scoring_plan


def test_stability_handles_varied_file_sizes_duplicates_and_malformed_rows(
    spark, set_limits, tmp_path
):
    set_limits({limits.PEAKS_GROUP_POINTS: 25})
    header, reading = make_export_lines(1)
    files = {
        1: make_export_lines(30),
        2: make_export_lines(20),
        3: [header, reading],
        4: [header],
        5: [header, *[reading] * 7],
    }
    files[6] = [header, reading, "", "n/a", ";;;;;;", f"{reading};9", reading]
    lines = [
        *export_line_rows(files),
        (2, 10_000, None),
        (None, 0, header),
        (None, 50, reading),
    ]
    stability_df = density_peaks_stability(
        spark, write_table(tmp_path, "export_lines", lines)
    )
    (tmp_path / "named").mkdir()
    reference_dir = write_table(
        tmp_path / "named", "export_lines", export_line_rows(files)
    )
    assert_matches_sql(stability_df, reference_dir, FOLD_STABILITY)
