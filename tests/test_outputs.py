"""Tests for job output tables and parameters, using a sensor network small enough to verify by hand.

All readings and export lines, including malformed ones, are synthetic.
"""

from datetime import date, datetime

import pytest
from airstrata.operators.reports import scatter_bins
from airstrata.plans import evaluation, ingest, kmeans, peaks, per_file, reports
from airstrata.storage.folders import Location
from tests.tables import assert_same_rows, export_line_rows, write_table

COLD = [0.0, 80.0, 1010.0, 40.0]
WARM = [20.0, 60.0, 1010.0, 5.0]
# Collinear points: three-point clusters around 10 and 110, and an outlier attached to the first. The fixture adds an invalid row.
SURVEYED_POSITIONS = {1: 0, 2: 10, 3: 20, 4: 100, 5: 110, 6: 120, 7: -50}
# Month, temperature, pm1, pm25 and pm10 of each row of two export files.
EXPORTED_READINGS = {
    1: [(1, -4, 40, -0.9, 55), (1, -2, 40, -1.6, 55), (1, 0, "n/a", 0, 0)],
    2: [(7, 20, 5, 19.9, 20)],
}


@pytest.fixture(scope="module")
def data(tmp_path_factory):
    def make_reading(reading_id, month, temperature):
        _, humidity, _, pm1 = COLD if month == 1 else WARM
        return (
            reading_id,
            1,
            month and datetime(2023, month, 1),
            datetime(2024, 1, 1),
            temperature,
            humidity,
            101000.0,
            pm1,
            1,
            1,
        )

    data_dir = tmp_path_factory.mktemp("network")
    readings = [
        (1, 1, -4),
        (2, 1, 2),
        (3, 7, 20),
        (4, 7, 24),
        (5, None, 0),
        (6, 7, None),
    ]
    write_table(
        data_dir, "sensor_readings", [make_reading(*values) for values in readings]
    )
    write_table(
        data_dir, "outside_labels", [(1, 9, 7), (2, 9, None), (3, 9, 3), (4, 9, 7)]
    )
    write_table(data_dir, "center_sets", [(5, 2, True, *COLD), (5, 8, True, *WARM)])
    points = [
        (point_id, date(2023, 1, 1), [east, 0, 3, -0.5])
        for point_id, east in SURVEYED_POSITIONS.items()
    ]
    write_table(data_dir, "survey_points", [*points, (8, None, [1.0])])
    header = "time;temperature;humidity;pressure;pm1;pm25;pm10"
    files = {
        file_id: [
            header,
            *("2023-{}-1T0:0:0;{};50;100000;{};{};{}".format(*row) for row in rows),
        ]
        for file_id, rows in EXPORTED_READINGS.items()
    }
    return write_table(data_dir, "export_lines", export_line_rows(files))


@pytest.fixture
def output(spark, tmp_path):
    return Location(spark, str(tmp_path))


def read_output_table(output, name, *columns):
    return (output / name).read_table().selectExpr(*columns)


def test_listing_is_partitioned_by_labeling_and_cluster(spark, data, output):
    evaluation.cluster_listing(spark, data, output.path)
    assert_same_rows(
        read_output_table(
            output, "listing/labeling_id=9/label_no=7", "reading_id", "position"
        ),
        [(1, 2), (4, 3)],
    )
    assert_same_rows(
        read_output_table(output, "listing", "label_no", "position"),
        [(3, 1), (7, 2), (7, 3), (None, 4)],
    )


def test_scatter_report_is_partitioned_by_label_kind_and_axes(
    spark, data, output, tmp_path
):
    reports.scatter_report(spark, data, output.path)
    assert len(list(tmp_path.glob("scatter_report/*/*/y_name=*"))) == 9
    plot_df = read_output_table(
        output, "scatter_report/label_kind=season/x_name=humidity/y_name=pm1", "*"
    )
    assert_same_rows(plot_df, [(1, 16, 4, 2), (3, 12, 0, 2)])


def test_prepare_points_quarantines_invalid_readings(spark, data, output):
    ingest.prepare_points(spark, data, output.path)
    assert_same_rows(
        read_output_table(output, "quarantine", "reading_id", "reason"),
        [(5, "ts"), (6, "temperature")],
    )


def test_network_job_writes_quarantine_centers_and_score(spark, data, output):
    kmeans.kmeans_network_job(spark, data, output.path, start=[COLD, WARM])
    assert_same_rows(
        read_output_table(output, "quarantine", "reading_id", "reason"),
        [(5, "ts"), (6, "temperature")],
    )
    assert_same_rows(
        read_output_table(
            output, "centers", "cluster", "members", "temperature", "cost"
        ),
        [(1, 2, -1.0, 18.0), (2, 2, 22.0, 8.0)],
    )
    assert_same_rows(
        read_output_table(output, "score", "points", "correct", "ari"), [(4, 4, 1.0)]
    )


def test_start_sets_job_writes_final_centers_with_original_ids(spark, data, output):
    kmeans.kmeans_start_sets(spark, data, output.path)
    assert_same_rows(
        read_output_table(
            output, "centers", "set_id", "cluster_no", "members", "center[0]"
        ),
        [(5, 2, 2, -1.0), (5, 8, 2, 22.0)],
    )


def test_survey_job_writes_quarantine_and_counts(spark, data, output):
    # Both cluster midpoints are roots. The one at 110 has the larger farthest-point distance, so only its cluster is assigned.
    peaks.density_peaks_survey_job(spark, data, output.path, clusters=1)
    assert_same_rows(read_output_table(output, "quarantine", "point_id"), [(8,)])
    assert_same_rows(
        read_output_table(output, "counts", "points", "unassigned"), [(7, 4)]
    )


@pytest.mark.parametrize(
    "job, options, own_table, rows",
    [
        (per_file.density_peaks_job, {}, "decision_graph", [(1, 2), (2, 1)]),
        (per_file.kmeans_job, {"metrics": ["cityblock"]}, "centers", [(1, 4), (2, 4)]),
    ],
)
def test_per_file_job_outputs_are_keyed_by_file_id(
    spark, data, output, job, options, own_table, rows
):
    job(spark, data, output.path, **options)
    assert_same_rows(
        read_output_table(output, own_table, "file_id").groupBy("file_id").count(), rows
    )
    assert_same_rows(
        read_output_table(output, "quarantine", "file_id", "id", "reason"),
        [(1, 2, "pm1")],
    )
    assert_same_rows(
        read_output_table(output, "scores", "file_id", "points"), [(1, 2), (2, 1)]
    )
    assert_same_rows(
        read_output_table(
            output,
            "listing",
            "file_id",
            "id",
            "temperature",
            "humidity",
            "pressure",
            "pm1",
            "day_of_year",
        ),
        [
            (1, 0, -4.0, 50.0, 1000.0, 40, 1),
            (1, 1, -2.0, 50.0, 1000.0, 40, 1),
            (2, 0, 20.0, 50.0, 1000.0, 5, 182),
        ],
    )
    for plot in ("by_season", "by_cluster"):
        plot_df = read_output_table(output, f"plots/{plot}", "*").where(
            "x_name = 'temperature' AND y_name = 'pm1'"
        )
        assert_same_rows(
            plot_df.select("file_id", "x_bin", "y_bin", "n"),
            [(1, -2, 4, 1), (1, -1, 4, 1), (2, 10, 0, 1)],
        )
    daily_df = read_output_table(
        output, "plots/by_day", "measure", "file_id", "day_of_year", "mean_value"
    ).where("measure = 'temperature'")
    assert_same_rows(daily_df.drop("measure"), [(1, 1, -3.0), (2, 182, 20.0)])
    assert_same_rows(
        read_output_table(output, "plots/dust", "*").where("measure != 'pm1'"),
        [
            (1, "pm25", 0, 0, 1),
            (1, "pm25", 0, -1, 1),
            (1, "pm10", 0, 5, 2),
            (2, "pm25", 26, 1, 1),
            (2, "pm10", 26, 2, 1),
        ],
    )


def test_listings_and_dust_bins_are_partitioned_by_method_and_measure(
    spark, data, output
):
    per_file.readings_listing(spark, data, output.path)
    per_file.dust_scatter_bins(spark, data, output.path)
    assert len((output / "listing").names()) == 5
    assert_same_rows(
        read_output_table(output, "listing/method=cosine", "file_id", "id", "pm1"),
        [(1, 0, 40), (1, 1, 40), (2, 0, 5)],
    )
    assert_same_rows(
        read_output_table(output, "dust_bins/measure=pm10", "*"),
        [(1, 0, 5, 2), (2, 26, 2, 1)],
    )


def test_cluster_members_and_scatter_bins_accept_custom_parameters(spark, data):
    members_df = evaluation.cluster_members(spark, data, cluster=7, season=3).where(
        "selection IN ('cluster', 'season')"
    )
    assert_same_rows(
        members_df.select("selection", "reading_id"),
        [("cluster", 1), ("cluster", 4), ("season", 3), ("season", 4)],
    )
    bins_df = reports.scatter_bins(
        spark, data, x="humidity", y="temperature", x_width=25, y_width=3
    )
    assert_same_rows(
        bins_df,
        [(9, 7, 3, -2, 1), (9, None, 3, 0, 1), (9, 3, 2, 6, 1), (9, 7, 2, 8, 1)],
    )


def test_parameter_sweeps_accept_custom_ranges(spark, data):
    cutoff_sweep_df = peaks.sweep_cutoffs(
        spark, data, first=10, last=25, step=7.5, clusters=1
    ).where("point_id = 1")
    assert_same_rows(
        cutoff_sweep_df.select("rho", "cutoff"), [(0, 10.0), (1, 17.5), (2, 25.0)]
    )
    count_sweep_df = peaks.sweep_cluster_counts(
        spark, data, first=1, last=4, step=2
    ).where("point_id IN (3, 6, 7)")
    assert_same_rows(
        count_sweep_df,
        [(1, 3, None), (1, 6, 1), (1, 7, None), (3, 3, 2), (3, 6, 1), (3, 7, 3)],
    )


def test_bin_counts_sum_to_point_count_for_each_sweep_step(spark, data, output):
    bins_df = peaks.sweep_scatter_bins(
        spark, data, output.path, cutoffs=(11, 31, 20), counts=(1, 2, 1)
    )
    steps = [("cutoff", 11), ("cutoff", 31), ("clusters", 1), ("clusters", 2)]
    assert_same_rows(
        bins_df.groupBy("sweep", "setting").sum("n"),
        [(*step, len(SURVEYED_POSITIONS)) for step in steps],
    )
    assert_same_rows(
        read_output_table(output, "sweep_bins/sweep=clusters/setting=1", "*"),
        [(1, 1, -1, 3), (None, 1, -1, 4)],
    )


def test_bin_index_is_null_on_bigint_overflow(spark):
    df = spark.sql(
        "SELECT * FROM VALUES (1e300, -0.5D), (-1e300, -0.5D), (3D, 1e18) AS rows(x, y)"
    )
    assert_same_rows(
        scatter_bins(df, [], "x", "y", 2, 10), [(None, -1, 2), (1, 10**17, 1)]
    )
