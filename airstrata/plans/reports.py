"""Reporting jobs that produce plot data: scatter views, daily series and timelines."""

from pyspark.sql import DataFrame, SparkSession

from airstrata.operators import reports
from airstrata.operators.centers import assign_nearest, nearest_fixed_cluster
from airstrata.operators.ordering import sessionize_by_state
from airstrata.operators.reports import ScatterView
from airstrata.sources.center_sets import SEASON_CENTERS, read_centers
from airstrata.sources.labelings import read_labeled_points
from airstrata.sources.readings import DIMENSIONS, MEASURES, read_points
from airstrata.storage.folders import output_folder

# Standard scatter plots, colored by true season and by assigned cluster.
SEASON_VIEWS = (
    ScatterView("season", "temperature", "pm1"),
    ScatterView("season", "day_of_year", "pm1"),
    ScatterView("season", "pressure", "pm1"),
    ScatterView("season", "humidity", "pm1"),
)
CLUSTER_VIEWS = (
    ScatterView("cluster", "temperature", "humidity"),
    ScatterView("cluster", "temperature", "pressure"),
    ScatterView("cluster", "humidity", "pressure"),
    ScatterView("cluster", "day_of_year", "pm1"),
    ScatterView("cluster", "temperature", "pm1"),
)
BIN_WIDTHS = {
    "temperature": 2,
    "humidity": 5,
    "pressure": 2,
    "pm1": 10,
    "pm25": 10,
    "pm10": 10,
    "day_of_year": 7,
}


def scatter_bins(
    spark: SparkSession,
    data_dir: str,
    *,
    x: str = "temperature",
    y: str = "pm1",
    x_width: float = 2.0,
    y_width: float = 10.0,
) -> DataFrame:
    """Count points per labeling, cluster and 2D bin of columns ``x`` and ``y``."""
    labeled = read_labeled_points(spark, data_dir)
    return reports.scatter_bins(
        labeled, ["labeling_id", "label_no"], x, y, x_width, y_width
    )


def scatter_report(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Count all points per bin in the nine standard views. Writes ``scatter_report``, partitioned by view.

    Each point is assigned to the nearest of the four typical season centers.
    """
    labeled = read_points(spark, data_dir).withColumn(
        "cluster", nearest_fixed_cluster(SEASON_CENTERS)
    )
    report = reports.bin_scatter_views(
        labeled, [], SEASON_VIEWS + CLUSTER_VIEWS, BIN_WIDTHS
    )
    return (output_folder(spark, output, "scatter_report") / "scatter_report").save(
        report, ScatterView._fields
    )


def daily_series(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Aggregate the six measures by day of year across all stations and years. Writes ``daily_series``."""
    series = reports.summarize_measures(
        read_points(spark, data_dir), ["day_of_year"], MEASURES
    )
    return (output_folder(spark, output, "daily_series") / "daily_series").save(series)


def cluster_spells(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sessionize each station's readings by cluster, returning each session's start, end, size and next cluster.

    Readings are assigned to the nearest center in each active center set. A session (spell) ends only when the
    cluster changes, never on a time gap or an invalid reading.
    """
    points = read_points(spark, data_dir).select("id", "station_id", "ts", "features")
    assigned = assign_nearest(
        points, read_centers(spark, data_dir, only_in_use=True), DIMENSIONS, ["set_id"]
    )
    sessions = sessionize_by_state(
        assigned.selectExpr("*", "nearest.cluster AS cluster_no"),
        ["set_id", "station_id"],
        "ts",
        "cluster_no",
    )
    return sessions.withColumnsRenamed(
        {
            "first_time": "first_ts",
            "last_time": "last_ts",
            "rows": "points",
            "next_state": "next_cluster",
        }
    )
