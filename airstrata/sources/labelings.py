"""Cluster labels for readings, supplied by analysts and external tools."""

from pyspark.sql import DataFrame, SparkSession

from airstrata.functions.calendar import season
from airstrata.sources.readings import read_points
from airstrata.sources.tables import read_table


def read_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the deduplicated external labels as ``(reading_id, labeling_id, label_no)``."""
    return read_table(spark, data_dir, "outside_labels").distinct()


def read_labeled_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the labels of timestamped readings, with ``station_id`` and ``season``. Measures are not validated."""
    readings = read_table(spark, data_dir, "sensor_readings").where("ts IS NOT NULL")
    reading_seasons = readings.selectExpr(
        "reading_id", "station_id", f"{season('ts')} AS season"
    )
    return read_labels(spark, data_dir).join(reading_seasons, "reading_id")


def read_labeled_points(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the labels of valid readings, joined with all point columns."""
    points = read_points(spark, data_dir).withColumnRenamed("id", "reading_id")
    return read_labels(spark, data_dir).join(points, "reading_id")
