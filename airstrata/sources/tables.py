"""Schemas and read helpers for the sensor network's Parquet tables."""

from pyspark.sql import DataFrame, SparkSession

SCHEMAS = {
    "sensor_readings": """reading_id bigint, station_id bigint, ts timestamp_ntz, received_at timestamp_ntz,
        temperature double, humidity double, pressure double, pm1 double, pm25 double, pm10 double""",
    "export_lines": "file_id bigint, byte_offset bigint, line_text string",
    "export_files": "file_id bigint, station_id bigint, file_name string, delivered_at timestamp_ntz",
    "survey_points": "point_id bigint, surveyed_on date, features array<double>",
    "outside_labels": "reading_id bigint, labeling_id bigint, label_no int",
    "center_sets": """set_id bigint, cluster_no int, in_use boolean,
        temperature double, humidity double, pressure_hpa double, pm1 double""",
    "embeddings": "vec_id bigint, embedding array<float>, label int",
}


def table_path(data_dir: str, table_name: str) -> str:
    """Return the path of a table under ``data_dir``."""
    return f"{data_dir}/{table_name}.parquet"


def read_table(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    """Read a Parquet table using its schema from ``SCHEMAS``."""
    return spark.read.schema(SCHEMAS[table_name]).parquet(
        table_path(data_dir, table_name)
    )
