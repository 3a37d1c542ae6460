"""Validate air-quality readings and convert them to points for clustering."""

from pyspark.sql import DataFrame, SparkSession

from airstrata.functions.calendar import calendar_fields
from airstrata.functions.numbers import is_finite, truncate
from airstrata.functions.sql import array
from airstrata.sources.tables import read_table

WEATHER = ("temperature", "humidity", "pressure")
DUST = ("pm1", "pm25", "pm10")
MEASURES = WEATHER + DUST
# The measures that make up a feature vector, in order.
FEATURES = ("temperature", "humidity", "pressure", "pm1")
DIMENSIONS = len(FEATURES)
PASCALS_PER_HECTOPASCAL = 100

_VALIDATION_RULES = {"ts": "ts IS NOT NULL"} | {
    measure: is_finite(measure) for measure in MEASURES
}


def first_failed_check_expr(checks: dict[str, str]) -> str:
    """Build a SQL expression for the name of the first failing condition in ``checks``, or null if all pass."""
    cases = (
        f"WHEN ({condition}) IS NOT TRUE THEN '{name}'"
        for name, condition in checks.items()
    )
    return f"CASE {' '.join(cases)} END"


def normalize(rows: DataFrame, *extra_columns: str) -> DataFrame:
    """Convert the measures of valid rows and add calendar fields and a feature vector.

    Pressure is converted to hectopascals and particulate levels are truncated toward zero.
    ``extra_columns`` are passed through to the output.
    """
    converted = rows.selectExpr(
        *extra_columns,
        "ts",
        *calendar_fields("ts"),
        "temperature",
        "humidity",
        f"pressure / {PASCALS_PER_HECTOPASCAL} AS pressure",
        *(f"{truncate(measure)} AS {measure}" for measure in DUST),
    )
    return converted.selectExpr("*", f"{array(FEATURES)} AS features")


def to_points(readings: DataFrame) -> DataFrame:
    """Filter to readings with a timestamp and six finite measures, normalize them and rename ``reading_id`` to ``id``."""
    return normalize(
        readings.where(" AND ".join(_VALIDATION_RULES.values())),
        "reading_id AS id",
        "station_id",
        "received_at",
    )


def invalid_readings(readings: DataFrame) -> DataFrame:
    """Return the raw readings rejected by ``to_points``, with the first invalid column as ``reason``."""
    return readings.selectExpr(
        "*", f"{first_failed_check_expr(_VALIDATION_RULES)} AS reason"
    ).where("reason IS NOT NULL")


def read_points(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the valid rows of ``sensor_readings`` as points."""
    return to_points(read_table(spark, data_dir, "sensor_readings"))
