"""Manually defined sets of cluster centers."""

from pyspark.sql import DataFrame, SparkSession

from airstrata.functions.numbers import is_finite
from airstrata.functions.sql import array
from airstrata.sources.tables import read_table

# Typical readings for winter, spring, summer and autumn, used as the default initial centers for k-means.
SEASON_CENTERS = (
    (-2.0, 85.0, 1018.0, 45.0),
    (9.0, 66.0, 1012.0, 16.0),
    (21.0, 62.0, 1012.0, 7.0),
    (9.0, 82.0, 1016.0, 18.0),
)

_COORDINATE_COLUMNS = ("temperature", "humidity", "pressure_hpa", "pm1")


def read_centers(spark: SparkSession, data_dir: str, *, only_in_use: bool) -> DataFrame:
    """Read the stored centers that have finite coordinates as ``(set_id, cluster, center)``."""
    valid_centers = read_table(spark, data_dir, "center_sets").where(
        " AND ".join(map(is_finite, _COORDINATE_COLUMNS))
    )
    centers = valid_centers.where("in_use") if only_in_use else valid_centers
    return centers.selectExpr(
        "set_id", "cluster_no AS cluster", f"{array(_COORDINATE_COLUMNS)} AS center"
    )
