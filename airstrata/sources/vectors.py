"""Tables of precomputed feature vectors."""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from airstrata.functions.numbers import is_finite
from airstrata.sources.tables import read_table


def is_valid_vector(vector: str, dimensions: int) -> str:
    """Build a non-null SQL predicate checking that an array has exactly ``dimensions`` elements, all finite."""
    # Nulls sort first and NaN sorts last, so checking the two extremes validates every element.
    extremes = [f"get(sort_array({vector}), 0)", f"array_max({vector})"]
    return f"((size({vector}) = {dimensions} AND {' AND '.join(map(is_finite, extremes))}) IS TRUE)"


@dataclass(frozen=True)
class VectorTable:
    """A stored table with a unique id and a vector in each row."""

    name: str
    id_column: str
    vector_column: str
    dimensions: int

    def read(self, spark: SparkSession, data_dir: str) -> DataFrame:
        """Read the table without validation."""
        return read_table(spark, data_dir, self.name)

    def to_points(self, rows: DataFrame) -> DataFrame:
        """Filter to rows with a valid vector and rename the id and vector columns to ``id`` and ``features``."""
        valid_rows = rows.where(is_valid_vector(self.vector_column, self.dimensions))
        return valid_rows.selectExpr(
            f"{self.id_column} AS id",
            f"CAST({self.vector_column} AS array<double>) AS features",
            f"* EXCEPT ({self.id_column}, {self.vector_column})",
        )

    def invalid_rows(self, rows: DataFrame) -> DataFrame:
        """Return the rows rejected by ``to_points``, unchanged."""
        return rows.where(f"NOT {is_valid_vector(self.vector_column, self.dimensions)}")

    def read_points(self, spark: SparkSession, data_dir: str) -> DataFrame:
        """Read the table's valid rows as points."""
        return self.to_points(self.read(spark, data_dir))


SURVEY_POINTS = VectorTable("survey_points", "point_id", "features", 4)
EMBEDDINGS = VectorTable("embeddings", "vec_id", "embedding", 64)
