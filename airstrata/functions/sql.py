"""Helpers for building Spark SQL literals, arrays and structs."""

from collections.abc import Iterable, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

INFINITY = "double('Infinity')"


def quote(name: str) -> str:
    """Quote a column name as a SQL identifier."""
    return "`" + name.replace("`", "``") + "`"


def double(value: float) -> str:
    """Format ``value`` as a double literal without losing precision."""
    return f"double('{float(value)!r}')"


def text(value: str) -> str:
    """Format ``value`` as an escaped string literal."""
    return "'" + value.replace("\\", "\\\\").replace("'", "\\'") + "'"


def array(items: Iterable[object]) -> str:
    """Build an array from the given expressions."""
    return f"array({', '.join(map(str, items))})"


def matrix(rows: Iterable[Iterable[float]]) -> str:
    """Build a nested array of double literals, e.g. for fixed cluster centres."""
    return array(array(map(double, row)) for row in rows)


def struct(fields: Iterable[str]) -> str:
    """Build a struct from the given columns or aliased expressions."""
    return f"struct({', '.join(fields)})"


def unpivot(rows: Iterable[Iterable[str]]) -> str:
    """Build a SQL generator that expands each input row into one row per list of aliased expressions."""
    return f"inline({array(map(struct, rows))})"


def elements(vector: str, dimensions: int) -> list[str]:
    """Return one expression per coordinate of an array column."""
    return [f"get({vector}, {index})" for index in range(dimensions)]


def unpack_vector(vector: str, names: Sequence[str]) -> list[str]:
    """Unpack an array column into one aliased expression per name."""
    return [
        f"{element} AS {name}"
        for element, name in zip(elements(vector, len(names)), names)
    ]


def aggregate(df: DataFrame, keys: Sequence[str], *agg_exprs: str) -> DataFrame:
    """Group by ``keys`` and compute ``agg_exprs``, both given as SQL strings."""
    return df.groupBy(*map(F.expr, keys)).agg(*map(F.expr, agg_exprs))
