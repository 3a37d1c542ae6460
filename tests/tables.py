"""Helpers for building small test tables and comparing results."""

import math
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from airstrata import limits
from airstrata.sources.tables import SCHEMAS, table_path

# With these limits, a few hundred rows trigger the execution plans intended for the largest tables.
TINY_LIMITS = {
    limits.BROADCAST_BYTES: 0,
    limits.SLICE_BYTES: 2048,
    limits.COLLECTED_ROWS: 3,
    limits.TASK_ROWS: 60,
    limits.TILE_POINTS: 12,
    limits.FANOUT: 6,
    limits.PEAKS_GROUP_POINTS: 25,
    limits.KMEANS_GROUP_POINTS: 60,
    limits.BORDER_POINTS: 20,
}


def make_arrow_table(rows, schema_ddl):
    schema = to_arrow_schema(StructType.fromDDL(schema_ddl))
    return pa.Table.from_pylist(
        [dict(zip(schema.names, row, strict=True)) for row in rows], schema
    )


def make_df(spark, rows, schema_ddl):
    return spark.createDataFrame(make_arrow_table(rows, schema_ddl), schema_ddl)


def make_points_df(spark, points):
    """Create a DataFrame of points from a dict mapping ID to feature vector."""
    return make_df(spark, points.items(), "id bigint, features array<double>")


def with_read_counter(points_df):
    """Return the same points along with an accumulator that counts feature vector reads."""
    read_count = points_df.sparkSession.sparkContext.accumulator(0)
    counting_udf = F.udf(lambda vector: read_count.add(1) or vector, "array<double>")
    return (
        points_df.withColumn("features", counting_udf.asNondeterministic()("features")),
        read_count,
    )


def max_partition_size(df, weight="1"):
    """Return the largest per-partition sum of the SQL expression ``weight`` (the row count by default)."""
    return max(
        total
        for _, total in df.groupBy(F.spark_partition_id())
        .agg(F.expr(f"sum({weight})"))
        .collect()
    )


def write_table(data_dir, name, rows):
    """Write tuples to the named network table as Parquet and return the directory as a string."""
    pq.write_table(make_arrow_table(rows, SCHEMAS[name]), table_path(data_dir, name))
    return str(data_dir)


def export_line_rows(files):
    """Yield ``export_lines`` rows from a dict mapping file ID to lines."""
    for file_id, lines in files.items():
        offset = 0
        for line in lines:
            yield file_id, offset, line
            offset += len(line.encode()) + 1


def run_sql(data_dir, sql):
    with duckdb.connect() as connection:
        for name in SCHEMAS:
            if Path(table_path(data_dir, name)).exists():
                connection.read_parquet(table_path(data_dir, name)).create_view(name)
        return connection.sql(sql).to_arrow_table()


def collect_rows(result):
    """Collect a DataFrame, Arrow table or iterable of rows into a list of tuples."""
    table = result.toArrow() if hasattr(result, "toArrow") else result
    if isinstance(table, pa.Table):
        return list(zip(*(column.to_pylist() for column in table.columns)))
    return [tuple(row) for row in table]


def _sort_key(row):
    return [
        (value is None, value) for value in row if not isinstance(value, float | list)
    ]


def _values_match(left, right):
    if isinstance(left, list | tuple) and isinstance(right, list | tuple):
        return len(left) == len(right) and all(map(_values_match, left, right))
    if isinstance(left, float) and isinstance(right, float | int):
        return math.isclose(left, right, rel_tol=1e-9, abs_tol=1e-11)
    return left == right


def assert_same_rows(actual, expected):
    """Assert that two results match, ignoring row order. Rows must be identifiable without double or array columns."""
    actual, expected = (
        sorted(collect_rows(result), key=_sort_key) for result in (actual, expected)
    )
    mismatches = [pair for pair in zip(actual, expected) if not _values_match(*pair)]
    assert not mismatches, f"{len(mismatches)} rows differ, first {mismatches[0]}"
    assert len(actual) == len(expected)


def assert_matches_sql(result_df, data_dir, sql):
    expected = run_sql(data_dir, sql)
    assert result_df.columns == expected.column_names
    assert_same_rows(result_df, expected)
