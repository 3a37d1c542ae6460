"""Point blocks: size-bounded tuples of NumPy arrays that Spark shuffles and joins as single rows."""

import pickle
from collections.abc import Callable, Iterable, Iterator, Sequence
from typing import Any

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

Record = dict[str, Any]


def pack(arrays: Iterable[Any]) -> bytes:
    """Serialize arrays as a tuple for storage in a binary column."""
    return pickle.dumps(tuple(arrays))


def unpack(packed: bytes) -> tuple:
    """Deserialize the output of ``pack``."""
    return pickle.loads(packed)


def take[T: tuple](block: T, indices: np.ndarray) -> T:
    """Select points by index from a named tuple of arrays whose last axis indexes the points."""
    return type(block)(*(values.take(indices, axis=-1) for values in block))


def concat_blocks[T: tuple](blocks: Sequence[T]) -> T:
    """Concatenate blocks along the point axis."""
    return type(blocks[0])(
        *(np.concatenate(values, axis=-1) for values in zip(*blocks))
    )


def to_coordinate_matrix(vectors: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """Convert a non-empty column of equal-length vectors to a matrix with one row per feature."""
    return np.ascontiguousarray(
        pc.list_flatten(vectors).to_numpy().reshape(len(vectors), -1).T, dtype=float
    )


def compute_group_ids(columns: Sequence[pa.ChunkedArray], rows: int) -> np.ndarray:
    """Assign each row a dense group id. Rows share an id if and only if they match on all ``columns``."""
    group_ids = np.zeros(rows, dtype=np.int64)
    for column in columns:
        ranks = pc.rank(column, tiebreaker="dense").to_numpy().astype(np.int64)
        group_ids = np.unique(group_ids * (rows + 1) + ranks, return_inverse=True)[1]
    return group_ids


def row_indices_by_group(
    columns: Sequence[pa.ChunkedArray], rows: int
) -> list[np.ndarray]:
    """Return the row indices for each distinct combination of values in ``columns``."""
    group_ids = compute_group_ids(columns, rows)
    return np.split(
        np.argsort(group_ids, kind="stable"), np.cumsum(np.bincount(group_ids))[:-1]
    )


def iter_chunks(batches: Iterable[pa.RecordBatch], rows: int) -> Iterator[pa.Table]:
    """Regroup a task's batches into non-empty tables of at most ``rows`` rows."""
    buffer, buffered_rows = [], 0
    for batch in batches:
        while buffered_rows + batch.num_rows >= rows:
            yield pa.Table.from_batches([*buffer, batch.slice(0, rows - buffered_rows)])
            batch = batch.slice(rows - buffered_rows)
            buffer = []
            buffered_rows = 0
        buffer.append(batch)
        buffered_rows += batch.num_rows
    if buffered_rows:
        yield pa.Table.from_batches(buffer)


def to_batch(record: Record, schema: pa.Schema) -> pa.RecordBatch:
    """Convert a record to an Arrow record batch.

    NumPy arrays become columns, with masked entries as nulls and matrices as one vector per point.
    Any other value is repeated on every row. A record without arrays produces a single row.
    """
    num_rows = next(
        (value.shape[-1] for value in record.values() if isinstance(value, np.ndarray)),
        1,
    )
    return pa.record_batch(
        [to_column(record[field.name], field.type, num_rows) for field in schema],
        schema=schema,
    )


def to_column(value: Any, data_type: pa.DataType, rows: int) -> pa.Array:
    """Convert one record value to an Arrow array, as described in ``to_batch``."""
    if not isinstance(value, np.ndarray):
        return pa.repeat(pa.scalar(value, data_type), rows)
    if value.ndim == 1:
        return pa.array(value, data_type)
    return pa.ListArray.from_arrays(
        np.arange(rows + 1, dtype=np.int32) * len(value),
        value.T.ravel(),
        type=data_type,
    )


def build_schema(
    rows: DataFrame, passthrough_columns: Sequence[str], extra_ddl: str
) -> StructType:
    """Build a schema from the ``passthrough_columns`` of ``rows``, followed by the fields in ``extra_ddl``."""
    return StructType(
        [
            *(rows.schema[name] for name in passthrough_columns),
            *StructType.fromDDL(extra_ddl),
        ]
    )


def create_local_dataframe(
    spark: SparkSession, records: Sequence[Record], schema_ddl: str
) -> DataFrame:
    """Create a DataFrame with the given DDL schema from a few driver-side records, such as fitted centroids."""
    schema = StructType.fromDDL(schema_ddl)
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(schema)), schema
    )


def map_chunks(
    rows: DataFrame,
    chunk_size: int,
    function: Callable[[Iterator[pa.Table]], Iterable[Record]],
    schema: StructType,
) -> DataFrame:
    """Apply ``function`` to each partition, passed as Arrow tables of at most ``chunk_size`` rows."""
    arrow_schema = to_arrow_schema(schema)

    def process_partition(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        with np.errstate(all="ignore"):
            yield from (
                to_batch(record, arrow_schema)
                for record in function(iter_chunks(batches, chunk_size))
            )

    return rows.mapInArrow(process_partition, schema)


def map_blocks(
    rows: DataFrame,
    function: Callable[[Iterator[Record]], Iterable[Record]],
    schema: StructType,
) -> DataFrame:
    """Apply ``function`` to each partition of a DataFrame of blocks, passed as one dict per row."""
    return map_chunks(
        rows,
        1,
        lambda tables: function(table.to_pylist()[0] for table in tables),
        schema,
    )
