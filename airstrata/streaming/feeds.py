"""Streaming sources for landing directories, and helpers for starting ``foreachBatch`` queries."""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from airstrata.sources.exports import TEXT_COLUMNS
from airstrata.sources.tables import SCHEMAS
from airstrata.storage.checkpoints import checkpoint
from airstrata.storage.folders import Location

BatchHandler = Callable[[int, DataFrame], None]


def read_table_stream(
    spark: SparkSession, folder: str, table: str, files_per_batch: int | None = None
) -> DataFrame:
    """Stream Parquet files from ``folder`` using the declared schema of ``table``."""
    return (
        spark.readStream.schema(SCHEMAS[table])
        .options(**_rate_limit_options(files_per_batch))
        .parquet(str(folder))
    )


def read_export_stream(
    spark: SparkSession, folder: str, files_per_batch: int | None = None
) -> DataFrame:
    """Stream lines from the delimited files in ``folder``. A file is never split across batches."""
    reader = spark.readStream.options(**_rate_limit_options(files_per_batch))
    return reader.text(str(folder), recursiveFileLookup=True).selectExpr(*TEXT_COLUMNS)


def _rate_limit_options(files_per_batch: int | None) -> dict[str, int]:
    return {} if files_per_batch is None else {"maxFilesPerTrigger": files_per_batch}


def _checkpointed_writer(
    df: DataFrame, folder: Location, interval: str | None
) -> DataStreamWriter:
    """Return a stream writer that checkpoints its offsets and state under ``folder``."""
    trigger = (
        {"availableNow": True} if interval is None else {"processingTime": interval}
    )
    return df.writeStream.option(
        "checkpointLocation", (folder / "checkpoint").path
    ).trigger(**trigger)


def for_each_batch(
    df: DataFrame, folder: Location, handler: BatchHandler, interval: str | None
) -> StreamingQuery:
    """Start a query that calls ``handler(batch_id, batch_df)`` at least once for each micro-batch."""
    return (
        _checkpointed_writer(df, folder, interval)
        .foreachBatch(lambda batch_df, batch_id: handler(batch_id, batch_df))
        .start()
    )


def for_each_update(
    aggregates: DataFrame, folder: Location, handler: BatchHandler, interval: str | None
) -> StreamingQuery:
    """Like ``for_each_batch``, but pass ``handler`` only the updated groups of a streaming aggregation.

    The number of state stores is fixed at the session's shuffle partition count when the query first starts.
    """

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        # Evaluating the batch commits the aggregation state, so it must be materialised exactly once, even when
        # the handler skips a replayed batch that is already committed.
        handler(batch_id, checkpoint(batch_df))

    return (
        _checkpointed_writer(aggregates, folder, interval)
        .outputMode("update")
        .foreachBatch(process_batch)
        .start()
    )
