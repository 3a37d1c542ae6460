"""Streaming ingestion of export files."""

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from airstrata.session import run_concurrently
from airstrata.sources import exports
from airstrata.storage.checkpoints import checkpoint
from airstrata.storage.folders import Location
from airstrata.storage.tables import AppendTable
from airstrata.streaming.feeds import for_each_batch


def loaded_readings_table(folder: Location) -> AppendTable:
    """Return the table that ``load_exports`` appends valid rows to."""
    return AppendTable(folder / "readings")


def load_exports(
    feed: DataFrame, folder: Location, *, interval: str | None = None
) -> StreamingQuery:
    """Ingest each export exactly once into ``readings`` and ``quarantine``.

    Malformed rows and headers do not fail the query. ``feed`` comes from ``read_export_stream``, or from
    ``read_table_stream`` over export lines, provided that no export spans two batches.
    """
    readings = loaded_readings_table(folder)
    quarantine = AppendTable(folder / "quarantine")
    to_lines = (
        exports.lines_of_table
        if "byte_offset" in feed.columns
        else exports.lines_of_text
    )

    def load_batch(batch_id: int, batch_df: DataFrame) -> None:
        parsed = checkpoint(exports.parse_exports(to_lines(batch_df)))
        run_concurrently(
            folder.spark,
            lambda: readings.append(batch_id, exports.select_valid_readings(parsed)),
            lambda: quarantine.append(batch_id, exports.invalid_rows(parsed)),
        )

    return for_each_batch(feed, folder, load_batch, interval)
