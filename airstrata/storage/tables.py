"""Incremental Parquet tables with exactly-once batch writes."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.types import StructType

from airstrata.functions.sql import aggregate, struct
from airstrata.storage.folders import Location

_MIN_BATCHES_TO_COMPACT = 8
_MAX_UNCOMPACTED_BATCHES = 512


@dataclass(frozen=True)
class AppendTable:
    """An append-only table with one directory per batch ID. Existing batches are never rewritten.

    If ``schema`` is omitted, it is inferred from the files, so the table cannot be read before its first write.
    ``partition_by`` requires a schema and enables partition pruning within each batch.
    """

    location: Location
    schema: str | None = None
    partition_by: Sequence[str] = ()

    def batches(self) -> list[int]:
        """Return the committed batch IDs in ascending order."""
        return sorted(
            int(name.removeprefix("batch=")) for name in self.location.names()
        )

    def folder_of(self, batch_id: int) -> Location:
        """Return the directory for a batch."""
        return self.location / f"batch={batch_id}"

    def append(self, batch_id: int, df: DataFrame) -> None:
        """Append a batch, skipping it if it is already committed."""
        folder = self.folder_of(batch_id)
        if not folder.exists():
            output_df = (
                df.hint("rebalance", *self.partition_by) if self.partition_by else df
            )
            folder.write_table(output_df, self.partition_by)

    def add(self, df: DataFrame) -> None:
        """Append ``df`` with the next batch ID."""
        self.append(max(self.batches(), default=-1) + 1, df)

    def read(self, batch_ids: Sequence[int] | None = None) -> DataFrame:
        """Read the given batches, or all batches by default."""
        paths = [
            self.folder_of(batch_id).path
            for batch_id in (self.batches() if batch_ids is None else batch_ids)
        ]
        if not (self.partition_by and paths):
            return self.location.spark.read.load(
                paths, format="parquet", schema=self.schema
            )
        reader = self.location.spark.read.schema(self.schema).option(
            "basePath", self.location.path
        )
        return reader.parquet(*paths).select(StructType.fromDDL(self.schema).names)

    def read_last(self) -> DataFrame:
        """Read the latest batch."""
        return self.read(self.batches()[-1:])


@dataclass(frozen=True)
class KeyedTable:
    """A merge-on-read table that resolves each key to the row with the highest ``version``.

    An upsert writes only its own rows, so its cost does not grow with the table. Readers merge these
    changes with the latest snapshot. Once the changes outgrow that snapshot, they are compacted
    into a new one. Upserts are idempotent and order-independent.
    """

    location: Location
    schema: str
    keys: Sequence[str]
    version: Sequence[str]
    partition_by: Sequence[str] = ()

    @property
    def _changes(self) -> AppendTable:
        return AppendTable(self.location / "changes", self.schema, self.partition_by)

    @property
    def _snapshots(self) -> AppendTable:
        return AppendTable(self.location / "snapshots", self.schema, self.partition_by)

    def next_batch(self) -> int:
        """Return the batch ID that follows the last committed upsert."""
        return max(self._changes.batches() + self._snapshots.batches(), default=-1) + 1

    def upsert(self, batch_id: int, df: DataFrame) -> None:
        """Upsert ``df`` as batch ``batch_id``, skipping it if that batch is already committed."""
        if batch_id < self.next_batch():
            return
        self._changes.append(batch_id, df)
        if self._worth_compacting():
            self.compact()

    def compact(self) -> None:
        """Compact pending changes into a new snapshot, stored as plain Parquet with one row per key."""
        _, change_ids = self._live_batches()
        if change_ids:
            self._snapshots.append(change_ids[-1], self.read())

    def read(self) -> DataFrame:
        """Return the latest row for each key."""
        snapshot_ids, change_ids = self._live_batches()
        return (
            self.winners(self.versions())
            if change_ids
            else self._snapshots.read(snapshot_ids)
        )

    def versions(self) -> DataFrame:
        """Return the stored rows, including superseded versions. Filter by key before calling ``winners``."""
        snapshot_ids, change_ids = self._live_batches()
        return self._snapshots.read(snapshot_ids).unionByName(
            self._changes.read(change_ids)
        )

    def winners(self, df: DataFrame) -> DataFrame:
        """Deduplicate by key, keeping the highest version. Uses partial aggregation before the shuffle.

        The first version column is aggregated separately, so selecting only it and the keys shuffles no other columns.
        """
        version_col = self.version[0]
        value_cols = [name for name in df.columns if name not in self.keys]
        latest_expr = f"max_by({struct(name for name in value_cols if name != version_col)}, {struct(self.version)})"
        latest = aggregate(
            df,
            self.keys,
            f"max({version_col}) AS {version_col}",
            f"{latest_expr} AS winner",
        )
        return latest.selectExpr(
            *self.keys,
            *(name if name == version_col else f"winner.{name}" for name in value_cols),
        )

    def _live_batches(self) -> tuple[list[int], list[int]]:
        snapshot_ids = self._snapshots.batches()[-1:]
        return snapshot_ids, [
            batch_id
            for batch_id in self._changes.batches()
            if batch_id > max(snapshot_ids, default=-1)
        ]

    def _worth_compacting(self) -> bool:
        snapshot_ids, change_ids = self._live_batches()
        if len(change_ids) < _MIN_BATCHES_TO_COMPACT:
            return False
        change_bytes = sum(
            self._changes.folder_of(batch_id).size() for batch_id in change_ids
        )
        snapshot_bytes = sum(
            self._snapshots.folder_of(batch_id).size() for batch_id in snapshot_ids
        )
        return (
            change_bytes >= snapshot_bytes
            or len(change_ids) >= _MAX_UNCOMPACTED_BATCHES
        )
