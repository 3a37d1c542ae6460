"""Online k-means that updates centres incrementally, reading each batch of points only once."""

from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from typing import ClassVar

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.types import StructType

from airstrata.functions.metrics import EUCLIDEAN
from airstrata.limits import TASK_ROWS
from airstrata.operators.blocks import (
    Record,
    to_coordinate_matrix,
    map_chunks,
    pack,
    unpack,
)
from airstrata.operators.lloyd import Block, KMeansRun, Tally

# Each task returns one tally, so this bounds the data collected to the driver regardless of batch size.
_TASKS_PER_CORE = 4


@dataclass(frozen=True)
class OnlineCenters:
    """Cluster centres, each the running mean of its assigned points. Fields are JSON-serializable per-cluster lists.

    Attributes:
        centers: the current centre coordinates.
        sums: the feature sums of all points assigned so far.
        members: the number of points assigned so far.
        added: the number of points assigned in the latest batch.
    """

    COLUMNS: ClassVar[str] = (
        "cluster int, added bigint, members bigint, center array<double>"
    )

    centers: list[list[float]]
    sums: list[list[float]]
    members: list[int]
    added: list[int]

    @staticmethod
    def starting_at(centers: Sequence[Sequence[float]]) -> "OnlineCenters":
        """Initialize empty clusters at the given centres."""
        initial = np.array(centers, dtype=float)
        return OnlineCenters(
            initial.tolist(),
            np.zeros_like(initial).tolist(),
            [0] * len(initial),
            [0] * len(initial),
        )

    def absorb(self, points: DataFrame) -> "OnlineCenters":
        """Assign each point to its nearest centre by Euclidean distance and return the updated centres."""
        run = KMeansRun(self.centers, EUCLIDEAN)

        def aggregate_partition(tables: Iterator[pa.Table]) -> Iterator[Record]:
            totals = Tally.nothing(run.centers)
            for table in tables:
                totals = totals.plus(
                    run.label(Block.unweighted(to_coordinate_matrix(table["features"])))
                )
            yield {"tally": pack(totals)}

        num_cores = points.sparkSession.sparkContext.defaultParallelism
        vectors = points.select("features").coalesce(_TASKS_PER_CORE * num_cores)
        batch_totals = Tally.nothing(run.centers)
        for (packed_totals,) in map_chunks(
            vectors,
            TASK_ROWS.of(points),
            aggregate_partition,
            StructType().add("tally", "binary"),
        ).collect():
            batch_totals = batch_totals.plus(Tally(*unpack(packed_totals)))
        added = batch_totals.members.astype(np.int64)
        sums = batch_totals.sums + self.sums
        members = added + self.members
        centers = np.divide(
            sums, members[:, None], out=run.centers, where=members[:, None] > 0
        )
        return OnlineCenters(
            centers.tolist(), sums.tolist(), members.tolist(), added.tolist()
        )

    def rows(self) -> list[dict]:
        """Return one record per cluster, matching the ``COLUMNS`` schema."""
        by_cluster = enumerate(zip(self.added, self.members, self.centers), start=1)
        return [
            {"cluster": cluster, "added": added, "members": members, "center": center}
            for cluster, (added, members, center) in by_cluster
        ]
