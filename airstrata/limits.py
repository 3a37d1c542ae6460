"""Size thresholds that control how work is partitioned. They affect query plans, never results.

Each one is a Spark configuration property, so it can be tuned per cluster with ``--conf``.
"""

import math
from dataclasses import dataclass

from pyspark.sql import DataFrame


@dataclass(frozen=True)
class Limit:
    """An integer Spark configuration property with a default."""

    key: str
    default: int

    def of(self, df: DataFrame) -> int:
        """Return the value configured in the session of ``df``, or the default."""
        return int(df.sparkSession.conf.get(self.key, str(self.default)))


# Maximum measured size of a broadcast table. Above it, joins shuffle and salt their hot keys.
BROADCAST_BYTES = Limit("spark.airstrata.broadcastBytes", 64 << 20)
# Maximum bytes a task receives for one join key before the key is salted.
SLICE_BYTES = Limit("spark.airstrata.sliceBytes", 64 << 20)
# Maximum rows of a model-sized table (centres, k-means runs) collected to the driver at once.
COLLECTED_ROWS = Limit("spark.airstrata.collectedRows", 4096)
# Maximum rows a Python task holds in memory at once.
TASK_ROWS = Limit("spark.airstrata.taskRows", 400_000)
# Maximum points per tile in a neighbour search.
TILE_POINTS = Limit("spark.airstrata.tilePoints", 8192)
# Maximum children per node in the tile index and in tree aggregations of partial results.
FANOUT = Limit("spark.airstrata.fanout", 128)
# Maximum group size for density-peak clustering in a single task. Larger groups are tiled.
PEAKS_GROUP_POINTS = Limit("spark.airstrata.peaksGroupPoints", 16_384)
# Maximum group size for fitting k-means in a single task. Larger groups are read in multiple passes.
KMEANS_GROUP_POINTS = Limit("spark.airstrata.kmeansGroupPoints", 32_768)
# Maximum points near cluster boundaries that a k-means run retains between passes over its table.
BORDER_POINTS = Limit("spark.airstrata.borderPoints", 100_000)

_MIN_TASK_ROWS = 512
_MAX_TASKS = 200_000


def task_count(df: DataFrame, num_rows: int) -> int:
    """Choose a task count for CPU-bound work. AQE sizes partitions by bytes and would leave cores idle."""
    parallelism = df.sparkSession.sparkContext.defaultParallelism
    return max(
        1,
        min(parallelism, num_rows // _MIN_TASK_ROWS),
        min(math.ceil(num_rows / TASK_ROWS.of(df)), _MAX_TASKS),
    )
