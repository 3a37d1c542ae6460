"""Reliable checkpointing to a directory shared by all executors."""

import atexit
import shutil
import tempfile
from typing import Any

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

CHECKPOINT_DIR_KEY = "spark.checkpoint.dir"


def shared_folder(spark: SparkSession) -> str:
    """Return the ``spark.checkpoint.dir`` directory, setting it on the SparkContext if needed.

    If unset, a local session uses a temporary directory that is removed on process exit. On a
    cluster a missing setting is an error, because executors would not see the same files.
    """
    sc = spark.sparkContext
    checkpoint_dir = spark.conf.get(CHECKPOINT_DIR_KEY, None)
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(checkpoint_dir or _temporary_folder(sc.master))
    return checkpoint_dir or sc.getCheckpointDir()


def _temporary_folder(master: str) -> str:
    if master != "local" and not master.startswith("local["):
        raise RuntimeError(
            f"set {CHECKPOINT_DIR_KEY} to a folder that every executor can reach"
        )
    temp_dir = tempfile.mkdtemp(prefix="airstrata-")
    atexit.register(shutil.rmtree, temp_dir, ignore_errors=True)
    return temp_dir


def checkpoint(rows: DataFrame) -> DataFrame:
    """Materialize ``rows`` and truncate their lineage. The result survives executor loss."""
    shared_folder(rows.sparkSession)
    return rows.checkpoint()


def checkpoint_with_metrics(
    rows: DataFrame, **aggregates: str
) -> tuple[DataFrame, dict[str, Any]]:
    """Checkpoint ``rows`` and evaluate SQL aggregates over them in the same job."""
    observation = Observation()
    metric_columns = [
        F.expr(f"{expression} AS {name}") for name, expression in aggregates.items()
    ]
    return checkpoint(rows.observe(observation, *metric_columns)), observation.get
