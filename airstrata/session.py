"""Helpers for creating a Spark session and running actions concurrently."""

import os
from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor
from typing import Any

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession


def local_session(
    cores: int | str = "*", memory: str = "8g", **settings: str
) -> SparkSession:
    """Get or create a local session with few shuffle partitions and the Spark UI disabled."""
    defaults = {
        "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
        "spark.driver.memory": memory,
        "spark.sql.codegen.cache.maxEntries": "2000",
        "spark.sql.shuffle.partitions": "8",
        "spark.ui.enabled": "false",
        "spark.ui.showConsoleProgress": "false",
    }
    builder = SparkSession.builder.master(f"local[{cores}]").appName("airstrata")
    return builder.config(map=defaults | settings).getOrCreate()


def application_session() -> SparkSession:
    """Return the active session or the one configured by ``spark-submit``, falling back to a local session."""
    is_spark_submit = "PYSPARK_GATEWAY_PORT" in os.environ
    return (
        SparkSession.builder.getOrCreate()
        if is_spark_submit or SparkSession.getActiveSession()
        else local_session()
    )


def run_concurrently(spark: SparkSession, *actions: Callable[[], Any]) -> list[Any]:
    """Run independent Spark actions, such as a job's writes, concurrently and return their results in order."""
    with ThreadPoolExecutor() as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action)) for action in actions
        ]
        return [future.result() for future in futures]
