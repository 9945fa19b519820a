"""Default Spark session configuration and a helper for running independent branches of a job concurrently."""

from __future__ import annotations

from collections.abc import Callable, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextvars import copy_context
from typing import Any

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

DEFAULT_SPARK_CONF = {
    "spark.ui.enabled": "false",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    # Trunk roads and popular searches skew join keys; split skewed partitions even if that adds a shuffle.
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # Name parsing and geometry are CPU-intensive, so even small shuffles benefit from more partitions.
    "spark.sql.adaptive.coalescePartitions.minPartitionSize": "256k",
    # A full run generates several hundred classes, which are reused across iterations and micro-batches.
    "spark.sql.codegen.cache.maxEntries": "4000",
    # Several copies of each Arrow batch are held off-heap while it is transferred to Python.
    "spark.sql.execution.arrow.maxBytesPerBatch": "4m",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a Spark session. These settings affect only performance, not results."""
    builder = SparkSession.builder.appName("junctura").config(
        map={**DEFAULT_SPARK_CONF, **(settings or {})}
    )
    return (builder.master(master) if master else builder).getOrCreate()


def run_concurrently(spark: SparkSession, *funcs: Callable[[], Any]) -> list[Any]:
    """Run functions that submit Spark jobs in concurrent threads and return their results in argument order."""
    with ThreadPoolExecutor(len(funcs)) as pool:
        futures = [
            pool.submit(copy_context().run, inheritable_thread_target(spark)(func))
            for func in funcs
        ]
        return [future.result() for future in futures]
