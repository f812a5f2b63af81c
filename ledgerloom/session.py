"""SparkSession defaults and concurrent execution of independent Spark actions."""

from collections.abc import Callable, Iterable
from concurrent.futures import ThreadPoolExecutor
from contextvars import copy_context
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

T = TypeVar("T")

DEFAULT_SPARK_CONF = {
    "spark.sql.adaptive.enabled": "true",
    # One company or file can dominate a join, so split skewed partitions even if it adds a shuffle.
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # The stateful streaming operators never expire keys, so their state must be stored off-heap.
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    # A load generates more classes than the default codegen cache holds, and streams reuse them.
    "spark.sql.codegen.cache.maxEntries": "2000",
    "spark.sql.artifact.isolation.enabled": "false",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    "spark.sql.session.timeZone": "UTC",
    "spark.ui.enabled": "false",
}


def session_builder(app_name: str = "ledgerloom") -> SparkSession.Builder:
    """Return a builder with the project's default config. Resource sizing is left to the cluster."""
    return SparkSession.builder.appName(app_name).config(map=DEFAULT_SPARK_CONF)


def run_concurrently(
    spark: SparkSession, action: Callable[[T], object], items: Iterable[T]
) -> None:
    """Run ``action`` with one thread per item, so that small jobs don't leave the cluster idle.

    Waits for all actions to finish, then raises the first failure in item order, if any.
    """
    items = list(items)
    with ThreadPoolExecutor(max_workers=len(items) or 1) as pool:
        futures = [
            pool.submit(
                copy_context().run, inheritable_thread_target(spark)(action), item
            )
            for item in items
        ]
    for future in futures:
        future.result()
