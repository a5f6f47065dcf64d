"""Spark session setup, library configuration and concurrent Spark actions."""

import sys
from collections.abc import Callable, Iterator, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from contextvars import copy_context
from typing import Any

from pyspark import cloudpickle, inheritable_thread_target
from pyspark.sql import SparkSession

BROADCAST_BYTES_KEY = "spark.tickertide.broadcastBytes"
SERIES_ROWS_KEY = "spark.tickertide.seriesRows"

_DEFAULT_BROADCAST_BYTES = 64 * 1024 * 1024

# Number of rows, at a few hundred bytes each, that one task can sort or group in memory.
_MAX_TASK_ROWS = 500_000

_SESSION_SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.sql.session.timeZone": "UTC",
    # Unlike the default INT96, this type has the statistics that let time filters skip row groups.
    "spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS",
    # Listing a few months of daily partitions on the driver is faster than launching a listing job.
    "spark.sql.sources.parallelPartitionDiscovery.threshold": "128",
    # Jobs and streams rerun the same plans. Cached codegen classes also keep their JIT optimisations.
    "spark.sql.codegen.cache.maxEntries": "2000",
    # A batch of 4,096 feed pages, the default, can be more than a gigabyte of JSON.
    "spark.sql.parquet.columnarReaderBatchSize": "1024",
    # Recording a Python call site for every column costs more than planning the query does.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}


def build_session(settings: Mapping[str, str] | None = None) -> SparkSession:
    """Get or create a session tuned for these jobs. The library's results do not depend on this tuning."""
    options = {**_SESSION_SETTINGS, **(settings or {})}
    return SparkSession.builder.appName("tickertide").config(map=options).getOrCreate()


@contextmanager
def configured(spark: SparkSession, settings: Mapping[str, object]) -> Iterator[None]:
    """Temporarily override session settings, restoring them on exit."""
    previous_settings = {name: spark.conf.get(name, None) for name in settings}
    for name, value in settings.items():
        spark.conf.set(name, str(value))
    try:
        yield
    finally:
        for name, value in previous_settings.items():
            if value is None:
                spark.conf.unset(name)
            else:
                spark.conf.set(name, value)


def get_broadcast_limit(spark: SparkSession) -> int:
    """Return the maximum uncompressed size, in bytes, of a table that may be broadcast."""
    return int(spark.conf.get(BROADCAST_BYTES_KEY, str(_DEFAULT_BROADCAST_BYTES)))


def get_shuffle_partitions(spark: SparkSession) -> int:
    """Return the configured number of shuffle partitions."""
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def estimate_num_partitions(spark: SparkSession, row_count: int) -> int:
    """Return the shuffle partition count, increased if needed so each partition fits in a task's memory."""
    return max(get_shuffle_partitions(spark), row_count // _MAX_TASK_ROWS + 1)


def ship_package() -> None:
    """Pickle this package's task code by value, so executors do not need it installed."""
    cloudpickle.register_pickle_by_value(sys.modules[__package__])


def run_concurrently(spark: SparkSession, *actions: Callable[[], Any]) -> list[Any]:
    """Run independent Spark actions concurrently and return their results in order.

    If an action fails, its exception is raised after the others have finished.
    """
    inherit_properties = inheritable_thread_target(spark)
    with ThreadPoolExecutor(len(actions)) as pool:
        futures = [
            pool.submit(copy_context().run, inherit_properties(action))
            for action in actions
        ]
    return [future.result() for future in futures]
