"""Spark session configuration, and helpers for running independent actions concurrently."""

import sys
from collections.abc import Callable, Iterator, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from typing import Any

from pyspark import cloudpickle, inheritable_thread_target
from pyspark.sql import SparkSession

SETTINGS = {
    "spark.sql.session.timeZone": "UTC",
    "spark.ui.enabled": "false",
    "spark.sql.ui.explainMode": "simple",
    # Data can be heavily skewed toward one parcel or buyer, so skew join optimization is worth an extra shuffle.
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # A load has more distinct stages than the default codegen cache holds, so each micro-batch would recompile them.
    "spark.sql.codegen.cache.maxEntries": "2000",
    # The fact table has a folder per year and load. Listing a few hundred on the driver is faster than starting a job.
    "spark.sql.sources.parallelPartitionDiscovery.threshold": "512",
    # Recording the Python call site of every column expression dominates the planning time of wide tables.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a session. Configure memory, cores and shuffle partitions through `spark-submit` or `settings`."""
    builder = SparkSession.builder.appName("deedhouse").config(
        map={**SETTINGS, **(settings or {})}
    )
    return (builder.master(master) if master else builder).getOrCreate()


@contextmanager
def default_settings(
    spark: SparkSession, defaults: Mapping[str, str]
) -> Iterator[None]:
    """Temporarily apply defaults for config keys that are not set on the session."""
    unset_keys = [key for key in defaults if spark.conf.get(key, None) is None]
    for key in unset_keys:
        spark.conf.set(key, defaults[key])
    try:
        yield
    finally:
        for key in unset_keys:
            spark.conf.unset(key)


def run_concurrently(spark: SparkSession, *actions: Callable[[], Any]) -> list[Any]:
    """Run independent actions concurrently, so that cores are not left idle while one action's last tasks finish."""
    with ThreadPoolExecutor(max_workers=max(len(actions), 1)) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action)) for action in actions
        ]
        return [future.result() for future in futures]


def register_module_by_value(module_name: str) -> None:
    """Pickle a module's functions by value, so executors do not need the library installed."""
    cloudpickle.register_pickle_by_value(sys.modules[module_name])
