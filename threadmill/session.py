"""SparkSession setup with recommended settings. The jobs also run on any other Spark 4.1 session."""

import threading
from collections.abc import Iterator, Mapping
from contextlib import AbstractContextManager, contextmanager

from pyspark.sql import SparkSession

SETTINGS = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.codegen.cache.maxEntries": "2000",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
}

_overrides: dict[tuple[SparkSession, str], tuple[str | None, int]] = {}
_overrides_lock = threading.Lock()


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a SparkSession. If ``master`` is omitted, the one passed to ``spark-submit`` is used."""
    builder = SparkSession.builder.appName("threadmill").config(
        map={**SETTINGS, **(settings or {})}
    )
    return (builder.master(master) if master else builder).getOrCreate()


@contextmanager
def tuned(spark: SparkSession, settings: Mapping[str, object]) -> Iterator[None]:
    """Temporarily override performance settings. Each is restored when the last context overriding it exits."""
    with _overrides_lock:
        for key, value in settings.items():
            original, ref_count = _overrides.get((spark, key)) or (
                spark.conf.get(key, None),
                0,
            )
            _overrides[spark, key] = original, ref_count + 1
            spark.conf.set(key, value)
    try:
        yield
    finally:
        with _overrides_lock:
            for key in settings:
                original, ref_count = _overrides.pop((spark, key))
                if ref_count > 1:
                    _overrides[spark, key] = original, ref_count - 1
                elif original is None:
                    spark.conf.unset(key)
                else:
                    spark.conf.set(key, original)


def is_local(spark: SparkSession) -> bool:
    """Return whether Spark is running in local mode."""
    return spark.sparkContext.master.startswith("local")


def task_count(spark: SparkSession) -> int:
    """Return the target task parallelism, allowing for an autoscaling cluster that currently has few cores."""
    cores = spark.sparkContext.defaultParallelism
    return (
        cores
        if is_local(spark)
        else max(cores, int(spark.conf.get("spark.sql.shuffle.partitions")))
    )


def batched_file_listing(spark: SparkSession) -> AbstractContextManager:
    """Return a context in which new readers list their paths in one wave of tasks instead of one task per path."""
    return tuned(
        spark,
        {"spark.sql.sources.parallelPartitionDiscovery.parallelism": task_count(spark)},
    )
