"""Helpers for building a Spark session and running independent actions concurrently."""

from __future__ import annotations

from collections.abc import Callable, Iterator, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from typing import Any

from pyspark import SparkConf, inheritable_thread_target
from pyspark.sql import SparkSession

OPEN_FILES_SETTING = "spark.sql.maxConcurrentOutputFileWriters"

DEFAULT_SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # Avoid a sort when sales that are read by month are also written partitioned by month.
    OPEN_FILES_SETTING: "32",
    # Without this, a delivered JSON file is quarantined if a nested object has a duplicate key.
    "spark.sql.variant.allowDuplicateKeys": "true",
    # Most jobs start with the same cleaning steps. These three settings let them reuse the cached generated code.
    "spark.sql.codegen.cache.maxEntries": "4000",
    "spark.sql.codegen.useIdInClassName": "false",
    "spark.sql.artifact.isolation.enabled": "false",
    # Recording the Python call site of every column expression makes building a plan several times slower.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}


def get_local_mode_settings(cores: int, memory_gib: int) -> dict[str, str]:
    """Return local-mode settings tuned for small inputs and short stages."""
    jvm_options = f"-Xms{memory_gib}g -XX:+UseParallelGC -XX:+UseTransparentHugePages -XX:ReservedCodeCacheSize=512m"
    return {
        "spark.master": f"local[{cores}]",
        "spark.driver.memory": f"{memory_gib}g",
        "spark.driver.extraJavaOptions": jvm_options,
        "spark.buffer.pageSize": "4m",
        "spark.sql.shuffle.partitions": str(cores),
        "spark.sql.files.openCostInBytes": "512k",
        # Local directories are faster to list on the driver than with a Spark job, and need no checksum files.
        "spark.sql.sources.parallelPartitionDiscovery.threshold": "100000",
        "spark.hadoop.fs.file.impl": "org.apache.hadoop.fs.RawLocalFileSystem",
    }


def build_session(
    app_name: str = "mostrador", settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a session with the library defaults, overridden by ``settings``.

    The master, memory, shuffle partitions and ``spark.checkpoint.dir`` are left to the deployment. Every job also
    supports an externally created session.
    """
    conf = (
        SparkConf()
        .setAppName(app_name)
        .setAll(list({**DEFAULT_SETTINGS, **(settings or {})}.items()))
    )
    return SparkSession.builder.config(conf=conf).getOrCreate()


@contextmanager
def library_default(spark: SparkSession, name: str) -> Iterator[None]:
    """Temporarily apply one of the ``DEFAULT_SETTINGS``, unless it is already set on the session."""
    if spark.conf.get(name, None) is not None:
        yield
        return
    spark.conf.set(name, DEFAULT_SETTINGS[name])
    try:
        yield
    finally:
        spark.conf.unset(name)


def is_local_mode(spark: SparkSession) -> bool:
    """Return whether the session runs its tasks in the driver process."""
    return spark.sparkContext.master.partition("[")[0] == "local"


def run_concurrently(spark: SparkSession, *actions: Callable[[], Any]) -> list[Any]:
    """Run independent Spark actions concurrently, so that small ones use the cores that large ones leave idle.

    Returns the results in input order. An exception is raised only after all actions have finished.
    """
    with ThreadPoolExecutor(max_workers=max(len(actions), 1)) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action)) for action in actions
        ]
    return [future.result() for future in futures]
