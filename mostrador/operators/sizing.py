"""Size checks for choosing a physical execution strategy. They never affect query results."""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from mostrador.session import OPEN_FILES_SETTING

TASK_BYTES_SETTING = "spark.mostrador.taskBytes"
DEFAULT_TASK_BYTES = 4 << 20

_MIN_SPLIT_BYTES = 4 << 20
_MAX_UNSHUFFLED_WRITERS = 64
_UNKNOWN_SIZE_BYTES = 2**63 - 1


def estimate_size_bytes(rows: DataFrame) -> int:
    """Return the size estimate that the optimizer uses to plan broadcasts, without triggering a job."""
    return int(rows._jdf.queryExecution().optimizedPlan().stats().sizeInBytes())


def get_largest_input_bytes(rows: DataFrame) -> int:
    """Return the size of the plan's largest input. Unlike the output estimate, it is not inflated by joins."""
    return max(_get_input_sizes(rows))


def _get_input_sizes(rows: DataFrame) -> list[int]:
    leaf_nodes = rows._jdf.queryExecution().optimizedPlan().collectLeaves()
    return [
        int(leaf_nodes.apply(index).stats().sizeInBytes())
        for index in range(leaf_nodes.size())
    ]


def estimate_task_count(rows: DataFrame) -> int:
    """Estimate the tasks needed for the plan's largest input of known size, at ``spark.mostrador.taskBytes`` each."""
    task_bytes = int(
        rows.sparkSession.conf.get(TASK_BYTES_SETTING, str(DEFAULT_TASK_BYTES))
    )
    return math.ceil(
        max(
            (size for size in _get_input_sizes(rows) if size < _UNKNOWN_SIZE_BYTES),
            default=0,
        )
        / task_bytes
    )


def get_target_partition_count(rows: DataFrame) -> int:
    """Return a partition count based on input size, with at least one partition per core."""
    return max(
        estimate_task_count(rows), rows.sparkSession.sparkContext.defaultParallelism
    )


def is_large(rows: DataFrame) -> bool:
    """Return whether the input of ``rows`` exceeds the target size of a single task."""
    return estimate_task_count(rows) > 1


def is_broadcastable(rows: DataFrame) -> bool:
    """Whether ``rows`` is within ``spark.sql.autoBroadcastJoinThreshold``, and so fits any single task."""
    threshold = (
        rows.sparkSession._jsparkSession.sessionState()
        .conf()
        .autoBroadcastJoinThreshold()
    )
    return estimate_size_bytes(rows) <= threshold


def get_shuffle_partitions(spark: SparkSession) -> int:
    """Return the session's configured number of shuffle partitions."""
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def is_partition_coalescing_enabled(spark: SparkSession) -> bool:
    """Return whether adaptive query execution (AQE) coalesces shuffle partitions in this session."""
    config_keys = (
        "spark.sql.adaptive.enabled",
        "spark.sql.adaptive.coalescePartitions.enabled",
    )
    return all(spark.conf.get(key).lower() == "true" for key in config_keys)


def repartition_small_input(rows: DataFrame) -> DataFrame:
    """Repartition a small input across all cores so that expensive parsing runs in parallel.

    A larger input already has enough splits and is returned unchanged, without a shuffle.
    """
    parallelism = rows.sparkSession.sparkContext.defaultParallelism
    return (
        rows.repartition(parallelism)
        if estimate_size_bytes(rows) < parallelism * _MIN_SPLIT_BYTES
        else rows
    )


def in_bounded_tasks(rows: DataFrame, *keys: Column | str) -> DataFrame:
    """Repartition a large input by ``keys``, scaling the partition count with its size; return a small one unchanged.

    Spark sizes tasks by compressed input bytes, ignoring the memory needed for sorts and hash tables.
    """
    return (
        rows.repartition(get_target_partition_count(rows), *keys)
        if is_large(rows)
        else rows
    )


def repartition_for_write(rows: DataFrame, *partition_cols: str) -> DataFrame:
    """Prepare ``rows`` for a write partitioned by ``partition_cols``.

    With many writer tasks, each would leave a small file in every output partition, so the rows are rebalanced first.
    Rebalancing splits a partition that is too large for one task, so a peak month is still written in parallel.
    """
    if get_shuffle_partitions(rows.sparkSession) > _MAX_UNSHUFFLED_WRITERS:
        rows = rows.hint("rebalance", *partition_cols)
    return rows.sortWithinPartitions(*partition_cols)


def presort_for_write(rows: DataFrame, *partition_cols: str) -> DataFrame:
    """Sort by ``partition_cols`` before broadcast joins widen the rows, if the session uses sort-based writers.

    Spark eliminates a sort below a join unless a nondeterministic filter separates them.
    """
    if int(rows.sparkSession.conf.get(OPEN_FILES_SETTING)) > 0:
        return rows
    return rows.sortWithinPartitions(*partition_cols).filter(
        F.spark_partition_id() >= 0
    )
