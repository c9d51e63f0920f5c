"""Working space in the folder that all executors share, ``spark.checkpoint.dir``.

The working copies made here, each in a newly named folder, are the only things that the library ever removes.
"""

from __future__ import annotations

import os
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

from mostrador.session import is_local_mode
from mostrador.storage.datasets import read_parquet
from mostrador.storage.files import resolve_hadoop_path

CHECKPOINT_DIR_SETTING = "spark.checkpoint.dir"
WORK_DIR_ENV_VAR = "MOSTRADOR_WORK_DIR"


def get_checkpoint_dir(spark: SparkSession) -> str:
    """Return the session's checkpoint directory, falling back to ``MOSTRADOR_WORK_DIR`` in local mode only."""
    fallback_dir = os.environ.get(WORK_DIR_ENV_VAR) if is_local_mode(spark) else None
    checkpoint_dir = (
        spark.conf.get(CHECKPOINT_DIR_SETTING, None)
        or spark.sparkContext.getCheckpointDir()
        or fallback_dir
    )
    if not checkpoint_dir:
        raise RuntimeError(
            f"set {CHECKPOINT_DIR_SETTING} to a folder that every executor can reach"
        )
    return checkpoint_dir.rstrip("/")


def new_scratch_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique path under the checkpoint directory."""
    return f"{get_checkpoint_dir(spark)}/mostrador-{spark.sparkContext.applicationId}/{prefix}-{uuid.uuid4().hex[:12]}"


def materialize(rows: DataFrame, *subfolders: str) -> DataFrame:
    """Compute ``rows`` once by writing them to a new scratch directory and reading them back.

    Unlike a cache, the copy survives executor loss, truncates the lineage and has a known size. It is deleted when the
    application exits. ``subfolders`` names the partition columns, so filters on them benefit from partition pruning.
    """
    spark = rows.sparkSession
    scratch_dir = new_scratch_path(spark, "step")
    rows.write.parquet(scratch_dir, partitionBy=list(subfolders) or None)
    fs, hadoop_path = resolve_hadoop_path(spark, scratch_dir)
    fs.deleteOnExit(hadoop_path)
    return read_parquet(spark, scratch_dir, rows.schema)


@contextmanager
def materialized(spark: SparkSession, rows: DataFrame) -> Iterator[DataFrame]:
    """Like :func:`materialize`, but delete the copy when the context exits, which suits long-running jobs.

    The copy is read through ``spark``, because a micro-batch has its own session with adaptive execution disabled.
    """
    scratch_dir = new_scratch_path(spark, "batch")
    fs, hadoop_path = resolve_hadoop_path(spark, scratch_dir)
    try:
        rows.write.parquet(scratch_dir)
        yield read_parquet(spark, scratch_dir, rows.schema)
    finally:
        fs.delete(hadoop_path, True)


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Persist ``rows`` within the context, for writing to multiple sinks. Lost blocks are recomputed."""
    rows.persist()
    try:
        yield rows
    finally:
        rows.unpersist()
