"""End-to-end nightly pipeline: land the raw files, clean them, build the reports and publish the documents."""

from __future__ import annotations

import logging
from collections.abc import Callable, Mapping
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from mostrador.jobs.etl import run_etl
from mostrador.jobs.publishing import (
    store_documents,
    verified_counts,
    withdraw_manifest,
)
from mostrador.jobs.reporting import REPORTS, store_reports
from mostrador.operators.selection import union_with_labels, count_rows_by_label
from mostrador.plans.retail import Retail
from mostrador.plans.stored import COUNTS_DATASET, DATASET_SCHEMAS, read_stored_dataset
from mostrador.session import run_concurrently
from mostrador.sources.raw_files import RAW_FORMATS, get_raw_name, write_raw
from mostrador.storage.datasets import read_parquet
from mostrador.storage.files import Journal, is_same_location
from mostrador.storage.warehouse import Warehouse

log = logging.getLogger(__name__)


def land_sources(retail: Retail, raw_dir: str) -> None:
    """Write table sources to ``raw_dir``, each in its raw format. Sources that are raw files are read in place."""
    tables = filter(retail.is_table, RAW_FORMATS)
    write_tasks = (
        partial(write_raw, retail.raw(name), f"{raw_dir}/{get_raw_name(name)}", name)
        for name in tables
    )
    run_concurrently(retail.spark, *write_tasks)


def run_stages(
    journal: Journal,
    input_fingerprints: list[str],
    stages: Mapping[str, Callable[[], object]],
) -> None:
    """Run ``stages`` in order, recording progress in the journal and aborting on the first failure.

    An incomplete run resumes from the failed stage if ``input_fingerprints`` are unchanged. Otherwise a new run
    starts from the first stage.
    """
    last_entry = journal.latest
    can_resume = (
        last_entry is not None
        and last_entry["inputs"] == input_fingerprints
        and last_entry["done"] != list(stages)
    )
    completed_stages = list(last_entry["done"]) if can_resume else []
    journal.append({"inputs": input_fingerprints, "done": list(completed_stages)})
    for name, stage in stages.items():
        if name in completed_stages:
            log.info("stage %s was completed before the stop", name)
            continue
        log.info("stage %s starts", name)
        stage()
        completed_stages.append(name)
        journal.append({"inputs": input_fingerprints, "done": list(completed_stages)})


def count_outputs(spark: SparkSession, output_dir: str) -> DataFrame:
    """Read back every output of the nightly run from the output directory and return its row count."""
    warehouse = Warehouse.at(spark, output_dir)
    datasets = {
        name: read_stored_dataset(spark, warehouse, name)
        for name in DATASET_SCHEMAS
        if name != COUNTS_DATASET
    }
    reports = {
        report.name: read_parquet(spark, warehouse.report(report.name), StructType())
        for report in REPORTS
    }
    counts_by_stage = {
        "etl": count_rows_by_label(datasets, "salida", "filas"),
        "reportes": count_rows_by_label(reports, "salida", "filas"),
        "documentos": verified_counts(spark, warehouse).toDF("salida", "filas"),
    }
    return union_with_labels(counts_by_stage, "etapa")


def nightly_run(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    multiline_csv: bool = False,
) -> DataFrame:
    """Run the nightly pipeline: land the raw files, clean, report, publish and verify.

    Returns one row per output with its stage and row count. A stage failure aborts the run; the next run with the
    same output directory and unchanged sources resumes from that stage.
    """
    warehouse = Warehouse.at(spark, output_dir)
    landing_dir = (
        None if is_same_location(spark, data_dir, warehouse.raw) else warehouse.raw
    )
    retail = Retail(spark, data_dir, multiline_csv, landing_dir)
    withdraw_manifest(spark, warehouse)
    stages = {
        "raw": lambda: landing_dir
        and land_sources(Retail(spark, data_dir), landing_dir),
        "etl": lambda: run_etl(retail, warehouse),
        "reportes": lambda: store_reports(spark, warehouse.root),
        "documentos": lambda: store_documents(spark, warehouse.root),
    }
    run_stages(
        Journal(spark, warehouse.progress("nocturno")),
        retail.fingerprints(RAW_FORMATS),
        stages,
    )
    return count_outputs(spark, warehouse.root)
