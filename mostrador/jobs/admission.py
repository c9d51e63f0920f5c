"""Validation results and quarantine for the raw CSV and JSON files of the nightly load."""

from __future__ import annotations

from collections.abc import Iterable
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from mostrador.functions.arithmetic import sum_or_zero
from mostrador.operators.selection import (
    union_with_labels,
    create_empty_df,
    union_by_name,
)
from mostrador.operators.types import cast_decimals_to_double
from mostrador.plans.stored import SALES_DATASET, read_stored_dataset
from mostrador.session import run_concurrently
from mostrador.sources.schemas import REQUIRED_FIELDS
from mostrador.sources.screening import FILE_VALIDATION_SCHEMA, REJECTIONS_SCHEMA
from mostrador.sources.tables import Source, open_source
from mostrador.storage.datasets import (
    require_completed_write,
    read_parquet,
    store_parquet,
)
from mostrador.storage.warehouse import Warehouse

FINDINGS_DATASET = "revision_archivos"
ADMISSION_DATASET = "admision"
RAW_QUARANTINE = "archivos_nocturnos"


def write_file_findings(
    spark: SparkSession, sources: Iterable[Source], warehouse: Warehouse
) -> DataFrame:
    """Overwrite the stored validation results for the raw files of ``sources``."""
    findings = {
        source.name: source.screened.files for source in sources if source.screened
    }
    return store_parquet(
        _union_by_source(spark, findings, FILE_VALIDATION_SCHEMA),
        warehouse.dataset(FINDINGS_DATASET),
    )


def write_admission_results(
    spark: SparkSession, sources: list[Source], warehouse: Warehouse
) -> DataFrame:
    """Overwrite the quarantine of raw files and records, and the record counts per source and reason (``motivo``)."""
    rejections = {
        source.name: source.screened.rejections()
        for source in sources
        if source.screened
    }
    store_parquet(
        _union_by_source(spark, rejections, REJECTIONS_SCHEMA),
        warehouse.quarantine(RAW_QUARANTINE),
    )
    outcomes_df = union_with_labels(
        {source.name: source.verdicts() for source in sources}, "fuente"
    )
    counts_df = (
        outcomes_df.groupBy("fuente", "motivo")
        .agg(F.sum("registros").alias("registros"))
        .filter("registros > 0")
    )
    return store_parquet(counts_df, warehouse.dataset(ADMISSION_DATASET))


def check_raw_files(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    multiline_csv: bool = False,
) -> DataFrame:
    """Check the raw CSV and JSON files for schema drift without loading them.

    Returns one row per file with its status (``estado``) and its new and missing fields. The nightly load runs the
    same check and skips files that are unreadable (``ilegible``) or missing a required field (``rechazado``).
    """
    checks = (
        partial(open_source, spark, data_dir, name, multiline_csv=multiline_csv)
        for name in REQUIRED_FIELDS
    )
    return write_file_findings(
        spark, run_concurrently(spark, *checks), Warehouse.at(spark, output_dir)
    )


def admission_report(spark: SparkSession, output_dir: str) -> DataFrame:
    """Report the accepted and rejected raw record counts of the latest load, by source and reason.

    A rejected file counts once. The ``cargado`` row has the count and revenue of the sales loaded into the wide table.
    """
    warehouse = Warehouse.at(spark, output_dir)
    loaded_df = read_stored_dataset(spark, warehouse, SALES_DATASET).agg(
        F.lit("ventas").alias("fuente"),
        F.lit("cargado").alias("motivo"),
        F.count("*").alias("registros"),
        sum_or_zero("total").alias("ingresos"),
    )
    return cast_decimals_to_double(
        union_by_name(
            [
                read_parquet(
                    spark,
                    require_completed_write(
                        spark, warehouse.dataset(ADMISSION_DATASET)
                    ),
                ),
                loaded_df,
            ]
        )
    )


def _union_by_source(
    spark: SparkSession, dfs_by_source: dict[str, DataFrame], schema: StructType
) -> DataFrame:
    return union_with_labels(
        dfs_by_source or {"": create_empty_df(spark, schema)}, "fuente"
    )
