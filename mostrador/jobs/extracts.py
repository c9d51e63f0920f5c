"""Jobs outside the nightly run that write a side output: quarantined input or reusable summaries."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from mostrador.operators.sizing import repartition_small_input
from mostrador.operators.types import cast_decimals_to_double
from mostrador.plans.estimates import (
    estimate_buyers_per_period,
    build_daily_buyer_sketches,
)
from mostrador.plans.quality import find_dropped_sales, reconcile_sales_load
from mostrador.plans.retail import Retail
from mostrador.sources.store_log import find_invalid_lines, parse_events, with_details
from mostrador.storage.datasets import store_parquet
from mostrador.storage.warehouse import Warehouse


def log_events(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Parse the store log into a table of events.

    Returns one row per valid line. ``objeto`` is the game or sale it refers to, and ``detalle`` holds its key-value
    pairs. Invalid lines are quarantined with their line numbers.
    """
    lines_df = Retail(spark, data_dir).raw("logs_tienda")
    store_parquet(
        find_invalid_lines(lines_df),
        Warehouse.at(spark, output_dir).quarantine("logs_tienda"),
    )
    return with_details(parse_events(repartition_small_input(lines_df)))


def sales_load_balance(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Reconcile the raw sales against the rows loaded or dropped during cleaning.

    Returns one row per outcome, loaded or dropped, with its row count, units and amount; these add up to the raw
    table's totals. Dropped rows are quarantined.
    """
    raw_df = Retail(spark, data_dir).raw("ventas")
    dropped_df = store_parquet(
        find_dropped_sales(raw_df), Warehouse.at(spark, output_dir).quarantine("ventas")
    )
    return cast_decimals_to_double(reconcile_sales_load(raw_df, dropped_df))


def approx_unique_customers(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Estimate each platform's distinct buyers per day, month, quarter and year.

    Writes one mergeable sketch per platform and day, so longer periods can be rolled up without rescanning the sales.
    Sales counts are exact.
    """
    sketches_df = build_daily_buyer_sketches(
        Retail(spark, data_dir).sales("plataforma", "fecha", "cliente_id")
    )
    return estimate_buyers_per_period(
        store_parquet(
            sketches_df, Warehouse.at(spark, output_dir).dataset("compradores_diarios")
        )
    )
