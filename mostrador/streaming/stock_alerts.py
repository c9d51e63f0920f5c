"""Restock alerts that open and close as the tills report sales and returns.

The inventory snapshot enters the stream once, in the first batch. After that, each item's totals are kept in Spark's
keyed state, so a batch updates only the items it contains and never rereads the inventory table.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from mostrador.functions.arithmetic import sum_or_zero
from mostrador.operators.selection import union_by_name
from mostrador.operators.skew import lookup_join
from mostrador.plans.retail import Retail
from mostrador.plans.stock import ITEM_KEY, aggregate_store_stock
from mostrador.session import run_concurrently
from mostrador.sources.till_messages import stream_till_messages
from mostrador.storage.live import LiveTable
from mostrador.storage.snapshots import SnapshotStore
from mostrador.storage.warehouse import Warehouse
from mostrador.streaming.runtime import StreamRun
from mostrador.streaming.tills import clean_till_sales

ITEMS = "existencias"
# Most items share their store's stock count date. Only the few exceptions get a per-item override.
STORE_COUNT_DATES = "recuento_por_tienda"
ITEM_COUNT_DATES = "recuento_por_articulo"
ALERTS_TABLE = LiveTable("alertas", ITEM_KEY)
ALERT_COLUMNS = (*ITEM_KEY, "stock_inicial", "vendidas", "stock", "umbral")


def filter_sales_after_stock_count(
    sales: DataFrame, store_count_dates: DataFrame, item_count_dates: DataFrame
) -> DataFrame:
    """Drop sales made on or before their item's stock count date, since the count already reflects them."""
    with_count_dates = sales.join(store_count_dates, "tienda", "left").join(
        item_count_dates, list(ITEM_KEY), "left"
    )
    count_date = F.when(F.col("own_day").isNull(), F.col("store_day")).otherwise(
        F.col("own_day.contado")
    )
    return with_count_dates.filter(
        count_date.isNull() | (F.col("fecha") > count_date)
    ).select(*ITEM_KEY, "cantidad")


def follow_stock(
    messages: DataFrame,
    items: DataFrame,
    run: StreamRun,
    columns: Sequence[str] = ALERT_COLUMNS,
) -> DataFrame:
    """Maintain one alert row with the given ``columns`` for each item in ``items`` at or below its reorder threshold."""
    spark = messages.sparkSession
    is_low_stock = F.col("stock") <= F.col("umbral")

    def write_count_dates(store: SnapshotStore) -> None:
        store.replace(
            STORE_COUNT_DATES,
            store.read(ITEMS)
            .groupBy("tienda")
            .agg(F.max("contado").alias("store_day")),
        )
        with_count_dates = lookup_join(
            store.read(ITEMS), store.read(STORE_COUNT_DATES), ["tienda"], ITEM_KEY
        )
        overrides = with_count_dates.filter(
            ~F.col("contado").eqNullSafe(F.col("store_day"))
        )
        store.replace(
            ITEM_COUNT_DATES,
            overrides.select(*ITEM_KEY, F.struct("contado").alias("own_day")),
        )

    def initialize(store: SnapshotStore) -> None:
        store.replace(ITEMS, items.withColumnRenamed("stock", "stock_inicial"))
        initial_stock = store.read(ITEMS).withColumns(
            {"vendidas": F.lit(0).cast("bigint"), "stock": F.col("stock_inicial")}
        )
        run_concurrently(
            spark,
            lambda: write_count_dates(store),
            lambda: ALERTS_TABLE.put(
                store, initial_stock.filter(is_low_stock).select(*columns)
            ),
        )

    def update(store: SnapshotStore, batch: DataFrame) -> None:
        ALERTS_TABLE.put(
            store,
            batch.select(*columns, (~is_low_stock).alias("closed")),
            removed="closed",
        )

    tables = run.tables(spark, initialize)
    inventory = tables.stream(ITEMS).drop("contado")
    sales = clean_till_sales(messages, *ITEM_KEY, "fecha", "cantidad")
    inventory_aggs = (
        F.max(name).alias(name) for name in inventory.columns if name not in ITEM_KEY
    )
    stock_levels = (
        union_by_name(
            [
                inventory,
                filter_sales_after_stock_count(
                    sales, tables.read(STORE_COUNT_DATES), tables.read(ITEM_COUNT_DATES)
                ),
            ]
        )
        .groupBy(*ITEM_KEY)
        .agg(
            *inventory_aggs,
            sum_or_zero("cantidad").alias("vendidas"),
            F.min("cantidad").alias("fewest"),
        )
        .withColumn("stock", F.col("stock_inicial") - F.col("vendidas"))
    )
    # An item above its threshold can only have an alert to close if it has had a return (a negative quantity).
    alert_changes = stock_levels.dropna(subset=["stock", "fewest"]).filter(
        is_low_stock | (F.col("fewest") < 0)
    )
    return ALERTS_TABLE.read(
        run.maintain(alert_changes, initialize, update, "update", ALERTS_TABLE.read)
    )


def stream_stock_alerts(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    follow: str | None = None,
) -> DataFrame:
    """Raise an alert as soon as a store's stock of a game falls to the reorder threshold.

    Returns the open alerts, one per store, game and platform, with the counted stock, units sold since the count and
    remaining stock. A customer return can close an alert.
    """
    run = StreamRun("alertas_stock", Warehouse.at(spark, output_dir), follow)
    return follow_stock(
        stream_till_messages(spark, data_dir),
        aggregate_store_stock(Retail(spark, data_dir).inventory()),
        run,
    )
