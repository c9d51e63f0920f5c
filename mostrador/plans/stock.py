"""Inventory analysis: catalog reconciliation, restock planning and transfers between stores."""

from __future__ import annotations

from datetime import date, timedelta

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from mostrador.functions.arithmetic import null_to_zero, safe_divide, sum_or_zero
from mostrador.operators.ordered import forward_fill, rank_rows
from mostrador.operators.types import cast_decimals_to_double
from mostrador.plans.enrichment import LISTING_KEY
from mostrador.plans.retail import Retail

ITEM_KEY = ("tienda", *LISTING_KEY)
PLANNING_DAYS = 30


def aggregate_store_stock(inventory: DataFrame, *extra_aggs: Column) -> DataFrame:
    """Aggregate total stock, maximum reorder threshold and latest stock count date by store, game and platform.

    Any ``extra_aggs`` are computed in the same pass.
    """
    return (
        inventory.dropna(subset=[*ITEM_KEY, "stock", "umbral"])
        .groupBy(*ITEM_KEY)
        .agg(
            F.sum("stock").alias("stock"),
            F.max("umbral").alias("umbral"),
            F.max("fecha_actualizacion").alias("contado"),
            *extra_aggs,
        )
    )


def aggregate_chain_stock(inventory: DataFrame) -> DataFrame:
    """Aggregate stock, reorder thresholds and shelf price range by game and platform across all stores."""
    return (
        inventory.dropna(subset=LISTING_KEY)
        .groupBy(*LISTING_KEY)
        .agg(
            F.count("*").alias("entradas"),
            sum_or_zero("stock").alias("stock"),
            sum_or_zero("umbral").alias("umbral"),
            F.min("precio_inv").alias("precio_min"),
            F.max("precio_inv").alias("precio_max"),
        )
    )


def find_stock_mismatches(listings: DataFrame, inventory: DataFrame) -> DataFrame:
    """Return (game, platform) pairs missing from the catalog or inventory, or whose shelf and list prices differ."""
    catalog_prices = cast_decimals_to_double(
        listings.select(*LISTING_KEY, "precio_base", F.lit(True).alias("listed"))
    )
    list_price = F.col("precio_base")
    status = (
        F.when(F.col("entradas").isNull(), "sin_inventario")
        .when(F.col("listed").isNull(), "sin_catalogo")
        .when(
            (F.col("precio_min") != list_price) | (F.col("precio_max") != list_price),
            "precio_distinto",
        )
    )
    count_cols = (null_to_zero(name).alias(name) for name in ("entradas", "stock"))
    return (
        catalog_prices.join(aggregate_chain_stock(inventory), list(LISTING_KEY), "full")
        .select(
            *LISTING_KEY,
            status.alias("estado"),
            list_price,
            *count_cols,
            "precio_min",
            "precio_max",
        )
        .dropna(subset="estado")
    )


def plan_restock(inventory: DataFrame, sales: DataFrame, day: date) -> DataFrame:
    """Compute days of cover and reorder quantity from demand in the 30 days ending on ``day``.

    The reorder quantity keeps stock at or above the threshold for another 30 days at the same sales rate.
    """
    demand = (
        sales.filter(
            F.col("fecha").between(day - timedelta(days=PLANNING_DAYS - 1), day)
        )
        .groupBy(*LISTING_KEY)
        .agg(F.sum("cantidad").alias("sold"))
    )
    stock = F.col("stock")
    units_sold = null_to_zero("sold")
    return (
        aggregate_chain_stock(inventory)
        .join(demand, list(LISTING_KEY), "left")
        .select(
            *LISTING_KEY,
            stock,
            "umbral",
            units_sold.alias("unidades_30d"),
            F.when(
                units_sold > 0, safe_divide(stock, units_sold) * PLANNING_DAYS
            ).alias("dias_cobertura"),
            F.greatest(units_sold + F.col("umbral") - stock, F.lit(0)).alias("pedido"),
        )
    )


def plan_transfers(inventory: DataFrame) -> DataFrame:
    """Plan store transfers that raise low stock just above its threshold while keeping each sender above its own.

    For each game and platform, surpluses and deficits are separately mapped to consecutive intervals by a cumulative
    sum, largest first. The overlap of a surplus and a deficit interval is the transfer quantity. Each interval is
    matched only to the opposite interval containing its start, which avoids a cross join between stores.
    """
    surplus = F.col("stock") - F.col("umbral") - 1
    imbalances = aggregate_store_stock(inventory).select(
        *ITEM_KEY, (surplus > 0).alias("spare"), F.abs(surplus).alias("units")
    )
    largest_first = [F.desc("units"), "tienda"]
    cumulative_units = rank_rows(
        imbalances.filter("units > 0"),
        [*LISTING_KEY, "spare"],
        largest_first,
        "turn",
        running={"end": "units"},
    )

    is_surplus = F.col("spare")
    store_interval = F.struct("tienda", "end")
    fill_exprs = {
        "sender": F.when(is_surplus, store_interval),
        "receiver": F.when(~is_surplus, store_interval),
    }
    intervals = cumulative_units.withColumn("start", F.col("end") - F.col("units"))
    matched = forward_fill(
        intervals, LISTING_KEY, ["start", "spare"], fill_exprs, ITEM_KEY
    )

    sender, receiver = (F.coalesce(expr, name) for name, expr in fill_exprs.items())
    overlap = F.least(sender.end, receiver.end) - F.col("start")
    return matched.filter(
        sender.isNotNull() & receiver.isNotNull() & (overlap > 0)
    ).select(
        *LISTING_KEY,
        sender.tienda.alias("origen"),
        receiver.tienda.alias("destino"),
        overlap.alias("unidades"),
    )


def catalog_inventory_mismatch(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report mismatches between the inventory and the catalog.

    Returns one row per game and platform that is listed but not stocked, stocked but not listed, or priced differently
    from the catalog, with its stock and shelf price range.
    """
    retail = Retail(spark, data_dir)
    return find_stock_mismatches(retail.listings(), retail.inventory())


def restock_plan(
    spark: SparkSession, data_dir: str, *, day: date = date(2024, 12, 31)
) -> DataFrame:
    """Report chain-wide reorder quantities as of ``day``.

    Returns one row per stocked game and platform. ``dias_cobertura`` is the days of cover at the trailing 30-day sales
    rate, and ``pedido`` is the quantity needed to stay at or above the threshold for another 30 days.
    """
    retail = Retail(spark, data_dir)
    return plan_restock(
        retail.inventory(), retail.sales(*LISTING_KEY, "fecha", "cantidad"), day
    )


def stock_transfers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Suggest transfers that resolve restock alerts with other stores' surplus before reordering.

    Returns one row per transfer of a game and platform between two stores. Senders stay above their own threshold.
    """
    return plan_transfers(Retail(spark, data_dir).inventory())
