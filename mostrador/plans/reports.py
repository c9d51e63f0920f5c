"""Standard business reports.

The nightly job builds these from the stored wide table. When run standalone, they clean only the required columns
and aggregate sales before joining where possible.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from mostrador.functions.arithmetic import null_to_zero, rounded_mean, rounded_ratio
from mostrador.operators.types import cast_decimals_to_double
from mostrador.plans.enrichment import LISTING_KEY, with_customer, with_listing
from mostrador.plans.retail import Retail

DEFAULT_TOP_N = 10
CUSTOMER_PROFILE_FIELDS = ("nombre", "nivel_membresia", "distrito")


def aggregate_sales_by_game(sales: DataFrame, *attributes: str) -> DataFrame:
    """Aggregate units, transactions and revenue by game and the given game ``attributes``."""
    return sales.groupBy("juego_id", *attributes).agg(
        F.sum("cantidad").alias("total_unidades"),
        F.count("venta_id").alias("num_transacciones"),
        F.sum("total").alias("ingresos_total"),
    )


def get_top_games_by_units(game_totals: DataFrame, size: int) -> DataFrame:
    """Return the top ``size`` rows of :func:`aggregate_sales_by_game` by units, breaking ties by revenue, then ID."""
    tiebreakers = map(F.asc_nulls_last, ("juego_id", "titulo", "categoria"))
    return game_totals.orderBy(
        F.desc("total_unidades"), F.desc("ingresos_total"), *tiebreakers
    ).limit(size)


def get_top_catalog_games(
    wide_sales: DataFrame, size: int = DEFAULT_TOP_N
) -> DataFrame:
    """Return the top catalog games by units sold, with their ratings."""
    return _get_best_sellers_with_ratings(
        aggregate_sales_by_game(
            wide_sales, "titulo", "categoria", "puntuacion_promedio"
        ),
        size,
    )


def _get_best_sellers_with_ratings(game_totals: DataFrame, size: int) -> DataFrame:
    top_games = get_top_games_by_units(game_totals.dropna(subset="titulo"), size)
    return top_games.withColumn("rating_promedio", F.col("puntuacion_promedio")).select(
        "juego_id",
        "titulo",
        "categoria",
        "total_unidades",
        "num_transacciones",
        "ingresos_total",
        "rating_promedio",
    )


def get_top_games_by_revenue(
    sales: DataFrame, games: DataFrame, size: int = DEFAULT_TOP_N
) -> DataFrame:
    """Return the top games by revenue across all platforms, including games missing from the catalog."""
    sort_order = [F.desc("ingresos_total"), F.desc("total_unidades"), F.asc("juego_id")]
    top_games = (
        aggregate_sales_by_game(sales.dropna(subset="juego_id"))
        .join(games, "juego_id", "left")
        .orderBy(*sort_order)
        .limit(size)
    )
    rank = F.row_number().over(Window.orderBy(*sort_order)).alias("posicion")
    return top_games.select(
        rank, "juego_id", "titulo", "categoria", "total_unidades", "ingresos_total"
    )


def compute_category_shares(sales: DataFrame) -> DataFrame:
    """Compute volume, revenue, average unit price and share of sales per category, highest revenue first."""
    return (
        _aggregate_sales_by(sales.dropna(subset="categoria"), "categoria")
        .withColumn("pct_ventas", _share_of_sales())
        .orderBy(F.desc("ingresos_total"), "categoria")
    )


def compute_platform_shares(sales: DataFrame, inventory: DataFrame) -> DataFrame:
    """Compute volume, revenue, market share and stock per platform. Here ``ticket_promedio`` is the average unit price.

    Both sides are aggregated before the join to avoid fan-out, which would count a platform's stock once per sale.
    """
    platform_stock = inventory.groupBy("plataforma").agg(
        F.sum("stock").alias("stock_actual")
    )
    return (
        _aggregate_sales_by(sales, "plataforma")
        .withColumnRenamed("precio_promedio", "ticket_promedio")
        .withColumn("cuota_mercado_pct", _share_of_sales())
        .join(platform_stock, "plataforma", "left")
        .withColumn("stock_actual", null_to_zero("stock_actual"))
        .orderBy(F.desc("ingresos_total"), "plataforma")
    )


def compute_platform_popularity(sales: DataFrame) -> DataFrame:
    """Compute each platform's sales count and share of all sales, highest count first."""
    return (
        sales.groupBy("plataforma")
        .agg(F.count("*").alias("num_ventas"))
        .withColumn("cuota_mercado_pct", _share_of_sales())
        .orderBy(F.desc("num_ventas"), "plataforma")
    )


def _aggregate_sales_by(sales: DataFrame, group_key: str) -> DataFrame:
    return sales.groupBy(group_key).agg(
        F.count("venta_id").alias("num_ventas"),
        F.sum("cantidad").alias("total_unidades"),
        F.sum("total").alias("ingresos_total"),
        rounded_mean("precio").alias("precio_promedio"),
    )


def _share_of_sales() -> Column:
    """Return each group's percentage of the total sales count.

    Use only after aggregation, so the unpartitioned window processes one row per category or platform, not per sale.
    """
    return rounded_ratio(
        F.col("num_ventas") * 100, F.sum("num_ventas").over(Window.partitionBy()), 1
    )


def aggregate_sales_by_month(sales: DataFrame, *extra_aggs: Column) -> DataFrame:
    """Aggregate volume, revenue, average ticket and exact distinct customer count by month.

    Undated sales form a separate group. Any ``extra_aggs`` are computed in the same pass.
    """
    return sales.groupBy("anio", "mes").agg(
        F.count("venta_id").alias("num_transacciones"),
        F.sum("cantidad").alias("total_unidades"),
        F.sum("total").alias("ingresos_mes"),
        rounded_mean("total").alias("ticket_promedio"),
        F.count_distinct("cliente_id").alias("clientes_unicos"),
        *extra_aggs,
    )


def compute_monthly_trend(sales: DataFrame) -> DataFrame:
    """Return :func:`aggregate_sales_by_month` in chronological order, with the undated row first."""
    return aggregate_sales_by_month(sales).orderBy("anio", "mes")


def aggregate_sales_by_customer(sales: DataFrame, *attributes: str) -> DataFrame:
    """Aggregate purchase count, spend and last purchase date by customer and the given customer ``attributes``."""
    return sales.groupBy("cliente_id", *attributes).agg(
        F.count("venta_id").alias("num_compras"),
        F.sum("total").alias("gasto_total"),
        F.count("total").alias("con_total"),
        F.max("fecha").alias("ultima_compra"),
    )


def get_top_customers(wide_sales: DataFrame, size: int = DEFAULT_TOP_N) -> DataFrame:
    """Return the top customers by spend, excluding those with a null name.

    Only the ID and spend are shuffled for customers outside the top ``size``.
    """
    named_customer_sales = wide_sales.dropna(subset="nombre")
    customer_spend = named_customer_sales.groupBy("cliente_id").agg(
        F.sum("total").alias("gasto_total")
    )
    top_customers = customer_spend.orderBy(F.desc("gasto_total"), "cliente_id").limit(
        size
    )
    top_customer_sales = named_customer_sales.join(
        F.broadcast(top_customers), "cliente_id", "left_semi"
    )
    return _get_top_spenders(
        aggregate_sales_by_customer(top_customer_sales, *CUSTOMER_PROFILE_FIELDS), size
    )


def _get_top_spenders(customer_totals: DataFrame, size: int) -> DataFrame:
    top_customers = (
        customer_totals.dropna(subset="nombre")
        .orderBy(F.desc("gasto_total"), "cliente_id")
        .limit(size)
    )
    avg_ticket = rounded_ratio(F.col("gasto_total"), F.col("con_total"), 2).alias(
        "ticket_promedio"
    )
    return top_customers.select(
        "cliente_id",
        *CUSTOMER_PROFILE_FIELDS,
        "num_compras",
        "gasto_total",
        avg_ticket,
        "ultima_compra",
    )


def aggregate_payment_methods(sales: DataFrame) -> DataFrame:
    """Count sales by membership level and payment method, with each level's most frequent method first."""
    return (
        sales.dropna(subset="nivel_membresia")
        .groupBy("nivel_membresia", "metodo_pago")
        .agg(F.count("*").alias("frecuencia"))
        .orderBy(
            "nivel_membresia", F.desc("frecuencia"), F.asc_nulls_last("metodo_pago")
        )
    )


def find_low_stock(inventory: DataFrame) -> DataFrame:
    """Return inventory entries at or below their reorder threshold, lowest stock first."""
    # A global sort reads its input twice; the rebalance avoids parsing the stock files again. The extra sort
    # keys let the many entries with the same stock level be split across range partitions.
    return (
        inventory.filter(F.col("stock") <= F.col("umbral"))
        .withColumnsRenamed({"titulo_inv": "titulo", "precio_inv": "precio"})
        .select(
            "tienda",
            "juego_id",
            "titulo",
            "plataforma",
            "stock",
            "umbral",
            "precio",
            "archivo",
        )
        .hint("rebalance")
        .orderBy("stock", "tienda", "juego_id", "plataforma", "archivo")
        .drop("archivo")
    )


def build_executive_summary(sales: DataFrame) -> DataFrame:
    """Return one row with total volume, revenue, average ticket and exact distinct customer and game counts."""
    return sales.agg(
        F.count("venta_id").alias("total_ventas"),
        F.sum("cantidad").alias("total_unidades_vendidas"),
        F.sum("total").alias("ingresos_totales_soles"),
        rounded_mean("total").alias("ticket_promedio"),
        F.count_distinct("cliente_id").alias("clientes_activos"),
        F.count_distinct("juego_id").alias("juegos_vendidos"),
    )


def report_top_games(
    spark: SparkSession, data_dir: str, *, size: int = DEFAULT_TOP_N
) -> DataFrame:
    """Report the top catalog games by units sold.

    Returns the top ``size`` games with their transaction count, revenue and rating. Ties are broken by revenue, then
    ID. Sales on a platform that is not listed for the game are excluded.
    """
    retail = Retail(spark, data_dir)
    sales = with_listing(
        retail.sales(*LISTING_KEY, "cantidad", "total"), retail.listings()
    )
    totals_with_ratings = aggregate_sales_by_game(sales, "titulo", "categoria").join(
        retail.ratings(), "juego_id", "left"
    )
    return cast_decimals_to_double(
        _get_best_sellers_with_ratings(totals_with_ratings, size)
    )


def report_top_games_all_sales(
    spark: SparkSession, data_dir: str, *, size: int = DEFAULT_TOP_N
) -> DataFrame:
    """Report the top games by units sold, including sales with no catalog match.

    Unmatched sales form a separate row per game, with a null title and category.
    """
    retail = Retail(spark, data_dir)
    sales = with_listing(
        retail.sales(*LISTING_KEY, "cantidad", "total"), retail.listings()
    )
    return cast_decimals_to_double(
        get_top_games_by_units(
            aggregate_sales_by_game(sales, "titulo", "categoria"), size
        ).drop("num_transacciones")
    )


def report_top_games_by_revenue(
    spark: SparkSession, data_dir: str, *, size: int = DEFAULT_TOP_N
) -> DataFrame:
    """Report the top games by revenue across all platforms.

    Returns the top ``size`` games with their rank. Ties are broken by units, then ID. Games missing from the catalog
    have a null title.
    """
    retail = Retail(spark, data_dir)
    return cast_decimals_to_double(
        get_top_games_by_revenue(
            retail.sales("juego_id", "cantidad", "total"), retail.games(), size
        )
    )


def report_categories(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report sales by game category.

    Returns one row per category, highest revenue first. ``precio_promedio`` is averaged over sales, not weighted by
    units, and ``pct_ventas`` is the share of all sales that have a category.
    """
    retail = Retail(spark, data_dir)
    sales = with_listing(
        retail.sales(*LISTING_KEY, "precio", "cantidad", "total"), retail.listings()
    )
    return cast_decimals_to_double(compute_category_shares(sales))


def report_platforms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report sales and current stock by platform.

    Returns one row per platform with sales, highest revenue first. ``ticket_promedio`` is the average unit price,
    ``cuota_mercado_pct`` the share of sales and ``stock_actual`` the total stock across stores.
    """
    retail = Retail(spark, data_dir)
    return cast_decimals_to_double(
        compute_platform_shares(
            retail.sales("plataforma", "precio", "cantidad", "total"),
            retail.inventory(),
        )
    )


def report_platform_popularity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report sales counts by platform. Does not require stock files.

    Returns one row per platform with its sales count and share, highest count first.
    """
    return cast_decimals_to_double(
        compute_platform_popularity(Retail(spark, data_dir).sales("plataforma"))
    )


def report_months(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the monthly sales trend.

    Returns one row per month in chronological order, with transactions, units, revenue, average ticket and exact
    distinct customer count. Undated sales come first, in a row with a null month.
    """
    return cast_decimals_to_double(
        compute_monthly_trend(
            Retail(spark, data_dir).sales(
                "anio", "mes", "cliente_id", "cantidad", "total"
            )
        )
    )


def report_top_customers(
    spark: SparkSession, data_dir: str, *, size: int = DEFAULT_TOP_N
) -> DataFrame:
    """Report the top customers by spend.

    Returns the top ``size`` customers with their membership level, district, average ticket and last purchase date.
    Customers with a null name are excluded.
    """
    retail = Retail(spark, data_dir)
    customer_totals = aggregate_sales_by_customer(
        retail.sales("cliente_id", "fecha", "total")
    )
    return cast_decimals_to_double(
        _get_top_spenders(customer_totals.join(retail.customers(), "cliente_id"), size)
    )


def report_payment_by_membership(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report payment method usage by membership level.

    Returns the sales count per level and payment method, with each level's most frequent method first.
    """
    retail = Retail(spark, data_dir)
    sales = retail.sales("cliente_id", "metodo_pago")
    return aggregate_payment_methods(
        with_customer(sales, retail.customers(), ["nivel_membresia"])
    )


def report_low_stock(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the items each store needs to reorder.

    Returns every stock entry at or below its threshold, lowest stock first. Entries are evaluated individually.
    """
    return find_low_stock(Retail(spark, data_dir).inventory())


def report_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report overall sales metrics in a single row.

    Includes sales count, units, revenue, average ticket and exact distinct counts of active customers and games sold.
    """
    sales = Retail(spark, data_dir).sales("cliente_id", "juego_id", "cantidad", "total")
    return cast_decimals_to_double(build_executive_summary(sales))
