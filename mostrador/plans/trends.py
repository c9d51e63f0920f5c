"""Sales trends: peak months, platform growth, seller performance, discounts and the sales cube."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from mostrador.functions.arithmetic import (
    percent,
    safe_divide,
    rounded_ratio,
    sum_or_zero,
)
from mostrador.functions.calendar import month_ordinal
from mostrador.operators.ordered import rank_rows
from mostrador.operators.sizing import in_bounded_tasks
from mostrador.operators.skew import repartition_for_grouping
from mostrador.operators.types import cast_decimals_to_double
from mostrador.plans.enrichment import LISTING_KEY, with_listing
from mostrador.plans.retail import Retail

# Cube dimensions and the bit each one sets in the grouping ID (``nivel``) when it is rolled up.
_GROUPING_ID_BITS = {"categoria": 4, "plataforma": 2, "periodo": 1}


def compare_months_to_yearly_mean(sales: DataFrame) -> DataFrame:
    """Compare each month's revenue to its year's monthly mean, counting only months with sales."""
    monthly_revenue = (
        sales.dropna(subset="anio")
        .groupBy("anio", "mes")
        .agg(sum_or_zero("total").alias("ingresos_mes"))
    )
    year_window = Window.partitionBy("anio")
    revenue = F.col("ingresos_mes")
    year_revenue = F.sum(revenue).over(year_window)
    month_count = F.count("*").over(year_window)
    return monthly_revenue.withColumns(
        {
            "media_mensual": safe_divide(year_revenue, month_count),
            "pct_sobre_media": rounded_ratio(
                (revenue * month_count - year_revenue) * 100, year_revenue, 1
            ),
            "es_pico": revenue == F.max(revenue).over(year_window),
        }
    )


def compute_platform_growth(sales: DataFrame) -> DataFrame:
    """Compute monthly and year-to-date revenue per platform, with month-over-month and year-over-year growth."""
    monthly_revenue = (
        sales.dropna(subset=["plataforma", "anio"])
        .groupBy("plataforma", "anio", "mes")
        .agg(sum_or_zero("total").alias("ingresos"))
    )
    platform_window = Window.partitionBy("plataforma").orderBy(
        month_ordinal(F.col("anio"), F.col("mes"))
    )

    def compute_growth_pct(months_back: int) -> Column:
        prior_revenue = F.max("ingresos").over(
            platform_window.rangeBetween(-months_back, -months_back)
        )
        return percent(F.col("ingresos") - prior_revenue, prior_revenue)

    return monthly_revenue.withColumns(
        {
            "pct_vs_mes_anterior": compute_growth_pct(1),
            "pct_vs_anio_anterior": compute_growth_pct(12),
            "acumulado_anio": F.sum("ingresos").over(
                Window.partitionBy("plataforma", "anio").orderBy("mes")
            ),
        }
    )


def rank_sellers(sales: DataFrame) -> DataFrame:
    """Aggregate sales per seller and month, and rank sellers by revenue within each month. Ties share a rank."""
    monthly_metrics = (
        sales.dropna(subset=["vendedor", "anio"])
        .groupBy("vendedor", "anio", "mes")
        .agg(*volume_aggregates(), F.count_distinct("cliente_id").alias("clientes"))
    )
    return rank_rows(
        monthly_metrics,
        ["anio", "mes"],
        [F.desc("ingresos")],
        "posicion",
        share_ties=True,
    )


def compute_discounts(sales: DataFrame, listings: DataFrame) -> DataFrame:
    """Compare list-price revenue to actual revenue per category and month, excluding returns."""
    non_return_sales = sales.dropna(subset="anio").filter(F.col("cantidad") > 0)
    return (
        with_listing(non_return_sales, listings, ["categoria", "precio_base"])
        .filter(F.col("precio_base") > 0)
        .groupBy("categoria", "anio", "mes")
        .agg(
            F.count("*").alias("ventas"),
            F.count_if(F.col("precio") < F.col("precio_base")).alias("con_descuento"),
            F.sum(F.col("precio_base") * F.col("cantidad")).alias("ingresos_lista"),
            F.sum("total").alias("ingresos"),
        )
        .withColumn(
            "pct_descuento",
            percent(F.col("ingresos_lista") - F.col("ingresos"), "ingresos_lista"),
        )
    )


def build_sales_cube(sales: DataFrame) -> DataFrame:
    """Compute totals for every combination of category, platform and month.

    ``nivel`` is the grouping ID: it adds 4 if category is rolled up, 2 for platform and 1 for month. A distinct count
    inside the cube would shuffle each sale eight times. Instead, each customer is counted in only one cell of each
    total. This makes the counts additive, so the cube only has to roll up the few pre-aggregated cells.
    """
    dimensions = list(_GROUPING_ID_BITS)
    measures = ["ventas", "unidades", "ingresos"]
    sales_with_month = sales.withColumn("periodo", F.trunc("fecha", "month"))
    flags = {
        f"buyers_{grouping_id}": flag & F.isnotnull("cliente_id")
        for grouping_id, flag in sorted(_first_buyer_cell_flags().items())
    }
    cells = (
        repartition_for_grouping(
            sales_with_month, ["cliente_id", *dimensions], ["venta_id"]
        )
        .groupBy("cliente_id", *dimensions)
        .agg(*volume_aggregates())
        .transform(in_bounded_tasks, "cliente_id")
        .withColumns(flags)
        .groupBy(*dimensions)
        .agg(
            *(F.sum(name).alias(name) for name in measures),
            *(F.count_if(name).alias(name) for name in flags),
        )
    )
    totals = cells.cube(*dimensions).agg(
        F.grouping_id().cast("int").alias("nivel"),
        *(F.sum(name).alias(name) for name in [*measures, *flags]),
    )
    return totals.withColumn("periodo", F.date_format("periodo", "yyyy-MM")).select(
        "nivel",
        *dimensions,
        *measures,
        F.get(F.array(*flags), "nivel").alias("clientes"),
    )


def _first_buyer_cell_flags() -> dict[int, Column]:
    """Map each grouping ID to a flag that marks a customer's first cell within each group at that level.

    Every grouping set is a prefix of one of the three rotations of the dimensions, so three sorts cover them all. A
    customer has at most one row per cell, regardless of purchase volume.
    """
    dimensions = list(_GROUPING_ID_BITS)
    flags = {0: F.lit(True)}
    for rotation in range(len(dimensions)):
        sort_columns = dimensions[rotation:] + dimensions[:rotation]
        customer_window = Window.partitionBy("cliente_id").orderBy(*sort_columns)
        grouping_id = sum(_GROUPING_ID_BITS.values())
        is_first = flags[grouping_id] = F.row_number().over(customer_window) == 1
        for name in sort_columns[:-1]:
            grouping_id -= _GROUPING_ID_BITS[name]
            is_first = flags[grouping_id] = is_first | ~F.lag(name).over(
                customer_window
            ).eqNullSafe(F.col(name))
    return flags


def volume_aggregates() -> list[Column]:
    """Return the ``ventas``, ``unidades`` and ``ingresos`` aggregates, treating null quantities as zero."""
    return [
        F.count("*").alias("ventas"),
        sum_or_zero("cantidad").alias("unidades"),
        sum_or_zero("total").alias("ingresos"),
    ]


def month_vs_mean(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each month's revenue relative to its year's monthly mean.

    Returns one row per month with its revenue, the year's mean over months with sales and the percentage difference.
    ``es_pico`` flags the year's peak month.
    """
    return cast_decimals_to_double(
        compare_months_to_yearly_mean(
            Retail(spark, data_dir).sales("anio", "mes", "total")
        )
    )


def platform_growth(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report revenue growth by platform.

    Returns one row per platform and month with revenue, month-over-month and year-over-year change (null if the
    comparison month has no sales) and year-to-date revenue.
    """
    return cast_decimals_to_double(
        compute_platform_growth(
            Retail(spark, data_dir).sales("plataforma", "anio", "mes", "total")
        )
    )


def seller_performance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report monthly seller metrics and rankings.

    Returns one row per seller and month with sales, units, revenue and customers. ``posicion`` is the rank by
    revenue, and ties share a rank.
    """
    sales = Retail(spark, data_dir).sales(
        "vendedor", "anio", "mes", "cliente_id", "cantidad", "total"
    )
    return cast_decimals_to_double(rank_sellers(sales))


def list_price_discounts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the revenue impact of discounts.

    Returns one row per category and month, comparing actual revenue with the value of the same units at list price.
    Product returns are excluded.
    """
    retail = Retail(spark, data_dir)
    sales = retail.sales(*LISTING_KEY, "anio", "mes", "precio", "cantidad", "total")
    return cast_decimals_to_double(compute_discounts(sales, retail.listings()))


def sales_cube(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report sales totals for drilling down by category, platform and month.

    Returns one row per combination at every aggregation level, with an exact distinct customer count. ``nivel`` adds
    4, 2 and 1 for a rolled-up category, platform and month, which distinguishes subtotals from nulls in the data.
    """
    retail = Retail(spark, data_dir)
    sales = retail.sales(*LISTING_KEY, "fecha", "cliente_id", "cantidad", "total")
    return cast_decimals_to_double(
        build_sales_cube(with_listing(sales, retail.listings()))
    )
