"""Approximate aggregations using sketches: fixed-size summaries that are built map-side and merged."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from mostrador.plans.customers import aggregate_customer_spend
from mostrador.plans.retail import Retail
from mostrador.storage.scratch import materialize

# Sketches of 2**14 entries have a standard error of 0.8%, so a 5% tolerance is more than six standard errors.
SKETCH_BITS = 14
PERCENTILES = (25, 50, 75, 90, 99)
# The maximum relative rank error of a quantile is 1 / QUANTILE_ACCURACY.
QUANTILE_ACCURACY = 10_000
PERIODS = {"mes": "month", "trimestre": "quarter", "anio": "year"}


def hll_sketch(column: Column) -> Column:
    """Aggregate non-null values into a HyperLogLog sketch. Values are hashed to support any type and empty strings."""
    return F.hll_sketch_agg(F.when(column.isNotNull(), F.xxhash64(column)), SKETCH_BITS)


def build_daily_buyer_sketches(sales: DataFrame) -> DataFrame:
    """Count sales and build a HyperLogLog sketch of buyers per platform and day."""
    return (
        sales.dropna(subset=["plataforma", "fecha", "cliente_id"])
        .groupBy("plataforma", "fecha")
        .agg(
            F.count("*").alias("ventas"),
            hll_sketch(F.col("cliente_id")).alias("compradores"),
        )
    )


def estimate_buyers_per_period(daily_sketches: DataFrame) -> DataFrame:
    """Estimate distinct buyers per day, month, quarter and year using only :func:`build_daily_buyer_sketches` output."""
    period_starts = {
        "dia": F.col("fecha"),
        **{grain: F.trunc("fecha", unit) for grain, unit in PERIODS.items()},
    }
    periods = (
        F.struct(F.lit(grain).alias("nivel"), start.alias("inicio"))
        for grain, start in period_starts.items()
    )
    approx_buyers = F.hll_sketch_estimate(F.hll_union_agg("compradores"))
    return (
        daily_sketches.select("*", F.inline(F.array(*periods)))
        .groupBy("plataforma", "nivel", "inicio")
        .agg(F.sum("ventas").alias("ventas"), approx_buyers.alias("clientes_aprox"))
    )


def estimate_spend_quantiles(sales: DataFrame, customers: DataFrame) -> DataFrame:
    """Estimate ``PERCENTILES`` of buyer spend per membership level. Unknown buyers are grouped under the null level."""
    quantiles = F.percentile_approx(
        F.col("gasto").cast("double"), [p / 100 for p in PERCENTILES], QUANTILE_ACCURACY
    )
    labelled_quantiles = F.arrays_zip(
        F.lit(list(PERCENTILES)).alias("percentil"), "gasto"
    )
    return (
        aggregate_customer_spend(sales)
        .join(customers, "cliente_id", "left")
        .groupBy("nivel_membresia")
        .agg(F.count("*").alias("clientes"), quantiles.alias("gasto"))
        .select("nivel_membresia", "clientes", F.inline(labelled_quantiles))
        .select("nivel_membresia", "percentil", "clientes", "gasto")
    )


def estimate_platform_overlap(sales: DataFrame) -> DataFrame:
    """Estimate the size of the customer union and intersection for each pair of platforms.

    Sales are aggregated to one theta sketch per platform first, so the self-join only involves those few rows.
    """
    sketches = materialize(
        sales.dropna(subset=["plataforma", "cliente_id"])
        .groupBy("plataforma")
        .agg(
            F.theta_sketch_agg(F.xxhash64("cliente_id"), SKETCH_BITS).alias("audience")
        )
        .withColumn("place", F.row_number().over(Window.orderBy("plataforma")))
    )
    preceding_ranks = F.explode(F.sequence(F.lit(1), F.col("place") - 1))
    right_sketches = sketches.filter(F.col("place") > 1).withColumn(
        "place", preceding_ranks
    )
    pairs = sketches.toDF("plataforma_a", "a", "place").join(
        right_sketches.toDF("plataforma_b", "b", "place"), "place"
    )
    union_size = F.theta_sketch_estimate(F.theta_union("a", "b", SKETCH_BITS))
    intersection_size = F.theta_sketch_estimate(F.theta_intersection("a", "b"))
    return pairs.select(
        "plataforma_a",
        "plataforma_b",
        union_size.alias("clientes_union"),
        F.least(intersection_size, union_size).alias("clientes_comunes"),
    )


def approx_spend_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the distribution of buyer spend for each membership level.

    One row per level and percentile, from the 25th to the 99th.
    """
    retail = Retail(spark, data_dir)
    return estimate_spend_quantiles(
        retail.sales("cliente_id", "total"), retail.customers()
    )


def approx_platform_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the customer overlap between platforms.

    One row per pair of platforms, with the number of customers who bought on either and on both.
    """
    return estimate_platform_overlap(
        Retail(spark, data_dir).sales("cliente_id", "plataforma")
    )
