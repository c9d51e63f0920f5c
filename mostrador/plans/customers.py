"""Customer profiles, segmentation and value analysis.

Sales are pre-aggregated per customer before the join to the customer master. This reduces the walk-in account, by far
the hottest key, to a few rows.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from mostrador.functions.arithmetic import (
    null_to_zero,
    percent,
    safe_divide,
    sum_or_zero,
)
from mostrador.functions.calendar import month_ordinal
from mostrador.operators.ordered import rank_rows
from mostrador.operators.types import cast_decimals_to_double
from mostrador.plans.browsing import aggregate_customer_activity
from mostrador.plans.enrichment import LISTING_KEY, with_customer, with_listing
from mostrador.plans.retail import Retail
from mostrador.storage.scratch import materialize

VALID_AGE_RANGE = (1, 119)
# A customer gets the first class whose threshold exceeds the cumulative revenue percentage of higher-ranked customers.
VALUE_CLASSES = {"A": 80, "B": 95, "C": 100}


def valid_age_or_null() -> Column:
    """Return the recorded age, or null if it is outside ``VALID_AGE_RANGE``."""
    return F.when(F.col("edad").between(*VALID_AGE_RANGE), F.col("edad"))


def build_customer_profiles(
    customers: DataFrame, sales: DataFrame, reviews: DataFrame, activity: DataFrame
) -> DataFrame:
    """Build one profile row per customer. Each source is aggregated separately to avoid join fan-out."""
    purchase_metrics = sales.groupBy("cliente_id").agg(
        F.count("*").alias("compras"),
        F.sum("total").alias("gasto"),
        F.max("fecha").alias("ultima_compra"),
        F.mode("categoria", deterministic=True).alias("categoria_favorita"),
        F.mode("plataforma", deterministic=True).alias("plataforma_favorita"),
    )
    review_counts = reviews.groupBy("cliente_id").agg(F.count("*").alias("resenas"))
    profiles = customers.dropna(subset="cliente_id").select(
        "cliente_id", "nivel_membresia", "distrito"
    )
    for metrics in (
        purchase_metrics,
        review_counts,
        activity.select("cliente_id", "sesiones_log", "compras_en_log"),
    ):
        profiles = profiles.join(metrics, "cliente_id", "left")
    return profiles.withColumns(
        {
            name: null_to_zero(name)
            for name in (
                "compras",
                "gasto",
                "resenas",
                "sesiones_log",
                "compras_en_log",
            )
        }
    )


def aggregate_customer_spend(sales: DataFrame) -> DataFrame:
    """Sum spend (``gasto``) per buyer, net of returns."""
    return (
        sales.dropna(subset="cliente_id")
        .groupBy("cliente_id")
        .agg(sum_or_zero("total").alias("gasto"))
    )


def classify_by_value(sales: DataFrame) -> DataFrame:
    """Rank customers with positive spend and assign ABC classes by cumulative share of revenue."""
    spend = materialize(aggregate_customer_spend(sales).filter(F.col("gasto") > 0))
    revenue = spend.agg(F.sum("gasto")).scalar()
    ranked = rank_rows(
        spend,
        [],
        [F.desc("gasto"), "cliente_id"],
        "posicion",
        running={"acumulado": "gasto"},
    )
    preceding_spend = F.col("acumulado") - F.col("gasto")
    class_exprs = (
        F.when(preceding_spend * 100 < F.col("revenue") * threshold, label)
        for label, threshold in VALUE_CLASSES.items()
    )
    return ranked.withColumn("revenue", revenue).select(
        "cliente_id",
        "gasto",
        "posicion",
        (safe_divide("acumulado", "revenue") * 100).alias("pct_acumulado"),
        F.coalesce(*class_exprs).alias("clase"),
    )


def compute_cohort_retention(customers: DataFrame, sales: DataFrame) -> DataFrame:
    """Compute active customers, retention and revenue by sign-up month and months since sign-up."""
    customer_cohorts = customers.select(
        "cliente_id", F.trunc("fecha_registro", "month").alias("cohorte")
    ).dropna()
    cohort_sizes = customer_cohorts.groupBy("cohorte").agg(
        F.count("*").alias("clientes")
    )
    active_months = sales.groupBy("cliente_id", "anio", "mes").agg(
        F.sum("total").alias("total")
    )
    months_since_signup = month_ordinal(F.col("anio"), F.col("mes")) - month_ordinal(
        F.year("cohorte"), F.month("cohorte")
    )
    return (
        active_months.join(customer_cohorts, "cliente_id")
        .filter(months_since_signup >= 0)
        .groupBy("cohorte", months_since_signup.alias("meses"))
        .agg(F.count("*").alias("activos"), sum_or_zero("total").alias("ingresos"))
        .join(cohort_sizes, "cohorte")
        .select(
            "cohorte",
            "meses",
            "clientes",
            "activos",
            safe_divide("activos", "clientes").alias("retencion"),
            "ingresos",
        )
    )


def compute_segment_preferences(sales: DataFrame, customers: DataFrame) -> DataFrame:
    """Compute each category's share of sales per age band and gender, and its ratio to the category's overall share."""
    segment_keys = ["banda_edad", "genero"]
    counts = (
        sales.dropna(subset="categoria")
        .groupBy("cliente_id", "categoria")
        .count()
        .join(customers, "cliente_id", "left")
        .withColumn("banda_edad", (F.floor(valid_age_or_null() / 10) * 10).cast("int"))
        .groupBy(*segment_keys, "categoria")
        .agg(F.sum("count").alias("ventas"))
    )

    def sum_sales_over(*keys: str) -> Column:
        return F.sum("ventas").over(Window.partitionBy(*keys))

    segment_pct = percent("ventas", sum_sales_over(*segment_keys))
    overall_pct = percent(sum_sales_over("categoria"), sum_sales_over())
    return counts.withColumns(
        {"pct_segmento": segment_pct, "afinidad": segment_pct / overall_pct}
    )


def count_age_rating_violations(
    sales: DataFrame, customers: DataFrame, listings: DataFrame
) -> DataFrame:
    """Count each seller's sales with a valid buyer age and known age rating, and those made to underage buyers."""
    age_rated_sales = with_listing(sales, listings, ["pegi"]).dropna(subset="pegi")
    return (
        with_customer(age_rated_sales, customers, ["edad"])
        .filter(valid_age_or_null().isNotNull())
        .groupBy("vendedor")
        .agg(
            F.count("*").alias("comprobables"),
            F.count_if(F.col("edad") < F.col("pegi")).alias("a_menores"),
        )
        .withColumn("pct", percent("a_menores", "comprobables"))
    )


def customer_profiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a profile of each customer from all sources.

    One row per customer in the master, with purchases, spend, the category and platform bought most often, reviews
    and log activity.
    """
    retail = Retail(spark, data_dir)
    sales = with_listing(
        retail.sales("cliente_id", *LISTING_KEY, "fecha", "total"), retail.listings()
    )
    activity = aggregate_customer_activity(retail.events())
    return cast_decimals_to_double(
        build_customer_profiles(
            retail.customers(), sales, retail.raw("resenas"), activity
        )
    )


def customer_value_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify customers by revenue contribution (ABC analysis).

    One row per customer with positive spend, ranked by spend. Class A accounts for the first 80% of revenue, B for
    the next 15% and C for the rest.
    """
    return cast_decimals_to_double(
        classify_by_value(Retail(spark, data_dir).sales("cliente_id", "total"))
    )


def cohort_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute monthly customer retention by sign-up cohort.

    One row per sign-up month and months since sign-up, with the cohort's size, active customers, retention rate and
    revenue.
    """
    retail = Retail(spark, data_dir)
    return cast_decimals_to_double(
        compute_cohort_retention(
            retail.customers(), retail.sales("cliente_id", "anio", "mes", "total")
        )
    )


def category_preferences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute category affinity by age band and gender.

    One row per ten-year band, gender and category. ``afinidad`` is above 1 where the category has a larger share of
    the segment's sales than of all sales.
    """
    retail = Retail(spark, data_dir)
    sales = with_listing(retail.sales("cliente_id", *LISTING_KEY), retail.listings())
    return compute_segment_preferences(sales, retail.customers())


def underage_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each seller's sales to buyers below the game's age rating.

    One row per seller, with the number of sales where both buyer age and age rating are known, and the count and
    percentage of violations.
    """
    retail = Retail(spark, data_dir)
    sales = retail.sales("cliente_id", *LISTING_KEY, "vendedor")
    return count_age_rating_violations(sales, retail.customers(), retail.listings())
