"""Market basket analysis: co-purchased games and bundle candidates."""

from __future__ import annotations

import math
from fractions import Fraction

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from mostrador.functions.arithmetic import safe_divide
from mostrador.operators.cooccurrence import (
    find_frequent_itemsets,
    find_top_cooccurring_items,
)
from mostrador.plans.retail import Retail
from mostrador.storage.scratch import materialize


def build_customer_baskets(sales: DataFrame) -> DataFrame:
    """Materialize one row per customer, with their ID as ``basket`` and their distinct games as ``items``.

    Basket size is bounded by the number of games in the catalogue, regardless of how often a customer buys.
    """
    sales_by_customer = sales.dropna(subset=["cliente_id", "juego_id"]).groupBy(
        F.col("cliente_id").alias("basket")
    )
    return materialize(
        sales_by_customer.agg(F.sort_array(F.collect_set("juego_id")).alias("items"))
    )


def find_co_purchased_games(sales: DataFrame, limit: int) -> DataFrame:
    """Return each game's top ``limit`` co-purchased games by shared customers, with confidence and lift."""
    baskets = build_customer_baskets(sales)
    confidence = safe_divide("baskets", "holders")
    return find_top_cooccurring_items(baskets, limit).select(
        F.col("item").alias("juego_id"),
        F.col("position").alias("posicion"),
        F.col("other").alias("otro_juego_id"),
        F.col("baskets").alias("clientes"),
        confidence.alias("confianza"),
        (confidence / safe_divide("other_holders", F.lit(baskets.count()))).alias(
            "afinidad"
        ),
    )


def find_bundle_candidates(
    sales: DataFrame, min_customers: int, min_support: float, max_size: int
) -> DataFrame:
    """Return the itemsets of two to ``max_size`` games that meet both ``min_customers`` and ``min_support``."""
    baskets = build_customer_baskets(sales)
    customer_count = baskets.count()
    min_support_count = max(
        min_customers, math.ceil(customer_count * Fraction(str(min_support)))
    )
    bundles = find_frequent_itemsets(baskets, min_support_count, max_size).toDF(
        "juegos", "clientes"
    )
    return bundles.filter(F.size("juegos") > 1).select(
        "juegos",
        F.size("juegos").alias("tamano"),
        "clientes",
        safe_divide("clientes", F.lit(customer_count)).alias("soporte"),
    )


def games_bought_together(
    spark: SparkSession, data_dir: str, *, size: int = 5
) -> DataFrame:
    """Return co-purchase recommendations for each game.

    Lists the ``size`` games that share the most customers with it. ``confianza`` (confidence) is the share of its
    owners who also own the other game, and ``afinidad`` (lift) divides that by the same share among all buyers.
    """
    return find_co_purchased_games(
        Retail(spark, data_dir).sales("cliente_id", "juego_id"), size
    )


def frequent_game_bundles(
    spark: SparkSession,
    data_dir: str,
    *,
    least_customers: int = 10,
    least_share: float = 0.005,
    largest: int = 4,
) -> DataFrame:
    """Return sets of games that could be sold as a bundle.

    One row per set of two to ``largest`` games owned in full by at least ``least_customers`` customers and at least
    ``least_share`` of all buyers.
    """
    sales = Retail(spark, data_dir).sales("cliente_id", "juego_id")
    return find_bundle_candidates(sales, least_customers, least_share, largest)
