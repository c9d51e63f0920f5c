"""Game sales analysis by district, by tag and in relation to reviews."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from mostrador.functions.arithmetic import null_to_zero, safe_divide
from mostrador.functions.parsing import parse_iso_date
from mostrador.functions.text import match_form
from mostrador.operators.selection import union_by_name, top_per_group
from mostrador.operators.skew import lookup_join
from mostrador.operators.types import cast_decimals_to_double
from mostrador.plans.enrichment import LISTING_KEY, with_customer, with_listing
from mostrador.plans.retail import Retail
from mostrador.plans.trends import volume_aggregates


def rank_best_sellers(totals: DataFrame, keys: list[str], size: int) -> DataFrame:
    """Return the top ``size`` games per group by ``unidades``, breaking ties by ``ingresos`` and then id."""
    top_games = top_per_group(
        totals, keys, [F.desc("unidades"), F.desc("ingresos"), F.asc("juego_id")], size
    )
    return top_games.select(
        *keys, "posicion", "juego_id", "titulo", "unidades", "ingresos"
    )


def rank_district_best_sellers(sales: DataFrame, size: int) -> DataFrame:
    """Rank the best-selling games per district and quarter. ``sales`` must include the district and title."""
    group_keys = ["distrito", "anio", "trimestre"]
    totals = (
        sales.dropna(subset=[*group_keys, "titulo"])
        .groupBy(*group_keys, "juego_id", "titulo")
        .agg(*volume_aggregates())
    )
    return rank_best_sellers(totals, group_keys, size)


def aggregate_sales_by_tag(sales: DataFrame, listings: DataFrame) -> DataFrame:
    """Aggregate sales by normalised tag. A sale counts once for each distinct tag of its game.

    Totals are pre-aggregated per game before the tags are exploded. Only the distinct buyer count needs a finer grain.
    """
    normalized_tags = F.array_distinct(F.array_compact(F.transform("tags", match_form)))
    exploded_tag = F.explode("tags")
    tagged_sales = with_listing(
        sales, listings.withColumn("tags", normalized_tags), ["tags"]
    )
    totals = (
        tagged_sales.groupBy("juego_id", "tags")
        .agg(*volume_aggregates())
        .withColumn("tag", exploded_tag)
        .groupBy("tag")
        .agg(
            F.count("*").alias("juegos"),
            *(F.sum(name).alias(name) for name in ("ventas", "unidades", "ingresos")),
        )
    )
    buyer_counts = (
        tagged_sales.withColumn("tag", exploded_tag)
        .groupBy("tag")
        .agg(F.count_distinct("cliente_id").alias("clientes"))
    )
    return totals.join(buyer_counts, "tag")


def with_rating_as_of_sale(sales: DataFrame, reviews: DataFrame) -> DataFrame:
    """Add to each sale the count and mean score of its game's reviews from before the sale date.

    Running totals are computed over one row per game and day, so each window partition is bounded by the number of
    days. Sales then look up their totals with an equi-join.
    """
    join_keys = ["juego_id", "fecha"]
    scores = reviews.select(
        "juego_id",
        parse_iso_date(F.col("fecha")).alias("fecha"),
        F.col("puntuacion").cast("double"),
    )
    daily_totals = (
        union_by_name([scores, sales.select(*join_keys)])
        .dropna(subset=join_keys)
        .groupBy(*join_keys)
        .agg(F.count("puntuacion").alias("scored"), F.sum("puntuacion").alias("points"))
    )
    prior_days_window = (
        Window.partitionBy("juego_id")
        .orderBy("fecha")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    running_totals = daily_totals.select(
        *join_keys,
        *(
            F.sum(name).over(prior_days_window).alias(name)
            for name in ("scored", "points")
        ),
    )
    return lookup_join(sales, running_totals, join_keys, ["venta_id"]).select(
        *sales.columns,
        null_to_zero("scored").alias("resenas_previas"),
        safe_divide("points", "scored").alias("puntuacion_previa"),
    )


def verify_review_purchases(reviews: DataFrame, sales: DataFrame) -> DataFrame:
    """Count each game's reviews flagged as verified and those whose author bought it on or before the review date."""
    join_keys = ["cliente_id", "juego_id"]
    first_purchases = sales.groupBy(*join_keys).agg(
        F.min("fecha").alias("first_purchase")
    )
    daily_reviews = (
        reviews.dropna(subset="juego_id")
        .groupBy(*join_keys, parse_iso_date(F.col("fecha")).alias("day"))
        .agg(
            F.count("*").alias("written"),
            F.count_if("verificada").alias("marked"),
            F.count("puntuacion").alias("scored"),
            F.sum(F.col("puntuacion").cast("double")).alias("points"),
        )
    )
    has_purchase = F.when(F.col("first_purchase") <= F.col("day"), 1).otherwise(0)
    return (
        daily_reviews.join(first_purchases, join_keys, "left")
        .groupBy("juego_id")
        .agg(
            F.sum("written").alias("resenas"),
            F.sum("marked").alias("marcadas"),
            F.sum(has_purchase * F.col("written")).alias("con_compra"),
            F.sum((1 - has_purchase) * F.col("marked")).alias("marcadas_sin_compra"),
            safe_divide(
                F.sum(has_purchase * F.col("points")),
                F.sum(has_purchase * F.col("scored")),
            ).alias("puntuacion_compradores"),
        )
    )


def top_games_per_district(
    spark: SparkSession, data_dir: str, *, size: int = 3
) -> DataFrame:
    """Rank the best-selling games in each district for stock planning.

    Returns the top ``size`` games by units per buyer district and quarter. Ties are broken by revenue, then id.
    """
    retail = Retail(spark, data_dir)
    sales = retail.sales(
        "cliente_id", *LISTING_KEY, "anio", "trimestre", "cantidad", "total"
    )
    enriched_sales = with_listing(
        with_customer(sales, retail.customers(), ["distrito"]), retail.listings()
    )
    return cast_decimals_to_double(rank_district_best_sellers(enriched_sales, size))


def tag_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise sales by catalogue tag.

    One row per tag, ignoring case and surrounding whitespace, with its games, sales, units, revenue and buyers. A sale
    counts in full for each tag of its game.
    """
    retail = Retail(spark, data_dir)
    sales = retail.sales("cliente_id", *LISTING_KEY, "cantidad", "total")
    return cast_decimals_to_double(aggregate_sales_by_tag(sales, retail.listings()))


def sales_by_rating_at_sale(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each sale with its game's point-in-time rating.

    One row per sale with the count and mean score of the game's reviews from earlier days, which prevents data
    leakage from later reviews.
    """
    retail = Retail(spark, data_dir)
    return cast_decimals_to_double(
        with_rating_as_of_sale(
            retail.sales("juego_id", "fecha", "total"), retail.raw("resenas")
        )
    )


def review_purchase_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check whether reviews flagged as verified have a matching purchase.

    One row per game. A review matches if its author bought the game on or before the review date;
    ``puntuacion_compradores`` is the mean score of the matching reviews.
    """
    retail = Retail(spark, data_dir)
    return verify_review_purchases(
        retail.raw("resenas"), retail.sales("cliente_id", "juego_id", "fecha")
    )
