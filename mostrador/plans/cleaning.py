"""Deterministic cleaning of the raw sources: results are unaffected by row order or duplicates."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from mostrador.functions.arithmetic import rounded_ratio
from mostrador.functions.calendar import calendar_fields
from mostrador.functions.parsing import parse_iso_date
from mostrador.operators.selection import ascending, deduplicate_by_key
from mostrador.operators.sizing import is_large
from mostrador.operators.skew import split_duplicate_candidates
from mostrador.operators.types import cast_decimals_to_double
from mostrador.sources.tables import read_source

# Deduplication keeps the first row per id, sorted in ascending order by these columns.
SALE_DEDUP_ORDER = (
    "fecha",
    "cliente_id",
    "juego_id",
    "plataforma",
    "precio",
    "cantidad",
    "metodo_pago",
    "vendedor",
)
CUSTOMER_DEDUP_ORDER = (
    "nombre",
    "edad",
    "genero",
    "distrito",
    "fecha_registro",
    "nivel_membresia",
)
GAME_DEDUP_ORDER = (
    "titulo",
    "categoria",
    "precio_base",
    "desarrollador",
    "publicador",
    "anio_lanzamiento",
    "pegi",
    "descripcion",
    "plataformas",
    "tags",
)

_DERIVED_COLUMN_SOURCES = {
    "mes": "fecha",
    "anio": "fecha",
    "trimestre": "fecha",
    "total": "cantidad",
}
SALE_COLUMNS = (*SALE_DEDUP_ORDER, *_DERIVED_COLUMN_SOURCES)


def has_valid_price() -> Column:
    """Return a predicate for a positive price, which a row needs to count as a sale."""
    return F.col("precio") > 0


def invalid_price_reason(column: str = "precio") -> Column:
    """Return the reason code for a null or non-positive price, or null if the price is valid."""
    return F.when(F.col(column).isNull(), "precio_nulo").when(
        F.col(column) <= 0, "precio_no_positivo"
    )


def with_derived_sale_columns(sales: DataFrame) -> DataFrame:
    """Add ``mes``, ``anio``, ``trimestre`` and the exact ``total``."""
    return sales.withColumns(_derived_sale_columns())


def _derived_sale_columns() -> dict[str, Column]:
    return {
        **calendar_fields(F.col("fecha")),
        "total": F.col("precio") * F.col("cantidad"),
    }


def clean_sales(raw: DataFrame, columns: Sequence[str] = ()) -> DataFrame:
    """Drop rows with an invalid price and deduplicate by ``venta_id``. Unparseable dates become null.

    Pass the ``columns`` needed besides the id to prune the scan and the shuffle. Later columns in ``SALE_DEDUP_ORDER``
    only break ties between rows that match on every requested column, which the optimizer cannot infer. When all
    columns of a large input are requested, only candidate duplicates are shuffled.
    """
    columns = columns or SALE_COLUMNS
    source_indices = [
        SALE_DEDUP_ORDER.index(_DERIVED_COLUMN_SOURCES.get(name, name))
        for name in columns
    ]
    sort_columns = SALE_DEDUP_ORDER[: max(source_indices) + 1]
    valid_sales = (
        raw.filter(has_valid_price())
        .withColumn("fecha", parse_iso_date(F.col("fecha")))
        .select("venta_id", *sort_columns)
    )
    order_by = ascending(valid_sales, sort_columns)
    if columns == SALE_COLUMNS and is_large(raw):
        unique_sales, duplicate_candidates = split_duplicate_candidates(
            valid_sales, "venta_id"
        )
        sales = unique_sales.union(
            deduplicate_by_key(duplicate_candidates, ["venta_id"], order_by)
        )
    else:
        sales = deduplicate_by_key(valid_sales, ["venta_id"], order_by)
    derived_columns = {
        name: expr for name, expr in _derived_sale_columns().items() if name in columns
    }
    return sales.withColumns(derived_columns).select("venta_id", *columns)


def trim_customers(customers: DataFrame) -> DataFrame:
    """Trim leading and trailing spaces from the district and membership level."""
    return customers.withColumns(
        {name: F.trim(name) for name in ("distrito", "nivel_membresia")}
    )


def clean_customers(raw: DataFrame) -> DataFrame:
    """Trim customer records and deduplicate by ``cliente_id``. The email column is never read."""
    trimmed = trim_customers(raw.select("cliente_id", *CUSTOMER_DEDUP_ORDER))
    return deduplicate_by_key(
        trimmed, ["cliente_id"], ascending(trimmed, CUSTOMER_DEDUP_ORDER)
    )


def clean_catalog(raw: DataFrame) -> DataFrame:
    """Deduplicate the catalogue by ``juego_id``, dropping rows with a null id."""
    return deduplicate_by_key(
        raw.dropna(subset="juego_id"), ["juego_id"], ascending(raw, GAME_DEDUP_ORDER)
    )


def explode_platform_listings(catalog: DataFrame) -> DataFrame:
    """Explode the catalogue to one row per game and platform. The pair is unique, so joins to sales never fan out."""
    platform = F.explode(F.array_distinct(F.array_compact("plataformas"))).alias(
        "plataforma"
    )
    return catalog.select(
        "juego_id",
        "titulo",
        "categoria",
        platform,
        "precio_base",
        "desarrollador",
        "anio_lanzamiento",
        "pegi",
        "tags",
    )


def aggregate_review_totals(reviews: DataFrame, *keys: str) -> DataFrame:
    """Aggregate reviews into additive sums and counts, so ratings can be updated without rereading the reviews."""
    return reviews.groupBy(*keys).agg(
        F.sum(F.col("puntuacion").cast("decimal(28,0)")).alias("puntos"),
        F.count("puntuacion").alias("con_puntos"),
        F.sum(F.col("util_votos").cast("decimal(28,0)")).alias("votos"),
        F.count("util_votos").alias("con_votos"),
        F.count("resena_id").alias("con_id"),
        F.count("*").alias("filas"),
    )


def compute_ratings_from_totals(review_totals: DataFrame) -> DataFrame:
    """Compute the mean score, review count and helpful votes from one row of totals per game."""
    return review_totals.select(
        "juego_id",
        rounded_ratio(F.col("puntos"), F.col("con_puntos"), 2)
        .cast("double")
        .alias("puntuacion_promedio"),
        F.col("con_id").alias("total_resenas"),
        F.when(F.col("con_votos") > 0, F.col("votos").try_cast("bigint")).alias(
            "total_votos_util"
        ),
    )


def compute_game_ratings(reviews: DataFrame) -> DataFrame:
    """Compute the rating of each reviewed game. All reviews are included, regardless of score."""
    return compute_ratings_from_totals(aggregate_review_totals(reviews, "juego_id"))


def sales_clean(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the cleaned sales used by all downstream queries.

    One row per id among the rows with a positive price, with month, year, quarter and ``total``. Product returns have
    negative quantities.
    """
    return cast_decimals_to_double(clean_sales(read_source(spark, data_dir, "ventas")))


def customers_clean(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the cleaned customers used by all downstream queries.

    One row per id, with district and membership level trimmed and the email address excluded.
    """
    return clean_customers(read_source(spark, data_dir, "clientes"))


def catalog_by_platform(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the catalogue with one row per game and listed platform.

    The pair is unique even if the catalogue contains duplicates, which makes it safe to join to sales.
    """
    return cast_decimals_to_double(
        explode_platform_listings(
            clean_catalog(read_source(spark, data_dir, "catalogo_juegos"))
        )
    )


def game_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate reviews into a rating for each game.

    One row per reviewed game, with its mean score rounded to two decimals, review count and total helpful votes.
    """
    return compute_game_ratings(read_source(spark, data_dir, "resenas"))
