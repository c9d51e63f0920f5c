"""Sales enrichment with customer, catalogue and rating columns. The joins never drop or duplicate a sale."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.types import DecimalType

from mostrador.operators.sizing import (
    repartition_for_write,
    is_large,
    is_broadcastable,
    is_partition_coalescing_enabled,
    presort_for_write,
)
from mostrador.operators.skew import sort_merge_lookup_join, lookup_join
from mostrador.plans.cleaning import with_derived_sale_columns
from mostrador.sources.schemas import (
    DATE,
    DOUBLE,
    INT,
    LONG,
    MONEY,
    STRING,
    STRING_ARRAY,
    build_schema,
)

LISTING_KEY = ("juego_id", "plataforma")
MONTH_KEY = ("anio", "mes")

CUSTOMER_FIELDS = ("nombre", "edad", "genero", "distrito", "nivel_membresia")
LISTING_FIELDS = ("titulo", "categoria", "desarrollador", "anio_lanzamiento", "tags")

WIDE_SALES_SCHEMA = build_schema(
    juego_id=STRING,
    plataforma=STRING,
    cliente_id=STRING,
    venta_id=STRING,
    fecha=DATE,
    precio=MONEY,
    cantidad=INT,
    metodo_pago=STRING,
    vendedor=STRING,
    mes=INT,
    anio=INT,
    trimestre=INT,
    total=DecimalType(29, 2),
    nombre=STRING,
    edad=INT,
    genero=STRING,
    distrito=STRING,
    nivel_membresia=STRING,
    titulo=STRING,
    categoria=STRING,
    desarrollador=STRING,
    anio_lanzamiento=LONG,
    tags=STRING_ARRAY,
    puntuacion_promedio=DOUBLE,
    total_resenas=LONG,
    total_votos_util=LONG,
)


def with_customer(
    sales: DataFrame, customers: DataFrame, fields: Sequence[str] = CUSTOMER_FIELDS
) -> DataFrame:
    """Add the customer's ``fields``, null for an unknown customer. The walk-in account is salted to avoid skew."""
    return lookup_join(
        sales, customers.select("cliente_id", *fields), ["cliente_id"], ["venta_id"]
    )


def with_listing(
    sales: DataFrame, listings: DataFrame, fields: Sequence[str] = LISTING_FIELDS
) -> DataFrame:
    """Add the catalogue's ``fields``, null unless the game is listed on the sale's platform."""
    return lookup_join(
        sales, listings.select(*LISTING_KEY, *fields), LISTING_KEY, ["venta_id"]
    )


def with_rating(sales: DataFrame, ratings: DataFrame) -> DataFrame:
    """Add the game's rating, even if the game is missing from the catalogue."""
    return lookup_join(sales, ratings, ["juego_id"], ["venta_id"])


def enrich_sales(
    sales: DataFrame,
    customers: DataFrame,
    listings: DataFrame,
    ratings: DataFrame,
    *,
    presort: bool = False,
) -> DataFrame:
    """Build the wide sales table (``WIDE_SALES_SCHEMA``) from cleaned inputs, ready for a write partitioned by month.

    The shuffles (the customer join and the repartition) run first, while the rows are still narrow. A large sales
    input is shuffled only for the join, whose partitions are small enough to sort in memory but still hold enough rows
    per month for an output file. This also co-locates each customer's sales, which improves compression. Derived
    columns are added afterwards. Set ``presort`` if the output is partitioned by ``MONTH_KEY``: a large input is then
    sorted before the catalogue's text columns are joined, which uses far less memory.
    """
    if is_large(sales) and is_partition_coalescing_enabled(sales.sparkSession):
        customer_lookup = customers.select("cliente_id", *CUSTOMER_FIELDS)
        partitioned = with_derived_sale_columns(
            sort_merge_lookup_join(sales, customer_lookup, ["cliente_id"], ["venta_id"])
        )
        if presort and is_broadcastable(listings) and is_broadcastable(ratings):
            partitioned = presort_for_write(partitioned, *MONTH_KEY)
    else:
        partitioned = repartition_for_write(with_customer(sales, customers), *MONTH_KEY)
    return with_rating(with_listing(partitioned, listings), ratings).select(
        *WIDE_SALES_SCHEMA.names
    )
