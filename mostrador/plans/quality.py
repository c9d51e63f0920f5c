"""Data quality checks on raw sources: duplicate keys, unmatched rows, dropped rows, format errors and profiling."""

from __future__ import annotations

from collections.abc import Iterable, Mapping

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructField

from mostrador.functions.arithmetic import null_to_zero, sum_or_zero
from mostrador.functions.parsing import ISO_DATE_PATTERN, parse_iso_date
from mostrador.operators.selection import (
    ascending,
    deduplicate_by_key,
    create_label_df,
    union_with_labels,
    union_by_name,
)
from mostrador.operators.sizing import repartition_small_input
from mostrador.operators.skew import lookup_join, find_duplicate_candidates
from mostrador.operators.types import cast_decimals_to_double
from mostrador.plans.cleaning import (
    SALE_DEDUP_ORDER,
    has_valid_price,
    invalid_price_reason,
)
from mostrador.plans.enrichment import LISTING_KEY, with_customer
from mostrador.plans.estimates import hll_sketch
from mostrador.plans.retail import Retail
from mostrador.sources.raw_files import RAW_FORMATS
from mostrador.sources.schemas import PII_COLUMNS, SOURCE_SCHEMAS, STRING
from mostrador.sources.screening import ACCEPTED
from mostrador.sources.stock_xml import find_malformed_files, parse_stock_files
from mostrador.sources.store_log import find_invalid_lines
from mostrador.sources.tables import Source
from mostrador.storage.scratch import materialize

KEYED_SOURCES = ("ventas", "clientes", "catalogo_juegos", "resenas")
PROFILED_SOURCES = ("ventas", "clientes", "resenas")
SALE_LOAD_OUTCOMES = (
    "precio_nulo",
    "precio_no_positivo",
    "duplicada",
    "cargada_sin_fecha",
    "cargada",
)


def find_duplicate_keys(df: DataFrame, *keys: str) -> DataFrame:
    """Return duplicate non-null keys with their row count (``filas``) and distinct row count (``variantes``)."""
    variant_counts = df.dropna(subset=keys).groupBy(*df.columns).count()
    return (
        variant_counts.groupBy(*keys)
        .agg(F.sum("count").alias("filas"), F.count("*").alias("variantes"))
        .filter(F.col("filas") > 1)
    )


def find_duplicate_source_keys(sources: Mapping[str, DataFrame]) -> DataFrame:
    """Run :func:`find_duplicate_keys` on each source's first column and on the catalog's (game, platform) pairs."""
    keyed_sources = {
        name: df.withColumnRenamed(df.columns[0], "clave")
        for name, df in sources.items()
    }
    duplicates = {
        name: find_duplicate_keys(df, "clave") for name, df in keyed_sources.items()
    }
    listings = keyed_sources["catalogo_juegos"].withColumn(
        "plataforma", F.explode("plataformas")
    )
    duplicates["catalogo_plataformas"] = find_duplicate_keys(
        listings, "clave", "plataforma"
    )
    return union_with_labels(duplicates, "fuente").select(
        "fuente", "clave", "plataforma", "filas", "variantes"
    )


def find_unmatched_sales(
    sales: DataFrame, customers: DataFrame, games: DataFrame
) -> DataFrame:
    """Return one row per sale and failed customer, game or platform lookup, in a single pass over the sales."""
    customer_ids = (
        customers.select("cliente_id").distinct().withColumn("known", F.lit(True))
    )
    platforms = games.select(
        "juego_id", F.coalesce("plataformas", F.array()).alias("listed_on")
    )
    joined = lookup_join(
        with_customer(sales, customer_ids, ["known"]),
        platforms,
        ["juego_id"],
        ["venta_id"],
    )
    is_listed = F.array_contains("listed_on", F.col("plataforma")).eqNullSafe(True)
    reasons = F.array(
        F.when(F.col("known").isNull(), "sin_cliente"),
        F.when(F.col("listed_on").isNull(), "sin_juego").when(
            ~is_listed, "sin_plataforma"
        ),
    )
    with_reasons = joined.select(
        "venta_id",
        F.explode(reasons).alias("motivo"),
        "cliente_id",
        *LISTING_KEY,
        "total",
    )
    return with_reasons.dropna(subset="motivo")


def find_dropped_sales(raw_sales: DataFrame) -> DataFrame:
    """Return the raw rows dropped by cleaning, with the reason in ``motivo``. Each row represents ``filas`` copies."""
    candidates = materialize(
        find_duplicate_candidates(raw_sales.filter(has_valid_price()), "venta_id")
    )
    dedup_order = [
        parse_iso_date(F.col("fecha")).asc_nulls_last(),
        *ascending(raw_sales, [*SALE_DEDUP_ORDER[1:], "fecha"]),
    ]
    deduplicated = deduplicate_by_key(candidates, ["venta_id"], dedup_order)
    duplicates = (
        union_by_name(
            [
                candidates.withColumn("filas", F.lit(1)),
                deduplicated.withColumn("filas", F.lit(-1)),
            ]
        )
        .groupBy(*raw_sales.columns)
        .agg(F.sum("filas").alias("filas"))
        .filter(F.col("filas") > 0)
    )
    invalid_price_sales = raw_sales.filter(
        F.col("precio").isNull() | ~has_valid_price()
    ).withColumn("filas", F.lit(1))
    return union_by_name([duplicates, invalid_price_sales]).withColumn(
        "motivo", F.coalesce(invalid_price_reason(), F.lit("duplicada"))
    )


def reconcile_sales_load(raw_sales: DataFrame, dropped_sales: DataFrame) -> DataFrame:
    """Sum rows, units and amount for each of the ``SALE_LOAD_OUTCOMES``, using :func:`find_dropped_sales` output.

    Each raw row is first classified by its own values. Duplicates are then subtracted from that outcome and added to
    ``duplicada``.
    """
    loaded_outcome = F.when(
        parse_iso_date(F.col("fecha")).isNull(), "cargada_sin_fecha"
    ).otherwise("cargada")
    initial_outcome = F.coalesce(invalid_price_reason(), loaded_outcome)
    duplicates = dropped_sales.filter(F.col("motivo") == "duplicada")

    def build_entries(df: DataFrame, outcome: Column, weight: Column) -> DataFrame:
        units = weight * F.col("cantidad")
        return df.select(
            outcome.alias("destino"),
            weight.alias("filas"),
            units.alias("unidades"),
            "precio",
        )

    entries = union_by_name(
        [
            build_entries(raw_sales, initial_outcome, F.lit(1).cast("bigint")),
            build_entries(duplicates, initial_outcome, -F.col("filas")),
            build_entries(duplicates, F.col("motivo"), F.col("filas")),
            create_label_df(raw_sales.sparkSession, SALE_LOAD_OUTCOMES, "destino"),
        ]
    )
    return entries.groupBy("destino").agg(
        sum_or_zero("filas").alias("filas"),
        sum_or_zero("unidades").alias("unidades"),
        sum_or_zero(F.col("precio") * F.col("unidades")).alias("importe"),
    )


def profile_columns(df: DataFrame) -> DataFrame:
    """Compute row, null, blank and approximate distinct counts per column in one pass, without exposing values."""

    def profile_field(field: StructField) -> Column:
        column = F.col(field.name)
        is_blank = F.trim(column) == "" if field.dataType == STRING else F.lit(False)
        return F.struct(
            F.lit(field.name).alias("columna"),
            F.count("*").alias("filas"),
            F.count_if(column.isNull()).alias("nulos"),
            F.count_if(is_blank).alias("en_blanco"),
            null_to_zero(F.hll_sketch_estimate(hll_sketch(column))).alias("distintos"),
        )

    return df.agg(F.array(*map(profile_field, df.schema)).alias("profiles")).select(
        F.inline("profiles")
    )


def invalid_date_reason(date_str: Column) -> Column:
    """Return why ``date_str`` is not a valid ISO date, or null if it is.

    ``fecha_regional`` means a valid calendar date in ``dd/MM/yyyy`` format.
    """
    normalized = F.regexp_replace(date_str, r"\A(\d\d)/(\d\d)/(\d{4})\z", "$3-$2-$1")
    return (
        F.when(date_str.isNull(), "fecha_nula")
        .when(parse_iso_date(date_str).isNotNull(), None)
        .when(parse_iso_date(normalized).isNotNull(), "fecha_regional")
        .when(normalized.rlike(rf"\A{ISO_DATE_PATTERN}\z"), "fecha_imposible")
        .otherwise("fecha_ilegible")
    )


def count_format_errors(sources: Iterable[Source]) -> DataFrame:
    """Count malformed raw rows by source and error type.

    A rejected file or record counts once, under its rejection reason. Any other row counts once per error.
    """

    def find_errors(source: Source) -> DataFrame:
        error_dfs = (
            []
            if source.table is None
            else [_find_value_errors(source.table, source.name)]
        )
        if source.screened:
            error_dfs.append(
                _find_value_errors(source.screened.as_written(), source.name)
            )
            error_dfs.append(
                source.screened.verdicts().filter(F.col("motivo") != ACCEPTED)
            )
        return union_by_name(error_dfs)

    errors = union_with_labels(
        {source.name: find_errors(source) for source in sources}, "fuente"
    )
    return (
        errors.groupBy("fuente", "motivo")
        .agg(F.count("motivo").alias("filas"))
        .filter(F.col("filas") > 0)
    )


def _find_value_errors(df: DataFrame, source_name: str) -> DataFrame:
    if source_name == "logs_tienda":
        return find_invalid_lines(df).select("motivo")
    if source_name == "inventario":
        return find_malformed_files(
            parse_stock_files(repartition_small_input(df))
        ).select("motivo")
    string_cols = [
        field.name
        for field in SOURCE_SCHEMAS[source_name]
        if field.dataType == STRING and field.name not in PII_COLUMNS
    ]
    reasons = [F.when(F.concat_ws("", *string_cols).contains("\n"), "texto_multilinea")]
    reasons += [
        invalid_date_reason(F.col(name).cast(STRING))
        for name in ("fecha", "fecha_registro")
        if name in df.columns
    ]
    reasons += [
        invalid_price_reason(name)
        for name in ("precio", "precio_base")
        if name in df.columns
    ]
    return df.select(F.explode(F.array(*reasons)).alias("motivo"))


def reconcile_till_sales(pos_messages: DataFrame, sales: DataFrame) -> DataFrame:
    """Count the point-of-sale (POS) sales per day that match, differ from or are not yet in the cleaned sales."""
    sale_values = F.struct(*SALE_DEDUP_ORDER)
    pos_sales = (
        pos_messages.filter(has_valid_price())
        .withColumn("fecha", F.col("ts").cast("date"))
        .select("venta_id", *SALE_DEDUP_ORDER)
        .distinct()
    )
    recorded_values = F.col("recorded")
    return (
        pos_sales.join(
            sales.select("venta_id", sale_values.alias("recorded")), "venta_id", "left"
        )
        .groupBy("fecha")
        .agg(
            F.count("*").alias("ventas_tpv"),
            F.count_if(recorded_values == sale_values).alias("conformes"),
            F.count_if(recorded_values != sale_values).alias("distintas"),
            F.count_if(recorded_values.isNull()).alias("pendientes"),
        )
    )


def duplicate_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report key uniqueness violations in the raw sources.

    Returns one row per source and duplicate key, with its row count. ``variantes`` is 1 for exact duplicates and
    greater than 1 for conflicting rows.
    """
    retail = Retail(spark, data_dir)
    return find_duplicate_source_keys(
        {name: retail.raw(name) for name in KEYED_SOURCES}
    )


def unmatched_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the sales that failed lookups exclude from the customer or category reports.

    Returns one row per sale and reason: unknown customer, unknown game, or game not listed on the sale's
    platform.
    """
    retail = Retail(spark, data_dir)
    sales = retail.sales("cliente_id", *LISTING_KEY, "total")
    return cast_decimals_to_double(
        find_unmatched_sales(sales, retail.raw("clientes"), retail.games())
    )


def source_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile the raw sales, customers and reviews without exposing their values.

    Returns one row per column, with exact null and blank string counts and an approximate distinct count.
    """
    retail = Retail(spark, data_dir)
    return union_with_labels(
        {name: profile_columns(retail.raw(name)) for name in PROFILED_SOURCES}, "tabla"
    )


def source_format_problems(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the number of malformed raw rows in each nightly source.

    Returns one row per source and error type: invalid dates and prices by reason, multiline strings, invalid log lines
    and malformed stock files. Raw CSV and JSON sources also report rejected files, malformed quotes, wrong field
    counts, decimal commas and type mismatches.
    """
    retail = Retail(spark, data_dir)
    return count_format_errors(map(retail.source, RAW_FORMATS))


def till_sales_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile the live POS feed against the nightly sales.

    Returns one row per day, with counts of matching, mismatched and pending POS sales.
    """
    retail = Retail(spark, data_dir)
    return reconcile_till_sales(
        retail.raw("ventas_tpv"), retail.sales(*SALE_DEDUP_ORDER)
    )
