"""Ingestion of delivered files into typed tables. Malformed input is quarantined with a rejection reason."""

from __future__ import annotations

from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, BooleanType

from mostrador.operators.selection import union_by_name
from mostrador.operators.types import named, cast_decimals_to_double
from mostrador.plans.delivery_checks import game_violations
from mostrador.session import run_concurrently
from mostrador.sources.deliveries import (
    RECORD_SCHEMAS,
    parse_deliveries,
    filter_accepted_records,
    rejections,
    with_declared_types,
)
from mostrador.sources.inference import (
    RESCUED_DATA_COLUMN,
    InferredColumn,
    apply_inferred_schema,
    infer_columns,
    normalize_records,
)
from mostrador.sources.schemas import LONG, STRING, build_schema
from mostrador.sources.tables import read_source
from mostrador.storage.datasets import store_parquet
from mostrador.storage.scratch import cached, materialized
from mostrador.storage.warehouse import Warehouse

_COLUMN_REPORT_SCHEMA = build_schema(
    columna=STRING,
    tipo=STRING,
    declarada=BooleanType(),
    con_valor=LONG,
    rescatados=LONG,
)


def ingest(deliveries: DataFrame, source: str, warehouse: Warehouse) -> DataFrame:
    """Write a source's delivered records with their declared schema, and quarantine rejected files and lines."""
    with cached(
        with_declared_types(parse_deliveries(deliveries, source), source)
    ) as parsed_df:
        stored_df = store_parquet(
            filter_accepted_records(parsed_df), warehouse.dataset(f"entregas_{source}")
        )
        store_parquet(rejections(parsed_df), warehouse.quarantine(f"entregas_{source}"))
    return cast_decimals_to_double(
        stored_df.select("entrega_id", "posicion", *RECORD_SCHEMAS[source].names)
    )


def ingest_inferred(
    deliveries: DataFrame, source: str, warehouse: Warehouse
) -> DataFrame:
    """Write a source's delivered records with an inferred schema, and return a profile of each stored column."""
    with materialized(
        deliveries.sparkSession, normalize_records(parse_deliveries(deliveries, source))
    ) as normalized_df:
        columns = infer_columns(normalized_df)
        stored_df = store_parquet(
            apply_inferred_schema(normalized_df, columns),
            warehouse.dataset(f"inferido_{source}"),
        )

    def profile_column(column: InferredColumn) -> Column:
        return F.struct(
            F.lit(column.name),
            F.lit(column.data_type.simpleString()),
            F.lit(column.name in RECORD_SCHEMAS[source].names),
            F.count(named(column.name)),
            F.count(F.col(RESCUED_DATA_COLUMN)[column.name]),
        )

    profiles = F.array(*map(profile_column, columns)).cast(
        ArrayType(_COLUMN_REPORT_SCHEMA)
    )
    report_df = stored_df.agg(F.count("*").alias("filas"), profiles.alias("columns"))
    return report_df.select(F.lit(source).alias("fuente"), F.inline("columns"), "filas")


def ingest_sales_csv(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Load the sales files delivered by stores, allowing columns to vary between files.

    Returns one typed row per parseable line, identified by delivery and line number. Files without a ``venta_id``
    column and lines with malformed quoting or the wrong number of fields are quarantined.
    """
    return ingest(
        read_source(spark, data_dir, "entregas"),
        "ventas",
        Warehouse.at(spark, output_dir),
    )


def ingest_customers_csv(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Load the customer files delivered by stores, excluding email addresses.

    Returns one typed row per parseable line, identified by delivery and line number. Rejected lines are recorded
    without their raw text.
    """
    return ingest(
        read_source(spark, data_dir, "entregas"),
        "clientes",
        Warehouse.at(spark, output_dir),
    )


def ingest_catalog_json(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Load the catalog files delivered by publishers.

    Returns one typed row per object, identified by delivery and position. A field of the wrong JSON type becomes null;
    a file that is not a single array of objects is quarantined.
    """
    return ingest(
        read_source(spark, data_dir, "entregas"),
        "catalogo_juegos",
        Warehouse.at(spark, output_dir),
    )


def ingest_reviews_json(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Load the delivered review files, preserving the review text verbatim.

    Returns one typed row per object, identified by delivery and position. A field of the wrong JSON type becomes null;
    a file that is not a single array of objects is quarantined.
    """
    return ingest(
        read_source(spark, data_dir, "entregas"),
        "resenas",
        Warehouse.at(spark, output_dir),
    )


def ingest_inferred_schema(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Load all deliveries using schema inference, so that new fields are preserved.

    Returns one row per stored column: its type, whether the source declares it, and how many values matched the type
    or were rescued as text.
    """
    deliveries = read_source(spark, data_dir, "entregas")
    warehouse = Warehouse.at(spark, output_dir)
    ingest_tasks = (
        partial(ingest_inferred, deliveries, source, warehouse)
        for source in RECORD_SCHEMAS
    )
    return union_by_name(run_concurrently(spark, *ingest_tasks))


def catalog_validation(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Validate the games delivered by publishers and report the rejection reasons.

    Returns one row per record, with every missing or wrongly typed field in ``motivos``. Valid and rejected records
    are written separately.
    """
    warehouse = Warehouse.at(spark, output_dir)
    source = "catalogo_juegos"
    records_df = filter_accepted_records(
        parse_deliveries(read_source(spark, data_dir, "entregas"), source)
    )
    checked_df = records_df.withColumns(
        {"motivos": game_violations(), "registro": F.to_json("campos")}
    )
    is_valid = F.size("motivos") == 0
    with cached(with_declared_types(checked_df, source)) as typed_df:
        valid_df = store_parquet(
            typed_df.filter(is_valid), warehouse.dataset("catalogo_valido")
        )
        rejected_df = store_parquet(
            typed_df.filter(~is_valid), warehouse.quarantine("catalogo_rechazado")
        )
    return valid_df.unionByName(rejected_df).select(
        "entrega_id", "posicion", "juego_id", is_valid.alias("valido"), "motivos"
    )
