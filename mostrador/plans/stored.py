"""Schemas and reader for the datasets written by the first nightly job and used by downstream jobs and queries."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from mostrador.plans.enrichment import WIDE_SALES_SCHEMA
from mostrador.sources.schemas import DOUBLE, LONG, STRING, build_schema
from mostrador.sources.stock_xml import INVENTORY_SCHEMA
from mostrador.storage.datasets import require_completed_write, read_csv, read_parquet
from mostrador.storage.warehouse import Warehouse

SALES_DATASET = "ventas_enriquecidas"
INVENTORY_DATASET = "inventario"
RATINGS_DATASET = "puntuaciones"
ACTIVITY_DATASET = "actividad_logs"
COUNTS_DATASET = "recuentos"

# Use zstd because the wide table is by far the largest dataset and repeats customer and game strings.
SALES_WRITE_OPTIONS = {"compression": "zstd"}

DATASET_SCHEMAS = {
    SALES_DATASET: WIDE_SALES_SCHEMA,
    INVENTORY_DATASET: INVENTORY_SCHEMA,
    RATINGS_DATASET: build_schema(
        juego_id=STRING,
        puntuacion_promedio=DOUBLE,
        total_resenas=LONG,
        total_votos_util=LONG,
    ),
    ACTIVITY_DATASET: build_schema(
        cliente_id=STRING, compras_en_log=LONG, sesiones_log=LONG
    ),
    COUNTS_DATASET: build_schema(nombre=STRING, filas=LONG),
}


def read_stored_dataset(
    spark: SparkSession, warehouse: Warehouse, name: str
) -> DataFrame:
    """Read a dataset listed in ``DATASET_SCHEMAS``, raising an error if its latest write did not complete."""
    reader = read_csv if name == ACTIVITY_DATASET else read_parquet
    return reader(
        spark,
        require_completed_write(spark, warehouse.dataset(name)),
        DATASET_SCHEMAS[name],
    )
