"""Streaming updates from the till feed to the monthly report and restock alerts that serve the standard lookups."""

from __future__ import annotations

from collections.abc import Callable
from threading import Event

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from mostrador.functions.calendar import month_key
from mostrador.operators.selection import union_with_labels
from mostrador.plans.month_tallies import TALLIED_COLUMNS
from mostrador.plans.retail import Retail
from mostrador.plans.stock import aggregate_store_stock
from mostrador.session import run_concurrently
from mostrador.sources.till_messages import stream_till_messages
from mostrador.storage.documents import (
    LiveCollection,
    cast_to_document_types,
    read_collection,
)
from mostrador.storage.warehouse import Warehouse
from mostrador.streaming.monthly import follow_months
from mostrador.streaming.runtime import StreamRun
from mostrador.streaming.stock_alerts import follow_stock

MONTHS_COLLECTION = "reportes_mensuales"
ALERTS_COLLECTION = "alertas_inventario"
ALERT_FIELDS = (
    "tienda",
    "juego_id",
    "titulo",
    "plataforma",
    "stock",
    "umbral",
    "precio",
)

_ALERT_PARTITIONS = 32


def stream_report_documents(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    follow: str | None = None,
) -> DataFrame:
    """Update the monthly report and alert collections with till sales since the nightly load.

    Returns the documents of both collections, which replace the nightly ones. Each micro-batch rewrites only the
    affected month partitions and store buckets. Documents for closed alerts are removed.
    """
    retail = Retail(spark, data_dir)
    warehouse = Warehouse.at(spark, output_dir)
    failed = Event()
    partition_exprs = {
        MONTHS_COLLECTION: month_key(),
        ALERTS_COLLECTION: F.pmod(F.hash("tienda"), F.lit(_ALERT_PARTITIONS)),
    }
    monthly_run, alerts_run = (
        StreamRun(
            name,
            warehouse,
            follow,
            LiveCollection(warehouse.collection(name), partition_expr),
            failed,
        )
        for name, partition_expr in partition_exprs.items()
    )
    items = aggregate_store_stock(
        retail.inventory(),
        F.min("titulo_inv").alias("titulo"),
        F.min("precio_inv").alias("precio"),
    )

    def run_stream(job: Callable[..., DataFrame], *args: object) -> DataFrame:
        """Run ``job`` on the till feed. On failure, stop the other stream, which would mask the error while it runs."""
        try:
            return job(stream_till_messages(spark, data_dir), *args)
        except BaseException:
            failed.set()
            raise

    results = run_concurrently(
        spark,
        lambda: run_stream(follow_months, retail.sales(*TALLIED_COLUMNS), monthly_run),
        lambda: run_stream(follow_stock, items, alerts_run, ALERT_FIELDS),
    )
    published = {
        name: read_collection(
            spark, warehouse.collection(name), cast_to_document_types(df).schema
        )
        for name, df in zip(partition_exprs, results)
    }
    return union_with_labels(published, "coleccion")
