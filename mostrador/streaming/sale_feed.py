"""A live collection of cleaned and enriched sale documents, built from the till stream."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from mostrador.operators.ranges import range_index, range_starts
from mostrador.operators.sizing import repartition_for_write
from mostrador.operators.types import replace_types
from mostrador.plans.cleaning import has_valid_price, invalid_price_reason
from mostrador.plans.documents import SALE_DOCUMENT, SALE_DOCUMENT_FIELDS
from mostrador.plans.enrichment import enrich_sales
from mostrador.plans.retail import Retail
from mostrador.session import run_concurrently
from mostrador.sources.till_messages import stream_till_messages
from mostrador.storage.documents import DOCUMENT_TYPES, cast_to_document_types
from mostrador.storage.scratch import materialize
from mostrador.storage.snapshots import SnapshotStore, partitions_of
from mostrador.storage.warehouse import Warehouse
from mostrador.streaming.runtime import StreamRun
from mostrador.streaming.tills import with_sale_columns, deduplicate_messages

DOCUMENTS = "documentos"
QUARANTINE = "cuarentena"


def follow_sale_documents(
    messages: DataFrame,
    customers: DataFrame,
    listings: DataFrame,
    ratings: DataFrame,
    run: StreamRun,
) -> DataFrame:
    """Append each sale to the run's collection exactly once, and quarantine messages without a valid price.

    Documents are stored as JSON Lines partitioned by day, and small batches are compacted as they accumulate. Master
    data is cleaned once per run. Customers are range-partitioned by id, so a batch reads only its buyers' partitions.
    """
    spark = messages.sparkSession
    id_range = range_index("cliente_id", range_starts(customers, "cliente_id"))
    customers, listings, ratings = run_concurrently(
        spark,
        partial(
            materialize,
            repartition_for_write(
                customers.withColumn("id_range", id_range), "id_range"
            ),
            "id_range",
        ),
        partial(materialize, listings),
        partial(materialize, ratings),
    )

    def initialize(store: SnapshotStore) -> None:
        store.create(DOCUMENTS, replace_types(SALE_DOCUMENT, DOCUMENT_TYPES))

    def append_batch(store: SnapshotStore, batch: DataFrame) -> None:
        pruned_customers = customers.filter(
            F.col("id_range").isin(partitions_of(batch, id_range))
        )
        buyers = pruned_customers.join(
            batch.select("cliente_id").distinct(), "cliente_id", "left_semi"
        )
        sales = enrich_sales(
            with_sale_columns(batch.filter(has_valid_price())),
            buyers,
            listings,
            ratings,
        )
        documents = cast_to_document_types(sales.select(*SALE_DOCUMENT_FIELDS)).hint(
            "rebalance", "fecha"
        )
        day_partition = F.replace("fecha", F.lit("-")).cast("int")
        invalid_messages = batch.withColumn("motivo", invalid_price_reason()).filter(
            F.col("motivo").isNotNull()
        )
        run_concurrently(
            spark,
            lambda: store.append(
                DOCUMENTS, documents, day_partition, file_format="json"
            ),
            lambda: store.append(QUARANTINE, invalid_messages),
        )

    return run.maintain(deduplicate_messages(messages), initialize, append_batch).read(
        DOCUMENTS
    )


def stream_sale_documents(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    follow: str | None = None,
) -> DataFrame:
    """Publish each till sale as a document as soon as it arrives.

    The documents have the same fields as the nightly ones. Duplicate messages are dropped, and messages without a
    valid price are quarantined.
    """
    retail = Retail(spark, data_dir)
    run = StreamRun("ventas_en_vivo", Warehouse.at(spark, output_dir), follow)
    messages = stream_till_messages(spark, data_dir)
    return follow_sale_documents(
        messages, retail.customers(), retail.listings(), retail.ratings(), run
    )
