"""Incremental updates to the monthly report, on top of the nightly sales history."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession

from mostrador.jobs.running_months import MONTHS, move_months, start_months
from mostrador.operators.ranges import range_index, range_starts
from mostrador.operators.types import cast_decimals_to_double
from mostrador.plans.month_tallies import REPORT_COLUMNS, TALLIED_COLUMNS, signed
from mostrador.plans.retail import Retail
from mostrador.session import run_concurrently
from mostrador.sources.till_messages import stream_till_messages
from mostrador.storage.scratch import materialized
from mostrador.storage.snapshots import SnapshotStore, partitions_of
from mostrador.storage.warehouse import Warehouse
from mostrador.streaming.runtime import StreamRun
from mostrador.streaming.tills import clean_till_sales

HISTORY = "historico"


def follow_months(messages: DataFrame, history: DataFrame, run: StreamRun) -> DataFrame:
    """Initialize the report from the cleaned sales in ``history``, then add every till sale not already in it.

    Historical sale ids are range-partitioned, so each batch reads only the partitions that cover its own ids.
    """
    spark = messages.sparkSession

    def get_id_partition(store: SnapshotStore) -> Column:
        return range_index("venta_id", store.properties["range_starts"])

    def initialize(store: SnapshotStore) -> None:
        with materialized(spark, history) as sales:
            ids = sales.select("venta_id")
            store.properties["range_starts"] = range_starts(ids, "venta_id")
            id_partition = get_id_partition(store)
            run_concurrently(
                spark,
                lambda: store.replace(HISTORY, ids, id_partition),
                lambda: start_months(store, sales),
            )

    def update(store: SnapshotStore, batch: DataFrame) -> None:
        history_ids = store.read(HISTORY, partitions_of(batch, get_id_partition(store)))
        # An anti-join alone would shuffle the historical ids; with the semi-join first, Spark only scans them.
        new_sales = batch.join(
            history_ids.join(batch, "venta_id", "left_semi"), "venta_id", "left_anti"
        )
        with materialized(spark, signed(new_sales)) as sales:
            move_months(store, sales)

    def read_report(store: SnapshotStore) -> DataFrame:
        return store.read(MONTHS).select(*REPORT_COLUMNS)

    return read_report(
        run.maintain(
            clean_till_sales(messages, *TALLIED_COLUMNS),
            initialize,
            update,
            shown=read_report,
        )
    )


def stream_monthly_report(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    follow: str | None = None,
) -> DataFrame:
    """Incrementally update the nightly load's monthly report from the till stream.

    Returns the full report. Till sales already in the nightly load are not double-counted, and distinct buyer counts
    are exact.
    """
    run = StreamRun("meses_en_vivo", Warehouse.at(spark, output_dir), follow)
    history = Retail(spark, data_dir).sales(*TALLIED_COLUMNS)
    return cast_decimals_to_double(
        follow_months(stream_till_messages(spark, data_dir), history, run)
    )
