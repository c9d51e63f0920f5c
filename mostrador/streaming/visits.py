"""Streaming sessionization of the store log into customer visits.

Spark's session windows require a watermark and would drop events that arrive days late. Instead, the visits table acts
as the state: each batch is merged with the visits it affects, so a late event can extend a visit or merge two.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from mostrador.functions.calendar import to_month_key, time_bucket
from mostrador.plans.browsing import ACTIVITY_WINDOW_SECONDS, is_event
from mostrador.sources.store_log import PURCHASE, filter_customer_events, parse_events
from mostrador.sources.tables import stream_source
from mostrador.storage.live import LiveTable
from mostrador.storage.scratch import materialized
from mostrador.storage.snapshots import SnapshotStore, partitions_of
from mostrador.storage.warehouse import Warehouse
from mostrador.streaming.runtime import StreamRun

VISITS_TABLE = LiveTable(
    "visitas", ("cliente_id", "inicio"), lambda: to_month_key("inicio")
)

# Visits are partitioned by start month. This store property maps each partition to the latest end month of its visits.
_REACH_COLUMN = "reach"


def build_event_spans(lines: DataFrame) -> DataFrame:
    """Convert each customer event to a single-event visit."""
    return filter_customer_events(parse_events(lines)).select(
        "cliente_id",
        F.col("ts").alias("inicio"),
        F.col("ts").alias("fin"),
        F.lit(1).cast("bigint").alias("eventos"),
        is_event(PURCHASE).cast("bigint").alias("compras"),
    )


def compute_visit_changes(existing_visits: DataFrame, spans: DataFrame) -> DataFrame:
    """Return the visits to upsert for new ``spans``, plus existing ones merged into an earlier visit (``absorbed``).

    Events in the same half-hour bucket always belong to the same visit, so they are pre-aggregated. This limits the
    window to 48 new rows per customer and day, regardless of how many events the customer generates.
    """
    buckets = spans.groupBy(
        "cliente_id",
        time_bucket(F.col("inicio"), ACTIVITY_WINDOW_SECONDS).alias("slot"),
    ).agg(*_session_merge_aggregates())
    intervals = existing_visits.withColumn("new", F.lit(False)).unionByName(
        buckets.drop("slot").withColumn("new", F.lit(True))
    )
    customer_window = Window.partitionBy("cliente_id").orderBy("inicio")
    max_previous_end = F.max("fin").over(
        customer_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    visit_start = F.when(
        max_previous_end.isNull()
        | (F.col("inicio") > max_previous_end + _session_gap()),
        F.col("inicio"),
    )
    sessionized = intervals.withColumn("visit", visit_start).withColumn(
        "visit", F.max("visit").over(customer_window)
    )
    upserts = (
        sessionized.groupBy("cliente_id", "visit")
        .agg(*_session_merge_aggregates(), F.bool_or("new").alias("new"))
        .filter("new")
    )
    deletes = sessionized.filter(~F.col("new") & (F.col("inicio") > F.col("visit")))
    return upserts.unionByName(deletes).select(
        *existing_visits.columns, (~F.col("new")).alias("absorbed")
    )


def stream_visits(lines: DataFrame, run: StreamRun) -> DataFrame:
    """Maintain the visits table. A visit ends after 30 minutes of inactivity."""
    spans = build_event_spans(lines)

    def update(store: SnapshotStore, batch: DataFrame) -> None:
        lower_bound = F.col("inicio") - _session_gap()
        upper_bound = F.col("fin") + _session_gap()
        customer_bounds = (
            batch.groupBy("cliente_id")
            .agg(F.min(lower_bound), F.max(upper_bound))
            .toDF("visitor", "first", "last")
        )
        overlaps = (F.col("fin") >= F.col("first")) & (F.col("inicio") <= F.col("last"))

        # A visit's end time never decreases, so if a stale version passes this filter, the latest version does too.
        def filter_overlapping(visits: DataFrame) -> DataFrame:
            return visits.join(
                customer_bounds,
                (F.col("cliente_id") == F.col("visitor")) & overlaps,
                "left_semi",
            )

        months = partitions_of(
            batch,
            F.explode(F.array(to_month_key(lower_bound), to_month_key(upper_bound))),
        )
        max_end_months = store.properties.setdefault(_REACH_COLUMN, {})
        earlier_months = [
            int(start)
            for start, end in max_end_months.items()
            if any(int(start) < month <= end for month in months)
        ]
        existing_visits = VISITS_TABLE.read(
            store, {*months, *earlier_months}, filter_overlapping
        )
        with materialized(
            store.spark, compute_visit_changes(existing_visits, batch)
        ) as changes:
            VISITS_TABLE.put(store, changes, removed="absorbed")
            for start, end in (
                changes.groupBy(to_month_key("inicio"))
                .agg(F.max(to_month_key("fin")))
                .collect()
            ):
                max_end_months[str(start)] = max(
                    end, max_end_months.get(str(start), end)
                )

    return VISITS_TABLE.read(
        run.maintain(spans, lambda store: VISITS_TABLE.create(store, spans), update)
    )


def _session_gap() -> Column:
    return F.make_dt_interval(secs=F.lit(ACTIVITY_WINDOW_SECONDS))


def _session_merge_aggregates() -> list[Column]:
    sums = (F.sum(name).alias(name) for name in ("eventos", "compras"))
    return [F.min("inicio").alias("inicio"), F.max("fin").alias("fin"), *sums]


def stream_log_visits(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    follow: str | None = None,
) -> DataFrame:
    """Sessionize the store log stream into customer visits.

    Returns one row per visit, including open visits. A visit ends after more than 30 minutes of inactivity. A
    late-arriving event can extend a visit or merge two.
    """
    run = StreamRun("visitas", Warehouse.at(spark, output_dir), follow)
    return stream_visits(stream_source(spark, data_dir, "logs_tienda"), run)
