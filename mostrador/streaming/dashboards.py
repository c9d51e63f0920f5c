"""Live dashboards over the till feed. Spark keeps the running aggregates in state and emits only the updated rows."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from mostrador.functions.arithmetic import safe_divide, sum_or_zero
from mostrador.functions.calendar import to_month_key, seconds_between
from mostrador.operators.types import cast_decimals_to_double
from mostrador.plans.enrichment import LISTING_KEY
from mostrador.plans.games import rank_best_sellers
from mostrador.plans.reports import DEFAULT_TOP_N
from mostrador.plans.retail import Retail
from mostrador.plans.trends import volume_aggregates
from mostrador.sources.till_messages import stream_till_messages
from mostrador.storage.live import LiveTable
from mostrador.storage.snapshots import SnapshotStore, partitions_of
from mostrador.storage.warehouse import Warehouse
from mostrador.streaming.runtime import StreamRun
from mostrador.streaming.tills import deduplicate_messages, clean_till_sales

LATE_THRESHOLD_SECONDS = 3600
BASELINE_DAYS = 14
ANOMALY_STDDEV_THRESHOLD = 3

RANKING = "ranking"
ANOMALIES = "anomalias"


def _month_partition() -> Column:
    return to_month_key("fecha")


DAILY_SALES_TABLE = LiveTable("dias", ("fecha",))
DAILY_GAME_SALES_TABLE = LiveTable(
    "juegos_por_dia", ("fecha", *LISTING_KEY), _month_partition
)
DAILY_PLATFORM_SALES_TABLE = LiveTable("plataformas_por_dia", ("plataforma", "fecha"))
FEED_HEALTH_TABLE = LiveTable("tiendas", ("tienda",))


def follow_daily_sales(messages: DataFrame, run: StreamRun) -> DataFrame:
    """Maintain the sale count, units, revenue and latest sale timestamp per day."""
    sales = clean_till_sales(messages, "fecha", "ts", "cantidad", "total")
    totals = sales.groupBy("fecha").agg(
        *volume_aggregates(), F.max("ts").alias("ultima_venta")
    )
    return DAILY_SALES_TABLE.read(
        run.maintain(
            totals,
            lambda store: DAILY_SALES_TABLE.create(store, totals),
            DAILY_SALES_TABLE.put,
            "update",
        )
    )


def stream_top_games(
    messages: DataFrame, listings: DataFrame, run: StreamRun, top_n: int = DEFAULT_TOP_N
) -> DataFrame:
    """Maintain each day's best-selling catalogued games. Sales are aggregated by day before the catalogue join."""
    sales = clean_till_sales(
        messages, *DAILY_GAME_SALES_TABLE.keys, "cantidad", "total"
    )
    totals = sales.groupBy(*DAILY_GAME_SALES_TABLE.keys).agg(*volume_aggregates())

    def build_ranking(store: SnapshotStore, months: list[int]) -> DataFrame:
        with_titles = DAILY_GAME_SALES_TABLE.read(store, months).join(
            listings.dropna(subset="titulo"), list(LISTING_KEY)
        )
        games = with_titles.groupBy("fecha", "juego_id", "titulo")
        return rank_best_sellers(
            games.agg(*(F.sum(name).alias(name) for name in ("unidades", "ingresos"))),
            ["fecha"],
            top_n,
        )

    def initialize(store: SnapshotStore) -> None:
        DAILY_GAME_SALES_TABLE.create(store, totals)
        store.create(RANKING, build_ranking(store, []).schema)

    def update(store: SnapshotStore, batch: DataFrame) -> None:
        DAILY_GAME_SALES_TABLE.put(store, batch.hint("rebalance"))
        months = partitions_of(batch, _month_partition())
        store.replace(
            RANKING, build_ranking(store, months), _month_partition(), only=months
        )

    return run.maintain(totals, initialize, update, "update").read(RANKING)


def find_anomalies(counts: DataFrame) -> DataFrame:
    """Return the platform-days whose sales are more than three standard deviations from the prior 14-day mean.

    Each count is exploded onto the later days whose baseline includes it. A day with no resulting rows has no sales
    and an all-zero baseline, so it cannot be an anomaly. The threshold check compares squared values to stay exact.
    """
    sale_count = F.col("ventas").cast("decimal(18,0)")
    day_offset = F.col("ahead")
    daily_stats = (
        counts.withColumn(
            "ahead", F.explode(F.sequence(F.lit(0), F.lit(BASELINE_DAYS)))
        )
        .groupBy("plataforma", F.date_add("fecha", day_offset).alias("fecha"))
        .agg(
            sum_or_zero(F.when(day_offset == 0, F.col("ventas"))).alias("ventas"),
            sum_or_zero(F.when(day_offset > 0, sale_count)).alias("earlier"),
            sum_or_zero(F.when(day_offset > 0, sale_count * sale_count)).alias(
                "squares"
            ),
        )
    )
    first_day, last_day = (
        counts.agg(agg_func("fecha")).scalar() for agg_func in (F.min, F.max)
    )
    scaled_deviation = sale_count * BASELINE_DAYS - F.col("earlier")
    scaled_variance = F.col("squares") * BASELINE_DAYS - F.col("earlier") * F.col(
        "earlier"
    )
    return (
        daily_stats.filter(
            F.col("fecha").between(F.date_add(first_day, BASELINE_DAYS), last_day)
        )
        .filter(
            scaled_deviation * scaled_deviation
            > scaled_variance * ANOMALY_STDDEV_THRESHOLD**2
        )
        .select(
            "plataforma",
            "fecha",
            "ventas",
            safe_divide("earlier", F.lit(BASELINE_DAYS)).alias("media"),
            (F.sqrt(scaled_variance) / BASELINE_DAYS).alias("desviacion"),
            F.when(scaled_deviation > 0, "alta").otherwise("baja").alias("tipo"),
        )
    )


def stream_anomalies(messages: DataFrame, run: StreamRun) -> DataFrame:
    """Maintain the anomalies table. A late-arriving sale may add or remove an anomaly."""
    sales = clean_till_sales(
        messages.dropna(subset="plataforma"), *DAILY_PLATFORM_SALES_TABLE.keys
    )
    counts = sales.groupBy(*DAILY_PLATFORM_SALES_TABLE.keys).agg(
        F.count("*").alias("ventas")
    )

    def initialize(store: SnapshotStore) -> None:
        DAILY_PLATFORM_SALES_TABLE.create(store, counts)
        store.create(
            ANOMALIES, find_anomalies(DAILY_PLATFORM_SALES_TABLE.read(store)).schema
        )

    def update(store: SnapshotStore, batch: DataFrame) -> None:
        DAILY_PLATFORM_SALES_TABLE.put(store, batch)
        store.replace(ANOMALIES, find_anomalies(DAILY_PLATFORM_SALES_TABLE.read(store)))

    return run.maintain(counts, initialize, update, "update").read(ANOMALIES)


def stream_feed_health(messages: DataFrame, run: StreamRun) -> DataFrame:
    """Maintain each store's counts of unique, duplicate and late messages, and its maximum delay.

    The aggregation input is the union of every delivery, with a null id, and the deduplicated messages with their ids.
    """
    delays = messages.select(
        "venta_id",
        "tienda",
        seconds_between(F.col("ts"), F.col("recibido")).alias("delay"),
    )
    deliveries = delays.select("tienda").unionByName(
        deduplicate_messages(delays), allowMissingColumns=True
    )
    metrics = deliveries.groupBy("tienda").agg(
        F.count("venta_id").alias("mensajes"),
        (F.count_if(F.col("venta_id").isNull()) - F.count("venta_id")).alias(
            "reenvios"
        ),
        F.count_if(F.col("delay") > LATE_THRESHOLD_SECONDS).alias("tardios"),
        F.max("delay").alias("retraso_max_seg"),
    )
    return FEED_HEALTH_TABLE.read(
        run.maintain(
            metrics,
            lambda store: FEED_HEALTH_TABLE.create(store, metrics),
            FEED_HEALTH_TABLE.put,
            "update",
        )
    )


def stream_daily_sales(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    follow: str | None = None,
) -> DataFrame:
    """Aggregate daily sales from the till stream.

    Returns one row per day with the sale count, units, revenue and latest sale timestamp. Late-arriving messages are
    counted by event time, on the day of the sale.
    """
    run = StreamRun("ventas_del_dia", Warehouse.at(spark, output_dir), follow)
    return cast_decimals_to_double(
        follow_daily_sales(stream_till_messages(spark, data_dir), run)
    )


def stream_top_games_daily(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    follow: str | None = None,
) -> DataFrame:
    """Rank each day's best-selling games from the till stream.

    Returns the top ten catalogued games per day by units sold. Ties are broken by revenue, then id.
    """
    run = StreamRun("juegos_del_dia", Warehouse.at(spark, output_dir), follow)
    return cast_decimals_to_double(
        stream_top_games(
            stream_till_messages(spark, data_dir),
            Retail(spark, data_dir).listings(),
            run,
        )
    )


def stream_sales_anomalies(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    follow: str | None = None,
) -> DataFrame:
    """Flag the days on which a platform's sales spike or drop.

    Returns one row per platform and day with sales more than three standard deviations from the prior 14-day mean. A
    late-arriving sale may set or clear a flag.
    """
    return stream_anomalies(
        stream_till_messages(spark, data_dir),
        StreamRun("anomalias", Warehouse.at(spark, output_dir), follow),
    )


def stream_late_sales(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    follow: str | None = None,
) -> DataFrame:
    """Monitor each store's till feed for duplicate and late messages.

    Returns one row per store with its counts of unique messages, duplicates and messages more than an hour late, and
    its maximum delay.
    """
    run = StreamRun("salud_tpv", Warehouse.at(spark, output_dir), follow)
    return cast_decimals_to_double(
        stream_feed_health(stream_till_messages(spark, data_dir), run)
    )
