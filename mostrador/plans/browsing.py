"""Customer analytics from the store log: activity, sessions, the conversion funnel and view transitions.

The walk-in account is a hot key in the log, so nothing here shuffles all of an actor's events to a single task. Events
are either pre-aggregated by time bucket or processed with the sliced windows of :mod:`mostrador.operators.ordered`.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from mostrador.functions.arithmetic import null_to_zero, percent, safe_divide
from mostrador.functions.calendar import to_wall_clock_seconds, time_bucket
from mostrador.operators.graphs import page_rank
from mostrador.operators.ordered import forward_fill
from mostrador.operators.skew import lookup_join
from mostrador.operators.types import cast_decimals_to_double
from mostrador.plans.retail import Retail
from mostrador.sources.deliveries import cast_csv_field
from mostrador.sources.schemas import MONEY
from mostrador.sources.store_log import (
    ADD_CART,
    LOGIN,
    LOGOUT,
    PURCHASE,
    SYSTEM_ACTOR,
    VIEW_GAME,
    filter_customer_events,
    extract_detail,
)
from mostrador.storage.scratch import materialize

# Maximum gap between two events from the same customer for them to count as related.
ACTIVITY_WINDOW_SECONDS = 1800


def is_event(*event_types: str) -> Column:
    """Return a predicate that is true when the event exactly matches one of ``event_types``."""
    return F.col("evento").isin(*event_types)


def _event_game_id() -> Column:
    return F.col("objeto").alias("juego_id")


def select_activity_events(events: DataFrame) -> DataFrame:
    """Select ``(actor, evento)`` for each purchase and login event."""
    return events.filter(is_event(PURCHASE, LOGIN)).select("actor", "evento")


def aggregate_customer_activity(events: DataFrame) -> DataFrame:
    """Count purchases and logins for each customer with at least one of either."""
    return (
        filter_customer_events(select_activity_events(events))
        .groupBy("cliente_id")
        .agg(
            F.count_if(is_event(PURCHASE)).alias("compras_en_log"),
            F.count_if(is_event(LOGIN)).alias("sesiones_log"),
        )
    )


def count_daily_events(events: DataFrame) -> DataFrame:
    """Count log lines and distinct customers per day, level and event, with each group's share of the day's lines."""
    is_system_event = F.col("actor") == SYSTEM_ACTOR
    counts = events.groupBy(
        F.col("ts").cast("date").alias("fecha"), "nivel", "evento"
    ).agg(
        F.count("*").alias("lineas"),
        F.count_if(is_system_event).alias("del_sistema"),
        F.count_distinct(F.when(~is_system_event, F.col("actor"))).alias("clientes"),
    )
    return counts.withColumn(
        "pct_dia", percent("lineas", F.sum("lineas").over(Window.partitionBy("fecha")))
    )


def rebuild_sessions(events: DataFrame) -> DataFrame:
    """Sessionize events into one row per login. A session ends at the customer's next logout or login, with no timeout."""
    customer_events = filter_customer_events(events).select(
        "cliente_id", "ts", "num_linea", "evento"
    )
    login_line = F.when(is_event(LOGIN), F.col("num_linea"))
    boundary = F.when(is_event(LOGIN, LOGOUT), F.struct(login_line.alias("session")))
    filled = forward_fill(
        customer_events,
        ["cliente_id"],
        ["ts", "num_linea"],
        {"boundary": boundary},
        ["num_linea"],
    )
    return (
        filled.withColumn("num_linea", F.coalesce(login_line, "boundary.session"))
        .dropna(subset="num_linea")
        .groupBy("num_linea", "cliente_id")
        .agg(
            F.min("ts").alias("inicio"),
            F.max("ts").alias("fin"),
            (F.max("ts") - F.min("ts")).cast("bigint").alias("duracion_seg"),
            F.count_if(is_event(VIEW_GAME)).alias("vistas"),
            F.count_if(is_event(ADD_CART)).alias("carritos"),
            F.count_if(is_event(PURCHASE)).alias("compras"),
            F.bool_or(is_event(LOGOUT)).alias("cerrada"),
        )
    )


def join_purchase_events_to_sales(events: DataFrame, sales: DataFrame) -> DataFrame:
    """Left join customer purchase events to sales. ``venta`` holds the sale's non-key columns, or null if unmatched."""
    purchases = (
        filter_customer_events(events)
        .filter(is_event(PURCHASE))
        .withColumnRenamed("objeto", "venta_id")
    )
    sales_lookup = sales.select(
        "venta_id", F.struct(*sales.drop("venta_id").columns).alias("venta")
    )
    return lookup_join(purchases, sales_lookup, ["venta_id"], ["num_linea"])


def reconcile_purchases(events: DataFrame, sales: DataFrame) -> DataFrame:
    """Check whether each logged purchase matches its sale record on customer and total."""
    logged_total = cast_csv_field(extract_detail("total"), MONEY)
    sale = F.col("venta")
    status = (
        F.when(sale.isNull(), "sin_venta")
        .when(~sale.cliente_id.eqNullSafe(F.col("cliente_id")), "otro_cliente")
        .when(sale.total == F.col("total_log"), "conforme")
        .otherwise("otro_total")
    )
    return join_purchase_events_to_sales(
        events.withColumn("total_log", logged_total), sales
    ).select(
        "num_linea",
        "cliente_id",
        "venta_id",
        "total_log",
        sale.total.alias("total_venta"),
        status.alias("estado"),
    )


def build_conversion_funnel(events: DataFrame, sales: DataFrame) -> DataFrame:
    """Count the customer-days per game that reach each funnel stage in order: view, add to cart and purchase."""
    event_columns = ["cliente_id", "ts", "evento"]
    events = materialize(
        events.filter(is_event(VIEW_GAME, ADD_CART, PURCHASE)).drop("nivel", "resto")
    )
    browse_events = (
        filter_customer_events(events)
        .filter(is_event(VIEW_GAME, ADD_CART))
        .select(*event_columns, _event_game_id())
    )
    purchase_events = join_purchase_events_to_sales(events, sales).select(
        *event_columns, "venta.juego_id"
    )

    def event_timestamp(event_type: str) -> Column:
        return F.when(is_event(event_type), F.col("ts"))

    # Log timestamps have one-second precision, so the set of cart times per day is bounded regardless of log volume.
    customer_days = (
        browse_events.unionByName(purchase_events)
        .dropna(subset="juego_id")
        .groupBy("juego_id", "cliente_id", F.col("ts").cast("date"))
        .agg(
            F.min(event_timestamp(VIEW_GAME)).alias("first_view"),
            F.collect_set(event_timestamp(ADD_CART)).alias("carts"),
            F.max(event_timestamp(PURCHASE)).alias("last_purchase"),
        )
        .dropna(subset="first_view")
        .withColumn(
            "first_cart",
            F.array_min(
                F.filter("carts", lambda cart_ts: cart_ts >= F.col("first_view"))
            ),
        )
    )
    return (
        customer_days.groupBy("juego_id")
        .agg(
            F.count("*").alias("vistos"),
            F.count("first_cart").alias("en_carrito"),
            F.count_if(F.col("last_purchase") >= F.col("first_cart")).alias(
                "comprados"
            ),
        )
        .withColumn("conversion", safe_divide("comprados", "vistos"))
    )


def find_abandoned_carts(
    events: DataFrame, sales: DataFrame, window_seconds: int = ACTIVITY_WINDOW_SECONDS
) -> DataFrame:
    """Return cart events where the customer did not go on to buy that game within ``window_seconds``.

    Events are grouped into time buckets of that length. Only two purchases matter for a cart event: the last in its
    bucket and the first in the next. Each cart event therefore looks up a single row, which avoids a range join.
    """
    join_keys = ["cliente_id", "juego_id", "slot"]
    bucket = time_bucket(F.col("ts"), window_seconds)
    event_seconds = to_wall_clock_seconds(F.col("ts"))
    relevant_events = events.filter(is_event(ADD_CART, PURCHASE)).withColumn(
        "plataforma", extract_detail("plataforma")
    )
    events = materialize(relevant_events.drop("nivel", "resto"))
    purchase_bounds = (
        join_purchase_events_to_sales(events, sales)
        .select(
            "cliente_id",
            "venta.juego_id",
            "ts",
            F.explode(F.array(bucket, bucket - 1)).alias("slot"),
        )
        .groupBy(*join_keys)
        .agg(
            F.max(F.when(F.col("slot") == bucket, event_seconds)).alias("last_in_slot"),
            F.min(F.when(F.col("slot") < bucket, event_seconds)).alias("first_in_next"),
        )
    )
    carts = (
        filter_customer_events(events)
        .filter(is_event(ADD_CART))
        .select("num_linea", "ts", "cliente_id", _event_game_id(), "plataforma")
        .dropna(subset="juego_id")
    )
    is_purchased = (F.col("last_in_slot") >= event_seconds) | (
        F.col("first_in_next") <= event_seconds + window_seconds
    )
    joined = lookup_join(
        carts.withColumn("slot", bucket), purchase_bounds, join_keys, ["num_linea"]
    )
    return joined.filter(~is_purchased.eqNullSafe(True)).select(*carts.columns)


def count_view_transitions(events: DataFrame) -> DataFrame:
    """Count views by game (``dst``) and previously viewed game (``src``).

    ``src`` is null unless the customer's previous view was of a different game and within the activity window.
    """
    order_by = ["ts", "num_linea"]
    views = (
        filter_customer_events(events)
        .filter(is_event(VIEW_GAME))
        .select("cliente_id", *order_by, "objeto")
        .dropna()
    )
    with_previous = forward_fill(
        views,
        ["cliente_id"],
        order_by,
        {"before": F.struct("ts", "objeto")},
        ["num_linea"],
    )
    previous = F.col("before")
    is_transition = (previous.objeto != F.col("objeto")) & (
        (F.col("ts") - previous.ts).cast("bigint") <= ACTIVITY_WINDOW_SECONDS
    )
    transitions = with_previous.groupBy(
        F.when(is_transition, previous.objeto).alias("src"),
        F.col("objeto").alias("dst"),
    )
    return transitions.agg(F.count("*").alias("weight"))


def compute_game_pagerank(events: DataFrame) -> DataFrame:
    """Compute each viewed game's weighted in-degree and PageRank in the :func:`count_view_transitions` graph."""
    transitions = materialize(count_view_transitions(events))
    weighted_in_degree = null_to_zero(
        F.sum(F.when(F.col("src").isNotNull(), F.col("weight")))
    )
    games = transitions.groupBy(F.col("dst").alias("node")).agg(
        weighted_in_degree.alias("entradas")
    )
    scores = page_rank(games.select("node"), transitions.dropna(subset="src"))
    return games.join(scores, "node").withColumnsRenamed(
        {"node": "juego_id", "score": "puntaje"}
    )


def log_daily_health(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise the store log by day to help spot unusual error rates or activity.

    One row per day, log level and event, with its total and system line counts, distinct customers and share of the
    day's lines.
    """
    return count_daily_events(Retail(spark, data_dir).events())


def log_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise customer activity per session.

    One row per login, with the session's duration and its view, cart and purchase counts. ``cerrada`` is false if the
    session has no logout.
    """
    return rebuild_sessions(Retail(spark, data_dir).events())


def log_sales_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile logged purchases against the sales table.

    One row per logged purchase. ``estado`` indicates whether its sale is missing, has a different customer, has a
    different total, or matches.
    """
    retail = Retail(spark, data_dir)
    return cast_decimals_to_double(
        reconcile_purchases(retail.events(), retail.sales("cliente_id", "total"))
    )


def game_funnel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the conversion funnel for each game.

    One row per viewed game, counting the customer-days that reach each stage: view, add to cart and purchase. The
    stages must occur in that order and on the same day.
    """
    retail = Retail(spark, data_dir)
    return build_conversion_funnel(retail.events(), retail.sales("juego_id"))


def abandoned_carts(spark: SparkSession, data_dir: str) -> DataFrame:
    """List abandoned carts for customer reminders.

    One row per cart event after which the customer did not buy that game within 30 minutes.
    """
    retail = Retail(spark, data_dir)
    return find_abandoned_carts(retail.events(), retail.sales("juego_id"))


def game_browse_rank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score games by PageRank over customers' view transitions.

    One row per viewed game. Consecutive views of different games within 30 minutes form a transition; ``entradas``
    counts a game's incoming transitions and ``puntaje`` is its PageRank.
    """
    return compute_game_pagerank(Retail(spark, data_dir).events())
