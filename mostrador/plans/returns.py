"""Match returns to their original purchases. The POS records returns as sales with a negative quantity."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from mostrador.operators.ordered import forward_fill, rank_rows
from mostrador.operators.selection import union_by_name
from mostrador.operators.skew import lookup_join
from mostrador.operators.types import cast_decimals_to_double
from mostrador.plans.enrichment import LISTING_KEY
from mostrador.plans.retail import Retail
from mostrador.sources.schemas import WALK_IN_ACCOUNT
from mostrador.storage.scratch import materialize

RETURN_MATCH_KEY = ("cliente_id", *LISTING_KEY)


def match_returns_to_purchases(sales: DataFrame) -> DataFrame:
    """Match each return to the customer's latest purchase of that game and platform on or before the return date.

    This as-of join sorts purchases and returns together by date, then purchases before returns, then ID. It
    forward-fills the latest purchase and keeps a running total of net units, which avoids joining each return to all
    earlier purchases. Walk-in returns and returns with a null date, customer, game or platform remain unmatched.
    """
    is_return = F.col("cantidad") < 0
    is_walk_in = F.col("cliente_id").eqNullSafe(WALK_IN_ACCOUNT)
    is_matchable = (
        F.least(*map(F.isnotnull, [*RETURN_MATCH_KEY, "fecha"])) & ~is_walk_in
    )
    sales = materialize(
        sales.filter(is_return | is_matchable & (F.col("cantidad") > 0))
    )
    return_keys = (
        sales.filter(is_return)
        .select(*RETURN_MATCH_KEY, F.struct(*RETURN_MATCH_KEY).alias("owner"))
        .distinct()
    )
    transactions = lookup_join(
        sales.filter(is_matchable),
        materialize(return_keys),
        RETURN_MATCH_KEY,
        ["venta_id"],
    ).dropna(subset="owner")
    sort_order = ["fecha", "returned", "venta_id"]
    transactions = transactions.withColumn("returned", is_return)
    with_net_units = rank_rows(
        transactions, ["owner"], sort_order, "step", running={"held": "cantidad"}
    )
    purchase_struct = F.when(~is_return, F.struct("venta_id", "fecha", "precio"))
    with_last_purchase = forward_fill(
        with_net_units,
        ["owner"],
        sort_order,
        {"purchase": purchase_struct},
        ["venta_id"],
    )

    purchase = F.col("purchase")
    status = (
        F.when(is_walk_in, "mostrador")
        .when(purchase.isNull(), "sin_compra")
        .when(F.col("held") < 0, "unidades_de_mas")
        .when(F.col("precio") > purchase.precio, "reembolso_mayor")
    )
    return union_by_name(
        [with_last_purchase.filter(is_return), sales.filter(~is_matchable)]
    ).select(
        "venta_id",
        "fecha",
        *RETURN_MATCH_KEY,
        (-F.col("total")).alias("reembolso"),
        purchase.venta_id.alias("compra_id"),
        F.datediff("fecha", purchase.fecha).alias("dias"),
        status.otherwise("conforme").alias("estado"),
    )


def returns_against_purchases(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag suspicious refunds that have no matching purchase or exceed the units purchased or the price paid.

    Outputs one row per return, with the matched purchase, days since purchase and status in ``estado``. Returns on
    the walk-in account cannot be matched and are marked ``mostrador``.
    """
    sales = Retail(spark, data_dir).sales(
        *RETURN_MATCH_KEY, "fecha", "precio", "cantidad", "total"
    )
    return cast_decimals_to_double(match_returns_to_purchases(sales))
