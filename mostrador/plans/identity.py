"""Identity resolution: grouping accounts that belong to the same person."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from mostrador.functions.text import match_form
from mostrador.operators.graphs import connected_components
from mostrador.operators.skew import lookup_join
from mostrador.plans.retail import Retail


def build_account_edges(accounts: DataFrame) -> DataFrame:
    """Build edges between accounts that share an email address, or both name and district.

    Each account links only to the smallest id with the same match key, so the edge count is linear rather than
    quadratic, even for a key shared by millions of accounts. Edges contain only ids.
    """
    email, name, district = (
        match_form(F.col(column)) for column in ("email", "nombre", "distrito")
    )
    match_keys = F.array(
        F.struct(email.alias("trait"), F.lit("").alias("place")),
        F.struct(name.alias("trait"), district.alias("place")),
    )
    account_keys = (
        accounts.select(F.col("cliente_id").alias("src"), F.inline(match_keys))
        .dropna()
        .distinct()
    )
    shared_keys = (
        account_keys.groupBy("trait", "place")
        .agg(F.min("src").alias("dst"), F.count("*").alias("holders"))
        .filter(F.col("holders") > 1)
    )
    return lookup_join(account_keys, shared_keys, ["trait", "place"], ["src"]).select(
        "src", "dst"
    )


def resolve_account_identities(accounts: DataFrame) -> DataFrame:
    """Return each account with the smallest id (``persona_id``) and the size of its connected component."""
    components = connected_components(build_account_edges(accounts)).toDF(
        "cliente_id", "persona_id"
    )
    component_sizes = components.groupBy("persona_id").agg(
        (F.count("*") + 1).alias("cuentas")
    )
    identities = (
        accounts.select("cliente_id")
        .dropna()
        .distinct()
        .join(components, "cliente_id", "left")
        .withColumn("persona_id", F.coalesce("persona_id", "cliente_id"))
    )
    with_sizes = lookup_join(
        identities, component_sizes, ["persona_id"], ["cliente_id"]
    )
    return with_sizes.select(
        "cliente_id", "persona_id", F.coalesce("cuentas", F.lit(1)).alias("cuentas")
    )


def customer_identity_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Identify customers with multiple accounts.

    One row per account. Accounts with the same email address, or the same name and district, are linked
    transitively; ``persona_id`` is the group's smallest id.
    """
    return resolve_account_identities(Retail(spark, data_dir).raw("clientes"))
