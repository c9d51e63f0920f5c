"""Parse store log lines of the form ``[yyyy-MM-dd HH:mm:ss] LEVEL ACTOR EVENT detail``.

All functions support both batch and streaming DataFrames.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from mostrador.functions.parsing import ISO_DATE_PATTERN, evaluate_once

# The actor for system-generated lines, and the event types of a shopping session.
SYSTEM_ACTOR = "SISTEMA"
LOGIN = "LOGIN"
VIEW_GAME = "VIEW_GAME"
ADD_CART = "ADD_CART"
PURCHASE = "PURCHASE"
LOGOUT = "LOGOUT"

_TIMESTAMP_PATTERN = rf"\A\[{ISO_DATE_PATTERN} \d\d:\d\d:\d\d\][ \t]"
_TIMESTAMP_LENGTH = len("yyyy-MM-dd HH:mm:ss")
_HEADER_FIELDS = ("nivel", "actor", "evento")


def parse_events(lines: DataFrame) -> DataFrame:
    """Parse valid lines into ``num_linea, ts, nivel, actor, evento, objeto`` and ``resto``, the text after the event.

    ``objeto`` is the game or sale the event refers to: the first token of ``resto``, unless it contains a colon.
    """
    first_token = F.substring_index("resto", " ", 1)
    object_id = F.when((first_token != "") & ~first_token.contains(":"), first_token)
    valid_lines = _tokenize(lines).filter(
        F.col("ts").isNotNull() & (F.col("evento") != "")
    )
    return valid_lines.select(
        "num_linea", "ts", *_HEADER_FIELDS, object_id.alias("objeto"), "resto"
    )


def find_invalid_lines(lines: DataFrame) -> DataFrame:
    """Return the lines that :func:`parse_events` drops, with the rejection reason."""
    reason = F.when(F.col("ts").isNull(), "sin_hora").when(
        F.col("evento") == "", "incompleta"
    )
    return (
        _tokenize(lines)
        .select("num_linea", "linea", reason.alias("motivo"))
        .dropna(subset="motivo")
    )


def filter_customer_events(events: DataFrame) -> DataFrame:
    """Return customer-generated events, with ``actor`` renamed to ``cliente_id``."""
    return events.filter(F.col("actor") != SYSTEM_ACTOR).withColumnRenamed(
        "actor", "cliente_id"
    )


def extract_detail(key: str) -> Column:
    """Extract the value of an event's last ``key:value`` token for ``key``, or null if there is none."""
    values = F.regexp_extract_all("resto", F.lit(rf"(?<![^ ])\Q{key}\E:([^ ]*)"), 1)
    return F.try_element_at(values, F.lit(-1))


def with_details(events: DataFrame) -> DataFrame:
    """Replace ``resto`` with ``detalle``: its ``key:value`` pairs sorted by key, keeping the last value per key."""
    tokens = F.filter(F.split("resto", " "), lambda token: token.contains(":"))
    pairs = F.transform(
        tokens,
        lambda token, index: F.struct(
            F.substring_index(token, ":", 1).alias("clave"),
            index.alias("place"),
            F.substr(token, F.instr(token, ":") + 1).alias("valor"),
        ),
    )
    deduplicated_pairs = F.filter(
        "pairs",
        lambda pair, index: ~pair.clave.eqNullSafe(F.get("pairs", index + 1).clave),
    )
    return (
        events.withColumn("pairs", F.sort_array(pairs))
        .withColumn(
            "detalle",
            F.transform(deduplicated_pairs, lambda pair: pair.dropFields("place")),
        )
        .drop("pairs", "resto")
    )


def _tokenize(lines: DataFrame) -> DataFrame:
    """Split lines into fields. The expensive timestamp parse runs last, so lines filtered out by event skip it."""
    line = F.col("linea")
    after_timestamp = F.substr(line, F.lit(_TIMESTAMP_LENGTH + 3))
    has_irregular_whitespace = line.contains("\t") | line.contains("  ")
    normalized = F.trim(
        F.when(
            has_irregular_whitespace, F.regexp_replace(after_timestamp, r"[ \t]+", " ")
        ).otherwise(after_timestamp)
    )
    # Pad with spaces so that missing fields parse as empty strings.
    padded = F.concat(normalized, F.lit(" " * len(_HEADER_FIELDS)))
    prefixes = {
        name: F.substring_index("words", " ", count)
        for count, name in enumerate(_HEADER_FIELDS, 1)
    }
    timestamp = F.when(
        line.rlike(_TIMESTAMP_PATTERN),
        F.substring(line, 2, _TIMESTAMP_LENGTH).try_cast("timestamp_ntz"),
    )
    return (
        lines.withColumn("words", evaluate_once(padded))
        .withColumns(
            {
                name: F.substring_index(prefix, " ", -1)
                for name, prefix in prefixes.items()
            }
        )
        .withColumn(
            "resto", F.trim(F.substr("words", F.length(prefixes["evento"]) + 1))
        )
        .withColumn("ts", evaluate_once(timestamp))
    )
