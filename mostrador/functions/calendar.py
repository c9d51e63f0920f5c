"""Calendar fields and wall-clock arithmetic that do not depend on the session's time zone."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Month names used in the published documents.
MONTH_NAMES = "Enero Febrero Marzo Abril Mayo Junio Julio Agosto Septiembre Octubre Noviembre Diciembre".split()

UNDATED_MONTH = 0


def calendar_fields(date: Column) -> dict[str, Column]:
    """Return the month, year and quarter of ``date``, keyed by column name."""
    return {"mes": F.month(date), "anio": F.year(date), "trimestre": F.quarter(date)}


def month_name(month: Column) -> Column:
    """Return the name of a month numbered 1 to 12, or null for any other number."""
    return F.get(F.lit(MONTH_NAMES), month - 1)


def month_key() -> Column:
    """Build a partition key such as 202411 from ``anio`` and ``mes``, or ``UNDATED_MONTH`` if either is null."""
    return F.coalesce(F.col("anio") * 100 + F.col("mes"), F.lit(UNDATED_MONTH))


def to_month_key(timestamp: Column | str) -> Column:
    """Return the :func:`month_key` of a date or timestamp."""
    return F.coalesce(
        F.year(timestamp) * 100 + F.month(timestamp), F.lit(UNDATED_MONTH)
    )


def month_ordinal(year: Column, month: Column) -> Column:
    """Return a sequential index that increases by one per calendar month."""
    return year * 12 + month


def seconds_between(start: Column, end: Column) -> Column:
    """Return the exact number of seconds between two wall-clock timestamps, including the fractional part."""
    return (end - start).cast("decimal(18,6)")


def to_wall_clock_seconds(timestamp: Column) -> Column:
    """Return whole wall-clock seconds since 0001-01-01. Never negative, so integer division gives equal buckets."""
    return (timestamp - F.lit("0001-01-01 00:00:00").cast("timestamp_ntz")).cast(
        "bigint"
    )


def time_bucket(timestamp: Column, bucket_seconds: int) -> Column:
    """Return the bucket index of a wall-clock timestamp, for buckets of width ``bucket_seconds``."""
    return F.call_function(
        "div", to_wall_clock_seconds(timestamp), F.lit(bucket_seconds)
    )
