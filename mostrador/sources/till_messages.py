"""Stream till (point-of-sale) messages from files or from a message broker."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from mostrador.sources.schemas import TILL_MESSAGES_SCHEMA, TIMESTAMP_NTZ
from mostrador.sources.tables import stream_source


def stream_till_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read till messages as a file stream. The ``follow_*`` functions accept any stream with the same columns."""
    return stream_source(spark, data_dir, "ventas_tpv")


def parse_broker_records(records: DataFrame) -> DataFrame:
    """Parse messages from broker records with a JSON ``value`` and a ``timestamp``, as in Spark's Kafka source.

    The timestamp becomes ``recibido`` in the session time zone. A malformed value fails the query.
    """
    message = F.from_json(
        F.col("value").cast("string"), TILL_MESSAGES_SCHEMA, {"mode": "FAILFAST"}
    )
    decoded = records.select(F.inline(F.array(message)), "timestamp")
    return decoded.withColumn("recibido", F.col("timestamp").cast(TIMESTAMP_NTZ)).drop(
        "timestamp"
    )
