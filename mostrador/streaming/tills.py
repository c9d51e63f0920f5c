"""Convert till messages to cleaned sales, handling late, out-of-order and duplicate deliveries."""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from mostrador.plans.cleaning import has_valid_price, with_derived_sale_columns


def deduplicate_messages(messages: DataFrame) -> DataFrame:
    """Deduplicate messages by ``venta_id``.

    Duplicates can arrive arbitrarily late, so there is no watermark and ids never expire. The state holds only the
    ids and is evenly partitioned by them.
    """
    return deduplicate_within_batches(messages).dropDuplicates(["venta_id"])


def deduplicate_within_batches(messages: DataFrame) -> DataFrame:
    """Drop duplicates within each Arrow batch, without a shuffle.

    Streaming ``dropDuplicates`` does no map-side deduplication, so a till that is stuck resending one message would
    otherwise skew the shuffle and overload a single task.
    """

    def keep_first_per_id(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield batch.take(
                pc.index_in(pc.unique(batch["venta_id"]), batch["venta_id"])
            )

    return messages.mapInArrow(keep_first_per_id, messages.schema)


def with_sale_columns(messages: DataFrame) -> DataFrame:
    """Add the derived columns of a cleaned sale. The date comes from event time, not arrival time."""
    return with_derived_sale_columns(
        messages.withColumn("fecha", F.col("ts").cast("date"))
    )


def clean_till_sales(messages: DataFrame, *columns: str) -> DataFrame:
    """Return deduplicated sales with a valid price: ``venta_id`` plus ``columns`` from :func:`with_sale_columns`."""
    return deduplicate_messages(
        with_sale_columns(messages.filter(has_valid_price())).select(
            "venta_id", *columns
        )
    )
