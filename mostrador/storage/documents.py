"""JSON document collections: directories of JSON Lines files, written by the executors.

Any document store's bulk importer can load the files. Collections built from large inputs are gzipped.
"""

from __future__ import annotations

import logging
from contextlib import nullcontext
from dataclasses import dataclass
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import (
    DateType,
    DecimalType,
    DoubleType,
    IntegerType,
    StringType,
    StructField,
    StructType,
)

from mostrador.operators.types import convert_types
from mostrador.session import OPEN_FILES_SETTING, library_default
from mostrador.storage.datasets import (
    overwrite_partitions,
    create_overwrite_writer,
    get_text_compression_options,
)

log = logging.getLogger(__name__)

PARTITION_COLUMN = "particion"
JSON_OPTIONS = {
    "ignoreNullFields": False,
    "mode": "FAILFAST",
    "timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS",
}
DOCUMENT_TYPES = {DecimalType: DoubleType(), DateType: StringType()}


class Published(NamedTuple):
    """A collection read back from storage, and the number of documents written to it."""

    documents: DataFrame
    written: int


def cast_to_document_types(rows: DataFrame) -> DataFrame:
    """Cast decimals to doubles and dates to ``yyyy-MM-dd`` strings, including in nested fields."""
    return convert_types(rows, DOCUMENT_TYPES)


def publish(rows: DataFrame, path: str, partition: Column | None = None) -> Published:
    """Overwrite the collection at ``path`` with one document per row, including null fields.

    The integer ``partition`` expression enables partition pruning and is not stored as a document field. Each task
    keeps one file open per partition, because sorting whole documents by partition would spill them all to disk.
    """
    documents = cast_to_document_types(rows)
    observation = Observation()
    partition_columns = {} if partition is None else {PARTITION_COLUMN: partition}
    observed = documents.observe(
        observation, F.count("*").alias("written")
    ).withColumns(partition_columns)
    with (
        library_default(rows.sparkSession, OPEN_FILES_SETTING)
        if partition_columns
        else nullcontext()
    ):
        create_overwrite_writer(observed).partitionBy(*partition_columns).options(
            **JSON_OPTIONS, **get_text_compression_options(rows)
        ).json(path)
    written_count = observation.get["written"]
    log.info("%d documents written to %s", written_count, path)
    return Published(
        read_collection(rows.sparkSession, path, documents.schema), written_count
    )


@dataclass(frozen=True)
class LiveCollection:
    """A published collection that is refreshed by partition; ``partition`` computes each row's partition value."""

    path: str
    partition: Column

    def replace(self, rows: DataFrame) -> None:
        """Overwrite the entire collection with ``rows``."""
        publish(rows, self.path, self.partition)

    def refresh(self, rows: DataFrame, changed_rows: DataFrame) -> None:
        """Rewrite the partitions affected by ``changed_rows`` from ``rows``, the full current snapshot."""
        target_partitions = changed_rows.select(
            self.partition.alias(PARTITION_COLUMN)
        ).distinct()
        affected_rows = rows.filter(
            self.partition.isin([value for (value,) in target_partitions.collect()])
        )
        documents = cast_to_document_types(affected_rows).withColumn(
            PARTITION_COLUMN, self.partition
        )
        options = JSON_OPTIONS | get_text_compression_options(rows)
        overwrite_partitions(
            documents,
            self.path,
            target_partitions,
            documents.select(PARTITION_COLUMN),
            "json",
            **options,
        )


def read_collection(
    spark: SparkSession,
    path: str,
    schema: StructType | str,
    partition_filter: Column | None = None,
) -> DataFrame:
    """Read the fields in ``schema`` from each document, failing on malformed documents.

    ``partition_filter`` is a predicate on ``PARTITION_COLUMN``; partitions that do not match are pruned.
    """
    reader = spark.read.options(**JSON_OPTIONS)
    if partition_filter is None:
        return reader.schema(schema).option("recursiveFileLookup", True).json(path)
    partitioned_schema = StructType(
        [*schema, StructField(PARTITION_COLUMN, IntegerType())]
    )
    return (
        reader.schema(partitioned_schema)
        .json(path)
        .filter(partition_filter)
        .drop(PARTITION_COLUMN)
    )


def read_document_lines(spark: SparkSession, path: str) -> DataFrame:
    """Read each document as unparsed text, which is sufficient for counting."""
    return spark.read.text(path, recursiveFileLookup=True)
