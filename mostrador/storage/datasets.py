"""Datasets that are overwritten in full or by partition. The ``store_*`` functions read back the written rows."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, DataFrameWriter, SparkSession
from pyspark.sql.types import StructType

from mostrador.operators.sizing import is_large
from mostrador.operators.types import named
from mostrador.storage.files import exists

# RFC 4180 with a header. Whitespace is preserved, null is an empty field and an empty string is a pair of quotes.
CSV_WRITE_OPTIONS = {
    "header": True,
    "escape": '"',
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}
# Spark distinguishes a quoted empty field from an unquoted one only if nullValue is non-empty.
CSV_READ_OPTIONS = {
    "header": True,
    "escape": '"',
    "nullValue": "\uffff",
    "enforceSchema": False,
}

_NULL_PARTITION = "__HIVE_DEFAULT_PARTITION__"
_STATIC_OVERWRITE_OPTIONS = {
    "partitionOverwriteMode": "static",
    "mapreduce.fileoutputcommitter.marksuccessfuljobs": True,
}
# Gzip files are not splittable, so cap the number of records per file.
_GZIP_OPTIONS = {"compression": "gzip", "maxRecordsPerFile": 500_000}


def create_overwrite_writer(rows: DataFrame) -> DataFrameWriter:
    """Create a writer that overwrites all partitions and writes ``_SUCCESS``, regardless of cluster defaults."""
    return rows.write.mode("overwrite").options(**_STATIC_OVERWRITE_OPTIONS)


def get_text_compression_options(rows: DataFrame) -> dict[str, object]:
    """Return gzip writer options for large inputs, as uncompressed text can be up to 50 times the size of Parquet."""
    return dict(_GZIP_OPTIONS) if is_large(rows) else {}


def store_parquet(
    rows: DataFrame, path: str, partition_by: Sequence[str] = (), **options: object
) -> DataFrame:
    """Overwrite the Parquet dataset at ``path``."""
    create_overwrite_writer(rows).partitionBy(*partition_by).options(**options).parquet(
        path
    )
    return read_parquet(rows.sparkSession, path, rows.schema)


def overwrite_partitions(
    rows: DataFrame,
    path: str,
    target_partitions: DataFrame,
    populated_partitions: DataFrame,
    file_format: str = "parquet",
    **options: object,
) -> None:
    """Overwrite selected partitions of a dataset with ``rows``, leaving the others untouched.

    ``target_partitions`` holds the small set of integer partition values to overwrite. ``populated_partitions`` must
    include every target that occurs in ``rows``; targets missing from it are emptied.
    """
    writer = rows.write.mode("overwrite").options(
        **options, partitionOverwriteMode="dynamic"
    )
    writer.save(path, file_format, partitionBy=target_partitions.columns)
    for partition_values in target_partitions.subtract(populated_partitions).collect():
        path_values = (
            _NULL_PARTITION if value is None else value for value in partition_values
        )
        partition_dir = "/".join(
            f"{name}={path_value}"
            for name, path_value in zip(target_partitions.columns, path_values)
        )
        create_overwrite_writer(rows.drop(*target_partitions.columns).limit(0)).save(
            f"{path}/{partition_dir}", file_format
        )


def read_parquet(
    spark: SparkSession, path: str, schema: StructType | None = None
) -> DataFrame:
    """Read a Parquet dataset with its columns, including partition columns, in ``schema`` order."""
    if schema is None:
        return spark.read.parquet(path)
    rows = spark.read.schema(schema).parquet(path)
    return (
        rows if rows.columns == schema.names else rows.select(*map(named, schema.names))
    )


def store_csv(rows: DataFrame, path: str) -> DataFrame:
    """Overwrite the CSV dataset at ``path``, writing a header in every file."""
    create_overwrite_writer(rows).options(**CSV_WRITE_OPTIONS).csv(path)
    return read_csv(rows.sparkSession, path, rows.schema)


def read_csv(spark: SparkSession, path: str, schema: StructType | str) -> DataFrame:
    """Read a dataset written by :func:`store_csv`."""
    return (
        spark.read.schema(schema).options(**CSV_READ_OPTIONS, multiLine=True).csv(path)
    )


def require_completed_write(spark: SparkSession, path: str) -> str:
    """Return ``path``, raising if it has no ``_SUCCESS`` marker. A partial write would silently be missing rows."""
    if not exists(spark, f"{path}/_SUCCESS"):
        raise FileNotFoundError(
            f"{path} is missing or incomplete; run the job that stores it"
        )
    return path
