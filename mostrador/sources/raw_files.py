"""Read and write the six nightly sources in their native formats: CSV, JSON arrays, text and XML.

Landed data round-trips unchanged, except that log lines are renumbered and stock files always end with a newline.
External CSV and JSON files are read by :mod:`mostrador.sources.screening` instead.
"""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, DataFrameWriter, SparkSession, Window
from pyspark.sql import functions as F

from mostrador.functions.arithmetic import null_to_zero
from mostrador.functions.parsing import empty_to_null
from mostrador.operators.selection import deduplicate_by_key
from mostrador.operators.sizing import repartition_small_input, is_large
from mostrador.sources.archives import has_archives, read_archives, write_archives
from mostrador.sources.schemas import SOURCE_SCHEMAS
from mostrador.storage.datasets import (
    CSV_READ_OPTIONS,
    CSV_WRITE_OPTIONS,
    read_parquet,
    create_overwrite_writer,
    get_text_compression_options,
)
from mostrador.storage.files import list_directory, exists, is_file, ensure_directory

# The raw file format of each nightly source.
RAW_FORMATS = {
    "ventas": "csv",
    "clientes": "csv",
    "catalogo_juegos": "json",
    "resenas": "json",
    "logs_tienda": "txt",
    "inventario": "xml",
}

# Limit file size: landed CSV files may contain multiline values, so each one is read by a single task.
_ROWS_PER_CSV_FILE = 1_000_000
# If a directory contains this marker, its top-level Spark part files form a landed table.
_LANDED_MARK = "_aterrizado"
_LANDED_PREFIX = "part-"


def get_raw_name(source: str) -> str:
    """Return the name of a source's raw file or directory."""
    return f"{source}.{RAW_FORMATS[source]}"


def write_raw(rows: DataFrame, path: str, source: str) -> None:
    """Land a source by overwriting the directory ``path`` with raw files, gzipped if the source is large."""

    def create_writer(df: DataFrame) -> DataFrameWriter:
        return create_overwrite_writer(df).options(**get_text_compression_options(rows))

    match RAW_FORMATS[source]:
        case "csv":
            create_writer(rows).options(
                **CSV_WRITE_OPTIONS, maxRecordsPerFile=_ROWS_PER_CSV_FILE
            ).csv(path)
        case "json":
            create_writer(_to_json_arrays(rows)).option("maxRecordsPerFile", 1).text(
                path
            )
        case "txt":
            # Double a trailing carriage return, because the reader strips one as part of the line ending.
            line = F.concat(
                "linea", F.when(F.col("linea").endswith("\r"), "\r").otherwise("")
            )
            create_writer(rows.sortWithinPartitions("num_linea").select(line)).text(
                path
            )
        case "xml" if is_large(rows):
            _archive_whole_files(rows, path)
        case _:
            _write_whole_files(rows, path)
    ensure_directory(rows.sparkSession, f"{path}/{_LANDED_MARK}")


def read_landed(spark: SparkSession, path: str, source: str) -> DataFrame | None:
    """Read the CSV or JSON source landed at ``path`` by :func:`write_raw`, if any. Malformed data fails the read."""
    if not _is_landed(spark, path):
        return None
    reader = spark.read.schema(SOURCE_SCHEMAS[source]).options(
        multiLine=True, mode="FAILFAST"
    )
    file_glob = f"{path}/{_LANDED_PREFIX}*"
    return (
        reader.options(**CSV_READ_OPTIONS).csv(file_glob)
        if RAW_FORMATS[source] == "csv"
        else reader.json(file_glob)
    )


def has_external_files(spark: SparkSession, path: str) -> bool:
    """Return whether ``path`` contains anything other than a landed table."""
    internal_prefixes = ("_", ".", _LANDED_PREFIX)
    if not _is_landed(spark, path) or has_archives(spark, path):
        return True
    return not all(
        name.startswith(internal_prefixes) for name in list_directory(spark, path)
    )


def is_external_file(spark: SparkSession, path: str, file_uri: Column) -> Column:
    """Return whether the file at ``file_uri`` is not part of a table landed at ``path``."""
    is_part_file = file_uri.rlike(rf"{_folder_pattern(path)}{_LANDED_PREFIX}[^/]*\z")
    return ~is_part_file if _is_landed(spark, path) else F.lit(True)


def relative_path(path: str, file_uri: Column) -> Column:
    """Return ``file_uri`` relative to ``path``, or just the file name if it refers to ``path`` itself."""
    decoded_uri = F.url_decode(F.replace(file_uri, F.lit("+"), F.lit("%2B")))
    subpath = empty_to_null(
        F.regexp_extract(decoded_uri, f"{_folder_pattern(path)}(.+)", 1)
    )
    return F.coalesce(subpath, F.substring_index(decoded_uri, "/", -1))


def read_numbered_lines(spark: SparkSession, path: str) -> DataFrame:
    """Read text files as ``num_linea`` and ``linea``, numbering lines from 1 across all files in name order.

    The files stay splittable: a line's number is its position in its split plus the line count of all earlier splits.
    Queries that do not use the line numbers skip the count.
    """
    split_key = ["file_path", "file_block_start"]
    lines = (
        spark.read.option("lineSep", "\n")
        .text(path)
        .select(
            *(F.col(f"_metadata.{name}") for name in split_key),
            F.monotonically_increasing_id().alias("serial"),
            F.regexp_replace("value", r"\r\z", "").alias("linea"),
        )
    )
    earlier_splits = Window.orderBy(*split_key).rowsBetween(
        Window.unboundedPreceding, -1
    )
    offsets = (
        lines.groupBy(*split_key)
        .agg(F.count("*").alias("lines"), F.min("serial").alias("first"))
        .select(
            *split_key,
            (
                null_to_zero(F.sum("lines").over(earlier_splits)) + 1 - F.col("first")
            ).alias("shift"),
        )
    )
    return lines.join(offsets, split_key, "left").select(
        (F.col("serial") + F.col("shift")).alias("num_linea"), "linea"
    )


def read_whole_files(spark: SparkSession, path: str) -> DataFrame:
    """Read ``path`` recursively, one row per file: ``archivo`` (relative, landed or archived name), ``contenido``."""
    files = spark.read.text(path, wholetext=True, recursiveFileLookup=True).select(
        relative_path(path, F.col("_metadata.file_path")).alias("archivo"),
        F.col("value").alias("contenido"),
    )
    if _is_landed(spark, path):
        files_with_names = files.join(
            read_parquet(spark, _get_name_manifest_path(path)),
            F.sha2("contenido", 256) == F.col("digest"),
            "left",
        )
        files = files_with_names.select(
            F.coalesce("landed_as", "archivo").alias("archivo"), "contenido"
        )
    archived_files = read_archives(spark, path)
    return (
        files
        if archived_files is None
        else files.union(archived_files.select(*files.columns))
    )


def _archive_whole_files(files: DataFrame, path: str) -> None:
    """Write files to archives, preserving their names, and remove unarchived files left by earlier writes."""
    content = F.col("contenido")
    content_with_newline = F.when(content.endswith("\n"), content).otherwise(
        F.concat_ws("", content, F.lit("\n"))
    )
    _write_whole_files(files.limit(0), path)
    write_archives(files.withColumn("contenido", content_with_newline), path)


def _write_whole_files(files: DataFrame, path: str) -> None:
    """Write files plus a manifest of their original names keyed by content hash, since Spark assigns its own names."""
    content = F.regexp_replace("contenido", r"\n\z", "")
    hashed_files = files.withColumn(
        "digest", F.sha2(F.concat(content, F.lit("\n")), 256)
    )
    create_overwrite_writer(
        hashed_files.select("digest", F.col("archivo").alias("landed_as"))
    ).parquet(_get_name_manifest_path(path))
    unique_files = repartition_small_input(
        deduplicate_by_key(hashed_files, ["digest"], [F.col("archivo")])
    )
    create_overwrite_writer(unique_files.select(content)).option(
        "maxRecordsPerFile", 1
    ).text(path)


def _get_name_manifest_path(path: str) -> str:
    return f"{path}.nombres"


def _is_landed(spark: SparkSession, path: str) -> bool:
    return not is_file(spark, path) and exists(spark, f"{path}/{_LANDED_MARK}")


def _folder_pattern(path: str) -> str:
    return rf"/\Q{path.rstrip('/').rpartition('/')[2]}\E/"


def _to_json_arrays(rows: DataFrame) -> DataFrame:
    """Serialize rows as one JSON array per Arrow batch, which bounds the size of each file."""

    def wrap_in_json_array(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield pa.record_batch(
                {"value": ["[\n  " + ",\n  ".join(batch.column(0).to_pylist()) + "\n]"]}
            )

    objects = rows.select(
        F.to_json(F.struct("*"), {"ignoreNullFields": "false"}).alias("value")
    )
    return objects.mapInArrow(wrap_in_json_array, "value string")
