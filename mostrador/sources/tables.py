"""Open a source by name, whether the input directory stores it as a Parquet table or as raw files."""

from __future__ import annotations

import logging
from dataclasses import dataclass, replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from mostrador.operators.selection import union_by_name
from mostrador.sources.raw_files import (
    RAW_FORMATS,
    has_external_files,
    get_raw_name,
    read_landed,
    read_numbered_lines,
    read_whole_files,
)
from mostrador.sources.schemas import PII_COLUMNS, SOURCE_SCHEMAS, STRING
from mostrador.sources.screening import (
    ACCEPTED,
    REJECTED_STATUSES,
    ValidationResult,
    validate_files,
)
from mostrador.storage.files import exists, is_file
from mostrador.storage.scratch import materialize

log = logging.getLogger(__name__)

FILES_PER_BATCH_SETTING = "spark.mostrador.filesPerBatch"


@dataclass(frozen=True)
class Source:
    """A source with a ``table`` of rows that need no validation, validated raw files (``screened``), or both."""

    name: str
    table: DataFrame | None
    screened: ValidationResult | None = None
    is_raw: bool = True

    def rows(self) -> DataFrame:
        """Return the accepted rows before cleaning. Raise ``ValueError`` if the source has only rejected files."""
        if self.screened is None:
            return self.table
        status_counts = dict(self.screened.files.groupBy("estado").count().collect())
        if (
            self.table is None
            and status_counts
            and status_counts.keys() <= set(REJECTED_STATUSES)
        ):
            raise ValueError(
                f"every raw file of {self.name} was refused, such as {self.screened.files.first()}"
            )
        if status_counts.keys() - {"conforme", "vacio"}:
            log.warning("raw files of %s by state: %s", self.name, status_counts)
        return (
            self.screened.accepted()
            if self.table is None
            else self.table.union(self.screened.accepted())
        )

    def verdicts(self) -> DataFrame:
        """Return ``registros`` subtotals by ``motivo``. For a Parquet table, only the footers are read."""
        record_count = F.count("*").alias("registros")
        accepted_reason = F.lit(ACCEPTED).alias("motivo")
        subtotals = (
            []
            if self.table is None
            else [self.table.agg(accepted_reason, record_count)]
        )
        return union_by_name(
            [*subtotals, self.screened.verdicts().groupBy("motivo").agg(record_count)]
            if self.screened
            else subtotals
        )

    def parsed_once(self) -> Source:
        """Return the source with its raw files parsed and materialized, and their PII columns set to null."""

        def materialize_without_pii(df: DataFrame) -> DataFrame:
            null_columns = {
                name: F.lit(None).cast(STRING)
                for name in PII_COLUMNS
                if name in df.columns
            }
            return materialize(df.withColumns(null_columns))

        if not self.is_raw:
            return self
        validation = self.screened and replace(
            self.screened, rows=materialize_without_pii(self.screened.rows)
        )
        return Source(
            self.name,
            None if self.table is None else materialize_without_pii(self.table),
            validation,
            is_raw=False,
        )


def resolve_source_path(spark: SparkSession, data_dir: str, name: str) -> str:
    """Return the path of source ``name``: ``NAME.parquet``, falling back to its raw form such as ``ventas.csv``.

    Either may be a single file or a directory of files.
    """
    candidates = [
        f"{name}.parquet",
        *([get_raw_name(name)] if name in RAW_FORMATS else []),
    ]
    for candidate in candidates:
        if exists(spark, f"{data_dir}/{candidate}"):
            return f"{data_dir}/{candidate}"
    raise FileNotFoundError(f"{data_dir} has no {' or '.join(candidates)}")


def open_source(
    spark: SparkSession, data_dir: str, name: str, *, multiline_csv: bool = False
) -> Source:
    """Open a source in its stored format. ``multiline_csv`` allows line breaks inside quoted CSV values."""
    path = resolve_source_path(spark, data_dir, name)
    match path.rpartition(".")[2]:
        case "parquet":
            return Source(
                name,
                spark.read.schema(SOURCE_SCHEMAS[name]).parquet(path),
                is_raw=False,
            )
        case "txt":
            return Source(name, read_numbered_lines(spark, path))
        case "xml":
            return Source(name, read_whole_files(spark, path))
    validation = (
        validate_files(spark, path, name, multiline_csv=multiline_csv)
        if has_external_files(spark, path)
        else None
    )
    return Source(name, read_landed(spark, path, name), validation)


def read_source(
    spark: SparkSession, data_dir: str, name: str, *, multiline_csv: bool = False
) -> DataFrame:
    """Read a source's uncleaned rows with its declared schema, excluding invalid raw records."""
    return open_source(spark, data_dir, name, multiline_csv=multiline_csv).rows()


def stream_source(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Stream a Parquet source or the raw log, processing each file once regardless of its modification time.

    A backlog is processed in micro-batches of at most ``spark.mostrador.filesPerBatch`` files. Raw log lines have
    null line numbers.
    """
    path = resolve_source_path(spark, data_dir, name)
    parent_dir, _, basename = path.rpartition("/")
    # A file stream requires a directory or a glob, so a single file is matched with a glob.
    stream_path = f"{parent_dir}/{{{basename}}}" if is_file(spark, path) else path
    files_per_batch = spark.conf.get(FILES_PER_BATCH_SETTING, "1000")
    reader = spark.readStream.options(
        maxFilesPerTrigger=files_per_batch, maxFileAge="36500d"
    )
    if path.endswith(".parquet"):
        return reader.schema(SOURCE_SCHEMAS[name]).parquet(stream_path)
    if path.endswith(".txt"):
        return reader.text(stream_path).select(
            F.lit(None).cast("bigint").alias("num_linea"), F.col("value").alias("linea")
        )
    raise ValueError(f"{path} cannot be read as a stream")
