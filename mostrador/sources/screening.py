"""Validate the raw CSV and JSON files of a nightly source so that no invalid file or record is accepted.

Each file's field names are validated before its records are read. Each record of an accepted file is then accepted or
rejected with the first matching reason: ``comillas`` (malformed quoting), ``numero_campos`` (field count differs from
the header), ``coma_decimal`` (a price such as ``9,90``) and ``tipo`` (any other value that fails its cast). Dates
never cause a rejection and are handled during cleaning.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from mostrador.functions.arithmetic import null_to_zero
from mostrador.functions.parsing import empty_to_null, evaluate_once
from mostrador.operators.selection import union_by_name
from mostrador.operators.sizing import get_shuffle_partitions
from mostrador.operators.skew import lookup_join
from mostrador.sources.archives import read_archives
from mostrador.sources.deliveries import (
    cast_csv_field,
    split_csv_fields,
    json_fields,
    typed_field,
    with_json_objects,
    mask_emails,
)
from mostrador.sources.raw_files import RAW_FORMATS, is_external_file, relative_path
from mostrador.sources.schemas import (
    DATE,
    LONG,
    REQUIRED_FIELDS,
    SOURCE_SCHEMAS,
    STRING,
    STRING_ARRAY,
    build_schema,
)
from mostrador.storage.scratch import materialize

ACCEPTED = "aceptado"
REJECTED_STATUSES = ("ilegible", "rechazado")
FILE_VALIDATION_SCHEMA = build_schema(
    archivo=STRING, estado=STRING, nuevos=STRING_ARRAY, ausentes=STRING_ARRAY
)
REJECTIONS_SCHEMA = build_schema(
    archivo=STRING, posicion=LONG, motivo=STRING, texto=STRING
)

# Headers and empty lines are not records, but they still count towards line numbers.
_NO_RECORD = "sin_registro"


@dataclass(frozen=True)
class ValidationResult:
    """Per-file results (``FILE_VALIDATION_SCHEMA``) and the accepted files' lines or objects with their ``motivo``."""

    source: str
    files: DataFrame
    rows: DataFrame

    def as_written(self) -> DataFrame:
        """Return the accepted records with dates still as strings."""
        return self.rows.filter(F.col("motivo") == ACCEPTED).select(
            *SOURCE_SCHEMAS[self.source].names
        )

    def accepted(self) -> DataFrame:
        """Return the accepted records in the source's declared schema."""
        date_columns = {
            field.name: cast_csv_field(F.col(field.name), DATE)
            for field in SOURCE_SCHEMAS[self.source]
            if field.dataType == DATE
        }
        return self.as_written().withColumns(date_columns)

    def verdicts(self) -> DataFrame:
        """Return the ``motivo`` of each record, plus a row with reason ``archivo`` for each rejected file."""
        return (
            self.rows.select("motivo")
            .filter(F.col("motivo") != _NO_RECORD)
            .union(self._refused().select("motivo"))
        )

    def rejections(self) -> DataFrame:
        """Return rejected files, and rejected records with their line or object number, in ``REJECTIONS_SCHEMA``."""
        preceding_splits = (
            Window.partitionBy("archivo")
            .orderBy("split")
            .rowsBetween(Window.unboundedPreceding, -1)
        )
        split_stats = self.rows.groupBy("archivo", "split").agg(
            F.count("*").alias("rows"), F.min("serial").alias("first")
        )
        offsets = split_stats.withColumn(
            "shift",
            null_to_zero(F.sum("rows").over(preceding_splits)) + 1 - F.col("first"),
        )
        rejected = self.rows.filter(~F.col("motivo").isin(ACCEPTED, _NO_RECORD))
        with_offsets = lookup_join(
            rejected, materialize(offsets), ["archivo", "split"], ["serial"]
        )
        numbered = with_offsets.withColumn("posicion", F.col("serial") + F.col("shift"))
        return union_by_name(
            [numbered.select(*REJECTIONS_SCHEMA.names), self._refused()]
        )

    def _refused(self) -> DataFrame:
        return self.files.filter(_is_file_rejected()).select(
            "archivo", F.lit("archivo").alias("motivo")
        )


def validate_files(
    spark: SparkSession, path: str, source: str, *, multiline_csv: bool = False
) -> ValidationResult:
    """Validate the files at or under ``path`` that the library did not land itself. Records are read lazily.

    A file is ``ilegible`` if it has no readable header or is not a single array of objects, ``vacio`` if it is an empty
    array, ``rechazado`` if it lacks a required field, ``cambiado`` on other schema drift, and ``conforme`` otherwise.
    Column order is resolved per CSV file. A file is split across tasks unless it is archived or ``multiline_csv`` is set.
    Archived files are validated like standalone files and are identified by their archive and their path within it.
    """
    is_csv = RAW_FORMATS[source] == "csv"
    text_df = spark.read.text(
        path,
        wholetext=multiline_csv or not is_csv,
        lineSep="\n",
        recursiveFileLookup=True,
    )
    file_path = F.col("_metadata.file_path")
    external_df = text_df.filter(is_external_file(spark, path, file_path))
    if is_csv:
        file_results, rows = _validate_csv(
            external_df, _read_archived_files(spark, path), path, source, multiline_csv
        )
    else:
        file_results, rows = _validate_json(
            external_df, _read_archived_files(spark, path), path, source
        )
    # Spark lists zero-byte files but reads no rows from them.
    input_files = spark.createDataFrame(text_df.inputFiles(), STRING).filter(
        is_external_file(spark, path, F.col("value"))
    )
    files = input_files.select(
        relative_path(path, F.col("value")).alias("archivo")
    ).join(file_results, "archivo", "full")
    drift_columns = (
        F.coalesce(name, F.array()).alias(name) for name in ("nuevos", "ausentes")
    )
    return ValidationResult(
        source,
        materialize(
            files.fillna({"estado": "ilegible"}).select(
                "archivo", "estado", *drift_columns
            )
        ),
        rows,
    )


def _read_archived_files(spark: SparkSession, path: str) -> DataFrame | None:
    if (files := read_archives(spark, path)) is None:
        return None
    name = F.concat(relative_path(path, F.col("archive")), F.lit("/"), "archivo")
    return files.select(
        F.concat_ws("~", name, F.nullifzero("namesakes").cast(STRING)).alias("archivo"),
        "contenido",
    )


def _validate_csv(
    text_df: DataFrame,
    archived_df: DataFrame | None,
    path: str,
    source: str,
    multiline: bool,
) -> tuple[DataFrame, DataFrame]:
    schema = SOURCE_SCHEMAS[source]
    line = F.col("line")
    cells = F.col("cells")
    separator = "\uffff" if multiline else "\n"
    lines = _split_csv_lines(text_df, multiline)
    headers = (
        lines.filter("split = 0")
        .groupBy("file")
        .agg(F.min_by(line, "serial").alias("header"))
    )
    header_names = F.when(
        F.col("header") != "", split_csv_fields(F.col("header"), separator)
    )
    column_indexes = F.array(
        *(F.array_position("names", name).cast("int") - 1 for name in schema.names)
    )
    layout = {
        "archivo": F.col("archivo"),
        "header": F.col("header"),
        "width": F.size("names"),
        "places": column_indexes,
    }

    def validate_headers(df: DataFrame) -> DataFrame:
        return _with_file_validation(
            df.withColumn("names", evaluate_once(header_names)),
            source,
            is_empty=F.lit(False),
        )

    def get_accepted_layouts(file_results: DataFrame, extra_column: str) -> DataFrame:
        return (
            file_results.filter(~_is_file_rejected())
            .withColumns(layout)
            .select(extra_column, *layout)
        )

    files = materialize(
        validate_headers(
            headers.withColumn("archivo", relative_path(path, F.col("file")))
        )
    )
    candidate_lines = lookup_join(
        lines, get_accepted_layouts(files, "file"), ["file"], ["line"]
    ).dropna(subset="width")
    if archived_df is not None:
        # An archived file is held in a single row, so its lines get their header without a join.
        records = _split_csv_records(F.col("contenido"), multiline)
        archived_results = validate_headers(
            archived_df.withColumn(
                "header", evaluate_once(F.get(records, 0))
            ).transform(_strip_trailing_cr, "header")
        )
        line_columns = F.lit(0).alias("split"), F.posexplode(records).alias(
            "serial", "line"
        )
        files = union_by_name(
            [files, archived_results.select(*FILE_VALIDATION_SCHEMA.names)]
        )
        candidate_lines = union_by_name(
            [
                candidate_lines,
                _strip_trailing_cr(
                    get_accepted_layouts(archived_results, "contenido").select(
                        *layout, *line_columns
                    ),
                    "line",
                ),
            ]
        )

    raw_values = {
        name: empty_to_null(F.get(cells, F.col("places")[index]))
        for index, name in enumerate(schema.names)
    }
    typed_values = {
        f.name: cast_csv_field(
            raw_values[f.name], STRING if f.dataType == DATE else f.dataType
        )
        for f in schema
    }
    format_error = (
        F.when((line == "") | (line == F.col("header")), _NO_RECORD)
        .when(cells.isNull(), "comillas")
        .when(F.size(cells) != F.col("width"), "numero_campos")
    )
    if "precio" in raw_values:
        format_error = format_error.when(
            raw_values["precio"].rlike(r"\A *-?\d+,\d+ *\z"), "coma_decimal"
        )
    is_present = {name: value.isNotNull() for name, value in raw_values.items()}
    # Omit the raw text for customers: an unparseable line may contain an email address in any form.
    masked_text = (
        F.lit(None).cast(STRING) if source == "clientes" else mask_emails(line)
    )
    rows = candidate_lines.withColumn(
        "cells", evaluate_once(split_csv_fields(line, separator))
    )
    return files, _with_rejection_reason(
        rows, format_error, is_present, typed_values, masked_text
    )


def _split_csv_lines(text_df: DataFrame, multiline: bool) -> DataFrame:
    """Return each ``line`` with its ``file``, its ``split`` offset and a ``serial`` that increments within the split."""
    split_columns = F.col("_metadata.file_path").alias("file"), F.col(
        "_metadata.file_block_start"
    ).alias("split")
    if multiline:
        lines = text_df.select(
            *split_columns,
            F.posexplode(_split_csv_records(F.col("value"), multiline)).alias(
                "serial", "line"
            ),
        )
    else:
        lines = text_df.select(
            *split_columns,
            F.monotonically_increasing_id().alias("serial"),
            F.col("value").alias("line"),
        )
    return _strip_trailing_cr(lines, "line")


def _split_csv_records(text: Column, multiline: bool) -> Column:
    """Split a file's content into CSV records, stripping the byte order mark."""
    if multiline:
        return F.regexp_extract_all(
            F.ltrim(text, F.lit("\ufeff")), F.lit(r'((?:[^"\n]++|"[^"]*+"|")*+)\n?'), 1
        )
    return F.split(
        F.when(text.startswith("\ufeff"), F.substr(text, F.lit(2))).otherwise(text),
        "\n",
    )


def _strip_trailing_cr(rows: DataFrame, name: str) -> DataFrame:
    line = F.col(name)
    return rows.withColumn(
        name,
        F.when(line.endswith("\r"), F.left(line, F.length(line) - 1)).otherwise(line),
    )


def _validate_json(
    text_df: DataFrame, archived_df: DataFrame | None, path: str, source: str
) -> tuple[DataFrame, DataFrame]:
    file_name = relative_path(path, F.col("_metadata.file_path"))
    standalone_df = text_df.select(
        file_name.alias("archivo"), F.col("value").alias("contenido")
    )
    parsed = with_json_objects(
        standalone_df if archived_df is None else standalone_df.union(archived_df)
    )
    with_length = parsed.withColumn("length", F.array_size("objects"))
    exploded = with_length.select(
        "archivo", "length", F.posexplode_outer("objects").alias("serial", "campos")
    )
    fields = exploded.select(
        "archivo", "length", F.explode_outer(F.map_keys("campos")).alias("name")
    )
    field_names = F.when(F.col("length").isNotNull(), F.collect_set("name")).alias(
        "names"
    )
    files = materialize(
        _with_file_validation(
            fields.groupBy("archivo", "length").agg(field_names),
            source,
            is_empty=F.col("length") == 0,
        )
    )

    # A JSON array must be parsed by a single task; repartition to cast and validate its objects in parallel.
    repartitioned = exploded.dropna(subset="serial").repartition(
        get_shuffle_partitions(text_df.sparkSession), "archivo", "serial"
    )
    objects = lookup_join(
        repartitioned, files.select("archivo", "estado"), ["archivo"], ["serial"]
    ).filter(~_is_file_rejected())
    rows = objects.withColumn(
        "campos", evaluate_once(json_fields(F.col("campos")))
    ).withColumn("split", F.lit(0))
    typed_values = {
        field.name: typed_field(source, field.name).try_cast(field.dataType)
        for field in SOURCE_SCHEMAS[source]
    }
    is_present = {
        name: F.col("campos")[name].isNotNull()
        & ~F.is_variant_null(F.col("campos")[name])
        for name in typed_values
    }
    return files, _with_rejection_reason(
        rows, F.lit(None), is_present, typed_values, mask_emails(F.to_json("campos"))
    )


def _with_file_validation(files: DataFrame, source: str, is_empty: Column) -> DataFrame:
    """Add status and schema drift columns from each file's field ``names``, which are null for an unreadable file."""
    actual_names = F.when(~is_empty, F.col("names"))
    expected_names = F.lit(SOURCE_SCHEMAS[source].names)
    # A file with a missing header would expose a customer's email address as a field name.
    new_fields = F.filter(
        F.array_except(actual_names, expected_names), lambda name: ~name.contains("@")
    )
    drift_columns = {
        "nuevos": F.sort_array(new_fields),
        "ausentes": F.sort_array(F.array_except(expected_names, actual_names)),
    }
    status = (
        F.when(F.col("names").isNull(), "ilegible")
        .when(is_empty, "vacio")
        .when(
            F.arrays_overlap("ausentes", F.lit(list(REQUIRED_FIELDS[source]))),
            "rechazado",
        )
        .when(F.size("nuevos") + F.size("ausentes") > 0, "cambiado")
    )
    return files.withColumns(drift_columns).withColumn(
        "estado", status.otherwise("conforme")
    )


def _with_rejection_reason(
    rows: DataFrame,
    format_error: Column,
    is_present: dict[str, Column],
    typed_values: dict[str, Column],
    masked_text: Column,
) -> DataFrame:
    values = evaluate_once(
        F.struct(*(value.alias(name) for name, value in typed_values.items()))
    )
    cast_failed = F.greatest(
        *(is_present[name] & F.col("values")[name].isNull() for name in typed_values)
    )
    reason = evaluate_once(
        F.coalesce(format_error, F.when(cast_failed, "tipo").otherwise(ACCEPTED))
    )
    rejected_text = F.when(
        ~F.col("motivo").isin(ACCEPTED, _NO_RECORD), masked_text
    ).alias("texto")
    validated = rows.withColumn("values", values).withColumn("motivo", reason)
    return validated.select(
        "archivo", "split", "serial", "motivo", rejected_text, "values.*"
    )


def _is_file_rejected() -> Column:
    return F.col("estado").isin(*REJECTED_STATUSES)
