"""Schema inference for delivered records, so that new fields load without code changes.

Spark's built-in inference assumes all files share a header, and one invalid value can turn prices into strings. Here
each column gets its dominant type, and mismatched values are kept as strings in the ``RESCUED_DATA_COLUMN`` map.
"""

from __future__ import annotations

import re
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import (
    ArrayType,
    DataType,
    NullType,
    StructField,
    StructType,
    VariantType,
)

from mostrador.functions.parsing import parse_iso_date
from mostrador.operators.types import named
from mostrador.sources.deliveries import (
    DELIVERY_ORDER,
    filter_accepted_records,
    mask_emails,
)
from mostrador.sources.schemas import PII_COLUMNS, STRING

RESCUED_DATA_COLUMN = "rescatado"
# Minimum fraction of a field's values that must be of the same kind to infer a non-string type.
TYPE_INFERENCE_THRESHOLD = 0.8

_JSON_LITERAL_PATTERN = r"\A(?:true|false|-?(?:0|[1-9]\d{0,17})(?:\.\d{1,18})?)\z"
_NUMERIC_TYPE_PATTERN = "BIGINT|DOUBLE|DECIMAL.*"
# A field name containing @ is itself an email address, from a file that is missing its header row.
_PII_NAME_PATTERN = rf"""(?i:{"|".join(PII_COLUMNS)})|[^"]*@[^"]*"""
_PII_JSON_FIELD_PATTERN = rf'("(?:{_PII_NAME_PATTERN})":)"(?:[^"\\]|\\.)*+"'
_JSON_EMAIL_PATTERN = r'(?<![^\s,;"@])(?:\\[^"]|[^\s,;"@\\])++@(?:\\[^"]|[^\s,;"\\])++'


class InferredColumn(NamedTuple):
    """A column's inferred type and the kind of value it accepts. If ``kind`` is None, it accepts any as a string."""

    name: str
    data_type: DataType
    kind: str | None


def normalize_records(parsed: DataFrame) -> DataFrame:
    """Normalize accepted CSV or JSON records to a common representation.

    ``campos`` maps each field to a struct of ``text``, ``kind`` and typed ``value``, or to null if it has no value.
    PII fields are removed case-insensitively at any nesting depth, and email addresses in other fields are masked.
    """

    def normalize_csv_value(text: Column) -> Column:
        literal = F.when(text.rlike(_JSON_LITERAL_PATTERN), F.try_parse_json(text))
        value = F.coalesce(literal, parse_iso_date(text).cast("variant"))
        kind = (
            F.when(text.isin("true", "false"), "BOOLEAN")
            .when(text.rlike(_JSON_LITERAL_PATTERN), "NUMBER")
            .when(parse_iso_date(text).isNotNull(), "DATE")
            .otherwise("STRING")
        )
        return F.when(
            text != "",
            F.struct(
                mask_emails(text).alias("text"),
                kind.alias("kind"),
                value.alias("value"),
            ),
        )

    def redact_pii(value: Column) -> Column:
        text = F.regexp_replace(F.to_json(value), _PII_JSON_FIELD_PATTERN, "$1null")
        masked = F.try_parse_json(
            F.regexp_replace(text, _JSON_EMAIL_PATTERN, "[email]")
        )
        return F.when(
            F.to_json(value).rlike(f"(?i)@|{'|'.join(PII_COLUMNS)}"), masked
        ).otherwise(value)

    def normalize_json_value(value: Column) -> Column:
        kind = F.regexp_replace(
            F.substring_index(F.schema_of_variant(value), "<", 1),
            _NUMERIC_TYPE_PATTERN,
            "NUMBER",
        )
        cell = F.struct(
            value.cast("string").alias("text"), kind.alias("kind"), value.alias("value")
        )
        return F.when(value.isNotNull() & ~F.is_variant_null(value), cell)

    is_csv = parsed.schema["campos"].dataType.valueType == STRING
    cells = F.map_filter(
        "campos", lambda name, _: ~name.rlike(rf"\A(?:{_PII_NAME_PATTERN})\z")
    )
    for step in [normalize_csv_value] if is_csv else [redact_pii, normalize_json_value]:
        cells = F.transform_values(cells, lambda _, value: step(value))
    return filter_accepted_records(parsed).withColumn("campos", cells)


def infer_columns(records: DataFrame) -> list[InferredColumn]:
    """Infer columns from :func:`normalize_records` output by aggregating all values. Only the schema is collected."""
    value = F.when(F.col("cell.kind") != "STRING", F.col("cell.value"))
    kind_stats = (
        records.select(F.explode("campos").alias("name", "cell"))
        .groupBy("name", F.col("cell.kind").alias("kind"))
        .agg(
            F.count("cell").alias("values"),
            F.schema_of_variant_agg(value).alias("schema"),
        )
    )
    dominant_kind = F.max(F.struct("values", "kind", "schema"))
    field_stats = kind_stats.groupBy("name").agg(
        F.sum("values").alias("values"), dominant_kind.alias("main")
    )
    columns = []
    used_names = {"", RESCUED_DATA_COLUMN, *DELIVERY_ORDER}
    for field in field_stats.orderBy(F.desc("values"), "name").collect():
        if field.name.lower() not in used_names:
            used_names.add(field.name.lower())
            is_typed = (
                field.main.kind not in ("STRING", None)
                and field.main["values"] >= TYPE_INFERENCE_THRESHOLD * field["values"]
            )
            type_and_kind = (
                (_parse_type(field.main.schema), field.main.kind)
                if is_typed
                else (STRING, None)
            )
            columns.append(InferredColumn(field.name, *type_and_kind))
    return sorted(columns)


def apply_inferred_schema(
    records: DataFrame, columns: list[InferredColumn]
) -> DataFrame:
    """Cast fields to their inferred columns, keeping all other values as strings in ``RESCUED_DATA_COLUMN``."""

    def cast_column(column: InferredColumn) -> Column:
        cell = F.col("campos")[column.name]
        if column.kind is None:
            return cell.text
        return F.when(cell.kind == column.kind, cell.value.try_cast(column.data_type))

    typed_columns = (cast_column(column).alias(column.name) for column in columns)
    typed_records = records.select(
        *DELIVERY_ORDER, *typed_columns, F.col("campos").alias(RESCUED_DATA_COLUMN)
    )

    names = F.lit([column.name for column in columns]).cast(ArrayType(STRING))
    non_null_flags = F.array(*(named(column.name).isNotNull() for column in columns))
    populated_names = F.array_compact(
        F.zip_with(
            names,
            non_null_flags.cast("array<boolean>"),
            lambda name, has_value: F.when(has_value, name),
        )
    )

    def filter_rescued_fields(excluded_names: Column) -> Column:
        return F.map_filter(
            RESCUED_DATA_COLUMN,
            lambda name, cell: cell.isNotNull()
            & ~F.array_contains(excluded_names, name),
        )

    rescued_fields = F.transform(F.array(populated_names), filter_rescued_fields)[0]
    return typed_records.withColumn(
        RESCUED_DATA_COLUMN,
        F.transform_values(rescued_fields, lambda _, cell: cell.text),
    )


def _parse_type(variant_schema: str) -> DataType:
    ddl = re.sub(
        r"(`[^`]*`)|OBJECT<", lambda match: match.group(1) or "STRUCT<", variant_schema
    )
    return _to_parquet_compatible_type(DataType.fromDDL(ddl))


def _to_parquet_compatible_type(data_type: DataType) -> DataType:
    """Fall back to JSON strings for null and variant types, and for structs that Parquet cannot store."""
    if isinstance(data_type, ArrayType):
        return ArrayType(_to_parquet_compatible_type(data_type.elementType))
    if isinstance(data_type, StructType):
        fields = [
            field
            for field in data_type
            if not re.fullmatch(_PII_NAME_PATTERN, field.name)
        ]
        if not 0 < len(fields) == len({field.name.lower() for field in fields}):
            return STRING
        return StructType(
            [
                StructField(field.name, _to_parquet_compatible_type(field.dataType))
                for field in fields
            ]
        )
    return STRING if isinstance(data_type, (NullType, VariantType)) else data_type
