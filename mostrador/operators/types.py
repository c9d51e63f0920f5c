"""Schema-driven type conversion, including nested structs, arrays and maps."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import (
    ArrayType,
    DataType,
    DecimalType,
    DoubleType,
    MapType,
    StructField,
    StructType,
)

TypeReplacements = Mapping[type[DataType], DataType]


def named(name: str) -> Column:
    """Return the column with exactly this name, quoted so that dots and backticks are treated literally."""
    return F.col("`" + name.replace("`", "``") + "`")


def replace_types(data_type: DataType, replacements: TypeReplacements) -> DataType:
    """Return ``data_type`` with ``replacements`` applied recursively."""
    if isinstance(data_type, StructType):
        return StructType(
            [
                StructField(f.name, replace_types(f.dataType, replacements), f.nullable)
                for f in data_type
            ]
        )
    if isinstance(data_type, ArrayType):
        return ArrayType(
            replace_types(data_type.elementType, replacements), data_type.containsNull
        )
    if isinstance(data_type, MapType):
        key_type, value_type = (
            replace_types(nested_type, replacements)
            for nested_type in (data_type.keyType, data_type.valueType)
        )
        return MapType(key_type, value_type, data_type.valueContainsNull)
    return replacements.get(type(data_type), data_type)


def convert_types(df: DataFrame, replacements: TypeReplacements) -> DataFrame:
    """Cast the columns of ``df`` that contain a type listed in ``replacements``."""
    field_pairs = zip(df.schema, replace_types(df.schema, replacements))
    return df.withColumns(
        {
            old.name: named(old.name).cast(new.dataType)
            for old, new in field_pairs
            if old.dataType != new.dataType
        }
    )


def cast_decimals_to_double(df: DataFrame) -> DataFrame:
    """Cast decimals to doubles. Use as the last step of a query, after all exact arithmetic is done."""
    return convert_types(df, {DecimalType: DoubleType()})
