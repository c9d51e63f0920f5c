"""Typed access to JSON values stored as variants, without type coercion: ``"16"`` is not read as a number."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import DataType

# Variant types allowed for each Spark type. Only numbers without a fraction or exponent are read as BIGINT.
_ALLOWED_JSON_TYPES = {
    "string": "STRING",
    "boolean": "BOOLEAN",
    "int": "BIGINT",
    "bigint": "BIGINT",
    "double": "BIGINT|DOUBLE|DECIMAL.*",
    "array<string>": "ARRAY<(STRING|VOID)>",
    "array<variant>": "ARRAY<.*",
}


def cast_variant(value: Column, data_type: DataType | str) -> Column:
    """Cast the variant ``value`` to ``data_type``; null if it is missing, null, out of range or of another JSON type."""
    type_name = data_type if isinstance(data_type, str) else data_type.simpleString()
    is_allowed_type = F.schema_of_variant(value).rlike(
        rf"(?s)\A(?:{_ALLOWED_JSON_TYPES[type_name]})\z"
    )
    return F.when(is_allowed_type, value.try_cast(type_name))
