"""Parse the CSV and JSON files delivered by stores and publishers, one file per row of ``entregas``.

Neither parser silently drops data. Both return *parsed rows* with the delivery's ``entrega_id``, ``fuente`` and
``recibido``, plus a ``posicion`` and a ``motivo`` (rejection reason):

* an accepted record has a null ``motivo``, and ``campos`` maps its field names to their values;
* a rejected line has a ``motivo`` and its ``posicion``;
* a rejected file has a ``motivo`` and a null ``posicion``.

Rejected rows keep the offending text in ``texto``, except raw customer lines, which may contain email addresses.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DataType, DecimalType, StructField, StructType

from mostrador.functions.json_values import cast_variant
from mostrador.functions.parsing import (
    ISO_DATE_PATTERN,
    cast_if_matches,
    empty_to_null,
    evaluate_once,
)
from mostrador.operators.sizing import repartition_small_input
from mostrador.operators.types import replace_types
from mostrador.sources.schemas import (
    CATALOG_SCHEMA,
    CUSTOMERS_SCHEMA,
    DATE,
    DOUBLE,
    INT,
    MONEY,
    PII_COLUMNS,
    REVIEWS_SCHEMA,
    SALES_SCHEMA,
    STRING,
)

CSV_SOURCES = ("ventas", "clientes")
JSON_SOURCES = ("catalogo_juegos", "resenas")

# When records share a key, the last one in this sort order takes precedence.
DELIVERY_ORDER = ("recibido", "entrega_id", "posicion")

RECORD_SCHEMAS = {
    "ventas": StructType(
        [
            StructField("fecha", DATE) if field.name == "fecha" else field
            for field in SALES_SCHEMA
        ]
    ),
    "clientes": StructType(
        [field for field in CUSTOMERS_SCHEMA if field.name not in PII_COLUMNS]
    ),
    "catalogo_juegos": replace_types(CATALOG_SCHEMA, {DecimalType: DOUBLE}),
    "resenas": REVIEWS_SCHEMA,
}

# The pattern a trimmed CSV field must match to be cast to each type.
_CSV_TYPE_PATTERNS = {
    DATE: ISO_DATE_PATTERN,
    MONEY: r"-?\d{1,16}(?:\.\d{1,2})?",
    INT: r"-?\d{1,9}",
}
# One RFC 4180 field. The possessive quantifiers keep matching linear on lines of any length.
_CSV_FIELD_PATTERN = r'"((?:[^"]++|"")*+)"|([^",]*+)'
_STRICT_JSON_OPTIONS = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "columnNameOfCorruptRecord": "unparsed",
}
_DELIVERY_COLUMNS = ("entrega_id", "fuente", "recibido")


def parse_deliveries(deliveries: DataFrame, *sources: str) -> DataFrame:
    """Parse the files delivered for ``sources``, which must be all CSV or all JSON."""
    files = repartition_small_input(deliveries.filter(F.col("fuente").isin(*sources)))
    return _parse_csv(files) if sources[0] in CSV_SOURCES else _parse_json(files)


def with_declared_types(parsed: DataFrame, source: str) -> DataFrame:
    """Replace ``campos`` with one typed column per declared field of ``source``, excluding ``email``."""
    return parsed.withColumns(
        {name: typed_field(source, name) for name in RECORD_SCHEMAS[source].names}
    ).drop("campos")


def typed_field(source: str, name: str) -> Column:
    """Cast a field of a parsed record to its declared type, returning null if it is missing or malformed."""
    value = F.col("campos")[name]
    data_type = RECORD_SCHEMAS[source][name].dataType
    return (
        cast_csv_field(value, data_type)
        if source in CSV_SOURCES
        else cast_variant(value, data_type)
    )


def cast_csv_field(text: Column, data_type: DataType) -> Column:
    """Cast a CSV field to a string, date, decimal or integer. Empty fields become null."""
    return (
        empty_to_null(text)
        if data_type == STRING
        else cast_if_matches(F.trim(text), _CSV_TYPE_PATTERNS[data_type], data_type)
    )


def filter_accepted_records(parsed: DataFrame) -> DataFrame:
    """Return the rows of ``parsed`` that were not rejected."""
    return parsed.filter(F.col("motivo").isNull()).drop("fuente", "motivo", "texto")


def reject_where(parsed: DataFrame, reason: Column, source: str) -> DataFrame:
    """Reject typed records where ``reason`` is not null, storing their values as JSON in ``texto``."""
    record_json = F.to_json(F.struct(*RECORD_SCHEMAS[source].names))
    newly_rejected = F.col("motivo").isNull() & reason.isNotNull()
    return parsed.withColumns(
        {
            "motivo": F.coalesce("motivo", reason),
            "texto": F.when(newly_rejected, record_json).otherwise(F.col("texto")),
        }
    )


def rejections(parsed: DataFrame) -> DataFrame:
    """Return the rejected files and lines in ``parsed``."""
    return parsed.filter(F.col("motivo").isNotNull()).select(
        "entrega_id", "posicion", "motivo", "texto"
    )


def mask_emails(text: Column) -> Column:
    """Mask email addresses in ``text``. Use this before storing text whose source column is unknown."""
    masked = F.regexp_replace(text, r'(?<![^\s,;"@])[^\s,;"@]++@[^\s,;"]++', "[email]")
    return F.when(text.contains("@"), masked).otherwise(text)


def _parse_csv(files: DataFrame) -> DataFrame:
    """Parse CSV files, matching columns by name against each file's own header. Records cannot span lines."""
    header, fields = F.col("header"), F.col("cells")
    reason = (
        F.when(header.isNull(), "cabecera_sin_clave")
        .when(fields.isNull(), "comillas_rotas")
        .when(F.size(fields) != F.size(header), "numero_de_campos")
    )
    split_fields = evaluate_once(
        F.when(header.isNotNull(), split_csv_fields(F.col("line")))
    )
    lines = _split_csv_lines(files).withColumn("cells", split_fields)
    return lines.select(
        *_DELIVERY_COLUMNS,
        F.when(header.isNotNull(), F.col("place") + 1).alias("posicion"),
        reason.alias("motivo"),
        F.when(
            reason.isNotNull() & (F.col("fuente") != "clientes"),
            mask_emails(F.col("line")),
        ).alias("texto"),
        F.when(reason.isNull(), _map_keeping_first_key(header, fields)).alias("campos"),
    )


def _split_csv_lines(files: DataFrame) -> DataFrame:
    """Explode files into non-empty data lines with their ``header``. A file with an invalid header stays as one row."""
    key = F.when(F.col("fuente") == "ventas", "venta_id").otherwise("cliente_id")
    text = F.replace("contenido", F.lit("\r\n"), F.lit("\n"))
    header = F.col("header")
    first_line = F.regexp_replace(F.substring_index(text, "\n", 1), r"\A\uFEFF", "")
    lines = F.when(header.isNull(), F.array("contenido")).otherwise(F.split(text, "\n"))
    return (
        files.withColumn("header", evaluate_once(first_line))
        .withColumn("header", evaluate_once(split_csv_fields(header)))
        .withColumn(
            "header", evaluate_once(F.when(F.array_contains(header, key), header))
        )
        .select(
            *_DELIVERY_COLUMNS, "header", F.posexplode(lines).alias("place", "line")
        )
        .filter(header.isNull() | ((F.col("place") > 0) & (F.col("line") != "")))
    )


def split_csv_fields(line: Column, separator: str = "\n") -> Column:
    """Split a CSV line into unquoted fields, returning null if its quoting is malformed.

    ``from_csv`` would silently repair malformed quoting, and requires one schema for all files. ``separator``
    delimits the fields after unquoting, so it must not appear in any field.
    """
    has_valid_quoting = line.rlike(
        rf"\A(?>{_CSV_FIELD_PATTERN})(?:,(?>{_CSV_FIELD_PATTERN}))*+\z"
    )
    delimited = F.regexp_replace(
        F.concat(F.lit(","), line), f",(?:{_CSV_FIELD_PATTERN})", f"{separator}$1$2"
    )
    unquoted = F.split(
        F.replace(F.substr(delimited, F.lit(2)), F.lit('""'), F.lit('"')), separator
    )
    return F.when(~line.contains('"'), F.split(line, ",")).when(
        has_valid_quoting, unquoted
    )


def with_json_objects(files: DataFrame) -> DataFrame:
    """Parse ``contenido`` into ``objects``, which is null unless the file is a single well-formed array of objects.

    Values are kept as variants to preserve their JSON types.
    """
    # Spark stops parsing after the first value. The envelope makes trailing text after the array detectable.
    wrapped_json = F.concat(
        F.lit('{"arrays":['), "contenido", F.lit('],"complete":true}')
    )
    envelope_schema = (
        "arrays array<array<map<string,variant>>>, complete boolean, unparsed string"
    )
    envelope = F.col("objects")
    objects = F.get("objects.arrays", 0)
    is_single_array = (
        envelope.complete & envelope.unparsed.isNull() & (F.size(envelope.arrays) == 1)
    )
    is_valid = is_single_array & F.forall(objects, lambda item: item.isNotNull())
    parsed = files.withColumn(
        "objects",
        evaluate_once(F.from_json(wrapped_json, envelope_schema, _STRICT_JSON_OPTIONS)),
    )
    return parsed.withColumn("objects", F.when(is_valid, objects))


def json_fields(fields: Column) -> Column:
    """Deduplicate a parsed object's keys, keeping the last value as JSON parsers do."""
    return _map_keeping_first_key(
        F.reverse(F.map_keys(fields)), F.reverse(F.map_values(fields))
    )


def _parse_json(files: DataFrame) -> DataFrame:
    objects = with_json_objects(files).select(
        *_DELIVERY_COLUMNS,
        F.when(F.col("objects").isNull(), mask_emails(F.col("contenido"))).alias(
            "texto"
        ),
        F.coalesce("objects", F.array(F.lit(None))).alias("objects"),
    )
    return objects.select(
        *_DELIVERY_COLUMNS, "texto", F.posexplode("objects").alias("place", "campos")
    ).select(
        *_DELIVERY_COLUMNS,
        F.when(F.col("campos").isNotNull(), F.col("place") + 1).alias("posicion"),
        F.when(F.col("campos").isNull(), "json_mal_formado").alias("motivo"),
        "texto",
        json_fields(F.col("campos")).alias("campos"),
    )


def _map_keeping_first_key(keys: Column, values: Column) -> Column:
    """Build a map that keeps the first value for each key, since Spark rejects duplicate map keys."""
    unique_keys = F.array_distinct(keys)
    first_values = F.transform(
        unique_keys, lambda key: F.get(values, F.array_position(keys, key) - 1)
    )
    return F.map_from_arrays(
        unique_keys,
        F.when(F.size(unique_keys) == F.size(keys), values).otherwise(first_values),
    )
