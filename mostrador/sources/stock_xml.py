"""Parse the stores' XML stock files, each in the task that reads it."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType

from mostrador.functions.parsing import (
    cast_if_matches,
    empty_to_null,
    evaluate_once,
    parse_iso_date,
)
from mostrador.sources.schemas import (
    DATE,
    DOUBLE,
    LONG,
    STRING,
    STRING_ARRAY,
    build_schema,
)

INVENTORY_SCHEMA = build_schema(
    archivo=STRING,
    tienda=STRING,
    fecha_actualizacion=DATE,
    juego_id=STRING,
    titulo_inv=STRING,
    plataforma=STRING,
    stock=LONG,
    precio_inv=DOUBLE,
    umbral=LONG,
)

# Attributes are prefixed with an underscore. Elements are declared as arrays and values as strings, so single and
# repeated elements parse the same way and an invalid number nulls only that value.
_PLATFORM_SCHEMA = build_schema(
    _nombre=STRING,
    stock=STRING_ARRAY,
    precio=STRING_ARRAY,
    umbral_reposicion=STRING_ARRAY,
)
_GAME_SCHEMA = build_schema(
    _id=STRING,
    titulo=STRING_ARRAY,
    plataformas=ArrayType(build_schema(plataforma=ArrayType(_PLATFORM_SCHEMA))),
)
_STORE_SCHEMA = build_schema(
    _tienda=STRING, _fecha_actualizacion=STRING, juego=ArrayType(_GAME_SCHEMA)
)

# Spark's parser ignores the root element's name and anything after the root. Wrapping it in an envelope exposes both.
_ENVELOPE_SCHEMA = build_schema(
    inventario=ArrayType(_STORE_SCHEMA),
    other_roots=STRING_ARRAY,
    loose_text=STRING_ARRAY,
    unparsed=STRING,
)
_PROLOG_PATTERN = (
    r"(?s)\A\uFEFF?(?:\s|<\?.*?\?>|<!--.*?-->|<!DOCTYPE[^>\[]*+(?:\[.*?\]\s*)?>)*+"
)
_XML_OPTIONS = {
    "ignoreSurroundingSpaces": "false",
    "wildcardColName": "other_roots",
    "valueTag": "loose_text",
    "columnNameOfCorruptRecord": "unparsed",
}


def parse_stock_files(files: DataFrame) -> DataFrame:
    """Return one row per file: ``archivo``, the parsed ``inventario`` and, for malformed XML only, ``contenido``."""
    wrapped_xml = F.concat(
        F.regexp_replace("contenido", _PROLOG_PATTERN, "$0<stock-file>"),
        F.lit("</stock-file>"),
    )
    parsed = F.col("parsed")
    root_count = sum(
        F.coalesce(F.array_size(parsed[name]), F.lit(0))
        for name in ("inventario", "other_roots")
    )
    is_well_formed = (
        parsed.unparsed.isNull()
        & (root_count == 1)
        & ~F.concat_ws("", parsed.loose_text).rlike(r"\S")
    )
    return files.withColumn(
        "parsed", evaluate_once(F.from_xml(wrapped_xml, _ENVELOPE_SCHEMA, _XML_OPTIONS))
    ).select(
        "archivo",
        F.when(is_well_formed, F.get(parsed.inventario, 0)).alias("inventario"),
        F.when(~is_well_formed, F.col("contenido")).alias("contenido"),
    )


def extract_stock_entries(parsed_files: DataFrame) -> DataFrame:
    """Return one ``INVENTORY_SCHEMA`` row per platform entry in the well-formed files, keeping duplicates."""
    games = parsed_files.select(
        "archivo",
        empty_to_null(F.col("inventario._tienda")).alias("tienda"),
        parse_iso_date(F.col("inventario._fecha_actualizacion")).alias(
            "fecha_actualizacion"
        ),
        F.col("inventario.juego"),
    ).withColumn("juego", F.explode("juego"))
    entries = F.flatten(F.array_compact("juego.plataformas.plataforma"))
    return games.withColumn("entry", F.explode(entries)).select(
        "archivo",
        "tienda",
        "fecha_actualizacion",
        empty_to_null(F.col("juego._id")).alias("juego_id"),
        empty_to_null(F.get("juego.titulo", 0)).alias("titulo_inv"),
        empty_to_null(F.col("entry._nombre")).alias("plataforma"),
        _parse_number("stock", r"-?\d+", "bigint").alias("stock"),
        _parse_number("precio", r"-?\d+(?:\.\d+)?", "double").alias("precio_inv"),
        _parse_number("umbral_reposicion", r"-?\d+", "bigint").alias("umbral"),
    )


def find_malformed_files(parsed_files: DataFrame) -> DataFrame:
    """Return the malformed files, which yield no entries, with their raw content."""
    return parsed_files.filter(F.col("contenido").isNotNull()).select(
        "archivo", "contenido", F.lit("xml_mal_formado").alias("motivo")
    )


def _parse_number(element_name: str, pattern: str, data_type: str) -> Column:
    return cast_if_matches(
        F.btrim(F.get(f"entry.{element_name}", 0), F.lit(" \t\r\n")), pattern, data_type
    )
