"""Reference parsers for each file format, built on the Python standard library."""

from __future__ import annotations

import csv
import json
import re
from datetime import date, datetime
from decimal import Decimal
from typing import Any
from xml.etree import ElementTree


def parse_if_matches(text: str | None, pattern: str, convert: Any) -> Any:
    try:
        return (
            convert(text)
            if text is not None and re.fullmatch(pattern, text, re.ASCII)
            else None
        )
    except ValueError:
        return None


def day(text: str | None) -> date | None:
    return parse_if_matches(text, r"\d{4}-\d\d-\d\d", date.fromisoformat)


def parse_log_event(line: str) -> tuple | None:
    """Parse a log line into ``(ts, nivel, actor, evento, objeto, detalle)``, or return ``None`` if it is invalid."""
    timestamp = parse_if_matches(
        line[:22],
        r"\[\d{4}-\d\d-\d\d \d\d:\d\d:\d\d\][ \t]",
        lambda s: datetime.fromisoformat(s[1:20]),
    )
    tokens = re.findall(r"[^ \t]+", line[22:])
    if timestamp is None or len(tokens) < 3:
        return None
    object_id = tokens[3] if tokens[3:] and ":" not in tokens[3] else None
    details = dict(token.split(":", 1) for token in tokens[3:] if ":" in token)
    return (
        timestamp,
        *tokens[:3],
        object_id,
        [{"clave": key, "valor": details[key]} for key in sorted(details)],
    )


def parse_stock_rows(xml_text: str) -> list[tuple] | None:
    """Parse a stock file into rows, or return ``None`` if the XML is malformed."""
    try:
        root = ElementTree.fromstring(xml_text)
    except ElementTree.ParseError:
        return None

    def parse_number(
        entry: ElementTree.Element, tag: str, pattern: str, convert: type
    ) -> Any:
        return parse_if_matches(
            entry.findtext(tag, "").strip(" \t\r\n"), pattern, convert
        )

    return [
        (
            root.get("tienda") or None,
            day(root.get("fecha_actualizacion")),
            game.get("id") or None,
            game.findtext("titulo") or None,
            entry.get("nombre") or None,
            parse_number(entry, "stock", r"-?\d+", int),
            parse_number(entry, "precio", r"-?\d+(\.\d+)?", float),
            parse_number(entry, "umbral_reposicion", r"-?\d+", int),
        )
        for game in root.findall("juego")
        for entry in game.findall("plataformas/plataforma")
        if root.tag == "inventario"
    ]


def parse_csv_fields(line: str) -> list[str] | None:
    """Split a CSV line into fields, or return ``None`` if its quoting is malformed."""
    if not re.fullmatch(r'(,("([^"]|"")*+"|[^",]*))+', "," + line):
        return None
    return next(csv.reader([line]))


def parse_csv_records(text: str, key_column: str) -> dict[int, dict[str, str]] | None:
    """Return the parseable records keyed by line number, or ``None`` if the header lacks ``key_column``."""
    header_line, *lines = re.split(r"\r?\n", text.removeprefix("\ufeff"))
    header = parse_csv_fields(header_line) or []
    if key_column not in header:
        return None
    fields_by_line = {
        line_number: parse_csv_fields(line) or []
        for line_number, line in enumerate(lines, 2)
    }
    return {
        line_number: dict(zip(header[::-1], fields[::-1]))
        for line_number, fields in fields_by_line.items()
        if len(fields) == len(header)
    }


def csv_value(text: str | None, kind: str) -> Any:
    if not text or kind == "string":
        return text or None
    if kind == "date":
        return day(text.strip(" "))
    pattern, convert = (
        (r"-?\d{1,9}", int) if kind == "int" else (r"-?\d{1,16}(\.\d\d?)?", Decimal)
    )
    return parse_if_matches(text.strip(" "), pattern, convert)


def parse_json_records(text: str) -> dict[int, dict[str, Any]] | None:
    """Return the records keyed by 1-based position, or ``None`` if the text is not a JSON array of objects."""
    try:
        parsed = json.loads(text, parse_constant=int)
    except ValueError:
        return None
    is_array_of_objects = isinstance(parsed, list) and all(
        isinstance(item, dict) for item in parsed
    )
    return dict(enumerate(parsed, 1)) if is_array_of_objects else None


def json_value(value: Any, kind: str) -> Any:
    matches_type = {
        "string": type(value) is str,
        "boolean": type(value) is bool,
        "bigint": type(value) is int and -(2**63) <= value < 2**63,
        "double": type(value) in (int, float),
        "array<string>": type(value) is list
        and all(item is None or type(item) is str for item in value),
    }
    return (float(value) if kind == "double" else value) if matches_type[kind] else None
