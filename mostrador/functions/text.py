"""Text normalization for matching and searching."""

from __future__ import annotations

import sys
import unicodedata
from functools import cache

from pyspark.sql import Column
from pyspark.sql import functions as F

from mostrador.functions.parsing import empty_to_null


def match_form(text: Column) -> Column:
    """Trim and lowercase ``text``, returning null if the result is empty."""
    return F.lower(empty_to_null(F.trim(text)))


def extract_search_terms(text: Column) -> Column:
    """Return the distinct alphanumeric tokens in ``text``, lowercased and with accents stripped."""
    normalized = F.regexp_replace(
        F.translate(F.lower(text), *_build_accent_map()), r"\p{M}+", ""
    )
    return F.array_distinct(
        F.regexp_extract_all(normalized, F.lit(r"[\p{L}\p{N}]+"), 0)
    )


@cache
def _build_accent_map() -> tuple[str, str]:
    """Return all characters that decompose into one base character plus combining marks, and their matching bases.

    Spark has no Unicode normalization function; this mapping lets ``translate`` strip accents inside the JVM.
    """
    accent_map = {}
    for character in filter(
        unicodedata.decomposition, map(chr, range(sys.maxunicode + 1))
    ):
        decomposed = unicodedata.normalize("NFD", character)
        base = "".join(
            part
            for part in decomposed
            if not unicodedata.category(part).startswith("M")
        )
        if len(base) == 1 and base != character:
            accent_map[character] = base
    return "".join(accent_map), "".join(accent_map.values())
