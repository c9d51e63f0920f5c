"""Strict parsing of raw strings: malformed input becomes null and never raises an error."""

from __future__ import annotations

import string

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import DataType

# The calendar has no year zero, although Spark's cast accepts one.
ISO_DATE_PATTERN = r"(?!0000)\d{4}-\d\d-\d\d"


def cast_if_matches(text: Column, pattern: str, data_type: DataType | str) -> Column:
    """Cast ``text`` to ``data_type`` if it fully matches ``pattern`` and fits the type; otherwise return null."""
    return F.when(text.rlike(rf"\A(?:{pattern})\z"), text.try_cast(data_type))


def parse_iso_date(text: Column) -> Column:
    """Parse ``text`` as a date; null unless it is a valid date in exactly ``yyyy-MM-dd`` format.

    This runs on every sales row, so it avoids a regex. Spark's cast validates the digits and the date, and three
    checks reject the other forms it accepts: padding, a sign, year zero, short fields and a trailing time.
    """
    has_separators = (F.substring(text, 5, 1) == "-") & (F.substring(text, 8, 1) == "-")
    has_valid_ending = F.substring(text, 10, 2).isin(*string.digits)
    return F.when(
        (text >= "0001") & has_separators & has_valid_ending, text.try_cast("date")
    )


def empty_to_null(text: Column) -> Column:
    """Replace empty strings with null."""
    return F.when(text != "", text)


def evaluate_once(value: Column) -> Column:
    """Wrap ``value`` in a generator so that it is evaluated once per row.

    Spark inlines a regular column's expression into each filter that uses it, which would parse a document
    several times. Generator output is never inlined.
    """
    return F.explode(F.array(value))
