"""Edge-case source rows and manually calculated expected results for each query."""

from __future__ import annotations

from datetime import date, datetime
from typing import Any, NamedTuple

from tests.rows import (
    Row,
    log,
    make_sale,
)

DAY = date(2024, 3, 5)


class Case(NamedTuple):
    sources: dict[str, list[Row]]
    expected: list[tuple]


def make_case(*expected: tuple, **sources: list[Row]) -> Case:
    return Case(sources, list(expected))


def sales(*overrides: dict[str, Any]) -> list[Row]:
    """Build sales rows with IDs V1, V2, etc., applying each set of overrides to the defaults."""
    return [make_sale(f"V{i}", **values) for i, values in enumerate(overrides, 1)]


def events(*lines: str) -> list[Row]:
    """Build log rows dated ``DAY`` from lines formatted as ``HH:MM ACTOR EVENT detail``."""
    return log(
        *(
            f"[{DAY} {line[:5]}:00] INFO {line[6:]}" if line[2] == ":" else line
            for line in lines
        )
    )


def at(time: str) -> datetime:
    return datetime.fromisoformat(f"{DAY} {time}")


def received_at(day: int) -> datetime:
    return datetime(2025, 2, day, 8)
