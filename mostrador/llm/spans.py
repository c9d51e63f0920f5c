"""Text findings represented as spans of code point offsets with an exclusive end."""

from __future__ import annotations

from collections.abc import Callable, Iterable
from typing import NamedTuple

import pyarrow as pa

SPANS_TYPE = pa.list_(
    pa.struct({"kind": pa.string(), "start": pa.int32(), "end": pa.int32()})
)


class Span(NamedTuple):
    kind: str
    start: int
    end: int


def drop_nested_spans(spans: Iterable[Span]) -> list[Span]:
    """Return the spans not contained in another, sorted by start offset. For identical ranges, keep the first."""
    outer_spans: list[Span] = []
    for span in sorted(spans, key=lambda span: (span.start, -span.end)):
        if not outer_spans or span.end > outer_spans[-1].end:
            outer_spans.append(span)
    return outer_spans


def replace_spans(
    text: str, spans: Iterable[Span], get_replacement: Callable[[Span], str]
) -> str:
    """Replace each span in ``text``. Overlapping spans are merged and use the first span's replacement."""
    parts, prev_end = [], 0
    for span in drop_nested_spans(spans):
        if span.start >= prev_end:
            parts += [text[prev_end : span.start], get_replacement(span)]
        prev_end = span.end
    return "".join([*parts, text[prev_end:]])
