"""Regex-based PII detection. Every search runs in time linear in the text length."""

from __future__ import annotations

import re

from mostrador.llm.spans import Span


def _extract_digits(text: str) -> str:
    return re.sub("[^0-9]+", "", text)


def _is_ip_address(found: re.Match) -> bool:
    return all(
        len(octet.lstrip("0")) <= 3 and int(octet[-3:]) <= 255
        for octet in found[0].split(".")
    )


def _is_card_number(found: re.Match) -> bool:
    digits = _extract_digits(found[0])
    luhn_digits = (
        sum(divmod(int(digit) * (1 + i % 2), 10))
        for i, digit in enumerate(reversed(digits))
    )
    return 13 <= len(digits) <= 19 and sum(luhn_digits) % 10 == 0


# Maps each PII type to its regex and match validator. If an email or IP address does not match at the start of a run
# of characters, it cannot match mid-run either, so the first two patterns never rescan the run.
PII_PATTERNS = {
    "email": (
        r"[A-Za-z0-9._%+-]+(@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+)?",
        lambda found: found[1],
    ),
    "ip": (r"(?<![0-9])[0-9]+(?:\.[0-9]+){3}", _is_ip_address),
    "card": (r"[0-9]+(?:[\x20-][0-9]+)*", _is_card_number),
    "phone": (
        r"\+[0-9][\x20().0-9-]+[0-9]",
        lambda found: 9 <= len(_extract_digits(found[0])) <= 15,
    ),
}


def personal_spans(text: str) -> list[Span]:
    """Return the spans of validated PII matches, ordered by type as in :data:`PII_PATTERNS`, then by start offset."""
    has_digit = re.search("[0-9]", text) is not None
    return [
        Span(kind, *found.span())
        for kind, (pattern, is_valid) in PII_PATTERNS.items()
        if ("@" in text if kind == "email" else has_digit)
        for found in re.finditer(pattern, text)
        if is_valid(found)
    ]
