"""Statistical tests of the null hypothesis that a string was drawn uniformly at random from its encoding's alphabet."""

from __future__ import annotations

import math
from dataclasses import dataclass
from string import ascii_lowercase, ascii_uppercase, digits

import numpy as np

_MIN_P_VALUE = 1e-300


@dataclass(frozen=True)
class Encoding:
    """An encoding's alphabet, split into character classes that natural text rarely mixes."""

    name: str
    classes: tuple[str, ...]

    @property
    def alphabet(self) -> str:
        return "".join(self.classes)


# Ordered by alphabet size, smallest first.
ENCODINGS = (
    Encoding("hex", (digits, "abcdef")),
    Encoding("hex", (digits, "ABCDEF")),
    Encoding("base32", ("234567", ascii_uppercase)),
    Encoding("base36", (digits, ascii_lowercase)),
    Encoding("base36", (digits, ascii_uppercase)),
    Encoding("base62", (digits, ascii_uppercase, ascii_lowercase)),
    Encoding("base64", (digits + "+/", ascii_uppercase, ascii_lowercase)),
    Encoding("base64url", (digits + "-_", ascii_uppercase, ascii_lowercase)),
)


def infer_encoding(token: str) -> Encoding | None:
    """Return the smallest encoding that covers ``token``, if any. Numbers and single-case words return ``None``."""
    chars = set(token)
    if (
        sum(
            not chars.isdisjoint(char_class)
            for char_class in (digits, ascii_uppercase, ascii_lowercase)
        )
        < 2
    ):
        return None
    return next(
        (encoding for encoding in ENCODINGS if chars.issubset(encoding.alphabet)), None
    )


def randomness_p_value(token: str, encoding: Encoding) -> float:
    """Combine the p-values of all tests using Fisher's method.

    The result is roughly uniform for random strings and near zero for natural language.
    """
    alphabet = encoding.alphabet.encode()
    symbols = np.frombuffer(
        token.encode().translate(
            bytes.maketrans(alphabet, bytes(range(len(alphabet))))
        ),
        np.uint8,
    )
    class_sizes = np.array([len(char_class) for char_class in encoding.classes])
    classes = np.repeat(np.arange(len(class_sizes)), class_sizes)[symbols]
    p_values = (
        uniformity_test(symbols, np.full(len(alphabet), 1 / len(alphabet))),
        uniformity_test(classes, class_sizes / len(alphabet)),
        runs_test(classes, class_sizes / len(alphabet)),
        serial_correlation_test(symbols),
    )
    return chi_squared_tail(
        -2 * sum(math.log(max(p, _MIN_P_VALUE)) for p in p_values), 2 * len(p_values)
    )


def uniformity_test(values: np.ndarray, probabilities: np.ndarray) -> float:
    """Return the p-value of Pearson's chi-squared goodness-of-fit test against ``probabilities``."""
    expected = probabilities * len(values)
    statistic = np.sum(
        (np.bincount(values, minlength=len(probabilities)) - expected) ** 2 / expected
    )
    return chi_squared_tail(statistic, len(probabilities) - 1)


def runs_test(values: np.ndarray, probabilities: np.ndarray) -> float:
    """Return the p-value for the number of runs of equal values, assuming independent draws from ``probabilities``."""
    n_pairs = len(values) - 1
    p_pair = np.sum(probabilities**2)
    p_triple = np.sum(probabilities**3)
    variance = n_pairs * p_pair * (1 - p_pair) + 2 * (n_pairs - 1) * (
        p_triple - p_pair**2
    )
    return _two_sided_p_value(
        (np.count_nonzero(values[1:] == values[:-1]) - n_pairs * p_pair)
        / math.sqrt(variance)
    )


def serial_correlation_test(values: np.ndarray) -> float:
    """Return the p-value of Knuth's serial correlation test on consecutive values."""
    n, centered = len(values), values - values.mean()
    if not centered.any():
        return 0.0
    correlation = centered @ np.roll(centered, 1) / (centered @ centered)
    return _two_sided_p_value(
        (correlation * (n - 1) + 1) / math.sqrt(n * (n - 3) / (n + 1))
    )


def chi_squared_tail(statistic: float, dof: int) -> float:
    """Return the chi-squared upper-tail probability, using the Wilson-Hilferty approximation."""
    variance = 2 / (9 * dof)
    return (
        math.erfc(
            ((statistic / dof) ** (1 / 3) - 1 + variance) / math.sqrt(2 * variance)
        )
        / 2
    )


def _two_sided_p_value(z: float) -> float:
    return math.erfc(abs(z) / math.sqrt(2))
