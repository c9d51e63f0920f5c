"""Executor-side text processing: size-bounded slices of Arrow batches and vectorized word tokenization."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_type

from mostrador.llm.columns import text_or_empty

SLICE_BYTES = 2 << 20
BATCH_BYTES_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"
WHITESPACE = b"\x20\x09\x0a\x0b\x0c\x0d"
ASCII_PUNCTUATION = bytes(byte for byte in range(128) if not chr(byte).isalnum())
_SEPARATOR_BYTE = 0xFF  # This byte never occurs in valid UTF-8.


def valid_utf8_text() -> Column:
    """Return the ``text`` column in a form Python can decode: null becomes empty and invalid UTF-8 becomes U+FFFD."""
    return F.make_valid_utf8(text_or_empty()).alias("text")


def configure_arrow_batch_size(spark: SparkSession) -> None:
    """Limit Arrow batches to ``SLICE_BYTES`` unless already configured, since their buffers are allocated off-heap."""
    if spark.conf.get(BATCH_BYTES_SETTING, None) is None:
        spark.conf.set(BATCH_BYTES_SETTING, str(SLICE_BYTES))


def release_memory() -> None:
    """Release unused pool memory. Python workers are reused and would otherwise accumulate each job's peak usage."""
    pa.default_memory_pool().release_unused()
    pa.system_memory_pool().release_unused()


def iter_slices(
    batches: Iterable[pa.Array], slice_bytes: int = SLICE_BYTES
) -> Iterator[pa.Array]:
    """Yield slices of ``batches`` in order, each at most ``slice_bytes`` bytes plus one value. No value is split."""
    for batch in batches:
        lengths = pc.binary_length(batch).to_numpy()
        starts = run_starts((np.cumsum(lengths) - lengths) // slice_bytes)
        for start, end in pairwise([*starts, len(batch)]):
            yield batch[start:end]
    release_memory()


def apply_text_udf(
    function: Callable[[pa.Array], pa.Array], return_type: pa.DataType
) -> Column:
    """Apply ``function`` to size-bounded slices of the ``text`` column as an Arrow UDF."""

    def compute_slices(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        return map(function, iter_slices(batches))

    return F.arrow_udf(compute_slices, from_arrow_type(return_type))(valid_utf8_text())


def run_starts(values: np.ndarray) -> np.ndarray:
    """Return the start index of each run of equal values."""
    is_run_start = np.ones(len(values), bool)
    is_run_start[1:] = values[1:] != values[:-1]
    return np.flatnonzero(is_run_start)


def sorted_distinct(values: np.ndarray) -> np.ndarray:
    """Return the distinct values in ascending order."""
    sorted_values = np.sort(values)
    return sorted_values[run_starts(sorted_values)]


def lengths_to_offsets(lengths: np.ndarray | list[int]) -> np.ndarray:
    """Convert segment lengths to start offsets, followed by the end offset of the last segment."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def offsets_to_parent_indices(offsets: np.ndarray) -> np.ndarray:
    """Return the index of the segment that each element belongs to."""
    return np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))


def to_list_array(offsets: np.ndarray, values: np.ndarray | pa.Array) -> pa.ListArray:
    """Build an Arrow list array from ``offsets`` and flat ``values``."""
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), values)


def from_list_array(lists: pa.Array | pa.ChunkedArray) -> tuple[np.ndarray, np.ndarray]:
    """Return the offsets and flattened values of a list array. Null lists are treated as empty."""
    return (
        lengths_to_offsets(pc.list_value_length(lists).fill_null(0).to_numpy()),
        pc.list_flatten(lists).to_numpy(),
    )


def to_binary_array(offsets: np.ndarray, data: bytes | np.ndarray) -> pa.Array:
    """Build an Arrow binary array from ``offsets`` and a ``data`` buffer."""
    buffers = [None, pa.py_buffer(offsets.astype(np.int32)), pa.py_buffer(data)]
    return pa.Array.from_buffers(pa.binary(), len(offsets) - 1, buffers)


def from_binary_array(values: pa.Array) -> tuple[np.ndarray, bytes]:
    """Return the offsets and bytes of a string or binary array, which must not contain nulls."""
    concatenated = pc.binary_join(
        to_list_array(np.array([0, len(values)]), values.cast(pa.binary())), b""
    )
    return (
        lengths_to_offsets(pc.binary_length(values).to_numpy()),
        concatenated[0].as_py(),
    )


def hash_strings(values: pa.Array) -> np.ndarray:
    """Return a 64-bit hash of each string."""
    return np.fromiter(
        map(xxhash.xxh3_64_intdigest, values.cast(pa.binary()).to_numpy(False)),
        np.uint64,
        len(values),
    )


def mix64(values: np.ndarray) -> np.ndarray:
    """Mix 64-bit values with the bijective SplitMix64 finalizer."""
    values = (values ^ (values >> 30)) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> 27)) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> 31)


@dataclass(frozen=True)
class TokenizedTexts:
    """Dictionary-encoded words of a batch. The words of text ``i`` are ``distinct[codes[offsets[i]:offsets[i + 1]]]``."""

    distinct: pa.StringArray
    codes: np.ndarray
    offsets: np.ndarray


def split_words(texts: pa.Array, separators: bytes = WHITESPACE) -> TokenizedTexts:
    """Split ``texts`` into words on the ASCII ``separators``, lowercasing A-Z only."""
    text_offsets, data = from_binary_array(texts)
    data = data.translate(
        bytes(
            _SEPARATOR_BYTE if byte in separators else byte for byte in range(256)
        ).lower()
    )
    is_word_byte = np.frombuffer(data, np.uint8) != _SEPARATOR_BYTE
    continues_word = np.zeros(len(data) + 1, bool)
    continues_word[1:-1] = is_word_byte[1:] & is_word_byte[:-1]
    continues_word[text_offsets] = False
    word_starts = np.flatnonzero(is_word_byte & ~continues_word[:-1])
    word_ends = np.flatnonzero(is_word_byte & ~continues_word[1:])
    words = to_binary_array(
        lengths_to_offsets(word_ends - word_starts + 1),
        data.translate(None, bytes([_SEPARATOR_BYTE])),
    ).dictionary_encode()
    return TokenizedTexts(
        words.dictionary.view(pa.string()),
        words.indices.to_numpy(),
        np.searchsorted(word_starts, text_offsets),
    )
