"""Small test corpora and helpers. All texts, addresses and keys in this directory are synthetic."""

from __future__ import annotations

import hashlib
import random
import re
import string
from collections.abc import Iterable
from pathlib import Path
from typing import Any

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tests.support import to_dicts, get_physical_plan, table

DOCUMENT_SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"
_SYLLABLES = (
    "ba ce di fo gu ha je ki lo mu na pe qui ro su ta ve wi xo zu ñé ßö".split()
)
_ASCII_LOWERCASE_TABLE = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)
# Names that the operators use for their output and intermediate columns.
_CONFLICTING_COLUMNS = (
    "row page count words hash score label start length id ids root size term features host n_words N_HIT id_hash "
    "host_hash item_ids notices private_spans secret_spans n_removed_lines _salt _record _spread _0 odd.name"
).split()


def generate_text(seed: int, num_words: int, words_per_line: int = 1 << 30) -> str:
    """Generate text from synthetic words. Texts with different seeds share almost no phrases."""
    rng = random.Random(seed)
    words = [
        "".join(rng.choices(_SYLLABLES, k=rng.randint(1, 3))) for _ in range(num_words)
    ]
    return "\n".join(
        " ".join(words[start : start + words_per_line])
        for start in range(0, num_words, words_per_line)
    )


EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n\x0b\x0c ",
    "\n\n",
    "one",
    "ÉCOLE école İstanbul ΟΔΟΣ ſ K no\u00a0break \u2028 \x85 \x1c \x00 😀 漢字 ▁mark",
    "x" * 200_000,
    "7" * 50_000,
    "again " * 30_000,
    generate_text(-1, 40_000, 13),
]


def documents(
    spark: SparkSession, texts: Iterable[str | None], source: str | None = "host"
) -> DataFrame:
    """Create a documents DataFrame from ``texts``, with sequential IDs starting at 0."""
    return table(
        spark,
        DOCUMENT_SCHEMA,
        [(i, text, "xx", source, len(text or "")) for i, text in enumerate(texts)],
    )


def with_edge_cases(docs: DataFrame) -> DataFrame:
    """Add an exact duplicate of document 0, a copy with a null ID, and columns with conflicting names."""
    first_doc = docs.where("doc_id = 0")
    df = docs.union(first_doc).union(
        first_doc.withColumns(dict.fromkeys(["doc_id", "lang", "n_chars"], F.lit(None)))
    )
    return df.withColumns(dict.fromkeys(_CONFLICTING_COLUMNS, F.lit("extra")))


def write_corpus(
    data_dir: Path,
    texts: list[str | None],
    toxicity_labels: dict[int, int],
    benchmark_items: list[str],
) -> str:
    """Write documents, toxicity labels, benchmark items and an empty pages table as Parquet; return the directory."""

    def write(name: str, **columns: tuple[Iterable, pa.DataType]) -> None:
        arrow_table = pa.table(
            {column_name: pa.array(*spec) for column_name, spec in columns.items()}
        )
        pq.write_table(arrow_table, data_dir / f"{name}.parquet")

    null_column = ([None] * len(texts), pa.string())
    lengths = [text and len(text) or None for text in texts]
    id_column = range(len(texts)), pa.int64()
    metadata_columns = {
        "lang": null_column,
        "source": null_column,
        "n_chars": (lengths, pa.int64()),
    }
    write("documents", doc_id=id_column, text=(texts, pa.string()), **metadata_columns)
    write(
        "labels",
        doc_id=(toxicity_labels, pa.int64()),
        toxic=(toxicity_labels.values(), pa.int32()),
    )
    write(
        "benchmark",
        item_id=(range(len(benchmark_items)), pa.int64()),
        text=(benchmark_items, pa.string()),
    )
    write("pages", page_id=([], pa.int64()), url=([], pa.string()))
    return str(data_dir)


def read_texts(data_dir: str, table_name: str = "documents") -> list[str | None]:
    """Read the texts, in ID order, from a table with sequential IDs starting at 0."""
    arrow_table = pq.read_table(f"{data_dir}/{table_name}.parquet")
    return arrow_table.sort_by(arrow_table.column_names[0])["text"].to_pylist()


def collect_sorted_by_id(
    df: DataFrame, id_column: str = "doc_id"
) -> list[dict[str, Any]]:
    """Collect the rows as dicts sorted by ID, with nulls last."""
    return sorted(
        to_dicts(df), key=lambda row: (row[id_column] is None, row[id_column])
    )


def column(df: DataFrame, column_name: str) -> list[Any]:
    """Collect the values of one column, ordered by document ID."""
    return [row[column_name] for row in collect_sorted_by_id(df)]


def lower_words(text: str | None, pattern: str = r"[^\x20\x09-\x0D]+") -> list[str]:
    """Tokenize ``text`` into words, lowercasing only ASCII letters."""
    return re.findall(pattern, (text or "").translate(_ASCII_LOWERCASE_TABLE))


def sha256(text: str) -> str:
    """Return the SHA-256 hex digest of ``text``."""
    return hashlib.sha256(text.encode()).hexdigest()


def assert_no_udfs(df: DataFrame) -> None:
    """Assert that the physical plan contains no UDFs or Python, pandas, Arrow or RDD operators."""
    assert not re.search("Python|Pandas|Arrow|UDF|RDD", get_physical_plan(df))
