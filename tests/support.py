"""Test helpers for building small source tables, querying them with SQL and comparing results."""

from __future__ import annotations

import io
import json
import math
import shutil
from collections.abc import Callable, Iterable, Iterator, Mapping, Sequence
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager, redirect_stdout
from pathlib import Path
from typing import Any
from unittest.mock import patch

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import DataType

from mostrador.operators.ranges import RANGE_BYTES_SETTING
from mostrador.sources.schemas import SOURCE_SCHEMAS
from mostrador.specs import build_spec_sql

Rows = DataFrame | pa.Table

# Force small tables through the large-data code paths: no broadcast joins, hot-key handling, many partitions and ranges.
LARGE_DATA_CONF = {
    "spark.sql.autoBroadcastJoinThreshold": -1,
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
    RANGE_BYTES_SETTING: 4096,
}


def make_source_df(
    spark: SparkSession, source: str, rows: Sequence[Mapping[str, Any]]
) -> DataFrame:
    """Create a DataFrame with the schema of ``source``; missing fields are null."""
    return spark.createDataFrame(
        pa.Table.from_pylist(list(rows), to_arrow_schema(SOURCE_SCHEMAS[source])),
        SOURCE_SCHEMAS[source],
    )


def table(spark: SparkSession, schema_ddl: str, rows: Iterable[tuple]) -> DataFrame:
    """Tuples as a DataFrame with ``columns`` such as ``"key string, value int"``."""
    schema = DataType.fromDDL(schema_ddl)
    records = [dict(zip(schema.names, row)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(schema)), schema
    )


def write_table(path: Path, source: str, rows: Sequence[Mapping[str, Any]]) -> None:
    """Write one Parquet file with the schema of ``source``; missing fields are null."""
    path.parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(
        pa.Table.from_pylist(list(rows), to_arrow_schema(SOURCE_SCHEMAS[source])), path
    )


def write_sources(data_dir: Path, **sources: Sequence[Mapping[str, Any]]) -> str:
    """Write every source to ``data_dir`` and return its path; omitted sources are empty."""
    for name in SOURCE_SCHEMAS:
        write_table(data_dir / f"{name}.parquet", name, sources.get(name, []))
    return str(data_dir)


class IncrementalSource:
    """A copy of the inputs in ``template_dir`` where ``source`` starts empty and is appended to one file at a time."""

    def __init__(self, data_dir: Path, template_dir: str, source: str) -> None:
        self.data_dir = str(data_dir)
        self._source = source
        self._files = data_dir / f"{source}.parquet"
        self._files.mkdir(parents=True)
        for name in SOURCE_SCHEMAS.keys() - {source}:
            shutil.copyfile(
                f"{template_dir}/{name}.parquet", data_dir / f"{name}.parquet"
            )

    def add(self, rows: Sequence[Mapping[str, Any]]) -> None:
        """Append ``rows`` to the source as a new Parquet file."""
        write_table(
            self._files / f"{len(list(self._files.iterdir()))}.parquet",
            self._source,
            rows,
        )


def read_source_rows(data_dir: str, source: str) -> list[dict[str, Any]]:
    """Read the rows of a source without Spark."""
    return pq.read_table(f"{data_dir}/{source}.parquet").to_pylist()


def run_duckdb_query(data_dir: str, sql: str) -> pa.Table:
    """Run ``sql`` in DuckDB with each source in ``data_dir`` registered as a view."""
    with duckdb.connect() as connection:
        for path in Path(data_dir).glob("*.parquet"):
            if path.stem in SOURCE_SCHEMAS:
                files = f"{path}/*.parquet" if path.is_dir() else path
                connection.execute(
                    f"CREATE VIEW {path.stem} AS SELECT * FROM '{files}'"
                )
        return connection.sql(sql).to_arrow_table()


def read_json_documents(directory: Path | str) -> list[dict[str, Any]]:
    """Recursively read the JSON documents under ``directory`` without Spark."""
    files = sorted(Path(directory).rglob("part-*.json"))
    return [
        json.loads(line) for path in files for line in path.read_bytes().splitlines()
    ]


def get_physical_plan(df: DataFrame) -> str:
    """Return the formatted physical plan as text."""
    with redirect_stdout(io.StringIO()) as stdout:
        df.explain("formatted")
    return stdout.getvalue()


def to_dicts(rows: Rows) -> list[dict[str, Any]]:
    """Return the rows as dictionaries, preserving their order."""
    return _to_arrow(rows).to_pylist()


def to_sorted_tuples(rows: Rows, *columns: str) -> list[tuple]:
    """Return the given columns (all by default) as tuples sorted with :func:`sort_rows`."""
    return sort_rows(
        tuple(row[name] for name in columns or row) for row in to_dicts(rows)
    )


def sort_rows(rows: Iterable[tuple]) -> list[tuple]:
    """Return ``rows`` sorted with nulls first."""
    return sorted(rows, key=_sort_key)


def assert_same_rows(actual: Rows, expected: Rows) -> None:
    """Assert that columns and rows match, ignoring row order and allowing a small floating-point tolerance."""
    actual = _to_arrow(actual)
    expected = _to_arrow(expected)
    assert actual.column_names == expected.column_names, (
        actual.column_names,
        expected.column_names,
    )
    for actual_row, expected_row in zip(
        to_sorted_tuples(actual), to_sorted_tuples(expected)
    ):
        assert _values_match(
            actual_row, expected_row
        ), f"\n found {actual_row}\nwanted {expected_row}"
    assert len(actual) == len(expected), (len(actual), len(expected))


@contextmanager
def settings(spark: SparkSession, values: Mapping[str, Any]) -> Iterator[None]:
    """Temporarily override the Spark session configuration, restoring it on exit."""
    original_conf = {name: spark.conf.get(name, None) for name in values}
    for name, value in values.items():
        spark.conf.set(name, str(value))
    try:
        yield
    finally:
        for name, value in original_conf.items():
            if value is None:
                spark.conf.unset(name)
            else:
                spark.conf.set(name, value)


class Stop(Exception):
    """Raised to simulate a killed job."""


@contextmanager
def stopping_at(target: str) -> Iterator[None]:
    """Patch ``target`` to raise :class:`Stop` and assert that the injected failure aborts the block."""
    with patch(target, side_effect=Stop("stopped on purpose")), pytest.raises(
        Exception, match="stopped on purpose"
    ):
        yield


def together(*actions: Callable[[], Any]) -> list[Any]:
    """Run independent actions concurrently, since one small query leaves most cores idle."""
    with ThreadPoolExecutor(max_workers=8) as pool:
        futures = [pool.submit(action) for action in actions]
    return [future.result() for future in futures]


def assert_matches_sql_spec(actual: Rows, spec_name: str, data_dir: str) -> None:
    """Assert that ``actual`` matches the result of the named SQL spec on the sources in ``data_dir``."""
    assert_same_rows(actual, run_duckdb_query(data_dir, build_spec_sql(spec_name)))


def _to_arrow(rows: Rows) -> pa.Table:
    return rows.toArrow() if isinstance(rows, DataFrame) else rows


def _sort_key(value: Any) -> tuple:
    if value is None:
        return (0,)
    if isinstance(value, (tuple, list, dict)):
        return (
            1,
            [
                _sort_key(item)
                for item in (value.values() if isinstance(value, dict) else value)
            ],
        )
    return (1, float(f"{value:.9e}") if isinstance(value, float) else value)


def _values_match(found: Any, wanted: Any) -> bool:
    if type(found) is not type(wanted):
        return False
    if isinstance(found, dict):
        return _values_match(list(found.items()), list(wanted.items()))
    if isinstance(found, (tuple, list)):
        return len(found) == len(wanted) and all(map(_values_match, found, wanted))
    return (
        math.isclose(found, wanted, rel_tol=1e-12)
        if isinstance(found, float)
        else found == wanted
    )
