"""Test that sinks round-trip their data and that interrupted writes never expose partial changes."""

from __future__ import annotations

from datetime import date
from decimal import Decimal
from unittest.mock import Mock

import pytest
from pyspark.sql import functions as F

from mostrador.storage.datasets import require_completed_write, store_csv
from mostrador.storage.documents import publish
from mostrador.storage.files import Journal
from mostrador.storage.scratch import WORK_DIR_ENV_VAR, materialize, get_checkpoint_dir
from tests.support import assert_same_rows, settings, read_json_documents, table

SCHEMA = "part int, value string"


def test_documents_preserve_nulls_and_text_and_use_json_primitives(spark, tmp_path):
    schema = "text string, price decimal(18,2), units int, day date"
    df = table(
        spark,
        schema,
        [(' "ñ"\n', Decimal("9.90"), 2, date(2024, 1, 2)), ("", None, None, None)],
    )

    assert publish(df, str(tmp_path / "documents")).written == 2
    assert read_json_documents(tmp_path) == [
        {"text": ' "ñ"\n', "price": 9.9, "units": 2, "day": "2024-01-02"},
        {"text": "", "price": None, "units": None, "day": None},
    ]


def test_empty_result_overwrites_existing_collection(spark, tmp_path):
    df = table(spark, SCHEMA, [(1, "a")])
    path = str(tmp_path / "documents")
    publish(df, path, F.col("part"))

    with settings(spark, {"spark.sql.sources.partitionOverwriteMode": "dynamic"}):
        documents_df, written_count = publish(
            df.filter("part > 1"), path, F.col("part")
        )

    assert (documents_df.columns, documents_df.count(), written_count) == (
        ["part", "value"],
        0,
        0,
    )


def test_csv_distinguishes_empty_string_from_null_and_preserves_quotes(spark, tmp_path):
    df = table(
        spark,
        SCHEMA,
        enumerate(["", None, ' a,"b" ', "dos\nlíneas", "a\r\nb", "c\r", "\\", "#c"]),
    )

    assert_same_rows(store_csv(df, str(tmp_path / "csv")), df)


def test_incomplete_dataset_is_rejected(spark, tmp_path):
    with pytest.raises(FileNotFoundError, match="incomplete"):
        require_completed_write(spark, str(tmp_path))


def test_materialize_writes_to_checkpoint_dir(spark):
    (path,) = materialize(spark.range(0, 3, numPartitions=1)).inputFiles()

    assert spark.conf.get("spark.checkpoint.dir") in path


def test_checkpoint_dir_falls_back_to_env_var_only_in_local_mode(monkeypatch):
    def make_mock_session(master):
        return Mock(
            conf={},
            sparkContext=Mock(master=master, **{"getCheckpointDir.return_value": None}),
        )

    monkeypatch.setenv(WORK_DIR_ENV_VAR, "/work/here/")
    assert get_checkpoint_dir(make_mock_session("local[2]")) == "/work/here"
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_checkpoint_dir(make_mock_session("yarn"))

    monkeypatch.delenv(WORK_DIR_ENV_VAR)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_checkpoint_dir(make_mock_session("local[2]"))


def test_journal_rejects_conflicting_concurrent_append(spark, tmp_path):
    first_writer = Journal(spark, str(tmp_path))
    second_writer = Journal(spark, str(tmp_path))
    first_writer.append({"by": "first"})

    with pytest.raises(RuntimeError, match="another run"):
        second_writer.append({"by": "second"})
    assert Journal(spark, str(tmp_path)).latest == {"by": "first"}
