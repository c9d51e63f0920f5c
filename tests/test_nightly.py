"""Tests for the nightly jobs: stored outputs, restart behaviour, and downstream queries and audits."""

from __future__ import annotations

import json
import shutil
from pathlib import Path
from unittest.mock import Mock, patch

import pyarrow.parquet as pq
import pytest
from mostrador.jobs.nightly import count_outputs, nightly_run, run_stages
from mostrador.jobs.upkeep import audit_documents
from mostrador.plans.reports import report_platforms, report_top_games
from mostrador.plans.retail import CLEANED_DIR_SETTING
from mostrador.storage.files import Journal
from tests.support import (
    Stop,
    assert_matches_sql_spec,
    settings,
    stopping_at,
    to_sorted_tuples,
)

REPORT_SPECS = {
    "top_juegos": "report_top_games",
    "categorias": "report_categories",
    "plataformas": "report_platforms",
    "ventas_mensuales": "report_months",
    "top_clientes": "report_top_customers",
    "stock_bajo": "report_low_stock",
    "pago_membresia": "report_payment_by_membership",
    "resumen_ejecutivo": "report_summary",
}


@pytest.fixture(scope="module")
def output_dir(spark, odd_dir, tmp_path_factory) -> str:
    """Return the output directory of a run on edge-case data that was interrupted in the report stage and resumed."""
    run_dir = tmp_path_factory.mktemp("nightly")
    with stopping_at("mostrador.jobs.reporting.store_parquet"):
        nightly_run(spark, odd_dir, str(run_dir))
    assert not (run_dir / "documentos").exists()
    with patch(
        "mostrador.jobs.nightly.run_etl",
        side_effect=AssertionError("a completed stage ran again"),
    ):
        nightly_run(spark, odd_dir, str(run_dir))
    return str(run_dir)


def test_resumed_run_writes_all_outputs(spark, odd_dir, output_dir):
    assert_matches_sql_spec(count_outputs(spark, output_dir), "nightly_run", odd_dir)


def test_email_addresses_appear_only_in_raw_layer(output_dir):
    def read_as_text(path: Path) -> str:
        return (
            str(pq.ParquetFile(path).read().to_pylist())
            if path.suffix == ".parquet"
            else path.read_text()
        )

    files_with_emails = [
        path
        for path in Path(output_dir).rglob("part-*")
        if "@correo.invalid" in read_as_text(path)
    ]

    assert {path.parent for path in files_with_emails} == {
        Path(output_dir, "raw", "clientes.csv")
    }


def test_malformed_stock_files_are_quarantined(spark, output_dir):
    quarantined_df = spark.read.parquet(f"{output_dir}/cuarentena/inventario")

    assert to_sorted_tuples(quarantined_df, "archivo") == [
        ("T5/cortado.xml",),
        ("vacío +1%.xml",),
    ]


@pytest.mark.parametrize("query", [report_platforms, report_top_games])
def test_queries_reuse_stored_datasets(spark, odd_dir, output_dir, query):
    with settings(spark, {CLEANED_DIR_SETTING: output_dir}):
        report_df = query(spark, odd_dir)

    assert {Path(file).name for file in report_df.inputFiles() if odd_dir in file} <= {
        "catalogo_juegos.parquet"
    }
    assert_matches_sql_spec(report_df, query.__name__, odd_dir)


def test_rejects_stored_datasets_from_different_sources(spark, empty_dir, output_dir):
    with settings(spark, {CLEANED_DIR_SETTING: output_dir}), pytest.raises(
        ValueError, match="not made from"
    ):
        report_top_games(spark, empty_dir)


def test_audit_detects_modified_document_when_counts_match(spark, output_dir, tmp_path):
    shutil.copytree(
        output_dir, tmp_path, ignore=shutil.ignore_patterns("*.crc"), dirs_exist_ok=True
    )
    (summary_path,) = (tmp_path / "documentos" / "resumen_ejecutivo").glob("*.json")
    summary_path.write_text(
        json.dumps(json.loads(summary_path.read_text()) | {"juegos_vendidos": 0})
    )

    assert to_sorted_tuples(
        audit_documents(spark, str(tmp_path)).filter("NOT conforme")
    ) == [("resumen_ejecutivo", 1, 1, False)]


def test_audit_detects_missing_null_field_and_extra_field(spark, output_dir, tmp_path):
    shutil.copytree(
        output_dir, tmp_path, ignore=shutil.ignore_patterns("*.crc"), dirs_exist_ok=True
    )
    replacements = {
        "ventas_procesadas": ('"nombre":null,', ""),
        "resumen_ejecutivo": ("{", '{"email":"x",'),
    }
    for collection, replacement in replacements.items():
        for file in (tmp_path / "documentos" / collection).rglob("*.json"):
            file.write_text(file.read_text().replace(*replacement))

    assert to_sorted_tuples(
        audit_documents(spark, str(tmp_path)).filter("NOT conforme"), "coleccion"
    ) == sorted(zip(replacements))


def test_run_restarts_from_first_stage_after_completion_or_input_change(
    spark, tmp_path
):
    stages = {
        "first": Mock(),
        "second": Mock(side_effect=[Stop, Stop, None, None]),
        "third": Mock(),
    }

    def run_and_get_call_counts(inputs):
        run_stages(Journal(spark, str(tmp_path)), inputs, stages)
        return [stage.call_count for stage in stages.values()]

    for inputs in (["monday"], ["tuesday"]):
        with pytest.raises(Stop):
            run_and_get_call_counts(inputs)
    assert run_and_get_call_counts(["tuesday"]) == [2, 3, 1]
    assert run_and_get_call_counts(["tuesday"]) == [3, 4, 2]
