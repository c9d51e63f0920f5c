"""Deliveries produce the same tables regardless of order, batching, reprocessing or restarts."""

from __future__ import annotations

import random

import pytest

from mostrador.jobs import ingest
from mostrador.jobs.upkeep import unused_folders
from tests.odd_rows import EDGE_CASE_SOURCES
from tests.rows import make_delivery, make_json_delivery
from tests.support import (
    to_dicts,
    to_sorted_tuples,
    write_sources,
)


def test_catalog_validation_writes_valid_and_rejected_records_separately(
    spark, odd_dir, tmp_path
):
    ingest.catalog_validation(spark, odd_dir, str(tmp_path))

    assert to_sorted_tuples(
        spark.read.parquet(f"{tmp_path}/procesado/catalogo_valido"), "juego_id"
    ) == [("J1",), ("J8",)]
    rejected = to_sorted_tuples(
        spark.read.parquet(f"{tmp_path}/cuarentena/catalogo_rechazado"),
        "juego_id",
        "motivos",
    )
    assert rejected[-2:] == [
        ("J2", ["tipo:titulo", "tipo:pegi"]),
        ("J7", ["tipo:plataformas", "tipo:pegi"]),
    ]


def test_schema_inference_adds_new_fields_without_data_loss(spark, tmp_path):
    # The email address is synthetic test data.
    lines = [
        f"C{i},{i}.5,2025-01-0{i},00{i},true,x@correo.invalid" for i in range(1, 6)
    ]
    deliveries = [
        make_delivery(
            1,
            "clientes",
            "cliente_id,saldo,alta,codigo,activo,email",
            *lines,
            "C6,mucho,,,,",
        ),
        make_json_delivery(
            2,
            "catalogo_juegos",
            {"dlc": {"precio": 4}},
            {"dlc": {"idiomas": ["es"]}, "a.b": 1, "DLC": 2},
        ),
    ]

    report_df = ingest.ingest_inferred_schema(
        spark, write_sources(tmp_path / "in", entregas=deliveries), str(tmp_path)
    )

    assert to_sorted_tuples(
        report_df, "columna", "tipo", "declarada", "con_valor", "rescatados"
    ) == [
        ("a.b", "bigint", False, 1, 0),
        ("activo", "boolean", False, 5, 0),
        ("alta", "date", False, 5, 0),
        ("cliente_id", "string", True, 6, 0),
        ("codigo", "string", False, 5, 0),
        ("dlc", "struct<idiomas:array<string>,precio:bigint>", False, 2, 0),
        ("saldo", "decimal(2,1)", False, 5, 1),
    ]
    customers_df = spark.read.parquet(f"{tmp_path}/procesado/inferido_clientes")
    games_df = spark.read.parquet(f"{tmp_path}/procesado/inferido_catalogo_juegos")
    assert to_sorted_tuples(customers_df, "rescatado")[-1] == ([("saldo", "mucho")],)
    assert to_sorted_tuples(games_df, "posicion", "dlc", "rescatado") == [
        (1, {"idiomas": None, "precio": 4}, []),
        (2, {"idiomas": ["es"], "precio": None}, [("DLC", "2")]),
    ]


def test_schema_inference_keeps_all_columns_of_wide_delivery_including_null_columns(
    spark, tmp_path
):
    fields = {f"campo{i:03}": i if i % 3 else None for i in range(600)}
    data_dir = write_sources(
        tmp_path, entregas=[make_json_delivery(1, "resenas", fields)]
    )

    report_rows = to_sorted_tuples(
        ingest.ingest_inferred_schema(spark, data_dir), "columna", "tipo", "con_valor"
    )

    assert report_rows == [
        (name, "bigint", 1) if value else (name, "string", 0)
        for name, value in fields.items()
    ]


def test_schema_inference_redacts_email_addresses(spark, tmp_path):
    # The email address is synthetic test data.
    email = "ana@correo.invalid"
    nested_record = {
        "autor": {"EMAIL": email, "alias": "ana"},
        "Email": email,
        "nota": f'dice "{email}" y\n{email}',
        "cc": [email],
    }
    lines = f"cliente_id,eMail,{email}", f"{email},{email},x"
    deliveries = [
        make_json_delivery(1, "resenas", nested_record),
        make_delivery(2, "clientes", *lines),
    ]

    ingest.ingest_inferred_schema(
        spark, write_sources(tmp_path / "in", entregas=deliveries), str(tmp_path)
    )

    (review,) = to_dicts(spark.read.parquet(f"{tmp_path}/procesado/inferido_resenas"))
    (customer,) = to_dicts(
        spark.read.parquet(f"{tmp_path}/procesado/inferido_clientes")
    )
    assert (review["autor"], review["cc"], review["nota"]) == (
        {"alias": "ana"},
        ["[email]"],
        'dice "[email]" [email]',
    )
    assert "correo" not in str([review, customer]) and not {"Email", "eMail"} & {
        *review,
        *customer,
    }


@pytest.mark.parametrize(
    "files", [EDGE_CASE_SOURCES["entregas"], []], ids=["odd", "empty"]
)
def test_inferred_and_declared_schemas_yield_same_row_counts(spark, tmp_path, files):
    data_dir = write_sources(tmp_path, entregas=files)

    row_counts = {
        row["fuente"]: row["filas"]
        for row in to_dicts(ingest.ingest_inferred_schema(spark, data_dir))
    }

    assert (
        row_counts.get("ventas", 0) == ingest.ingest_sales_csv(spark, data_dir).count()
    )
    assert (
        row_counts.get("resenas", 0)
        == ingest.ingest_reviews_json(spark, data_dir).count()
    )
