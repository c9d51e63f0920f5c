"""Test reading sources from CSV, JSON, text and XML files. The malformed files are synthetic."""

from __future__ import annotations

import json
import tarfile
from datetime import date
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from mostrador.jobs.admission import admission_report, check_raw_files
from mostrador.jobs.nightly import nightly_run
from mostrador.plans.quality import source_format_problems
from mostrador.sources.archives import ARCHIVES_DIR, read_archives, write_archives
from mostrador.sources.raw_files import RAW_FORMATS, get_raw_name, write_raw
from mostrador.sources.tables import open_source, read_source
from tests.odd_rows import EDGE_CASE_SOURCES, STOCK
from tests.rows import SALES_HEADER, log, make_sale
from tests.support import (
    assert_same_rows,
    make_source_df,
    settings,
    read_json_documents,
    to_sorted_tuples,
)

SMALL_SPLITS_CONF = {
    "spark.sql.files.maxPartitionBytes": 500,
    "spark.sql.files.openCostInBytes": 1,
}
MALFORMED_FILES = {
    "ventas.csv/a.csv": "\n".join(
        [
            SALES_HEADER,
            "V1,2024-01-01,C1,J1,Orbe5,19.90,2,E,A",
            "",
            "V3,2024-01-01,C1,J1,Orbe5,19,90,1,E,A",
            'V4,2024-01-01,C1,J1,Orbe5," 9,90",1,E,A',
            "V5,2024-01-01,C1,J1,Orbe5,,1,E,A",
            'V6,2024-01-01,C1,J1,Orbe5,5.00,1,E,"A',
            "V7,2024-01-01,C1,J1,Orbe5,5.00,uno,E,A",
            "V8,31/01/2024,C1,J1,Orbe5,5.00,1,E,A",
        ]
    ),
    "ventas.csv/b.csv": "\ufeffprecio,canal,venta_id,cantidad,fecha\r\n1.50,web,V2,2,2024-01-02\r\n",
    "ventas.csv/renamed.csv": SALES_HEADER.replace("precio", "importe")
    + "\nV9,2024-01-01,C1,J1,Orbe5,7.00,1,E,A",
    "ventas.csv/zero bytes.csv": "",
    "clientes.csv/a.csv": "cliente_id,email,fecha_registro\nC1,a@correo.invalid,2023-02-30\nC2,b@correo.invalid,,x",
    "clientes.csv/no header.csv": "C3,c@correo.invalid",
    "catalogo_juegos.json": '[{"juego_id": "J1", "titulo": "Dos\\nlíneas", "categoria": null, "precio_base": -1}, {}]',
    "resenas.json/a.json": '[{"juego_id": "J1", "puntuacion": 4, "fecha": "ayer"}, {"puntuacion": "cinco"}]',
    "resenas.json/cut.json": '[{"resena_id": "R1"}, {"resena_id": "R',
    "resenas.json/none.json": "[]",
    "logs_tienda.txt": "sin hora\n",
    "inventario.xml": "<inventario>",
}


def write_files(directory, files):
    for name, text in files.items():
        (directory / name).parent.mkdir(parents=True, exist_ok=True)
        (directory / name).write_bytes(text.encode())
    return str(directory)


@pytest.fixture(scope="module")
def faulty_dir(tmp_path_factory):
    return write_files(tmp_path_factory.mktemp("faulty"), MALFORMED_FILES)


def round_trip_source(spark, directory, source, rows):
    write_raw(
        make_source_df(spark, source, rows),
        str(directory / get_raw_name(source)),
        source,
    )
    return read_source(spark, str(directory), source)


@pytest.mark.parametrize(
    "source", [source for source in RAW_FORMATS if source != "inventario"]
)
@pytest.mark.parametrize("rows", [EDGE_CASE_SOURCES, {}], ids=["odd", "empty"])
def test_raw_files_round_trip_unchanged(spark, tmp_path, source, rows):
    assert_same_rows(
        round_trip_source(spark, tmp_path, source, rows.get(source, [])),
        make_source_df(spark, source, rows.get(source, [])),
    )


def test_log_round_trip_preserves_carriage_returns(spark, tmp_path):
    assert to_sorted_tuples(
        round_trip_source(spark, tmp_path, "logs_tienda", log("LOGIN\r", "\r"))
    ) == [(1, "LOGIN\r"), (2, "\r")]


@pytest.mark.parametrize(
    "files", [[*STOCK, STOCK[0] | {"archivo": "a/" * 300}], []], ids=["odd", "empty"]
)
def test_stock_round_trip_preserves_name_and_content_with_trailing_newline(
    spark, tmp_path, files
):
    expected = sorted(
        (file["archivo"], file["contenido"].removesuffix("\n") + "\n") for file in files
    )

    assert (
        to_sorted_tuples(round_trip_source(spark, tmp_path, "inventario", files))
        == expected
    )


def test_files_added_to_landed_table_are_validated(spark, tmp_path):
    round_trip_source(
        spark, tmp_path, "ventas", [make_sale("V1", vendedor="dos\nlíneas")]
    )
    write_files(
        tmp_path, {"ventas.csv/late.csv": 'venta_id,precio\n"V,2",9.90\nV3,9,90'}
    )

    sales_df = read_source(spark, str(tmp_path), "ventas")

    assert to_sorted_tuples(sales_df, "venta_id", "precio") == [
        ("V,2", Decimal("9.90")),
        ("V1", Decimal("10.00")),
    ]


def test_schema_is_validated_per_file(spark, faulty_dir):
    results = {
        row[:2]: row[2:] for row in to_sorted_tuples(check_raw_files(spark, faulty_dir))
    }

    assert {file: status for file, (status, _, _) in results.items()} == {
        ("ventas", "a.csv"): "conforme",
        ("ventas", "b.csv"): "cambiado",
        ("ventas", "renamed.csv"): "rechazado",
        ("ventas", "zero bytes.csv"): "ilegible",
        ("clientes", "a.csv"): "cambiado",
        ("clientes", "no header.csv"): "rechazado",
        ("catalogo_juegos", "catalogo_juegos.json"): "cambiado",
        ("resenas", "a.json"): "cambiado",
        ("resenas", "cut.json"): "ilegible",
        ("resenas", "none.json"): "vacio",
    }
    assert results["ventas", "renamed.csv"][1:] == (["importe"], ["precio"])
    assert results["ventas", "b.csv"][1] == ["canal"] and results[
        "clientes", "no header.csv"
    ][1] == ["C3"]
    assert (
        results["resenas", "none.json"][1:]
        == results["resenas", "cut.json"][1:]
        == ([], [])
    )


def test_nightly_run_loads_valid_records_quarantines_invalid_and_fails_if_source_is_rejected(
    spark, faulty_dir, tmp_path
):
    output_dir = str(tmp_path / "out")

    nightly_run(spark, faulty_dir, output_dir)

    quarantine_df = spark.read.parquet(f"{output_dir}/cuarentena/archivos_nocturnos")
    assert to_sorted_tuples(
        quarantine_df, "fuente", "archivo", "posicion", "motivo"
    ) == [
        ("clientes", "a.csv", 3, "numero_campos"),
        ("clientes", "no header.csv", None, "archivo"),
        ("resenas", "a.json", 2, "tipo"),
        ("resenas", "cut.json", None, "archivo"),
        ("ventas", "a.csv", 4, "numero_campos"),
        ("ventas", "a.csv", 5, "coma_decimal"),
        ("ventas", "a.csv", 7, "comillas"),
        ("ventas", "a.csv", 8, "tipo"),
        ("ventas", "renamed.csv", None, "archivo"),
        ("ventas", "zero bytes.csv", None, "archivo"),
    ]
    assert "@" not in str(to_sorted_tuples(quarantine_df))
    report = {
        row[:2]: row[2:]
        for row in to_sorted_tuples(admission_report(spark, output_dir))
    }
    assert [report["ventas", name] for name in ("aceptado", "archivo", "cargado")] == [
        (4, None),
        (2, None),
        (3, 47.8),
    ]

    non_sales_files = {
        name: text
        for name, text in MALFORMED_FILES.items()
        if not name.startswith("ventas")
    }
    with pytest.raises(ValueError, match="every raw file of ventas was refused"):
        nightly_run(
            spark,
            write_files(
                tmp_path / "in",
                non_sales_files | {"ventas.csv": "venta_id,importe\nV1,1"},
            ),
            output_dir,
        )
    (manifest,) = read_json_documents(f"{output_dir}/documentos/metadata_ejecucion")
    assert manifest["estado"] == "EN_CURSO"


def test_format_problems_are_classified_for_all_six_sources(spark, faulty_dir):
    assert to_sorted_tuples(source_format_problems(spark, faulty_dir)) == [
        ("catalogo_juegos", "precio_no_positivo", 1),
        ("catalogo_juegos", "precio_nulo", 1),
        ("catalogo_juegos", "texto_multilinea", 1),
        ("clientes", "archivo", 1),
        ("clientes", "fecha_imposible", 1),
        ("clientes", "numero_campos", 1),
        ("inventario", "xml_mal_formado", 1),
        ("logs_tienda", "sin_hora", 1),
        ("resenas", "archivo", 1),
        ("resenas", "fecha_ilegible", 1),
        ("resenas", "tipo", 1),
        ("ventas", "archivo", 2),
        ("ventas", "coma_decimal", 1),
        ("ventas", "comillas", 1),
        ("ventas", "fecha_regional", 1),
        ("ventas", "numero_campos", 1),
        ("ventas", "precio_nulo", 1),
        ("ventas", "tipo", 1),
    ]


def test_large_csv_is_split_across_tasks_and_preserves_line_numbers(
    spark, as_if_large, tmp_path
):
    lines = [
        f"V{line_num},{'caro' if line_num % 150 == 0 else 1}"
        for line_num in range(2, 400)
    ]
    write_files(tmp_path, {"ventas.csv": "\n".join(["venta_id,precio", *lines])})

    with settings(spark, SMALL_SPLITS_CONF):
        validated = open_source(spark, str(tmp_path), "ventas").parsed_once().screened

    assert validated.rows.select("split").distinct().count() > 4
    assert to_sorted_tuples(validated.rejections(), "posicion", "texto") == [
        (150, "V150,caro"),
        (300, "V300,caro"),
    ]
    assert validated.accepted().count() == len(lines) - 2


def test_single_json_file_is_cast_in_parallel_and_preserves_record_positions(
    spark, tmp_path
):
    reviews = [
        {"juego_id": "J1", "puntuacion": "cinco" if position % 150 == 0 else 4}
        for position in range(1, 401)
    ]
    reviews[-1]["canal"] = "web"

    validated = open_source(
        spark, write_files(tmp_path, {"resenas.json": json.dumps(reviews)}), "resenas"
    ).screened

    assert len(set(to_sorted_tuples(validated.rows.select(F.spark_partition_id())))) > 4
    assert to_sorted_tuples(validated.files, "estado", "nuevos") == [
        ("cambiado", ["canal"])
    ]
    assert to_sorted_tuples(validated.rejections(), "posicion", "motivo") == [
        (150, "tipo"),
        (300, "tipo"),
    ]
    assert validated.accepted().count() == 398


def test_reads_multiline_csv_with_crlf_line_endings(spark, tmp_path):
    text = '\ufeffcliente_id,nombre,fecha_registro\r\nC1,"Ana\ny Bea",ayer\r\nC2,Cris,2024-01-02\r\n'

    customers_df = read_source(
        spark,
        write_files(tmp_path, {"clientes.csv": text}),
        "clientes",
        multiline_csv=True,
    )

    assert to_sorted_tuples(customers_df, "nombre", "fecha_registro") == [
        ("Ana\ny Bea", None),
        ("Cris", date(2024, 1, 2)),
    ]


def test_log_lines_are_numbered_across_files_and_splits(spark, tmp_path):
    lines = [f"línea {i}" for i in range(300)]
    log_dir = tmp_path / "logs_tienda.txt"
    log_dir.mkdir()
    (log_dir / "1.log").write_bytes("\r\n".join(lines[:100]).encode())
    (log_dir / "2.log").write_bytes("\n".join(lines[100:]).encode() + b"\n")

    with settings(spark, SMALL_SPLITS_CONF):
        assert to_sorted_tuples(
            read_source(spark, str(tmp_path), "logs_tienda")
        ) == list(enumerate(lines, 1))


def test_stock_files_are_named_by_their_relative_path(spark, tmp_path):
    store_dir = tmp_path / "inventario.xml" / "tienda 1"
    store_dir.mkdir(parents=True)
    (store_dir / "a+b.xml").write_text("<inventario/>")

    assert to_sorted_tuples(read_source(spark, str(tmp_path), "inventario")) == [
        ("tienda 1/a+b.xml", "<inventario/>")
    ]


def test_missing_source_error_lists_expected_files(spark, tmp_path):
    with pytest.raises(FileNotFoundError, match="ventas.parquet or ventas.csv"):
        read_source(spark, str(tmp_path), "ventas")


@pytest.mark.parametrize(
    ("source", "multiline"), [("ventas", False), ("clientes", True), ("resenas", False)]
)
def test_archived_files_are_validated_and_read_like_unarchived_files(
    spark, faulty_dir, tmp_path, source, multiline
):
    archive_dir = tmp_path / get_raw_name(source) / ARCHIVES_DIR
    archive_dir.mkdir(parents=True)
    with tarfile.open(archive_dir / "noche.tar.gz", "w:gz") as archive:
        archive.add(f"{faulty_dir}/{get_raw_name(source)}", "tienda")
    archived_path = F.concat(F.lit(f"{ARCHIVES_DIR}/noche.tar.gz/tienda/"), "archivo")

    unarchived, archived = (
        open_source(spark, str(data_dir), source, multiline_csv=multiline)
        .parsed_once()
        .screened
        for data_dir in (faulty_dir, tmp_path)
    )

    assert_same_rows(
        archived.files, unarchived.files.withColumn("archivo", archived_path)
    )
    assert_same_rows(
        archived.rejections(),
        unarchived.rejections().withColumn("archivo", archived_path),
    )
    assert_same_rows(archived.accepted(), unarchived.accepted())


def test_small_files_are_compacted_into_standard_tar_archives(spark, tmp_path):
    files = [{"archivo": f"año/{i}.xml", "contenido": "ñ\r\n" * i} for i in range(400)]
    expected = sorted(tuple(file.values()) for file in files)

    write_archives(
        make_source_df(spark, "inventario", files), str(tmp_path), archive_bytes=50_000
    )

    archives = list((tmp_path / ARCHIVES_DIR).glob("part-*"))
    extracted = []
    for path in archives:
        with tarfile.open(path) as archive:
            extracted += [
                (member.name, archive.extractfile(member).read().decode())
                for member in archive
            ]
    assert 10 < len(archives) < 100
    assert (
        sorted(extracted)
        == to_sorted_tuples(read_archives(spark, str(tmp_path)), "archivo", "contenido")
        == expected
    )


def test_duplicate_member_names_are_disambiguated_and_truncated_archive_raises(
    spark, faulty_dir, tmp_path
):
    path = tmp_path / "ventas.csv" / ARCHIVES_DIR / "noche.tar"
    path.parent.mkdir(parents=True)
    with tarfile.open(path, "w", format=tarfile.USTAR_FORMAT) as archive:
        for name in ("b.csv", "renamed.csv"):
            archive.add(f"{faulty_dir}/ventas.csv/{name}", "v.csv")

    assert to_sorted_tuples(
        open_source(spark, str(tmp_path), "ventas").screened.files, "archivo", "estado"
    ) == [
        (f"{ARCHIVES_DIR}/noche.tar/v.csv", "cambiado"),
        (f"{ARCHIVES_DIR}/noche.tar/v.csv~1", "rechazado"),
    ]
    path.write_bytes(path.read_bytes()[: 2 * tarfile.BLOCKSIZE])
    with pytest.raises(Exception, match="noche.tar is damaged"):
        open_source(spark, str(tmp_path), "ventas")
