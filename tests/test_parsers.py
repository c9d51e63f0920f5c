"""Test the log, XML, CSV and JSON parsers against Python reference parsers on sample data and edge cases.

The edge-case and randomly corrupted lines and files, including their email addresses, are synthetic.
"""

from __future__ import annotations

import random

import pytest

from mostrador.sources.deliveries import (
    RECORD_SCHEMAS,
    parse_deliveries,
    filter_accepted_records,
    rejections,
    with_declared_types,
)
from mostrador.sources.stock_xml import (
    find_malformed_files,
    parse_stock_files,
    extract_stock_entries,
)
from mostrador.sources.store_log import (
    extract_detail,
    find_invalid_lines,
    parse_events,
    with_details,
)
from tests import plain_parsers as plain
from tests.odd_rows import DELIVERIES, LOG, STOCK
from tests.rows import SALES_HEADER, make_delivery, log
from tests.support import make_source_df, sort_rows, read_source_rows, to_sorted_tuples


def generate_corrupted_texts(text: str, characters: str, count: int = 400) -> list[str]:
    """Return copies of ``text`` that are truncated or have one character deleted, inserted or replaced."""
    rng, variants = random.Random(text), []
    for offset in rng.choices(range(len(text)), k=count):
        suffix = rng.choice([text[offset:], text[offset + 1 :], text[offset + 1 :], ""])
        variants.append(text[:offset] + rng.choice(["", *characters]) + suffix)
    return variants


def make_inventory_xml(
    game_xml: str = "<titulo>T</titulo>", entry_xml: str = "<stock>1</stock>"
) -> str:
    platforms_xml = (
        f'<plataformas><plataforma nombre="P">{entry_xml}</plataforma></plataformas>'
    )
    return f'<inventario tienda="T1"><juego id="J1">{game_xml}{platforms_xml}</juego></inventario>'


EDGE_CASE_XML = [
    make_inventory_xml("<titulo> A &amp; &#241; &#x1F600; &lt;b&gt; </titulo>"),
    make_inventory_xml(
        "<titulo>an<!-- nota -->tes</titulo>", "<stock>1<!-- nota -->2</stock>"
    ),
    make_inventory_xml("<titulo><![CDATA[<crudo> & ]]>más</titulo>"),
    make_inventory_xml(
        "<titulo>  </titulo>",
        "<stock/><stock>4</stock><precio>\n 1.5\t</precio><precio>2</precio>",
    ),
    make_inventory_xml(
        "<titulo/><titulo>segundo</titulo>", "<stock>+1</stock><precio>1e3</precio>"
    ),
    make_inventory_xml(
        '<titulo idioma="es">con atributo</titulo>',
        '<stock unidad="caja">3</stock><precio m="x">-0.125</precio>',
    ),
    make_inventory_xml(
        "suelto<otro><titulo>ajeno</titulo></otro>",
        "texto<extra><stock>9</stock></extra><stock>007</stock>",
    ),
    make_inventory_xml(
        "<plataformas/><plataformas><plataforma/><plataforma>x</plataforma></plataformas>"
    ),
    make_inventory_xml("<titulo>null</titulo>", ""),
    make_inventory_xml("<titulo>&nbsp;</titulo>"),
    make_inventory_xml().replace("inventario", "almacen"),
    make_inventory_xml().replace('"T1"', "' T&quot;1 '"),
    make_inventory_xml().replace("<juego", "<juego/><juego"),
    make_inventory_xml() * 2,
    make_inventory_xml() + "resto",
    make_inventory_xml() + "\n<!-- fin --><?listo?>\n",
    "antes" + make_inventory_xml(),
    '\ufeff<?xml version="1.0"?>\n<!-- <inventario> -->\n<!DOCTYPE inventario>\n'
    + make_inventory_xml(),
    ' <?xml version="1.0"?>' + make_inventory_xml(),
    "<inventario/>",
    "   ",
]

EDGE_CASE_JSON = [
    '[{"titulo": "\\u00f1\\ud83d\\ude00\\n", "pegi": 1e1, "precio_base": 1E2, "puntuacion": -0, "util_votos": 3.0}]',
    '[{"pegi": 9223372036854775807, "anio_lanzamiento": 9223372036854775808, "precio_base": 12345678901234567890}]',
    '[{"tags": [], "plataformas": [null]}, {"tags": [["a"]], "plataformas": {"a": 1}, "verificada": "true"}, {}]',
    '[{"titulo": "primero", "titulo": "último", "Titulo": "otro"}]',
    '[{"titulo": "anidado", "extra": {"a": 1, "a": 2}}]',
    ' \n[ {"titulo": ""} ]\r\n',
    '[{"titulo": "a"}] sobra',
    '[{"titulo": "a"}][{"titulo": "b"}]',
    '[{"titulo": "a"}], "otro": 1',
    '[{"titulo": "a"},]',
    "[{'titulo': 'a'}]",
    '[{"precio_base": NaN}]',
    '[{"pegi": 016}]',
    '[{"titulo": "a"}, null]',
    '[[{"titulo": "a"}]]',
    '{"titulo": "a"}',
    '[""]',
    "null",
    "",
]

EDGE_CASE_CSV = [
    '"venta_id","precio",precio,fecha\nV1,1,2, 2024-02-29\n"","",,\n   \n,,,\nV2,1.,.5,2024-2-3\r\n\r\n',
    'venta_id,vendedor\nV1,a"b\nV2,"a"b\nV3, "a"\nV4,"""a"",b"\nV5,\\\nV6,"'
    + "larga," * 20_000
    + '"',
    'venta_id,"vendedor\nV1,a',
    "Venta_id,precio\nV1,1",
    "venta_id,cantidad,precio\nV1,1234567890,12345678901234567\nV2,-123456789,-1234567890123456.78\nV3,\t1,１",
    "\nventa_id\nV1",
]


def test_log_lines_are_parsed_or_quarantined(spark, sample_dir):
    texts = [row["linea"] for row in LOG + read_source_rows(sample_dir, "logs_tienda")]
    texts += generate_corrupted_texts(
        "[2024-02-29 23:59:59] INFO C1 ADD_CART J1 b:1 a:2 b:3", " \t:069]ñ"
    )
    texts += [
        "[2024-03-05 10:00:00] INFO C1 LOGIN "
        + " ".join(f"k{n % 5000}:{n}" for n in range(20_000))
    ]
    lines_df = make_source_df(spark, "logs_tienda", log(*texts))
    expected = {
        line_num: plain.parse_log_event(text) for line_num, text in enumerate(texts, 1)
    }

    assert to_sorted_tuples(with_details(parse_events(lines_df))) == [
        (line_num, *event) for line_num, event in expected.items() if event
    ]
    assert to_sorted_tuples(find_invalid_lines(lines_df), "num_linea") == [
        (line_num,) for line_num, event in expected.items() if not event
    ]


def test_extract_detail_uses_last_token_with_exact_key(spark):
    suffixes = ["total:1 subtotal:2 total:3:4", "subtotal:2", "total:"]
    lines_df = make_source_df(
        spark,
        "logs_tienda",
        log(
            *(f"[2024-03-05 10:00:00] INFO C1 PURCHASE {suffix}" for suffix in suffixes)
        ),
    )

    assert to_sorted_tuples(
        parse_events(lines_df).select("num_linea", extract_detail("total"))
    ) == [(1, "3:4"), (2, None), (3, "")]


def test_stock_files_are_parsed_or_quarantined(spark, sample_dir):
    texts = {
        row["contenido"] for row in STOCK + read_source_rows(sample_dir, "inventario")
    }
    texts |= {
        *EDGE_CASE_XML,
        *generate_corrupted_texts(make_inventory_xml(), '<>/"& x'),
    }
    parsed_df = parse_stock_files(
        make_source_df(
            spark,
            "inventario",
            [{"archivo": text, "contenido": text} for text in texts],
        )
    )
    expected = {text: plain.parse_stock_rows(text) for text in texts}

    assert to_sorted_tuples(find_malformed_files(parsed_df), "contenido") == sorted(
        (text,) for text in texts if expected[text] is None
    )
    assert to_sorted_tuples(extract_stock_entries(parsed_df)) == sort_rows(
        (text, *row) for text in texts for row in expected[text] or []
    )


@pytest.mark.parametrize("source", RECORD_SCHEMAS)
def test_deliveries_are_parsed_or_quarantined(spark, sample_dir, source):
    schema = RECORD_SCHEMAS[source]
    texts = [
        row["contenido"]
        for row in DELIVERIES + read_source_rows(sample_dir, "entregas")
        if row["fuente"] == source
    ]
    if source in ("ventas", "clientes"):
        texts += EDGE_CASE_CSV + generate_corrupted_texts(
            SALES_HEADER + '\nV1,2024-02-29,C1,J1,"a,""b""",1.50,2,,"Ana"', '",\n -.'
        )
        expected_files, cast_value = [
            plain.parse_csv_records(text, schema.names[0]) for text in texts
        ], plain.csv_value
    else:
        texts += EDGE_CASE_JSON + generate_corrupted_texts(
            '[{"titulo": "a", "pegi": 12, "tags": ["x"], "util_votos": 10}]',
            '"[]{},.e\\',
        )
        expected_files, cast_value = [
            plain.parse_json_records(text) for text in texts
        ], plain.json_value
    deliveries_df = make_source_df(
        spark,
        "entregas",
        [
            make_delivery(delivery_id, source, text)
            for delivery_id, text in enumerate(texts)
        ],
    )

    parsed_df = with_declared_types(parse_deliveries(deliveries_df, source), source)

    rejected_files = to_sorted_tuples(
        rejections(parsed_df).filter("posicion IS NULL"), "entrega_id"
    )
    assert [texts[delivery_id] for (delivery_id,) in rejected_files] == [
        text for text, records in zip(texts, expected_files) if records is None
    ]
    assert to_sorted_tuples(
        filter_accepted_records(parsed_df), "entrega_id", "posicion", *schema.names
    ) == [
        (
            delivery_id,
            position,
            *(
                cast_value(record.get(field.name), field.dataType.simpleString())
                for field in schema
            ),
        )
        for delivery_id, records in enumerate(expected_files)
        for position, record in (records or {}).items()
    ]


def test_rejected_lines_include_reason_and_redact_emails(spark):
    deliveries = [
        make_delivery(
            1,
            "ventas",
            "venta_id,vendedor",
            'V1,"abierta',
            "V2,ana@correo.invalid,sobra",
            "",
            "V3,Ana",
        ),
        make_delivery(2, "clientes", "cliente_id,email", "C1,bea@correo.invalid,sobra"),
        make_delivery(3, "clientes", "email", "cris@correo.invalid"),
    ]

    assert to_sorted_tuples(
        rejections(
            parse_deliveries(
                make_source_df(spark, "entregas", deliveries), "ventas", "clientes"
            )
        )
    ) == [
        (1, 2, "comillas_rotas", 'V1,"abierta'),
        (1, 3, "numero_de_campos", "V2,[email],sobra"),
        (2, 2, "numero_de_campos", None),
        (3, None, "cabecera_sin_clave", None),
    ]
