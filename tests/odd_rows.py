"""Edge-case source data: nulls, duplicates, ties, boundary values and malformed text.

All data is synthetic, including the email addresses and the corrupted files and log lines.
"""

from __future__ import annotations

from datetime import date

from tests.rows import (
    SALES_HEADER,
    make_customer,
    make_delivery,
    make_game,
    make_json_delivery,
    log,
    make_pos_message,
    make_review,
    make_sale,
    make_stock_file,
)

SALES = [
    *[make_sale("V1")] * 3,
    make_sale("V1", fecha="2024-04-01", cliente_id="C2"),
    make_sale("V1", "-5.00", fecha="2023-01-01"),
    make_sale("v1", "0.01", cliente_id="C2", vendedor=""),
    make_sale("V2", fecha=None, cantidad=3),
    make_sale("V2", fecha="2024-02-29", cantidad=None),
    make_sale("V3", fecha="05/03/2024", cliente_id=None),
    make_sale("V3", fecha="ayer", cliente_id=None),
    make_sale("V4", "0.00"),
    make_sale("V5", None),
    make_sale(
        "V6",
        fecha="2023-02-29",
        juego_id=None,
        plataforma=None,
        metodo_pago=None,
        vendedor=None,
    ),
    make_sale(
        "V7",
        "19.99",
        fecha="2023-03-31",
        cliente_id="C3",
        juego_id="J2",
        plataforma="Torre",
        cantidad=-2,
    ),
    make_sale(
        "V8",
        "25.00",
        fecha="2024-11-25",
        cliente_id="C2",
        juego_id="J2",
        vendedor=' "Bea", la 2ª ',
    ),
    make_sale(
        "V9",
        "9999999999.99",
        fecha="2024-12-05",
        cliente_id="C404",
        juego_id="J404",
        cantidad=1000,
    ),
    make_sale(
        "V10", fecha="2024-12-02", cliente_id="C4", plataforma=" orbe5", cantidad=0
    ),
    make_sale(
        "V11",
        fecha="2024-12-01",
        cliente_id="C4",
        juego_id="J3",
        plataforma="Torre",
        vendedor="Bea",
    ),
    make_sale("V12", fecha="2024-12-31", cliente_id="", juego_id="J4", plataforma=""),
    make_sale(
        "V13",
        fecha="2024-3-5",
        cliente_id="C5",
        juego_id="J5",
        metodo_pago="línea\nrota",
    ),
    make_sale(
        "V14", fecha="2024-03-05 ", cliente_id="C5", juego_id="J2", cantidad=None
    ),
    make_sale("V15", fecha="1500-01-01", cliente_id="C3", plataforma="Torre"),
    make_sale(
        "V16", fecha="2024-03-20", cliente_id="C3", plataforma="Torre", vendedor="😀"
    ),
    make_sale(
        "V16", fecha="2024-03-20", cliente_id="C3", plataforma="Torre", vendedor="ﬁn"
    ),
    make_sale("V17", fecha="2022-05-01", cantidad=0),
    make_sale("V18", fecha="2024-12-02", cliente_id="C3", cantidad=4),
    make_sale("", "3.33", fecha=""),
    make_sale(None, "7.00", cliente_id="C2"),
    make_sale(None, "8.00", cliente_id="C3"),
    {},
]

CUSTOMERS = [
    *[make_customer("C1", email="uno@correo.invalid")] * 2,
    make_customer("C1", nombre=None, edad=5),
    make_customer(
        "C2",
        edad=11,
        distrito="  Norte ",
        nivel_membresia="   ",
        email=" UNO@correo.invalid ",
    ),
    make_customer(
        "C3",
        edad=199,
        genero=None,
        distrito="\tSur ",
        fecha_registro=date(2024, 3, 31),
        email="",
    ),
    make_customer(
        "C4",
        nombre=None,
        edad=None,
        distrito="",
        fecha_registro=None,
        nivel_membresia=None,
        email="",
    ),
    make_customer(
        "C5", nombre="nombre c2 ", edad=12, distrito="NORTE", nivel_membresia="oro"
    ),
    make_customer("C6", nombre='Ñ, "la"\nsexta'),
    make_customer(None, email="uno@correo.invalid"),
    {},
]

CATALOG = [
    make_game(
        "J1",
        titulo="Dragón de la Sombra",
        plataformas=["Orbe5", None, "Torre", "Orbe5"],
        tags=[" Mágia", "MÁGIA"],
    ),
    make_game("J1", titulo="Dragón de la Sombra", plataformas=[None, "Nube"]),
    make_game("J1", titulo=None),
    *[
        make_game(
            "J2",
            titulo='"ÓRBITA"-2 龍',
            categoria="Acción",
            plataformas=["Torre", "Orbe5"],
            tags=["", None, "x"],
        )
    ]
    * 2,
    make_game(
        "J3",
        None,
        categoria=None,
        plataformas=["Torre"],
        pegi=None,
        desarrollador=None,
        tags=["x"],
    ),
    make_game("J4", "0.00", titulo="Dragones", plataformas=[], tags=[]),
    make_game("J5", titulo=None),
    make_game("J6", titulo="orbita", plataformas=None),
    make_game(None),
    {},
]

REVIEWS = [
    *[make_review("R1", 5, comentario="dos\nlíneas 😀")] * 2,
    make_review("R1", 1, juego_id="J2", util_votos=9),
    make_review("R2", 10, fecha="2024-03-05", verificada=False),
    make_review(
        "R3", None, juego_id="J3", fecha="01/03/2024", util_votos=None, verificada=None
    ),
    make_review("R4", 0, juego_id="J404", cliente_id=None, fecha="2024-02-30"),
    make_review("R5", -3, juego_id=None, fecha=None),
    make_review(None, 3, fecha="2024-02-28"),
    {},
]

LOG = log(
    "[2024-03-05 09:59:00] INFO C1 VIEW_GAME J2",
    "[2024-03-05 10:00:00] WARN C1 LOGIN Acceso_desde:SISTEMA",
    "[2024-03-05 10:00:00] INFO C1 VIEW_GAME J1 categoria:Rol",
    "[2024-03-05 10:01:00]\tINFO  C1\tADD_CART J1 plataforma:Torre plataforma:Orbe5 :x a:b:c vacío:",
    "[2024-03-05 10:00:59] INFO C1 ADD_CART J1",
    "[2024-03-05 10:31:00] INFO C1 PURCHASE V1 total:10.00",
    "[2024-03-05 10:31:00] INFO C1 PURCHASE V1 total:10.00",
    "[2024-03-05 10:32:00] INFO C1 LOGOUT sesion_seg:9 ",
    "[2024-03-05 10:33:00] INFO C1 LOGOUT",
    "[2024-03-05 10:30:00] INFO C1 VIEW_GAME J404",
    "[2024-03-31 01:50:00] INFO C2 LOGIN",
    "[2024-03-31 02:10:00] INFO C2 LOGIN",
    "[2024-03-31 02:20:00] INFO C2 ADD_CART J2 precio:1",
    "[2024-03-31 02:30:00] INFO C2 VIEW_GAME J2",
    "[2024-03-31 03:00:01] INFO C2 PURCHASE V8 total:25,00",
    "[2024-03-31 03:01:00] INFO C2 PURCHASE V7 total:-39.98",
    "[2024-03-31 03:02:00] INFO C2 PURCHASE total:7.00",
    "[2024-03-31 03:03:00] INFO C2 ADD_CART plataforma:Torre",
    "[2024-03-31 03:04:00] INFO C404 purchase V3",
    "[2024-03-31 03:05:00] INFO C404 PURCHASE V3 total:10",
    "[2024-03-31 04:00:00] ERROR SISTEMA LOGIN PURCHASE_fallido",
    "[2024-02-30 10:00:00] INFO C1 LOGIN",
    "[2024-03-05 24:00:00] INFO C1 LOGIN",
    "[2024-03-05 10:00:00]INFO C1 LOGIN x",
    "[2024-03-05 10:00:00] INFO C1 ",
    "INFO C1 LOGIN",
    "",
)

STOCK = [
    make_stock_file(
        "T1",
        ("J1", "Orbe5", 5, 3),
        ("J1", "Orbe5", 1, 2, "21.50"),
        ("J2", "Torre", 3, 3),
        ("J9", "X", -1, 0),
    ),
    make_stock_file(
        "T2",
        ("J1", "Orbe5", 0, 4),
        ("J2", "Torre", " 9 ", 1),
        ("J1", "Torre", "n/d", 1),
        counted="30/12/2024",
    ),
    make_stock_file(
        "T3", ("J1", "Orbe5", 6, 1), ("J3", "Torre", 1, "", "gratis"), ("", "", 0, 1)
    ),
    make_stock_file("T4"),
    {
        "archivo": "T5/cortado.xml",
        "contenido": make_stock_file("T5", ("J1", "Orbe5", 0, 9))["contenido"][:-20],
    },
    {"archivo": "vacío +1%.xml", "contenido": ""},
]

POS_MESSAGES = [
    *[make_pos_message("T1", "2024-12-31T00:00:00", "2024-12-31T01:00:00", cantidad=3)]
    * 3,
    make_pos_message(
        "V12", "2024-12-31T12:00:00", cliente_id="", juego_id="J4", plataforma=""
    ),
    make_pos_message(
        "V1", "2024-12-31T12:00:00", "2024-12-31T11:59:59.250", tienda="T3"
    ),
    make_pos_message(
        "V4", "2024-12-30T23:59:59", "2024-12-31T00:59:59.001", cliente_id="C4"
    ),
    make_pos_message(
        "T2",
        "2025-01-15T09:00:00",
        "2025-01-20T09:00:00",
        juego_id="J2",
        plataforma="Torre",
        cantidad=-1,
    ),
    make_pos_message(
        "T3",
        "2025-01-15T10:00:00",
        tienda=None,
        cliente_id=None,
        juego_id=None,
        plataforma=None,
        cantidad=None,
    ),
    make_pos_message("T4", "2025-01-16T10:00:00", precio=None),
    make_pos_message(
        "T5",
        "2025-03-30T02:30:00",
        tienda="T2",
        juego_id="J2",
        plataforma="Torre",
        cantidad=8,
    ),
    make_pos_message("T6", "2025-02-01T10:00:00", cantidad=None),
]

DELIVERIES = [
    make_delivery(
        1,
        "ventas",
        "﻿" + SALES_HEADER + "\r",
        'V7,2025-01-02,C3,J2,Torre,19.99,1,"Vale, ""doble""",""\r',
        "",
        "N1, 2025-01-03 ,C1,J1,Orbe5, 5.5 , -2 ,,Ana",
        'N2,2025-01-03,C1,J1,Orbe5,"5,50",1,,Ana',
        'N3,2025-01-03,C1,J1,Orbe5,5.50,1,"abierta,Ana',
        "N4,2025-01-03,C1",
        ",2025-01-03,C1,J1,Orbe5,5.50,1,,Ana",
        "N1,03/01/2025,C1,J1,Orbe5,6.00,1.0,,Ana",
    ),
    make_delivery(
        2, "ventas", "precio,canal,venta_id", "1.00,web,V8", "-1.00,web,V1", day=20
    ),
    make_delivery(
        3, "ventas", "precio,canal,venta_id", "1.00,web,V8", "-1.00,web,V1", day=10
    ),
    make_delivery(
        4,
        "ventas",
        SALES_HEADER.replace(",", ";"),
        "N5;2025-01-03;C1;J1;Orbe5;5.50;1;;Ana",
    ),
    make_delivery(5, "ventas", SALES_HEADER),
    make_delivery(6, "ventas"),
    make_delivery(
        7,
        "clientes",
        "cliente_id,email,edad,nivel_membresia",
        "C1,a@correo.invalid,x, Plata ",
        "C7,,40,",
        ",,,",
    ),
    make_delivery(
        8,
        "clientes",
        "cliente_id,nivel_membresia",
        "C1,Bronce",
        "C1,Oro",
        "C4,",
        "C9,b@correo.invalid,Oro",
    ),
    make_delivery(
        9,
        "clientes",
        "cliente_id,nivel_membresia,fecha_registro",
        "C1,Oro,2024-13-01",
        "C7,Oro,2025-01-01",
    ),
    make_json_delivery(
        10,
        "catalogo_juegos",
        make_game("J1", "30.5", dlc={"nombre": "Más", "precio": 4.5}),
        make_game("J2", pegi="16", titulo=4096),
        make_game("J7", pegi=2**31, plataformas="Torre", anio_lanzamiento=2020.0),
        make_game("J8", plataformas=[1, "Torre"], tags=["a", None])
        | {"precio_base": 7},
        make_game(None, None),
        {},
    ),
    make_delivery(11, "catalogo_juegos", '[{"juego_id": "J1", "titulo": "cor'),
    make_delivery(12, "catalogo_juegos", "[]"),
    make_delivery(13, "resenas", '[{"resena_id": "R9"}, 3]'),
    make_json_delivery(
        14,
        "resenas",
        make_review("R1", 2, juego_id="J3"),
        make_review("R6", "5", verificada=1),
        make_review(None),
    ),
    make_json_delivery(
        15,
        "resenas",
        make_review("R4", 4.0, comentario="", fecha="mañana"),
        make_review("R1", 1),
        day=1,
    ),
    make_delivery(16, "otra", "cualquier cosa"),
]

EDGE_CASE_SOURCES = {
    "ventas": SALES,
    "clientes": CUSTOMERS,
    "catalogo_juegos": CATALOG,
    "resenas": REVIEWS,
    "logs_tienda": LOG,
    "inventario": STOCK,
    "ventas_tpv": POS_MESSAGES,
    "entregas": DELIVERIES,
}
