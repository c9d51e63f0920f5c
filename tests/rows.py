"""Source row factories. Each provides valid defaults, so a test only overrides the fields it cares about."""

from __future__ import annotations

import json
from datetime import date, datetime
from decimal import Decimal
from typing import Any

Row = dict[str, Any]

SALES_HEADER = (
    "venta_id,fecha,cliente_id,juego_id,plataforma,precio,cantidad,metodo_pago,vendedor"
)


def make_sale(
    venta_id: str | None, precio: str | None = "10.00", **overrides: Any
) -> Row:
    defaults = dict(
        cliente_id="C1",
        juego_id="J1",
        plataforma="Orbe5",
        cantidad=1,
        metodo_pago="Efectivo",
        vendedor="Ana",
    )
    return (
        dict(venta_id=venta_id, fecha="2024-03-05", precio=precio and Decimal(precio))
        | defaults
        | overrides
    )


def make_pos_message(
    venta_id: str, ts: str, recibido: str | None = None, **overrides: Any
) -> Row:
    timestamps = dict(
        ts=datetime.fromisoformat(ts), recibido=datetime.fromisoformat(recibido or ts)
    )
    return dict(tienda="T1") | make_sale(venta_id, **overrides) | timestamps


def make_customer(cliente_id: str | None, **overrides: Any) -> Row:
    defaults = dict(
        edad=30,
        genero="F",
        distrito="Centro",
        fecha_registro=date(2024, 1, 15),
        nivel_membresia="Oro",
    )
    return (
        dict(cliente_id=cliente_id, nombre=f"Nombre {cliente_id}")
        | defaults
        | overrides
    )


def make_game(
    juego_id: str | None, precio_base: str | None = "20.00", **overrides: Any
) -> Row:
    defaults = dict(
        titulo=f"Juego {juego_id}",
        categoria="Rol",
        plataformas=["Orbe5"],
        desarrollador="Taller",
        pegi=12,
    )
    return (
        dict(juego_id=juego_id, precio_base=precio_base and Decimal(precio_base))
        | defaults
        | overrides
    )


def make_review(
    resena_id: str | None, puntuacion: int | None = 4, **overrides: Any
) -> Row:
    defaults = dict(
        juego_id="J1",
        cliente_id="C1",
        fecha="2024-03-01",
        util_votos=1,
        verificada=True,
    )
    return dict(resena_id=resena_id, puntuacion=puntuacion) | defaults | overrides


def log(*lines: str) -> list[Row]:
    return [
        dict(num_linea=line_number, linea=line)
        for line_number, line in enumerate(lines, 1)
    ]


def make_stock_file(
    tienda: str,
    *entries: tuple,
    counted: str = "2024-12-30",
    name: str = "inventario.xml",
) -> Row:
    """Build a stock XML file row from ``(juego_id, plataforma, stock, umbral[, shelf price])`` entries."""
    games_xml = "".join(
        f'<juego id="{juego_id}"><titulo>Juego {juego_id}</titulo><plataformas><plataforma nombre="{plataforma}">'
        f"<stock>{stock}</stock><precio>{price[0] if price else '20.00'}</precio>"
        f"<umbral_reposicion>{umbral}</umbral_reposicion></plataforma></plataformas></juego>\n"
        for juego_id, plataforma, stock, umbral, *price in entries
    )
    root_xml = f'<inventario fecha_actualizacion="{counted}" tienda="{tienda}">\n{games_xml}</inventario>\n'
    return dict(
        archivo=f"{tienda}/{name}",
        contenido=f'<?xml version="1.0" encoding="UTF-8"?>\n{root_xml}',
    )


def make_delivery(
    entrega_id: int, fuente: str, *lines: str, day: int | None = None
) -> Row:
    """Build a delivered file row. Files arrive in ID order unless ``day`` overrides the arrival day."""
    received_at = datetime(2025, 2, day or entrega_id % 28 + 1, 8)
    content = "\n".join(lines)
    return dict(
        entrega_id=entrega_id,
        fuente=fuente,
        archivo=f"e{entrega_id}",
        recibido=received_at,
        contenido=content,
    )


def make_json_delivery(
    entrega_id: int, fuente: str, *records: Row, day: int | None = None
) -> Row:
    return make_delivery(
        entrega_id, fuente, json.dumps(records, indent=2, default=float), day=day
    )
