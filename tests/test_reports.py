"""Test the reports' business rules on datasets small enough to verify by hand."""

from __future__ import annotations

from datetime import date
from mostrador.jobs.extracts import log_events, sales_load_balance
from mostrador.plans import browsing, cleaning, customers, reports, returns, stock
from tests.rows import (
    make_customer,
    make_game,
    log,
    make_review,
    make_sale,
    make_stock_file,
)
from tests.support import to_dicts, to_sorted_tuples, write_sources


def column(df, name):
    return [row[name] for row in to_dicts(df)]


def test_sales_deduplication_is_independent_of_row_order(spark, tmp_path):
    versions = [
        make_sale("V1", "0.00", fecha="2020-01-01"),
        make_sale("V1", fecha="ayer"),
        make_sale("V1", "2.50", cantidad=3),
    ]

    for name, rows in {"forward": versions, "backward": versions[::-1]}.items():
        cleaned_df = cleaning.sales_clean(
            spark, write_sources(tmp_path / name, ventas=rows)
        )

        assert to_sorted_tuples(cleaned_df, "fecha", "trimestre", "total") == [
            (date(2024, 3, 5), 1, 7.5)
        ]


def test_dropped_sales_are_quarantined_with_their_reason(spark, tmp_path):
    sales = [
        *[make_sale("V1")] * 3,
        make_sale("V1", "11.00"),
        make_sale("V2", None),
        make_sale("V3", "-1.00"),
    ]

    sales_load_balance(
        spark, write_sources(tmp_path / "in", ventas=sales), str(tmp_path)
    )

    assert to_sorted_tuples(
        spark.read.parquet(f"{tmp_path}/cuarentena/ventas"),
        "venta_id",
        "motivo",
        "filas",
    ) == [
        ("V1", "duplicada", 1),
        ("V1", "duplicada", 2),
        ("V2", "precio_nulo", 1),
        ("V3", "precio_no_positivo", 1),
    ]


def test_platform_stock_is_counted_once_regardless_of_sales_count(spark, tmp_path):
    sales = [
        make_sale("V1"),
        make_sale("V2", "20.00", cantidad=2),
        make_sale("V3", plataforma="Nube"),
    ]
    stock_files = [
        make_stock_file("T1", ("J1", "Orbe5", 4, 1), ("J1", "Torre", 9, 1)),
        make_stock_file("T2", ("J2", "Orbe5", 3, 1)),
    ]

    report_df = reports.report_platforms(
        spark, write_sources(tmp_path, ventas=sales, inventario=stock_files)
    )

    assert to_sorted_tuples(report_df) == [
        ("Nube", 1, 1, 10.0, 10.0, 33.3, 0),
        ("Orbe5", 2, 3, 50.0, 15.0, 66.7, 7),
    ]


def test_top_games_breaks_ties_by_revenue_then_id(spark, tmp_path):
    prices = {"J4": "11.00", "J3": "10.00", "J2": "10.00", "J1": "9.00"}
    sources = {
        "ventas": [
            make_sale(f"V{game_id}", price, juego_id=game_id)
            for game_id, price in prices.items()
        ],
        "catalogo_juegos": [make_game(game_id) for game_id in prices] * 2,
        "resenas": [
            make_review(f"R{i}", score, juego_id="J4")
            for i, score in enumerate([5, 5, 4])
        ],
    }

    report_df = reports.report_top_games(
        spark, write_sources(tmp_path, **sources), size=2
    )

    assert [tuple(row.values())[3:] for row in to_dicts(report_df)] == [
        (1, 1, 11.0, 4.67),
        (1, 1, 10.0, None),
    ]
    assert column(report_df, "juego_id") == ["J4", "J2"]


def test_mean_rounds_half_cent_up(spark, tmp_path):
    data_dir = write_sources(
        tmp_path, ventas=[make_sale("V1", "284.38"), make_sale("V2", "284.39")]
    )

    assert to_sorted_tuples(reports.report_months(spark, data_dir)) == [
        (2024, 3, 2, 2, 568.77, 284.39, 1)
    ]


def test_tied_payment_methods_are_sorted_by_name(spark, tmp_path):
    sales = [
        make_sale(f"V{i}", metodo_pago=method)
        for i, method in enumerate(["Vale", "Bono", "Giro", "Giro"])
    ]
    data_dir = write_sources(
        tmp_path,
        ventas=sales,
        clientes=[make_customer("C1", nivel_membresia=" Oro ")] * 2,
    )

    report = to_dicts(reports.report_payment_by_membership(spark, data_dir))

    assert [tuple(row.values()) for row in report] == [
        ("Oro", "Giro", 2),
        ("Oro", "Bono", 1),
        ("Oro", "Vale", 1),
    ]


def test_low_stock_report_includes_threshold_and_sorts_ascending(spark, tmp_path):
    stock_file = make_stock_file(
        "T1", *((f"J{units}", "Orbe5", units, 5) for units in (5, 6, "n/d", -1, 4))
    )

    assert column(
        reports.report_low_stock(
            spark, write_sources(tmp_path, inventario=[stock_file])
        ),
        "stock",
    ) == [-1, 4, 5]


def test_cart_is_abandoned_without_a_purchase_in_the_next_30_minutes(spark, tmp_path):
    # The log lines are synthetic.
    cart_lines = [
        f"[2024-03-05 {time}] INFO C1 ADD_CART J1"
        for time in ("10:14:59", "10:15:00", "10:45:00", "10:45:01")
    ]
    lines = log(*cart_lines, "[2024-03-05 10:45:00] INFO C1 PURCHASE V1")

    abandoned_df = browsing.abandoned_carts(
        spark, write_sources(tmp_path, logs_tienda=lines, ventas=[make_sale("V1")])
    )

    assert to_sorted_tuples(abandoned_df, "num_linea") == [(1,), (4,)]


def test_value_class_ends_at_cumulative_share_threshold(spark, tmp_path):
    sales = [
        make_sale(customer_id, spend, cliente_id=customer_id)
        for customer_id, spend in {"C1": "80", "C2": "15", "C3": "5"}.items()
    ]

    classes_df = customers.customer_value_classes(
        spark, write_sources(tmp_path, ventas=sales)
    )

    assert to_sorted_tuples(classes_df, "posicion", "pct_acumulado", "clase") == [
        (1, 80.0, "A"),
        (2, 95.0, "B"),
        (3, 100.0, "C"),
    ]


def test_return_matches_latest_purchase_as_of_return_date(spark, tmp_path):
    purchases = [
        make_sale("P1", "30.00", fecha="2024-03-01", cantidad=2),
        make_sale("P2", "20.00"),
        make_sale("P3", cliente_id=None),
    ]
    refunds = [
        make_sale(f"D{day}", "25.00", fecha=f"2024-{day}", cantidad=-1)
        for day in ("02-28", "03-04", "03-05")
    ]
    data_dir = write_sources(
        tmp_path,
        ventas=[*purchases, *refunds, make_sale("DX", cliente_id=None, cantidad=-1)],
    )

    assert to_sorted_tuples(
        returns.returns_against_purchases(spark, data_dir),
        "venta_id",
        "compra_id",
        "dias",
        "estado",
    ) == [
        ("D02-28", None, None, "sin_compra"),
        ("D03-04", "P1", 3, "conforme"),
        ("D03-05", "P2", 0, "reembolso_mayor"),
        ("DX", None, None, "sin_compra"),
    ]


def test_stock_transfers_are_capped_by_surplus_and_shortfall(spark, tmp_path):
    stock_files = [
        make_stock_file(store, ("J1", "Orbe5", units, 3))
        for store, units in zip("ABCDE", (9, 6, 4, 0, 2))
    ]

    transfers = to_sorted_tuples(
        stock.stock_transfers(spark, write_sources(tmp_path, inventario=stock_files))
    )

    assert [transfer[2:] for transfer in transfers] == [
        ("A", "D", 4),
        ("A", "E", 1),
        ("B", "E", 1),
    ]
