"""Live tables end the same whatever the arrival order, batch sizes, repeats and restarts."""

from __future__ import annotations

import json
import random
from contextlib import contextmanager
from datetime import date, datetime
from functools import partial
from pathlib import Path
from unittest.mock import patch

import pytest
from mostrador.jobs.upkeep import read_table
from mostrador.sources.tables import FILES_PER_BATCH_SETTING, read_source
from mostrador.sources.till_messages import parse_broker_records, stream_till_messages
from mostrador.storage.scratch import materialized
from mostrador.storage.warehouse import Warehouse
from mostrador.streaming import dashboards
from mostrador.streaming.monthly import stream_monthly_report
from mostrador.streaming.report_feed import stream_report_documents
from mostrador.streaming.runtime import StreamRun
from mostrador.streaming.sale_feed import stream_sale_documents
from mostrador.streaming.stock_alerts import stream_stock_alerts
from mostrador.streaming.tills import clean_till_sales, deduplicate_within_batches
from mostrador.streaming.visits import stream_log_visits
from tests.odd_rows import POS_MESSAGES
from tests.rows import log, make_pos_message, make_sale, make_stock_file
from tests.support import (
    IncrementalSource,
    Stop,
    assert_matches_sql_spec,
    assert_same_rows,
    make_source_df,
    get_physical_plan,
    settings,
    read_source_rows,
    stopping_at,
    table,
    together,
    to_sorted_tuples,
    write_sources,
)

POS_JOBS = (
    dashboards.stream_daily_sales,
    dashboards.stream_top_games_daily,
    dashboards.stream_sales_anomalies,
    dashboards.stream_late_sales,
    stream_monthly_report,
    stream_stock_alerts,
    stream_sale_documents,
    stream_report_documents,
)


@contextmanager
def stop_afterwards(spark, batch):
    """Let a job store its batch, and stop it before Spark learns of that."""
    with materialized(spark, batch) as rows:
        yield rows
    raise Stop


def assert_recovers_after_restart(spark, tmp_path, data_dir, source, jobs):
    """Feed the source shuffled in four files, with one stop before a batch is stored and one right after."""
    arrivals = IncrementalSource(tmp_path / "in", data_dir, source)
    rows = read_source_rows(data_dir, source)
    random.Random(7).shuffle(rows)
    output = tmp_path / "out"

    def run(job):
        session = spark.newSession()
        with settings(
            session, {FILES_PER_BATCH_SETTING: 1, "spark.sql.shuffle.partitions": 2}
        ):
            return job(session, arrivals.data_dir, str(output))

    runs = [partial(run, job) for job in jobs]
    arrivals.add(rows[0::4])
    together(*runs)
    arrivals.add(rows[1::4])
    with stopping_at("mostrador.storage.files.Journal.append"):
        together(*runs)
    arrivals.add(rows[2::4])
    with patch(
        "mostrador.streaming.runtime.materialized", stop_afterwards
    ), pytest.raises(Exception, match="Stop"):
        together(*runs)
    arrivals.add(rows[3::4])

    for job, result in zip(jobs, together(*runs)):
        assert_matches_sql_spec(result, job.__name__, data_dir)


def test_visits_survive_disorder_and_stops(spark, tmp_path, sample_dir):
    assert_recovers_after_restart(
        spark, tmp_path, sample_dir, "logs_tienda", [stream_log_visits]
    )


def test_a_batch_is_handled_from_a_copy_that_is_gone_afterwards(
    spark, odd_dir, tmp_path
):
    plans = []

    def join_with_itself(batch, _):
        plans.append(
            get_physical_plan(batch.join(batch.select("venta_id"), "venta_id"))
        )

    StreamRun("copia", Warehouse(str(tmp_path))).for_each_batch(
        clean_till_sales(stream_till_messages(spark, odd_dir)), join_with_itself
    )

    assert len(plans) == 1 and "ExistingRDD" not in plans[0]
    assert not list(Path(spark.conf.get("spark.checkpoint.dir")).glob("*/batch-*"))


def test_a_late_line_unites_two_visits_across_the_end_of_a_month(
    spark, tmp_path, empty_dir
):
    arrivals = IncrementalSource(tmp_path / "in", empty_dir, "logs_tienda")

    def visits_after(*times):
        arrivals.add(log(*(f"[{time}] INFO C1 PURCHASE V1" for time in times)))
        return to_sorted_tuples(
            stream_log_visits(spark, arrivals.data_dir, str(tmp_path)),
            "inicio",
            "fin",
            "compras",
        )

    first = datetime(2024, 1, 31, 23, 30)
    last = datetime(2024, 2, 1, 0, 30)
    assert visits_after(first, last) == [(first, first, 1), (last, last, 1)]
    assert visits_after("2024-02-01 00:00:00") == [(first, last, 3)]


def test_the_raw_log_can_be_followed(spark, tmp_path):
    lines = b"[2024-03-05 10:00:00] INFO C1 PURCHASE\r\n[2024-03-05 10:30:01] INFO C1 LOGOUT\r\n"
    (tmp_path / "logs_tienda.txt").write_bytes(lines)

    assert to_sorted_tuples(
        stream_log_visits(spark, str(tmp_path)), "eventos", "compras"
    ) == [(1, 0), (1, 1)]


def test_an_alert_opens_with_a_sale_and_closes_with_a_return(spark, tmp_path):
    start = write_sources(
        tmp_path / "start", inventario=[make_stock_file("T1", ("J1", "Orbe5", 5, 3))]
    )
    arrivals = IncrementalSource(tmp_path / "in", start, "ventas_tpv")

    def alerts_after(*messages):
        arrivals.add(messages)
        return to_sorted_tuples(
            stream_stock_alerts(spark, arrivals.data_dir, str(tmp_path)),
            "vendidas",
            "stock",
        )

    sold = make_pos_message("A", "2024-12-31T00:00:00", cantidad=2)
    assert alerts_after(
        sold, make_pos_message("before the count", "2024-12-30T23:59:59", cantidad=4)
    ) == [(2, 3)]
    assert (
        alerts_after(sold, make_pos_message("B", "2025-01-02T10:00:00", cantidad=-1))
        == []
    )


def test_a_later_batch_reads_no_item_and_respects_each_count_day(spark, tmp_path):
    undated = make_stock_file("T1", ("J2", "Orbe5", 5, 3), counted="?", name="b.xml")
    shelves = [make_stock_file("T1", ("J1", "Orbe5", 5, 3)), undated]
    arrivals = IncrementalSource(
        tmp_path / "in",
        write_sources(tmp_path / "start", inventario=shelves),
        "ventas_tpv",
    )
    stream_stock_alerts(spark, arrivals.data_dir, str(tmp_path))
    for file in tmp_path.glob("tablas/alertas_stock/existencias/*/*.parquet"):
        file.write_text("made unreadable for the test")

    arrivals.add(
        [
            make_pos_message(game, "2024-12-30T10:00:00", juego_id=game, cantidad=2)
            for game in ("J1", "J2")
        ]
    )

    assert to_sorted_tuples(
        stream_stock_alerts(spark, arrivals.data_dir, str(tmp_path)),
        "juego_id",
        "stock",
    ) == [("J2", 3)]


def test_a_late_sale_withdraws_an_anomaly(spark, tmp_path, empty_dir):
    arrivals = IncrementalSource(tmp_path / "in", empty_dir, "ventas_tpv")

    def anomalies_after(*days):
        arrivals.add(
            [make_pos_message(f"V{day}", f"2025-01-{day:02}T10:00:00") for day in days]
        )
        return to_sorted_tuples(
            dashboards.stream_sales_anomalies(spark, arrivals.data_dir, str(tmp_path)),
            "fecha",
            "tipo",
        )

    assert anomalies_after(*range(1, 15), 16) == [(date(2025, 1, 15), "baja")]
    assert anomalies_after(15) == []


def test_a_live_table_can_be_read_from_outside_its_job(spark, tmp_path, empty_dir):
    arrivals = IncrementalSource(tmp_path / "in", empty_dir, "ventas_tpv")
    for sale in "AB":
        arrivals.add([make_pos_message(sale, "2025-01-01T10:00:00")])
        dashboards.stream_daily_sales(spark, arrivals.data_dir, str(tmp_path))

    assert to_sorted_tuples(
        read_table(spark, str(tmp_path), job="ventas_del_dia", table="dias"), "ingresos"
    ) == [(20.0,)]


def test_a_flood_of_one_message_is_thinned_before_the_shuffle(spark, tmp_path):
    flood = [make_pos_message("stuck", "2025-01-01T10:00:00")] * 30_000 + POS_MESSAGES
    messages = read_source(
        spark, write_sources(tmp_path, ventas_tpv=flood), "ventas_tpv"
    )

    thinned = to_sorted_tuples(deduplicate_within_batches(messages))

    assert set(thinned) == set(to_sorted_tuples(messages)) and len(thinned) < 2 * len(
        POS_MESSAGES
    )


def test_messages_without_a_valid_price_are_quarantined(spark, odd_dir, tmp_path):
    stream_sale_documents(spark, odd_dir, str(tmp_path))

    quarantined = read_table(
        spark, str(tmp_path), job="ventas_en_vivo", table="cuarentena"
    )
    assert to_sorted_tuples(quarantined, "venta_id", "motivo") == [
        ("T4", "precio_nulo")
    ]


def test_a_brokers_records_become_messages(spark):
    sent = [
        (json.dumps(row | {"recibido": None}, default=str).encode(), row["recibido"])
        for row in POS_MESSAGES
    ]

    messages = parse_broker_records(
        table(spark, "value binary, timestamp timestamp", sent)
    )

    assert_same_rows(messages, make_source_df(spark, "ventas_tpv", POS_MESSAGES))
