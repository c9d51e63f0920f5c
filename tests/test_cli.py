"""Tests for the command-line interface."""

from __future__ import annotations

from datetime import date
from unittest.mock import patch

import pytest

from mostrador.cli import build_parser, main
from mostrador.commands import discover_commands
from tests.support import to_sorted_tuples


def test_every_command_has_help(capsys):
    parser = build_parser()
    for argv in (["--help"], *([name, "--help"] for name in discover_commands())):
        with pytest.raises(SystemExit, match="0"):
            parser.parse_args(argv)

        assert capsys.readouterr().out.startswith("usage: mostrador")


def test_options_are_converted_to_parameter_types():
    options = build_parser().parse_args(
        ["demand_forecast", "in", "--cutoff", "2025-01-01", "--days", "7"]
    )

    assert (options.data_dir, options.cutoff, options.days) == (
        "in",
        date(2025, 1, 1),
        7,
    )


def test_command_prints_and_saves_result(spark, odd_dir, tmp_path, capsys):
    with patch("mostrador.cli.build_session", return_value=spark) as mock_build_session:
        main(
            [
                "report_top_games",
                odd_dir,
                "--size",
                "1",
                "--save",
                f"{tmp_path}/top",
                "--conf",
                "spark.some=a=b",
            ]
        )

    assert mock_build_session.call_args.args[1] == {"spark.some": "a=b"}
    assert "Dragón de la Sombra" in capsys.readouterr().out
    assert to_sorted_tuples(spark.read.parquet(f"{tmp_path}/top"), "juego_id") == [
        ("J1",)
    ]
