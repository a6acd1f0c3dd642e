from datetime import date
from decimal import Decimal

import pytest

from tests.support import collect_sorted_rows, write_tables
from tickloom import cli


@pytest.mark.parametrize(
    ("words", "settings"),
    [
        (
            "instrument_universe data --today 2021-07-14 --strict",
            {"today": date(2021, 7, 14), "strict": True},
        ),
        (
            "short_straddle_backtest data --tickers A B --stop-points 12.5",
            {"tickers": ["A", "B"], "stop_points": Decimal("12.5")},
        ),
        ("bars_scan data --types 1 8", {"types": [1, 8]}),
    ],
)
def test_options_are_derived_from_function_signature(words, settings):
    parsed_args = vars(cli.build_parser().parse_args(words.split()))
    assert parsed_args == {
        "query": words.split()[0],
        "data_dir": "data",
        "save": None,
        **settings,
    }


def test_command_runs_job_and_saves_result(spark, tmp_path, folder, monkeypatch):
    monkeypatch.setattr(cli, "build_session", lambda: spark)
    data_dir = write_tables(
        tmp_path, strategies=[{"id": 1, "name": "old"}, {"id": 2, "name": "old"}]
    )
    cli.main(
        [
            "strategy_update",
            data_dir,
            "--condition",
            "id = 2",
            "--values",
            "name=a=b",
            "--save",
            folder,
        ]
    )
    assert collect_sorted_rows(spark.read.parquet(folder), "id", "name") == [
        (1, "old"),
        (2, "a=b"),
    ]


def test_invalid_options_exit_with_error_message(spark, monkeypatch, capsys):
    monkeypatch.setattr(cli, "build_session", lambda: spark)
    with pytest.raises(SystemExit):
        cli.main(
            [
                "short_straddle_backtest",
                "data",
                "--stop-pct",
                "20",
                "--stop-points",
                "5",
            ]
        )
    assert "not both" in capsys.readouterr().err
