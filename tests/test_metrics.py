"""Test backtest metrics against a month of straddle results with known expected values."""

import pytest

from tests.support import collect_sorted_rows
from tickloom.backtest import metrics

# Maps each 2021 expiry to its trading days, daily P&L and daily count of stopped-out legs.
WEEKS = {
    "05-20": (
        ("05-14", "05-17", "05-18", "05-19", "05-20"),
        (823, 263, 678, 790, 2525),
        (0, 1, 0, 0, 1),
    ),
    "05-27": (
        ("05-21", "05-24", "05-25", "05-26", "05-27"),
        (980, 1813, -171, 20, 1275),
        (1, 1, 1, 1, 1),
    ),
    "06-03": (
        ("05-28", "05-31", "06-01", "06-02", "06-03"),
        (653, 523, 866, 879, -1361),
        (0, 0, 0, 1, 2),
    ),
    "06-10": (
        ("06-04", "06-07", "06-08", "06-09", "06-10"),
        (-773, -507, 1088, 3017, 1214),
        (1, 0, 0, 1, 1),
    ),
    "06-17": (("06-11", "06-14"), (810, 846), (0, 1)),
}


@pytest.fixture(scope="module")
def days(spark):
    values = ", ".join(
        f"(1, DATE '2021-{day}', DATE '2021-{expiry}', {profit}L, {hits}, 2L)"
        for expiry, week in WEEKS.items()
        for day, profit, hits in zip(*week)
    )
    return spark.sql(
        f"SELECT * FROM VALUES {values} AS days(config_id, trade_date, expiry, pnl_whole, hits, lots)"
    )


def test_summary_metrics(days):
    expected = {
        "total_pnl": 16251,
        "avg_expiry_pnl": 3250,
        "avg_day": 738,
        "best_day": 3017,
        "worst_day": -1361,
        "expiries": 5,
        "win_pct": 82,
        "win_days": 18,
        "loss_pct": 18,
        "loss_days": 4,
        "avg_win": 1059,
        "avg_loss": -703,
        "lots": 2,
        "max_drawdown": -2641,
        "max_win_streak": 7,
        "max_loss_streak": 3,
    }
    assert (
        metrics.compute_summary_metrics(days).select(*expected).first().asDict()
        == expected
    )


def test_hit_counts_and_monthly_pnl_pivot(days):
    assert collect_sorted_rows(metrics.count_days_by_hits(days), "hits", "days") == [
        (0, 9),
        (1, 12),
        (2, 1),
    ]
    assert collect_sorted_rows(metrics.pivot_monthly_pnl(days)) == [
        (1, 2021, 0, 0, 0, 0, 10172, 6079, 0, 0, 0, 0, 0, 0, 16251)
    ]


def test_first_day_loss_counts_as_drawdown_and_zero_pnl_ends_streak(spark):
    days = spark.sql(
        """SELECT 1 AS config_id, DATE '2021-07-01' + offset AS trade_date, pnl_whole, trade_date AS expiry, 1L AS lots
           FROM posexplode(array(-50L, 10L, 10L, 0L, 10L, 9L, 0L, 0L)) AS days(offset, pnl_whole)"""
    )
    columns = (
        "max_drawdown",
        "max_win_streak",
        "win_streak_start",
        "avg_day",
        "loss_pct",
    )
    assert collect_sorted_rows(metrics.compute_summary_metrics(days), *columns) == [
        (-50, 2, "2021-07-02", -1, 13)
    ]
