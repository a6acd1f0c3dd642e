"""Test continuous futures, option chains and implied volatility on synthetic market data."""

import random
from datetime import datetime, timedelta
from itertools import product
from math import erfc, log, sqrt

import pytest

from tests.support import make_bar, collect_sorted_rows, write_tables
from tickloom.plans import derivatives


def make_future(description: str, expiry_day: str, **columns) -> dict:
    listing = {
        "description": description,
        "name": "IDX",
        "instrument_type": 1,
        "updated_at": "2021-07-01",
    }
    return {
        **listing,
        "contract_expiration": f"2021-07-{expiry_day} 14:30:00",
        **columns,
    }


def option(description: str, strike, option_type: int) -> dict:
    return make_future(
        description,
        "15",
        instrument_type=2,
        series="OPTIDX",
        strike_price=strike,
        option_type=option_type,
    )


def test_futures_back_adjustment_uses_last_common_bar_or_falls_back_to_roll_gap(
    spark, tmp_path
):
    master_rows = [
        make_future("NEAR", "06"),
        make_future("NEAR", "30", updated_at=None),
        make_future("NEAR", "30", name=None, updated_at="2021-07-09"),
        make_future("NEXT", "07"),
        make_future("FAR", "29"),
    ]
    bars = [
        make_bar("NEAR", "2021-07-05 10:00:00", 100),
        make_bar("NEXT", "2021-07-05 10:00:00", 109),
        make_bar("NEAR", "2021-07-06 10:00:00", 101),
        make_bar("NEXT", "2021-07-06 10:00:00", 104),
        make_bar("NEXT", "2021-07-06 10:00:00", 999, volume=0),
        make_bar("NEAR", "2021-07-06 11:00:00", 102),
        make_bar("NEAR", "2021-07-07 10:00:00", 50),
        make_bar("NEXT", "2021-07-07 10:00:00", 106),
        make_bar("FAR", "2021-07-09 10:00:00", 120, open=116),
        make_bar("UNLISTED", "2021-07-08 10:00:00", 1),
    ]
    continuous_df = derivatives.continuous_futures(
        spark, write_tables(tmp_path, instrument_master=master_rows, fo_bars=bars)
    )
    assert collect_sorted_rows(
        continuous_df, "datetime", "contract", "close", "adjustment", "adjusted_close"
    ) == [
        ("2021-07-05 10:00:00", "NEAR", 100, 13, 113),
        ("2021-07-06 10:00:00", "NEAR", 101, 13, 114),
        ("2021-07-06 11:00:00", "NEAR", 102, 13, 115),
        ("2021-07-07 10:00:00", "NEXT", 106, 10, 116),
        ("2021-07-09 10:00:00", "FAR", 120, 0, 120),
    ]


def test_option_chain_summary_matches_brute_force(spark, tmp_path):
    rng = random.Random(1)
    contracts = {
        f"{strike}-{option_type}": (strike, option_type)
        for strike in (90, 97.5, 100, 110, 150)
        for option_type in (3, 4)
    }
    bars, expected = [], []
    for day in (f"2021-06-{day_of_month:02d}" for day_of_month in range(1, 31)):
        open_interest = {
            name: rng.choice([None, 0, 10, 10, 70])
            for name in rng.sample(list(contracts), rng.randint(1, 8))
        }
        for name, oi in open_interest.items():
            hourly_values = [(9, oi and 5, 2), (10, oi, None), (11, None, 1)]
            bars += [
                make_bar(name, f"{day} {hour:02d}:00:00", 1, oi=bar_oi, volume=volume)
                for hour, bar_oi, volume in hourly_values
            ]
        chain = [(*contracts[name], oi or 0) for name, oi in open_interest.items()]
        call_oi, put_oi = (
            [oi for _, option_type, oi in chain if option_type == target_type]
            for target_type in (3, 4)
        )
        payouts = {
            settlement_price: sum(
                max(
                    (
                        settlement_price - strike
                        if option_type == 3
                        else strike - settlement_price
                    ),
                    0,
                )
                * oi
                for strike, option_type, oi in chain
            )
            for settlement_price in sorted(strike for strike, _, _ in chain)
        }
        totals = (
            sum(call_oi),
            sum(put_oi),
            3 * len(call_oi),
            3 * len(put_oi),
            sum(put_oi) / sum(call_oi) if sum(call_oi) else None,
        )
        expected.append(
            (
                "IDX",
                "2021-07-15",
                day,
                len(payouts),
                *totals,
                min(payouts, key=payouts.get),
            )
        )
    master_rows = [option(name, *terms) for name, terms in contracts.items()]
    data_dir = write_tables(tmp_path, instrument_master=master_rows, fo_bars=bars)
    assert (
        collect_sorted_rows(derivatives.option_chain_summary(spark, data_dir))
        == expected
    )


def solve_by_bisection(
    close: float, spot: float | None, strike: float, sign: int, years_to_expiry: float
) -> tuple:
    if spot is None or min(spot, strike, years_to_expiry) <= 0:
        return None, None

    def normal_cdf(x: float) -> float:
        return erfc(-x / sqrt(2)) / 2

    def compute_time_value_and_delta(volatility: float) -> tuple[float, float]:
        std_dev = volatility * sqrt(years_to_expiry)
        otm_sign = 1 if strike > spot else -1
        d1 = log(spot / strike) / std_dev + std_dev / 2
        return otm_sign * (
            spot * normal_cdf(otm_sign * d1)
            - strike * normal_cdf(otm_sign * (d1 - std_dev))
        ), sign * normal_cdf(sign * d1)

    target_time_value = round(close - max(sign * (spot - strike), 0), 2)
    low = 0.001
    high = 10.0
    if not (
        0 < target_time_value < min(spot, strike)
        and compute_time_value_and_delta(low)[0]
        <= target_time_value
        <= compute_time_value_and_delta(high)[0]
    ):
        return None, None
    for _ in range(60):
        mid = (low + high) / 2
        low, high = (
            (mid, high)
            if compute_time_value_and_delta(mid)[0] < target_time_value
            else (low, mid)
        )
    return low, compute_time_value_and_delta(low)[1]


def test_implied_volatility_matches_bisection_from_deep_otm_to_deep_itm(
    spark, tmp_path
):
    expiry = datetime(2021, 7, 15, 15, 30)
    spots = {
        -60: 15000,
        0: 15000,
        1: 15000,
        60: 15000.5,
        99: None,
        999: 0,
        86400: 15000,
        3e6: 15000,
        1e8: 15000,
    }
    strikes = (0, 100, 12000, 14950, 15000, 15050, 18000, 900000)
    master_rows, bars, expected = [], [], {}
    for strike, sign, time_value in product(
        strikes, (1, -1), (-1, 0, 0.01, 2.5, 99.99, 400, 11000, 14999.99, 15000)
    ):
        name = f"{strike} {sign} {time_value}"
        master_rows.append(option(name, strike, 3 if sign > 0 else 4))
        for seconds_to_expiry, spot in spots.items():
            bar_time = expiry - timedelta(seconds=seconds_to_expiry)
            close = round(max(sign * ((spot or 0) - strike), 0) + time_value, 2)
            bars.append(make_bar(name, str(bar_time), close))
            solution = solve_by_bisection(
                close, spot, strike, sign, seconds_to_expiry / 86400 / 365
            )
            expected[name, bar_time] = (
                solution
                if None in solution
                else pytest.approx(solution, rel=1e-6, abs=0)
            )
    data_dir = write_tables(
        tmp_path,
        instrument_master=master_rows,
        fo_bars=bars,
        equity_bars=[
            make_bar("SPOT", str(expiry - timedelta(seconds=seconds_to_expiry)), spot)
            for seconds_to_expiry, spot in spots.items()
        ],
        watchlist=[{"name": "IDX", "kind": "index", "spot_name": "SPOT"}],
    )
    actual = derivatives.option_implied_volatility(spark, data_dir).collect()
    assert (
        len(actual) == len(expected) and sum(row.iv is not None for row in actual) > 150
    )
    assert [
        row
        for row in actual
        if (row.iv, row.delta) != expected[row.contract, row.datetime]
    ] == []
