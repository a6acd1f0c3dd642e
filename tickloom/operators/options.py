"""Index option analytics computed from bars: open interest by strike and implied volatility."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    greatest,
    inline,
    isnotnull,
    lit,
    log,
    max_by,
    sqrt,
    struct,
    when,
)

from tickloom.functions import codes
from tickloom.functions.arrays import evaluate_once
from tickloom.functions.black_scholes import implied_deviation, normal_cdf
from tickloom.functions.clock import (
    SECONDS_PER_DAY,
    SESSION_CLOSE_SECONDS,
    seconds_interval,
)
from tickloom.functions.money import safe_divide, sum_where
from tickloom.operators.bars import get_listed_bars
from tickloom.operators.contracts import compute_atm_strikes
from tickloom.operators.instruments import filter_index_options
from tickloom.relational.joins import lookup_join

MIN_VOLATILITY, MAX_VOLATILITY = 0.001, 10.0
YEAR_SECONDS = 365 * SECONDS_PER_DAY

_CHAIN_DAY_KEY = ("underlying", "expiry", "trade_date")


def option_bars(fo_bars: DataFrame, master: DataFrame) -> DataFrame:
    """Return the valid bars of listed index calls and puts, with ``strike`` and ``is_call`` columns."""
    listings = filter_index_options(master).filter(
        col("option_type").isin(*codes.OPTION_TYPES)
    )
    bars = get_listed_bars(
        fo_bars, listings, "strike_price", "option_type"
    ).withColumnRenamed("strike_price", "strike")
    return bars.withColumn("is_call", col("option_type") == codes.CALL)


def summarize_option_chain(bars: DataFrame) -> DataFrame:
    """Compute closing open interest, volume, put-call ratio and ``max_pain`` per index, expiry and day.

    ``bars`` is the output of :func:`option_bars`. Max pain is the strike that minimises the payout
    of open contracts if the index settles there; ties go to the lowest strike. Payouts are computed with
    running sums over each chain's strikes to avoid a self-join.
    """
    is_call = col("is_call")
    strike = col("strike")
    totals = {
        f"{side}_{measure}": sum_where(condition, col(measure))
        for measure in ("oi", "volume")
        for side, condition in (("call", is_call), ("put", ~is_call))
    }
    total_oi = col("call_oi") + col("put_oi")
    chain_window = Window.partitionBy(*_CHAIN_DAY_KEY)
    strike_window = chain_window.orderBy("strike")
    # Put payoff = call payoff + strike - settlement price. The put strike term is constant across
    # settlement prices, so it is omitted.
    payout = strike * (
        F.sum(total_oi).over(strike_window) - F.sum("put_oi").over(chain_window)
    ) - F.sum(strike * total_oi).over(strike_window)
    return (
        bars.groupBy(*_CHAIN_DAY_KEY, "strike", "is_call", "contract")
        .agg(
            max_by("oi", when(isnotnull("oi"), col("datetime"))).alias("oi"),
            F.sum("volume").alias("volume"),
        )
        .repartition(*_CHAIN_DAY_KEY)
        .groupBy(*_CHAIN_DAY_KEY, "strike")
        .agg(*(total.alias(name) for name, total in totals.items()))
        .withColumn("payout", payout)
        .groupBy(*_CHAIN_DAY_KEY)
        .agg(
            count("*").cast("int").alias("strikes"),
            *(F.sum(name).alias(name) for name in totals),
            safe_divide(F.sum("put_oi"), F.sum("call_oi")).alias("put_call_ratio"),
            F.min(struct("payout", "strike"))["strike"].alias("max_pain"),
        )
    )


def compute_implied_volatility(
    bars: DataFrame, equity_bars: DataFrame, watchlist: DataFrame
) -> DataFrame:
    """Compute annualised implied volatility (``iv``) and ``delta`` from each close in :func:`option_bars`.

    Both are null unless spot, strike, time to expiry and time value are all positive and the volatility
    is between 0.001 and 10. Time to expiry is measured to the session close on the expiry date.
    """
    spot = col("spot")
    strike = col("strike")
    close = col("close")
    sign = when(col("is_call"), 1).otherwise(-1)
    time_value = close - greatest(sign * (spot - strike), lit(0))
    time_to_expiry = (
        col("expiry").cast("timestamp_ntz")
        + seconds_interval(SESSION_CLOSE_SECONDS)
        - col("datetime")
    )
    years = time_to_expiry.cast("decimal(20,6)").cast("double") / YEAR_SECONDS

    def when_solvable(value: Column, name: str) -> Column:
        return when(
            (time_value > 0)
            & (time_value < spot)
            & (time_value < strike)
            & (years > 0),
            value,
        ).alias(name)

    solver_inputs = struct(
        when_solvable(time_value / sqrt(spot * strike), "time_value"),
        when_solvable(log(safe_divide(spot, strike)), "log_ratio"),
        when_solvable(sqrt(years), "root_years"),
    )
    deviation = col("deviation")
    log_moneyness = col("log_ratio")
    iv = deviation / col("root_years")
    is_in_range = iv.between(MIN_VOLATILITY, MAX_VOLATILITY)
    spot_prices = compute_atm_strikes(equity_bars, watchlist).drop("strike")
    return (
        lookup_join(bars, spot_prices, ["underlying", "datetime"], "left")
        .select("*", inline(array(solver_inputs)))
        .withColumn(
            "deviation",
            evaluate_once(implied_deviation(col("time_value"), F.abs(log_moneyness))),
        )
        .select(
            "contract",
            "datetime",
            "underlying",
            "expiry",
            "strike",
            codes.option_type_name(col("option_type")).alias("option_type"),
            "close",
            "spot",
            when(is_in_range, iv).alias("iv"),
            when(
                is_in_range,
                sign * normal_cdf(sign * (log_moneyness / deviation + deviation / 2)),
            ).alias("delta"),
        )
    )
