"""Query the strategy catalogue, including parameter sets and subscriptions."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    date_add,
    isnull,
    lit,
    substring,
)

from tickloom.functions.codes import parse_yes_no
from tickloom.functions.money import AMOUNT_TYPE
from tickloom.relational.joins import lookup_join, salted_join
from tickloom.relational.ordering import rank_descending
from tickloom.relational.screening import first_rejection_reason

TERM_DAYS = 30
VOWELS = ("a", "e", "i", "o", "u")


def filter_priced_above(strategies: DataFrame, price: int) -> DataFrame:
    """Return the strategies whose monthly price is strictly above ``price``."""
    return strategies.filter(col("price_per_month") > price)


def filter_by_name(
    df: DataFrame, initials: Sequence[str] = VOWELS, suffix: str = "er"
) -> DataFrame:
    """Return the rows whose ``name`` starts with one of ``initials`` and ends with ``suffix`` (case-sensitive)."""
    return df.filter(
        substring("name", 1, 1).isin(*initials) & col("name").endswith(suffix)
    )


def strategies_with_params(
    strategies: DataFrame, params: DataFrame, strategy_ids: Sequence[int] = ()
) -> DataFrame:
    """Join each parameter set to its strategy, optionally filtering by ``strategy_ids``."""
    strategy_lookup = strategies.withColumnsRenamed(
        {"id": "strategy_id", "name": "strategy_name"}
    )
    if strategy_ids:
        strategy_lookup = strategy_lookup.filter(col("strategy_id").isin(*strategy_ids))
    return lookup_join(params, strategy_lookup, "strategy_id").selectExpr(
        "id AS params_id",
        "strategy_id",
        "strategy_name",
        "min_multiplier",
        "capital_required",
        "price_per_month",
        "description",
        "name AS params_name",
        "script_name",
        "array_join(start_time, ',') AS start_times",
        "repair_time",
        "end_time",
        "target",
        "stop_loss",
    )


def subscriptions_with_params(
    subscribers: DataFrame, params: DataFrame, keep_unmatched: bool = False
) -> DataFrame:
    """Join each subscription to every parameter set of its strategy.

    With ``keep_unmatched``, subscriptions whose strategy has no parameter set are also returned.
    """
    param_sets = params.selectExpr(
        "id AS params_id", "strategy_id", "script_name", "underlying"
    )
    return salted_join(
        subscribers,
        param_sets,
        "strategy_id",
        "id",
        "left" if keep_unmatched else "inner",
    ).selectExpr(
        "id AS subscriber_id",
        "params_id",
        "strategy_id",
        "customer_id",
        "broker_id",
        "is_active",
        "script_name",
        "underlying",
    )


def with_subscription_term(
    subscribers: DataFrame, today: date, term_days: int = TERM_DAYS
) -> DataFrame:
    """Add ``term_end`` (``end_date``, or ``term_days`` after the start if null) and ``in_term`` as of ``today``."""
    term_end = coalesce("end_date", date_add("start_date", term_days))
    in_term = parse_yes_no(col("is_active")) & lit(today).between(
        col("start_date"), term_end
    )
    return subscribers.withColumns(
        {"term_end": term_end, "in_term": in_term.eqNullSafe(True)}
    )


def find_expired_subscriptions(
    subscribers: DataFrame, strategies: DataFrame, today: date
) -> DataFrame:
    """Return active subscriptions whose term has ended, with a rejection ``reason`` if the strategy is unknown."""
    expired = with_subscription_term(subscribers, today).filter(
        parse_yes_no(col("is_active")) & (col("term_end") < today)
    )
    known_strategies = strategies.selectExpr("id AS strategy_id", "true AS is_known")
    reason = first_rejection_reason(unknown_strategy=isnull("is_known")).alias("reason")
    return lookup_join(expired, known_strategies, "strategy_id", "left").select(
        *subscribers.columns, reason
    )


def rank_strategies_by_profit(
    strategies: DataFrame, subscribers: DataFrame, run_results: DataFrame, today: date
) -> DataFrame:
    """Rank all strategies by total P&L, with their subscription counts, monthly fees and run counts."""
    subscriber_stats = run_results.groupBy(col("subscriber_id").alias("id")).agg(
        count("*").alias("runs"),
        count_if(col("pnl") > 0).alias("winning_runs"),
        F.sum("pnl").alias("pnl"),
    )
    strategy_stats = (
        with_subscription_term(subscribers, today)
        .join(subscriber_stats, "id", "left")
        .groupBy("strategy_id")
        .agg(
            count("*").alias("subscriptions"),
            count_if("in_term").alias("live_subscriptions"),
            *(
                F.sum(column).alias(column)
                for column in ("runs", "winning_runs", "pnl")
            ),
        )
    )
    leaderboard = (
        strategies.withColumnRenamed("id", "strategy_id")
        .join(strategy_stats, "strategy_id", "left")
        .fillna(
            0, ["subscriptions", "live_subscriptions", "runs", "winning_runs", "pnl"]
        )
        .selectExpr(
            "strategy_id",
            "name",
            "subscriptions",
            "live_subscriptions",
            f"cast(live_subscriptions * price_per_month AS {AMOUNT_TYPE}) AS monthly_fees",
            "runs",
            "winning_runs",
            f"cast(pnl AS {AMOUNT_TYPE}) AS pnl",
        )
    )
    return rank_descending(leaderboard, "pnl", row_id="strategy_id", name="pnl_rank")
