"""Queries on strategies, their parameter sets and subscriptions."""

from collections.abc import Mapping, Sequence
from datetime import date, datetime
from types import MappingProxyType

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from tickloom.jobs.ledger import conform_subscriber_exports, renew_subscriptions
from tickloom.operators import catalogue
from tickloom.operators.positions import attribute_fills, run_results
from tickloom.plans.defaults import EVENING, TODAY
from tickloom.relational.maintenance import update_rows
from tickloom.schemas import LEGACY_SUBSCRIBERS, SUBSCRIBERS
from tickloom.sources.tables import Tables
from tickloom.storage.store import StoredTable
from tickloom.storage.workspace import new_scratch_path


def price_filter(spark: SparkSession, data_dir: str, *, above: int = 1000) -> DataFrame:
    """List the strategies whose monthly price exceeds ``above``."""
    return catalogue.filter_priced_above(
        Tables(spark, data_dir)["strategies"], above
    ).select("id", "name", "price_per_month")


def name_pattern_filter(
    spark: SparkSession,
    data_dir: str,
    *,
    initials: Sequence[str] = catalogue.VOWELS,
    suffix: str = "er",
) -> DataFrame:
    """Filter strategies by the initial and suffix of their name (by default, a lowercase vowel and 'er')."""
    return catalogue.filter_by_name(
        Tables(spark, data_dir)["strategies"], initials, suffix
    ).select("id", "name")


def strategy_with_params(
    spark: SparkSession, data_dir: str, *, ids: Sequence[int] = ()
) -> DataFrame:
    """Join each strategy to its parameter sets."""
    tables = Tables(spark, data_dir)
    return catalogue.strategies_with_params(
        tables["strategies"], tables["strategy_params"], ids
    )


def subscriber_params_join(
    spark: SparkSession, data_dir: str, *, keep_unmatched: bool = False
) -> DataFrame:
    """Join subscriptions to the parameter sets of their strategy."""
    tables = Tables(spark, data_dir)
    return catalogue.subscriptions_with_params(
        tables["subscribers"], tables["strategy_params"], keep_unmatched
    )


def subscription_term(
    spark: SparkSession, data_dir: str, *, today: date = TODAY
) -> DataFrame:
    """Compute each subscription's end date and flag those that are active and within their term."""
    terms = catalogue.with_subscription_term(
        Tables(spark, data_dir)["subscribers"], today
    )
    return terms.select(
        "id", "customer_id", "strategy_id", "start_date", "term_end", "in_term"
    )


def strategy_scoreboard(
    spark: SparkSession, data_dir: str, *, today: date = TODAY
) -> DataFrame:
    """Rank strategies by the P&L of their subscribers' runs, including active subscriptions and their fees."""
    tables = Tables(spark, data_dir)
    runs = run_results(attribute_fills(tables["positions"], tables["order_events"]))
    return catalogue.rank_strategies_by_profit(
        tables["strategies"], tables["subscribers"], runs, today
    )


def subscription_renewal(
    spark: SparkSession,
    data_dir: str,
    *,
    now: datetime = EVENING,
    output: str | None = None,
) -> DataFrame:
    """Add a new 30-day term for each active subscription whose term has expired, in a stored copy of the table."""
    tables = Tables(spark, data_dir)
    output_dir = output or new_scratch_path(spark, "renewals")
    table = StoredTable(spark, f"{output_dir}/subscribers")
    if not table.exists():
        table.replace(
            tables["subscribers"].withColumn("renewed_from", lit(None).cast("long"))
        )
    renew_subscriptions(
        table, tables["strategies"], StoredTable(spark, f"{output_dir}/quarantine"), now
    )
    return table.read()


def strategy_update(
    spark: SparkSession,
    data_dir: str,
    *,
    condition: str = "id = 504",
    values: Mapping[str, object] = MappingProxyType({"capital_required": "1000.00"}),
    now: datetime = EVENING,
    output: str | None = None,
) -> DataFrame:
    """Update the rows matching ``condition`` in a stored copy of the strategies, and set their update timestamp."""
    table = StoredTable(
        spark, f"{output or new_scratch_path(spark, 'strategy-update')}/strategies"
    )
    if not table.exists():
        table.replace(Tables(spark, data_dir)["strategies"])
    return table.replace(update_rows(table.read(), condition, values, now))


def conform_subscribers(
    spark: SparkSession,
    data_dir: str,
    *,
    older_exports: Sequence[str] = (),
    output: str | None = None,
) -> DataFrame:
    """Conform the subscribers and any legacy exports to the current schema, and write them as one table."""
    schemas_by_path = {
        Tables(spark, data_dir).path("subscribers"): SUBSCRIBERS,
        **dict.fromkeys(older_exports, LEGACY_SUBSCRIBERS),
    }
    return conform_subscriber_exports(
        spark, schemas_by_path, output or new_scratch_path(spark, "subscribers")
    )
