"""Maintain the accounting tables: expiry settlements and daily statements."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from tickloom.operators.settlement import SETTLEMENT_KEY
from tickloom.relational.screening import get_rejected_rows
from tickloom.storage.store import StoredTable, run_concurrently
from tickloom.storage.updates import replace_days
from tickloom.storage.workspace import materialize


class AccountingStore:
    """The ``settlements`` (partitioned by expiry), ``statements`` (by day) and ``unsettled`` (needs review) tables.

    Writing a date range overwrites exactly that range, so reruns are idempotent.
    """

    def __init__(self, spark: SparkSession, base_path: str):
        self.spark = spark
        self.settlements = StoredTable(
            spark, f"{base_path}/settlements", ["expiry"], SETTLEMENT_KEY
        )
        self.statements = StoredTable(
            spark, f"{base_path}/statements", ["trade_date"], ["account_id"]
        )
        self.unsettled = StoredTable(spark, f"{base_path}/unsettled")

    def book_settlements(
        self, expired_df: DataFrame, since: date | None, today: date
    ) -> DataFrame:
        """Write the output of ``settlement.settle_expiries`` for a date range, and return all settlements.

        A position without a closing level is booked with null amounts and stays in ``unsettled`` until a rerun
        finds one.
        """
        expired_df = materialize(expired_df, "expired")
        unsettled_df = get_rejected_rows(expired_df).select(
            *SETTLEMENT_KEY, "underlying", "expiry", "net_qty", "reason"
        )
        outside_range = (
            f"expiry NOT BETWEEN DATE '{since or date.min}' AND DATE '{today}'"
        )
        run_concurrently(
            self.spark,
            lambda: replace_days(
                self.settlements, expired_df.drop("reason"), since, today
            ),
            lambda: self.unsettled.merge(
                unsettled_df,
                lambda existing_df, new_df: existing_df.filter(outside_range).union(
                    new_df
                ),
            ),
        )
        return self.settlements.read()

    def close_days(
        self, statements_df: DataFrame, first_day: date | None, last_day: date | None
    ) -> DataFrame:
        """Write the output of ``statements.build_daily_statements`` for a date range, and return all statements."""
        replace_days(self.statements, statements_df, first_day, last_day)
        return self.statements.read()
