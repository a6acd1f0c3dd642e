"""Data quality audits to run after a load and before relying on a backtest."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from tickloom.operators import reconciliation
from tickloom.operators.bars import MAX_NAME_LENGTH, PRICE_COLUMNS
from tickloom.relational import quality
from tickloom.schemas import TABLE_SCHEMAS
from tickloom.sources.tables import Tables

UNIQUE_KEYS = {
    "fo_bars": ("name", "datetime"),
    "equity_bars": ("name", "datetime"),
    "positions": ("id",),
}

# Each entry is (child table, child column, parent table, parent column).
FOREIGN_KEYS = (
    ("strategy_params", "strategy_id", "strategies", "id"),
    ("subscribers", "strategy_id", "strategies", "id"),
    ("positions", "strategy_id", "strategies", "id"),
    ("order_events", "subscriber_id", "subscribers", "id"),
    ("positions", "order_id", "order_events", "order_id"),
)

BAR_RULES = quality.ColumnRules(
    required=("name", "datetime"),
    max_length={"name": MAX_NAME_LENGTH},
    whole_digits=dict.fromkeys(PRICE_COLUMNS, 5),
)


def table_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the rows of every table."""
    tables = Tables(spark, data_dir)
    return quality.count_table_rows({name: tables[name] for name in TABLE_SCHEMAS})


def duplicate_rows(
    spark: SparkSession,
    data_dir: str,
    *,
    first_day: date | None = None,
    last_day: date | None = None
) -> DataFrame:
    """List the raw derivative bars that occur more than once, with their count."""
    return quality.find_duplicate_rows(
        Tables(spark, data_dir).days("fo_bars", first_day, last_day)
    )


def key_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find duplicate keys in bars and positions, distinguishing exact duplicates from conflicting versions."""
    tables = Tables(spark, data_dir)
    findings = quality.union_findings(
        quality.find_key_violations(tables[name], key).withColumn(
            "table_name", lit(name)
        )
        for name, key in UNIQUE_KEYS.items()
    )
    return findings.select(
        "table_name", "name", "datetime", "id", "row_count", "versions"
    )


def column_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the raw bars that violate a not-null, length or precision constraint."""
    tables = Tables(spark, data_dir)
    findings = quality.union_findings(
        quality.find_column_violations(
            tables[name], BAR_RULES, ["name", "datetime"]
        ).withColumn("table_name", lit(name))
        for name in ("fo_bars", "equity_bars")
    )
    return findings.select("table_name", "name", "datetime", "column_name", "rule")


def orphan_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the rows whose foreign key references a missing strategy, subscriber or order."""
    tables = Tables(spark, data_dir)
    return quality.union_findings(
        quality.orphan_rows(
            tables[child_table], child_column, tables[parent_table], parent_column
        ).select(
            lit(child_table).alias("child_table"),
            lit(child_column).alias("child_column"),
            col("id").alias("child_id"),
            col(child_column).alias("missing_value"),
        )
        for child_table, child_column, parent_table, parent_column in FOREIGN_KEYS
    ).distinct()


def bar_gap_audit(
    spark: SparkSession,
    data_dir: str,
    *,
    first_day: date | None = None,
    last_day: date | None = None
) -> DataFrame:
    """Find gaps in each contract's intraday bars, using the bars of its underlying index as the reference."""
    tables = Tables(spark, data_dir)
    fo_bars, equity_bars = (
        tables.days(name, first_day, last_day) for name in ("fo_bars", "equity_bars")
    )
    return reconciliation.find_bar_gaps(
        fo_bars, equity_bars, tables["instrument_master"], tables["watchlist"]
    )


def tick_bar_reconciliation(
    spark: SparkSession,
    data_dir: str,
    *,
    first_day: date | None = None,
    last_day: date | None = None
) -> DataFrame:
    """Reconcile derivative ticks with each day's bar price range to find bad prices and contracts with no bars."""
    tables = Tables(spark, data_dir)
    ticks, fo_bars = (
        tables.days(name, first_day, last_day) for name in ("ticks", "fo_bars")
    )
    return reconciliation.reconcile_ticks_with_bars(
        ticks, fo_bars, tables["instrument_master"]
    )


def order_position_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the orders whose quantity filled at the broker differs from the quantity booked."""
    tables = Tables(spark, data_dir)
    return reconciliation.reconcile_orders_with_positions(
        tables["order_events"], tables["positions"]
    )
