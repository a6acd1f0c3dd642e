"""Update the business tables: run results, subscription renewals and exports with legacy schemas."""

from collections.abc import Mapping
from datetime import datetime, timedelta
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit, localtimestamp
from pyspark.sql.types import StructType

from tickloom.functions.clock import timestamp_ntz_literal
from tickloom.operators.catalogue import TERM_DAYS, find_expired_subscriptions
from tickloom.operators.positions import attribute_fills, run_results
from tickloom.relational.maintenance import (
    ConstraintError,
    assign_ids,
    validate_insert,
    conform_to_schema,
    with_defaults,
)
from tickloom.relational.quality import ColumnRules
from tickloom.relational.screening import get_valid_rows, get_rejected_rows
from tickloom.schemas import CONFORMED_SUBSCRIBERS
from tickloom.storage.store import StoredTable, run_concurrently
from tickloom.storage.updates import KEY_BUCKETS, BucketedTable
from tickloom.storage.workspace import materialize

REQUIRED_SUBSCRIBER_COLUMNS = (
    "id",
    "customer_id",
    "strategy_id",
    "run_counter",
    "is_active",
)

# Maps legacy subscriber column names to current ones. The legacy schema also had no broker column.
LEGACY_SUBSCRIBER_COLUMN_MAP = {
    "status": "is_active",
    "start_time": "start_date",
    "end_time": "end_date",
}


class RunResultStore:
    """Table of profit per subscriber and run, bucketed by subscriber into ``buckets`` buckets."""

    def __init__(self, spark: SparkSession, base_path: str, buckets: int = KEY_BUCKETS):
        self.table = BucketedTable(
            spark, f"{base_path}/run_results", "subscriber_id", buckets
        )
        self.quarantine = BucketedTable(spark, f"{base_path}/quarantine", "id", buckets)

    def post(self, positions_df: DataFrame, events_df: DataFrame) -> DataFrame:
        """Upsert the results of the runs these fills belong to, and return the full table.

        Only the affected subscribers' buckets are rewritten. The ``quarantine`` table is updated
        for these fills; its other rows are unchanged.
        """
        fills_df = materialize(
            attribute_fills(positions_df, events_df), "attributed-fills"
        )
        results_df = run_results(fills_df).withColumn("created_at", localtimestamp())
        run_concurrently(
            positions_df.sparkSession,
            lambda: self.table.replace(
                results_df, get_valid_rows(fills_df), ["subscriber_id", "run_counter"]
            ),
            lambda: self.quarantine.replace(
                get_rejected_rows(fills_df).drop("sign", "value"), fills_df
            ),
        )
        return self.table.read()


def renew_subscriptions(
    table: StoredTable, strategies_df: DataFrame, quarantine: StoredTable, now: datetime
) -> DataFrame:
    """Append a new term for every expired subscription that is still active, and return the new rows.

    A renewal references its predecessor in ``renewed_from``, so no subscription is renewed twice.
    Subscriptions to unknown strategies are written to ``quarantine`` instead.
    """
    today = now.date()
    existing_df = table.read()
    renewed_ids_df = existing_df.filter("renewed_from IS NOT NULL").selectExpr(
        "renewed_from AS id"
    )
    expired_df = find_expired_subscriptions(
        existing_df.join(renewed_ids_df, "id", "left_anti"), strategies_df, today
    )
    quarantine.replace(get_rejected_rows(expired_df))

    renewals_df = get_valid_rows(expired_df).select(
        "customer_id",
        "strategy_id",
        "broker_id",
        lit("Y").alias("is_active"),
        lit(today).alias("start_date"),
        lit(today + timedelta(days=TERM_DAYS)).alias("end_date"),
        col("id").alias("renewed_from"),
    )
    defaults = {
        "run_counter": 0,
        "created_at": timestamp_ntz_literal(now),
        "updated_at": timestamp_ntz_literal(now),
    }
    new_df = with_defaults(
        assign_ids(renewals_df, existing_df, ["renewed_from"]),
        existing_df.schema,
        defaults,
    )
    validate_insert(
        existing_df, new_df, ["id"], ColumnRules(required=REQUIRED_SUBSCRIBER_COLUMNS)
    )
    return table.append(new_df)


def conform_subscriber_exports(
    spark: SparkSession, exports: Mapping[str, StructType], base_path: str
) -> DataFrame:
    """Write Parquet ``exports``, a mapping of path to declared schema, as one table in the current schema."""

    def read_export(path: str, schema: StructType) -> DataFrame:
        # Spark null-fills declared columns that are missing from the files, which would hide their absence.
        file_columns = spark.read.parquet(path).columns
        df = (
            spark.read.schema(schema)
            .parquet(path)
            .select([name for name in schema.names if name in file_columns])
        )
        try:
            return conform_to_schema(
                df,
                CONFORMED_SUBSCRIBERS,
                LEGACY_SUBSCRIBER_COLUMN_MAP,
                REQUIRED_SUBSCRIBER_COLUMNS,
            )
        except ConstraintError as error:
            raise ConstraintError(f"{path}: {error}") from None

    conformed_df = reduce(
        lambda acc, df: acc.unionByName(df),
        (read_export(*export) for export in exports.items()),
    )
    return StoredTable(spark, f"{base_path}/subscribers").replace(conformed_df)
