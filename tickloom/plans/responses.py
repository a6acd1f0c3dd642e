"""Queries on archived broker API responses."""

from pyspark.sql import DataFrame, SparkSession

from tickloom.relational.screening import get_valid_rows, get_rejected_rows
from tickloom.sources import responses
from tickloom.sources.quotes import decode_quotes
from tickloom.sources.tables import Tables
from tickloom.storage.store import replace_tables
from tickloom.storage.workspace import cached, new_scratch_path


def response_ingest(
    spark: SparkSession, data_dir: str, *, output: str | None = None
) -> DataFrame:
    """Split the responses into a results table and a table of classified errors with their response bodies."""
    with cached(
        responses.classify_responses(Tables(spark, data_dir).for_parsing("api_calls"))
    ) as calls:
        output_tables = replace_tables(
            output or new_scratch_path(spark, "responses"),
            results=calls.filter("outcome = 'ok'").drop("body"),
            errors=calls.filter("outcome != 'ok'"),
        )
    return output_tables["results"].unionByName(output_tables["errors"].drop("body"))


def account_snapshots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest saved profile and balance for each account."""
    return responses.build_account_snapshots(Tables(spark, data_dir)["api_calls"])


def quote_ingest(
    spark: SparkSession, data_dir: str, *, output: str | None = None
) -> DataFrame:
    """Decode the double-encoded quote responses into one price row per quote."""
    with cached(
        decode_quotes(Tables(spark, data_dir).for_parsing("api_calls"))
    ) as quotes:
        return replace_tables(
            output or new_scratch_path(spark, "quotes"),
            quotes=get_valid_rows(quotes),
            quarantine=get_rejected_rows(quotes, "call_id", "quote_no"),
        )["quotes"]
