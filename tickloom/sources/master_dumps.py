"""Parse instrument master dumps, which are pages of pipe-delimited lines in 'master' responses."""

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    coalesce,
    col,
    get,
    isnotnull,
    isnull,
    posexplode_outer,
    size,
    split,
    when,
)
from pyspark.sql.types import StructType

from tickloom.functions import codes
from tickloom.functions.arrays import evaluate_once
from tickloom.functions.text import strip, parse_field
from tickloom.relational.joins import spread
from tickloom.relational.ordering import first_per_group
from tickloom.relational.screening import get_valid_rows, first_rejection_reason
from tickloom.schemas import INSTRUMENT_MASTER
from tickloom.sources.responses import filter_calls_by_route, parse_envelopes


@dataclass(frozen=True)
class DumpLayout:
    """The format of a segment's dump: its line schema and the series to keep (all, if empty)."""

    segment: int
    fields: StructType
    series: tuple[str, ...] = ()


DERIVATIVES_DUMP = DumpLayout(codes.DERIVATIVES, INSTRUMENT_MASTER[:18])
CASH_DUMP = DumpLayout(codes.CASH, INSTRUMENT_MASTER[:13], codes.EQUITY_SERIES)


def decode_dump_lines(calls: DataFrame, layout: DumpLayout) -> DataFrame:
    """Return one typed row per non-blank line, and one per failed or unparseable response.

    Empty, missing and malformed fields are null. A line with too many fields or no instrument id
    gets a rejection ``reason`` and keeps its raw text in ``payload``.
    """
    # Repartition because a day's large pages are fetched in one burst and are clustered in the log.
    dumps = spread(
        filter_calls_by_route(calls, "master").filter(col("segment") == layout.segment),
        "call_id",
    )
    pages = (
        parse_envelopes(dumps)
        .withColumn(
            "failure",
            coalesce(
                "failure", first_rejection_reason(result_not_text=isnull("result_text"))
            ),
        )
        .withColumn("body", when(isnotnull("failure"), col("body")))
    )
    raw_lines = when(isnull("failure"), split("result_text", "\n"))
    lines = (
        pages.select(
            "call_id",
            "called_at",
            "failure",
            "body",
            posexplode_outer(raw_lines).alias("offset", "line"),
        )
        .filter(isnotnull("failure") | (strip(col("line")) != ""))
        .withColumn("fields", evaluate_once(split(strip(col("line")), r"\s*\|\s*")))
    )
    typed_columns = {
        field.name: parse_field(get("fields", i), field.dataType)
        for i, field in enumerate(layout.fields)
    }
    rejection_reason = first_rejection_reason(
        too_many_fields=size("fields") > len(layout.fields),
        no_instrument_id=isnull("exchange_instrument_id"),
    )
    return (
        lines.withColumns(typed_columns)
        .withColumn("reason", coalesce("failure", rejection_reason))
        .selectExpr(
            "to_date(called_at) AS snapshot_date",
            "called_at",
            "call_id",
            "offset + 1 AS line_no",
            *typed_columns,
            "reason",
            "CASE WHEN reason IS NOT NULL THEN coalesce(line, body) END AS payload",
        )
    )


def build_daily_snapshots(lines: DataFrame, layout: DumpLayout) -> DataFrame:
    """Deduplicate to the first valid line per day and instrument, so repeated fetches are idempotent."""
    valid_df = get_valid_rows(lines)
    if layout.series:
        valid_df = valid_df.filter(col("series").isin(*layout.series))
    fetch_order = ["called_at", "call_id", "line_no"]
    return first_per_group(
        valid_df, ["exchange_instrument_id", "snapshot_date"], fetch_order
    ).drop(*fetch_order)
