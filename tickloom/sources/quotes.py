"""Parse quote responses, in which ``result.listQuotes`` is an array of JSON-encoded strings."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    coalesce,
    col,
    isnotnull,
    isnull,
    posexplode_outer,
    when,
)

from tickloom.functions.arrays import evaluate_once
from tickloom.functions.codes import translate
from tickloom.functions.json_values import (
    json_number,
    parse_json_object,
    json_text,
    json_field,
)
from tickloom.functions.money import PRICE_TYPE
from tickloom.relational.ordering import max_row_per_key
from tickloom.relational.screening import first_rejection_reason
from tickloom.sources.responses import (
    filter_calls_by_route,
    get_successful_responses,
    parse_envelopes,
    cast_result,
)

# The broker's message codes, and the JSON path of the price for each.
TRADE_QUOTE, INDEX_QUOTE = 1501, 1504
PRICE_JSON_PATHS = {TRADE_QUOTE: "$.LastTradedPrice", INDEX_QUOTE: "$.IndexValue"}


def decode_quotes(calls: DataFrame) -> DataFrame:
    """Return one row per quote, numbered from 0 within its call, and one per failed response.

    Rows without a price get a rejection ``reason`` and keep their raw text in ``payload``. Supports streaming input.
    """
    raw_quotes = when(isnull("failure"), cast_result("array<string>", "listQuotes"))
    entries = (
        parse_envelopes(filter_calls_by_route(calls, "quotes"))
        .withColumn("body", when(isnotnull("failure"), col("body")))
        .select(
            "call_id",
            "called_at",
            "failure",
            "body",
            posexplode_outer(raw_quotes).alias("quote_no", "text"),
        )
        .filter("failure IS NOT NULL OR quote_no IS NOT NULL")
        .withColumn("quote", evaluate_once(parse_json_object(col("text"))))
    )
    quote = col("quote")
    message_code = col("message_code")
    prices_by_code = [
        (code, json_number(quote, path, PRICE_TYPE))
        for code, path in PRICE_JSON_PATHS.items()
    ]
    rejection_reason = first_rejection_reason(
        unreadable_quote=quote.isNull(),
        unknown_message_code=message_code.isNull()
        | ~message_code.isin(*PRICE_JSON_PATHS),
        no_price=isnull("price"),
    )
    return (
        entries.withColumn("message_code", json_number(quote, "$.MessageCode", "int"))
        .withColumn("price", translate(message_code, prices_by_code))
        .select(
            "call_id",
            "quote_no",
            col("called_at").alias("ts"),
            "message_code",
            json_field(quote, "$.ExchangeSegment", "int").alias("segment"),
            json_field(quote, "$.ExchangeInstrumentID", "long").alias("instrument_id"),
            json_text(quote, "$.IndexName").alias("index_name"),
            "price",
            coalesce("failure", rejection_reason).alias("reason"),
            when(isnull("price"), coalesce("text", "body")).alias("payload"),
        )
    )


def get_subscribed_instruments(calls: DataFrame) -> DataFrame:
    """Return the instruments whose latest successful subscription call was 'subscribe'."""
    key = ["segment", "instrument_id"]
    subscription_calls = get_successful_responses(
        calls, "subscribe", "unsubscribe"
    ).select(*key, "called_at", "call_id", "route")
    return (
        max_row_per_key(subscription_calls, key, ["called_at", "call_id"])
        .filter("route = 'subscribe'")
        .select(key)
    )
