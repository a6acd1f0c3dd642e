"""Tests for broker responses. All bodies, names and amounts are synthetic, and some are intentionally malformed."""

import json

import pytest
from pyspark.sql.functions import (
    array_join,
    col,
    concat,
    lit,
    repeat,
    replace,
    sequence,
    struct,
    to_json,
    transform,
)

from tests.support import make_call, make_df, collect_sorted_rows, write_tables
from tickloom.jobs.masters import load_daily_snapshots
from tickloom.operators.orders import confirm_fills
from tickloom.plans.responses import response_ingest
from tickloom.sources.master_dumps import CASH_DUMP, DERIVATIVES_DUMP
from tickloom.sources.quotes import decode_quotes, get_subscribed_instruments
from tickloom.sources.responses import build_account_snapshots, classify_responses
from tickloom.storage.store import StoredTable


def error(description: str, **fields) -> str:
    return json.dumps({"type": "error", "description": description, **fields})


def make_cash_line(instrument_id, name: str, series: str = "EQ") -> str:
    return f"NSECM|{instrument_id}|8|{name}|{name} Ltd|{series}|{name}-{series}|900|120|80|1001|0.05|1"


def test_classifies_responses_and_preserves_error_bodies(spark, tmp_path, folder):
    cases = [
        ({"status_code": None}, "no_response"),
        ({"content_type": "application/JSON"}, "wrong_content_type"),
        ({"body": '{"type": "success"'}, "bad_json"),
        ({"body": '{"type": "success"} tail'}, "bad_json"),
        ({"body": '{"a": 1}, {"b": 2}'}, "bad_json"),
        ({"body": '{"a": 1}] tail'}, "bad_json"),
        ({"body": '{"type": "success"},"end of document"] junk'}, "bad_json"),
        ({"body": '{"type": "success"},{"end":"0"}] junk'}, "bad_json"),
        ({"body": '{"result": NaN}'}, "bad_json"),
        ({"body": "{'type': 'success'}"}, "bad_json"),
        ({"body": '[{"type": "success"}]'}, "bad_json"),
        ({"status_code": 400, "body": error("Invalid Token")}, "bad_token"),
        ({"status_code": 401, "body": error("Invalid Token")}, "other_error"),
        (
            {
                "status_code": 400,
                "body": error("Bad Request", result={"errors": "no id"}),
            },
            "bad_request",
        ),
        ({"status_code": 500, "body": ' {"type": "Error", "result": null}\n'}, "ok"),
    ]
    calls = [
        make_call(call_id, "balance", **columns)
        for call_id, (columns, _) in enumerate(cases)
    ]
    result = response_ingest(
        spark, write_tables(tmp_path, api_calls=calls), output=folder
    )
    assert collect_sorted_rows(result, "call_id", "outcome") == [
        (call_id, outcome) for call_id, (_, outcome) in enumerate(cases)
    ]
    assert collect_sorted_rows(
        result.filter("errors IS NOT NULL OR has_result"), "call_id", "errors"
    ) == [(13, "no id")]
    errors = StoredTable(spark, f"{folder}/errors").read()
    assert collect_sorted_rows(errors, "call_id", "body") == [
        (call["call_id"], call["body"]) for call in calls[:-1]
    ]


def test_duplicate_json_keys_keep_last_value_in_new_session(spark):
    body = '{"type": "error", "type": "success", "result": {"a": 1, "a": 2}}'
    calls = make_df(
        spark.newSession(), "api_calls", [make_call(1, "balance", body=body)]
    )
    assert collect_sorted_rows(classify_responses(calls), "outcome", "result") == [
        ("ok", '{"a":2}')
    ]


def test_nulls_in_latest_balance_are_not_forward_filled(spark):
    calls = [
        make_call(
            2,
            "balance",
            {"CashAvailable": "5.00", "MarginUsed": "7.00"},
            "2021-07-15 09:00:00",
            account_id=1,
        ),
        make_call(
            1,
            "balance",
            {"CashAvailable": "1,303.64", "MarginUsed": "NaN"},
            account_id=1,
        ),
        make_call(
            3, "balance", at="2021-07-15 11:00:00", account_id=1, body=error("Busy")
        ),
        make_call(
            4,
            "profile",
            {"ClientName": " Test Client", "Segments": ["NSEFO", "NSECM"]},
            account_id=2,
        ),
    ]
    assert collect_sorted_rows(
        build_account_snapshots(make_df(spark, "api_calls", calls))
    ) == [
        (1, None, None, "10:00:00", 1303.64, None),
        (2, " Test Client", "NSEFO,NSECM", None, None, None),
    ]


def test_rejected_quotes_keep_their_array_index(spark):
    quotes = [
        '{"MessageCode": 1501, "LastTradedPrice": 1',
        '{"MessageCode": 1501, "LastTradedPrice": 1.005}',
        '{"MessageCode": 1501, "LastTradedPrice": "7"}',
        '{"MessageCode": 1504, "LastTradedPrice": 7}',
        '{"MessageCode": 1510, "LastTradedPrice": 7}',
        None,
        '{"MessageCode": 1504, "IndexValue": 1.5e4}',
    ]
    calls = [
        make_call(1, "quotes", {"listQuotes": quotes}),
        make_call(2, "quotes", {"listQuotes": []}),
        make_call(3, "quotes", body="<html>"),
    ]
    assert collect_sorted_rows(
        decode_quotes(make_df(spark, "api_calls", calls)),
        "call_id",
        "quote_no",
        "price",
        "reason",
    ) == [
        (1, 0, None, "unreadable_quote"),
        (1, 1, 1.01, None),
        (1, 2, None, "no_price"),
        (1, 3, None, "no_price"),
        (1, 4, None, "unknown_message_code"),
        (1, 5, None, "unreadable_quote"),
        (1, 6, 15000, None),
        (3, None, None, "bad_json"),
    ]


def test_failed_unsubscribe_keeps_subscription_active(spark):
    calls = [
        make_call(1, "subscribe", segment=2, instrument_id=7),
        make_call(2, "unsubscribe", segment=2, instrument_id=7, body=error("Busy")),
        make_call(3, "subscribe", segment=1, instrument_id=7),
        make_call(4, "unsubscribe", segment=1, instrument_id=7),
    ]
    assert collect_sorted_rows(
        get_subscribed_instruments(make_df(spark, "api_calls", calls))
    ) == [(2, 7)]


def test_parses_dump_lines_and_quarantines_malformed_lines(spark, folder):
    futures_line = " NSEFO | 5 |1|IDX|IDX21JULFUT|FUTIDX|IDX-FUTIDX|9|N/A|80|1.5|0.05|25|1||2021-07-29T14:30:00"
    dump = "\r\n".join(
        [
            futures_line,
            "",
            futures_line.replace(" 5 ", "6")[:-12],
            futures_line + "|1|2|3",
            "NSEFO|pending|2",
        ]
    )
    calls = make_df(
        spark,
        "api_calls",
        [
            make_call(1, "master", dump, segment=2),
            make_call(2, "master", [dump], segment=2),
        ],
    )
    snapshot = load_daily_snapshots(calls, DERIVATIVES_DUMP, folder)
    columns = (
        "exchange_segment",
        "exchange_instrument_id",
        "price_band_high",
        "freeze_qty",
        "contract_expiration",
    )
    assert collect_sorted_rows(snapshot, *columns) == [
        ("NSEFO", 5, None, None, "2021-07-29 14:30:00"),
        ("NSEFO", 6, None, None, None),
    ]
    assert collect_sorted_rows(
        StoredTable(spark, f"{folder}/quarantine").read(),
        "call_id",
        "line_no",
        "reason",
    ) == [
        (1, 4, "too_many_fields"),
        (1, 5, "no_instrument_id"),
        (2, None, "result_not_text"),
    ]


def with_generated_body(calls, template: str, num_lines: int):
    """Set each call's body to ``call_id * num_lines`` copies of ``template``, replacing '#' with an instrument id."""
    lines = transform(
        sequence(lit(1), col("call_id") * num_lines),
        lambda n: replace(lit(template), lit("#"), n),
    )
    return calls.withColumn(
        "body", to_json(struct(array_join(lines, "\n").alias("result")))
    )


@pytest.mark.parametrize(
    "layout", [CASH_DUMP, DERIVATIVES_DUMP], ids=["cash", "derivatives"]
)
def test_loads_every_line_of_25_mb_dump(spark, folder, layout):
    line = make_cash_line("#", "N" * 32)
    calls = with_generated_body(
        make_df(
            spark, "api_calls", [make_call(1, "master", segment=layout.segment)]
        ).repartition(1),
        line,
        180_000,
    )
    assert len(line) * 180_000 > 25e6
    assert load_daily_snapshots(calls, layout, folder).count() == 180_000
    assert StoredTable(spark, f"{folder}/quarantine").read().isEmpty()


def make_oversized_call(
    spark, route: str, prefix: str, item_template: str, suffix: str
):
    """Build a call whose body has 135 items, replacing '#' with 1 MB of padding and '@' with the item number."""
    padded_item = replace(
        lit(item_template),
        lit("#"),
        repeat(lit("x"), col("call_id").cast("int") * 1_000_000),
    )
    items = transform(
        sequence(lit(1), lit(135)), lambda n: replace(padded_item, lit("@"), n)
    )
    body = concat(lit(prefix), array_join(items, ","), lit(suffix))
    return (
        make_df(spark, "api_calls", [make_call(1, route)])
        .repartition(1)
        .withColumn("body", body)
    )
