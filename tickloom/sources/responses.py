"""Parse the broker API call log. Each response body is a JSON envelope: {type, description, result}."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    coalesce,
    col,
    is_variant_null,
    isnotnull,
    isnull,
    lit,
    schema_of_variant,
    struct,
    to_json,
    when,
)

from tickloom.functions.arrays import bind, evaluate_fields_once
from tickloom.functions.json_values import (
    allow_duplicate_keys,
    json_amount,
    parse_json_with_schema,
    parse_json_object,
    to_json_string,
    json_text,
    json_field,
)
from tickloom.functions.money import AMOUNT_TYPE
from tickloom.relational.screening import first_rejection_reason


def filter_calls_by_route(calls_df: DataFrame, *routes: str) -> DataFrame:
    """Return the calls to the given routes, regardless of their response."""
    return calls_df.filter(col("route").isin(*routes))


def parse_envelopes(calls_df: DataFrame) -> DataFrame:
    """Parse each body and add ``failure``, ``description``, ``result_text`` and ``result_json``.

    ``failure`` is null for a successful response: JSON content with a single object whose type is not
    'error'. Otherwise it holds the failure reason. ``result_text`` is set for string results, and
    ``result_json`` is any non-null result serialized as JSON. Use :func:`cast_result` to read the
    result's fields. Bodies that exceed the variant size limit are also supported.
    """
    allow_duplicate_keys(calls_df.sparkSession)
    is_json = col("content_type").contains("json").eqNullSafe(True)
    envelope = col("envelope")
    oversized = col("oversized")

    def get_string_field(name: str) -> Column:
        return coalesce(json_text(envelope, f"$.{name}"), oversized[name])

    is_unparseable = envelope.isNull() & oversized.isNull()
    is_error = get_string_field("type") == "error"
    is_http_400_error = is_error & (col("status_code") == 400)
    failure = first_rejection_reason(
        no_response=isnull("status_code") & is_unparseable,
        wrong_content_type=~is_json,
        bad_json=is_unparseable,
        bad_token=is_http_400_error
        & (get_string_field("description") == "Invalid Token"),
        bad_request=is_http_400_error
        & (get_string_field("description") == "Bad Request"),
        other_error=is_error,
    )
    result = col("result")
    large_body = when(oversized.isNotNull(), col("body"))

    def parse_large_result(data_type: str) -> Column:
        return parse_json_with_schema(large_body, f"result {data_type}")["result"]

    # The oversized map stores every value as a string, so detect objects and arrays by trying to parse them.
    first_char = oversized["result"].substr(1, 1)
    is_complex_type = when(
        first_char == "{", parse_large_result("struct<unused: int>").isNotNull()
    ).otherwise((first_char == "[") & parse_large_result("array<string>").isNotNull())
    is_string = coalesce(schema_of_variant(result) == "STRING", ~is_complex_type)
    result_text = col("result_text")
    result_json = when(result_text.isNotNull(), to_json_string(result_text)).when(
        result.isNull(), oversized["result"]
    )
    return (
        calls_df.select(
            "*", evaluate_fields_once(_parse_body(when(is_json, col("body"))))
        )
        .withColumn(
            "result",
            coalesce(json_field(envelope, "$.result"), parse_large_result("variant")),
        )
        .withColumn("result_text", when(is_string, get_string_field("result")))
        .withColumn(
            "result_json", result_json.when(~is_variant_null(result), to_json(result))
        )
        .withColumns(
            {
                "failure": failure,
                "description": get_string_field("description"),
                "large_body": large_body,
            }
        )
        .drop("envelope", "oversized")
    )


def cast_result(data_type: str, field_name: str | None = None) -> Column:
    """Cast a parsed envelope's result, or its field ``field_name``, to ``data_type``; null on a type mismatch.

    A variant is limited to 128 MB, so a larger result is re-parsed from the body with an explicit schema.
    """
    result = col("result")
    if field_name is None:
        from_variant = json_field(result, "$", data_type)
        from_body = parse_json_with_schema(col("large_body"), f"result {data_type}")[
            "result"
        ]
    else:
        from_variant = json_field(result, f"$.{field_name}", data_type)
        from_body = parse_json_with_schema(
            col("large_body"), f"result struct<{field_name}: {data_type}>"
        )["result"][field_name]
    return when(result.isNull(), from_body).otherwise(from_variant)


def get_result_field(field_name: str) -> Column:
    """Return a field of the result as a variant."""
    return cast_result("variant", field_name)


def _parse_body(body: Column) -> Column:
    """Parse a body into the variant ``envelope``, falling back to the string map ``oversized`` if it is too large."""

    def with_fallback(envelope: Column) -> Column:
        string_map = when(
            envelope.isNull(), parse_json_object(body, "map<string, string>")
        )
        return struct(envelope.alias("envelope"), string_map.alias("oversized"))

    return bind(parse_json_object(body), with_fallback)


def get_successful_responses(calls_df: DataFrame, *routes: str) -> DataFrame:
    """Return the successful calls to the given routes, with their parsed ``result``."""
    return parse_envelopes(filter_calls_by_route(calls_df, *routes)).filter(
        "failure IS NULL"
    )


def get_failed_responses(calls_df: DataFrame, *routes: str) -> DataFrame:
    """Return the failed calls to the given routes, with a ``reason`` and the raw body as ``payload``."""
    failed_df = parse_envelopes(filter_calls_by_route(calls_df, *routes)).filter(
        "failure IS NOT NULL"
    )
    return failed_df.selectExpr(
        "call_id", "called_at", "route", "failure AS reason", "body AS payload"
    )


def classify_responses(calls_df: DataFrame) -> DataFrame:
    """Return one row per call with its ``outcome``: 'ok' with the result as JSON, or an error with the body."""
    outcome = when(isnull("status_code"), "no_response").otherwise(
        coalesce("failure", lit("ok"))
    )
    is_ok = col("outcome") == "ok"
    return (
        parse_envelopes(calls_df)
        .withColumn("outcome", outcome)
        .withColumn("json", when(is_ok, col("result_json")))
        .select(
            "call_id",
            "route",
            "outcome",
            when(col("outcome") != "no_response", col("description")).alias(
                "description"
            ),
            when(
                col("outcome") == "bad_request",
                json_text(get_result_field("errors"), "$"),
            ).alias("errors"),
            isnotnull("json").alias("has_result"),
            col("json").alias("result"),
            when(~is_ok, col("body")).alias("body"),
        )
    )


def build_account_snapshots(calls_df: DataFrame) -> DataFrame:
    """Return each account's latest successful profile and balance. Nulls are not filled from older responses."""

    def get_latest_snapshot(route: str, **fields):
        snapshot = struct(
            "called_at",
            "call_id",
            *(value.alias(name) for name, value in fields.items()),
        )
        return F.max(when(col("route") == route, snapshot)).alias(route)

    return (
        get_successful_responses(
            calls_df.filter("account_id IS NOT NULL"), "profile", "balance"
        )
        .groupBy("account_id")
        .agg(
            get_latest_snapshot(
                "profile",
                client_name=json_text(get_result_field("ClientName"), "$"),
                segments=array_join(cast_result("array<string>", "Segments"), ","),
            ),
            get_latest_snapshot(
                "balance",
                cash_available=json_amount(
                    get_result_field("CashAvailable"), "$", AMOUNT_TYPE
                ),
                margin_used=json_amount(
                    get_result_field("MarginUsed"), "$", AMOUNT_TYPE
                ),
            ),
        )
        .selectExpr(
            "account_id",
            "profile.client_name",
            "profile.segments",
            "balance.called_at AS balance_at",
            "balance.cash_available",
            "balance.margin_used",
        )
    )
