"""Clean, enrich and resample price bars."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    expr,
    get,
    isnotnull,
    isnull,
    lag,
    left,
    length,
    lit,
    max_by,
    min_by,
    regexp_replace,
    right,
    size,
    split,
    struct,
    to_date,
    transform,
    when,
    zeroifnull,
)

from tickloom.functions import codes
from tickloom.functions.arrays import evaluate_once
from tickloom.functions.clock import (
    bucket_start,
    format_clock_time,
    format_month,
    seconds_interval,
)
from tickloom.functions.money import PRICE_TYPE, safe_divide
from tickloom.functions.text import null_if_empty, extract_full_match_group, parse_field
from tickloom.operators.instruments import get_latest_listings
from tickloom.relational.joins import lookup_join, possible_matches
from tickloom.relational.ordering import max_row_per_key
from tickloom.relational.screening import first_rejection_reason
from tickloom.schemas import FO_BARS

BAR_KEY = ("datetime", "name")
PRICE_COLUMNS = ("open", "high", "low", "close")
MAX_NAME_LENGTH = 100

# An in-progress bar can be saved several times. The final version sorts highest by these columns.
COMPLETENESS_ORDER = ("volume", "close", "high", "low", "open")

# Underlyings that can be inferred from the contract name alone.
NAMED_UNDERLYINGS = ("NIFTY", "BANKNIFTY")

_PACKED_TIME_PATTERN = r"(\d{4}-\d\d-\d\d \d\d:\d\d:\d\d)(?:\.(\d)\d*)?"


def validate_bar_keys(bars: DataFrame) -> DataFrame:
    """Add a rejection ``reason`` to bars whose key is invalid for storage."""
    reason = first_rejection_reason(
        no_name=isnull("name"),
        no_datetime=isnull("datetime"),
        name_too_long=length("name") > MAX_NAME_LENGTH,
    )
    return bars.withColumn("reason", reason)


def has_prices() -> Column:
    """Check that all four OHLC prices are non-null."""
    return expr(" AND ".join(f"{price} IS NOT NULL" for price in PRICE_COLUMNS))


def deduplicate_bars(bars: DataFrame, key: Sequence[str] = BAR_KEY) -> DataFrame:
    """Keep the most complete version of the bar for each key."""
    return max_row_per_key(bars, key, COMPLETENESS_ORDER)


def get_valid_bars(bars: DataFrame) -> DataFrame:
    """Drop bars with a null name, timestamp or OHLC price, then deduplicate."""
    return deduplicate_bars(
        bars.filter("name IS NOT NULL AND datetime IS NOT NULL").filter(has_prices())
    )


def get_listed_bars(
    fo_bars: DataFrame, listings: DataFrame, *term_cols: str
) -> DataFrame:
    """Return the valid bars of listed contracts, enriched with their contract terms.

    The result includes ``contract``, ``trade_date``, ``underlying``, ``expiry`` and ``term_cols``. Terms come from
    each contract's latest master row in ``listings`` with a non-null underlying, expiry and ``term_cols``.
    """
    required_cols = ["name", "contract_expiration", *term_cols]
    complete_listings = listings.select(
        "description", "updated_at", *required_cols
    ).dropna(subset=required_cols)
    contracts = get_latest_listings(complete_listings, ["description"]).selectExpr(
        "description AS name",
        "name AS underlying",
        "date(contract_expiration) AS expiry",
        *term_cols,
    )
    bars = get_valid_bars(
        possible_matches(fo_bars, listings.selectExpr("description AS name"), ["name"])
    )
    listed_bars = lookup_join(bars, contracts, "name").withColumnRenamed(
        "name", "contract"
    )
    return listed_bars.withColumn("trade_date", to_date("datetime"))


def is_future(name: Column) -> Column:
    return name.endswith("FUT")


def repair_packed_rows(bars: DataFrame) -> DataFrame:
    """Parse bars whose entire record was loaded into ``name`` as "(name,datetime,open,...,oi)".

    Adds a ``repaired`` flag. A packed row that cannot be parsed has a rejection ``reason`` and its raw
    text in ``payload``; rows that are not packed pass through unchanged.
    """
    name = col("name")
    is_packed = name.startswith("(") & name.endswith(")")
    raw_fields = transform(
        split(name.substr(lit(2), length(name) - 2), ","),
        lambda text: null_if_empty(regexp_replace(text, r'(?s)\A"(.*)"\z', "$1")),
    )
    parsed_fields = {
        field.name: parse_field(get("texts", idx), field.dataType)
        for idx, field in enumerate(FO_BARS)
    }
    parsed_fields["datetime"] = _round_to_second(
        get("texts", FO_BARS.names.index("datetime"))
    )
    parse_errors = {
        f"unreadable_{column}": get("texts", idx).isNotNull() & isnull(column)
        for idx, column in enumerate(parsed_fields)
    }
    repaired_bars = (
        bars.filter(is_packed)
        .select(name.alias("payload"), evaluate_once(raw_fields).alias("texts"))
        .withColumns({**parsed_fields, "repaired": lit(True)})
        .withColumn(
            "reason",
            first_rejection_reason(
                wrong_field_count=size("texts") != len(parsed_fields), **parse_errors
            ),
        )
        .drop("texts")
    )
    intact_bars = bars.filter(name.isNull() | ~is_packed).withColumn(
        "repaired", lit(False)
    )
    return intact_bars.unionByName(repaired_bars, allowMissingColumns=True)


def _round_to_second(text: Column) -> Column:
    rounds_up = extract_full_match_group(text, _PACKED_TIME_PATTERN, 2) >= "5"
    return extract_full_match_group(text, _PACKED_TIME_PATTERN, 1).try_cast(
        "timestamp_ntz"
    ) + seconds_interval(rounds_up.cast("int"))


def _master_term_columns() -> list[Column]:
    """Return the columns that extract contract terms from an instrument master row."""
    return [
        col("name").alias("underlying"),
        codes.option_type_name(col("option_type")).alias("option_type"),
        to_date("contract_expiration").alias("expiry"),
        col("strike_price").cast("long").alias("strike"),
    ]


def _parse_terms_from_name(name: Column) -> list[Column]:
    """Infer contract terms from the name. Expiry is always null, and only five-digit strikes parse reliably."""
    strike_digits = regexp_replace(left(right(name, lit(7)), lit(5)), "[A-Za-z]", "")
    return [
        coalesce(
            *(
                when(name.startswith(underlying), underlying)
                for underlying in NAMED_UNDERLYINGS
            )
        ).alias("underlying"),
        when(name.contains("CE"), "CE")
        .when(name.contains("PE"), "PE")
        .alias("option_type"),
        lit(None).cast("date").alias("expiry"),
        extract_full_match_group(strike_digits, "([0-9]+)")
        .try_cast("long")
        .alias("strike"),
    ]


def enrich_option_bars(bars: DataFrame, master: DataFrame) -> DataFrame:
    """Add date, time and contract terms from the latest master row, falling back to parsing the contract name."""
    latest_listings = get_latest_listings(master, ["description"])
    terms = latest_listings.select(
        col("description").alias("name"), struct(*_master_term_columns()).alias("terms")
    )
    return (
        lookup_join(bars, terms, "name", "left")
        .withColumn(
            "terms", coalesce("terms", struct(*_parse_terms_from_name(col("name"))))
        )
        .withColumns(
            {"date": to_date("datetime"), "time": format_clock_time(col("datetime"))}
        )
        .select(
            "datetime",
            "name",
            "date",
            "time",
            "terms.*",
            *PRICE_COLUMNS,
            "volume",
            "oi",
        )
    )


def stack_bars(fo_bars: DataFrame, equity_bars: DataFrame) -> DataFrame:
    """Union derivative and equity bars, tagging each row with its ``instrument_type``."""
    derivative_type = when(is_future(col("name")), codes.FUTURE).otherwise(codes.OPTION)
    equities = equity_bars.drop("symbol").withColumn(
        "instrument_type", lit(codes.EQUITY)
    )
    return fo_bars.withColumn("instrument_type", derivative_type).unionByName(
        equities, allowMissingColumns=True
    )


def unify_bars(
    stacked_bars: DataFrame, master: DataFrame, loaded_at: Column
) -> DataFrame:
    """Conform bars to the bar store schema: one final bar per instrument and time, with its latest master terms."""
    bar_name = when(col("instrument_type") == codes.EQUITY, col("name")).otherwise(
        col("description")
    )
    latest_listings = get_latest_listings(
        master.withColumn("instrument_name", bar_name),
        ["instrument_name", "instrument_type"],
    )
    terms = latest_listings.select(
        "instrument_name", "instrument_type", "series", *_master_term_columns()
    )
    bars = deduplicate_bars(
        stacked_bars, [*BAR_KEY, "instrument_type"]
    ).withColumnRenamed("name", "instrument_name")
    return lookup_join(
        bars, terms, ["instrument_name", "instrument_type"], "left"
    ).select(
        "datetime",
        "instrument_name",
        "underlying",
        "instrument_type",
        "series",
        "expiry",
        col("strike").alias("strike_price"),
        "option_type",
        *PRICE_COLUMNS,
        "volume",
        "oi",
        loaded_at.alias("updated_at"),
        format_month("datetime").alias("trade_month"),
    )


def resample(bars: DataFrame, interval_seconds: int) -> DataFrame:
    """Resample bars to ``interval_seconds``, aligned to the market open. Input must be unique on name and time."""
    oi_timestamp = when(isnotnull("oi"), col("datetime"))
    return (
        bars.withColumn("bar_start", bucket_start(col("datetime"), interval_seconds))
        .groupBy("name", "bar_start")
        .agg(
            *_ohlc_aggregates(),
            zeroifnull(F.sum("volume")).alias("volume"),
            max_by("oi", oi_timestamp).alias("oi"),
            count("*").alias("bars"),
        )
    )


def compute_opening_gaps(bars: DataFrame) -> DataFrame:
    """Compare each day's open with the close and high-low range of the instrument's previous day with bars."""
    daily_bars = bars.groupBy("name", to_date("datetime").alias("trade_date")).agg(
        *_ohlc_aggregates()
    )
    date_window = Window.partitionBy("name").orderBy("trade_date")
    prev_prices = [
        lag(price).over(date_window).alias(f"prev_{price}")
        for price in ("close", "high", "low")
    ]
    day_open = col("day_open")
    prev_close = col("prev_close")
    breakout = (
        when(day_open > col("prev_high"), "above")
        .when(day_open < col("prev_low"), "below")
        .when(prev_close.isNotNull(), "none")
    )
    return daily_bars.select(
        "name", "trade_date", col("open").alias("day_open"), *prev_prices
    ).withColumns(
        {
            "gap_points": (day_open - prev_close).cast(PRICE_TYPE),
            "gap_pct": safe_divide((day_open - prev_close) * 100, prev_close),
            "breakout": breakout,
        }
    )


def _ohlc_aggregates() -> list[Column]:
    return [
        min_by("open", "datetime").alias("open"),
        F.max("high").alias("high"),
        F.min("low").alias("low"),
        max_by("close", "datetime").alias("close"),
    ]
