"""Compute bars, last prices and cardinality estimates from the tick feed."""

from collections.abc import Sequence
from datetime import date, datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    collect_set,
    count,
    datediff,
    explode,
    expr,
    greatest,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union,
    hll_union_agg,
    inline_outer,
    least,
    lit,
    sequence,
    struct,
    to_date,
    when,
    xxhash64,
    zeroifnull,
)

from tickloom.functions.clock import (
    SECONDS_PER_DAY,
    bucket_start,
    format_month,
    seconds_interval,
    timestamp_ntz_literal,
)
from tickloom.functions.money import safe_int_divide
from tickloom.relational.joins import (
    lookup_join,
    possible_matches,
    with_bloom_filter_flag,
)
from tickloom.relational.ordering import max_row_per_key
from tickloom.relational.timeline import RunningAggregate, join_asof
from tickloom.sources.periods import Source, read_all, read_periods
from tickloom.storage.workspace import materialize_with_metrics

# IDs are not unique across segments, so the key needs both columns. The ID comes first because it sorts faster.
INSTRUMENT_KEY = ("instrument_id", "segment")
PRICE_COLUMNS = ("segment", "instrument_id", "price", "ts", "seq")
MINUTE_SECONDS = 60

# Number of consecutive sequence numbers that share a salt. This caps the ticks collected into any one group.
_TICKS_PER_SALT = 2**16

# Requests longer than this many days are first clipped to the feed's time range.
_LONG_REQUEST_DAYS = 31

_BLOCK_KEY = (*INSTRUMENT_KEY, "whole", "by_day", "block")
_SHORT_SPAN_SECONDS = 3600

# Emit every tick at minute granularity, and also at timestamp granularity if a request needs that for its day or minute.
_TICK_GRANULARITIES_SQL = """stack(3,
    true, true, true,
    fine_day, false, true,
    fine_minute, false, false
) AS (used, whole, by_day)"""

# 2^14 registers give a standard error of 0.8% for at most 16 KB per sketch.
_SKETCH_BITS = 14


def filter_priced_ticks(ticks: DataFrame) -> DataFrame:
    """Return the ticks with a positive price."""
    return ticks.filter("price > 0")


def deduplicate_priced_ticks(ticks: DataFrame) -> DataFrame:
    """Return distinct priced ticks. The feed redelivers rows, and rows with the same ``seq`` are exact duplicates."""
    return (
        filter_priced_ticks(ticks)
        .select("seq", *INSTRUMENT_KEY, "ts", "price", "quantity")
        .distinct()
    )


def trades_by_minute(ticks: DataFrame) -> DataFrame:
    """Return the rows of :func:`deduplicate_priced_ticks` with a ``minute`` column, using a single shuffle.

    Duplicates are combined map-side, and salting by ``seq`` range spreads a skewed minute across tasks. Ticks with
    the same instrument, minute and salt stay co-located, so a downstream aggregation shuffles only partial results.
    """
    salt = safe_int_divide(col("seq"), _TICKS_PER_SALT).alias("lane")
    return (
        filter_priced_ticks(ticks)
        .withColumn("minute", bucket_start(col("ts"), MINUTE_SECONDS))
        .groupBy(*INSTRUMENT_KEY, "minute", salt)
        .agg(collect_set(struct("seq", "ts", "price", "quantity")).alias("trades"))
        .select(*INSTRUMENT_KEY, "minute", inline_outer("trades"))
    )


def build_tick_bars(ticks: DataFrame, bar_seconds: int = MINUTE_SECONDS) -> DataFrame:
    """Build OHLCV bars of ``bar_seconds`` per instrument, taking the open and close in (ts, seq) order."""
    bar_start = (
        col("minute")
        if bar_seconds == MINUTE_SECONDS
        else bucket_start(col("ts"), bar_seconds)
    )
    bars = partial_bars(
        trades_by_minute(ticks), bar_start.alias("bar_start"), *INSTRUMENT_KEY
    )
    return bars.select(
        "segment", "instrument_id", "bar_start", *bar_columns(), "tick_count"
    )


def build_requested_bars(requests: DataFrame, ticks: Source) -> DataFrame:
    """Build bars for each request of (call_id, segment, instrument_id, start_time, end_time, seconds).

    Ticks are scanned once, from the earliest request start to the latest end, and pre-filtered to the requested
    15-minute buckets. Many requests overlap on a busy instrument, so its ticks are pre-aggregated once per minute.
    Each request is assembled from whole minutes and needs timestamp granularity only for the partial minutes at
    either end, or throughout if its bar length is not a whole number of minutes.
    """
    block_end = col("block") + seconds_interval(
        when(col("by_day"), SECONDS_PER_DAY).otherwise(MINUTE_SECONDS)
    )
    first_quarter = _quarter_hour_index(greatest("span_start", "block"))
    last_quarter = _quarter_hour_index(least("span_end", block_end))
    metrics = (
        F.min("span_start"),
        F.max("span_end"),
        count("*"),
        F.sum(last_quarter - first_quarter + 1),
    )
    spans, (start, end, n_spans, n_quarters) = materialize_with_metrics(
        split_requests_into_spans(requests, ticks), "spans", *metrics
    )

    def with_granularity_flag(
        df: DataFrame, block_col: str, span_filter: str
    ) -> DataFrame:
        matching_spans = spans.filter(span_filter).withColumnRenamed("block", block_col)
        return with_bloom_filter_flag(
            df,
            matching_spans,
            [*INSTRUMENT_KEY, block_col],
            f"fine_{block_col}",
            n_spans,
        )

    quarters_by_day = spans.groupBy(*INSTRUMENT_KEY, to_date("block")).agg(
        sequence(F.min(first_quarter), F.max(last_quarter)).alias("quarters")
    )
    quarters = quarters_by_day.select(
        *INSTRUMENT_KEY, explode("quarters").alias("quarter")
    )
    partial_aggregates = (
        read_periods(ticks, "ts", (start, end))
        .filter(lit(n_spans > 0))
        .withColumn("quarter", _quarter_hour_index(col("ts")))
        .transform(possible_matches, quarters, quarters.columns, n_quarters)
        .transform(trades_by_minute)
        .selectExpr("*", f"{_midnight_sql('ts')} AS day")
        .transform(with_granularity_flag, "minute", "NOT by_day")
        .transform(with_granularity_flag, "day", "by_day AND NOT whole")
        .selectExpr("*", _TICK_GRANULARITIES_SQL)
        .filter("used")
        .selectExpr(
            "*", "if(whole, minute, ts) AS start", "if(by_day, day, minute) AS block"
        )
        .transform(partial_bars, "start", "minute", *_BLOCK_KEY)
    )
    return (
        lookup_join(partial_aggregates, spans, _BLOCK_KEY)
        .filter("start >= span_start AND start < span_end")
        .groupBy(
            "call_id", bucket_start(col("start"), col("seconds")).alias("bar_start")
        )
        .agg(
            F.min("first").alias("first"),
            F.max("last").alias("last"),
            F.max("high").alias("high"),
            F.min("low").alias("low"),
            F.sum("volume").alias("volume"),
        )
        .select("call_id", "bar_start", *bar_columns())
    )


def split_requests_into_spans(requests: DataFrame, ticks: Source) -> DataFrame:
    """Split each request into spans at minute (``whole``) or timestamp granularity, with one row per ``block`` join key.

    A block is normally a day, so a long request never explodes into a row per idle minute. Only short spans at
    timestamp granularity use minute blocks, which avoids joining them to the rest of the day.
    """
    start = col("start_time")
    end = col("end_time")
    clipped_requests = _clip_to_feed_range(
        requests.filter("seconds > 0 AND start_time < end_time"), ticks
    )
    minute = lit(MINUTE_SECONDS)
    next_minute = least(
        bucket_start(start, minute) + seconds_interval(MINUTE_SECONDS), end
    )
    boundaries = clipped_requests.withColumn(
        "body_start",
        when(col("seconds") % MINUTE_SECONDS == 0, next_minute).otherwise(end),
    )
    boundaries = boundaries.withColumn(
        "body_end", greatest("body_start", bucket_start(end, minute))
    )
    spans = boundaries.selectExpr(
        "call_id",
        "seconds",
        *INSTRUMENT_KEY,
        """stack(3, false, start_time, body_start, true, body_start, body_end, false, body_end, end_time)
           AS (whole, span_start, span_end)""",
    ).filter("span_start < span_end")
    by_day = col("by_day")
    span_start = col("span_start")
    spans = spans.withColumn(
        "by_day",
        col("whole")
        | (col("span_end") > span_start + seconds_interval(_SHORT_SPAN_SECONDS)),
    )
    first_block = when(by_day, expr(_midnight_sql("span_start"))).otherwise(
        bucket_start(span_start, minute)
    )
    block_length = when(by_day, SECONDS_PER_DAY).otherwise(MINUTE_SECONDS)
    # Use offsets in seconds, because a timestamp sequence would be affected by DST in the session time zone.
    offsets = sequence(
        lit(0), (col("span_end") - first_block).cast("long"), block_length
    )
    return spans.withColumn("block", explode(offsets)).withColumn(
        "block", first_block + seconds_interval(col("block"))
    )


def _clip_to_feed_range(requests: DataFrame, ticks: Source) -> DataFrame:
    """Clip requests to the feed's time range. Skipped, along with the range lookup, if there are no long requests."""
    if requests.filter(
        datediff("end_time", "start_time") > _LONG_REQUEST_DAYS
    ).isEmpty():
        return requests
    feed_range = read_all(ticks).agg(
        struct(F.min("ts").alias("first"), F.max("ts").alias("last"))
    )
    return (
        requests.withColumn("feed", feed_range.scalar())
        .filter("start_time <= feed.last AND end_time > feed.first")
        .withColumn("start_time", greatest("start_time", "feed.first"))
        .withColumn(
            "end_time", least("end_time", col("feed.last") + seconds_interval(1))
        )
    )


def _quarter_hour_index(ts: Column) -> Column:
    """Return the index of the 15-minute bucket containing ``ts``, counted from the epoch."""
    return safe_int_divide(
        (ts - timestamp_ntz_literal(date(1970, 1, 1))).cast("long"), 15 * MINUTE_SECONDS
    )


def _midnight_sql(ts_col: str) -> str:
    return f"cast(date({ts_col}) AS timestamp_ntz)"


def partial_bars(ticks: DataFrame, *key: Column | str) -> DataFrame:
    """Aggregate ticks into partial bars, which keep their first and last tick so they can be merged later."""
    tick = struct("ts", "seq", "price")
    return ticks.groupBy(*key).agg(
        F.min(tick).alias("first"),
        F.max(tick).alias("last"),
        F.max("price").alias("high"),
        F.min("price").alias("low"),
        zeroifnull(F.sum("quantity")).alias("volume"),
        count("*").alias("tick_count"),
    )


def bar_columns() -> list[Column | str]:
    """Return the OHLCV columns to select from the output of :func:`partial_bars`."""
    return [
        col("first.price").alias("open"),
        "high",
        "low",
        col("last.price").alias("close"),
        "volume",
    ]


def latest_prices(ticks: DataFrame, until: datetime | None = None) -> DataFrame:
    """Return each instrument's latest priced tick by (ts, seq). Also supports streaming DataFrames."""
    if until is not None:
        ticks = ticks.filter(col("ts") <= timestamp_ntz_literal(until))
    return max_row_per_key(
        filter_priced_ticks(ticks).select(*PRICE_COLUMNS), INSTRUMENT_KEY, ["ts", "seq"]
    )


def get_closing_ticks(ticks: DataFrame) -> DataFrame:
    """Return each instrument's last priced tick per ``trade_date``, falling back to its last unpriced tick."""
    is_priced = (col("price") > 0).eqNullSafe(True)
    dated_ticks = ticks.select(
        *PRICE_COLUMNS, to_date("ts").alias("trade_date"), is_priced.alias("is_priced")
    )
    return max_row_per_key(
        dated_ticks, [*INSTRUMENT_KEY, "trade_date"], ["is_priced", "ts", "seq"]
    ).drop("is_priced")


def with_price_asof(
    requests: DataFrame, ticks: DataFrame, extra_keys: Sequence[str] = ()
) -> DataFrame:
    """Add ``tick``: the (ts, seq, price) last traded at or before each request's ``ts``, or null.

    ``extra_keys`` lists additional join keys for the as-of join.
    """
    latest_tick = RunningAggregate(F.max, struct("ts", "seq", "price"))
    return join_asof(
        requests,
        filter_priced_ticks(ticks),
        [*INSTRUMENT_KEY, *extra_keys],
        "ts",
        tick=latest_tick,
    )


def estimate_activity(ticks: DataFrame) -> DataFrame:
    """Estimate the number of distinct traded instruments and one-minute bars, per day and per month.

    Only one HyperLogLog sketch per task and day is shuffled. Monthly estimates are unions of the daily sketches.
    """
    sketch_inputs = {
        "instruments": col("instrument_id"),
        "minute_bars": xxhash64("instrument_id", "minute"),
    }
    daily_sketches = (
        filter_priced_ticks(ticks)
        .withColumn("minute", bucket_start(col("ts"), MINUTE_SECONDS))
        .groupBy("segment", to_date("ts").alias("day"))
        .agg(
            F.min("ts").alias("first_ts"),
            F.max("ts").alias("last_ts"),
            *(
                hll_sketch_agg(value, _SKETCH_BITS).alias(name)
                for name, value in sketch_inputs.items()
            ),
        )
    )

    def estimate_cardinality(name: str) -> Column:
        # An unmerged sketch's estimate depends on input order, so union it with itself to make it deterministic.
        merged = hll_union_agg(name)
        return hll_sketch_estimate(hll_union(merged, merged)).alias(name)

    return (
        daily_sketches.withColumn(
            "period", explode(array(col("day").cast("string"), format_month("day")))
        )
        .groupBy("segment", "period")
        .agg(
            F.min("first_ts").alias("first_ts"),
            F.max("last_ts").alias("last_ts"),
            *map(estimate_cardinality, sketch_inputs),
        )
    )
