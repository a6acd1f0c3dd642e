"""Batch lookups and searches against the instrument master."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bitwise_not,
    coalesce,
    col,
    count,
    count_distinct,
    explode,
    expr,
    lit,
    struct,
    to_date,
    upper,
    when,
)

from tickloom.functions import codes
from tickloom.functions.text import (
    is_full_match,
    make_date_from_month_name,
    extract_full_match_group,
)
from tickloom.operators.instruments import MASTER_KEY
from tickloom.operators.ticks import with_price_asof
from tickloom.relational.joins import lookup_join, spread
from tickloom.sources.responses import filter_calls_by_route
from tickloom.storage.workspace import materialize

UNKNOWN_ID = -1

# Exchange segment queried by each last-price route.
PRICE_ROUTES = {"ltp_eq": codes.CASH, "ltp_fo": codes.DERIVATIVES}

# Attributes that each lookup route matches on, in addition to the segment.
LOOKUP_ROUTES = {
    "search_id": ("id",),
    "equity_symbol": ("name", "series"),
    "future_symbol": ("name", "series", "expiry"),
    "option_symbol": ("name", "series", "expiry", "option_type", "strike"),
}

# Maximum length of a search term's join key; the full term is checked after the join.
_SEARCH_KEY_LENGTH = 32
_SEARCH_PREFIX_LENGTH = 5


def build_symbol_directory(master: DataFrame) -> DataFrame:
    """Return the minimum ``instrument_id`` and the number of ``candidates`` per segment and symbol.

    The symbol is the description for derivatives and the name for tradable equities.
    """
    segment = codes.segment_code(col("exchange_segment"))
    is_equity = (segment == codes.CASH) & col("series").isin(*codes.EQUITY_SERIES)
    symbol = when(segment == codes.DERIVATIVES, col("description")).when(
        is_equity, col("name")
    )
    return master.groupBy(segment.alias("segment"), symbol.alias("symbol")).agg(
        F.min("exchange_instrument_id").alias("instrument_id"),
        count_distinct("exchange_instrument_id").alias("candidates"),
    )


def _extract_price_requests(calls: DataFrame) -> DataFrame:
    segment = codes.translate(col("route"), PRICE_ROUTES.items()).alias("segment")
    return filter_calls_by_route(calls, *PRICE_ROUTES).select(
        "call_id", "called_at", "route", segment, "symbol", "args.ltp"
    )


def resolve_symbols(calls: DataFrame, master: DataFrame) -> DataFrame:
    """Return the instrument id and request count for each non-numeric symbol in the last-price requests."""
    symbols = (
        _extract_price_requests(calls)
        .filter(~is_full_match(col("symbol"), "[0-9]+"))
        .groupBy("route", "segment", "symbol")
        .agg(count("*").alias("requests"))
    )
    return (
        symbols.join(build_symbol_directory(master), ["segment", "symbol"], "left")
        .select("route", "symbol", "instrument_id", "candidates", "requests")
        .fillna({"instrument_id": UNKNOWN_ID, "candidates": 0})
    )


def resolve_price_requests(
    calls: DataFrame, master: DataFrame, ticks: DataFrame
) -> DataFrame:
    """Return the last traded price as of each request, falling back to the request's default price.

    A numeric symbol is treated as the instrument id; any other symbol is looked up in the master.
    """
    explicit_id = extract_full_match_group(col("symbol"), "([0-9]{1,18})").try_cast(
        "long"
    )
    resolved = lookup_join(
        _extract_price_requests(calls),
        build_symbol_directory(master),
        ["segment", "symbol"],
        "left",
    ).select(
        "call_id",
        "segment",
        coalesce(explicit_id, "instrument_id", lit(UNKNOWN_ID)).alias("instrument_id"),
        col("called_at").alias("ts"),
        "ltp",
    )
    return with_price_asof(materialize(resolved, "price-requests"), ticks).selectExpr(
        "call_id",
        "segment",
        "instrument_id",
        "coalesce(tick.price, ltp) AS ltp",
        "tick.ts AS price_ts",
    )


def _lookup_key(route: str, segment: Column, **attributes: Column) -> Column:
    """Build a struct join key from the attributes that ``route`` matches on, or null if any is missing."""
    required_attrs = LOOKUP_ROUTES[route]
    fields = [
        when(lit(name in required_attrs), value).alias(name)
        for name, value in attributes.items()
    ]
    is_complete = segment.isNotNull()
    for name in required_attrs:
        is_complete &= attributes[name].isNotNull()
    return when(is_complete, struct(segment.alias("segment"), *fields))


def resolve_contract_requests(calls: DataFrame, master: DataFrame) -> DataFrame:
    """Resolve each lookup request to the latest listing of the smallest matching instrument id.

    Each master row is exploded into one join key per lookup route, so that a single equi-join resolves
    all four request types.
    """
    expiry_parts = (
        extract_full_match_group(
            col("args.expiry"), r"(\d\d)([A-Za-z]{3})(\d{4})", group
        )
        for group in (1, 2, 3)
    )
    request_attrs = {
        "segment": codes.segment_name(col("segment")),
        "id": col("instrument_id"),
        "name": col("symbol"),
        "series": col("args.series"),
        "expiry": make_date_from_month_name(*expiry_parts),
        "option_type": codes.option_type_code(col("args.option_type")),
        "strike": col("args.strike"),
    }
    master_attrs = {
        "segment": col("exchange_segment"),
        "id": col("exchange_instrument_id"),
        "name": col("name"),
        "series": col("series"),
        "expiry": to_date("contract_expiration"),
        "option_type": col("option_type"),
        "strike": col("strike_price"),
    }
    request_key = codes.translate(
        col("route"),
        [(route, _lookup_key(route, **request_attrs)) for route in LOOKUP_ROUTES],
    )
    requests = filter_calls_by_route(calls, *LOOKUP_ROUTES).select(
        "call_id", "route", request_key.alias("key")
    )

    master_keys = array(
        *(_lookup_key(route, **master_attrs) for route in LOOKUP_ROUTES)
    )
    candidates = master.filter("exchange_instrument_id IS NOT NULL").withColumn(
        "key", explode(master_keys)
    )
    sort_key = struct(
        bitwise_not("exchange_instrument_id"), "updated_at", "description", "lotsize"
    )
    best_matches = (
        lookup_join(candidates, requests.select("key").distinct(), "key", "left_semi")
        .groupBy("key")
        .agg(
            F.min("exchange_instrument_id").alias("exchange_instrument_id"),
            F.max(sort_key).alias("best"),
        )
    )
    return lookup_join(requests, best_matches, "key", "left").select(
        "call_id", "route", "exchange_instrument_id", "best.description", "best.lotsize"
    )


def search_instruments(searches: DataFrame, master: DataFrame) -> DataFrame:
    """Find all instruments whose name or description contains a search's ``symbol``, ignoring case.

    To avoid a cross join between terms and instruments, the n-grams at each position of a text are
    first joined to the term prefixes to get candidate lengths. Substrings of those lengths are then
    equi-joined to the terms.
    """
    terms = (
        searches.selectExpr("upper(trim(symbol)) AS term")
        .filter("term != ''")
        .distinct()
        .selectExpr(
            "term",
            f"left(term, {_SEARCH_PREFIX_LENGTH}) AS head",
            f"left(term, {_SEARCH_KEY_LENGTH}) AS piece",
        )
        .transform(materialize, "search-terms")
    )
    prefix_lengths = terms.agg(expr("collect_set(length(head))")).scalar()
    key_lengths = terms.selectExpr("head", "length(piece) AS piece_length").distinct()

    name = upper("name")
    description = upper("description")
    search_texts = when(description.contains(name), array(description)).otherwise(
        array(description, name)
    )
    instruments = (
        master.dropna(subset=list(MASTER_KEY))
        .select(*MASTER_KEY, "name", "description")
        .distinct()
    )
    return (
        spread(instruments, "exchange_instrument_id", "description")
        .withColumn("head_lengths", prefix_lengths)
        .withColumn("text", explode(search_texts))
        .withColumn("head_length", explode("head_lengths"))
        .filter("head_length <= length(text)")
        .selectExpr(
            "*", "explode(sequence(1, length(text) - head_length + 1)) AS start"
        )
        .selectExpr("*", "substring(text, start, head_length) AS head")
        .transform(lookup_join, key_lengths, "head")
        .selectExpr(
            *MASTER_KEY,
            "description",
            "text",
            "substring(text, start, piece_length) AS piece",
        )
        .transform(lookup_join, terms, "piece")
        .filter("contains(text, term)")
        .groupBy(*MASTER_KEY, "term")
        .agg(F.min("description").alias("description"))
        .select("term", "exchange_segment", "exchange_instrument_id", "description")
    )
