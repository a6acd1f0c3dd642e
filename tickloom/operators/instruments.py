"""Instrument master operations: latest listings, facets and snapshot diffs."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    broadcast,
    col,
    collect_set,
    concat_ws,
    date_format,
    expr,
    inline,
    lit,
    sort_array,
    struct,
    to_date,
    when,
)

from tickloom.functions import codes
from tickloom.functions.clock import day_range_bounds
from tickloom.functions.text import null_if_empty
from tickloom.relational.joins import lookup_join
from tickloom.relational.ordering import max_row_per_key
from tickloom.sources.periods import Source, read_periods

MASTER_KEY = ("exchange_instrument_id", "exchange_segment")

# Columns compared when detecting changes between snapshots.
TRACKED_COLUMNS = (
    "description",
    "series",
    "lotsize",
    "price_band_low",
    "price_band_high",
)


def get_snapshot(master: Source, day: date) -> DataFrame:
    """Read the instrument master snapshot for ``day``."""
    return read_periods(master, "updated_at", day_range_bounds(day, day))


def get_latest_listings(master: DataFrame, key: Sequence[str]) -> DataFrame:
    """Return the full row with the latest ``updated_at`` per key, using the other columns to break ties."""
    return max_row_per_key(master, key, ["updated_at"])


def filter_index_options(master: DataFrame) -> DataFrame:
    return master.filter(col("series") == codes.INDEX_OPTION_SERIES)


def get_watched_indices(watchlist: DataFrame) -> DataFrame:
    """Return the watchlist's index rows, with ``name`` renamed to ``underlying``."""
    return (
        watchlist.filter("kind = 'index'")
        .drop("kind")
        .withColumnRenamed("name", "underlying")
    )


def index_option_listing(master: DataFrame, watchlist: DataFrame) -> DataFrame:
    """Return index option listings at the watchlist's strikes: ``low``, ``low + step``, ... ``high``."""
    strike_ranges = (
        get_watched_indices(watchlist)
        .filter("step > 0")
        .selectExpr("underlying AS name", "low", "high", "step")
    )
    return (
        lookup_join(filter_index_options(master), strike_ranges, "name")
        .filter(
            "strike_price BETWEEN low AND high AND try_mod(strike_price - low, step) = 0"
        )
        .select(
            "exchange_segment",
            "exchange_instrument_id",
            "name",
            "description",
            "series",
            "underlying_index_name",
            "contract_expiration",
            "strike_price",
            codes.option_type_name(col("option_type")).alias("option_type"),
        )
    )


def compute_facets(master: DataFrame) -> DataFrame:
    """List the distinct series and indices per segment, expiries per symbol and option types per expiry in one scan."""
    context_types = {
        "exchange_segment": "string",
        "series": "string",
        "name": "string",
        "expiry": "date",
    }

    def build_facet(name: str, value: Column, *context_cols: str) -> Column:
        required_cols = ("exchange_segment", *context_cols)
        columns = [
            (
                col(column)
                if column in required_cols
                else lit(None).cast(dtype).alias(column)
            )
            for column, dtype in context_types.items()
        ]
        is_complete = value.isNotNull() & expr(
            " AND ".join(f"{column} IS NOT NULL" for column in required_cols)
        )
        return when(
            is_complete,
            struct(lit(name).alias("facet"), *columns, value.alias("facet_value")),
        )

    facets = array(
        build_facet("series", col("series")),
        build_facet("index", null_if_empty(col("underlying_index_name"))),
        build_facet("expiry", date_format("expiry", "ddMMMyyyy"), "series", "name"),
        build_facet(
            "option_type",
            codes.option_type_name(col("option_type")),
            "series",
            "name",
            "expiry",
        ),
    )
    with_expiry = master.withColumn("expiry", to_date("contract_expiration"))
    return with_expiry.select(inline(facets)).filter("facet IS NOT NULL").distinct()


def diff_snapshots(master: DataFrame) -> DataFrame:
    """Return the instruments added, removed or changed between consecutive available snapshots.

    Each row joins to up to two comparisons: as the newer side for its own snapshot and the older side for the next.
    A single aggregation then deduplicates same-day revisions and pairs the two sides.
    """
    snapshots = master.dropna(subset=[*MASTER_KEY, "updated_at"]).withColumn(
        "day", to_date("updated_at")
    )
    # At most two rows per calendar day, so this table is always small enough to broadcast.
    comparisons = (
        snapshots.agg(sort_array(collect_set("day")).alias("days"))
        .selectExpr("days", "posexplode(days) AS (offset, snapshot_date)")
        .filter("offset > 0")
        .selectExpr("snapshot_date", "get(days, offset - 1) AS previous_date")
        .selectExpr("*", "explode(array(snapshot_date, previous_date)) AS day")
    )

    def latest_revision(date_col: str) -> Column:
        return F.max(
            when(col("day") == col(date_col), struct("updated_at", *TRACKED_COLUMNS))
        )

    older, newer = col("older"), col("newer")
    changed_cols = concat_ws(
        ",",
        *(when(~older[name].eqNullSafe(newer[name]), name) for name in TRACKED_COLUMNS),
    )
    change_type = (
        when(older.isNull(), "added")
        .when(newer.isNull(), "removed")
        .when(changed_cols != "", "changed")
    )
    return (
        snapshots.join(broadcast(comparisons), "day")
        .groupBy(*MASTER_KEY, "snapshot_date", "previous_date")
        .agg(
            latest_revision("previous_date").alias("older"),
            latest_revision("snapshot_date").alias("newer"),
        )
        .withColumn("change", change_type)
        .filter("change IS NOT NULL")
        .select(
            "snapshot_date",
            "previous_date",
            "exchange_segment",
            "exchange_instrument_id",
            "change",
            when(col("change") == "changed", changed_cols).alias("changed_columns"),
        )
    )
