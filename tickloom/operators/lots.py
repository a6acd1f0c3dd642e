"""FIFO lot matching of each position's buys and sells.

Buys and sells are accumulated separately in time order, so each fill covers an interval of cumulative
quantity. A lot is the overlap of a buy interval and a sell interval. Both the intervals and the overlaps
are computed with running aggregates split into slices, which distributes a high-volume position across
tasks and avoids comparing fills pairwise.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr

from tickloom.functions.money import AMOUNT_TYPE, safe_int_divide
from tickloom.operators.positions import POSITION_KEY, fills
from tickloom.relational.timeline import (
    RunningAggregate,
    with_preceding_aggregates,
    with_running_aggregates,
)
from tickloom.storage.workspace import materialize

UNITS_PER_SLICE = 2**20


def match_fifo_lots(
    positions: DataFrame, units_per_slice: int = UNITS_PER_SLICE
) -> DataFrame:
    """Return one row per matched buy/sell pair, with its realised ``pnl``, and one per fill's unmatched remainder.

    A lot is LONG if its earlier or only fill is a buy, and SHORT otherwise. For an open lot, the opposite
    side's id, ``closed_at`` and ``pnl`` are null.
    """
    cumulative_qty = RunningAggregate(F.sum, col("quantity").cast("long"))
    valid_fills = materialize(fills(positions).filter("quantity > 0"), "fills")
    with_offsets = with_preceding_aggregates(
        valid_fills, [*POSITION_KEY, "sign"], "entry_date", ["id"], start=cumulative_qty
    )
    fill_expr = "struct(coalesce(start, 0) + quantity AS end, entry_date, id, traded_price) AS fill"
    side_filters = {"buy": "sign > 0", "sell": "sign < 0"}
    # A new lot starts at every interval boundary.
    boundaries = (
        with_offsets.selectExpr("*", fill_expr)
        .selectExpr(
            *POSITION_KEY,
            "sign",
            "stack(2, coalesce(start, 0), fill, fill.end, NULL) AS (unit, starting)",
        )
        .groupBy(*POSITION_KEY, "unit")
        .agg(
            *(
                expr(f"max(if({condition}, starting, NULL)) AS {side}")
                for side, condition in side_filters.items()
            )
        )
        .transform(materialize, "lot-edges")
    )
    latest_fills = {side: RunningAggregate(F.max, col(side)) for side in side_filters}
    is_long = "sell IS NULL OR buy IS NOT NULL AND (buy.entry_date, buy.id) < (sell.entry_date, sell.id)"
    return (
        with_running_aggregates(
            boundaries,
            POSITION_KEY,
            ["unit"],
            safe_int_divide(col("unit"), units_per_slice),
            True,
            **latest_fills,
        )
        .withColumns(
            {
                side: expr(f"if({side}.end > unit, {side}, NULL)")
                for side in side_filters
            }
        )
        .selectExpr("*", "least(buy.end, sell.end) - unit AS quantity")
        .filter("quantity IS NOT NULL")
        .selectExpr(
            "buy.id AS buy_id",
            "sell.id AS sell_id",
            *POSITION_KEY,
            f"if({is_long}, 'LONG', 'SHORT') AS direction",
            "quantity",
            "least(buy.entry_date, sell.entry_date) AS opened_at",
            "if(buy IS NULL OR sell IS NULL, NULL, greatest(buy.entry_date, sell.entry_date)) AS closed_at",
            f"cast(quantity * (sell.traded_price - buy.traded_price) AS {AMOUNT_TYPE}) AS pnl",
        )
    )
