"""Track a feed's progress in time while ignoring isolated outlier timestamps."""

from collections.abc import Mapping
from datetime import datetime, timedelta

from pyspark.sql import DataFrame
from pyspark.sql.functions import desc

# A timestamp more than this far ahead of all others is treated as an outlier until a nearby one confirms it.
MAX_CLOCK_JUMP = timedelta(minutes=30)


def read_batch_clock(
    batch_df: DataFrame, time_col: str, metadata: Mapping
) -> tuple[datetime | None, dict]:
    """Return the batch's clock and the metadata to commit with it, given the previous batch's ``metadata``.

    The clock is the latest timestamp in ``time_col`` or ``metadata``, or the second latest if the latest
    is an outlier. It is None if there are fewer than two distinct timestamps.
    """
    timestamps = batch_df.select(time_col).dropna().distinct().orderBy(desc(time_col))
    latest_two = [ts.isoformat() for (ts,) in timestamps.take(2)]
    previous = metadata.get("last_arrival", [])
    return _get_latest_plausible_time([*latest_two, *previous]), {
        "last_arrival": latest_two[:1] or previous
    }


def advance_clock(
    stored_clock: datetime | None, batch_clock: datetime | None
) -> datetime | None:
    """Advance the clock, ignoring late rows. Reset it if the feed is far behind, to recover from bad timestamps."""
    if stored_clock is None or batch_clock is None:
        return stored_clock or batch_clock
    return (
        batch_clock
        if stored_clock - batch_clock > MAX_CLOCK_JUMP
        else max(stored_clock, batch_clock)
    )


def _get_latest_plausible_time(timestamps: list[str]) -> datetime | None:
    if len(set(timestamps)) < 2:
        return None
    *_, second_latest, latest = sorted(map(datetime.fromisoformat, set(timestamps)))
    return latest if latest - second_latest <= MAX_CLOCK_JUMP else second_latest
