"""Build validated backtest configurations from parameter sets."""

from collections.abc import Sequence
from itertools import product

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array_distinct, col, sort_array, when

from tickloom.functions.clock import is_clock_time
from tickloom.operators.contracts import EXPIRY_TYPES, WEEKLY
from tickloom.operators.instruments import get_watched_indices
from tickloom.relational.joins import lookup_join
from tickloom.relational.ordering import first_per_group

DEFAULT_END_TIME = "15:05:00"
EXPIRY_SETTING_COLUMNS = ("ce_expiry_type", "pe_expiry_type")

# Rejection reason for a configuration's legs, or null if they are valid.
LEG_ERROR_SQL = """
    CASE WHEN legs IS NULL OR size(legs) = 0 THEN 'no_legs'
         WHEN exists(legs, leg -> (leg.side IN ('BUY', 'SELL')) IS NOT TRUE) THEN 'unknown_side'
         WHEN exists(legs, leg -> (leg.option_type IN ('CE', 'PE')) IS NOT TRUE) THEN 'unknown_option_type'
         WHEN exists(legs, leg -> (bigint(leg.lots) * lot_size > 0) IS NOT TRUE) THEN 'no_units'
         WHEN exists(legs, leg -> leg.stop_pct IS NOT NULL AND leg.stop_points IS NOT NULL) THEN 'two_kinds_of_stop'
    END"""


def build_configurations(params: DataFrame, watchlist: DataFrame) -> DataFrame:
    """Return one row per parameter set, with its index's contract specs and its valid, distinct ``entry_times``.

    Parameter sets are joined to indices by name or alias. Sets that can never trade get a rejection ``reason``.
    """
    indices = get_watched_indices(watchlist).selectExpr(
        "explode(array(underlying, alias)) AS called",
        "underlying",
        "spot_name",
        "step",
        "lot_size",
    )
    end_time = col("end_time")
    valid_starts = F.filter(
        "start_time", lambda start: is_clock_time(start) & (start < end_time)
    )
    schedule_error_sql = """
        CASE WHEN underlying IS NULL THEN 'unknown_underlying'
             WHEN end_time IS NULL THEN 'invalid_end_time'
             WHEN entry_times IS NULL OR size(entry_times) = 0 THEN 'no_valid_start_time'
             WHEN from_date > to_date THEN 'reversed_dates'
        END"""
    return (
        params.withColumnRenamed("underlying", "called")
        .withColumn(
            "end_time",
            when(end_time.isNull(), DEFAULT_END_TIME).when(
                is_clock_time(end_time), end_time
            ),
        )
        .withColumn("entry_times", sort_array(array_distinct(valid_starts)))
        .transform(
            lookup_join,
            first_per_group(indices, ["called"], ["underlying"]),
            "called",
            "left",
        )
        .selectExpr(
            "id AS config_id",
            "underlying",
            "spot_name",
            "step",
            "lot_size",
            "from_date",
            "to_date",
            "entry_times",
            "repair_time",
            "end_time",
            "move_stop_to_cost",
            "target",
            "stop_loss",
            "legs",
            f"coalesce({schedule_error_sql}, {LEG_ERROR_SQL}) AS reason",
        )
    )


def with_expiry_types(
    configs: DataFrame,
    leg_expiry_types: Sequence[str] = (),
    call_expiry_types: Sequence[str] = (WEEKLY,),
    put_expiry_types: Sequence[str] = (WEEKLY,),
) -> DataFrame:
    """Add ``expiry_types`` so each leg trades its 'Weekly' or 'Monthly' expiry instead of the nearest one.

    ``leg_expiry_types`` overrides the first legs by position. The remaining legs use ``ce_expiry_type`` (calls) or
    ``pe_expiry_type`` (puts). Each configuration is expanded to one row per combination of those two settings.
    """
    if not (
        call_expiry_types
        and put_expiry_types
        and {*leg_expiry_types, *call_expiry_types, *put_expiry_types}
        <= set(EXPIRY_TYPES)
    ):
        raise ValueError(f"an expiry type is one of {', '.join(EXPIRY_TYPES)}")
    settings_sql = ", ".join(
        f"struct('{call}', '{put}')"
        for call, put in sorted(set(product(call_expiry_types, put_expiry_types)))
    )
    override_sql = f"get(cast(array({', '.join(map(repr, leg_expiry_types))}) AS array<string>), offset)"
    expiry_type_sql = f"coalesce({override_sql}, if(leg.option_type = 'CE', ce_expiry_type, pe_expiry_type))"
    expanded = configs.selectExpr(
        "*", f"inline(array({settings_sql})) AS ({', '.join(EXPIRY_SETTING_COLUMNS)})"
    )
    return expanded.selectExpr(
        "*", f"transform(legs, (leg, offset) -> {expiry_type_sql}) AS expiry_types"
    )
