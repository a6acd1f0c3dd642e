"""Schemas of the trading desk's tables.

Monetary values are decimals, so sums do not depend on partitioning. Timestamps have no time zone and
represent the exchange's wall-clock time.
"""

from pyspark.sql.types import (
    ArrayType,
    BooleanType,
    DataType,
    DateType,
    DecimalType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

TEXT = StringType()
INT = IntegerType()
LONG = LongType()
BOOLEAN = BooleanType()
DATE = DateType()
TIMESTAMP = TimestampNTZType()
PRICE = DecimalType(12, 2)
AMOUNT = DecimalType(18, 2)


def build_schema(**columns: DataType) -> StructType:
    """Build a schema of nullable columns in the given order."""
    return StructType(
        [StructField(name, data_type) for name, data_type in columns.items()]
    )


_OHLC_FIELDS = {"open": PRICE, "high": PRICE, "low": PRICE, "close": PRICE}
_AUDIT_FIELDS = {"created_at": TIMESTAMP, "updated_at": TIMESTAMP}

TICKS = build_schema(
    seq=LONG,
    segment=INT,
    instrument_id=LONG,
    ts=TIMESTAMP,
    received_at=TIMESTAMP,
    price=PRICE,
    quantity=LONG,
)

FO_BARS = build_schema(
    name=TEXT, datetime=TIMESTAMP, **_OHLC_FIELDS, volume=LONG, oi=LONG
)

EQUITY_BARS = build_schema(
    name=TEXT, symbol=LONG, datetime=TIMESTAMP, **_OHLC_FIELDS, volume=LONG
)

INSTRUMENT_MASTER = build_schema(
    exchange_segment=TEXT,
    exchange_instrument_id=LONG,
    instrument_type=INT,
    name=TEXT,
    description=TEXT,
    series=TEXT,
    name_with_series=TEXT,
    instrument_id=LONG,
    price_band_high=PRICE,
    price_band_low=PRICE,
    freeze_qty=INT,
    ticksize=DecimalType(8, 4),
    lotsize=INT,
    underlying_instrument_id=LONG,
    underlying_index_name=TEXT,
    contract_expiration=TIMESTAMP,
    strike_price=PRICE,
    option_type=INT,
    updated_at=TIMESTAMP,
)

WATCHLIST = build_schema(
    name=TEXT,
    kind=TEXT,
    alias=TEXT,
    spot_name=TEXT,
    step=INT,
    lot_size=INT,
    low=LONG,
    high=LONG,
)

CALL_ARGUMENTS = build_schema(
    series=TEXT,
    expiry=TEXT,
    option_type=TEXT,
    strike=PRICE,
    txn_type=TEXT,
    qty=LONG,
    sl=PRICE,
    xseg=TEXT,
    ltp=PRICE,
    start_time=TIMESTAMP,
    end_time=TIMESTAMP,
    seconds=INT,
    product=TEXT,
    new_product=TEXT,
    mode=TEXT,
    qty_type=TEXT,
)

API_CALLS = build_schema(
    call_id=LONG,
    called_at=TIMESTAMP,
    route=TEXT,
    account_id=LONG,
    segment=INT,
    instrument_id=LONG,
    symbol=TEXT,
    args=CALL_ARGUMENTS,
    status_code=INT,
    content_type=TEXT,
    body=TEXT,
)

ORDER_EVENTS = build_schema(
    id=LONG,
    subscriber_id=LONG,
    order_id=LONG,
    broker_id=LONG,
    broker_order_id=LONG,
    exchange=TEXT,
    instrument=TEXT,
    quantity=INT,
    trade_price=PRICE,
    status=TEXT,
    order_date=TIMESTAMP,
    side=TEXT,
    order_type=TEXT,
    cum_qty=LONG,
)

POSITIONS = build_schema(
    id=LONG,
    strategy_id=LONG,
    broker_id=LONG,
    order_id=LONG,
    exchange=TEXT,
    instrument=TEXT,
    underlying=TEXT,
    expiry=TEXT,
    instrument_type=TEXT,
    strike=INT,
    option_type=TEXT,
    txn_type=TEXT,
    condition_type=TEXT,
    entry_date=TIMESTAMP,
    quantity=INT,
    traded_price=PRICE,
    amount=AMOUNT,
    run_counter=INT,
    product_type=TEXT,
    deployment_type=TEXT,
    created_at=TIMESTAMP,
    account_id=LONG,
    instrument_id=LONG,
)

SUBSCRIBERS = build_schema(
    id=LONG,
    customer_id=LONG,
    strategy_id=LONG,
    broker_id=LONG,
    run_counter=INT,
    is_active=TEXT,
    start_date=DATE,
    end_date=DATE,
    **_AUDIT_FIELDS,
)

CONFORMED_SUBSCRIBERS = build_schema(
    **{field.name: field.dataType for field in SUBSCRIBERS} | {"is_active": BOOLEAN}
)

LEGACY_SUBSCRIBERS = build_schema(
    id=LONG,
    customer_id=LONG,
    strategy_id=LONG,
    run_counter=INT,
    status=TEXT,
    start_time=DATE,
    end_time=DATE,
    **_AUDIT_FIELDS,
)

STRATEGIES = build_schema(
    id=LONG,
    name=TEXT,
    min_multiplier=INT,
    capital_required=AMOUNT,
    price_per_month=AMOUNT,
    description=TEXT,
    **_AUDIT_FIELDS,
)

LEG = build_schema(
    side=TEXT,
    option_type=TEXT,
    lots=INT,
    stop_pct=PRICE,
    stop_points=PRICE,
    target_pct=PRICE,
)

STRATEGY_PARAMS = build_schema(
    id=LONG,
    name=TEXT,
    strategy_id=LONG,
    script_name=TEXT,
    start_time=ArrayType(TEXT),
    repair_time=TEXT,
    end_time=TEXT,
    target=AMOUNT,
    stop_loss=AMOUNT,
    underlying=TEXT,
    from_date=DATE,
    to_date=DATE,
    move_stop_to_cost=BOOLEAN,
    legs=ArrayType(LEG),
    **_AUDIT_FIELDS,
)

BACKTEST_REPORTS = build_schema(report_id=LONG, file_name=TEXT, content=TEXT)

TABLE_SCHEMAS = {
    "ticks": TICKS,
    "fo_bars": FO_BARS,
    "equity_bars": EQUITY_BARS,
    "instrument_master": INSTRUMENT_MASTER,
    "watchlist": WATCHLIST,
    "api_calls": API_CALLS,
    "order_events": ORDER_EVENTS,
    "positions": POSITIONS,
    "subscribers": SUBSCRIBERS,
    "strategies": STRATEGIES,
    "strategy_params": STRATEGY_PARAMS,
    "backtest_reports": BACKTEST_REPORTS,
}
