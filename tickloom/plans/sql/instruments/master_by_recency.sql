-- Master rows numbered from the latest: by update time, then by their columns in order.
SELECT *, row_number() OVER (ORDER BY
    updated_at DESC NULLS LAST, exchange_segment DESC NULLS LAST, exchange_instrument_id DESC NULLS LAST,
    instrument_type DESC NULLS LAST, name DESC NULLS LAST, description DESC NULLS LAST, series DESC NULLS LAST,
    name_with_series DESC NULLS LAST, instrument_id DESC NULLS LAST, price_band_high DESC NULLS LAST,
    price_band_low DESC NULLS LAST, freeze_qty DESC NULLS LAST, ticksize DESC NULLS LAST, lotsize DESC NULLS LAST,
    underlying_instrument_id DESC NULLS LAST, underlying_index_name DESC NULLS LAST,
    contract_expiration DESC NULLS LAST, strike_price DESC NULLS LAST, option_type DESC NULLS LAST) AS recency
FROM instrument_master
