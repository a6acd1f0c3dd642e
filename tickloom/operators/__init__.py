"""DataFrame-to-DataFrame transformations for market and trading data."""
