"""Input table readers and decoders for the trading desk's data formats."""
