"""Generic, skew-tolerant DataFrame operations with no market-specific logic."""
