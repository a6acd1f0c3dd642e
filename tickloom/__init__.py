"""Market data ingestion, audits, order analytics and option backtests on PySpark."""

__version__ = "0.1.0"
