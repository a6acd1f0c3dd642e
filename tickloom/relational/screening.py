"""Row validation. Invalid rows get a rejection ``reason`` (null for valid rows) instead of being silently dropped."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, when


def first_rejection_reason(**conditions: Column) -> Column:
    """Return the name of the first rejection condition that is true, or null if none is."""
    return coalesce(*(when(condition, name) for name, condition in conditions.items()))


def get_valid_rows(df: DataFrame) -> DataFrame:
    """Return the valid rows, dropping the ``reason`` and raw ``payload`` columns that only rejected rows need."""
    return df.filter("reason IS NULL").drop("reason", "payload")


def get_rejected_rows(df: DataFrame, *id_columns: str) -> DataFrame:
    """Return the rejected rows. If ``id_columns`` are given, select only those plus ``reason`` and ``payload``."""
    rejected_df = df.filter("reason IS NOT NULL")
    return (
        rejected_df.select(*id_columns, "reason", "payload")
        if id_columns
        else rejected_df
    )
