"""First and last rows per key, row numbering, ranking and pagination without a single-partition sort."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    desc,
    expr,
    lit,
    monotonically_increasing_id,
    pmod,
    row_number,
    spark_partition_id,
)

from tickloom.functions.money import safe_int_divide
from tickloom.relational.joins import lookup_join
from tickloom.storage.workspace import materialize

PAGE_SIZE = 100

# Up to this many rows, a top-k query is cheaper than a full sort.
_TOP_K_ROWS = 10_000

SortOrder = Sequence[Column | str]


def max_row_per_key(
    rows: DataFrame, key: Sequence[str], order: Sequence[str]
) -> DataFrame:
    """Return the maximum row per key by ``order``, breaking ties on the other columns. Nulls sort lowest.

    Uses an aggregation, so even a hot key's rows are reduced before the shuffle.
    """
    return _extreme_row_per_key(rows, key, order, "max")


def first_per_group(
    rows: DataFrame, key: Sequence[str], order: Sequence[str]
) -> DataFrame:
    """Return the minimum row per key by ``order``, breaking ties on the other columns. Nulls sort lowest."""
    return _extreme_row_per_key(rows, key, order, "min")


def _extreme_row_per_key(
    rows: DataFrame, key: Sequence[str], order: Sequence[str], agg_name: str
) -> DataFrame:
    sort_fields = ", ".join(
        f"`{column}`"
        for column in dict.fromkeys([*order, *rows.columns])
        if column not in key
    )
    columns = [
        f"`{column}`" if column in key else f"chosen.`{column}`"
        for column in rows.columns
    ]
    return (
        rows.groupBy(*key)
        .agg(expr(f"{agg_name}(struct({sort_fields})) AS chosen"))
        .selectExpr(*columns)
    )


def with_row_numbers(rows: DataFrame, order: SortOrder) -> DataFrame:
    """Add a 1-based ``row_no`` in the given total order, and the table's ``row_count``.

    The rows are range-partitioned, sorted and materialized, so a task retry cannot see different partition
    boundaries. Only one summary row per partition is collected, to compute the partition offsets.
    """
    position_columns = {
        "_range": spark_partition_id(),
        "_serial": monotonically_increasing_id(),
    }
    sorted_df = materialize(
        rows.orderBy(*order).withColumns(position_columns), "sorted"
    )
    partition_stats = (
        sorted_df.groupBy("_range").agg(F.min("_serial"), F.count("*")).collect()
    )
    offsets = [0] * (
        max((partition_id for partition_id, _, _ in partition_stats), default=0) + 1
    )
    total_rows = 0
    for partition_id, min_id, partition_size in sorted(partition_stats):
        offsets[partition_id] = total_rows + 1 - min_id
        total_rows += partition_size
    offset = expr(f"array({', '.join(f'{value}L' for value in offsets)})[_range]")
    numbering_columns = {
        "row_no": col("_serial") + offset,
        "row_count": lit(total_rows).cast("long"),
    }
    return sorted_df.withColumns(numbering_columns).drop(*position_columns)


def rank_descending(
    rows: DataFrame, value_column: str, row_id: str, name: str
) -> DataFrame:
    """Add the rank column ``name``: 1 plus the number of rows with a greater non-null ``value_column``."""
    numbered = with_row_numbers(rows, [desc(value_column), row_id])
    ranks = numbered.groupBy(value_column).agg(F.min("row_no").alias(name))
    return lookup_join(numbered, ranks, value_column, "left").select(
        *rows.columns, name
    )


def paginate(rows: DataFrame, order: SortOrder, size: int = PAGE_SIZE) -> DataFrame:
    """Add a 0-based ``page_no``, a 1-based ``line_no`` and a ``has_next`` flag to each row."""
    if size < 1:
        raise ValueError("a page holds at least one row")
    offset = col("row_no") - 1
    page_no = safe_int_divide(offset, size)
    return with_row_numbers(rows, order).select(
        page_no.alias("page_no"),
        (offset % size + 1).cast("int").alias("line_no"),
        ((page_no + 1) * size < col("row_count")).alias("has_next"),
        *rows.columns,
    )


def get_page(
    rows: DataFrame, order: SortOrder, page_no: int, size: int = PAGE_SIZE
) -> DataFrame:
    """Return one page of :func:`paginate`. Early pages use a top-k query instead of a full sort."""
    if page_no < 0:
        raise ValueError("pages are numbered from 0")
    row_limit = (page_no + 1) * size + 1
    candidates = (
        rows.orderBy(*order).limit(row_limit) if row_limit <= _TOP_K_ROWS else rows
    )
    return (
        paginate(candidates, order, size)
        .filter(col("page_no") == page_no)
        .orderBy("line_no")
    )


def preview(rows: DataFrame, order: SortOrder, count: int = 10) -> DataFrame:
    """Return the first ``count`` rows in the given order, numbered in ``row_no``."""
    row_no = row_number().over(Window.orderBy(*order))
    return rows.orderBy(*order).limit(count).select(row_no.alias("row_no"), "*")


def filter_odd_rows(rows: DataFrame, sequence_id: str = "id") -> DataFrame:
    """Return the rows whose sequence id is odd."""
    return rows.filter(pmod(sequence_id, lit(2)) == 1)
