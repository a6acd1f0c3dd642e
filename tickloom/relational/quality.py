"""Data quality checks that apply database-style constraints to any table."""

from collections.abc import Iterable, Mapping, Sequence
from dataclasses import dataclass, field
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    expr,
    inline,
    isnotnull,
    isnull,
    length,
    lit,
    struct,
    when,
)

from tickloom.relational.joins import lookup_join


@dataclass(frozen=True)
class ColumnRules:
    """Column constraints: non-null columns, maximum string lengths and maximum digits before the decimal point."""

    required: Sequence[str] = ()
    max_length: Mapping[str, int] = field(default_factory=dict)
    whole_digits: Mapping[str, int] = field(default_factory=dict)


def union_findings(findings: Iterable[DataFrame]) -> DataFrame:
    """Union the results of several checks by column name, filling missing columns with null."""
    return reduce(
        lambda acc, df: acc.unionByName(df, allowMissingColumns=True), findings
    )


def count_table_rows(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Return the row count of each named table."""
    return union_findings(
        df.agg(lit(name).alias("table_name"), count("*").alias("row_count"))
        for name, df in tables.items()
    )


def find_duplicate_rows(df: DataFrame) -> DataFrame:
    """Return exact duplicate rows, with their count in ``copies``. Nulls compare as equal."""
    return _count_occurrences(df).filter("copies > 1")


def find_key_violations(
    df: DataFrame, key: Sequence[str], primary: bool = False
) -> DataFrame:
    """Return duplicate keys with their ``row_count`` and number of distinct ``versions``.

    One version means exact duplicates; more mean conflicting rows. A null is allowed in a unique key,
    but violates a ``primary`` key even if it occurs only once.
    """
    has_null = expr(" OR ".join(f"`{column}` IS NULL" for column in key))
    return (
        _count_occurrences(df if primary else df.filter(~has_null))
        .groupBy(*key)
        .agg(F.sum("copies").alias("row_count"), count("*").alias("versions"))
        .filter((col("row_count") > 1) | has_null)
    )


def find_column_violations(
    df: DataFrame, rules: ColumnRules, output_columns: Sequence[str]
) -> DataFrame:
    """Return one row per input row and violated rule, with ``output_columns``, ``column_name`` and ``rule``."""
    checks = [
        *((column, "required", isnull(column)) for column in rules.required),
        *(
            (column, "length", length(column) > limit)
            for column, limit in rules.max_length.items()
        ),
        *(
            (column, "precision", F.abs(column) >= 10**digits)
            for column, digits in rules.whole_digits.items()
        ),
    ]
    if not checks:
        raise ValueError("there is no rule to check")
    violations = [
        when(
            is_violated,
            struct(lit(column).alias("column_name"), lit(rule).alias("rule")),
        )
        for column, rule, is_violated in checks
    ]
    invalid_df = df.filter(
        reduce(
            lambda acc, is_violated: acc | is_violated,
            (is_violated for _, _, is_violated in checks),
        )
    )
    return invalid_df.select(*output_columns, inline(array(*violations))).filter(
        "rule IS NOT NULL"
    )


def orphan_rows(
    child: DataFrame, column: str, parent: DataFrame, parent_column: str
) -> DataFrame:
    """Return the child rows whose non-null foreign key ``column`` has no match in ``parent_column``."""
    parent_keys = parent.select(col(parent_column).alias(column)).distinct()
    return lookup_join(
        child.filter(isnotnull(column)), parent_keys, column, "left_anti"
    ).select(child.columns)


def _count_occurrences(df: DataFrame) -> DataFrame:
    return df.groupBy(df.columns).agg(count("*").alias("copies"))
