"""Database-style INSERT and UPDATE semantics: defaults, auto-increment ids, constraints and update timestamps."""

from collections.abc import Iterable, Mapping, Sequence
from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    expr,
    lit,
    regexp_extract_all,
    struct,
    when,
)
from pyspark.sql.types import (
    ArrayType,
    BooleanType,
    StringType,
    StructField,
    StructType,
)

from tickloom.functions.clock import timestamp_ntz_literal
from tickloom.functions.codes import parse_yes_no
from tickloom.relational.ordering import SortOrder, with_row_numbers
from tickloom.relational.quality import (
    ColumnRules,
    find_column_violations,
    find_key_violations,
)


class ConstraintError(ValueError):
    """Raised when rows or their schema violate a constraint of the target table."""


def with_defaults(
    df: DataFrame, schema: StructType, defaults: Mapping[str, object]
) -> DataFrame:
    """Cast ``df`` to ``schema``, filling missing columns with their defaults. Existing nulls are preserved."""
    _require_columns([*df.columns, *defaults], schema.names)
    filled = df.withColumns(
        {
            name: lit(defaults.get(name))
            for name in schema.names
            if name not in df.columns
        }
    )
    return filled.select([col(field.name).cast(field.dataType) for field in schema])


def assign_ids(
    df: DataFrame, existing: DataFrame, order: SortOrder, start: int = 1
) -> DataFrame:
    """Assign consecutive ``id`` values after the maximum existing id, or from ``start`` if there is none."""
    last_id = existing.agg(coalesce(F.max("id"), lit(start - 1))).scalar()
    return with_row_numbers(df, order).select(
        (col("row_no") + last_id).alias("id"), *df.columns
    )


def validate_insert(
    table: DataFrame, new_rows: DataFrame, key: Sequence[str], rules: ColumnRules
) -> None:
    """Raise :class:`ConstraintError` if inserting ``new_rows`` would violate a column rule or the primary key."""
    keys = table.select(*key).unionByName(new_rows.select(*key))
    key_violations = find_key_violations(keys, key, primary=True).select(
        *key, lit("unique").alias("rule")
    )
    violation = (
        find_column_violations(new_rows, rules, key)
        .unionByName(key_violations, allowMissingColumns=True)
        .first()
    )
    if violation:
        raise ConstraintError(
            f"rows cannot be inserted, for example {violation.asDict()}"
        )


def update_rows(
    table: DataFrame,
    condition: Column | str,
    values: Mapping[str, object],
    now: datetime,
) -> DataFrame:
    """Set ``values`` on the rows matching ``condition``, and refresh their ``updated_at`` even if nothing changed."""
    _require_columns(values, table.columns)
    predicate = expr(condition) if isinstance(condition, str) else condition
    assignments = {**values, "updated_at": timestamp_ntz_literal(now)}
    return table.withColumns(
        {
            name: when(
                predicate, lit(value).cast(table.schema[name].dataType)
            ).otherwise(col(name))
            for name, value in assignments.items()
        }
    )


def apply_changes(
    table: DataFrame, changes: DataFrame, key: Sequence[str], now: datetime
) -> DataFrame:
    """Bulk update ``table`` from ``changes``, which has one row per ``key`` with the columns to set."""
    update_columns = [name for name in changes.columns if name not in key]
    joined = table.join(
        changes.select(*key, struct(*update_columns).alias("_new")), list(key), "left"
    )
    values = {name: col("_new")[name] for name in update_columns}
    return update_rows(joined, "_new IS NOT NULL", values, now).select(table.columns)


def conform_to_schema(
    df: DataFrame,
    schema: StructType,
    renames: Mapping[str, str],
    required: Sequence[str],
) -> DataFrame:
    """Convert a DataFrame with a legacy schema or a different column order to ``schema``.

    Columns are renamed, then matched by name. Missing columns become null, or raise an error if ``required``.
    Strings are parsed as Y/N flags for boolean fields and as comma-separated values for array fields.
    """
    renamed = df.withColumnsRenamed(
        {old: new for old, new in renames.items() if new not in df.columns}
    )
    _require_columns(required, renamed.columns)

    def convert_column(field: StructField) -> Column:
        if field.name not in renamed.columns:
            return lit(None)
        value = col(field.name)
        is_string = isinstance(renamed.schema[field.name].dataType, StringType)
        if is_string and isinstance(field.dataType, BooleanType):
            return parse_yes_no(value)
        if is_string and isinstance(field.dataType, ArrayType):
            return regexp_extract_all(value, lit(r"[^,\s{}]+"), 0)
        return value

    return renamed.select(
        [
            convert_column(field).cast(field.dataType).alias(field.name)
            for field in schema
        ]
    )


def _require_columns(required: Iterable[str], available: Sequence[str]) -> None:
    missing = [name for name in required if name not in available]
    if missing:
        raise ConstraintError(f"the table has no column {', '.join(missing)}")
