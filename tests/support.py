"""Test helpers for building small tables and comparing results."""

import json
from collections import Counter
from collections.abc import Callable, Iterable, Iterator, Mapping
from concurrent.futures import Future, ThreadPoolExecutor
from contextlib import contextmanager
from datetime import date, datetime
from decimal import Decimal
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema

from tickloom.schemas import TABLE_SCHEMAS
from tickloom.storage.files import FileSystem


def _coerce_value(value, data_type: pa.DataType):
    """Coerce a value to ``data_type`` so tests can write decimals as numbers, and dates and times as ISO strings."""
    if value is None:
        return None
    if pa.types.is_decimal(data_type):
        return Decimal(str(value))
    if pa.types.is_timestamp(data_type):
        return datetime.fromisoformat(str(value))
    if pa.types.is_date(data_type):
        return date.fromisoformat(str(value))
    if pa.types.is_list(data_type):
        return [_coerce_value(item, data_type.value_type) for item in value]
    if pa.types.is_struct(data_type):
        return {
            name: _coerce_value(field_value, data_type.field(name).type)
            for name, field_value in value.items()
        }
    return value


def make_arrow_table(table_name: str, rows: Iterable[Mapping]) -> pa.Table:
    """Build an Arrow table with the named table's schema. Columns omitted from a row are null."""
    schema = to_arrow_schema(TABLE_SCHEMAS[table_name])
    return pa.Table.from_pylist(
        [_coerce_value(row, pa.struct(schema)) for row in rows], schema
    )


def make_df(spark: SparkSession, table_name: str, rows: Iterable[Mapping]) -> DataFrame:
    return spark.createDataFrame(
        make_arrow_table(table_name, rows), TABLE_SCHEMAS[table_name]
    )


def write_tables(data_dir: Path, **tables: Iterable[Mapping]) -> str:
    """Write every table to ``data_dir`` as Parquet and return the path. Tables not passed in are written empty."""
    data_dir.mkdir(parents=True, exist_ok=True)
    for table_name in TABLE_SCHEMAS:
        pq.write_table(
            make_arrow_table(table_name, tables.get(table_name, [])),
            data_dir / f"{table_name}.parquet",
        )
    return str(data_dir)


def make_call(
    call_id: int, route: str, result=None, at: str = "2021-07-15 10:00:00", **columns
) -> dict:
    """Build an API call log row with a successful response."""
    body = json.dumps({"type": "success", "description": "Done", "result": result})
    response = {"status_code": 200, "content_type": "application/json", "body": body}
    return {"call_id": call_id, "called_at": at, "route": route, **response, **columns}


def make_tick(seq: int, time: str, price, quantity: int | None = 1, **columns) -> dict:
    """Build a tick row for a default derivative. If ``time`` has no date, 2021-07-15 is used."""
    ts = time if " " in time else f"2021-07-15 {time}"
    return {
        "seq": seq,
        "segment": 2,
        "instrument_id": 7,
        "ts": ts,
        "received_at": ts,
        "price": price,
        "quantity": quantity,
        **columns,
    }


def make_bar(name: str | None, time: str, close, **columns) -> dict:
    """Build a bar row whose OHLC prices default to ``close``. If ``time`` has no date, 2021-07-15 is used."""
    ts = time if " " in time else f"2021-07-15 {time}"
    return {
        "name": name,
        "datetime": ts,
        **dict.fromkeys(("open", "high", "low", "close"), close),
        "volume": 1,
        **columns,
    }


def make_fill(
    fill_id: int, time: str, side: str, quantity: int, price=10, **columns
) -> dict:
    """Build a booked fill row for a default derivative position. If ``time`` has no date, 2021-07-15 is used."""
    position = {
        "account_id": 1,
        "exchange": "NSEFO  ",
        "instrument_id": 7,
        "product_type": "NRML   ",
    }
    trade = {"txn_type": side, "quantity": quantity, "traded_price": price}
    return {
        "id": fill_id,
        "entry_date": time if " " in time else f"2021-07-15 {time}",
        **position,
        **trade,
        **columns,
    }


def _normalize_value(value):
    if isinstance(value, Decimal):
        return float(value)
    return str(value).removeprefix("2021-07-15 ") if isinstance(value, date) else value


def collect_sorted_rows(result: DataFrame, *columns: str) -> list[tuple]:
    """Collect rows as sorted tuples, nulls first, with values normalized to the row builders' input format."""
    rows = [
        tuple(map(_normalize_value, row))
        for row in (result.selectExpr(*columns) if columns else result).collect()
    ]
    return sorted(rows, key=lambda row: [(value is not None, value) for value in row])


def connect_duckdb(data_dir: str) -> duckdb.DuckDBPyConnection:
    connection = duckdb.connect()
    for table_name in TABLE_SCHEMAS:
        connection.read_parquet(f"{data_dir}/{table_name}.parquet").create_view(
            table_name
        )
    return connection


def _row_counts(table: pa.Table) -> Counter:
    def normalize_cell(column_name: str, value):
        if isinstance(value, float):
            return round(value, 8)
        return (
            json.dumps(json.loads(value), sort_keys=True)
            if column_name == "result" and value
            else value
        )

    return Counter(
        tuple(normalize_cell(*cell) for cell in row.items())
        for row in table.to_pylist()
    )


def assert_same_rows(actual: pa.Table, expected: pa.Table) -> None:
    """Assert equal schemas and rows, ignoring row order and JSON formatting. Floats are rounded to 8 decimals."""
    assert [(column.name, column.type) for column in actual.schema] == [
        (column.name, column.type) for column in expected.schema
    ]
    actual_counts = _row_counts(actual)
    expected_counts = _row_counts(expected)
    assert {
        "extra": list(actual_counts - expected_counts)[:3],
        "missing": list(expected_counts - actual_counts)[:3],
    } == {"extra": [], "missing": []}


def get_plan_metrics(plan, node_prefix: str, metric: str) -> list[int]:
    """Return ``metric`` for each node of an executed physical plan whose name starts with ``node_prefix``."""
    node_name = plan.nodeName()
    if node_name == "AdaptiveSparkPlan":
        return get_plan_metrics(plan.executedPlan(), node_prefix, metric)
    if node_name.endswith("QueryStage"):
        return get_plan_metrics(plan.plan(), node_prefix, metric)
    children = (plan.children().apply(i) for i in range(plan.children().size()))
    node_values = (
        [plan.metrics().apply(metric).value()]
        if node_name.startswith(node_prefix)
        else []
    )
    return node_values + [
        value
        for child in children
        for value in get_plan_metrics(child, node_prefix, metric)
    ]


@contextmanager
def in_background(tasks: Mapping[object, Callable]) -> Iterator[dict[object, Future]]:
    """Run small Spark jobs concurrently, since running them sequentially would leave most cores idle."""
    pool = ThreadPoolExecutor(6)
    try:
        yield {key: pool.submit(task) for key, task in tasks.items()}
    finally:
        pool.shutdown(cancel_futures=True)


@contextmanager
def session_settings(
    spark: SparkSession, settings: Mapping[str, str]
) -> Iterator[None]:
    previous = {key: spark.conf.get(key) for key in settings}
    for key, value in settings.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key, value in previous.items():
            spark.conf.set(key, value)


@contextmanager
def stopped_before_commit(table: str, after: int = 0) -> Iterator[None]:
    """Inject a failure between writing and committing a load of ``table``, and expect the block to raise it."""
    original_publish = FileSystem.publish_text
    commit_paths = []

    def publish_or_fail(fs: FileSystem, path: str, text: str) -> None:
        if f"/{table}/_commits/" in path:
            commit_paths.append(path)
            if len(commit_paths) > after:
                raise InterruptedError("stopped by the test")
        original_publish(fs, path, text)

    with pytest.MonkeyPatch.context() as patch, pytest.raises(
        Exception, match="stopped by the test"
    ):
        patch.setattr(FileSystem, "publish_text", publish_or_fail)
        yield
