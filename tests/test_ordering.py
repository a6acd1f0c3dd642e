"""Test row numbering, pagination and running aggregates against their single-partition equivalents."""

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, rank

from tests.support import collect_sorted_rows, session_settings
from tickloom.relational import joins
from tickloom.relational.ordering import (
    filter_odd_rows,
    first_per_group,
    paginate,
    rank_descending,
    get_page,
)
from tickloom.relational.timeline import (
    RunningAggregate,
    join_asof,
    with_preceding_aggregates,
)

NO_COALESCE_CONF = {"spark.sql.adaptive.coalescePartitions.enabled": "false"}


def make_skewed_events(spark, num_rows: int, seed: int):
    """Generate two days of events with half the rows on one hot key and many duplicate timestamps."""
    return spark.range(num_rows).selectExpr(
        "id",
        f"if(id % 2 = 0, 0, pmod(hash(id, {seed}), 9)) AS key",
        f"timestampadd(MINUTE, pmod(hash({seed}, id), 96) * 30, TIMESTAMP_NTZ '2021-07-14 00:15:00') AS ts",
        f"hash(id, id, {seed}) % 100 AS value",
    )


def test_first_per_group_keeps_smallest_and_treats_null_as_group(spark):
    df = spark.sql(
        "SELECT * FROM VALUES ('A', 2), ('A', 1), ('A', 1), ('B', 3), (NULL, 5), (NULL, 4) AS t(kind, id)"
    )
    assert collect_sorted_rows(first_per_group(df, ["kind"], ["id"])) == [
        (None, 4),
        ("A", 1),
        ("B", 3),
    ]


def test_filter_odd_rows_includes_negative_ids(spark):
    assert collect_sorted_rows(filter_odd_rows(spark.range(-3, 3))) == [
        (-3,),
        (-1,),
        (1,),
    ]


def test_pagination_spans_partitions_and_full_last_page_has_no_next(spark):
    with session_settings(spark, NO_COALESCE_CONF):
        pages = collect_sorted_rows(
            paginate(spark.range(30).repartition(5), [desc("id")], size=10)
        )
    assert pages == [
        (offset // 10, offset % 10 + 1, offset < 20, 29 - offset)
        for offset in range(30)
    ]


@pytest.mark.parametrize(
    ("number", "ids", "has_next"),
    [(0, [0, 1], True), (5_000, [10_000, 10_001], False), (5_001, [], False)],
)
def test_get_page_handles_first_last_and_out_of_range_pages(
    spark, number, ids, has_next
):
    page = get_page(spark.range(10_002), ["id"], number, size=2)
    assert collect_sorted_rows(page, "id", "has_next") == [
        (row_id, has_next) for row_id in ids
    ]


def test_ties_share_rank_across_partitions(spark):
    df = make_skewed_events(spark, 300, seed=1)
    with session_settings(spark, NO_COALESCE_CONF):
        ranked = rank_descending(df, "key", row_id="id", name="rank")
    assert collect_sorted_rows(ranked) == collect_sorted_rows(
        df.withColumn("rank", rank().over(Window.orderBy(desc("key"))))
    )


@pytest.mark.parametrize("slice_seconds", [60, 3600, 86400])
def test_running_aggregates_are_independent_of_slice_size(spark, slice_seconds):
    df = make_skewed_events(spark, 500, seed=2)
    aggregates = {
        "total": RunningAggregate(F.sum, col("value")),
        "peak": RunningAggregate(F.max, col("value")),
    }
    window = (
        Window.partitionBy("key")
        .orderBy("ts", "id")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    expected = df.withColumns(
        {"total": F.sum("value").over(window), "peak": F.max("value").over(window)}
    )
    assert collect_sorted_rows(
        with_preceding_aggregates(
            df, ["key"], "ts", ["id"], slice_seconds, **aggregates
        )
    ) == collect_sorted_rows(expected)


@pytest.mark.parametrize(
    "sieve_words", [1, 2**20], ids=["crowded_sieve", "roomy_sieve"]
)
def test_asof_join_matches_nested_loop_reference(spark, monkeypatch, sieve_words):
    monkeypatch.setattr(joins, "SIEVE_WORDS", sieve_words)
    facts = make_skewed_events(spark, 400, seed=3)
    requests = make_skewed_events(spark, 150, seed=4).selectExpr(
        "id", "nullif(key, 3) + id % 2 AS key", "if(id % 13 = 0, NULL, ts) AS ts"
    )
    fact_rows = facts.collect()

    def expected_total(request):
        values = [
            fact.value
            for fact in fact_rows
            if request.ts and fact.key == request.key and fact.ts <= request.ts
        ]
        return sum(values) if values else None

    joined = join_asof(
        requests, facts, ["key"], "ts", total=RunningAggregate(F.sum, col("value"))
    )
    assert collect_sorted_rows(joined, "id", "total") == [
        (request.id, expected_total(request)) for request in requests.collect()
    ]
