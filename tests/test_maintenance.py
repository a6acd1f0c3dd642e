from datetime import datetime

import pytest

from tests.support import (
    make_df,
    collect_sorted_rows,
    stopped_before_commit,
    write_tables,
)
from tickloom import schemas
from tickloom.operators import catalogue
from tickloom.plans.catalogue import (
    conform_subscribers,
    strategy_update,
    subscription_renewal,
)
from tickloom.relational import maintenance, quality
from tickloom.storage.store import StoredTable

NOW = datetime(2021, 7, 15, 18)


def make_subscription(subscriber_id: int, **columns) -> dict:
    return {
        "id": subscriber_id,
        "customer_id": 1,
        "strategy_id": 501,
        "run_counter": 3,
        "is_active": "Y",
        **columns,
    }


def test_defaults_fill_missing_columns_but_not_nulls(spark):
    df = spark.sql("SELECT 'new' AS name, int(NULL) AS min_multiplier")
    filled = maintenance.with_defaults(
        df, schemas.STRATEGIES, {"min_multiplier": 1, "price_per_month": 0}
    )
    assert filled.schema.simpleString() == schemas.STRATEGIES.simpleString()
    assert collect_sorted_rows(
        filled, "name", "min_multiplier", "price_per_month", "description"
    ) == [("new", None, 0, None)]


def test_assign_ids_continues_from_max_id_or_uses_start_value(spark):
    df = spark.sql("SELECT * FROM VALUES ('b'), ('a') AS t(name)")
    assert collect_sorted_rows(
        maintenance.assign_ids(df, spark.range(3, 8), ["name"], start=501)
    ) == [(8, "a"), (9, "b")]
    assert collect_sorted_rows(
        maintenance.assign_ids(df, spark.range(0), ["name"], start=501)
    ) == [(501, "a"), (502, "b")]


@pytest.mark.parametrize(
    "row",
    [
        {"id": 1, "name": "taken"},
        {"id": None, "name": "no id"},
        {"id": 2, "name": None},
    ],
)
def test_validate_insert_raises_on_constraint_violation(spark, row):
    table = make_df(spark, "strategies", [{"id": 1, "name": "old"}])
    rules = quality.ColumnRules(required=["name"])
    with pytest.raises(maintenance.ConstraintError):
        maintenance.validate_insert(
            table, make_df(spark, "strategies", [row]), ["id"], rules
        )


def test_null_is_allowed_in_unique_key_but_not_primary_key(spark):
    df = spark.sql(
        "SELECT * FROM VALUES (1, 'a'), (1, 'a'), (2, 'a'), (2, NULL), (3, 'a'), (NULL, 'a') AS t(id, name)"
    )
    assert collect_sorted_rows(quality.find_key_violations(df, ["id"])) == [
        (1, 2, 1),
        (2, 2, 2),
    ]
    assert collect_sorted_rows(
        quality.find_key_violations(df, ["id"], primary=True)
    ) == [(None, 1, 1), (1, 2, 1), (2, 2, 2)]


def test_update_sets_updated_at_on_matching_rows_even_if_unchanged(
    spark, tmp_path, folder
):
    data_dir = write_tables(
        tmp_path,
        strategies=[
            {"id": n, "capital_required": capital}
            for n, capital in enumerate([5, 7, 9, None])
        ],
    )
    for _ in range(2):
        table = strategy_update(
            spark,
            data_dir,
            condition="capital_required < 8",
            values={"capital_required": 7},
            now=NOW,
            output=folder,
        )
        assert collect_sorted_rows(table, "id", "capital_required", "updated_at") == [
            (0, 7, "18:00:00"),
            (1, 7, "18:00:00"),
            (2, 9, None),
            (3, None, None),
        ]


def test_apply_changes_can_set_value_to_null(spark):
    table = make_df(
        spark,
        "strategies",
        [{"id": strategy_id, "description": "old"} for strategy_id in (1, 2, 3)],
    )
    changes = spark.sql(
        "SELECT * FROM VALUES (1, 'new'), (2, NULL), (9, 'unknown') AS t(id, description)"
    )
    updated = maintenance.apply_changes(table, changes, ["id"], NOW)
    assert collect_sorted_rows(updated, "id", "description", "updated_at") == [
        (1, "new", "18:00:00"),
        (2, None, "18:00:00"),
        (3, "old", None),
    ]


def test_subscription_renewal_is_idempotent(spark, tmp_path, folder):
    subscribers = [
        make_subscription(10, start_date="2021-06-14", is_active="y"),
        make_subscription(11, start_date="2021-06-15"),
        make_subscription(12),
        make_subscription(13, end_date="2021-07-01", is_active="N"),
        make_subscription(14, end_date="2021-07-01", strategy_id=999),
        make_subscription(9, end_date="2021-07-14"),
    ]
    data_dir = write_tables(tmp_path, subscribers=subscribers, strategies=[{"id": 501}])
    with stopped_before_commit("subscribers", after=1):
        subscription_renewal(spark, data_dir, now=NOW, output=folder)
    for _ in range(2):
        renewals = subscription_renewal(spark, data_dir, now=NOW, output=folder).filter(
            "id > 14"
        )
        assert collect_sorted_rows(
            renewals, "id", "renewed_from", "run_counter", "end_date"
        ) == [
            (15, 9, 0, "2021-08-14"),
            (16, 10, 0, "2021-08-14"),
        ]
    assert collect_sorted_rows(
        StoredTable(spark, f"{folder}/quarantine").read(), "id", "reason"
    ) == [(14, "unknown_strategy")]


def test_conforms_legacy_exports_and_rejects_missing_required_columns(spark, tmp_path):
    data_dir = write_tables(
        tmp_path, subscribers=[make_subscription(1, broker_id=4, is_active="?")]
    )
    legacy_df = spark.sql(
        """SELECT 'n' AS status, DATE '2021-07-01' AS start_time, 2L AS id, 1L AS customer_id, 5L AS strategy_id,
                  0 AS run_counter"""
    )
    legacy_df.write.parquet(f"{tmp_path}/older")
    legacy_df.drop("status").write.parquet(f"{tmp_path}/incomplete")
    conformed = conform_subscribers(
        spark, data_dir, older_exports=[f"{tmp_path}/older"]
    )
    assert collect_sorted_rows(
        conformed, "id", "broker_id", "is_active", "start_date"
    ) == [
        (1, 4, None, None),
        (2, None, False, "2021-07-01"),
    ]
    with pytest.raises(maintenance.ConstraintError, match="incomplete.*is_active"):
        conform_subscribers(spark, data_dir, older_exports=[f"{tmp_path}/incomplete"])


def test_conform_to_schema_parses_string_start_times_into_array(spark):
    legacy_df = spark.sql(
        "SELECT * FROM VALUES (1, '09:45:00'), (2, '{09:30:00, 10:30:00}') AS t(id, start_time)"
    )
    conformed = maintenance.conform_to_schema(
        legacy_df, schemas.STRATEGY_PARAMS, {}, ["id"]
    )
    assert collect_sorted_rows(conformed, "id", "start_time") == [
        (1, ["09:45:00"]),
        (2, ["09:30:00", "10:30:00"]),
    ]


def test_keep_unmatched_retains_subscriptions_without_params(spark):
    subscribers = make_df(
        spark,
        "subscribers",
        [make_subscription(1), make_subscription(2, strategy_id=502)],
    )
    params = make_df(
        spark,
        "strategy_params",
        [{"id": 7, "strategy_id": 501}, {"id": 8, "strategy_id": 501}, {"id": 9}],
    )
    joined = catalogue.subscriptions_with_params(
        subscribers, params, keep_unmatched=True
    )
    assert collect_sorted_rows(joined, "subscriber_id", "params_id") == [
        (1, 7),
        (1, 8),
        (2, None),
    ]
