"""Incremental updates to stored tables that rewrite only the affected partitions instead of the full history."""

from collections.abc import Callable, Iterable, Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit, pmod, xxhash64

from tickloom.storage.store import StoredTable

KEY_BUCKETS = 32

_BUCKET_COLUMN = "key_bucket"


def rewrite_partitions(
    table: StoredTable,
    column: str,
    values: Iterable,
    transform_fn: Callable[[DataFrame], DataFrame],
) -> None:
    """Rewrite the partitions where ``column`` is in ``values`` through ``transform_fn``, which may return no rows."""
    partition_dirs = {f"{column}={value}" for value in values}
    table.compact(
        [
            folder
            for folder in table.folders()
            if not partition_dirs.isdisjoint(folder.split("/"))
        ],
        transform_fn,
    )


def replace_days(
    table: StoredTable, df: DataFrame, first_day: date | None, last_day: date | None
) -> None:
    """Overwrite ``first_day`` through ``last_day`` of a date-partitioned table with the rows of ``df`` in that range."""
    (column,) = table.partition_by
    first_day, last_day = str(first_day or date.min), str(last_day or date.max)
    in_range_df = df.filter(
        col(column).between(lit(first_day).cast("date"), lit(last_day).cast("date"))
    )
    if table.exists():
        existing_days = [
            day
            for day in table.partition_values(column)
            if first_day <= day <= last_day
        ]
        rewrite_partitions(table, column, existing_days, lambda _: in_range_df)
    else:
        table.replace(in_range_df)


class BucketedTable:
    """A table that is hash-partitioned on the column ``by``. An update rewrites only the buckets containing its keys.

    Choose ``buckets`` so that each holds a few gigabytes at most. An existing table keeps its bucket count.
    """

    def __init__(
        self, spark: SparkSession, path: str, by: str, buckets: int = KEY_BUCKETS
    ):
        self.by = by
        self.table = StoredTable(spark, path, [_BUCKET_COLUMN], [by])
        self._buckets = buckets

    def read(self) -> DataFrame:
        return self.table.read().drop(_BUCKET_COLUMN)

    def replace(
        self, df: DataFrame, replaced: DataFrame, key: Sequence[str] = ()
    ) -> None:
        """Delete the rows whose ``key`` occurs in ``replaced`` and insert ``df``, whose keys must all occur there too.

        The key is ``by`` unless a composite key is given. Unaffected buckets are neither read nor written.
        """
        key, stored_bucket_count = list(key or [self.by]), self.table.notes().get(
            "buckets"
        )
        bucket = pmod(
            xxhash64(col(self.by).cast("string")),
            lit(stored_bucket_count or self._buckets),
        )

        def apply_update(existing_df: DataFrame) -> DataFrame:
            unchanged_df = existing_df.join(
                replaced.select(key).distinct(), key, "left_anti"
            )
            return df.unionByName(unchanged_df.drop(_BUCKET_COLUMN)).withColumn(
                _BUCKET_COLUMN, bucket
            )

        if stored_bucket_count:
            affected_buckets = [
                bucket_id
                for (bucket_id,) in replaced.select(bucket).distinct().collect()
            ]
            rewrite_partitions(
                self.table, _BUCKET_COLUMN, affected_buckets, apply_update
            )
        else:
            # Create the table, or migrate an existing unbucketed table with a full rewrite.
            bucketed_df = (
                apply_update(self.table.read())
                if self.table.exists()
                else df.withColumn(_BUCKET_COLUMN, bucket)
            )
            self.table.replace(bucketed_df, {"buckets": self._buckets})
