"""Output tables with atomic commits.

Overwriting a directory in place loses the table if the job fails midway, and is not possible while
the job reads from it. Instead, Spark writes each change to a new ``load=...`` directory, and a small
commit file then lists the directories that make up the table. Partially written loads are never
listed, and nothing is ever deleted. A table supports one writer at a time.
"""

import json
import logging
from collections.abc import Callable, Mapping, Sequence
from concurrent.futures import ThreadPoolExecutor
from dataclasses import asdict, dataclass, field
from uuid import uuid4

from pyspark import inheritable_thread_target
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, lit, pmod, xxhash64
from pyspark.sql.types import StructType

from tickloom.storage.files import FileSystem

log = logging.getLogger(__name__)

FORMAT_OPTIONS = {
    "parquet": {},
    "csv": {
        "header": True,
        "escape": '"',
        "lineSep": "\n",
        "ignoreLeadingWhiteSpace": False,
        "ignoreTrailingWhiteSpace": False,
        "timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS",
        "mode": "FAILFAST",
    },
}


@dataclass(frozen=True)
class _Commit:
    number: int = 0
    file_format: str = "parquet"
    schema: dict | None = None
    folders: list[str] = field(default_factory=list)
    notes: dict = field(default_factory=dict)


def load_of(folder: str) -> str:
    return folder.partition("/")[0]


def partition_of(folder: str) -> str:
    return folder.partition("/")[2]


class StoredTable:
    """A Parquet or CSV table under ``path``.

    ``partition_by`` names non-null, low-cardinality columns, such as codes, dates and months.
    ``sort_by`` orders the rows within each file. With multiple ``buckets``, rows are hashed on the
    first sort column so that several tasks can write a large partition. Readers need only the
    path. In CSV, an empty string is read back as null.

    A write can include ``notes``, small metadata values committed atomically with the rows. Jobs
    use them to track their progress.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        partition_by: Sequence[str] = (),
        sort_by: Sequence[str] = (),
        buckets: int = 1,
        file_format: str = "parquet",
    ):
        self.spark = spark
        self.path = path.rstrip("/")
        self.partition_by = list(partition_by)
        self.sort_by = list(sort_by)
        self.buckets = buckets
        self.file_format = file_format
        self._files = FileSystem(spark, self.path)
        self._known: _Commit | None = None

    def exists(self) -> bool:
        return self._current().number > 0

    def notes(self) -> dict:
        """Return the commit metadata, with the latest value of every key committed so far."""
        return self._current().notes

    def partition_values(self, column: str) -> list[str]:
        """Return the distinct stored values of a partition column as sorted strings."""
        segments = (
            segment.partition("=")
            for folder in self._current().folders
            for segment in folder.split("/")
        )
        return sorted({value for name, _, value in segments if name == column})

    def read(self) -> DataFrame:
        """Read the current snapshot of the table. Later writes do not affect the returned DataFrame."""
        commit = self._current()
        if not commit.number:
            raise FileNotFoundError(f"no table has been committed at {self.path}")
        return self._read(commit, commit.folders)

    def replace(self, df: DataFrame, notes: Mapping | None = None) -> DataFrame:
        """Overwrite the table with ``df``. Like the other writes, returns the written rows read back from storage."""
        return self._publish(self._current(), df.schema, [], self._write(df), notes)

    def append(self, df: DataFrame, notes: Mapping | None = None) -> DataFrame:
        """Append ``df``, which must match the table's schema."""
        commit = self._current_like(df)
        return self._publish(commit, df.schema, commit.folders, self._write(df), notes)

    def append_missing(self, df: DataFrame, among: Column | str = "true") -> DataFrame:
        """Append the rows of ``df`` that are not already stored. Earlier loads are kept, and reruns are idempotent.

        ``among`` is a predicate that all rows of ``df`` satisfy, so stored rows that fail it need not be read.
        """
        if self.exists():
            join_conditions = [
                col(f"new.`{name}`").eqNullSafe(col(f"stored.`{name}`"))
                for name in df.columns
            ]
            df = df.alias("new").join(
                self.read().filter(among).distinct().alias("stored"),
                join_conditions,
                "left_anti",
            )
        return self.append(df)

    def replace_partitions(self, df: DataFrame) -> DataFrame:
        """Overwrite the partitions present in ``df`` and leave the others unchanged."""
        commit = self._current_like(df)
        new_folders = self._write(df)
        affected_partitions = {partition_of(folder) for folder in new_folders}
        retained_folders = [
            folder
            for folder in commit.folders
            if partition_of(folder) not in affected_partitions
        ]
        return self._publish(commit, df.schema, retained_folders, new_folders, None)

    def merge(
        self,
        df: DataFrame,
        merge_fn: Callable[[DataFrame, DataFrame], DataFrame],
        notes: Mapping | None = None,
    ) -> DataFrame:
        """Rewrite the partitions present in ``df`` as ``merge_fn(existing_df, df)``.

        Other partitions are neither read nor written. If none of the affected partitions exist yet,
        ``df`` is written as is.
        """
        commit = self._current_like(df)
        affected_folders = self._folders_touched(commit, df)
        merged_df = (
            merge_fn(self._read(commit, affected_folders), df).select(df.columns)
            if affected_folders
            else df
        )
        retained_folders = sorted(set(commit.folders) - set(affected_folders))
        return self._publish(
            commit, df.schema, retained_folders, self._write(merged_df), notes
        )

    def upsert(self, df: DataFrame, key: Sequence[str]) -> DataFrame:
        """Upsert ``df``, replacing existing rows with the same key. The key must determine the partition."""
        return self.merge(
            df,
            lambda existing_df, new_df: existing_df.join(
                new_df, list(key), "left_anti"
            ).unionByName(new_df),
        )

    def folders(self) -> list[str]:
        """Return the directories that make up the table, oldest first, as ``load=<id>[/<partition>]``."""
        return list(self._current().folders)

    def compact(
        self,
        folders: Sequence[str],
        transform_fn: Callable[[DataFrame], DataFrame],
        tag: str = "",
    ) -> None:
        """Rewrite a subset of :meth:`folders` through ``transform_fn`` into a single load whose name ends in ``tag``."""
        commit = self._current()
        df = self._read(commit, folders)
        replaced_folders = set(folders)
        retained_folders = [
            folder for folder in commit.folders if folder not in replaced_folders
        ]
        self._publish(
            commit,
            df.schema,
            retained_folders,
            self._write(transform_fn(df).select(df.columns), tag),
            None,
        )

    def report(self, **counts: int) -> None:
        """Log the latest write's metrics and save them in the ``_reports`` directory under its commit number."""
        log.info("%s: %s", self.path, counts)
        self._files.publish_text(
            f"{self.path}/_reports/{self._current().number:012d}.json",
            json.dumps(counts),
        )

    def unused_loads(self) -> list[str]:
        """Return superseded and partially written load directories, for a retention job to remove."""
        active_loads = set(map(load_of, self.folders()))
        return [
            load
            for load in self._files.glob(f"{self.path}/load=*")
            if load.split("/")[-1] not in active_loads
        ]

    def _current(self) -> _Commit:
        """Return the latest commit. The commit log is listed only once; later commits are looked up by number."""
        if self._known is None:
            latest_path = self._files.last_match(f"{self.path}/_commits/*.json")
            self._known = (
                _Commit(**json.loads(self._files.read_text(latest_path)))
                if latest_path
                else _Commit()
            )
        while self._files.is_file(
            next_path := self._commit_path(self._known.number + 1)
        ):
            self._known = _Commit(**json.loads(self._files.read_text(next_path)))
        return self._known

    def _commit_path(self, commit_number: int) -> str:
        return f"{self.path}/_commits/{commit_number:012d}.json"

    def _current_like(self, df: DataFrame) -> _Commit:
        commit = self._current()
        if commit.number:
            table_schema = StructType.fromJson(commit.schema).simpleString()
            incoming_schema = df.schema.simpleString()
            if table_schema != incoming_schema:
                raise ValueError(
                    f"{self.path} holds {table_schema}, not {incoming_schema}"
                )
        return commit

    def _folders_touched(self, commit: _Commit, df: DataFrame) -> list[str]:
        if not (self.partition_by and commit.folders):
            return commit.folders
        affected_partitions = {
            "/".join(f"{column}={row[column]}" for column in self.partition_by)
            for row in df.select(self.partition_by).distinct().collect()
        }
        return [
            folder
            for folder in commit.folders
            if partition_of(folder) in affected_partitions
        ]

    def _read(self, commit: _Commit, folders: Sequence[str]) -> DataFrame:
        schema = StructType.fromJson(commit.schema).toNullable()
        if not folders:
            return (
                self.spark.range(1)
                .select(lit(None).cast(schema).alias("row"))
                .select("row.*")
                .limit(0)
            )
        reader = self.spark.read.format(commit.file_format).schema(schema)
        reader = reader.options(
            basePath=self.path, **FORMAT_OPTIONS[commit.file_format]
        )
        return reader.load([f"{self.path}/{folder}" for folder in folders]).to(schema)

    def _write(self, df: DataFrame, tag: str = "") -> list[str]:
        """Write a new load and return its directories, relative to the table root."""
        load_dir = f"load={uuid4()}{tag}"
        if self.partition_by:
            # Rebalance to avoid small files and to split partitions that are too large for one task.
            bucket = (
                pmod(xxhash64(self.sort_by[0]), lit(self.buckets))
                if self.buckets > 1
                else lit(0)
            )
            df = (
                df.withColumn("_bucket", bucket)
                .hint("rebalance", *self.partition_by, "_bucket")
                .drop("_bucket")
            )
        if self.sort_by:
            df = df.sortWithinPartitions(*self.partition_by, *self.sort_by)
        writer = df.write.format(self.file_format).options(
            **FORMAT_OPTIONS[self.file_format]
        )
        writer.partitionBy(self.partition_by).save(f"{self.path}/{load_dir}")
        partition_glob = "".join(f"/{column}=*" for column in self.partition_by)
        return [
            folder[folder.rindex(load_dir) :]
            for folder in self._files.glob(f"{self.path}/{load_dir}{partition_glob}")
        ]

    def _publish(
        self,
        previous_commit: _Commit,
        schema: StructType,
        retained_folders: list[str],
        new_folders: list[str],
        notes: Mapping | None,
    ) -> DataFrame:
        merged_notes = {**previous_commit.notes, **(notes or {})}
        commit = _Commit(
            previous_commit.number + 1,
            self.file_format,
            schema.jsonValue(),
            retained_folders + new_folders,
            merged_notes,
        )
        self._files.publish_text(
            self._commit_path(commit.number), json.dumps(asdict(commit))
        )
        return self._read(commit, new_folders)


def run_concurrently(spark: SparkSession, *jobs: Callable[[], object]) -> list:
    """Run independent Spark jobs concurrently and return their results in order."""
    with ThreadPoolExecutor(len(jobs)) as pool:
        futures = [pool.submit(inheritable_thread_target(spark)(job)) for job in jobs]
        return [future.result() for future in futures]


def replace_tables(folder: str, **tables: DataFrame) -> dict[str, DataFrame]:
    """Overwrite each named table in ``folder`` with its DataFrame, and return the tables read back from storage."""
    spark = next(iter(tables.values())).sparkSession

    def make_write_job(name: str) -> Callable[[], DataFrame]:
        return lambda: StoredTable(spark, f"{folder}/{name}").replace(tables[name])

    return dict(zip(tables, run_concurrently(spark, *map(make_write_job, tables))))
