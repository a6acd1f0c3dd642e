"""The trading desk's input tables: one Parquet file or directory per table, read with an explicit schema."""

from dataclasses import dataclass
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from tickloom.functions.clock import day_range_bounds
from tickloom.relational.joins import spread
from tickloom.schemas import TABLE_SCHEMAS
from tickloom.sources.periods import TableFiles, read_periods
from tickloom.storage.files import FileSystem

# Typical size of a Parquet row group, the smallest unit that a task can read.
_ROW_GROUP_BYTES = 32 * 1024**2

# The column that determines a row's trading day.
_TIME_COLUMN_BY_TABLE = {
    "ticks": "ts",
    "fo_bars": "datetime",
    "equity_bars": "datetime",
    "positions": "entry_date",
    "api_calls": "called_at",
}


@dataclass(frozen=True)
class Tables:
    """Access the tables in a data directory by name: ``Tables(spark, folder)["ticks"]``."""

    spark: SparkSession
    folder: str

    def path(self, name: str) -> str:
        return f"{self.folder}/{name}.parquet"

    def __getitem__(self, name: str) -> DataFrame:
        return self.files(name).read()

    def files(self, name: str) -> TableFiles:
        """Return a handle to the table's files, for jobs that read only a time range."""
        return TableFiles(self.spark, self.path(name), TABLE_SCHEMAS[name])

    def days(
        self, name: str, first_day: date | None, last_day: date | None
    ) -> DataFrame:
        """Read a range of trading days, pruning other row groups. Null timestamps are included if neither bound is set."""
        return read_periods(
            self.files(name),
            _TIME_COLUMN_BY_TABLE[name],
            day_range_bounds(first_day, last_day),
        )

    def for_parsing(self, name: str) -> DataFrame:
        """Read a table whose strings are expensive to parse, repartitioning it for parallelism if needed."""
        return repartition_for_parallelism(self[name], self.path(name))


def repartition_for_parallelism(df: DataFrame, path: str) -> DataFrame:
    """Repartition ``df`` by its first column if scanning its files at ``path`` would leave cores idle."""
    spark = df.sparkSession
    num_cores = spark.sparkContext.defaultParallelism
    has_too_few_splits = (
        len(df.inputFiles()) < num_cores
        and FileSystem(spark, path).size(path) < num_cores * _ROW_GROUP_BYTES
    )
    return spread(df, df.columns[0]) if has_too_few_splits else df
