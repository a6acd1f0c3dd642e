"""Time-range predicate pushdown for Parquet files.

Spark 4.1 lists a TIMESTAMP_NTZ predicate among its pushed filters but does not pass it on to Parquet, so
every row group is read. For file-backed tables, this module passes the range to the Parquet reader directly.
"""

from collections.abc import Sequence
from dataclasses import dataclass
from datetime import date, datetime, timedelta
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import lit, spark_partition_id
from pyspark.sql.types import StructType

from tickloom.functions.clock import in_period

# A half-open interval [start, end). None means unbounded.
Period = tuple[date | None, date | None]

_EPOCH = datetime(1970, 1, 1)
_TIMESTAMP_UNITS = (timedelta(milliseconds=1), timedelta(microseconds=1))


@dataclass(frozen=True)
class TableFiles:
    """A table backed by a Parquet file or directory. Unlike a DataFrame, it can be re-read for each period."""

    spark: SparkSession
    path: str
    schema: StructType

    def read(self, **options: str) -> DataFrame:
        return self.spark.read.schema(self.schema).options(**options).parquet(self.path)


Source = DataFrame | TableFiles


def read_all(source: Source) -> DataFrame:
    return source.read() if isinstance(source, TableFiles) else source


def in_periods(time_column: str, periods: Sequence[Period]) -> Column:
    return reduce(
        or_, (in_period(time_column, *period) for period in periods), lit(False)
    )


def read_periods(
    source: Source, time_column: str, *periods: Period, of_files: Column | bool = True
) -> DataFrame:
    """Read the rows whose ``time_column`` is in any of the periods. File sources skip other row groups and pages.

    ``of_files`` is a predicate on ``_metadata`` that prunes whole files.
    """
    condition = in_periods(time_column, periods) & of_files
    full_df = read_all(source)
    is_bounded = periods and (None, None) not in periods
    if not (
        isinstance(source, TableFiles)
        and is_bounded
        and _has_int64_timestamps(full_df, time_column)
    ):
        return full_df.filter(condition)
    pruned_df = source.read(
        **_build_pushdown_options(source.spark, time_column, periods)
    ).filter(condition)
    # A later filter pushed down to the scan would overwrite the range. This nondeterministic filter blocks that.
    return pruned_df.filter(spark_partition_id() >= 0)


def _has_int64_timestamps(df: DataFrame, time_column: str) -> bool:
    """Check whether the first file stores timestamps as INT64 rather than legacy INT96, which has no statistics."""
    spark, paths = df.sparkSession, df.inputFiles()
    if not paths:
        return False
    first_path = _get_jvm_class(spark, "hadoop.fs.Path")(
        spark._jvm.java.net.URI(paths[0])
    )
    footer = _get_jvm_class(spark, "parquet.hadoop.ParquetFileReader").readFooter(
        spark._jsc.hadoopConfiguration(), first_path
    )
    return (
        f"int64 {time_column} (TIMESTAMP(M"
        in footer.getFileMetaData().getSchema().toString()
    )


def _build_pushdown_options(
    spark: SparkSession, time_column: str, periods: Sequence[Period]
) -> dict[str, str]:
    """Build reader options that encode the periods as a Parquet filter, for each timestamp unit a file may use."""
    filter_api = _get_jvm_class(spark, "parquet.filter2.predicate.FilterApi")
    column = filter_api.longColumn(time_column)
    and_filter = getattr(filter_api, "and")
    or_filter = getattr(filter_api, "or")

    def to_epoch_bound(instant: date, unit: timedelta, widen_sign: int) -> int:
        epoch_value = (datetime.fromisoformat(instant.isoformat()) - _EPOCH) // unit
        # Widen bounds near the epoch, because Py4J would pass a small value as a 32-bit integer.
        return epoch_value if abs(epoch_value) >= 2**32 else widen_sign * 2**32

    range_filters = (
        and_filter(
            filter_api.gtEq(column, to_epoch_bound(start or datetime.min, unit, -1)),
            filter_api.ltEq(column, to_epoch_bound(end or datetime.max, unit, 1)),
        )
        for start, end in periods
        for unit in _TIMESTAMP_UNITS
    )
    hadoop_conf = _get_jvm_class(spark, "hadoop.conf.Configuration")(False)
    _get_jvm_class(spark, "parquet.hadoop.ParquetInputFormat").setFilterPredicate(
        hadoop_conf, reduce(or_filter, range_filters)
    )
    return dict(hadoop_conf.getPropsWithPrefix(""))


def _get_jvm_class(spark: SparkSession, name: str):
    return getattr(spark._jvm, f"org.apache.{name}")
