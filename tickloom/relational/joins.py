"""Join helpers for skewed data, where one key holds a large share of the rows."""

from collections.abc import Sequence
from math import log

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    bit_or,
    bitwise_not,
    broadcast,
    ceil,
    col,
    count,
    expr,
    pmod,
    xxhash64,
)

from tickloom.storage.workspace import is_local

# Bloom filter size limits in 64-bit words, each taking about 60 bytes in a hash table. The first is used
# when the key count is unknown; the second is the upper bound otherwise.
SIEVE_WORDS, MAX_SIEVE_WORDS = 2**20, 2**22

# Up to this many narrow rows are broadcast directly, which takes no more memory than a Bloom filter.
MAX_BROADCAST_ROWS = 200_000

SALT_COUNT_COLUMN = "_salts"

_KEYS_PER_WORD = 3
_MAX_BITS_PER_KEY = 3
_MAX_PARTITIONS = 2**31 - 1


def lookup_join(
    facts: DataFrame,
    lookup: DataFrame,
    on: str | Sequence[str] | Column,
    how: str = "inner",
) -> DataFrame:
    """Join skewed ``facts`` to a ``lookup`` table of any size.

    Spark broadcasts the lookup if it is small enough. Otherwise it shuffles both sides, and adaptive query
    execution (AQE) splits the skewed partitions. AQE cannot split them when an aggregation before or after
    the join reuses the join's shuffle, so the output partitioning is cleared in both places.
    """
    condition = on if isinstance(on, (str, Column)) else list(on)
    return _clear_output_partitioning(
        facts.join(_clear_output_partitioning(lookup), condition, how)
    )


def _clear_output_partitioning(rows: DataFrame) -> DataFrame:
    """Hide the output partitioning from the planner without changing any partition."""
    return rows.coalesce(_MAX_PARTITIONS)


def with_bloom_filter_flag(
    rows: DataFrame,
    wanted: DataFrame,
    key: Sequence[str],
    name: str,
    n_keys: int | None = None,
) -> DataFrame:
    """Add the flag ``name``: true for every row whose key is in ``wanted``, and for a few false positives.

    The keys of ``wanted`` are broadcast as a Bloom filter of bounded size, so ``rows`` can be filtered without
    a shuffle for any number of keys. Given an estimate of ``n_keys``, the false positive rate is under 0.5% up to
    12 million keys, and 10% at 50 million. Without an estimate, the filter has a quarter of that capacity.
    """
    num_words, bits_per_key = _size_bloom_filter(n_keys)
    hash_sql = f"xxhash64({', '.join(f'`{column}`' for column in key)})"
    word_index = expr(f"pmod({hash_sql} >> {6 * bits_per_key}, {num_words})")
    mask = expr(
        " | ".join(
            f"(1L << int({hash_sql} >> {6 * bit} & 63))" for bit in range(bits_per_key)
        )
    )
    # Align the key types, because equal numbers of different types hash differently.
    keys = wanted.select(
        *(
            col(column).try_cast(rows.schema[column].dataType).alias(column)
            for column in key
        )
    )
    bloom_filter = keys.groupBy(word_index.alias("_word")).agg(
        bit_or(mask).alias("_bits")
    )
    joined = rows.withColumn("_word", word_index).join(
        broadcast(bloom_filter), "_word", "left"
    )
    return joined.withColumn(
        name, bitwise_not("_bits").bitwiseAND(mask).eqNullSafe(0)
    ).drop("_word", "_bits")


def possible_matches(
    rows: DataFrame, wanted: DataFrame, key: Sequence[str], n_keys: int | None = None
) -> DataFrame:
    """Return the rows flagged by :func:`with_bloom_filter_flag`, including false positives."""
    return (
        with_bloom_filter_flag(rows, wanted, key, "_is_wanted", n_keys)
        .filter("_is_wanted")
        .drop("_is_wanted")
    )


def apply_bloom_filter(
    rows: DataFrame, wanted: DataFrame, key: Sequence[str], n_keys: int
) -> DataFrame:
    """Return all rows whose key is in ``wanted``, plus a few false positives.

    If ``n_keys`` exceeds the capacity of the largest Bloom filter, a semi join removes the false positives.
    """
    candidates = possible_matches(rows, wanted, key, n_keys)
    return (
        candidates
        if n_keys <= MAX_SIEVE_WORDS * _KEYS_PER_WORD
        else lookup_join(candidates, wanted, key, "left_semi")
    )


def selective_join(
    facts: DataFrame, wanted: DataFrame, key: Sequence[str], n_wanted: int
) -> DataFrame:
    """Inner join ``facts`` to at most ``n_wanted`` narrow rows, shuffling almost none of the unmatched facts."""
    if n_wanted <= MAX_BROADCAST_ROWS:
        return facts.join(broadcast(wanted), list(key))
    return lookup_join(possible_matches(facts, wanted, key, n_wanted), wanted, key)


def _size_bloom_filter(n_keys: int | None) -> tuple[int, int]:
    """Return the Bloom filter's word count and bits set per key. A saturated filter does better with fewer bits."""
    if not n_keys:
        return SIEVE_WORDS, _MAX_BITS_PER_KEY
    num_words = min(n_keys // _KEYS_PER_WORD + 1, MAX_SIEVE_WORDS)
    return num_words, max(
        min(int(64 * num_words / n_keys * log(2)), _MAX_BITS_PER_KEY), 1
    )


def salted_join(
    left: DataFrame,
    right: DataFrame,
    key: str | Sequence[str],
    row_id: str | Column,
    how: str = "inner",
    rows_per_salt: int = 1_000,
) -> DataFrame:
    """Run a many-to-many inner or left join, salting hot keys to distribute them across tasks.

    AQE detects skew by input size, so it misses keys that are only large in the join output. Each key gets
    one salt per ``rows_per_salt`` rows in ``left``, and the smaller ``right`` side is replicated for each salt.
    """
    key = [key] if isinstance(key, str) else list(key)
    hot_keys = (
        left.groupBy(key)
        .agg(ceil(count("*") / rows_per_salt).alias(SALT_COUNT_COLUMN))
        .filter(col(SALT_COUNT_COLUMN) > 1)
    )
    left, right = (
        lookup_join(df, hot_keys, key, "left").fillna(1, SALT_COUNT_COLUMN)
        for df in (left, right)
    )
    return join_with_salts(left, right, key, row_id, how)


def join_with_salts(
    left: DataFrame,
    right: DataFrame,
    key: Sequence[str],
    row_id: str | Column,
    how: str = "inner",
) -> DataFrame:
    """Like :func:`salted_join`, for inputs that already have matching per-key counts in ``SALT_COUNT_COLUMN``."""
    salted = left.withColumn("_salt", pmod(xxhash64(row_id), SALT_COUNT_COLUMN))
    replicated = right.withColumn(
        "_salt", expr(f"explode(sequence(0L, {SALT_COUNT_COLUMN} - 1))")
    )
    salted, replicated = (
        spread(df.drop(SALT_COUNT_COLUMN), *key, "_salt") for df in (salted, replicated)
    )
    # Both sides are already co-partitioned, so a broadcast would only add a step.
    return salted.join(replicated.hint("merge"), [*key, "_salt"], how).drop("_salt")


def spread(rows: DataFrame, *key: str) -> DataFrame:
    """Repartition across all cores by a high-cardinality key, ahead of work that is expensive for its input size.

    Spark sizes tasks by input bytes and would otherwise run such work in only a few tasks.
    """
    spark = rows.sparkSession
    num_partitions = spark.sparkContext.defaultParallelism
    if not is_local(spark):
        # A cluster may not have all its executors yet.
        num_partitions = max(
            num_partitions, int(spark.conf.get("spark.sql.shuffle.partitions"))
        )
    return rows.repartition(num_partitions, *key)
