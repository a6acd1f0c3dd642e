"""Helpers for building small test DataFrames and synthetic text."""

import random
from collections.abc import Iterable

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

# Harmless made-up words used as placeholders for toxic language.
TOXIC_WORDS = ("zorkface", "zorkfaces", "grumbix", "snarfel")
_SYLLABLES = (
    "ba",
    "den",
    "fi",
    "gol",
    "ha",
    "ju",
    "ker",
    "lo",
    "mi",
    "nor",
    "pé",
    "ru",
    "sta",
    "ti",
    "vü",
    "wen",
)


def table(spark: SparkSession, schema_ddl: str, rows: Iterable[tuple]) -> DataFrame:
    schema = StructType.fromDDL(schema_ddl)
    arrow_table = pa.Table.from_pylist(
        [dict(zip(schema.names, row)) for row in rows], to_arrow_schema(schema)
    )
    return spark.createDataFrame(arrow_table, schema)


def documents(spark: SparkSession, texts: Iterable[str | None]) -> DataFrame:
    """Create a documents DataFrame with sequential ``doc_id`` values starting at 0."""
    return table(spark, "doc_id long, text string", enumerate(texts))


def collect_sorted_by_id(df: DataFrame) -> list:
    return sorted(df.collect(), key=lambda row: row.doc_id)


def words(rng: random.Random, count: int) -> list[str]:
    return ["".join(rng.choices(_SYLLABLES, k=rng.randint(1, 3))) for _ in range(count)]


def random_sentence(rng: random.Random, num_words: int = 10) -> str:
    return " ".join(words(rng, num_words)).capitalize() + "."


def random_text(rng: random.Random, num_lines: int = 6) -> str:
    return "\n".join(random_sentence(rng, rng.randint(6, 14)) for _ in range(num_lines))


def inject_toxic_words(rng: random.Random, text: str) -> str:
    parts = text.split(" ")
    for toxic_word in rng.choices(TOXIC_WORDS, k=3):
        parts.insert(rng.randrange(len(parts)), toxic_word)
    return " ".join(parts)
