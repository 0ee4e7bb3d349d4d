"""Helpers for building small synthetic text corpora."""

import random
from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

# Names that the operators use for their intermediate columns.
CONFLICTING_COLUMNS = (
    "id",
    "key",
    "_key",
    "_NOTE",
    "bucket",
    "count",
    "size",
    "start",
    "words",
    "root",
    "part",
    "a.b",
)


def words(seed: int, count: int) -> list[str]:
    rng = random.Random(seed)
    return [
        "".join(rng.choices("etaoinshrdlué", k=rng.randint(2, 8))) for _ in range(count)
    ]


def generate_text(seed: int, count: int) -> str:
    return " ".join(words(seed, count))


def replace_words(text: str, *positions: int, mark: str = "x") -> str:
    """Replace the words at ``positions`` with ``mark`` followed by the word's position."""
    return " ".join(
        f"{mark}{position}" if position in positions else word
        for position, word in enumerate(text.split(" "))
    )


def table(
    spark: SparkSession, rows: Iterable[tuple], schema: str = "doc_id long, text string"
) -> DataFrame:
    """Create a DataFrame from ``rows`` with extra columns that test for column name collisions."""
    return (
        spark.createDataFrame(list(rows), schema)
        .coalesce(2)
        .withColumns({name: F.lit("mine") for name in CONFLICTING_COLUMNS})
    )


def assert_extra_columns_unchanged(rows: Iterable) -> None:
    assert all(row[name] == "mine" for row in rows for name in CONFLICTING_COLUMNS)
