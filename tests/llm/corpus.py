"""Helpers for building small synthetic test corpora."""

import random
from collections.abc import Iterable

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

SYLLABLES = "ka lo mi ren sto vay ul ten bri nos dé ghu pa zel or wim".split()
FUNCTION_WORDS = "the of and to in a is that".split()
EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\n",
    "one",
    "é🙂 é \x00   ǅ İ",
    "x" * 70_000,
    "ab " * 30_000,
]


def words(rng: random.Random, count: int) -> list[str]:
    """Generate random pseudo-words with few duplicates."""
    return ["".join(rng.choices(SYLLABLES, k=rng.randint(2, 4))) for _ in range(count)]


def generate_prose(rng: random.Random, count: int) -> str:
    """Generate sentences totalling `count` words, about 30% of which are function words."""
    tokens = [
        rng.choice(FUNCTION_WORDS) if rng.random() < 0.3 else word
        for word in words(rng, count)
    ]
    return " ".join(
        " ".join(tokens[start : start + 12]).capitalize() + "."
        for start in range(0, count, 12)
    )


def replace_random_words(rng: random.Random, text: str, replacements: int) -> str:
    """Return the text with `replacements` randomly chosen words replaced by pseudo-words."""
    tokens = text.split()
    for position in rng.sample(range(len(tokens)), replacements):
        tokens[position] = words(rng, 1)[0]
    return " ".join(tokens)


def documents(
    spark: SparkSession,
    texts: Iterable[str | None],
    ids: Iterable[int | None] | None = None,
) -> DataFrame:
    """Create a documents DataFrame with three partitions. IDs start at 0 unless `ids` is given."""
    texts = pa.array(texts, pa.string())
    doc_ids = pa.array(range(len(texts)) if ids is None else ids, pa.int64())
    return spark.createDataFrame(
        pa.table({"doc_id": doc_ids, "text": texts})
    ).repartition(3)


def with_extra_columns(df: DataFrame, column_names: str) -> DataFrame:
    """Add placeholder columns to test for name collisions with an operator's internal columns."""
    return df.withColumns({name: F.lit("extra") for name in column_names.split()})
