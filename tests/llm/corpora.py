"""Small synthetic corpora for tests."""

from __future__ import annotations

from collections.abc import Iterable
from random import Random

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tests.support import create_df

DOCUMENT_SCHEMA = "doc_id bigint, text string"

# Names that collide with the operators' internal columns.
CONFLICTING_COLUMNS = (
    "serial",
    "spans",
    "digest",
    "winner",
    "size",
    "rank",
    "target",
    "count",
    "_word",
    "_column_0",
    "a.b",
)


def words(
    seed: int, n_words: int, syllables: str = "ka lo mi nu pé ra su ti 海"
) -> list[str]:
    rng = Random(seed)
    syllable_pool = syllables.split()
    return [
        "".join(rng.choices(syllable_pool, k=rng.randint(1, 6))) for _ in range(n_words)
    ]


def generate_text(seed: int, n_words: int) -> str:
    return " ".join(words(seed, n_words))


def substitute_words(text: str, positions: Iterable[int], suffix: object = "") -> str:
    tokens = text.split()
    for pos in positions:
        tokens[pos] = f"other{pos}x{suffix}"
    return " ".join(tokens)


def generate_repetitive_corpus() -> list[tuple]:
    """Return shuffled documents with duplicates, shared passages, periodic text, a very long text and edge cases."""
    rng = Random(1)
    passage = generate_text(1, 70)
    line = generate_text(2, 8)
    texts = [
        None,
        "",
        " \t\n",
        "one",
        passage,
        passage,
        passage.upper(),
        passage.replace(" ", "\n \t"),
    ]
    texts += [
        "a" * 700,
        "ab " * 300,
        "\0" * 150 + "x",
        "\0" * 120,
        "🌊" * 80,
        generate_text(3, 30) + " " + generate_text(3, 30),
    ]
    texts += [substitute_words(passage, rng.sample(range(70), 2), i) for i in range(25)]
    texts += [
        f"{generate_text(100 + i, 15)} {line} {generate_text(200 + i % 7, 15)}"
        for i in range(120)
    ]
    # The two slices would repeat the passage if concatenated, but matches never span document boundaries.
    texts += [
        passage[:60],
        passage[60:120],
        f"{generate_text(4, 80_000)} {passage} {generate_text(4, 25)}",
    ]
    ids = rng.sample(range(-500, 500), len(texts) - 2) + [2**63 - 1, -(2**63)]
    return rng.sample(list(zip(ids, texts)), len(texts))


def documents(
    spark: SparkSession, rows: Iterable[tuple], schema: str = DOCUMENT_SCHEMA
) -> DataFrame:
    """Create a multi-partition DataFrame with extra columns that exercise name collisions."""
    return (
        create_df(spark, schema, rows)
        .withColumns(dict.fromkeys(CONFLICTING_COLUMNS, F.lit("untouched")))
        .repartition(3)
    )
