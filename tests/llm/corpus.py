"""Helpers for building small test corpora. All text is synthetic and comes from a seeded generator."""

import os
import random
from collections.abc import Callable, Iterable, Sequence
from itertools import combinations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tests.builders import frame

# Names that collide with the operators' internal columns, plus one that requires quoting.
CLASHING_COLUMNS = (
    "key",
    "_key",
    "Found",
    "node",
    "component",
    "size",
    "data",
    "rank",
    "words",
    "count",
    "odd.`name`",
)

_SYLLABLES = (
    "ka",
    "lo",
    "mi",
    "tre",
    "sun",
    "vé",
    "or",
    "the",
    "ing",
    "pa",
    "zu",
    "ñe",
    "bri",
    "do",
    "ex",
    "wu",
)


def words(seed: int, count: int, syllables: Sequence[str] = _SYLLABLES) -> list[str]:
    rng = random.Random(seed)
    return [
        "".join(rng.choices(syllables, k=rng.choice((1, 1, 2, 3, 3, 4))))
        for _ in range(count)
    ]


def random_text(seed: int, word_count: int = 120) -> str:
    return " ".join(words(seed, word_count))


def documents(
    spark: SparkSession, rows: Iterable[tuple[int | None, str | None]]
) -> DataFrame:
    return frame(spark, "doc_id bigint, text string", rows).coalesce(3)


def with_clashing_columns(df: DataFrame, *extra_columns: str) -> DataFrame:
    return df.select(
        "*", *[F.lit("own").alias(name) for name in (*CLASHING_COLUMNS, *extra_columns)]
    )


def clashing_columns_preserved(rows: Sequence) -> bool:
    return all(row[name] == "own" for row in rows for name in CLASHING_COLUMNS)


def brute_force_components(
    items: Sequence, has_edge: Callable[[object, object], bool]
) -> list[int]:
    """Label each item with the smallest index in its connected component."""
    labels = list(range(len(items)))
    for i, j in combinations(range(len(items)), 2):
        if labels[i] != labels[j] and has_edge(items[i], items[j]):
            min_label, max_label = sorted((labels[i], labels[j]))
            labels = [min_label if label == max_label else label for label in labels]
    return labels


def tokenizer_file(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)
