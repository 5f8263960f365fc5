"""Helpers for building small test corpora. All texts are synthetic."""

from __future__ import annotations

import random
from collections.abc import Iterable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from tests.samples import create_dataframe

DOCUMENT_SCHEMA = "doc_id long, text string, source string"
# Column names that the operators use internally.
CONFLICTING_COLUMN_NAMES = "size shard weight kind row identity unit origin key_0 lane start copies content".split()
EDGE_CASE_TEXTS = (
    None,
    "",
    " \t\r\n\x0b\x0c",
    "one",
    "  Two  WORDS ",
    "no break　wide   é É İ ß",
    "국수와 만두 🍜🍜 \x00 汉字没有空格 ﬁ",
    "it's 3.14, isn't it?!\n\nYes.\nNo...\n 'tis\t\tso",
)
_SYLLABLES = "ba ko ri ten mu sa lo vin de pa zu el on gri fa nu".split()


def generate_words(rng: random.Random, count: int) -> list[str]:
    return ["".join(rng.choices(_SYLLABLES, k=rng.randint(1, 4))) for _ in range(count)]


def generate_text(rng: random.Random, num_words: int) -> str:
    """Generate random sentences of synthetic words."""
    separators = rng.choices([" ", ", ", ". ", ".\n"], [20, 2, 2, 1], k=num_words)
    return "".join(map(str.__add__, generate_words(rng, num_words), separators)).strip()


def mutate_text(rng: random.Random, text: str, num_edits: int) -> str:
    words = text.split(" ")
    for replacement in generate_words(rng, num_edits):
        words[rng.randrange(len(words))] = replacement
    return " ".join(words)


def documents(spark: SparkSession, rows: Iterable[Sequence]) -> DataFrame:
    """Build a DataFrame from (id, text[, source]) rows, adding columns to test name collisions."""
    docs_df = create_dataframe(
        spark, DOCUMENT_SCHEMA, [(*row, "web")[:3] for row in rows]
    )
    return docs_df.withColumns(dict.fromkeys(CONFLICTING_COLUMN_NAMES, lit("extra")))


def find_connected_components(
    ids: Iterable[int], edges: Iterable[tuple[int, int]]
) -> dict[int, int]:
    """Map each ID to the smallest ID in its connected component."""
    components = {id_: {id_} for id_ in ids}
    for a, b in edges:
        if components[a] is not components[b]:
            components.update(
                dict.fromkeys(merged := components[a] | components[b], merged)
            )
    return {id_: min(component) for id_, component in components.items()}
