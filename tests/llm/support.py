"""Helpers for building small test corpora. All text is synthetic."""

import random
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

DOCS_SCHEMA = "doc_id long, text string"

# Names that the operators use for their intermediate and output columns.
CONFLICTING_COLUMN_NAMES = (
    "bucket copy cut document first found key label lane n_words new_text offending place plan position score size "
    "slot spans start words"
).split()


def prose(rng: random.Random, num_words: int, vocabulary: int = 5_000) -> list[str]:
    """Generate `num_words` random words."""
    return [f"w{rng.randrange(vocabulary)}é" for _ in range(num_words)]


def apply_random_edits(
    rng: random.Random, words: Sequence[str], num_edits: int
) -> list[str]:
    """Return a copy of `words` with `num_edits` random substitutions, deletions or duplications."""
    words = list(words)
    for _ in range(num_edits):
        index = rng.randrange(len(words))
        words[index : index + 1] = rng.choice([prose(rng, 1), [], [words[index]] * 2])
    return words


def add_conflicting_columns(df: DataFrame) -> DataFrame:
    """Add the `CONFLICTING_COLUMN_NAMES` columns and one with a dotted name, all set to the sentinel "mine"."""
    return df.withColumns(
        dict.fromkeys([*CONFLICTING_COLUMN_NAMES, "odd.name"], F.lit("mine"))
    )


def find_changed_columns(df: DataFrame) -> set[str]:
    """Return the names of the conflicting columns that an operator dropped or overwrote."""
    row = df.first().asDict()
    return {
        name
        for name in [*CONFLICTING_COLUMN_NAMES, "odd.name"]
        if row.get(name) != "mine"
    }


def get_physical_plan(df: DataFrame, capsys) -> str:
    """Return the physical plan printed by `df.explain()`."""
    df.explain()
    return capsys.readouterr().out
