"""Helpers for testing the text operators on small corpora. All text is synthetic."""

import random
from collections.abc import Iterable, Sequence

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from swipewatch.sources.tables import literal_table
from tests.support import executed_plan

SYLLABLES = "ba do fen gi hal jo ku lem mi nor pa qui ros su tan ul ve wo xa zy".split()


def random_text(seed: int, n_words: int, syllables: Sequence[str] = SYLLABLES) -> str:
    """Generate ``n_words`` random words, deterministically for a given seed."""
    rng = random.Random(seed)
    return " ".join(
        "".join(rng.choices(syllables, k=rng.randint(1, 4))) for _ in range(n_words)
    )


def replace_words(text: str, *positions: int, word: str = "changed") -> str:
    """Replace the words at the given positions with ``word``."""
    return " ".join(
        word if i in positions else original
        for i, original in enumerate(text.split(" "))
    )


def documents(
    spark: SparkSession,
    rows: Iterable[tuple[int | None, str | None]],
    *extra_columns: str
) -> DataFrame:
    """Build a multi-partition ``doc_id, text`` DataFrame, adding columns set to "extra" to expose name collisions."""
    df = literal_table(spark, list(rows), "doc_id long, text string").repartition(3)
    return df.withColumns(
        {name: lit("extra") for name in (*extra_columns, "_row", "odd.name")}
    )


def has_python_stage(df: DataFrame) -> bool:
    """Return whether the executed plan contains a Python, pandas or Arrow operator."""
    plan = executed_plan(df)
    return any(keyword in plan for keyword in ("Python", "Pandas", "Arrow"))


def components(edges: Iterable[tuple]) -> set[frozenset]:
    """Return the connected components of an edge list."""
    component_by_node = {}
    for src, dst in edges:
        if dst not in component_by_node.get(src, ()):
            merged = frozenset(
                {
                    src,
                    dst,
                    *component_by_node.get(src, ()),
                    *component_by_node.get(dst, ()),
                }
            )
            component_by_node.update(dict.fromkeys(merged, merged))
    return set(component_by_node.values())


def edit_distance(pattern: str, text: str, anywhere: bool = False) -> int:
    """Return the Levenshtein distance from ``pattern`` to ``text``, or to its closest substring if ``anywhere``."""
    offsets = np.arange(len(text) + 1)
    text_chars = np.array(list(text), "U1")
    row = 0 * offsets if anywhere else offsets
    for char in pattern:
        row = np.append(
            row[0] + 1, np.minimum(row[1:] + 1, row[:-1] + (text_chars != char))
        )
        row = np.minimum.accumulate(row - offsets) + offsets
    return int(row.min() if anywhere else row[-1])
