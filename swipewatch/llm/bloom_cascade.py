"""Exact set membership as a Spark SQL expression, using a Bloom filter cascade (Larisch et al., 2017).

The first level holds the member keys. The second holds the first level's false positives, the third holds the
second level's false positives, and so on until none remain. For any key in the universe that the cascade was
built over, the first level that rejects it determines membership exactly, without a join.
"""

import json
import math
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_or,
    call_function,
    col,
    count_if,
    forall,
    from_json,
    inline,
    lit,
    shiftrightunsigned,
    struct,
    transform,
    when,
    xxhash64,
)

from swipewatch.llm.workspace import Workspace

MAX_BYTES = 32 << 20

# Later levels are small, so a low false positive rate costs little there and saves iterations.
_MAX_ERROR_RATE = 1 / 8


@dataclass(frozen=True)
class _Shape:
    """The size and hash functions of one level's Bloom filter."""

    depth: int
    probes: int
    words: int

    @classmethod
    def fitting(cls, depth: int, num_included: int, num_excluded: int) -> "_Shape":
        """Size a level so that it is expected to produce fewer false positives than the number of keys it holds."""
        error_rate = min(num_included / (2 * max(num_excluded, 1)), _MAX_ERROR_RATE)
        num_hashes = math.ceil(-math.log2(error_rate))
        return cls(
            depth, num_hashes, math.ceil(num_included * num_hashes / math.log(2) / 64)
        )

    def bits(self, key: Column) -> Column:
        """Return the key's bit position for each hash function, as a 64-bit ``word`` index and a one-bit ``mask``."""

        def locate_bit(hash_value: Column) -> Column:
            mask = call_function(
                "shiftleft", lit(1).cast("long"), hash_value.bitwiseAND(63).cast("int")
            )
            return struct(
                (shiftrightunsigned(hash_value, 6) % self.words)
                .cast("int")
                .alias("word"),
                mask.alias("mask"),
            )

        seeds = lit([self.depth << 8 | probe for probe in range(self.probes)])
        return transform(transform(seeds, lambda seed: xxhash64(seed, key)), locate_bit)


@dataclass(frozen=True)
class _Level:
    shape: _Shape
    words: list[int]

    @classmethod
    def holding(cls, keys_df: DataFrame, shape: _Shape) -> "_Level":
        """Build a Bloom filter from the keys. Bits are combined map-side, and only the words are collected."""
        nonzero_words = dict(
            keys_df.select(inline(shape.bits(col("key"))))
            .groupBy("word")
            .agg(bit_or("mask"))
            .collect()
        )
        return cls(shape, [nonzero_words.get(word, 0) for word in range(shape.words)])

    def admits(self, key: Column) -> Column:
        """Return true if all of the key's bits are set. Spark constant-folds the JSON into one array literal."""
        words = from_json(lit(json.dumps(self.words)), "array<long>")
        return forall(
            self.shape.bits(key),
            lambda bit: words[bit["word"]].bitwiseAND(bit["mask"]) != 0,
        )


@dataclass(frozen=True)
class BloomCascade:
    """A sequence of Bloom filters whose levels alternate between member and non-member keys."""

    levels: tuple[_Level, ...]

    def contains(self, key: Column) -> Column:
        """Test membership. The result is exact for members and keys in the universe, and approximate otherwise."""
        case_expr = when(key.isNull(), False)
        for depth, level in enumerate(self.levels):
            case_expr = case_expr.when(~level.admits(key), depth % 2 == 1)
        return case_expr.otherwise(len(self.levels) % 2 == 1)


def build_cascade(
    members_df: DataFrame, universe_df: DataFrame, max_bytes: int = MAX_BYTES
) -> BloomCascade:
    """Build a cascade from two DataFrames with a ``key`` column, ignoring null and duplicate keys.

    The cascade takes a few bytes per member and grows only logarithmically with the universe. It is serialized
    with every task, so ``ValueError`` is raised before collecting a level that would take it over ``max_bytes``.
    """
    with Workspace(members_df.sparkSession) as workspace:
        flagged_df = members_df.select("key", lit(True).alias("listed")).union(
            universe_df.select("key", lit(False))
        )
        keys_df = workspace.store(
            flagged_df.dropna().groupBy("key").agg(F.max("listed").alias("listed"))
        )
        included_df, excluded_df = keys_df.filter("listed"), keys_df.filter(
            "not listed"
        )
        num_included, num_excluded = keys_df.agg(
            count_if("listed"), count_if(~col("listed"))
        ).first()
        levels = []
        while num_included:
            shape = _Shape.fitting(len(levels), num_included, num_excluded)
            if (
                8 * (shape.words + sum(level.shape.words for level in levels))
                > max_bytes
            ):
                raise ValueError(
                    f"the list needs a cascade of more than {max_bytes} bytes; split it"
                )
            levels.append(_Level.holding(included_df, shape))
            included_df, excluded_df = (
                workspace.store(excluded_df.filter(levels[-1].admits(col("key")))),
                included_df,
            )
            num_included, num_excluded = included_df.count(), num_included
        return BloomCascade(tuple(levels))
