"""SimHash fingerprints for lines of text, implemented in Spark SQL.

A fingerprint has three parts of two 30-bit blocks each, set by a majority vote of the line's distinct words. The
hyperplanes are sparse: in each part a word votes on only one block, selected by two bits of its hash (its bucket, one
of ``_PARTIES``), such that any two words share a block in at least one part. Replacing, adding or removing a word
therefore always leaves at least one block unchanged, and larger edits often do too.

Short words are frequent, so unrelated lines would collide on blocks that only short words vote on. A block is therefore
valid only if at least ``QUORUM`` words of ``LONG_WORD_BYTES`` or more vote on it.

Votes for several bits are counted in one 64-bit sum, with one lane per bit (SWAR). 8-bit lanes suffice for most
lines. Lines with more words use fewer, wider lanes and need one pass per byte of lane width.
"""

from itertools import product, starmap

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, array_distinct, bit_or, expr, split

from swipewatch.llm.workspace import setting

# Each part is a 64-bit integer with one block in the low bits of each half.
PARTS, BLOCK_BITS, HALF_BITS = 3, 30, 32
QUORUM, LONG_WORD_BYTES = 3, 4

_BOTH_HALVES = 1 | 1 << HALF_BITS
# Mask with the lowest bit of every lane set.
_LANE_MASK_SQL = f"case lane_bits when 8 then {0x0101010101010101} when 16 then {0x0001000100010001} else {_BOTH_HALVES} end"
_PARTS = range(PARTS)
_PARTIES = range(4)
_BITS_OF_BYTE = range(8)
# Votes are pre-aggregated in 4-bit lanes for each group of words; _SEATS indexes the slots of a group.
_SEATS, _NIBBLES = range(6), 0x11111111


def _build_word_groups(lines: DataFrame) -> DataFrame:
    """Return one row per line, pass and word group, with a ``word_<slot>`` column per slot. Unused slots are null."""
    lane_bits = "case when size(words) < 128 then 8 when size(words) < 32768 then 16 else 32 end"
    return (
        lines.withColumn("words", array_distinct(split("line", " ")))
        .withColumn("lane_bits", expr(lane_bits))
        .withColumn("first_bit", expr("explode(sequence(0, lane_bits - 1, 8))"))
        .withColumn(
            "first_seat", expr(f"explode(sequence(0, size(words) - 1, {len(_SEATS)}))")
        )
        .selectExpr(
            "*", *(f"get(words, first_seat + {slot}) as word_{slot}" for slot in _SEATS)
        )
    )


def _count_votes(word_groups: DataFrame, keys: list[str]) -> DataFrame:
    """Aggregate the packed ``votes_<part>_<bit>`` and word counts ``voters_<bucket>_<is_long>`` per line and pass.

    All expressions are non-nullable, which keeps the generated methods small enough for the JVM to compile.
    """

    def word_hash_expr(slot: int) -> str:
        return f"if(word_{slot} is null, 0L, xxhash64(word_{slot})) as paper_{slot}_0"

    def shifted_hash_expr(slot: int, shift: int) -> str:
        return f"shiftright(paper_{slot}_0, {shift}) as paper_{slot}_{shift}"

    def block_mask_expr(part: int, slot: int) -> str:
        # Shifts wrap at 64, so the parity of the bucket bits selects the half without branching.
        bucket_popcount = f"bit_count(paper_{slot}_0 & {part + 1 << BLOCK_BITS}L)"
        return f"shiftleft({_NIBBLES}L, shiftleft({bucket_popcount}, 5)) as block_{part}_{slot}"

    def count_increment_expr(slot: int) -> str:
        increment = f"if(word_{slot} is null, 0L, if(octet_length(word_{slot}) >= {LONG_WORD_BYTES}, 16L, 1L))"
        return f"shiftleft({increment}, int(shiftright(paper_{slot}_0, {BLOCK_BITS - 3}) & 24))"

    def partial_sum_expr(part: int, shift: int) -> str:
        masked_hashes = (
            f"(paper_{slot}_{shift} & block_{part}_{slot})" for slot in _SEATS
        )
        return f"{' + '.join(masked_hashes)} as tally_{part}_{shift}"

    def vote_sum_expr(part: int, bit: int) -> str:
        widened = (
            f"shiftright(tally_{part}_{bit % 4}, first_bit | {bit & 4}) & nibble_lanes"
        )
        return f"nvl(sum({widened}), 0) as votes_{part}_{bit}"

    def word_count_expr(bucket: int, is_long: int) -> str:
        return f"nvl(sum(shiftright(roll, {8 * bucket + 4 * is_long}) & 15), 0) as voters_{bucket}_{is_long}"

    agg_exprs = *starmap(vote_sum_expr, product(_PARTS, _BITS_OF_BYTE)), *starmap(
        word_count_expr, product(_PARTIES, (0, 1))
    )
    return (
        word_groups.selectExpr(
            "*", *map(word_hash_expr, _SEATS), f"15 * {_LANE_MASK_SQL} as nibble_lanes"
        )
        .selectExpr(
            "*",
            *starmap(shifted_hash_expr, product(_SEATS, (1, 2, 3))),
            *starmap(block_mask_expr, product(_PARTS, _SEATS)),
        )
        .selectExpr(
            "*",
            *starmap(partial_sum_expr, product(_PARTS, range(4))),
            f"{' + '.join(map(count_increment_expr, _SEATS))} as roll",
        )
        .groupBy(*keys, "lane_bits", "first_bit")
        .agg(*map(expr, agg_exprs))
    )


def _voter_count_expr(part: int, half: int, kinds: tuple[int, ...] = (0, 1)) -> str:
    buckets = (
        bucket for bucket in _PARTIES if (bucket & part + 1).bit_count() % 2 == half
    )
    return " + ".join(
        f"voters_{bucket}_{is_long}" for bucket, is_long in product(buckets, kinds)
    )


def _majority_threshold_expr(part: int) -> str:
    """Pack half the voter count into each lane, below a guard or sign bit that flips when a majority is subtracted."""
    thresholds = f"shiftright({_voter_count_expr(part, 0)}, 1) | shiftleft(shiftright({_voter_count_expr(part, 1)}, 1), {HALF_BITS})"
    return f"({thresholds}) * (lanes & {2**HALF_BITS - 1}) | guards as hurdle_{part}"


def _majority_bits_expr(part: int) -> str:
    flipped_guards = (
        f"shiftright((hurdle_{part} - votes_{part}_{bit}) ^ guards, top_bit)"
        for bit in _BITS_OF_BYTE
    )
    majority_bits = " | ".join(
        f"shiftleft({flags} & lanes, {bit})" for bit, flags in enumerate(flipped_guards)
    )
    return f"shiftleft({majority_bits}, first_bit) & {(2**BLOCK_BITS - 1) * _BOTH_HALVES} as part_{part}"


def with_simhash(lines: DataFrame) -> DataFrame:
    """Replace ``line`` (words joined by single spaces) with ``simhash`` and ``quorate``, a bitmask of valid blocks.

    The other columns must form a unique key. No shuffle occurs if the input is partitioned by a subset of them.
    """
    keys = lines.drop("line").columns
    blocks = enumerate(product(_PARTS, (0, 1)))
    valid_mask = " | ".join(
        f"if({_voter_count_expr(*block, kinds=(1,))} >= {QUORUM}, {1 << i}, 0)"
        for i, block in blocks
    )
    # Lanes cannot overflow, and ANSI overflow checks would cost several times as much as the additions themselves.
    with setting(lines.sparkSession, "spark.sql.ansi.enabled", "false"):
        partial_hashes = (
            _count_votes(_build_word_groups(lines), keys)
            .selectExpr("*", f"{_LANE_MASK_SQL} as lanes", "lane_bits - 1 as top_bit")
            .selectExpr("*", f"shiftleft(lanes, top_bit) & {2**63 - 1} as guards")
            .selectExpr("*", *map(_majority_threshold_expr, _PARTS))
            .selectExpr(
                *keys, *map(_majority_bits_expr, _PARTS), f"{valid_mask} as quorate"
            )
        )
    simhash = array(*(bit_or(f"part_{part}") for part in _PARTS))
    return partial_hashes.groupBy(keys).agg(
        simhash.alias("simhash"), F.max("quorate").alias("quorate")
    )
