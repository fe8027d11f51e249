"""Edit-distance similarity self-join over lines, using pigeonhole segment filtering in Spark SQL.

The longer line is split into m disjoint segments, where m exceeds half its budget of k edits. A segment that occurs
unchanged in the other line scores two hits, and one that occurs with a single edit scores one, so a match has at
least 2m - k hits. A single edit leaves two thirds of a segment intact. Segments are therefore joined on each pair of
their thirds, the remaining third is compared in the join condition, and hits are counted per pair of lines.

A segment counts only if it and the next segment (the ``sequel`` column) have at most three edits in total. To see
that this causes no false negatives, keep a running score along the line that adds two per segment and subtracts one
per edit. It ends at 2m - k or more. Wherever it rises to a value for the last time, a segment contributes that
increase and the next segment does not cancel it.

Even unrelated lines occasionally share a segment, so the cost is quadratic in the number of lines of similar length.
These form a *length bucket*, which is hash-partitioned into *tiles* of bounded size. Each tile pair (a ``cell``) is
joined and aggregated within one task. A tile is replicated to each of its pairs, so the pairs are processed in
batches (*waves*) that replicate a fixed fraction of the text, and only the resulting edges are retained between
waves. Disk usage is therefore linear in the size of the text.
"""

from collections.abc import Callable, Iterator
from itertools import accumulate, product, starmap
from math import ceil
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    broadcast,
    col,
    expr,
    floor,
    greatest,
    lit,
    regexp_extract_all,
    reverse,
    shiftleft,
    split,
    transform,
)

from swipewatch.llm.workspace import Workspace, free_finished_queries, setting
from swipewatch.sources.tables import literal_table

_PIECE_CHARS = 9
_SEQUEL_EDITS = 3
_SHELF_RATIO = 1.25
# One long holds a segment plus an inserted character. Character code collisions only add false positives.
_CHAR_BITS, _PACKED_CHARS = 6, 10
# Narrower buckets pair fewer lines of dissimilar length, so add one subdivision per this many lines, up to a limit.
_LINES_PER_DIVISION, _MAX_DIVISIONS = 1 << 13, 32
_TILE_LINES, _TILE_CHARS = 1 << 13, 1 << 21
# Wave capacity is one full tile pair per this many tiles, with a minimum number of pairs per core.
_TILES_PER_CELL, _CELLS_PER_CORE = 8, 4
# Each tile pair runs as a task, so even a nearly empty one uses this much capacity.
_MIN_LOAD = 1 / 16

# Decides whether a pair matches, given the longer line, the shorter line and the fraction of possible hits found.
MatchPredicate = Callable[[Column, Column, Column], Column]


class _TilePair(NamedTuple):
    """Two tiles to compare. ``upper`` holds the longer line, whose segments have ``width`` characters."""

    upper: int
    lower: int
    width: int
    zone_width: int
    lower_shortest: int
    lower_longest: int


class _LengthBucket(NamedTuple):
    """Lines in adjacent length ``levels`` with the same segment ``width``. ``load`` is their size in tiles."""

    width: int
    levels: tuple[int, ...]
    load: float
    shortest_match: int
    shortest: int
    longest: int
    zone_width: int


def _build_length_buckets(bucketed: DataFrame) -> list[_LengthBucket]:
    """Build one bucket per width and level. The bucket count is logarithmic in the maximum line length."""
    bucket_stats = bucketed.groupBy("width", "level").agg(
        greatest(F.count("*") / _TILE_LINES, F.sum("length") / _TILE_CHARS),
        F.min(col("length") - col("budget")),
        F.min("length"),
        F.max("length"),
        floor(F.max("budget") / 2) + 1,
    )
    return [
        _LengthBucket(width, (level,), *stats)
        for width, level, *stats in bucket_stats.collect()
    ]


def _merge_length_buckets(buckets: list[_LengthBucket]) -> list[_LengthBucket]:
    """Merge adjacent buckets of similar length that fit in one tile, as join keys are recomputed per tile pair."""
    merged = []
    for bucket in sorted(buckets):
        previous = merged[-1] if merged else None
        is_similar = (
            previous
            and previous.width == bucket.width
            and bucket.longest <= _SHELF_RATIO * previous.shortest
        )
        if is_similar and previous.load + bucket.load <= 1:
            merged[-1] = previous._replace(
                levels=previous.levels + bucket.levels,
                load=previous.load + bucket.load,
                shortest_match=min(previous.shortest_match, bucket.shortest_match),
                longest=bucket.longest,
                zone_width=max(previous.zone_width, bucket.zone_width),
            )
        else:
            merged.append(bucket)
    return merged


def _assign_tile_ids(buckets: list[_LengthBucket]) -> dict[_LengthBucket, range]:
    """Assign each bucket a consecutive range of globally unique tile ids."""
    ends = accumulate(ceil(bucket.load) for bucket in buckets)
    return {
        bucket: range(end - ceil(bucket.load), end)
        for bucket, end in zip(buckets, ends, strict=True)
    }


def _pack_chars(content: Column) -> Column:
    """Pack the low bits of each character into an array of longs, first character in the least significant bits."""

    def append_char(acc: Column, char: Column) -> Column:
        return shiftleft(acc, _CHAR_BITS).bitwiseOR(
            F.ascii(char).bitwiseAND(2**_CHAR_BITS - 1)
        )

    chunks = regexp_extract_all(content, lit(f"(?s).{{1,{_PACKED_CHARS}}}"), 0)
    return transform(
        chunks,
        lambda chunk: aggregate(
            split(reverse(chunk), ""), lit(0).cast("long"), append_char
        ),
    )


def _assign_tiles(bucketed: DataFrame, tiles: dict[_LengthBucket, range]) -> DataFrame:
    """Return ``tile, line, packed`` sorted by tile, so that a wave can skip the files of tiles it does not need."""
    tile_ranges = [
        (level, bucket.width, ids.start, len(ids))
        for bucket, ids in tiles.items()
        for level in bucket.levels
    ]
    tile_ranges = literal_table(
        bucketed.sparkSession,
        tile_ranges,
        "level long, width int, first long, tiles long",
    )
    tiled = bucketed.join(broadcast(tile_ranges), ["level", "width"])
    tiled = tiled.selectExpr(
        "first + pmod(xxhash64(line.node), tiles) as tile", "line"
    ).orderBy("tile")
    return tiled.withColumn("packed", _pack_chars(col("line.content")))


def _waves(
    spark: SparkSession, tiles: dict[_LengthBucket, range]
) -> Iterator[list[_TilePair]]:
    """Yield the tile pairs of each wave. Pairs are weighted by replicated text, so small ones need few waves."""
    base_capacity = sum(map(len, tiles.values())) // _TILES_PER_CELL
    capacity = max(
        base_capacity, _CELLS_PER_CORE * spark.sparkContext.defaultParallelism
    )
    wave, wave_load = [], 0
    for upper, lower in product(tiles, repeat=2):
        if lower.longest < upper.shortest_match or lower.shortest > upper.longest:
            continue
        load = max(
            sum(bucket.load / len(tiles[bucket]) for bucket in (upper, lower)) / 2,
            _MIN_LOAD,
        )
        for pair in product(tiles[upper], tiles[lower]):
            if wave and wave_load + load > capacity:
                yield wave
                wave, wave_load = [], 0
            wave.append(
                _TilePair(
                    *pair, upper.width, upper.zone_width, lower.shortest, lower.longest
                )
            )
            wave_load += load
    if wave:
        yield wave


def _in_cells(tiled: DataFrame, cells: DataFrame, side: str, tasks: int) -> DataFrame:
    """Replicate each line to every tile pair that has its tile on ``side``, and spread the pairs evenly over tasks."""
    # Join on a single numeric key; otherwise each wave's broadcasts would allocate whole memory pages, however small.
    replicated = tiled.join(broadcast(cells), col("tile") == col(side))
    return replicated.select(
        "cell", *_TilePair._fields[2:], "line.*", "packed"
    ).repartitionById(tasks, "cell")


def _extract_chars(codes: str, start: str | int, count: str | int) -> str:
    """Return SQL that extracts ``count`` characters at ``start`` from a packed long."""
    return f"(shiftright({codes}, {_CHAR_BITS} * ({start})) & ~shiftleft(-1L, {_CHAR_BITS} * ({count})))"


def _extract_spanning_chars(codes: str, next_codes: str, start: str) -> str:
    """Return SQL that extracts ``_PACKED_CHARS`` characters at ``start`` across two consecutive packed longs."""
    high_bits = f"shiftleft({next_codes}, {_CHAR_BITS} * ({_PACKED_CHARS} - ({start})))"
    return f"((shiftright({codes}, {_CHAR_BITS} * ({start})) | {high_bits}) & {2 ** (_CHAR_BITS * _PACKED_CHARS) - 1})"


def _select_run_context(rows: DataFrame) -> DataFrame:
    """Replace the text with the packed long at index ``run`` (``run_1``), the previous one and the next two."""
    context_exprs = (
        f"nvl(get(packed, run + {n - 1}), 0L) as run_{n}" for n in range(4)
    )
    return rows.selectExpr("*", *context_exprs).drop("packed", "content")


def _explode_edit_shapes(lines: DataFrame, *length_deltas: int) -> DataFrame:
    """Explode each row by which third may be ``edited``, and by each length delta of the middle third.

    The edited third has ``size`` characters. The join key starts at ``first`` and consists of ``head`` characters
    and, after skipping ``gap``, another ``tail`` characters.
    """
    prefix, middle, suffix = (
        f"nvl(int((width + {rounding}) div 3), 0)" for rounding in (1, 0, 2)
    )
    shapes = [
        (0, prefix, prefix, f"width - {prefix}", 0, 0),
        *(
            (1, middle, 0, prefix, f"greatest({middle} + {delta}, 0)", suffix)
            for delta in length_deltas
        ),
        (2, suffix, 0, f"width - {suffix}", suffix, 0),
    ]
    template = "struct({} as edited, {} as size, {} as first, {} as head, {} as gap, {} as tail)"
    return lines.selectExpr(
        "*", f"inline(array({', '.join(starmap(template.format, shapes))}))"
    )


def _with_join_keys(positions: DataFrame) -> DataFrame:
    """Add the join ``key``, ``rest`` (read outwards from the key) and ``sequel`` for the edit shape at ``offset``."""
    prev_codes, codes, next_codes = (
        _extract_spanning_chars(f"run_{n}", f"run_{n + 1}", "offset") for n in range(3)
    )
    prev_chars = (
        _extract_chars("before", _PACKED_CHARS - 1 - n, 1)
        for n in range(_PIECE_CHARS // 3 + 1)
    )
    reversed_prefix = " | ".join(
        f"shiftleft({char}, {_CHAR_BITS * n})" for n, char in enumerate(prev_chars)
    )
    key_chars = f"{_extract_chars('codes', 0, 'head')} | shiftleft({_extract_chars('codes', 'head + gap', 'tail')}, 32)"
    return positions.selectExpr(
        "*", f"{prev_codes} as before", f"{codes} as codes"
    ).selectExpr(
        "*",
        f"hash({key_chars}, 3 * zone + edited) as key",
        f"{_extract_spanning_chars('codes', next_codes, 'head + gap + tail')} as sequel",
        f"if(edited = 0, {reversed_prefix}, shiftright(codes, {_CHAR_BITS} * head)) as rest",
    )


def _segment_keys(longer: DataFrame) -> DataFrame:
    """Generate each segment's join keys for every position bin (``zone``) of the shorter lines where it can match.

    A match gets enough hits from the segments whose prefix and suffix both average fewer than two edits per segment.
    This bounds their position shift by ``lead`` relative to the start of the line and ``trail`` relative to its end.
    """
    lines = longer.selectExpr(
        "*",
        "int(if(width = 0, budget div 2 + 1, length div width)) as pieces",
        "greatest(length - lower_longest, 0) as least_cut",
        "least(length - lower_shortest, budget) as most_cut",
    )
    positions = (
        _explode_edit_shapes(lines.filter("least_cut <= most_cut"), 0)
        .selectExpr("*", "explode(sequence(0, pieces - 1)) as number")
        .selectExpr("*", "width * number + first as place", "2 * number + 1 as lead")
        .selectExpr(
            "*",
            f"int(place div {_PACKED_CHARS}) as run",
            f"place % {_PACKED_CHARS} as offset",
        )
    )
    return _with_join_keys(
        _select_run_context(positions)
        .selectExpr("*", "2 * pieces - lead as trail")
        .selectExpr(
            "*",
            "place - least(lead, most_cut + trail, (budget + most_cut) div 2) as low",
        )
        .selectExpr(
            "*",
            "place + least(lead, trail - least_cut, (budget - least_cut) div 2) as high",
        )
        .selectExpr(
            "*",
            "explode(sequence(int(low div zone_width), int(high div zone_width))) as zone",
        )
    )


def _windows(shorter: DataFrame) -> DataFrame:
    """Generate join keys at every position. An edited middle third can be one character shorter or longer."""
    chunks = _select_run_context(
        shorter.selectExpr(
            "*", f"explode(sequence(0, int(length div {_PACKED_CHARS}))) as run"
        )
    )
    return _with_join_keys(
        _explode_edit_shapes(chunks, -1, 0, 1)
        .selectExpr("*", f"explode(sequence(0, {_PACKED_CHARS - 1})) as offset")
        .selectExpr("*", f"{_PACKED_CHARS} * run + offset as place")
        .filter("place + head + tail <= length")
        .selectExpr("*", "int(place div zone_width) as zone")
    )


def _mask_from_lowest_bit(bits: str) -> str:
    """Return SQL for a mask of the lowest set bit and all higher bits."""
    return f"({bits} | -{bits})"


def _filter_without_pushdown(rows: DataFrame, *conditions: str) -> DataFrame:
    """Keep the rows that satisfy all conditions, while preventing predicate pushdown.

    A plain filter would be pushed into the upstream join, making its generated code too large for the JVM to compile.
    """
    predicate = " and ".join(f"({condition})" for condition in conditions)
    return rows.selectExpr(
        "*", f"explode(if({predicate}, array(true), array())) as is_met"
    ).drop("is_met")


def _filter_by_next_segment(hits: DataFrame) -> DataFrame:
    """Keep the hits whose next segment, ``sequel``, is within ``_SEQUEL_EDITS`` edits of a prefix of ``facing``.

    For each edit count and shift, a bit mask covers the characters that the best alignment has not yet reached.
    """

    def mask_name(edits: int, shift: int) -> str:
        return f"left_{edits}_{edits + shift}"

    def build_mask_expr(edits: int, shift: int) -> str:
        shifted = f"{'shiftright' if shift > 0 else 'shiftleft'}(facing, {_CHAR_BITS * abs(shift)})"
        masks = [
            f"(sequel ^ {shifted}) & whole & {2 ** (_CHAR_BITS * (_PACKED_CHARS - max(shift, 0))) - 1}"
        ]
        # An insertion keeps the position in the segment; a substitution or deletion advances it by one character.
        for prev_shift, step in (
            (shift - 1, 0),
            (shift, _CHAR_BITS),
            (shift + 1, _CHAR_BITS),
        ):
            if abs(prev_shift) < edits:
                masks.append(
                    f"shiftleft({_mask_from_lowest_bit(mask_name(edits - 1, prev_shift))}, {step})"
                )
        return f"{' & '.join(masks)} as {mask_name(edits, shift)}"

    hits = hits.selectExpr("*", f"{_extract_chars('-1L', 0, 'width')} as whole")
    for edits in range(_SEQUEL_EDITS + 1):
        hits = hits.selectExpr(
            "*", *(build_mask_expr(edits, shift) for shift in range(-edits, edits + 1))
        )
    is_match = " or ".join(
        f"{mask_name(_SEQUEL_EDITS, shift)} = 0"
        for shift in range(-_SEQUEL_EDITS, _SEQUEL_EDITS + 1)
    )
    return _filter_without_pushdown(hits, is_match)


def _hits(longer: DataFrame, shorter: DataFrame) -> DataFrame:
    """Return a row for each segment of ``one`` and each position of ``other`` it matches within the allowed shift."""

    def diff_bits(other_rest: str) -> str:
        return _extract_chars(f"one.rest ^ {other_rest}", 0, "other.size")

    # The characters after a substitution, deletion or insertion must match.
    suffix_mask = _mask_from_lowest_bit(diff_bits("other.rest"))
    is_substitution = (
        f"({diff_bits('other.rest')} & shiftleft({suffix_mask}, {_CHAR_BITS})) = 0"
    )
    is_deletion = f"({diff_bits(f'shiftleft(other.rest, {_CHAR_BITS})')} & shiftleft({suffix_mask}, {_CHAR_BITS})) = 0"
    is_insertion = (
        f"({diff_bits(f'shiftright(other.rest, {_CHAR_BITS})')} & {suffix_mask}) = 0"
    )
    start_shift = "abs(one.place - other.place)"
    end_shift = "abs(one.length - one.place - other.length + other.place)"
    pair_columns = (
        "cell",
        "one.node as one",
        "other.node as other",
        "pieces",
        "one.budget",
    )
    # Overflow is impossible here, and the ANSI mode checks would cost more than the arithmetic itself.
    with setting(longer.sparkSession, "spark.sql.ansi.enabled", "false"):
        # Spark packs the two integer join keys into one long. Key collisions only add false positives.
        hits = (
            _windows(shorter)
            .alias("other")
            .join(
                _segment_keys(longer).alias("one").hint("shuffle_hash"), ["cell", "key"]
            )
        )
        candidates = _filter_without_pushdown(
            hits.filter(f"{is_substitution} or {is_deletion} or {is_insertion}"),
            f"{start_shift} + {end_shift} <= one.budget",
            f"{start_shift} <= lead and {end_shift} <= 2 * pieces - lead",
            "one.length > other.length or one.length = other.length and one.node > other.node",
            "one.component != other.component",
        )
        return _filter_by_next_segment(
            candidates.selectExpr(
                *pair_columns, "other.width", "one.sequel", "other.sequel as facing"
            )
        )


def _link_tile_pairs(
    longer: DataFrame, shorter: DataFrame, matches: MatchPredicate
) -> DataFrame:
    """Return edges between matching components. Candidates are verified in the task that finds them, never stored."""
    group_keys = "cell", "one", "other", "pieces", "budget"
    pairs = (
        _hits(longer, shorter)
        .groupBy(*group_keys)
        .agg(F.count("*").alias("found"))
        .filter("found >= 2 * pieces - budget")
    )
    for side, lines in (("one", longer), ("other", shorter)):
        details = lines.selectExpr(
            "cell",
            f"node as {side}",
            f"struct(component, budget, content) as {side}_line",
        )
        pairs = pairs.join(details.hint("shuffle_hash"), ["cell", side])
    matched = pairs.filter(
        matches(col("one_line"), col("other_line"), expr("found / (2 * pieces)"))
    )
    return matched.selectExpr(
        "one_line.component as one", "other_line.component as other"
    )


def _links_in_wave(
    tiled: DataFrame, wave: list[_TilePair], matches: MatchPredicate
) -> DataFrame:
    schema = "cell int, upper long, lower long, width int, zone_width int, lower_shortest int, lower_longest int"
    tile_pairs = literal_table(
        tiled.sparkSession,
        [(pair_id, *pair) for pair_id, pair in enumerate(wave)],
        schema,
    )

    def select_lines(side: str) -> DataFrame:
        tile_ids = [getattr(pair, side) for pair in wave]
        return _in_cells(
            tiled.filter(col("tile").between(min(tile_ids), max(tile_ids))),
            tile_pairs,
            side,
            len(wave),
        )

    return _link_tile_pairs(select_lines("upper"), select_lines("lower"), matches)


def find_matching_components(
    lines: DataFrame, matches: MatchPredicate, workspace: Workspace
) -> DataFrame:
    """Return materialised ``one, other`` edges between distinct components with lines that satisfy ``matches``.

    ``lines`` must be materialised, with a unique ``node``, its ``component``, a non-empty ``content``, its ``length``
    and its edit ``budget``. A pair uses the budget of its longer line; pairs that exceed it may be skipped.
    """
    spark = lines.sparkSession
    divisions = min(lines.count() // _LINES_PER_DIVISION + 1, _MAX_DIVISIONS)
    bucketed = lines.selectExpr(
        "struct(node, component, length, budget, content) as line",
        f"floor({divisions} * log({_SHELF_RATIO}, length)) as level",
        f"int(least(length div (budget div 2 + 1), {_PIECE_CHARS})) as width",
    )
    tiles = _assign_tile_ids(
        _merge_length_buckets(
            _build_length_buckets(bucketed.select("level", "width", "line.*"))
        )
    )
    tiled = workspace.store(_assign_tiles(bucketed, tiles))
    edges = workspace.store(literal_table(spark, [], "one long, other long"))
    # Reuse the partitioning by cell; otherwise Spark shuffles the q-grams by the full key, then the hits and pairs.
    with setting(spark, "spark.sql.requireAllClusterKeysForCoPartition", "false"):
        for wave_index, wave in enumerate(_waves(spark, tiles)):
            if wave_index:
                free_finished_queries(spark)
            prev_edges, edges = edges, workspace.store(
                edges.union(_links_in_wave(tiled, wave, matches)).distinct()
            )
            workspace.release(prev_edges)
    workspace.release(tiled)
    return edges
