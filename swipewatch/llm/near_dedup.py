"""Near-duplicate document detection with ProbMinHash (Ertl, 2020) over weighted word shingles.

A shingle is five consecutive lower-case words, weighted by its count in the text. Two signatures agree in
a register with probability equal to the *probability Jaccard* similarity of the weights, which reduces to the
usual Jaccard similarity when no shingle repeats. LSH bands of registers generate candidate pairs, which are
verified against the exact similarity of the full texts.
"""

import math
import operator
from functools import partial, reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    any_value,
    arrow_udf,
    bit_count,
    ceil,
    coalesce,
    col,
    concat,
    greatest,
    inline,
    lit,
    md5,
    monotonically_increasing_id,
    octet_length,
    pmod,
    sequence,
    struct,
    transform,
    unhex,
    when,
    xxhash64,
)

from swipewatch.llm.arrays import (
    GOLDEN_GAMMA,
    to_list_array,
    mix64,
    concat_ranges,
    run_start_mask,
    iter_slices,
    start_offsets,
)
from swipewatch.llm.linking import PairMatcher, cluster_similar_items
from swipewatch.llm.rows import (
    DOCUMENT_KEY,
    document_key,
    deduplicate_by_document_key,
    restore_columns,
    stash_columns,
)
from swipewatch.llm.workspace import Workspace
from swipewatch.operators.skew import salted_lookup_join
from swipewatch.session import register_pickle_by_value
from swipewatch.sources.storage import materialize

register_pickle_by_value(__name__)

# The LSH false-negative rate is 1 in 17,000 at similarity 0.8, and 1 in four million at 0.85.
BANDS, BAND_REGISTERS = 32, 6
NUM_REGISTERS = BANDS * BAND_REGISTERS

_SHINGLE_BITS = 54
_SLICE_BYTES, _SLICE_TEXTS = 2 << 20, 512
# Bits kept per register in a sketch, and the tolerance of the sketch prefilter in standard errors.
_SKETCH_BITS, _SKETCH_ERRORS = 4, 4.5
# Approximate size limits for each side of a tile when screening large buckets.
_TILE_TEXTS, _TILE_BYTES = 1024, 4 << 20
_SHINGLE_BATCH_SIZE = 2048


def weighted_shingles(texts: pa.Array, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Return sorted distinct keys and their weights. Each key packs a text index followed by a shingle hash.

    A text with fewer than ``size`` words yields a single shingle, or none if it has no words.
    """
    tokens = pc.ascii_split_whitespace(pc.utf8_lower(texts))
    is_word = pc.not_equal(tokens.flatten(), "")
    words = tokens.flatten().filter(is_word).cast(pa.binary()).dictionary_encode()
    word_hashes = np.fromiter(
        map(xxhash.xxh3_64_intdigest, words.dictionary.to_numpy(False)), np.uint64
    )
    word_counts = np.bincount(
        pc.list_parent_indices(tokens).filter(is_word).to_numpy(), minlength=len(texts)
    )

    offsets = start_offsets(word_counts + size)
    padded = np.zeros((word_counts + size).sum() + size, np.uint64)
    padded[concat_ranges(offsets, word_counts)] = word_hashes[words.indices.to_numpy()]
    shingles = reduce(
        lambda acc, i: acc * GOLDEN_GAMMA + padded[i : i - size],
        range(1, size),
        padded[:-size],
    )
    shingle_counts = np.maximum(word_counts - size + 1, word_counts > 0)
    text_indices = np.repeat(np.arange(len(texts), dtype=np.uint64), shingle_counts)
    keys = np.sort(
        text_indices << _SHINGLE_BITS
        | mix64(shingles[concat_ranges(offsets, shingle_counts)]) >> 64 - _SHINGLE_BITS
    )
    run_starts = np.flatnonzero(run_start_mask(keys))
    return keys[run_starts], np.diff(run_starts, append=len(keys))


def _text_indices(keys: np.ndarray) -> np.ndarray:
    return (keys >> _SHINGLE_BITS).view(np.int64)


def minhash_signatures(texts: pa.Array, size: int) -> np.ndarray:
    """Compute each text's ProbMinHash signature: the shingle with the earliest arrival in each register.

    Each shingle is a Poisson process, seeded by its hash and with its weight as the rate, whose arrivals go to random
    registers. It stops once it passes the minimum arrival time of every register of its text, as it can update no more.
    """
    keys, weights = weighted_shingles(texts, size)
    text_indices = _text_indices(keys)
    shingles = keys & 2**_SHINGLE_BITS - 1
    last_arrivals = np.zeros(len(keys))
    min_arrivals = np.full(len(texts) * NUM_REGISTERS, np.inf)
    signatures = np.zeros(len(min_arrivals), np.uint64)
    num_draws = 0
    while len(shingles):
        draw_indices = np.arange(
            num_draws + 1, num_draws + num_draws // 2 + 2, dtype=np.uint64
        )
        random_bits = mix64(shingles + GOLDEN_GAMMA * draw_indices[:, None])
        arrivals = (
            last_arrivals
            + np.cumsum(-np.log(((random_bits >> 24) + 0.5) / 2**40), axis=0) / weights
        )
        registers = text_indices * NUM_REGISTERS + (
            (random_bits & 2**24 - 1) * NUM_REGISTERS >> 24
        ).view(np.int64)
        np.minimum.at(min_arrivals, registers.ravel(), arrivals.ravel())
        is_min = arrivals == min_arrivals[registers]
        signatures[registers[is_min]] = np.broadcast_to(shingles, is_min.shape)[is_min]
        active = np.flatnonzero(
            arrivals[-1]
            < min_arrivals.reshape(-1, NUM_REGISTERS).max(axis=1)[text_indices]
        )
        text_indices = text_indices[active]
        shingles = shingles[active]
        weights = weights[active]
        last_arrivals = arrivals[-1, active]
        num_draws += len(draw_indices)
    return signatures.reshape(-1, NUM_REGISTERS)


def probability_jaccard(
    left_texts: pa.Array, right_texts: pa.Array, size: int
) -> np.ndarray:
    """Compute each pair's exact similarity: the sum over shared shingles i of 1 / sum_j max(a_j / a_i, b_j / b_i).

    When sorted by a / b, the maximum is the second term before i and the first from i on, so prefix sums suffice.
    """
    left_keys, left_weights = weighted_shingles(left_texts, size)
    right_keys, right_weights = weighted_shingles(right_texts, size)
    common_keys, left_indices, right_indices = np.intersect1d(
        left_keys, right_keys, assume_unique=True, return_indices=True
    )
    pair_ids = _text_indices(common_keys)
    a = left_weights[left_indices]
    b = right_weights[right_indices]
    order = np.lexsort((a / b, pair_ids))
    a, b = a[order], b[order]
    sum_by_pair = partial(np.bincount, minlength=len(left_texts))
    pair_starts = start_offsets(sum_by_pair(pair_ids))[pair_ids]
    a_offsets = start_offsets(a)
    b_offsets = start_offsets(b)
    a_suffix_sum = sum_by_pair(_text_indices(left_keys), left_weights)[pair_ids] - (
        a_offsets - a_offsets[pair_starts]
    )
    b_prefix_sum = (
        (
            sum_by_pair(_text_indices(right_keys), right_weights)
            - sum_by_pair(pair_ids, b)
        )[pair_ids]
        + b_offsets
        - b_offsets[pair_starts]
    )
    return sum_by_pair(pair_ids, 1 / (a_suffix_sum / a + b_prefix_sum / b)).astype(
        float
    )


def _normalised_shingle_weights(
    texts: pa.Array, size: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the hash, text index and normalised weight of each text's distinct shingles, sorted by hash."""
    results, offset = [], 0
    for chunk in iter_slices(texts, _SLICE_BYTES, _SLICE_TEXTS):
        keys, weights = weighted_shingles(chunk, size)
        results.append(
            (keys & 2**_SHINGLE_BITS - 1, offset + _text_indices(keys), weights)
        )
        offset += len(chunk)
    hashes, text_indices, weights = map(np.concatenate, zip(*results, strict=True))
    order = hashes.argsort()
    return (
        hashes[order],
        text_indices[order],
        (weights / np.bincount(text_indices, weights)[text_indices])[order],
    )


def similarity_upper_bounds(
    left_texts: pa.Array, right_texts: pa.Array, size: int
) -> np.ndarray:
    """Compute an upper bound on the similarity of every left text to every right text using matrix products.

    If the common shingles account for fractions s and t of two texts' weights, the similarity is at most
    1 / (1 / s + 1 / t - 1), with equality when no shingle repeats.
    """
    sides = _normalised_shingle_weights(left_texts, size), _normalised_shingle_weights(
        right_texts, size
    )
    common_hashes = np.intersect1d(
        *(hashes[run_start_mask(hashes)] for hashes, _, _ in sides), assume_unique=True
    )

    def to_dense_matrix(
        side: tuple[np.ndarray, ...], texts: int, columns: np.ndarray
    ) -> np.ndarray:
        span = slice(
            np.searchsorted(side[0], columns[0]),
            np.searchsorted(side[0], columns[-1], "right"),
        )
        hashes, text_indices, weights = (values[span] for values in side)
        column_indices = np.searchsorted(columns, hashes)
        is_common = columns[column_indices] == hashes
        matrix = np.zeros((texts, len(columns)), np.float32)
        matrix[text_indices[is_common], column_indices[is_common]] = weights[is_common]
        return matrix

    s, t = np.zeros((2, len(left_texts), len(right_texts)), np.float32)
    for start in range(0, len(common_hashes), _SHINGLE_BATCH_SIZE):
        columns = common_hashes[start : start + _SHINGLE_BATCH_SIZE]
        a = to_dense_matrix(sides[0], len(left_texts), columns)
        b = to_dense_matrix(sides[1], len(right_texts), columns)
        s += a @ np.sign(b).T
        t += np.sign(a) @ b.T
    epsilon = 1e-3
    return s * t / np.maximum(s + t - s * t, epsilon) + epsilon


def _are_similar(
    left_texts: pa.Array, right_texts: pa.Array, similarity: float, size: int
) -> np.ndarray:
    """Check whether each pair's exact similarity meets the threshold, processing a bounded number of bytes at a time."""
    scores, offset = [], 0
    for left_chunk in iter_slices(left_texts, _SLICE_BYTES, _SLICE_TEXTS):
        for right_chunk in iter_slices(
            right_texts.slice(offset, len(left_chunk)), _SLICE_BYTES
        ):
            scores.append(
                probability_jaccard(
                    left_texts.slice(offset, len(right_chunk)), right_chunk, size
                )
            )
            offset += len(right_chunk)
    return np.concatenate(scores) >= similarity - 1e-9


def spanning_links(tile: pa.Table, similarity: float, size: int) -> pa.Table:
    """Return a spanning forest, as ``one, other`` links, of the matches between a tile's member and ``is_outsider`` rows.

    In each round, every component verifies one of the candidate pairs that pass the upper bound, and pairs within
    a merged component are dropped.
    """
    member_indices, non_main_indices = (
        np.flatnonzero(tile["is_outsider"].to_numpy() == side) for side in (False, True)
    )
    texts, components = tile["content"].combine_chunks(), tile["component"].to_numpy()
    left = right = np.empty(0, np.int64)
    if len(member_indices) and len(non_main_indices):
        member_components = components[member_indices, None]
        main_component = tile["main"][0].as_py()
        is_candidate = (
            similarity_upper_bounds(
                texts.take(member_indices), texts.take(non_main_indices), size
            )
            >= similarity
        )
        rows, columns = np.nonzero(
            is_candidate
            & (
                (member_components == main_component)
                | (member_components < components[non_main_indices])
            )
        )
        left, right = member_indices[rows], non_main_indices[columns]
    links = []
    while len(left):
        selected = np.union1d(
            *(
                np.unique(components[endpoints], return_index=True)[1]
                for endpoints in (left, right)
            )
        )
        matched = selected[
            _are_similar(
                texts.take(left[selected]),
                texts.take(right[selected]),
                similarity,
                size,
            )
        ]
        for one, other in zip(left[matched], right[matched], strict=True):
            if components[one] != components[other]:
                components = np.where(
                    components == components[one], components[other], components
                )
                links.append((one, other))
        remaining = np.setdiff1d(
            np.flatnonzero(components[left] != components[right]),
            selected,
            assume_unique=True,
        )
        left, right = left[remaining], right[remaining]
    left, right = np.array(links, np.int64).reshape(-1, 2).T
    return pa.table({"one": tile["node"].take(left), "other": tile["node"].take(right)})


def _screen_large_buckets(crowds: DataFrame, similarity: float, size: int) -> DataFrame:
    """Find spanning links in large buckets, tile by tile. Each text is shuffled once per tile rather than once per pair."""

    def screen_tile(tile: pa.Table) -> pa.Table:
        return spanning_links(tile, similarity, size)

    tile_fraction = greatest(
        octet_length("content") / _TILE_BYTES, lit(1 / _TILE_TEXTS)
    )
    is_non_main = col("component") != col("main")
    grid_sizes = crowds.groupBy("bucket").agg(
        ceil(F.sum(tile_fraction)).alias("rows"),
        ceil(F.sum(when(is_non_main, tile_fraction))).alias("columns"),
    )

    def assign_tile(row: Column, column: Column, as_non_main: bool) -> Column:
        return struct(
            row.alias("row"),
            column.alias("column"),
            lit(as_non_main).alias("is_outsider"),
        )

    node_row, node_column = (
        pmod(xxhash64("node"), dimension) for dimension in ("rows", "columns")
    )
    member_tiles = transform(
        sequence(lit(0), col("columns") - 1),
        lambda column: assign_tile(node_row, column, False),
    )
    non_main_tiles = transform(
        sequence(lit(0), col("rows") - 1),
        lambda row: assign_tile(row, node_column, True),
    )
    tile_assignments = inline(
        when(is_non_main, concat(member_tiles, non_main_tiles)).otherwise(member_tiles)
    )
    with_grid_sizes = salted_lookup_join(
        crowds, materialize(grid_sizes), "bucket", "node", "inner"
    )
    tiled = with_grid_sizes.select(
        "bucket", "node", "component", "main", "content", tile_assignments
    )
    return tiled.groupBy("bucket", "row", "column").applyInArrow(
        screen_tile, "one long, other long"
    )


def _signature_column(size: int) -> Column:
    """Return a struct of a text's LSH band hashes (``bands``) and a few bit planes of its registers (``sketch``)."""

    @arrow_udf("bands array<long>, sketch array<long>")
    def compute_signatures(texts: pa.Array) -> pa.Array:
        registers = np.concatenate(
            [
                minhash_signatures(chunk, size)
                for chunk in iter_slices(texts, _SLICE_BYTES, _SLICE_TEXTS)
            ]
        )
        salted = mix64(
            registers + GOLDEN_GAMMA * np.arange(NUM_REGISTERS, dtype=np.uint64)
        )
        bands = salted.reshape(-1, BANDS, BAND_REGISTERS).sum(axis=2).view(np.int64)
        sketch = np.hstack(
            [np.packbits(salted & 1 << bit > 0, axis=1) for bit in range(_SKETCH_BITS)]
        ).view(np.int64)
        list_arrays = [
            to_list_array(values.ravel(), np.full(len(texts), values.shape[1]))
            for values in (bands, sketch)
        ]
        return pa.StructArray.from_arrays(list_arrays, ["bands", "sketch"])

    return compute_signatures("text")


def _may_match(one: Column, other: Column, similarity: float) -> Column:
    longs_per_plane = NUM_REGISTERS // 64

    def count_mismatches(offset: int) -> Column:
        plane_diffs = (
            one[i].bitwiseXOR(other[i])
            for i in range(offset, _SKETCH_BITS * longs_per_plane, longs_per_plane)
        )
        return bit_count(reduce(lambda acc, diff: acc.bitwiseOR(diff), plane_diffs))

    max_mismatches = NUM_REGISTERS * (1 - similarity) + _SKETCH_ERRORS * math.sqrt(
        NUM_REGISTERS * similarity * (1 - similarity)
    )
    return reduce(
        operator.add, map(count_mismatches, range(longs_per_plane))
    ) <= math.ceil(max_mismatches)


def _matches(one: Column, other: Column, similarity: float, size: int) -> Column:
    @arrow_udf("boolean")
    def compare_texts(left_texts: pa.Array, right_texts: pa.Array) -> pa.Array:
        return pa.array(_are_similar(left_texts, right_texts, similarity, size))

    return compare_texts(one, other)


def _load_text_content(wanted: DataFrame, texts: DataFrame) -> DataFrame:
    first_occurrences = wanted.select(
        "node", "sketch", *(f"first.{name}" for name in DOCUMENT_KEY)
    )
    joined = texts.join(first_occurrences.hint("shuffle_hash"), DOCUMENT_KEY)
    return deduplicate_by_document_key(joined).withColumnRenamed("text", "content")


def _find_duplicate_classes(
    documents: DataFrame, similarity: float, size: int
) -> DataFrame:
    """Return ``DOCUMENT_KEY, first`` for each non-blank document, where ``first`` is the first document of its class."""
    texts = documents.select(*document_key(), "doc_id", "text").filter(
        col("text").rlike(r"[^\x20\x09-\x0D]")
    )
    with Workspace(documents.sparkSession) as workspace:
        document = struct(*DOCUMENT_KEY, "doc_id").alias("document")
        signatures = workspace.store(
            texts.select(
                document,
                unhex(md5("text")).alias("digest"),
                _signature_column(size).alias("signed"),
            )
        )
        distinct_texts = signatures.groupBy("digest").agg(
            F.min("document").alias("first"), any_value("signed").alias("signed")
        )
        node = monotonically_increasing_id().alias("node")
        distinct_texts = workspace.store(
            distinct_texts.select(node, "digest", "first", "signed.*")
        )
        matcher = PairMatcher(
            partial(_load_text_content, texts=texts),
            partial(_may_match, similarity=similarity),
            partial(_matches, similarity=similarity, size=size),
            partial(_screen_large_buckets, similarity=similarity, size=size),
        )
        components = cluster_similar_items(
            distinct_texts, col("bands"), matcher, workspace
        )
        labelled = distinct_texts.join(components, "node", "left")
        labelled = workspace.store(
            labelled.select(
                "digest", "first", coalesce("component", "node").alias("component")
            )
        )
        representatives = labelled.groupBy("component").agg(
            F.min("first").alias("first")
        )
        classes_by_digest = salted_lookup_join(
            labelled.drop("first"), representatives, "component", "digest", "inner"
        )
        classes = salted_lookup_join(
            signatures.select("document.*", "digest"),
            classes_by_digest,
            "digest",
            "doc_hash",
            "inner",
        )
        return workspace.keep(classes.select(*DOCUMENT_KEY, "first").distinct())


def with_duplicate_classes(
    documents: DataFrame, similarity: float = 0.8, shingle_words: int = 5
) -> DataFrame:
    """Add ``class_id``, the lowest ``doc_id`` among a document's near duplicates, and ``kept``, true for that document.

    Documents are linked if their probability Jaccard similarity is at least ``similarity``, and a class is a
    connected component of those links. The LSH bands are tuned for thresholds of about 0.7 and above.
    Exact duplicates are collapsed into one text before the search.

    A null, empty or blank text matches nothing and forms its own class. Rows with the same id and text are
    deduplicated. Null ids sort last, and a hash of the text breaks ties between equal ids, so exactly one row
    per class is kept. Texts may have any length, and empty input gives empty output.
    """
    df = deduplicate_by_document_key(
        stash_columns(documents, *document_key(), "doc_id")
    )
    df = df.join(
        _find_duplicate_classes(documents, similarity, shingle_words),
        DOCUMENT_KEY,
        "left",
    )
    is_representative = col("first").isNull() | (
        col("first") == struct(*DOCUMENT_KEY, "doc_id")
    )
    return restore_columns(
        df, class_id=coalesce("first.doc_id", "doc_id"), kept=is_representative
    )
