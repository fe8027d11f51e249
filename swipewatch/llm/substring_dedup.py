"""Suffix-array deduplication: remove every long byte substring that also occurs in an earlier document.

Most text is unique and does not need suffix sorting, so a lossless prefilter runs first. Each window has an
*anchor* (a minimizer: the minimum hash of its n-grams), and a window whose anchor occurs in no other text cannot
be a duplicate. The candidate passages are split at a subset of their anchors (content-defined chunking), so that
near-duplicates yield identical passages, which are then deduplicated. Many of those matched only their own copies,
so they are filtered again, against each other and with longer anchors. The remainder is suffix-sorted. Adjacent
suffixes with a common prefix form a run, and only the earliest document in each run retains the substring.
"""

from collections.abc import Callable, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    array_join,
    array_prepend,
    btrim,
    coalesce,
    col,
    collect_set,
    explode,
    get,
    inline,
    lit,
    make_valid_utf8,
    octet_length,
    sequence,
    size,
    sort_array,
    struct,
    substring,
    transform,
    when,
    xxhash64,
    zip_with,
)

from swipewatch.llm.arrays import (
    GOLDEN_GAMMA,
    to_binary_array,
    to_list_array,
    mix64,
    concat_ranges,
    run_start_mask,
    start_offsets,
)
from swipewatch.llm.blocks import BlockStore, Frames, rank_records, unpack
from swipewatch.llm.rows import (
    DOCUMENT_KEY,
    aside,
    document_key,
    let,
    restore_columns,
    stash_columns,
)
from swipewatch.llm.suffix_array import rank_suffixes
from swipewatch.llm.workspace import Workspace
from swipewatch.session import register_pickle_by_value

register_pickle_by_value(__name__)

# Anchor hashes have enough spare bits that at most about one in a thousand collides.
# A collision only lets a little more text through the prefilter.
_SPARE_ANCHOR_BITS, _MAX_ANCHOR_BITS = 10, 56
# Longer texts are split into overlapping pieces before filtering to avoid skewed block sizes.
_PIECE_BYTES = 1 << 18
_CACHED_WINDOWS = 1 << 15
_SPANS_TYPE = "array<struct<start: long, end: long>>"
# Every block writes to every bucket, so bucket size scales with the input, up to a cap, to limit the message count.
_TEXT_BYTES_PER_RECORD = 2048
_MAX_BUCKET_GROWTH = 4


class _AnchorConfig(NamedTuple):
    """Settings for one prefilter pass: anchor length as a percentage of the window, and an optional 1-in-N split rate."""

    percent: int
    cut_one_in: int | None = None


_ANCHOR_CONFIGS = _AnchorConfig(65, 16), _AnchorConfig(90)


def _sliding_reduce(
    values: np.ndarray,
    width: int,
    combine: Callable[[np.ndarray, np.ndarray, int], np.ndarray],
) -> np.ndarray:
    """Reduce each sliding window of ``width`` values, doubling the covered width in each pass."""
    covered = 1
    while covered < width:
        step = min(covered, width - covered)
        values = combine(values[:-step], values[step:], covered)
        covered = covered + step
    return values


def _window_min_hashes(data: np.ndarray, window: int, gram: int) -> np.ndarray:
    hashes = _sliding_reduce(
        data * GOLDEN_GAMMA,
        gram,
        lambda left, right, covered: left * pow(int(GOLDEN_GAMMA), covered, 2**64)
        + right,
    )
    return _sliding_reduce(
        hashes, window - gram + 1, lambda left, right, _: np.minimum(left, right)
    )


def _anchored_runs(
    lengths: np.ndarray, data: np.ndarray, window: int, gram: int, bits: int
) -> tuple[np.ndarray, ...]:
    """Return the text index, start, end and anchor of each run of windows that share a text and an anchor."""
    num_windows = len(data) - window + 1
    chunks = (
        data[start : start + _CACHED_WINDOWS + window - 1]
        for start in range(0, num_windows, _CACHED_WINDOWS)
    )
    min_hashes = np.concatenate(
        [_window_min_hashes(chunk, window, gram) for chunk in chunks]
    )
    text_starts = start_offsets(lengths)
    window_limits = text_starts + lengths - window + 1
    is_boundary = np.append(run_start_mask(min_hashes), True)
    is_boundary[text_starts] = is_boundary[window_limits] = True
    boundaries = np.flatnonzero(is_boundary)
    first_runs = np.searchsorted(boundaries, text_starts)
    run_counts = np.searchsorted(boundaries, window_limits) - first_runs
    runs = concat_ranges(first_runs, run_counts)
    anchors = (mix64(min_hashes[boundaries[runs]]) >> 64 - bits).view(np.int64)
    return (
        np.repeat(np.arange(len(lengths)), run_counts),
        boundaries[runs],
        boundaries[runs + 1],
        anchors,
    )


def _marked_runs(
    is_marked: np.ndarray, group_ids: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the first and last index of each maximal run of marked items within a group."""
    is_boundary = np.append(run_start_mask(is_marked) | run_start_mask(group_ids), True)
    return np.flatnonzero(is_marked & is_boundary[:-1]), np.flatnonzero(
        is_marked & is_boundary[1:]
    )


def _min_by_key(
    keys: np.ndarray, values: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the sorted distinct keys, the minimum value per key, and each item's index into those keys."""
    inverse, unique_indices = rank_records([keys])
    min_values = values[unique_indices]
    np.minimum.at(min_values, inverse, values)
    return keys[unique_indices], min_values, inverse


def _find_candidate_passages(
    pieces: BlockStore, window: int, config: _AnchorConfig
) -> DataFrame:
    """Return ``doc_order, doc_hash, start, passage`` for each run of windows whose anchors also occur elsewhere."""
    gram = max(window * config.percent // 100, 1)
    cut_one_in = config.cut_one_in
    expected_anchors = 2 * pieces.size // (window - gram + 2)
    bits = min(expected_anchors.bit_length() + _SPARE_ANCHOR_BITS, _MAX_ANCHOR_BITS)
    scaled_bucket_records = min(
        pieces.size // _TEXT_BYTES_PER_RECORD,
        _MAX_BUCKET_GROWTH * pieces.bucket_records,
    )
    bucket_width = (
        2**bits
        // (expected_anchors // max(pieces.bucket_records, scaled_bucket_records) + 1)
        + 1
    )

    def build_requests(frames: Frames) -> list:
        anchors = np.sort(_anchored_runs(*unpack(frames[1]), window, gram, bits)[-1])
        anchors = anchors[run_start_mask(anchors)]
        return [(anchors // bucket_width, [anchors])]

    def flag_cross_block_anchors(records: dict) -> dict:
        inverse, _ = rank_records(records[0])
        return {0: (np.bincount(inverse) > 1)[inverse].view(np.uint8)}

    def build_passages(
        _: int, frames: Frames, get_replies: Callable[[int], np.ndarray]
    ) -> pa.Table:
        (doc_orders, doc_hashes, offsets), (lengths, data) = map(unpack, frames)
        text_ids, starts, ends, anchors = _anchored_runs(
            lengths, data, window, gram, bits
        )
        _, min_orders, inverse = _min_by_key(anchors, doc_orders[text_ids])
        is_shared = get_replies(0) > 0
        is_shared[inverse[doc_orders[text_ids] != min_orders[inverse]]] = True
        segment_ids = (
            text_ids + np.cumsum(anchors % cut_one_in == 0) if cut_one_in else text_ids
        )
        first, last = _marked_runs(is_shared[inverse], segment_ids)
        text_ids, starts, sizes = (
            text_ids[first],
            starts[first],
            ends[last] - starts[first] + window - 1,
        )
        return pa.table(
            {
                "doc_order": doc_orders[text_ids].astype(np.int64),
                "doc_hash": doc_hashes[text_ids].astype(np.int64),
                "start": starts - start_offsets(lengths)[text_ids] + offsets[text_ids],
                "passage": to_binary_array(data[concat_ranges(starts, sizes)], sizes),
            }
        )

    replies = pieces.consult(build_requests, flag_cross_block_anchors)
    return pieces.settle(
        replies,
        build_passages,
        "doc_order long, doc_hash long, start long, passage binary",
    )


def _find_repeated_spans(ranked_blocks: BlockStore, window: int) -> DataFrame:
    """Return ``doc_order, passage_hash, spans``: the spans to remove from each distinct passage in its earliest document."""
    bucket_width = ranked_blocks.bucket_records // 2 + 1

    def unpack_frames(frames: Frames) -> tuple[np.ndarray, ...]:
        (doc_orders, passage_hashes, lengths), (ranks,) = map(unpack, frames)
        window_counts = lengths.astype(np.int64) - window + 1
        return (
            doc_orders.astype(np.int64),
            passage_hashes.astype(np.int64),
            window_counts,
            ranks,
        )

    def build_requests(frames: Frames) -> list:
        doc_orders, _, window_counts, ranks = unpack_frames(frames)
        ranks, min_orders, _ = _min_by_key(ranks, np.repeat(doc_orders, window_counts))
        return [(ranks.astype(np.int64) // bucket_width, [ranks, min_orders])]

    def flag_later_occurrences(records: dict) -> dict:
        ranks, doc_orders = records[0]
        _, min_orders, inverse = _min_by_key(ranks, doc_orders)
        return {0: (min_orders[inverse] < doc_orders).view(np.uint8)}

    def build_spans(
        _: int, frames: Frames, get_replies: Callable[[int], np.ndarray]
    ) -> pa.Table:
        doc_orders, passage_hashes, window_counts, ranks = unpack_frames(frames)
        passage_ids = np.repeat(np.arange(len(window_counts)), window_counts)
        _, min_orders, inverse = _min_by_key(ranks, doc_orders[passage_ids])
        first, last = _marked_runs(
            (get_replies(0) > 0)[inverse]
            | (min_orders[inverse] < doc_orders[passage_ids]),
            passage_ids,
        )
        passage_starts = start_offsets(window_counts)[passage_ids[first]]
        spans = pa.StructArray.from_arrays(
            [first - passage_starts, last - passage_starts + window], ["start", "end"]
        )
        spans = to_list_array(
            spans, np.bincount(passage_ids[first], minlength=len(window_counts))
        )
        return pa.table(
            {"doc_order": doc_orders, "passage_hash": passage_hashes, "spans": spans}
        )

    replies = ranked_blocks.consult(build_requests, flag_later_occurrences)
    return ranked_blocks.settle(
        replies, build_spans, f"doc_order long, passage_hash long, spans {_SPANS_TYPE}"
    )


def _split_into_pieces(documents: DataFrame, window: int) -> DataFrame:
    """Split texts into ``piece, doc_order, doc_hash, offset`` rows so that every window starts in exactly one piece."""
    data = col("data")
    texts = documents.filter(
        col("doc_id").isNotNull() & (octet_length("text") >= window)
    )
    texts = texts.select(*document_key(), col("text").cast("binary").alias("data"))
    offsets = sequence(lit(0), F.length(data) - window, lit(_PIECE_BYTES))

    def build_piece(offset: Column) -> Column:
        return struct(
            substring(data, offset + 1, _PIECE_BYTES + window - 1).alias("piece"),
            offset.alias("offset"),
        )

    return texts.select(*DOCUMENT_KEY, inline(transform(offsets, build_piece))).select(
        "piece", *DOCUMENT_KEY, "offset"
    )


def _span(start: Column, end: Column) -> Column:
    return struct(start.cast("long").alias("start"), end.cast("long").alias("end"))


def _merge_spans(spans: Column) -> Column:
    """Merge adjacent or overlapping spans. The input must be sorted, with no span nested inside another."""
    opening_spans = F.filter(
        spans, lambda span, i: (i == 0) | (get(spans, i - 1)["end"] < span["start"])
    )
    closing_spans = F.filter(
        spans,
        lambda span, i: (i == size(spans) - 1)
        | (span["end"] < get(spans, i + 1)["start"]),
    )
    return zip_with(opening_spans["start"], closing_spans["end"], _span)


def _find_duplicate_spans(
    pieces: DataFrame,
    window: int,
    configs: Sequence[_AnchorConfig],
    workspace: Workspace,
) -> DataFrame:
    """Return ``doc_order, doc_hash, spans`` for texts with duplicate spans. Each pass's passages are the next one's input."""
    config, *remaining_configs = configs
    passages = _find_candidate_passages(BlockStore(pieces, workspace), window, config)
    passage_hash = xxhash64("passage").alias("passage_hash")
    length = F.length("passage").alias("length")
    distinct_passages = workspace.store(
        passages.groupBy("passage").agg(
            F.min("doc_order").alias("doc_order"), passage_hash
        )
    )
    occurrences = workspace.store(
        passages.select(*DOCUMENT_KEY, "start", passage_hash, length)
    )
    workspace.release(passages)
    if remaining_configs:
        # Adjacent passages overlap. Co-locate them, as the prefilter only recognizes same-document matches within a block.
        colocated = distinct_passages.repartition("doc_order").sortWithinPartitions(
            "doc_order"
        )
        repeated_spans = _find_duplicate_spans(
            colocated.withColumn("offset", lit(0)), window, remaining_configs, workspace
        )
    else:
        blocks = BlockStore(distinct_passages.select("*", length), workspace)
        rank_suffixes(blocks, window)
        repeated_spans = _find_repeated_spans(blocks, window)

    join_keys = ["doc_order", "passage_hash"]
    first_occurrences = distinct_passages.select(join_keys).join(
        repeated_spans.toDF(*join_keys, "spans"), join_keys, "left"
    )
    occurrences = occurrences.join(
        first_occurrences.withColumn(
            "spans", coalesce("spans", array().cast(_SPANS_TYPE))
        ),
        join_keys,
        "left",
    )
    # An unmatched passage duplicates one in an earlier document, so it is removed entirely.
    removals = occurrences.withColumn(
        "span", explode(coalesce("spans", array(_span(lit(0), col("length")))))
    )
    span = _span(col("start") + col("span.start"), col("start") + col("span.end"))
    return removals.groupBy(DOCUMENT_KEY).agg(
        let(sort_array(collect_set(span)), _merge_spans).alias("spans")
    )


def _removed_spans(documents: DataFrame, window: int) -> DataFrame:
    """Return ``doc_order, doc_hash, spans`` for the documents that have spans to remove."""
    with Workspace(documents.sparkSession) as workspace:
        return workspace.keep(
            _find_duplicate_spans(
                _split_into_pieces(documents, window),
                window,
                _ANCHOR_CONFIGS,
                workspace,
            )
        )


def remove_duplicate_substrings(documents: DataFrame, min_bytes: int = 50) -> DataFrame:
    """Remove every substring of at least ``min_bytes`` that also occurs in a document with a smaller ``doc_id``.

    Adds ``n_bytes``, ``n_removed``, ``removed_spans`` (the maximal removed ranges as ``start`` and ``end`` offsets
    in the UTF-8 text, end exclusive) and ``kept_bytes``. ``text`` is replaced by those bytes, minus any partial
    characters at span boundaries. Substrings are matched on the original input, never cross documents, and may overlap.

    Every row is returned. A null text is treated as empty and stays null. Rows with the same id are not deduplicated
    against each other, so duplicate rows get the same result; rows with a null id are excluded from matching.
    Texts may have any length, and an empty input produces an empty output.
    """
    if min_bytes < 1:
        raise ValueError("min_bytes must be positive")
    data = col("data")
    spans = col("removed_spans")
    spans_df = _removed_spans(documents, min_bytes).hint("shuffle_hash")
    df = stash_columns(documents, *document_key()).join(spans_df, DOCUMENT_KEY, "left")
    text_bytes = coalesce(aside("text"), lit("")).cast("binary")
    df = df.withColumns(
        {
            "data": text_bytes,
            "removed_spans": coalesce("spans", array().cast(_SPANS_TYPE)),
        }
    )

    def slice_bytes(start: Column, end: Column) -> Column:
        return substring(data, (start + 1).cast("int"), (end - start).cast("int")).cast(
            "string"
        )

    kept_segments = zip_with(
        array_prepend(spans["end"], 0),
        array_append(spans["start"], F.length(data)),
        slice_bytes,
    )
    valid_text = array_join(
        transform(
            kept_segments, lambda segment: btrim(make_valid_utf8(segment), lit("�"))
        ),
        "",
    )
    return restore_columns(
        df,
        text=when(size(spans) > 0, valid_text).otherwise(aside("text")),
        n_bytes=F.length(data).cast("long"),
        n_removed=aggregate(
            spans,
            lit(0).cast("long"),
            lambda total, span: total + span["end"] - span["start"],
        ),
        removed_spans=spans,
        kept_bytes=array_join(kept_segments, "").cast("binary"),
    )
