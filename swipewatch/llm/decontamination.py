"""Benchmark decontamination: find exact and approximate matches of benchmark passages in documents.

By the q-gram lemma (Jokinen and Ukkonen, 1991), a passage of m characters and a text within k edits of it share
at least m + 1 - q (k + 1) q-grams, all within a band of k + 1 diagonals. Counting hits per band therefore filters
out nearly all text with no false negatives. The remaining candidate bands are verified by banded alignment.

To find partial quotes, m is the minimum quote length, and each band is verified at every offset of the passage.
"""

from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrow_udf,
    coalesce,
    col,
    collect_list,
    explode,
    isnotnull,
    lit,
    pmod,
    sort_array,
    struct,
    xxhash64,
)

from swipewatch.llm.arrays import (
    GOLDEN_GAMMA,
    lowercase_code_points,
    concat_ranges,
    iter_slices,
    start_offsets,
)
from swipewatch.llm.rows import (
    DOCUMENT_KEY,
    document_key,
    restore_columns,
    stash_columns,
)
from swipewatch.llm.workspace import Workspace
from swipewatch.operators import union_all
from swipewatch.session import register_pickle_by_value
from swipewatch.sources.tables import literal_table

register_pickle_by_value(__name__)

# Each passage uses the largest q for which the lemma still requires at least this many hits.
_GRAM_SIZES, _WANTED_HITS = (8, 6, 4, 2, 1), 8
_SLICE_BYTES = 1 << 20
_HITS_AT_ONCE = 1 << 18
_BAND_BATCH_SIZE = 1 << 12
_SPACE = ord(" ")
# Sentinel between concatenated texts. It is not a valid code point, so it never matches.
_SEPARATOR_CODE = 0x1100FF
_LEAK_SCHEMA = (
    "doc_order long, doc_hash long, item_id long, start long, end long, edits long"
)


def _normalise(
    texts: pa.Array, padding: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Lowercase the texts, pad them with separators and collapse whitespace.

    Return the concatenated code points, their positions before collapsing, and the padded length of each text.
    """
    codes, lengths = lowercase_code_points(texts, " " * padding)
    codes = np.maximum(codes, _SPACE)
    padding_starts = np.concatenate(
        [start_offsets(lengths), lengths.cumsum() - padding]
    )
    codes[concat_ranges(padding_starts, np.full(len(padding_starts), padding))] = (
        _SEPARATOR_CODE
    )
    is_space = codes == _SPACE
    positions = np.flatnonzero(~(is_space & np.append(False, is_space[:-1])))
    return codes[positions], positions, lengths


def _hash_qgrams(codes: np.ndarray, size: int, slot_bits: int) -> np.ndarray:
    """Hash the q-gram at each position. Collisions only add false positives, which the alignment rejects."""
    code_bytes = np.append((codes ^ codes >> 8).astype(np.uint8), np.zeros(7, np.uint8))
    hashes = np.ndarray(len(codes), "<u8", code_bytes, strides=(1,)) * (
        GOLDEN_GAMMA << np.uint64(64 - 8 * size)
    )
    hashes >>= 64 - slot_bits
    return hashes.view(np.int64)


@dataclass(frozen=True)
class MatchTolerance:
    """Thresholds for matching a whole passage of an item, or any substring of ``quote_chars`` characters.

    ``edit_share`` is the maximum number of edits as a fraction of the length. Items longer than ``passage_chars``
    are split into passages with 50% overlap, so every quote of half a passage is contained in one of them. Items
    shorter than ``min_chars`` are ignored because they would match by chance.
    """

    edit_share: float = 0.1
    passage_chars: int = 120
    min_chars: int = 16

    def __post_init__(self):
        if not (
            0 <= self.edit_share < 1 / 3 and 0 < self.min_chars <= self.passage_chars
        ):
            raise ValueError(
                "edit_share must be under a third, and min_chars from 1 to passage_chars"
            )

    @property
    def quote_chars(self) -> int:
        """The minimum length of a partial quote that counts as a leak."""
        return max(self.passage_chars // 2, self.min_chars)

    def passages(self, item: str) -> set[str]:
        """Normalise a benchmark item and split it into overlapping passages."""
        text = (
            _normalise(pa.array([item]), 0)[0].tobytes().decode("utf-32-le").strip(" ")
        )
        last_start = max(len(text) - self.passage_chars, 0)
        stride = max(self.passage_chars - self.quote_chars, 1)
        starts = (
            [*range(0, last_start, stride), last_start]
            if len(text) >= self.min_chars
            else []
        )
        return {text[start : start + self.passage_chars] for start in starts}


class _QGramIndex:
    """Inverted index from q-gram hash to passage and offset, for the passages that use the same q."""

    def __init__(
        self,
        size: int,
        patterns: np.ndarray,
        lengths: np.ndarray,
        passage_ids: np.ndarray,
    ):
        counts = lengths[passage_ids] - size + 1
        gram_passages = np.repeat(passage_ids, counts)
        offsets = concat_ranges(0, counts)
        self.size = size
        self.slot_bits = len(gram_passages).bit_length() + 3
        slots = _hash_qgrams(patterns.ravel(), size, self.slot_bits)[
            gram_passages * patterns.shape[1] + offsets
        ]
        self.counts = np.bincount(slots, minlength=1 << self.slot_bits).astype(np.int32)
        self.firsts, self.is_used = (
            start_offsets(self.counts).astype(np.int32),
            self.counts > 0,
        )
        # Adding a text position to an entry gives a packed (passage, diagonal), with a bias to keep it non-negative.
        self.entries = ((gram_passages << 32) + patterns.shape[1] - offsets)[
            slots.argsort()
        ]

    def hits(self, codes: np.ndarray, max_span: int) -> Iterator[np.ndarray]:
        """Yield sorted hits in bounded batches, overlapping so that any match up to ``max_span`` long fits in one."""
        slots = _hash_qgrams(codes, self.size, self.slot_bits)
        positions = np.flatnonzero(self.is_used.take(slots))
        slots = slots[positions]
        counts = self.counts.take(slots)
        hit_offsets, start = start_offsets(counts), 0
        while start < len(positions):
            next_start = np.searchsorted(
                hit_offsets, hit_offsets[start] + _HITS_AT_ONCE
            )
            batch = slice(
                start, np.searchsorted(positions, positions[next_start - 1] + max_span)
            )
            hits = self.entries.take(
                concat_ranges(self.firsts.take(slots[batch]), counts[batch])
            )
            hits += np.repeat(positions[batch], counts[batch])
            hits.sort()
            yield hits
            start = next_start


class PassageIndex:
    """Approximate search index over normalised passages, matched whole or by any substring of ``quote_chars``."""

    def __init__(
        self, passages: Sequence[str], edit_share: float, quote_chars: int | None = None
    ):
        self._patterns = np.array(passages).view(np.uint32).reshape(len(passages), -1)
        passage_lengths = np.fromiter(map(len, passages), np.int64)
        self._lengths = passage_lengths.clip(0, quote_chars)
        self._quote_counts = passage_lengths - self._lengths + 1
        self._quotes = sliding_window_view(self._patterns, self._lengths.max(), axis=1)
        self._budgets = (self._lengths * edit_share + 1e-9).astype(np.int64)
        self._slack = int(self._budgets.max())
        is_selective = [
            self._lengths + 1 - size * (self._budgets + 1) >= _WANTED_HITS
            for size in _GRAM_SIZES
        ]
        gram_sizes = np.select(is_selective, _GRAM_SIZES, 1)
        self._needed = self._lengths + 1 - gram_sizes * (self._budgets + 1)
        self._tables = [
            _QGramIndex(
                size,
                self._patterns,
                passage_lengths,
                np.flatnonzero(gram_sizes == size),
            )
            for size in np.unique(gram_sizes).tolist()
        ]

    def _bands(self, codes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the passage and lowest diagonal of each region with enough hits. Every hit starts a band."""
        width = self._patterns.shape[1]
        step = self._slack + 1
        min_hits = int(self._needed.min())
        regions = [np.empty(0, np.int64)]
        for index in self._tables:
            for hits in index.hits(codes, width + step):
                lookahead = hits[min_hits - 1 :]
                starts = np.flatnonzero(
                    lookahead - hits[: len(lookahead)] <= self._slack
                )
                passage_ids = hits[starts] >> 32
                ends = np.searchsorted(
                    hits, hits[starts] + self._budgets[passage_ids], "right"
                )
                candidates = hits[starts[ends - starts >= self._needed[passage_ids]]]
                regions.append(np.unique(candidates - (candidates & 2**32 - 1) % step))
        regions = np.unique(np.concatenate(regions))
        return regions >> 32, (regions & 2**32 - 1) - width - self._slack

    def _candidates(
        self, codes: np.ndarray
    ) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
        """Yield bounded batches of (passage, quote offset, lowest diagonal) for every quote of every band."""
        passage_ids, min_diags = self._bands(codes)
        batch_size = max(_BAND_BATCH_SIZE // int(self._quote_counts.max()), 1)
        for start in range(0, len(passage_ids), batch_size):
            batch = slice(start, start + batch_size)
            counts = self._quote_counts[passage_ids[batch]]
            offsets = concat_ranges(0, counts)
            yield np.repeat(passage_ids[batch], counts), offsets, np.repeat(
                min_diags[batch], counts
            ) + offsets

    def _align(
        self,
        codes: np.ndarray,
        passage_ids: np.ndarray,
        offsets: np.ndarray,
        min_diags: np.ndarray,
    ) -> np.ndarray:
        """Return (passage, start, end, edits) for the best alignment in each band, if it is within the edit budget.

        The dynamic programming runs row by row, vectorised across bands. Each cell encodes its edit count times the
        band width, plus the diagonal on which its alignment started.
        """
        width = 3 * self._slack + 1
        patterns = self._quotes[passage_ids, offsets].T
        lengths = self._lengths[passage_ids]
        text = codes.take(
            min_diags + np.arange(len(patterns) + width)[:, None], mode="clip"
        )
        diagonals = np.arange(width, dtype=np.int32)[:, None]
        costs = np.repeat(diagonals, len(passage_ids), axis=1)
        final_costs = costs.copy()
        insertion_costs = diagonals * width
        for row, characters in enumerate(patterns):
            next_costs = costs + (text[row : row + width] != characters) * np.int32(
                width
            )
            np.minimum(next_costs[:-1], costs[1:] + width, out=next_costs[:-1])
            costs = (
                np.minimum.accumulate(next_costs - insertion_costs) + insertion_costs
            )
            np.copyto(final_costs, costs, where=lengths == row + 1)
        edits, start_diags = np.divmod(final_costs.min(axis=0), width)
        alignments = np.column_stack(
            [
                passage_ids,
                min_diags + start_diags,
                min_diags + lengths + final_costs.argmin(axis=0),
                edits,
            ]
        )
        return alignments[edits <= self._budgets[passage_ids]]

    def search(self, texts: pa.Array) -> tuple[np.ndarray, ...]:
        """Return the text index, passage index, start, end and edit count of every match. Texts must be non-null."""
        padding = self._slack + 1
        codes, positions, lengths = _normalise(texts, padding)
        alignments = [self._align(codes, *batch) for batch in self._candidates(codes)]
        passage_ids, starts, ends, edits = np.concatenate(
            [np.empty((0, 4), np.int64), *alignments]
        ).T
        text_ids = np.searchsorted(
            lengths.cumsum(), positions[(starts + ends - 1) // 2], "right"
        )
        text_starts = start_offsets(lengths)[text_ids] + padding
        sizes = lengths[text_ids] - 2 * padding
        spans = (positions[starts] - text_starts).clip(0, sizes), (
            positions[ends - 1] + 1 - text_starts
        ).clip(0, sizes)
        return text_ids, passage_ids, *spans, edits


def _search(
    texts: DataFrame, passages: pa.Table, tolerance: MatchTolerance
) -> DataFrame:
    """Broadcast one block of passages and search all texts for them in a single pass."""
    if not passages.num_rows:
        return literal_table(texts.sparkSession, [], _LEAK_SCHEMA)
    broadcast_passages = texts.sparkSession.sparkContext.broadcast(passages)

    def search_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        patterns = broadcast_passages.value["passage"].to_pylist()
        # A whole passage can match even when none of its quotes does, if the edits are clustered.
        indexes = [
            PassageIndex(patterns, tolerance.edit_share, chars)
            for chars in (None, tolerance.quote_chars)
        ]
        item_ids = broadcast_passages.value["item_id"].combine_chunks()
        for batch in batches:
            row_offset = 0
            for chunk in iter_slices(batch["text"], _SLICE_BYTES):
                matches = (index.search(chunk) for index in indexes)
                text_ids, passage_ids, starts, ends, edits = map(
                    np.concatenate, zip(*matches, strict=True)
                )
                keys = {
                    name: batch[name].take(row_offset + text_ids)
                    for name in DOCUMENT_KEY
                }
                yield pa.record_batch(
                    {
                        **keys,
                        "item_id": item_ids.take(passage_ids),
                        "start": starts,
                        "end": ends,
                        "edits": edits,
                    }
                )
                row_offset += len(chunk)

    return texts.mapInArrow(search_partition, _LEAK_SCHEMA)


def _find_leaks(
    texts: DataFrame,
    benchmark: DataFrame,
    tolerance: MatchTolerance,
    block_passages: int,
) -> DataFrame:
    """Return ``DOCUMENT_KEY, leaks`` for the documents with at least one leak."""

    @arrow_udf("array<string>")
    def split_passages(items: pa.Array) -> pa.Array:
        return pa.array(
            [sorted(tolerance.passages(item or "")) for item in items.to_pylist()],
            pa.list_(pa.string()),
        )

    with Workspace(texts.sparkSession) as workspace:
        item_id = col("item_id").cast("long")
        passage = explode(split_passages("text")).alias("passage")
        passages = workspace.store(benchmark.select(item_id, passage).distinct())
        num_blocks = passages.count() // block_passages + 1
        block = pmod(xxhash64("item_id", "passage"), lit(num_blocks))
        matches = union_all(
            workspace.store(
                _search(texts, passages.filter(block == block_id).toArrow(), tolerance)
            )
            for block_id in range(num_blocks)
        )
        aggregates = (
            F.min("start").alias("start"),
            F.max("end").alias("end"),
            F.min("edits").alias("edits"),
        )
        by_item = matches.groupBy(*DOCUMENT_KEY, "item_id").agg(
            struct("item_id", *aggregates).alias("leak")
        )
        return workspace.keep(
            by_item.groupBy(DOCUMENT_KEY).agg(
                sort_array(collect_list("leak")).alias("leaks")
            )
        )


def with_leaks(
    documents: DataFrame,
    benchmark: DataFrame,
    tolerance: MatchTolerance = MatchTolerance(),
    block_passages: int = 10_000,
) -> DataFrame:
    """Add ``contaminated`` and ``leaks``, with one entry per benchmark ``item_id`` that the text copies or quotes.

    Each entry holds the ``start`` of the first match and the ``end`` of the last as zero-based character offsets,
    and the minimum ``edits`` over all matches. Matching is case-insensitive, and runs of spaces and control
    characters collapse to one space. The benchmark is processed in blocks of about ``block_passages`` passages to
    bound the broadcast size; each block requires a full scan of every text, with no truncation.

    Null or empty texts and items never match. Each row is evaluated on its own text, so duplicate rows and null
    ids do not affect the result. An empty benchmark produces no leaks, and empty input produces empty output.
    """
    leaks = _find_leaks(
        documents.select(*document_key(), "text"), benchmark, tolerance, block_passages
    )
    joined = stash_columns(documents, *document_key()).join(leaks, DOCUMENT_KEY, "left")
    empty_leaks = array().cast(leaks.schema["leaks"].dataType)
    return restore_columns(
        joined, contaminated=isnotnull("leaks"), leaks=coalesce("leaks", empty_leaks)
    )
