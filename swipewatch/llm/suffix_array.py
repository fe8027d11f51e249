"""Distributed suffix sorting by a difference cover modulo 3 (DC3; Kärkkäinen, Sanders and Burkhardt, 2006).

1. Sort the triples at the sampled positions (1 or 2 modulo 3) and name each by its rank.
2. Recurse on the strings of names, which ranks the sampled suffixes.
3. Merge in the remaining suffixes. Any two suffixes reach sampled positions after the same shift of 0, 1 or 2
   symbols, so they can be compared using a few symbols and one rank.

Suffixes are sorted by their first ``depth`` symbols only, which is enough to find repeats of that length.
The depth shrinks to a third at each level, so 50 bytes take three levels regardless of how repetitive the text is.
Every sort is a cluster-wide sample sort, and comparisons are exact rather than hash-based.
"""

from abc import ABC, abstractmethod
from collections.abc import Callable, Iterator, Mapping

import numpy as np
import pyarrow as pa

from swipewatch.llm.arrays import concat_ranges, start_offsets
from swipewatch.llm.blocks import (
    BlockStore,
    Columns,
    Frames,
    compress_columns,
    rank_records,
    unpack,
)
from swipewatch.session import register_pickle_by_value

register_pickle_by_value(__name__)

_DIFFERENCE_COVER = (1, 2)
_SAMPLES_PER_BUCKET = 16
_SYMBOL, _RANK = 0, 1

# A record field as (array index, offset): the symbol or rank at that offset from the record's position.
Field = tuple[int, int]


def window_starts(
    lengths: np.ndarray, width: int, first: int = 0, step: int = 1
) -> tuple[np.ndarray, np.ndarray]:
    """Return every ``step``-th position in concatenated strings where ``width`` symbols fit, and the count per string."""
    lengths = lengths.astype(np.int64)
    counts = np.maximum((lengths - first - width) // step + 1, 0)
    return concat_ranges(start_offsets(lengths) + first, counts, step), counts


def _sampled_starts(lengths: np.ndarray, width: int) -> tuple[np.ndarray, np.ndarray]:
    positions, counts = zip(
        *(window_starts(lengths, width, residue, 3) for residue in _DIFFERENCE_COVER),
        strict=True
    )
    return np.concatenate(positions), np.concatenate(counts)


class _SortStep(ABC):
    """Base class for a distributed sort: defines the positions to sort, their sort keys, and how ranks are stored."""

    kinds = (0,)

    @abstractmethod
    def key(self, kind: int, other_kind: int) -> list[Field]:
        """Return the sort key fields for comparing a record of ``kind`` with one of ``other_kind``."""

    @abstractmethod
    def read(self, frames: Frames) -> tuple[Columns, list[np.ndarray]]:
        """Return the arrays that fields index into, and the positions of each kind."""

    @abstractmethod
    def write(self, frames: Frames, ranks: list[np.ndarray]) -> Frames:
        """Return the frames updated with the ranks of each kind's positions."""

    def fields(self, kind: int) -> list[Field]:
        """Return all fields that a record of this kind needs for comparisons."""
        return sorted(
            {field for other_kind in self.kinds for field in self.key(kind, other_kind)}
        )

    def key_columns(self, records: Columns, kind: int, other_kind: int) -> Columns:
        """Select the sort key columns for comparing records of ``kind`` with those of ``other_kind``."""
        return [
            records[self.fields(kind).index(field)]
            for field in self.key(kind, other_kind)
        ]


class _DirectSortStep(_SortStep):
    """Base case of the recursion: replace the strings with the ranks of their short windows."""

    def __init__(self, depth: int):
        self.depth = depth

    def key(self, kind, other_kind):
        return [(_SYMBOL, offset) for offset in range(self.depth)]

    def read(self, frames):
        lengths, symbols = unpack(frames[-1])
        return [symbols], [window_starts(lengths, self.depth)[0]]

    def write(self, frames, ranks):
        return [*frames[:-1], compress_columns(*ranks)]


class _NameTriplesStep(_SortStep):
    """Push a frame with the next level's strings: the names of each string's triples, for both sampled residues."""

    def key(self, kind, other_kind):
        return [(_SYMBOL, offset) for offset in range(3)]

    def read(self, frames):
        lengths, symbols = unpack(frames[-1])
        return [symbols], [_sampled_starts(lengths, 3)[0]]

    def write(self, frames, ranks):
        lengths, _ = unpack(frames[-1])
        return [*frames, compress_columns(_sampled_starts(lengths, 3)[1], *ranks)]


class _MergeStep(_SortStep):
    """Replace the strings and their sampled suffix ranks with the ranks of all suffixes. Kinds are residues modulo 3."""

    kinds = (0, 1, 2)

    def __init__(self, depth: int, ranked_depth: int):
        self.depth = depth
        self.ranked_depth = ranked_depth

    def key(self, kind, other_kind):
        shift = next(
            shift
            for shift in range(3)
            if (kind + shift) % 3 in _DIFFERENCE_COVER
            and (other_kind + shift) % 3 in _DIFFERENCE_COVER
        )
        leading = range(shift)
        trailing = range(shift + self.ranked_depth, self.depth)
        return [
            *((_SYMBOL, offset) for offset in leading),
            (_RANK, shift),
            *((_SYMBOL, offset) for offset in trailing),
        ]

    def read(self, frames):
        (lengths, symbols), (sampled_ranks,) = map(unpack, frames[-2:])
        ranks = np.zeros(len(symbols), sampled_ranks.dtype)
        ranks[_sampled_starts(lengths, self.ranked_depth)[0]] = sampled_ranks
        return [symbols, ranks], [
            window_starts(lengths, self.depth, kind, 3)[0] for kind in self.kinds
        ]

    def write(self, frames, ranks):
        _, counts = window_starts(unpack(frames[-2])[0], self.depth)
        merged = np.empty(counts.sum(), np.int64)
        for kind in self.kinds:
            merged[window_starts(counts, 1, kind, 3)[0]] = ranks[kind]
        return [*frames[:-2], compress_columns(merged)]


def _gather(arrays: Columns, positions: np.ndarray, fields: list[Field]) -> Columns:
    return [
        arrays[array_index][offset:].take(positions) for array_index, offset in fields
    ]


def _count_below(sorted_records: Columns, probes: Columns) -> np.ndarray:
    """Count the sorted records that are less than each probe, using a vectorized binary search."""
    size = len(sorted_records[0])
    counts = np.zeros(len(probes[0]), np.int64)
    for level in reversed(range(size.bit_length())):
        candidates = counts + (1 << level)
        is_less = np.zeros(len(counts), bool)
        for column, probe in zip(
            reversed(sorted_records), reversed(probes), strict=True
        ):
            value = column.take(candidates - 1, mode="clip")
            is_less = (value < probe) | (value == probe) & is_less
        counts = np.where(is_less & (candidates <= size), candidates, counts)
    return counts


def _choose_splitters(blocks: BlockStore, step: _SortStep) -> Columns:
    """Return sorted records of the first kind that range-partition all records into a bounded number of even buckets."""
    sample_interval = max(
        blocks.bucket_records // (_SAMPLES_PER_BUCKET * len(step.kinds)), 1
    )

    def sample_records(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for block_id, frames in zip(
                batch["block"].to_pylist(), batch["frames"], strict=True
            ):
                arrays, (positions, *_) = step.read(frames.as_py())
                rng = np.random.default_rng(block_id)
                sampled_positions = rng.choice(
                    positions, rng.binomial(len(positions), 1 / sample_interval)
                )
                if len(sampled_positions):
                    yield pa.record_batch(
                        {
                            "data": [
                                compress_columns(
                                    *_gather(arrays, sampled_positions, step.fields(0))
                                )
                            ]
                        }
                    )

    empty_columns = [np.empty(0, np.int64)] * len(step.fields(0))
    samples = [
        unpack(row.data)
        for row in blocks.table.mapInArrow(sample_records, "data binary").collect()
    ]
    records = list(map(np.concatenate, zip(empty_columns, *samples, strict=True)))
    _, sorted_indices = rank_records(step.key_columns(records, 0, 0))
    return [
        column[sorted_indices[_SAMPLES_PER_BUCKET::_SAMPLES_PER_BUCKET]]
        for column in records
    ]


def _rank_bucket(
    step: _SortStep, records: Mapping[int, Columns]
) -> dict[int, np.ndarray]:
    """Compute dense ranks within a bucket. A record's sort position is the count of smaller records across all kinds."""
    kinds = list(records)
    if len(kinds) == 1:
        return {
            kind: rank_records(step.key_columns(records[kind], kind, kind))[0]
            for kind in kinds
        }
    counts_below = {}
    for left, right in (
        (left, right) for left in kinds for right in kinds if left < right
    ):
        pair_keys = step.key_columns(records[left], left, right), step.key_columns(
            records[right], right, left
        )
        joint_ranks, unique_indices = rank_records(
            list(map(np.concatenate, zip(*pair_keys, strict=True)))
        )
        ranks = dict(
            zip(
                (left, right),
                np.split(joint_ranks, [len(records[left][0])]),
                strict=True,
            )
        )
        for counted_kind in ranks:
            num_smaller = start_offsets(
                np.bincount(ranks[counted_kind], minlength=len(unique_indices))
            ).astype(np.int32)
            counts_below |= {
                (kind, counted_kind): num_smaller[ranks[kind]]
                for kind in ranks
                if (kind, counted_kind) not in counts_below
            }
    sort_positions = {
        kind: sum(counts_below[kind, counted_kind] for counted_kind in kinds)
        for kind in kinds
    }
    # Records with equal prefixes share a sort position, so each occupied position is one distinct prefix.
    is_occupied = np.zeros(sum(map(len, sort_positions.values())), bool)
    is_occupied[np.concatenate(list(sort_positions.values()))] = True
    dense_ranks = is_occupied.cumsum(dtype=np.int32) - 1
    return {kind: dense_ranks[sort_positions[kind]] for kind in kinds}


def _run_sample_sort(blocks: BlockStore, step: _SortStep) -> None:
    """Rank records within each bucket, then make the ranks global by adding the preceding buckets' distinct counts."""
    splitters = _choose_splitters(blocks, step)

    def build_requests(frames: Frames) -> Iterator[tuple[np.ndarray, Columns]]:
        arrays, positions = step.read(frames)
        for kind in step.kinds:
            _, unique_indices = rank_records(
                _gather(arrays, positions[kind], step.key(kind, kind))
            )
            records = _gather(
                arrays, positions[kind][unique_indices], step.fields(kind)
            )
            boundaries = _count_below(
                step.key_columns(records, kind, 0), step.key_columns(splitters, 0, kind)
            )
            yield np.repeat(
                np.arange(len(boundaries) + 1),
                np.diff(boundaries, prepend=0, append=len(unique_indices)),
            ), records

    def apply_ranks(frames: Frames, get_replies: Callable[[int], np.ndarray]) -> Frames:
        arrays, positions = step.read(frames)
        request_indices = (
            rank_records(_gather(arrays, positions[kind], step.key(kind, kind)))[0]
            for kind in step.kinds
        )
        return step.write(
            frames,
            [
                get_replies(kind)[indices]
                for kind, indices in enumerate(request_indices)
            ],
        )

    replies = blocks.consult(
        build_requests, lambda records: _rank_bucket(step, records)
    )
    distinct_counts = np.zeros(len(splitters[0]) + 1, np.int64)
    for bucket, max_rank in replies.select("bucket", "highest").dropna().collect():
        distinct_counts[bucket] = max_rank + 1
    blocks.advance(replies, apply_ranks, start_offsets(distinct_counts))


def rank_suffixes(blocks: BlockStore, depth: int) -> None:
    """Replace the strings in each block's top frame with their suffix ranks (the inverse suffix array).

    Each of the ``window_starts`` of ``depth`` symbols gets a rank. Ranks are zero-based and dense across all
    blocks, follow suffix order, and are equal if and only if the first ``depth`` symbols are equal.
    """
    name_depth = (depth - max(_DIFFERENCE_COVER)) // 3
    if name_depth < 1:
        _run_sample_sort(blocks, _DirectSortStep(depth))
        return
    _run_sample_sort(blocks, _NameTriplesStep())
    rank_suffixes(blocks, name_depth)
    _run_sample_sort(blocks, _MergeStep(depth, 3 * name_depth))
