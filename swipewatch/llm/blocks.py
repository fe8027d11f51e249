"""Distributed grouping and sorting of per-position text records, which are too numerous for one Spark row each.

Text is stored in *blocks* of a few megabytes. A block is a row with an id and a list of *frames*, each a set of
compressed integer columns. A lookup over all positions takes two shuffles. In ``consult``, each block sends its
distinct records to key buckets, one row per bucket, and each bucket computes the responses. In ``settle``, the
responses are joined back to their block in request order, so positions are never shuffled. This also limits skew:
even a hot key covering a third of the corpus is sent only once per block. Blocks that ``advance`` through several
rounds stay in a bucketed table, so only their requests and responses are shuffled.
"""

from collections.abc import Callable, Iterable, Iterator, Mapping, Sequence

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import monotonically_increasing_id

from swipewatch.llm.arrays import bytes_of, run_start_mask, iter_slices
from swipewatch.llm.workspace import Workspace
from swipewatch.session import register_pickle_by_value

register_pickle_by_value(__name__)

Columns = Sequence[np.ndarray]
Frames = list[bytes]
# Maps a block's frames to one (bucket ids, records) pair per record kind, sorted by ascending bucket id.
RequestFn = Callable[[Frames], Iterable[tuple[np.ndarray, Columns]]]
# Maps a bucket's records to one integer response per record. Input and output are keyed by record kind.
ResponseFn = Callable[[Mapping[int, Columns]], Mapping[int, np.ndarray]]

BLOCK_BYTES_SETTING = "spark.swipewatch.blockBytes"
BLOCK_SCHEMA = "block long, frames array<binary>"
MAX_BUCKETS = 1 << 17
_MAX_SHARDS_SETTING = "spark.sql.sources.bucketing.maxBuckets"

# Frames are large and already compressed, so use small row groups and disable compression and dictionary encoding.
_LARGE_VALUE_WRITE_OPTIONS = {
    "compression": "none",
    "parquet.enable.dictionary": "false",
    "parquet.block.size": str(8 << 20),
    "parquet.page.size.row.check.min": "1",
}


def compress_columns(*columns: np.ndarray) -> bytes:
    """Compress integer columns into a frame with Zstandard.

    Mostly ascending columns are delta and zigzag encoded, and every column is split into byte planes.
    """
    header, planes = [len(columns)], []
    for column in columns:
        use_delta = column.itemsize > 1 and 16 * np.count_nonzero(
            column[1:] < column[:-1]
        ) < len(column)
        if use_delta:
            deltas = np.diff(column.astype(np.int64), prepend=0)
            column = deltas << 1 ^ deltas >> 63
        column = np.ascontiguousarray(column).view(f"<u{column.itemsize}")
        width = np.min_scalar_type(column.max(initial=0)).itemsize
        header += [len(column), width, use_delta]
        planes += [
            column.view(np.uint8)[byte :: column.itemsize].copy()
            for byte in range(width)
        ]
    planes.insert(0, np.array(header, np.int64))
    compressor = zstandard.ZstdCompressor(level=1).compressobj(
        sum(plane.nbytes for plane in planes)
    )
    parts = [
        compressor.compress(plane) + compressor.flush(zstandard.COMPRESSOBJ_FLUSH_BLOCK)
        for plane in planes
    ]
    return b"".join([*parts, compressor.flush()])


def unpack(frame: bytes) -> list[np.ndarray]:
    """Decompress a frame from ``compress_columns``. Each column is ``int64`` or a narrower unsigned type."""
    data = np.frombuffer(zstandard.decompress(frame), np.uint8)
    offset = 8 + 24 * int(data[:8].view(np.int64)[0])
    columns = []
    for count, width, use_delta in (
        data[8:offset].view(np.int64).reshape(-1, 3).tolist()
    ):
        column = np.empty(count, "<i8" if width == 8 else f"<u{width}")
        for byte in range(width):
            column.view(np.uint8)[byte::width] = data[offset : offset + count]
            offset += count
        if use_delta:
            column = np.cumsum(
                (column.astype(np.uint64) >> 1).view(np.int64)
                ^ -(column & 1).astype(np.int64)
            )
        columns.append(column)
    return columns


def _rank_keys(keys: np.ndarray, key_bits: int) -> tuple[np.ndarray, np.ndarray]:
    index_bits = len(keys).bit_length()
    if key_bits + index_bits < 64:
        indexed_keys = keys << index_bits | np.arange(len(keys))
        indexed_keys.sort()
        order = indexed_keys & (1 << index_bits) - 1
        sorted_keys = indexed_keys >> index_bits
    else:
        order = keys.argsort()
        sorted_keys = keys[order]
    is_run_start = run_start_mask(sorted_keys)
    ranks = np.empty(len(keys), np.int32)
    ranks[order] = is_run_start.cumsum(dtype=np.int32) - 1
    return ranks, order[is_run_start]


def rank_records(columns: Columns) -> tuple[np.ndarray, np.ndarray]:
    """Rank records of non-negative integers by sorting. Return their dense ranks and one record index per rank."""
    keys = np.zeros(len(columns[0]), np.int64)
    used_bits = 0
    for column in columns:
        column_bits = int(column.max(initial=0)).bit_length()
        if used_bits + column_bits > 63:
            ranks, unique_indices = _rank_keys(keys, used_bits)
            keys = ranks.astype(np.int64)
            used_bits = len(unique_indices).bit_length()
        if used_bits + column_bits > 63:
            column, column_bits = (
                _rank_keys(column, column_bits)[0],
                len(column).bit_length(),
            )
        keys <<= column_bits
        keys |= column
        used_bits += column_bits
    return _rank_keys(keys, used_bits)


def _coalesce_batches(
    batches: Iterator[pa.RecordBatch], block_bytes: int
) -> Iterator[pa.RecordBatch]:
    buffer, buffered_bytes = [], 0
    for batch in batches:
        start = 0
        for strings in iter_slices(batch.column(0), block_bytes // 4):
            buffer.append(batch.slice(start, len(strings)))
            start = start + len(strings)
            buffered_bytes = buffered_bytes + strings.nbytes
            if buffered_bytes >= block_bytes:
                yield pa.concat_batches(buffer)
                buffer, buffered_bytes = [], 0
    if buffer:
        yield pa.concat_batches(buffer)


class BlockStore:
    """A materialized table of blocks that is replaced on each iteration."""

    def __init__(self, strings_df: DataFrame, workspace: Workspace):
        """Pack rows of a binary string and its integer labels into blocks.

        The first frame holds the labels, and the second holds the string lengths and bytes.
        """
        block_bytes = int(
            strings_df.sparkSession.conf.get(BLOCK_BYTES_SETTING, str(2 << 20))
        )

        def build_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in _coalesce_batches(batches, block_bytes):
                data, lengths = bytes_of(batch.column(0))
                frames = [
                    compress_columns(
                        *(label.to_numpy() for label in batch.columns[1:])
                    ),
                    compress_columns(lengths, data),
                ]
                yield pa.record_batch({"size": [len(data)], "frames": [frames]})

        blocks_df = strings_df.mapInArrow(
            build_blocks, "size long, frames array<binary>"
        )
        self._work = workspace
        self._shards: int | None = None
        self.table = workspace.store(
            blocks_df.withColumn("block", monotonically_increasing_id()),
            **_LARGE_VALUE_WRITE_OPTIONS,
        )
        self.size = self.table.agg(F.sum("size")).first()[0] or 0
        self.bucket_records = max(block_bytes // 2, self.size // MAX_BUCKETS + 1)

    def consult(self, request_fn: RequestFn, response_fn: ResponseFn) -> DataFrame:
        """Shuffle each block's requests to their buckets and materialize the responses.

        One row per ``bucket`` also holds that bucket's maximum response in ``highest``.
        """

        def build_requests(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                for block_id, frames in zip(
                    batch["block"].to_pylist(), batch["frames"], strict=True
                ):
                    requests = []
                    for kind, (buckets, columns) in enumerate(
                        request_fn(frames.as_py())
                    ):
                        boundaries = np.append(
                            np.flatnonzero(run_start_mask(buckets)), len(buckets)
                        )
                        for start, end in zip(
                            boundaries[:-1], boundaries[1:], strict=True
                        ):
                            data = compress_columns(
                                *(column[start:end] for column in columns)
                            )
                            requests.append(
                                {
                                    "bucket": int(buckets[start]),
                                    "block": block_id,
                                    "kind": kind,
                                    "data": data,
                                }
                            )
                    if requests:
                        yield pa.RecordBatch.from_pylist(requests)

        def build_responses(requests: pa.Table) -> pa.Table:
            requests = requests.sort_by("kind")
            parts_by_kind = {}
            for kind, data in zip(
                requests["kind"].to_pylist(), requests["data"], strict=True
            ):
                parts_by_kind.setdefault(kind, []).append(unpack(data.as_py()))
            splits = {
                kind: np.cumsum([len(part[0]) for part in parts])[:-1]
                for kind, parts in parts_by_kind.items()
            }
            responses = response_fn(
                {
                    kind: list(
                        map(np.concatenate, zip(*parts_by_kind.pop(kind), strict=True))
                    )
                    for kind in splits
                }
            )
            data = [
                compress_columns(part)
                for kind in splits
                for part in np.split(responses[kind], splits[kind])
            ]
            highest = [
                max(int(values.max()) for values in responses.values()),
                *[None] * (len(data) - 1),
            ]
            return (
                requests.drop_columns("data")
                .append_column("data", [data])
                .append_column("highest", [highest])
            )

        schema = "bucket long, block long, kind long, data binary"
        requests_df = self.table.select("block", "frames").mapInArrow(
            build_requests, schema
        )
        responses_df = requests_df.groupBy("bucket").applyInArrow(
            build_responses, f"{schema}, highest long"
        )
        return self._work.store(responses_df, **_LARGE_VALUE_WRITE_OPTIONS)

    def settle(
        self,
        responses_df: DataFrame,
        merge_fn: Callable[[int, Frames, Callable[[int], np.ndarray]], pa.Table],
        schema: str,
        offsets: np.ndarray | None = None,
        num_shards: int | None = None,
        **parquet_options: str,
    ) -> DataFrame:
        """Materialize ``merge_fn(block_id, frames, get_responses)`` per block, then release the blocks and responses.

        ``get_responses(kind)`` returns the block's responses for one record kind. ``offsets`` holds a per-bucket
        value to add to the responses. If ``num_shards`` is set, the results must have a ``block`` column and are
        written to that block's shard.
        """

        def merge_block(block: pa.Table, responses: pa.Table) -> pa.Table:
            def get_responses(kind: int) -> np.ndarray:
                parts = [
                    unpack(row["data"])[0].astype(np.int64)
                    + (0 if offsets is None else offsets[row["bucket"]])
                    for row in responses.sort_by("bucket").to_pylist()
                    if row["kind"] == kind
                ]
                return np.concatenate([np.empty(0, np.int64), *parts])

            return merge_fn(
                block["block"][0].as_py(), block["frames"][0].as_py(), get_responses
            )

        merged_df = (
            self.table.groupBy("block")
            .cogroup(responses_df.groupBy("block"))
            .applyInArrow(merge_block, schema)
        )
        if num_shards:
            stored_df = self._work.store_in_shards(
                merged_df, num_shards, "block", **parquet_options
            )
        else:
            stored_df = self._work.store(merged_df, **parquet_options)
        self._work.release(self.table, responses_df)
        return stored_df

    def advance(
        self,
        responses_df: DataFrame,
        update_fn: Callable[[Frames, Callable[[int], np.ndarray]], Frames],
        offsets: np.ndarray,
    ) -> None:
        """Replace each block's frames with ``update_fn(frames, get_responses)``."""

        def update_block(
            block_id: int, frames: Frames, get_responses: Callable[[int], np.ndarray]
        ) -> pa.Table:
            return pa.table(
                {"block": [block_id], "frames": [update_fn(frames, get_responses)]}
            )

        if self._shards is None:
            self._deal()
        self.table = self.settle(
            responses_df,
            update_block,
            BLOCK_SCHEMA,
            offsets,
            self._shards,
            **_LARGE_VALUE_WRITE_OPTIONS,
        )

    def _deal(self) -> None:
        """Repartition into about one shard per block. Blocks are shuffled only once, before frames accumulate."""
        unsharded_df = self.table
        max_shards = int(unsharded_df.sparkSession.conf.get(_MAX_SHARDS_SETTING))
        self._shards = min(max(unsharded_df.count(), 1), max_shards)
        sharded_df = unsharded_df.repartition(self._shards, "block")
        self.table = self._work.store_in_shards(
            sharded_df, self._shards, "block", **_LARGE_VALUE_WRITE_OPTIONS
        )
        self._work.release(unsharded_df)
