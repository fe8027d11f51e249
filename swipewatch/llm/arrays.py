"""NumPy and Arrow helpers for code that runs on executors."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from swipewatch.session import register_pickle_by_value

register_pickle_by_value(__name__)

# The increment and the two multipliers of the SplitMix64 generator.
GOLDEN_GAMMA = np.uint64(0x9E3779B97F4A7C15)
_MULTIPLIERS = np.uint64(0xBF58476D1CE4E5B9), np.uint64(0x94D049BB133111EB)


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finalizer to ``uint64`` values so that each output bit depends on every input bit."""
    values = (values ^ values >> 30) * _MULTIPLIERS[0]
    values ^= values >> 27
    values *= _MULTIPLIERS[1]
    return values ^ values >> 31


def start_offsets(lengths: np.ndarray) -> np.ndarray:
    """Return the start offset of each concatenated segment (the exclusive prefix sum of ``lengths``)."""
    return np.cumsum(lengths, dtype=np.int64) - lengths


def concat_ranges(
    starts: np.ndarray | int, counts: np.ndarray, step: int = 1
) -> np.ndarray:
    """Concatenate ranges, where range ``i`` has ``counts[i]`` values beginning at ``starts[i]``."""
    return np.repeat(starts - step * start_offsets(counts), counts) + np.arange(
        0, step * int(counts.sum()), step
    )


def run_start_mask(values: np.ndarray) -> np.ndarray:
    """Return a mask that is true at the start of each run of equal values."""
    is_run_start = np.ones(len(values), bool)
    np.not_equal(values[1:], values[:-1], out=is_run_start[1:])
    return is_run_start


def to_list_array(values: np.ndarray | pa.Array, counts: np.ndarray) -> pa.ListArray:
    """Split flat values into an Arrow list array with the given list lengths."""
    return pa.ListArray.from_arrays(
        np.append(0, np.cumsum(counts)).astype(np.int32), values
    )


def to_binary_array(values: np.ndarray, counts: np.ndarray) -> pa.Array:
    """Split flat values into an Arrow binary array, where element ``i`` holds the bytes of ``counts[i]`` values."""
    offsets = np.append(0, np.cumsum(counts) * values.itemsize).astype(np.int32)
    return pa.Array.from_buffers(
        pa.binary(), len(counts), [None, pa.py_buffer(offsets), pa.py_buffer(values)]
    )


def bytes_of(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated bytes of non-null strings and the byte length of each."""
    binary_array = texts.cast(pa.large_binary())
    _, offsets, data = binary_array.buffers()
    offsets = np.frombuffer(
        offsets, np.int64, len(binary_array) + 1, 8 * binary_array.offset
    )
    return np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]], np.diff(
        offsets
    )


def lowercase_code_points(
    texts: pa.Array, padding: str
) -> tuple[np.ndarray, np.ndarray]:
    """Lowercase non-null texts and pad both ends. Return the concatenated code points and the padded lengths."""
    joined = padding + (2 * padding).join(pc.utf8_lower(texts).to_pylist()) + padding
    lengths = pc.utf8_length(texts).to_numpy().astype(np.int64) + 2 * len(padding)
    return np.frombuffer(joined.encode("utf-32-le"), "<u4"), lengths


def iter_slices(
    texts: pa.Array, max_bytes: int, max_rows: int = 4096
) -> Iterator[pa.Array]:
    """Yield consecutive size-bounded slices, treating nulls as empty. A text over ``max_bytes`` gets its own slice."""
    texts = texts.fill_null("")
    byte_offsets = np.append(
        0, np.cumsum(pc.binary_length(texts).to_numpy(), dtype=np.int64)
    )
    start = 0
    while start < len(texts):
        rows_within_limit = (
            int(np.searchsorted(byte_offsets, byte_offsets[start] + max_bytes, "right"))
            - 1
            - start
        )
        num_rows = min(max(rows_within_limit, 1), max_rows)
        yield texts.slice(start, num_rows)
        start += num_rows
