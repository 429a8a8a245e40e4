"""NumPy and Arrow helpers for code that runs on executors.

Variable-length sequences (*segments*) are stored as one flat array plus *offsets*: segment ``i`` spans
``offsets[i]`` to ``offsets[i + 1]``.
"""

from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql.functions import arrow_udf

_GOLDEN_RATIO = np.uint64(0x9E3779B97F4A7C15)


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Convert segment lengths to offsets."""
    return np.concatenate(([0], np.cumsum(lengths, dtype=np.int64)))


def segment_ids(lengths: np.ndarray) -> np.ndarray:
    """Return the segment index of each element in the flat array."""
    return np.repeat(np.arange(len(lengths)), lengths)


def segment_ids_at(offsets: np.ndarray, positions: np.ndarray) -> np.ndarray:
    """Return the segment index of each given position in the flat array."""
    return np.searchsorted(offsets, positions, side="right") - 1


def concat_ranges(starts: np.ndarray | int, lengths: np.ndarray) -> np.ndarray:
    """Concatenate ``range(start, start + length)`` for each start and length."""
    offsets = lengths_to_offsets(lengths)
    return np.repeat(starts - offsets[:-1], lengths) + np.arange(offsets[-1])


def run_start_mask(values: np.ndarray) -> np.ndarray:
    """Return a boolean mask marking the first element of each run of equal values."""
    mask = np.ones(len(values), dtype=bool)
    np.not_equal(values[1:], values[:-1], out=mask[1:])
    return mask


def sorted_distinct(values: np.ndarray) -> np.ndarray:
    """Return the sorted distinct values. At high cardinality, sorting is faster than hash-based ``np.unique``."""
    sorted_values = np.sort(values)
    return sorted_values[run_start_mask(sorted_values)]


def chain_hashes(first: np.ndarray, second: np.ndarray | np.uint64) -> np.ndarray:
    """Combine the hashes of two consecutive sequences into one order-dependent 64-bit hash."""
    mixed = first * _GOLDEN_RATIO
    mixed ^= mixed >> np.uint64(29)
    mixed += second
    mixed *= _GOLDEN_RATIO
    return mixed


def get_bytes_and_offsets(
    values: pa.Array | pa.ChunkedArray,
) -> tuple[np.ndarray, np.ndarray]:
    """Return the bytes and offsets of a string or binary array, which must not contain nulls."""
    values = values.cast(pa.large_binary())
    if isinstance(values, pa.ChunkedArray):
        values = values.combine_chunks()
    if not len(values):
        return np.zeros(0, np.uint8), np.zeros(1, np.int64)
    _, offsets, data = values.buffers()
    offsets = np.frombuffer(offsets, np.int64, values.offset + len(values) + 1)[
        values.offset :
    ]
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def to_binary_array(values: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Build an Arrow binary array holding the raw bytes of each segment."""
    offsets_buffer = pa.array(offsets * values.itemsize, pa.int32()).buffers()[1]
    data_buffer = pa.py_buffer(np.ascontiguousarray(values))
    return pa.Array.from_buffers(
        pa.binary(), len(offsets) - 1, [None, offsets_buffer, data_buffer]
    )


def to_list_array(values: np.ndarray | pa.Array, lengths: np.ndarray) -> pa.Array:
    """Build an Arrow list array with one list per segment."""
    return pa.ListArray.from_arrays(
        pa.array(lengths_to_offsets(lengths), pa.int32()), values
    )


def iter_block_slices(sizes: np.ndarray, max_size: int) -> Iterator[slice]:
    """Yield row slices with a total size of at most ``max_size``; an oversized row gets its own slice."""
    offsets = lengths_to_offsets(sizes)
    start = 0
    while start < len(sizes):
        end = max(start + 1, int(segment_ids_at(offsets, offsets[start] + max_size)))
        yield slice(start, end)
        start = end


def iter_text_blocks(
    batches: Iterable[pa.RecordBatch], max_bytes: int
) -> Iterator[pa.RecordBatch]:
    """Yield the rows of a partition in blocks of about ``max_bytes`` of ``text``."""
    for batch in batches:
        for block_slice in iter_block_slices(
            pc.binary_length(batch["text"]).to_numpy(), max_bytes
        ):
            yield batch[block_slice]


def map_blocks(
    text: Column, func: Callable[[pa.Array], pa.Array], result_type: str, max_bytes: int
) -> Column:
    """Apply ``func`` to a string column in blocks of about ``max_bytes``. It must return one result per row."""

    def apply_in_blocks(texts: pa.Array) -> pa.Array:
        block_slices = iter_block_slices(pc.binary_length(texts).to_numpy(), max_bytes)
        return pa.concat_arrays(
            [func(texts[block_slice]) for block_slice in block_slices]
        )

    return arrow_udf(apply_in_blocks, result_type)(text)
