"""Helpers for processing Arrow batches on executors.

Strings and lists are stored as a flat array of values plus `offsets`: item i is `values[offsets[i]:offsets[i + 1]]`.
"""

from collections.abc import Callable, Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

_BATCH_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"
_BATCH_BYTES = 8 << 20


def batched_udf(
    func: Callable[[pa.Array], pa.Array], return_type: str, chunk_size: int
) -> Callable[[Column], Column]:
    """Create an Arrow UDF that calls `func` on chunks of whole rows, each about `chunk_size` bytes or list elements."""

    def process_batches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            lengths = (
                pc.list_value_length(batch)
                if pa.types.is_list(batch.type)
                else pc.binary_length(batch)
            )
            for start, stop in iter_chunk_bounds(
                lengths.fill_null(0).to_numpy(), chunk_size
            ):
                yield func(batch[start:stop])

    limit_arrow_batch_size(SparkSession.active())
    # Mark as nondeterministic so the optimizer does not repeat the call in every filter and projection that uses it.
    return F.arrow_udf(process_batches, return_type).asNondeterministic()


def limit_arrow_batch_size(spark: SparkSession) -> None:
    """Cap the bytes per Arrow batch so batches of long strings stay small, unless the session already sets a limit."""
    if spark.conf.get(_BATCH_SETTING, None) is None:
        spark.conf.set(_BATCH_SETTING, _BATCH_BYTES)


def lengths_to_offsets(lengths: np.ndarray | list[int]) -> np.ndarray:
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def run_offsets(values: np.ndarray) -> np.ndarray:
    """Return the offsets that delimit runs of consecutive equal values."""
    is_boundary = np.ones(len(values) + 1, bool)
    is_boundary[1:-1] = values[1:] != values[:-1]
    return np.flatnonzero(is_boundary)


def iter_chunk_bounds(
    lengths: np.ndarray, chunk_size: int
) -> Iterator[tuple[int, int]]:
    """Yield (start, stop) indices of chunks whose lengths sum to about `chunk_size`. No item is split or skipped."""
    return pairwise(
        run_offsets(lengths_to_offsets(lengths)[:-1] // chunk_size).tolist()
    )


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate the index ranges `[start, start + length)` into a single array."""
    offsets = lengths_to_offsets(lengths)
    return np.repeat(starts - offsets[:-1], lengths) + np.arange(offsets[-1])


def to_byte_buffer(texts: pa.Array | pa.ChunkedArray) -> tuple[np.ndarray, np.ndarray]:
    """Return the byte buffer and offsets of a string or binary array, treating nulls as empty."""
    texts = texts.cast(pa.large_binary()).fill_null(b"")
    if isinstance(texts, pa.ChunkedArray):
        texts = texts.combine_chunks()
    if not len(texts):
        return np.empty(0, np.uint8), np.zeros(1, np.int64)
    _, offsets, data = texts.buffers()
    offsets = np.frombuffer(offsets, np.int64, len(texts) + 1, 8 * texts.offset)
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def binary_array(values: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Build an Arrow binary array in which each element holds the raw bytes of one item's values."""
    buffers = [
        None,
        pa.array(offsets * values.itemsize, pa.int32()).buffers()[1],
        pa.py_buffer(values.tobytes()),
    ]
    return pa.Array.from_buffers(pa.binary(), len(offsets) - 1, buffers)


def list_array(values: np.ndarray | pa.Array, offsets: np.ndarray) -> pa.Array:
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), values)


def code_points(text: str) -> np.ndarray:
    return np.frombuffer(text.encode("utf-32-le"), np.int32)


def map_characters(
    codepoints: np.ndarray, func: Callable[[str], int], dtype: type
) -> np.ndarray:
    """Map code points through `func`, calling it only once per distinct character."""
    counts = np.bincount(codepoints)
    distinct_codepoints = np.flatnonzero(counts)
    lookup_table = np.zeros(len(counts), dtype)
    lookup_table[distinct_codepoints] = [
        func(chr(codepoint)) for codepoint in distinct_codepoints.tolist()
    ]
    return lookup_table.take(codepoints)


def splitmix64_finalize(values: np.ndarray) -> np.ndarray:
    """Mix the bits of unsigned 64-bit integers using the SplitMix64 finalizer (avalanche step)."""
    values = (values ^ (values >> 30)) * 0xBF58476D1CE4E5B9
    values = (values ^ (values >> 27)) * 0x94D049BB133111EB
    return values ^ (values >> 31)


def make_hash_multipliers(count: int) -> np.ndarray:
    """Return a deterministic sequence of pseudorandom, odd 64-bit multipliers."""
    return (
        splitmix64_finalize(
            np.arange(1, count + 1, dtype=np.uint64) * 0x9E3779B97F4A7C15
        )
        | 1
    )
