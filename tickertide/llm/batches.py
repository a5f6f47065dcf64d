"""Utilities for processing Arrow batches in size-bounded blocks within Spark tasks."""

import ctypes
import platform
from collections.abc import Callable, Iterable, Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

from tickertide.session import ship_package

# Intermediate arrays take roughly 20 times the size of the input text block.
BLOCK_BYTES = 4 * 1024 * 1024

# The JVM and the Python worker each hold two copies of a batch, outside the executor heap.
BATCH_BYTES = 3 * BLOCK_BYTES
_BATCH_BYTES_CONFIG_KEY = "spark.sql.execution.arrow.maxBytesPerBatch"


def configure_python_workers() -> None:
    """Ship the package to the executors and limit the Arrow batch size, unless the session already sets it."""
    ship_package()
    conf = SparkSession.active().conf
    if conf.get(_BATCH_BYTES_CONFIG_KEY, None) is None:
        conf.set(_BATCH_BYTES_CONFIG_KEY, str(BATCH_BYTES))


def block_slices(values: pa.Array, block_bytes: int = BLOCK_BYTES) -> Iterator[slice]:
    """Return slices that group strings into blocks of about ``block_bytes``, never splitting a string."""
    sizes = pc.binary_length(values).fill_null(0).to_numpy().astype(np.int64)
    _, block_starts = np.unique(
        (np.cumsum(sizes) - sizes) // block_bytes, return_index=True
    )
    return (
        slice(start, stop)
        for start, stop in pairwise([*block_starts.tolist(), len(values)])
    )


def split_batches(
    batches: Iterable[pa.RecordBatch], column: str
) -> Iterator[pa.RecordBatch]:
    """Split record batches so that each contains one block of the string ``column``."""
    return _iter_with_memory_release(
        batch[row_slice]
        for batch in batches
        for row_slice in block_slices(batch[column])
    )


def make_block_udf(
    transform_factory: Callable[[], Callable[[pa.Array], pa.Array]],
    result_type: str,
    block_bytes: int = BLOCK_BYTES,
) -> Callable[[Column | str], Column]:
    """Build an Arrow UDF over strings. Each task calls ``transform_factory`` once and applies the result per block.

    Nested calls to these UDFs run in the same Python worker, without a round trip through the JVM.
    """

    def apply(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        blocks = (
            values[row_slice]
            for values in batches
            for row_slice in block_slices(values, block_bytes)
        )
        return _iter_with_memory_release(map(transform_factory(), blocks))

    configure_python_workers()
    return F.arrow_udf(apply, result_type)


def flatten_to_bytes(values: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated bytes of all strings and their boundary offsets. Nulls are treated as empty."""
    values = values.cast(pa.large_binary()).fill_null(b"")
    _, offsets, data = values.buffers()
    offsets = np.frombuffer(offsets, np.int64)[
        values.offset : values.offset + len(values) + 1
    ]
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def to_binary_array(items: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Wrap ``items`` in a zero-copy binary array with one value per pair of adjacent offsets."""
    buffers = [
        None,
        pa.py_buffer(offsets.astype(np.int64) * items.itemsize),
        pa.py_buffer(items),
    ]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers).cast(
        pa.binary()
    )


def concatenate_runs(parts: pa.Array, bounds: np.ndarray) -> pa.Array:
    """Concatenate the binary ``parts`` between each pair of adjacent ``bounds`` into one value."""
    data, offsets = flatten_to_bytes(parts)
    return to_binary_array(data, offsets[bounds])


def sizes_to_offsets(sizes: Iterable[int] | np.ndarray) -> np.ndarray:
    """Convert segment sizes to cumulative offsets starting at 0."""
    return np.concatenate([[0], np.cumsum(sizes, dtype=np.int64)])


def _iter_with_memory_release(blocks: Iterable) -> Iterator:
    """Yield blocks, releasing unused memory after each so the Python worker does not stay at its peak usage."""
    for block in blocks:
        yield block
        pa.default_memory_pool().release_unused()
        if platform.libc_ver()[0] == "glibc":
            ctypes.CDLL(None).malloc_trim(0)
