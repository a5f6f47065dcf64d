"""Tokenize a corpus by encoding each distinct word once and caching the result.

Token ids are packed into binary values as little-endian unsigned 32-bit integers.
"""

from collections.abc import Callable

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import SparkSession

from tickertide.llm.batches import to_binary_array, concatenate_runs, flatten_to_bytes

ID_TYPE = np.dtype("<u4")

_ENCODED_SCHEMA = pa.schema({"chunk": pa.binary(), "ids": pa.binary()})
_REMEMBERED_BYTES = 32 * 1024 * 1024


def split_into_chunks(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Split texts into roughly word-sized chunks. Return the chunks and each text's offsets into them.

    Splits occur only where common pre-tokenization patterns end a token regardless of context:
    before a space adjacent to a visible ASCII character, and between an ASCII letter and a period,
    comma or line feed.
    """
    data, offsets = flatten_to_bytes(texts)
    is_boundary = np.zeros(len(data) + 1, bool)
    is_boundary[offsets] = True
    is_visible = (data > 0x20) & (data < 0x7F)
    is_space = data == 0x20
    is_boundary[:-2] |= is_space[:-1] & is_visible[1:] & ~is_boundary[1:-1]
    is_boundary[1:-1] |= is_space[1:] & is_visible[:-1]
    follows_letter = ((data[:-1] | 0x20) - np.uint8(ord("a"))) < 26
    for delimiter in b".,\n":
        is_boundary[1:-1] |= follows_letter & (data[1:] == delimiter)
    boundaries = np.flatnonzero(is_boundary)
    return to_binary_array(data, boundaries), np.searchsorted(boundaries, offsets)


def create_worker_cache() -> Broadcast:
    """Broadcast an empty ``ChunkEncoder`` cache. Each Python worker reuses its own copy across tasks."""
    return SparkSession.active().sparkContext.broadcast({})


class ChunkEncoder:
    """Encodes blocks of texts, calling ``encode_chunks`` only for chunks missing from its bounded ``cache``."""

    def __init__(
        self, encode_chunks: Callable[[list[str]], pa.Array], cache: dict | None = None
    ):
        self._encode_chunks = encode_chunks
        self._memory = {} if cache is None else cache

    def __call__(self, texts: pa.Array) -> pa.Array:
        """Encode each text as packed token ids. Nulls are treated as empty."""
        chunks, bounds = split_into_chunks(texts)
        chunks = chunks.dictionary_encode()
        return concatenate_runs(
            self._ids_of(chunks.dictionary).take(chunks.indices), bounds
        )

    def _ids_of(self, distinct_chunks: pa.Array) -> pa.Array:
        cached = self._memory.get("encoded", _ENCODED_SCHEMA.empty_table())
        # Build the hash table on the block's chunks, the smaller side, and probe it with the cached chunks.
        positions = pc.index_in(cached["chunk"], distinct_chunks)
        hit_indices = positions.drop_null().to_numpy()
        miss_indices = np.delete(np.arange(len(distinct_chunks)), hit_indices)
        new_chunks = distinct_chunks.take(miss_indices)
        new_ids = self._encode_chunks(
            new_chunks.cast(pa.string()).to_numpy(zero_copy_only=False).tolist()
        )
        # Common words tend to be cached early, so evict the newer half when the cache is full.
        retained = (
            cached if cached.nbytes < _REMEMBERED_BYTES else cached[: len(cached) // 2]
        )
        self._memory["encoded"] = pa.concat_tables(
            [retained, pa.table([new_chunks, new_ids], schema=_ENCODED_SCHEMA)]
        )
        ids = pa.concat_arrays(
            [*cached["ids"].filter(positions.is_valid()).chunks, new_ids]
        )
        return ids.take(np.argsort(np.append(hit_indices, miss_indices)))
