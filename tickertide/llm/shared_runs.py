"""Match every word n-gram with its first occurrence in the corpus.

There are as many n-grams as words, so they are shuffled in compressed messages rather than one per row.

1. Each block of texts hash-partitions its distinct n-grams into buckets. However common an n-gram is,
   its bucket receives it once per block. Metadata the block needs later is sent in a separate message.
2. Each bucket replies to each block with the n-grams that occur in an earlier document, and where.
3. Each block merges n-grams that are consecutive in both documents into matching spans.
"""

from collections.abc import Iterable, Iterator
from functools import partial
from itertools import groupby
from operator import itemgetter

import numpy as np
import pyarrow as pa
import xxhash
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from tickertide.llm.batches import split_batches, sizes_to_offsets
from tickertide.llm.words import hash_ngrams, hash_words
from tickertide.session import get_shuffle_partitions

# Bytes of text per bucket. Small enough that 32 more hash bits can distinguish the bucket's n-grams.
_BUCKET_BYTES = 8 * 1024 * 1024

_MESSAGE_SCHEMA = pa.schema(
    {
        "bucket": pa.int64(),
        "block": pa.int64(),
        "records": pa.binary(),
        "texts": pa.binary(),
    }
)
_MATCH_SCHEMA = (
    "doc_id long, source_id long, position int, source_position int, length int"
)
_TEXT_DTYPE = np.dtype([("doc_id", "<i8"), ("runs", "<i4")])
_NGRAM_DTYPE = np.dtype(
    [("hash", "<u4"), ("doc_id", "<i8"), ("row", "<i4"), ("position", "<i4")]
)
_REPEAT_DTYPE = np.dtype([("step", "<i4"), ("distance", "<i4")])
_REPLY_DTYPE = np.dtype(
    [("row", "<i4"), ("position", "<i4"), ("source_id", "<i8"), ("shift", "<i4")]
)


def find_shared_spans(
    docs: DataFrame, ngram_size: int, long_match_words: int
) -> DataFrame:
    """Find spans of ``length`` words whose n-grams first occur consecutively in an earlier document.

    A short match contained in a match of at least ``long_match_words`` words is dropped. Matching is
    by hash, so a few false positives occur. Neither ``doc_id`` nor ``text`` may be null.
    """
    total_bytes = docs.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    num_buckets = max(
        total_bytes // _BUCKET_BYTES + 1, get_shuffle_partitions(docs.sparkSession)
    )
    message_schema = from_arrow_schema(_MESSAGE_SCHEMA)
    # Sort so that the first occurrence in a block is the earliest, and a retried task produces the same blocks.
    return (
        docs.sortWithinPartitions("doc_id", "text")
        .mapInArrow(partial(_partition_ngrams, ngram_size, num_buckets), message_schema)
        .repartition(num_buckets, "bucket")
        .sortWithinPartitions("bucket")
        .mapInArrow(_find_first_occurrences, message_schema)
        .repartition(num_buckets, "block")
        .sortWithinPartitions("block", "bucket")
        .mapInArrow(
            partial(_merge_ngram_matches, ngram_size, long_match_words), _MATCH_SCHEMA
        )
    )


def _partition_ngrams(
    ngram_size: int, num_buckets: int, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """For each block, emit one message per bucket and one with a negative bucket for text metadata and repeated n-grams."""
    for block in split_batches(batches, "text"):
        word_hashes, offsets = hash_words(block["text"])
        doc_ids = block["doc_id"].to_numpy()
        counts = np.maximum(np.diff(offsets) - ngram_size + 1, 0)
        if not counts.any():
            continue
        rows, positions = _ngram_positions(counts)
        ngrams = hash_ngrams(word_hashes, ngram_size)[offsets[rows] + positions]
        first_seen = _first_occurrence_indices(ngrams)
        is_first = first_seen == np.arange(len(ngrams), dtype=first_seen.dtype)
        first_indices = np.flatnonzero(is_first)
        repeat_indices = np.flatnonzero(~is_first)

        texts = _compress_records(_TEXT_DTYPE, doc_ids, counts)
        block_id = xxhash.xxh3_64_intdigest(texts + ngrams.tobytes()) >> 1
        repeat_records = _compress_records(
            _REPEAT_DTYPE,
            np.diff(repeat_indices, prepend=0),
            repeat_indices - first_seen[repeat_indices],
        )
        messages = [
            {
                "bucket": ~block_id,
                "block": block_id,
                "records": repeat_records,
                "texts": texts,
            }
        ]
        bucket_ids = ((ngrams[first_indices] >> 32) % num_buckets).astype(
            np.min_scalar_type(num_buckets)
        )
        indices_by_bucket = np.split(
            first_indices[np.argsort(bucket_ids, kind="stable")],
            np.cumsum(np.bincount(bucket_ids)),
        )
        for bucket, indices in enumerate(indices_by_bucket):
            if len(indices):
                records = _compress_records(
                    _NGRAM_DTYPE,
                    ngrams[indices],
                    doc_ids[rows[indices]],
                    rows[indices],
                    positions[indices],
                )
                messages.append(
                    {"bucket": bucket, "block": block_id, "records": records}
                )
        yield pa.RecordBatch.from_pylist(messages, _MESSAGE_SCHEMA)


def _find_first_occurrences(
    batches: Iterable[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    for bucket, messages in _group_messages_by("bucket", batches):
        if bucket >= 0:
            payloads = [
                _decompress_records(_NGRAM_DTYPE, message["records"])
                for message in messages
            ]
            all_codes = _first_occurrence_indices(
                np.concatenate([ngrams["hash"] for ngrams in payloads])
            )
            source_ids, source_positions = np.full(
                (2, all_codes.max() + 1), np.iinfo(np.int64).max
            )
            ngrams_with_codes = list(
                zip(
                    payloads,
                    np.split(
                        all_codes, np.cumsum([len(ngrams) for ngrams in payloads])
                    ),
                )
            )
            for ngrams, codes in ngrams_with_codes:
                source_ids[codes] = np.minimum(source_ids[codes], ngrams["doc_id"])
            for ngrams, codes in ngrams_with_codes:
                is_source = ngrams["doc_id"] == source_ids[codes]
                source_positions[codes[is_source]] = np.minimum(
                    source_positions[codes[is_source]], ngrams["position"][is_source]
                )
            for message, (ngrams, codes) in zip(messages, ngrams_with_codes):
                is_duplicate = ngrams["doc_id"] > source_ids[codes]
                rows = ngrams["row"][is_duplicate]
                positions = ngrams["position"][is_duplicate]
                codes = codes[is_duplicate]
                message["records"] = _compress_records(
                    _REPLY_DTYPE,
                    rows,
                    positions,
                    source_ids[codes],
                    source_positions[codes] - positions,
                )
        yield pa.RecordBatch.from_pylist(messages, _MESSAGE_SCHEMA)


def _merge_ngram_matches(
    ngram_size: int, long_match_words: int, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for _, (metadata, *messages) in _group_messages_by("block", batches):
        texts = _decompress_records(_TEXT_DTYPE, metadata["texts"])
        repeat_records = _decompress_records(_REPEAT_DTYPE, metadata["records"])
        replies = np.concatenate(
            [
                _decompress_records(_REPLY_DTYPE, message["records"])
                for message in messages
            ]
        )
        rows, positions = _ngram_positions(texts["runs"])
        doc_ids = texts["doc_id"][rows]
        sources = np.array([doc_ids, positions])
        reply_indices = (
            sizes_to_offsets(texts["runs"])[replies["row"]] + replies["position"]
        )
        repeat_indices = np.cumsum(repeat_records["step"])
        sources[:, reply_indices] = (
            replies["source_id"],
            replies["position"] + replies["shift"],
        )
        sources[:, repeat_indices] = sources[
            :, repeat_indices - repeat_records["distance"]
        ]

        matched = np.flatnonzero(sources[0] < doc_ids)
        if not len(matched):
            continue
        diagonals = np.array(
            [
                sources[1, matched] - positions[matched],
                sources[0, matched],
                rows[matched],
            ]
        )
        order = np.lexsort(diagonals)
        matched = matched[order]
        is_boundary = np.diff(diagonals[:, order]).any(axis=0) | (
            np.diff(matched) > ngram_size
        )
        starts = matched[np.append(True, is_boundary)]
        ends = matched[np.append(is_boundary, True)]
        order = np.argsort(starts)
        starts, ends = starts[order], ends[order]
        lengths = (ends - starts + ngram_size).astype(np.int32)
        is_long = lengths >= long_match_words
        matches = {
            "doc_id": doc_ids[starts],
            "source_id": sources[0, starts],
            "position": positions[starts],
            "source_position": sources[1, starts].astype(np.int32),
            "length": lengths,
        }
        yield pa.record_batch(matches).filter(
            is_long | (ends > np.maximum.accumulate(np.where(is_long, ends, -1)))
        )


def _group_messages_by(
    column: str, batches: Iterable[pa.RecordBatch]
) -> Iterator[tuple[int, list[dict]]]:
    messages = (message for batch in batches for message in batch.to_pylist())
    return ((key, list(group)) for key, group in groupby(messages, itemgetter(column)))


def _ngram_positions(counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the row index and position of each n-gram, given the n-gram count of each row."""
    rows = np.repeat(np.arange(len(counts), dtype=np.int32), counts)
    return rows, (np.arange(len(rows)) - sizes_to_offsets(counts)[rows]).astype(
        np.int32
    )


def _first_occurrence_indices(hashes: np.ndarray) -> np.ndarray:
    """Return the index of the first occurrence of each unsigned hash."""
    # Sorting the low bits of each hash packed with its index is several times faster than a hash table.
    index_bits = len(hashes).bit_length()
    keys = np.left_shift(hashes, index_bits, dtype=np.uint64)
    keys |= np.arange(len(keys), dtype=np.uint32)
    keys.sort()
    duplicates = np.flatnonzero(keys[1:] ^ keys[:-1] < 1 << index_bits) + 1
    group_starts = np.maximum.accumulate(
        np.where(np.diff(duplicates, prepend=-1) > 1, duplicates - 1, 0)
    )
    repeat_indices, first_indices = (
        keys[[duplicates, group_starts]] & (1 << index_bits) - 1
    ).view(np.int64)
    if (hashes[repeat_indices] != hashes[first_indices]).any():
        _, first_indices, inverse = np.unique(
            hashes, return_index=True, return_inverse=True
        )
        return first_indices[inverse]
    indices = np.arange(len(keys), dtype=np.int32)
    indices[repeat_indices] = first_indices
    return indices


def _compress_records(dtype: np.dtype, *columns: np.ndarray) -> bytes:
    """Pack columns into records and compress them. Byte-shuffling them first greatly improves the compression ratio."""
    records = np.empty(len(columns[0]), dtype)
    for name, column in zip(dtype.names, columns):
        records[name] = column
    return zstandard.compress(
        records.view(np.uint8).reshape(-1, dtype.itemsize).T.ravel(), 1
    )


def _decompress_records(dtype: np.dtype, compressed: bytes) -> np.ndarray:
    return (
        np.frombuffer(zstandard.decompress(compressed), np.uint8)
        .reshape(dtype.itemsize, -1)
        .T.ravel()
        .view(dtype)
    )
