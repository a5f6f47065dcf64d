"""Prefilter candidate matches between word ranges, using sketches of one byte per word.

Most short matches in a large corpus are coincidental. Fetching the words around each one would
shuffle many times the corpus size, so their contexts are first compared as sketches. Equal words
map to equal bytes, so a sketch can overestimate the overlap of two ranges but never underestimate it.
"""

from collections.abc import Iterable, Iterator
from functools import partial
from itertools import count

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tickertide.llm.batches import flatten_to_bytes, sizes_to_offsets
from tickertide.operators.columns import union_pages
from tickertide.operators.joins import find_hot_keys, skewed_join
from tickertide.sources.scratch import stage, stage_and_measure

# Stride, in words, between the pages of a text's sketch. Pages overlap by the maximum range length.
_PAGE_WORDS = 1024

# Shuffle budget for one pass, in bytes per corpus word. The total is roughly the size of the corpus text.
_PASS_BYTES_PER_WORD = 6

# Number of ranges compared at once, chosen so that the byte-bigram lookup table fits in the CPU cache.
_TABLE_ROWS = 16

_PAGE_SCHEMA = pa.schema(
    {"doc_id": pa.int64(), "page": pa.int32(), "sketch": pa.binary()}
)


def build_sketch_pages(
    doc_ids: pa.Array, word_hashes: np.ndarray, offsets: np.ndarray, longest: int
) -> pa.RecordBatch:
    """Build paged sketches from ``hash_words`` output. Every range of up to ``longest`` words fits on one page."""
    sketch, offsets = word_hashes.astype(np.uint8).tobytes(), offsets.tolist()
    pages = [
        {
            "doc_id": doc_id,
            "page": page,
            "sketch": sketch[page_start : min(page_start + _PAGE_WORDS + longest, end)],
        }
        for doc_id, start, end in zip(doc_ids.to_pylist(), offsets, offsets[1:])
        for page, page_start in enumerate(range(start, end, _PAGE_WORDS))
    ]
    return pa.RecordBatch.from_pylist(pages, _PAGE_SCHEMA)


def ranges_sharing_pairs(pages: DataFrame, ranges: DataFrame, pairs: int) -> DataFrame:
    """Return the ``ranges`` that may share at least ``pairs`` word bigrams with their source, with no false negatives.

    A range covers words ``start`` to ``end`` of ``doc_id``, and ``source_start`` to ``source_end`` of
    ``source_id``. ``pages`` is the ``build_sketch_pages`` output for all texts. ``ranges`` is read several times.
    """
    join_keys = ["source_id", "page"]
    paged_ranges = ranges.withColumn("page", _page_index("source_start"))
    sizes = paged_ranges.groupBy(join_keys).agg(
        F.sum(F.col("source_end") - F.col("source_start")).alias("words")
    )
    sizes, requested_words = stage_and_measure(sizes, F.sum("words"))
    if not requested_words:
        return ranges
    pages, corpus_words = stage_and_measure(pages.distinct(), F.sum(F.length("sketch")))
    source_pages = pages.withColumnRenamed("doc_id", "source_id")
    hot_keys = find_hot_keys(sizes, join_keys, "words", requested_words)
    num_passes = requested_words // (_PASS_BYTES_PER_WORD * corpus_words) + 1

    def run_pass(pass_index: int) -> DataFrame:
        pass_ranges = paged_ranges.filter(
            F.pmod(F.xxhash64("doc_id"), num_passes) == pass_index
        )
        with_source = skewed_join(pass_ranges, source_pages, hot_keys).select(
            *ranges.columns, _slice_sketch("source_start", "source_end", "theirs")
        )
        joined = with_source.withColumn("page", _page_index("start")).join(
            pages.hint("merge"), ["doc_id", "page"]
        )
        joined = joined.select(
            *ranges.columns, _slice_sketch("start", "end", "ours"), "theirs"
        )
        return stage(
            joined.mapInArrow(partial(_filter_overlapping_pairs, pairs), ranges.schema)
        )

    return union_pages(*map(run_pass, range(num_passes)))


def _page_index(start_col: str) -> Column:
    return (F.col(start_col) / _PAGE_WORDS).cast("int")


def _slice_sketch(start_col: str, end_col: str, alias: str) -> Column:
    return F.substring(
        "sketch", F.col(start_col) % _PAGE_WORDS + 1, F.col(end_col) - F.col(start_col)
    ).alias(alias)


def _filter_overlapping_pairs(
    pairs: int, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    table = np.zeros(_TABLE_ROWS << 16, bool)
    for batch in batches:
        is_candidate = np.zeros(len(batch), bool)
        for start, doc_bigrams, source_bigrams in zip(
            count(0, _TABLE_ROWS), _pairs(batch["ours"]), _pairs(batch["theirs"])
        ):
            # Shared bigrams align one to one, so a phrase repeated on only one side must not inflate the count.
            overlap = np.minimum(
                _count_overlap(doc_bigrams, source_bigrams, table),
                _count_overlap(source_bigrams, doc_bigrams, table),
            )
            is_candidate[start : start + _TABLE_ROWS] = (
                overlap[: len(batch) - start] >= pairs
            )
        yield batch.drop_columns(["ours", "theirs"]).filter(is_candidate)


def _pairs(sketches: pa.Array) -> Iterator[np.ndarray]:
    """Yield the byte bigrams of ``_TABLE_ROWS`` sketches at a time, as indices into a table with one row per sketch."""
    data, offsets = flatten_to_bytes(sketches)
    sizes = np.diff(offsets)
    row_offsets = np.arange(_TABLE_ROWS) << 16
    has_next = np.ones(len(data), bool)
    has_next[offsets[1:][sizes > 0] - 1] = False
    bigrams = (data[:-1].astype(np.uint16) << 8 | data[1:])[has_next[:-1]]
    sizes = np.maximum(sizes - 1, 0)
    for first_row, start in zip(
        range(0, len(sizes), _TABLE_ROWS),
        sizes_to_offsets(sizes)[::_TABLE_ROWS].tolist(),
    ):
        base_indices = row_offsets[: len(sizes) - first_row].repeat(
            sizes[first_row : first_row + _TABLE_ROWS]
        )
        yield base_indices + bigrams[start : start + len(base_indices)]


def _count_overlap(
    indices: np.ndarray, other_indices: np.ndarray, table: np.ndarray
) -> np.ndarray:
    """Count the ``indices`` present in ``other_indices``, per table row. ``table`` must be zeroed and is left zeroed."""
    table[other_indices] = True
    matches = indices[table.take(indices)]
    table[other_indices] = False
    return np.bincount(matches >> 16, minlength=_TABLE_ROWS)
