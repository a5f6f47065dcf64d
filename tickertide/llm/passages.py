"""Detect and remove passages that are exact or near duplicates of text in an earlier document.

1. Generate seeds. Every short n-gram is a seed, with n small enough that each passage must contain
   an unedited one. Minimisers of longer n-grams are also seeds, because they still identify the
   source when the short n-grams are too common.
2. Join each seed to its first occurrence in the corpus, which is the copy that is retained. A seed
   in a million documents therefore yields a million matches, rather than all pairs of copies.
3. Chain the matches for each (document, source) pair.
4. Prefilter short chains using sketches of their context. Fetch only the source blocks that the
   remaining chains overlap, and align those chains.
5. A seed's first occurrence may overlap too little to form a passage, masking a later occurrence
   that overlaps more. Where that is still possible, repeat steps 2 to 4 with every n-gram of the
   minimum passage length as a seed. Every exact duplicate of that length is therefore fully removed.
"""

import math
import re
from collections.abc import Iterable, Iterator
from dataclasses import dataclass, replace
from functools import partial
from itertools import compress, groupby
from operator import itemgetter

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from tickertide.functions.numbers import ceil_div, floor_div
from tickertide.llm.batches import (
    split_batches,
    sizes_to_offsets,
    configure_python_workers,
)
from tickertide.llm.chaining import (
    Match,
    align_chain,
    find_collinear_chains,
    min_shared_bigrams,
)
from tickertide.llm.screening import ranges_sharing_pairs, build_sketch_pages
from tickertide.llm.shared_runs import find_shared_spans
from tickertide.llm.words import WORD_PATTERN, hash_ngrams, hash_words
from tickertide.operators.joins import filter_by_keys, lookup_join, salted_join
from tickertide.sources.scratch import releasing_shuffles, stage, stage_and_measure

# Source documents are fetched in blocks of this many words, stored as 32-bit hashes.
_BLOCK_WORDS = 128
_WORD_TYPE = np.dtype("<u4")

# A seed is salted if it exceeds 1/N of all shared occurrences, so there are at most N hot keys.
_MAX_HOT_SEEDS = 10_000

_SEEDS_SCHEMA = "doc_id long, position int, seed long, leads boolean"
_MATCHED_SEED_FIELDS = ("source_id", "position", "source_position", "length")
_CHAIN_TYPE = pa.struct(
    {"source_id": pa.int64(), "matches": pa.list_(pa.list_(pa.int32()))}
)
_BLOCK_TYPE = pa.struct({"source_id": pa.int64(), "block": pa.int32()})
_RANGE_FIELDS = dict.fromkeys(
    ("start", "end", "source_start", "source_end"), pa.int32()
)
_UNCERTAIN_MATCH_TYPE = pa.struct({"source_id": pa.int64(), **_RANGE_FIELDS})
_CHAINED_SCHEMA = pa.schema(
    {
        "doc_id": pa.int64(),
        "covered": pa.bool_(),
        "chains": pa.list_(_CHAIN_TYPE),
        "blocks": pa.list_(_BLOCK_TYPE),
        "doubts": pa.list_(_UNCERTAIN_MATCH_TYPE),
    }
)
_FETCHED_SCHEMA = pa.schema([*_BLOCK_TYPE, ("words", pa.binary())])
_PASSAGES_TYPE = pa.list_(
    pa.struct(
        {
            "start": pa.int32(),
            "end": pa.int32(),
            "source_id": pa.int64(),
            "source_start": pa.int32(),
            "source_end": pa.int32(),
            "identity": pa.float64(),
        }
    )
)
_OPEN_RUNS_TYPE = pa.list_(
    pa.struct({"position": pa.int32(), "seed": pa.int64(), "sparse_seed": pa.int64()})
)
_ALIGNED_SCHEMA = pa.schema(
    {
        "doc_id": pa.int64(),
        "text_hash": pa.int64(),
        "passages": _PASSAGES_TYPE,
        "open_runs": _OPEN_RUNS_TYPE,
    }
)


@dataclass(frozen=True)
class PassageRules:
    """Thresholds and seeding parameters for duplicate passage detection.

    A passage has at least ``min_words`` words, of which at least the fraction ``min_identity`` are
    unedited. Every n-gram of ``sure_words`` words is a seed, as is the minimiser of each window of
    ``seed_spacing`` consecutive n-grams of ``seed_words`` words.
    """

    min_words: int = 50
    min_identity: float = 0.8
    seed_words: int = 8
    seed_spacing: int = 16

    @property
    def reach(self) -> int:
        """Number of words by which a chain is extended beyond its matches."""
        return self.min_words + self.seed_spacing

    @property
    def sure_words(self) -> int:
        """Length of the exact match that every passage must contain, regardless of edit positions."""
        max_edits = self.min_words * (1 - self.min_identity)
        return max(math.ceil((self.min_words - max_edits) / (max_edits + 1) - 1e-9), 1)


def drop_repeated_passages(
    docs: DataFrame, rules: PassageRules = PassageRules()
) -> DataFrame:
    """Remove passages from each full ``text`` that also occur in a document with a smaller ``doc_id``.

    Returns one row per input row: ``doc_id``, the remaining ``text``, ``removed_words`` and
    ``passages``. Each passage has its word range, its source's id and range, and an identity score.
    Ranges are zero-based and end-exclusive. Duplicates within a document are retained, and rows that
    share an id count as one document. Rows with a null id or text pass through unchanged. Other
    columns are not read.
    """
    if rules.seed_words + rules.seed_spacing - 1 > rules.min_words:
        raise ValueError("seeds so long and sparse can miss a passage of min_words")
    configure_python_workers()
    docs = docs.select(
        F.col("doc_id").cast("long"), "text", F.xxhash64("text").alias("text_hash")
    )
    with releasing_shuffles(docs.sparkSession):
        passages_df = _find_passages(docs, rules)

    join_keys = ["doc_id", "text_hash"]
    distinct_passages = F.sort_array(
        F.array_distinct(F.flatten(F.collect_set("passages")))
    )
    annotated_df = lookup_join(
        docs,
        passages_df.where("size(passages) > 0")
        .groupBy(join_keys)
        .agg(distinct_passages.alias("passages")),
        join_keys,
    )
    passages = F.coalesce("passages", F.array()).alias("passages")
    annotated_df = annotated_df.select(
        "doc_id", "text", F.lit(0).cast("long").alias("removed_words"), passages
    )
    has_duplicates = F.size("passages") > 0
    return (
        annotated_df.where(has_duplicates)
        .mapInArrow(_remove_passages_from_documents, annotated_df.schema)
        .union(annotated_df.where(~has_duplicates))
    )


def _find_passages(docs: DataFrame, rules: PassageRules) -> DataFrame:
    """Find each document's duplicate ``passages``.

    Every step is materialized, so only the current step's shuffle files use disk space.
    """
    texts_df = docs.drop("text_hash").dropna()
    short_matches_df = stage(
        find_shared_spans(texts_df, rules.sure_words, rules.min_words), "zstd"
    )
    fingerprints_df = stage(
        texts_df.mapInArrow(
            partial(_seeds_and_sketches, rules),
            f"{_SEEDS_SCHEMA}, page int, sketch binary",
        )
    )
    seeds_df = fingerprints_df.drop("page", "sketch").where("seed IS NOT NULL")
    sketches_df = fingerprints_df.select("doc_id", "page", "sketch").where(
        "page IS NOT NULL"
    )
    matches_df = _find_seed_matches(seeds_df, seeds_df, rules.seed_words).union(
        short_matches_df
    )
    passages_df, unresolved_count = stage_and_measure(
        _align_seed_matches(docs, sketches_df, matches_df, rules),
        F.sum(F.size("open_runs")),
    )
    if unresolved_count:
        unresolved_df = passages_df.select("doc_id", F.inline("open_runs"))
        occurrences_df = filter_by_keys(
            seeds_df, unresolved_df.select(F.col("sparse_seed").alias("seed"))
        )
        candidates_df = lookup_join(
            docs,
            occurrences_df.groupBy("doc_id").agg(
                F.collect_set("position").alias("places")
            ),
            ["doc_id"],
        )
        dense_seeds_df = stage(
            candidates_df.dropna().mapInArrow(
                partial(_dense_seeds, rules), _SEEDS_SCHEMA
            )
        )
        matches_df = _find_seed_matches(unresolved_df, dense_seeds_df, rules.min_words)
        passages_df = passages_df.union(
            _align_seed_matches(
                docs,
                sketches_df,
                matches_df,
                replace(rules, seed_words=rules.min_words),
            )
        )
    return passages_df


def _align_seed_matches(
    docs: DataFrame, sketches_df: DataFrame, matches_df: DataFrame, rules: PassageRules
) -> DataFrame:
    """Align seed matches into ``passages``, and return n-grams that may still be duplicates as ``open_runs``."""
    doc_matches_df = matches_df.groupBy("doc_id").agg(
        F.collect_set(F.struct(*_MATCHED_SEED_FIELDS)).alias("seeds")
    )
    chains_df = stage(
        doc_matches_df.mapInArrow(
            partial(_build_document_chains, rules), from_arrow_schema(_CHAINED_SCHEMA)
        )
    )

    uncertain_ranges_df = chains_df.select("doc_id", F.inline("doubts"))
    min_bigrams = min_shared_bigrams(rules.min_words, rules.min_identity)
    similar_ranges_df = ranges_sharing_pairs(
        sketches_df, uncertain_ranges_df, min_bigrams
    )
    first_block, last_block = (
        floor_div(F.col(name), _BLOCK_WORDS).cast("int")
        for name in ("source_start", "source_end")
    )
    screened_blocks_df = stage(
        similar_ranges_df.select(
            "doc_id",
            "source_id",
            F.explode(F.sequence(first_block, last_block)).alias("block"),
        ).distinct()
    )
    required_blocks_df = chains_df.select("doc_id", F.inline("blocks")).union(
        screened_blocks_df
    )
    sources_df = required_blocks_df.groupBy(F.col("source_id").alias("doc_id")).agg(
        F.collect_set("block").alias("blocks")
    )
    fetched_blocks_df = (
        lookup_join(docs, sources_df, ["doc_id"])
        .dropna()
        .mapInArrow(_fetch_blocks, from_arrow_schema(_FETCHED_SCHEMA))
    )
    alignment_inputs_df = (
        salted_join(
            required_blocks_df, fetched_blocks_df, ["source_id", "block"], ["doc_id"]
        )
        .dropna()
        .groupBy("doc_id")
        .agg(
            F.sort_array(F.collect_set(F.struct("source_id", "block", "words"))).alias(
                "fetched"
            )
        )
        .hint("merge")
        .join(chains_df.select("doc_id", "chains"), "doc_id", "right")
    )
    # A passage requires a source block and an unresolved n-gram requires a covered range, so other texts need not be reread.
    candidate_ids_df = (
        required_blocks_df.select("doc_id")
        .union(chains_df.where("covered").select("doc_id"))
        .distinct()
    )
    flagged_df = lookup_join(
        docs, candidate_ids_df.withColumn("suspect", F.lit(True)), ["doc_id"]
    )
    candidates_df = flagged_df.where("suspect").join(
        alignment_inputs_df.hint("merge"), "doc_id"
    )
    return candidates_df.mapInArrow(
        partial(_align_documents, rules), from_arrow_schema(_ALIGNED_SCHEMA)
    )


def _find_seed_matches(
    seeds_df: DataFrame, occurrences_df: DataFrame, seed_length: int
) -> DataFrame:
    """Join each seed to the id and position of its first occurrence, if that is in an earlier document."""
    first_occurrences_df = (
        occurrences_df.where("leads")
        .groupBy("seed")
        .agg(
            F.min("doc_id").alias("source_id"),
            F.min_by("position", "doc_id").alias("source_position"),
            F.count("*").alias("documents"),
        )
    )
    shared_seeds_df, total_occurrences = stage_and_measure(
        first_occurrences_df.where("documents > 1"), F.sum("documents")
    )
    shared_seeds_df = shared_seeds_df.withColumn(
        "salts",
        ceil_div(F.col("documents"), (total_occurrences or 0) // _MAX_HOT_SEEDS + 1),
    )
    hot_seeds_df = F.broadcast(
        shared_seeds_df.where("salts > 1").select("seed", "salts")
    )
    salt = F.pmod(F.xxhash64("doc_id"), F.coalesce("salts", F.lit(1)))
    salted_df = seeds_df.join(hot_seeds_df, "seed", "left").select(
        "doc_id", "position", "seed", salt.alias("salt")
    )
    replicated_df = shared_seeds_df.withColumn(
        "salt", F.explode(F.sequence(F.lit(0), F.col("salts") - 1))
    )
    matches_df = salted_df.join(replicated_df.hint("merge"), ["seed", "salt"]).where(
        "source_id < doc_id"
    )
    return matches_df.withColumn("length", F.lit(seed_length)).select(
        "doc_id", *_MATCHED_SEED_FIELDS
    )


def _minimisers(
    rules: PassageRules, ngram_hashes: np.ndarray, positions: np.ndarray
) -> np.ndarray:
    """Return the index of the minimum hash in each sliding window of ``seed_spacing`` n-grams."""
    window_size = rules.seed_spacing
    if len(ngram_hashes) < window_size:
        return np.empty(0, np.int64)
    # Break ties by position, so that a run of one repeated word is also seeded sparsely.
    minima = (ngram_hashes >> 20).astype(
        np.int64
    ) * window_size + positions % window_size
    width = 1
    while width < window_size:
        step = min(width, window_size - width)
        minima = np.minimum(minima[:-step], minima[step:])
        width = width + step
    return np.arange(len(minima)) + (minima - positions[: len(minima)]) % window_size


def _seeds_and_sketches(
    rules: PassageRules, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Yield sparse seed rows and sketch rows, hashing the words only once.

    Seed columns are null in sketch rows, and vice versa.
    """
    window_words = rules.seed_words + rules.seed_spacing - 1
    for batch in split_batches(batches, "text"):
        word_hashes, offsets = hash_words(batch["text"])
        ngram_hashes = hash_ngrams(word_hashes, rules.seed_words)
        row_indices = np.repeat(np.arange(len(batch)), np.diff(offsets))
        minimiser_indices = _minimisers(
            rules,
            ngram_hashes,
            np.arange(len(ngram_hashes)) - offsets[row_indices[: len(ngram_hashes)]],
        )
        seeds = _seed_rows(
            batch["doc_id"],
            offsets,
            ngram_hashes,
            minimiser_indices[
                row_indices[: len(minimiser_indices)] == row_indices[window_words - 1 :]
            ],
        )
        sketch_pages = build_sketch_pages(
            batch["doc_id"], word_hashes, offsets, longest=4 * rules.reach
        )
        yield from pa.concat_tables(
            [pa.table(seeds), pa.table(sketch_pages)], promote_options="default"
        ).to_batches()


def _dense_seeds(
    rules: PassageRules, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Yield every n-gram of ``min_words`` words whose first sparse seed could be at a position in ``places``."""
    for batch in split_batches(batches, "text"):
        word_hashes, offsets = hash_words(batch["text"])
        row_indices = np.repeat(np.arange(len(batch)), batch["places"].value_lengths())[
            :, None
        ]
        starts = (
            offsets[row_indices]
            + batch["places"].flatten().to_numpy()[:, None]
            - np.arange(rules.seed_spacing)
        )
        in_bounds = (starts >= offsets[row_indices]) & (
            starts + rules.min_words <= offsets[row_indices + 1]
        )
        yield _seed_rows(
            batch["doc_id"],
            offsets,
            hash_ngrams(word_hashes, rules.min_words),
            starts[in_bounds],
        )


def _seed_rows(
    doc_ids: pa.Array,
    offsets: np.ndarray,
    ngram_hashes: np.ndarray,
    seed_indices: np.ndarray,
) -> pa.RecordBatch:
    """Build one row per distinct seed index. ``leads`` flags the first occurrence of a seed value in its document."""
    seed_indices = np.flatnonzero(np.bincount(seed_indices))
    seeds = ngram_hashes[seed_indices].view(np.int64)
    row_indices = np.searchsorted(offsets, seed_indices, "right") - 1
    order = np.argsort(seeds, kind="stable")
    is_first = np.empty(len(seeds), bool)
    is_first[order] = (np.diff(seeds[order], prepend=0) != 0) | (
        np.diff(row_indices[order], prepend=-1) != 0
    )
    positions = (seed_indices - offsets[row_indices]).astype(np.int32)
    return pa.record_batch(
        {
            "doc_id": doc_ids.take(row_indices),
            "position": positions,
            "seed": seeds,
            "leads": is_first,
        }
    )


def _build_document_chains(
    rules: PassageRules, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Build each document's chains and list the source blocks needed to align them.

    If a source has only short chains, those that may be false positives request no blocks yet. Their
    surrounding ranges are returned in ``doubts`` for screening. A document is ``covered`` if matches
    from any combination of sources cover ``min_words`` consecutive words.
    """
    margin = rules.reach
    min_bigrams = min_shared_bigrams(rules.min_words, rules.min_identity)
    for batch in filter(len, batches):
        seeds = np.column_stack(
            [
                batch["seeds"].flatten().field(name).to_numpy()
                for name in _MATCHED_SEED_FIELDS
            ]
        )
        seed_counts = batch["seeds"].value_lengths().to_numpy()
        is_candidate = np.concatenate(
            [
                _candidate_seed_mask(rules, doc_seeds)
                for doc_seeds in np.split(seeds, np.cumsum(seed_counts[:-1]))
            ]
        )
        if not is_candidate.any():
            continue
        row_indices, source_ids, matches = _merge_diagonals(
            np.repeat(np.arange(len(batch)), seed_counts)[is_candidate],
            seeds[is_candidate],
        )
        pair_ids = _assign_group_ids(row_indices, source_ids)
        matches, chain_offsets = _group_into_chains(pair_ids, matches)

        first_indices = chain_offsets[:-1]
        last_indices = chain_offsets[1:] - 1
        starts = matches[first_indices, :2]
        ends = matches[last_indices, :2] + matches[last_indices, 2:]
        has_long_chain = np.isin(
            pair_ids[first_indices],
            pair_ids[first_indices][(ends - starts).max(axis=1) > 2 * margin],
        )
        is_uncertain = ~has_long_chain & (
            np.add.reduceat(matches[:, 2] - 1, first_indices) < min_bigrams
        )
        (start, source_start), (end, source_end) = (
            np.maximum(starts[is_uncertain] - margin, 0).T,
            ends[is_uncertain].T + margin,
        )
        block_match_indices, block_ids = _find_nearby_blocks(
            pair_ids, matches, np.repeat(~is_uncertain, np.diff(chain_offsets)), margin
        )

        match_triples = pa.ListArray.from_arrays(
            np.arange(len(matches) + 1) * 3, pa.array(matches.ravel(), pa.int32())
        )
        column_specs = {
            "chains": (
                _CHAIN_TYPE,
                first_indices,
                [pa.ListArray.from_arrays(chain_offsets, match_triples)],
            ),
            "blocks": (_BLOCK_TYPE, block_match_indices, [block_ids]),
            "doubts": (
                _UNCERTAIN_MATCH_TYPE,
                first_indices[is_uncertain],
                [start, end, source_start, source_end],
            ),
        }
        columns = {
            name: _group_records_by_row(
                struct_type,
                [source_ids[match_indices], *fields],
                row_indices[match_indices],
                len(batch),
            )
            for name, (struct_type, match_indices, fields) in column_specs.items()
        }
        is_covered = np.isin(
            np.arange(len(batch)),
            _covered_ranges(row_indices, matches, rules.min_words)[0],
        )
        yield pa.record_batch(
            {"doc_id": batch["doc_id"], "covered": is_covered, **columns}
        ).take(np.unique(row_indices))


def _group_into_chains(
    pair_ids: np.ndarray, matches: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return each (document, source) pair's matches in ``find_collinear_chains`` order, and the chain offsets."""
    matches = matches[
        np.lexsort((matches[:, 1], matches[:, 0], -matches[:, 2], pair_ids))
    ]
    pair_offsets = sizes_to_offsets(np.bincount(pair_ids))
    is_chain_start = np.ones(len(matches) + 1, bool)
    # Matches that all overlap in the source cannot be chained. Each forms its own chain, and the longest ranks first.
    min_source_end = np.minimum.reduceat(
        matches[:, 1] + matches[:, 2], pair_offsets[:-1]
    )
    is_chainable = min_source_end <= np.maximum.reduceat(
        matches[:, 1], pair_offsets[:-1]
    )
    for start, stop in zip(
        pair_offsets[:-1][is_chainable].tolist(),
        pair_offsets[1:][is_chainable].tolist(),
    ):
        chains = find_collinear_chains(
            list(map(Match._make, matches[start:stop].tolist()))
        )
        matches[start:stop].flat = [
            value for chain in chains for match in chain for value in match
        ]
        is_chain_start[start:stop] = [
            not index for chain in chains for index in range(len(chain))
        ]
    return matches, np.flatnonzero(is_chain_start)


def _find_nearby_blocks(
    pair_ids: np.ndarray, matches: np.ndarray, is_selected: np.ndarray, margin: int
) -> tuple[np.ndarray, np.ndarray]:
    """Find the source blocks within ``margin`` words of a selected match.

    Returns match indices and block ids, with blocks deduplicated per (document, source) pair.
    """
    _, source_starts, lengths = matches.T
    first_blocks = np.maximum(source_starts - margin, 0) // _BLOCK_WORDS
    block_counts = np.where(
        is_selected,
        (source_starts + lengths + margin) // _BLOCK_WORDS - first_blocks + 1,
        0,
    )
    match_indices, block_ids = _expand_ranges(first_blocks, block_counts)
    _, unique_indices = np.unique(
        pair_ids[match_indices] << 32 | block_ids, return_index=True
    )
    return match_indices[unique_indices], block_ids[unique_indices]


def _expand_ranges(
    starts: np.ndarray, counts: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Expand each (start, count) range into consecutive integers. Return their range indices and values."""
    range_indices = np.repeat(np.arange(len(counts)), counts)
    return range_indices, (starts - sizes_to_offsets(counts)[:-1])[
        range_indices
    ] + np.arange(len(range_indices))


def _assign_group_ids(*keys: np.ndarray) -> np.ndarray:
    """Assign a zero-based group id to each run of equal keys."""
    return sizes_to_offsets(np.any([key[1:] != key[:-1] for key in keys], axis=0))


def _group_records_by_row(
    struct_type: pa.StructType, fields: list, row_indices: np.ndarray, num_rows: int
) -> pa.ListArray:
    """Group records into one list for each of ``num_rows`` rows. ``row_indices`` must be sorted ascending."""
    records = pa.StructArray.from_arrays(
        fields, [field.name for field in struct_type]
    ).cast(struct_type)
    return pa.ListArray.from_arrays(
        sizes_to_offsets(np.bincount(row_indices, minlength=num_rows)), records
    )


def _candidate_seed_mask(rules: PassageRules, seeds: np.ndarray) -> np.ndarray:
    """Return a mask of a document's matched seeds that could belong to a passage from any source.

    Every n-gram of ``sure_words`` words that occurs in an earlier document is matched, and one edit breaks
    at most ``sure_words`` n-grams. A range with more unmatched n-grams than its edit budget allows cannot
    be a passage.
    """
    overlap = rules.sure_words - 1
    max_unmatched_rate = rules.sure_words * (1 - rules.min_identity)
    starts = seeds[:, 1]
    stops = seeds[:, 1] + seeds[:, 3] - overlap
    size = stops.max() + rules.min_words
    is_unmatched = (
        np.cumsum(
            np.bincount(starts, minlength=size) - np.bincount(stops, minlength=size)
        )
        == 0
    )
    positions = np.arange(size + 1)
    excess = sizes_to_offsets(is_unmatched) - max_unmatched_rate * positions
    # For each starting n-gram, find the end of the longest range that stays within its edit budget.
    ends = (
        np.searchsorted(
            np.minimum.accumulate(excess[::-1])[::-1],
            excess + max_unmatched_rate * overlap + 1e-6,
        )
        - 1
    )
    max_ends = np.maximum.accumulate(
        np.where(ends - positions + overlap >= rules.min_words, ends, 0)
    )
    return max_ends[stops - 1] > starts


def _merge_diagonals(
    row_indices: np.ndarray, seeds: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Merge overlapping or adjacent seeds on the same diagonal (offset from the source) into single matches.

    Returns the row index, source id and ``Match`` fields of each match, sorted by row and source.
    """
    source_ids, starts, source_starts, lengths = seeds.T
    sort_keys = starts, source_starts - starts, source_ids, row_indices
    order = np.lexsort(sort_keys)
    starts, diagonals, source_ids, row_indices, lengths = (
        column[order] for column in (*sort_keys, lengths)
    )
    is_interval_start, ends = _merge_intervals(
        _assign_group_ids(row_indices, source_ids, diagonals), starts, lengths
    )
    starts = starts[is_interval_start]
    return (
        row_indices[is_interval_start],
        source_ids[is_interval_start],
        np.column_stack([starts, starts + diagonals[is_interval_start], ends - starts]),
    )


def _covered_ranges(
    row_indices: np.ndarray, matches: np.ndarray, min_words: int
) -> np.ndarray:
    """Return row indices, starts and ends of ranges of at least ``min_words`` words fully covered by a row's matches."""
    order = np.lexsort((matches[:, 0], row_indices))
    row_indices = row_indices[order]
    starts = matches[order, 0]
    is_interval_start, ends = _merge_intervals(row_indices, starts, matches[order, 2])
    return np.array([row_indices[is_interval_start], starts[is_interval_start], ends])[
        :, ends - starts[is_interval_start] >= min_words
    ]


def _merge_intervals(
    group_ids: np.ndarray, starts: np.ndarray, lengths: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Merge overlapping or adjacent intervals, which must be sorted by group and start.

    Returns a mask of the inputs that start a merged interval, and the end of each merged interval.
    """
    # Offset each group's positions past the previous group's, so one running maximum works for all groups.
    group_offsets = group_ids << 32
    max_ends = np.maximum.accumulate(group_offsets + starts + lengths)
    has_gap = (group_offsets + starts)[1:] > max_ends[:-1]
    return (
        np.append(True, has_gap),
        (max_ends - group_offsets)[np.append(has_gap, True)],
    )


def _fetch_blocks(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in split_batches(batches, "text"):
        word_hashes, offsets = hash_words(batch["text"])
        hashes_by_doc = np.split(word_hashes.astype(_WORD_TYPE), offsets[1:-1])
        blocks = [
            {
                "source_id": source_id,
                "block": block_id,
                "words": doc_hashes[block_id * _BLOCK_WORDS :][:_BLOCK_WORDS].tobytes(),
            }
            for source_id, block_ids, doc_hashes in zip(
                batch["doc_id"].to_pylist(), batch["blocks"].to_pylist(), hashes_by_doc
            )
            for block_id in block_ids
            if block_id * _BLOCK_WORDS < len(doc_hashes)
        ]
        yield pa.RecordBatch.from_pylist(blocks, _FETCHED_SCHEMA)


def _align_documents(
    rules: PassageRules, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in split_batches(batches, "text"):
        word_hashes, offsets = hash_words(batch["text"])
        removed_mask = np.zeros(len(word_hashes), bool)
        hashes_by_doc, masks_by_doc = np.split(
            word_hashes.astype(_WORD_TYPE), offsets[1:-1]
        ), np.split(removed_mask, offsets[1:-1])
        passages = [
            (
                _align_document(rules, doc_hashes, chains.values, blocks, doc_mask)
                if blocks
                else []
            )
            for doc_hashes, chains, blocks, doc_mask in zip(
                hashes_by_doc,
                batch["chains"],
                batch["fetched"].to_pylist(),
                masks_by_doc,
            )
        ]
        unresolved_ngrams = _find_open_runs(
            rules, word_hashes, offsets, batch["chains"], removed_mask
        )
        yield pa.record_batch(
            [
                batch["doc_id"],
                batch["text_hash"],
                pa.array(passages, _PASSAGES_TYPE),
                unresolved_ngrams,
            ],
            _ALIGNED_SCHEMA,
        )


def _align_document(
    rules: PassageRules,
    word_hashes: np.ndarray,
    chains: pa.StructArray,
    blocks: list[dict],
    removed_mask: np.ndarray,
) -> list[dict]:
    """Align a document's chains and return the passages, marking their words in ``removed_mask`` in place.

    Chains already covered by passages from longer chains are skipped.
    """
    blocks_by_source = {
        source_id: list(source_blocks)
        for source_id, source_blocks in groupby(blocks, itemgetter("source_id"))
    }
    all_matches, chain_offsets = _flatten_chain_matches(chains)
    longest_first = np.argsort(
        -np.add.reduceat(all_matches[:, 2], chain_offsets[:-1]), kind="stable"
    )
    ranked_chains = np.column_stack(
        [chains.field("source_id"), chain_offsets[:-1], chain_offsets[1:]]
    )[longest_first].tolist()
    passages = []
    negative_cache = set()
    cached_source_id = None
    for source_id, chain_start, chain_stop in ranked_chains:
        if source_id not in blocks_by_source:
            continue
        matches = list(map(Match._make, all_matches[chain_start:chain_stop].tolist()))
        if passages and all(
            removed_mask[match.start : match.end].all() for match in matches
        ):
            continue
        # A repeated phrase produces many chains with the same context and therefore the same result, so cache failures.
        context_start = max(matches[0].start - rules.reach, 0)
        context_hash = xxhash.xxh3_128_digest(
            word_hashes[context_start : matches[-1].end + rules.reach]
        )
        cache_key = (
            source_id,
            context_hash,
            *((start - context_start, *rest) for start, *rest in matches),
        )
        if cache_key in negative_cache:
            continue
        negative_cache.add(cache_key)
        if source_id != cached_source_id:
            cached_source_id = source_id
            source_hashes = _assemble_source_words(blocks_by_source[source_id])
        for alignment in align_chain(
            word_hashes,
            source_hashes,
            matches,
            rules.min_words,
            rules.min_identity,
            rules.reach,
        ):
            passages.append(alignment._asdict() | {"source_id": source_id})
            removed_mask[alignment.start : alignment.end] = True
            negative_cache.discard(cache_key)
    return passages


def _assemble_source_words(blocks: list[dict]) -> np.ndarray:
    """Assemble a source's word hashes through its last fetched block. Unfetched words are -1, so they never match."""
    source_hashes = np.full((blocks[-1]["block"] + 1) * _BLOCK_WORDS, -1)
    for block in blocks:
        block_hashes = np.frombuffer(block["words"], _WORD_TYPE)
        source_hashes[block["block"] * _BLOCK_WORDS :][
            : len(block_hashes)
        ] = block_hashes
    return source_hashes


def _flatten_chain_matches(chains: pa.StructArray) -> tuple[np.ndarray, np.ndarray]:
    """Flatten the chains into one array of ``Match`` fields, and return it with the chain offsets."""
    matches = chains.field("matches")
    return matches.flatten().flatten().to_numpy().reshape(-1, 3), sizes_to_offsets(
        np.diff(matches.offsets.to_numpy())
    )


def _find_open_runs(
    rules: PassageRules,
    word_hashes: np.ndarray,
    offsets: np.ndarray,
    chains: pa.ListArray,
    removed_mask: np.ndarray,
) -> pa.ListArray:
    """Find each text's unresolved n-grams: ``min_words`` words fully covered by matches but not fully removed.

    Every short n-gram in an exact duplicate is matched, so no other n-gram can be an exact duplicate.
    Each result contains the n-gram's position, hash and first sparse seed.
    """
    if rules.seed_words + rules.seed_spacing - 1 > rules.min_words:
        return pa.array([[]] * len(chains), _OPEN_RUNS_TYPE)
    matches, chain_offsets = _flatten_chain_matches(chains.flatten())
    row_indices = np.repeat(
        np.arange(len(chains)),
        np.diff(chain_offsets[sizes_to_offsets(chains.value_lengths())]),
    )
    row_indices, starts, ends = _covered_ranges(row_indices, matches, rules.min_words)
    # Texts with the same id share their chains, so a match can extend past the end of one of them.
    ends = np.minimum(ends, np.diff(offsets)[row_indices])
    range_indices, positions = _expand_ranges(starts, np.maximum(ends - starts, 0))
    row_indices = row_indices[range_indices]
    ngram_starts = np.flatnonzero(positions + rules.min_words <= ends[range_indices])
    covered_hashes = word_hashes[offsets[row_indices] + positions]
    retained_prefix_sum = sizes_to_offsets(
        ~removed_mask[offsets[row_indices] + positions]
    )
    ngram_starts = ngram_starts[
        retained_prefix_sum[ngram_starts + rules.min_words]
        > retained_prefix_sum[ngram_starts]
    ]
    ngram_hashes = hash_ngrams(covered_hashes, rules.seed_words)
    seeds = (
        hash_ngrams(covered_hashes, rules.min_words)[ngram_starts],
        ngram_hashes[
            _minimisers(rules, ngram_hashes, positions[: len(ngram_hashes)])[
                ngram_starts
            ]
        ],
    )
    fields = [positions[ngram_starts], *np.array(seeds).view(np.int64)]
    return _group_records_by_row(
        _OPEN_RUNS_TYPE.value_type, fields, row_indices[ngram_starts], len(chains)
    )


def _outside_ranges_mask(ranges: list[dict], num_words: int) -> np.ndarray:
    mask = np.ones(num_words, bool)
    for word_range in ranges:
        mask[word_range["start"] : word_range["end"]] = False
    return mask


def _remove_passages_from_documents(
    batches: Iterable[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    for batch in split_batches(batches, "text"):
        docs = [
            doc | _remove_passages(doc["text"], doc["passages"])
            for doc in batch.to_pylist()
        ]
        yield pa.RecordBatch.from_pylist(docs, batch.schema)


def _remove_passages(text: str, passages: list[dict]) -> dict:
    """Return the text without the passages and the removed word count. Remaining words keep their leading whitespace."""
    parts = re.split(f"({WORD_PATTERN})", text)
    keep_mask = _outside_ranges_mask(passages, len(parts) // 2).tolist()
    separators = list(compress(parts[::2], keep_mask))
    words = compress(parts[1::2], keep_mask)
    remaining_text = (
        "".join(map(str.__add__, [parts[0], *separators[1:]], words)) + parts[-1]
        if separators
        else ""
    )
    return {"text": remaining_text, "removed_words": len(keep_mask) - len(separators)}
