"""An exact Jaccard self-join of documents on their word shingles, using PartEnum signatures.

1. Documents with identical shingles are deduplicated into one set.
2. Sets with too many shingles that occur in no other set cannot have a match, and are pruned.
3. The remaining sets are bucketed by signature. Each set skips as many of its largest buckets as
   it can without missing a match.
4. Similar sets share many buckets, so overlapping buckets are merged into one candidate group (the
   ``home`` column). A set is then shuffled once per group rather than once per bucket or pair.
5. The sets in each group are compared exactly. Large groups are split into tiles of bounded size.

Shingles are compared by their 64-bit hashes.
"""

from collections.abc import Iterable, Iterator
from functools import partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tickertide.functions.numbers import ceil_div
from tickertide.llm.batches import (
    to_binary_array,
    make_block_udf,
    split_batches,
    sizes_to_offsets,
)
from tickertide.llm.partenum import PartEnum
from tickertide.llm.words import hash_ngrams, hash_words
from tickertide.operators.components import find_component_roots
from tickertide.operators.joins import lookup_join
from tickertide.operators.ordering import first_by_key
from tickertide.session import get_shuffle_partitions
from tickertide.sources.scratch import stage, stage_and_measure

# Minimum weight of a set when sizing tiles, which bounds the number of comparisons per tile.
_MIN_WEIGHT = 256


class JaccardJoin:
    """A similarity self-join of ``docs``. The constructor runs candidate generation eagerly.

    A document's set contains its distinct n-grams of ``shingle_words`` words, or all of its words as
    one shingle if it has fewer. Two documents are linked if the intersection of their sets is at least
    ``percent`` per cent of the union. A text that is null or has no words matches nothing.
    Every row counts as a document, even if its id is null or duplicated. Only ``doc_id`` and ``text``
    are read. A task compares at most about twice ``tile_shingles`` shingles at a time.
    """

    def __init__(
        self,
        docs: DataFrame,
        shingle_words: int = 5,
        percent: int = 80,
        tile_shingles: int = 2**19,
    ):
        if not 0 < percent <= 100:
            raise ValueError("percent must be from 1 to 100")
        self._docs = docs
        self._words = shingle_words
        self._scheme = PartEnum(percent)
        self._tile = tile_shingles
        summary_udf = make_block_udf(
            lambda: partial(_summarize_shingle_sets, shingle_words),
            "struct<digest binary, size long>",
        )
        summaries = docs.select(
            _row_key().alias("key"), summary_udf("text").alias("set")
        ).select("key", "set.*")
        self._rows = stage(summaries)
        sets = (
            self._rows.filter("size > 0")
            .groupBy("digest", "size")
            .agg(F.min("key").alias("key"), F.count("*").alias("rows"))
            .withColumn("set_id", F.monotonically_increasing_id())
        )
        self._sets, total_shingles = stage_and_measure(sets, F.sum("size"))

        serialize_udf = make_block_udf(
            lambda: partial(_serialize_shingle_sets, shingle_words), "binary"
        )
        texts = self._texts_of(self._not_isolated(total_shingles or 0)).dropDuplicates(
            ["set_id"]
        )
        self._contents = stage(
            texts.select("set_id", "size", serialize_udf("text").alias("shingles"))
        )
        self._members, self._any_home_is_cut = self._homes(self._buckets())

    def components(self) -> DataFrame:
        """Return one row per document: ``doc_id``, ``n_shingles``, ``component_id`` and ``component_size``.

        ``component_id`` is the smallest id in the document's connected component, including its own.
        """
        return self._grouped_rows().select(
            "key.doc_id",
            F.col("size").alias("n_shingles"),
            F.col("keeper.doc_id").alias("component_id"),
            "component_size",
        )

    def survivors(self) -> DataFrame:
        """Return the deduplicated input: exactly one row per component, with the component's smallest id."""
        dupes = (
            self._grouped_rows()
            .filter("component_size > 1")
            .groupBy("key", "keeper")
            .count()
        )
        dupes = dupes.filter("key != keeper or count > 1").select(
            "key", F.expr("key = keeper").alias("stays_once")
        )
        flagged = lookup_join(
            self._docs.select(F.struct("*").alias("doc"), _row_key().alias("key")),
            dupes,
            ["key"],
        )
        deduplicated = first_by_key(
            flagged.filter("stays_once"), ["key"], [F.to_json("doc")]
        )
        return (
            flagged.filter("stays_once is null")
            .unionByName(deduplicated)
            .select("doc.*")
        )

    def classes(self) -> DataFrame:
        """Return one row per document: ``doc_id`` and ``class_id``, the smallest id with the same shingle set."""
        first_keys = self._sets.filter("rows > 1").select(
            "digest", F.col("key").alias("first")
        )
        class_id = F.coalesce("first", "key")["doc_id"]
        return lookup_join(self._rows, first_keys, ["digest"]).select(
            "key.doc_id", class_id.alias("class_id")
        )

    def links(self) -> DataFrame:
        """Return every similar pair of ``classes``: ``class_id``, a greater ``other_id``, and ``jaccard``."""
        pairs = self._compare(
            self._crossed(self._members.withColumn("stray", F.lit(True))),
            every_pair=True,
        ).distinct()
        for side in ("one", "other"):
            doc_ids = self._sets.join(self._contents, "set_id", "left_semi").select(
                "set_id", "key.doc_id"
            )
            pairs = lookup_join(pairs, doc_ids.toDF(side, f"{side}_doc"), [side])
        id_cols = ("one_doc", "other_doc")
        return pairs.select(
            F.least(*id_cols).alias("class_id"),
            F.greatest(*id_cols).alias("other_id"),
            "jaccard",
        )

    def _texts_of(self, sets: DataFrame) -> DataFrame:
        texts = self._docs.select(_row_key().alias("key"), "text")
        return (
            lookup_join(texts, sets.select("key", "set_id", "size"), ["key"])
            .filter("set_id is not null")
            .drop("key")
        )

    def _not_isolated(self, total_shingles: int) -> DataFrame:
        """Filter out sets that provably have no match.

        A set has no match if more than ``100 - percent`` per cent of its shingles are unique to it.
        Sampling a slice of the hash range, with hashes truncated to suit the corpus size, can only
        undercount unique shingles, so a set that has a match is never pruned.
        """
        max_percent = 100 - self._scheme.percent
        probe = partial(
            _probe_shingles,
            self._words,
            min(1.75 * max_percent / 100, 1),
            total_shingles.bit_length() + 5,
        )
        counts = (
            self._texts_of(self._sets)
            .mapInArrow(probe, "set_id long, shingle long")
            .groupBy("shingle")
            .agg(F.count("*").alias("holders"), F.min("set_id").alias("set_id"))
            .filter("holders = 1")
            .groupBy("set_id")
            .agg(F.count("*").alias("own"))
        )
        return self._sets.join(counts, "set_id", "left").filter(
            100 * F.zeroifnull("own") <= max_percent * F.col("size")
        )

    def _buckets(self) -> DataFrame:
        """Assign each ``set_id`` to buckets, identified by ``pivot``, the smallest set id with the signature."""
        signature_fn = partial(_compute_signatures, self._scheme)
        signatures = self._contents.mapInArrow(
            signature_fn, "set_id long, band int, spare int, signature long"
        )
        buckets = stage(
            signatures.groupBy("signature")
            .agg(
                F.count("*").alias("holders"),
                F.min("set_id").alias("pivot"),
                F.max("set_id").alias("last"),
            )
            .filter("holders > 1")
            # The min and max already identify both sets in a bucket of two, so it needs no join.
            .withColumn("signature", F.when(F.col("holders") > 2, F.col("signature")))
            .distinct()
        )
        pair_buckets = buckets.filter("holders = 2").select(
            F.explode(F.array("pivot", "last")).alias("set_id"), "pivot"
        )
        # Prefix filter: all sets use the same order, so two that share n signatures still match after skipping n - 1.
        frequency_window = Window.partitionBy("set_id", "band").orderBy(
            F.desc("holders"), "signature"
        )
        large_buckets = (
            lookup_join(
                signatures, buckets.filter("holders > 2").drop("last"), ["signature"]
            )
            .filter("holders is not null")
            .withColumn("place", F.row_number().over(frequency_window))
            .filter("place > spare")
        )
        return stage(
            pair_buckets.unionByName(large_buckets.select("set_id", "pivot")).distinct()
        )

    def _homes(self, buckets: DataFrame) -> tuple[DataFrame, bool]:
        """Merge overlapping buckets into candidate groups.

        Return the members (``home``, ``set_id``, ``weight`` and the group's partition count,
        ``strips``) and whether any group needs more than one partition.
        """
        labelled = buckets.withColumn(
            "label", F.min("pivot").over(Window.partitionBy("set_id"))
        )
        groups = labelled.groupBy("pivot").agg(
            F.min("label").alias("home"), F.count("*").alias("sets")
        )
        weights = self._contents.select(
            "set_id", F.greatest("size", F.lit(_MIN_WEIGHT)).alias("weight")
        )
        members = (
            lookup_join(buckets, groups.filter("sets > 1"), ["pivot"])
            .select("home", "set_id")
            .dropna()
        )
        members = stage(members.distinct().join(weights, "set_id"))
        partition_counts = members.groupBy("home").agg(
            ceil_div(F.sum("weight"), self._tile).alias("strips")
        )
        split_groups, split_count = stage_and_measure(
            partition_counts.filter("strips > 1"), F.count("*")
        )
        if not split_count:
            return members.withColumn("strips", F.lit(1)), False
        return lookup_join(members, split_groups, ["home"]).fillna(1, ["strips"]), True

    def _roots(self) -> DataFrame:
        """Map each non-root ``set_id`` to its ``root``, the smallest set id in its connected component.

        A large group is first hash-partitioned with two different salts, which connects nearly all
        of a cluster of near-duplicates at linear cost. Only the sets outside the group's largest
        component (flagged ``stray``) are then compared with all of its members.
        """
        salt = F.explode(F.sequence(F.lit(0), F.least(F.col("strips") - 1, F.lit(1))))
        tiles = self._members.withColumn("row", salt).withColumn(
            "column", _hash_bucket("strips", "row")
        )
        roots = find_component_roots(self._compare(tiles).select("one", "other")).toDF(
            "set_id", "root"
        )
        if not self._any_home_is_cut:
            return roots
        members = self._members.filter("strips > 1").join(roots, "set_id", "left")
        members = stage(members.withColumn("root", F.coalesce("root", "set_id")))
        sizes = members.groupBy("home", "root").count()
        largest = sizes.groupBy("home").agg(
            F.max(F.struct("count", "root"))["root"].alias("largest")
        )
        flagged = lookup_join(members, largest, ["home"]).withColumn(
            "stray", F.col("root") != F.col("largest")
        )
        extra_edges = self._compare(self._crossed(flagged)).select("one", "other")
        return find_component_roots(roots.union(extra_edges)).toDF("set_id", "root")

    def _crossed(self, members: DataFrame) -> DataFrame:
        """Build tiles that cover the cross product of each group's ``stray`` members with all of its members."""
        tile_rows = (
            members.filter("stray")
            .groupBy("home")
            .agg(ceil_div(F.sum("weight"), self._tile).alias("rows"))
        )
        members = lookup_join(members, tile_rows, ["home"]).filter("rows is not null")

        def explode_range(count_col: str) -> Column:
            return F.explode(F.sequence(F.lit(0), F.col(count_col) - 1))

        left = members.filter("stray")
        left = left.select(
            "home",
            "set_id",
            _hash_bucket("rows").alias("row"),
            explode_range("strips").alias("column"),
        )
        right = members.select(
            "home",
            "set_id",
            explode_range("rows").alias("row"),
            _hash_bucket("strips").alias("column"),
        )
        return left.unionByName(right).distinct()

    def _compare(self, tiles: DataFrame, every_pair: bool = False) -> DataFrame:
        tile_keys = ["home", "row", "column"]
        scheme = self._scheme
        return (
            tiles.select(*tile_keys, "set_id")
            .join(self._contents, "set_id")
            .repartition(get_shuffle_partitions(tiles.sparkSession), *tile_keys)
            .groupBy(*tile_keys)
            .applyInArrow(
                lambda tile: _find_similar_pairs_in_tile(scheme, every_pair, tile),
                "one long, other long, jaccard double",
            )
        )

    def _grouped_rows(self) -> DataFrame:
        """Return each row's ``key`` and ``size``, with the smallest key in its component as ``keeper``."""
        sets = self._sets.join(self._roots(), "set_id", "left").withColumn(
            "root", F.coalesce("root", "set_id")
        )
        components = sets.groupBy("root").agg(
            F.min("key").alias("keeper"), F.sum("rows").alias("component_size")
        )
        duplicate_sets = lookup_join(
            sets, components.filter("component_size > 1"), ["root"]
        ).filter("keeper is not null")
        rows = lookup_join(
            self._rows,
            duplicate_sets.select("digest", "keeper", "component_size"),
            ["digest"],
        )
        return rows.withColumn("keeper", F.coalesce("keeper", "key")).fillna(
            1, ["component_size"]
        )


def _row_key() -> Column:
    """Build a row key from the id and a hash of the text. It sorts by id, nulls last."""
    return F.struct(
        F.isnull("doc_id").alias("nameless"),
        "doc_id",
        F.xxhash64("text").alias("text_hash"),
    )


def _hash_bucket(count_col: str, *salt_cols: str) -> Column:
    return F.pmod(F.xxhash64("set_id", *salt_cols), F.col(count_col))


def _shingle_sets(length: int, texts: pa.Array) -> list[np.ndarray]:
    """Return the sorted, distinct shingle hashes of each text."""
    word_hashes, offsets = hash_words(texts)
    ngram_hashes = hash_ngrams(word_hashes, length)
    sets = []
    for start, stop in pairwise(offsets.tolist()):
        if stop - start >= length:
            shingles = np.sort(ngram_hashes[start : stop - length + 1])
            sets.append(shingles[np.append(True, shingles[1:] != shingles[:-1])])
        else:
            sets.append(hash_ngrams(word_hashes[start:stop], max(stop - start, 1)))
    return sets


def _summarize_shingle_sets(length: int, texts: pa.Array) -> pa.Array:
    sets = _shingle_sets(length, texts)
    digests = pa.array(
        [xxhash.xxh3_128_digest(shingles.tobytes()) for shingles in sets], pa.binary()
    )
    return pa.StructArray.from_arrays(
        [digests, pa.array(map(len, sets), pa.int64())], ["digest", "size"]
    )


def _serialize_shingle_sets(length: int, texts: pa.Array) -> pa.Array:
    sets = _shingle_sets(length, texts)
    return to_binary_array(
        np.concatenate(sets), sizes_to_offsets([len(shingles) for shingles in sets])
    )


def _probe_shingles(
    length: int, share: float, hash_bits: int, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for block in split_batches(batches, "text"):
        sets = _shingle_sets(length, block["text"])
        set_ids = np.repeat(block["set_id"].to_numpy(), [len(s) for s in sets])
        shingles = np.concatenate(sets)
        is_sampled = shingles >> 32 < int(share * 2**32)
        truncated = shingles[is_sampled] & (2 ** min(hash_bits, 63) - 1)
        yield pa.record_batch(
            {"set_id": set_ids[is_sampled], "shingle": truncated.view(np.int64)}
        )


def _compute_signatures(
    scheme: PartEnum, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for block in split_batches(batches, "shingles"):
        metadata, signatures = [], []
        for set_id, serialized in zip(
            block["set_id"].to_pylist(), block["shingles"].to_pylist()
        ):
            shingles = np.frombuffer(serialized, np.uint64)
            for band in scheme.bands(len(shingles)):
                metadata.append(
                    (set_id, band, scheme.shared_signatures(len(shingles), band) - 1)
                )
                signatures.append(scheme.signatures(shingles, band))
        set_ids, bands, skips = np.repeat(
            np.array(metadata).T, [len(s) for s in signatures], axis=1
        )
        columns = [
            set_ids,
            bands.astype(np.int32),
            skips.astype(np.int32),
            np.concatenate(signatures).view(np.int64),
        ]
        yield pa.record_batch(columns, ["set_id", "band", "spare", "signature"])


def _find_similar_pairs_in_tile(
    scheme: PartEnum, every_pair: bool, tile: pa.Table
) -> pa.Table:
    """Return a tile's similar pairs or, without ``every_pair``, pair each non-root set with its component's root.

    One set at a time is compared with all pending sets. When only connectivity matters, a set is
    removed from those pending as soon as it matches, so a cluster of near-duplicates takes a few passes.
    """
    tile = tile.sort_by("set_id")
    ids = tile["set_id"].to_numpy()
    sizes = tile["size"].to_numpy()
    distinct, codes = np.unique(
        np.frombuffer(b"".join(tile["shingles"].to_pylist()), np.uint64),
        return_inverse=True,
    )
    offsets = sizes_to_offsets(sizes)
    in_probe = np.zeros(len(distinct), np.int32)
    pending = np.arange(len(ids))
    pending_codes = codes
    stack = []
    pairs = []
    while len(pending) > (0 if stack else 1):
        if not stack:
            root, pending, pending_codes = (
                pending[0],
                pending[1:],
                pending_codes[sizes[pending[0]] :],
            )
            stack = [root]
        probe = stack.pop()
        probe_codes = codes[offsets[probe] : offsets[probe + 1]]
        in_probe[probe_codes] = 1
        overlaps = np.add.reduceat(
            in_probe[pending_codes],
            sizes_to_offsets(sizes[pending])[:-1],
            dtype=np.int32,
        ).astype(np.int64)
        in_probe[probe_codes] = 0
        is_similar = scheme.is_similar(overlaps, sizes[probe], sizes[pending])
        for other, overlap in zip(pending[is_similar], overlaps[is_similar]):
            jaccard = (
                overlap / (sizes[probe] + sizes[other] - overlap)
                if probe == root
                else None
            )
            pairs.append({"one": ids[root], "other": ids[other], "jaccard": jaccard})
        if is_similar.any() and not every_pair:
            stack += pending[is_similar].tolist()
            pending, pending_codes = (
                pending[~is_similar],
                pending_codes[np.repeat(~is_similar, sizes[pending])],
            )
    return pa.Table.from_pylist(
        pairs,
        pa.schema({"one": pa.int64(), "other": pa.int64(), "jaccard": pa.float64()}),
    )
