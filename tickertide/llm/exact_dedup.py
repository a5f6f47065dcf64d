"""Streaming exact deduplication of documents, using only built-in Spark operators.

A streaming aggregation keeps one entry per digest in the RocksDB state store. It has no watermark,
so entries never expire. Each entry holds the id and storage location of the first document with that
digest, never the text itself. When a later document has the same digest, both texts are fetched
by their locators and compared in full, so a hash collision cannot merge distinct texts.
"""

import posixpath
import string
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, DataFrameReader, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamReader, StreamingQuery

from tickertide.operators.joins import filter_by_keys, lookup_join, salted_join
from tickertide.sources.files import Location
from tickertide.sources.scratch import stage
from tickertide.streaming.batches import Run

# The digest and variant uniquely identify a document's text. The variant is null if the text equals
# the first one seen with that digest; otherwise it holds the full case-folded text.
_LEDGER_SCHEMA = "doc_id long, locator struct<file: string, row: long>, content struct<digest: string, variant: string>"


def fold_ascii_case(text: Column) -> Column:
    """Lowercase only the ASCII letters A-Z in ``text``. Null becomes an empty string."""
    text = F.coalesce(text, F.lit(""))
    translated = F.translate(text, string.ascii_uppercase, string.ascii_lowercase)
    return F.when(F.octet_length(text) == F.length(text), F.lower(text)).otherwise(
        translated
    )


def sha256(text: Column) -> Column:
    """Return the SHA-256 digest of UTF-8 text as a lowercase hex string."""
    return F.sha2(text, 256)


@dataclass(frozen=True)
class ExactDedup:
    """Deduplicates the Parquet file or directory ``source``, storing its state in ``folder``.

    Only ``doc_id`` and ``text`` are read. Ingested files must be immutable, since the state references
    their rows. Texts are compared after ``fold_ascii_case``, so null equals the empty string.
    """

    spark: SparkSession
    source: str
    folder: str
    digest: Callable[[Column], Column] = sha256

    def start(self, interval: str | None = None) -> StreamingQuery:
        """Start ingesting new files. Without a trigger ``interval``, stop once all available files are processed."""
        documents_df = self._documents(self.spark.readStream)
        incoming_df = documents_df.select(
            "doc_id",
            "locator",
            self.digest(fold_ascii_case(F.col("text"))).alias("digest"),
        )
        # The batch timestamp is stored in the checkpoint, so a replay selects the same first document.
        timestamped_df = incoming_df.withColumn("seen_at", F.current_timestamp())
        first_seen_df = timestamped_df.groupBy("digest").agg(
            F.min(F.struct("seen_at", "doc_id", "locator")).alias("first")
        )
        combined_df = incoming_df.unionByName(first_seen_df, allowMissingColumns=True)
        return Run(f"{self.folder}/checkpoint", interval).each_batch(
            combined_df, self._record, "update"
        )

    def decisions(self) -> DataFrame:
        """Return one row per ingested document: ``doc_id``, ``keep_id``, ``group_size``, ``kept`` and ``digest``.

        Each duplicate group keeps the row with the largest ``doc_id``. Null ids sort lowest, and ties
        are broken by the largest locator, so each group has exactly one kept row.
        """
        ledger_df = self.spark.createDataFrame([], _LEDGER_SCHEMA)
        if Location(self.spark, self._ledger_path).exists():
            ledger_df = self.spark.read.schema(_LEDGER_SCHEMA).parquet(
                self._ledger_path
            )
        # Deduplicate the ledger, since a replayed batch appends the same rows again.
        ledger_df = stage(ledger_df.distinct())
        row_key = F.struct("doc_id", "locator")
        groups_df = ledger_df.groupBy("content").agg(
            F.max(row_key).alias("keeper"), F.count("*").alias("size")
        )
        canonical_key = F.coalesce("keeper", row_key)
        return lookup_join(ledger_df, groups_df.filter("size > 1"), ["content"]).select(
            "doc_id",
            canonical_key["doc_id"].alias("keep_id"),
            F.coalesce("size", F.lit(1)).alias("group_size"),
            (canonical_key["locator"] == F.col("locator")).alias("kept"),
            "content.digest",
        )

    @property
    def _ledger_path(self) -> str:
        return f"{self.folder}/ledger"

    def _record(self, batch_df: DataFrame, _batch_id: int) -> None:
        """Join a micro-batch's documents to their state entries, resolve collisions and append to the ledger."""
        batch_df = stage(batch_df)
        incoming_df = batch_df.filter(F.col("first").isNull()).drop("first")
        first_seen_df = batch_df.filter(F.col("first").isNotNull()).select(
            "digest", F.col("first.locator").alias("original")
        )
        incoming_df = stage(
            salted_join(incoming_df, first_seen_df, ["digest"], ["locator"])
        )
        candidates_df = incoming_df.filter(
            F.col("locator") != F.col("original")
        ).select("locator", "original")
        resolved_df = lookup_join(
            incoming_df, self._collisions(candidates_df), ["locator"]
        )
        ledger_df = resolved_df.select(
            "doc_id", "locator", F.struct("digest", "variant").alias("content")
        )
        ledger_df.write.mode("append").parquet(self._ledger_path)

    def _collisions(self, candidates_df: DataFrame) -> DataFrame:
        """Return the ``locator`` and case-folded text of each duplicate candidate that differs from its original."""
        files_df = candidates_df.select(
            F.explode(F.array("locator.file", "original.file"))
        ).distinct()
        # The driver already holds the full file listing. Collecting these paths lets the scan prune the rest.
        documents_df = self._documents(
            candidates_df.sparkSession.read, [file for (file,) in files_df.collect()]
        )
        candidate_docs_df = lookup_join(
            documents_df, candidates_df, ["locator"]
        ).filter(F.col("original").isNotNull())
        originals_df = documents_df.select(
            F.col("locator").alias("original"), F.col("text").alias("original_text")
        )
        pairs_df = salted_join(
            candidate_docs_df,
            filter_by_keys(originals_df, candidates_df.select("original")),
            ["original"],
            ["locator"],
        )
        text = F.col("text")
        original_text = F.col("original_text")
        collisions_df = pairs_df.filter(
            ~text.eqNullSafe(original_text)
            & (fold_ascii_case(text) != fold_ascii_case(original_text))
        )
        return collisions_df.select("locator", fold_ascii_case(text).alias("variant"))

    def _documents(
        self, reader: DataFrameReader | DataStreamReader, files: list[str] | None = None
    ) -> DataFrame:
        # A streaming file source accepts a single file only when its path is a glob pattern.
        parent, name = posixpath.split(self.source.rstrip("/"))
        reader = reader.schema("doc_id long, text string").option(
            "recursiveFileLookup", "true"
        )
        df = reader.parquet(
            posixpath.join(parent, f"{{{name}}}") if files is None else self.source
        )
        if files is not None:
            df = df.filter(F.col("_metadata.file_path").isin(files))
        locator = F.struct(
            F.col("_metadata.file_path").alias("file"),
            F.col("_metadata.row_index").alias("row"),
        )
        return df.select("doc_id", "text", locator.alias("locator"))
