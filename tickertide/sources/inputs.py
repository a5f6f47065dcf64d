"""Readers for the input tables, using explicit schemas."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.types import StructType

from tickertide import schemas


def scan_table(
    spark: SparkSession,
    path: str,
    schema: StructType,
    columns: Sequence[str] | None = None,
    where: Column | None = None,
) -> DataFrame:
    """Read a Parquet table with optional column pruning and predicate pushdown."""
    df = spark.read.schema(schema).parquet(path)
    if where is not None:
        df = df.filter(where)
    return df.select(*columns) if columns else df


def read_landing(
    spark: SparkSession, landing_dir: str, schema: StructType
) -> DataFrame:
    """Stream the Parquet files that land in a directory or its subdirectories."""
    return (
        spark.readStream.schema(schema)
        .option("recursiveFileLookup", "true")
        .parquet(landing_dir)
    )


@dataclass(frozen=True)
class Inputs:
    """Input tables under ``folder``, each stored as a file or directory named ``<name>.parquet``.

    If ``streaming`` is set, each table's directory is read as a streaming file source.
    """

    spark: SparkSession
    folder: str
    streaming: bool = False

    @property
    def mentions(self) -> DataFrame:
        """The scanner's raw hourly rows."""
        return self._read("mention_hours", schemas.MENTION_HOURS_SCHEMA)

    @property
    def deliveries(self) -> DataFrame:
        """The scanner's rows as messages, with at-least-once delivery."""
        return self._read("mention_deliveries", schemas.MENTION_DELIVERIES_SCHEMA)

    @property
    def copied_ids(self) -> DataFrame:
        """The ids copied by previous ingest runs."""
        return self._read("copied_ids", schemas.COPIED_IDS_SCHEMA)

    @property
    def dictionary(self) -> DataFrame:
        """The ticker lookup table. If several tickers match, the lowest priority value takes precedence."""
        return self._read("ticker_dictionary", schemas.TICKER_DICTIONARY_SCHEMA)

    @property
    def listing_pages(self) -> DataFrame:
        """Raw responses from the market listings feed."""
        return self._read("listing_pages", schemas.FEED_PAGES_SCHEMA)

    @property
    def quote_pages(self) -> DataFrame:
        """Raw responses from the hourly quote feed."""
        return self._read("quote_pages", schemas.FEED_PAGES_SCHEMA)

    @property
    def coin_requests(self) -> DataFrame:
        """The coins requested from the quote feed."""
        return self._read("coin_requests", schemas.COIN_REQUESTS_SCHEMA)

    def _read(self, name: str, schema: StructType) -> DataFrame:
        read_fn = read_landing if self.streaming else scan_table
        return read_fn(self.spark, f"{self.folder}/{name}.parquet", schema)
