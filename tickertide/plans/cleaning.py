"""Normalisation of raw tickers into the canonical symbols used as keys downstream."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickertide.functions.numbers import finite
from tickertide.functions.symbols import normalize_symbol
from tickertide.operators.columns import conform_schema
from tickertide.operators.filters import (
    get_timestamp_bounds,
    filter_valid_symbols,
    drop_null_timestamps,
)
from tickertide.operators.joins import anti_join
from tickertide.operators.ordering import limit_batch
from tickertide.operators.prefixes import longest_prefix_match
from tickertide.schemas import MENTIONS_SCHEMA
from tickertide.sources.inputs import Inputs
from tickertide.sources.scratch import stage


def clean_rows(raw_df: DataFrame, dictionary: DataFrame) -> DataFrame:
    """Normalise ``symbol``, keep the original as ``raw_symbol``, and replace non-finite measures with null.

    Other columns pass through. No rows are dropped or aggregated: variants of one ticker remain
    separate rows, and an invalid ticker becomes ``NOT_A_SYMBOL``.
    """
    raw_symbol = F.col("symbol")
    symbol_cols = {
        "raw_symbol": raw_symbol,
        "symbol": normalize_symbol(raw_symbol, F.col("token")),
    }
    measure_cols = {
        name: finite(F.col(name))
        for name in ("count", "sentiment")
        if name in raw_df.columns
    }
    return (
        longest_prefix_match(raw_df, dictionary)
        .withColumns(symbol_cols | measure_cols)
        .drop("token")
    )


def clean_mentions(raw_df: DataFrame, dictionary: DataFrame) -> DataFrame:
    """Clean every raw row and conform the result to ``MENTIONS_SCHEMA``."""
    return conform_schema(clean_rows(raw_df, dictionary), MENTIONS_SCHEMA)


def clean_ingest(
    raw_df: DataFrame,
    ingested_df: DataFrame,
    dictionary: DataFrame,
    limit: int | None = None,
) -> DataFrame:
    """Clean rows of any age whose id is not in ``ingested_df``, taking only the oldest ``limit`` if given."""
    return clean_mentions(
        stage(
            limit_batch(
                anti_join(conform_schema(raw_df, MENTIONS_SCHEMA), ingested_df), limit
            )
        ),
        dictionary,
    )


def valid_mentions(raw_df: DataFrame, dictionary: DataFrame) -> DataFrame:
    """Return the cleaned rows that have a timestamp and a valid ticker. These are the input to reports."""
    return filter_valid_symbols(drop_null_timestamps(clean_rows(raw_df, dictionary)))


def read_valid_mentions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the input tables in ``data_dir`` and return their ``valid_mentions``."""
    inputs = Inputs(spark, data_dir)
    return valid_mentions(inputs.mentions, inputs.dictionary)


def read_cleaned_history(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, int, int]:
    """Read and clean the mentions in ``data_dir``, and return them with their min and max timestamps."""
    inputs = Inputs(spark, data_dir)
    cleaned_df = clean_mentions(inputs.mentions, inputs.dictionary)
    return cleaned_df, *get_timestamp_bounds(cleaned_df)
