"""Audit how the ticker dictionary maps raw symbols and identify missing tokens."""

import string

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickertide.functions.numbers import finite_or_zero
from tickertide.functions.symbols import is_short_ticker, normalize_symbol
from tickertide.operators.prefixes import find_best_tokens, find_prefix_matches
from tickertide.plans.serving import INDEX_MIN_COUNT
from tickertide.sources.scratch import stage


def spelling_totals(raw_mentions: DataFrame, dictionary: DataFrame) -> DataFrame:
    """Return one row per ``raw_symbol`` with its volume, time range and matching ``token``."""
    count = finite_or_zero(F.col("count"))
    symbol_totals = stage(
        raw_mentions.filter("symbol IS NOT NULL")
        .groupBy(F.col("symbol").alias("raw_symbol"))
        .agg(
            F.count("*").alias("row_count"),
            F.sum(count).alias("mentions"),
            F.max(count).alias("peak_count"),
            F.min("timestamp").alias("first_timestamp"),
            F.max("timestamp").alias("last_timestamp"),
        )
    )
    return symbol_totals.join(
        find_best_tokens(symbol_totals, dictionary, "raw_symbol").drop("rows"),
        "raw_symbol",
        "left",
    )


def symbol_mapping(raw_mentions: DataFrame, dictionary: DataFrame) -> DataFrame:
    """Report the normalized symbol, match rule and volume for each raw symbol."""
    raw_symbol = F.col("raw_symbol")
    token = F.col("token")
    match_rule = (
        F.when(token == raw_symbol, "exact")
        .when(token.isNotNull(), "prefix")
        .when(is_short_ticker(raw_symbol), "short")
        .otherwise("rejected")
    )
    return spelling_totals(raw_mentions, dictionary).select(
        "raw_symbol",
        normalize_symbol(raw_symbol, token).alias("symbol"),
        match_rule.alias("match_rule"),
        "row_count",
        "mentions",
        "first_timestamp",
        "last_timestamp",
    )


def dictionary_usage(raw_mentions: DataFrame, dictionary: DataFrame) -> DataFrame:
    """Count each token's dictionary entries, matched rows and raw symbols matched by prefix."""
    is_prefix_match = F.col("raw_symbol") != F.col("token")
    frequency_sort_key = F.struct(-F.col("row_count"), "raw_symbol")
    usage = (
        spelling_totals(raw_mentions, dictionary)
        .groupBy("token")
        .agg(
            F.sum(F.when(~is_prefix_match, F.col("row_count"))).alias("exact_rows"),
            F.sum(F.when(is_prefix_match, F.col("row_count"))).alias("prefix_rows"),
            F.count_if(is_prefix_match).alias("spellings"),
            F.min_by("raw_symbol", F.when(is_prefix_match, frequency_sort_key)).alias(
                "top_spelling"
            ),
        )
    )
    parent_tokens = (
        find_prefix_matches(
            dictionary.select(F.col("token").alias("child")).distinct(),
            dictionary,
            "child",
        )
        .filter("token != child")
        .groupBy("child")
        .agg(F.min_by("token", "priority").alias("parent_token"))
        .withColumnRenamed("child", "token")
    )
    entry_counts = dictionary.groupBy("token").agg(F.count("*").alias("entries"))
    report = entry_counts.join(usage, "token", "left").join(
        parent_tokens, "token", "left"
    )
    return report.fillna(0, ["exact_rows", "prefix_rows", "spellings"])


def dictionary_candidates(
    raw_mentions: DataFrame, dictionary: DataFrame, listings: DataFrame
) -> DataFrame:
    """Return frequently mentioned symbols with no matching token, normalized and checked against ``listings``."""
    normalized_symbol = F.translate(
        F.btrim("raw_symbol", F.lit(" $")),
        string.ascii_lowercase,
        string.ascii_uppercase,
    )
    candidates = (
        spelling_totals(raw_mentions, dictionary)
        .filter("token IS NULL")
        .groupBy(normalized_symbol.alias("candidate"))
        .agg(
            F.sum("row_count").alias("row_count"),
            F.sum("mentions").alias("mentions"),
            F.count("*").alias("spellings"),
            F.max("peak_count").alias("peak_count"),
        )
        .filter(
            F.col("candidate").rlike("[A-Z]") & (F.col("peak_count") > INDEX_MIN_COUNT)
        )
        .drop("peak_count")
    )

    def build_flag_lookup(
        df: DataFrame, key_column: str, flag_column: str
    ) -> DataFrame:
        return df.select(
            F.col(key_column).alias("candidate"), F.lit(True).alias(flag_column)
        ).distinct()

    return (
        candidates.join(
            build_flag_lookup(dictionary, "token", "in_dictionary"), "candidate", "left"
        )
        .join(build_flag_lookup(listings, "symbol", "listed"), "candidate", "left")
        .fillna(False)
    )
