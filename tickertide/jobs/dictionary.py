"""Extend the ticker dictionary and renormalize rows cleaned with a previous version."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickertide.operators.joins import broadcast_if_small, filter_by_keys
from tickertide.operators.ordering import with_global_index
from tickertide.operators.prefixes import find_best_tokens
from tickertide.plans.cleaning import clean_rows
from tickertide.sources.scratch import stage
from tickertide.sources.tables import Table


def extend_dictionary(dictionary: DataFrame, symbols: DataFrame) -> DataFrame:
    """Add non-empty symbols to the dictionary, deduplicate, and prioritize longer tokens."""
    tokens = (
        dictionary.select("token")
        .union(symbols.filter("symbol != ''").select("symbol"))
        .distinct()
    )
    return with_global_index(tokens, [F.length("token").desc(), "token"], "priority")


def renormalize_symbols(
    raw_df: DataFrame,
    dictionary: DataFrame,
    cleaned_table: Table,
    previous: DataFrame | None = None,
) -> DataFrame:
    """Renormalize stored symbols using ``dictionary`` and return the changes.

    The cleaned table does not retain raw symbols, so they are read from ``raw_df``. If all rows were
    cleaned with the same ``previous`` dictionary, pass it to reprocess only raw symbols whose matched
    token changed. Only day partitions containing a changed row are rewritten.
    """
    raw_df = raw_df.select("id", "symbol")
    if previous is not None:
        raw_symbols = stage(raw_df.select("symbol").distinct())
        old_matches, new_matches = (
            find_best_tokens(raw_symbols, tokens).drop("rows")
            for tokens in (previous, dictionary)
        )
        joined_matches = old_matches.toDF("symbol", "before").join(
            new_matches, "symbol"
        )
        raw_df = stage(
            filter_by_keys(
                raw_df, joined_matches.filter("NOT before <=> token").select("symbol")
            )
        )
    renormalized_df = broadcast_if_small(
        clean_rows(raw_df, dictionary).withColumnRenamed("symbol", "new_symbol")
    )
    existing_df = cleaned_table.read().select(
        "id", "timestamp", F.col("symbol").alias("old_symbol")
    )
    changes = stage(
        existing_df.hint("merge")
        .join(renormalized_df, "id")
        .filter("old_symbol != new_symbol")
        .select("id", "timestamp", "raw_symbol", "old_symbol", "new_symbol")
    )
    if affected_days := cleaned_table.days_of(changes):
        affected_df = cleaned_table.read_days(affected_days).join(
            changes.select("id", "new_symbol"), "id", "left"
        )
        cleaned_table.replace(
            affected_df.withColumn("symbol", F.coalesce("new_symbol", "symbol")),
            affected_days,
        )
    return changes
