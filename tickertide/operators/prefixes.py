"""Matching text against a dictionary of literal prefixes."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickertide.operators.joins import find_hot_keys, salted_join, skewed_join
from tickertide.session import get_broadcast_limit
from tickertide.sources.scratch import stage, stage_and_measure

# Join keys are truncated to this length, so that a long text does not yield one key per character.
# Longer tokens still match exactly, because the full token is compared after the join.
_KEY_LENGTH = 32

# Estimated overhead of a broadcast row in bytes, excluding its text.
_ROW_BYTES = 32


def find_prefix_matches(
    texts: DataFrame, dictionary: DataFrame, column: str
) -> DataFrame:
    """Join each row to every ``(priority, token)`` whose token is a prefix of its text."""
    return _join_candidates(texts, dictionary, column).filter(
        F.col(column).startswith(F.col("token"))
    )


def find_best_tokens(
    rows: DataFrame, dictionary: DataFrame, column: str = "symbol"
) -> DataFrame:
    """Return each distinct text with its ``rows`` count and the matching ``token`` of smallest priority, or null."""
    texts = rows.groupBy(column).agg(F.count("*").alias("rows"))
    priority = F.when(F.col(column).startswith(F.col("token")), F.col("priority"))
    best_token = F.min_by("token", priority).alias("token")
    return (
        _join_candidates(texts, dictionary, column)
        .groupBy(column, "rows")
        .agg(best_token)
    )


def longest_prefix_match(
    rows: DataFrame, dictionary: DataFrame, column: str = "symbol"
) -> DataFrame:
    """Add the best matching ``token``, or null, to every row. Each distinct text is matched only once.

    The best token is the longest, provided the dictionary lists longer tokens first. If the matches
    are too large to broadcast, the joined rows are staged, so they are cheap to reread at any size.
    """
    stats = F.struct(
        F.sum("rows"),
        F.zeroifnull(F.sum(F.octet_length(F.concat(column, "token")) + _ROW_BYTES)),
    )
    texts, (total_rows, size_bytes) = stage_and_measure(
        find_best_tokens(rows, dictionary, column), stats
    )
    matched_df = texts.select(column, "token").dropna()
    if size_bytes <= get_broadcast_limit(rows.sparkSession):
        return rows.join(F.broadcast(matched_df), column, "left")
    return stage(
        skewed_join(
            rows, matched_df, find_hot_keys(texts, [column], "rows", total_rows)
        )
    )


def _join_candidates(texts: DataFrame, dictionary: DataFrame, column: str) -> DataFrame:
    """Left-join texts to candidate tokens on their leading characters.

    A join on ``startswith`` alone would compare every text with every token. Generating one prefix
    join key per distinct token length turns it into a hash join. Short prefixes are hot keys, so a
    salted join is used when the dictionary is too large to broadcast.
    """
    text = F.col(column)
    token_key = F.left("token", F.lit(_KEY_LENGTH))
    stats = F.collect_set(F.length(token_key)), F.zeroifnull(
        F.sum(2 * F.octet_length("token") + _ROW_BYTES)
    )
    lengths, size_bytes = dictionary.agg(*stats).first()
    lengths = F.expr(
        f"cast(array({', '.join(map(str, sorted(lengths)))}) as array<int>)"
    )
    keyed_df = texts.withColumn(
        "_key",
        F.explode_outer(
            F.array_distinct(F.transform(lengths, lambda n: F.left(text, n)))
        ),
    )
    tokens = (
        dictionary.groupBy("token")
        .agg(F.min("priority").alias("priority"))
        .withColumn("_key", token_key)
    )
    if size_bytes <= get_broadcast_limit(texts.sparkSession):
        return keyed_df.join(F.broadcast(tokens), "_key", "left").drop("_key")
    return salted_join(stage(keyed_df), tokens, ["_key"], [column]).drop("_key")
