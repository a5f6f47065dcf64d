"""Serving tables for the web API: three top-ten leaderboards, latest statistics and daily totals."""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tickertide.functions.times import HOUR, epoch_hour, truncate_to_day
from tickertide.operators.columns import conform_schema, union_pages
from tickertide.operators.filters import (
    filter_by_count,
    get_latest_snapshot,
    filter_valid_symbols,
)
from tickertide.operators.ordering import ranking, top_k
from tickertide.plans.prices import get_latest_prices, enrich_with_prices
from tickertide.schemas import BOARD_SCHEMA, TOKEN_INDEX_SCHEMA

# Leaderboard size and count thresholds. The leaderboard threshold is inclusive; the index threshold is exclusive.
BOARD_SIZE = 10
BOARD_MIN_COUNT = 100
INDEX_MIN_COUNT = 10

# Round scores to this many decimals so floating-point noise does not affect historical ranks.
_SCORE_DECIMALS = 9


@dataclass(frozen=True)
class Board:
    """A leaderboard's ranking metric and sort direction."""

    metric: str
    descending: bool


BOARDS = {
    "trending": Board("sma1_dif", descending=True),
    "volatile": Board("rsd_7", descending=True),
    "decreasing": Board("sma1_dif", descending=False),
}


def get_board(name: str) -> Board:
    """Return the leaderboard definition for ``name``, raising ``ValueError`` if it is unknown."""
    if name not in BOARDS:
        raise ValueError(f"unknown board {name!r}; choose from {', '.join(BOARDS)}")
    return BOARDS[name]


def token_stats(metrics: DataFrame) -> DataFrame:
    """Return the latest hour's rows for valid symbols. The latest hour is determined before filtering."""
    return filter_valid_symbols(get_latest_snapshot(metrics))


def leaderboard_wide(
    stats: DataFrame,
    name: str,
    size: int = BOARD_SIZE,
    min_count: float = BOARD_MIN_COUNT,
) -> DataFrame:
    """Build a leaderboard with all metric columns from the output of ``token_stats``."""
    board = get_board(name)
    return top_k(
        filter_by_count(stats, min_count), board.metric, board.descending, size
    )


def hourly_boards(metrics: DataFrame) -> DataFrame:
    """Rank all three leaderboards at each hour boundary. Expects valid rows with the ranking metrics."""
    is_on_hour = epoch_hour(F.col("timestamp")) * HOUR == F.col("timestamp")
    entries = [
        F.struct(
            F.lit(name).alias("board"),
            F.col(board.metric).alias("score"),
            (
                F.round(board.metric, _SCORE_DECIMALS) * (-1 if board.descending else 1)
            ).alias("sort_key"),
        )
        for name, board in BOARDS.items()
    ]
    rank = F.row_number().over(
        Window.partitionBy("timestamp", "board").orderBy("sort_key", "id")
    )
    return (
        filter_by_count(metrics, BOARD_MIN_COUNT)
        .filter(is_on_hour)
        .select("timestamp", "id", "symbol", "count", F.inline(F.array(*entries)))
        .select(
            "timestamp", "board", rank.alias("place"), "id", "symbol", "count", "score"
        )
        .filter(F.col("place") <= BOARD_SIZE)
    )


def leaderboard(
    stats: DataFrame,
    prices: DataFrame,
    name: str,
    size: int = BOARD_SIZE,
    min_count: float = BOARD_MIN_COUNT,
) -> DataFrame:
    """Build a leaderboard from the output of ``token_stats``, enriched with prices and sorted by rank."""
    board = get_board(name)
    top_stats = leaderboard_wide(stats, name, size, min_count)
    # Both broadcast sides have at most ``size`` rows, so the full price table is scanned but not shuffled.
    matched_prices = prices.join(
        F.broadcast(top_stats.select("symbol")), "symbol", "left_semi"
    )
    enriched = conform_schema(
        enrich_with_prices(top_stats, F.broadcast(get_latest_prices(matched_prices))),
        BOARD_SCHEMA,
    )
    return top_k(enriched, board.metric, board.descending, size)


def union_ranked_boards(boards: dict[str, DataFrame]) -> DataFrame:
    """Union the named leaderboards, prepending ``board`` and ``place`` columns."""

    def add_rank(name: str, df: DataFrame) -> DataFrame:
        board = get_board(name)
        window = Window.partitionBy("timestamp").orderBy(
            *ranking(board.metric, board.descending)
        )
        return df.select(
            F.lit(name).alias("board"), F.row_number().over(window).alias("place"), "*"
        )

    return union_pages(*(add_rank(name, df) for name, df in boards.items()))


def daily_tweets(df: DataFrame, *group_columns: Column) -> DataFrame:
    """Sum the counts of valid symbols, grouped by the UTC day of ``date`` and any ``group_columns``."""
    valid_rows = filter_valid_symbols(df).filter(F.col("date").isNotNull())
    return valid_rows.groupBy(
        truncate_to_day(F.col("date")).alias("date"), *group_columns
    ).agg(F.sum(F.zeroifnull("count")).alias("tweets"))


def tweet_trend(df: DataFrame) -> DataFrame:
    """Return ``daily_tweets`` sorted by ascending date."""
    return daily_tweets(df).orderBy("date")


def token_index(df: DataFrame, min_count: float = INDEX_MIN_COUNT) -> DataFrame:
    """Return the distinct valid symbols whose count exceeds ``min_count`` in at least one row."""
    eligible_rows = filter_by_count(
        filter_valid_symbols(df), min_count, inclusive=False
    )
    return conform_schema(eligible_rows.select("symbol").distinct(), TOKEN_INDEX_SCHEMA)
