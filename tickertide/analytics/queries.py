"""Report entry points. Each function takes a SparkSession and the directory of input tables."""

from pyspark.sql import DataFrame, SparkSession

from tickertide.analytics import (
    attention,
    boards,
    coins,
    market,
    prices,
    sketches,
    spikes,
)
from tickertide.plans.cleaning import read_valid_mentions
from tickertide.plans.market import coin_listings
from tickertide.sources.inputs import Inputs
from tickertide.sources.scratch import scratch_path
from tickertide.sources.sinks import overwrite_snapshot


def symbol_hour_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write a rollup by ticker and hour, with sentiment weighted by mention count."""
    rollup = attention.symbol_hour_rollup(read_valid_mentions(spark, data_dir))
    return overwrite_snapshot(rollup, scratch_path(spark, "symbol_hours"))


def clock_window_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute momentum and volatility over time-based windows, with a previous-day baseline."""
    return attention.clock_window_metrics(read_valid_mentions(spark, data_dir))


def smoothed_attention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute an exponentially weighted average of each symbol's mentions over its full history."""
    return attention.smoothed_attention(read_valid_mentions(spark, data_dir))


def share_of_voice(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank all symbols by daily mentions, including their share and the previous day's rank."""
    return attention.share_of_voice(read_valid_mentions(spark, data_dir))


def weekly_seasonality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the weekly seasonality profile of each symbol's mentions."""
    return attention.weekly_seasonality(read_valid_mentions(spark, data_dir))


def symbol_cohort_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the retention of newly seen symbols by weekly cohort."""
    return attention.symbol_cohort_retention(read_valid_mentions(spark, data_dir))


def sentiment_reversals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect clear crossovers between each symbol's short-term and weekly sentiment averages."""
    return attention.sentiment_reversals(read_valid_mentions(spark, data_dir))


def mention_spikes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect hours in which a symbol's mentions spike above its trailing-week baseline."""
    return spikes.mention_spikes(read_valid_mentions(spark, data_dir))


def co_spike_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group symbols whose mentions repeatedly spike in the same hours."""
    return spikes.co_spike_groups(read_valid_mentions(spark, data_dir))


def board_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the three top-ten leaderboards for every hour of history."""
    return boards.board_history(read_valid_mentions(spark, data_dir))


def board_streaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each symbol's streaks of consecutive appearances on each leaderboard."""
    return boards.board_streaks(board_history(spark, data_dir))


def board_forward_returns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the one-day forward return of each leaderboard entry."""
    listings = coin_listings(Inputs(spark, data_dir).listing_pages)
    return boards.board_forward_returns(board_history(spark, data_dir), listings)


def board_scorecard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the mean next-day return and hit rate by leaderboard and rank."""
    return boards.board_scorecard(board_forward_returns(spark, data_dir))


def token_directory(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each indexed symbol with its activity and best-matching coin."""
    return coins.token_directory(
        read_valid_mentions(spark, data_dir), Inputs(spark, data_dir).listing_pages
    )


def ticker_collisions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find tickers shared by multiple coins and flag whether leaderboards show the largest coin's price."""
    return coins.ticker_collisions(Inputs(spark, data_dir).listing_pages)


def listing_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the coins added, removed or assigned a new ticker in each listing load."""
    return coins.listing_changes(Inputs(spark, data_dir).listing_pages)


def ticker_periods(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write each coin's ticker history with validity periods."""
    periods = coins.ticker_periods(Inputs(spark, data_dir).listing_pages)
    return overwrite_snapshot(periods, scratch_path(spark, "ticker_periods"))


def ticker_identity_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group coins whose mentions cannot be distinguished by ticker alone."""
    return coins.ticker_identity_groups(Inputs(spark, data_dir).listing_pages)


def price_candles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute daily OHLC candles and returns per coin."""
    return prices.price_candles(Inputs(spark, data_dir).quote_pages)


def price_volatility(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the rolling mean, relative deviation and drawdown of hourly prices."""
    return prices.price_volatility(Inputs(spark, data_dir).quote_pages)


def mentions_asof_price(spark: SparkSession, data_dir: str) -> DataFrame:
    """As-of join each mention row to the price in effect at its hour."""
    return market.mentions_asof_price(
        read_valid_mentions(spark, data_dir), Inputs(spark, data_dir).listing_pages
    )


def market_overview(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish daily total market cap, volume, gainers and losers, price index and mentions."""
    overview = market.market_overview(
        read_valid_mentions(spark, data_dir), Inputs(spark, data_dir).listing_pages
    )
    return overwrite_snapshot(overview, scratch_path(spark, "market_days"))


def attention_vs_market_cap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each listed ticker's mention share with its market cap share to detect hype."""
    return market.attention_vs_market_cap(
        read_valid_mentions(spark, data_dir), Inputs(spark, data_dir).listing_pages
    )


def attention_price_lead_lag(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure whether changes in a coin's mentions lead or lag its price by up to six hours."""
    return market.attention_price_lead_lag(
        read_valid_mentions(spark, data_dir), _load_hourly_returns(spark, data_dir)
    )


def attention_return_regression(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit and write a per-coin regression of returns on two lagged changes in mentions."""
    models = market.attention_return_regression(
        read_valid_mentions(spark, data_dir), _load_hourly_returns(spark, data_dir)
    )
    return overwrite_snapshot(models, scratch_path(spark, "return_models"))


def approx_distinct_symbols(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write mergeable daily sketches and estimate distinct raw symbols per day and trailing week."""
    daily_sketches = sketches.daily_symbol_sketches(Inputs(spark, data_dir).mentions)
    return sketches.distinct_symbol_estimates(
        overwrite_snapshot(daily_sketches, scratch_path(spark, "symbol_sketches"))
    )


def approx_count_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the median, 90th and 99th percentiles of each symbol's mention counts."""
    return sketches.count_quantiles(read_valid_mentions(spark, data_dir))


def approx_heavy_symbols(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each day's heavy hitters among raw symbols by share of mentions."""
    return sketches.find_heavy_hitters(Inputs(spark, data_dir).mentions)


def _load_hourly_returns(spark: SparkSession, data_dir: str) -> DataFrame:
    inputs = Inputs(spark, data_dir)
    return market.hourly_returns(inputs.listing_pages, inputs.quote_pages)
