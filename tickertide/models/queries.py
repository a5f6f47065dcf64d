"""Model entry points. Each function takes a Spark session and a directory of input tables."""

from pyspark.sql import DataFrame, SparkSession

from tickertide.models import manipulation, next_day, rhythms, similarity
from tickertide.plans.cleaning import read_valid_mentions
from tickertide.sources.inputs import Inputs
from tickertide.sources.scratch import scratch_path


def similar_symbols(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each regularly mentioned symbol's five approximate nearest neighbours by daily mention correlation."""
    return similarity.find_similar_symbols(read_valid_mentions(spark, data_dir))


def forecast_daily_mentions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast each symbol's mentions one day ahead for each day of the last full week."""
    return next_day.forecast_daily_mentions(
        read_valid_mentions(spark, data_dir), scratch_path(spark, "forecast")
    )


def predict_board_eligibility(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each symbol's probability of reaching the board threshold on each day of the last full week."""
    return next_day.predict_board_eligibility(
        read_valid_mentions(spark, data_dir), scratch_path(spark, "eligibility")
    )


def cluster_daily_rhythms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster symbols by the time of day at which they are discussed."""
    return rhythms.cluster_daily_rhythms(
        read_valid_mentions(spark, data_dir), scratch_path(spark, "rhythm_means")
    )


def detect_manipulation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag pump-and-dump episodes, mention bursts with no market response, and scripted posting."""
    inputs = Inputs(spark, data_dir)
    mentions_df = read_valid_mentions(spark, data_dir)
    return manipulation.detect_manipulation(
        mentions_df, inputs.listing_pages, inputs.quote_pages
    )
