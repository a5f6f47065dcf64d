"""Entry points for the data quality audits. Each takes a SparkSession and a directory of input tables."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickertide.jobs.store import Store
from tickertide.plans.cleaning import clean_rows, read_valid_mentions
from tickertide.quality import dictionary, feeds, lateness, mentions
from tickertide.schemas import MENTION_HOURS_SCHEMA
from tickertide.sources.feeds import STATUS_OK, listing_rows
from tickertide.sources.inputs import Inputs
from tickertide.sources.scratch import stage
from tickertide.sources.sinks import overwrite_snapshot


def mention_validation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split raw mentions into accepted and quarantine tables, and return one row per validation failure."""
    store = Store.scratch(spark)
    quarantine_table = store.table("quarantine", mentions.QUARANTINED_MENTIONS_SCHEMA)
    mentions.validate_mentions(
        Inputs(spark, data_dir).mentions,
        store.table("accepted", MENTION_HOURS_SCHEMA),
        quarantine_table,
    )
    return quarantine_table.read().select("id", F.explode("problems").alias("problem"))


def ledger_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile the source with the ingestion progress table and report skipped, pending and orphaned ids."""
    inputs = Inputs(spark, data_dir)
    return mentions.ledger_reconciliation(inputs.mentions, inputs.copied_ids)


def late_arrivals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report daily arrival delays and the number of mentions that arrived too late for metrics."""
    return mentions.late_arrivals(Inputs(spark, data_dir).mentions)


def late_data_impact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each day's stored metrics and leaderboards against a baseline with no late data."""
    inputs = Inputs(spark, data_dir)
    return lateness.late_data_impact(clean_rows(inputs.mentions, inputs.dictionary))


def delivery_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report duplicate and revised messages per hour, and the resulting net change in mentions."""
    return mentions.delivery_audit(Inputs(spark, data_dir).deliveries)


def series_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find missing hours that lengthen each symbol's rolling windows, distinguishing outages from inactivity."""
    return mentions.series_gaps(
        Inputs(spark, data_dir).mentions, read_valid_mentions(spark, data_dir)
    )


def feed_page_validation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify every response from both feeds and quarantine invalid pages with their response bodies."""
    inputs = Inputs(spark, data_dir)
    report = stage(feeds.feed_page_report(inputs.listing_pages, inputs.quote_pages))
    overwrite_snapshot(
        report.filter(F.col("status") != STATUS_OK),
        Store.scratch(spark).path("bad_pages"),
    )
    return report.drop("body")


def quote_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report quote feed coverage and freshness per coin, including coins that were not requested."""
    inputs = Inputs(spark, data_dir)
    return feeds.quote_coverage(inputs.coin_requests, inputs.quote_pages)


def feed_price_disagreement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare listing and quote prices for the same coin and hour."""
    inputs = Inputs(spark, data_dir)
    return feeds.feed_price_disagreement(inputs.listing_pages, inputs.quote_pages)


def symbol_mapping(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the normalized symbol, match rule and volume for each raw symbol."""
    inputs = Inputs(spark, data_dir)
    return dictionary.symbol_mapping(inputs.mentions, inputs.dictionary)


def dictionary_usage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report token usage to identify unused tokens, duplicate entries and prefix matches."""
    inputs = Inputs(spark, data_dir)
    return dictionary.dictionary_usage(inputs.mentions, inputs.dictionary)


def dictionary_candidates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Suggest symbols to add to the dictionary and flag those present in the market listings."""
    inputs = Inputs(spark, data_dir)
    return dictionary.dictionary_candidates(
        inputs.mentions, inputs.dictionary, listing_rows(inputs.listing_pages)
    )
