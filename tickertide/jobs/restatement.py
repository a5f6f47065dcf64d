"""Restate the full-history metrics log after new, late or revised deliveries.

Unlike the hourly log, which never updates a row, this log is mutable and keeps an audit trail of corrections.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickertide.functions.numbers import diff_beyond_tolerance
from tickertide.jobs.ingest import upsert_revisions
from tickertide.operators.joins import split_by_keys
from tickertide.plans.cleaning import clean_mentions
from tickertide.plans.metrics import metrics_affected_by, metrics_full_history
from tickertide.schemas import DOUBLE, METRICS_SCHEMA
from tickertide.session import run_concurrently
from tickertide.sources.scratch import stage
from tickertide.sources.sinks import replace_keys
from tickertide.sources.tables import Table


def seed_history(
    raw_df: DataFrame, dictionary: DataFrame, mentions: Table, log: Table
) -> None:
    """Initialize the mention table from ``raw_df`` and the log from its metrics. Skip tables already initialized."""
    if mentions.version() == 0:
        mentions.replace(raw_df)
    if log.version() == 0:
        mentions_df = mentions.read()
        log.replace(
            metrics_full_history(clean_mentions(mentions_df, dictionary)),
            gather=not log.fills_files(mentions_df),
        )


def restate_metrics(
    mentions: Table,
    log: Table,
    deliveries_df: DataFrame,
    dictionary: DataFrame,
    audit_log: Table,
    rejects: Table,
) -> DataFrame:
    """Upsert the deliveries into ``mentions``, update ``log`` to match, and return the corrections.

    Only rows whose window frames contain or previously contained a delivered id are recomputed, and
    only days with a correction are rewritten. Corrections are written to ``audit_log`` first, tagged
    with the ``log_version`` they produce. Every write is atomic, so an interrupted run leaves the
    previous log intact. Rerunning with the same deliveries, with or without newer ones, completes the work.
    """
    valid_df = deliveries_df.filter("id IS NOT NULL")
    log_keys_df = log.read().select("id", "symbol", "date", "timestamp")
    _, superseded_df, incoming_df = run_concurrently(
        log.spark,
        lambda: upsert_revisions(deliveries_df, mentions, rejects),
        lambda: stage(split_by_keys(log_keys_df, valid_df.select("id").distinct())[0]),
        lambda: clean_mentions(valid_df, dictionary),
    )
    changed_keys_df = superseded_df.select("symbol", "date").union(
        incoming_df.select("symbol", "date")
    )
    recomputed_df = stage(
        metrics_affected_by(
            clean_mentions(mentions.read(), dictionary), changed_keys_df
        )
    )
    affected_df = superseded_df.union(recomputed_df.select(*superseded_df.columns))
    existing_df, _, _ = split_by_keys(
        log.read_days(log.days_of(affected_df)), affected_df.select("id")
    )

    version = log.version() + 1
    corrections_df = stage(
        metric_corrections(existing_df, recomputed_df).withColumn(
            "log_version", F.lit(version).cast("long")
        )
    )
    _record(corrections_df, version, audit_log)
    _apply_corrections(corrections_df, log)
    return corrections_df


def metric_corrections(existing_df: DataFrame, recomputed_df: DataFrame) -> DataFrame:
    """Return the ids whose metrics differ beyond rounding error, with their ``change`` type and ``previous`` row.

    Rows marked ``added`` or ``restated`` carry the recomputed values; ``removed`` rows carry the existing ones.
    """

    def pack_metrics(df: DataFrame, name: str) -> DataFrame:
        return df.select("id", F.struct(*METRICS_SCHEMA.names).alias(name))

    old, new = F.col("previous"), F.col("corrected")
    differences = [
        (
            diff_beyond_tolerance(old[name], new[name]) > 0
            if METRICS_SCHEMA[name].dataType == DOUBLE
            else ~old[name].eqNullSafe(new[name])
        )
        for name in METRICS_SCHEMA.names
    ]
    change_type = (
        F.when(old.isNull(), "added")
        .when(new.isNull(), "removed")
        .when(F.array_contains(F.array(*differences), True), "restated")
    )
    return (
        pack_metrics(existing_df, "previous")
        .join(pack_metrics(recomputed_df, "corrected"), "id", "full")
        .select(
            change_type.alias("change"), F.coalesce(new, old).alias("row"), "previous"
        )
        .filter("change IS NOT NULL")
        .select("change", "row.*", "previous")
    )


def _record(corrections_df: DataFrame, version: int, audit_log: Table) -> None:
    """Write corrections to the audit log, replacing any that an interrupted run recorded but never applied."""
    is_applied = F.col("log_version") < version
    if days := audit_log.days_of(
        audit_log.read().filter(~is_applied).unionByName(corrections_df)
    ):
        audit_log.replace(
            audit_log.read_days(days).filter(is_applied).unionByName(corrections_df),
            days,
        )


def _apply_corrections(corrections_df: DataFrame, log: Table) -> None:
    new_df = corrections_df.filter("change != 'removed'").select(*METRICS_SCHEMA.names)
    old_df = corrections_df.filter("change != 'added'").select("previous.*")
    if days := log.days_of(new_df.union(old_df)):
        replace_keys(corrections_df.select("id"), new_df, log, days)
