"""Tests for restating the metrics log after new or corrected mentions are delivered."""

import pytest

from tests.building import (
    at,
    make_delivery,
    dictionary,
    make_df,
    make_mention,
    mentions,
    values,
)
from tests.comparing import assert_same_rows
from tickertide.jobs.restatement import restate_metrics, seed_history
from tickertide.plans.cleaning import clean_mentions
from tickertide.plans.metrics import metrics_affected_by, metrics_full_history
from tickertide.schemas import MENTION_DELIVERIES_SCHEMA
from tickertide.sources.tables import Table


def seed_store(store, rows):
    dictionary_df = dictionary(store.spark, "AAA")
    seed_history(
        mentions(store.spark, rows),
        dictionary_df,
        store.revised_mentions,
        store.restated_metrics,
    )


def run_restatement(store, *rows):
    deliveries_df = make_df(
        store.spark,
        [make_delivery(*indexed_row) for indexed_row in enumerate(rows)],
        MENTION_DELIVERIES_SCHEMA,
    )
    tables = store.revised_mentions, store.restated_metrics
    dictionary_df = dictionary(store.spark, "AAA")
    return restate_metrics(
        *tables,
        deliveries_df,
        dictionary_df,
        store.metric_corrections,
        store.delivery_rejects,
    )


def assert_log_matches_full_rebuild(store):
    cleaned_df = clean_mentions(
        store.revised_mentions.read(), dictionary(store.spark, "AAA")
    )
    assert_same_rows(store.restated_metrics.read(), metrics_full_history(cleaned_df))


def test_corrections_are_applied_and_recorded_idempotently(store):
    metrics_log = store.restated_metrics
    corrections = store.metric_corrections
    moved_row = make_mention(0, "AAA", 2.0, id="moved")
    unchanged_row = make_mention(100, "DDD")
    dependent_rows = [
        make_mention(1, "AAA", 4.0, id="left"),
        make_mention(30, "BBB", 8.0, id="joined"),
    ]
    seed_store(
        store,
        [moved_row, *dependent_rows, make_mention(50, "CCC", id="gone"), unchanged_row],
    )
    unchanged_folders = metrics_log.folders(at(100), at(100))
    delivered_rows = [
        moved_row | {"count": 99.0},
        make_mention(25, "BBB", 2.0, id="moved"),
        make_mention(50, "CCC", id="gone", timestamp=None),
        make_mention(2, "AAAUSD", 6.0, id="new"),
        make_mention(3, id=None),
        unchanged_row,
    ]

    run_restatement(store, *delivered_rows)
    expected = [
        ("gone", "removed", 1.0, 1.0),
        ("joined", "restated", 5.0, 8.0),
        ("left", "restated", 4.0, 3.0),
        ("moved", "restated", 2.0, 2.0),
        ("new", "added", 5.0, None),
    ]
    corrections_df = corrections.read().selectExpr("*", "previous.symbol_sma1 AS was")
    assert values(corrections_df, "id", "change", "symbol_sma1", "was") == expected
    assert_log_matches_full_rebuild(store)
    assert metrics_log.folders(at(100), at(100)) == unchanged_folders
    assert store.delivery_rejects.read().count() == 1

    folders_before_rerun = metrics_log.folders(), corrections.folders()
    assert run_restatement(store, *delivered_rows).isEmpty()
    assert (metrics_log.folders(), corrections.folders()) == folders_before_rerun


def test_failed_restatement_preserves_log_and_next_run_recovers(store, monkeypatch):
    metrics_log = store.restated_metrics
    original_write = Table._write
    seed_store(
        store, [make_mention(0, count=2.0, id="a"), make_mention(1, count=4.0, id="b")]
    )

    def fail_before_log_commit(table, df, folder):
        original_write(table, df, folder)
        if table.path == metrics_log.path:
            raise OSError("stopped")

    first_update = make_mention(30, count=6.0, id="a")
    with monkeypatch.context() as patch, pytest.raises(OSError, match="stopped"):
        patch.setattr(Table, "_write", fail_before_log_commit)
        run_restatement(store, first_update)
    assert values(metrics_log.read(), "id", "symbol_sma1") == [("a", 2.0), ("b", 3.0)]

    run_restatement(store, first_update, make_mention(0, count=8.0, id="a"))
    assert values(metrics_log.read(), "id", "symbol_sma1") == [("a", 8.0), ("b", 6.0)]
    corrections_df = store.metric_corrections.read()
    assert values(corrections_df, "id", "symbol_sma1", "log_version") == [
        ("a", 8.0, 2),
        ("b", 6.0, 2),
    ]


def test_update_affects_only_rows_whose_window_frames_include_it(spark, any_join):
    history_df = mentions(
        spark,
        [make_mention(24 * day, count=float(day % 17)) for day in range(800)]
        + [make_mention(0, "BBB")],
    )
    affected_df = metrics_affected_by(
        history_df, mentions(spark, [make_mention(24 * 400)])
    )
    expected_df = metrics_full_history(history_df).filter(
        f"timestamp BETWEEN {at(24 * 400)} AND {at(24 * 735)}"
    )
    assert_same_rows(affected_df, expected_df)
