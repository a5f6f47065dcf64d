"""Tests for the shuffle, staging and memory behaviour of jobs on large tables."""

import re
from functools import partial

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from tests.building import dictionary, to_utc_datetime, make_mention, mentions, values
from tests.comparing import assert_same_rows
from tests.test_restatement import (
    assert_log_matches_full_rebuild,
    run_restatement,
    seed_store,
)
from tickertide.functions.times import HOUR
from tickertide.operators import joins, point_in_time
from tickertide.operators.rolling import Frame
from tickertide.plans import metrics
from tickertide.quality import lateness
from tickertide.session import BROADCAST_BYTES_KEY, SERIES_ROWS_KEY, configured
from tickertide.sources.scratch import stage
from tickertide.sources.tables import Table
from tickertide.streaming import totals
from tickertide.streaming.metrics import MetricsStream
from tickertide.streaming.replay import replay


@pytest.fixture
def write_plans(monkeypatch, capsys):
    """Capture the physical plan of every write by table path, with the minimum rows per file lowered to 1."""
    plans, original_write = {}, Table._write

    def capture_plan_and_write(table, df, folder):
        df.explain()
        plans.setdefault(table.path, []).append(capsys.readouterr().out)
        original_write(table, df, folder)

    monkeypatch.setattr(Table, "_write", capture_plan_and_write)
    monkeypatch.setattr("tickertide.sources.tables._MIN_FILE_ROWS", 1, raising=False)
    return plans


def make_hourly_mentions(start_hour, end_hour):
    return [
        make_mention(hour, symbol, float(hour % 7))
        for hour in range(start_hour, end_hour)
        for symbol in ("AAA", "BBB")
    ]


def test_restatement_does_not_shuffle_unchanged_rows(store, write_plans):
    seed_store(store, make_hourly_mentions(0, 48))
    run_restatement(store, make_mention(40, count=99.0))
    seed_plan, restatement_plan = write_plans[store.restated_metrics.path]
    assert "REBALANCE" not in seed_plan
    assert restatement_plan.index("LeftAnti") < restatement_plan.index("REBALANCE")
    assert_log_matches_full_rebuild(store)


def test_split_by_keys_above_broadcast_threshold_shuffles_few_unmatched_rows(spark):
    with configured(spark, {BROADCAST_BYTES_KEY: 8_000}):
        matched_df, unshuffled_df, shuffled_unmatched_df = joins.split_by_keys(
            spark.range(10_000), spark.range(0, 11_000, 10)
        )
    assert values(matched_df, "id") == list(range(0, 10_000, 10))
    assert values(unshuffled_df.union(shuffled_unmatched_df), "id") == [
        i for i in range(10_000) if i % 10
    ]
    assert shuffled_unmatched_df.count() < 300


def test_streaming_metrics_write_to_large_log_without_staging_or_rebalance(
    spark, store, write_plans, monkeypatch
):
    monkeypatch.setattr(Table, "is_larger_than", lambda table, _: bool(table.folders()))
    raw_df = mentions(spark, make_hourly_mentions(0, 48))
    stream = MetricsStream(store)
    replay(
        partial(stream.start, dictionary=dictionary(spark)),
        (raw_df, F.col("landed_at")),
        instalments=1,
    )
    stream.settle_open_period()
    assert [
        "MapInArrow" in plan and "REBALANCE" not in plan
        for plan in write_plans[store.metrics.path]
    ] == [True] * 2
    assert_same_rows(store.metrics.read(), metrics.metrics_full_history(raw_df))


def test_rebatching_bounds_batch_size_and_preserves_window_results():
    rng = np.random.default_rng(0)
    row_indices = np.arange(300_000)
    frames = [Frame("count", 24)]
    first_run = row_indices // 5_000 + rng.geometric(0.7, len(row_indices))
    run_columns = {
        "first_run": first_run,
        "last_run": first_run + rng.integers(0, 4, len(row_indices)),
        "emitted": row_indices % 3 > 0,
    }
    table = pa.table(
        {
            "count": rng.random(len(row_indices)),
            "_earlier": row_indices % 250_000,
            **run_columns,
        }
    )

    def compute_emitted_moments(batch):
        return point_in_time._compute_moments(batch, frames)[
            :, batch["emitted"].to_numpy()
        ]

    batches = list(
        point_in_time._rebatch_with_lookback(table.to_batches(10_000), reach=23)
    )
    assert max(map(len, batches)) < 70_000
    np.testing.assert_array_equal(
        np.hstack([compute_emitted_moments(batch) for batch in batches]),
        compute_emitted_moments(table),
    )


def test_metrics_with_and_without_delays_share_one_shuffle(spark, capsys):
    rows = make_hourly_mentions(0, 60)
    for i, row in enumerate(rows):
        row["landed_at"] = to_utc_datetime(
            row["timestamp"] + 60 + (0, 0, 3, 0, 30, 0, 400)[i % 7] * HOUR
        )
    mentions_df = mentions(spark, rows)
    lateness._compare_metrics(mentions_df).explain()
    assert capsys.readouterr().out.count("Exchange") == 1
    with configured(spark, {SERIES_ROWS_KEY: 40}):
        combined_df = stage(metrics.metrics_with_and_without_delays(mentions_df))
    assert_same_rows(
        combined_df.drop("stored"), metrics.metrics_without_delays(mentions_df)
    )
    assert_same_rows(
        combined_df.filter("stored IS NOT NULL").select("stored.*"),
        metrics.metrics_hourly_replay(mentions_df),
    )


def test_shuffle_partitions_scale_with_window_count(
    spark, store, write_plans, monkeypatch, capsys
):
    monkeypatch.setattr("tickertide.session._MAX_TASK_ROWS", 20, raising=False)
    raw_df = mentions(spark, [make_mention(24 * day) for day in range(10)])
    job = partial(
        totals.stream_sliding_volume, dictionary=dictionary(spark), store=store
    )
    replay(job, (raw_df, F.col("landed_at")), instalments=1)
    windows_df = totals.read_window_volumes(store)
    windows_df.explain()
    for plan in (
        capsys.readouterr().out,
        *write_plans[totals.get_window_partials_table(store).path],
    ):
        assert re.search(r"hashpartitioning\(symbol#\d+, 13\)", plan)
    assert values(windows_df, "row_count") == [1] * 240
