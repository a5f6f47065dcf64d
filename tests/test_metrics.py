"""Tests for metrics and leaderboards on small series with hand-computed results."""

import pytest
from pyspark.sql import functions as F

from tests.building import (
    START_EPOCH_SECONDS,
    at,
    make_df,
    to_utc_datetime,
    make_mention,
    mentions,
    values,
)
from tests.comparing import assert_same_rows
from tickertide import schemas
from tickertide.plans import metrics, prices, serving


def make_mention_series(symbol, counts):
    return [
        make_mention(hour, symbol, float(count), id=f"{symbol}{hour + 1}")
        for hour, count in enumerate(counts)
    ]


def test_metrics_match_hand_computed_values(spark):
    rows = (
        make_mention_series("a", [10, 20, 30])
        + make_mention_series("b", [100] * 24 + [200] * 24)
        + make_mention_series("c", [10, 0])
        + make_mention_series("d", [0, 0])
    )
    columns = ("symbol_sma1", "symbol_sma1_previous", "sma1_dif", "sma14_dif", "rsd_1")
    actual = {
        row[0]: row[1:]
        for row in values(
            metrics.metrics_full_history(mentions(spark, rows)), "id", *columns
        )
    }
    expected = {
        "a1": (10, 0, 0, 0, 0),
        "a2": (15, 0, 0, 0.25, 0.471405),
        "a3": (20, 0, 0, 0.333333, 0.5),
        "b23": (100, 0, 0, 0, 0),
        "b24": (100, 100, 0, 0, 0),
        "b25": (104.166667, 104, 0.001603, 0.48, 0.195959),
        # The baseline includes the current day, so doubling the count gives a 33% increase rather than 100%.
        "b48": (200, 150, 0.333333, 0.25, 0),
        "c2": (5, 0, 0, 0, 1.414214),
        "d2": (0, 0, 0, 0, 0),
    }
    for row_id, expected_metrics in expected.items():
        assert actual[row_id] == pytest.approx(expected_metrics, abs=1e-6), row_id


def test_rolling_metrics_read_inclusive_range_and_emit_only_last_day(spark):
    counts = {-1: 999.0, 0: 10.0, 96: 20.0, 120: 60.0, 121: 999.0}
    cleaned_df = mentions(
        spark, [make_mention(hour, count=count) for hour, count in counts.items()]
    )
    assert values(
        metrics.rolling_metrics(cleaned_df, at(0), at(120)), "timestamp", "symbol_sma1"
    ) == [(at(120), 30)]


def test_prune_history_drops_only_rows_outside_window_frames(spark):
    def make_day_rows(symbol, day, num_rows, **overrides):
        return [
            make_mention(
                day * 24, symbol, float(day + n), id=f"{symbol}{day}-{n}", **overrides
            )
            for n in range(num_rows)
        ]

    rows = (
        make_day_rows("enough", 0, 5)
        + make_day_rows("enough", 1, 335)
        + make_day_rows("enough", 3, 2)
    )
    rows += (
        make_day_rows("short", 0, 5)
        + make_day_rows("short", 1, 334)
        + make_day_rows("short", 2, 9, date=None)
        + make_day_rows("short", 3, 2)
    )
    rows += (
        make_day_rows("undated", 0, 5)
        + make_day_rows("undated", 3, 1, date=None)
        + make_day_rows("silent", 1, 5)
    )
    cleaned_df = mentions(spark, rows)
    is_last_day = F.col("timestamp") == at(72)

    dropped_df = cleaned_df.join(
        metrics.prune_history(cleaned_df, is_last_day), "id", "left_anti"
    )
    assert set(values(dropped_df, "symbol", "timestamp")) == {
        ("enough", at(0)),
        ("silent", at(24)),
    }
    expected_df = metrics.metrics_full_history(cleaned_df).filter(is_last_day)
    assert_same_rows(
        metrics.rolling_metrics(cleaned_df, START_EPOCH_SECONDS, at(72)), expected_df
    )


@pytest.mark.parametrize(("days", "first_hour"), [(20, 14 * 24 + 1), (3, 2 * 24 + 1)])
def test_backfill_emits_rows_after_warm_up_period(spark, days, first_hour):
    cleaned_df = mentions(spark, [make_mention(hour) for hour in range(days * 24 + 1)])
    timestamps = values(
        metrics.backfill_metrics(cleaned_df, START_EPOCH_SECONDS, at(days * 24)),
        "timestamp",
    )
    assert timestamps == [at(hour) for hour in range(first_hour, days * 24 + 1)]


def test_backfill_slice_excludes_earlier_history(spark):
    cleaned_df = mentions(
        spark,
        [
            make_mention(0, count=90.0),
            make_mention(15 * 24, count=10.0),
            make_mention(15 * 24 + 1, count=20.0),
        ],
    )
    assert values(
        metrics.backfill_metrics(cleaned_df, START_EPOCH_SECONDS, at(400)),
        "count",
        "symbol_sma1",
    ) == [(10, 50), (20, 15)]


def test_hourly_replay_includes_late_rows_only_after_arrival(spark):
    rows = [
        make_mention(0, count=100.0, id="too-late", landed_at=to_utc_datetime(at(25))),
        make_mention(2, count=40.0, id="late", landed_at=to_utc_datetime(at(25))),
        make_mention(3, count=10.0, id="on-time"),
        make_mention(26, count=50.0, id="afterwards"),
    ]
    replayed = values(
        metrics.metrics_hourly_replay(mentions(spark, rows)),
        "id",
        "symbol_sma1",
        "run_at",
    )
    assert replayed == [
        ("afterwards", 50, at(26) + 300),
        ("late", 70, at(25) + 300),
        ("on-time", 10, at(3) + 300),
    ]
    assert values(metrics.too_late_for_metrics(mentions(spark, rows)), "id") == [
        "too-late"
    ]


def test_token_stats_are_empty_when_latest_hour_has_only_invalid_rows(spark):
    metrics_df = make_df(
        spark,
        [make_mention(0, count=500.0), make_mention(1, "NOT_A_SYMBOL", 500.0)],
        schemas.METRICS_SCHEMA,
    )
    assert serving.token_stats(metrics_df).isEmpty()


def test_leaderboard_threshold_is_inclusive_and_index_threshold_is_exclusive(spark):
    metrics_df = make_df(
        spark,
        [make_mention(0, f"s{count}", float(count)) for count in (10, 11, 99, 100)],
        schemas.METRICS_SCHEMA,
    )
    assert values(serving.leaderboard_wide(metrics_df, "trending"), "symbol") == [
        "s100"
    ]
    assert values(serving.token_index(metrics_df), "symbol", "name") == [
        ("s100", None),
        ("s11", None),
        ("s99", None),
    ]


def test_price_join_does_not_duplicate_or_drop_leaderboard_rows(spark):
    stats = [
        make_mention(0, "tied", 100.0, sma1_dif=0.1),
        make_mention(0, "unlisted", 100.0, sma1_dif=0.2),
    ]
    quotes = [
        (1, 99.0, 9.0),
        (2, 5.0, 1.0),
        (2, 5.0, 1.0),
        (2, 5.0, 0.5),
        (2, 4.0, 7.0),
    ]
    schema = schemas.select_fields(
        schemas.PRICES_SCHEMA, "symbol", "timestamp", "price", "percent_change_24h"
    )
    prices_df = make_df(spark, [("tied", *row) for row in quotes], schema)
    leaderboard = serving.leaderboard(
        make_df(spark, stats, schemas.METRICS_SCHEMA), prices_df, "trending"
    ).collect()
    assert [(row.symbol, row.price, row.percent_change_24h) for row in leaderboard] == [
        ("unlisted", 0, 0),
        ("tied", 5, 1),
    ]
    assert prices.get_latest_prices(prices_df, keep_ties=True).count() == 2


def test_unknown_leaderboard_raises_value_error(spark):
    with pytest.raises(ValueError, match="unknown board"):
        serving.leaderboard_wide(make_df(spark, [], schemas.METRICS_SCHEMA), "rising")
