"""Tests for reports and data quality audits on small inputs with hand-computed results."""

import math

import pytest
from pyspark.sql import functions as F

from tests.building import (
    at,
    dictionary,
    make_df,
    to_utc_datetime,
    make_listing,
    make_mention,
    mentions,
    make_page,
    make_pages_df,
    values,
    write_rows,
)
from tickertide import schemas
from tickertide.analytics import attention, boards, coins, market, spikes
from tickertide.analytics import queries as reports
from tickertide.jobs.store import Store
from tickertide.plans.market import coin_listings
from tickertide.quality import mentions as audits
from tickertide.quality import queries as audit_queries
from tickertide.quality.lateness import late_data_impact


def test_spike_baseline_excludes_missing_hours(spark):
    baseline = [(2 * step, 10.0 + 10 * (step % 2)) for step in range(24)]
    rows = [
        make_mention(hour, symbol, count)
        for symbol in ("AAA", "LOW")
        for hour, count in baseline
    ]
    rows += [make_mention(hour, "NEW", count) for hour, count in baseline[1:]] + [
        make_mention(hour, "FLAT") for hour, _ in baseline
    ]
    rows += [make_mention(60, symbol, 115.0) for symbol in ("AAA", "NEW", "FLAT")] + [
        make_mention(60, "LOW", 99.0)
    ]
    (alert,) = spikes.mention_spikes(mentions(spark, rows)).collect()
    stddev = 5 * math.sqrt(24 / 23)
    assert alert.symbol == "AAA" and alert[2:] == pytest.approx(
        (115, 15, stddev, 100 / stddev)
    )


def test_forward_return_tracks_coin_across_ticker_change(spark):
    listings = [
        make_listing("AAA", "cheap", "2025-01-06T12:00:00Z", price=1),
        make_listing("AAA", "dear", "2025-01-06T12:00:00Z", price=4),
        make_listing("AAA", "dear", "2025-01-06T12:00:01Z", price=100),
        make_listing("NEW", "dear", "2025-01-07T12:00:00Z", price=5),
        make_listing("NEW", "dear", "2025-01-07T13:00:00Z", price=100),
    ]
    entries = [(at(12), "trending", 1, "AAA"), (at(12), "trending", 2, "NEW")]
    history_df = make_df(
        spark, entries, "timestamp long, board string, place int, symbol string"
    )
    returns_df = boards.board_forward_returns(
        history_df, coin_listings(make_pages_df(spark, make_page(0, listings)))
    )
    assert values(returns_df, "place", "slug", "forward_return") == [
        (1, "dear", 0.25),
        (2, None, None),
    ]


def test_listing_changes_skip_failed_load(spark):
    first_page = make_page(
        0,
        [
            make_listing("AAA", "stays"),
            make_listing("OLD", "renamed"),
            make_listing("CCC", "removed"),
        ],
        0,
    )
    last_page = make_page(
        2,
        [
            make_listing("AAA", "stays"),
            make_listing("NEW", "renamed"),
            make_listing("CCC", "added"),
        ],
        24,
    )
    changes_df = coins.listing_changes(
        make_pages_df(spark, first_page, make_page(1, "", 12), last_page)
    )
    assert values(changes_df, "slug", "change", "old_symbol", "new_symbol") == [
        ("added", "added", None, "CCC"),
        ("removed", "removed", "CCC", None),
        ("renamed", "renamed", "OLD", "NEW"),
    ]


def test_series_gaps_count_only_hours_without_any_rows_as_outages(spark):
    valid_rows = [make_mention(hour) for hour in (0, 1, 1.5, 6, 8)]
    gaps_df = audits.series_gaps(
        mentions(spark, [*valid_rows, make_mention(3, "$$$"), make_mention(7, "")]),
        mentions(spark, valid_rows),
    )
    gaps_df = gaps_df.withColumn("start", F.unix_seconds("gap_start"))
    assert values(gaps_df, "start", "missing_hours", "outage_hours") == [
        (at(2), 4, 3),
        (at(7), 1, 0),
    ]


def test_seasonality_treats_missing_hours_as_zero(spark):
    # The 200-hour range includes Monday 00:00 and Tuesday 07:00 twice, and Wednesday 02:00 once.
    rows = [
        make_mention(0, count=100.0),
        make_mention(168, count=200.0),
        make_mention(50, count=60.0),
        make_mention(199, count=40.0),
    ]
    profile_df = attention.weekly_seasonality(mentions(spark, rows))
    assert values(
        profile_df, "weekday", "hour_of_day", "span_hours", "mean_mentions", "lift"
    ) == [
        (1, 0, 2, 150, 75),
        (2, 7, 2, 20, 10),
        (3, 2, 1, 60, 30),
    ]


def test_lead_lag_correlation_detects_two_hour_price_lag(spark, tmp_path):
    counts = [float(hour * hour % 11) for hour in range(40)]
    quotes = [
        make_page(n, {"a": {"usd": 1 + count, "last_updated_at": at(n + 2)}}, n + 2)
        for n, count in enumerate(counts)
    ]
    rows = [make_mention(hour, count=count) for hour, count in enumerate(counts)]
    write_rows(tmp_path / "mention_hours.parquet", rows, schemas.MENTION_HOURS_SCHEMA)
    write_rows(
        tmp_path / "ticker_dictionary.parquet", [], schemas.TICKER_DICTIONARY_SCHEMA
    )
    write_rows(
        tmp_path / "listing_pages.parquet",
        [make_page(0, [make_listing("AAA", "a")])],
        schemas.FEED_PAGES_SCHEMA,
    )
    write_rows(tmp_path / "quote_pages.parquet", quotes, schemas.FEED_PAGES_SCHEMA)
    *other_lags, best_lag = values(
        reports.attention_price_lead_lag(spark, str(tmp_path)),
        "correlation",
        "lag_hours",
        "pairs",
    )
    assert (
        best_lag == pytest.approx((1, 2, 39))
        and len(other_lags) == 12
        and other_lags[-1][0] < 0.9
    )


def test_validation_routes_each_row_to_exactly_one_table(spark, store):
    accepted = store.table("good", schemas.MENTION_HOURS_SCHEMA)
    quarantine = store.table("bad", audits.QUARANTINED_MENTIONS_SCHEMA)
    raw_df = mentions(
        spark, [make_mention(0, id="sound"), make_mention(0.5, "", -1.0, id="unsound")]
    )
    audits.validate_mentions(raw_df, accepted, quarantine)
    assert values(accepted.read(), "id") == ["sound"]
    assert values(quarantine.read(), "id", "problems") == [
        ("unsound", ["missing_symbol", "off_hour", "bad_count"])
    ]


def test_malformed_feed_pages_are_quarantined_with_their_bodies(
    spark, store, tmp_path, monkeypatch
):
    # The malformed page bodies are synthetic test data.
    write_rows(
        tmp_path / "listing_pages.parquet",
        [make_page(0, []), make_page(1, "<html>")],
        schemas.FEED_PAGES_SCHEMA,
    )
    write_rows(
        tmp_path / "quote_pages.parquet",
        [make_page(0, "[]")],
        schemas.FEED_PAGES_SCHEMA,
    )
    monkeypatch.setattr(Store, "scratch", lambda _: store)
    assert audit_queries.feed_page_validation(spark, str(tmp_path)).count() == 3
    quarantine = store.table(
        "bad_pages", schemas.struct(status=schemas.TEXT, body=schemas.TEXT)
    )
    assert values(quarantine.read(), "status", "body") == [
        ("not_json", "<html>"),
        ("wrong_shape", "[]"),
    ]


def test_late_row_affects_subsequent_metrics_and_same_hour_leaderboards(spark):
    rows = [
        make_mention(0, "AAA", 100.0, landed_at=to_utc_datetime(at(2))),
        make_mention(1, "AAA", 300.0),
        make_mention(0, "BBB", 100.0),
        make_mention(24, "NOT_A_SYMBOL", 500.0, landed_at=to_utc_datetime(at(72))),
    ]
    first_day, second_day = (
        late_data_impact(mentions(spark, rows)).orderBy("day").collect()
    )
    # At hour 0, each stored leaderboard omits AAA and ranks BBB in its place. At hour 1, AAA had no history yet.
    assert first_day[1:] == pytest.approx((3, 0, 1, 0, math.sqrt(0.5), 9, 6, 3))
    assert second_day[1:] == (1, 1, 0, 0, 0, 0, 0, 0)


def test_market_index_is_chain_linked_over_coins_with_consecutive_daily_closes(spark):
    def make_close(slug, day, price, market_cap, hour=12):
        return make_listing(
            "AAA",
            slug,
            f"2025-01-0{day}T{hour}:00:00Z",
            price=price,
            market_cap=market_cap,
            volume_24h=1,
        )

    listings = [
        make_close("big", 6, 2, 300),
        make_close("small", 6, 4, 100),
        make_close("big", 9, 50, 10),
    ]
    listings += [
        make_close("big", 7, 4, 600),
        make_close("small", 7, 2, 50),
        make_close("new", 7, 9, 350),
    ]
    # None of these is the daily close: one is older, one comes later in the feed and one has no market cap.
    listings += [
        make_close("big", 7, 99, 1, hour=11),
        make_close("big", 7, 99, 1),
        make_close("big", 7, 99, None, hour=13),
    ]
    valid_df = mentions(
        spark,
        [
            make_mention(0, "AAA", 5.0),
            make_mention(1, "AAA", None),
            make_mention(0, "aaa", 7.0),
        ],
    )
    overview_df = market.market_overview(
        valid_df, make_pages_df(spark, make_page(0, listings), make_page(0, listings))
    )
    assert [row[1:] for row in overview_df.orderBy("day").collect()] == [
        (2, 400, 2, 0, 0, 1, 100, 5),
        (3, 1000, 3, 1, 1, 1.625, 162.5, 0),
        (1, 10, 1, 0, 0, 1, 162.5, 0),
    ]
