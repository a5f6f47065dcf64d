"""Test streaming jobs with late data, restarts and replayed micro-batches."""

from functools import partial

import pytest
from pyspark.errors import StreamingQueryException

from tests.building import (
    at,
    make_delivery,
    dictionary,
    to_utc_datetime,
    make_listing,
    make_mention,
    mentions,
    make_page,
    values,
    write_rows,
)
from tickertide import schemas
from tickertide.functions.times import HOUR
from tickertide.sources.inputs import read_landing
from tickertide.streaming import logs, prices, totals
from tickertide.streaming.batches import Run, merge_batch
from tickertide.streaming.metrics import MetricsStream


class FailBeforeCommit(Run):
    """Stream config that fails after processing a batch, so the next run replays it."""

    def each_batch(self, stream, handler, *mode):
        def process_then_fail(batch, batch_id):
            handler(batch, batch_id)
            raise OSError("stopped")

        return super().each_batch(stream, process_then_fail, *mode)


class LandingZone:
    """A landing directory to which a test writes one file per batch."""

    def __init__(self, spark, folder, schema):
        folder.mkdir()
        self.folder, self.schema = folder, schema
        self.stream = read_landing(spark, str(folder), schema)

    def land(self, rows):
        write_rows(
            self.folder / f"{len(list(self.folder.iterdir()))}.parquet",
            rows,
            self.schema,
        )


@pytest.fixture
def feed(spark, tmp_path):
    """Return a function that runs a job on each batch in order, failing and replaying the last one."""

    def run_batches(job, schema, *batches):
        landing = LandingZone(spark, tmp_path / "landing", schema)
        checkpoint = str(tmp_path / "checkpoint")
        for rows in batches:
            landing.land(rows)
            if rows is batches[-1]:
                with pytest.raises(StreamingQueryException, match="stopped"):
                    job(
                        landing.stream, run=FailBeforeCommit(checkpoint)
                    ).awaitTermination()
            job(landing.stream, run=Run(checkpoint)).awaitTermination()

    return run_batches


def test_ingest_deduplicates_by_id(spark, store, feed):
    first = [
        make_delivery(2, make_mention(0, id="a", count=2.0)),
        make_delivery(1, make_mention(0, id="a", count=1.0)),
    ]
    second = [
        make_delivery(3, make_mention(0, id="a")),
        make_delivery(4, make_mention(-900, id="old")),
        make_delivery(5, make_mention(0, id=None)),
    ]
    job = partial(logs.stream_clean_ingest, dictionary=dictionary(spark), store=store)
    feed(job, schemas.MENTION_DELIVERIES_SCHEMA, first, second)
    assert values(store.cleaned.read(), "id", "count") == [("a", 1), ("old", 1)]
    assert values(store.delivery_rejects.read(), "delivery_id") == [5]


def test_ingest_deduplicates_against_other_writers_without_rescanning(
    spark, store, tmp_path
):
    landing = LandingZone(
        spark, tmp_path / "landing", schemas.MENTION_DELIVERIES_SCHEMA
    )

    def ingest_and_count_input_rows(*ids):
        landing.land(
            [
                make_delivery(i, make_mention(500, id=mention_id))
                for i, mention_id in enumerate(ids)
            ]
        )
        query = logs.stream_clean_ingest(
            landing.stream, dictionary(spark), store, Run(str(tmp_path / "checkpoint"))
        )
        query.awaitTermination()
        return query.lastProgress.numInputRows

    store.cleaned.append(
        mentions(spark, [make_mention(hour, id=str(hour)) for hour in range(100)])
    )
    assert ingest_and_count_input_rows("0", "new") > 100
    store.cleaned.append(mentions(spark, [make_mention(0, id="from the cycle")]))
    assert ingest_and_count_input_rows("1", "new", "from the cycle", "newer") <= 10
    assert values(store.cleaned.read(start=at(500)), "id") == ["new", "newer"]


def test_quote_batch_replay_is_idempotent(store, feed):
    def make_quote_page(page_id, hour, usd):
        return make_page(
            page_id, {"a": {"usd": usd, "last_updated_at": at(hour)}}, hour
        )

    second = [make_quote_page(2, 0, 9), make_quote_page(3, 1, 2), make_page(4, "")]
    feed(
        partial(logs.stream_quotes_history, store=store),
        schemas.FEED_PAGES_SCHEMA,
        [make_quote_page(1, 0, 1)],
        second,
    )
    assert values(store.quote_log.read(), "last_updated_at", "usd") == [
        (at(0), 1),
        (at(1), 2),
    ]
    assert values(store.quote_rejects.read(), "page_id") == [4]


def test_daily_totals_ignore_duplicate_ids_and_replayed_batches(spark, store, feed):
    first = [
        make_delivery(1, make_mention(0, id="a", count=1.0)),
        make_delivery(2, make_mention(500, id="b", count=10.0)),
    ]
    second = [
        make_delivery(3, make_mention(0, id="a", count=99.0)),
        make_delivery(4, make_mention(1, id="late", count=2.0)),
    ]
    job = partial(totals.stream_daily_trend, dictionary=dictionary(spark), store=store)
    feed(job, schemas.MENTION_DELIVERIES_SCHEMA, first, second)
    assert values(
        totals.get_daily_totals_table(store).read(), "row_count", "tweets"
    ) == [(1, 10), (2, 3)]


def test_late_rows_append_window_partials_until_daily_compaction_threshold(
    spark, store, feed
):
    job = partial(
        totals.stream_sliding_volume,
        dictionary=dictionary(spark),
        store=store,
        max_parts=2,
    )
    batches = (
        [make_mention(0, count=1.0), make_mention(500, count=10.0)],
        [make_mention(1, count=2.0)],
        [make_mention(500, count=5.0)],
    )
    feed(job, schemas.MENTION_HOURS_SCHEMA, *batches)
    windows = totals.read_window_volumes(store)
    partials = totals.get_window_partials_table(store).read()
    assert values(windows.groupBy("mentions").count(), "mentions", "count") == [
        (1, 1),
        (2, 1),
        (3, 23),
        (15, 24),
    ]
    assert values(partials.groupBy("mentions").count(), "mentions", "count")[2:] == [
        (3, 23),
        (5, 24),
        (10, 24),
    ]


def test_late_row_merges_sessions_across_midnight(spark, store, feed):
    def make_buzz_mentions(*hours):
        return [make_mention(hour, count=100.0) for hour in hours]

    job = partial(
        totals.stream_buzz_sessions, dictionary=dictionary(spark), store=store
    )
    feed(
        job,
        schemas.MENTION_HOURS_SCHEMA,
        make_buzz_mentions(-50, 22, 23, 25, 26.01),
        [make_mention(24, count=99.0)],
        make_buzz_mentions(24),
    )
    assert values(
        totals.buzz_sessions(store).read(),
        "first_timestamp",
        "last_timestamp",
        "row_count",
    ) == [
        (at(-50), at(-50), 1),
        (at(22), at(25), 4),
        (at(26.01), at(26.01), 1),
    ]


def test_older_listing_does_not_overwrite_newer_listing(store, feed):
    newer = [make_page(5, [make_listing("NEW", "a", "2025-01-07T00:00:00Z")])]
    older = [
        make_page(9, [make_listing("OLD", "a"), make_listing("BBB", "b")]),
        make_page(6, ""),
    ]
    feed(
        partial(prices.stream_latest_prices, store=store),
        schemas.FEED_PAGES_SCHEMA,
        newer,
        older,
    )
    assert values(prices.get_coin_prices_table(store).read(), "slug", "symbol") == [
        ("a", "NEW"),
        ("b", "BBB"),
    ]
    assert values(store.listing_rejects.read(), "page_id", "reason") == [(6, "empty")]


def test_mentions_and_prices_join_regardless_of_arrival_order(spark, store, tmp_path):
    mention_zone = LandingZone(
        spark, tmp_path / "mentions", schemas.MENTION_HOURS_SCHEMA
    )
    listing_zone = LandingZone(spark, tmp_path / "listings", schemas.FEED_PAGES_SCHEMA)

    def ingest_and_join(mention_symbol, listing_symbol):
        mention_zone.land([make_mention(0, mention_symbol)])
        listing_zone.land(
            [make_page(0, [make_listing(listing_symbol, "coin", price=3)])]
        )
        config = Run(str(tmp_path / "checkpoint"))
        prices.stream_mention_prices(
            mention_zone.stream, listing_zone.stream, dictionary(spark), store, config
        ).awaitTermination()
        return values(
            prices.read_daily_mention_prices(store), "symbol", "mentions", "price"
        )

    assert ingest_and_join("AAA", "BBB") == [("AAA", 1, None)]
    assert ingest_and_join("BBB", "AAA") == [("AAA", 1, 3), ("BBB", 1, 3)]


def test_metrics_are_emitted_only_after_period_closes(spark, store, feed):
    def make_landed_mention(hour, count, arrival_hour):
        return make_mention(
            hour, count=count, landed_at=to_utc_datetime(at(arrival_hour))
        )

    stream = MetricsStream(store, period_seconds=6 * HOUR)
    first = [make_landed_mention(48, 30.0, 48.1)]
    second = [
        make_landed_mention(47, 20.0, 50),
        make_landed_mention(0, 10.0, 51),
        make_landed_mention(54, 40.0, 54.1),
    ]
    feed(
        partial(stream.start, dictionary=dictionary(spark)),
        schemas.MENTION_HOURS_SCHEMA,
        first,
        second,
    )
    assert values(store.metrics.read(), "count", "symbol_sma1") == [(20, 15), (30, 20)]
    stream.settle_open_period()
    assert values(store.metrics.read(), "count", "symbol_sma1") == [
        (20, 15),
        (30, 20),
        (40, 25),
    ]


def test_merge_batch_raises_after_checkpoint_loss(spark, store):
    table = store.table("ids", schemas.struct(id=schemas.LONG))
    for batch_id in (0, 1):
        merge_batch(table, batch_id, spark.range(1), lambda df: df)
    with pytest.raises(RuntimeError, match="holds 2 batches"):
        merge_batch(table, 0, spark.range(1), lambda df: df)
