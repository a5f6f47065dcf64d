"""Tests for batch job idempotency and recovery after interruption."""

from dataclasses import replace

import pytest
from pyspark.sql import functions as F

from tests.building import (
    at,
    make_delivery,
    dictionary,
    list_files,
    make_df,
    to_utc_datetime,
    make_listing,
    make_mention,
    mentions,
    make_page,
    values,
    write_rows,
)
from tests.comparing import assert_same_rows
from tickertide import schemas
from tickertide.jobs import ingest
from tickertide.jobs.dictionary import extend_dictionary, renormalize_symbols
from tickertide.plans.metrics import backfill_metrics
from tickertide.sources.inputs import Inputs
from tickertide.sources.sinks import insert_ignore


@pytest.fixture
def inputs(spark, tmp_path):
    rows = [make_mention(hour, count=100.0 + hour) for hour in range(3)] + [
        make_mention(0, "BBB", landed_at=to_utc_datetime(at(2)))
    ]
    write_rows(tmp_path / "mention_hours.parquet", rows, schemas.MENTION_HOURS_SCHEMA)
    write_rows(
        tmp_path / "ticker_dictionary.parquet", [], schemas.TICKER_DICTIONARY_SCHEMA
    )
    write_rows(
        tmp_path / "listing_pages.parquet",
        [make_page(0, [make_listing("AAA", "a", price=2)])],
        schemas.FEED_PAGES_SCHEMA,
    )
    return Inputs(spark, str(tmp_path))


def test_ingest_recovers_from_failure_between_writes(spark, store, tmp_path):
    raw_df = mentions(spark, [make_mention(hour, id=str(hour)) for hour in range(3)])
    dictionary_df = dictionary(spark)
    (tmp_path / "a-file").touch()
    unwritable_table = replace(
        store.progress, path=str(tmp_path / "a-file" / "progress")
    )
    with pytest.raises(Exception, match="a-file"):
        ingest.ingest(raw_df, dictionary_df, store.cleaned, unwritable_table)
    assert store.cleaned.read().count() == 3

    ingest.ingest(raw_df, dictionary_df, store.cleaned, store.progress)
    written_files = list_files(store.folder)
    ingest.ingest(raw_df, dictionary_df, store.cleaned, store.progress)
    assert list_files(store.folder) == written_files
    assert (
        values(store.cleaned.read(), "id")
        == values(store.progress.read(), "id")
        == ["0", "1", "2"]
    )


def test_backlog_restart_preserves_completed_batches(spark, store):
    raw_df = mentions(
        spark,
        [
            make_mention(0, id="untimed", timestamp=None),
            *(make_mention(n, id=str(n)) for n in range(5)),
        ],
    )
    processed_ids_df = make_df(spark, [("1",)], "id string")
    target = store.table("batched", ingest.BATCHED_MENTIONS)
    ingest.ingest_backlog(
        raw_df,
        processed_ids_df,
        dictionary(spark),
        target,
        batch_size=2,
        through_batch=1,
    )
    first_batch_files = list_files(target.path)
    ingest.ingest_backlog(
        raw_df, processed_ids_df, dictionary(spark), target, batch_size=2
    )
    assert first_batch_files < list_files(target.path)
    assert values(target.read(), "batch_no", "id") == [
        (1, "0"),
        (1, "2"),
        (2, "3"),
        (2, "4"),
        (3, "untimed"),
    ]


@pytest.mark.parametrize("committed", ["0", "25", "1456"])
def test_resuming_partially_committed_backlog_matches_uninterrupted_run(
    spark, store, committed
):
    raw_df = mentions(spark, [make_mention(n, id=str(n)) for n in range(7)])
    target = store.table("batched", ingest.BATCHED_MENTIONS)
    target.append(
        raw_df.filter(F.col("id").isin(*committed)).withColumn(
            "batch_no", F.expr("int(id) div 2 + 1")
        )
    )
    ingest.ingest_backlog(
        raw_df, raw_df.limit(0), dictionary(spark), target, batch_size=2
    )
    assert values(target.read(), "id", "batch_no") == [
        (str(n), n // 2 + 1) for n in range(7)
    ]


def test_merge_quarantines_null_id_deliveries_once(spark, store):
    deliveries = [
        make_delivery(1, make_mention(0, id=None)),
        make_delivery(1, make_mention(0, id=None)),
        make_delivery(2, make_mention(0, id="a")),
    ]
    for _ in range(2):
        ingest.merge_deliveries(
            make_df(spark, deliveries, schemas.MENTION_DELIVERIES_SCHEMA),
            store.cleaned,
            store.delivery_rejects,
        )
    assert values(store.delivery_rejects.read(), "delivery_id") == [1] and values(
        store.cleaned.read(), "id"
    ) == ["a"]


def test_upsert_does_not_rewrite_unchanged_day_partitions(spark, store):
    store.cleaned.append(
        mentions(spark, [make_mention(24 * day, id=str(day)) for day in range(4)])
    )
    unchanged_paths = store.cleaned.paths()[:2]
    deliveries = [
        make_delivery(1, make_mention(24, id="1")),
        make_delivery(2, make_mention(73, id="2")),
    ]
    ingest.upsert_revisions(
        make_df(spark, deliveries, schemas.MENTION_DELIVERIES_SCHEMA),
        store.cleaned,
        store.delivery_rejects,
    )
    assert values(store.cleaned.read(), "id", "timestamp") == list(
        zip("0123", map(at, (0, 24, 73, 72)))
    )
    assert set(unchanged_paths) < set(store.cleaned.paths())


def test_insert_ignore_skips_existing_keys_regardless_of_join_strategy(
    spark, store, any_join
):
    for table, expected in ((store.cleaned, [at(0)]), (store.metrics, [at(0), at(48)])):
        for hour in (0, 1, 48):
            insert_ignore(mentions(spark, [make_mention(hour, id="a")]), table)
        assert values(table.read(), "timestamp") == expected


def test_upsert_applies_latest_delivery_and_is_idempotent(spark, store):
    target = store.table("revised", ingest.REVISED_MENTIONS)
    existing_df = mentions(
        spark,
        [make_mention(0, id="same", count=float("nan")), make_mention(0, id="revised")],
    )
    target.replace(existing_df.withColumn("outcome", F.lit("kept")))
    incoming_rows = [
        make_mention(0, id="same", count=float("nan")),
        make_mention(0, id="revised", count=5.0),
        make_mention(0, id=None),
    ]
    incoming_rows += [
        make_mention(0, id="revised", count=None),
        make_mention(0, id="new"),
    ]
    deliveries_df = make_df(
        spark,
        [
            make_delivery(delivery_id, row)
            for delivery_id, row in enumerate(incoming_rows)
        ],
        schemas.MENTION_DELIVERIES_SCHEMA,
    )

    ingest.upsert_revisions(deliveries_df, target, store.delivery_rejects)
    first_run_df = target.read()
    ingest.upsert_revisions(deliveries_df, target, store.delivery_rejects)
    assert values(first_run_df, "id", "outcome") == [
        ("new", "inserted"),
        ("revised", "updated"),
        ("same", "kept"),
    ]
    assert_same_rows(target.read().drop("outcome"), first_run_df.drop("outcome"))
    assert values(store.delivery_rejects.read(), "delivery_id") == [2]


def test_renormalization_changes_only_symbols_and_is_idempotent(spark, store):
    raw_df = mentions(
        spark,
        [
            make_mention(0, "MOONCAT", 7.0),
            make_mention(24, "MOON"),
            make_mention(1, "CATS!", timestamp=None),
        ],
    )
    ingest.ingest(raw_df, dictionary(spark, "MOON"), store.cleaned, store.progress)
    listed_symbols_df = make_df(
        spark, [("MOONCAT",), ("CAT",), ("MOON",), ("",), (None,)], "symbol string"
    )
    extended_df = extend_dictionary(dictionary(spark, "MOON"), listed_symbols_df)
    assert values(extended_df, "priority", "token") == [
        (0, "MOONCAT"),
        (1, "MOON"),
        (2, "CAT"),
    ]

    changes_df = renormalize_symbols(raw_df, extended_df, store.cleaned)
    assert values(changes_df, "old_symbol", "new_symbol") == [
        ("MOON", "MOONCAT"),
        ("NOT_A_SYMBOL", "CAT"),
    ]
    assert values(store.cleaned.read(), "symbol", "count") == [
        ("CAT", 1),
        ("MOON", 1),
        ("MOONCAT", 7),
    ]
    written_files = list_files(store.folder)
    assert (
        renormalize_symbols(raw_df, extended_df, store.cleaned).isEmpty()
        and list_files(store.folder) == written_files
    )
