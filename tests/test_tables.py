from pathlib import Path

import pyarrow.parquet as pq
import pytest

from tests.building import (
    at,
    list_files,
    make_df,
    make_mention,
    mentions,
    values,
    write_rows,
)
from tickertide import schemas
from tickertide.functions.times import DAY
from tickertide.sources.scratch import scratch_space, get_checkpoint_dir, stage
from tickertide.sources.sinks import bulk_append, insert_ignore


def test_unwritten_table_is_empty_with_declared_schema(store):
    df = store.metrics.read()
    assert df.schema == schemas.METRICS_SCHEMA and df.isEmpty()


@pytest.mark.parametrize("time_column", [None, "timestamp"])
def test_insert_ignore_keeps_first_record_per_id(spark, store, any_join, time_column):
    table = store.table("log", schemas.MENTIONS_SCHEMA, time_column=time_column)
    insert_ignore(mentions(spark, [make_mention(0, id="a", count=1.0)]), table)
    rows = [
        make_mention(99, id="a", count=2.0),
        make_mention(2, id="b", count=4.0),
        make_mention(1, id="b", count=3.0),
    ]
    batch = mentions(spark, rows)
    insert_ignore(batch, table, order=["timestamp"])
    files_before = list_files(table.path)
    insert_ignore(batch, table, order=["timestamp"])
    assert list_files(table.path) == files_before
    assert values(table.read(), "id", "count") == [("a", 1), ("b", 3)]


def test_log_deduplicates_ids_in_day_and_null_partitions(spark, store, any_join):
    log = store.log("log", schemas.MENTIONS_SCHEMA)
    existing_rows = [
        make_mention(0, id="timed"),
        make_mention(0, id="untimed", timestamp=None),
    ]
    insert_ignore(mentions(spark, existing_rows), log)
    insert_ignore(mentions(spark, [*existing_rows, make_mention(99, id="new")]), log)
    assert values(log.read(), "id") == ["new", "timed", "untimed"]


def test_temporary_files_from_aborted_append_are_not_committed(spark, store):
    rows = [make_mention(0, id="once")]
    task_output_dir = Path(store.cleaned.path) / "v0" / "_temporary" / "0" / "task_0"
    write_rows(
        task_output_dir / f"epoch_day={at(0) // DAY}" / "part-0.parquet",
        rows,
        schemas.MENTIONS_SCHEMA,
    )
    insert_ignore(mentions(spark, rows), store.cleaned)
    assert values(store.cleaned.read(), "id") == ["once"]


def test_range_read_prunes_day_partitions(spark, store):
    store.cleaned.append(
        mentions(
            spark,
            [
                *(make_mention(hour) for hour in range(0, 96, 12)),
                make_mention(1, timestamp=None),
            ],
        )
    )
    day_two = store.cleaned.read(at(24), at(35))
    assert values(day_two, "timestamp") == [at(24)] and len(day_two.inputFiles()) == 1
    assert store.cleaned.read().count() == 9


def test_failed_replace_preserves_previous_version(spark, store):
    table = store.table("numbers", schemas.struct(id=schemas.LONG))
    table.replace(spark.range(3))
    snapshot = table.read()
    with pytest.raises(Exception, match="midway"):
        table.replace(
            spark.range(100).selectExpr("if(id < 90, id, raise_error('midway')) AS id")
        )
    assert values(table.read(), "id") == [0, 1, 2]
    table.replace(spark.range(1))
    assert values(table.read(), "id") == [0] and values(snapshot, "id") == [0, 1, 2]


def test_empty_replace_writes_parquet_schema(spark, store):
    store.prices.replace(make_df(spark, [], schemas.PRICES_SCHEMA))
    (path,) = store.prices.paths()
    assert pq.read_table(path).column_names == schemas.PRICES_SCHEMA.names


def test_partition_overwrite_preserves_other_days_and_reports_superseded_paths(
    spark, store
):
    first_day = at(0) // DAY
    store.cleaned.append(
        mentions(
            spark,
            [
                make_mention(0, "kept"),
                make_mention(24, "old"),
                make_mention(48, "emptied"),
            ],
        )
    )
    store.cleaned.replace(
        mentions(spark, [make_mention(24, "new")]), days={first_day + 1, first_day + 2}
    )
    store.cleaned.append(mentions(spark, [make_mention(1, "added")]))
    assert values(store.cleaned.read(), "symbol") == ["added", "kept", "new"]
    assert values(spark.read.parquet(*store.superseded_paths()), "symbol") == [
        "emptied",
        "old",
    ]


def test_compaction_preserves_rows_and_reduces_file_count(spark, store):
    for hour in (0, 1, 2):
        store.cleaned.append(
            mentions(spark, [make_mention(hour), make_mention(hour + 24)])
        )
    ids_before = values(store.cleaned.read(), "id")
    store.cleaned.compact(at(0), at(1))
    assert values(store.cleaned.read(), "id") == ids_before
    assert len(store.cleaned.read().inputFiles()) == 1 + 3


def test_bulk_append_matches_columns_by_name_and_rejects_unknown_columns(spark, store):
    batch = mentions(
        spark, [make_mention(0, 'a,"b\n'), make_mention(0, ""), make_mention(0, "")]
    )
    bulk_append(batch, store.cleaned, ["symbol", "id"])
    assert values(store.cleaned.read(), "symbol", "count") == [
        ("", None),
        ("", None),
        ('a,"b\n', None),
    ]
    with pytest.raises(ValueError, match="landed_at"):
        bulk_append(batch, store.cleaned, ["id", "landed_at"])


def test_scratch_space_deletes_only_files_staged_in_its_scope(spark):
    outer_df = stage(spark.range(1))
    with scratch_space(spark):
        inner_path = Path(stage(spark.range(1)).inputFiles()[0].removeprefix("file://"))
        assert inner_path.is_relative_to(get_checkpoint_dir(spark))
    assert not inner_path.exists() and outer_df.count() == 1
