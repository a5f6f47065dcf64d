"""Batch writers for stored tables. All except ``bulk_append`` are idempotent."""

from collections.abc import Collection, Sequence

from pyspark.sql import Column, DataFrame

from tickertide.operators.joins import (
    broadcast_if_small,
    semi_join,
    split_by_keys,
    anti_join,
)
from tickertide.operators.ordering import first_by_key
from tickertide.session import get_broadcast_limit
from tickertide.sources.scratch import stage
from tickertide.sources.tables import Table


def insert_ignore(
    df: DataFrame, target: Table, order: Sequence[Column | str] = ()
) -> None:
    """Append the rows whose key is not already in ``target``. Existing rows are never updated.

    If ``df`` may contain duplicate keys, pass ``order`` to keep the first row per key.
    """
    if order:
        df = first_by_key(df, target.key, order)
    join_keys = ["_identity"]
    identity_col = target.identity().alias("_identity")
    df = df.select("*", identity_col)
    if target.is_larger_than(get_broadcast_limit(target.spark)):
        # Filter a large target by the batch's keys during the scan to avoid shuffling it.
        df = stage(df)
        target_df = (
            target.read_days(target.days_of(df))
            if target.key_fixes_day
            else target.read()
        )
        existing_keys_df = target_df.select(identity_col).join(
            broadcast_if_small(df.select(join_keys)), join_keys, "left_semi"
        )
        df = anti_join(df, broadcast_if_small(existing_keys_df), join_keys)
    elif target.folders():
        df = anti_join(df, target.read().select(identity_col), join_keys)
    target.append(df.drop(*join_keys))


def insert_ignore_unstaged(df: DataFrame, source_df: DataFrame, target: Table) -> None:
    """Insert wide, already shuffled rows like ``insert_ignore``, but without staging them.

    ``source_df`` must be cheap to read and contain at least the keys and times of ``df``. It is used to find
    existing keys and to decide whether there are enough rows per task to write without rebalancing.
    """
    if target.folders():
        join_keys = ["_identity"]
        identity_col = target.identity().alias("_identity")
        target_df = (
            target.read_days(target.days_of(source_df))
            if target.key_fixes_day
            else target.read()
        )
        existing_keys_df = semi_join(
            target_df.select(identity_col),
            broadcast_if_small(source_df.select(identity_col)),
            join_keys,
        )
        df = anti_join(
            df.select("*", identity_col),
            broadcast_if_small(existing_keys_df),
            join_keys,
        ).drop(*join_keys)
    target.append(df, gather=not target.fills_files(source_df))


def replace_keys(
    keys_df: DataFrame,
    updates_df: DataFrame,
    target: Table,
    days: Collection[int | None],
) -> None:
    """Atomically rewrite the given day partitions, deleting rows matching ``keys_df`` and inserting ``updates_df``.

    Retained rows are already partitioned by day, so they are copied without a shuffle.
    """
    _, passthrough_df, remaining_df = split_by_keys(target.read_days(days), keys_df)
    rebalanced_df = target.gathered(
        remaining_df.unionByName(updates_df, allowMissingColumns=True)
    )
    target.replace(passthrough_df.unionByName(rebalanced_df), days, gather=False)


def write_to_tables(df: DataFrame, targets: Sequence[Table]) -> None:
    """Insert one batch into several tables sequentially, stopping at the first failure."""
    staged_df = stage(df)
    for target in targets:
        insert_ignore(staged_df, target)


def bulk_append(df: DataFrame, target: Table, columns: Sequence[str]) -> None:
    """Append the named columns of every row, leaving the target's other columns null."""
    unknown_columns = [name for name in columns if name not in target.schema.names]
    if unknown_columns:
        raise ValueError(
            f"{target.path} has no column named {', '.join(unknown_columns)}"
        )
    target.append(df.select(*columns))


def overwrite_snapshot(df: DataFrame, path: str) -> DataFrame:
    """Atomically overwrite the table at ``path`` with ``df`` and return the new snapshot."""
    table = Table(df.sparkSession, path, df.schema)
    table.replace(df)
    return table.read()
