"""Ingest scanner rows into persistent tables."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickertide.functions.numbers import floor_div
from tickertide.operators.joins import split_by_keys
from tickertide.operators.ordering import first_by_key, ranking, with_global_index
from tickertide.plans.cleaning import clean_ingest
from tickertide.schemas import LONG, MENTIONS_SCHEMA, TEXT, struct
from tickertide.session import run_concurrently
from tickertide.sources.scratch import stage
from tickertide.sources.sinks import insert_ignore, replace_keys, write_to_tables
from tickertide.sources.tables import Table

BATCH_SIZE = 100_000

BATCHED_MENTIONS = struct(struct(batch_no=LONG), MENTIONS_SCHEMA)
DELIVERED_MENTIONS = struct(MENTIONS_SCHEMA, delivery_id=LONG)
REVISED_MENTIONS = struct(MENTIONS_SCHEMA, outcome=TEXT)


def ingest(
    raw_df: DataFrame,
    dictionary: DataFrame,
    analysis_table: Table,
    progress_table: Table,
    copied_ids: DataFrame | None = None,
    limit: int | None = None,
) -> None:
    """Clean rows not already in ``progress_table`` or ``copied_ids`` and append them to both tables.

    Progress is written last. If the job fails between the two writes, the rows still count as
    unprocessed, so the next run completes both tables without creating duplicates.
    """
    processed_ids = progress_table.read().select("id")
    if copied_ids is not None:
        processed_ids = processed_ids.union(copied_ids.select("id"))
    write_to_tables(
        clean_ingest(raw_df, processed_ids, dictionary, limit),
        [analysis_table, progress_table],
    )


def ingest_backlog(
    raw_df: DataFrame,
    copied_ids: DataFrame,
    dictionary: DataFrame,
    target: Table,
    batch_size: int = BATCH_SIZE,
    through_batch: int | None = None,
) -> None:
    """Append unprocessed rows, oldest first, in numbered batches of ``batch_size`` rows.

    Batch numbers are assigned in a single pass. Existing partial batches are filled first, so resuming
    from any point gives the same result as an uninterrupted run. ``through_batch`` is the last batch
    to write; later batches are deferred to the next run.
    """
    existing_df = target.read()
    backlog = clean_ingest(
        raw_df, copied_ids.select("id").union(existing_df.select("id")), dictionary
    )
    batch_sizes = existing_df.groupBy("batch_no").agg(
        F.least(F.count("*"), F.lit(batch_size)).alias("taken")
    )
    max_batch_no, filled_slot_count = batch_sizes.agg(
        F.zeroifnull(F.max("batch_no")), F.zeroifnull(F.sum("taken"))
    ).first()
    batches = with_global_index(backlog, ranking("timestamp"))
    batch_no = floor_div(F.col("position") + filled_slot_count, batch_size) + 1
    if filled_slot_count < max_batch_no * batch_size:
        started_batches = (
            target.spark.range(1, max_batch_no + 1)
            .toDF("batch_no")
            .join(batch_sizes, "batch_no", "left")
            .fillna(0)
        )
        slot_batch_no = F.explode(
            F.array_repeat("batch_no", (batch_size - F.col("taken")).cast("int"))
        )
        free_slots = with_global_index(
            started_batches.select(slot_batch_no.alias("vacancy")), ["vacancy"]
        )
        batches = batches.join(free_slots, "position", "left")
        batch_no = F.coalesce("vacancy", batch_no)
    batches = batches.withColumn("batch_no", batch_no)
    target.append(
        batches
        if through_batch is None
        else batches.filter(F.col("batch_no") <= through_batch)
    )


def quarantine_null_ids(deliveries: DataFrame, rejects: Table) -> None:
    """Write deliveries with a null id to ``rejects``, skipping duplicates."""
    insert_ignore(deliveries.filter("id IS NULL").distinct(), rejects)


def insert_first_deliveries(deliveries: DataFrame, target: Table) -> None:
    """Insert the first delivery of each new id. Revisions to existing rows are ignored."""
    insert_ignore(deliveries.filter("id IS NOT NULL"), target, order=["delivery_id"])


def merge_deliveries(deliveries: DataFrame, target: Table, rejects: Table) -> None:
    """Insert the first delivery of each new id and quarantine deliveries with a null id."""
    run_concurrently(
        target.spark,
        lambda: quarantine_null_ids(deliveries, rejects),
        lambda: insert_first_deliveries(deliveries, target),
    )


def upsert_revisions(deliveries: DataFrame, target: Table, rejects: Table) -> None:
    """Upsert the latest delivery of each id into ``target``, rewriting only affected day partitions.

    If the target has an ``outcome`` column, changed rows are marked as inserted or updated.
    """

    def pack_values(df: DataFrame, alias: str) -> DataFrame:
        return df.select("id", F.struct(*MENTIONS_SCHEMA.names[1:]).alias(alias))

    quarantine_null_ids(deliveries, rejects)
    latest_df = stage(
        first_by_key(
            deliveries.filter("id IS NOT NULL"), ["id"], [F.desc("delivery_id")]
        )
    )
    existing_df, _, _ = split_by_keys(target.read(), latest_df.select("id"))
    # In struct comparisons, null equals null and NaN equals NaN.
    changes = stage(
        pack_values(latest_df, "new")
        .join(pack_values(existing_df, "old"), "id", "left")
        .filter("NOT new <=> old")
    )
    new_df = changes.select(
        "id",
        "new.*",
        F.nvl2("old", F.lit("updated"), F.lit("inserted")).alias("outcome"),
    )
    old_df = changes.filter("old IS NOT NULL").select("old.*")
    if affected_days := target.days_of(
        new_df.unionByName(old_df, allowMissingColumns=True)
    ):
        replace_keys(new_df.select("id"), new_df, target, affected_days)
