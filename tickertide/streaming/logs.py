"""Streams that append to keyed logs. Replayed batches are idempotent because existing keys are skipped."""

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from tickertide.jobs.ingest import quarantine_null_ids
from tickertide.jobs.prices import append_quotes
from tickertide.jobs.serving import refresh_serving
from tickertide.jobs.store import Store
from tickertide.plans.cleaning import clean_rows
from tickertide.schemas import METRICS_SCHEMA
from tickertide.session import run_concurrently
from tickertide.sources.sinks import insert_ignore
from tickertide.sources.versions import read_bookmark, write_bookmark
from tickertide.streaming.batches import Run
from tickertide.streaming.deliveries import foreach_deduplicated_batch


def stream_clean_ingest(
    deliveries: DataFrame, dictionary: DataFrame, store: Store, run: Run
) -> StreamingQuery:
    """Clean incoming rows and append the first delivery of each id to ``store.cleaned``.

    The table's new files are read as a second stream, so deduplication also covers ids written by other jobs.
    """
    started_batch_location = store.location("begun_delivery_batch")

    def append_cleaned(deduplicated_df: DataFrame, batch_id: int) -> None:
        cleaned_df = clean_rows(deduplicated_df, dictionary)
        batch_bookmark = {"checkpoint": run.checkpoint, "batch": batch_id}
        # Only a replayed batch can have new ids that are already in the table.
        if read_bookmark(started_batch_location) == batch_bookmark:
            insert_ignore(cleaned_df, store.cleaned)
        else:
            write_bookmark(started_batch_location, **batch_bookmark)
            store.cleaned.append(cleaned_df)

    def process_batch(
        batch_df: DataFrame, deduplicated_df: DataFrame, batch_id: int
    ) -> None:
        run_concurrently(
            store.spark,
            lambda: quarantine_null_ids(batch_df, store.delivery_rejects),
            lambda: append_cleaned(deduplicated_df, batch_id),
        )

    return foreach_deduplicated_batch(
        run, deliveries, process_batch, stored=store.cleaned.read_appends()
    )


def stream_quotes_history(pages: DataFrame, store: Store, run: Run) -> StreamingQuery:
    """Append hourly quotes to ``store.quote_log`` as their pages land."""
    return run.each_batch(
        pages,
        lambda batch_df, _: append_quotes(
            batch_df, store.quote_log, store.quote_rejects
        ),
    )


def stream_serving(metrics: DataFrame, store: Store, run: Run) -> StreamingQuery:
    """Rebuild ``store.serving`` after each micro-batch, from all metrics received and the current prices."""
    metrics_log = store.log("received_metrics", METRICS_SCHEMA)

    def process_batch(batch_df: DataFrame, _: int) -> None:
        # Compaction re-emits a log's rows, possibly within the same batch. It does not matter which duplicate is kept.
        insert_ignore(batch_df, metrics_log, order=["id"])
        refresh_serving(metrics_log, store.prices, store.serving)

    return run.each_batch(metrics, process_batch)
