"""Micro-batch processing of streams into stored tables.

Results are written to tables. Keyed state is kept in Spark's state store,
on disk and without a watermark, so late rows are never dropped.
"""

from collections.abc import Callable, Collection
from dataclasses import dataclass
from threading import Lock

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from tickertide.session import configured
from tickertide.sources.scratch import scratch_space
from tickertide.sources.tables import Table

_ROCKSDB_STATE_STORE_CONF = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.boundedMemoryUsage": "true",
    # Otherwise each partition's state store preallocates megabytes of disk, even when nearly empty.
    "spark.sql.streaming.stateStore.rocksdb.allowFAllocate": "false",
}

# Queries copy the session settings on startup, so they must not override and restore them concurrently.
_query_start_lock = Lock()


@dataclass(frozen=True)
class Run:
    """Checkpoint location and trigger interval for a streaming query.

    Without an ``interval``, such as ``"5 minutes"``, the query processes all available data and then stops.
    """

    checkpoint: str
    interval: str | None = None

    def each_batch(
        self,
        stream_df: DataFrame,
        process_batch: Callable[[DataFrame, int], None],
        output_mode: str = "append",
    ) -> StreamingQuery:
        """Start a query that calls ``process_batch`` per micro-batch. A restart may replay the last batch."""

        def process_in_scratch_space(batch_df: DataFrame, batch_id: int) -> None:
            with scratch_space(batch_df.sparkSession):
                process_batch(batch_df, batch_id)

        trigger = (
            {"processingTime": self.interval}
            if self.interval
            else {"availableNow": True}
        )
        writer = stream_df.writeStream.outputMode(output_mode).option(
            "checkpointLocation", self.checkpoint
        )
        with _query_start_lock, configured(
            stream_df.sparkSession, _ROCKSDB_STATE_STORE_CONF
        ):
            return (
                writer.trigger(**trigger).foreachBatch(process_in_scratch_space).start()
            )


def merge_batch(
    target: Table,
    batch_id: int,
    changes_df: DataFrame,
    merge_fn: Callable[[DataFrame], DataFrame],
    days: Collection[int | None] | None = None,
) -> None:
    """Merge a micro-batch's changes into ``target``, or only the given day partitions, exactly once.

    ``merge_fn`` receives the union of the existing rows and ``changes_df``, and returns one row per key.
    Batch ``n`` commits version ``n + 1``, which is how replayed batches are detected.
    """
    version = target.version()
    if version == batch_id + 1:
        return
    if version != batch_id:
        raise RuntimeError(
            f"{target.path} holds {version} batches, but the stream is at batch {batch_id}"
        )
    existing_df = target.read() if days is None else target.read_days(days)
    target.replace(
        merge_fn(existing_df.unionByName(changes_df, allowMissingColumns=True)), days
    )
