"""Deduplication of deliveries using Spark's state store, so micro-batches never rescan earlier ids."""

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tickertide.operators.ordering import first_by_key
from tickertide.sources.scratch import stage
from tickertide.streaming.batches import Run


def foreach_deduplicated_batch(
    stream_config: Run,
    deliveries: DataFrame,
    process_batch: Callable[[DataFrame, DataFrame, int], None],
    stored: DataFrame | None = None,
) -> StreamingQuery:
    """Call ``process_batch`` with each micro-batch, the first delivery of each new id in it, and the batch id.

    Ids already seen in the ``stored`` stream count as duplicates. Deduplication state never expires.
    """
    ids_df = deliveries.select("id", F.lit(True).alias("delivered"))
    if stored is not None:
        ids_df = ids_df.union(stored.select("id", F.lit(False)))
    # The batch timestamp is recorded in the checkpoint, so a replay produces the same new ids.
    new_ids_df = (
        ids_df.dropna()
        .withColumn("seen_at", F.current_timestamp())
        .groupBy("id")
        .agg(
            F.min(F.struct("seen_at", "delivered")).alias("first"),
            F.max("seen_at").alias("last"),
        )
        .filter("first.delivered AND first.seen_at = last")
        .select(F.col("id").alias("new_id"))
    )

    def deduplicate_and_process(combined_df: DataFrame, batch_id: int) -> None:
        combined_df = stage(combined_df)
        batch_df = combined_df.filter("new_id IS NULL").drop("new_id")
        batch_new_ids_df = combined_df.select(F.col("new_id").alias("id")).dropna()
        process_batch(
            batch_df,
            stage(
                first_by_key(batch_df, ["id"], ["delivery_id"]).join(
                    batch_new_ids_df, "id", "left_semi"
                )
            ),
            batch_id,
        )

    return stream_config.each_batch(
        deliveries.unionByName(new_ids_df, allowMissingColumns=True),
        deduplicate_and_process,
        "update",
    )
