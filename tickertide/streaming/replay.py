"""Replay historical data through a streaming job to rebuild or validate its tables."""

from collections.abc import Callable
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tickertide.session import run_concurrently
from tickertide.sources.files import Location
from tickertide.sources.inputs import read_landing
from tickertide.sources.scratch import scratch_path
from tickertide.streaming.batches import Run

DEFAULT_NUM_CHUNKS = 3

# Each row group is read by one task, so small row groups let a batch with few files use every core.
_ROW_GROUP_BYTES = 4 * 1024 * 1024


def replay(
    start_query: Callable[..., StreamingQuery],
    *sources: tuple[DataFrame, Column],
    instalments: int = DEFAULT_NUM_CHUNKS,
) -> None:
    """Replay each ``(rows, arrival_order)`` source in chunks, ordered by the numeric value of ``arrival_order``.

    After each chunk, ``start_query(*streams, run=...)`` resumes the job from its checkpoint and runs
    it until all available data is processed.
    """
    spark = sources[0][0].sparkSession
    root = Location(spark, scratch_path(spark, "replay"))
    source_dirs = [root / f"source-{index}" for index in range(len(sources))]
    streams = run_concurrently(
        spark,
        *(
            partial(_prepare_replay_stream, *source, source_dir, instalments)
            for source, source_dir in zip(sources, source_dirs)
        ),
    )
    for chunk_number in range(1, instalments + 1):
        for source_dir in source_dirs:
            staged_chunk_dir = source_dir / "waiting" / f"instalment={chunk_number}"
            if staged_chunk_dir.exists():
                staged_chunk_dir.rename(source_dir / "landed" / str(chunk_number))
        start_query(*streams, run=Run((root / "checkpoint").path)).awaitTermination()


def _prepare_replay_stream(
    rows: DataFrame, arrival_order: Column, source_dir: Location, instalments: int
) -> DataFrame:
    """Stage all chunks in a single write and return a stream over their landing directory."""
    arrival_order = arrival_order.cast("double")
    min_arrival, max_arrival = rows.agg(
        F.min(arrival_order), F.max(arrival_order)
    ).first()
    bucket = F.width_bucket(
        arrival_order, F.lit(min_arrival), F.lit(max_arrival), instalments
    )
    chunked_df = rows.withColumn("instalment", F.least(bucket, F.lit(instalments)))
    writer = chunked_df.write.option("parquet.block.size", _ROW_GROUP_BYTES)
    writer.partitionBy("instalment").parquet((source_dir / "waiting").path)
    (source_dir / "landed").make_folder()
    return read_landing(rows.sparkSession, (source_dir / "landed").path, rows.schema)
