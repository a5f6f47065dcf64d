"""Intermediate results, kept in the shared folder that ``spark.checkpoint.dir`` names.

A staged result outlives the executors that computed it, and later steps read only the columns
and row groups that they need from it.
"""

import tempfile
from collections.abc import Iterator
from contextlib import contextmanager
from contextvars import ContextVar
from typing import Any
from uuid import uuid4

from pyspark.sql import Column, DataFrame, Observation, SparkSession

from tickertide.session import configured
from tickertide.sources.files import Location, temporary_folder

_active_scratch_dir: ContextVar[str | None] = ContextVar("open_scratch", default=None)


def get_checkpoint_dir(spark: SparkSession) -> str:
    """Return the session's checkpoint directory, falling back to a temporary one only in local mode."""
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir
    if not sc.master.startswith("local"):
        raise RuntimeError(
            "set spark.checkpoint.dir to a folder that every executor can reach"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="tickertide-"))
    return sc.getCheckpointDir()


def scratch_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique path in the active scratch directory, or in the checkpoint directory if none is active."""
    parent = _active_scratch_dir.get() or get_checkpoint_dir(spark)
    return f"{parent.rstrip('/')}/{prefix}-{uuid4().hex}"


@contextmanager
def scratch_space(spark: SparkSession) -> Iterator[None]:
    """Stage data in a temporary directory that is deleted on exit. Consume results inside the block."""
    with temporary_folder(Location(spark, get_checkpoint_dir(spark))) as scratch_dir:
        token = _active_scratch_dir.set(scratch_dir.path)
        try:
            yield
        finally:
            _active_scratch_dir.reset(token)


@contextmanager
def releasing_shuffles(spark: SparkSession) -> Iterator[None]:
    """Clean up shuffle files after each action in the block, instead of waiting for garbage collection."""
    with configured(
        spark, {"spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"}
    ):
        yield


def stage(df: DataFrame, compression: str | None = None) -> DataFrame:
    """Write ``df`` to Parquet and read it back to truncate its lineage. The codec defaults to the session's."""
    spark = df.sparkSession
    path = scratch_path(spark, "stage")
    writer = df.write.option(
        "mapreduce.fileoutputcommitter.marksuccessfuljobs", "false"
    )
    writer.parquet(path, compression=compression)
    return spark.read.schema(df.schema).parquet(path)


def stage_and_measure(df: DataFrame, aggregate: Column) -> tuple[DataFrame, Any]:
    """Stage ``df`` and compute one aggregate over it in the same pass."""
    observation = Observation()
    staged_df = stage(df.observe(observation, aggregate.alias("measure")))
    return staged_df, observation.get["measure"]
