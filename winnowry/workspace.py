"""Fault-tolerant storage for intermediate results.

Results are written to the shared directory configured in ``spark.checkpoint.dir``, so they survive executor loss.
"""

import functools
import json
import re
import tempfile
import uuid
from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from contextvars import ContextVar
from pathlib import Path

from pyspark import SparkContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import from_json, inline, lit
from pyspark.sql.types import ArrayType, StructType

from winnowry import filesystem

CHECKPOINT_SETTING = "spark.checkpoint.dir"
_SHUFFLE_CLEANUP_SETTING = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"

_scoped_temp_dir: ContextVar[str | None] = ContextVar(
    "short_lived_folder", default=None
)


def _get_local_temp_dir(context: SparkContext) -> str:
    if not re.fullmatch(r"local(\[.*\])?", context.master):
        raise RuntimeError(
            f"Set {CHECKPOINT_SETTING} to a folder that every executor can reach."
        )
    return Path(tempfile.gettempdir()).as_uri()


@functools.cache
def _make_scratch_root(context: SparkContext, configured: str | None) -> str:
    base_dir = configured or context.getCheckpointDir() or _get_local_temp_dir(context)
    scratch_root = f"{base_dir.rstrip('/')}/winnowry-{uuid.uuid4().hex}"
    filesystem.create_directory(SparkSession.active(), scratch_root)
    filesystem.delete_on_exit(SparkSession.active(), scratch_root)
    if context.getCheckpointDir() is None:
        context.setCheckpointDir(scratch_root)
    return scratch_root


def _get_scratch_root(spark: SparkSession) -> str:
    return _make_scratch_root(
        spark.sparkContext, spark.conf.get(CHECKPOINT_SETTING, None)
    )


def new_scratch_path(spark: SparkSession) -> str:
    """Return a unique path in shared storage.

    Its contents are deleted when the application or the enclosing ``short_lived_results`` block exits.
    """
    return f"{_scoped_temp_dir.get() or _get_scratch_root(spark)}/{uuid.uuid4().hex}"


def _write_and_reload(frame: DataFrame, path: str) -> DataFrame:
    """Write a DataFrame to Parquet and read it back.

    Upstream shuffle files are no longer needed after the write, so Spark is allowed to clean them up.
    """
    spark = frame.sparkSession
    original_setting = spark.conf.get(_SHUFFLE_CLEANUP_SETTING)
    spark.conf.set(_SHUFFLE_CLEANUP_SETTING, "true")
    try:
        frame.write.parquet(path, compression="zstd")
    finally:
        spark.conf.set(_SHUFFLE_CLEANUP_SETTING, original_setting)
    return spark.read.schema(frame.schema).parquet(path)


def materialize(frame: DataFrame) -> DataFrame:
    """Materialize a large DataFrame as Parquet, so later reads avoid recomputation and benefit from column pruning."""
    return _write_and_reload(frame, new_scratch_path(frame.sparkSession))


@contextmanager
def materialized(frame: DataFrame) -> Iterator[DataFrame]:
    """Materialize a DataFrame for the duration of a ``with`` block and delete its files on exit."""
    path = new_scratch_path(frame.sparkSession)
    try:
        yield _write_and_reload(frame, path)
    finally:
        filesystem.delete_directory(frame.sparkSession, path)


def checkpoint(frame: DataFrame) -> DataFrame:
    """Eagerly checkpoint a DataFrame to truncate its lineage.

    Cheaper than ``materialize`` for small DataFrames that are read in full.
    """
    if _scoped_temp_dir.get():
        return materialize(frame)
    _get_scratch_root(frame.sparkSession)
    checkpointed_df = frame.checkpoint()
    checkpoint_dir = (
        checkpointed_df._jdf.queryExecution().logical().rdd().getCheckpointFile().get()
    )
    filesystem.delete_on_exit(frame.sparkSession, checkpoint_dir)
    return checkpointed_df


@contextmanager
def short_lived_results(spark: SparkSession) -> Iterator[None]:
    """Delete the ``with`` block's intermediate results on exit, so they do not accumulate across micro-batches."""
    temp_dir = new_scratch_path(spark)
    token = _scoped_temp_dir.set(temp_dir)
    try:
        yield
    finally:
        _scoped_temp_dir.reset(token)
        filesystem.delete_directory(spark, temp_dir)


@contextmanager
def cached(frame: DataFrame) -> Iterator[DataFrame]:
    """Cache a DataFrame on the executors for the duration of a ``with`` block. Lost partitions are recomputed."""
    frame.persist()
    try:
        yield frame
    finally:
        frame.unpersist()


def create_small_dataframe(
    spark: SparkSession, rows: Sequence[Sequence], schema: str
) -> DataFrame:
    """Create a DataFrame from a few rows, such as model parameters.

    Unlike ``createDataFrame``, this does not start Python workers.
    """
    row_type = StructType.fromDDL(schema)
    rows_json = json.dumps([dict(zip(row_type.names, row)) for row in rows])
    return spark.range(1, numPartitions=1).select(
        inline(from_json(lit(rows_json), ArrayType(row_type)))
    )


def get_shuffle_task_count(spark: SparkSession) -> int:
    """Return the shuffle task count: the larger of ``spark.sql.shuffle.partitions`` and the default parallelism."""
    return max(
        int(spark.conf.get("spark.sql.shuffle.partitions")),
        spark.sparkContext.defaultParallelism,
    )
