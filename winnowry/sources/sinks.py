"""Sinks for batch job results and quarantined lines."""

import logging
from collections.abc import Callable, Iterator, Sequence
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

from winnowry import filesystem
from winnowry.sources.parsing import accepted, refused, clear_accepted_raw_text
from winnowry.sources.tables import TABLES, find_table, is_socket
from winnowry.workspace import cached, checkpoint, new_scratch_path

logger = logging.getLogger(__name__)


class RejectedLinesError(ValueError):
    """Raised when a load in strict mode rejects any lines."""


def resolve_output_path(spark: SparkSession, source: str, output: str | None) -> str:
    """Return ``output``, or a scratch path if it is None. Raise if it contains an input or is inside one."""
    if output is None:
        return new_scratch_path(spark)
    if not is_socket(source):
        table_paths = [
            path for table in TABLES if (path := find_table(spark, source, table))
        ]
        for path in table_paths or [source, *filesystem.glob(spark, source)]:
            if filesystem.is_within(spark, path, output):
                raise ValueError(f"The output path {output} holds the input {path}")
            if filesystem.is_within(spark, output, path):
                raise ValueError(
                    f"The output path {output} lies inside the input {path}"
                )
    return output.rstrip("/")


def resolve_quarantine_path(spark: SparkSession, source: str, output: str) -> str:
    """Return the quarantine directory for ``output``, validated like any other output path."""
    return resolve_output_path(spark, source, f"{output}-quarantine")


def write_table(
    df: DataFrame, path: str, partition_by: Sequence[str] = ()
) -> DataFrame:
    """Overwrite ``path`` with a Parquet table, and return a DataFrame that reads it back."""
    writer = df.write.mode("overwrite").option("partitionOverwriteMode", "static")
    writer.parquet(path, partitionBy=list(partition_by) or None)
    return df.sparkSession.read.schema(df.schema).parquet(path).select(*df.columns)


def write_lines(df: DataFrame, column: str, path: str) -> None:
    """Overwrite ``path`` with text files containing one value of ``column`` per line."""
    df.select(column).write.mode("overwrite").text(path)


def quarantine_rejected_lines(
    checked: DataFrame,
    quarantine: str,
    strict: bool = False,
    store: Callable[[DataFrame], DataFrame] = checkpoint,
) -> DataFrame:
    """Quarantine rejected lines, log their count and return the accepted rows. ``store`` avoids parsing twice.

    With ``strict``, any rejected line raises ``RejectedLinesError`` instead of logging a warning.
    """
    materialized_df = store(clear_accepted_raw_text(checked))
    _write_rejected_lines(materialized_df, quarantine, strict)
    return accepted(materialized_df)


@contextmanager
def quarantining(
    checked: DataFrame, quarantine: str, strict: bool = False
) -> Iterator[DataFrame]:
    """Like ``quarantine_rejected_lines``, but only caches the rows, for a block that materializes its own results."""
    with cached(clear_accepted_raw_text(checked)) as cached_df:
        _write_rejected_lines(cached_df, quarantine, strict)
        yield accepted(cached_df)


def _write_rejected_lines(checked: DataFrame, path: str, strict: bool) -> None:
    if n_rejected := write_table(refused(checked), path).count():
        message = f"Refused {n_rejected} lines; they are in {path}"
        if strict:
            raise RejectedLinesError(message)
        logger.warning(message)
