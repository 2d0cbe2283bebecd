"""Sliding windows over timestamped messages, with a one-second slide interval.

Late messages are never dropped, and results include windows that are still open. Spark's windowed aggregation
could only do this without a watermark, which means unbounded state. Instead, each micro-batch is pre-aggregated
into one-second buckets and committed to a table, and windows are computed from those buckets at read time.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, unix_seconds

from winnowry.operators.ordering import get_top_n_rows
from winnowry.sources.commit_table import MergeTable

WINDOW_SECONDS = 10
MESSAGE_SCHEMA = (
    "message_id BIGINT, arrived_at TIMESTAMP, created_at BIGINT, text STRING"
)
IS_ERROR_SQL = "contains(text, 'error') IS TRUE"
ARRIVAL_ORDER = ["arrived_at", "message_id"]


def with_created_at(messages_df: DataFrame) -> DataFrame:
    """Add ``created_at``, the message's arrival time in epoch seconds."""
    return messages_df.select(
        "message_id",
        "arrived_at",
        unix_seconds("arrived_at").alias("created_at"),
        "text",
    )


def explode_sliding_windows(df: DataFrame, seconds: int = WINDOW_SECONDS) -> DataFrame:
    """Explode each row into one row per window containing its ``created_at``, adding ``window_start``."""
    return df.selectExpr(
        f"explode(sequence(created_at - {seconds - 1}, created_at)) AS window_start",
        "*",
    )


class WindowTotals:
    """Persist per-second sums of the given count columns and aggregate them by sliding window."""

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        count_cols: Sequence[str],
        seconds: int = WINDOW_SECONDS,
    ):
        self._counts, self._seconds = count_cols, seconds
        schema = ", ".join(
            f"{col_name} BIGINT" for col_name in ("created_at", *count_cols)
        )
        self._table = MergeTable(spark, path, schema, self._per_second)

    def add(self, batch_df: DataFrame, batch_id: int) -> None:
        """Aggregate and commit a batch containing ``created_at`` and the count columns. Idempotent per batch ID."""
        self._table.commit(batch_id, self._per_second(batch_df))

    def read(self) -> DataFrame:
        return (
            explode_sliding_windows(self._table.changes(), self._seconds)
            .groupBy("window_start")
            .agg(*self._sums())
        )

    def _per_second(self, df: DataFrame) -> DataFrame:
        return df.groupBy("created_at").agg(*self._sums())

    def _sums(self) -> list[Column]:
        return [F.sum(col_name).alias(col_name) for col_name in self._counts]


class WindowPreviews:
    """Track the first ``n`` messages of each sliding window.

    A window's first ``n`` messages are always among the first ``n`` of each of its one-second buckets, so only
    those are stored, plus one extra per bucket to compute ``has_more``.
    """

    def __init__(
        self, spark: SparkSession, path: str, n: int = 10, seconds: int = WINDOW_SECONDS
    ):
        self._n, self._seconds = n, seconds
        self._table = MergeTable(spark, path, MESSAGE_SCHEMA, self._first_per_second)

    def add(self, messages_df: DataFrame, batch_id: int) -> None:
        self._table.commit(batch_id, self._first_per_second(messages_df))

    def read(self) -> DataFrame:
        return self._previews(
            explode_sliding_windows(self._table.changes(), self._seconds)
        )

    def current(self) -> DataFrame:
        """Return the preview of the window ending at the latest message."""
        messages_df = self._table.changes()
        start = (
            (messages_df.agg(F.max("created_at")).first()[0] or 0) - self._seconds + 1
        )
        recent_df = messages_df.filter(col("created_at") >= start)
        return self._previews(
            explode_sliding_windows(recent_df, self._seconds).filter(
                col("window_start") == start
            )
        )

    def _previews(self, windowed_df: DataFrame) -> DataFrame:
        ranked_df = get_top_n_rows(
            windowed_df, ["window_start"], ARRIVAL_ORDER, self._n + 1, "position"
        )
        has_more = count("*").over(Window.partitionBy("window_start")) > self._n
        previews_df = ranked_df.select(
            "window_start", "position", "message_id", "text", has_more.alias("has_more")
        )
        return previews_df.filter(col("position") <= self._n)

    def _first_per_second(self, messages_df: DataFrame) -> DataFrame:
        return get_top_n_rows(
            messages_df, ["created_at"], ARRIVAL_ORDER, self._n + 1
        ).drop("rank")
