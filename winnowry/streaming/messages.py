"""Streaming jobs for text messages from a Parquet capture, a growing directory of text files, or ``tcp://host:port``.

Raw lines are timestamped and expired by processing time. A job that is given an ``interval`` or
``listen_seconds``, or reads a socket, runs continuously and prints its result whenever it changes.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import desc, expr, lit

from winnowry.operators.lexicon import NET_SENTIMENT_SQL, BUCKET_COUNT_COLUMNS
from winnowry.plans.sentiment import load_lexicon_matcher
from winnowry.sources.sinks import resolve_output_path
from winnowry.sources.tables import MESSAGES, require_table, stream_table
from winnowry.streaming.alerts import ErrorAlerts
from winnowry.streaming.live import (
    LIVE_COLUMNS,
    LIVE_INTERVAL,
    Feed,
    LiveTable,
    make_change_printer,
)
from winnowry.streaming.runner import append_to_table, start_batches
from winnowry.streaming.windows import (
    IS_ERROR_SQL,
    WINDOW_SECONDS,
    WindowPreviews,
    WindowTotals,
    explode_sliding_windows,
    with_created_at,
)
from winnowry.workspace import checkpoint, new_scratch_path

__all__ = [
    "monitor_errors",
    "stream_error_alerts",
    "stream_error_counts",
    "stream_ingest_messages",
    "stream_latest_view",
    "stream_preview",
    "stream_sentiment",
    "stream_sliding_window",
    "stream_socket_messages",
]


def stream_ingest_messages(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    interval: str | None = None,
) -> DataFrame:
    """Timestamp each message with its arrival second and append it to a durable table, exactly once."""
    feed = Feed.open(spark, source)
    messages_df = feed.messages.select(*LIVE_COLUMNS)
    interval = interval or (LIVE_INTERVAL if feed.endless else None)
    return append_to_table(
        messages_df, resolve_output_path(spark, source, output), "messages", interval
    )


def stream_sliding_window(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    interval: str | None = None,
) -> DataFrame:
    """Return the unaggregated messages in every ten-second window, with a one-second slide.

    Each message is stored once and exploded into its ten windows at read time.
    """
    windows_df = explode_sliding_windows(
        stream_ingest_messages(spark, source, output, interval)
    )
    return windows_df.selectExpr(
        "window_start", f"window_start + {WINDOW_SECONDS} AS window_end", *LIVE_COLUMNS
    )


def stream_latest_view(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    interval: str | None = None,
    sql: str = "SELECT * FROM message",
    listen_seconds: float | None = None,
    seconds: int = WINDOW_SECONDS,
) -> DataFrame:
    """Publish the last ten seconds of the stream as the view ``message``, and run ``sql`` against it."""
    feed = Feed.open(spark, source)
    output = resolve_output_path(spark, source, output)
    table = LiveTable(spark, output, seconds=seconds, wall_clock=feed.wall_clock)
    feed.follow(
        table.add,
        output,
        interval,
        listen_seconds,
        make_change_printer(lambda: table.sql(sql)),
    )
    return table.sql(sql)


def monitor_errors(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    interval: str | None = None,
    pattern: str = "%error%",
    n: int = 10,
    listen_seconds: float | None = None,
    seconds: int = WINDOW_SECONDS,
) -> DataFrame:
    """Publish the last ten seconds of the stream as the view ``message``, and show its first ``n`` errors."""
    feed = Feed.open(spark, source)
    output = resolve_output_path(spark, source, output)
    table = LiveTable(spark, output, seconds=seconds, wall_clock=feed.wall_clock)
    feed.follow(
        table.add,
        output,
        interval,
        listen_seconds,
        make_change_printer(lambda: table.search(pattern, n), n),
    )
    return table.search(pattern, n)


def stream_socket_messages(
    spark: SparkSession, source: str, listen_seconds: float | None = None
) -> DataFrame:
    """Ingest raw lines into the live view ``message`` in one-second micro-batches, using processing time.

    A socket is read for ``listen_seconds`` or until stopped. A capture is processed the same way, but without
    ``listen_seconds`` the job ends once it is fully read. Returns a snapshot of the final ten seconds.
    """
    feed = Feed.open(spark, source, restamp=True)
    output = new_scratch_path(spark)
    table = LiveTable(spark, output, wall_clock=True)
    if feed.endless or listen_seconds:
        print_count = make_change_printer(
            lambda: table.sql("SELECT count(*) || ' live messages' FROM message")
        )
        feed.follow(table.add, output, LIVE_INTERVAL, listen_seconds, print_count)
    else:
        query = table.start(feed.messages, LIVE_INTERVAL)
        try:
            query.processAllAvailable()
        finally:
            query.stop()
    return checkpoint(table.sql("SELECT created_at, text FROM message"))


def stream_preview(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    interval: str | None = None,
    n: int = 10,
    quiet: bool = False,
    listen_seconds: float | None = None,
) -> DataFrame:
    """Maintain a preview of the first ``n`` lines in each sliding window, for monitoring the stream.

    After every micro-batch, all previews are published as the view ``preview``. The current window's preview is
    also printed unless ``quiet`` is set.
    """
    output = resolve_output_path(spark, source, output)
    previews = WindowPreviews(spark, f"{output}/previews", n)

    def update_previews(batch_df: DataFrame, batch_id: int) -> None:
        previews.add(batch_df, batch_id)
        previews.read().createOrReplaceTempView("preview")
        if not quiet:
            previews.current().orderBy("position").show(n, truncate=80)

    Feed.open(spark, source).follow(update_previews, output, interval, listen_seconds)
    return previews.read()


def stream_error_counts(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    interval: str | None = None,
    listen_seconds: float | None = None,
) -> DataFrame:
    """Track the count and share of messages containing ``error`` in every sliding ten-second window."""
    output = resolve_output_path(spark, source, output)
    totals = WindowTotals(spark, f"{output}/counts", ["n_messages", "n_errors"])

    def update_counts(batch_df: DataFrame, batch_id: int) -> None:
        totals.add(
            batch_df.selectExpr(
                "created_at", "1 AS n_messages", f"int({IS_ERROR_SQL}) AS n_errors"
            ),
            batch_id,
        )

    Feed.open(spark, source).follow(update_counts, output, interval, listen_seconds)
    return totals.read().withColumn("error_share", expr("n_errors / n_messages"))


def stream_error_alerts(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    interval: str | None = None,
    listen_seconds: float | None = None,
    min_errors: int = 3,
    one_in: int = 5,
) -> DataFrame:
    """Raise an alert when errors in the last ten seconds reach both thresholds, and clear it when they no longer do."""
    feed = Feed.open(spark, source)
    output = resolve_output_path(spark, source, output)
    alerts = ErrorAlerts(spark, output, min_errors, one_in, feed.wall_clock)

    def get_alert_summaries() -> DataFrame:
        if feed.wall_clock:
            alerts.refresh()
        summary_sql = "concat('alert raised at ', raised_at, coalesce(', cleared at ' || cleared_at, ''))"
        return alerts.read().orderBy(desc("raised_at")).selectExpr(summary_sql)

    feed.follow(
        alerts.add,
        output,
        interval,
        listen_seconds,
        make_change_printer(get_alert_summaries),
    )
    return alerts.read()


def stream_sentiment(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    interval: str | None = None,
) -> DataFrame:
    """Track sentiment by counting lexicon terms of each polarity in every sliding ten-second window."""
    output = resolve_output_path(spark, source, output)
    matcher = load_lexicon_matcher(spark, source)
    totals = WindowTotals(
        spark, f"{output}/counts", ["n_messages", *BUCKET_COUNT_COLUMNS]
    )

    def add_scores(batch_df: DataFrame, batch_id: int) -> None:
        message_counts_df = batch_df.select("created_at", lit(1).alias("n_messages"))
        totals.add(
            matcher.score(batch_df).unionByName(
                message_counts_df, allowMissingColumns=True
            ),
            batch_id,
        )

    messages_df = with_created_at(
        stream_table(spark, require_table(spark, source, MESSAGES), MESSAGES)
    ).select("created_at", "text")
    start_batches(messages_df, add_scores, output, interval).awaitTermination()
    return totals.read().withColumn("balance", expr(NET_SENTIMENT_SQL))
