"""A temporary view over the last few seconds of a stream, for ad hoc SQL while the stream runs."""

import threading
import time
from collections.abc import Callable
from typing import NamedTuple
from urllib.parse import urlsplit

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col
from pyspark.sql.streaming import StreamingQuery

from winnowry.operators.ordering import preview
from winnowry.sources.commit_table import MergeTable
from winnowry.sources.tables import MESSAGES, is_socket, stream_table
from winnowry.streaming.runner import start_batches
from winnowry.streaming.windows import (
    ARRIVAL_ORDER,
    MESSAGE_SCHEMA,
    WINDOW_SECONDS,
    with_created_at,
)

LIVE_COLUMNS = ["message_id", "created_at", "text"]
LIVE_INTERVAL = "1 second"


def read_socket_lines(spark: SparkSession, host: str, port: int) -> DataFrame:
    """Stream lines from a TCP socket into a ``text`` column. The socket source cannot replay data after a restart."""
    return (
        spark.readStream.format("socket")
        .options(host=host, port=port)
        .load()
        .toDF("text")
    )


def with_processing_time(lines_df: DataFrame) -> DataFrame:
    """Convert raw lines to messages with null ids, timestamped once with their micro-batch's processing time."""
    return with_created_at(
        lines_df.selectExpr(
            "bigint(NULL) AS message_id", "current_timestamp() AS arrived_at", "text"
        )
    )


class Feed(NamedTuple):
    """A stream of timestamped messages. With ``wall_clock``, timestamps and expiry use processing time."""

    messages: DataFrame
    wall_clock: bool
    endless: bool = False

    @classmethod
    def open(cls, spark: SparkSession, source: str, restamp: bool = False) -> "Feed":
        """Read ``tcp://host:port``, a directory of text files, or a Parquet capture.

        A capture keeps its original timestamps unless ``restamp`` is set.
        """
        if is_socket(source):
            address = urlsplit(source)
            return cls(
                with_processing_time(
                    read_socket_lines(spark, address.hostname, address.port)
                ),
                True,
                endless=True,
            )
        stream_df = stream_table(spark, source, MESSAGES, spread=False)
        if restamp or "line" in stream_df.columns:
            return cls(
                with_processing_time(stream_df.withColumnRenamed("line", "text")), True
            )
        return cls(with_created_at(stream_df), False)

    def follow(
        self,
        store: Callable[[DataFrame, int], None],
        output: str,
        interval: str | None = None,
        listen_seconds: float | None = None,
        report: Callable[[], None] = lambda: None,
    ) -> None:
        """Pass every micro-batch to ``store``, for ``listen_seconds`` or until stopped.

        ``report`` is called after each batch, and also every second with ``wall_clock``. Without ``interval`` or
        ``listen_seconds``, a file source processes the available data and stops, without calling ``report``.
        """
        if not (interval or listen_seconds or self.endless):
            start_batches(self.messages, store, output).awaitTermination()
            return
        lock = threading.Lock()

        def store_and_report(batch_df: DataFrame, batch_id: int) -> None:
            with lock:
                store(batch_df, batch_id)
                report()

        query = start_batches(
            self.messages, store_and_report, output, interval or LIVE_INTERVAL
        )
        deadline = time.monotonic() + (listen_seconds or float("inf"))
        try:
            while not query.awaitTermination(1) and time.monotonic() < deadline:
                if self.wall_clock:
                    with lock:
                        report()
        finally:
            query.stop()
            # Wait for any in-flight batch, which keeps running in its own thread after the query stops.
            with lock:
                pass


def make_change_printer(
    run_query: Callable[[], DataFrame], n_rows: int = 20
) -> Callable[[], None]:
    """Return a callback that prints the first ``n_rows`` of a query result if they changed since the last print."""
    last_printed_rows = []

    def print_if_changed() -> None:
        rows = run_query().take(n_rows)
        if rows != last_printed_rows:
            last_printed_rows[:] = rows
            lines = ["\t".join(map(str, row)) for row in rows] or ["(no rows)"]
            print(f"-- {time.strftime('%H:%M:%S')}", *lines, sep="\n", flush=True)

    return print_if_changed


class LiveTable:
    """Publishes the last ``seconds`` of timestamped messages as the temporary view ``name`` after every micro-batch.

    The window ends at the maximum timestamp seen so far, so late data never moves it back. With ``wall_clock``,
    messages also expire by processing time, which empties the table when the stream is idle.
    Rows are stored in files under ``output``, regardless of how many arrive in a burst.
    """

    def __init__(
        self,
        spark: SparkSession,
        output: str,
        name: str = "message",
        seconds: int = WINDOW_SECONDS,
        wall_clock: bool = False,
    ):
        self._spark = spark
        self._output = output
        self._name = name
        self._seconds = seconds
        self._wall_clock = wall_clock
        self._table = MergeTable(spark, f"{output}/live", MESSAGE_SCHEMA, self._newest)
        self._publish()

    def start(
        self, messages_df: DataFrame, interval: str | None = None
    ) -> StreamingQuery:
        return start_batches(messages_df, self.add, self._output, interval)

    def add(self, messages_df: DataFrame, batch_id: int) -> None:
        self._table.commit(batch_id, self._newest(messages_df))
        self._publish()

    def sql(self, statement: str) -> DataFrame:
        """Run SQL that may query the view. Consume the result promptly: files of expired messages get deleted."""
        return self._spark.sql(statement)

    def search(self, pattern: str = "%error%", n: int = 10) -> DataFrame:
        """Return the first ``n`` live messages whose text matches the case-sensitive ``LIKE`` pattern."""
        return preview(
            self._live.filter(col("text").like(pattern)), [*ARRIVAL_ORDER, "text"], n
        ).select(*LIVE_COLUMNS)

    def _newest(self, messages_df: DataFrame) -> DataFrame:
        latest_ts = messages_df.agg(F.max("created_at")).first()[0]
        return (
            messages_df.limit(0)
            if latest_ts is None
            else messages_df.filter(col("created_at") > latest_ts - self._seconds)
        )

    def _publish(self) -> None:
        live_df = self._table.read()
        if self._wall_clock:
            live_df = live_df.filter(
                f"created_at > unix_seconds(current_timestamp()) - {self._seconds}"
            )
        live_df.select(*LIVE_COLUMNS).createOrReplaceTempView(self._name)
        self._live = live_df
