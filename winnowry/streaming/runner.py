"""Helpers for starting checkpointed streaming queries that can resume after a restart."""

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery


def checkpoint_path(output_dir: str) -> str:
    return f"{output_dir}/checkpoint"


def _start_query(
    writer: DataStreamWriter, output_dir: str, interval: str | None
) -> StreamingQuery:
    trigger = {"processingTime": interval} if interval else {"availableNow": True}
    return (
        writer.option("checkpointLocation", checkpoint_path(output_dir))
        .trigger(**trigger)
        .start()
    )


def start_batches(
    stream_df: DataFrame,
    process_batch: Callable[[DataFrame, int], None],
    output_dir: str,
    interval: str | None = None,
) -> StreamingQuery:
    """Start a query that calls ``process_batch(batch_df, batch_id)`` for each micro-batch.

    Delivery is at-least-once: the last batch may be replayed after a restart.

    With a trigger ``interval`` such as ``"1 second"``, the query runs until stopped. Otherwise it processes
    the available data and terminates.
    """
    return _start_query(
        stream_df.writeStream.foreachBatch(process_batch), output_dir, interval
    )


def append_to_table(
    stream_df: DataFrame, output_dir: str, table_name: str, interval: str | None = None
) -> DataFrame:
    """Append a stream to the Parquet table ``output_dir/table_name`` with exactly-once semantics.

    Block until the query terminates, then return the table.
    """
    path = f"{output_dir}/{table_name}"
    _start_query(
        stream_df.writeStream.format("parquet").option("path", path),
        output_dir,
        interval,
    ).awaitTermination()
    return stream_df.sparkSession.read.schema(stream_df.schema).parquet(path)
