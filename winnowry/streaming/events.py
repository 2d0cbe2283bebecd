"""Streaming jobs that incrementally update facts, sessions and playback positions from the event log.

Late data is never dropped, and the output tables do not depend on micro-batch boundaries.
"""

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from winnowry.operators.facts import (
    EVENT_ORDER,
    FACT_SCHEMA,
    validate_events,
    extract_event_facts,
    parse_log_facts,
)
from winnowry.operators.ordering import get_latest_rows
from winnowry.operators.session_store import SessionStore
from winnowry.sources.commit_table import AppendTable, MergeTable
from winnowry.sources.parsing import REJECTED_SCHEMA, refused, clear_accepted_raw_text
from winnowry.sources.sinks import resolve_output_path
from winnowry.sources.tables import EVENT_LOG, assign_line_ids, stream_table
from winnowry.streaming.runner import start_batches
from winnowry.workspace import cached, short_lived_results

__all__ = ["stream_clean_events", "stream_playback_positions", "stream_sessionize"]

_POSITION_SCHEMA = "user_id STRING, item STRING, marker STRING, ts BIGINT, session_id STRING, line_id BIGINT"
_LINE_IDS_PER_BATCH = 1 << 36


def _consume_event_log(
    spark: SparkSession,
    source: str,
    handle: Callable[[DataFrame, int], None],
    output: str,
    interval: str | None,
) -> None:
    """Call ``handle`` on each micro-batch of ``line_id, line``. Text input is assigned line ids in arrival order."""

    def handle_text_batch(batch_df: DataFrame, batch_id: int) -> None:
        with short_lived_results(spark):
            handle(
                assign_line_ids(batch_df).withColumn(
                    "line_id", col("line_id") + batch_id * _LINE_IDS_PER_BATCH
                ),
                batch_id,
            )

    lines_df = stream_table(spark, source, EVENT_LOG).drop("server", "received_at")
    start_batches(
        lines_df,
        handle if "line_id" in lines_df.columns else handle_text_batch,
        output,
        interval,
    ).awaitTermination()


def open_fact_table(spark: SparkSession, output: str) -> AppendTable:
    """Open the fact table that ``stream_clean_events`` writes under ``output``."""
    return AppendTable(spark, f"{output}/facts", FACT_SCHEMA)


def open_quarantine_table(spark: SparkSession, output: str) -> AppendTable:
    """Open the table of rejected lines that ``stream_clean_events`` writes under ``output``."""
    return AppendTable(spark, f"{output}/quarantine", REJECTED_SCHEMA)


def stream_clean_events(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    interval: str | None = None,
    time_formats: Sequence[str] = (),
) -> DataFrame:
    """Clean the event log incrementally, appending facts and rejected lines to separate tables exactly once."""
    output = resolve_output_path(spark, source, output)
    fact_table = open_fact_table(spark, output)
    quarantine_table = open_quarantine_table(spark, output)

    def append_batch(batch_df: DataFrame, batch_id: int) -> None:
        with cached(
            clear_accepted_raw_text(validate_events(batch_df, time_formats))
        ) as events_df:
            quarantine_table.commit(batch_id, refused(events_df))
            fact_table.commit(batch_id, extract_event_facts(events_df))

    _consume_event_log(spark, source, append_batch, output, interval)
    return fact_table.read()


def stream_sessionize(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    interval: str | None = None,
    time_formats: Sequence[str] = (),
) -> DataFrame:
    """Incrementally update each session's time span, child flag and engaged titles. Events may be out of order."""
    output = resolve_output_path(spark, source, output)
    session_store = SessionStore(spark, output)

    def merge_batch(batch_df: DataFrame, batch_id: int) -> None:
        session_store.merge(
            batch_id, parse_log_facts(batch_df, time_formats=time_formats)
        )

    _consume_event_log(spark, source, merge_batch, output, interval)
    return session_store.read()


def _get_latest_positions(plays: DataFrame) -> DataFrame:
    return get_latest_rows(plays, ["user_id", "item"], EVENT_ORDER)


def stream_playback_positions(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    interval: str | None = None,
    time_formats: Sequence[str] = (),
) -> DataFrame:
    """Upsert each viewer's latest playback position per title, so that playback can resume."""
    output = resolve_output_path(spark, source, output)
    positions_table = MergeTable(
        spark, f"{output}/positions", _POSITION_SCHEMA, _get_latest_positions
    )

    def upsert_batch(batch_df: DataFrame, batch_id: int) -> None:
        plays = parse_log_facts(batch_df, ["played"], time_formats).select(
            "user_id", "item", "marker", *EVENT_ORDER
        )
        positions_table.commit(batch_id, _get_latest_positions(plays))

    _consume_event_log(spark, source, upsert_batch, output, interval)
    return positions_table.read().drop("line_id")
