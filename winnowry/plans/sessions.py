"""Jobs that sessionize the event log and report on viewing session activity."""

from collections.abc import Sequence
from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from winnowry.operators import behaviour, sessions
from winnowry.operators.facts import (
    validate_events,
    extract_facts_and_rejects,
    parse_log_facts,
)
from winnowry.operators.session_store import SessionStore, diff_snapshots
from winnowry.operators.timeline import SEGMENT_KEY, build_timeline
from winnowry.sources.commit_table import NO_COMMIT
from winnowry.sources.sessions import write_sessions
from winnowry.sources.sinks import (
    resolve_output_path,
    resolve_quarantine_path,
    quarantine_rejected_lines,
    write_lines,
)
from winnowry.sources.tables import EVENT_LOG, read_table
from winnowry.workspace import materialize

__all__ = [
    "action_transitions",
    "daily_session_report",
    "impression_conversion",
    "log_to_summaries",
    "merge_late_sessions",
    "session_runs",
    "session_segments",
    "session_snapshots",
    "sessionize",
    "top_titles_daily",
]

SECOND_BATCH_START = datetime(2021, 3, 8, tzinfo=UTC)


def _read_facts(
    spark: SparkSession, source: str, time_formats: Sequence[str]
) -> DataFrame:
    return parse_log_facts(
        read_table(spark, source, EVENT_LOG), time_formats=time_formats
    )


def _build_session_records(
    spark: SparkSession,
    source: str,
    quarantine_path: str,
    strict: bool,
    time_formats: Sequence[str],
) -> DataFrame:
    validated = extract_facts_and_rejects(
        validate_events(read_table(spark, source, EVENT_LOG), time_formats)
    )
    facts = quarantine_rejected_lines(
        validated, quarantine_path, strict, store=materialize
    )
    timeline = build_timeline(facts, stored=True)
    records = sessions.session_records(timeline)
    return records if timeline.is_cut else materialize(records)


def sessionize(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    strict: bool = False,
    time_formats: Sequence[str] = (),
) -> DataFrame:
    """Aggregate the event log into one complete record per viewing session, and write the records as JSON Lines.

    Rejected lines are written to a quarantine directory next to ``output``.
    """
    output = resolve_output_path(spark, source, output)
    records = _build_session_records(
        spark,
        source,
        resolve_quarantine_path(spark, source, output),
        strict,
        time_formats,
    )
    write_sessions(records, output)
    return records


def log_to_summaries(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    strict: bool = False,
    time_formats: Sequence[str] = (),
) -> DataFrame:
    """Run the end-to-end pipeline from the event log to session JSON and one summary line per session.

    Writes the ``sessions``, ``summaries`` and ``quarantine`` directories under ``output``. Each is fully
    overwritten, so an interrupted job can be recovered by rerunning it.
    """
    output = resolve_output_path(spark, source, output)
    records = _build_session_records(
        spark, source, f"{output}/quarantine", strict, time_formats
    )
    write_sessions(records, f"{output}/sessions")
    columns = ["user_id", "session_id", "start_ts", "end_ts", "kid", "items", "summary"]
    summaries = sessions.with_summary(records).select(*columns)
    write_lines(summaries, "summary", f"{output}/summaries")
    return summaries


def session_runs(
    spark: SparkSession, source: str, time_formats: Sequence[str] = ()
) -> DataFrame:
    """Group each user's facts into runs of consecutive rows with the same session ID."""
    return sessions.session_runs(_read_facts(spark, source, time_formats))


def session_segments(
    spark: SparkSession, source: str, time_formats: Sequence[str] = ()
) -> DataFrame:
    """Split runs into segments at parental-control changes, and classify each segment's audience as child or adult."""
    return sessions.session_segments(_read_facts(spark, source, time_formats))


def session_snapshots(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    time_formats: Sequence[str] = (),
) -> DataFrame:
    """Write a snapshot of session state after each fact as JSON Lines, for replay and point-in-time features."""
    output = resolve_output_path(spark, source, output)
    snapshots = materialize(
        sessions.session_snapshots(
            build_timeline(_read_facts(spark, source, time_formats))
        )
    )
    write_sessions(snapshots, output)
    return snapshots


def merge_late_sessions(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    cutoff: datetime = SECOND_BATCH_START,
    time_formats: Sequence[str] = (),
) -> DataFrame:
    """Store sessions for lines received before ``cutoff``, merge the late-arriving lines, and return the diff.

    Rerunning with the same ``output`` incrementally merges new lines and completes any interrupted merge.
    """
    store = SessionStore(spark, resolve_output_path(spark, source, output))
    lines = read_table(spark, source, EVENT_LOG)
    is_initial_batch = (col("received_at") < lit(cutoff)).eqNullSafe(True)

    def merge_batch(batch_df: DataFrame) -> None:
        store.merge(
            store.history.last_commit() + 1,
            parse_log_facts(store.unseen(batch_df), time_formats=time_formats),
        )

    if store.history.last_commit() == NO_COMMIT:
        merge_batch(lines.filter(is_initial_batch))
        lines = lines.filter(~is_initial_batch)
    previous_snapshot = store.read()
    merge_batch(lines)
    return diff_snapshots(
        previous_snapshot.drop("items"), store.read().drop("items"), SEGMENT_KEY
    )


def daily_session_report(
    spark: SparkSession, source: str, time_formats: Sequence[str] = ()
) -> DataFrame:
    """Report sessions, viewers, time spent and titles engaged with, per day and audience."""
    return behaviour.aggregate_daily_sessions(_read_facts(spark, source, time_formats))


def top_titles_daily(
    spark: SparkSession, source: str, n: int = 10, time_formats: Sequence[str] = ()
) -> DataFrame:
    """Rank each day's most watched titles for child, adult and unknown audiences."""
    return behaviour.rank_daily_top_titles(_read_facts(spark, source, time_formats), n)


def impression_conversion(
    spark: SparkSession, source: str, time_formats: Sequence[str] = ()
) -> DataFrame:
    """Compute the in-session impression-to-play conversion rate for each list and position."""
    return behaviour.compute_slot_conversion(_read_facts(spark, source, time_formats))


def action_transitions(
    spark: SparkSession, source: str, time_formats: Sequence[str] = ()
) -> DataFrame:
    """Compute the frequency and elapsed time of transitions between consecutive event types."""
    return behaviour.compute_event_transitions(
        validate_events(read_table(spark, source, EVENT_LOG), time_formats)
    )
