"""Jobs that analyse viewing habits: series progress, watch time and retention."""

from pyspark.sql import DataFrame, SparkSession

from winnowry.operators.archive import final_records
from winnowry.operators.facts import validate_events, parse_log_facts
from winnowry.operators.habits import (
    compute_episode_progress,
    compute_watch_times,
    compute_weekly_retention,
)
from winnowry.plans.archive import read_archived_sessions
from winnowry.sources.tables import EVENT_LOG, SESSION_LINES, read_table, require_table

__all__ = ["series_progress", "title_watch_time", "viewer_retention"]


def _read_archive_and_log(
    spark: SparkSession, source: str
) -> tuple[DataFrame, DataFrame]:
    archive = read_archived_sessions(spark, require_table(spark, source, SESSION_LINES))
    return archive, read_table(
        spark, require_table(spark, source, EVENT_LOG), EVENT_LOG, numbered=False
    )


def series_progress(spark: SparkSession, source: str) -> DataFrame:
    """Report the played episodes and the next episode for each account and series.

    Episode IDs have the form 11971e5. A series' known episodes are those played by at least one account.
    """
    archive, log_lines = _read_archive_and_log(spark, source)
    archived_plays = final_records(archive, ["played"]).selectExpr(
        "user_id", "explode(played.item) AS item", "end_ts AS ts"
    )
    return compute_episode_progress(
        archived_plays.union(
            parse_log_facts(log_lines, ["played"]).select(*archived_plays.columns)
        )
    )


def title_watch_time(spark: SparkSession, source: str) -> DataFrame:
    """Compute watch time and pause time per title from playback events."""
    return compute_watch_times(validate_events(read_table(spark, source, EVENT_LOG)))


def viewer_retention(spark: SparkSession, source: str) -> DataFrame:
    """Compute weekly cohort retention, grouping accounts by the week they were first seen."""
    archive, log_lines = _read_archive_and_log(spark, source)
    archived_activity = archive.dropna(subset=["user_id", "session_id"]).selectExpr(
        "user_id", "start_ts AS ts"
    )
    return compute_weekly_retention(
        archived_activity.union(
            parse_log_facts(log_lines).select(*archived_activity.columns)
        )
    )
