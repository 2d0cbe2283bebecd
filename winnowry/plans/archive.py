"""Jobs that read, summarize and compact the archive of session records."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array, expr, log1p, size

from winnowry.functions.viewing import audience
from winnowry.models.clustering import cluster_rows
from winnowry.operators.archive import (
    final_records,
    count_funnel_stages,
    build_title_engagements,
)
from winnowry.operators.sessions import with_summary
from winnowry.operators.sketches import estimate_quantiles
from winnowry.sources.parsing import accepted
from winnowry.sources.sessions import COLLECTION_FIELDS, parse_sessions
from winnowry.sources.sinks import (
    resolve_output_path,
    resolve_quarantine_path,
    quarantine_rejected_lines,
    write_lines,
    write_table,
)
from winnowry.sources.tables import SESSION_LINES, read_table
from winnowry.workspace import checkpoint

__all__ = [
    "approx_session_durations",
    "cluster_sessions",
    "compact_sessions",
    "engaged_titles",
    "read_sessions",
    "summarize_sessions",
    "title_funnel",
]

STYLE_COLLECTIONS = [
    "hover",
    "browsed",
    "queued",
    "searched",
    "played",
    "rated",
    "reviewed",
]


def read_archived_sessions(spark: SparkSession, source: str) -> DataFrame:
    """Read all valid session records from the archive, including superseded versions."""
    return accepted(parse_sessions(read_table(spark, source, SESSION_LINES)))


def read_sessions(
    spark: SparkSession,
    source: str,
    quarantine: str | None = None,
    strict: bool = False,
) -> DataFrame:
    """Parse session JSON into the fixed 17-field schema. Invalid lines are reported, quarantined and skipped."""
    parsed_df = parse_sessions(read_table(spark, source, SESSION_LINES))
    return quarantine_rejected_lines(
        parsed_df, resolve_output_path(spark, source, quarantine), strict
    )


def summarize_sessions(
    spark: SparkSession, source: str, output: str | None = None, strict: bool = False
) -> DataFrame:
    """Overwrite ``output`` with one text line per session record: user, time range, child flag and titles.

    Invalid lines are reported and written to a quarantine path next to ``output``.
    """
    output = resolve_output_path(spark, source, output)
    quarantine_path = resolve_quarantine_path(spark, source, output)
    parsed_df = with_summary(parse_sessions(read_table(spark, source, SESSION_LINES)))
    summaries = quarantine_rejected_lines(
        parsed_df.drop("session_id", *COLLECTION_FIELDS), quarantine_path, strict
    )
    write_lines(summaries, "summary", output)
    return summaries


def compact_sessions(
    spark: SparkSession, source: str, output: str | None = None
) -> DataFrame:
    """Write the full final record of each session, and return those records without their collection fields."""
    records = final_records(read_archived_sessions(spark, source), COLLECTION_FIELDS)
    return write_table(records, resolve_output_path(spark, source, output)).drop(
        *COLLECTION_FIELDS
    )


def engaged_titles(spark: SparkSession, source: str) -> DataFrame:
    """List the titles played, rated or reviewed in each archived session."""
    return build_title_engagements(read_archived_sessions(spark, source))


def title_funnel(spark: SparkSession, source: str) -> DataFrame:
    """Count sessions per title at each funnel stage: shown, looked at, queued, played, rated and reviewed."""
    return count_funnel_stages(read_archived_sessions(spark, source))


def approx_session_durations(spark: SparkSession, source: str) -> DataFrame:
    """Estimate median and tail percentiles of session duration per audience, excluding invalid timestamps."""
    records = final_records(read_archived_sessions(spark, source)).filter(
        "start_ts > 0 AND end_ts >= start_ts"
    )
    durations = records.select(
        audience("kid").alias("audience"), expr("end_ts - start_ts AS seconds")
    )
    return estimate_quantiles(
        durations, ["audience"], "seconds", "n_sessions", max_seconds=F.max("seconds")
    )


def cluster_sessions(spark: SparkSession, source: str, k: int = 4) -> DataFrame:
    """Cluster sessions by behavior, and return each session's cluster and distance to the centroid.

    The features are the log-transformed sizes of the session's hover, browsed, queued, searched, played,
    rated and reviewed collections.
    """
    feature_vector = array(*(log1p(size(name)) for name in STYLE_COLLECTIONS)).alias(
        "point"
    )
    features = checkpoint(
        final_records(read_archived_sessions(spark, source), [feature_vector]).select(
            "line_id", "user_id", "point"
        )
    )
    return cluster_rows(features, k, len(STYLE_COLLECTIONS)).select(
        "line_id", "user_id", "cluster", "distance"
    )
