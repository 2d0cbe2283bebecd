"""Jobs that clean, audit and compute metrics from the raw event log."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from winnowry.functions.text import event_key
from winnowry.operators.facts import (
    FACT_ID_COLUMNS,
    FACT_ORDER,
    audit_lines,
    validate_events,
    extract_event_facts,
    parse_log_facts,
    compute_field_alias_usage,
)
from winnowry.operators.ordering import with_row_number
from winnowry.operators.sketches import (
    estimate_active_users,
    find_heavy_hitters,
    estimate_title_reach,
)
from winnowry.sources.events import parse_json_events
from winnowry.sources.parsing import refused
from winnowry.sources.sessions import IMPRESSION_LISTS
from winnowry.sources.sinks import (
    resolve_output_path,
    resolve_quarantine_path,
    quarantining,
    write_table,
)
from winnowry.sources.tables import EVENT_LOG, read_table
from winnowry.workspace import materialize

__all__ = [
    "approx_active_users",
    "approx_heavy_users",
    "approx_title_reach",
    "clean_events",
    "event_field_drift",
    "event_log_audit",
    "event_rejects",
    "order_events",
    "read_events",
]


def read_events(
    spark: SparkSession, source: str, time_formats: Sequence[str] = ()
) -> DataFrame:
    """Parse the JSON event log into a fixed schema.

    Repairs doubled quotes, normalizes field aliases and converts timestamps to epoch seconds. Lines that are
    not JSON objects are dropped. ``time_formats`` are Spark datetime patterns to try after ISO 8601.
    """
    return parse_json_events(read_table(spark, source, EVENT_LOG), time_formats)


def clean_events(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    strict: bool = False,
    time_formats: Sequence[str] = (),
) -> DataFrame:
    """Write the event log as typed facts, one per viewer action or impression.

    Rejected lines are written to a quarantine path next to ``output``.
    """
    output = resolve_output_path(spark, source, output)
    validated_df = validate_events(read_table(spark, source, EVENT_LOG), time_formats)
    with quarantining(
        validated_df, resolve_quarantine_path(spark, source, output), strict
    ) as events:
        return write_table(extract_event_facts(events), output)


def event_rejects(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    time_formats: Sequence[str] = (),
) -> DataFrame:
    """Write the rejected log lines, each with its raw text and first validation error."""
    rejected_df = refused(
        validate_events(read_table(spark, source, EVENT_LOG), time_formats)
    )
    return write_table(rejected_df, resolve_output_path(spark, source, output))


def event_log_audit(
    spark: SparkSession, source: str, time_formats: Sequence[str] = ()
) -> DataFrame:
    """Count log lines per server and day by outcome (kept, ignored, rejected) and flag (repaired, duplicate, late)."""
    return audit_lines(read_table(spark, source, EVENT_LOG), time_formats)


def event_field_drift(spark: SparkSession, source: str) -> DataFrame:
    """Report daily usage of each field alias to track schema drift and show when an alias can be retired."""
    return compute_field_alias_usage(read_table(spark, source, EVENT_LOG))


def order_events(
    spark: SparkSession, source: str, time_formats: Sequence[str] = ()
) -> DataFrame:
    """Number each user's facts in timestamp, session, line and kind order, and add a sortable string key."""
    facts = parse_log_facts(
        read_table(spark, source, EVENT_LOG), time_formats=time_formats
    )
    return with_row_number(
        materialize(facts.select(*FACT_ID_COLUMNS)), ["user_id"], FACT_ORDER, "position"
    ).select(
        "line_id",
        "kind",
        "user_id",
        "position",
        event_key("user_id", "ts", "session_id").alias("event_key"),
    )


def approx_title_reach(
    spark: SparkSession, source: str, time_formats: Sequence[str] = ()
) -> DataFrame:
    """Estimate the number of distinct users who were shown each title."""
    return estimate_title_reach(
        parse_log_facts(
            read_table(spark, source, EVENT_LOG, numbered=False),
            IMPRESSION_LISTS,
            time_formats,
        )
    )


def approx_active_users(
    spark: SparkSession, source: str, time_formats: Sequence[str] = ()
) -> DataFrame:
    """Estimate daily and rolling seven-day active users, and daily sessions."""
    return estimate_active_users(
        parse_log_facts(
            read_table(spark, source, EVENT_LOG, numbered=False),
            time_formats=time_formats,
        )
    )


def approx_heavy_users(
    spark: SparkSession, source: str, one_in: int = 1000
) -> DataFrame:
    """Find heavy hitters, such as bots and shared accounts, that each produce at least ``1 / one_in`` of events."""
    return find_heavy_hitters(
        parse_json_events(read_table(spark, source, EVENT_LOG, numbered=False)), one_in
    )
