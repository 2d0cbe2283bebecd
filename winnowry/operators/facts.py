"""Convert raw log lines into facts, with one typed row per user action or impression."""

from collections.abc import Iterable, Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_distinct,
    count_if,
    expr,
    unix_seconds,
)

from winnowry.functions.dates import utc_day
from winnowry.sources.events import explode_field_aliases, parse_events
from winnowry.workspace import checkpoint

FACT_SCHEMA = (
    "line_id BIGINT, kind STRING, user_id STRING, session_id STRING, ts BIGINT, item STRING, "
    "items ARRAY<STRING>, marker STRING, rating STRING, length STRING, detail STRING"
)
FACT_ID_COLUMNS = ["line_id", "kind", "user_id", "session_id", "ts"]
FACT_PAYLOAD_COLUMNS = ["item", "items", "marker", "rating", "length", "detail"]

# Sort order for a user's events. Facts from the same event are ordered by kind.
EVENT_ORDER = ["ts", "session_id", "line_id"]
FACT_ORDER = [*EVENT_ORDER, "kind"]

LATE_AFTER_SECONDS = 3600


class _FactRule(NamedTuple):
    """Maps event types to fact kinds and, for each kind, payload columns to their source event fields."""

    types: list[str]
    facts: dict[str, dict[str, str]]
    condition: str = "true"

    @property
    def matches(self) -> str:
        return f"type IN ({_to_sql_literals(self.types)}) AND {self.condition}"

    @property
    def kinds_if_complete(self) -> str:
        not_null_checks = [
            f"{field} IS NOT NULL"
            for payload in self.facts.values()
            for field in payload.values()
        ]
        return f"IF({' AND '.join(not_null_checks) or 'true'}, array({_to_sql_literals(self.facts)}), array())"


def _to_sql_literals(values: Iterable[str]) -> str:
    return ", ".join(f"'{value}'" for value in values)


_PLAYBACK_RULE = _FactRule(
    ["Play", "Pause", "Position", "Stop", "Advance", "Resume"],
    {"played": {"item": "item", "marker": "marker"}},
)

# The first rule that matches an event applies.
_FACT_RULES = (
    _PLAYBACK_RULE,
    _FactRule(["Hover"], {"hover": {"item": "item"}}),
    _FactRule(["ItemPage"], {"browsed": {"item": "item"}}),
    _FactRule(["AddToQueue"], {"queued": {"item": "item"}}),
    _FactRule(["Rate"], {"rated": {"item": "item", "rating": "rating"}}),
    _FactRule(
        ["WriteReview"],
        {"reviewed": {"item": "item", "rating": "rating", "length": "length"}},
    ),
    _FactRule(
        ["Home"],
        {kind: {"items": kind} for kind in ("popular", "recommended", "recent")},
    ),
    _FactRule(["Recommendations"], {"recommendations": {"items": "recs"}}),
    _FactRule(["Search"], {"searched": {"items": "results"}}),
    _FactRule(["Login"], {"login": {}}),
    _FactRule(["Logout"], {"logout": {}}),
    _FactRule(["Queue"], {"queue_view": {}}),
    _FactRule(["VerifyPassword"], {"verify": {}}),
    _FactRule(
        ["Account"],
        {"parental": {"detail": "new_mode"}},
        "sub_action = 'parentalControls'",
    ),
    _FactRule(["Account"], {"account": {"detail": "sub_action"}}),
)

_REJECT_REASON_SQL = f"""CASE
    WHEN NOT is_json THEN 'not_json'
    WHEN user_id IS NULL THEN 'no_user'
    WHEN session_id IS NULL THEN 'no_session'
    WHEN ts IS NULL THEN 'bad_time'
    WHEN type IS NULL THEN 'no_type'
    WHEN size(kinds) = 0 AND NOT ({_PLAYBACK_RULE.matches} AND empty_payload) THEN 'bad_payload'
END"""
_IS_VALID_SQL = "user_id IS NOT NULL AND session_id IS NOT NULL AND ts IS NOT NULL AND (size(kinds) > 0) IS TRUE"


def validate_events(lines_df: DataFrame, time_formats: Sequence[str] = ()) -> DataFrame:
    """Parse log lines and classify each as valid, rejected or ignored.

    Valid lines have ``kept`` set and produce the facts listed in ``kinds``. Rejected lines have a ``reason``.
    The rest are ignored: events of an unknown type, and playback events with an empty payload.
    """
    when_clauses = " ".join(
        f"WHEN {rule.matches} THEN {rule.kinds_if_complete}" for rule in _FACT_RULES
    )
    events_df = parse_events(lines_df, time_formats).selectExpr(
        "*", f"CASE {when_clauses} END AS kinds"
    )
    return events_df.selectExpr(
        "*", f"{_IS_VALID_SQL} AS kept", f"{_REJECT_REASON_SQL} AS reason"
    )


def select_valid_events(events_df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Select ``columns`` from the validated events that produce facts.

    A generator expression replaces a filter here and below, because Catalyst takes seconds to infer
    constraints from a filter that combines all the rules.
    """
    return events_df.selectExpr(
        f"inline(CASE WHEN kept THEN array(struct({', '.join(columns)})) END)"
    )


def extract_event_facts(events_df: DataFrame) -> DataFrame:
    """Explode validated events into facts. Payload columns that a kind does not use are null."""
    return _select_fact_columns(
        events_df.selectExpr("*", "explode(CASE WHEN kept THEN kinds END) AS kind")
    )


def _select_fact_columns(facts_df: DataFrame, *extra_columns: str) -> DataFrame:
    def build_payload_expr(name: str) -> str:
        when_clauses = (
            f"WHEN '{kind}' THEN {payload[name]}"
            for rule in _FACT_RULES
            for kind, payload in rule.facts.items()
            if name in payload
        )
        return f"CASE kind {' '.join(when_clauses)} END AS {name}"

    return facts_df.selectExpr(
        *FACT_ID_COLUMNS, *map(build_payload_expr, FACT_PAYLOAD_COLUMNS), *extra_columns
    )


def parse_log_facts(
    lines_df: DataFrame,
    kinds: Sequence[str] | None = None,
    time_formats: Sequence[str] = (),
) -> DataFrame:
    """Parse batch or streaming log lines into facts, optionally limited to ``kinds``. Requires no shuffle.

    With ``kinds``, lines are prefiltered before parsing: they must contain either a relevant event type or
    a Unicode escape, which could encode one.
    """
    if kinds is None:
        return extract_event_facts(validate_events(lines_df, time_formats))
    event_types = [
        name
        for rule in _FACT_RULES
        if rule.facts.keys() & set(kinds)
        for name in rule.types
    ]
    candidates_df = lines_df.filter(
        " OR ".join(f"contains(line, r'{text}')" for text in (*event_types, "\\u"))
    )
    return extract_event_facts(validate_events(candidates_df, time_formats)).filter(
        col("kind").isin(*kinds)
    )


def extract_facts_and_rejects(events_df: DataFrame) -> DataFrame:
    """Return the facts from validated events, plus one row with ``reason`` and ``line`` per rejected line."""
    kinds_sql = "CASE WHEN kept THEN kinds WHEN reason IS NOT NULL THEN array(NULL) END"
    return _select_fact_columns(
        events_df.selectExpr("*", f"explode({kinds_sql}) AS kind"), "reason", "line"
    )


def audit_lines(lines_df: DataFrame, time_formats: Sequence[str] = ()) -> DataFrame:
    """Count log lines by validation outcome, per ``server`` and UTC day of ``received_at``.

    A valid line is a duplicate unless it is the first with its text. Lines are compared by SHA-256 digest and
    only the first occurrence is aggregated, so the text is never shuffled and duplicates never pile up in one task.
    """
    outcomes_df = checkpoint(
        validate_events(lines_df, time_formats).select(
            "line_id",
            "server",
            utc_day(unix_seconds("received_at")).alias("day"),
            "kept",
            expr("reason IS NOT NULL AS rejected"),
            expr("is_json AND repaired AS repaired"),
            expr(
                f"kept AND unix_seconds(received_at) - ts > {LATE_AFTER_SECONDS} AS late"
            ),
            expr("CASE WHEN kept THEN unhex(sha2(line, 256)) END AS digest"),
        )
    )
    deduped_df = (
        outcomes_df.filter("kept")
        .groupBy("digest")
        .agg(expr("min_by(struct(server, day), line_id) AS first"))
    )
    unique_counts_df = deduped_df.groupBy("first.server", "first.day").agg(
        count("*").alias("n_firsts")
    )
    counts_df = outcomes_df.groupBy("server", "day").agg(
        count("*").alias("n_lines"),
        *(
            count_if(flag).alias(f"n_{flag}")
            for flag in ("kept", "rejected", "repaired", "late")
        ),
    )
    return counts_df.join(unique_counts_df, ["server", "day"], "left").selectExpr(
        "server",
        "day",
        "n_lines",
        "n_kept",
        "n_rejected",
        "n_lines - n_kept - n_rejected AS n_ignored",
        "n_repaired",
        "n_kept - coalesce(n_firsts, 0) AS n_repeated",
        "n_late",
    )


def compute_field_alias_usage(lines_df: DataFrame) -> DataFrame:
    """Track schema drift by counting the lines and servers using each field alias, per UTC day of ``received_at``."""
    counts_df = (
        explode_field_aliases(lines_df)
        .groupBy(utc_day(unix_seconds("received_at")).alias("day"), "field", "spelling")
        .agg(count("*").alias("n_lines"), count_distinct("server").alias("n_servers"))
    )
    return counts_df.withColumn(
        "share",
        col("n_lines") / F.sum("n_lines").over(Window.partitionBy("day", "field")),
    )
