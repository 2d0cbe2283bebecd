"""Jobs that collect rejected lines in a shared quarantine table and replay them after repair."""

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr

from winnowry.operators.facts import validate_events, extract_facts_and_rejects
from winnowry.operators.ordering import get_latest_rows
from winnowry.sources import tables
from winnowry.sources.delimited import (
    parse_flights,
    parse_flowers,
    parse_lexicon,
    parse_passengers,
)
from winnowry.sources.parsing import accepted, refused
from winnowry.sources.sessions import parse_sessions
from winnowry.sources.sinks import resolve_output_path, write_table
from winnowry.workspace import materialize

__all__ = ["quarantine_lines", "replay_quarantine"]

_PARSERS = {
    tables.SESSION_LINES: parse_sessions,
    tables.FLIGHT_LINES: parse_flights,
    tables.FLOWER_LINES: parse_flowers,
    tables.PASSENGER_LINES: parse_passengers,
    tables.LEXICON_LINES: parse_lexicon,
}


def _read(spark: SparkSession, source: str, table: tables.Table) -> DataFrame:
    return tables.read_table(spark, tables.require_table(spark, source, table), table)


def quarantine_lines(
    spark: SparkSession, source: str, output: str | None = None
) -> DataFrame:
    """Write rejected session, flight, flower, passenger and lexicon lines, partitioned by source table."""

    def read_rejected_lines(table: tables.Table) -> DataFrame:
        rejected = refused(_PARSERS[table](_read(spark, source, table)))
        return rejected.selectExpr(
            f"'{table.name}' AS source", "line_id", "line", "reason"
        )

    all_rejected = reduce(DataFrame.unionByName, map(read_rejected_lines, _PARSERS))
    return write_table(
        all_rejected,
        resolve_output_path(spark, source, output),
        partition_by=["source"],
    )


def replay_quarantine(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    time_formats: Sequence[str] = (),
) -> DataFrame:
    """Reprocess each rejected line using its latest repair, and report which lines are now accepted.

    Each table's recovered rows are written to ``recovered`` under ``output``, and lines that are still invalid or
    have no repair to ``quarantine``. Both are fully overwritten, so the replay is idempotent.
    """
    output = resolve_output_path(spark, source, output)
    parsers = {
        tables.EVENT_LOG: lambda lines: extract_facts_and_rejects(
            validate_events(lines, time_formats)
        ),
        **_PARSERS,
    }

    def replay_table(table: tables.Table) -> DataFrame:
        rejected = refused(parsers[table](_read(spark, source, table))).toDF(
            "line_id", "old_reason", "old_line"
        )
        latest_repairs = get_latest_rows(
            _read(spark, source, tables.REPAIR_TABLES[table]),
            ["line_id"],
            ["repair_id"],
        )
        lines = materialize(rejected.join(latest_repairs, "line_id", "left"))
        validated = materialize(
            parsers[table](
                lines.filter("repair_id IS NOT NULL").select("line_id", "line")
            )
        )
        write_table(accepted(validated), f"{output}/recovered/{table.name}")
        outcomes = validated.groupBy("line_id").agg(
            expr("count_if(reason IS NULL) AS n"), expr("max(reason) AS reason")
        )
        return lines.join(outcomes, "line_id", "left").selectExpr(
            f"'{table.name}' AS source",
            "line_id",
            "repair_id",
            """CASE
                WHEN repair_id IS NULL THEN 'unrepaired'
                WHEN n > 0 THEN 'accepted'
                WHEN n = 0 THEN 'refused'
                ELSE 'skipped'
            END AS status""",
            "coalesce(n, 0) AS n_loaded",
            "nvl2(repair_id, line, old_line) AS line",
            "nvl2(repair_id, reason, old_reason) AS reason",
        )

    report = materialize(reduce(DataFrame.unionByName, map(replay_table, parsers)))
    still_rejected = report.filter("reason IS NOT NULL").select(
        "source", "line_id", "line", "reason"
    )
    write_table(still_rejected, f"{output}/quarantine", partition_by=["source"])
    return report
