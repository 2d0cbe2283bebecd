"""Alerts for error spikes in a message stream.

A second is *in breach* if the window ending at that second meets the error thresholds, and an alert is a maximal
run of consecutive seconds in breach. Late data can create, merge, split or retract alerts, so each micro-batch
recomputes them from the earliest second that it can affect.
"""

import time

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, expr, least, lit, when

from winnowry.operators.ordering import get_latest_rows, with_exclusive_prefix_sums
from winnowry.operators.session_store import diff_snapshots
from winnowry.sources.commit_table import MergeTable
from winnowry.streaming.windows import IS_ERROR_SQL, WINDOW_SECONDS
from winnowry.workspace import checkpoint, short_lived_results

_PER_SECOND_SCHEMA = "created_at BIGINT, n_messages BIGINT, n_errors BIGINT, first STRUCT<arrived_at: TIMESTAMP, message_id: BIGINT>"
_ALERT_SCHEMA = "raised_at BIGINT, cleared_at BIGINT, n_errors BIGINT, peak_errors BIGINT, first_message_id BIGINT, deleted BOOLEAN"


class ErrorAlerts:
    """Persisted alerts for windows with at least ``min_errors`` errors and an error rate of at least ``1 / one_in``."""

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        min_errors: int = 3,
        one_in: int = 5,
        wall_clock: bool = False,
    ):
        self._seconds = MergeTable(
            spark, f"{path}/seconds", _PER_SECOND_SCHEMA, _per_second
        )
        self._alerts = MergeTable(
            spark, f"{path}/alerts", _ALERT_SCHEMA, _resolve_current_alerts
        )
        self._min_errors = min_errors
        self._one_in = one_in
        self._wall_clock = wall_clock

    def add(self, messages_df: DataFrame, batch_id: int) -> None:
        """Ingest a micro-batch of timestamped messages and refresh the alerts. Replaying a batch is idempotent."""
        first_error_sql = (
            f"IF({IS_ERROR_SQL}, struct(arrived_at, message_id), NULL) AS first"
        )
        counts_df = messages_df.selectExpr(
            "created_at",
            "1 AS n_messages",
            f"int({IS_ERROR_SQL}) AS n_errors",
            first_error_sql,
        )
        self._seconds.commit(batch_id, _per_second(counts_df))
        self.refresh(messages_df.agg(F.min("created_at")).first()[0])

    def refresh(self, changed_from: int | None = None) -> None:
        """Recompute alerts up to the current time. ``changed_from`` is the earliest second with new messages, if any."""
        counts_df = self._seconds.changes()
        created_at = col("created_at")
        unchanged_ts = when(created_at >= lit(changed_from), None).otherwise(created_at)
        now, since = counts_df.agg(
            F.max(created_at), coalesce(F.max(unchanged_ts), F.min(created_at))
        ).first()
        if now is None:
            return
        now = max(now, int(time.time())) if self._wall_clock else now
        old_alerts_df = self.read().filter(
            f"cleared_at IS NULL OR cleared_at >= {since}"
        )
        since = old_alerts_df.agg(least(F.min("raised_at"), lit(since))).first()[0]
        with short_lived_results(self._alerts.spark):
            new_alerts_df = self._alerts_between(
                counts_df.filter(created_at >= since - WINDOW_SECONDS), since, now
            )
            changes = checkpoint(
                diff_snapshots(old_alerts_df, new_alerts_df, ["raised_at"]).filter(
                    "change <> 'unchanged'"
                )
            )
            if not changes.isEmpty():
                updates_df = changes.selectExpr(
                    *new_alerts_df.columns, "change = 'deleted' AS deleted"
                )
                self._alerts.commit(self._alerts.last_commit() + 1, updates_df)

    def read(self) -> DataFrame:
        return self._alerts.read().drop("deleted")

    def _alerts_between(self, counts_df: DataFrame, since: int, now: int) -> DataFrame:
        def build_breach_sql(window_filter: str) -> str:
            errors_sql, messages_sql = (
                f"sum(IF({window_filter}, {column}, 0))"
                for column in ("n_errors", "n_messages")
            )
            return f"({errors_sql} >= {self._min_errors} AND {self._one_in} * {errors_sql} >= {messages_sql})"

        in_current_window = f"created_at > t - {WINDOW_SECONDS}"
        in_previous_window = "created_at < t"
        windows = counts_df.selectExpr(
            "*", f"explode(sequence(created_at, created_at + {WINDOW_SECONDS})) AS t"
        )
        windows = windows.filter(col("t").between(since, now)).groupBy("t")
        window_stats_df = windows.agg(
            expr(f"{build_breach_sql(in_current_window)} AS troubled"),
            expr(f"int(NOT {build_breach_sql(in_previous_window)}) AS raises"),
            expr(f"sum(IF({in_current_window}, n_errors, 0)) AS live_errors"),
            expr("sum(IF(created_at = t, n_errors, 0)) AS new_errors"),
            expr(f"min(first) FILTER (WHERE {in_current_window}) AS first"),
        )
        breaches_df = with_exclusive_prefix_sums(
            checkpoint(window_stats_df.filter("troubled")),
            [],
            ["t"],
            raised_before="raises",
        )
        alerts_df = breaches_df.groupBy(expr("raised_before + raises AS alert")).agg(
            expr("min(t) AS raised_at"),
            expr(f"nullif(max(t), {now}) + 1 AS cleared_at"),
            expr("sum(IF(raises = 1, live_errors, new_errors)) AS n_errors"),
            expr("max(live_errors) AS peak_errors"),
            expr("min(first).message_id AS first_message_id"),
        )
        return alerts_df.drop("alert")


def _per_second(rows: DataFrame) -> DataFrame:
    sums = (F.sum(name).alias(name) for name in ("n_messages", "n_errors"))
    return rows.groupBy("created_at").agg(*sums, F.min("first").alias("first"))


def _resolve_current_alerts(changes: DataFrame) -> DataFrame:
    return get_latest_rows(changes, ["raised_at"], ["commit"]).filter("NOT deleted")
