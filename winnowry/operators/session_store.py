"""An incrementally updated table of session segments that supports arbitrarily late-arriving facts.

A late fact can extend, split or renumber its user's runs, but only from the run it falls into onwards. A merge
therefore recomputes only that tail of each affected user's history and writes only the changed rows.
Facts and segments are bucketed by user, and only the buckets of affected users are read.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, lit, struct

from winnowry.operators.facts import FACT_ID_COLUMNS
from winnowry.operators.joins import fits_broadcast, lookup_join
from winnowry.operators.ordering import get_latest_rows
from winnowry.operators.sessions import SEGMENT_COLUMNS, segment_items, session_segments
from winnowry.operators.timeline import SEGMENT_KEY
from winnowry.sources.commit_table import NO_COMMIT, AppendTable, MergeTable
from winnowry.workspace import checkpoint, short_lived_results

STORED_COLUMNS = [*SEGMENT_COLUMNS, "n_facts", "items"]

_HISTORY_SCHEMA = "line_id BIGINT, kind STRING, user_id STRING, session_id STRING, ts BIGINT, item STRING, detail STRING"
_SEGMENT_SCHEMA = (
    "user_id STRING, run BIGINT, segment BIGINT, session_id STRING, start_ts BIGINT, end_ts BIGINT, "
    "kid BOOLEAN, n_facts BIGINT, items ARRAY<STRING>, deleted BOOLEAN"
)


def diff_snapshots(
    old_df: DataFrame, new_df: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Label each key's ``change`` as inserted, deleted, updated or unchanged. Deleted rows keep their old values."""
    values = struct(*(name for name in new_df.columns if name not in keys))
    joined_df = old_df.select(*keys, values.alias("old")).join(
        new_df.select(*keys, values.alias("new")), list(keys), "full"
    )
    change_type_sql = """CASE
        WHEN old IS NULL THEN 'inserted' WHEN new IS NULL THEN 'deleted' WHEN old = new THEN 'unchanged' ELSE 'updated'
    END"""
    return joined_df.selectExpr(
        *keys, "inline(array(coalesce(new, old)))", f"{change_type_sql} AS change"
    )


def _resolve_active_segments(changes: DataFrame) -> DataFrame:
    return get_latest_rows(changes, SEGMENT_KEY, ["commit"]).filter("NOT deleted")


class SessionStore:
    """Stores all merged facts and the session segments derived from them under ``path``."""

    def __init__(self, spark: SparkSession, path: str):
        self.history = AppendTable(
            spark, f"{path}/facts", _HISTORY_SCHEMA, bucket_by="user_id"
        )
        self.segments = MergeTable(
            spark,
            f"{path}/segments",
            _SEGMENT_SCHEMA,
            _resolve_active_segments,
            bucket_by="user_id",
        )

    def read(self) -> DataFrame:
        return self.segments.read().select(*STORED_COLUMNS)

    def unseen(self, lines: DataFrame) -> DataFrame:
        """Return the log lines whose ``line_id`` has no stored fact yet.

        The ID range filter is pushed down to the scan, which skips other batches using Parquet statistics.
        """
        if self.history.last_commit() == NO_COMMIT:
            return lines
        min_line_id, max_line_id = lines.agg(F.min("line_id"), F.max("line_id")).first()
        stored_ids = (
            self.history.read()
            .select("line_id")
            .filter(col("line_id").between(lit(min_line_id), lit(max_line_id)))
        )
        return lines.join(stored_ids, "line_id", "anti")

    def merge(self, batch_id: int, facts: DataFrame) -> None:
        """Merge a batch of facts idempotently. New batches must have increasing IDs.

        A failure at any point leaves either the old or the new segments, and the next merge completes the update.
        """
        if not self.history.holds(batch_id) and batch_id < self.history.last_commit():
            raise ValueError(
                f"Delivery {batch_id} is new, but a later one is already stored"
            )
        self.history.commit(batch_id, facts.select(*FACT_ID_COLUMNS, "item", "detail"))
        last_merged_commit = self.segments.last_commit()
        last_history_commit = self.history.last_commit()
        if last_merged_commit < last_history_commit:
            with short_lived_results(self.segments.spark):
                self.segments.commit(
                    last_history_commit, self._changes_since(last_merged_commit)
                )

    def _changes_since(self, last_merged_commit: int) -> DataFrame:
        new_facts = self.history.changes(after=last_merged_commit)
        if last_merged_commit == NO_COMMIT:
            segments = session_segments(
                new_facts, ["item"], stored=True, items=segment_items()
            )
            return segments.withColumn("deleted", lit(False))
        affected_users = checkpoint(
            new_facts.groupBy("user_id").agg(
                expr("min(struct(ts, session_id)) AS first_new")
            )
        )
        buckets = self.history.buckets_of(affected_users)
        stored_segments = checkpoint(
            _resolve_active_segments(
                lookup_join(
                    self.segments.changes(buckets=buckets), affected_users, ["user_id"]
                )
            )
        )
        boundaries = checkpoint(
            _find_recompute_boundaries(affected_users, stored_segments)
        )
        can_broadcast = fits_broadcast(boundaries)
        min_ts = boundaries.agg(F.min("tail_start.ts")).first()[0]

        # The ts filter is pushed down to the scan, which skips older batches using Parquet statistics.
        recent_facts = self.history.changes(buckets=buckets).filter(
            col("ts") >= lit(min_ts)
        )
        tail_facts = lookup_join(
            recent_facts, boundaries, ["user_id"], small=can_broadcast
        ).filter("struct(ts, session_id) >= tail_start")
        recomputed_segments = session_segments(
            tail_facts,
            ["item", "runs_kept"],
            items=segment_items(),
            runs_kept=F.max("runs_kept"),
        )
        new_segments = recomputed_segments.withColumn(
            "run", expr("run + runs_kept")
        ).select(*STORED_COLUMNS)
        old_segments = lookup_join(
            stored_segments, boundaries, ["user_id"], small=can_broadcast
        ).filter("run > runs_kept")
        changes = diff_snapshots(old_segments, new_segments, SEGMENT_KEY).filter(
            "change <> 'unchanged'"
        )
        return changes.selectExpr(*STORED_COLUMNS, "change = 'deleted' AS deleted")


def _find_recompute_boundaries(
    affected_users: DataFrame, stored_segments: DataFrame
) -> DataFrame:
    """Return each user's number of unaffected runs and the sort key from which to recompute segments.

    Of the runs that start before the first new fact, only the last can change, and only if that fact falls
    inside it or continues its session.
    """
    runs = stored_segments.groupBy("user_id", "run", "session_id", "first_new").agg(
        F.min("start_ts").alias("start_ts"), F.max("end_ts").alias("end_ts")
    )
    prior_runs = runs.filter("struct(start_ts AS ts, session_id) <= first_new").drop(
        "first_new"
    )
    reopens_run_sql = "(session_id = first_new.session_id OR struct(end_ts AS ts, session_id) >= first_new)"
    return affected_users.join(
        get_latest_rows(prior_runs, ["user_id"], ["run"]), "user_id", "left"
    ).selectExpr(
        "user_id",
        f"coalesce(run - int({reopens_run_sql}), 0) AS runs_kept",
        f"IF({reopens_run_sql}, struct(start_ts AS ts, session_id), first_new) AS tail_start",
    )
