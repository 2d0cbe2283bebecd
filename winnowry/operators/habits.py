"""Viewing behavior metrics: series progress, watch time per title, and weekly cohort retention."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    count_distinct,
    date_sub,
    expr,
    weekday,
)

from winnowry.functions.dates import utc_day
from winnowry.operators.facts import select_valid_events
from winnowry.operators.joins import lookup_join
from winnowry.operators.ordering import with_exclusive_prefix_sums, with_lag
from winnowry.workspace import checkpoint, materialize

_EPISODE_ID_PATTERN = r"\A[0-9]+e[0-9]{1,9}\z"
_YEAR_10000_EPOCH_SECONDS = 253_402_300_800


def compute_episode_progress(plays_df: DataFrame) -> DataFrame:
    """Return the played episodes, the most recently played one and the next unplayed one per user and series.

    Expects the columns ``user_id``, ``item`` and ``ts``.
    """
    episodes_df = plays_df.filter(col("item").rlike(_EPISODE_ID_PATTERN)).selectExpr(
        "user_id",
        "ts",
        "split_part(item, 'e', 1) AS series",
        "try_cast(split_part(item, 'e', 2) AS INT) AS episode",
    )
    played_df = materialize(
        episodes_df.groupBy("user_id", "series", "episode").agg(F.max("ts").alias("ts"))
    )
    catalog_df = checkpoint(
        played_df.selectExpr("series", "episode", "-episode AS from_last").distinct()
    )
    # The next unplayed episode always follows a played one, which avoids joining each user to every episode.
    successors_df = with_lag(catalog_df, ["series"], ["from_last"], ["episode"])
    successors_df = lookup_join(
        successors_df,
        checkpoint(catalog_df.groupBy("series").agg(count("*").alias("n_known"))),
        ["series"],
    )
    by_user_series = lookup_join(
        played_df, checkpoint(successors_df), ["series", "episode"]
    ).groupBy("user_id", "series", "n_known")
    return by_user_series.agg(
        expr("sort_array(collect_list(episode)) AS episodes"),
        expr("collect_list(previous.episode) AS successors"),
        expr("max(struct(ts, episode)) AS latest"),
    ).selectExpr(
        "user_id",
        "series",
        "episodes",
        "latest.episode AS last_episode",
        "latest.ts AS last_ts",
        "n_known",
        "array_min(filter(array_except(successors, episodes), x -> x > latest.episode)) AS next_episode",
    )


def compute_watch_times(events_df: DataFrame) -> DataFrame:
    """Compute watched and paused seconds per title from the intervals between validated playback events."""
    viewing_keys = ["item", "user_id", "session_id"]
    valid_df = select_valid_events(
        events_df, [*viewing_keys, "ts", "line_id", "type", "kinds"]
    )
    plays_df = materialize(
        valid_df.filter("array_contains(kinds, 'played')").drop("kinds")
    )
    intervals_df = with_lag(
        plays_df, viewing_keys, ["ts", "line_id"], ["ts", "type"]
    ).selectExpr(
        *viewing_keys,
        "IF(previous.type <> 'Stop' AND type <> 'Play', ts - previous.ts, 0) AS seconds",
        "previous.type = 'Pause' OR type = 'Resume' AS paused",
    )
    sum_exprs = expr("sum(IF(paused, 0, seconds)) AS watched"), expr(
        "sum(IF(paused, seconds, 0)) AS paused"
    )
    viewings_df = materialize(intervals_df.groupBy(*viewing_keys).agg(*sum_exprs))
    totals_df = checkpoint(
        viewings_df.groupBy("item").agg(
            count("*").alias("n_viewings"),
            count_distinct("user_id").alias("n_users"),
            F.sum("watched").alias("watched_seconds"),
            F.sum("paused").alias("paused_seconds"),
        )
    )
    histogram_df = checkpoint(
        viewings_df.groupBy("item", "watched").agg(count("*").alias("n"))
    )
    cumulative_df = lookup_join(
        with_exclusive_prefix_sums(histogram_df, ["item"], ["watched"], shorter="n"),
        totals_df,
        ["item"],
    )
    median_rows_df = cumulative_df.filter(
        "n_viewings BETWEEN 2 * shorter AND 2 * (shorter + n)"
    )
    return median_rows_df.groupBy(*totals_df.columns).agg(
        avg("watched").alias("median_seconds")
    )


def compute_weekly_retention(activity_df: DataFrame) -> DataFrame:
    """Compute weekly retention from ``user_id`` and ``ts``, with cohorts defined by each user's first UTC week."""
    day = utc_day("ts")
    user_weeks_df = activity_df.filter(
        f"ts > 0 AND ts < {_YEAR_10000_EPOCH_SECONDS}"
    ).select("user_id", date_sub(day, weekday(day)).alias("week"))
    # In both windows, each partition holds at most one row per week.
    cohorts_df = user_weeks_df.distinct().withColumn(
        "cohort_week", F.min("week").over(Window.partitionBy("user_id"))
    )
    counts_df = cohorts_df.groupBy(
        "cohort_week", expr("int(datediff(week, cohort_week) DIV 7) AS weeks_later")
    ).count()
    return counts_df.withColumn(
        "cohort_size", F.max("count").over(Window.partitionBy("cohort_week"))
    ).selectExpr(
        "cohort_week",
        "weeks_later",
        "cohort_size",
        "count AS n_active",
        "count / cohort_size AS retention",
    )
