"""In-session viewer behaviour metrics, computed from event log facts."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_set,
    count,
    count_distinct,
    count_if,
    desc,
    explode_outer,
    expr,
    inline,
    struct,
    when,
)

from winnowry.functions.dates import utc_day
from winnowry.functions.viewing import audience
from winnowry.operators.facts import EVENT_ORDER, FACT_ID_COLUMNS, select_valid_events
from winnowry.operators.ordering import get_top_n_rows, with_lag
from winnowry.operators.sessions import segment_items, segment_pieces
from winnowry.operators.timeline import SEGMENT_KEY, build_timeline
from winnowry.workspace import checkpoint, materialize


def aggregate_daily_sessions(facts: DataFrame) -> DataFrame:
    """Aggregate session, viewer and title counts and session duration by UTC start day and audience.

    The median is exact. It is computed from a histogram of durations, so individual sessions are never collected.
    """
    group_cols = ["day", "audience"]
    pieces = checkpoint(
        segment_pieces(facts, ["item"], items=segment_items()).select(
            utc_day("start_ts").alias("day"),
            audience("kid").alias("audience"),
            expr("end_ts - start_ts AS seconds"),
            "user_id",
            "items",
            "playing",
            "is_first",
        )
    )
    sessions = pieces.filter("is_first")
    histogram = sessions.groupBy(*group_cols, "seconds").agg(
        count("*").alias("n"), count_if("playing").alias("playing")
    )
    totals = histogram.groupBy(*group_cols).agg(
        expr("sum(n) AS n_sessions"),
        expr("sum(playing) AS n_playing"),
        expr("sum(n * seconds) AS total_seconds"),
        expr("percentile(seconds, 0.5, n) AS median_seconds"),
    )
    distinct_counts = (
        pieces.select(*group_cols, "user_id", explode_outer("items").alias("item"))
        .groupBy(*group_cols)
        .agg(
            count_distinct("user_id").alias("n_users"),
            count_distinct("item").alias("n_titles"),
        )
    )
    return totals.join(distinct_counts, group_cols).select(
        *group_cols,
        "n_sessions",
        "n_users",
        "n_playing",
        "n_titles",
        "total_seconds",
        "median_seconds"
    )


def rank_daily_top_titles(facts: DataFrame, n: int = 10) -> DataFrame:
    """Return the ``n`` titles played by the most users per UTC day and audience, breaking ties by session count."""
    play = when(col("kind") == "played", struct(utc_day("ts").alias("day"), "item"))
    title_key = ["day", "audience", "item"]
    title_counts = (
        segment_pieces(facts, ["item"], plays=collect_set(play))
        .select(*SEGMENT_KEY, audience("kid").alias("audience"), inline("plays"))
        .groupBy(*title_key, "user_id")
        .agg(count_distinct("run", "segment").alias("n_sessions"))
        .groupBy(*title_key)
        .agg(count("*").alias("n_users"), F.sum("n_sessions").alias("n_sessions"))
    )
    top_titles = get_top_n_rows(
        title_counts,
        ["day", "audience"],
        [desc("n_users"), desc("n_sessions"), "item"],
        n,
    )
    return top_titles.select("day", "audience", "rank", "item", "n_users", "n_sessions")


def compute_slot_conversion(facts: DataFrame) -> DataFrame:
    """Compute the impression-to-play conversion rate for each ``surface`` and ``slot``.

    An impression converts if its title is played later in the same segment. Each impression is first checked
    against plays in its own slice. Impressions are then aggregated per slice, and only those counts are
    compared with plays in later slices.
    """
    projected = facts.selectExpr(
        *FACT_ID_COLUMNS, "IF(kind = 'played', array(item), items) AS items"
    )
    item_events = build_timeline(projected).facts.selectExpr(
        *SEGMENT_KEY,
        "slice",
        "position",
        "kind",
        "posexplode(coalesce(items, array())) AS (place, item)"
    )
    segment_item_key = [*SEGMENT_KEY, "item"]
    last_play = expr("max(CASE kind WHEN 'played' THEN position END)")
    last_playing_slice = expr("max(CASE kind WHEN 'played' THEN slice END)")
    slice_counts = (
        item_events.filter("item IS NOT NULL")
        .withColumn(
            "last_play", last_play.over(Window.partitionBy(*segment_item_key, "slice"))
        )
        .groupBy(*segment_item_key, "slice", "kind", "place")
        .agg(
            count("*").alias("n"),
            expr("count_if(position < last_play) AS n_before_play"),
        )
        .withColumn(
            "last_playing_slice",
            last_playing_slice.over(Window.partitionBy(*segment_item_key)),
        )
    )
    return (
        slice_counts.filter("kind <> 'played'")
        .groupBy(expr("kind AS surface"), expr("place + 1 AS slot"))
        .agg(
            expr("sum(n) AS n_impressions"),
            expr(
                "sum(IF(slice < last_playing_slice, n, n_before_play)) AS n_converted"
            ),
        )
        .withColumn("rate", expr("n_converted / n_impressions"))
    )


def compute_event_transitions(events: DataFrame) -> DataFrame:
    """Compute the count, share and mean delay of transitions between event types.

    A transition is a pair of a user's consecutive valid events with the same ``session_id``.
    """
    valid_events = materialize(
        select_valid_events(events, ["user_id", *EVENT_ORDER, "type"])
    )
    lagged = with_lag(
        valid_events, ["user_id"], EVENT_ORDER, ["session_id", "type", "ts"]
    )
    transitions = (
        lagged.filter("previous.session_id = session_id")
        .groupBy(expr("previous.type AS from_type"), expr("type AS to_type"))
        .agg(
            count("*").alias("n_transitions"),
            expr("avg(ts - previous.ts) AS mean_seconds"),
        )
    )
    share = col("n_transitions") / F.sum("n_transitions").over(
        Window.partitionBy("from_type")
    )
    return transitions.select(
        "from_type", "to_type", "n_transitions", share.alias("share"), "mean_seconds"
    )
