"""Session archive transformations: deduplication, title engagement, and audience and funnel aggregates."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import count, count_distinct, explode, expr, try_divide

from winnowry.functions.viewing import engaged_items
from winnowry.operators.ordering import get_latest_rows
from winnowry.sources.sessions import ITEM_ENTRY_FIELDS, IMPRESSION_LISTS

RECORD_KEY = ["user_id", "session_id", "start_ts"]

_SHOWN_ITEMS_SQL = f"concat({', '.join(IMPRESSION_LISTS)})"
_FUNNEL_STAGES = {
    "n_shown": _SHOWN_ITEMS_SQL,
    "n_hovered": "hover",
    "n_browsed": "browsed",
    "n_queued": "queued",
    "n_played": "played.item",
    "n_rated": "rated.item",
    "n_reviewed": "reviewed.item",
    "n_shown_played": f"array_intersect({_SHOWN_ITEMS_SQL}, played.item)",
}


def final_records(
    sessions: DataFrame, columns: Sequence[str | Column] = ()
) -> DataFrame:
    """Deduplicate sessions, keeping the version with the latest ``end_ts``, and add ``n_versions``.

    Ties are broken by the highest ``line_id``. Only the record's scalar fields and the requested ``columns``
    are shuffled.
    """
    versions = sessions.filter("user_id IS NOT NULL AND session_id IS NOT NULL")
    projected = versions.select(*RECORD_KEY, "end_ts", "kid", "line_id", *columns)
    return get_latest_rows(
        projected, RECORD_KEY, ["end_ts", "line_id"], n_versions=count("*")
    )


def build_final_baskets(sessions: DataFrame) -> DataFrame:
    """Return deduplicated sessions with their basket: ``items``, the sorted titles played, rated or reviewed."""
    return final_records(sessions, [engaged_items().alias("items")])


def build_title_engagements(sessions: DataFrame) -> DataFrame:
    """Return one row per deduplicated session and title in its basket, with a flag for each engagement type."""
    stack_args = ", ".join(f"'{field}', {field}.item" for field in ITEM_ENTRY_FIELDS)
    record_cols = [*RECORD_KEY, "line_id", "kid"]
    engagements = (
        final_records(sessions, ITEM_ENTRY_FIELDS)
        .selectExpr(
            *record_cols,
            f"stack({len(ITEM_ENTRY_FIELDS)}, {stack_args}) AS (way, items)",
        )
        .selectExpr(*record_cols, "way", "explode(items) AS item")
    )
    flags = (
        expr(f"bool_or(way = '{field}') AS {field}") for field in ITEM_ENTRY_FIELDS
    )
    return (
        engagements.groupBy(*record_cols, "item")
        .agg(*flags)
        .select("line_id", "item", "user_id", "kid", *ITEM_ENTRY_FIELDS)
    )


def _audience_count_columns(counted: str = "true") -> list[Column]:
    conditions = {"n_kid": "kid", "n_adult": "NOT kid", "n_unknown": "kid IS NULL"}
    return [
        expr(f"count_if({counted} AND {condition}) AS {name}")
        for name, condition in conditions.items()
    ]


def aggregate_account_audiences(baskets: DataFrame) -> DataFrame:
    """Return each account's session counts by audience, latest non-null ``kid`` flag and distinct title count."""
    titles = baskets.selectExpr(
        "user_id",
        "kid",
        "start_ts",
        "line_id",
        "posexplode_outer(items) AS (place, item)",
    )
    accounts = titles.groupBy("user_id").agg(
        *_audience_count_columns(counted="coalesce(place, 0) = 0"),
        expr(
            "max_by(kid, struct(start_ts, line_id)) FILTER (WHERE kid IS NOT NULL) AS latest_kid"
        ),
        count_distinct("item").alias("n_titles"),
    )
    audience_sql = """CASE
        WHEN n_kid > 0 AND n_adult > 0 THEN 'mixed' WHEN n_kid > 0 THEN 'kid' WHEN n_adult > 0 THEN 'adult'
        ELSE 'unknown'
    END AS audience"""
    return accounts.selectExpr(
        "user_id",
        "n_kid",
        "n_adult",
        "n_unknown",
        audience_sql,
        "latest_kid",
        "n_titles",
    )


def aggregate_title_audiences(baskets: DataFrame) -> DataFrame:
    """Return each title's session counts by audience, distinct user count and ``kid_share``.

    ``kid_share`` is the fraction of child sessions among those with a non-null ``kid`` flag.
    """
    return (
        baskets.select("user_id", "kid", explode("items").alias("item"))
        .groupBy("item")
        .agg(*_audience_count_columns(), count_distinct("user_id").alias("n_users"))
        .withColumn("kid_share", expr("try_divide(n_kid, n_kid + n_adult)"))
    )


def count_funnel_stages(sessions: DataFrame) -> DataFrame:
    """Count, per title, the deduplicated sessions that reached each funnel stage from shown to reviewed."""
    stages = expr(
        f"array({', '.join(f'array_distinct({items})' for items in _FUNNEL_STAGES.values())}) AS stages"
    )
    stage_items = (
        final_records(sessions, [stages])
        .selectExpr("posexplode(stages) AS (stage, items)")
        .selectExpr("stage", "explode(items) AS item")
        .filter("item IS NOT NULL")
    )
    counts = (
        expr(f"count_if(stage = {stage}) AS {name}")
        for stage, name in enumerate(_FUNNEL_STAGES)
    )
    return (
        stage_items.groupBy("item")
        .agg(*counts)
        .withColumn("play_rate", try_divide("n_shown_played", "n_shown"))
    )
