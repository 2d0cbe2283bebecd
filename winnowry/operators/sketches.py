"""Approximate reach, active users and quantiles using mergeable, bounded-size sketches."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    count,
    expr,
    hll_sketch_agg,
    hll_sketch_estimate,
    lit,
    percentile_approx,
    theta_sketch_agg,
    xxhash64,
)

from winnowry.functions.dates import utc_day
from winnowry.workspace import checkpoint

# Standard error is about 1.1% for HLL and 0.8% for Theta; quantile rank error is at most 0.02%.
HLL_LOG_REGISTERS = 13
THETA_LOG_ENTRIES = 14
QUANTILE_ACCURACY = 5_000

PERCENTILES = (50, 90, 99)


def estimate_title_reach(facts: DataFrame) -> DataFrame:
    """Return each title's impression count and a HyperLogLog estimate of its distinct users."""
    impressions = facts.selectExpr(
        "xxhash64(user_id) AS viewer", "explode(items) AS item"
    ).filter("item IS NOT NULL")
    approx_user_count = hll_sketch_estimate(hll_sketch_agg("viewer", HLL_LOG_REGISTERS))
    return impressions.groupBy("item").agg(
        count("*").alias("n_impressions"), approx_user_count.alias("n_users")
    )


def estimate_active_users(facts: DataFrame, window_days: int = 7) -> DataFrame:
    """Return the fact count and estimated distinct users, sessions and rolling-window users per UTC day.

    Theta sketches depend only on the set of input values, so duplicates and row order do not affect the estimates.
    """
    daily_sketches = facts.groupBy(utc_day("ts").alias("seen")).agg(
        count("*").alias("n_facts"),
        theta_sketch_agg(xxhash64("user_id"), THETA_LOG_ENTRIES).alias("users"),
        theta_sketch_agg(xxhash64("user_id", "session_id"), THETA_LOG_ENTRIES).alias(
            "sessions"
        ),
    )
    rolling_estimates = (
        daily_sketches.selectExpr(
            "*", f"explode(sequence(0, {window_days - 1})) AS age"
        )
        .groupBy(expr("date_add(seen, age) AS day"))
        .agg(
            expr("max(n_facts) FILTER (WHERE age = 0) AS n_facts"),
            expr(
                "max(theta_sketch_estimate(users)) FILTER (WHERE age = 0) AS day_users"
            ),
            expr(
                "max(theta_sketch_estimate(sessions)) FILTER (WHERE age = 0) AS day_sessions"
            ),
            expr(
                f"theta_sketch_estimate(theta_union_agg(users, {THETA_LOG_ENTRIES})) AS week_users"
            ),
        )
    )
    return rolling_estimates.filter("n_facts IS NOT NULL")


def estimate_quantiles(
    df: DataFrame,
    keys: Sequence[str],
    value_col: str,
    count_col: str,
    **extra_aggs: Column,
) -> DataFrame:
    """Return each group's row count, approximate ``p50``, ``p90`` and ``p99``, and any ``extra_aggs``.

    The percentiles are actual values from the group, not interpolated.
    """
    estimates = percentile_approx(
        value_col, [percentile / 100 for percentile in PERCENTILES], QUANTILE_ACCURACY
    )
    aggregated_df = df.groupBy(*keys).agg(
        count("*").alias(count_col),
        estimates.alias("estimates"),
        *(agg_expr.alias(name) for name, agg_expr in extra_aggs.items()),
    )
    percentile_exprs = (
        f"estimates[{index}] AS p{percentile}"
        for index, percentile in enumerate(PERCENTILES)
    )
    return aggregated_df.selectExpr(*keys, count_col, *percentile_exprs, *extra_aggs)


def find_heavy_hitters(events: DataFrame, one_in: int = 1000) -> DataFrame:
    """Return the users who account for at least ``1 / one_in`` of all events with a non-null user ID.

    Counts are exact because they are partially aggregated before the shuffle and are cheap compared with parsing.
    """
    user_counts = checkpoint(
        events.filter("user_id IS NOT NULL")
        .groupBy("user_id")
        .agg(count("*").alias("n_events"))
    )
    total_events = user_counts.agg(F.sum("n_events")).first()[0] or 0
    return user_counts.filter(f"n_events * {one_in} >= {total_events}").withColumn(
        "n_total", lit(total_events).cast("long")
    )
