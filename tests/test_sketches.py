from collections import Counter, defaultdict
from datetime import UTC, datetime

import pytest

from tests.support import reference_rows
from winnowry.operators.sketches import (
    estimate_active_users,
    estimate_quantiles,
    estimate_title_reach,
)
from winnowry.plans.archive import approx_session_durations
from winnowry.plans.events import (
    approx_active_users,
    approx_heavy_users,
    approx_title_reach,
)
from winnowry.plans.flights import approx_delay_quantiles


def assert_quantiles(row, values):
    values = sorted(values)
    for quantile, estimate in ((0.5, row.p50), (0.9, row.p90), (0.99, row.p99)):
        ranks = [
            rank for rank, value in enumerate(values, start=1) if value == estimate
        ]
        assert any(
            abs(rank - quantile * len(values)) <= 0.001 * len(values) + 1
            for rank in ranks
        )


def test_title_reach(spark, data):
    users_by_item = defaultdict(list)
    for fact in reference_rows(data, "clean_events"):
        for item in fact["items"] or ():
            users_by_item[item].append(fact["user_id"])
    expected = {
        item: (len(users), pytest.approx(len(set(users)), rel=0.05, abs=1))
        for item, users in users_by_item.items()
    }
    assert {
        row.item: row[1:] for row in approx_title_reach(spark, data).collect()
    } == expected


def test_active_users(spark, data):
    activity_by_day = defaultdict(list)
    for fact in reference_rows(data, "clean_events"):
        activity_by_day[datetime.fromtimestamp(fact["ts"], UTC).date()].append(
            (fact["user_id"], fact["session_id"])
        )

    def count_users(end_day, window_days):
        return len(
            {
                user
                for day, pairs in activity_by_day.items()
                if 0 <= (end_day - day).days < window_days
                for user, _ in pairs
            }
        )

    expected = [
        (day, len(pairs), count_users(day, 1), len(set(pairs)), count_users(day, 7))
        for day, pairs in activity_by_day.items()
    ]
    assert sorted(approx_active_users(spark, data).collect()) == sorted(expected)


def test_high_cardinality_estimates_are_within_tolerance_and_ignore_duplicates(spark):
    facts_df = spark.range(300_000).selectExpr(
        "string(id) AS user_id",
        "'' AS session_id",
        "array(0, 6, 7)[id % 3] * 86400L AS ts",
        "array('1', NULL) AS items",
    )
    daily_estimates = sorted(estimate_active_users(facts_df).collect())
    assert [row.day_users for row in daily_estimates] == pytest.approx(
        [100_000] * 3, rel=0.03
    )
    assert [row.week_users for row in daily_estimates] == pytest.approx(
        [100_000, 200_000, 200_000], rel=0.03
    )
    estimates_with_duplicates = sorted(
        estimate_active_users(facts_df.union(facts_df).repartition(3)).collect()
    )
    assert [row[2:] for row in estimates_with_duplicates] == [
        row[2:] for row in daily_estimates
    ]
    assert estimate_title_reach(facts_df).collect() == [
        ("1", 300_000, pytest.approx(300_000, rel=0.04))
    ]


def test_heavy_users(spark, data):
    counts = Counter(
        event["user_id"]
        for event in reference_rows(data, "read_events")
        if event["user_id"] is not None
    )
    expected = [
        (user, n, counts.total())
        for user, n in counts.items()
        if n >= 0.001 * counts.total()
    ]
    assert sorted(approx_heavy_users(spark, data).collect()) == sorted(expected)


def test_session_durations(spark, data):
    durations = defaultdict(list)
    for record in reference_rows(data, "compact_sessions"):
        if 0 < record["start_ts"] <= record["end_ts"]:
            audience = {True: "kid", False: "adult", None: "unknown"}[record["kid"]]
            durations[audience].append(record["end_ts"] - record["start_ts"])
    rows = approx_session_durations(spark, data).collect()
    assert {row.audience: (row.n_sessions, row.max_seconds) for row in rows} == {
        audience: (len(values), max(values)) for audience, values in durations.items()
    }
    for row in rows:
        assert_quantiles(row, durations[row.audience])


def test_delay_quantiles(spark, data):
    delays = defaultdict(list)
    for flight in reference_rows(data, "load_flights"):
        if flight["cancelled"] == "0" and None not in (
            flight["origin"],
            flight["dep_delay"],
        ):
            delays[flight["origin"], flight["year"]].append(flight["dep_delay"])
    rows = approx_delay_quantiles(spark, data).collect()
    assert {row[:2]: row.n_flights for row in rows} == {
        group: len(values) for group, values in delays.items()
    }
    for row in rows:
        assert_quantiles(row, delays[row[:2]])


def test_quantiles_for_large_group(spark):
    (row,) = estimate_quantiles(
        spark.range(400_000).selectExpr("0 AS key", "id").repartition(8),
        ["key"],
        "id",
        "n",
    ).collect()
    assert_quantiles(row, range(400_000))
