"""Tests for operators that mitigate data skew by spreading hot keys across tasks."""

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    lag,
    lit,
    nullif,
    row_number,
    spark_partition_id,
    struct,
)

from tests.support import assert_same_rows, executed_plan, collect_dicts
from winnowry.operators.joins import fits_broadcast, lookup_join
from winnowry.operators.ordering import (
    get_latest_rows,
    with_row_number,
    slice_skewed_groups,
    get_top_n_rows,
    with_exclusive_prefix_sums,
    with_lag,
)


def create_skewed_df(spark, n_rows):
    """Create a DataFrame in which half the rows share the key ``hot`` and the same ``ts``."""
    return spark.range(n_rows).selectExpr(
        "id",
        "IF(id % 2 = 0, 'hot', string(id % 101)) AS key",
        "IF(id % 2 = 0, 5, hash(id) % 50) AS ts",
    )


def test_slicing_balances_hot_key_with_tied_timestamps(spark):
    groups = slice_skewed_groups(
        create_skewed_df(spark, 1_000_000), ["key"], ["ts", "id"]
    )
    assert (
        groups.rows.groupBy("key", "slice").count().agg(F.max("count")).first()[0]
        < 60_000
    )
    partition_sizes = [
        row["count"]
        for row in groups.cut_rows.groupBy(spark_partition_id()).count().collect()
    ]
    assert max(partition_sizes) < 2 * 500_000 / groups.n_tasks
    assert groups.cut_rows.select("key").distinct().collect() == [("hot",)]


def test_sliced_row_number_and_lag_match_window_functions(spark, tiny_slices):
    df = create_skewed_df(spark, 3000)
    window = Window.partitionBy("key").orderBy("ts", "id")
    numbered_df = df.select("*", row_number().over(window))
    lagged_df = df.select("*", lag(struct("id")).over(window))
    assert sorted(with_row_number(df, ["key"], ["ts", "id"], "n").collect()) == sorted(
        numbered_df.collect()
    )
    assert sorted(with_lag(df, ["key"], ["ts", "id"], ["id"]).collect()) == sorted(
        lagged_df.collect()
    )


def test_latest_and_top_n_rows_are_reduced_before_shuffle(spark):
    df = create_skewed_df(spark, 3000)
    latest_df = get_latest_rows(df, ["key"], ["ts", "id"])
    top_n_df = get_top_n_rows(df, ["key"], ["ts", "id"], 2)
    assert "partial_max_by" in executed_plan(latest_df).split("Exchange")[-1]
    assert "WindowGroupLimit" in executed_plan(top_n_df).split("Exchange")[-1]
    assert latest_df.filter("key = 'hot'").collect() == [(2998, "hot", 5)]
    assert top_n_df.filter("key = 'hot'").collect() == [
        (0, "hot", 5, 1),
        (2, "hot", 5, 2),
    ]


def test_fits_broadcast_uses_actual_data_size(spark):
    assert fits_broadcast(
        spark.range(1000).selectExpr("string(id) AS key", "array(id) AS values")
    )
    assert not fits_broadcast(spark.range(1000).selectExpr("repeat('x', 20000) AS key"))
    assert not fits_broadcast(
        spark.range(1000).selectExpr("array_repeat(0L, 3000) AS values")
    )


@pytest.mark.parametrize("how", ["inner", "left"])
def test_salted_lookup_join_matches_regular_join(spark, no_broadcast, how):
    df = create_skewed_df(spark, 3000).withColumn("key", nullif("key", lit("7")))
    lookup_df = spark.createDataFrame(
        [("hot", 1), ("hot", 2), ("3", 3), ("unused", 4), (None, 5)],
        "key STRING, value INT",
    )
    salted_df = lookup_join(df, lookup_df, ["key"], how)
    assert "_salt" in executed_plan(salted_df)
    assert_same_rows(salted_df, collect_dicts(df.join(lookup_df, "key", how)))


@pytest.mark.parametrize("keys", [[], ["key"]])
def test_exclusive_prefix_sums_match_window_sum(spark, tiny_slices, keys):
    df = spark.range(400).selectExpr(
        "id", "IF(id % 3 = 0, 0, id % 7) AS key", "id % 11 AS amount"
    )
    expected_df = df.withColumn(
        "total",
        F.sum("amount").over(Window.partitionBy(*keys).orderBy("id")) - df.amount,
    )
    assert sorted(
        with_exclusive_prefix_sums(df, keys, ["id"], total="amount").collect()
    ) == sorted(expected_df.collect())
