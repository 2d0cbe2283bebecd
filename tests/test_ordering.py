"""Tests for global row numbers and prefix sums."""

from itertools import accumulate

import pytest

from winnowry.operators.ordering import with_row_number, with_exclusive_prefix_sums


@pytest.mark.parametrize("n_rows", [0, 2, 500])
def test_empty_partition_keys_treat_all_rows_as_one_group(spark, tiny_slices, n_rows):
    df = spark.range(n_rows).selectExpr("id", "id % 7 AS amount")
    prefix_sums_df = with_exclusive_prefix_sums(df, [], ["id"], before="amount")
    expected = list(accumulate((i % 7 for i in range(n_rows)), initial=0))[:-1]
    assert [row.before for row in sorted(prefix_sums_df.collect())] == expected
    assert (
        "NestedLoopJoin"
        not in prefix_sums_df._jdf.queryExecution().executedPlan().toString()
    )
    assert [
        row.place - 1
        for row in sorted(with_row_number(df, [], ["id"], "place").collect())
    ] == list(range(n_rows))
