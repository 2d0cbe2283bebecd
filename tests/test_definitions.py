"""Test jobs against their reference SQL definitions and on empty input tables."""

import re

import pytest

from tests.support import (
    TABLES,
    append_rows,
    assert_same_rows,
    run_reference_query,
    executed_plan,
)
from winnowry import catalog, definitions

JOBS = catalog.discover_jobs()


@pytest.mark.parametrize("name", sorted(JOBS.keys() & definitions.names()))
def test_job_matches_reference_query(spark, data, name):
    result_df = JOBS[name](spark, data)
    expected = run_reference_query(data, name)
    assert result_df.columns == expected.column_names
    assert not re.search(
        "CartesianProduct|NestedLoopJoin|EvalPython", executed_plan(result_df)
    )
    assert expected.num_rows > 0
    assert_same_rows(result_df, expected.to_pylist())


@pytest.fixture(scope="module")
def empty_data(tmp_path_factory):
    data_dir = tmp_path_factory.mktemp("empty")
    for table in TABLES:
        append_rows(data_dir, table, [])
    return str(data_dir)


@pytest.mark.parametrize("name", sorted(JOBS.keys() - {"delay_feature_drift"}))
def test_job_returns_no_rows_for_empty_tables(spark, empty_data, name):
    assert JOBS[name](spark, empty_data).collect() == []


def test_drift_lists_every_feature_even_without_flights(spark, empty_data):
    assert [
        row[1:] for row in JOBS["delay_feature_drift"](spark, empty_data).collect()
    ] == [(0, 0, *[None] * 6)] * 7
