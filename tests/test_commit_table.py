from pathlib import Path

import pytest
from pyspark.sql import functions as F

from winnowry.sources.commit_table import (
    FOLDERS_PER_COMPACTION,
    NO_COMMIT,
    AppendTable,
    MergeTable,
)


def single_row_df(spark, value):
    return spark.range(1, numPartitions=1).selectExpr(
        "'total' AS name", f"bigint({value}) AS n"
    )


def create_totals_table(spark, path):
    def sum_by_name(df):
        return df.groupBy("name").agg(F.sum("n").alias("n"))

    return MergeTable(
        spark, str(path), "name STRING, n BIGINT", sum_by_name, folders_per_join=2
    )


def test_commits_are_atomic_and_idempotent(spark, tmp_path):
    table = AppendTable(spark, str(tmp_path), "name STRING, n BIGINT")
    with pytest.raises(Exception, match="stopped"):
        table.commit(
            0,
            single_row_df(spark, 1).union(
                single_row_df(spark, "raise_error('stopped')")
            ),
        )
    assert (table.last_commit(), table.read().count()) == (NO_COMMIT, 0)
    for commit_id in (0, 0, 1, 10):
        table.commit(commit_id, single_row_df(spark, commit_id))
    assert sorted(row.n for row in table.read().collect()) == [0, 1, 10]


def test_snapshots_replace_commits_but_retain_dirs_from_previous_runs(spark, tmp_path):
    create_totals_table(spark, tmp_path).commit(0, single_row_df(spark, 100))
    (previous_run_dir,) = tmp_path.iterdir()

    table = create_totals_table(spark, tmp_path)
    for commit_id in range(1, 12):
        table.commit(commit_id, single_row_df(spark, 1))
        table.commit(commit_id, single_row_df(spark, 1))
    table.commit(1, single_row_df(spark, 1))

    assert create_totals_table(spark, tmp_path).read().collect() == [("total", 111)]
    assert table.changes().count() <= 2
    assert len(list(tmp_path.iterdir())) <= 7
    assert previous_run_dir.name in [Path(path).name for path in table.superseded()]


def test_small_commits_are_compacted_without_rewriting_large_table(spark, tmp_path):
    table = AppendTable(spark, str(tmp_path), "name STRING, n BIGINT")
    table.commit(
        0, spark.range(50_000).selectExpr("sha1(string(id)) AS name", "id AS n")
    )
    initial_files = set(table.read().inputFiles())
    for commit_id in range(1, 51):
        table.commit(commit_id, single_row_df(spark, commit_id))
    current_files = set(table.read().inputFiles())
    assert (
        initial_files <= current_files
        and len(current_files - initial_files) <= FOLDERS_PER_COMPACTION
    )
    assert sorted(row.n for row in table.changes(after=3).collect()) == list(
        range(4, 51)
    )
