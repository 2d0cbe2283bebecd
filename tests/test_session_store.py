import pytest

from tests.support import (
    append_rows,
    assert_same_rows,
    reference_rows,
    collect_dicts,
    read_table_rows,
)
from tests.viewers import START_TS, to_log_rows, make_event_line, random_log
from winnowry.operators.facts import parse_log_facts
from winnowry.operators.session_store import SessionStore
from winnowry.plans.sessions import SECOND_BATCH_START, merge_late_sessions
from winnowry.sources.tables import EVENT_LOG


def create_facts_df(spark, rows):
    return parse_log_facts(spark.createDataFrame(rows, EVENT_LOG.schema))


def assert_incremental_merge(spark, tmp_path, batches):
    store = SessionStore(spark, f"{tmp_path}/store")
    for batch_id, rows in enumerate(batches):
        store.merge(batch_id, create_facts_df(spark, rows))
        input_dir = append_rows(tmp_path / "in", "event_log", rows)
        assert_same_rows(store.read(), reference_rows(input_dir, "segments_with_items"))
    return store


def test_merges_late_events_for_skewed_user(spark, tmp_path, tiny_slices, no_broadcast):
    log = random_log(4, n_lines=200)
    assert_incremental_merge(spark, tmp_path, [log[40:], log[3:40], log[:3]])


def test_merges_new_fact_at_every_position_in_history(spark, tmp_path):
    history = [("A", 10), ("A", 20), ("B", 20), ("B", 30), ("A", 40)]
    new_events = [(session_id, ts) for session_id in "ABC" for ts in range(5, 50, 5)]
    first_batch = [
        make_event_line(user, *event, "Login")
        for user in range(len(new_events))
        for event in history
    ]
    second_batch = [
        make_event_line(user, *event, "VerifyPassword")
        for user, event in enumerate(new_events)
    ]
    assert_incremental_merge(
        spark,
        tmp_path,
        [[], to_log_rows(first_batch), to_log_rows(second_batch, first_id=1000), []],
    )


def test_merge_writes_only_changed_segments(spark, tmp_path):
    new_rows = to_log_rows([make_event_line("7", "Z", START_TS + 500, "Login")])
    store = assert_incremental_merge(
        spark, tmp_path, [random_log(5, n_lines=100), new_rows]
    )
    assert [row.session_id for row in store.segments.changes(after=0).collect()] == [
        "Z"
    ]


def test_interrupted_merge_leaves_table_unchanged_and_retry_completes(
    spark, tmp_path, monkeypatch
):
    log = random_log(6, n_lines=80)
    store = assert_incremental_merge(spark, tmp_path, [log[:50]])
    rows_before = collect_dicts(store.read())

    def raise_interrupt(*_):
        raise KeyboardInterrupt

    monkeypatch.setattr(store.segments, "commit", raise_interrupt)
    with pytest.raises(KeyboardInterrupt):
        store.merge(2, create_facts_df(spark, log[50:]))
    reopened_store = SessionStore(spark, f"{tmp_path}/store")
    assert_same_rows(reopened_store.read(), rows_before)

    expected = reference_rows(
        append_rows(tmp_path / "in", "event_log", log[50:]), "segments_with_items"
    )
    for _ in range(2):
        reopened_store.merge(2, create_facts_df(spark, log[50:]))
        assert_same_rows(reopened_store.read(), expected)
    with pytest.raises(ValueError, match="later one"):
        reopened_store.merge(1, create_facts_df(spark, log))


def test_change_report_diffs_segments_before_and_after_merge(spark, data, tmp_path):
    def get_segments_by_key(input_dir):
        return {
            (row["user_id"], row["run"], row["segment"]): row
            for row in reference_rows(input_dir, "session_segments")
        }

    first_batch = [
        row for row in read_table_rows(data, "event_log") if row[2] < SECOND_BATCH_START
    ]
    old = get_segments_by_key(append_rows(tmp_path, "event_log", first_batch))
    new = get_segments_by_key(data)
    expected = [old[key] | {"change": "deleted"} for key in old.keys() - new.keys()]
    for key, row in new.items():
        change = (
            "inserted"
            if key not in old
            else "unchanged" if old[key] == row else "updated"
        )
        expected.append(row | {"change": change})
    assert_same_rows(merge_late_sessions(spark, data), expected)


def test_each_run_merges_lines_added_since_previous_run(spark, tmp_path):
    log = random_log(8, n_lines=90)
    output_dir = f"{tmp_path}/out"
    new_user_rows = to_log_rows(
        [make_event_line("new", "A", START_TS, "Login")], first_id=-5
    )
    for rows in (log[30:], log[:30], new_user_rows, []):
        input_dir = append_rows(tmp_path / "in", "event_log", rows)
        report_df = merge_late_sessions(spark, input_dir, output_dir, cutoff=log[0][2])
        assert_same_rows(
            report_df.filter("change <> 'deleted'").drop("change"),
            reference_rows(input_dir, "session_segments"),
        )
        assert report_df.filter("change <> 'unchanged'").isEmpty() == (not rows)


def test_unseen_pushes_down_line_id_range_filter(spark, tmp_path):
    log = to_log_rows(
        [make_event_line(user, "A", START_TS, "Login") for user in range(6)],
        first_id=10,
    )
    store = SessionStore(spark, str(tmp_path))
    store.merge(0, create_facts_df(spark, log[:4]))
    unseen_df = store.unseen(spark.createDataFrame(log[3:], EVENT_LOG.schema))
    assert sorted(row.line_id for row in unseen_df.collect()) == [14, 15]
    assert (
        "GreaterThanOrEqual(line_id,13)"
        in unseen_df._jdf.queryExecution().executedPlan().toString()
    )
    assert store.unseen(spark.createDataFrame([], EVENT_LOG.schema)).isEmpty()


def test_merge_reads_only_buckets_of_affected_users(spark, tmp_path):
    store = SessionStore(spark, str(tmp_path))
    store.merge(
        0,
        create_facts_df(
            spark,
            to_log_rows(
                [make_event_line(user, "A", START_TS, "Login") for user in range(20)]
            ),
        ),
    )
    late_df = create_facts_df(
        spark,
        to_log_rows([make_event_line(3, "A", START_TS - 5, "Login")], first_id=100),
    )
    (bucket,) = store.history.buckets_of(late_df)
    other_bucket_files = [
        file
        for file in tmp_path.rglob("*.parquet")
        if file.parent.name != f"bucket={bucket}"
    ]
    for file in other_bucket_files:
        file.write_text("spoiled for the test")
    store.merge(1, late_df)
    assert other_bucket_files and [
        (row.user_id, row.n_facts) for row in store.segments.changes(after=0).collect()
    ] == [("3", 2)]
