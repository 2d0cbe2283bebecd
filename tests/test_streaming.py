"""Tests for streaming jobs with out-of-order input, multiple micro-batches, restarts and batch replays."""

import os
import random
import time
from collections import Counter
from concurrent.futures import ThreadPoolExecutor
from datetime import UTC, datetime, timedelta

import numpy as np
import pytest

from tests import learners
from tests.conftest import setting
from tests.learners import column, to_feature_matrix
from tests.support import (
    append_rows,
    assert_same_rows,
    reference_rows,
    collect_dicts,
    read_table_rows,
)
from tests.viewers import START_TS, make_event_line, random_log
from winnowry import catalog
from winnowry.operators.flights import FLIGHT_FEATURES
from winnowry.sources.tables import MAX_BATCH_BYTES_SETTING, MESSAGES, stream_table
from winnowry.streaming import events, live, messages, runner
from winnowry.streaming.flights import stream_score_departures
from winnowry.streaming.live import LiveTable, read_socket_lines, with_processing_time
from winnowry.streaming.windows import MESSAGE_SCHEMA, with_created_at

NOON = datetime(2021, 3, 9, 12, tzinfo=UTC)


def split_into_three_batches(rows):
    rows = random.Random(1).sample(rows, len(rows))
    return [rows[start::3] for start in range(3)]


def run_with_restart(spark, monkeypatch, job_name, input_dir, table, rows):
    """Run a job over three batches, failing once after the second is written but before Spark commits it."""
    job = catalog.discover_jobs()[job_name]
    output_dir = f"{input_dir}-out"

    def start_and_fail(stream, batch_handler, *args):
        def handle_then_fail(batch_df, batch_id):
            batch_handler(batch_df, batch_id)
            raise RuntimeError("stopped for the test")

        return runner.start_batches(stream, handle_then_fail, *args)

    first_batch, second_batch, third_batch = split_into_three_batches(rows)
    job(spark, append_rows(input_dir, table, first_batch), output_dir)
    with monkeypatch.context() as patch, pytest.raises(
        Exception, match="stopped for the test"
    ):
        for module in (events, live, messages):
            patch.setattr(module, "start_batches", start_and_fail)
        job(spark, append_rows(input_dir, table, second_batch), output_dir)
    return job(spark, append_rows(input_dir, table, third_batch), output_dir)


@pytest.mark.parametrize(
    "name",
    [
        "monitor_errors",
        "stream_latest_view",
        "stream_preview",
        "stream_error_counts",
        "stream_error_alerts",
        "stream_sentiment",
    ],
)
def test_message_jobs_resume_from_checkpoint(spark, data, tmp_path, monkeypatch, name):
    input_dir = tmp_path / "in"
    for table in ("lexicon_lines", "lexicon_extras"):
        append_rows(input_dir, table, read_table_rows(data, table))
    result_df = run_with_restart(
        spark,
        monkeypatch,
        name,
        input_dir,
        "messages",
        read_table_rows(data, "messages"),
    )
    assert_same_rows(result_df, reference_rows(data, name))


@pytest.mark.parametrize(
    "name", ["stream_clean_events", "stream_sessionize", "stream_playback_positions"]
)
def test_event_jobs_resume_from_checkpoint(spark, tmp_path, monkeypatch, name):
    input_dir = tmp_path / "in"
    result_df = run_with_restart(
        spark, monkeypatch, name, input_dir, "event_log", random_log(7)
    )
    assert_same_rows(result_df, reference_rows(input_dir, name))
    if name == "stream_clean_events":
        assert_same_rows(
            events.open_quarantine_table(spark, f"{input_dir}-out").read(),
            reference_rows(input_dir, "event_rejects"),
        )


@pytest.mark.parametrize("name", ["stream_ingest_messages", "stream_sliding_window"])
def test_append_jobs_skip_replayed_batches(spark, data, tmp_path, name):
    for batch_id, rows in enumerate(
        split_into_three_batches(read_table_rows(data, "messages"))
    ):
        result_df = catalog.discover_jobs()[name](
            spark, append_rows(tmp_path / "in", "messages", rows), f"{tmp_path}/out"
        )
        for commit_file in (tmp_path / "out/checkpoint/commits").glob(f"*{batch_id}*"):
            commit_file.unlink()
    assert_same_rows(result_df, reference_rows(data, name))


def test_scoring_reuses_initial_model(spark, data, tmp_path):
    first_batch, *later_batches = split_into_three_batches(
        read_table_rows(data, "flight_lines")
    )
    input_dir = append_rows(tmp_path / "in", "flight_lines", first_batch)
    train_rows = [
        row
        for row in reference_rows(input_dir, "flight_features")
        if row["year"] == 2007
    ]
    stream_score_departures(spark, input_dir, f"{tmp_path}/out")
    for rows in later_batches:
        scores_df = stream_score_departures(
            spark, append_rows(input_dir, "flight_lines", rows), f"{tmp_path}/out"
        )

    x = to_feature_matrix(train_rows, FLIGHT_FEATURES)
    mean = x.mean(axis=0)
    stddev = x.std(axis=0, ddof=1)
    weights = learners.best_logistic_weights(
        (x - mean) / stddev, column(train_rows, "label")
    )
    test_rows = [
        row for row in reference_rows(data, "flight_features") if row["year"] == 2008
    ]
    test_rows.sort(key=lambda row: row["line_id"])
    margins = (to_feature_matrix(test_rows, FLIGHT_FEATURES) - mean) / stddev @ weights
    scored_rows = collect_dicts(scores_df.orderBy("line_id"))
    assert list(column(scored_rows, "line_id")) == list(column(test_rows, "line_id"))
    assert column(scored_rows, "probability") == pytest.approx(
        1 / (1 + np.exp(-margins)), abs=1e-3
    )
    assert list(column(scored_rows, "prediction")) == list(
        column(scored_rows, "probability") > 0.5
    )


def test_sql_reflects_live_table_updates_while_streaming(spark, tmp_path):
    def append_messages(*offsets):
        rows = [
            (
                offset,
                NOON + timedelta(seconds=offset),
                "test error" if offset % 2 else "ERROR",
            )
            for offset in offsets
        ]
        spark.createDataFrame(rows, MESSAGES.schema).coalesce(1).write.parquet(
            f"{tmp_path}/messages", mode="append"
        )

    def get_live_ids():
        query.processAllAvailable()
        return sorted(
            row.message_id for row in spark.sql("SELECT * FROM message").collect()
        )

    append_messages(0, 1)
    table = LiveTable(spark, f"{tmp_path}/out")
    query = table.start(
        with_created_at(stream_table(spark, str(tmp_path), MESSAGES)),
        interval="100 milliseconds",
    )
    try:
        assert get_live_ids() == [0, 1]
        append_messages(10)
        assert get_live_ids() == [1, 10]
        append_messages(-5, 3)
        assert get_live_ids() == [1, 3, 10]
        assert [row.message_id for row in table.search().collect()] == [1, 3]
    finally:
        query.stop()


def test_wall_clock_expires_messages_still_within_event_time_window(spark, tmp_path):
    table = LiveTable(spark, str(tmp_path), "recent", seconds=600, wall_clock=True)
    now = int(time.time())
    table.add(
        spark.createDataFrame(
            [(1, NOON, now - 700, "old"), (2, NOON, now - 200, "new")], MESSAGE_SCHEMA
        ),
        0,
    )
    assert table.sql("SELECT text FROM recent").collect() == [("new",)]


def test_raw_lines_are_ingested_once_with_processing_time(spark, data):
    start_ts = int(time.time())
    rows = messages.stream_socket_messages(spark, data).collect()
    assert Counter(row.text for row in rows) == Counter(
        text for *_, text in read_table_rows(data, "messages")
    )
    assert all(start_ts <= row.created_at <= time.time() for row in rows)


def test_socket_stream_matches_message_schema(spark):
    # The stream is never started, so no socket connection is opened.
    stream_df = with_processing_time(read_socket_lines(spark, "localhost", 7777))
    assert stream_df.isStreaming
    assert stream_df.dtypes == spark.createDataFrame([], MESSAGE_SCHEMA).dtypes


def test_backlog_is_previewed_per_micro_batch(spark, tmp_path, capsys):
    append_rows(tmp_path, "messages", [(1, NOON, "service ready")])
    input_dir = append_rows(tmp_path, "messages", [(2, NOON, "service ready")])
    with setting(spark, MAX_BATCH_BYTES_SETTING, "1"):
        messages.stream_preview(spark, input_dir)
    assert capsys.readouterr().out.count("service ready") == 1 + 2
    assert spark.table("preview").count() == 20


def test_ingests_file_with_old_modification_time(spark, tmp_path):
    input_dir = append_rows(tmp_path / "in", "messages", [(1, NOON, "new")])
    output_dir = f"{tmp_path}/out"
    messages.stream_ingest_messages(spark, input_dir, output_dir)
    append_rows(input_dir, "messages", [(2, NOON, "restored")])
    os.utime(f"{input_dir}/messages.parquet/part-1.parquet", (1e9, 1e9))
    assert messages.stream_ingest_messages(spark, input_dir, output_dir).count() == 2


@pytest.mark.parametrize(
    "name, options, reported, expired",
    [
        ("monitor_errors", {"seconds": 8}, "disk error", "(no rows)"),
        ("stream_error_alerts", {}, "alert raised at", ", cleared at"),
    ],
)
def test_running_job_reports_then_expires_errors(
    spark, tmp_path, capsys, name, options, reported, expired
):
    stdout = ""

    def wait_for_output(text):
        nonlocal stdout
        while text not in (stdout := stdout + capsys.readouterr().out):
            assert not future.done(), future.exception()
            time.sleep(0.1)

    (tmp_path / "in").mkdir()
    with ThreadPoolExecutor(1) as pool:
        future = pool.submit(
            catalog.discover_jobs()[name],
            spark,
            f"{tmp_path}/in",
            listen_seconds=90,
            **options,
        )
        (tmp_path / "lines.txt").write_text("all well\n" + "disk error\n" * 3)
        (tmp_path / "lines.txt").rename(tmp_path / "in/lines.txt")
        wait_for_output(reported)
        wait_for_output(expired)
        spark.streams.active[0].stop()
    assert "all well" not in stdout and future.result().count() == (
        name == "stream_error_alerts"
    )


def test_event_streams_assign_ordered_line_ids_to_text_input(spark, tmp_path):
    (tmp_path / "in").mkdir()
    for file_index, markers in enumerate(([3, 2], [9, 1])):
        lines = (
            make_event_line("7", "s", START_TS, "Play", itemId="x", marker=marker)
            for marker in markers
        )
        (tmp_path / f"in/{file_index}.json").write_text("\n".join(lines))
        positions_df = events.stream_playback_positions(
            spark, f"{tmp_path}/in", f"{tmp_path}/out"
        )
        assert positions_df.collect() == [("7", "x", str(markers[-1]), START_TS, "s")]
    facts_df = events.stream_clean_events(spark, f"{tmp_path}/in").orderBy("line_id")
    assert [row.marker for row in facts_df.collect()] == ["3", "2", "9", "1"]
