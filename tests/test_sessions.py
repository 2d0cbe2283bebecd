import json

import pytest

from tests.support import (
    append_rows,
    assert_same_rows,
    reference_rows,
    collect_dicts,
    read_output_lines,
)
from tests.viewers import to_log_rows, make_event_line, random_log
from winnowry import catalog
from winnowry.plans.archive import read_sessions, summarize_sessions
from winnowry.plans.sessions import (
    log_to_summaries,
    session_segments,
    session_snapshots,
    sessionize,
)
from winnowry.sources.sessions import SESSION_SCHEMA


@pytest.fixture(scope="module")
def odd_log(tmp_path_factory):
    return append_rows(tmp_path_factory.mktemp("odd_log"), "event_log", random_log(2))


def test_log_to_summaries_matches_hand_computed_example(spark, tmp_path):
    lines = [
        make_event_line(7, "A", 100, "Login"),
        make_event_line(
            7, "A", 105, "Home", popular=["1", "2"], recommended=["3"], recent=["4"]
        ),
        make_event_line(7, "A", 110, "Play", itemId="1", marker=50),
        make_event_line(7, "A", 120, "Stop", itemId="1", marker=10),
        make_event_line(7, "A", 130, "Rate", itemId="2", rating=5),
        make_event_line(7, "A", 150, "VerifyPassword"),
        make_event_line(7, "A", 155, "Pause"),
        make_event_line(
            7, "A", 160, "Account", subAction="parentalControls", new="kid"
        ),
        make_event_line(7, "A", 170, "Hover", itemId="9"),
        make_event_line(7, "B", 180, "WriteReview", itemId="3", rating=4, length=250),
        make_event_line(7, "A", 190, "Logout"),
        make_event_line(
            8, "A", 200, "Account", subAction="parentalControls", new="adult"
        ),
        make_event_line(
            9, "D", 300, "Account", subAction="parentalControls", new="kid"
        ),
        make_event_line(9, "D", 310, "Account", subAction="updatePassword"),
    ]
    log_to_summaries(
        spark,
        append_rows(tmp_path / "in", "event_log", to_log_rows(lines)),
        f"{tmp_path}/out",
    )
    assert read_output_lines(tmp_path / "out/summaries") == [
        "7,0000000100,0000000150\tfalse,1,2",
        "7,0000000160,0000000170\ttrue,",
        "7,0000000180,0000000180\tnull,3",
        "7,0000000190,0000000190\tnull,",
        "8,0000000200,0000000200\tfalse,",
        "8,0000000200,0000000200\ttrue,",
        "9,0000000300,0000000300\tfalse,",
        "9,0000000300,0000000310\tfalse,",
    ]
    records_by_start = {
        record["start"]: record
        for record in map(json.loads, read_output_lines(tmp_path / "out/sessions"))
    }
    assert records_by_start["100"]["played"] == {"1": "10"}
    assert records_by_start["100"]["actions"] == ["login", "verifiedPassword"]
    assert records_by_start["180"]["reviewed"] == {
        "3": {"rating": "4", "length": "250"}
    }
    assert (
        records_by_start["190"]["kid"],
        records_by_start["190"]["hover"],
        records_by_start["190"]["rated"],
    ) == (None, [], {})


@pytest.mark.parametrize(
    "name",
    [
        "order_events",
        "session_runs",
        "session_segments",
        "daily_session_report",
        "top_titles_daily",
        "impression_conversion",
        "action_transitions",
    ],
)
def test_reports_are_unchanged_when_users_span_slices(
    spark, odd_log, tiny_slices, name
):
    assert_same_rows(
        catalog.discover_jobs()[name](spark, odd_log), reference_rows(odd_log, name)
    )


def test_session_segments_with_single_fact_slices(spark, tmp_path, tiny_slices):
    input_dir = append_rows(tmp_path, "event_log", random_log(3, n_lines=40))
    assert_same_rows(
        session_segments(spark, input_dir),
        reference_rows(input_dir, "session_segments"),
    )


def test_session_records_round_trip(spark, odd_log, tmp_path):
    sessions_df = sessionize(spark, odd_log, f"{tmp_path}/sessions")
    reloaded_df = read_sessions(spark, f"{tmp_path}/sessions", strict=True)
    assert_same_rows(
        reloaded_df.drop("line_id"), collect_dicts(sessions_df.drop("run", "segment"))
    )


def test_snapshots_are_written_with_sorted_keys(spark, odd_log, tmp_path):
    snapshots_df = session_snapshots(spark, odd_log, f"{tmp_path}/snapshots")
    output_lines = read_output_lines(tmp_path / "snapshots")
    assert len(output_lines) == snapshots_df.count()
    assert all(
        list(json.loads(line)) == sorted(SESSION_SCHEMA.names) for line in output_lines
    )


def test_pipeline_rerun_is_idempotent(spark, odd_log, tmp_path):
    output_dir = tmp_path / "out"
    log_to_summaries(spark, odd_log, str(output_dir))
    first_run = {
        name: read_output_lines(output_dir / name) for name in ("sessions", "summaries")
    }
    for name in first_run:
        (output_dir / name / "part-left-by-a-stop").write_text("half a li")
    log_to_summaries(spark, odd_log, str(output_dir))
    assert {
        name: read_output_lines(output_dir / name) for name in first_run
    } == first_run
    assert not list(output_dir.glob("*/part-left-by-a-stop"))
    recomputed_df = summarize_sessions(spark, str(output_dir / "sessions"), strict=True)
    assert (
        sorted(row.summary for row in recomputed_df.collect()) == first_run["summaries"]
    )
