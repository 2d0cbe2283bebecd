"""Tests for replaying repaired lines from quarantine. All lines are synthetic, and many are deliberately malformed."""

import pytest

from tests.support import TABLES, append_lines, append_rows, make_flight
from tests.viewers import START_TS, to_log_rows, make_event_line
from winnowry import catalog
from winnowry.plans.quarantine import replay_quarantine


def test_replay_validates_latest_repair_per_line_and_is_idempotent(spark, tmp_path):
    input_dir = tmp_path / "in"
    output_dir = f"{tmp_path}/out"
    for name in TABLES:
        append_rows(input_dir, name, [])
    home_line = make_event_line(
        "7", "s", START_TS, "Home", popular=[], recommended=[], recent=["1"]
    )
    append_rows(input_dir, "event_log", to_log_rows(["{", "{", "{", "{", home_line]))
    repairs = [
        (1, home_line),
        (2, home_line),
        (2, None),
        (3, home_line.replace("Home", "Ping")),
        (5, "{"),
        (None, home_line),
        (99, home_line),
    ]
    append_rows(
        input_dir,
        "event_repairs",
        [(repair_id, *repair) for repair_id, repair in enumerate(repairs)],
    )
    append_lines(input_dir, "flight_lines", ["short", "short"])
    append_rows(
        input_dir, "flight_repairs", [(1, 1, make_flight()), (2, 2, 'Year,"Month')]
    )

    for _ in range(2):
        report_df = replay_quarantine(spark, str(input_dir), output_dir)
    assert sorted(report_df.collect()) == [
        ("event_log", 1, 0, "accepted", 3, home_line, None),
        ("event_log", 2, 2, "refused", 0, None, "not_json"),
        ("event_log", 3, 3, "skipped", 0, repairs[3][1], None),
        ("event_log", 4, None, "unrepaired", 0, "{", "not_json"),
        ("flight_lines", 1, 1, "accepted", 1, make_flight(), None),
        ("flight_lines", 2, 2, "skipped", 0, 'Year,"Month', None),
    ]
    assert [
        row.line_id
        for row in spark.read.parquet(f"{output_dir}/recovered/event_log").collect()
    ] == [1, 1, 1]
    assert (
        spark.read.parquet(f"{output_dir}/recovered/flight_lines").first().origin
        == "ORD"
    )
    assert sorted(
        row.line_id for row in spark.read.parquet(f"{output_dir}/quarantine").collect()
    ) == [2, 4]


@pytest.mark.parametrize(
    "name", ["clean_events", "sessionize", "summarize_sessions", "load_flights"]
)
def test_jobs_do_not_overwrite_their_input(spark, tmp_path, name):
    input_file = tmp_path / "out-quarantine/day/lines.txt"
    input_file.parent.mkdir(parents=True)
    input_file.write_text("{")
    for source, output in (
        ("out-quarantine", "out"),
        ("out-*/day", "out"),
        ("out-quarantine", "out-quarantine/day"),
    ):
        with pytest.raises(ValueError, match="the input"):
            catalog.discover_jobs()[name](
                spark, f"{tmp_path}/{source}", f"{tmp_path}/{output}"
            )
    assert [path for path in tmp_path.rglob("*") if path.is_file()] == [input_file]
