import json

from tests.support import (
    append_lines,
    assert_same_rows,
    reference_rows,
    create_lines_df,
    collect_dicts,
    read_output_lines,
)
from winnowry.plans.archive import compact_sessions, summarize_sessions
from winnowry.sources.sessions import parse_sessions

# Synthetic archive lines, most deliberately malformed, mapped to their quarantine reason (None if accepted).
QUARANTINE_REASONS = {
    "{}": None,
    '{"user":7,"start":"       100","end":200,"kid":"true","hover":null}': None,
    '{"kid":"maybe","played":{"b":1,"a":"2","b":3.50},"reviewed":{"c":{"rating":4,"extra":[]}}}': None,
    '{"device":null}': "unknown_field",
    '{"User":"7"}': "unknown_field",
    '{"start":"soon"}': "bad_time",
    '{"end":1.5}': "bad_time",
    '{"played":["1"]}': "wrong_shape",
    '{"hover":"1"}': "wrong_shape",
    '{"hover":[["1"]]}': "wrong_shape",
    '{"user":{"id":7}}': "wrong_shape",
    '{"reviewed":{"c":"4"}}': "wrong_shape",
    '{"user":""7""}': "not_json",
    "[]": "not_json",
    "": "not_json",
    None: "not_json",
}


def record(start=1, end=2, **fields):
    return json.dumps(
        {"user": "7", "session": "A", "start": start, "end": end} | fields
    )


def test_lines_are_parsed_or_rejected(spark):
    rows = sorted(
        collect_dicts(parse_sessions(create_lines_df(spark, list(QUARANTINE_REASONS)))),
        key=lambda row: row["line_id"],
    )
    assert {row["line"]: row["reason"] for row in rows} == QUARANTINE_REASONS
    empty_row, scalar_row, nested_row = rows[:3]
    assert (
        empty_row["user_id"],
        empty_row["start_ts"],
        empty_row["popular"],
        empty_row["rated"],
    ) == (None, 0, [], [])
    assert [
        scalar_row[name] for name in ("user_id", "start_ts", "end_ts", "kid", "hover")
    ] == ["7", 100, 200, True, []]
    assert nested_row["kid"] is None
    assert nested_row["played"] == [
        {"item": "a", "marker": "2"},
        {"item": "b", "marker": "3.50"},
    ]
    assert nested_row["reviewed"] == [{"item": "c", "rating": "4", "length": None}]


def test_summarize_overwrites_output_and_logs_rejected_lines(spark, tmp_path, caplog):
    lines = ["{}", "[]", record(kid=False, played={"2": "0"}, rated={"10": "5"})]
    (tmp_path / "sessions.json").write_text("\n".join(lines))
    (tmp_path / "out").mkdir()
    (tmp_path / "out/part-old").write_text("old\n")
    summarize_sessions(spark, f"{tmp_path}/sessions.json", f"{tmp_path}/out")
    assert read_output_lines(tmp_path / "out") == [
        "7,0000000001,0000000002\tfalse,10,2",
        "null,0000000000,0000000000\tnull,",
    ]
    assert "Refused 1 lines" in caplog.text


def test_compaction_keeps_latest_version_without_merging_fields(spark, tmp_path):
    versions = [
        record(end=9, kid=True),
        record(end=9, hover=["1"]),
        record(end=5, kid=False),
    ]
    lines = [*versions, record(start=3), record(user=None)]
    data_dir = append_lines(tmp_path / "in", "session_lines", lines)
    latest_df = compact_sessions(spark, data_dir, f"{tmp_path}/out")
    assert sorted(latest_df.select("line_id", "kid", "n_versions").collect()) == [
        (2, None, 3),
        (4, None, 1),
    ]
    assert_same_rows(
        spark.read.parquet(f"{tmp_path}/out"), reference_rows(data_dir, "final_records")
    )
