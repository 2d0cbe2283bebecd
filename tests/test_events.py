import pytest

from tests.support import (
    append_rows,
    assert_same_rows,
    reference_rows,
    executed_plan,
    create_lines_df,
    collect_dicts,
)
from tests.viewers import random_log
from winnowry.operators.facts import validate_events, parse_log_facts
from winnowry.plans.events import clean_events, event_log_audit, read_events
from winnowry.sources.sinks import RejectedLinesError

EVENT_PREFIX = '{"user":7,"sessionID":"A","createdAt":"2013-05-12T08:00:02Z",'
HOME_KINDS = ["popular", "recent", "recommended"]

# Synthetic log lines, most deliberately malformed, mapped to their expected fact kinds or rejection reason.
EXPECTED_OUTCOMES = {
    '{"user":7,"session_id":"A","created_at":"2013-05-12T00:00:01.9-08:00","type":"Login"}': [
        "login"
    ],
    EVENT_PREFIX + '"type":"Hover","payload":{"itemId":""9""}}': ["hover"],
    EVENT_PREFIX + '"type":"Logout","note":""}': ["logout"],
    EVENT_PREFIX + '"type":"Login","payload":[1]}': ["login"],
    EVENT_PREFIX
    + '"type":"Home","payload":{"popular":["1"],"recommended":[2],"recent":[]}}': HOME_KINDS,
    EVENT_PREFIX + '"type":"Play","payload":{ }}': [],
    EVENT_PREFIX + '"type":"play","payload":{"itemId":"1","marker":0}}': [],
    EVENT_PREFIX + '"type":"Play"}': "bad_payload",
    EVENT_PREFIX + '"type":"Play","payload":"{}"}': "bad_payload",
    EVENT_PREFIX + '"type":"Play","payload":{"reason":"x"}}': "bad_payload",
    EVENT_PREFIX + '"type":"Play","payload":{"marker":null}}': "bad_payload",
    EVENT_PREFIX + '"type":"Hover","payload":{}}': "bad_payload",
    EVENT_PREFIX + '"type":"Hover","payload":{"itemId":["1"]}}': "bad_payload",
    EVENT_PREFIX
    + '"type":"Home","payload":{"popular":["1"],"recommended":"2","recent":[]}}': "bad_payload",
    EVENT_PREFIX
    + '"type":"Account","payload":{"subAction":"parentalControls"}}': "bad_payload",
    EVENT_PREFIX + '"Type":"Login"}': "no_type",
    '{"user":7,"sessionID":"A","createdAt":"soon","created_at":"2013-05-12T08:00:02Z"}': "bad_time",
    '{"user":7,"sessionID":null}': "no_session",
    '{"user":{"id":7}}': "no_user",
    EVENT_PREFIX + '"note":"","type":""Login""}': "not_json",
    EVENT_PREFIX + '"type":"Login"} and more': "not_json",
    '{"user":7,': "not_json",
    "": "not_json",
    None: "not_json",
}


def test_every_line_is_kept_ignored_or_rejected(spark):
    lines_df = create_lines_df(spark, list(EXPECTED_OUTCOMES))
    facts = collect_dicts(parse_log_facts(lines_df))
    for event in collect_dicts(validate_events(lines_df)):
        kinds = sorted(
            fact["kind"] for fact in facts if fact["line_id"] == event["line_id"]
        )
        assert (event["reason"] or kinds) == EXPECTED_OUTCOMES[event["line"]], event[
            "line"
        ]
        assert event["kept"] == bool(kinds)
        assert not (kinds and event["reason"])


def test_kind_filter_keeps_all_matching_facts(spark):
    payload = ',"payload":{"itemId":"Rate","rating":5}}'
    lines_df = create_lines_df(
        spark,
        [
            EVENT_PREFIX + f'"type":{event_type}' + payload
            for event_type in ('"Rate"', r'"R\u0061te"', '"Hover"')
        ],
    )
    assert sorted(
        parse_log_facts(lines_df, ["rated"]).select("line_id", "kind").collect()
    ) == [(1, "rated"), (2, "rated")]


def test_parsing_plan_has_no_shuffle_or_python_udf(spark, data):
    plan = executed_plan(
        parse_log_facts(spark.read.parquet(f"{data}/event_log.parquet"))
    )
    assert "Exchange" not in plan and "Python" not in plan
    assert "ReadSchema: struct<line_id:bigint,line:string>" in plan


@pytest.fixture
def text_log(tmp_path):
    log_dir = tmp_path / "log"
    log_dir.mkdir()
    lines = [line for line in EXPECTED_OUTCOMES if line is not None]
    (log_dir / "a.json").write_text("\n".join(lines[:5]))
    (log_dir / "b.json").write_text("\n".join(lines[5:]) + "\n")
    return str(log_dir)


def test_repairs_only_malformed_lines(spark, text_log):
    repaired = [
        row for row in collect_dicts(read_events(spark, text_log)) if row["repaired"]
    ]
    assert [(row["line_id"], row["item"], row["ts"]) for row in repaired] == [
        (2, "9", 1368345602)
    ]


def test_clean_events_writes_facts_and_quarantines_rejected_lines(
    spark, text_log, tmp_path
):
    facts = collect_dicts(clean_events(spark, text_log, f"{tmp_path}/facts"))
    assert len(facts) == 7
    assert_same_rows(spark.read.parquet(f"{tmp_path}/facts"), facts)
    quarantined = {
        row.line: row.reason
        for row in spark.read.parquet(f"{tmp_path}/facts-quarantine").collect()
    }
    assert quarantined == {
        line: outcome
        for line, outcome in EXPECTED_OUTCOMES.items()
        if isinstance(outcome, str) and line is not None
    }


def test_strict_mode_raises_on_rejected_lines(spark, text_log, tmp_path):
    with pytest.raises(RejectedLinesError):
        clean_events(spark, text_log, f"{tmp_path}/facts", strict=True)
    assert not (tmp_path / "facts").exists()


def test_audit_matches_reference_on_log_with_duplicates(spark, tmp_path):
    data_dir = append_rows(tmp_path, "event_log", random_log(1))
    assert_same_rows(
        event_log_audit(spark, data_dir), reference_rows(data_dir, "event_log_audit")
    )
