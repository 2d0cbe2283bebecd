"""Tests on synthetic logs and flights that differ from the samples: other time formats, years, holidays and very long IDs."""

from datetime import date

import pytest

from tests.support import (
    append_lines,
    append_rows,
    executed_plan,
    make_flight,
    read_output_lines,
)
from tests.viewers import START_TS, to_log_rows, make_event_line, random_log
from winnowry import catalog, cli
from winnowry.plans.delays import predict_delays
from winnowry.plans.flights import flight_features
from winnowry.plans.sessions import log_to_summaries, sessionize


@pytest.mark.parametrize(
    "name", ["sessionize", "merge_late_sessions", "stream_sessionize"]
)
def test_session_jobs_accept_custom_time_formats(spark, tmp_path, name):
    line = '{"user": "7", "sessionID": "s", "createdAt": "02.01.1970 01:00 +0100", "type": "Login"}'
    input_dir = append_rows(tmp_path, "event_log", to_log_rows([line]))
    assert (
        catalog.discover_jobs()[name](
            spark, input_dir, time_formats=["dd.MM.yyyy HH:mm Z"]
        )
        .first()
        .start_ts
        == 86_400
    )


def test_predict_delays_accepts_custom_train_year_and_holidays(spark, tmp_path):
    days = [(year, day) for year in (2015, 2016) for day in range(1, 29)]
    holiday_by_year = {2015: 8, 2016: 20}
    lines = [
        make_flight(
            f"{year},3,{day}", delay=60 if abs(day - holiday_by_year[year]) < 4 else 0
        )
        for year, day in days
    ]
    input_dir = append_lines(
        tmp_path, "flight_lines", [*lines, make_flight("2018,3,9")]
    )
    argv = ["predict_delays", "in", "--holidays", "2015-03-08", "2016-03-20"]
    holidays = cli.build_parser().parse_args(argv).holidays
    assert holidays == [date(2015, 3, 8), date(2016, 3, 20)]

    days_from_holiday = dict(
        flight_features(spark, input_dir, holidays=holidays)
        .select("date_key", "holiday_days")
        .collect()
    )
    assert (
        days_from_holiday["20150306"],
        days_from_holiday["20160320"],
        days_from_holiday["20180309"],
    ) == (2, 0, 1)
    metrics_df = predict_delays(spark, input_dir, train_year=2015, holidays=holidays)
    assert {
        (row.n_train, row.n_test, row.n_delayed) for row in metrics_df.collect()
    } == {(28, 28, 7)}


def test_summarizes_record_with_very_long_title_id(spark, tmp_path):
    lines = [
        make_event_line(length, "s", START_TS, "Play", itemId="x" * length, marker=1)
        for length in (1, 60_000)
    ]
    summaries_df = log_to_summaries(
        spark,
        append_rows(tmp_path / "in", "event_log", to_log_rows(lines)),
        f"{tmp_path}/out",
    )
    assert sorted(len(row["items"][0]) for row in summaries_df.collect()) == [1, 60_000]
    assert (
        len(read_output_lines(tmp_path / "out/summaries"))
        == len(read_output_lines(tmp_path / "out/sessions"))
        == 2
    )


def test_sessionize_avoids_full_reshuffle_when_users_span_slices(
    spark, tmp_path, tiny_slices
):
    plan = executed_plan(
        sessionize(spark, append_rows(tmp_path, "event_log", random_log(1)))
    )
    assert "LeftAnti" in plan and "Exchange hashpartitioning" not in plan
