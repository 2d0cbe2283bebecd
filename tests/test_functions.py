import csv
import random
from datetime import date, timedelta

import numpy as np
import pytest
from pyspark.sql.functions import col, lit

from winnowry.functions import algebra, dates, numbers, text
from winnowry.operators.flights import HOLIDAYS


def assert_expression_results(spark, expression, cases, data_type="STRING"):
    df = spark.createDataFrame([(value,) for value in cases], f"x {data_type}")
    assert dict(df.select("x", expression).collect()) == cases


def test_epoch_seconds_parses_only_iso_timestamps(spark):
    cases = {
        "2013-05-12T00:00:01.9-08:00": 1368345601,
        "2013-05-12T08:00:01Z": 1368345601,
        "2013-05-12T08:00:01": 1368345601,
        "2013-05-12T13:30:01.9999999999999+05:30": 1368345601,
        "1969-12-31T23:59:59.5Z": -1,
    }
    invalid = [
        "2021-02-30T00:00:00Z",
        "2021-03-01T24:00:00Z",
        "2021-03-01 00:00:00",
        "2021-03-01",
        "unknown",
        "",
    ]
    invalid += [
        "2021-03-01T00:00:00+0100",
        " 2021-03-01T00:00:00Z",
        "2021-03-01T00:00:00Z\n",
        None,
    ]
    assert_expression_results(
        spark, dates.epoch_seconds("x"), cases | dict.fromkeys(invalid)
    )


def test_epoch_seconds_supports_fallback_formats(spark):
    expression = dates.epoch_seconds("x", ["dd/MMM/yyyy:HH:mm:ss Z"])
    assert_expression_results(
        spark, expression, {"12/May/2013:00:00:01 -0800": 1368345601, "soon": None}
    )


def test_number_parsing_is_stricter_than_cast(spark):
    integer_cases = {" +7 ": 7, "-0": 0, "007": 7} | dict.fromkeys(
        ["1.0", "2147483648", "\t1", "", "１", None]
    )
    assert_expression_results(spark, numbers.whole_number("x"), integer_cases)
    float_cases = {" 4.8 ": 4.8, "-.5": -0.5, "5.": 5.0, "1e2": 100.0}
    assert_expression_results(
        spark,
        numbers.finite_number("x"),
        float_cases | dict.fromkeys(["NA", "NaN", "inf", "1e999", "1d", ".", ""]),
    )


def test_date_and_time_functions(spark):
    assert_expression_results(
        spark, dates.hour_of_hhmm("x"), {5: 0, 1130: 11, 2400: 24}, "INT"
    )
    assert_expression_results(
        spark,
        dates.utc_day("x"),
        {-1: date(1969, 12, 31), 86_399: date(1970, 1, 1)},
        "BIGINT",
    )
    leap_day = dates.calendar_date("x", lit(2), lit(29))
    assert_expression_results(
        spark,
        leap_day,
        {2008: date(2008, 2, 29), 2007: None, 0: None, 20080: None, None: None},
        "INT",
    )
    assert_expression_results(
        spark,
        dates.calendar_date(lit(2008), "x", lit(3)),
        {None: None, -1: None, 13: None},
        "INT",
    )
    assert_expression_results(
        spark,
        dates.calendar_date(lit(2008), lit(3), "x"),
        {None: None, 0: None, 100: None},
        "INT",
    )
    assert_expression_results(
        spark,
        dates.parse_date("x"),
        {"07/04/2007": date(2007, 7, 4), "13/01/2007": None},
    )
    assert_expression_results(
        spark, dates.date_key("x", lit(1), lit(2)), {2007: "20070102"}, "INT"
    )


def test_period_days_matches_java_time(spark):
    end_dates = [
        date(2007, 12, 20) + timedelta(offset) for offset in range(0, 110, 3)
    ] + [date(2008, 2, 29)]
    start_dates = [
        date(2007, 12, 31),
        date(2008, 1, 30),
        date(2008, 2, 15),
        date(2008, 3, 31),
        date(2009, 1, 1),
    ]
    pairs_df = spark.createDataFrame(
        [(start, end) for start in start_dates for end in end_dates],
        "start DATE, end DATE",
    )
    java_time = spark._jvm.java.time
    for start, end, result in pairs_df.select(
        "*", dates.period_days("start", "end")
    ).collect():
        period = java_time.Period.between(
            *(java_time.LocalDate.parse(str(day)) for day in (start, end))
        )
        assert result == period.getDays(), (start, end)


@pytest.mark.parametrize(
    ("mode", "distances"), [("period", [0, 0, 3, 1, 1]), ("days", [10, 13, 14, 2, 3])]
)
def test_days_from_holiday(spark, mode, distances):
    cases = {
        date(2007, 1, day): distance
        for day, distance in zip([25, 28, 29, 17, 12], distances)
    }
    assert_expression_results(
        spark, dates.days_from_holiday("x", HOLIDAYS, mode), cases, "DATE"
    )
    assert_expression_results(
        spark, dates.days_from_holiday("x", [], mode), {date(2007, 1, 1): 3000}, "DATE"
    )


def test_parse_csv_fields_matches_csv_module(spark):
    def parse_with_stdlib(line):
        records = list(csv.reader([line + "\n", "next\n"]))
        return records[0] if len(records) == 2 else None

    rng = random.Random(1)
    lines = {"".join(rng.choices('"",,a é', k=rng.randint(1, 10))) for _ in range(3000)}
    lines.add('1,"' + 'x""y,' * 20_000 + '",2')
    assert_expression_results(
        spark,
        text.parse_csv_fields("x"),
        {line: parse_with_stdlib(line) for line in lines} | {"": [""], None: None},
    )


def test_words_lowercases_and_tokenizes(spark):
    cases = {
        "Don't\tSECOND-rate, naïve_42🙂x": ["don't", "second-rate", "naïve", "42", "x"],
        " ": [],
        None: [],
    }
    assert_expression_results(spark, text.words("x"), cases)


def test_event_keys_and_item_lists_round_trip(spark):
    values = [("7,1", 100, "A,2", ["1", "b"]), ("8", 1368345601, "", [])]
    facts_df = spark.createDataFrame(
        values, "u STRING, t BIGINT, s STRING, i ARRAY<STRING>"
    )
    key = text.event_key("u", "t", "s")
    item_list = text.format_item_list("i")
    rows = facts_df.select(
        key, text.parse_event_key(key), item_list, text.parse_item_list(item_list)
    ).collect()
    assert rows == [
        ("7,1,       100,A,2", ("7,1", 100, "A,2"), "1,b", ["1", "b"]),
        ("8,1368345601,", ("8", 1368345601, ""), "", []),
    ]


def test_solve_positive_definite(spark):
    points = np.random.default_rng(1).normal(size=(20, 6))
    matrix, vector = points.T @ points, points[0]
    system_df = spark.createDataFrame([(matrix.tolist(), vector.tolist())], ["a", "b"])
    (solution,) = system_df.select(algebra.solve_positive_definite("a", "b")).first()
    assert solution == pytest.approx(np.linalg.solve(matrix, vector))


def test_logistic_loss_and_sigmoid_do_not_overflow(spark):
    assert_expression_results(
        spark,
        algebra.logistic_loss(col("x"), lit(1.0)),
        {-1e4: 1e4, 1e4: 0.0},
        "DOUBLE",
    )
    assert_expression_results(
        spark, algebra.sigmoid(col("x")), {-1e4: 0.0, 0.0: 0.5, 1e4: 1.0}, "DOUBLE"
    )
