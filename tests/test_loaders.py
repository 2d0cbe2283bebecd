"""Tests for the delimited record loaders. The lines are synthetic, and many are deliberately malformed."""

import gzip
from datetime import date

import pytest

from tests.conftest import setting
from tests.support import (
    append_rows,
    reference_rows,
    make_flight,
    create_lines_df,
    collect_dicts,
    read_table_rows,
)
from winnowry.operators.labels import decode_labels, encode_labels, build_label_index
from winnowry.plans.flights import flight_features, load_flights
from winnowry.plans.flowers import load_flowers
from winnowry.plans.passengers import load_passengers, passenger_features
from winnowry.plans.quarantine import quarantine_lines
from winnowry.plans.sentiment import load_lexicon
from winnowry.sources.delimited import parse_flights
from winnowry.sources.tables import FLOWER_LINES, read_lines, read_table


def write_text_file(path, lines):
    path.parent.mkdir(exist_ok=True)
    path.write_text("\n".join(lines), encoding="utf-8")
    return str(path)


def read_quarantine_reasons(spark, path):
    return dict(spark.read.parquet(str(path)).select("line_id", "reason").collect())


def test_line_numbers_are_independent_of_input_splits(spark, tmp_path):
    lines = [f"line {i}" for i in range(1, 3001)]
    write_text_file(tmp_path / "in/a.txt", lines[:2000])
    (tmp_path / "in/b.txt.gz").write_bytes(
        gzip.compress("\n".join(lines[2000:]).encode())
    )
    for split_bytes in ("1000", "1000000"):
        with setting(spark, "spark.sql.files.maxPartitionBytes", split_bytes):
            assert sorted(read_lines(spark, f"{tmp_path}/in").collect()) == list(
                enumerate(lines, start=1)
            )


def test_read_table_raises_on_missing_column_or_table(spark, tmp_path):
    append_rows(tmp_path, "lexicon_extras", [("positive", "fine")])
    with pytest.raises(ValueError, match="lacks line"):
        read_table(spark, f"{tmp_path}/lexicon_extras.parquet", FLOWER_LINES)
    with pytest.raises(FileNotFoundError, match="flower_lines"):
        read_table(spark, str(tmp_path), FLOWER_LINES)


def test_load_flowers(spark, tmp_path):
    lines = [
        ' 4.8 ,2,1.3,0,"é ,extra',
        "",
        "  ",
        "1,2,3",
        "1,NA,3,4,a",
        "NaN,2,3,4,a",
        "1,2,-3,4,a",
        "1,2,3,4,",
    ]
    flowers_df = load_flowers(
        spark, write_text_file(tmp_path / "flowers.csv", lines), f"{tmp_path}/bad"
    )
    assert flowers_df.collect() == [(1, 4.8, 2.0, 1.3, 0.0, '"é ')]
    reasons = (
        dict.fromkeys([3, 4], "too_few_fields")
        | dict.fromkeys([5, 6, 7], "bad_measure")
        | {8: "no_species"}
    )
    assert read_quarantine_reasons(spark, tmp_path / "bad") == reasons


def test_load_passengers_and_features(spark, tmp_path):
    lines = [
        '0,3,"Doe, A",male,22,1,0,T1,7.25,,S',
        '1,1,"Roe, B ""Bee""",female,16,0,2,T2,70,C1,C,extra',
        '1,2,"Poe, C",male,15.5,2,1,T3,20,,S',
        '0,3,"Loe, D",female,,0,0,T4,8,,',
        '0,3,"Moe, E",Male,40,0,0,T5,8,,Q',
        "survived,pclass,name,sex,age,sibsp,parch,ticket,fare,cabin,embarked",
        '0,3,"Doe, A,male,22,1,0,T1,7.25,,S',
        '0,3,"Doe, A",male,?,1,0,T1,7.25,,S',
        '0,3,"Doe, A",male,22,1,0,T1,7.25,',
    ]
    path = write_text_file(tmp_path / "passengers.csv", lines)
    passengers = sorted(load_passengers(spark, path, f"{tmp_path}/bad").collect())
    assert (passengers[1].name, passengers[0].cabin) == ('Roe, B "Bee"', None)
    reasons = {6: "bad_label", 7: "unclosed_quote", 8: "bad_age", 9: "too_few_fields"}
    assert read_quarantine_reasons(spark, tmp_path / "bad") == reasons
    assert sorted(passenger_features(spark, path).collect()) == [
        (1, 0, 3, 1, 22, 1),
        (2, 1, 1, 2, 16, 0),
        (3, 1, 2, 0, 15.5, 2),
        (4, 0, 3, 0, 0, 0),
        (5, 0, 3, -1, 40, 0),
    ]


def test_load_lexicon(spark, tmp_path):
    lines = [
        "can't stand\t-3",
        '"naïve \t +2 \tchecked',
        "zero\t0",
        "half\t1.5",
        "\t3",
        "no tab 2",
    ]
    terms_df = load_lexicon(
        spark, write_text_file(tmp_path / "words.txt", lines), f"{tmp_path}/bad"
    )
    assert sorted(terms_df.collect()) == [
        (1, "can't stand", -3),
        (2, '"naïve ', 2),
        (3, "zero", 0),
    ]
    assert read_quarantine_reasons(spark, tmp_path / "bad") == {
        4: "bad_score",
        5: "no_term",
        6: "too_few_fields",
    }


def test_parse_flights(spark):
    reasons = {
        make_flight(time=" 2400 ", delay="NA", origin='""', cancelled=1): None,
        make_flight(day="2007,2,29"): "bad_date",
        make_flight(day="2007,NA,2"): "bad_date",
        make_flight(weekday=""): "bad_date",
        make_flight(time=2401): "bad_time",
        make_flight(distance="NA"): "bad_distance",
        make_flight() + ',"open': "unclosed_quote",
        "year,Month": "too_few_fields",
        None: "unreadable",
    }
    parsed_rows = sorted(
        parse_flights(
            create_lines_df(spark, [*reasons, "Year,Month", '"Year"'])
        ).collect()
    )
    assert {row.line: row.reason for row in parsed_rows} == reasons
    assert parsed_rows[0][2:-1] == (
        date(2007, 1, 25),
        2007,
        1,
        25,
        4,
        2400,
        None,
        None,
        719.0,
        "1",
    )


def test_flight_features_from_yearly_files(spark, tmp_path):
    ignored = [
        "Year,Month",
        make_flight(origin="ord"),
        make_flight(delay="NA", cancelled=1),
        make_flight(origin="SFO", delay="NA"),
    ]
    write_text_file(
        tmp_path / "in/2007.csv",
        [
            make_flight(delay=14),
            make_flight("2007,1,29", 1, 2000, 15, distance=316),
            *ignored,
        ],
    )
    write_text_file(
        tmp_path / "in/2008.csv",
        [make_flight("2008,1,2", 3, 5), make_flight(delay="NA")],
    )
    assert sorted(
        flight_features(spark, f"{tmp_path}/in", f"{tmp_path}/bad").collect()
    ) == [
        (1, "20070125", 2007, 14, 0, 1, 25, 4, 11, 719, 0),
        (2, "20070129", 2007, 15, 1, 1, 29, 1, 20, 316, 3),
        (7, "20080102", 2008, -8, 0, 1, 2, 3, 0, 719, 1),
    ]
    assert read_quarantine_reasons(spark, tmp_path / "bad") == {8: "no_delay"}


def test_load_flights_overwrites_only_requested_year_partition(spark, tmp_path):
    table_path = f"{tmp_path}/flights"
    load_flights(
        spark,
        write_text_file(
            tmp_path / "both.csv",
            [make_flight(delay=1), make_flight("2008,1,2", delay=2)],
        ),
        table_path,
    )
    corrected_path = write_text_file(
        tmp_path / "2008.csv", [make_flight("2008,1,2", delay=3), make_flight(delay=4)]
    )
    assert load_flights(spark, corrected_path, table_path, year=2008).count() == 1
    assert sorted(
        spark.read.parquet(table_path).select("year", "dep_delay").collect()
    ) == [(2007, 1), (2008, 3)]
    assert read_quarantine_reasons(spark, f"{table_path}-quarantine") == {
        2: "other_year"
    }


def test_every_line_is_loaded_skipped_or_quarantined(spark, data, tmp_path):
    loaders = {
        "session_lines": ("read_sessions", lambda line: False),
        "flight_lines": ("load_flights", lambda line: line.startswith("Year,")),
        "flower_lines": ("load_flowers", lambda line: line == ""),
        "passenger_lines": ("load_passengers", lambda line: False),
        "lexicon_lines": ("load_lexicon", lambda line: False),
    }
    quarantine_lines(spark, data, f"{tmp_path}/bad")
    quarantined = collect_dicts(quarantine_lines(spark, data, f"{tmp_path}/bad"))
    for table, (job_name, is_skipped) in loaders.items():
        loaded_ids = {row["line_id"] for row in reference_rows(data, job_name)}
        not_loaded = [
            row for row in read_table_rows(data, table) if row[0] not in loaded_ids
        ]
        expected = [
            (line_id, line)
            for line_id, line in not_loaded
            if line is None or not is_skipped(line)
        ]
        assert sorted(
            (row["line_id"], row["line"])
            for row in quarantined
            if row["source"] == table
        ) == sorted(expected)
        assert (tmp_path / f"bad/source={table}").is_dir()


def test_labels_are_indexed_in_code_point_order_and_round_trip(spark, tiny_slices):
    names = ["b", "B", "a ", "a", "é", "\U0001f33c", "～", *map(str, range(50))]
    df = spark.createDataFrame(
        [(name,) for name in [*names, "b", "b"]], "species STRING"
    )
    label_index_df = build_label_index(df, "species")
    assert [row.species for row in label_index_df.orderBy("label").collect()] == sorted(
        names
    )
    decoded = decode_labels(
        encode_labels(df, label_index_df, "species"), label_index_df, "label", "decoded"
    ).collect()
    assert all(
        row.decoded == row.species and row.label == sorted(names).index(row.species)
        for row in decoded
    )
