"""Tests for parsing raw text fields. The malformed values are synthetic."""

from datetime import date, datetime

import pytest
from pyspark.errors import PySparkException

from geopanel import Study
from geopanel.functions import parsing
from geopanel.functions.clock import whole_seconds_between
from geopanel.plans import permits
from tests.support import create_df, to_sorted_tuples


def parse_texts(spark, parser, texts):
    return dict(
        to_sorted_tuples(
            create_df(spark, zip(texts), "text string").select("text", parser("text"))
        )
    )


def test_parses_local_timestamps(spark):
    expected = {
        "2023-08-01T10:00:00.000": datetime(2023, 8, 1, 10),
        "2023-03-12 02:30:00.000001": datetime(2023, 3, 12, 2, 30, 0, 1),
        "2023-02-29T10:00:00": None,
        "2023-08-01T23:59:60": None,
        "2023-08-01T10:00:00+02:00": None,
        "2023-08-01T10:00:00.": None,
        "0000-01-01T00:00:00": None,
        "2023-08-01": None,
        None: None,
    }
    assert parse_texts(spark, parsing.wall_clock, expected) == expected


def test_parses_decimal_numbers(spark):
    expected = {" -1.5e3 ": -1500, ".5": 0.5, "+7.": 7}
    expected |= dict.fromkeys(
        ["", ".", "NaN", "Infinity", "1,000", "0x10", "1f", "1\n", "١", None]
    )
    assert parse_texts(spark, parsing.decimal_number, expected) == expected


def test_parses_integers(spark):
    expected = dict.fromkeys(
        ["0000120", " 120.0 ", "1.2e2", "+12000E-2", "120." + "0" * 60], 120
    )
    expected |= {"-0.0": 0, "0e999999999": 0, "9007199254740993.0": 9007199254740993}
    expected |= dict.fromkeys(
        ["122.5", "0.5", f"120.{1:060d}", "1e-999999999", "1e19", "x"]
    )
    assert parse_texts(spark, parsing.whole_number, expected) == expected


def test_ascii_label_trims_spaces_and_uppercases_only_ascii(spark):
    expected = {" nypd ": "NYPD", "été\t": "éTé\t", None: None}
    assert parse_texts(spark, parsing.ascii_label, expected) == expected


def test_strict_json_returns_null_for_invalid_input(spark):
    expected = {" [1, 2] ": [1, 2], "[]": []}
    expected |= dict.fromkeys(
        ["1", "[1] x", "[1][2]", "[1,", '[1, "a"]', "[]}", "", None]
    )
    actual = parse_texts(
        spark,
        lambda col_name: parsing.parse_json_strict(col_name, "array<int>"),
        expected,
    )
    assert actual == expected


def test_seconds_between_ignores_dst_and_rounds_down(spark):
    intervals = [
        (datetime(2023, 11, 5, 0), datetime(2023, 11, 5, 3)),
        (datetime(2023, 3, 12, 2, 30), datetime(2023, 3, 12, 4)),
        (datetime(2023, 8, 1, 0, 0, 0, 1), datetime(2023, 8, 1)),
    ]
    df = create_df(spark, intervals, "a timestamp_ntz, b timestamp_ntz")
    assert to_sorted_tuples(df.selectExpr(whole_seconds_between("a", "b"))) == [
        (-1,),
        (5400,),
        (10800,),
    ]


def held(spark, parking_held):
    schema = (
        "row_id bigint, parkingheld string, startdatetime string, enddatetime string"
    )
    return permits.parse_intervals(create_df(spark, [(1, parking_held)], schema))


def test_parses_street_segments(spark):
    text = "Grand  St between A\tand B , A between Grand St and B,A BETWEEN B AND C,betweenand,"
    segments_df = permits.segments(held(spark, text))
    street_cols = ["main_street", "from_street", "to_street"]
    assert to_sorted_tuples(
        segments_df.select("segment_no", "parsed", *street_cols)
    ) == [
        (1, True, "Grand St", "A", "B"),
        (2, False, None, None, None),
        (3, False, None, None, None),
        (4, True, "", "", ""),
        (5, False, None, None, None),
    ]


def test_strict_mode_error_identifies_malformed_segment(spark):
    assert (
        len(permits.segments(held(spark, "A between B and C"), strict=True).collect())
        == 1
    )
    with pytest.raises(
        PySparkException, match="unreadable segment 2 of row 1: nowhere"
    ):
        permits.segments(
            held(spark, "A between B and C, nowhere"), strict=True
        ).collect()


def test_study_parses_unpadded_dates_and_rejects_invalid_arguments():
    study = Study("2023-9-1", "2023-11-15")
    assert (study.start, study.days) == (date(2023, 9, 1), 76)
    with pytest.raises(ValueError, match="before its start"):
        Study("2023-9-2", "2023-9-1")
    with pytest.raises(ValueError, match="radius"):
        Study(radius=-1)
