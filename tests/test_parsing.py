"""Tests for parsing the input line formats. Malformed lines are synthetic test data."""

import sys
from datetime import date

import pytest
from pyspark.sql.functions import col

from termgrid.functions.numbers import (
    parse_double,
    parse_millionths,
    format_six_decimals,
)
from termgrid.functions.text import term_set
from termgrid.sources.bids import read_bids
from termgrid.sources.headlines import parse_headlines
from termgrid.sources.places import parse_places, place_validation_error
from termgrid.sources.tables import read_lines
from tests.support import make_df, collect_tuples


def lines(spark, texts):
    return make_df(spark, [(text,) for text in texts], "line string")


def test_term_set_splits_only_on_unicode_whitespace(spark):
    text = "".join(
        f"{code}{chr(code)}" for code in (*range(0xD800), 0xFEFF, sys.maxunicode)
    )
    assert lines(spark, [text]).select(term_set("line")).first()[0] == text.split()


def test_term_set_matches_python_split_for_each_code_point(spark):
    texts = [f" a{chr(code)}b  c c" for code in range(0x3100)]
    expected = [(list(dict.fromkeys(text.split())),) for text in texts]
    assert collect_tuples(lines(spark, texts).select(term_set("line"))) == expected


def test_read_lines_accepts_lf_and_crlf(spark, tmp_path):
    (tmp_path / "in.txt").write_bytes(b"one\r\ntwo\n\nthree\rfour\r\nlast")
    rows = read_lines(spark, str(tmp_path / "in.txt")).orderBy("line_id").collect()
    assert [row.line for row in rows] == ["one", "two", "", "three\rfour", "last"]


def test_parse_headlines(spark):
    expected = {
        "20200229,The storm, the  STORM": (
            "2020",
            date(2020, 2, 29),
            ["the", "storm,", "storm"],
        ),
        "20190229,no leap": ("2019", None, ["no", "leap"]),
        "18991231,": ("1899", None, []),
        "n/a,a,b": ("n/a", None, ["a,b"]),
        ",İ ΟΔΟΣ": ("", None, "İ ΟΔΟΣ".lower().split()),
    }
    assert collect_tuples(
        parse_headlines(lines(spark, [None, "", "no comma", *expected]))
    ) == list(expected.values())


def test_parse_places(spark):
    expected = {
        "A007#(-3.5,20)#Tea tea tea": ("A007", "A", 7, -3.5, 20.0, ["Tea", "tea"]),
        " b1# +1e2 , .5 #\r": ("b1", "b", 1, 100.0, 0.5, []),
        "12#((1e12,-1.))#x": ("12", "1", 2, 1e12, -1.0, ["x"]),
    }
    assert collect_tuples(parse_places(lines(spark, expected))) == list(
        expected.values()
    )


def test_place_validation_reports_first_error(spark):
    expected = {
        None: "blank",
        " 　": "blank",
        "A#(1,2)": "field_count",
        "A1#(1,2)#a#": "field_count",
        "A#(x,2)#a": "bad_id",
        "A" + "1" * 19 + "#(1,2)#a": "bad_id",
        "A1#(NaN,2)#a": "bad_location",
        "A1#(1,1.0000001e12)#a": "bad_location",
        "A1#(1,1000000000001)#a": "bad_location",
        "A1#(1000000000000,-999999999999.99999999)#a": None,
        "A1#(1,2,3)#a": "bad_location",
        "A1#(1,2)#": None,
    }
    assert (
        dict(
            collect_tuples(
                lines(spark, expected).select("line", place_validation_error())
            )
        )
        == expected
    )


def test_invalid_place_line_raises_unless_skipped(spark):
    lines_df = lines(spark, ["A1#(1,2)#a", "A2#(oops)#b"])
    assert parse_places(lines_df).count() == 1
    with pytest.raises(Exception, match=r"invalid place line: 'A2#\(oops\)#b'"):
        parse_places(lines_df, skip_invalid=False).count()


def test_read_bids_preserves_raw_field_values(spark, tmp_path):
    (tmp_path / "log").write_bytes(b'007,"5, 1.0,\\,,,,Lamp ,7\r\n1,2\r\n,,,,,,,,,\n')
    bids = read_bids(spark, str(tmp_path / "log")).drop("line_id")
    assert collect_tuples(bids) == [
        ("007", '"5', " 1.0", "\\", "", "", "", "Lamp ", "7")
    ]


def test_numeric_parsers_accept_only_plain_decimals(spark):
    valid = {
        "-0": (0.0, 0),
        "007.50": (7.5, 7_500_000),
        "999999999.999999": (999999999.999999, 10**15 - 1),
    }
    invalid = [
        None,
        "",
        " 5",
        "5\n",
        "+5",
        "5.",
        ".5",
        "1e3",
        "1234567890",
        "0.1234567",
        "NaN",
        "５",
    ]
    rows = collect_tuples(
        lines(spark, [*valid, *invalid]).select(
            parse_double("line"), parse_millionths("line")
        )
    )
    assert rows == [*valid.values(), *[(None, None)] * len(invalid)]


def test_format_six_decimals_matches_python_formatting(spark):
    values = [
        numer / denom
        for denom in (3, 128, 640, 3200, 2_000_000)
        for numer in range(700)
    ] + [1234567.0000005]
    formatted_df = make_df(spark, [(value,) for value in values], "v double").select(
        col("v"), format_six_decimals("v")
    )
    assert collect_tuples(formatted_df) == [(value, f"{value:.6f}") for value in values]
