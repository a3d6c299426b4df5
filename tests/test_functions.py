"""Tests for column expressions against hand-computed values and Python's text handling."""

import csv
import io
import sys

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import array, col, lit

from creditcue.functions import csv_fields, months, text
from creditcue.operators.encoding import interval_indicators
from creditcue.timeline import FeatureWindow, RunMonths, add_months
from tests import by_hand
from tests.support import create_df


def apply(spark, column_fn, values, kind="string"):
    df = create_df(spark, f"value {kind}", [(value,) for value in values])
    return [row[0] for row in df.select(column_fn(col("value"))).collect()]


def test_strip_space_removes_exactly_unicode_whitespace(spark):
    characters = "".join(
        chr(n) for n in range(sys.maxunicode + 1) if not 0xD800 <= n <= 0xDFFF
    )
    values = [characters, " a b\t", "  ", None]
    assert apply(spark, text.strip_space, values) == [
        by_hand.strip(characters),
        "ab",
        "",
        None,
    ]


def test_strip_space_casts_numbers_to_string(spark):
    assert apply(spark, text.strip_space, [7, None], kind="bigint") == ["7", None]


def test_to_number_accepts_plain_decimals_only(spark):
    valid = {" 42": 42, "4 2.5\n": 42.5, "-1": -1, "007": 7, "9" * 400: float("inf")}
    invalid = [
        None,
        "",
        "NA",
        "?",
        "NaN",
        "Infinity",
        "1e3",
        "+1",
        "1.",
        ".5",
        "4d",
        "0x1",
        "٤٢",
    ]
    assert apply(spark, text.to_number, [*valid, *invalid]) == [
        *valid.values(),
        *[None] * len(invalid),
    ]


def test_shorten_number_preserves_significant_digits(spark):
    long_code = "1234567890" * 5
    cases = {
        "01.0": "1",
        "2.50": "2.5",
        "100": "100",
        "10.00": "10",
        "000": "0",
        "-0.0": "0",
    }
    cases |= {
        "-00.10": "-0.1",
        f"0{long_code}.0": long_code,
        "01P": "01P",
        "1.": "1.",
        "": "",
    }
    assert apply(spark, text.shorten_number, cases) == list(cases.values())


def test_indicator_names_are_valid_identifiers_and_unique_ignoring_case(spark):
    values = [
        "F",
        "f",
        "F.",
        "",
        ".",
        "雾",
        "区",
        "A" * 16,
        "A" * 17,
        "A" * 18,
        "`",
        "-1",
        "1",
    ]
    names = apply(spark, lambda value: text.indicator_name(lit("code"), value), values)
    assert names[0] == "code_F"
    assert all(name.isascii() and name.isidentifier() for name in names)
    assert len({name.lower() for name in names}) == len(values)


@pytest.mark.parametrize(
    ("slack", "expected"), [(2, [1, 2, 14, 0, -1]), (0, [0, 2, 14, 0, -2])]
)
def test_months_since(spark, slack, expected):
    def months_elapsed(period):
        return months.months_since(months.period_start_date(period), "2016-03", slack)

    assert (
        apply(
            spark,
            months_elapsed,
            ["2016-02", "2016-01", "2015-01", "2016-03", "2016-04"],
        )
        == expected
    )


def test_recency_bucket(spark):
    month_diffs = [None, -1, 0, 1, 2, 3, 4, 5, 6, 7]
    assert apply(spark, months.recency_bucket, month_diffs, "int") == [
        0,
        1,
        0,
        1,
        2,
        3,
        3,
        4,
        4,
        5,
    ]


@pytest.mark.parametrize(
    ("count", "expected"), [(-1, "2015-12"), (11, "2016-12"), (12, "2017-01")]
)
def test_months_shift_across_years(spark, count, expected):
    assert add_months("2016-01", count) == expected
    assert apply(spark, lambda p: months.shift_period(p, count), ["2016-01"]) == [
        expected
    ]


@pytest.mark.parametrize(
    "build",
    [
        lambda: FeatureWindow("2015-1", "2016-03"),
        lambda: FeatureWindow("2016-04", "2016-03"),
        lambda: RunMonths(scoring="2016-13"),
        lambda: RunMonths(scoring="2016-03"),
        lambda: RunMonths(label="2014-12"),
    ],
)
def test_invalid_months_are_rejected(build):
    with pytest.raises(ValueError):
        build()


def test_intervals_may_overlap_and_leave_gaps(spark):
    def encode(value):
        return array(interval_indicators(value, "x", [(0, 10), (5, 20)]))

    assert apply(spark, encode, [5, 10, 20, None], "int") == [
        [1, 1],
        [0, 1],
        [0, 0],
        [0, 0],
    ]


@settings(max_examples=15, deadline=None, database=None)
@given(st.lists(st.lists(st.text('a,"\\ 雾'), min_size=1), min_size=20, max_size=40))
def test_split_fields_round_trips_csv_writer_output(spark, rows):
    buffer = io.StringIO()
    csv.writer(buffer).writerows(rows)
    assert apply(spark, csv_fields.split_fields, buffer.getvalue().splitlines()) == rows


def test_split_fields_returns_null_for_malformed_quoting(spark):
    # Synthetic, intentionally malformed lines.
    malformed = ['"open', 'a"b', '"a"b', ' "a"', '"a" ,b', '"""', 'a,"b,c']
    assert apply(spark, csv_fields.split_fields, malformed) == [None] * len(malformed)


def test_split_fields_handles_very_long_lines(spark):
    lines = ['"' + 'a""' * 100_000 + '"', '"a",' * 100_000, '"' + "a," * 100_000]
    assert apply(spark, csv_fields.split_fields, lines) == [
        ['a"' * 100_000],
        ["a"] * 100_000 + [""],
        None,
    ]
