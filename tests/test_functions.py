"""Tests for field splitting, number and timestamp handling, and distance metrics. All malformed input is synthetic."""

import csv
import random
from datetime import date, datetime

import numpy as np
import pytest

from airstrata.functions import calendar, delimited, numbers, sql
from airstrata.functions.metrics import NAMED_METRICS, as_metric
from airstrata.operators.centers import distance
from airstrata.sources.vectors import is_valid_vector
from tests import brute_force
from tests.tables import make_df, collect_rows

NAN, INF = float("nan"), float("inf")


def evaluate(spark, expression, values, data_type="string"):
    df = make_df(spark, [(value,) for value in values], f"value {data_type}")
    return [result for (result,) in collect_rows(df.selectExpr(expression))]


def assert_evaluates_to(spark, expression, cases, data_type="string"):
    assert dict(zip(cases, evaluate(spark, expression, cases, data_type))) == cases


def test_split_fields_matches_csv_module(spark):
    rng = random.Random(1)
    lines = ["".join(rng.choices('ab ;;""ż', k=rng.randrange(12))) for _ in range(3000)]
    expected = [next(csv.reader([line], delimiter=";")) for line in lines]
    assert evaluate(spark, delimited.split_fields("value"), lines) == expected


def test_long_quoted_field_is_not_split(spark):
    long_field = 'x;"y ' * 40_000
    line = '1;"' + long_field.replace('"', '""') + '";2'
    assert evaluate(spark, delimited.split_fields("value"), [line]) == [
        ["1", long_field, "2"]
    ]


def test_parse_decimal_accepts_only_ascii_decimals(spark):
    valid = {
        "7.": 7.0,
        ".5": 0.5,
        "  +1e1 ": 10.0,
        "-0012.50": -12.5,
        "1E-2": 0.01,
        "1e999": INF,
    }
    invalid = [
        "",
        " ",
        ".",
        "n/a",
        "NaN",
        "inf",
        "12,5",
        "12d",
        "1f",
        "0x1A",
        "1e",
        "1_0",
        "\t1",
        "1\n",
        "١٢",
        None,
    ]
    assert_evaluates_to(
        spark, numbers.parse_decimal("value"), valid | dict.fromkeys(invalid)
    )


def test_truncation_rounds_toward_zero_at_any_magnitude(spark):
    assert_evaluates_to(
        spark,
        numbers.truncate("value"),
        {41.9: 41.0, -0.9: 0.0, -2.5: -2.0, 1e300: 1e300},
        "double",
    )
    assert_evaluates_to(
        spark,
        numbers.to_bigint("value"),
        {-1.9: -1, -(2.0**63): -(2**63), 2.0**63: None, INF: None},
        "double",
    )
    assert_evaluates_to(
        spark,
        numbers.round_down("value", 5),
        {-0.5: -5.0, 14.9: 10.0, 1e300: 1e300},
        "double",
    )


def test_parse_timestamp_accepts_unpadded_and_rejects_invalid_values(spark):
    valid = {
        "2017-7-4T5:6:7": datetime(2017, 7, 4, 5, 6, 7),
        "2024-02-29T23:59:59.9999999": datetime(2024, 2, 29, 23, 59, 59),
    }
    invalid = [
        "2023-02-29T00:00:00",
        "2023-13-01T00:00:00",
        "0000-01-01T00:00:00",
        "23-01-01T00:00:00",
        "2023-01-01T24:00:00",
        "2023-01-01T00:00:60",
        "2023-01-01T00:00",
        "2023-01-01 00:00:00",
        " 2023-01-01T00:00:00",
        "2023-01-01T00:00:00Z",
        "2023-01-01T00:00:00+01:00",
    ]
    assert_evaluates_to(
        spark, calendar.parse_timestamp("value"), valid | dict.fromkeys(invalid)
    )


def test_calendar_fields_ignore_dst_gap(spark):
    dst_gap_ts = datetime(2024, 3, 31, 2, 30, 59, 999_999)
    df = make_df(spark, [(dst_gap_ts,)], "ts timestamp_ntz")
    assert collect_rows(
        df.selectExpr(
            calendar.truncate_to_seconds("ts"), *calendar.calendar_fields("ts")
        )
    ) == [(datetime(2024, 3, 31, 2, 30, 59), date(2024, 3, 31), "02:30:59", 91, 2)]


def test_season_is_derived_from_month(spark):
    months = [datetime(2023, month, 1) for month in range(1, 13)]
    assert evaluate(spark, calendar.season("value"), months, "timestamp_ntz") == [
        1,
        1,
        2,
        2,
        2,
        3,
        3,
        3,
        4,
        4,
        4,
        1,
    ]


def test_valid_vector_requires_expected_length_and_finite_elements(spark):
    vectors = [
        [1.0, 2.0],
        None,
        [],
        [1.0],
        [1.0, 2.0, 3.0],
        [1.0, None],
        [NAN, 1.0],
        [1.0, INF],
        [1.0, -INF],
    ]
    assert (
        evaluate(spark, is_valid_vector("value", 2), vectors, "array<double>")
        == [True] + [False] * 8
    )


def test_sql_literals_round_trip(spark):
    values = [0.1 + 0.2, -5e-324, 1.7976931348623157e308, -INF]
    literals = [*map(sql.double, values), sql.text("it's a \\d")]
    assert list(spark.range(1).selectExpr(*literals).first()) == [*values, "it's a \\d"]


@pytest.fixture(scope="module")
def vector_pairs():
    a, b = np.random.default_rng(2).normal(scale=50, size=(2, 300, 4))
    a[0], b[1], a[2], b[2] = 0, 0, 0, 0
    return a, b


def distances_in_spark(spark, a, b, metric):
    df = make_df(spark, zip(a.tolist(), b.tolist()), "a array<double>, b array<double>")
    return [
        result
        for (result,) in collect_rows(df.select(distance("a", "b", a.shape[1], metric)))
    ]


@pytest.mark.parametrize("name", NAMED_METRICS)
def test_named_metrics_match_reference_exactly(spark, vector_pairs, name):
    expected = [brute_force.METRICS[name](*pair) for pair in zip(*vector_pairs)]
    assert distances_in_spark(spark, *vector_pairs, name) == expected


def test_accepts_callable_as_custom_metric(spark, vector_pairs):
    def chebyshev_distance(a, b):
        return max(abs(a - b))

    expected = distances_in_spark(spark, *vector_pairs, "chebyshev")
    assert distances_in_spark(spark, *vector_pairs, chebyshev_distance) == expected


def test_unknown_metric_raises():
    with pytest.raises(ValueError, match="unknown metric"):
        as_metric("manhattan")
