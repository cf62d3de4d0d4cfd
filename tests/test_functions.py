import math
from datetime import datetime, timezone
from decimal import ROUND_HALF_UP, Context, Decimal

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col

from kerbflow import Box
from kerbflow.functions.grid import (
    format_decimal,
    great_circle_metres,
    round_half_away,
    round_half_up,
)
from kerbflow.functions.times import Windows, floor_time
from kerbflow.functions.values import (
    finite_or_null,
    is_finite,
    number_from_text,
    parse_utc_timestamp,
    parse_bigint,
)
from tests.building import timestamp_at, make_dataframe
from tests.comparing import to_records


def evaluate_expression(spark, expression, values, data_type="double"):
    df = make_dataframe(spark, [{"x": value} for value in values], f"x {data_type}")
    return [row["y"] for row in to_records(df.select(expression.alias("y")))]


def decimal_rounding(value: float, decimals: int) -> float:
    step = Decimal(1).scaleb(-decimals)
    return float(Decimal(repr(value)).quantize(step, ROUND_HALF_UP, Context(prec=400)))


def test_rounding_modes_differ_on_ties(spark):
    assert evaluate_expression(spark, round_half_away("x", 2), [0.285, -104.975]) == [
        0.29,
        -104.98,
    ]
    assert evaluate_expression(spark, round_half_up("x", 2), [0.285, -104.975]) == [
        0.28,
        -104.97,
    ]


@pytest.mark.parametrize("decimals", [0, 1, 2, 3, 6])
def test_round_half_away_matches_decimal_at_and_near_ties(spark, decimals):
    starts = (-105_500, -500, 39_500)
    scaled_ties = (
        10 * step + 5 for start in starts for step in range(start, start + 999)
    )
    ties = [
        float(Decimal(scaled_tie).scaleb(-decimals - 1)) for scaled_tie in scaled_ties
    ]
    values = ties + [
        math.nextafter(tie, direction)
        for tie in ties
        for direction in (-math.inf, math.inf)
    ]
    expected = [decimal_rounding(value, decimals) for value in values]
    assert (
        evaluate_expression(spark, round_half_away("x", decimals), values) == expected
    )


@settings(max_examples=20, deadline=None, database=None)
@given(
    st.lists(
        st.floats(allow_nan=False) | st.floats(-1e11, 1e11), min_size=50, max_size=200
    )
)
def test_round_half_away_matches_spark_round(spark, values):
    assert all(
        evaluate_expression(spark, round_half_away("x") == F.round("x", 3), values)
    )


def test_round_half_up_handles_large_values(spark):
    values = [1e17, -1e17, 1e300, 123456789012.345]
    expected = [math.floor(value * 100 + 0.5) / 100 for value in values]
    assert evaluate_expression(spark, round_half_up("x"), values) == expected


@pytest.mark.parametrize("rounding", [round_half_away, round_half_up])
def test_rounding_normalizes_negative_zero(spark, rounding):
    assert evaluate_expression(
        spark, format_decimal(rounding("x")), [-0.0, -0.0004]
    ) == ["0.0", "0.0"]


def test_format_decimal_avoids_scientific_notation(spark):
    texts = ["39.7", "-105.0", "0.01", "0.0001", "10000000.0", "-123456789.25"]
    assert evaluate_expression(spark, format_decimal("x"), map(float, texts)) == texts


def test_non_finite_values_are_detected_and_set_to_null(spark):
    values = [-1.5, math.nan, math.inf, -math.inf, None]
    assert evaluate_expression(spark, is_finite("x"), values) == [
        True,
        False,
        False,
        False,
        None,
    ]
    assert evaluate_expression(spark, finite_or_null("x"), values) == [
        -1.5,
        None,
        None,
        None,
        None,
    ]


def test_number_from_text_parses_only_valid_numbers(spark):
    valid_cases = {" 7.5 ": 7.5, "+.5": 0.5, "5.": 5.0, "-1E2": -100.0, "007": 7.0}
    invalid_inputs = ["", " ", ".", "e5", "1e", "--", "1 2", "12,5", "7.1.3"]
    invalid_inputs += ["5d", "0x10", "nan", "5\n", "٣"]
    parsed = evaluate_expression(
        spark, number_from_text(col("x")), [*valid_cases, *invalid_inputs], "string"
    )
    assert parsed == [*valid_cases.values(), *[None] * len(invalid_inputs)]


def test_parse_bigint_accepts_only_in_range_integers(spark):
    cases = {"12": 12, "12.0": 12, "1e3": 1000, str(2**62 + 1): 2**62 + 1}
    cases |= {"1.5": None, "1e30": None}
    parsed = evaluate_expression(spark, parse_bigint(col("x")), cases, "string")
    assert parsed == list(cases.values())


def test_timestamp_parsing_is_strict_and_uses_utc(spark):
    invalid_inputs = [
        "2025-02-29 00:00:00",
        "2025-03-05 24:00:00",
        "2025-03-05 00:00:60",
        "2025-3-5 0:0:0",
        "2025-03-05T00:00:00",
        " 2025-03-05 00:00:00",
        "2025-03-05 00:00:00\n",
        "0000-01-01 00:00:00",
    ]
    parsed = evaluate_expression(
        spark,
        parse_utc_timestamp("x"),
        ["2025-03-05 00:01:02", *invalid_inputs],
        "string",
    )
    assert parsed == [timestamp_at(62), *[None] * len(invalid_inputs)]


def test_window_start_is_inclusive_and_end_is_exclusive(spark):
    before_epoch = datetime(1969, 12, 31, 23, 59, 55, tzinfo=timezone.utc)
    starts = evaluate_expression(
        spark,
        floor_time("x", 10),
        [timestamp_at(9.999999), timestamp_at(10), before_epoch],
        "timestamp",
    )
    assert starts == [
        timestamp_at(0),
        timestamp_at(10),
        before_epoch.replace(second=50),
    ]


def test_timestamp_is_assigned_to_all_overlapping_windows(spark):
    starts = array(*Windows(30, slide=10).starts("x"))
    assert evaluate_expression(spark, starts, [timestamp_at(15)], "timestamp") == [
        [timestamp_at(10), timestamp_at(0), timestamp_at(-10)]
    ]


@pytest.mark.parametrize("seconds, slide", [(0, None), (10, 0), (10, 20), (25, 10)])
def test_rejects_invalid_window_duration_or_slide(seconds, slide):
    with pytest.raises(ValueError):
        Windows(seconds, slide)


def test_great_circle_distances(spark):
    pairs = [(0, 0, 0, 1), (0, 179.5, 0, -179.5), (39.752, -104.97, -39.752, 75.03)]
    pairs.append((None, 0, 0, 0))
    schema = "a double, b double, c double, d double"
    df = make_dataframe(spark, [dict(zip("abcd", pair)) for pair in pairs], schema)
    distances = [row[0] for row in df.select(great_circle_metres(*"abcd")).collect()]
    metres_per_degree = 6_371_000 * math.pi / 180
    assert distances == pytest.approx(
        [metres_per_degree, metres_per_degree, 180 * metres_per_degree, None]
    )


@pytest.mark.parametrize(
    "bounds",
    [None, "1234", (1, 2, 3), (None, 2, 3, 4), ("north", 2, 3, 4), (1, "nan", 3, 4)]
    + [(1, math.inf, 3, 4), (2, 1, 3, 4), (1, 1, 3, 4), (1, 2, 4, 3)],
)
def test_box_rejects_invalid_bounds(bounds):
    with pytest.raises(ValueError):
        Box.of(bounds)


def test_box_accepts_string_bounds():
    assert Box.of(["39.7", "39.8", "-105", "-104.9"]) == Box(39.7, 39.8, -105.0, -104.9)
