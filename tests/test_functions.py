from datetime import UTC, datetime

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import array, col, lit, struct

from starfit.functions import aggregates, calendar, numeric, text
from tests.support import create_df


@pytest.fixture(scope="module")
def x(spark):
    """Return the input column that ``evaluate_expression`` populates."""
    return col("x")


def evaluate_expression(spark, expression, values, dtype):
    df = create_df(spark, [(value,) for value in values], f"x {dtype}").select(
        expression
    )
    return [row[0] for row in df.collect()]


def test_clamp_preserves_null(spark, x):
    assert evaluate_expression(
        spark, numeric.clamp(x), [0.5, 1, 5, 5.2, None], "double"
    ) == [1, 1, 5, 5, None]
    assert evaluate_expression(
        spark, numeric.clamp(x, (0.5, 4)), [0.2, 0.7, 5], "double"
    ) == [0.5, 0.7, 4]


def test_round_to_multiple_rounds_half_to_even(spark, x):
    counts = [2499, 2500, 2501, 7500, 12500, 12501]
    buckets = evaluate_expression(
        spark, numeric.round_to_multiple(x, 5000), counts, "bigint"
    )
    assert buckets == [0, 0, 5000, 10000, 10000, 15000]


def test_floor_divide_and_is_whole_number_handle_negative_values(spark, x):
    values = [-1.5, -1.0, 0.0, 3.25, 10.0]
    assert evaluate_expression(spark, numeric.floor_divide(x, 1), values, "double") == [
        -2,
        -1,
        0,
        3,
        10,
    ]
    is_whole = evaluate_expression(spark, numeric.is_whole_number(x), values, "double")
    assert is_whole == [False, True, True, False, True]


def test_power_of_ten_floor_at_boundaries(spark, x):
    counts = [1, 9, 10, 999, 1000, 10**15 - 1]
    bands = evaluate_expression(spark, numeric.power_of_ten_floor(x), counts, "bigint")
    assert bands == [1, 1, 10, 100, 1000, 10**14]


def test_weeks_count_from_january_first_and_weekdays_from_sunday(spark, x):
    timestamps = [
        0,
        1104537599,
        1104537600,
        1104624000,
        1105056000,
        1105142400,
        1230681600,
    ]
    week_and_weekday = struct(calendar.week_of_year(x), calendar.day_of_week(x))
    expected = [(1, 4), (53, 5), (1, 6), (1, 0), (1, 5), (2, 6), (53, 3)]
    assert (
        evaluate_expression(spark, week_and_weekday, timestamps, "bigint") == expected
    )


@settings(max_examples=5, deadline=None, derandomize=True, database=None)
@given(st.lists(st.integers(-(10**9), 9_999_999_999), min_size=50, max_size=50))
def test_calendar_features_match_standard_library(spark, x, timestamps):
    def compute_expected_features(dt):
        day_of_year = dt.timetuple().tm_yday
        weekday = dt.isoweekday() % 7
        return (
            dt.replace(tzinfo=None),
            dt.year,
            f"{dt:%Y-%m}",
            (day_of_year + 6) // 7,
            day_of_year,
            weekday,
        )

    all_features = struct(
        *[feature(x) for feature in calendar.CALENDAR_FEATURES.values()]
    )
    expected = [
        compute_expected_features(datetime.fromtimestamp(timestamp, UTC))
        for timestamp in timestamps
    ]
    assert evaluate_expression(spark, all_features, timestamps, "bigint") == expected


def test_split_fixed_keeps_remainder_and_pads_missing_fields(spark, x):
    fields = array(*text.split_fixed(x, 3))
    assert evaluate_expression(
        spark, fields, ["1::A: B::x::y", "1::A", "1:::A", None], "string"
    ) == [
        ["1", "A: B", "x::y"],
        ["1", "A", ""],
        ["1", ":A", ""],
        [None, None, None],
    ]


def test_split_genres_keeps_raw_tokens_and_distinct_genres_deduplicates(spark, x):
    genres = ["B|A|B| A|", "", None]
    tokens = evaluate_expression(spark, text.split_genres(x), genres, "string")
    assert tokens == [["B", "A", "B", " A", ""], [""], None]
    assert evaluate_expression(spark, text.distinct_genres(x), genres, "string") == [
        ["B", "A", " A"],
        [],
        [],
    ]


def test_release_year_must_be_title_suffix(spark, x):
    titles = ["A (1950) (2010)  ", "A (1995) Redux", "A (1995)\n", "A (95)", None]
    assert evaluate_expression(spark, text.release_year(x), titles, "string") == [
        2010,
        None,
        None,
        None,
        None,
    ]


@pytest.mark.parametrize(
    ("predictions", "expected"), [([2, 4], 1.0), ([2, None], None), ([], None)]
)
def test_rmse_is_null_unless_every_row_has_a_prediction(
    spark, x, predictions, expected
):
    assert evaluate_expression(
        spark, aggregates.rmse(lit(3.0), x), predictions, "double"
    ) == [expected]
