import random
from fractions import Fraction

import pytest

from starfit.models.intervals import ALL_BANDS, Calibration
from starfit.queries import scoring
from tests.support import get_data_folder, create_df, collect_sorted

SCORED_SCHEMA = "movie_n BIGINT, rating DOUBLE, prediction DOUBLE"


def create_scored_df(spark, errors_by_support):
    rows = [
        (n, -error, 0.0) for n, errors in errors_by_support.items() for error in errors
    ]
    return create_df(spark, [*rows, (5, 3.0, None)], SCORED_SCHEMA)


def test_band_with_fewer_than_nine_errors_falls_back_to_pooled_half_width(spark):
    # The half-width is the largest error for a band of nine, and the second largest of all 19 pooled.
    errors = {9: [n / 8 for n in range(9)], 10: [0.5] * 7 + [30.0], 999: [7.0, 0.0]}
    calibration = Calibration.of(create_scored_df(spark, errors))
    assert calibration.half_widths == {1: 1.0, ALL_BANDS: 7.0}
    scored_df = create_df(
        spark, [(1, 0.0, 4.5), (10, 0.0, 2.0), (10**6, 0.0, None)], SCORED_SCHEMA
    )
    assert [row[3:] for row in collect_sorted(calibration.around(scored_df))] == [
        (1, 1.0, 3.5, 5.5),
        (10, 7.0, -5.0, 9.0),
        (10**6, 7.0, None, None),
    ]
    assert Calibration.of(create_scored_df(spark, {1: [1.0] * 8})).half_widths == {}


def test_half_widths_are_exact_with_ties_and_nearly_equal_errors(spark):
    rng = random.Random(0)
    errors = {
        1: [0.7 + rng.random() / 10**6 for _ in range(2999)],
        10: [0.25] * 900 + [9.0] * 99,
    }
    actual = Calibration.of(create_scored_df(spark, errors), Fraction(4, 5)).half_widths
    pooled_half_width = sorted(errors[1] + errors[10])[3199]
    assert actual == {
        1: sorted(errors[1])[2399],
        10: 0.25,
        ALL_BANDS: pooled_half_width,
    }


def test_rejects_invalid_coverage(spark):
    with pytest.raises(ValueError, match="coverage"):
        Calibration.of(create_scored_df(spark, {}), Fraction(1))


def test_intervals_cover_ninety_percent_of_held_out_ratings(spark):
    bands = (
        scoring.interval_coverage(spark, get_data_folder("sf0.1"))
        .filter("n > 2000")
        .collect()
    )
    assert len(bands) > 3 and None in [row.band for row in bands]
    assert all(0.88 <= row.coverage <= 0.92 for row in bands)
