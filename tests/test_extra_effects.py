from starfit.queries import scoring, scoring_sql
from tests.support import assert_same_rows, connect_duckdb, shuffles


def test_user_shuffles_exclude_genre_and_calendar_columns(no_broadcast, odd_folder):
    with shuffles(no_broadcast) as shuffled_columns:
        actual = scoring.extra_effect_gain(no_broadcast, odd_folder).toArrow()
    user_shuffles = [columns for columns in shuffled_columns if "user_id" in columns]
    assert user_shuffles and not any(
        {"genres", "week"} & columns for columns in user_shuffles
    )
    assert_same_rows(
        actual,
        connect_duckdb(odd_folder).sql(scoring_sql.EXTRA_EFFECT_GAIN).to_arrow_table(),
    )
