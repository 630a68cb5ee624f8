"""DuckDB SQL equivalents of the queries in ``basics``."""

from starfit.queries.shared_sql import (
    UNNEST_RAW_GENRES,
    UNREGULARIZED_MODEL_CTE,
    PROBE_CTE,
    RATED_CTE,
    rmse,
    score_with_two_effects,
)

TABLE_SHAPE = f"WITH {RATED_CTE} SELECT count(*) AS n_rows, 6 AS n_columns FROM rated"

GLOBAL_MEAN = f"WITH {RATED_CTE} SELECT count(*) AS n, avg(rating) AS mu FROM rated"

RATINGS_WITH_STARS = f"""WITH {RATED_CTE}
SELECT user_id, movie_id, rating, rated_at FROM rated WHERE rating = 3"""

STAR_COUNTS = f"""WITH {RATED_CTE}
SELECT stars::DOUBLE AS rating, (SELECT count(*) FROM rated WHERE rating = stars) AS n
FROM (VALUES (0), (3)) asked(stars)"""

DISTINCT_USERS = f"WITH {RATED_CTE} SELECT DISTINCT user_id FROM rated"

USER_AND_MOVIE_COUNTS = f"""WITH {RATED_CTE}
SELECT 'users' AS item, count(DISTINCT user_id) AS n FROM rated
UNION ALL SELECT 'movies', count(DISTINCT movie_id) FROM rated"""

POPULARITY_RANGE = f"""WITH {RATED_CTE}
SELECT min(n) AS min_ratings, max(n) AS max_ratings
FROM (SELECT count(*) AS n FROM rated GROUP BY movie_id)"""

CATEGORY_STATS = f"""WITH {RATED_CTE}
SELECT genres, count(*) AS n, avg(rating) AS mean_rating, stddev_samp(rating) AS sd_rating
FROM rated GROUP BY genres"""

EXPLODE_GENRES = f"""WITH {RATED_CTE}
SELECT user_id, movie_id, rating, rated_at, {UNNEST_RAW_GENRES} AS genre FROM rated"""

SCORABLE_PROBE_RATINGS = f"""WITH {RATED_CTE}, {PROBE_CTE}
SELECT probe_id, user_id, movie_id, rating, rated_at FROM probe
WHERE user_id IN (SELECT user_id FROM rated) AND movie_id IN (SELECT movie_id FROM rated)"""

MOVIE_USER_RMSE = f"""WITH {UNREGULARIZED_MODEL_CTE}
SELECT count(*) AS n_scored, min(by_two) AS min_prediction, max(by_two) AS max_prediction,
       {rmse("by_two")} AS rmse
FROM {score_with_two_effects("plain", "probe")}"""
