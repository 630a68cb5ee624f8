"""DuckDB reference SQL for the results of the ``streams`` queries after all input is processed."""

from starfit.queries.shared_sql import (
    DELIVERED_RATINGS_CTE,
    UNNEST_RAW_GENRES,
    RATED_CTE,
    REGULARIZED_MODEL_CTE,
    UTC_TIME_EXPR,
    clamp_prediction,
    score_with_two_effects,
)

STREAM_INGEST_RATINGS = f"""WITH {DELIVERED_RATINGS_CTE}
SELECT d.*, title, genres FROM delivered d LEFT JOIN movies USING (movie_id)"""

STREAM_LATEST_RATINGS = f"""WITH {RATED_CTE}
SELECT user_id, movie_id, rating, rated_at, count(*) OVER (PARTITION BY user_id, movie_id) AS n
FROM rated
QUALIFY row_number() OVER (
    PARTITION BY user_id, movie_id ORDER BY rated_at DESC, rating DESC) = 1"""

STREAM_MOVIE_EFFECTS = f"""WITH {REGULARIZED_MODEL_CTE}
SELECT movie_id, movie_n AS n, mu, movie_effect AS effect FROM shrunk_movie"""

STREAM_WEEKLY_RATINGS = f"""WITH {RATED_CTE}
SELECT rating_year, week, count(*) AS n, avg(rating) AS mean_rating FROM rated GROUP BY ALL"""

STREAM_GENRE_COUNTS = f"""WITH {RATED_CTE}
SELECT genre, count(*) AS n, avg(rating) AS mean_rating
FROM (SELECT rating, {UNNEST_RAW_GENRES} AS genre FROM rated) GROUP BY genre"""

STREAM_PREDICTIONS = f"""WITH {REGULARIZED_MODEL_CTE}
SELECT probe_id, {clamp_prediction("total")} AS prediction, movie_effect + user_effect IS NULL AS is_cold
FROM (SELECT *, (SELECT avg(rating) FROM rated) + coalesce(movie_effect, 0)
                + coalesce(user_effect, 0) AS total
      FROM probe_ratings LEFT JOIN shrunk_movie USING (movie_id)
          LEFT JOIN shrunk_user USING (user_id))"""

STREAM_RMSE_MONITOR = f"""WITH {REGULARIZED_MODEL_CTE}
SELECT strftime({UTC_TIME_EXPR}, '%Y-%m') AS rating_month, count(*) AS n, count(miss) AS n_scored,
       avg(miss) AS mean_error, sqrt(avg(miss * miss)) AS rmse
FROM (SELECT *, rating - {clamp_prediction("by_two")} AS miss
    FROM {score_with_two_effects("shrunk", "probe", "LEFT JOIN")})
GROUP BY rating_month"""
