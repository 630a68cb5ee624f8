"""DuckDB SQL equivalents of the queries in ``profiles`` that have exact, deterministic results."""

from starfit.queries.shared_sql import (
    CALENDAR_COLUMNS,
    UNNEST_DISTINCT_GENRES,
    UNNEST_RAW_GENRES,
    IS_COMPLETE,
    RATED_CTE,
    UTC_TIME_EXPR,
)

RATINGS_QUALITY_REPORT = f"""WITH {RATED_CTE}
SELECT issue, coalesce(n, 0)::BIGINT AS n FROM (
    SELECT count(*) - count(user_id) AS null_user_id,
           count(*) - count(movie_id) AS null_movie_id,
           count(*) - count(rating) AS null_rating,
           count(*) - count(rated_at) AS null_rated_at,
           count(*) FILTER (NOT ({IS_COMPLETE})) AS incomplete,
           count(*) FILTER (rating NOT IN (0.5, 1, 1.5, 2, 2.5, 3, 3.5, 4, 4.5, 5)) AS off_scale,
           count(movie_id) FILTER (movie_id NOT IN (SELECT movie_id FROM movies)) AS unknown_movie,
           (SELECT count(*) FROM movies ANTI JOIN ratings USING (movie_id)) AS unrated_movie,
           (SELECT count(*) - count(DISTINCT (user_id, movie_id, rating, rated_at))
            FROM rated) AS exact_copy,
           (SELECT count(DISTINCT (user_id, movie_id, rating, rated_at))
                   - count(DISTINCT (user_id, movie_id))
            FROM rated) AS rated_again
    FROM ratings
) UNPIVOT (n FOR issue IN (COLUMNS(*)))"""

RATING_DISTRIBUTION = f"""WITH {RATED_CTE}
SELECT rating, count(*) AS n, (row_number() OVER (ORDER BY n DESC, rating))::INT AS frequency_place,
       (row_number() OVER (ORDER BY rating))::INT AS value_place
FROM rated GROUP BY rating"""

WHOLE_VS_HALF_STARS = f"""WITH {RATED_CTE}
SELECT count(*) FILTER (rating = floor(rating)) AS n_whole,
       count(*) FILTER (rating <> floor(rating)) AS n_fractional, count(*) AS n_total
FROM rated"""

USER_ACTIVITY = f"""WITH {RATED_CTE}
SELECT user_id, count(*) AS n, count(DISTINCT movie_id) AS n_movies, avg(rating) AS mean_rating,
       stddev_samp(rating) AS sd_rating, min(rated_at) AS first_at, max(rated_at) AS last_at
FROM rated GROUP BY user_id"""

RATINGS_PER_MOVIE = f"""WITH {RATED_CTE}
SELECT movie_id, title, count(*) AS n, count(DISTINCT user_id) AS n_users,
       avg(rating) AS mean_rating, row_number() OVER (ORDER BY n DESC, movie_id) AS place
FROM rated GROUP BY movie_id, title"""

NEAREST_BUCKET_EXPR = """width * (n // width + CASE
    WHEN 2 * (n % width) = width THEN (n // width) % 2 ELSE (2 * (n % width) > width)::INT END)"""

POPULARITY_HISTOGRAM = f"""WITH {RATED_CTE}
SELECT width, {NEAREST_BUCKET_EXPR} AS bucket, count(*) AS n_movies, min(n) AS min_ratings,
       max(n) AS max_ratings
FROM (SELECT count(*) AS n, unnest([5000, 20]) AS width FROM rated GROUP BY movie_id)
GROUP BY width, bucket"""

RELEASE_YEAR_STATS = rf"""WITH {RATED_CTE}
SELECT nullif(regexp_extract(m.title, '\(([0-9]{{4}})\) *$', 1), '')::INT AS release_year,
       count(DISTINCT m.movie_id) AS n_movies, count(DISTINCT r.movie_id) AS n_rated_movies,
       count(rating) AS n, avg(rating) AS mean_rating
FROM movies m LEFT JOIN rated r USING (movie_id) GROUP BY release_year"""

TITLE_SEARCH = rf"""WITH {RATED_CTE}
SELECT user_id, movie_id, rating, rated_at, title FROM rated
WHERE regexp_matches(title, 'Quorvale.*\(19[0-9][0-9]\)')"""

MOST_RATED_CANDIDATE = f"""WITH {RATED_CTE}
SELECT *, row_number() OVER (ORDER BY n DESC, candidate_id) = 1 AS is_top
FROM (SELECT candidate_id, label, (SELECT count(*) FROM rated WHERE contains(title, fragment)) AS n
      FROM title_candidates)"""

GENRE_COUNTS = f"""WITH {RATED_CTE}
SELECT genre, count(*) AS n, (row_number() OVER (ORDER BY n DESC, genre NULLS LAST))::INT AS place
FROM (SELECT {UNNEST_RAW_GENRES} AS genre FROM rated) GROUP BY genre"""

GENRE_MATCH_COUNTS = f"""WITH {RATED_CTE}
SELECT word, (SELECT count(*) FROM rated WHERE contains(genres, word)) AS n
FROM (VALUES ('Drama'), ('Comedy'), ('Thriller'), ('Romance')) words(word)"""

DATASET_QUESTIONS = f"""WITH {RATED_CTE}, stars AS ({WHOLE_VS_HALF_STARS})
SELECT 'rating' AS question, NULL::VARCHAR AS item, rating, count(*) AS answer
FROM rated GROUP BY rating
UNION ALL SELECT 'shape', 'rows', NULL, count(*) FROM rated
UNION ALL SELECT 'shape', 'columns', NULL, 6
UNION ALL SELECT 'rating_equals', '0', NULL, count(*) FROM rated WHERE rating = 0
UNION ALL SELECT 'rating_equals', '3', NULL, count(*) FROM rated WHERE rating = 3
UNION ALL SELECT 'distinct', 'movies', NULL, count(DISTINCT movie_id) FROM rated
UNION ALL SELECT 'distinct', 'users', NULL, count(DISTINCT user_id) FROM rated
UNION ALL SELECT 'genre_match', word, NULL, n FROM ({GENRE_MATCH_COUNTS})
UNION ALL SELECT 'genre', genre, NULL, n FROM ({GENRE_COUNTS})
UNION ALL SELECT 'most_rated', label, NULL, n FROM ({MOST_RATED_CANDIDATE}) WHERE is_top
UNION ALL SELECT 'stars', 'whole', NULL, n_whole FROM stars
UNION ALL SELECT 'stars', 'fractional', NULL, n_fractional FROM stars
UNION ALL SELECT 'stars', 'total', NULL, n_total FROM stars"""

CATEGORY_ERROR_BARS = f"""WITH {RATED_CTE}
SELECT genres, count(*) AS n, avg(rating) AS mean_rating, stddev_samp(rating) AS sd_rating,
       mean_rating - sd_rating AS bar_low, mean_rating + sd_rating AS bar_high,
       (row_number() OVER (ORDER BY mean_rating, genres NULLS LAST))::INT AS place
FROM rated GROUP BY genres HAVING n >= 1000"""

USER_GENRE_PROFILE = f"""WITH {RATED_CTE},
users AS (SELECT user_id, count(*) AS user_n, avg(rating) AS user_mean FROM rated GROUP BY user_id)
SELECT user_id, genre, count(*) AS n, avg(rating) AS mean_rating, user_mean, n / user_n AS share
FROM (SELECT *, {UNNEST_DISTINCT_GENRES} AS genre FROM rated) JOIN users USING (user_id)
GROUP BY user_id, genre, user_mean, user_n"""

GENRE_YEAR_TREND = f"""WITH {RATED_CTE},
years AS (SELECT rating_year, count(*) AS year_n FROM rated GROUP BY rating_year),
shares AS (
    SELECT genre, rating_year, count(*) AS n, avg(rating) AS mean_rating, n / year_n AS share
    FROM (SELECT *, {UNNEST_DISTINCT_GENRES} AS genre FROM rated) JOIN years USING (rating_year)
    GROUP BY genre, rating_year, year_n)
SELECT s.*, p.share AS previous_share
FROM shares s LEFT JOIN shares p ON p.genre = s.genre AND p.rating_year = s.rating_year - 1"""

CALENDAR_FEATURES = f"""
SELECT * EXCLUDE (rating_year) FROM (SELECT *, {UTC_TIME_EXPR} AS rated_time, {CALENDAR_COLUMNS} FROM ratings)"""

WEEKLY_MEAN_RATING = f"""WITH {RATED_CTE}
SELECT week, count(*) AS n, avg(rating) AS mean_rating FROM rated GROUP BY week"""

WEEK_CENTERED_RATINGS = f"""WITH {RATED_CTE}
SELECT user_id, movie_id, rating, rated_at, week,
       avg(rating) OVER (PARTITION BY week) AS week_mean, rating - week_mean AS gap
FROM rated"""

WEEKDAY_DEVIATION = f"""WITH {RATED_CTE}
SELECT day_of_week, count(*) AS n, avg(gap) AS mean_gap
FROM (SELECT *, rating - avg(rating) OVER (PARTITION BY week) AS gap FROM rated)
GROUP BY day_of_week"""

PRIOR_ROWS_WINDOW = (
    "ORDER BY rated_at RANGE BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING"
)
POINT_IN_TIME_FEATURES = f"""
SELECT user_id, movie_id, rating, rated_at, avg(rating) OVER everyone AS mu,
       count(*) OVER movie AS movie_n,
       coalesce((sum(rating) OVER movie - movie_n * mu) / (movie_n + 4), 0) AS movie_effect,
       count(*) OVER rater AS user_n, avg(rating) OVER rater AS user_mean,
       rated_at - max(rated_at) OVER rater AS user_idle_seconds
FROM ratings WHERE {IS_COMPLETE}
WINDOW everyone AS ({PRIOR_ROWS_WINDOW}), movie AS (PARTITION BY movie_id {PRIOR_ROWS_WINDOW}),
    rater AS (PARTITION BY user_id {PRIOR_ROWS_WINDOW})"""
