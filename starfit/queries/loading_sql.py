"""DuckDB SQL equivalents of the queries in ``loading``.

Archive queries are omitted because SQL cannot read the archives.
"""

from starfit.queries.shared_sql import (
    CALENDAR_COLUMNS,
    DELIVERED_RATINGS_CTE,
    UNNEST_RAW_GENRES,
    VALIDATED_LINES_CTE,
    PROBE_CTE,
    RATED_CTE,
    build_four_effect_ctes,
    predicted,
)

SCAN_RATINGS = f"WITH {DELIVERED_RATINGS_CTE} FROM delivered"

REJECTED_RATING_LINES = f"""WITH {VALIDATED_LINES_CTE}
SELECT line_id, file_name, raw_line, reason FROM judged_lines WHERE reason IS NOT NULL"""

SCAN_MOVIES = """
SELECT line_id, f[1]::BIGINT AS movie_id, coalesce(f[2], '') AS title,
       coalesce(array_to_string(f[3:], '::'), '') AS genres
FROM (SELECT line_id, string_split(raw_line, '::') AS f FROM movie_lines)
WHERE regexp_full_match(f[1], ' *[0-9]{1,18} *')"""

CONVERT_DELIMITER = (
    "SELECT line_id, replace(raw_line, '::', chr(9)) AS tab_line FROM rating_lines"
)

ENRICH_RATINGS = (
    "SELECT r.*, title, genres FROM ratings r LEFT JOIN movies USING (movie_id)"
)

SNAPSHOT_ROUNDTRIP = """
SELECT user_id, movie_id, rating, rated_at, title, genres, split
FROM (SELECT *, 'working' AS split FROM ratings
      UNION ALL SELECT * EXCLUDE (probe_id), 'validation' FROM probe_ratings)
LEFT JOIN movies USING (movie_id)"""

MERGE_RATING_LINES = f"""WITH {RATED_CTE}, {DELIVERED_RATINGS_CTE}
SELECT user_id, movie_id, rating, rated_at, CASE
    WHEN is_stored THEN 'kept'
    WHEN bool_or(is_stored) OVER (PARTITION BY user_id, movie_id) THEN 'updated'
    ELSE 'inserted' END AS outcome
FROM (SELECT *, true AS is_stored FROM rated
    UNION ALL BY NAME SELECT *, false AS is_stored FROM delivered)
QUALIFY row_number() OVER (
    PARTITION BY user_id, movie_id ORDER BY rated_at DESC, rating DESC, is_stored DESC) = 1"""

MERGE_MOVIE_LINES = f"""WITH delivered AS (
    FROM ({SCAN_MOVIES}) QUALIFY line_id = max(line_id) OVER (PARTITION BY movie_id))
SELECT movie_id, coalesce(d.title, m.title) AS title, coalesce(d.genres, m.genres) AS genres, CASE
    WHEN m.movie_id IS NULL THEN 'inserted'
    WHEN d.movie_id IS NULL OR (d.title = m.title AND d.genres = m.genres) THEN 'kept'
    ELSE 'updated' END AS outcome
FROM movies m FULL JOIN delivered d USING (movie_id)"""

DELIVERIES_TO_GENRE_REPORT = f"""WITH {RATED_CTE},
states AS (
    SELECT rating, genres, false AS is_after FROM rated
    QUALIFY row_number() OVER (
        PARTITION BY user_id, movie_id ORDER BY rated_at DESC, rating DESC) = 1
    UNION ALL SELECT rating, genres, true
    FROM ({MERGE_RATING_LINES}) LEFT JOIN ({MERGE_MOVIE_LINES}) USING (movie_id))
SELECT genre, count(*) FILTER (NOT is_after) AS n_before,
       avg(rating) FILTER (NOT is_after) AS mean_before,
       count(*) FILTER (is_after) AS n_after, avg(rating) FILTER (is_after) AS mean_after
FROM (SELECT *, {UNNEST_RAW_GENRES} AS genre FROM states) GROUP BY genre"""

DELIVERIES_TO_SERVING_MODEL = f"""WITH {RATED_CTE}, {PROBE_CTE},
catalogue AS (SELECT * EXCLUDE (outcome) FROM ({MERGE_MOVIE_LINES})),
merged AS (SELECT *, {CALENDAR_COLUMNS} FROM ({MERGE_RATING_LINES}) LEFT JOIN catalogue USING (movie_id)),
{build_four_effect_ctes("earlier", "rated", "[4]", "avg")},
{build_four_effect_ctes("later", "merged", "[4]", "avg")},
unseen AS (
    FROM probe ANTI JOIN rated USING (user_id, movie_id)
    ANTI JOIN merged USING (user_id, movie_id)),
relisted AS (
    FROM (SELECT * EXCLUDE (title, genres) FROM unseen) LEFT JOIN catalogue USING (movie_id)),
scored AS (
    SELECT *, count(prediction) OVER (PARTITION BY probe_id) = 2 AS is_common
    FROM (SELECT 'old' AS model, probe_id, rating, prediction FROM {predicted("earlier", "unseen")}
        UNION ALL
        SELECT 'new', probe_id, rating, prediction FROM {predicted("later", "relisted")})),
compared AS (
    SELECT model, n_fitted, count(prediction) AS n_scored, count(*) FILTER (is_common) AS n_common,
           sqrt(avg((rating - prediction) ** 2) FILTER (is_common)) AS rmse
    FROM (SELECT 'old' AS model, count(*) AS n_fitted FROM rated
        UNION ALL SELECT 'new', count(*) FROM merged)
    LEFT JOIN scored USING (model) GROUP BY model, n_fitted)
SELECT *, model = if(n_common = 0, 'old', first(model) OVER (ORDER BY round(rmse, 9), model))
    AS is_serving
FROM compared"""

ALL_RATINGS_CTE = f"""{RATED_CTE}, {DELIVERED_RATINGS_CTE},
all_ratings AS (
    SELECT user_id, movie_id, rating, true AS is_stored FROM rated
    UNION ALL SELECT user_id, movie_id, rating, false FROM delivered)"""

DELIVERIES_TO_COUNTS = f"""WITH {ALL_RATINGS_CTE}
SELECT movie_id, count(*) FILTER (is_stored) AS n_before,
       count(DISTINCT user_id) FILTER (is_stored) AS users_before,
       count(DISTINCT movie_id) FILTER (is_stored) AS movies_before,
       count(*) AS n_after, count(DISTINCT user_id) AS users_after,
       count(DISTINCT movie_id) AS movies_after, avg(rating) AS mean_after
FROM all_ratings GROUP BY ROLLUP (movie_id)"""

GENRE_AUDIENCES = f"""WITH {ALL_RATINGS_CTE}
SELECT genre, count(DISTINCT user_id) AS n_users
FROM all_ratings JOIN (SELECT movie_id, {UNNEST_RAW_GENRES} AS genre FROM movies) USING (movie_id)
GROUP BY genre"""
