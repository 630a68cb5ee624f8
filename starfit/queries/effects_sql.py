"""DuckDB SQL equivalents of the queries in ``effects``."""

from starfit.queries.shared_sql import (
    FINAL,
    UNREGULARIZED_MODEL_CTE,
    RATED_CTE,
    REGULARIZED_MODEL_CTE,
    build_two_effect_ctes,
)

MOVIE_EFFECT = f"""WITH {UNREGULARIZED_MODEL_CTE}
SELECT movie_id, movie_n AS n, movie_effect AS effect FROM plain_movie"""

USER_EFFECT = f"WITH {UNREGULARIZED_MODEL_CTE} SELECT user_id, user_n AS n, user_effect AS effect FROM plain_user"

WEEKDAY_EFFECT = f"""WITH {UNREGULARIZED_MODEL_CTE}
SELECT day_of_week, weekday_n AS n, weekday_effect AS effect FROM plain_weekday"""

CATEGORY_EFFECT = f"WITH {UNREGULARIZED_MODEL_CTE} SELECT genres, n, effect FROM plain_category WHERE n >= 1000"

REGULARIZED_MOVIE_EFFECT = f"""WITH {REGULARIZED_MODEL_CTE}
SELECT movie_id, movie_n AS n, movie_effect AS effect FROM shrunk_movie"""

REGULARIZED_USER_EFFECT = f"""WITH {REGULARIZED_MODEL_CTE}
SELECT user_id, user_n AS n, user_effect AS effect FROM shrunk_user"""

REGULARIZED_WEEKDAY_EFFECT = f"""WITH {REGULARIZED_MODEL_CTE}
SELECT day_of_week, count(*) AS n, avg(residual) / (n + 4) AS effect,
       sum(residual) / (n + 4) AS summed_effect
FROM shrunk_residuals GROUP BY day_of_week"""

REGULARIZED_CATEGORY_EFFECT = f"""WITH {FINAL}
SELECT genres, n, mean_residual, effect FROM final_category"""

EFFECT_SIZES = f"""WITH {UNREGULARIZED_MODEL_CTE},
effects AS (
    SELECT 'movie' AS kind, movie_effect AS effect FROM plain_movie
    UNION ALL SELECT 'user', user_effect FROM plain_user
    UNION ALL SELECT 'weekday', weekday_effect FROM plain_weekday
    UNION ALL SELECT 'category', effect FROM plain_category WHERE n >= 1000)
SELECT kind, count(effect) AS n_groups, min(effect) AS min_effect, max(effect) AS max_effect,
       max(abs(effect)) AS max_abs_effect
FROM (VALUES ('movie'), ('user'), ('weekday'), ('category')) kinds(kind)
LEFT JOIN effects USING (kind) GROUP BY kind"""

BACKFIT_PASS_CTES = ",".join(
    f"""
movie_{i} AS MATERIALIZED (
    SELECT movie_id, count(*) AS n, sum(gap - u.effect) / (count(*) + 4) AS effect
    FROM gaps JOIN user_{i - 1} u USING (user_id) GROUP BY movie_id),
user_{i} AS MATERIALIZED (
    SELECT user_id, count(*) AS n, sum(gap - m.effect) / (count(*) + 4) AS effect
    FROM gaps JOIN movie_{i} m USING (movie_id) GROUP BY user_id)"""
    for i in range(1, 11)
)

BACKFIT_EFFECTS = f"""WITH {RATED_CTE},
gaps AS (SELECT user_id, movie_id, rating - (SELECT avg(rating) FROM rated) AS gap FROM rated),
user_0 AS (SELECT DISTINCT user_id, 0 AS effect FROM gaps), {BACKFIT_PASS_CTES}
SELECT 'movie' AS kind, movie_id AS entity_id, f.n, f.effect AS first_effect, l.effect
FROM movie_1 f JOIN movie_10 l USING (movie_id)
UNION ALL SELECT 'user', user_id, f.n, f.effect, l.effect
    FROM user_1 f JOIN user_10 l USING (user_id)"""

REFRESH_EFFECTS = f"""WITH {REGULARIZED_MODEL_CTE},
pooled AS (FROM rated UNION ALL BY NAME FROM probe), {build_two_effect_ctes("fresh", "pooled")}
SELECT 'movie' AS kind, movie_id AS entity_id, f.movie_n AS n, s.movie_effect AS old_effect,
       f.movie_effect AS effect
FROM fresh_movie f LEFT JOIN shrunk_movie s USING (movie_id)
UNION ALL SELECT 'user', user_id, f.user_n, s.user_effect, f.user_effect
FROM fresh_user f LEFT JOIN shrunk_user s USING (user_id)"""

FOLD_IN_NEW_USERS = f"""WITH {REGULARIZED_MODEL_CTE}
SELECT user_id, count(*) AS n, count(*) - count(movie_effect) AS n_new_movie,
       sum(rating - (SELECT avg(rating) FROM rated) - coalesce(movie_effect, 0)) / (n + 4) AS effect
FROM probe LEFT JOIN shrunk_movie USING (movie_id)
WHERE user_id NOT IN (SELECT user_id FROM rated) GROUP BY user_id"""
