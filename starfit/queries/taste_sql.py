"""DuckDB reference SQL for the ``taste`` queries that have exact results."""

from starfit.queries.shared_sql import (
    UNNEST_DISTINCT_GENRES,
    RATED_CTE,
    REGULARIZED_MODEL_CTE,
    clamp_prediction,
    score_with_two_effects,
    build_two_effect_ctes,
)

BEST_AND_WORST_MOVIES = f"""WITH {RATED_CTE}, {build_two_effect_ctes("listed", "rated", "[0, 4]")}
SELECT penalty::INT AS penalty, side, (row_number() OVER (
           PARTITION BY penalty, side
           ORDER BY sign * round(movie_effect, 9), movie_id))::INT AS place,
       movie_id, title, movie_n AS n, movie_effect AS effect
FROM (SELECT *, unnest(['best', 'worst']) AS side, unnest([-1, 1]) AS sign FROM listed_movie)
LEFT JOIN movies USING (movie_id)
QUALIFY place <= 10"""

TOP_MOVIES_PER_GENRE = f"""WITH {REGULARIZED_MODEL_CTE}
SELECT genre, (row_number() OVER (
           PARTITION BY genre ORDER BY round(score, 9) DESC, movie_id))::INT AS place,
       movie_id, title, movie_n AS n, score
FROM (SELECT *, mu + movie_effect AS score, {UNNEST_DISTINCT_GENRES} AS genre
      FROM shrunk_movie JOIN movies USING (movie_id))
QUALIFY place <= 10"""

RECOMMEND_UNSEEN_MOVIES = f"""WITH {REGULARIZED_MODEL_CTE},
chart AS (
    SELECT *, row_number() OVER (ORDER BY round(movie_effect, 9) DESC, movie_id) AS standing
    FROM shrunk_movie SEMI JOIN movies USING (movie_id))
SELECT user_id, (row_number() OVER (PARTITION BY user_id ORDER BY standing))::INT AS place,
       movie_id, {clamp_prediction("mu + movie_effect + user_effect")} AS prediction
FROM (SELECT *, unnest(range(1, user_n + 11)) AS standing FROM shrunk_user)
JOIN chart USING (standing) ANTI JOIN rated USING (user_id, movie_id)
QUALIFY place <= 10"""

RECOMMENDATION_QUALITY = f"""WITH {REGULARIZED_MODEL_CTE},
methods(method) AS (VALUES ('regularized'), ('popular')),
chart AS (
    SELECT method, movie_id, row_number() OVER (
        PARTITION BY method
        ORDER BY if(method = 'popular', movie_n, round(movie_effect, 9)) DESC, movie_id) AS standing
    FROM (SELECT *, unnest(['regularized', 'popular']) AS method FROM shrunk_movie)
    SEMI JOIN movies USING (movie_id)),
lists AS (
    SELECT method, user_id, movie_id,
           row_number() OVER (PARTITION BY method, user_id ORDER BY standing) AS place
    FROM (SELECT user_id, unnest(range(1, user_n + 11)) AS standing FROM shrunk_user)
    JOIN chart USING (standing) ANTI JOIN rated USING (user_id, movie_id)
    QUALIFY place <= 10),
liked AS (
    SELECT DISTINCT method, user_id, movie_id
    FROM probe JOIN chart USING (movie_id) SEMI JOIN shrunk_user USING (user_id)
    ANTI JOIN rated USING (user_id, movie_id) WHERE rating >= 4),
judged AS (
    SELECT method, count(*) AS n_liked, count(place) AS hits,
           coalesce(sum(1 / log2(place + 1)), 0) AS gain
    FROM liked LEFT JOIN lists USING (method, user_id, movie_id) GROUP BY method, user_id)
SELECT method, count(hits) AS n_users, avg(hits / 10) AS precision_at_10,
       avg(hits / n_liked) AS recall_at_10,
       avg(gain / list_sum([1 / log2(p + 2) FOR p IN range(least(n_liked, 10))])) AS ndcg_at_10,
       (SELECT count(DISTINCT movie_id) FROM lists WHERE method = methods.method) AS n_movies
FROM methods LEFT JOIN judged USING (method) GROUP BY methods.method"""

MOVIE_COSINES_CTE = f"""{REGULARIZED_MODEL_CTE},
entries AS (SELECT user_id, movie_id, avg(residual) AS entry FROM shrunk_residuals GROUP BY ALL),
compared AS (
    SELECT movie_id, sqrt(sum(entry * entry)) AS norm FROM entries
    GROUP BY movie_id HAVING count(*) >= 50 AND norm > 1e-9),
scaled AS (
    SELECT user_id, movie_id, entry / norm AS entry FROM entries JOIN compared USING (movie_id)),
cosines AS (
    SELECT a.movie_id, b.movie_id AS other_movie_id, count(*) AS n_common,
           sum(a.entry * b.entry) AS similarity
    FROM scaled a JOIN scaled b USING (user_id) WHERE a.movie_id <> b.movie_id GROUP BY ALL)"""

SIMILAR_MOVIES = f"""WITH {MOVIE_COSINES_CTE}
SELECT movie_id, (row_number() OVER (
           PARTITION BY movie_id ORDER BY round(similarity, 9) DESC, other_movie_id))::INT AS place,
       other_movie_id, n_common, similarity
FROM cosines WHERE round(similarity, 9) > 0
QUALIFY place <= 10"""

NEIGHBOUR_PREDICTIONS = f"""WITH {MOVIE_COSINES_CTE},
candidates AS MATERIALIZED (
    SELECT probe_id, p.movie_id, e.movie_id AS other_movie_id, entry
    FROM probe p JOIN entries e USING (user_id)),
neighbours AS (
    SELECT probe_id, similarity, entry FROM candidates JOIN cosines USING (movie_id, other_movie_id)
    WHERE round(similarity, 9) > 0
    QUALIFY row_number() OVER (
        PARTITION BY probe_id ORDER BY round(similarity, 9) DESC, other_movie_id) <= 20),
corrections AS (
    SELECT probe_id, count(*) AS n, sum(similarity * entry) / (sum(similarity) + 0.1) AS correction
    FROM neighbours GROUP BY probe_id)
SELECT probe_id, rating, coalesce(n, 0)::INT AS n_neighbours, {clamp_prediction("by_two")} AS baseline,
       {clamp_prediction("by_two + coalesce(correction, 0)")} AS prediction
FROM {score_with_two_effects("shrunk", "probe")} LEFT JOIN corrections USING (probe_id)"""
