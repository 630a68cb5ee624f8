"""DuckDB reference SQL for the ``scoring`` queries that have exact results."""

from starfit.queries.shared_sql import (
    CALENDAR_COLUMNS,
    UNNEST_DISTINCT_GENRES,
    FINAL,
    UNREGULARIZED_MODEL_CTE,
    REGULARIZED_MODEL_CTE,
    SPLIT_CTE,
    build_four_effect_ctes,
    clamp_prediction,
    predicted,
    rmse,
    score_with_four_effects,
    score_with_two_effects,
    build_two_effect_ctes,
)

MEAN_BASELINE = f"""WITH {REGULARIZED_MODEL_CTE}
SELECT (SELECT count(*) FROM rated) AS n_train, (SELECT avg(rating) FROM rated) AS mu,
       count(*) AS n_scored, {rmse("s.mu")} AS rmse
FROM {score_with_two_effects("shrunk", "probe")} s"""

PREDICT_RATINGS = f"""WITH {UNREGULARIZED_MODEL_CTE}
SELECT *, mu + movie_effect + user_effect + weekday_effect + category_effect AS raw_prediction,
       {clamp_prediction("raw_prediction")} AS prediction
FROM (SELECT probe_id, (SELECT avg(rating) FROM rated) AS mu, movie_effect, user_effect,
             weekday_effect, coalesce(c.effect, 0) AS category_effect
      FROM probe p LEFT JOIN plain_movie USING (movie_id) LEFT JOIN plain_user USING (user_id)
      LEFT JOIN plain_weekday USING (day_of_week)
      LEFT JOIN plain_category c ON c.genres IS NOT DISTINCT FROM p.genres)"""

# Score all probe rows using the effect CTEs of the model named "final".
FINAL_PREDICTIONS = f"""
SELECT probe_id,
       {clamp_prediction("mu + movie_effect + user_effect + weekday_effect + c.effect")} AS prediction
FROM (SELECT *, {CALENDAR_COLUMNS} FROM probe_ratings LEFT JOIN movies USING (movie_id)) p
LEFT JOIN final_movie USING (movie_id) LEFT JOIN final_user USING (user_id)
LEFT JOIN final_weekday USING (day_of_week)
LEFT JOIN final_category c ON c.genres IS NOT DISTINCT FROM p.genres"""

SCORE_WITH_SAVED_MODEL = f"WITH {FINAL} {FINAL_PREDICTIONS}"

CLAMP_GAIN = f"""WITH {UNREGULARIZED_MODEL_CTE},
predictions AS (
    SELECT rating, unnest(range(5)) AS n_effects,
           unnest([mu, mu + movie_effect, by_two, coalesce(by_three, by_two),
                   coalesce(by_three, by_two) + coalesce(c.effect, 0)]) AS p
    FROM {score_with_four_effects("plain", "probe")} s
    LEFT JOIN plain_category c ON c.genres IS NOT DISTINCT FROM s.genres)
SELECT n_effects::INT AS n_effects, min(p) AS min_prediction, max(p) AS max_prediction,
       count(*) FILTER (p < 1 - 1e-9 OR p > 5 + 1e-9) AS n_outside,
       {rmse("p")} AS raw_rmse, {rmse(clamp_prediction("p"))} AS clamped_rmse
FROM range(5) counts(n_effects) LEFT JOIN predictions USING (n_effects) GROUP BY ALL"""

CANDIDATE_GROUP_COLUMNS = """unnest(['none', 'weekday', 'week', 'year', 'category']) AS candidate,
    unnest(['', day_of_week::VARCHAR, week::VARCHAR, rating_year::VARCHAR, genres]) AS member"""

EXTRA_EFFECT_GAIN = f"""WITH {REGULARIZED_MODEL_CTE},
extras AS (
    SELECT candidate, member, sum(residual) / (count(*) + 4) AS effect
    FROM (SELECT residual, {CANDIDATE_GROUP_COLUMNS} FROM shrunk_residuals)
    GROUP BY candidate, member
    HAVING candidate <> 'none' AND (candidate <> 'category' OR count(*) >= 1000)),
scored AS (SELECT rating, by_two, {CANDIDATE_GROUP_COLUMNS} FROM {score_with_two_effects("shrunk", "probe")})
SELECT c.candidate, {rmse("by_two + coalesce(effect, 0)")} AS rmse
FROM (VALUES ('none'), ('weekday'), ('week'), ('year'), ('category')) c(candidate)
LEFT JOIN scored s USING (candidate)
LEFT JOIN extras e ON e.candidate = s.candidate AND e.member IS NOT DISTINCT FROM s.member
GROUP BY c.candidate"""

ERROR_BY_SUPPORT = f"""WITH {REGULARIZED_MODEL_CTE}, {build_two_effect_ctes("plain", "rated", "[0]")}
SELECT kind, (10 ** floor(log10(support)))::BIGINT AS band, count(*) AS n,
       {rmse("plain")} AS plain_rmse, {rmse("regularized")} AS regularized_rmse
FROM (SELECT s.rating, p.by_two AS plain, s.by_two AS regularized,
             unnest(['movie', 'user']) AS kind, unnest([s.movie_n, s.user_n]) AS support
      FROM {score_with_two_effects("shrunk", "probe")} s
      JOIN {score_with_two_effects("plain", "probe")} p USING (probe_id))
GROUP BY kind, band"""

ERROR_BY_GENRE = f"""WITH {REGULARIZED_MODEL_CTE}
SELECT genre, count(*) AS n, avg(miss) AS mean_error, avg(abs(miss)) AS mae,
       sqrt(avg(miss * miss)) AS rmse
FROM (SELECT rating - {clamp_prediction("by_two")} AS miss, {UNNEST_DISTINCT_GENRES} AS genre
      FROM {score_with_two_effects("shrunk", "probe")})
GROUP BY genre"""

LARGEST_ERRORS = f"""WITH {REGULARIZED_MODEL_CTE}
SELECT probe_id, (row_number() OVER (
           ORDER BY round(abs(rating - prediction), 9) DESC, probe_id))::INT AS place,
       user_id, movie_id, title, rating, prediction, movie_n, user_n
FROM (SELECT *, {clamp_prediction("by_two")} AS prediction FROM {score_with_two_effects("shrunk", "probe")})
QUALIFY place <= 100"""

PREDICTION_INTERVALS = f"""WITH {SPLIT_CTE}, {build_four_effect_ctes("trained", "train", "[4]", "avg")},
scored AS MATERIALIZED (
    SELECT *, (10 ** floor(log10(movie_n)))::BIGINT AS band, abs(rating - prediction) AS error
    FROM {predicted("trained", "labelled")}),
widths AS (
    SELECT band, list_sort(list(error))[(9 * (count(*) + 1) + 9) // 10] AS width
    FROM scored WHERE split = 'test' AND error IS NOT NULL GROUP BY ROLLUP (band))
SELECT user_id, movie_id, rating, rated_at, band, prediction,
       coalesce(own.width, pooled.width) AS half_width,
       prediction - half_width AS low, prediction + half_width AS high
FROM scored LEFT JOIN widths own USING (band), (SELECT width FROM widths WHERE band IS NULL) pooled
WHERE split = 'validation'"""

INTERVAL_COVERAGE = f"""
SELECT band, count(*) AS n, avg(half_width) AS mean_half_width,
       avg((rating BETWEEN low AND high)::INT) AS coverage
FROM ({PREDICTION_INTERVALS}) WHERE low IS NOT NULL GROUP BY ROLLUP (band) HAVING n > 0"""
