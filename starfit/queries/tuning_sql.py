"""DuckDB reference SQL for the ``tuning`` queries. The ZIP archives cannot be read from SQL."""

from starfit.queries.profiles_sql import NEAREST_BUCKET_EXPR
from starfit.queries.scoring_sql import FINAL_PREDICTIONS
from starfit.queries.shared_sql import (
    PENALTY_GRID,
    UNREGULARIZED_MODEL_CTE,
    PROBE_CTE,
    RATED_CTE,
    SPLIT_CTE,
    build_four_effect_ctes,
    clamp_prediction,
    rmse,
    score_with_four_effects,
    score_with_two_effects,
    build_two_effect_ctes,
)

PENALTIES_SUBQUERY = f"(SELECT unnest({PENALTY_GRID}) AS penalty)"


def is_best(error_column: str, tiebreakers: str = "penalty") -> str:
    """Build a column that flags the lowest-error row, breaking ties by lowest ``tiebreakers``."""
    return f"row_number() OVER (ORDER BY round({error_column}, 12) NULLS LAST, {tiebreakers}) = 1 AS is_best"


def build_study_sweep_cte(train_table: str, holdout_table: str) -> str:
    """Build the ``sweep`` CTE, deriving category effects from the ``plain`` model's residuals."""
    category_effect = "if(c.n >= 1000, c.mean_residual / (c.n + s.penalty), 0)"
    return f"""{build_four_effect_ctes("swept", train_table, PENALTY_GRID, "avg")},
sweep AS (
    SELECT *, {is_best("rmse")} FROM {PENALTIES_SUBQUERY} LEFT JOIN (
        SELECT s.penalty, {rmse(f"by_three + {category_effect}")} AS rmse
        FROM {score_with_four_effects("swept", holdout_table)} s
        LEFT JOIN plain_category c ON c.genres IS NOT DISTINCT FROM s.genres
        GROUP BY s.penalty) USING (penalty))"""


def build_consistent_sweep_query(numerator: str) -> str:
    """Build a sweep that fits each effect on the earlier effects' residuals at the same penalty."""
    return f"""WITH {RATED_CTE}, {PROBE_CTE}, {build_four_effect_ctes("swept", "rated", PENALTY_GRID, numerator)}
SELECT penalty, {rmse("by_four")} AS rmse, {is_best("rmse")}
FROM {PENALTIES_SUBQUERY} LEFT JOIN {score_with_four_effects("swept", "probe")} USING (penalty) GROUP BY penalty"""


LAMBDA_SWEEP = f"WITH {UNREGULARIZED_MODEL_CTE}, {build_study_sweep_cte('rated', 'probe')} FROM sweep"

LAMBDA_SWEEP_SUMMED = build_consistent_sweep_query("sum")

LAMBDA_SWEEP_FINAL = build_consistent_sweep_query("avg")

REPENALIZED_USER_EFFECT_EXPR = (
    "user_effect * (user_n + penalty) / (user_n + user_penalty)"
)

PENALTY_PAIR_GRID = f"""WITH {RATED_CTE}, {PROBE_CTE}, {build_two_effect_ctes("swept", "rated", "range(11)")}
SELECT movie_penalty, user_penalty,
       {rmse(f"mu + movie_effect + {REPENALIZED_USER_EFFECT_EXPR}")} AS rmse,
       {is_best("rmse", "movie_penalty, user_penalty")}
FROM (SELECT (i // 11)::INT AS movie_penalty, (i % 11)::INT AS user_penalty
    FROM range(121) points(i))
LEFT JOIN {score_with_two_effects("swept", "probe")} ON penalty = movie_penalty
GROUP BY movie_penalty, user_penalty"""

FOLD_ERRORS = " UNION ALL ".join(
    f"""(WITH fitted AS (FROM rated WHERE rated_at % 5 <> {fold}),
    held AS (FROM rated WHERE rated_at % 5 = {fold}), {build_two_effect_ctes("swept", "fitted", PENALTY_GRID)}
    SELECT penalty, {rmse("by_two")} AS rmse
    FROM {score_with_two_effects("swept", "held")} GROUP BY penalty)"""
    for fold in range(5)
)

CROSS_VALIDATED_PENALTY = f"""WITH {RATED_CTE}
SELECT penalty, avg(rmse) AS mean_rmse, stddev_samp(rmse) AS sd_rmse, {is_best("mean_rmse")}
FROM {PENALTIES_SUBQUERY} LEFT JOIN ({FOLD_ERRORS}) USING (penalty) GROUP BY penalty"""

YEARLY_BACKTEST = f"""WITH {RATED_CTE},
past AS (
    SELECT y.rating_year, user_id, movie_id, rating
    FROM (SELECT DISTINCT rating_year FROM rated) y JOIN rated r ON r.rating_year < y.rating_year),
means AS (SELECT rating_year, count(*) AS n_train, avg(rating) AS mu FROM past GROUP BY ALL),
by_movie AS (
    SELECT rating_year, movie_id, sum(rating - mu) / (count(*) + 4) AS movie_effect
    FROM past JOIN means USING (rating_year) GROUP BY ALL),
by_user AS (
    SELECT rating_year, user_id, sum(rating - mu - movie_effect) / (count(*) + 4) AS user_effect
    FROM past JOIN means USING (rating_year) JOIN by_movie USING (rating_year, movie_id)
    GROUP BY ALL)
SELECT rating_year, n_train, count(*) AS n_scored,
       count(*) - count(movie_effect + user_effect) AS n_cold,
       {rmse("mu")} AS baseline_rmse,
       {rmse("mu + coalesce(movie_effect, 0) + coalesce(user_effect, 0)")} AS rmse
FROM rated JOIN means USING (rating_year)
LEFT JOIN by_movie USING (rating_year, movie_id) LEFT JOIN by_user USING (rating_year, user_id)
GROUP BY rating_year, n_train"""

# CTEs for the study. They require the train, test and validation tables.
STUDY = f"""{build_four_effect_ctes("plain", "train")}, {build_study_sweep_cte("train", "test")},
tuned AS (FROM sweep WHERE is_best),
working AS (FROM train UNION ALL FROM test),
{build_four_effect_ctes("final", "working", "[(SELECT penalty FROM tuned)]", "avg")},
on_test AS {score_with_four_effects("plain", "test")},
on_validation AS {score_with_four_effects("final", "validation")},
errors(step, method, rmse) AS (
    SELECT 1, 'mean only', {rmse("mu")} FROM on_test
    UNION ALL SELECT 2, 'plus movie effect', {rmse("mu + movie_effect")} FROM on_test
    UNION ALL SELECT 3, 'plus user effect', {rmse("by_two")} FROM on_test
    UNION ALL SELECT 4, 'plus weekday effect, limited to the star range',
        {rmse(clamp_prediction("by_three"))} FROM on_test
    UNION ALL SELECT 5, 'plus category effect, limited to the star range',
        {rmse(clamp_prediction("by_four"))} FROM on_test
    UNION ALL SELECT 6, 'regularized, at the best penalty on test', rmse FROM tuned
    UNION ALL SELECT 7, 'regularized, refitted, on validation', {rmse("by_four")} FROM on_validation
    UNION ALL SELECT 8, 'regularized, refitted, on validation, limited to the star range',
        {rmse(clamp_prediction("by_four"))} FROM on_validation),
results AS (
    SELECT step, method, if(step > 5, (SELECT penalty FROM tuned), NULL) AS penalty, rmse
    FROM errors)"""

MODEL_COMPARISON = f"WITH {SPLIT_CTE}, {STUDY} FROM results"

REFIT_AND_VALIDATE = f"""WITH {SPLIT_CTE}, {STUDY}
SELECT user_id, movie_id, rating, rated_at, penalty, by_four AS raw_prediction,
       {clamp_prediction("by_four")} AS prediction
FROM on_validation"""

STUDY_TO_PREDICTIONS = f"""WITH {SPLIT_CTE}, {STUDY}
SELECT probe_id, (SELECT penalty FROM tuned) AS penalty,
       (SELECT rmse FROM results WHERE step = 8) AS validation_rmse, prediction
FROM ({FINAL_PREDICTIONS})"""

# Report metrics. They require the train, test and validation tables.
REPORT_METRICS_CTE = f"""{STUDY},
bars AS (
    SELECT genres, avg(rating) AS mean_rating, stddev_samp(rating) AS sd_rating
    FROM train GROUP BY genres HAVING count(*) >= 1000),
popularity AS (SELECT count(*) AS n, 5000 AS width FROM train GROUP BY movie_id)
SELECT 'week_mean' AS figure, week::VARCHAR AS label, avg(rating) AS amount FROM train GROUP BY week
UNION ALL SELECT 'weekday_gap', day_of_week::VARCHAR, avg(gap)
    FROM (SELECT *, rating - avg(rating) OVER (PARTITION BY week) AS gap FROM train)
    GROUP BY day_of_week
UNION ALL SELECT 'category_mean', genres, mean_rating FROM bars
UNION ALL SELECT 'category_sd', genres, sd_rating FROM bars
UNION ALL SELECT 'popularity', ({NEAREST_BUCKET_EXPR})::VARCHAR, count(*) FROM popularity GROUP BY ALL
UNION ALL SELECT 'popularity_range', unnest(['min', 'max']), unnest([min(n), max(n)])
    FROM popularity
UNION ALL SELECT 'max_abs_effect', 'weekday', max(abs(weekday_effect)) FROM plain_weekday
UNION ALL SELECT 'max_abs_effect', 'category', max(abs(effect)) FROM plain_category WHERE n >= 1000
UNION ALL SELECT 'rmse', step::VARCHAR, rmse FROM results
UNION ALL SELECT 'sweep', printf('%.2f', penalty), rmse FROM sweep
UNION ALL SELECT 'test_range', unnest(['min', 'max']), unnest([min(by_four), max(by_four)])
    FROM on_test
UNION ALL SELECT 'validation_range', unnest(['min', 'max']), unnest([min(by_four), max(by_four)])
    FROM on_validation"""

REPORT_TABLES = f"WITH {SPLIT_CTE}, {REPORT_METRICS_CTE}"
