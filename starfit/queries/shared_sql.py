"""Common table expressions (CTEs) shared by the DuckDB reference queries.

They implement the definitions directly, without any of the library's optimizations.
"""

IS_COMPLETE = """user_id IS NOT NULL AND movie_id IS NOT NULL
    AND rating IS NOT NULL AND rated_at IS NOT NULL"""
UTC_TIME_EXPR = "make_timestamp(rated_at * 1000000)"
CALENDAR_COLUMNS = f"""year({UTC_TIME_EXPR})::INT AS rating_year,
    ((dayofyear({UTC_TIME_EXPR}) - 1) // 7 + 1)::INT AS week,
    dayofweek({UTC_TIME_EXPR})::INT AS day_of_week"""
UNNEST_DISTINCT_GENRES = (
    "unnest([g FOR g IN list_distinct(string_split(genres, '|')) IF g <> ''])"
)
UNNEST_RAW_GENRES = "unnest(coalesce(string_split(genres, '|'), [NULL]))"
PENALTY_GRID = "[quarter / 4 FOR quarter IN range(41)]"

RATED_CTE = f"""rated AS (
    SELECT *, {CALENDAR_COLUMNS} FROM ratings LEFT JOIN movies USING (movie_id) WHERE {IS_COMPLETE})"""
PROBE_CTE = f"""probe AS (
    SELECT *, {CALENDAR_COLUMNS}
    FROM probe_ratings LEFT JOIN movies USING (movie_id) WHERE {IS_COMPLETE})"""

VALIDATED_LINES_CTE = r"""judged_lines AS (
    SELECT *, string_split(raw_line, '::') AS f, CASE
        WHEN raw_line IS NULL OR trim(raw_line, ' ') = '' THEN 'blank'
        WHEN len(f) <> 4 THEN 'field_count'
        WHEN NOT regexp_full_match(f[1], ' *[0-9]{1,18} *') THEN 'user_id'
        WHEN NOT regexp_full_match(f[2], ' *[0-9]{1,18} *') THEN 'movie_id'
        WHEN NOT regexp_full_match(f[3], ' *[0-9]{1,2}(\.[0-9]+)? *') THEN 'rating'
        WHEN NOT regexp_full_match(f[4], ' *[0-9]{1,10} *') THEN 'rated_at' END AS reason
    FROM rating_lines)"""
DELIVERED_RATINGS_CTE = f"""{VALIDATED_LINES_CTE},
delivered AS (
    SELECT line_id, f[1]::BIGINT AS user_id, f[2]::BIGINT AS movie_id, f[3]::DOUBLE AS rating,
           f[4]::BIGINT AS rated_at
    FROM judged_lines WHERE reason IS NULL)"""


def clamp_prediction(prediction: str) -> str:
    """Build a SQL expression that clamps a prediction to the 1-5 rating range."""
    return f"CASE WHEN {prediction} > 5 THEN 5 WHEN {prediction} < 1 THEN 1 ELSE {prediction} END"


def rmse(prediction: str) -> str:
    """Build a root mean squared error aggregate, which is null if any prediction is null."""
    return f"if(count({prediction}) = count(*), sqrt(avg((rating - ({prediction})) ** 2)), NULL)"


def build_two_effect_ctes(model: str, train_table: str, penalties: str = "[4]") -> str:
    """Build the ``<model>_movie`` and ``<model>_user`` effect CTEs, fitted for each penalty."""
    return f"""{model}_rows AS (
    SELECT * EXCLUDE (title), unnest({penalties})::DOUBLE AS penalty,
           (SELECT avg(rating) FROM {train_table}) AS mu
    FROM {train_table}),
{model}_movie AS (
    SELECT penalty, mu, movie_id, count(*) AS movie_n,
           sum(rating - mu) / (count(*) + penalty) AS movie_effect
    FROM {model}_rows GROUP BY penalty, mu, movie_id),
{model}_user AS (
    SELECT penalty, user_id, count(*) AS user_n,
           sum(rating - mu - movie_effect) / (count(*) + penalty) AS user_effect
    FROM {model}_rows JOIN {model}_movie USING (penalty, mu, movie_id) GROUP BY penalty, user_id),
{model}_residuals AS (
    SELECT *, rating - mu - movie_effect - user_effect AS residual
    FROM {model}_rows JOIN {model}_movie USING (penalty, mu, movie_id)
    JOIN {model}_user USING (penalty, user_id))"""


def build_four_effect_ctes(
    model: str, train_table: str, penalties: str = "[0]", numerator: str = "sum"
) -> str:
    """Extend ``build_two_effect_ctes`` with ``<model>_weekday`` and ``<model>_category``."""
    return f"""{build_two_effect_ctes(model, train_table, penalties)},
{model}_weekday AS (
    SELECT penalty, day_of_week, count(*) AS weekday_n,
           {numerator}(residual) / (count(*) + penalty) AS weekday_effect
    FROM {model}_residuals GROUP BY penalty, day_of_week),
{model}_category AS (
    SELECT penalty, genres, count(*) AS n, avg(residual - weekday_effect) AS mean_residual,
           if(n < 1000, 0, {numerator}(residual - weekday_effect) / (n + penalty)) AS effect
    FROM {model}_residuals JOIN {model}_weekday USING (penalty, day_of_week)
    GROUP BY penalty, genres)"""


def score_with_two_effects(model: str, table: str, join_type: str = "JOIN") -> str:
    """Build a subquery that adds the movie and user effects and the ``by_two`` prediction."""
    return f"""(
    SELECT *, mu + movie_effect + user_effect AS by_two
    FROM {table} {join_type} {model}_movie USING (movie_id)
        {join_type} {model}_user USING (penalty, user_id))"""


def score_with_four_effects(model: str, table: str) -> str:
    """Extend ``score_with_two_effects`` with the ``by_three`` and ``by_four`` predictions."""
    return f"""(
    SELECT s.*, by_two + weekday_effect AS by_three, by_three + coalesce(c.effect, 0) AS by_four
    FROM {score_with_two_effects(model, table)} s
    LEFT JOIN {model}_weekday USING (penalty, day_of_week)
    LEFT JOIN {model}_category c
        ON c.penalty = s.penalty AND c.genres IS NOT DISTINCT FROM s.genres)"""


def predicted(model: str, table: str) -> str:
    """Build a subquery that adds ``movie_n`` and a clamped ``prediction`` to every row.

    The prediction is null if any of the row's effects was not fitted.
    """
    return f"""(
    SELECT s.*, movie_n,
           {clamp_prediction("(mu + movie_effect + user_effect + weekday_effect + c.effect)")} AS prediction
    FROM {table} s LEFT JOIN {model}_movie USING (movie_id) LEFT JOIN {model}_user USING (user_id)
    LEFT JOIN {model}_weekday USING (day_of_week)
    LEFT JOIN {model}_category c ON c.genres IS NOT DISTINCT FROM s.genres)"""


def build_holdout_ctes(
    name: str, source_table: str, denominator: int, salt: str
) -> str:
    """Build CTEs that split a table into a stratified holdout ``<name>`` and ``<name>_rest``."""
    return f"""{name}_breaks AS (
    SELECT [q FOR q IN list_distinct(quartiles) IF q > lowest] AS breaks
    FROM (SELECT quantile_cont(rating, [0.25, 0.5, 0.75]) AS quartiles, min(rating) AS lowest
          FROM {source_table})),
{name}_draw AS MATERIALIZED (
    SELECT * EXCLUDE (breaks, stratum), row_number() OVER (
        PARTITION BY stratum
        ORDER BY md5(concat_ws(':', '{salt}', user_id, movie_id, rated_at)), rating
    ) <= ceil(count(*) OVER (PARTITION BY stratum) / {denominator}) AS drawn
    FROM (SELECT *, len([b FOR b IN breaks IF b < rating]) AS stratum
          FROM (SELECT *, (SELECT breaks FROM {name}_breaks) AS breaks FROM {source_table}))),
{name}_judged AS (
    SELECT * EXCLUDE (drawn),
           drawn AND user_id IN (SELECT user_id FROM {name}_draw WHERE NOT drawn)
           AND movie_id IN (SELECT movie_id FROM {name}_draw WHERE NOT drawn) AS held
    FROM {name}_draw),
{name} AS (SELECT * EXCLUDE (held) FROM {name}_judged WHERE held),
{name}_rest AS (SELECT * EXCLUDE (held) FROM {name}_judged WHERE NOT held)"""


SPLIT_CTE = f"""{RATED_CTE},
{build_holdout_ctes("validation", "rated", 10, "1:outer")},
{build_holdout_ctes("test", "validation_rest", 5, "1:inner")},
train AS (FROM test_rest),
labelled AS (
    SELECT *, 'train' AS split FROM train UNION ALL SELECT *, 'test' FROM test
    UNION ALL SELECT *, 'validation' FROM validation)"""

REGULARIZED_MODEL_CTE = (
    f"{RATED_CTE}, {PROBE_CTE}, {build_two_effect_ctes('shrunk', 'rated')}"
)
UNREGULARIZED_MODEL_CTE = (
    f"{RATED_CTE}, {PROBE_CTE}, {build_four_effect_ctes('plain', 'rated')}"
)
FINAL = f"{RATED_CTE}, {PROBE_CTE}, {build_four_effect_ctes('final', 'rated', '[4]', 'avg')}"
