"""DuckDB reference SQL for the ``splits`` queries that have exact results."""

from starfit.queries.shared_sql import PROBE_CTE, RATED_CTE, SPLIT_CTE

NESTED_SPLIT = f"""WITH {SPLIT_CTE}
SELECT user_id, movie_id, rating, rated_at, title, genres, split FROM labelled"""

SPLIT_BALANCE = f"""WITH {SPLIT_CTE}
SELECT split, count(*) AS n, n / (SELECT count(*) FROM rated) AS share,
       count(DISTINCT user_id) AS n_users, count(DISTINCT movie_id) AS n_movies,
       avg(rating) AS mean_rating, stddev_samp(rating) AS sd_rating,
       count(*) FILTER (user_id NOT IN (SELECT user_id FROM train)
                        OR movie_id NOT IN (SELECT movie_id FROM train)) AS n_unseen,
       count(*) FILTER (EXISTS (
           FROM train t WHERE t.user_id = l.user_id AND t.movie_id = l.movie_id)) AS n_pair_in_train
FROM labelled l GROUP BY split"""

FLAGGED_PROBE_CTE = f"""{RATED_CTE}, {PROBE_CTE},
flagged AS (
    SELECT *, user_id IN (SELECT user_id FROM rated) AS user_seen,
           movie_id IN (SELECT movie_id FROM rated) AS movie_seen,
           EXISTS (FROM rated r
                   WHERE r.user_id = p.user_id AND r.movie_id = p.movie_id) AS pair_seen
    FROM probe p)"""

COLD_START_REPAIR = f"""WITH {FLAGGED_PROBE_CTE}
SELECT probe_id, user_id, movie_id, rating, rated_at,
       if(user_seen AND movie_seen, 'holdout', 'train') AS split
FROM flagged
UNION ALL SELECT NULL, user_id, movie_id, rating, rated_at, 'train' FROM rated"""

HOLDOUT_COVERAGE = f"""WITH {FLAGGED_PROBE_CTE}
SELECT user_seen, movie_seen, count(probe_id) AS n, count(DISTINCT user_id) AS n_users,
       count(DISTINCT movie_id) AS n_movies, count(*) FILTER (pair_seen) AS n_pair_seen
FROM (VALUES (true, true), (true, false), (false, true), (false, false))
    cases(user_seen, movie_seen)
LEFT JOIN flagged USING (user_seen, movie_seen)
GROUP BY user_seen, movie_seen"""

HOLDOUT_WITHOUT_LEAKS = """
FROM probe_ratings p ANTI JOIN ratings r
ON p.user_id IS NOT DISTINCT FROM r.user_id AND p.movie_id IS NOT DISTINCT FROM r.movie_id
AND p.rating IS NOT DISTINCT FROM r.rating AND p.rated_at IS NOT DISTINCT FROM r.rated_at"""
