"""DuckDB reference query for the bias model. The factor models have no SQL reference."""

from tastemill.plans.common_sql import COMPLETE

_GLOBAL_MEAN = "(SELECT avg(rating) FROM complete)"
_BIAS = f"(sum(rating) - count(*) * {_GLOBAL_MEAN} - sum(bias)) / (count(*) + 10)"

_PASSES = ", ".join(
    f"""
titles_{n} AS (
    SELECT anime_id, count(*) AS num_ratings, {_BIAS} AS bias
    FROM complete JOIN users_{n - 1} USING (user_id) GROUP BY anime_id),
users_{n} AS (
    SELECT user_id, count(*) AS num_ratings, {_BIAS} AS bias
    FROM complete JOIN titles_{n} USING (anime_id) GROUP BY user_id)"""
    for n in range(1, 6)
)

RATING_BIAS_MODEL = f"""
WITH {COMPLETE},
users_0 AS (SELECT DISTINCT user_id, 0 AS bias FROM complete), {_PASSES}
SELECT side, id, num_ratings, {_GLOBAL_MEAN} + bias AS adjusted_rating
FROM (SELECT 'user' AS side, user_id AS id, num_ratings, bias FROM users_5
      UNION ALL SELECT 'title', anime_id, num_ratings, bias FROM titles_5)
"""
