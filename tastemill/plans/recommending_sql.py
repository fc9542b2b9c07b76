"""Brute-force DuckDB reference queries for the two recommenders that use no factor model."""

from tastemill.plans.common_sql import DAMPED, MERGED
from tastemill.plans.similarity_sql import NEIGHBOURS

FALLBACK_RECOMMENDATIONS = f"""
WITH {DAMPED}, {MERGED},
pool AS (SELECT * FROM damped ORDER BY round(damped_rating, 9) DESC, anime_id LIMIT 50),
offers AS (
    SELECT DISTINCT user_id, unnest((SELECT list(anime_id) FROM pool)) AS anime_id
    FROM target_users WHERE user_id IS NOT NULL)
SELECT user_id, type, CAST(row_number() OVER (
           PARTITION BY user_id, type
           ORDER BY round(damped_rating, 9) DESC, anime_id) AS INT) AS rank,
       anime_id, name, english_name,
       CAST(round(CAST(damped_rating AS DECIMAL(30, 12)), 2) AS DOUBLE) AS rating
FROM offers ANTI JOIN merged USING (user_id, anime_id)
JOIN pool USING (anime_id) JOIN anime_catalog USING (anime_id)
WHERE type IN ('TV', 'Movie') QUALIFY rank <= 5
"""

NEIGHBOUR_RECOMMENDATIONS = f"""
WITH {NEIGHBOURS}, {MERGED},
liked AS (
    SELECT DISTINCT user_id, anime_id FROM merged JOIN target_users USING (user_id)
    WHERE rating >= 8),
offers AS (
    SELECT user_id, similar_id AS anime_id, sum(similarity) AS score, count(*) AS num_sources
    FROM liked JOIN neighbours USING (anime_id) GROUP BY user_id, similar_id)
SELECT user_id, type, CAST(row_number() OVER (
           PARTITION BY user_id, type ORDER BY round(score, 9) DESC, anime_id) AS INT) AS rank,
       anime_id, score, num_sources
FROM offers ANTI JOIN merged USING (user_id, anime_id) JOIN anime_catalog USING (anime_id)
WHERE type IN ('TV', 'Movie') QUALIFY rank <= 5
"""
