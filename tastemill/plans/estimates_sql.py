"""DuckDB reference queries for the exact values that the approximate jobs estimate."""

from tastemill.plans.common_sql import COMPLETE, TAGS

EXACT_TAG_AUDIENCES = f"""
WITH {COMPLETE}, {TAGS}
SELECT kind, tag, count(*) AS num_ratings, count(DISTINCT user_id) AS num_users
FROM complete JOIN (SELECT DISTINCT anime_id, kind, tag FROM tags) USING (anime_id) GROUP BY ALL
"""

EXACT_SUPPORT = f"""
WITH {COMPLETE}
SELECT 'user' AS side, count(*) AS num_ratings FROM complete GROUP BY user_id
UNION ALL SELECT 'title', count(*) FROM complete GROUP BY anime_id
"""

EXACT_TITLE_MEANS = """
SELECT anime_id, count(*) AS num_ratings, avg(rating) AS avg_rating, stddev_pop(rating) AS sd_rating
FROM ratings WHERE anime_id IS NOT NULL AND rating IS NOT NULL GROUP BY anime_id
"""
