"""DuckDB reference queries for the user profiling jobs."""

from tastemill.plans.common_sql import COMPLETE, MERGED, STATS, TAGS

SEEN_TITLES = f"""
WITH {MERGED}
SELECT DISTINCT user_id, anime_id FROM merged JOIN target_users USING (user_id)
WHERE anime_id IS NOT NULL
"""

USER_RATING_STATS = f"""
WITH {COMPLETE}
SELECT user_id, count(*) AS num_ratings, count(DISTINCT anime_id) AS num_titles,
       avg(rating) AS avg_rating, stddev_pop(rating) AS sd_rating,
       min(rating) AS min_rating, max(rating) AS max_rating
FROM complete GROUP BY user_id
"""

USER_FAVOURITE_GENRES = f"""
WITH {COMPLETE}, {TAGS}
SELECT user_id, CAST(row_number() OVER (
           PARTITION BY user_id ORDER BY avg_rating DESC, num_ratings DESC, genre) AS INT) AS rank,
       genre, num_ratings, avg_rating
FROM (SELECT user_id, tag AS genre, count(*) AS num_ratings,
             CAST(sum(rating) AS DOUBLE) / count(*) AS avg_rating
      FROM complete JOIN (SELECT DISTINCT anime_id, tag FROM tags WHERE kind = 'genre')
      USING (anime_id) GROUP BY user_id, tag)
WHERE num_ratings >= 3 QUALIFY rank <= 3
"""

PERSONAL_VS_COMMUNITY = f"""
WITH {MERGED}, {STATS}
SELECT user_id, count(*) AS num_compared, avg(rating) AS personal_mean,
       avg(avg_rating) AS community_mean, avg(abs(rating - avg_rating)) AS mean_abs_gap
FROM merged JOIN stats USING (anime_id)
WHERE is_personal AND user_id IS NOT NULL AND rating IS NOT NULL AND num_ratings > 0
GROUP BY user_id
"""
