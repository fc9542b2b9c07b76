"""DuckDB SQL reference queries for the audit jobs."""

from tastemill.plans.common_sql import COMPLETE, MERGED, PICKS, STATS

RATINGS_INTEGRITY_AUDIT = f"""
WITH {COMPLETE}
SELECT 'all_rows' AS check_name, count(*) AS num_found FROM ratings
UNION ALL SELECT 'null_user', count(*) FROM ratings WHERE user_id IS NULL
UNION ALL SELECT 'null_title', count(*) FROM ratings WHERE anime_id IS NULL
UNION ALL SELECT 'null_rating', count(*) FROM ratings WHERE rating IS NULL
UNION ALL SELECT 'out_of_range', count(*) FROM ratings WHERE rating < 1 OR rating > 10
UNION ALL SELECT 'uncatalogued', count(anime_id)
          FROM ratings ANTI JOIN anime_catalog USING (anime_id)
UNION ALL SELECT 'surplus_copies', (SELECT count(*) FROM ratings) - count(*)
          FROM (SELECT DISTINCT * FROM ratings)
UNION ALL SELECT 'conflicting_pairs', count(*)
          FROM (SELECT 1 FROM complete GROUP BY user_id, anime_id HAVING min(rating) < max(rating))
"""

MERGE_AUDIT = f"""
WITH {MERGED}
SELECT user_id, count(*) FILTER (NOT is_personal) AS num_before, count(is_personal) AS num_after
FROM (SELECT DISTINCT user_id FROM target_users WHERE user_id IS NOT NULL)
LEFT JOIN merged USING (user_id) GROUP BY user_id
"""

REPEATED_RATINGS = f"""
WITH {MERGED}
SELECT user_id, anime_id, count(*) FILTER (NOT is_personal) AS num_community,
       count(*) FILTER (is_personal) AS num_personal,
       min(rating) AS min_rating, max(rating) AS max_rating
FROM merged WHERE user_id IS NOT NULL AND anime_id IS NOT NULL
GROUP BY user_id, anime_id HAVING count(*) > 1
"""

CATALOG_COVERAGE_GAPS = f"""
WITH {STATS}
SELECT anime_id, 'unrated' AS gap, name, coalesce(num_rows, 0) AS num_rows, avg_rating
FROM anime_catalog LEFT JOIN stats USING (anime_id) WHERE coalesce(num_ratings, 0) = 0
UNION ALL
SELECT anime_id, 'uncatalogued', NULL, num_rows, avg_rating
FROM stats ANTI JOIN anime_catalog USING (anime_id) WHERE anime_id IS NOT NULL
"""

SINGLE_USE_ACCOUNT_EFFECT = f"""
WITH {COMPLETE}
SELECT anime_id, count(*) AS num_ratings, count(*) FILTER (num_titles = 1) AS num_single_use,
       avg(rating) AS avg_rating, avg(rating) FILTER (num_titles > 1) AS others_rating,
       avg_rating - others_rating AS shift
FROM complete
JOIN (SELECT user_id, count(DISTINCT anime_id) AS num_titles FROM complete GROUP BY user_id)
USING (user_id) GROUP BY anime_id HAVING num_single_use > 0
"""

PICK_EXPOSURE = f"""
WITH {PICKS}, {STATS}
SELECT anime_id, num_picks, num_exports,
       num_exports / (SELECT count(DISTINCT export_id) FROM pick_files) AS export_share,
       coalesce(num_ratings, 0) AS num_ratings, avg_rating
FROM (SELECT anime_id, count(*) AS num_picks, count(DISTINCT export_id) AS num_exports
      FROM picks WHERE anime_id IS NOT NULL GROUP BY anime_id)
LEFT JOIN stats USING (anime_id)
"""
