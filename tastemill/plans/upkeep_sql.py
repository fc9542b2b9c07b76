"""DuckDB reference queries for the first-run results of the maintenance jobs."""

from tastemill.plans.common_sql import CURRENT_RATINGS, MERGED, digits, records
from tastemill.plans.loading_sql import RATINGS_CSV_LOAD

RATINGS_UNION = f"WITH {MERGED} SELECT user_id, anime_id, rating FROM merged"

CATALOG_UPSERT = f"""
WITH winners AS (
    SELECT {digits("f[1]")} AS anime_id, list_transform(f[2:6], lambda x: nullif(x, '')) AS fresh
    FROM {records("catalog_files")} WHERE len(f) = 8 AND anime_id IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY anime_id ORDER BY written_at DESC, file_id DESC, record_no DESC) = 1),
compared AS (
    SELECT *, coalesce(fresh, kept) AS v
    FROM (SELECT anime_id, [name, english_name, genres, studios, type] AS kept FROM anime_catalog)
    FULL JOIN winners USING (anime_id))
SELECT anime_id, v[1] AS name, v[2] AS english_name, v[3] AS genres, v[4] AS studios, v[5] AS type,
       CASE WHEN kept IS NULL THEN 'inserted'
            WHEN v IS DISTINCT FROM kept THEN 'updated' ELSE 'unchanged' END AS outcome
FROM compared
"""

RATINGS_UPSERT = f"WITH {CURRENT_RATINGS} SELECT * FROM current_ratings"

TITLE_STATS_REFRESH = f"""
SELECT anime_id, count(*) AS num_ratings, count(*) FILTER (delivered) AS num_added,
       avg(rating) AS avg_rating
FROM (SELECT anime_id, rating, false AS delivered FROM ratings
      UNION ALL SELECT anime_id, rating, true FROM ({RATINGS_CSV_LOAD}))
WHERE anime_id IS NOT NULL AND rating IS NOT NULL GROUP BY anime_id
"""
