"""DuckDB SQL for the expected output of the rating streams after all input is processed."""

from tastemill.plans.common_sql import CURRENT_RATINGS, LATEST_EVENTS, records
from tastemill.plans.loading_sql import TYPED_RATING

STREAM_RATING_FILE_INGEST = f"""
WITH typed AS (
    SELECT *, user_id IS NOT NULL AND anime_id IS NOT NULL AND rating IS NOT NULL AS loaded
    FROM (SELECT file_id, {TYPED_RATING} FROM {records("rating_files")}))
SELECT file_id, count(*) FILTER (loaded) AS num_loaded,
       count(*) FILTER (NOT loaded) AS num_rejected,
       CAST(coalesce(sum(rating) FILTER (loaded), 0) AS BIGINT) AS rating_sum
FROM rating_files LEFT JOIN typed USING (file_id) GROUP BY file_id
"""

STREAM_CURRENT_RATINGS = f"""
WITH {LATEST_EVENTS}
SELECT user_id, anime_id, rating, event_id FROM deciding WHERE rating IS NOT NULL
"""

STREAM_TITLE_STATS = f"""
WITH {CURRENT_RATINGS}
SELECT anime_id, count(*) AS num_ratings, avg(rating) AS avg_rating FROM current_ratings
WHERE anime_id IS NOT NULL AND rating IS NOT NULL GROUP BY anime_id
"""
