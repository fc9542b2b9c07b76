"""DuckDB SQL for the expected output of the dashboard streams after all input is processed."""

from tastemill.plans.analysis_sql import EXPLORATORY_REPORT
from tastemill.plans.common_sql import DETAILS, QUALIFY_LATEST_RESPONSE

_EVENTS = """catalogued_events AS (
    SELECT *, CAST(make_timestamp(epoch_us(rated_at)) AS DATE) AS rated_on
    FROM (SELECT DISTINCT * FROM rating_feed) JOIN anime_catalog USING (anime_id))"""

STREAM_LEADERBOARDS = (
    f"SELECT * EXCLUDE (english_name, type) FROM ({EXPLORATORY_REPORT})"
)

STREAM_DAILY_ACTIVITY = f"""
WITH {_EVENTS}
SELECT rated_on, coalesce(type, 'Unknown') AS type, count(*) AS num_events,
       count(*) - count(rating) AS num_withdrawn,
       count(*) FILTER (epoch_us(received_at) - epoch_us(rated_at) > 3600000000) AS num_late,
       avg(rating) AS avg_rating
FROM catalogued_events GROUP BY 1, 2
"""

STREAM_TRENDING_TITLES = f"""
WITH {_EVENTS}
SELECT window_start, CAST(row_number() OVER (
           PARTITION BY window_start ORDER BY count(*) DESC, anime_id) AS INT) AS rank,
       anime_id, name, count(*) AS num_ratings, avg(rating) AS avg_rating
FROM (SELECT *, rated_on - unnest([0, 1, 2, 3, 4, 5, 6]) AS window_start
      FROM catalogued_events WHERE rating IS NOT NULL)
GROUP BY window_start, anime_id, name QUALIFY rank <= 10
"""

STREAM_TITLE_DETAILS = f"""
WITH {DETAILS}
SELECT anime_id, response_id, title_english, status, episodes, score, num_calls, num_failed
FROM (SELECT anime_id, count(*) AS num_calls, count(error) AS num_failed
      FROM details GROUP BY anime_id)
LEFT JOIN (SELECT * FROM details WHERE error IS NULL {QUALIFY_LATEST_RESPONSE}) USING (anime_id)
"""
