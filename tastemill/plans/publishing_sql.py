"""DuckDB reference queries for the publishing jobs."""

from tastemill.plans.common_sql import DATA_FILES, PICKS, RATED, records

LEADERBOARD_CSV_EXPORT = f"""
WITH {RATED}
SELECT type, CAST(row_number() OVER (
           PARTITION BY type ORDER BY avg_rating DESC, anime_id) AS INT) AS rank,
       anime_id, nullif(name, '') AS name, nullif(english_name, '') AS english_name,
       sign(rating_sum) * ((200 * abs(rating_sum) + num_ratings) // (2 * num_ratings)) / 100
       AS rating
FROM rated WHERE type IN ('TV', 'Movie') AND num_ratings >= 1000
"""

PICK_CSV_READ = f"""
WITH {PICKS}
SELECT export_id, CAST(row_number() OVER (
           PARTITION BY export_id
           ORDER BY folder = 'peliculas', file_name, file_id, record_no) AS INT) AS pick_no,
       folder, anime_id, nullif(f[2], '') AS name, nullif(f[3], '') AS english_name,
       nullif(f[4], '') AS rating
FROM picks WHERE folder IN ('series', 'peliculas')
"""

TEXT_REPORTS = f"""
SELECT DISTINCT export_id, folder, 1 AS line_no, 'anime_id | name | english_name | rating' AS line
FROM {DATA_FILES}
UNION ALL
SELECT export_id, folder, CAST(1 + row_number() OVER (
           PARTITION BY export_id, folder ORDER BY file_name, file_id, record_no) AS INT),
       array_to_string(f, ' | ')
FROM {records(DATA_FILES)}
"""
