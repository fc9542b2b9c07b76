"""DuckDB reference queries for the metadata enrichment jobs."""

from tastemill.plans.common_sql import (
    DETAILS,
    QUALIFY_LATEST_RESPONSE,
    PICKS,
    PLACEHOLDER,
    RATED,
    TAGS,
)

_SPACE = r"[\t-\r\x{85}\p{Z}]+"

_DISPLAY_DETAILS = f"""{DETAILS}, shown AS (
    SELECT response_id, anime_id, fetched_at, error, nullif(title_english, '') AS title, score,
           regexp_replace(replace(synopsis, '[Written by MAL Rewrite]', ''),
                          '^{_SPACE}|{_SPACE}$', '', 'g') AS synopsis,
           CAST(episodes AS VARCHAR) AS episodes, status, duration,
           array_to_string(genres, ', ') AS genres, array_to_string(studios, ', ') AS studios,
           nullif(image_url, '') AS image_url,
           coalesce(nullif(trailer_url, ''), nullif(embed_url, '')) AS trailer_url
    FROM details)"""

_ENRICHED = f"""{PICKS}, {_DISPLAY_DETAILS}, enriched AS (
    SELECT export_id, folder, anime_id,
           CASE WHEN response_id IS NULL THEN 'no_payload' ELSE error END AS error,
           CASE WHEN good THEN coalesce(title, nullif(f[2], '')) END AS title,
           CASE WHEN good THEN coalesce(synopsis, {PLACEHOLDER}) END AS synopsis, score,
           CASE WHEN good THEN coalesce(duration, {PLACEHOLDER}) END AS duration,
           CASE WHEN good THEN coalesce(genres, '') END AS genres,
           CASE WHEN good THEN coalesce(studios, '') END AS studios,
           CASE WHEN good THEN coalesce(image_url, {PLACEHOLDER}) END AS image_url,
           CASE WHEN good THEN coalesce(trailer_url, {PLACEHOLDER}) END AS trailer_url,
           f[4] AS rating
    FROM picks LEFT JOIN (SELECT *, error IS NULL AS good FROM shown {QUALIFY_LATEST_RESPONSE})
    USING (anime_id))"""

ENRICH_RECOMMENDATIONS = f"WITH {_ENRICHED} SELECT * EXCLUDE (rating) FROM enriched"

DETAIL_CARDS = f"""
WITH {_ENRICHED}
SELECT export_id, folder, anime_id, concat_ws(chr(10),
    '[ID: ' || anime_id || ' | Rating Spark: ' || left(rating, 4) || ']',
    'Puntuación: ' || coalesce(regexp_replace(CAST(score AS VARCHAR), '[.]0$', ''), {PLACEHOLDER}),
    'Duración: ' || duration, 'Estudios: ' || studios, 'Géneros: ' || genres,
    'Póster: ' || image_url, 'Tráiler: ' || trailer_url, '') AS card
FROM enriched WHERE error IS NULL
"""

METADATA_REQUEST_LIST = f"""
WITH {PICKS}, {DETAILS}
SELECT anime_id, 'https://api.example.org/v4/anime/' || anime_id AS url, num_picks,
       response_id IS NULL OR error IS NOT NULL AS needs_fetch
FROM (SELECT anime_id, count(*) AS num_picks FROM picks WHERE anime_id IS NOT NULL GROUP BY ALL)
LEFT JOIN (SELECT * FROM details {QUALIFY_LATEST_RESPONSE}) USING (anime_id)
"""

RESPONSE_DETAILS = f"""
WITH {DETAILS}
SELECT * EXCLUDE (fetched_at, doc) REPLACE (
    CASE WHEN error IS NULL THEN coalesce(genres, []) END AS genres,
    CASE WHEN error IS NULL THEN coalesce(studios, []) END AS studios)
FROM details
"""

LOOKUP_ERRORS = f"""
WITH {DETAILS}
SELECT response_id, anime_id, error,
       bool_or(error IS NULL) OVER (
           PARTITION BY anime_id ORDER BY fetched_at DESC, response_id DESC) AS recovered
FROM details QUALIFY error IS NOT NULL
"""

CATALOG_DISPLAY_DETAILS = f"""
WITH {_DISPLAY_DETAILS}
SELECT anime_id, response_id, coalesce(title, name) AS title,
       coalesce(synopsis, {PLACEHOLDER}) AS synopsis, coalesce(episodes, {PLACEHOLDER}) AS episodes,
       coalesce(status, {PLACEHOLDER}) AS status, coalesce(duration, {PLACEHOLDER}) AS duration,
       coalesce(latest.genres, '') AS genres, coalesce(latest.studios, '') AS studios,
       coalesce(image_url, {PLACEHOLDER}) AS image_url,
       coalesce(trailer_url, {PLACEHOLDER}) AS trailer_url
FROM anime_catalog LEFT JOIN (SELECT * FROM shown WHERE error IS NULL {QUALIFY_LATEST_RESPONSE}) AS latest
USING (anime_id)
"""

METADATA_FIELD_COVERAGE = f"""
WITH {DETAILS},
paths AS (
    SELECT unnest(['title_english', 'synopsis', 'episodes', 'status', 'score', 'duration', 'genres',
                   'studios', 'images.jpg.large_image_url', 'trailer.url', 'trailer.embed_url'])
           AS field_path),
found AS (
    SELECT field_path, coalesce(CAST(json_extract(doc, '$.data.' || field_path) AS VARCHAR), '')
           AS written
    FROM (SELECT doc, unnest((SELECT list(field_path) FROM paths)) AS field_path
          FROM details WHERE error IS NULL))
SELECT field_path, count(*) FILTER (written = '') AS num_absent,
       count(*) FILTER (written = 'null') AS num_null,
       count(*) FILTER (written IN ('""', '[]')) AS num_empty,
       count(*) FILTER (written NOT IN ('', 'null', '""', '[]')) AS num_filled
FROM paths LEFT JOIN found USING (field_path) GROUP BY field_path
"""

METADATA_TAG_MISMATCHES = f"""
WITH {DETAILS}, {TAGS},
lists AS (
    SELECT * FROM (
        SELECT anime_id, unnest(['genre', 'studio']) AS kind, unnest([genres, studios]) AS names
        FROM (SELECT * FROM details WHERE error IS NULL {QUALIFY_LATEST_RESPONSE})
        SEMI JOIN anime_catalog USING (anime_id))
    WHERE names IS NOT NULL),
mentions AS (
    SELECT anime_id, kind, unnest(names) AS tag, 'service' AS source FROM lists
    UNION SELECT anime_id, kind, tag, 'catalog' FROM tags SEMI JOIN lists USING (anime_id, kind))
SELECT anime_id, kind, tag, min(source) AS only_in FROM mentions
WHERE tag NOT IN ('', 'Unknown') GROUP BY anime_id, kind, tag HAVING count(*) = 1
"""

API_SCORE_VS_COMMUNITY = f"""
WITH {DETAILS}, {RATED}
SELECT anime_id, name, num_ratings, avg_rating, score AS api_score, CAST(row_number() OVER (
           ORDER BY round(abs(avg_rating - score), 6) DESC, anime_id) AS INT) AS rank
FROM rated JOIN (SELECT * FROM details WHERE score IS NOT NULL {QUALIFY_LATEST_RESPONSE}) USING (anime_id)
WHERE num_ratings > 0
"""
