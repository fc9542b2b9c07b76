"""DuckDB reference queries for the CSV ingestion jobs."""

from tastemill.plans.common_sql import lenient_cast, records, strict_cast

TYPED_RATING = f"""{lenient_cast("f[1]")} AS user_id, {lenient_cast("f[2]")} AS anime_id,
       {lenient_cast("f[3]", "INT")} AS rating"""

_ACCEPTED_UPLOADS = f"""(
    SELECT * FROM {records("personal_files", header=False)}
    QUALIFY first_value(len(f)) OVER (PARTITION BY file_id ORDER BY record_no) = 3)"""

LOAD_CHECK = f"""
WITH layout AS (
    SELECT input_name, CAST(generate_subscripts(names, 1) AS INT) AS column_no,
           unnest(names) AS column_name
    FROM (VALUES ('catalog', ['anime_id', 'name', 'english_name', 'genres', 'studios', 'type',
                              'Episodes', 'Aired']),
                 ('ratings', ['user_id', 'anime_id', 'rating']),
                 ('personal', ['user_id', 'anime_id', 'rating'])) AS inputs(input_name, names)),
delivered AS (
    SELECT 'catalog' AS input_name, f FROM {records("catalog_files")}
    UNION ALL SELECT 'ratings', f FROM {records("rating_files")}
    UNION ALL SELECT 'personal', f FROM {_ACCEPTED_UPLOADS}),
cells AS (
    SELECT *, nullif(f[column_no], '') AS cell, regexp_extract(cell, '^[+-]?[0-9]+$') AS whole
    FROM layout LEFT JOIN delivered USING (input_name))
SELECT input_name, column_no, column_name,
       CASE WHEN count(cell) = 0 THEN 'string'
            WHEN count(TRY_CAST(whole AS INT)) = count(cell) THEN 'int'
            WHEN count(TRY_CAST(whole AS BIGINT)) = count(cell) THEN 'bigint'
            WHEN bool_and(regexp_full_match(
                cell, '[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?')) THEN 'double'
            ELSE 'string' END AS inferred_type,
       count(f) AS num_rows, count(f) - count(cell) AS num_nulls
FROM cells GROUP BY input_name, column_no, column_name
"""

CATALOG_CSV_LOAD = f"""
SELECT file_id, {lenient_cast("f[1]")} AS anime_id, nullif(f[2], '') AS name,
       nullif(f[3], '') AS english_name, nullif(f[4], '') AS genres, nullif(f[5], '') AS studios,
       nullif(f[6], '') AS type, nullif(f[7], '') AS episodes, nullif(f[8], '') AS aired
FROM {records("catalog_files")}
"""

RATINGS_CSV_LOAD = f"SELECT {TYPED_RATING} FROM {records('rating_files')}"

PERSONAL_CSV_LOAD = f"SELECT file_id, {TYPED_RATING} FROM {_ACCEPTED_UPLOADS}"

RATINGS_CSV_REJECTS = f"""
SELECT file_id, record_no,
       CASE WHEN len(f) != 3 THEN 'field_count'
            WHEN {strict_cast("f[1]")} IS NULL THEN 'bad_user_id'
            WHEN {strict_cast("f[2]")} IS NULL THEN 'bad_anime_id'
            WHEN {strict_cast("f[3]", "INT")} IS NULL THEN 'bad_rating'
            WHEN {strict_cast("f[3]", "INT")} NOT BETWEEN 1 AND 10 THEN 'out_of_range' END AS reason
FROM {records("rating_files")} WHERE reason IS NOT NULL
"""
