"""DuckDB SQL expressions, subqueries and CTEs shared by the ``*_sql`` modules."""

PLACEHOLDER = "'Información no disponible'"


def lenient_cast(expr: str, dtype: str = "BIGINT") -> str:
    """Return SQL that parses a plain decimal, truncating toward zero. Invalid input yields null."""
    return f"TRY_CAST(regexp_extract({expr}, '^ *([+-]?[0-9]+)([.][0-9]+)? *$', 1) AS {dtype})"


def strict_cast(expr: str, dtype: str = "BIGINT") -> str:
    """Return SQL that parses an optionally signed integer. Invalid input yields null."""
    return f"TRY_CAST(regexp_extract({expr}, '^ *([+-]?[0-9]+) *$', 1) AS {dtype})"


def digits(expr: str) -> str:
    """Return SQL that parses a digits-only ID. Invalid input yields null."""
    return f"TRY_CAST(regexp_extract({expr}, '^[0-9]+$') AS BIGINT)"


def records(files_table: str, header: bool = True) -> str:
    """Return a subquery that parses CSV file contents into ``record_no`` and a field list ``f``."""
    return rf"""(
    SELECT * EXCLUDE (record), list_transform(
        regexp_extract_all(record || ',', '("(?:[^"]|"")*"|[^,]*),', 1),
        lambda x: CASE WHEN x LIKE '"%"' THEN replace(x[2:-2], '""', '"') ELSE x END) AS f
    FROM (
        SELECT * EXCLUDE (content, lines), unnest(lines) AS record,
               CAST(generate_subscripts(lines, 1) - {int(header)} AS INT) AS record_no
        FROM (SELECT *, regexp_extract_all(content, '(?:"[^"]*"|[^"\r\n])+') AS lines
              FROM {files_table}))
    WHERE record_no > 0)"""


def json_typed(path: str, *types: str) -> str:
    """Return SQL that extracts ``$.data.<path>`` from ``doc`` as text if it matches ``types``."""
    allowed_types = ", ".join(f"'{name}'" for name in types)
    return (
        f"CASE WHEN json_type(doc, '$.data.{path}') IN ({allowed_types}) "
        f"THEN json_extract_string(doc, '$.data.{path}') END"
    )


def json_names(path: str) -> str:
    """Return SQL that extracts string ``name`` fields from the ``$.data.<path>`` array in ``doc``.

    The result is null if the value is missing or not an array.
    """
    return f"""CASE WHEN json_type(doc, '$.data.{path}') = 'ARRAY' THEN list_transform(
        list_filter(json_extract(doc, '$.data.{path}[*].name'), lambda n: json_type(n) = 'VARCHAR'),
        lambda n: json_extract_string(n, '$')) END"""


COMPLETE = """complete AS (
    SELECT * FROM ratings
    WHERE user_id IS NOT NULL AND anime_id IS NOT NULL AND rating IS NOT NULL)"""

MERGED = f"""merged AS (
    SELECT user_id, anime_id, rating, false AS is_personal FROM ratings
    UNION ALL
    SELECT user_id, anime_id, {lenient_cast("rating", "INT")}, true FROM personal_ratings)"""

STATS = """stats AS (
    SELECT anime_id, count(*) AS num_rows, count(rating) AS num_ratings,
           sum(rating) AS rating_sum, CAST(sum(rating) AS DOUBLE) / count(rating) AS avg_rating
    FROM ratings GROUP BY anime_id)"""

RATED = f"{STATS}, rated AS (SELECT * FROM stats JOIN anime_catalog USING (anime_id))"

DAMPED = f"""{STATS}, damped AS (
    SELECT *, (rating_sum + 1000 * (SELECT avg(rating) FROM ratings)) / (num_ratings + 1000)
              AS damped_rating
    FROM stats WHERE anime_id IS NOT NULL AND num_ratings > 0)"""

TAGS = """tags AS (
    SELECT anime_id, kind, CAST(generate_subscripts(pieces, 1) AS INT) AS tag_no,
           unnest(pieces) AS tag
    FROM (SELECT anime_id, 'genre' AS kind, string_split(genres, ', ') AS pieces FROM anime_catalog
          UNION ALL
          SELECT anime_id, 'studio', string_split(studios, ', ') FROM anime_catalog))"""

LATEST_EVENTS = """deciding AS (
    SELECT * FROM rating_feed WHERE user_id IS NOT NULL AND anime_id IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY user_id, anime_id ORDER BY rated_at DESC, event_id DESC) = 1)"""

CURRENT_RATINGS = f"""{LATEST_EVENTS}, current_ratings AS (
    SELECT user_id, anime_id, rating FROM ratings ANTI JOIN deciding USING (user_id, anime_id)
    UNION ALL
    SELECT user_id, anime_id, rating FROM deciding WHERE rating IS NOT NULL)"""

DATA_FILES = "(SELECT * FROM pick_files WHERE file_name LIKE 'part-%.csv')"

PICKS = f"""picks AS (
    SELECT *, {digits("f[1]")} AS anime_id FROM {records(DATA_FILES)} WHERE len(f) >= 4)"""

DETAILS = f"""details AS (
    SELECT response_id, anime_id, fetched_at, error,
           {json_typed("title_english", "VARCHAR")} AS title_english,
           {json_typed("synopsis", "VARCHAR")} AS synopsis,
           {json_typed("status", "VARCHAR")} AS status,
           {json_typed("duration", "VARCHAR")} AS duration,
           TRY_CAST({json_typed("episodes", "BIGINT", "UBIGINT")} AS INT) AS episodes,
           CAST({json_typed("score", "BIGINT", "UBIGINT", "DOUBLE")} AS DOUBLE) AS score,
           {json_typed("images.jpg.large_image_url", "VARCHAR")} AS image_url,
           {json_typed("trailer.url", "VARCHAR")} AS trailer_url,
           {json_typed("trailer.embed_url", "VARCHAR")} AS embed_url,
           {json_names("genres")} AS genres, {json_names("studios")} AS studios, doc
    FROM (SELECT *, CASE WHEN error IS NULL THEN body END AS doc
          FROM (SELECT *, CASE
                    WHEN status_code IS NULL THEN 'no_payload'
                    WHEN status_code >= 400 THEN 'http_' || status_code
                    WHEN json_type(CASE WHEN json_valid(body) THEN body END)
                         IS DISTINCT FROM 'OBJECT' THEN 'invalid_json' END AS error
                FROM api_responses)))"""

QUALIFY_LATEST_RESPONSE = """QUALIFY row_number() OVER (
    PARTITION BY anime_id ORDER BY fetched_at DESC, response_id DESC) = 1"""
