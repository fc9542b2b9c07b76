"""Brute-force DuckDB reference queries for audience overlap (Jaccard similarity)."""

from tastemill.plans.common_sql import COMPLETE

_COOCCURRENCES = f"""{COMPLETE},
members AS (
    SELECT *, count(*) OVER (PARTITION BY anime_id) AS audience
    FROM (SELECT DISTINCT user_id, anime_id FROM complete) QUALIFY audience >= 50),
shared AS (
    SELECT a.anime_id, b.anime_id AS similar_id, count(*) AS num_common,
           count(*) / (a.audience + b.audience - count(*)) AS similarity
    FROM members a JOIN members b ON a.user_id = b.user_id AND a.anime_id != b.anime_id
    GROUP BY a.anime_id, b.anime_id, a.audience, b.audience)"""

NEIGHBOURS = f"""{_COOCCURRENCES},
neighbours AS (
    SELECT anime_id, CAST(row_number() OVER (
               PARTITION BY anime_id ORDER BY similarity DESC, similar_id) AS INT) AS rank,
           similar_id, num_common, similarity
    FROM shared QUALIFY rank <= 10)"""

SIMILAR_TITLES_BY_AUDIENCE = f"WITH {NEIGHBOURS} SELECT * FROM neighbours"

EXACT_OVERLAPS = f"""
WITH {_COOCCURRENCES}
SELECT anime_id, similar_id AS other_id, similarity FROM shared WHERE anime_id < similar_id
"""
