"""DuckDB SQL reference queries for the analysis jobs."""

from tastemill.plans.common_sql import DAMPED, RATED, STATS, TAGS

_RANKED_TAGS = f"""{RATED}, {TAGS}, ranked_tags AS (
    SELECT *, CAST(row_number() OVER (
        PARTITION BY kind ORDER BY round(mean_rating, 6) DESC NULLS LAST, tag) AS INT) AS rank
    FROM (SELECT kind, tag, avg(avg_rating) AS mean_rating, count(*) AS num_animes
          FROM rated JOIN tags USING (anime_id) GROUP BY kind, tag)
    WHERE kind = 'genre' OR num_animes >= 50)"""

_SIDES = """sides AS (
    SELECT *, unnest(['best', 'worst']) AS side, unnest([-avg_rating, avg_rating]) AS extremity
    FROM rated WHERE num_ratings >= 1000)"""

EXPLORATORY_REPORT = f"""
WITH {_RANKED_TAGS}, {_SIDES}
SELECT side || '_titles' AS section,
       CAST(row_number() OVER (PARTITION BY side ORDER BY extremity, anime_id) AS INT) AS rank,
       anime_id, name, english_name, type, avg_rating AS mean_rating, num_ratings AS support
FROM sides QUALIFY rank <= 10
UNION ALL
SELECT kind || 's', rank, NULL, tag, NULL, NULL, mean_rating, num_animes
FROM ranked_tags WHERE rank <= 15
"""

TITLE_RATING_STATS = f"WITH {STATS} SELECT anime_id, num_ratings, avg_rating FROM stats"

RATED_CATALOG = f"""
WITH {RATED}
SELECT anime_id, name, english_name, genres, studios, type, num_ratings, avg_rating FROM rated
"""

TITLE_TAGS = f"WITH {TAGS} SELECT * FROM tags"

GENRE_RATINGS = f"""
WITH {_RANKED_TAGS}
SELECT tag AS genre, mean_rating, num_animes, rank FROM ranked_tags WHERE kind = 'genre'
"""

STUDIO_RATINGS = f"""
WITH {_RANKED_TAGS}
SELECT tag AS studio, mean_rating, num_animes, rank FROM ranked_tags WHERE kind = 'studio'
"""

BEST_AND_WORST_PER_TYPE = f"""
WITH {RATED}, {_SIDES}
SELECT type, side, CAST(row_number() OVER (
           PARTITION BY type, side ORDER BY extremity, anime_id) AS INT) AS rank,
       anime_id, name, avg_rating, num_ratings
FROM sides WHERE type IS NOT NULL QUALIFY rank <= 10
"""

TOP_TITLES_PER_TAG = f"""
WITH {RATED}, {TAGS}
SELECT kind, tag, CAST(row_number() OVER (
           PARTITION BY kind, tag ORDER BY avg_rating DESC, anime_id) AS INT) AS rank,
       anime_id, name, avg_rating, num_ratings
FROM rated JOIN (SELECT DISTINCT anime_id, kind, tag FROM tags) USING (anime_id)
WHERE num_ratings >= 1000 QUALIFY rank <= 10
"""

DAMPED_TITLE_RANKING = f"""
WITH {DAMPED}
SELECT anime_id, name, num_ratings, avg_rating, damped_rating,
       CAST(row_number() OVER (ORDER BY round(damped_rating, 9) DESC, anime_id) AS INT) AS rank
FROM damped JOIN anime_catalog USING (anime_id)
"""

_HISTOGRAM = ", ".join(f"count(*) FILTER (rating = {value})" for value in range(1, 11))

TITLE_RATING_SPREAD = f"""
SELECT anime_id, count(*) AS num_ratings, [{_HISTOGRAM}] AS histogram,
       count(*) FILTER (rating NOT BETWEEN 1 AND 10) AS num_outside,
       median(CAST(rating AS DOUBLE)) AS median_rating, stddev_pop(rating) AS sd_rating
FROM ratings WHERE anime_id IS NOT NULL AND rating IS NOT NULL GROUP BY anime_id
"""

GENRE_TYPE_TOTALS = f"""
WITH {RATED}, {TAGS},
by_genre AS (
    SELECT DISTINCT anime_id, tag AS genre, type FROM rated JOIN tags USING (anime_id)
    WHERE kind = 'genre'),
grouped AS (
    SELECT 'genre_type' AS grain, genre, type, anime_id FROM by_genre
    UNION ALL SELECT 'genre', genre, NULL, anime_id FROM by_genre
    UNION ALL SELECT 'type', NULL, type, anime_id FROM rated
    UNION ALL SELECT 'total', NULL, NULL, anime_id FROM rated)
SELECT grain, genre, type, count(*) AS num_animes,
       CAST(sum(stats.num_ratings) AS BIGINT) AS num_ratings, avg(avg_rating) AS mean_rating,
       sum(rating_sum) / sum(stats.num_ratings) AS pooled_rating
FROM grouped JOIN stats USING (anime_id) WHERE stats.num_ratings > 0 GROUP BY grain, genre, type
"""
