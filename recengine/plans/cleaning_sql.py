"""Reference SQL (DuckDB dialect) of the cleaned inputs, used as CTEs by the
reference queries of the jobs in this package."""

# White space class stripped from tag ends, as in recengine.functions.
_SPACE = r"[\t\n\x{0B}\f\r\x{1C}-\x{1F}\x{85}\p{Z}]"

CLEAN_RATINGS_CTE = """clean_ratings AS (
  SELECT userId, movieId, rating, "timestamp" FROM (
    SELECT *, row_number() OVER (PARTITION BY userId, movieId
                                 ORDER BY "timestamp" DESC, rating DESC) AS k
    FROM movie_ratings
    WHERE userId IS NOT NULL AND movieId IS NOT NULL AND rating IS NOT NULL
      AND NOT isnan(rating) AND rating >= 0 AND rating <= 5) x
  WHERE k = 1)"""

CLEAN_CATALOG_CTE = """clean_catalog AS (
  SELECT movieId, title, genres FROM (
    SELECT *, row_number() OVER (PARTITION BY movieId ORDER BY title, genres NULLS LAST) AS k
    FROM movie_catalog WHERE movieId IS NOT NULL AND title IS NOT NULL) x
  WHERE k = 1)"""

CLEAN_TAGS_CTE = f"""clean_tags AS (
  SELECT DISTINCT userId, movieId, t AS tag FROM (
    SELECT userId, movieId,
           regexp_replace(lower(tag), '^{_SPACE}+|{_SPACE}+$', '', 'g') AS t
    FROM movie_tags WHERE movieId IS NOT NULL AND tag IS NOT NULL) x
  WHERE t <> '')"""

GENRE_ROWS_CTE = """genre_rows AS (
  SELECT userId, movieId, rating, "timestamp", unnest(gl) AS genre FROM (
    SELECT r.userId, r.movieId, r.rating, r."timestamp",
           CASE WHEN c.genres IS NULL OR c.genres = '' THEN []::VARCHAR[]
                ELSE string_split(c.genres, '|') END AS gl
    FROM clean_ratings r JOIN clean_catalog c ON r.movieId = c.movieId) x)"""

CLEAN_CTES = ",\n".join([CLEAN_RATINGS_CTE, CLEAN_CATALOG_CTE, CLEAN_TAGS_CTE])


def with_clean(select: str, *ctes: str) -> str:
    """Prefix a query with the clean-input CTEs and any extra ones."""
    return "WITH " + ",\n".join([CLEAN_CTES, *ctes]) + "\n" + select
