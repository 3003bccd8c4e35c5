"""Exploration jobs over the clean ratings and catalogue.

Each function takes a session and a data folder and returns a lazy DataFrame.
The ``*_SQL`` constants state the same results in DuckDB SQL over the raw
tables; the tests compare both.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from recengine.operators import clean as C
from recengine.operators import explore as X
from recengine.operators.common import attach_row
from recengine.plans import inputs
from recengine.plans.cleaning_sql import GENRE_ROWS_CTE, with_clean

MIN_POPULAR_RATINGS = 50


def popular_movies(spark: SparkSession, data_dir: str, min_ratings: int = MIN_POPULAR_RATINGS) -> DataFrame:
    """Movies with at least ``min_ratings`` clean ratings: the model's training set."""
    return C.popular_movies(inputs.clean_ratings(spark, data_dir), min_ratings)


POPULAR_MOVIES_SQL = with_clean("""
SELECT movieId, count(*)::BIGINT AS n_ratings FROM clean_ratings
GROUP BY movieId HAVING count(*) >= 50""")


def movie_rating_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every catalogue movie with its number and mean of clean ratings."""
    return X.movie_rating_stats(inputs.clean_ratings(spark, data_dir),
                                inputs.clean_catalog(spark, data_dir))


MOVIE_RATING_STATS_SQL = with_clean("""
SELECT c.movieId, c.title, c.genres, count(r.rating)::BIGINT AS n_ratings, avg(r.rating) AS mean_rating
FROM clean_catalog c LEFT JOIN clean_ratings r ON c.movieId = r.movieId
GROUP BY c.movieId, c.title, c.genres""")


def genre_vocabulary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct genres of the catalogue with their number of movies."""
    return X.genre_vocabulary(inputs.clean_catalog(spark, data_dir, broadcast=False))


GENRE_VOCABULARY_SQL = with_clean("""
SELECT genre, count(DISTINCT movieId)::BIGINT AS n_movies FROM (
  SELECT movieId, unnest(string_split(genres, '|')) AS genre
  FROM clean_catalog WHERE genres IS NOT NULL AND genres <> '') x
GROUP BY genre""")


def rating_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Number and share of clean ratings per rating value."""
    return X.rating_distribution(inputs.clean_ratings(spark, data_dir))


RATING_DISTRIBUTION_SQL = with_clean("""
SELECT rating, count(*)::BIGINT AS n, count(*) / sum(count(*)) OVER () AS share
FROM clean_ratings GROUP BY rating""")


def global_mean_rating(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count-weighted mean rating of the clean ratings."""
    return X.global_mean_rating(inputs.clean_ratings(spark, data_dir))


GLOBAL_MEAN_RATING_SQL = with_clean("""
SELECT count(*)::BIGINT AS n, avg(rating) AS mean_rating FROM clean_ratings""")


def ratings_per_user(spark: SparkSession, data_dir: str) -> DataFrame:
    """Number of clean ratings of each user."""
    return X.ratings_per_user(inputs.clean_ratings(spark, data_dir))


RATINGS_PER_USER_SQL = with_clean("""
SELECT userId, count(*)::BIGINT AS n_ratings FROM clean_ratings GROUP BY userId""")


def ratings_per_movie(spark: SparkSession, data_dir: str) -> DataFrame:
    """Number of clean ratings of each rated movie."""
    return X.ratings_per_movie(inputs.clean_ratings(spark, data_dir))


RATINGS_PER_MOVIE_SQL = with_clean("""
SELECT movieId, count(*)::BIGINT AS n_ratings FROM clean_ratings GROUP BY movieId""")


def activity_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exact median, mean, min and max of ratings per user and per movie."""
    return X.activity_stats(inputs.clean_ratings(spark, data_dir))


ACTIVITY_STATS_SQL = with_clean("""
SELECT 'user' AS entity, count(*)::BIGINT AS n_entities, median(n)::DOUBLE AS median, avg(n) AS mean,
       min(n)::BIGINT AS min_count, max(n)::BIGINT AS max_count
FROM (SELECT userId, count(*) AS n FROM clean_ratings GROUP BY userId) u
UNION ALL
SELECT 'movie', count(*)::BIGINT, median(n)::DOUBLE, avg(n), min(n)::BIGINT, max(n)::BIGINT
FROM (SELECT movieId, count(*) AS n FROM clean_ratings GROUP BY movieId) m""")


def activity_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """60-bin histogram data of ratings per user (clip 500) and per movie (clip 1000)."""
    return X.activity_histogram(inputs.clean_ratings(spark, data_dir))


ACTIVITY_HISTOGRAM_SQL = with_clean("""
, counts AS (
  SELECT 'user' AS entity, least(count(*), 500)::DOUBLE AS x FROM clean_ratings GROUP BY userId
  UNION ALL
  SELECT 'movie', least(count(*), 1000)::DOUBLE FROM clean_ratings GROUP BY movieId),
edges AS (SELECT entity, min(x) AS lo, (max(x) - min(x)) / 60 AS width FROM counts GROUP BY entity),
binned AS (
  SELECT c.entity, CASE WHEN e.width = 0 THEN 0
                        ELSE least(floor((c.x - e.lo) / e.width), 59) END::INT AS bin
  FROM counts c JOIN edges e USING (entity)),
filled AS (SELECT entity, bin, count(*) AS n FROM binned GROUP BY entity, bin)
SELECT e.entity, b.bin::INT AS bin, e.lo + b.bin * e.width AS bin_start,
       e.lo + (b.bin + 1) * e.width AS bin_end, coalesce(f.n, 0)::BIGINT AS n
FROM edges e CROSS JOIN range(60) b(bin)
LEFT JOIN filled f ON f.entity = e.entity AND f.bin = b.bin""")


def cold_start_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cold users (< 20 ratings) and cold rated movies (< 5 ratings)."""
    return X.cold_start_report(inputs.clean_ratings(spark, data_dir),
                               inputs.clean_catalog(spark, data_dir))


COLD_START_REPORT_SQL = with_clean("""
SELECT 'user' AS entity, 20 AS threshold, count(*)::BIGINT AS n_total,
       count(*) FILTER (WHERE n < 20)::BIGINT AS n_cold,
       100.0 * count(*) FILTER (WHERE n < 20) / count(*) AS pct_cold,
       NULL::BIGINT AS n_unrated_catalogue
FROM (SELECT userId, count(*) AS n FROM clean_ratings GROUP BY userId) u
UNION ALL
SELECT 'movie', 5, count(*)::BIGINT, count(*) FILTER (WHERE n < 5)::BIGINT,
       100.0 * count(*) FILTER (WHERE n < 5) / count(*),
       (SELECT count(*) FROM clean_catalog c
        WHERE c.movieId NOT IN (SELECT movieId FROM clean_ratings))::BIGINT
FROM (SELECT movieId, count(*) AS n FROM clean_ratings GROUP BY movieId) m""")


def genre_popularity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ratings count and mean rating per genre, ranked by count."""
    return X.genre_popularity(inputs.clean_ratings(spark, data_dir),
                              inputs.clean_catalog(spark, data_dir))


GENRE_POPULARITY_SQL = with_clean("""
SELECT genre, row_number() OVER (ORDER BY count(*) DESC, genre)::INT AS rank,
       count(*)::BIGINT AS n_ratings, avg(rating) AS mean_rating
FROM genre_rows GROUP BY genre""", GENRE_ROWS_CTE)


def top_rated_titles(spark: SparkSession, data_dir: str, min_votes: int = 100) -> DataFrame:
    """Titles with more than ``min_votes`` clean ratings, by mean rating."""
    return X.top_rated_titles(inputs.clean_ratings(spark, data_dir),
                              inputs.clean_catalog(spark, data_dir), min_votes)


TOP_RATED_TITLES_SQL = with_clean("""
SELECT row_number() OVER (ORDER BY avg(r.rating) DESC, count(*) DESC, c.title)::INT AS rank,
       c.title, avg(r.rating) AS mean_rating, count(*)::BIGINT AS votes
FROM clean_ratings r JOIN clean_catalog c ON r.movieId = c.movieId
GROUP BY c.title HAVING count(*) > 100""")


def exploration_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row of headline statistics of the clean ratings."""
    return X.exploration_summary(inputs.clean_ratings(spark, data_dir),
                                 inputs.clean_catalog(spark, data_dir))


EXPLORATION_SUMMARY_SQL = with_clean("""
, pu AS (SELECT userId, count(*) AS n FROM clean_ratings GROUP BY userId),
pm AS (SELECT movieId, count(*) AS n FROM clean_ratings GROUP BY movieId),
g AS (SELECT genre, count(*) AS n, avg(rating) AS m FROM genre_rows GROUP BY genre)
SELECT (SELECT count(*) FROM clean_ratings)::BIGINT AS n_ratings,
       (SELECT count(DISTINCT userId) FROM clean_ratings)::BIGINT AS n_users,
       (SELECT count(DISTINCT movieId) FROM clean_ratings)::BIGINT AS n_movies,
       (SELECT avg(rating) FROM clean_ratings) AS mean_rating,
       (SELECT median(n)::DOUBLE FROM pu) AS median_per_user,
       (SELECT median(n)::DOUBLE FROM pm) AS median_per_movie,
       (SELECT 100.0 * avg(CASE WHEN n < 5 THEN 1.0 ELSE 0.0 END) FROM pm) AS pct_movies_lt5,
       (SELECT 100.0 * avg(CASE WHEN n < 20 THEN 1.0 ELSE 0.0 END) FROM pu) AS pct_users_lt20,
       (SELECT genre FROM g ORDER BY n DESC, genre LIMIT 1) AS most_rated_genre,
       (SELECT genre FROM g ORDER BY m DESC, genre LIMIT 1) AS best_rated_genre""",
                                     GENRE_ROWS_CTE)


def history_top5(spark: SparkSession, data_dir: str, n: int = 5) -> DataFrame:
    """Each user's five highest-rated catalogue movies; rank 1 is the favourite."""
    return X.history_top(inputs.clean_ratings(spark, data_dir),
                         inputs.clean_catalog(spark, data_dir), n)


HISTORY_TOP5_SQL = with_clean("""
SELECT userId, rank::INT AS rank, movieId, title, genres, rating FROM (
  SELECT r.userId, r.movieId, c.title, c.genres, r.rating,
         row_number() OVER (PARTITION BY r.userId ORDER BY r.rating DESC, r.movieId) AS rank
  FROM clean_ratings r JOIN clean_catalog c ON r.movieId = c.movieId) x
WHERE rank <= 5""")


def favorite_genres(spark: SparkSession, data_dir: str, n: int = 3) -> DataFrame:
    """Each user's three most frequent genres among rated catalogue movies."""
    return X.favorite_genres(inputs.clean_ratings(spark, data_dir),
                             inputs.clean_catalog(spark, data_dir), n)


FAVORITE_GENRES_SQL = with_clean("""
, g AS (
  SELECT userId, movieId, gl[i] AS genre, i AS pos FROM (
    SELECT r.userId, r.movieId, string_split(c.genres, '|') AS gl,
           unnest(range(1, len(string_split(c.genres, '|')) + 1)) AS i
    FROM clean_ratings r JOIN clean_catalog c ON r.movieId = c.movieId
    WHERE c.genres IS NOT NULL AND c.genres <> '') x),
cnt AS (SELECT userId, genre, count(*) AS n, min({'m': movieId, 'p': pos}) AS first_seen
        FROM g GROUP BY userId, genre)
SELECT userId, rank::INT AS rank, genre, n::BIGINT AS n FROM (
  SELECT *, row_number() OVER (PARTITION BY userId ORDER BY n DESC, first_seen) AS rank
  FROM cnt) x
WHERE rank <= 3""")


def table_counts(spark: SparkSession, data_dir: str, min_ratings: int = MIN_POPULAR_RATINGS) -> DataFrame:
    """Row counts of each source before and after cleaning, and after the popularity filter."""
    t = inputs.tables(spark, data_dir)
    ratings = inputs.clean_ratings(spark, data_dir)

    def stage(name: str, raw: DataFrame, cleaned: DataFrame) -> DataFrame:
        return (raw.agg(F.count(F.lit(1)).alias("rows_raw"))
                .join(cleaned.agg(F.count(F.lit(1)).alias("rows_clean")))
                .select(F.lit(name).alias("stage"), "rows_raw", "rows_clean"))

    return (stage("ratings", t.ratings(), ratings)
            .unionByName(stage("movies", t.catalog(), inputs.clean_catalog(spark, data_dir, False)))
            .unionByName(stage("tags", t.tags(), inputs.clean_tags(spark, data_dir)))
            .unionByName(stage("ratings_popular", ratings, C.ratings_of_popular(ratings, min_ratings))))


TABLE_COUNTS_SQL = with_clean("""
SELECT 'ratings' AS stage, (SELECT count(*) FROM movie_ratings)::BIGINT AS rows_raw,
       (SELECT count(*) FROM clean_ratings)::BIGINT AS rows_clean
UNION ALL SELECT 'movies', (SELECT count(*) FROM movie_catalog), (SELECT count(*) FROM clean_catalog)
UNION ALL SELECT 'tags', (SELECT count(*) FROM movie_tags), (SELECT count(*) FROM clean_tags)
UNION ALL SELECT 'ratings_popular', (SELECT count(*) FROM clean_ratings),
  (SELECT count(*) FROM clean_ratings WHERE movieId IN
     (SELECT movieId FROM clean_ratings GROUP BY movieId HAVING count(*) >= 50))""")


def distinct_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct users and movies of each clean source and of the served lists."""
    def counts(name: str, df: DataFrame, users: bool = True) -> DataFrame:
        u = F.countDistinct("userId") if users else F.lit(None).cast("bigint")
        return df.agg(F.lit(name).alias("source"), u.alias("n_users"),
                      F.countDistinct("movieId").alias("n_movies"))

    t = inputs.tables(spark, data_dir)
    return (counts("ratings", inputs.clean_ratings(spark, data_dir))
            .unionByName(counts("catalog", inputs.clean_catalog(spark, data_dir, False), users=False))
            .unionByName(counts("tags", inputs.clean_tags(spark, data_dir)))
            .unionByName(counts("served_recs", t.served_recs())))


DISTINCT_COUNTS_SQL = with_clean("""
SELECT 'ratings' AS source, count(DISTINCT userId)::BIGINT AS n_users, count(DISTINCT movieId)::BIGINT AS n_movies
FROM clean_ratings
UNION ALL SELECT 'catalog', NULL, count(DISTINCT movieId) FROM clean_catalog
UNION ALL SELECT 'tags', count(DISTINCT userId), count(DISTINCT movieId) FROM clean_tags
UNION ALL SELECT 'served_recs', count(DISTINCT userId), count(DISTINCT movieId) FROM served_recs""")


def user_rating_bias(spark: SparkSession, data_dir: str) -> DataFrame:
    """How far each user's mean clean rating lies from the mean of all clean ratings."""
    clean = inputs.clean_ratings(spark, data_dir)
    users = clean.groupBy("userId").agg(F.count("*").alias("n_ratings"), F.avg("rating").alias("mean_rating"))
    overall = users.agg((F.sum(F.col("n_ratings") * F.col("mean_rating")) / F.sum("n_ratings")).alias("overall"))
    return attach_row(users, overall).select(
        "userId", "n_ratings", "mean_rating", (F.col("mean_rating") - F.col("overall")).alias("bias"))


USER_RATING_BIAS_SQL = with_clean("""
SELECT userId, count(*)::BIGINT AS n_ratings, avg(rating) AS mean_rating,
       avg(rating) - (SELECT avg(rating) FROM clean_ratings) AS bias
FROM clean_ratings GROUP BY userId""")
