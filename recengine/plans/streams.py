"""Streaming jobs run to completion over a data folder.

Each call processes whatever the source holds that its checkpoint has not yet
seen, then returns the current result; a second call resumes from the
checkpoint, so nothing is lost or counted twice.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from recengine.plans.cleaning_sql import with_clean
from recengine.plans.outputs import output_root
from recengine.streaming import ratings as R


def _paths(spark: SparkSession, data_dir: str, name: str, out_root: str | None) -> tuple[str, str]:
    root = output_root(spark, out_root, data_dir, growing=True)
    return f"{root}/streams/{name}/data", f"{root}/streams/{name}/checkpoint"


def ratings_stream_upsert(spark: SparkSession, data_dir: str, out_root: str | None = None) -> DataFrame:
    """Latest valid rating per (userId, movieId) from the ratings log read as a stream."""
    sink, ckpt = _paths(spark, data_dir, "ratings_upsert", out_root)
    R.stream_upserts(spark, f"{data_dir.rstrip('/')}/movie_ratings.parquet", sink, ckpt)
    return R.upserted_table(spark, sink)


RATINGS_STREAM_UPSERT_SQL = with_clean("SELECT * FROM clean_ratings")


def stream_movie_rating_stats(spark: SparkSession, data_dir: str, out_root: str | None = None) -> DataFrame:
    """Per-movie count and mean of the latest valid ratings, maintained from a stream."""
    sink, ckpt = _paths(spark, data_dir, "movie_deltas", out_root)
    R.stream_movie_deltas(spark, f"{data_dir.rstrip('/')}/movie_ratings.parquet", sink, ckpt)
    return R.movie_stats(spark, sink)


STREAM_MOVIE_RATING_STATS_SQL = with_clean("""
SELECT movieId, count(*)::BIGINT AS n_ratings, avg(rating) AS mean_rating FROM clean_ratings GROUP BY movieId""")


def stream_daily_activity(spark: SparkSession, data_dir: str, out_root: str | None = None) -> DataFrame:
    """Daily valid events, distinct users and distinct movies, late rows in their own day."""
    sink, ckpt = _paths(spark, data_dir, "daily_activity", out_root)
    R.stream_daily_counts(spark, f"{data_dir.rstrip('/')}/movie_ratings.parquet", sink, ckpt)
    return R.daily_counts(spark, sink)


STREAM_DAILY_ACTIVITY_SQL = """
SELECT (to_timestamp("timestamp")::DATE) AS day, count(*)::BIGINT AS n_events,
       count(DISTINCT userId)::BIGINT AS n_users, count(DISTINCT movieId)::BIGINT AS n_movies
FROM movie_ratings
WHERE userId IS NOT NULL AND movieId IS NOT NULL AND rating IS NOT NULL AND NOT isnan(rating)
  AND rating >= 0 AND rating <= 5
GROUP BY 1"""


def stream_tag_counts(spark: SparkSession, data_dir: str, min_users: int = 3,
                      out_root: str | None = None) -> DataFrame:
    """Distinct users per (movie, normalised tag), pairs with at least three users."""
    sink, ckpt = _paths(spark, data_dir, "tag_users", out_root)
    R.stream_tag_users(spark, f"{data_dir.rstrip('/')}/movie_tags.parquet", sink, ckpt)
    return R.tag_users(spark, sink, min_users)


STREAM_TAG_COUNTS_SQL = with_clean("""
SELECT movieId, tag, count(*)::BIGINT AS n_users FROM clean_tags GROUP BY movieId, tag HAVING count(*) >= 3""")
