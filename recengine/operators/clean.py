"""Cleaning of the ratings log, the catalogue and user tags.

Clean ratings keep one row per (userId, movieId): the latest timestamp, then
the larger rating. The choice is deterministic, so a re-run or a recomputed
partition gives the same rows whatever the input order.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from recengine.functions import normalize_tag

MIN_RATING = 0.0
MAX_RATING = 5.0
TASK_ROWS = 1_000_000  # ratings that one task holds at most, about


def rating_problem() -> F.Column:
    """Reason a raw rating row is invalid, null when it is valid."""
    r = F.col("rating")
    return (F.when(F.col("userId").isNull(), F.lit("null userId"))
            .when(F.col("movieId").isNull(), F.lit("null movieId"))
            .when(r.isNull(), F.lit("null rating"))
            .when(F.isnan(r), F.lit("rating is NaN"))
            .when((r < MIN_RATING) | (r > MAX_RATING), F.lit("rating out of range")))


def valid_ratings(raw: DataFrame) -> DataFrame:
    """Rows with all keys present and 0 <= rating <= 5."""
    r = F.col("rating")
    return raw.filter(F.col("userId").isNotNull() & F.col("movieId").isNotNull()
                      & r.isNotNull() & ~F.isnan(r) & (r >= MIN_RATING) & (r <= MAX_RATING))


def quarantine_ratings(raw: DataFrame) -> DataFrame:
    """Invalid rating rows with the first failing check as ``reason``."""
    return (raw.withColumn("reason", rating_problem())
            .filter(F.col("reason").isNotNull()))


def latest_per_pair(valid: DataFrame) -> DataFrame:
    """One row per (userId, movieId): largest timestamp, then larger rating.

    A hash aggregate of ``max(struct(timestamp, rating))``: exact repeats and
    re-ratings collapse map-side before the shuffle, no sort is needed, and the
    pair key spreads evenly even when one movie or one user holds a large share
    of the rows. Timestamps are never null, and valid ratings are not null.
    """
    return (valid.groupBy("userId", "movieId")
            .agg(F.max(F.struct("timestamp", "rating")).alias("_w"))
            .select("userId", "movieId", F.col("_w.rating").alias("rating"),
                    F.col("_w.timestamp").alias("timestamp")))


def clean_ratings(raw: DataFrame) -> DataFrame:
    """Valid ratings, one per (userId, movieId).

    Hardly any pair comes twice, so combining them where they are read would keep all
    pairs of a file part in memory for little. They are dealt by pair first, into as many
    tasks as the rows need (Parquet files are counted without reading them).
    """
    rows = raw.select("userId", "movieId", "rating", "timestamp")
    parts = max(raw.sparkSession.sparkContext.defaultParallelism, math.ceil(raw.count() / TASK_ROWS))
    return latest_per_pair(valid_ratings(rows).repartition(parts, "userId", "movieId"))


def clean_catalog(raw: DataFrame) -> DataFrame:
    """One row per movieId with a title: smallest title, then smallest genres
    (null genres last); title and genres kept as stored."""
    w = Window.partitionBy("movieId").orderBy(
        F.col("title").asc(), F.col("genres").asc_nulls_last())
    return (raw.filter(F.col("movieId").isNotNull() & F.col("title").isNotNull())
            .withColumn("_k", F.row_number().over(w))
            .filter(F.col("_k") == 1)
            .select("movieId", "title", "genres"))


def clean_tags(raw: DataFrame) -> DataFrame:
    """Normalised tags, one row per (userId, movieId, tag); empty tags dropped.

    The text 'NA' is a tag, not a missing value.
    """
    return (raw.filter(F.col("movieId").isNotNull() & F.col("tag").isNotNull())
            .select("userId", "movieId", normalize_tag("tag").alias("tag"))
            .filter(F.col("tag") != "")
            .dropDuplicates(["userId", "movieId", "tag"]))


def popular_movies(clean: DataFrame, min_ratings: int = 50) -> DataFrame:
    """Movies with at least ``min_ratings`` clean ratings (map-side partial counts)."""
    return (clean.groupBy("movieId").agg(F.count(F.lit(1)).alias("n_ratings"))
            .filter(F.col("n_ratings") >= min_ratings))


def ratings_of_popular(clean: DataFrame, min_ratings: int = 50) -> DataFrame:
    """Clean ratings restricted to popular movies by a semi join."""
    keys = popular_movies(clean, min_ratings).select("movieId")
    return clean.join(keys, "movieId", "left_semi")
