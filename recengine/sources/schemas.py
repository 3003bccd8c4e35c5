"""Explicit schemas of the source tables and of the written artifacts."""

from pyspark.sql.types import (
    ArrayType,
    DoubleType,
    FloatType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

RATINGS_SCHEMA = StructType([
    StructField("userId", LongType()),
    StructField("movieId", LongType()),
    StructField("rating", DoubleType()),
    StructField("timestamp", LongType()),
])

CATALOG_SCHEMA = StructType([
    StructField("movieId", LongType()),
    StructField("title", StringType()),
    StructField("genres", StringType()),
])

TAGS_SCHEMA = StructType([
    StructField("userId", LongType()),
    StructField("movieId", LongType()),
    StructField("tag", StringType()),
    StructField("timestamp", LongType()),
])

SERVED_RECS_SCHEMA = StructType([
    StructField("userId", LongType()),
    StructField("rank", IntegerType()),
    StructField("movieId", LongType()),
    StructField("title", StringType()),
    StructField("genres", StringType()),
    StructField("score", FloatType()),
])

RATED_ENTRY = StructType([
    StructField("movieId", LongType()),
    StructField("rating", DoubleType()),
])

PROFILE_REQUEST_SCHEMA = StructType([
    StructField("request_id", LongType()),
    StructField("name", StringType()),
    StructField("genres", ArrayType(StringType())),
    StructField("ratings", ArrayType(RATED_ENTRY)),
    StructField("requested_at", TimestampType()),
])

PROFILE_TARGET_SCHEMA = StructType([
    StructField("userId", LongType()),
    StructField("name", StringType()),
])

TITLE_SEARCH_SCHEMA = StructType([
    StructField("search_id", LongType()),
    StructField("q", StringType()),
    StructField("max_results", IntegerType()),
    StructField("searched_at", TimestampType()),
])

ENRICHED_CATALOG_SCHEMA = StructType([
    StructField("movieId", LongType()),
    StructField("title", StringType()),
    StructField("genres", StringType()),
    StructField("genres_clean", StringType()),
    StructField("tags_text", StringType()),
    StructField("features", StringType()),
])

RECEIPT_SCHEMA = StructType([
    StructField("userId", LongType()),
    StructField("source", StringType()),
    StructField("n_deleted", LongType()),
])

METRICS_SCHEMA = StructType([
    StructField("rmse", DoubleType()),
    StructField("coverage_pct", DoubleType()),
    StructField("n_users", LongType()),
    StructField("n_movies", LongType()),
    StructField("n_popular_films", LongType()),
    StructField("min_ratings_filter", LongType()),
    StructField("reg_param", DoubleType()),
    StructField("rank", LongType()),
    StructField("n_recommendations", LongType()),
    StructField("trained_at", StringType()),
])

HISTORY_ENTRY = StructType([
    StructField("movieId", LongType()),
    StructField("title", StringType()),
    StructField("genres", StringType()),
    StructField("rating", DoubleType()),
])

SERVED_ENTRY = StructType([
    StructField("rank", IntegerType()),
    StructField("movieId", LongType()),
    StructField("title", StringType()),
    StructField("genres", StringType()),
    StructField("score", DoubleType()),
])

CONTENT_ENTRY = StructType([
    StructField("movieId", LongType()),
    StructField("title", StringType()),
    StructField("genres", StringType()),
    StructField("score", DoubleType()),
])

KNN_ENTRY = StructType([
    StructField("movieId", LongType()),
    StructField("title", StringType()),
    StructField("genres", StringType()),
    StructField("score", DoubleType()),
    StructField("votes", LongType()),
])

PROFILE_SCHEMA = StructType([
    StructField("userId", LongType()),
    StructField("name", StringType()),
    StructField("n_rated", IntegerType()),
    StructField("favorite_genres", ArrayType(StringType())),
    StructField("history", ArrayType(HISTORY_ENTRY)),
    StructField("als", ArrayType(SERVED_ENTRY)),
    StructField("content_based", ArrayType(CONTENT_ENTRY)),
    StructField("knn", ArrayType(KNN_ENTRY)),
])
