"""Descriptive statistics of clean ratings: counts, distributions, activity,
cold start, genre and title popularity, per-user history and genres.

Counts use partial (map-side) aggregation, so a movie holding a large share of
the rows costs one pre-aggregated row per map task. Global rankings run only on
results bounded by the catalogue (genres, titles) and so fit one partition.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from recengine.functions import genre_list
from recengine.operators.common import attach_row

N_BINS = 60


def with_catalog(clean: DataFrame, catalog: DataFrame) -> DataFrame:
    """Ratings of catalogue movies with title and genres (inner join)."""
    return clean.join(catalog.select("movieId", "title", "genres"), "movieId")


def ratings_per_user(clean: DataFrame) -> DataFrame:
    return clean.groupBy("userId").agg(F.count(F.lit(1)).alias("n_ratings"))


def ratings_per_movie(clean: DataFrame) -> DataFrame:
    return clean.groupBy("movieId").agg(F.count(F.lit(1)).alias("n_ratings"))


def movie_rating_stats(clean: DataFrame, catalog: DataFrame) -> DataFrame:
    """Every catalogue movie with its number and mean of clean ratings."""
    per_movie = clean.groupBy("movieId").agg(
        F.count(F.lit(1)).alias("n_ratings"), F.avg("rating").alias("mean_rating"))
    return (catalog.select("movieId", "title", "genres")
            .join(per_movie, "movieId", "left")
            .select("movieId", "title", "genres",
                    F.coalesce("n_ratings", F.lit(0)).cast("bigint").alias("n_ratings"),
                    "mean_rating"))


def genre_vocabulary(catalog: DataFrame) -> DataFrame:
    """Distinct genres as written, with the number of movies carrying each."""
    return (catalog.select("movieId", F.explode(F.array_distinct(genre_list("genres"))).alias("genre"))
            .groupBy("genre").agg(F.count(F.lit(1)).alias("n_movies")))


def rating_distribution(clean: DataFrame) -> DataFrame:
    """Count and share of each rating value."""
    counts = clean.groupBy("rating").agg(F.count(F.lit(1)).alias("n"))
    total = F.sum("n").over(Window.partitionBy())
    return counts.select("rating", "n", (F.col("n") / total).alias("share"))


def global_mean_rating(clean: DataFrame) -> DataFrame:
    """Count-weighted mean over the rating distribution (the plain mean)."""
    dist = clean.groupBy("rating").agg(F.count(F.lit(1)).alias("c"))
    return dist.agg(F.sum("c").cast("bigint").alias("n"),
                    (F.sum(F.col("rating") * F.col("c")) / F.sum("c")).alias("mean_rating"))


def _count_stats(counts: DataFrame, entity: str) -> DataFrame:
    c = F.col("n_ratings")
    return counts.agg(
        F.lit(entity).alias("entity"),
        F.count(F.lit(1)).alias("n_entities"),
        F.percentile(c, 0.5).alias("median"),
        F.avg(c).alias("mean"),
        F.min(c).alias("min_count"),
        F.max(c).alias("max_count"))


def activity_stats(clean: DataFrame) -> DataFrame:
    """Exact median, mean, min and max of ratings per user and per movie."""
    return _count_stats(ratings_per_user(clean), "user").unionByName(
        _count_stats(ratings_per_movie(clean), "movie"))


def _histogram(counts: DataFrame, entity: str, clip: int, n_bins: int) -> DataFrame:
    x = counts.select(F.least(F.col("n_ratings"), F.lit(clip)).cast("double").alias("x"))
    edges = x.agg(F.min("x").alias("lo"), F.max("x").alias("hi")).select(
        F.lit(entity).alias("entity"), "lo", "hi", ((F.col("hi") - F.col("lo")) / n_bins).alias("width"))
    binned = attach_row(x, edges)
    # Whole numbers are multiplied before the one division, so edges are met exactly.
    b = F.when(F.col("width") == 0, F.lit(0)).otherwise(
        F.least(F.floor((F.col("x") - F.col("lo")) * n_bins / (F.col("hi") - F.col("lo"))), F.lit(n_bins - 1))).cast("int")
    filled = (binned.groupBy(b.alias("bin")).agg(F.count(F.lit(1)).alias("n")))
    bins = edges.select("entity", "lo", "width",
                        F.explode(F.sequence(F.lit(0), F.lit(n_bins - 1))).alias("bin"))
    return (bins.join(filled, "bin", "left")
            .select("entity", "bin",
                    (F.col("lo") + F.col("bin") * F.col("width")).alias("bin_start"),
                    (F.col("lo") + (F.col("bin") + 1) * F.col("width")).alias("bin_end"),
                    F.coalesce("n", F.lit(0)).cast("bigint").alias("n")))


def activity_histogram(clean: DataFrame, user_clip: int = 500, movie_clip: int = 1000,
                       n_bins: int = N_BINS) -> DataFrame:
    """Equal-width histogram data of clipped per-user and per-movie counts."""
    return _histogram(ratings_per_user(clean), "user", user_clip, n_bins).unionByName(
        _histogram(ratings_per_movie(clean), "movie", movie_clip, n_bins))


def cold_start_report(clean: DataFrame, catalog: DataFrame, user_threshold: int = 20,
                      movie_threshold: int = 5) -> DataFrame:
    """Cold users and cold rated movies, plus unrated catalogue movies. Shares are
    null without ratings."""
    users = ratings_per_user(clean).agg(
        F.lit("user").alias("entity"), F.lit(user_threshold).alias("threshold"),
        F.count(F.lit(1)).alias("n_total"),
        F.count_if(F.col("n_ratings") < user_threshold).alias("n_cold"),
        F.lit(None).cast("bigint").alias("n_unrated_catalogue"))
    per_movie = ratings_per_movie(clean)
    movies = per_movie.agg(
        F.lit("movie").alias("entity"), F.lit(movie_threshold).alias("threshold"),
        F.count(F.lit(1)).alias("n_total"),
        F.count_if(F.col("n_ratings") < movie_threshold).alias("n_cold"))
    unrated = (catalog.select("movieId").join(per_movie.select("movieId"), "movieId", "left_anti")
               .agg(F.count(F.lit(1)).alias("n_unrated_catalogue")))
    movies = attach_row(movies, unrated)
    out = users.unionByName(movies)
    return out.select("entity", F.col("threshold").cast("int"), "n_total", "n_cold",
                      F.try_divide(F.lit(100.0) * F.col("n_cold"), F.col("n_total")).alias("pct_cold"),
                      "n_unrated_catalogue")


def genre_rows(clean: DataFrame, catalog: DataFrame) -> DataFrame:
    """One row per (rating, genre of the rated catalogue movie)."""
    return (with_catalog(clean, catalog)
            .select("userId", "movieId", "rating", "timestamp",
                    F.explode(genre_list("genres")).alias("genre")))


def genre_popularity(clean: DataFrame, catalog: DataFrame) -> DataFrame:
    """Ratings count and mean per genre, ranked by count then name."""
    g = genre_rows(clean, catalog).groupBy("genre").agg(
        F.count(F.lit(1)).alias("n_ratings"), F.avg("rating").alias("mean_rating"))
    w = Window.orderBy(F.col("n_ratings").desc(), F.col("genre").asc())
    return g.select("genre", F.row_number().over(w).alias("rank"), "n_ratings", "mean_rating")


def top_rated_titles(clean: DataFrame, catalog: DataFrame, min_votes: int = 100) -> DataFrame:
    """Mean rating and votes per title (movies sharing a title merged), votes > min."""
    t = (with_catalog(clean, catalog).groupBy("title")
         .agg(F.avg("rating").alias("mean_rating"), F.count(F.lit(1)).alias("votes"))
         .filter(F.col("votes") > min_votes))
    w = Window.orderBy(F.col("mean_rating").desc(), F.col("votes").desc(), F.col("title").asc())
    return t.select(F.row_number().over(w).alias("rank"), "title", "mean_rating", "votes")


def exploration_summary(clean: DataFrame, catalog: DataFrame) -> DataFrame:
    """One row of headline statistics of the clean ratings."""
    base = clean.agg(F.count(F.lit(1)).alias("n_ratings"),
                     F.countDistinct("userId").alias("n_users"),
                     F.countDistinct("movieId").alias("n_movies"),
                     F.avg("rating").alias("mean_rating"))
    users = ratings_per_user(clean).agg(
        F.percentile("n_ratings", 0.5).alias("median_per_user"),
        (F.lit(100.0) * F.avg(F.when(F.col("n_ratings") < 20, 1.0).otherwise(0.0))).alias("pct_users_lt20"))
    movies = ratings_per_movie(clean).agg(
        F.percentile("n_ratings", 0.5).alias("median_per_movie"),
        (F.lit(100.0) * F.avg(F.when(F.col("n_ratings") < 5, 1.0).otherwise(0.0))).alias("pct_movies_lt5"))
    g = genre_rows(clean, catalog).groupBy("genre").agg(
        F.count(F.lit(1)).alias("n"), F.avg("rating").alias("m"))
    genres = g.agg(
        F.min_by("genre", F.struct((-F.col("n")).alias("k"), F.col("genre"))).alias("most_rated_genre"),
        F.min_by("genre", F.struct((-F.col("m")).alias("k"), F.col("genre"))).alias("best_rated_genre"))
    row = attach_row(attach_row(attach_row(base, users), movies), genres)
    return row.select("n_ratings", "n_users", "n_movies", "mean_rating", "median_per_user",
                      "median_per_movie", "pct_movies_lt5", "pct_users_lt20",
                      "most_rated_genre", "best_rated_genre")


def history_top(clean: DataFrame, catalog: DataFrame, n: int = 5) -> DataFrame:
    """Each user's n highest-rated catalogue movies (ties: smaller movieId).

    ``row_number() <= n`` lets Spark insert a partial group limit before the
    shuffle, so a very active user ships at most n rows per map task.
    """
    w = Window.partitionBy("userId").orderBy(F.col("rating").desc(), F.col("movieId").asc())
    return (with_catalog(clean, catalog)
            .withColumn("rank", F.row_number().over(w))
            .filter(F.col("rank") <= n)
            .select("userId", F.col("rank").cast("int"), "movieId", "title", "genres", "rating"))


def favorite_genres(clean: DataFrame, catalog: DataFrame, n: int = 3) -> DataFrame:
    """Each user's n most frequent genres; ties go to the genre seen first
    (smaller movieId, then earlier position in that movie's genres)."""
    rows = (with_catalog(clean, catalog)
            .select("userId", "movieId", F.posexplode(genre_list("genres")).alias("pos", "genre")))
    counts = rows.groupBy("userId", "genre").agg(
        F.count(F.lit(1)).alias("n"),
        F.min(F.struct("movieId", "pos")).alias("first_seen"))
    w = Window.partitionBy("userId").orderBy(F.col("n").desc(), F.col("first_seen").asc())
    return (counts.withColumn("rank", F.row_number().over(w)).filter(F.col("rank") <= n)
            .select("userId", F.col("rank").cast("int"), "genre", "n"))
