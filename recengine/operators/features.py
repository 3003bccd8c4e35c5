"""Item features: tag aggregation into text, the enriched catalogue, word
1-2-gram TF-IDF, and hashed genre term frequencies with their IDF.

All vectors are kept in long form (movieId, term, weight): a sparse matrix as a
table, so the vocabulary never has to fit in one row or on the driver.
"""

from __future__ import annotations

from pyspark.ml.feature import HashingTF
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from recengine.functions import bigrams, genre_terms, strip_space, word_tokens
from recengine.operators.common import attach_row, bounded_broadcast

GENRE_BUCKETS = 20
MIN_TAG_USERS = 3


def kept_tags(tags: DataFrame, catalog: DataFrame, min_users: int = MIN_TAG_USERS) -> DataFrame:
    """(movieId, tag, n_users) used by at least ``min_users`` users, catalogue movies only.

    Clean tags hold one row per (userId, movieId, tag), so a row count is the
    number of distinct users; partial aggregation keeps hot movies cheap.
    """
    counts = (tags.groupBy("movieId", "tag").agg(F.count(F.lit(1)).alias("n_users"))
              .filter(F.col("n_users") >= min_users))
    return counts.join(catalog.select("movieId"), "movieId", "left_semi")


def enriched_catalog(catalog: DataFrame, tags: DataFrame, min_users: int = MIN_TAG_USERS) -> DataFrame:
    """Catalogue with genres_clean, tags_text (kept tags, code-point order) and features."""
    text = (kept_tags(tags, catalog, min_users).groupBy("movieId")
            .agg(F.array_join(F.sort_array(F.collect_list("tag")), " ").alias("tags_text")))
    genres_clean = F.coalesce(F.regexp_replace("genres", r"\|", " "), F.lit(""))
    tags_text = F.coalesce("tags_text", F.lit(""))
    return (catalog.join(text, "movieId", "left")
            .select("movieId", "title", "genres", genres_clean.alias("genres_clean"),
                    tags_text.alias("tags_text"))
            .withColumn("features", strip_space(F.concat_ws(" ", "genres_clean", "tags_text"))))


def filled_catalog(stored: DataFrame) -> DataFrame:
    """A stored catalogue with every column of the enriched one.

    Missing text columns are derived from the genres or empty; ``movieId``, ``title``
    and ``genres`` stay as stored, and are null where the table lacks them.
    """
    def column(name: str, default: Column) -> Column:
        return F.col(name) if name in stored.columns else default

    genres = column("genres", F.lit(None).cast("string"))
    genres_clean = column("genres_clean", F.coalesce(F.regexp_replace(genres, r"\|", " "), F.lit("")))
    return stored.select(
        column("movieId", F.lit(None)).cast("long").alias("movieId"), column("title", F.lit(None)).cast("string").alias("title"),
        genres.alias("genres"), genres_clean.alias("genres_clean"),
        F.coalesce(column("tags_text", F.lit("")), F.lit("")).alias("tags_text"),
        strip_space(F.coalesce(column("features", genres_clean), F.lit(""))).alias("features"))


def tag_coverage(enriched: DataFrame, kept: DataFrame) -> DataFrame:
    """Number and percent of movies with tag text, and the kept (movie, tag) pairs.
    The percentage is null for an empty catalogue."""
    m = enriched.agg(F.count(F.lit(1)).alias("n_movies"),
                     F.count_if(F.col("tags_text") != "").alias("n_with_tags"))
    p = kept.agg(F.count(F.lit(1)).alias("n_tag_pairs"))
    return attach_row(m, p).select(
        "n_movies", "n_with_tags",
        F.try_divide(F.lit(100.0) * F.col("n_with_tags"), F.col("n_movies")).alias("pct_with_tags"),
        "n_tag_pairs")


def term_counts(docs: DataFrame, id_col: str = "movieId", text_col: str = "features") -> DataFrame:
    """(id, term, tf): counts of word unigrams and bigrams per document.

    Tokens are computed once per document, then unigrams and bigrams are taken
    from that array, so long texts cost time linear in their length.
    """
    toks = docs.select(id_col, word_tokens(F.col(text_col)).alias("_toks"))
    return (toks.select(id_col, F.explode(F.concat("_toks", bigrams("_toks"))).alias("term"))
            .groupBy(id_col, "term").agg(F.count(F.lit(1)).cast("double").alias("tf")))


def smooth_idf(tf: DataFrame, n_docs: DataFrame) -> DataFrame:
    """(term, df, idf) with idf = ln((1 + n) / (1 + df)) + 1; ``n_docs`` is one row (n)."""
    df = tf.groupBy("term").agg(F.count(F.lit(1)).alias("df"))
    return attach_row(df, n_docs).select(
        "term", "df", (F.log((F.lit(1.0) + F.col("n")) / (F.lit(1.0) + F.col("df"))) + 1.0).alias("idf"))


def l2_normalize(vectors: DataFrame, id_col: str, value: str = "raw") -> DataFrame:
    """Divide each value by the L2 norm of its vector (rows of one id); null when
    all its values are 0."""
    norm = F.sqrt(F.sum(F.col(value) * F.col(value)).over(Window.partitionBy(id_col)))
    return vectors.withColumn("weight", F.try_divide(F.col(value), norm)).drop(value)


def tfidf(enriched: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Unit-length 1-2-gram TF-IDF of the features text.

    Returns (vectors: movieId, term, weight; idf: term, df, idf). The idf table
    holds the catalogue's vocabulary, bounded by the catalogue, and is broadcast
    after a size check so frequent terms do not skew the join.
    """
    tf = term_counts(enriched)
    n_docs = enriched.agg(F.count(F.lit(1)).alias("n"))
    idf = smooth_idf(tf, n_docs)
    raw = (tf.join(bounded_broadcast(idf.select("term", "idf")), "term")
           .select("movieId", "term", (F.col("tf") * F.col("idf")).alias("raw")))
    return l2_normalize(raw, "movieId"), idf


def hashed_genre_tf(catalog: DataFrame, buckets: int = GENRE_BUCKETS) -> DataFrame:
    """(movieId, bucket, tf): genre terms hashed into ``buckets`` with MurmurHash3
    (x86, 32-bit, seed 42), non-negative remainder; colliding genres add up."""
    hasher = HashingTF(numFeatures=buckets, inputCol="terms", outputCol="vec")
    terms = catalog.select("movieId", genre_terms("genres").alias("terms"))
    arr = hasher.transform(terms).select("movieId", vector_to_array("vec").alias("a"))
    return (arr.select("movieId", F.posexplode("a").alias("bucket", "tf"))
            .filter(F.col("tf") > 0)
            .select("movieId", F.col("bucket").cast("int"), "tf"))


def genre_idf(tf: DataFrame, catalog: DataFrame, buckets: int = GENRE_BUCKETS) -> DataFrame:
    """(bucket, df, idf) for every bucket, idf = ln((m + 1) / (df + 1))."""
    m = catalog.agg(F.count(F.lit(1)).alias("m"))
    df = tf.groupBy("bucket").agg(F.count(F.lit(1)).alias("df"))
    all_buckets = m.select(F.explode(F.sequence(F.lit(0), F.lit(buckets - 1))).alias("bucket"), "m")
    return (all_buckets.join(df, "bucket", "left")
            .select("bucket", F.coalesce("df", F.lit(0)).cast("bigint").alias("df"),
                    F.log((F.col("m") + 1.0) / (F.coalesce("df", F.lit(0)) + 1.0)).alias("idf")))


def genre_tfidf(tf: DataFrame, idf: DataFrame) -> DataFrame:
    """(movieId, bucket, weight): unit-length hashed genre TF-IDF, zero weights dropped."""
    raw = (tf.join(F.broadcast(idf.select("bucket", "idf")), "bucket")  # at most `buckets` rows
           .select("movieId", "bucket", (F.col("tf") * F.col("idf")).alias("raw")))
    out = l2_normalize(raw, "movieId")
    return out.filter(F.col("weight").isNotNull() & ~F.isnan("weight") & (F.col("weight") != 0))
