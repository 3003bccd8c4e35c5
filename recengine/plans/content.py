"""Content jobs: the enriched catalogue, TF-IDF vectors, hashed genre
features, item-item similarity tables and content-based recommendations."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from recengine.operators import content as CT
from recengine.operators import explore as X
from recengine.operators import features as FT
from recengine.operators import serving as S
from recengine.plans import inputs
from recengine.plans.cleaning_sql import with_clean
from recengine.plans.outputs import log, output_root
from recengine.sources import schemas, sinks

ITEM_ITEM_K = 10
GENRE_NEIGHBOURS_K = 5


def enriched(spark: SparkSession, data_dir: str, min_users: int = FT.MIN_TAG_USERS) -> DataFrame:
    """The enriched catalogue, built lazily (not written)."""
    return FT.enriched_catalog(inputs.clean_catalog(spark, data_dir, False),
                               inputs.clean_tags(spark, data_dir), min_users)


def movie_features_export(spark: SparkSession, data_dir: str, min_users: int = FT.MIN_TAG_USERS,
                          out_root: str | None = None) -> DataFrame:
    """Build and publish the enriched catalogue; log how many movies got tag text."""
    path = sinks.publish(enriched(spark, data_dir, min_users), output_root(spark, out_root, data_dir),
                         "movies_enriched", sort_within=["movieId"])
    out = spark.read.schema(schemas.ENRICHED_CATALOG_SCHEMA).parquet(path)
    row = out.agg(F.count(F.lit(1)).alias("n"), F.count_if(F.col("tags_text") != "").alias("t")).first()
    log.info("enriched catalogue: %d of %d movies have tag text (%.2f%%)", row["t"], row["n"],
             100.0 * row["t"] / row["n"] if row["n"] else 0.0)
    return out


def read_catalog(spark: SparkSession, root: str, data_dir: str | None = None) -> DataFrame:
    """The catalogue for content jobs: the enriched one last published under ``root``,
    else the clean plain one of ``data_dir``, else no rows. Columns that the table
    lacks are filled. Only reads, and builds nothing from raw tags."""
    path = sinks.latest_version(spark, root, "movies_enriched")
    if path:
        return FT.filled_catalog(spark.read.parquet(path))
    if data_dir and sinks.exists(spark, f"{data_dir.rstrip('/')}/movie_catalog.parquet"):
        return FT.filled_catalog(inputs.clean_catalog(spark, data_dir, False))
    return spark.createDataFrame([], schemas.ENRICHED_CATALOG_SCHEMA)


def load_catalog(spark: SparkSession, data_dir: str, out_root: str | None = None) -> DataFrame:
    """The enriched catalogue as published, which is done first if nothing is there yet."""
    root = output_root(spark, out_root, data_dir)
    if not sinks.latest_version(spark, root, "movies_enriched"):
        movie_features_export(spark, data_dir, out_root=root)
    return read_catalog(spark, root, data_dir)


ENRICHED_CTE = r"""kept AS (
  SELECT movieId, tag FROM clean_tags WHERE movieId IN (SELECT movieId FROM clean_catalog)
  GROUP BY movieId, tag HAVING count(*) >= 3),
tt AS (SELECT movieId, string_agg(tag, ' ' ORDER BY tag) AS tags_text FROM kept GROUP BY movieId),
enriched AS (
  SELECT c.movieId, c.title, c.genres, coalesce(replace(c.genres, '|', ' '), '') AS genres_clean,
         coalesce(tt.tags_text, '') AS tags_text,
         regexp_replace(coalesce(replace(c.genres, '|', ' '), '') || ' ' || coalesce(tt.tags_text, ''),
                        '^[\t\n\x{0B}\f\r\x{1C}-\x{1F}\x{85}\p{Z}]+|[\t\n\x{0B}\f\r\x{1C}-\x{1F}\x{85}\p{Z}]+$',
                        '', 'g') AS features
  FROM clean_catalog c LEFT JOIN tt ON c.movieId = tt.movieId)"""

TFIDF_CTE = r"""toks AS (
  SELECT movieId, regexp_extract_all(lower(features), '[\p{L}\p{N}_]{2,}') AS t FROM enriched),
terms AS (
  SELECT movieId, unnest(t || list_transform(range(1, len(t)), lambda i: t[i] || ' ' || t[i + 1])) AS term
  FROM toks),
tf AS (SELECT movieId, term, count(*)::DOUBLE AS tf FROM terms GROUP BY movieId, term),
dfs AS (SELECT term, count(*) AS df FROM tf GROUP BY term),
raw AS (
  SELECT tf.movieId, tf.term,
         tf.tf * (ln((1 + (SELECT count(*) FROM enriched)) / (1 + dfs.df)) + 1) AS raw
  FROM tf JOIN dfs ON tf.term = dfs.term),
tfidf AS (SELECT movieId, term, raw / sqrt(sum(raw * raw) OVER (PARTITION BY movieId)) AS weight FROM raw)"""

MOVIE_FEATURES_EXPORT_SQL = with_clean("SELECT * FROM enriched", ENRICHED_CTE)


def tag_enrichment_coverage(spark: SparkSession, data_dir: str,
                            min_users: int = FT.MIN_TAG_USERS) -> DataFrame:
    """Movies of the enriched catalogue with tag text, as number and percent."""
    catalog = inputs.clean_catalog(spark, data_dir, False)
    tags = inputs.clean_tags(spark, data_dir)
    return FT.tag_coverage(FT.enriched_catalog(catalog, tags, min_users),
                           FT.kept_tags(tags, catalog, min_users))


LOAD_CATALOG_SQL = MOVIE_FEATURES_EXPORT_SQL

TAG_ENRICHMENT_COVERAGE_SQL = with_clean("""
SELECT count(*)::BIGINT AS n_movies, count(*) FILTER (WHERE tags_text <> '')::BIGINT AS n_with_tags,
       100.0 * count(*) FILTER (WHERE tags_text <> '') / count(*) AS pct_with_tags,
       (SELECT count(*) FROM kept)::BIGINT AS n_tag_pairs
FROM enriched""", ENRICHED_CTE)


def tfidf_terms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Unit-length word 1-2-gram TF-IDF weights of every movie's features text."""
    vectors, _ = FT.tfidf(enriched(spark, data_dir))
    return vectors.select("movieId", "term", "weight")


TFIDF_TERMS_SQL = with_clean("SELECT movieId, term, weight FROM tfidf", ENRICHED_CTE, TFIDF_CTE)


def similar_movies_tfidf(spark: SparkSession, data_dir: str, k: int = ITEM_ITEM_K) -> DataFrame:
    """For every movie, the k most similar other movies by TF-IDF cosine (> 0)."""
    e = enriched(spark, data_dir)
    vectors, _ = FT.tfidf(e)
    return CT.item_item(vectors, e, k, positive_only=True)


SIMILAR_MOVIES_TFIDF_SQL = with_clean("""
, sims AS (
  SELECT a.movieId, b.movieId AS other, sum(a.weight * b.weight) AS sim
  FROM tfidf a JOIN tfidf b ON a.term = b.term AND a.movieId <> b.movieId
  GROUP BY a.movieId, b.movieId)
SELECT movieId, rank::INT AS rank, other AS similar_movieId, sim AS similarity FROM (
  SELECT *, row_number() OVER (PARTITION BY movieId ORDER BY round(sim, 4) DESC, other) AS rank
  FROM sims WHERE sim > 0) x
WHERE rank <= 10""", ENRICHED_CTE, TFIDF_CTE)


def hashed_genre_tf(spark: SparkSession, data_dir: str) -> DataFrame:
    """Genre term counts per movie in 20 MurmurHash3 buckets."""
    return FT.hashed_genre_tf(inputs.clean_catalog(spark, data_dir, False))


def genre_idf_weights(spark: SparkSession, data_dir: str) -> DataFrame:
    """IDF of each hashed genre bucket, ln((m + 1) / (df + 1))."""
    catalog = inputs.clean_catalog(spark, data_dir, False)
    return FT.genre_idf(FT.hashed_genre_tf(catalog), catalog)


def genre_tfidf_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Unit-length hashed genre TF-IDF vectors."""
    catalog = inputs.clean_catalog(spark, data_dir, False)
    tf = FT.hashed_genre_tf(catalog)
    return FT.genre_tfidf(tf, FT.genre_idf(tf, catalog))


def similar_movies_by_genre(spark: SparkSession, data_dir: str, k: int = GENRE_NEIGHBOURS_K) -> DataFrame:
    """For every movie, the k most similar other movies by hashed genre cosine;
    zero similarities fill short lists."""
    catalog = inputs.clean_catalog(spark, data_dir, False)
    tf = FT.hashed_genre_tf(catalog)
    vectors = FT.genre_tfidf(tf, FT.genre_idf(tf, catalog))
    return CT.item_item(vectors, catalog, k, positive_only=False, term_col="bucket")


def favorites_of(clean: DataFrame, catalog: DataFrame, users: DataFrame) -> DataFrame:
    """(userId, movieId) of each listed user's favourite: rank 1 of the history."""
    rated = clean.join(users.select("userId"), "userId", "left_semi")
    return (X.history_top(rated, catalog, 1).select("userId", "movieId"))


def content_from_favorite(spark: SparkSession, data_dir: str, k: int = 10) -> DataFrame:
    """For each target user, k unrated movies most similar to the favourite movie."""
    clean = inputs.clean_ratings(spark, data_dir)
    e = enriched(spark, data_dir)
    vectors, _ = FT.tfidf(e)
    targets = inputs.tables(spark, data_dir).profile_targets()
    favs = favorites_of(clean, inputs.clean_catalog(spark, data_dir), targets)
    return CT.from_favorite(favs, clean, vectors, e, k)


CONTENT_FROM_FAVORITE_SQL = with_clean("""
, fav AS (
  SELECT userId, movieId AS fav FROM (
    SELECT r.userId, r.movieId,
           row_number() OVER (PARTITION BY r.userId ORDER BY r.rating DESC, r.movieId) AS k
    FROM clean_ratings r JOIN clean_catalog c ON r.movieId = c.movieId
    WHERE r.userId IN (SELECT userId FROM profile_targets)) x
  WHERE k = 1),
cand AS (
  SELECT f.userId, f.fav, e.movieId, e.title, e.genres FROM fav f CROSS JOIN enriched e
  WHERE NOT EXISTS (SELECT 1 FROM clean_ratings r WHERE r.userId = f.userId AND r.movieId = e.movieId)),
pair AS (
  SELECT f.userId, b.movieId, sum(a.weight * b.weight) AS s
  FROM fav f JOIN tfidf a ON a.movieId = f.fav JOIN tfidf b ON a.term = b.term
  GROUP BY f.userId, b.movieId),
sc AS (
  SELECT c.userId, c.movieId, c.title, c.genres, coalesce(p.s, 0.0) AS score
  FROM cand c LEFT JOIN pair p ON p.userId = c.userId AND p.movieId = c.movieId)
SELECT userId, rank::INT AS rank, movieId, title, genres, round(score, 4) AS score FROM (
  SELECT *, row_number() OVER (PARTITION BY userId ORDER BY round(score, 4) DESC, movieId) AS rank
  FROM sc) x
WHERE rank <= 10""", ENRICHED_CTE, TFIDF_CTE)


def content_from_profile(spark: SparkSession, data_dir: str, k: int = 10) -> DataFrame:
    """For each accepted request, k unrated movies most similar to its profile text."""
    e = enriched(spark, data_dir)
    vectors, idf = FT.tfidf(e)
    requests = S.accepted_requests(inputs.tables(spark, data_dir).profile_requests())
    return CT.from_profile(requests, vectors, idf, e, k)


CONTENT_FROM_PROFILE_SQL = with_clean("""
, req AS (
  SELECT * FROM profile_requests
  WHERE name IS NOT NULL AND genres IS NOT NULL AND len(list_filter(genres, lambda g: g IS NULL)) = 0
    AND ratings IS NOT NULL
    AND len(list_filter(ratings, lambda e: e IS NULL OR e.movieId IS NULL OR e.rating IS NULL)) = 0),
entries AS (
  SELECT request_id, i, ratings[i].movieId AS movieId, ratings[i].rating AS rating
  FROM (SELECT request_id, ratings, generate_subscripts(ratings, 1) AS i FROM req) x),
parts AS (
  SELECT en.request_id, en.i,
         array_to_string([e.features FOR x IN range(greatest(1, round_even(en.rating, 0))::INT)], ' ') AS part
  FROM entries en JOIN enriched e ON en.movieId = e.movieId),
rated AS (SELECT request_id, string_agg(part, ' ' ORDER BY i) AS rated FROM parts GROUP BY request_id),
qtext AS (
  SELECT q.request_id,
         concat_ws(' ', CASE WHEN len(q.genres) > 0 THEN array_to_string(q.genres, ' ') END, r.rated) AS text
  FROM req q LEFT JOIN rated r ON q.request_id = r.request_id),
qt AS (SELECT request_id, regexp_extract_all(lower(text), '[\\p{L}\\p{N}_]{2,}') AS t FROM qtext),
qterms AS (
  SELECT request_id, unnest(t || list_transform(range(1, len(t)), lambda i: t[i] || ' ' || t[i + 1])) AS term
  FROM qt),
qraw AS (
  SELECT q.request_id, q.term,
         count(*) * (ln((1 + (SELECT count(*) FROM enriched)) / (1 + d.df)) + 1) AS raw
  FROM qterms q JOIN dfs d ON q.term = d.term GROUP BY q.request_id, q.term, d.df),
qv AS (SELECT request_id, term, raw / sqrt(sum(raw * raw) OVER (PARTITION BY request_id)) AS w FROM qraw),
sc AS (
  SELECT qv.request_id, v.movieId, sum(qv.w * v.weight) AS score
  FROM qv JOIN tfidf v ON qv.term = v.term GROUP BY qv.request_id, v.movieId),
ok AS (
  SELECT s.* FROM sc s WHERE s.score > 0 AND NOT EXISTS (
    SELECT 1 FROM entries en WHERE en.request_id = s.request_id AND en.movieId = s.movieId))
SELECT o.request_id, o.rank::INT AS rank, o.movieId, e.title, e.genres,
       array_to_string(list_filter(string_split(e.tags_text, ' '), lambda w: w <> '')[1:6], ', ') AS tags,
       round(o.score, 4) AS score
FROM (SELECT *, row_number() OVER (PARTITION BY request_id ORDER BY round(score, 4) DESC, movieId) AS rank
      FROM ok) o JOIN enriched e ON o.movieId = e.movieId
WHERE o.rank <= 10""", ENRICHED_CTE, TFIDF_CTE)
