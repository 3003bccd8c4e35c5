"""Rating-model jobs: train with a held-out split, gate on RMSE, export top-10
lists and a metrics record; factor tables, held-out predictions, unseen-movie
lists, evaluation, a settings sweep, LSH neighbours, a movie-mean baseline and
the side-by-side comparison of recommenders."""

from __future__ import annotations

import datetime

from pyspark.ml.recommendation import ALSModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from recengine.operators import als as A
from recengine.operators import clean as C
from recengine.operators import explore as X
from recengine.operators import features as FT
from recengine.operators import neighbors as N
from recengine.operators import serving as S
from recengine.operators.common import attach_row
from recengine.operators.factor_hashing import hashed_neighbours
from recengine.operators.topk import blocked_topk
from recengine.plans import inputs
from recengine.plans.content import favorites_of
from recengine.plans.outputs import log, output_root
from recengine.session import job_folder
from recengine.sources import schemas, sinks

MIN_RATINGS = 50
RMSE_GATE = 1.0
N_RECS = 10

_MODELS: dict[tuple, tuple[ALSModel, DataFrame, DataFrame]] = {}
_RATINGS: dict[tuple, DataFrame] = {}


class RmseGateError(RuntimeError):
    """Raised when held-out RMSE exceeds the gate; nothing is exported."""


def trained(spark: SparkSession, data_dir: str, settings: A.AlsSettings = A.AlsSettings(),
            min_ratings: int = MIN_RATINGS) -> tuple[ALSModel, DataFrame, DataFrame]:
    """(model, train, test) for a data folder; fitted once per process, settings
    and state of the input files, so changed ratings give a new model.

    Training data: clean ratings of movies with at least ``min_ratings`` clean
    ratings, split 80/20 by a seeded hash. The split is written out first, so
    the model and every later evaluation read the same materialised rows. Ratings
    are cleaned once for all settings.
    """
    state = sinks.files_state(spark, f"{data_dir.rstrip('/')}/movie_ratings.parquet")
    source = (spark.sparkContext.applicationId, data_dir.rstrip("/"), state)
    key = (*source, settings, min_ratings)
    if key not in _MODELS:
        if source not in _RATINGS:
            _RATINGS[source] = inputs.stored_clean_ratings(spark, data_dir)
        clean = _RATINGS[source]
        kept = C.ratings_of_popular(clean, min_ratings) if min_ratings > 1 else clean
        tagged = kept.withColumn("is_train", F.pmod(
            F.xxhash64("userId", "movieId", F.lit(A.SPLIT_SEED)), F.lit(100)) < A.TRAIN_PERCENT)
        path = job_folder(spark, "als-split")
        tagged.write.parquet(path)
        stored = spark.read.parquet(path)
        train = stored.filter("is_train").drop("is_train")
        test = stored.filter(~F.col("is_train")).drop("is_train")
        _MODELS[key] = (A.fit(train, settings), train, test)
    return _MODELS[key]


def als_factor_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Learned user and movie factor tables."""
    model, _, _ = trained(spark, data_dir)
    return A.factor_tables(model)


def als_predict_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predicted ratings of held-out pairs whose user and movie were trained."""
    model, _, test = trained(spark, data_dir)
    return A.predict_pairs(model, test)


def als_topn_unseen(spark: SparkSession, data_dir: str, k: int = N_RECS) -> DataFrame:
    """For each target user with factors, the k best unrated movies by learned factors."""
    model, _, _ = trained(spark, data_dir)
    targets = inputs.tables(spark, data_dir).profile_targets()
    return A.top_unseen(model, targets, inputs.clean_ratings(spark, data_dir),
                        inputs.clean_catalog(spark, data_dir), k)


def _evaluation(spark: SparkSession, data_dir: str, model: ALSModel, test: DataFrame) -> DataFrame:
    err = A.rmse(A.predict_pairs(model, test))
    recs = A.top_for_all_users(model, N_RECS).agg(F.countDistinct("movieId").alias("n_recommended"))
    cat = inputs.clean_catalog(spark, data_dir, False).agg(F.count(F.lit(1)).alias("n_catalogue"))
    row = attach_row(attach_row(err, recs), cat)
    return row.select("rmse", "n_test", "n_recommended", "n_catalogue",
                      F.round(F.lit(100.0) * F.col("n_recommended") / F.col("n_catalogue"), 2)
                      .alias("coverage_pct"))


def evaluate_als(spark: SparkSession, data_dir: str) -> DataFrame:
    """Held-out RMSE and catalogue coverage of the top-10 lists for all users."""
    model, _, test = trained(spark, data_dir)
    return _evaluation(spark, data_dir, model, test)


SWEEP = [  # run, nonnegative, regularisation, rank, minimum ratings per movie
    (1, True, 0.1, 10, 1),
    (2, True, 0.3, 10, 50),
    (3, False, 0.1, 10, 50),
    (4, False, 0.1, 20, 20),
    (5, False, 0.1, 20, 50),
]


def als_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Held-out RMSE and distinct recommended movies of five recorded settings."""
    rows = None
    for run, nonneg, reg, rank, min_r in SWEEP:
        settings = A.AlsSettings(rank=rank, reg_param=reg, nonnegative=nonneg)
        model, _, test = trained(spark, data_dir, settings, min_r)
        ev = _evaluation(spark, data_dir, model, test)
        one = ev.select(F.lit(run).alias("run"), F.lit(nonneg).alias("nonnegative"),
                        F.lit(reg).cast("double").alias("reg_param"), F.lit(rank).alias("rank"),
                        F.lit(min_r).alias("min_ratings"), "rmse", "n_recommended")
        rows = one if rows is None else rows.unionByName(one)
    return rows


def als_train_export(spark: SparkSession, data_dir: str, rmse_gate: float = RMSE_GATE,
                     min_ratings: int = MIN_RATINGS, out_root: str | None = None) -> DataFrame:
    """Train, gate on held-out RMSE, publish top-10 lists for all users and metrics.

    When RMSE exceeds ``rmse_gate`` nothing is written and ``RmseGateError`` is
    raised. Returns the published recommendations read back.
    """
    settings = A.AlsSettings()
    model, train, test = trained(spark, data_dir, settings, min_ratings)
    err = A.rmse(A.predict_pairs(model, test)).first()["rmse"]
    if err is None or err > rmse_gate:
        raise RmseGateError(f"held-out RMSE {err} exceeds {rmse_gate}; nothing exported")
    root = output_root(spark, out_root, data_dir)
    catalog = inputs.clean_catalog(spark, data_dir)
    recs = A.export_rows(A.top_for_all_users(model, N_RECS), catalog).orderBy("userId", "rank")
    path = sinks.publish(recs, root, "recommendations")
    out = spark.read.schema(schemas.SERVED_RECS_SCHEMA).parquet(path)
    stats = out.agg(F.countDistinct("movieId").alias("m"), F.count(F.lit(1)).alias("n")).first()
    n_catalogue = inputs.clean_catalog(spark, data_dir, False).count()
    kept = train.unionByName(test)
    metrics = {
        "rmse": round(float(err), 4),
        "coverage_pct": round(100.0 * stats["m"] / n_catalogue, 2) if n_catalogue else 0.0,
        "n_users": kept.select("userId").distinct().count(),
        "n_movies": n_catalogue,
        "n_popular_films": kept.select("movieId").distinct().count(),
        "min_ratings_filter": min_ratings,
        "reg_param": settings.reg_param,
        "rank": settings.rank,
        "n_recommendations": stats["n"],
        "trained_at": datetime.datetime.now(datetime.timezone.utc).isoformat(),
    }
    row = spark.createDataFrame([tuple(metrics[f.name] for f in schemas.METRICS_SCHEMA.fields)],
                                schemas.METRICS_SCHEMA)
    sinks.publish(row.coalesce(1), root, "model_metrics", fmt="json")
    log.info("model metrics: %s", metrics)
    return out


def read_model_metrics(spark: SparkSession, root: str) -> DataFrame:
    """The metrics record of the last export under ``root``; no rows if there is none."""
    return sinks.read_latest(spark, root, "model_metrics", schemas.METRICS_SCHEMA, fmt="json")


def model_metrics(spark: SparkSession, data_dir: str, out_root: str | None = None) -> DataFrame:
    """The metrics record of the last export; the model is trained first only if there is none."""
    root = output_root(spark, out_root, data_dir)
    if not sinks.latest_version(spark, root, "model_metrics"):
        als_train_export(spark, data_dir, out_root=root)
    return read_model_metrics(spark, root)


def baseline_rmse(spark: SparkSession, data_dir: str, min_ratings: int = MIN_RATINGS,
                  seed: int = A.SPLIT_SEED) -> DataFrame:
    """Held-out RMSE of predicting each pair by its movie's mean training rating."""
    clean = inputs.clean_ratings(spark, data_dir)
    kept = C.ratings_of_popular(clean, min_ratings)
    train, test = A.split(kept, seed=seed)
    means = train.groupBy("movieId").agg(F.avg("rating").alias("mu"))
    err = F.col("rating") - F.col("mu")
    scored = test.join(means, "movieId", "left")
    counts = kept.agg(F.count_if(F.pmod(F.xxhash64("userId", "movieId", F.lit(seed)),
                                        F.lit(100)) < A.TRAIN_PERCENT).alias("n_train"),
                      F.count(F.lit(1)).alias("n_all"))
    r = scored.agg(F.sqrt(F.avg(err * err)).alias("rmse"))
    return attach_row(counts, r).select("n_train", (F.col("n_all") - F.col("n_train")).alias("n_test"),
                                        "rmse")


def knn_users_lsh(spark: SparkSession, data_dir: str, k_neighbours: int = 5, k: int = N_RECS) -> DataFrame:
    """For target users: movies liked by approximate nearest neighbours (LSH on
    user factors) that the target has not rated, by votes then mean rating."""
    model, _, _ = trained(spark, data_dir)
    targets = inputs.tables(spark, data_dir).profile_targets()
    factors = model.userFactors.select(F.col("id").cast("bigint").alias("userId"), F.col("features").alias("factors"))
    nb = hashed_neighbours(factors, targets, k_neighbours)
    return N.neighbour_picks(nb, inputs.clean_ratings(spark, data_dir),
                             inputs.clean_catalog(spark, data_dir), k)


def compare_recommenders(spark: SparkSession, data_dir: str, n: int = 3) -> DataFrame:
    """Top three per target from history, the factor model and genre similarity."""
    clean = inputs.stored_clean_ratings(spark, data_dir)
    catalog = inputs.clean_catalog(spark, data_dir)
    targets = inputs.tables(spark, data_dir).profile_targets()
    mine = clean.join(targets.select("userId"), "userId", "left_semi")
    history = (X.history_top(mine, catalog, n)
               .select("userId", F.lit("history").alias("method"), "rank", "movieId", "title",
                       F.col("rating").alias("score")))
    favs = favorites_of(clean, catalog, targets)
    plain = inputs.clean_catalog(spark, data_dir, False)
    tf = FT.hashed_genre_tf(plain)
    vectors = FT.genre_tfidf(tf, FT.genre_idf(tf, plain))
    genre_terms = vectors.select("movieId", F.col("bucket").alias("term"), "weight")
    sims = blocked_topk(
        query_terms=favs.join(genre_terms, "movieId").select(F.col("userId").alias("qid"), "term",
                                                             F.col("weight").alias("w")),
        query_exclude=favs.select(F.col("userId").alias("qid"), F.col("movieId").alias("excl")),
        queries=favs.select(F.col("userId").alias("qid")),
        item_terms=genre_terms.select(F.col("movieId").alias("item"), "term", F.col("weight").alias("w")),
        items=plain.select(F.col("movieId").alias("item")),
        k=n, positive_only=False)
    content = (sims.join(catalog.select(F.col("movieId").alias("item"), "title"), "item")
               .select(F.col("qid").alias("userId"), F.lit("content").alias("method"), "rank",
                       F.col("item").alias("movieId"), "title", "score"))
    model, _, _ = trained(spark, data_dir)
    als = (A.top_unseen(model, mine.select("userId").distinct(), clean, catalog, n)
           .select("userId", F.lit("als").alias("method"), "rank", "movieId", "title", "score"))
    return history.unionByName(content).unionByName(als)


def recs_release_diff(spark: SparkSession, data_dir: str, out_root: str | None = None) -> DataFrame:
    """Train and export new lists, then compare them per user with those served now."""
    als_train_export(spark, data_dir, out_root=out_root)
    return compare_release(spark, data_dir, output_root(spark, out_root, data_dir))


def compare_release(spark: SparkSession, data_dir: str, root: str) -> DataFrame:
    """The lists last exported under ``root`` against the served ones. Only reads; a
    missing export counts as empty."""
    new = sinks.read_latest(spark, root, "recommendations", schemas.SERVED_RECS_SCHEMA)
    return S.release_diff(inputs.tables(spark, data_dir).served_recs(), new)
