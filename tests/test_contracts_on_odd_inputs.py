"""Zero divisors, bin edges, empty re-runs and missing stores."""

import pytest

from recengine.operators import explore, features
from recengine.operators import serving as serving_ops
from recengine.plans import model
from recengine.sources import schemas, sinks

RATINGS, CATALOG = schemas.RATINGS_SCHEMA, schemas.CATALOG_SCHEMA


def test_one_genre_for_all_movies_has_no_vectors(spark):
    catalog = spark.createDataFrame([(1, "a", "War"), (2, "b", "War")], CATALOG)
    tf = features.hashed_genre_tf(catalog)
    assert features.genre_tfidf(tf, features.genre_idf(tf, catalog)).count() == 0


def test_count_on_a_bin_edge(spark):
    rows = [(u, m, 3.0, 0) for u, n in ((1, 1), (2, 24), (3, 47)) for m in range(n)]
    got = explore.activity_histogram(spark.createDataFrame(rows, RATINGS)).where("entity = 'user' and n > 0").collect()
    assert sorted(r.bin for r in got) == [0, 30, 59]


def test_newest_completed_version_wins(spark, tmp_path):
    schema = "x long"
    full, none = spark.createDataFrame([(1,)], schema), spark.createDataFrame([], schema)
    assert sinks.read_latest(spark, str(tmp_path), "t", full.schema).count() == 0
    sinks.publish(full, str(tmp_path), "t")
    assert sinks.read_latest(spark, str(tmp_path), "t", full.schema).count() == 1
    sinks.publish(none, str(tmp_path), "t")
    assert sinks.read_latest(spark, str(tmp_path), "t", full.schema).count() == 0


def test_metrics_and_changed_ratings(spark, data_root, tmp_path):
    import shutil
    folder = tmp_path / "in"
    folder.mkdir()
    for name in ("movie_ratings", "movie_catalog", "profile_targets"):
        shutil.copy(f"{data_root}/sf0.01/{name}.parquet", folder)
    ratings = spark.read.parquet(f"{folder}/movie_ratings.parquet")
    first = model.trained(spark, str(folder))
    assert model.trained(spark, str(folder))[0] is first[0]
    with pytest.raises(model.RmseGateError):
        model.als_train_export(spark, str(folder), rmse_gate=0.0, out_root=f"{tmp_path}/out")
    assert not (tmp_path / "out").exists()
    model.als_train_export(spark, str(folder), rmse_gate=9.0, out_root=f"{tmp_path}/out")
    row = model.read_model_metrics(spark, f"{tmp_path}/out").first()
    assert (row.min_ratings_filter, row.reg_param, row["rank"]) == (50, 0.1, 20) and row.n_recommendations > 0
    ratings.where("userId % 2 = 0").write.parquet(f"{tmp_path}/half")
    (folder / "movie_ratings.parquet").chmod(0o644)
    shutil.copy(next((tmp_path / "half").glob("part-*")), folder / "movie_ratings.parquet")
    spark.catalog.refreshByPath(str(folder))
    assert model.trained(spark, str(folder))[0] is not first[0]


def test_release_against_served_lists(spark, tmp_path):
    recs = "userId long, movieId long"
    served = spark.createDataFrame([(1, 1), (1, 1), (1, 2), (2, 5), (None, 1)], recs)
    new = spark.createDataFrame([(1, 2), (1, 3), (1, 4), (3, 1), (3, 1)], recs)
    got = sorted(tuple(r) for r in serving_ops.release_diff(served, new).collect())
    assert got == [(1, 2, 3, 1), (2, 1, 0, 0), (3, 0, 1, 0)]
    rows = [(1, 1, 7, "t", "g", 4.0), (2, 1, 8, "t", "g", 4.0)]
    spark.createDataFrame(rows, schemas.SERVED_RECS_SCHEMA).write.parquet(f"{tmp_path}/served_recs.parquet")
    got = sorted(tuple(r) for r in model.compare_release(spark, str(tmp_path), f"{tmp_path}/none").collect())
    assert got == [(1, 1, 0, 0), (2, 1, 0, 0)]
