"""Matrix-factorisation jobs: properties every correct model output has."""

import math

import pytest
from pyspark.sql import functions as F
from recengine.operators import clean as C
from recengine.plans import inputs, model
from tests.oracle import data_dir

FOLDER = "sf0.01"


@pytest.fixture(scope="module")
def folder():
    return data_dir(FOLDER)


@pytest.fixture(scope="module")
def popular(spark, folder):
    return {(r[0], r[1]): r[2] for r in
            C.ratings_of_popular(inputs.clean_ratings(spark, folder), 50)
            .select("userId", "movieId", "rating").collect()}


@pytest.fixture(scope="module")
def factors(spark, folder):
    rows = model.als_factor_tables(spark, folder).collect()
    return {(r["kind"], r["id"]): r["factors"] for r in rows}, rows


def test_split_is_a_partition_of_popular_ratings(spark, folder, popular):
    _, train, test = model.trained(spark, folder)
    tr = {(r[0], r[1]) for r in train.select("userId", "movieId").collect()}
    te = {(r[0], r[1]) for r in test.select("userId", "movieId").collect()}
    assert not tr & te
    assert tr | te == set(popular)
    assert abs(len(te) / len(popular) - 0.2) < 0.01


def test_factor_tables(spark, folder, factors):
    table, rows = factors
    _, train, _ = model.trained(spark, folder)
    users = {r[0] for r in train.select("userId").distinct().collect()}
    movies = {r[0] for r in train.select("movieId").distinct().collect()}
    assert len(rows) == len(table)
    assert {i for k, i in table if k == "user"} == users
    assert {i for k, i in table if k == "movie"} == movies
    assert all(len(v) == 20 and all(math.isfinite(x) for x in v) for v in table.values())


def test_users_without_factors_get_no_list(spark, folder, factors):
    unknown = inputs.clean_ratings(spark, folder).select("userId").distinct().where(
        ~F.col("userId").isin([i for k, i in factors[0] if k == "user"]))
    assert unknown.count() > 0
    fitted, _, _ = model.trained(spark, folder)
    lists = model.A.top_unseen(fitted, unknown, inputs.clean_ratings(spark, folder), inputs.clean_catalog(spark, folder))
    assert lists.count() == 0


def test_predictions_are_held_out_and_accurate(spark, folder, factors, popular):
    table, _ = factors
    _, train, _ = model.trained(spark, folder)
    trained_pairs = {(r[0], r[1]) for r in train.select("userId", "movieId").collect()}
    rows = model.als_predict_pairs(spark, folder).collect()
    assert rows
    sq = 0.0
    for r in rows:
        key = (r["userId"], r["movieId"])
        assert key in popular and key not in trained_pairs
        assert r["rating"] == popular[key]
        u, m = table[("user", key[0])], table[("movie", key[1])]
        assert math.isclose(r["prediction"], sum(a * b for a, b in zip(u, m)), rel_tol=1e-4, abs_tol=1e-4)
        sq += (r["prediction"] - r["rating"]) ** 2
    assert math.sqrt(sq / len(rows)) <= 1.0


def test_topn_unseen(spark, folder, factors):
    table, _ = factors
    clean = inputs.clean_ratings(spark, folder)
    rated = {}
    for r in clean.select("userId", "movieId").collect():
        rated.setdefault(r[0], set()).add(r[1])
    rows = model.als_topn_unseen(spark, folder).collect()
    per_user = {}
    for r in rows:
        per_user.setdefault(r["userId"], []).append(r)
    targets = {r[0] for r in inputs.tables(spark, folder).profile_targets().select("userId").collect()}
    with_factors = {u for u in targets if ("user", u) in table}
    assert set(per_user) == with_factors
    n_movies = sum(1 for k, _ in table if k == "movie")
    for u, rs in per_user.items():
        rs.sort(key=lambda r: r["rank"])
        assert [r["rank"] for r in rs] == list(range(1, len(rs) + 1))
        assert len(rs) == min(10, n_movies - len(rated.get(u, set()) & {i for k, i in table if k == "movie"}))
        assert len({r["movieId"] for r in rs}) == len(rs)
        assert not {r["movieId"] for r in rs} & rated.get(u, set())
        scores = [r["score"] for r in rs]
        assert scores == sorted(scores, reverse=True)
        for r in rs:
            dot = sum(a * b for a, b in zip(table[("user", u)], table[("movie", r["movieId"])]))
            assert math.isclose(r["score"], dot, rel_tol=1e-6, abs_tol=1e-6)
        # nothing unrated scores higher than the last returned movie
        best_left = max((sum(a * b for a, b in zip(table[("user", u)], v))
                         for (k, i), v in table.items()
                         if k == "movie" and i not in rated.get(u, set()) and i not in {r["movieId"] for r in rs}),
                        default=-math.inf)
        assert best_left <= scores[-1] + 1e-6


def test_evaluate_als(spark, folder, popular):
    row = model.evaluate_als(spark, folder).first()
    assert row["rmse"] <= 1.0
    assert row["n_recommended"] <= len({m for _, m in popular})
    n_cat = inputs.clean_catalog(spark, folder, False).count()
    assert row["n_catalogue"] == n_cat
    assert row["coverage_pct"] == round(100.0 * row["n_recommended"] / n_cat, 2)


def test_train_export(spark, folder, popular):
    out = model.als_train_export(spark, folder).collect()
    per_user = {}
    for r in out:
        per_user.setdefault(r["userId"], []).append(r)
    kept_movies = {m for _, m in popular}
    for rs in per_user.values():
        rs.sort(key=lambda r: r["rank"])
        assert [r["rank"] for r in rs] == list(range(1, 11))
        assert len({r["movieId"] for r in rs}) == 10 and {r["movieId"] for r in rs} <= kept_movies
        scores = [r["score"] for r in rs]
        assert scores == sorted(scores, reverse=True) and max(scores) <= 5.0


def test_gate_blocks_export(spark, folder, tmp_path):
    with pytest.raises(model.RmseGateError):
        model.als_train_export(spark, folder, rmse_gate=0.0, out_root=str(tmp_path))
    assert not any(tmp_path.iterdir())


def test_sweep_settings(spark):
    rows = model.als_sweep(spark, data_dir("sf0.001")).orderBy("run").collect()
    assert [(r["run"], r["nonnegative"], r["reg_param"], r["rank"], r["min_ratings"]) for r in rows] == [
        (run, nn, reg, rank, m) for run, nn, reg, rank, m in model.SWEEP]
    assert all(r["rmse"] is not None and r["rmse"] >= 0 for r in rows)


def test_baseline_rmse_is_stable_across_splits(spark, folder, popular):
    a = model.baseline_rmse(spark, folder).first()
    b = model.baseline_rmse(spark, folder, seed=7).first()
    assert a["n_train"] + a["n_test"] == len(popular)
    assert abs(a["n_test"] / len(popular) - 0.2) < 0.01
    assert abs(a["rmse"] - b["rmse"]) < 0.01


def test_lsh_and_comparison(spark, folder):
    lsh = model.knn_users_lsh(spark, folder).collect()
    assert all(1 <= r["rank"] <= 10 for r in lsh)
    cmp = model.compare_recommenders(spark, folder)
    assert cmp.filter(F.col("rank") > 3).count() == 0
    assert set(r[0] for r in cmp.select("method").distinct().collect()) <= {"history", "content", "als"}
