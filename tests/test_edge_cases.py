"""Hand-built frames with nulls, repeats, ties, odd text and bad arguments."""

# Every row built in this module is made up for the test that uses it.

import math

import pytest
from pyspark.sql import functions as F

from recengine.functions import cap_score, genre_list, rating_weight, word_ngrams, word_tokens
from recengine.operators import clean as C
from recengine.operators import explore as X
from recengine.operators import serving as S
from recengine.sources import schemas


def rows(df):
    return sorted(tuple(r) for r in df.collect())


def test_clean_ratings_rules(spark):
    raw = spark.createDataFrame([
        (1, 10, 4.0, 100), (1, 10, 4.0, 100),          # exact repeat counts once
        (1, 11, 3.0, 100), (1, 11, 3.5, 100),          # equal time: larger rating wins
        (1, 12, 5.0, 300), (1, 12, 1.0, 200),          # later time wins
        (2, 10, 0.0, 5), (2, 11, 5.0, 5),              # both ends valid
        (2, 12, 5.5, 5), (2, 13, -1.0, 5), (2, 14, float("nan"), 5),
        (None, 10, 3.0, 5), (3, None, 3.0, 5), (3, 10, None, 5),
    ], schemas.RATINGS_SCHEMA)
    assert rows(C.clean_ratings(raw)) == [
        (1, 10, 4.0, 100), (1, 11, 3.5, 100), (1, 12, 5.0, 300), (2, 10, 0.0, 5), (2, 11, 5.0, 5)]
    reasons = sorted(r["reason"] for r in C.quarantine_ratings(raw).collect())
    assert reasons == ["null movieId", "null rating", "null userId", "rating is NaN",
                       "rating out of range", "rating out of range"]


def test_clean_catalog_rules(spark):
    raw = spark.createDataFrame([
        (1, "Heat (1995)", "Action|Crime"), (1, "HEAT (1995)", "Drama"), (1, "Heat (1995)  ", None),
        (2, None, "Drama"), (None, "x", "y"),
        (3, "Cats (1998)", None), (3, "Cats (1998)", "Musical"),
        (0, '"Great Performances" Cats (1998)', "(no genres listed)"),
    ], schemas.CATALOG_SCHEMA)
    assert rows(C.clean_catalog(raw)) == [
        (0, '"Great Performances" Cats (1998)', "(no genres listed)"),
        (1, "HEAT (1995)", "Drama"), (3, "Cats (1998)", "Musical")]


def test_clean_tags_normalise(spark):
    # Tags made up for the test: case, tabs, no-break spaces, empty and 'NA'.
    raw = spark.createDataFrame([
        (1, 10, " Sci-Fi ", 1), (1, 10, "sci-fi", 2), (2, 10, "\tromantic  noir ", 3),
        (3, 10, "NA", 4), (4, 10, "   ", 5), (5, 10, "", 6), (6, 10, None, 7), (7, None, "x", 8),
        (8, 10, "CAFÉ", 9),
    ], schemas.TAGS_SCHEMA)
    assert rows(C.clean_tags(raw)) == [
        (1, 10, "sci-fi"), (2, 10, "romantic  noir"), (3, 10, "na"), (8, 10, "café")]


def test_text_functions(spark):
    df = spark.createDataFrame([("café A 4 film-noir x_y",)], "t string")
    r = df.select(word_tokens("t").alias("a"), word_ngrams(F.lit("Sci-Fi drama")).alias("b")).first()
    assert r["a"] == ["café", "film", "noir", "x_y"]
    assert r["b"] == ["sci", "fi", "drama", "sci fi", "fi drama"]
    w = spark.createDataFrame([(x,) for x in (0.5, 1.5, 2.5, 3.5, 4.5, 0.0, 7.0)], "r double")
    assert [r[0] for r in w.select(rating_weight("r")).collect()] == [1, 2, 2, 4, 4, 1, 7]
    c = spark.createDataFrame([(5.31,), (4.2,)], "s double").select(cap_score("s")).collect()
    assert [r[0] for r in c] == [5.0, 4.2]
    g = spark.createDataFrame([(None,), ("",), ("(no genres listed)",), ("A|B",)], "g string")
    assert [r[0] for r in g.select(genre_list("g")).collect()] == [[], [], ["(no genres listed)"], ["A", "B"]]


def test_favorite_genres_ties_go_to_first_seen(spark):
    clean = spark.createDataFrame([(1, 20, 4.0, 1), (1, 10, 3.0, 1), (1, 30, 2.0, 1)], schemas.RATINGS_SCHEMA)
    cat = spark.createDataFrame([(10, "a", "Drama|Comedy"), (20, "b", "Action|Comedy"), (30, "c", "War")],
                                schemas.CATALOG_SCHEMA)
    got = rows(X.favorite_genres(clean, cat))
    assert got == [(1, 1, "Comedy", 2), (1, 2, "Drama", 1), (1, 3, "Action", 1)]
    top = rows(X.history_top(clean, cat, 2))
    assert [r[2] for r in top] == [20, 10]


def test_cleaning_takes_as_many_tasks_as_the_ratings_need(spark, monkeypatch):
    monkeypatch.setattr(C, "TASK_ROWS", 50)
    raw = spark.range(3000).selectExpr("id % 100 AS userId", "id AS movieId", "4D AS rating", "id AS timestamp")
    clean = C.clean_ratings(raw)
    assert clean.rdd.getNumPartitions() == 60
    assert X.ratings_per_user(clean).filter("n_ratings = 30").count() == 100


def test_title_search_is_literal_and_validated(spark):
    cat = spark.createDataFrame([
        (1, "Heat (1995)", "Action"), (2, "[REC] (2007)", "Horror"), (3, "Amélie (2001)", "Comedy"),
        (4, "heated", "Drama"), (5, "A.I. (2001)", "Sci-Fi")], schemas.CATALOG_SCHEMA)
    import datetime
    now = datetime.datetime(2026, 1, 1)
    searches = spark.createDataFrame([
        (1, "HEAT", None, now), (2, "[rec", 5, now), (3, "AMÉLIE", 1, now), (4, "a", 10, now),
        (5, ".*", None, now), (6, "heat", 0, now), (7, "heat", 31, now), (8, None, 5, now),
        (9, "(1995", 30, now), (10, "heat", 1, now), (11, "a.i", None, now)],
        schemas.TITLE_SEARCH_SCHEMA)
    got = rows(S.title_search(searches, cat).select("search_id", "rank", "movieId"))
    assert got == [(1, 1, 1), (1, 2, 4), (2, 1, 2), (3, 1, 3), (9, 1, 1), (10, 1, 1), (11, 1, 5)]
    rejected = {r["search_id"] for r in S.rejected_searches(searches).collect()}
    assert rejected == {4, 6, 7, 8}


def test_title_search_by_parts_finds_the_first_titles(spark, monkeypatch):
    import datetime
    monkeypatch.setattr(S, "FIRST_TITLES", 40)
    cat = spark.createDataFrame(
        [(i, "The End" if i == 399 else f"The {i}", None) for i in range(400)], schemas.CATALOG_SCHEMA)
    now = datetime.datetime(2026, 1, 1)
    searches = spark.createDataFrame(
        [(1, "the", 30, now), (2, "THE ", None, now), (3, "end", 5, now), (4, " 39", 30, now)], schemas.TITLE_SEARCH_SCHEMA)
    got = rows(S.title_search(searches, cat).select("search_id", "rank", "movieId"))
    found = {1: range(30), 2: range(10), 3: [399], 4: [39, *range(390, 399)]}
    assert got == [(s, r, m) for s, ids in found.items() for r, m in enumerate(ids, 1)]


def test_validate_requests(spark):
    import datetime
    t = datetime.datetime(2026, 1, 1)
    req = spark.createDataFrame([
        (1, "Ann", ["Drama"], [(10, 4.0)], t), (2, None, ["Drama"], [], t),
        (3, "", None, [], t), (4, "Bo", ["Drama", None], [], t), (5, "Cy", [], None, t),
        (6, "Di", [], [(None, 3.0)], t), (7, "Ed", [], [(3, None)], t), (8, "Fa", [], [], t)],
        schemas.PROFILE_REQUEST_SCHEMA)
    got = rows(S.validate_requests(req))
    assert got == [(1, True, None), (2, False, "name"), (3, False, "genres"), (4, False, "genres"),
                   (5, False, "ratings"), (6, False, "ratings"), (7, False, "ratings"), (8, True, None)]


def test_recommend_lookup_limits(spark):
    recs = spark.createDataFrame([(1, 1, 10, "a", "X", 4.12347), (1, 1, 10, "a", "X", 4.12347),
                                  (1, 2, 11, "b", "Y", 5.3)], schemas.SERVED_RECS_SCHEMA)
    users = spark.createDataFrame([(1,), (2,)], "userId long")
    got = S.recommend_lookup(recs, users, 1).collect()
    assert len(got) == 1 and got[0]["movieId"] == 10 and math.isclose(got[0]["score"], 4.1235)
    for bad in (0, 51, -1):
        with pytest.raises(ValueError):
            S.recommend_lookup(recs, users, bad)


def test_integrity_violations(spark):
    recs = spark.createDataFrame([
        (1, 1, 10, "a", "X", 4.0), (1, 1, 10, "a", "X", 4.0), (1, 0, 11, "b", "Y", -1.0),
        (2, 1, 12, "c", "Z", 5.5)], schemas.SERVED_RECS_SCHEMA)
    got = rows(S.recs_integrity_violations(recs))
    assert got == [("duplicate_movie", 1, 10, None, 2), ("negative_score", 1, 11, 0, 1),
                   ("rank_below_1", 1, 11, 0, 1), ("rank_repeated", 1, None, 1, 2),
                   ("score_above_5", 2, 12, 1, 1)]
    clean = recs.filter("userId = 99")
    assert S.recs_integrity_violations(clean).count() == 0
