"""Operators over a stored recommendation table: coverage, leakage, integrity
checks, health and batched lookups; plus title search and request validation.

Every lookup takes a DataFrame of ids or requests, so one job answers a whole
batch instead of one id per call.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from recengine.functions import genre_list
from recengine.operators.common import attach_row, bounded_broadcast
from recengine.operators.topk import stored

DEFAULT_N = 10
MAX_N = 50
MAX_SEARCH_RESULTS = 30
MIN_QUERY_CHARS = 2
FIRST_TITLES = 50_000  # searched first; each further part of the catalogue is 8 times as large


def recs_coverage(recs: DataFrame, catalog: DataFrame) -> DataFrame:
    """Distinct recommended movies over catalogue size, in percent (2 decimals);
    the percentage is null for an empty catalogue."""
    r = recs.agg(F.countDistinct("movieId").alias("n_recommended"),
                 F.countDistinct("userId").alias("n_users"))
    c = catalog.agg(F.count(F.lit(1)).alias("n_catalogue"))
    row = attach_row(r, c)
    return row.select("n_recommended", "n_catalogue",
                      F.round(F.try_divide(F.lit(100.0) * F.col("n_recommended"), F.col("n_catalogue")), 2)
                      .alias("coverage_pct"), "n_users")


def recs_seen_leakage(recs: DataFrame, clean: DataFrame) -> DataFrame:
    """Per served user: recommended movies the user has already rated."""
    pairs = recs.select("userId", "movieId").distinct()
    seen = clean.select("userId", "movieId", F.lit(1).alias("seen"))
    return (pairs.join(seen, ["userId", "movieId"], "left")
            .groupBy("userId")
            .agg(F.count(F.lit(1)).alias("n_recommended"), F.count("seen").alias("n_seen"))
            .withColumn("pct_seen", F.lit(100.0) * F.col("n_seen") / F.col("n_recommended")))


def recs_integrity_violations(recs: DataFrame) -> DataFrame:
    """Every violation of a served table: repeated movies, bad or repeated ranks,
    negative or above-cap scores, with the number of stored rows behind it."""
    dup = (recs.groupBy("userId", "movieId").agg(F.count(F.lit(1)).alias("n"))
           .filter(F.col("n") > 1)
           .select(F.lit("duplicate_movie").alias("check"), "userId", "movieId",
                   F.lit(None).cast("int").alias("rank"), "n"))
    rep = (recs.groupBy("userId", "rank").agg(F.count(F.lit(1)).alias("n"))
           .filter(F.col("n") > 1)
           .select(F.lit("rank_repeated").alias("check"), "userId",
                   F.lit(None).cast("bigint").alias("movieId"), "rank", "n"))

    def per_row(name: str, cond) -> DataFrame:
        return (recs.filter(cond).groupBy("userId", "movieId", "rank")
                .agg(F.count(F.lit(1)).alias("n"))
                .select(F.lit(name).alias("check"), "userId", "movieId", "rank", "n"))

    return (dup.unionByName(rep)
            .unionByName(per_row("rank_below_1", F.col("rank") < 1))
            .unionByName(per_row("negative_score", F.col("score") < 0))
            .unionByName(per_row("score_above_5", F.col("score") > 5.0)))


def service_health(recs: DataFrame) -> DataFrame:
    """Status, distinct users and stored rows of a served table."""
    return recs.agg(F.lit("ok").alias("status"),
                    F.countDistinct("userId").alias("n_users"),
                    F.count(F.lit(1)).alias("n_recs"))


def check_n(n: int, lo: int = 1, hi: int = MAX_N) -> int:
    if not isinstance(n, int) or isinstance(n, bool) or not lo <= n <= hi:
        raise ValueError(f"n must be an integer from {lo} to {hi}, got {n!r}")
    return n


def recommend_lookup(recs: DataFrame, users: DataFrame, n: int = DEFAULT_N) -> DataFrame:
    """Stored top-n rows of each requested user; unknown users give no rows.

    Exact repeated stored rows count once; rows ordered by rank, then movieId.
    """
    check_n(n)
    rows = recs.join(users.select("userId").distinct(), "userId", "left_semi").distinct()
    w = Window.partitionBy("userId").orderBy(F.col("rank").asc(), F.col("movieId").asc())
    return (rows.withColumn("_k", F.row_number().over(w)).filter(F.col("_k") <= n)
            .select("userId", "rank", "movieId", "title", "genres",
                    F.round(F.col("score").cast("double"), 4).alias("score")))


def search_problem() -> F.Column:
    """Reason a title search is invalid, null when valid."""
    m = F.col("max_results")
    return (F.when(F.col("q").isNull(), F.lit("q is null"))
            .when(F.length("q") < MIN_QUERY_CHARS, F.lit(f"q shorter than {MIN_QUERY_CHARS} characters"))
            .when(m.isNotNull() & ((m < 1) | (m > MAX_SEARCH_RESULTS)),
                  F.lit(f"max_results outside 1 to {MAX_SEARCH_RESULTS}")))


def _first_titles(texts: DataFrame, titles: DataFrame) -> DataFrame:
    """(lq, movieId): for each text in ``texts`` the first titles that contain it.

    Every title gives its fragments of the lengths that are searched for, so texts and
    titles meet by equality, and only as often as they match.
    """
    lengths = texts.agg(F.collect_set(F.length("lq")).alias("lengths"))
    whole = F.length("lt")
    fragments = F.transform(F.filter("lengths", lambda n: n <= whole), lambda n: F.transform(
        F.sequence(F.lit(1), whole - n + 1), lambda i: F.substring("lt", i, n)))
    hits = (attach_row(titles.select("movieId", "lt"), lengths)
            .select("movieId", F.explode(F.array_distinct(F.flatten(fragments))).alias("lq"))
            .join(bounded_broadcast(texts), "lq", "left_semi"))
    w = Window.partitionBy("lq").orderBy("movieId")
    return (hits.withColumn("_k", F.row_number().over(w)).filter(F.col("_k") <= MAX_SEARCH_RESULTS)
            .select("lq", "movieId"))


def title_search(searches: DataFrame, catalog: DataFrame) -> DataFrame:
    """Case-insensitive literal fragment match of titles for a batch of searches.

    Equal texts are searched for once. A large catalogue is searched in parts of growing
    size, by movieId, and texts with enough results in the first parts are left out of
    the others: a common word costs no more than a rare one. Results per search:
    matches in movieId order, the first ``max_results`` (10 when null).
    """
    valid = (searches.filter(search_problem().isNull())
             .select("search_id", F.lower("q").alias("lq"),
                     F.coalesce("max_results", F.lit(DEFAULT_N)).alias("limit")))
    slots = catalog.sparkSession.sparkContext.defaultParallelism
    titles = stored(catalog.select("movieId", "title", "genres", F.lower("title").alias("lt"))
                    .repartition(slots, "movieId"))
    n, size, shares = titles.count(), FIRST_TITLES, []
    while size < n:
        shares.append(size / n)
        size *= 8
    ends = [int(end) for end in titles.approxQuantile("movieId", shares, 0.001)] if shares else []

    left, hits = valid.select("lq").distinct(), None
    for after, end in zip([None, *ends], [*ends, None]):
        part = titles if after is None else titles.filter(F.col("movieId") > after)
        found = stored(_first_titles(left, part if end is None else part.filter(F.col("movieId") <= end)))
        hits = found if hits is None else hits.unionByName(found)
        enough = hits.groupBy("lq").agg(F.count("*").alias("n")).filter(F.col("n") >= MAX_SEARCH_RESULTS)
        left = valid.select("lq").distinct().join(enough, "lq", "left_anti")
    w = Window.partitionBy("search_id").orderBy("movieId")
    ranked = (valid.join(hits, "lq").withColumn("rank", F.row_number().over(w))
              .filter(F.col("rank") <= F.col("limit")))
    return (ranked.join(titles.select("movieId", "title", "genres"), "movieId")
            .select("search_id", F.col("rank").cast("int"), "movieId", "title", "genres"))


def rejected_searches(searches: DataFrame) -> DataFrame:
    return (searches.withColumn("reason", search_problem())
            .filter(F.col("reason").isNotNull()))


def request_problem() -> F.Column:
    """First failing field of a profile request ('name', 'genres', 'ratings'), or null."""
    genres_bad = F.col("genres").isNull() | F.exists("genres", lambda g: g.isNull())
    ratings_bad = F.col("ratings").isNull() | F.exists(
        "ratings", lambda e: e.isNull() | e["movieId"].isNull() | e["rating"].isNull())
    return (F.when(F.col("name").isNull(), F.lit("name"))
            .when(genres_bad, F.lit("genres"))
            .when(ratings_bad, F.lit("ratings")))


def validate_requests(requests: DataFrame) -> DataFrame:
    """request_id, accepted, reason for every request."""
    reason = request_problem()
    return requests.select("request_id", reason.isNull().alias("accepted"), reason.alias("reason"))


def accepted_requests(requests: DataFrame) -> DataFrame:
    return requests.filter(request_problem().isNull())


def genre_onehot(catalog: DataFrame, exclude: str = "(no genres listed)") -> DataFrame:
    """Fixed-order 0/1 genre flags per movie over the catalogue's vocabulary.

    The vocabulary is one sorted array, bounded by the catalogue's distinct
    genres, attached to every movie; flags are one array expression, so the
    plan does not grow with the number of genres.
    """
    vocab = (catalog.select(F.explode(genre_list("genres")).alias("g"))
             .filter(F.col("g") != exclude)
             .agg(F.sort_array(F.collect_set("g")).alias("genre_names")))
    movies = catalog.select("movieId", genre_list("genres").alias("gl"))
    return (attach_row(movies, vocab)
            .select("movieId", "genre_names",
                    F.transform("genre_names",
                                lambda g: F.when(F.array_contains("gl", g), 1).otherwise(0))
                    .alias("flags")))


def genre_shares(recs: DataFrame, clean: DataFrame, catalog: DataFrame) -> DataFrame:
    """Share of each genre among served recommendations and among ratings.

    Both sides are counted per movie before the catalogue adds the genres, so a
    popular movie or genre never gathers rows in one task.
    """
    rows = (recs.distinct().select("movieId", F.lit(1).alias("served"), F.lit(0).alias("rated"))
            .unionByName(clean.select("movieId", F.lit(0).alias("served"), F.lit(1).alias("rated"))))
    counts = [F.sum("served").alias("served"), F.sum("rated").alias("rated")]
    genres = (rows.groupBy("movieId").agg(*counts).join(catalog.select("movieId", "genres"), "movieId")
              .select(F.explode(genre_list("genres")).alias("genre"), "served", "rated")
              .groupBy("genre").agg(*counts))
    every = Window.partitionBy(F.lit(0))  # one row per genre
    served = F.coalesce(F.try_divide("served", F.sum("served").over(every)), F.lit(0.0))
    rated = F.coalesce(F.try_divide("rated", F.sum("rated").over(every)), F.lit(0.0))
    return (genres.select("genre", F.col("served").alias("n_served"), F.col("rated").alias("n_rated"),
                          served.alias("served_share"), rated.alias("rated_share"))
            .filter((F.col("n_served") > 0) | (F.col("n_rated") > 0))
            .withColumn("share_diff", F.col("served_share") - F.col("rated_share")))


def release_diff(served: DataFrame, new: DataFrame) -> DataFrame:
    """Per user: distinct movies served now, in the new lists, and in both."""
    def side(recs: DataFrame, is_new: int) -> DataFrame:
        known = F.col("movieId").isNotNull().cast("int")
        return recs.select("userId", "movieId", (known * (1 - is_new)).alias("old"), (known * is_new).alias("new"))

    return (side(served, 0).unionByName(side(new, 1)).filter(F.col("userId").isNotNull())
            .groupBy("userId", "movieId").agg(F.max("old").alias("old"), F.max("new").alias("new"))
            .groupBy("userId").agg(F.sum("old").alias("n_served"), F.sum("new").alias("n_new"),
                                   F.sum(F.col("old") * F.col("new")).alias("n_kept")))
