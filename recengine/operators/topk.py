"""Exact top-k of sparse dot products between many queries and many items.

Used for item-item similarity, scores of a favourite movie or of a request's
profile against the catalogue, factor-model scores, and user-user rating
cosine. A join of
both sides on term would emit every pair of movies sharing a frequent term
(a genre covers half the catalogue), so the work is blocked instead:

* queries are hashed into C chunks and items into B blocks; each chunk meets
  each block in one co-group, so every task holds one chunk and one block.
  C and B follow the number of input rows (about ``QUERY_ROWS`` rows per chunk
  and ``ITEM_ROWS`` per block), so each row is copied B or C times and the
  copies grow with the product of both sides (a catalogue has a bounded size; all
  users are compared by ``user_index`` instead); C or B (whichever copies
  the smaller side) is raised to give at least one co-group per task slot;
* inside the task the block's postings are scored against the chunk with
  numpy (a scatter-add over matching terms, and a dense matrix product for the
  few terms that many items of the block share) and only the local top k, or
  the first candidates, of every query leaves the task;
* a window over each query keeps the global top k from its B local lists.

Ties rank by the score rounded to 4 decimals, descending, then item id,
ascending, so float summation order cannot swap rows. With ``positive_only``
only scores > 0 qualify; otherwise zero scores fill short lists.
"""

from __future__ import annotations

import math

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from recengine.operators.common import bounded_broadcast
from recengine.session import job_folder

# Rows of query terms per chunk and of item terms per block.
QUERY_ROWS = 400_000
ITEM_ROWS = 200_000
# Queries scored together against a block: at most ROW_SLICE, and at most
# MAX_CELLS query-item cells, so the dense score slices stay a few MB.
ROW_SLICE = 128
MAX_CELLS = 1 << 20
# Terms held by at least this share of a block's items (and by at least
# MIN_DENSE_POSTINGS of them) are scored densely; at most MAX_DENSE_TERMS of
# them, and at most DENSE_CELLS item-term cells per block.
DENSE_SHARE = 0.125
MIN_DENSE_POSTINGS = 64
MAX_DENSE_TERMS = 64
DENSE_CELLS = 1 << 21


def _slice(n_items: int) -> int:
    return max(1, min(ROW_SLICE, MAX_CELLS // max(1, n_items)))


def stored(df: DataFrame) -> DataFrame:
    """``df`` written once as a table in the session's shared checkpoint folder.

    The input is read for the count that sizes the grid and once for each side
    of the co-group; reading a stored table cuts the lineage, so neither the count
    nor a lost executor recomputes it.
    """
    spark = df.sparkSession
    path = job_folder(spark, "topk-input")
    df.write.mode("errorifexists").parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def grid(spark, query_rows: int, item_rows: int, rows_per_chunk: int = QUERY_ROWS,
         rows_per_block: int = ITEM_ROWS) -> tuple[int, int]:
    """(chunks, blocks) for the given row counts, at least one co-group per task slot.

    Query rows are copied to every block and item rows to every chunk, so the
    floor raises the count that copies the smaller side.
    """
    blocks = max(1, math.ceil(item_rows / rows_per_block))
    chunks = max(1, math.ceil(query_rows / rows_per_chunk))
    slots = spark.sparkContext.defaultParallelism
    if chunks * blocks < slots:
        if query_rows <= item_rows:
            blocks = max(blocks, math.ceil(slots / chunks))
        else:
            chunks = max(chunks, math.ceil(slots / blocks))
    return chunks, blocks

RESULT_SCHEMA = "qid long, item long, score double"


def _round(x: np.ndarray, digits: int | None) -> np.ndarray:
    """Round half away from zero; ``None`` keeps the exact value."""
    if digits is None:
        return x
    scale = 10.0 ** digits
    return np.sign(x) * np.floor(np.abs(x) * scale + 0.5) / scale


class _Block:
    """Postings of one co-group, arranged for scoring query slices.

    Item postings are sorted by term code; query terms are sorted by query row.
    Terms held by at least ``DENSE_SHARE`` of the block's items (a blockbuster
    movie, a genre word) are kept as dense item columns and scored with a BLAS
    matrix product, since scattering them would cost the square of their
    postings; all other terms are scattered posting by posting.
    """

    def __init__(self, q: pd.DataFrame, it: pd.DataFrame):
        self.items = np.unique(it["item"].to_numpy(dtype=np.int64))
        self.qids = np.unique(q["qid"].to_numpy(dtype=np.int64))
        qt = q[q["term"].notna()]
        itt = it[it["term"].notna()]
        codes, _ = pd.factorize(pd.concat([qt["term"], itt["term"]], ignore_index=True))
        n_codes = int(codes.max()) + 1 if len(codes) else 0
        q_code, i_code = codes[: len(qt)], codes[len(qt):]
        order = np.argsort(i_code, kind="stable")
        self.i_code = i_code[order]
        self.i_col = np.searchsorted(self.items, itt["item"].to_numpy(dtype=np.int64))[order]
        self.i_w = itt["w"].to_numpy(dtype=np.float64)[order]
        q_row = np.searchsorted(self.qids, qt["qid"].to_numpy(dtype=np.int64))
        by_row = np.argsort(q_row, kind="stable")
        self.q_row = q_row[by_row]
        self.q_code = q_code[by_row]
        self.q_w = qt["w"].to_numpy(dtype=np.float64)[by_row]
        self.starts = np.searchsorted(self.i_code, self.q_code, "left")
        self.ends = np.searchsorted(self.i_code, self.q_code, "right")

        n_items = len(self.items)
        counts = np.bincount(self.i_code, minlength=n_codes)
        limit = max(0, min(MAX_DENSE_TERMS, DENSE_CELLS // max(1, n_items)))
        heavy = np.nonzero(counts >= max(MIN_DENSE_POSTINGS, DENSE_SHARE * n_items))[0]
        if heavy.size > limit:
            heavy = heavy[np.argsort(-counts[heavy], kind="stable")[:limit]]
        self.n_dense = heavy.size
        self.dense_pos = np.full(n_codes, -1, dtype=np.int64)
        self.dense_pos[heavy] = np.arange(heavy.size)
        self.dense_w = np.zeros((n_items, self.n_dense))
        self.dense_has = np.zeros((n_items, self.n_dense))
        if self.n_dense:
            m = self.dense_pos[self.i_code] >= 0
            # (item, term) pairs are unique, so plain assignment builds the matrices;
            # presence is kept apart because a weight (a rating of 0) may be zero.
            self.dense_w[self.i_col[m], self.dense_pos[self.i_code[m]]] = self.i_w[m]
            self.dense_has[self.i_col[m], self.dense_pos[self.i_code[m]]] = 1.0

    def slice_terms(self, lo: int, hi: int):
        """(rows, weights, dense column or -1, starts, ends) of queries lo..hi-1."""
        a, b = np.searchsorted(self.q_row, (lo, hi))
        return (self.q_row[a:b] - lo, self.q_w[a:b], self.dense_pos[self.q_code[a:b]],
                self.starts[a:b], self.ends[a:b])

    def scatter(self, rows, st, en):
        """Flat (query row, item) cell and item posting index of every sparse match."""
        cnt = en - st
        total = int(cnt.sum())
        if not total:
            return None, None, cnt
        base = np.repeat(st, cnt)
        offs = base + np.arange(total) - np.repeat(np.cumsum(cnt) - cnt, cnt)
        flat = np.repeat(rows, cnt) * len(self.items) + self.i_col[offs]
        return flat, offs, cnt

    def dense_query(self, rows, ws, dcol, m: int):
        """Dense (m x dense terms) query weights and presence of the frequent terms."""
        dm = dcol >= 0
        qw = np.zeros((m, self.n_dense))
        qp = np.zeros((m, self.n_dense))
        qw[rows[dm], dcol[dm]] = ws[dm]
        qp[rows[dm], dcol[dm]] = 1.0
        return qw, qp, ~dm


def _pick_topk(k: int, allowed: np.ndarray, key: np.ndarray, items: np.ndarray, r: int):
    cand = np.nonzero(allowed[r])[0]
    if cand.size == 0:
        return None
    kr = key[r, cand]
    if cand.size > k:
        kth = np.partition(kr, cand.size - k)[cand.size - k]
        keep = kr >= kth
        cand, kr = cand[keep], kr[keep]
    return cand[np.lexsort((items[cand], -kr))[:k]]


def _local_topk(k: int, positive_only: bool, digits: int | None):
    def run(q: pd.DataFrame, it: pd.DataFrame) -> pd.DataFrame:
        if q.empty or it.empty:
            return pd.DataFrame({"qid": [], "item": [], "score": []})
        blk = _Block(q, it)
        items, qids = blk.items, blk.qids
        ex = q[q["excl"].notna()]
        ex_row = np.searchsorted(qids, ex["qid"].to_numpy(dtype=np.int64))
        ex_id = ex["excl"].to_numpy(dtype=np.int64)
        ex_col = np.searchsorted(items, ex_id)
        hit = ex_col < len(items)
        hit[hit] = items[ex_col[hit]] == ex_id[hit]
        by_row = np.argsort(ex_row[hit], kind="stable")
        ex_row, ex_col = ex_row[hit][by_row], ex_col[hit][by_row]

        out_q, out_i, out_s = [], [], []
        n_items = len(items)
        step = _slice(n_items)
        for lo in range(0, len(qids), step):
            hi = min(lo + step, len(qids))
            m = hi - lo
            rows, ws, dcol, st, en = blk.slice_terms(lo, hi)
            qw, _, sparse = blk.dense_query(rows, ws, dcol, m)
            flat, offs, cnt = blk.scatter(rows[sparse], st[sparse], en[sparse])
            scores = np.zeros(m * n_items)
            if flat is not None:
                scores += np.bincount(flat, weights=np.repeat(ws[sparse], cnt) * blk.i_w[offs],
                                      minlength=scores.size)
            scores = scores.reshape(m, n_items)
            if blk.n_dense:
                scores += qw @ blk.dense_w.T
            allowed = np.ones_like(scores, dtype=bool)
            a, b = np.searchsorted(ex_row, (lo, hi))
            allowed[ex_row[a:b] - lo, ex_col[a:b]] = False
            if positive_only:
                allowed &= scores > 0
            key = _round(scores, digits)
            for r in range(m):
                pick = _pick_topk(k, allowed, key, items, r)
                if pick is None:
                    continue
                out_q.append(np.full(pick.size, qids[lo + r], dtype=np.int64))
                out_i.append(items[pick])
                out_s.append(scores[r, pick])
        if not out_q:
            return pd.DataFrame({"qid": [], "item": [], "score": []})
        return pd.DataFrame({"qid": np.concatenate(out_q), "item": np.concatenate(out_i),
                             "score": np.concatenate(out_s)})

    return run


def _cosine_slices(blk: _Block, min_common: int):
    """Per slice of queries: (first query row, common counts, cosines, allowed
    cells), cosine over each query user's movies, self pairs and pairs with
    fewer than ``min_common`` movies in common not allowed."""
    items, qids = blk.items, blk.qids
    q_sq = np.bincount(blk.q_row, weights=blk.q_w * blk.q_w, minlength=len(qids))
    dense_sq = blk.dense_w * blk.dense_w
    n_items = len(items)
    step = _slice(n_items)
    for lo in range(0, len(qids), step):
        hi = min(lo + step, len(qids))
        m = hi - lo
        rows, ws, dcol, st, en = blk.slice_terms(lo, hi)
        if rows.size == 0:
            continue
        qw, qp, sparse = blk.dense_query(rows, ws, dcol, m)
        flat, offs, cnt = blk.scatter(rows[sparse], st[sparse], en[sparse])
        size = m * n_items
        if flat is not None:
            iw = blk.i_w[offs]
            common = np.bincount(flat, minlength=size).astype(np.float64).reshape(m, n_items)
            dot = np.bincount(flat, weights=np.repeat(ws[sparse], cnt) * iw,
                              minlength=size).reshape(m, n_items)
            other_sq = np.bincount(flat, weights=iw * iw, minlength=size).reshape(m, n_items)
        else:
            common, dot, other_sq = (np.zeros((m, n_items)) for _ in range(3))
        if blk.n_dense:
            common += qp @ blk.dense_has.T
            dot += qw @ blk.dense_w.T
            other_sq += qp @ dense_sq.T
        den = np.sqrt(q_sq[lo:hi])[:, None] * np.sqrt(other_sq)
        with np.errstate(divide="ignore", invalid="ignore"):
            cos = np.where(den == 0, 0.0, dot / den)
        allowed = common >= min_common
        allowed &= items[None, :] != qids[lo:hi, None]
        yield lo, common, cos, allowed


def cosine_topk(k: int, min_common: int, digits: int):
    """Local top-k users by rating cosine over the query user's movies."""
    def run(q: pd.DataFrame, it: pd.DataFrame) -> pd.DataFrame:
        empty = pd.DataFrame({"qid": [], "item": [], "n_common": [], "score": []})
        if q.empty or it.empty:
            return empty
        blk = _Block(q, it)
        items, qids = blk.items, blk.qids
        out_q, out_i, out_n, out_s = [], [], [], []
        for lo, common, cos, allowed in _cosine_slices(blk, min_common):
            key = _round(cos, digits)
            for r in range(allowed.shape[0]):
                pick = _pick_topk(k, allowed, key, items, r)
                if pick is None:
                    continue
                out_q.append(np.full(pick.size, qids[lo + r], dtype=np.int64))
                out_i.append(items[pick])
                out_n.append(np.rint(common[r, pick]).astype(np.int64))
                out_s.append(cos[r, pick])
        if not out_q:
            return empty
        return pd.DataFrame({"qid": np.concatenate(out_q), "item": np.concatenate(out_i),
                             "n_common": np.concatenate(out_n), "score": np.concatenate(out_s)})

    return run


def _overlaps(min_common: int):
    """Per query user, the other users of the block sharing at least ``min_common`` movies, with common count and cosine."""
    def run(q: pd.DataFrame, it: pd.DataFrame) -> pd.DataFrame:
        empty = pd.DataFrame({"qid": [], "item": [], "n_common": [], "score": []})
        if q.empty or it.empty:
            return empty
        blk = _Block(q, it)
        items, qids = blk.items, blk.qids
        out_q, out_i, out_n, out_s = [], [], [], []
        for lo, common, cos, allowed in _cosine_slices(blk, min_common):
            for r in range(allowed.shape[0]):
                pick = np.nonzero(allowed[r])[0]
                if pick.size == 0:
                    continue
                out_q.append(np.full(pick.size, qids[lo + r], dtype=np.int64))
                out_i.append(items[pick])
                out_n.append(np.rint(common[r, pick]).astype(np.int64))
                out_s.append(cos[r, pick])
        if not out_q:
            return empty
        return pd.DataFrame({"qid": np.concatenate(out_q), "item": np.concatenate(out_i),
                             "n_common": np.concatenate(out_n), "score": np.concatenate(out_s)})

    return run


def replicate(query_rows: DataFrame, item_rows: DataFrame, n_chunks: int, n_blocks: int):
    chunk = F.pmod(F.xxhash64("qid"), F.lit(n_chunks)).cast("int")
    block = F.pmod(F.xxhash64("item"), F.lit(n_blocks)).cast("int")
    every_block = F.explode(F.sequence(F.lit(0), F.lit(n_blocks - 1))).alias("block")
    every_chunk = F.explode(F.sequence(F.lit(0), F.lit(n_chunks - 1))).alias("chunk")
    q_rep = query_rows.select(chunk.alias("chunk"), every_block, *query_rows.columns)
    i_rep = item_rows.select(block.alias("block"), every_chunk, *item_rows.columns)
    return q_rep.groupBy("chunk", "block").cogroup(i_rep.groupBy("chunk", "block"))


def _hot_pairs(ratings: DataFrame, hot: DataFrame, queries: DataFrame | None = None) -> DataFrame:
    """(qid, item, n_common, dot, other_sq) of every pair with a hot user on
    either side, exact, by a join on movieId and a partially combined sum.

    Pairs (any user, hot item) and (hot user, other item) are disjoint and
    together cover every pair involving a hot user. Each hot rating meets the
    ratings of its movie once, so the rows are linear in the ratings per hot
    user; adaptive execution splits the partitions of very popular movies.
    """
    r = ratings.select("userId", "movieId", "rating")
    hot_r = r.join(hot, "userId", "left_semi")
    normal = r.join(hot, "userId", "left_anti")
    q_src = r if queries is None else queries.select("userId", "movieId", "rating")
    q_any = q_src.select(F.col("userId").alias("qid"), "movieId", F.col("rating").alias("rq"))
    i_hot = hot_r.select(F.col("userId").alias("item"), "movieId", F.col("rating").alias("ri"))
    q_hot = (q_src.join(hot, "userId", "left_semi")
             .select(F.col("userId").alias("qid"), "movieId", F.col("rating").alias("rq")))
    i_normal = normal.select(F.col("userId").alias("item"), "movieId", F.col("rating").alias("ri"))
    joined = q_any.join(i_hot, "movieId").unionByName(q_hot.join(i_normal, "movieId"))
    return (joined.filter(F.col("qid") != F.col("item"))
            .groupBy("qid", "item")
            .agg(F.count(F.lit(1)).alias("n_common"), F.sum(F.col("rq") * F.col("ri")).alias("dot"),
                 F.sum(F.col("ri") * F.col("ri")).alias("other_sq")))


def overlapping_users(ratings: DataFrame, targets: DataFrame, min_common: int,
                      rows_per_chunk: int = QUERY_ROWS, rows_per_block: int = ITEM_ROWS,
                      hot_rows: int | None = None) -> DataFrame:
    """For each target user, all other users sharing at least ``min_common`` movies, with the number of common
    movies and the rating cosine over the target's movies.

    Only ratings of movies some target rated can overlap, so the item side is
    restricted to them, and users with fewer ratings of them are left out. Users with more
    than ``hot_rows`` such ratings are paired by exact joins instead.
    Returns (userId, other_userId, n_common, cosine).
    """
    r = ratings.select("userId", "movieId", "rating")
    mine = r.join(targets.select("userId").distinct(), "userId", "left_semi")
    related = r.join(bounded_broadcast(mine.select("movieId").distinct()), "movieId", "left_semi")
    enough = related.groupBy("userId").agg(F.count(F.lit(1)).alias("n")).filter(F.col("n") >= min_common)
    related = stored(related.join(enough.select("userId"), "userId", "left_semi"))
    spark = related.sparkSession
    hot_rows = hot_rows or rows_per_block
    hot = bounded_broadcast(related.groupBy("userId").agg(F.count(F.lit(1)).alias("n"))
                            .filter(F.col("n") > hot_rows).select("userId"))
    mine = related.join(targets.select("userId").distinct(), "userId", "left_semi")
    normal = related.join(hot, "userId", "left_anti")
    q_rows = (mine.join(hot, "userId", "left_anti")
              .select(F.col("userId").alias("qid"), F.col("movieId").alias("term"),
                      F.col("rating").cast("double").alias("w")))
    i_rows = normal.select(F.col("userId").alias("item"), F.col("movieId").alias("term"),
                           F.col("rating").cast("double").alias("w"))
    sizes = {r["side"]: r["count"] for r in
             q_rows.select(F.lit("q").alias("side")).unionByName(i_rows.select(F.lit("i").alias("side")))
             .groupBy("side").count().collect()}
    n_chunks, n_blocks = grid(spark, sizes.get("q", 0), sizes.get("i", 0), rows_per_chunk, rows_per_block)
    local = replicate(q_rows, i_rows, n_chunks, n_blocks).applyInPandas(
        _overlaps(min_common), "qid long, item long, n_common long, score double")
    norms = mine.groupBy(F.col("userId").alias("qid")).agg(
        F.sum(F.col("rating") * F.col("rating")).alias("q_sq"))
    den = F.sqrt("q_sq") * F.sqrt("other_sq")
    hot_scored = (_hot_pairs(related, hot, mine).filter(F.col("n_common") >= min_common)
                  .join(norms, "qid")
                  .select("qid", "item", "n_common",
                          F.when(den == 0, F.lit(0.0)).otherwise(F.col("dot") / den).alias("score")))
    return (local.unionByName(hot_scored)
            .select(F.col("qid").alias("userId"), F.col("item").alias("other_userId"), "n_common",
                    F.col("score").alias("cosine")))


def blocked_topk(query_terms: DataFrame, query_exclude: DataFrame, queries: DataFrame,
                 item_terms: DataFrame, items: DataFrame, k: int,
                 positive_only: bool, digits: int | None = 4, rows_per_chunk: int = QUERY_ROWS,
                 rows_per_block: int = ITEM_ROWS) -> DataFrame:
    """Top-k items per query by sparse dot product.

    query_terms (qid, term, w); query_exclude (qid, excl) items a query may not
    return; queries (qid) every query, also those without terms; item_terms
    (item, term, w); items (item) every item, also those without terms.
    Ranking uses the score rounded to ``digits`` decimals (exact when None),
    then the item id. Returns (qid, rank, item, score) with rank 1..k.
    """
    null_s, null_d, null_l = (F.lit(None).cast(t) for t in ("string", "double", "long"))
    q_rows = (query_terms.select("qid", F.col("term").cast("string"), F.col("w").cast("double"),
                                 null_l.alias("excl"))
              .unionByName(query_exclude.select("qid", null_s.alias("term"), null_d.alias("w"),
                                                F.col("excl").cast("long")))
              .unionByName(queries.select("qid", null_s.alias("term"), null_d.alias("w"),
                                          null_l.alias("excl"))))
    i_rows = (item_terms.select("item", F.col("term").cast("string"), F.col("w").cast("double"))
              .unionByName(items.select("item", null_s.alias("term"), null_d.alias("w"))))
    # Both sides are counted in one job, so a plan they share (the item
    # vectors, say) is computed once for the counts.
    sizes = {r["side"]: r["count"] for r in
             q_rows.select(F.lit("q").alias("side"))
             .unionByName(i_rows.select(F.lit("i").alias("side")))
             .groupBy("side").count().collect()}
    n_chunks, n_blocks = grid(queries.sparkSession, sizes.get("q", 0), sizes.get("i", 0),
                              rows_per_chunk, rows_per_block)
    chunk = F.pmod(F.xxhash64("qid"), F.lit(n_chunks)).cast("int")
    block = F.pmod(F.xxhash64("item"), F.lit(n_blocks)).cast("int")
    every_block = F.explode(F.sequence(F.lit(0), F.lit(n_blocks - 1))).alias("block")
    every_chunk = F.explode(F.sequence(F.lit(0), F.lit(n_chunks - 1))).alias("chunk")
    q_rep = q_rows.select(chunk.alias("chunk"), every_block, "qid", "term", "w", "excl")
    i_rep = i_rows.select(block.alias("block"), every_chunk, "item", "term", "w")
    local = (q_rep.groupBy("chunk", "block")
             .cogroup(i_rep.groupBy("chunk", "block"))
             .applyInPandas(_local_topk(k, positive_only, digits), RESULT_SCHEMA))
    key = F.col("score") if digits is None else F.round("score", digits)
    w = Window.partitionBy("qid").orderBy(key.desc(), F.col("item").asc())
    return (local.withColumn("rank", F.row_number().over(w)).filter(F.col("rank") <= k)
            .select("qid", F.col("rank").cast("int"), "item", "score"))
