"""Exact top-k search by inner product with a pivot table.

Vectors get one more component that makes all candidates equally long; then the
largest inner product belongs to the smallest distance. Distances from every
candidate to a few pivots are stored. By the triangle inequality they bound the
distance to a query from below, and so the inner product from above. Candidates
are scored in the order of that bound until no bound reaches the k-th best score.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from recengine.llm.common import stored, table
from recengine.operators.common import attach_row

PIVOTS = 24
PIVOT_SAMPLE = 1000  # vectors from which pivots are chosen; they bear on speed alone
BLOCK = 4096  # candidates of a block
QUERY_BLOCK = 256  # queries of a block


def _choose_pivots(sample: np.ndarray, count: int) -> np.ndarray:
    """Vectors far from each other, each the farthest from those chosen before."""
    chosen = [0]
    far = np.linalg.norm(sample - sample[0], axis=1)
    while len(chosen) < min(count, len(sample)) and far.max() > 0:
        chosen.append(int(far.argmax()))
        far = np.minimum(far, np.linalg.norm(sample - sample[chosen[-1]], axis=1))
    return sample[chosen]


def _distances(x: np.ndarray, pivots: np.ndarray, longest: float, is_query: bool) -> np.ndarray:
    """Distances to the pivots after the extra component is added."""
    extra = lambda v: np.sqrt(np.maximum(longest - (v ** 2).sum(1), 0))
    own = np.zeros(len(x)) if is_query else extra(x)
    square = (x ** 2).sum(1)[:, None] + (pivots ** 2).sum(1) - 2 * x @ pivots.T
    return np.sqrt(np.maximum(square + (own[:, None] - extra(pivots)) ** 2, 0))


def _pack(size: int, dims: int, pivots: np.ndarray, longest: float, is_query: bool):
    """Put vectors into blocks: ids, components and pivot distances as raw arrays."""
    def block(ids, vectors):
        x = np.zeros((len(vectors), dims), np.int64)
        for i, v in enumerate(vectors):
            x[i, :len(v)] = v
        far = _distances(x.astype(np.float64), pivots, longest, is_query)
        return pa.RecordBatch.from_pydict({
            "ids": [np.array(ids, np.int64).tobytes()], "vectors": [x.tobytes()], "far": [far.tobytes()]})

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        ids, vectors = [], []
        for batch in batches:
            for at in range(0, batch.num_rows, size):
                piece = batch.slice(at, size)
                ids += piece.column("id").to_pylist()
                vectors += piece.column("vector").to_numpy(zero_copy_only=False).tolist()
                while len(ids) >= size:
                    yield block(ids[:size], vectors[:size])
                    ids, vectors = ids[size:], vectors[size:]
        if ids:
            yield block(ids, vectors)
    return run


def _search(k: int, dims: int, longest: float):
    """Best candidates of every query of a block among those of another block."""
    def best(query, own_id, far, ids, x, fars, exact):
        bound = (query @ query + longest - np.abs(fars - far).max(axis=1) ** 2) / 2
        bound += 1 + 1e-9 * (abs(longest) + float(query @ query))  # rounding
        order = np.argsort(-bound)
        order = order[ids[order] != own_id]
        scores, found, at, step = np.empty(0, np.int64), np.empty(0, np.int64), 0, 64
        while at < len(order) and (len(scores) < k or bound[order[at]] >= scores[-1]):
            next_ones = order[at:at + step]
            new = (x[next_ones] @ query).astype(np.int64) if exact else x[next_ones].astype(np.int64) @ query.astype(np.int64)
            scores, found = np.concatenate([scores, new]), np.concatenate([found, ids[next_ones]])
            top = np.lexsort((found, -scores))[:k]
            scores, found, at, step = scores[top], found[top], at + step, step * 2
        return found, scores

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                ids, queries = (np.frombuffer(row[c], np.int64) for c in ("ids", "q_ids"))
                x = np.frombuffer(row["vectors"], np.int64).reshape(-1, dims)
                q = np.frombuffer(row["q_vectors"], np.int64).reshape(-1, dims)
                # Sums below 2**53 are exact as doubles.
                exact = float(np.abs(x).max(initial=0)) * float(np.abs(q).max(initial=0)) * dims < 2 ** 53
                kind = np.float64 if exact else np.int64
                x, q = x.astype(kind), q.astype(kind)
                fars, q_far = (np.frombuffer(row[c]).reshape(n, -1) for c, n in (("far", len(x)), ("q_far", len(q))))
                found = [best(q[i], queries[i], q_far[i], ids, x, fars, exact) for i in range(len(q))]
                yield pa.RecordBatch.from_pydict({
                    "query_id": np.repeat(queries, [len(f[0]) for f in found]),
                    "id": np.concatenate([f[0] for f in found]), "score": np.concatenate([f[1] for f in found])})
    return run


def top_inner_products(candidates: DataFrame, queries: DataFrame, k: int) -> DataFrame:
    """The ``k`` candidates of largest inner product for every query, exactly.

    Both inputs have ``id`` (long) and ``vector`` (array of long). A query is not
    compared with candidates of its own id. Shorter vectors are filled with zeros.
    Ties go to the smaller id. Rows with a null id, vector or component are left
    out. Inner products must fit 64 bits. Returns ``query_id``, ``rank`` from 1,
    ``id`` and ``score``.

    Every block of queries meets every block of candidates, so the work is the
    product of their numbers; only the best k of each pair of blocks go on.
    """
    spark = candidates.sparkSession
    valid = "id is not null and vector is not null and not exists(vector, x -> x is null)"
    candidates, queries = (df.select("id", "vector").where(valid) for df in (candidates, queries))
    both = candidates.unionByName(queries)
    squares = F.aggregate("vector", F.lit(0.0), lambda s, x: s + x.cast("double") * x)
    dims, longest = both.agg(F.max(F.size("vector")), F.max(squares)).first()
    if not dims:
        return spark.createDataFrame([], "query_id long, rank int, id long, score long")
    longest = longest * (1 + 1e-12)
    sample = np.zeros((PIVOT_SAMPLE, dims))
    rows = candidates.orderBy(F.xxhash64("id"), "id").limit(PIVOT_SAMPLE).collect()
    for i, row in enumerate(rows):
        sample[i, :len(row.vector)] = row.vector
    pivots = _choose_pivots(sample[:max(1, len(rows))], PIVOTS)

    packed = "ids binary, vectors binary, far binary"
    blocks = candidates.mapInArrow(_pack(BLOCK, dims, pivots, longest, False), packed)
    query_blocks = stored(queries.mapInArrow(_pack(QUERY_BLOCK, dims, pivots, longest, True), packed)
                          .select(*[F.col(c).alias(f"q_{c}") for c in ("ids", "vectors", "far")])
                          .withColumn("block", F.monotonically_increasing_id()), "query-blocks")
    numbers = query_blocks.agg(F.collect_list("block").alias("blocks"))  # one number for each 256 queries
    pairs = attach_row(blocks, numbers).withColumn("block", F.explode("blocks")).drop("blocks").join(
        query_blocks, "block")
    found = pairs.mapInArrow(_search(k, dims, longest), "query_id long, id long, score long")
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "id")
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k).select(
        "query_id", "rank", "id", "score")


def nearest_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """The five nearest other vectors of every fiftieth embedding, by the inner
    product of components in steps of 1/256."""
    rows = table(spark, data_dir, "embeddings").where(
        "embedding is not null and forall(embedding, x -> x is not null and not isnan(x) and abs(x) < double('inf'))")
    rows = rows.select(F.col("vec_id").alias("id"), F.transform(
        "embedding", lambda x: F.floor(x.cast("double") * 256).cast("long")).alias("vector"))
    return top_inner_products(rows, rows.where("id % 50 = 0"), 5).withColumnRenamed("id", "vec_id")
