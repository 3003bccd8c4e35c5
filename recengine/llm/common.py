"""Helpers shared by the corpus operators."""

from __future__ import annotations

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from recengine.session import job_folder


def table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """One of the Parquet tables of a data folder."""
    return spark.read.parquet(f"{data_dir.rstrip('/')}/{name}.parquet")


def stored(df: DataFrame, job: str) -> DataFrame:
    """``df`` written as a table in the shared job folder and read back.

    Cuts the lineage: later jobs read the table, also after executors were lost.
    Stored texts are a large part of the disk that a job takes, so they are packed well.
    """
    path = job_folder(df.sparkSession, job)
    df.write.mode("errorifexists").option("compression", "zstd").parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def as_bytes(batch: pa.RecordBatch, name: str) -> list[bytes | None]:
    """The UTF-8 bytes of a text column, null where it is null."""
    return batch.column(name).cast(pa.binary()).to_pylist()


def partitions(spark: SparkSession) -> int:
    """Number of shuffle partitions the session asks for."""
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


FILTER_BITS = 1 << 26  # 8 MB at most, however many keys there are


def with_key_in(df: DataFrame, keys: DataFrame, key: str) -> DataFrame:
    """Leave out most rows of ``df`` whose ``key`` is not in ``keys``.

    Saves shuffling wide rows before a join with few keys. The broadcast filter
    holds one bit for each hash value, so it lets some other rows pass, and has a
    fixed largest size; the join that follows decides.
    """
    bit = F.pmod(F.xxhash64(F.col(key)), F.lit(FILTER_BITS))
    bits = (keys.select((bit / 32768).cast("long").alias("_part"), (bit % 32768).alias("_bit"))
            .groupBy("_part").agg(F.bitmap_construct_agg("_bit").alias("_bits")))
    byte = F.conv(F.hex(F.expr("substring(_bits, cast(_bit / 8 as int) + 1, 1)")), 16, 10).cast("int")
    return (df.withColumns({"_part": (bit / 32768).cast("long"), "_bit": bit % 32768})
            .join(F.broadcast(bits), "_part")
            .where(byte.bitwiseAND(F.expr("shiftleft(1, cast(_bit % 8 as int))")) != 0)
            .drop("_part", "_bit", "_bits"))


def connected_components(edges: DataFrame, job: str) -> DataFrame:
    """Connected components of an undirected graph.

    ``edges`` has the integer columns ``a`` and ``b``. Returns ``node`` and
    ``component``, the smallest node of its component, for every node that has
    an edge to another one. Each round links all neighbours of a node to its
    smallest neighbour, first the larger ones, then the smaller ones; the
    number of rounds grows with the logarithm of the longest path. Partial
    aggregates and splittable joins carry nodes with very many neighbours.
    """
    pairs = stored(edges.where("a <> b").select(
        F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct(), job)
    state = None
    while True:
        both = pairs.unionByName(pairs.select(F.col("b").alias("a"), F.col("a").alias("b")))
        least = both.groupBy("a").agg(F.least(F.min("b"), F.first("a")).alias("m"))
        larger = both.where("b > a").join(least, "a").select(F.col("b").alias("a"), F.col("m").alias("b"))
        larger = larger.distinct()
        least = larger.groupBy("a").agg(F.min("b").alias("m"))
        smaller = larger.join(least, "a")
        pairs = stored(
            smaller.where("b <> m").select(F.col("b").alias("a"), F.col("m").alias("b"))
            .unionByName(least.select("a", F.col("m").alias("b"))).distinct(), job)
        now = pairs.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if now == state:
            break
        state = now
    return pairs.select(F.col("a").alias("node"), F.col("b").alias("component")).unionByName(
        pairs.select(F.col("b").alias("node"), F.col("b").alias("component")).distinct())
