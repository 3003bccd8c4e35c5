"""Contiguous shards of nearly equal size in bytes."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from recengine.llm.common import stored, table

ROW_BYTES = 16  # what a document needs beside its text


def byte_shards(docs: DataFrame, shards: int, id_col: str = "doc_id", text_col: str = "text",
                carry: tuple[str, ...] = ()) -> DataFrame:
    """Cut documents, ordered by id, into ``shards`` runs of nearly equal bytes.

    The documents are range-partitioned by id; the totals of the partitions give
    each one the bytes that stand before it, and a document goes to the shard in
    which its middle byte lies. A shard misses its equal share by no more than one
    document at each end. Equal texts are shared out like any others.

    Returns ``id``, ``size`` (UTF-8 bytes of the text plus 16; a null text has no
    bytes), ``text_crc32``, ``shard`` from 0, ``slot`` (place within the shard,
    from 0) and the columns named in ``carry``. Rows without an id come first, and
    rows that repeat an id each get a slot. A shard stays empty where one document
    is larger than a share, or where there are fewer documents than shards.
    """
    text = F.coalesce(F.col(text_col), F.lit(""))
    rows = docs.select(
        F.col(id_col).alias("id"), (F.octet_length(text) + ROW_BYTES).cast("long").alias("size"),
        F.crc32(text.cast("binary")).alias("text_crc32"), F.monotonically_increasing_id().alias("row"),
        F.struct(*carry).alias("carried") if carry else F.lit(True).alias("carried"))
    rows = stored(rows.repartitionByRange("id", "row").withColumn("part", F.spark_partition_id()), "shard-rows")

    before = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    parts = rows.groupBy("part").agg(F.sum("size").alias("bytes"), F.count("*").alias("rows")).select(
        "part", F.coalesce(F.sum("bytes").over(before), F.lit(0)).alias("bytes_before"),
        F.coalesce(F.sum("rows").over(before), F.lit(0)).alias("rows_before"),
        F.sum("bytes").over(Window.partitionBy()).alias("total"))
    inside = Window.partitionBy("part").orderBy("id", "row")
    placed = rows.withColumns({
        "end": F.sum("size").over(inside.rowsBetween(Window.unboundedPreceding, 0)),
        "place": F.row_number().over(inside)}).join(F.broadcast(parts), "part")  # a row for each partition
    twice_middle = F.lit(2) * (F.col("bytes_before") + F.col("end")) - F.col("size")
    placed = placed.select(
        "id", "size", "text_crc32", "carried", (F.col("rows_before") + F.col("place")).alias("place"),
        F.floor(twice_middle.cast("decimal(38,0)") * shards / (F.col("total") * 2)).cast("int").alias("shard"))
    first = placed.groupBy("shard").agg(F.min("place").alias("first"))
    return placed.join(F.broadcast(first), "shard").select(  # a row for each shard
        "id", "size", "text_crc32", "shard", (F.col("place") - F.col("first")).cast("long").alias("slot"),
        *[F.col(f"carried.{c}").alias(c) for c in carry])


def document_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """All documents in 40 shards of nearly equal bytes."""
    return byte_shards(table(spark, data_dir, "documents"), 40).select(
        F.col("id").alias("doc_id"), "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot",
        F.lit(None).cast("int").alias("grown_shard"))
