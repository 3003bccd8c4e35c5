"""Ingest jobs: read raw tables with explicit schemas, validate, quarantine,
deduplicate and publish the clean tables; plus the batch upsert of new ratings.

Each job publishes a new version of its outputs (see ``recengine.sources.sinks``)
and returns the clean table read back from storage, which also cuts the lineage
for whatever runs next.
"""

from __future__ import annotations

import calendar

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from recengine.operators import clean as C
from recengine.operators.common import bounded_broadcast
from recengine.plans import inputs
from recengine.plans.cleaning_sql import with_clean
from recengine.plans.outputs import log, output_root
from recengine.sources import schemas, sinks


def _report(spark: SparkSession, root: str, name: str, **counts: int) -> None:
    row = spark.createDataFrame([tuple(counts.values())], list(counts.keys()))
    sinks.publish(row.coalesce(1), root, f"{name}_report", fmt="json")
    log.info("%s: %s", name, counts)


def ingest_ratings(spark: SparkSession, data_dir: str, out_root: str | None = None) -> DataFrame:
    """Validate the ratings log, quarantine bad rows with a reason, publish clean ratings."""
    root = output_root(spark, out_root, data_dir)
    raw = inputs.tables(spark, data_dir).ratings()
    q_path = sinks.publish(C.quarantine_ratings(raw), root, "ratings_quarantine")
    path = sinks.publish(C.clean_ratings(raw), root, "clean_ratings")
    clean = spark.read.schema(schemas.RATINGS_SCHEMA).parquet(path)
    _report(spark, root, "ratings", rows_raw=raw.count(), rows_clean=clean.count(),
            rows_quarantined=spark.read.parquet(q_path).count())
    return clean


INGEST_RATINGS_SQL = with_clean("SELECT * FROM clean_ratings")


def ingest_catalog(spark: SparkSession, data_dir: str, out_root: str | None = None) -> DataFrame:
    """Drop catalogue rows without id or title, keep one row per movie, publish."""
    root = output_root(spark, out_root, data_dir)
    raw = inputs.tables(spark, data_dir).catalog()
    path = sinks.publish(C.clean_catalog(raw), root, "clean_catalog", sort_within=["movieId"])
    clean = spark.read.schema(schemas.CATALOG_SCHEMA).parquet(path)
    _report(spark, root, "catalog", rows_raw=raw.count(), rows_clean=clean.count())
    return clean


INGEST_CATALOG_SQL = with_clean("SELECT * FROM clean_catalog")


def ingest_tags(spark: SparkSession, data_dir: str, out_root: str | None = None) -> DataFrame:
    """Normalise tags, drop empty ones and repeats, publish the clean tags."""
    root = output_root(spark, out_root, data_dir)
    raw = inputs.tables(spark, data_dir).tags()
    path = sinks.publish(C.clean_tags(raw), root, "clean_tags")
    return spark.read.parquet(path)


INGEST_TAGS_SQL = with_clean("SELECT * FROM clean_tags")

DEFAULT_CUTOFF = calendar.timegm((2024, 1, 1, 0, 0, 0))


def upsert_ratings(current: DataFrame, batch: DataFrame) -> DataFrame:
    """Merge a batch of raw rating events into a clean ratings table.

    Invalid batch rows are skipped. For keys present in the batch, the stored
    row is replaced only by a later timestamp, or an equal one with a larger
    rating; other stored rows pass through untouched. Applying the same batch
    twice gives the same table.
    """
    incoming = C.latest_per_pair(C.valid_ratings(batch))
    keys = bounded_broadcast(incoming.select("userId", "movieId"))
    untouched = current.join(keys, ["userId", "movieId"], "left_anti")
    touched = current.join(keys, ["userId", "movieId"], "left_semi")
    winners = C.latest_per_pair(touched.unionByName(incoming))
    return untouched.unionByName(winners)


def ratings_upsert_merge(spark: SparkSession, data_dir: str, cutoff: int = DEFAULT_CUTOFF,
                         out_root: str | None = None) -> DataFrame:
    """Build the clean table of rows before ``cutoff``, then upsert the later rows."""
    root = output_root(spark, out_root, data_dir)
    raw = inputs.tables(spark, data_dir).ratings()
    before = raw.filter(F.col("timestamp") < cutoff)
    batch = raw.filter(F.col("timestamp") >= cutoff)
    cur_path = sinks.publish(C.clean_ratings(before), root, "ratings_current")
    current = spark.read.schema(schemas.RATINGS_SCHEMA).parquet(cur_path)
    merged_path = sinks.publish(upsert_ratings(current, batch), root, "ratings_merged")
    return spark.read.schema(schemas.RATINGS_SCHEMA).parquet(merged_path)


RATINGS_UPSERT_MERGE_SQL = INGEST_RATINGS_SQL
