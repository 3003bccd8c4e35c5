"""Load a CSV release of ratings, movies and tags into typed tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from recengine.plans.outputs import log
from recengine.sources import schemas, sinks
from recengine.sources.csv_release import LINE, read_release

RELEASE = {"ratings": schemas.RATINGS_SCHEMA, "movies": schemas.CATALOG_SCHEMA, "tags": schemas.TAGS_SCHEMA}
COLUMNS = "userId long, movieId long, rating double, title string, genres string, tag string, timestamp long"


def import_release(spark: SparkSession, folder: str, out_root: str) -> dict[str, DataFrame]:
    """Load ``ratings.csv``, ``movies.csv`` and ``tags.csv`` of ``folder``, each a file or a
    folder of files, and publish them as tables under ``out_root``.

    Nothing is cleaned: every readable line is one row with its values unchanged. The
    others go to ``<name>_unreadable`` with the whole line, and do not stop the load.
    Returns the stored tables by name.
    """
    stored = {}
    for name, schema in RELEASE.items():
        rows = read_release(spark, f"{folder.rstrip('/')}/{name}.csv", schema)
        path = sinks.publish(rows.where(F.col(LINE).isNull()).drop(LINE), out_root, f"release_{name}")
        aside = sinks.publish(rows.where(F.col(LINE).isNotNull()), out_root, f"release_{name}_unreadable")
        stored[name] = spark.read.schema(schema).parquet(path)
        log.info("%s: %d lines unreadable", name, spark.read.parquet(aside).count())
    return stored


def all_rows(stored: dict[str, DataFrame]) -> DataFrame:
    """The rows of several tables under each other, with their table's name as ``source``
    and null in columns that it lacks."""
    out = None
    for name, df in stored.items():
        columns = [c.split() for c in COLUMNS.split(", ")]
        part = df.select(F.lit(name).alias("source"), *[
            F.col(c) if c in df.columns else F.lit(None).cast(kind).alias(c) for c, kind in columns])
        out = part if out is None else out.unionByName(part)
    return out
