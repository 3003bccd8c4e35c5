"""Clean inputs shared by the jobs, built lazily from a data folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from recengine.operators import clean
from recengine.operators.common import bounded_broadcast
from recengine.session import job_folder
from recengine.sources import Tables, schemas


def tables(spark: SparkSession, data_dir: str) -> Tables:
    return Tables(spark, data_dir)


def clean_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    return clean.clean_ratings(tables(spark, data_dir).ratings())


def stored_clean_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean ratings computed once and written as a table in the shared job
    folder, for jobs that read them in several Spark jobs: each later read is a
    scan instead of another deduplicating shuffle, and the lineage is cut."""
    path = job_folder(spark, "clean-ratings")
    clean_ratings(spark, data_dir).write.mode("errorifexists").parquet(path)
    return spark.read.schema(schemas.RATINGS_SCHEMA).parquet(path)


def clean_catalog(spark: SparkSession, data_dir: str, broadcast: bool = True) -> DataFrame:
    """Clean catalogue; marked for broadcast when its size check passes.

    The catalogue is shared by all data sizes and does not grow with the
    ratings, so joins against it normally avoid shuffling the ratings.
    """
    cat = clean.clean_catalog(tables(spark, data_dir).catalog())
    return bounded_broadcast(cat) if broadcast else cat


def clean_tags(spark: SparkSession, data_dir: str) -> DataFrame:
    return clean.clean_tags(tables(spark, data_dir).tags())
