"""Typed access to the source tables of one data folder.

Each table is one Parquet dataset ``<folder>/<name>.parquet``; ``read_csv``
reads the same tables from CSV exports with a header.
Reading with the declared schema skips inference and lets Catalyst push column
pruning and filters into the scan.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from recengine.sources import schemas

_SCHEMAS = {
    "movie_ratings": schemas.RATINGS_SCHEMA,
    "movie_catalog": schemas.CATALOG_SCHEMA,
    "movie_tags": schemas.TAGS_SCHEMA,
    "served_recs": schemas.SERVED_RECS_SCHEMA,
    "profile_requests": schemas.PROFILE_REQUEST_SCHEMA,
    "profile_targets": schemas.PROFILE_TARGET_SCHEMA,
    "title_searches": schemas.TITLE_SEARCH_SCHEMA,
}


def read_csv(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """Read a CSV export with a header; doubled quotes inside quoted fields
    (``\"\"\"Great Performances\"\" Cats (1998)\"``) are unescaped."""
    return (spark.read.schema(schema).option("header", True)
            .option("quote", '"').option("escape", '"')
            .option("mode", "PERMISSIVE").csv(path))


@dataclass(frozen=True)
class Tables:
    """The source tables in one folder, each read with its declared schema."""

    spark: SparkSession
    folder: str

    def read(self, name: str) -> DataFrame:
        schema = _SCHEMAS[name]
        df = self.spark.read.schema(schema).parquet(f"{self.folder.rstrip('/')}/{name}.parquet")
        return df.select([F.col(f.name).cast(f.dataType).alias(f.name) for f in schema.fields])

    def ratings(self) -> DataFrame:
        return self.read("movie_ratings")

    def catalog(self) -> DataFrame:
        return self.read("movie_catalog")

    def tags(self) -> DataFrame:
        return self.read("movie_tags")

    def served_recs(self) -> DataFrame:
        return self.read("served_recs")

    def profile_requests(self) -> DataFrame:
        return self.read("profile_requests")

    def profile_targets(self) -> DataFrame:
        return self.read("profile_targets")

    def title_searches(self) -> DataFrame:
        return self.read("title_searches")
