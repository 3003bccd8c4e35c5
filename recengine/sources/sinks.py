"""Writers of job outputs and tolerant readers of them.

A job publishes each output as a new version folder ``<root>/<name>/version=<v>``
and never deletes earlier versions; readers take the newest version that was
committed. A re-run therefore replaces what readers see without removing any
path, and an interrupted write (no committed files) is never read.
"""

from __future__ import annotations

import time
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

VERSION_COL = "version"


def new_version() -> str:
    """Sortable version label: UTC time to the microsecond plus a random suffix."""
    now = time.time()
    stamp = time.strftime("%Y%m%dT%H%M%S", time.gmtime(now))
    return f"{stamp}{int((now % 1) * 1e6):06d}-{uuid.uuid4().hex[:8]}"


def files_state(spark: SparkSession, path: str) -> str:
    """A digest of the names, sizes and times of all files under ``path``, which may
    hold wildcards. Lists the files without reading them."""
    files = spark.read.format("binaryFile").option("recursiveFileLookup", True).load(path)
    row = files.agg(F.count("*"), F.bit_xor(F.xxhash64("path", "length", "modificationTime"))).first()
    return f"{row[0]}-{row[1]}"


def publish(df: DataFrame, root: str, name: str, fmt: str = "parquet",
            sort_within: list[str] | None = None, rows_per_file: int = 0) -> str:
    """Write ``df`` as a new version of output ``name`` under ``root``.

    ``sort_within`` orders rows inside each file (for example userId, rank)
    without a global sort. No file has more than ``rows_per_file`` rows, if given.
    Returns the version folder written.
    """
    path = f"{root.rstrip('/')}/{name}/{VERSION_COL}={new_version()}"
    out = df.sortWithinPartitions(*sort_within) if sort_within else df
    out.write.mode("errorifexists").option("maxRecordsPerFile", rows_per_file).format(fmt).save(path)
    return path


def exists(spark: SparkSession, path: str) -> bool:
    """Whether there is a file or folder of this name, on any storage Spark reads."""
    at = spark._jvm.org.apache.hadoop.fs.Path(path)
    return at.getFileSystem(spark._jsc.hadoopConfiguration()).exists(at)


def latest_version(spark: SparkSession, root: str, name: str) -> str | None:
    """Folder of the newest version of output ``name`` whose write was completed."""
    base = spark._jvm.org.apache.hadoop.fs.Path(f"{root.rstrip('/')}/{name}")
    fs = base.getFileSystem(spark._jsc.hadoopConfiguration())
    if not fs.exists(base):
        return None
    folders = sorted((s.getPath() for s in fs.listStatus(base) if s.isDirectory()), key=lambda p: p.getName())
    done = [p for p in folders if fs.exists(spark._jvm.org.apache.hadoop.fs.Path(p, "_SUCCESS"))]
    return done[-1].toString() if done else None


def read_latest(spark: SparkSession, root: str, name: str, schema: StructType | str,
                fmt: str = "parquet") -> DataFrame:
    """Read the newest completed version of output ``name``, which may be empty.

    A missing output gives an empty DataFrame with ``schema``.
    """
    path = latest_version(spark, root, name)
    if path is None:
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).format(fmt).load(path)
