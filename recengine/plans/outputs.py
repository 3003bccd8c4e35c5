"""Where jobs publish their outputs, and which published outputs belong together."""

from __future__ import annotations

import hashlib
import logging

from pyspark.sql import DataFrame, SparkSession

from recengine.session import checkpoint_root
from recengine.sources import sinks

log = logging.getLogger("recengine")

MOVIE_TABLES = "{movie_*,served_*,profile_*,title_*}.parquet"


def output_root(spark: SparkSession, out_root: str | None = None, data_dir: str | None = None,
                growing: bool = False) -> str:
    """``out_root`` when given; else a folder under the checkpoint root that is
    specific to the input folder and the present state of its files, so outputs
    of different inputs never mix, and changed inputs start without outputs.
    Streams, whose input is ``growing``, keep one folder while files arrive."""
    if out_root:
        return out_root.rstrip("/")
    folder = (data_dir or "").rstrip("/")
    state = sinks.files_state(spark, f"{folder}/{MOVIE_TABLES}") if folder and not growing else ""
    return f"{checkpoint_root(spark)}/tables/{hashlib.sha1(f'{folder} {state}'.encode()).hexdigest()[:12]}"


def publish_together(spark: SparkSession, root: str, folder: str) -> None:
    """Make ``folder``, which holds finished outputs, what readers of ``root`` see.

    One row is written and committed, so readers see all outputs of the folder or
    none of them.
    """
    sinks.publish(spark.createDataFrame([(folder,)], "folder string").coalesce(1), root, "current")


def current_root(spark: SparkSession, root: str) -> str:
    """The folder whose outputs were published together last; ``root`` if there is none.

    A reader of several outputs asks once and reads all of them from that folder.
    """
    row: DataFrame = sinks.read_latest(spark, root, "current", "folder string")
    found = row.first()
    return found["folder"] if found else root
