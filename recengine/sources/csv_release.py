"""Lossless reading of CSV releases, with unreadable lines set aside.

A release is comma-separated UTF-8 text under a header. Texts that hold commas,
quotes or line breaks stand in double quotes, inner quotes doubled. An empty field
is null and ``""`` is an empty text.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

LINE = "unreadable_line"
_EMPTY = "\uE000\uE001\uE000"  # what "" becomes while a file is parsed; characters without a meaning


def read_release(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """Rows of the CSV files at ``path`` with the columns of ``schema``, and ``unreadable_line``.

    That column is null in good rows. A line with too few or too many fields, or with
    text in a number column, has it whole there, beside the values that could be read.
    As texts may hold line breaks, a file is read by one task: large releases should
    come in several files.
    """
    rows = (spark.read.schema(StructType([*schema.fields, StructField(LINE, StringType())]))
            .options(header=True, quote='"', escape='"', lineSep="\n", multiLine=True, encoding="UTF-8",
                     nullValue="", emptyValue=_EMPTY, columnPruning=False,
                     ignoreLeadingWhiteSpace=False, ignoreTrailingWhiteSpace=False,
                     mode="PERMISSIVE", columnNameOfCorruptRecord=LINE, maxCharsPerColumn=-1)
            .csv(path))
    texts = {f.name for f in schema.fields if isinstance(f.dataType, StringType)}
    return rows.select(*[
        F.when(F.col(f.name) == _EMPTY, F.lit("")).otherwise(F.col(f.name)).alias(f.name) if f.name in texts else F.col(f.name)
        for f in schema.fields], F.regexp_replace(LINE, "\n$", "").alias(LINE))
