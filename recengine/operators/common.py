"""Small join helpers used across operators."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Largest side, in rows, that joins are allowed to broadcast after a check.
BROADCAST_MAX_ROWS = 2_000_000


def attach_row(df: DataFrame, row: DataFrame) -> DataFrame:
    """Append the columns of a one-row DataFrame to every row of ``df``.

    Written as an equi-join on a constant key with the one-row side broadcast,
    so it never becomes a cartesian product.
    """
    key = "_attach_key"
    return (df.withColumn(key, F.lit(1))
            .join(F.broadcast(row.withColumn(key, F.lit(1))), key)
            .drop(key))


def bounded_broadcast(df: DataFrame, max_rows: int = BROADCAST_MAX_ROWS) -> DataFrame:
    """Mark ``df`` for broadcast only when it holds at most ``max_rows`` rows.

    The check reads at most ``max_rows + 1`` rows. Beyond the bound the frame is
    returned unmarked and Spark plans a shuffle join (AQE may still convert it
    at run time from measured sizes).
    """
    n = df.limit(max_rows + 1).count()
    return F.broadcast(df) if n <= max_rows else df
