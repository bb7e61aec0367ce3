"""Joins with a small side whose size is checked before it is broadcast."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickframe.session import fresh_path

# Largest small side, in rows, that is sent whole to every task.
DEFAULT_BROADCAST_ROWS = 100_000


def sized_broadcast(small: DataFrame, max_rows: int = DEFAULT_BROADCAST_ROWS) -> DataFrame:
    """``small`` marked for broadcast when it holds at most ``max_rows`` rows.

    The side is written to the scratch folder and counted there first, so the
    count and the join read the same rows and no executor holds a cache of
    them.  Above the bound the side is returned unmarked, and Spark plans a
    shuffle join (split by adaptive skew handling when one key is hot).
    """
    path = fresh_path(small.sparkSession, "small-side")
    small.write.parquet(path)
    written = small.sparkSession.read.schema(small.schema).parquet(path)
    return F.broadcast(written) if written.count() <= max_rows else written
