"""Summaries of a stream's rows by hour, revised however late a row comes.

Rows are stored by the UTC hour they belong to.  A micro-batch adds its rows and
then summarises anew only the hours they fall in, from the rows of those hours
alone.  So its work follows from what has arrived, not from the history, and
nothing is kept in the stream's own state.  Each summary carries the number of its
micro-batch; for every hour the newest one counts.

A root folder belongs to one stream.  All writes replace those of an earlier
attempt at the same micro-batch.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tickframe.session import join_path
from tickframe.sources.files import exists
from tickframe.streaming.batches import write_batch

_HOUR_MICROS = 3_600_000_000
ROWS, SUMMARIES, HOURS = "rows", "summaries", "hours"
_HOURS_SCHEMA = "hour bigint, version bigint, newest bigint"


def hour_of(at: Column | str) -> Column:
    """Whole UTC hours since 1970."""
    return F.floor(F.unix_micros(at) / F.lit(_HOUR_MICROS)).cast("long")


def with_longs(schema: T.StructType, *names: str) -> T.StructType:
    """``schema`` with columns of whole numbers behind its own."""
    return T.StructType(schema.fields + [T.StructField(name, T.LongType()) for name in names])


def read_parts(spark: SparkSession, root: str, column: str, values: Sequence[int], schema: T.StructType) -> DataFrame:
    """Rows of the named partitions of a table; other partitions aren't even listed."""
    paths = [join_path(root, f"{column}={value}") for value in values]
    return spark.read.schema(schema).option("basePath", root).parquet(*paths)


def revise_hours(spark: SparkSession, root: str, rows: DataFrame, batch_id: int, stream: str,
                 summarise: Callable[[DataFrame], DataFrame]) -> None:
    """Add the rows of a micro-batch and summarise the hours that they fall in.

    ``rows`` has ``hour`` and ``at``, the time in microseconds that says how far
    the stream has come.  ``summarise`` gets all rows of the touched hours, with
    the ``version`` (micro-batch) that each came in, and keeps the column ``hour``.
    """
    version = F.lit(batch_id).cast("long").alias("version")
    touched = rows.groupBy("hour").agg(F.max("at").alias("newest")).collect()  # a row for each hour
    if not touched:
        return
    write_batch(rows.select("*", version).repartitionByRange("hour", "at"), join_path(root, ROWS), ["hour"], batch_id, stream)
    schema = with_longs(rows.drop("hour").schema, "version", "hour")
    stored = read_parts(spark, join_path(root, ROWS), "hour", [row["hour"] for row in touched], schema)
    summaries = summarise(stored.where(F.col("version") <= batch_id))
    write_batch(summaries.select("*", version).repartitionByRange("hour"), join_path(root, SUMMARIES), ["hour"], batch_id, stream)
    named = spark.createDataFrame([(row["hour"], batch_id, row["newest"]) for row in touched], _HOURS_SCHEMA)
    write_batch(named.coalesce(1), join_path(root, HOURS), [], batch_id, stream)


def read_summaries(spark: SparkSession, root: str, schema: T.StructType) -> DataFrame:
    """The newest summaries of every hour; ``schema`` is what ``summarise`` returns.  Empty before the first rows."""
    if not exists(spark, join_path(root, HOURS)):
        return spark.createDataFrame([], schema)
    current = _hours(spark, root).groupBy("hour").agg(F.max("version").alias("version"))
    stored = with_longs(schema, "version")
    return (spark.read.schema(stored).parquet(join_path(root, SUMMARIES)).join(current, ["hour", "version"])
            .select(*schema.fieldNames()))


def newest_time(spark: SparkSession, root: str) -> int | None:
    """The latest time of any row so far, in microseconds."""
    if not exists(spark, join_path(root, HOURS)):
        return None
    return _hours(spark, root).agg(F.max("newest")).first()[0]


def _hours(spark: SparkSession, root: str) -> DataFrame:
    return spark.read.schema(_HOURS_SCHEMA).parquet(join_path(root, HOURS))
