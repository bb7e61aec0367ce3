"""Global order without funnelling rows through one task.

``row_number()`` over an unpartitioned window moves every row to a single
task.  Here rows are dealt to ranges of a key instead.  The range bounds are
chosen once, from a bounded sample, and become literals of the plan: every
branch of a query and every retried task puts a row into the same range.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

# Distinct keys sampled for each range.
SAMPLE_PER_RANGE = 40
_HASH_STEPS = 1 << 30
# Bounds compared at once when a key is looked up among them.
_STEP = 64


def range_bounds(df: DataFrame, key: str, ranges: int) -> list:
    """At most ``ranges - 1`` ascending values of ``key`` that split its rows about evenly.

    They come from some ``SAMPLE_PER_RANGE * ranges`` distinct keys, picked by
    their hash.
    """
    keys = df.select(F.col(key).alias("k")).where("k is not null")
    rows = keys.count()
    share = min(_HASH_STEPS, _HASH_STEPS * SAMPLE_PER_RANGE * ranges // max(rows, 1) + 1)
    picked = keys.where(F.pmod(F.xxhash64("k"), F.lit(_HASH_STEPS)) < share).distinct()
    sample = sorted(row["k"] for row in picked.collect())
    return sorted({sample[len(sample) * i // ranges] for i in range(1, ranges)}) if sample else []


def bucket_of(key: Column, bounds: list, kind: str) -> Column:
    """How many of the ascending ``bounds`` are at most ``key``; 0 for a null key."""
    if not bounds:
        return F.lit(0)
    values = F.array(*map(F.lit, bounds)).cast(f"array<{kind}>")
    steps = F.array(*map(F.lit, bounds[::_STEP])).cast(f"array<{kind}>")
    before = F.greatest(F.size(F.filter(steps, lambda b: b <= key)) - 1, F.lit(0)) * _STEP
    near = F.slice(values, before + 1, F.lit(_STEP))
    return before + F.size(F.filter(near, lambda b: b <= key))


def range_buckets(df: DataFrame, key: str, name: str = "bucket", ranges: int | None = None) -> DataFrame:
    """Add ``name``, the range of ``key`` that a row lies in, ascending from 0."""
    count = ranges or int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    kind = df.schema[key].dataType.simpleString()
    bucket = bucket_of(F.col(key), range_bounds(df, key, count), kind)
    # As a generator's output the range is a plain value: Catalyst otherwise infers join
    # filters from its expression that name ``key`` on the side without it.
    return df.select("*", F.explode(F.array(bucket)).alias(name))


def number_rows(df: DataFrame, key: str, name: str = "position",
                num_partitions: int | None = None, within: str | Sequence[str] = (),
                ties: Sequence[str] = ()) -> DataFrame:
    """Add ``name`` = 1, 2, ... by ascending ``key`` over the whole DataFrame.

    Each range is numbered by itself and continues after the rows of all
    earlier ranges.  Rows with equal keys are ordered by the ``ties`` columns, else
    at random; distinct keys always get the same numbers.  With ``within`` every
    value of that column or columns, which mustn't be null, has numbers of its own.
    """
    group = _names(within)
    dealt = range_buckets(df, key, "_range", num_partitions)
    counts = dealt.groupBy(*group, "_range").agg(F.count(F.lit(1)).alias("_n"))
    earlier = Window.partitionBy(*group).orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.select(*group, "_range", F.coalesce(F.sum("_n").over(earlier), F.lit(0)).alias("_before"))
    # Without groups there is one offset for each range.
    offsets = offsets if group else F.broadcast(offsets)
    local = F.row_number().over(Window.partitionBy(*group, "_range").orderBy(key, *ties))
    return (dealt.withColumn("_local", local).join(offsets, [*group, "_range"])
            .withColumn(name, F.col("_before") + F.col("_local"))
            .drop("_range", "_local", "_before"))


def key_before(df: DataFrame, key: str, name: str, within: str | Sequence[str] = ()) -> DataFrame:
    """Add ``name``, the next smaller ``key`` over the whole DataFrame; null for the smallest.

    Keys must be distinct, for each value of the ``within`` columns, which have
    an order of their own and mustn't be null.  The first row of a range takes the
    greatest key of all earlier ranges, so a break at a border isn't missed.
    """
    group = _names(within)
    dealt = range_buckets(df, key, "_range")
    ends = dealt.groupBy(*group, "_range").agg(F.max(key).alias("_end"))
    earlier = Window.partitionBy(*group).orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)
    carried = ends.select(*group, "_range", F.max("_end").over(earlier).alias("_carried"))
    near = F.lag(key).over(Window.partitionBy(*group, "_range").orderBy(key))
    return (dealt.withColumn("_near", near).join(carried, [*group, "_range"])
            .withColumn(name, F.coalesce("_near", "_carried")).drop("_range", "_near", "_carried"))


def _names(columns: str | Sequence[str]) -> list[str]:
    return [columns] if isinstance(columns, str) else list(columns)


def since_newest(df: DataFrame, column: str, n: int) -> DataFrame:
    """The rows of ``df`` whose ``column`` is at least its ``n``-th greatest value.

    These hold the first ``n`` rows of any order that starts with ``column``
    descending.  The value is found by reading that column alone; as a literal
    filter it then reaches the scan, so wide rows are read only from files and
    row groups that are recent enough.  With fewer than ``n`` values that
    aren't null, all rows stay.
    """
    kind = df.schema[column].dataType.typeName()
    # Timestamps travel as microseconds, so no local time zone can shift them.
    value = F.unix_micros(column) if kind == "timestamp" else F.col(column)
    top = df.select(value.alias("v")).where("v is not null").orderBy(F.desc("v")).limit(n)
    row = top.agg(F.count("*").alias("n"), F.min("v").alias("least")).first()
    if row["n"] < n or not n:
        return df
    least = F.timestamp_micros(F.lit(row["least"])) if kind == "timestamp" else F.lit(row["least"])
    return df.where(F.col(column) >= least)
