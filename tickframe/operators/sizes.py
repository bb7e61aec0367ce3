"""Quantiles of trade sizes over any span of hours, from stored hourly sketches."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickframe.functions.times import utc_date

# Size of a sketch.  Ranks read from merged sketches are then off by some 0.2 %, well within 1 %.
SKETCH_SIZE = 2000
QUANTILES = {"p50": 0.5, "p90": 0.9, "p99": 0.99}
_STORED = "symbol string, hour timestamp, trades bigint, sizes binary, day date"


def hourly_sizes(trades: DataFrame) -> DataFrame:
    """One row for each symbol and UTC hour: number of trades and a sketch of their quantities."""
    return (trades.where("trade_time is not null")
            .groupBy("symbol", F.timestamp_seconds(F.floor(F.unix_micros("trade_time") / 3_600_000_000) * 3600).alias("hour"))
            .agg(F.count(F.lit(1)).alias("trades"), F.kll_sketch_agg_double("quantity", SKETCH_SIZE).alias("sizes")))


def store_hourly_sizes(trades: DataFrame, path: str) -> None:
    """Write the summaries of ``trades`` by day.  Days written before are replaced, so pass whole days."""
    (hourly_sizes(trades).withColumn("day", utc_date("hour")).repartitionByRange("day", "symbol", "hour")
     .sortWithinPartitions("day", "symbol", "hour")
     .write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("day").parquet(path))


def trade_size_quantiles(spark: SparkSession, path: str, from_hour: dt.datetime | None = None,
                         to_hour: dt.datetime | None = None) -> DataFrame:
    """Median, 90th and 99th percentile of every symbol's trade sizes from ``from_hour`` to before ``to_hour``.

    Both are whole hours; without them the span is open.  Only the summaries
    stored at ``path`` are read, and of them only the days of the span.  A symbol
    whose trades there have no quantity gets null quantiles.
    """
    stored = spark.read.schema(_STORED).parquet(path)
    if from_hour is not None:
        stored = stored.where((F.col("hour") >= F.lit(from_hour)) & (F.col("day") >= utc_date(F.lit(from_hour))))
    if to_hour is not None:
        stored = stored.where((F.col("hour") < F.lit(to_hour)) & (F.col("day") <= utc_date(F.lit(to_hour))))
    merged = stored.groupBy("symbol").agg(F.sum("trades").alias("trades"),
                                          F.kll_merge_agg_double("sizes", SKETCH_SIZE).alias("sizes"))
    known = F.kll_sketch_get_n_double("sizes") > 0
    return merged.select("symbol", "trades", *[
        F.when(known, F.kll_sketch_get_quantile_double("sizes", F.lit(q))).alias(name) for name, q in QUANTILES.items()])
