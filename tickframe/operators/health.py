"""Feed health and book quality summaries."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickframe.functions import json as J
from tickframe.functions.times import to_epoch_ms
from tickframe.operators import feeds

# Relative accuracy knob of the lag percentiles (Spark's percentile_approx sketch).
LAG_ACCURACY = 10000


def ingest_lag(feed: DataFrame) -> DataFrame:
    """Delay from a message's own time to its landing, per stream and kind.

    Futures messages use their event time ``E``, stock books their
    ``data.tick_time``; messages without a readable time are left out.  The
    percentiles come from Spark's mergeable quantile sketch, so the job is
    one partial aggregation however large a kind is.
    """
    df = feeds.classify(feed)
    msg = F.col("msg")
    own_time = F.when(F.col("stream") == feeds.TRADES_STREAM, J.integer(msg, "$.E")) \
        .otherwise(J.integer(msg, "$.data.tick_time"))
    lag = (to_epoch_ms("received_at") - own_time).alias("lag_ms")
    timed = feeds.settle(df.select("stream", "kind", lag)).where(F.col("lag_ms").isNotNull())
    return timed.groupBy("stream", "kind").agg(
        F.count(F.lit(1)).alias("messages"),
        F.avg("lag_ms").alias("mean_lag_ms"),
        F.percentile_approx("lag_ms", 0.5, LAG_ACCURACY).alias("p50_lag_ms"),
        F.percentile_approx("lag_ms", 0.99, LAG_ACCURACY).alias("p99_lag_ms"),
        F.max("lag_ms").alias("max_lag_ms"),
    )


def book_spread_summary(books: DataFrame) -> DataFrame:
    """Per stock and Date: snapshots, level-1 spread range and mean, mid-price open and close.

    Spreads and mids use only snapshots with both a positive best bid and a
    positive best ask (a side priced 0 is empty, e.g. at a price limit).
    """
    two_sided = (F.col("BidPrice1") > 0) & (F.col("AskPrice1") > 0)
    spread = F.when(two_sided, F.col("AskPrice1") - F.col("BidPrice1"))
    mid = F.when(two_sided, (F.col("AskPrice1") + F.col("BidPrice1")) / 2)
    key = F.struct("LongTimestamp", "seq", "HostName")
    rows = books.select("Symbol", "Date", "LongTimestamp", "seq", "HostName",
                        spread.alias("spread"), mid.alias("mid"))
    quoted = F.when(F.col("mid").isNotNull(), key)
    return rows.groupBy("Symbol", "Date").agg(
        F.count(F.lit(1)).alias("snapshots"),
        F.count("spread").alias("two_sided"),
        F.min("spread").alias("min_spread"),
        F.avg("spread").alias("mean_spread"),
        F.max("spread").alias("max_spread"),
        F.min_by("mid", quoted).alias("open_mid"),
        F.max_by("mid", quoted).alias("close_mid"),
    )
