"""Which trades of a micro-batch are new, looked up in a table of those seen before."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tickframe import schemas
from tickframe.streaming.batches import write_batch
from tickframe.streaming.hourly import hour_of, read_parts, with_longs

# What is kept of a trade besides its key.
_FIGURES = ["trade_time", "price", "quantity", "first_trade_id", "last_trade_id", "is_buyer_maker", "seq"]
_TRADE = T.StructType([schemas.AGG_TRADES[c] for c in ["symbol", "agg_trade_id", *_FIGURES]])
# Trade ids are looked up in blocks of this many.  They rise with time, so a micro-batch touches few blocks.
ID_BLOCK = 1 << 22


def new_or_changed(spark: SparkSession, seen: str, trades: DataFrame, batch_id: int, own: str) -> DataFrame:
    """Trades of a micro-batch that are new, or have a smaller seq than any copy before.

    A trade that moves to another hour is listed for the hour it leaves, too.
    """
    key = ["symbol", "agg_trade_id"]
    block = F.floor(F.col("agg_trade_id") / F.lit(ID_BLOCK)).cast("long").alias("block")
    blocks = [row["block"] for row in trades.select(block).distinct().collect()]
    if not blocks:
        return spark.createDataFrame([], _TRADE).select(
            "*", hour_of("trade_time").alias("hour"), F.unix_micros("trade_time").alias("at"))
    first = trades.groupBy(*key).agg(F.min_by(F.struct(*_FIGURES), "seq").alias("trade")).select(*key, "trade.*")
    write_batch(first.select("*", F.lit(batch_id).cast("long").alias("version"), block)
                .repartitionByRange("block", "agg_trade_id"), seen, ["block"], batch_id, own)
    known = read_parts(spark, seen, "block", blocks, with_longs(_TRADE, "version", "block"))
    before = (known.where(F.col("version") < batch_id).groupBy(*key)
              .agg(F.min("seq").alias("_seq"), F.min_by(hour_of("trade_time"), "seq").alias("_hour")))
    mine = known.where(F.col("version") == batch_id).drop("version", "block")
    hours = F.array_compact(F.array_distinct(F.array(hour_of("trade_time"), "_hour")))
    return (mine.join(before, key, "left").where("_seq is null or seq < _seq")
            .select(*mine.columns, F.explode(hours).alias("hour"), F.unix_micros("trade_time").alias("at")))


def last_word(trades: DataFrame) -> DataFrame:
    """Of each hour's rows for a trade the one that came in last (by ``version``)."""
    return (trades.groupBy("hour", "symbol", "agg_trade_id").agg(F.max_by(F.struct(*_FIGURES), "version").alias("trade"))
            .select("hour", "symbol", "agg_trade_id", "trade.*"))
