"""Streaming candles from the trade table read as a stream.

Trades are de-duplicated on (symbol, agg_trade_id) within the watermark, so
a trade stored twice counts once, and windows are emitted in append mode
only once the watermark passes their end, so every emitted candle is closed.
Trades later than the allowed lateness are left out of these.

:func:`stream_klines_all_intervals` leaves out none: a trade revises its
candles however late it comes, and open windows are listed too.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tickframe import schemas
from tickframe.operators import candles as C
from tickframe.session import join_path
from tickframe.sources.landing import stream_source
from tickframe.streaming.batches import stream_id
from tickframe.streaming.hourly import hour_of, newest_time, read_summaries, revise_hours
from tickframe.streaming.known import last_word, new_or_changed

# Weekly windows start on Monday, four days after the Thursday epoch.
WEEK_START = "4 days"


def closed_candles(trades: DataFrame, interval: str, lateness: str = "10 minutes") -> DataFrame:
    """Streaming closed candles of one fixed interval (not 1M, which has no fixed length)."""
    if interval == "1M" or interval not in C.INTERVALS:
        raise ValueError(f"streaming candles need a fixed interval, not {interval!r}")
    duration = f"{C._MINUTES[interval]} minutes"
    if interval == "1w":
        window = F.window("trade_time", duration, startTime=WEEK_START)
    else:
        window = F.window("trade_time", duration)
    deduped = (trades.withWatermark("trade_time", lateness)
               .dropDuplicatesWithinWatermark(["symbol", "agg_trade_id"]))
    taker = ~F.col("is_buyer_maker")
    quote = F.col("price") * F.col("quantity")
    key = F.struct("trade_time", "agg_trade_id", "seq")
    agg = deduped.groupBy("symbol", window.alias("w")).agg(
        F.min_by("price", key).alias("open"), F.max("price").alias("high"), F.min("price").alias("low"),
        F.max_by("price", key).alias("close"), F.sum("quantity").alias("volume"),
        F.sum(quote).alias("quote_volume"),
        F.sum(F.col("last_trade_id") - F.col("first_trade_id") + 1).alias("trade_count"),
        F.sum(F.when(taker, F.col("quantity")).otherwise(F.lit(0.0))).alias("taker_buy_volume"),
        F.sum(F.when(taker, quote).otherwise(F.lit(0.0))).alias("taker_buy_quote_volume"))
    return agg.select(
        F.lit(interval).alias("interval"), "symbol", F.col("w.start").alias("open_time"),
        (F.col("w.end") - F.expr("INTERVAL 1 MILLISECOND")).alias("close_time"),
        "open", "high", "low", "close", "volume", "quote_volume", "trade_count",
        "taker_buy_volume", "taker_buy_quote_volume")


def stream_klines(spark: SparkSession, trades_path: str, out_path: str, checkpoint: str,
                  interval: str = "1m", lateness: str = "10 minutes", available_now: bool = True,
                  processing_time: str | None = "10 seconds",
                  max_files_per_trigger: int | None = None) -> StreamingQuery:
    """Append closed candles of ``interval`` to Parquet at ``out_path``."""
    reader = spark.readStream.schema(schemas.AGG_TRADES)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    candles = closed_candles(reader.parquet(stream_source(spark, trades_path)), interval, lateness)
    writer = (candles.writeStream.format("parquet").outputMode("append")
              .option("checkpointLocation", checkpoint))
    if available_now:
        writer = writer.trigger(availableNow=True)
    elif processing_time:
        writer = writer.trigger(processingTime=processing_time)
    return writer.start(out_path)


def stream_klines_all_intervals(spark: SparkSession, trades_path: str, root: str, checkpoint: str,
                                available_now: bool = True, processing_time: str | None = "1 minute",
                                max_files_per_trigger: int | None = None) -> StreamingQuery:
    """Keep candles of every interval current under ``root``; :func:`read_candles` reads them.

    Each (symbol, agg_trade_id) counts once, by its row of smallest seq.  Whether
    a trade was seen before is looked up in a table of trades by blocks of ids, of
    which a micro-batch reads only those it touches; the stream itself keeps no
    state.  New and changed trades then revise the minute candles of their hours.
    """
    reader = spark.readStream.schema(schemas.AGG_TRADES)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    seen = join_path(root, "seen")

    def handle(trades: DataFrame, batch_id: int) -> None:
        own = stream_id(spark, checkpoint)
        changed = new_or_changed(spark, seen, trades, batch_id, own).persist()
        try:
            revise_hours(spark, root, changed, batch_id, own, _minute_candles)
        finally:
            changed.unpersist()

    writer = (reader.parquet(stream_source(spark, trades_path)).writeStream.foreachBatch(handle)
              .option("checkpointLocation", checkpoint))
    if available_now:
        writer = writer.trigger(availableNow=True)
    elif processing_time:
        writer = writer.trigger(processingTime=processing_time)
    return writer.start()


def _minute_candles(trades: DataFrame) -> DataFrame:
    """Partial minute candles of whole hours, from the last word on each trade."""
    return C.partial_candles(last_word(trades).where(hour_of("trade_time") == F.col("hour")), "1m", ("hour", "symbol"))


def read_candles(spark: SparkSession, root: str) -> DataFrame:
    """Candles of all intervals as of the last micro-batch.

    ``is_closed`` says whether any trade has come from after a candle's window.
    """
    nothing = spark.createDataFrame([], schemas.AGG_TRADES).withColumn("hour", F.lit(0).cast("long"))
    minutes = read_summaries(spark, root, C.partial_candles(nothing, "1m", ("hour", "symbol")).schema)
    end = F.unix_micros("close_time") + 1000
    newest = F.lit(newest_time(spark, root)).cast("long")
    return C.candles_of_minutes(minutes).withColumn("is_closed", end <= newest)
