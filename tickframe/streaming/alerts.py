"""Alerts on sharp price moves, kept right as trades stream in, however late they come."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from tickframe import schemas
from tickframe.session import join_path
from tickframe.sources.landing import stream_source
from tickframe.streaming.batches import stream_id
from tickframe.streaming.hourly import hour_of, read_summaries, revise_hours
from tickframe.streaming.known import last_word, new_or_changed

ALERT_COLUMNS = ["symbol", "agg_trade_id", "trade_time", "price", "low_price", "high_price", "rise_percent", "fall_percent"]
_ALERT = ("hour bigint, symbol string, agg_trade_id bigint, trade_time timestamp, price double, low_price double, "
          "high_price double, rise_percent double, fall_percent double")


def _last_hour(minutes: int) -> Column:
    """The last hour in which a trade is still looked back upon."""
    return hour_of(F.timestamp_micros(F.unix_micros("trade_time") + minutes * 60_000_000))


def price_alerts(trades: DataFrame, minutes: int, percent: float, keys: tuple[str, ...] = ("symbol",)) -> DataFrame:
    """Trades whose price is ``percent`` above the lowest or below the highest of the ``minutes`` up to them."""
    recent = Window.partitionBy(*keys).orderBy(F.unix_micros("trade_time")).rangeBetween(-minutes * 60_000_000, 0)
    low, high, price = F.col("low_price"), F.col("high_price"), F.col("price")
    return (trades.select(*keys, "agg_trade_id", "trade_time", "price", F.min("price").over(recent).alias("low_price"),
                          F.max("price").over(recent).alias("high_price"))
            .withColumn("rise_percent", F.when(low != 0, 100 * (price - low) / low))
            .withColumn("fall_percent", F.when(high != 0, 100 * (high - price) / high))
            .where((F.col("rise_percent") >= percent) | (F.col("fall_percent") >= percent)))


def stream_price_alerts(spark: SparkSession, trades_path: str, root: str, checkpoint: str, minutes: int = 5,
                        percent: float = 0.5, available_now: bool = True,
                        max_files_per_trigger: int | None = None) -> StreamingQuery:
    """Keep the alerts of every hour current under ``root``; :func:`read_alerts` reads them.

    Each (symbol, agg_trade_id) counts once, by its row of smallest seq.  A trade
    is stored with its own hour and, where the time looked back upon reaches over
    the border, with those after it.  So an hour's alerts follow from its own rows.
    """
    def within_hours(rows: DataFrame) -> DataFrame:
        near = last_word(rows).where(F.col("hour").between(hour_of("trade_time"), _last_hour(minutes)))
        return price_alerts(near, minutes, percent, ("hour", "symbol")).where(F.col("hour") == hour_of("trade_time"))

    def handle(trades: DataFrame, batch_id: int) -> None:
        own = stream_id(spark, checkpoint)
        changed = new_or_changed(spark, join_path(root, "seen"), trades, batch_id, own)
        # How far into later hours a trade reached that has left an hour isn't known, so all are revised.
        last = F.when(F.col("hour") == hour_of("trade_time"), _last_hour(minutes)).otherwise(F.col("hour") + -(-minutes // 60))
        rows = changed.withColumn("hour", F.explode(F.sequence("hour", last))).distinct().persist()
        try:
            revise_hours(spark, root, rows, batch_id, own, within_hours)
        finally:
            rows.unpersist()

    reader = spark.readStream.schema(schemas.AGG_TRADES)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    writer = (reader.parquet(stream_source(spark, trades_path)).writeStream.foreachBatch(handle)
              .option("checkpointLocation", checkpoint))
    return (writer.trigger(availableNow=True) if available_now else writer).start()


def read_alerts(spark: SparkSession, root: str) -> DataFrame:
    """All alerts as of the last micro-batch."""
    return read_summaries(spark, root, T.StructType.fromDDL(_ALERT)).select(*ALERT_COLUMNS)
