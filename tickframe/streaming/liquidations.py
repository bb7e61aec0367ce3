"""Bursts of liquidations kept current as the landing log streams in."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from tickframe.operators.liquidations import BURST_COLUMNS, QUIET_MINUTES, liquidation_orders, merge_bursts
from tickframe.sources.landing import feed_stream
from tickframe.streaming.batches import stream_id
from tickframe.streaming.hourly import hour_of, read_summaries, revise_hours

_SUMMARY = ("hour bigint, symbol string, start_time timestamp, end_time timestamp, orders bigint, "
            "low_price double, high_price double, sell_value double, buy_value double")


def stream_liquidation_bursts(spark: SparkSession, log_path: str, root: str, checkpoint: str,
                              quiet_minutes: int = QUIET_MINUTES, available_now: bool = True,
                              max_files_per_trigger: int | None = None) -> StreamingQuery:
    """Keep the bursts within each hour current under ``root``; :func:`read_bursts` joins them.

    A message landed several times has one text and so one time: its copies meet
    in one hour, where they count once.  No watermark is used, so an order counts
    however late it comes.
    """
    def within_hours(orders: DataFrame) -> DataFrame:
        return merge_bursts(orders.dropDuplicates(["hour", "digest"]), quiet_minutes, ("hour", "symbol"))

    def handle(messages: DataFrame, batch_id: int) -> None:
        orders = liquidation_orders(messages).withColumns(
            {"hour": hour_of("start_time"), "at": F.unix_micros("start_time")}).persist()
        try:
            revise_hours(spark, root, orders, batch_id, stream_id(spark, checkpoint), within_hours)
        finally:
            orders.unpersist()

    source = feed_stream(spark, log_path, max_files_per_trigger)
    writer = source.writeStream.foreachBatch(handle).option("checkpointLocation", checkpoint)
    return (writer.trigger(availableNow=True) if available_now else writer).start()


def read_bursts(spark: SparkSession, root: str, quiet_minutes: int = QUIET_MINUTES) -> DataFrame:
    """All bursts as of the last micro-batch, those that may still grow included.

    ``quiet_minutes`` is the one that the stream was started with, or more.
    """
    within_hours = read_summaries(spark, root, T.StructType.fromDDL(_SUMMARY)).drop("hour")
    return merge_bursts(within_hours, quiet_minutes).select(*BURST_COLUMNS)
