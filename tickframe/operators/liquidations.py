"""Bursts of forced liquidations: orders of a symbol that follow each other without a quiet time."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tickframe.functions import json as J
from tickframe.operators.feeds import messages_of_kind

BURST_COLUMNS = ["symbol", "start_time", "end_time", "orders", "low_price", "high_price", "sell_value", "buy_value"]
QUIET_MINUTES = 30


def liquidation_orders(feed: DataFrame) -> DataFrame:
    """Each liquidation as a burst of its own, with ``digest``, the same for messages with equal text.

    Orders without a symbol, time, price or quantity are left out.
    """
    msg = F.col("msg")
    orders = messages_of_kind(feed, "liquidationOrder").select(
        J.text(msg, "$.o.s").alias("symbol"), J.epoch_ms(msg, "$.o.T").alias("start_time"),
        J.number(msg, "$.o.p").alias("price"), J.number(msg, "$.o.q").alias("quantity"),
        J.text(msg, "$.o.S").alias("side"), F.sha2("data", 256).alias("digest")).dropna(
        subset=["symbol", "start_time", "price", "quantity"])

    def value_of(side: str) -> Column:
        return F.when(F.col("side") == side, F.col("price") * F.col("quantity")).otherwise(0.0)

    return orders.select(
        "digest", "symbol", "start_time", F.col("start_time").alias("end_time"), F.lit(1).cast("long").alias("orders"),
        F.col("price").alias("low_price"), F.col("price").alias("high_price"),
        value_of("SELL").alias("sell_value"), value_of("BUY").alias("buy_value"))


def merge_bursts(bursts: DataFrame, quiet_minutes: int = QUIET_MINUTES, keys: tuple[str, ...] = ("symbol",)) -> DataFrame:
    """Join bursts of one series that are less than ``quiet_minutes`` apart.

    Each is a session that lasts until its end and the quiet time after it.
    Spark joins sessions that touch, so they end a microsecond early: an order
    that comes after exactly the quiet time opens a new burst.
    """
    micros = F.unix_micros("end_time") - F.unix_micros("start_time") + quiet_minutes * 60_000_000 - 1
    lasts = F.make_interval(secs=(micros / F.lit(1_000_000).cast("decimal(10,0)")).cast("decimal(18,6)"))
    return (bursts.groupBy(*keys, F.session_window("start_time", lasts))
            .agg(F.min("start_time").alias("start_time"), F.max("end_time").alias("end_time"),
                 F.sum("orders").alias("orders"), F.min("low_price").alias("low_price"),
                 F.max("high_price").alias("high_price"), F.sum("sell_value").alias("sell_value"),
                 F.sum("buy_value").alias("buy_value"))
            .drop("session_window"))
