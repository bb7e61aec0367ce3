"""Stored trades beside the mark price that was in force when they happened."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tickframe.operators.feeds import decode_mark_price

_HOUR_MICROS = 3_600_000_000


def trades_with_mark_price(trades: DataFrame, feed: DataFrame) -> DataFrame:
    """Every trade with the last mark price of its symbol at or before its time.

    Ties go to the greatest ``seq``.  A trade before the symbol's first mark
    price, or without a symbol or time, stays with null mark columns;
    ``premium`` is null too where the mark price is 0.

    Trades and mark prices meet by (symbol, hour), so a busy symbol spreads
    over many tasks.  What an hour takes over from earlier ones comes from one
    row for each symbol and hour.
    """
    kept = ["symbol", "agg_trade_id", "trade_time", "price", "quantity", "seq"]
    mark = F.struct("event_time", "seq", "mark_price", "funding_rate")
    marks = (decode_mark_price(feed).where("symbol is not null and event_time is not null and mark_price is not null")
             .select("symbol", F.col("event_time").alias("at"), mark.alias("mark")))
    rows = (trades.select("symbol", F.col("trade_time").alias("at"), F.struct(*kept).alias("trade"))
            .unionByName(marks, allowMissingColumns=True)
            .withColumn("hour", F.floor(F.unix_micros("at") / F.lit(_HOUR_MICROS))))
    hours = rows.groupBy("symbol", "hour").agg(F.max("mark").alias("last"))
    earlier = Window.partitionBy("symbol").orderBy("hour").rowsBetween(Window.unboundedPreceding, -1)
    taken_over = hours.select("symbol", "hour", F.max("last").over(earlier).alias("before"))
    so_far = Window.partitionBy("symbol", "hour").orderBy("at")
    found = (rows.withColumn("within", F.max("mark").over(so_far)).where("trade is not null")
             .join(taken_over, ["symbol", "hour"], "left")
             .select("trade.*", F.coalesce("within", "before").alias("m")))
    premium = F.when(F.col("m.mark_price") != 0, (F.col("price") - F.col("m.mark_price")) / F.col("m.mark_price"))
    return found.select(*kept, F.col("m.event_time").alias("mark_time"), "m.mark_price", "m.funding_rate",
                        premium.alias("premium"))
