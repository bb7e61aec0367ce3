"""The exchange's own candles beside candles of the stored trades.

A candle message names its window, which needn't start on a minute and may be
of any length.  Joining windows with trades by range would compare each window
with every trade of its symbol.  Instead a window is cut into whole days, whole
hours, whole minutes and at most two remainders shorter than a minute, as a sum
of money is paid in the largest notes.  The parts meet trades, summed up once
for each day, hour and minute, by equal keys.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tickframe.operators.feeds import decode_klines
from tickframe.operators.trades import dedupe_trades
from tickframe.sources.tables import stored

_MINUTE = 60_000_000
# Lengths of the summed blocks in microseconds, shortest first.
BLOCKS = [_MINUTE, 60 * _MINUTE, 1440 * _MINUTE]
FIGURES = ["open", "high", "low", "close", "volume", "trade_count"]
# Largest difference of volumes that counts as equal, as a share of the message's.
VOLUME_TOLERANCE = 1e-6


def _floor(at: Column, length: int) -> Column:
    return at - F.pmod(at, F.lit(length))


def _ceil(at: Column, length: int) -> Column:
    return at + F.pmod(-at, F.lit(length))


def window_parts(start: Column, end: Column) -> Column:
    """[start, end) in microseconds as an array of (length, block, from, to) without overlaps.

    ``length`` and ``block``, a start, name a summed block.  A remainder has
    length 0, ``block`` is its minute, and [from, to) is what it covers of that.
    """
    parts = []
    begin = F.least(_ceil(start, _MINUTE), end)
    finish = F.greatest(_floor(end, _MINUTE), begin)
    for a, b in ((start, begin), (finish, end)):
        parts.append(F.when(a < b, F.array(_part(0, _floor(a, _MINUTE), a, b))))
    for length, longer in zip(BLOCKS, [*BLOCKS[1:], None]):
        inner_begin = finish if longer is None else F.least(_ceil(begin, longer), finish)
        inner_finish = finish if longer is None else F.greatest(_floor(finish, longer), inner_begin)
        for a, b in ((begin, inner_begin), (inner_finish, finish)):
            parts.append(F.when(a < b, _blocks(a, b, length)))
        begin, finish = inner_begin, inner_finish
    none = F.array().cast("array<struct<length:bigint,block:bigint,from:bigint,to:bigint>>")
    return F.concat(*[F.coalesce(p, none) for p in parts])


def _blocks(start: Column, end: Column, length: int) -> Column:
    return F.transform(F.sequence(start, end - length, F.lit(length)), lambda at: _part(length, at, at, at + length))


def _part(length: int, block: Column, start: Column, end: Column) -> Column:
    return F.struct(F.lit(length).cast("long").alias("length"), block.alias("block"),
                    start.alias("from"), end.alias("to"))


_MERGED = [F.min, F.max, F.max, F.min, F.sum, F.sum]
_SUMMED = ["first", "last", "high", "low", "volume", "trade_count"]


def _merge(grouped) -> DataFrame:
    """Summaries of separate sets of trades as one."""
    return grouped.agg(*[merge(name).alias(name) for merge, name in zip(_MERGED, _SUMMED)])


def _one_trade() -> list[Column]:
    """A trade as the summary of itself."""
    key = F.struct("trade_time", "agg_trade_id", "seq", "price")
    return [key.alias("first"), key.alias("last"), F.col("price").alias("high"), F.col("price").alias("low"),
            F.col("quantity").alias("volume"), (F.col("last_trade_id") - F.col("first_trade_id") + 1).alias("trade_count")]


def stated_candles(feed: DataFrame) -> DataFrame:
    """The closed candles that the exchange stated, the last word on each (symbol, interval, open_time)."""
    closed = decode_klines(feed).where("is_closed").dropna(
        subset=["kline_symbol", "interval", "open_time", "close_time"])
    last = F.max_by(F.struct("close_time", *FIGURES), "seq").alias("last")
    return (closed.groupBy(F.col("kline_symbol").alias("symbol"), "interval", "open_time").agg(last)
            .select("symbol", "interval", "open_time", "last.*"))


def reconcile_klines(feed: DataFrame, trades: DataFrame) -> DataFrame:
    """Every closed candle of the exchange beside the same figures from stored trades.

    Trades count once each, as in ``dedupe_trades``, from ``open_time`` up to the
    end of ``close_time``'s millisecond.  ``status`` is 'match', 'differs' (a
    figure that the message lacks differs too) or 'no_trades'.
    """
    key = ["symbol", "interval", "open_time"]
    stated = stored(stated_candles(feed), "stated-candles")
    counted = dedupe_trades(trades).where("trade_time is not null").withColumn("at", F.unix_micros("trade_time"))
    # Windows are cut to the time that trades cover: a message may name a window of any length.
    span = trades.agg(F.unix_micros(F.min("trade_time")).alias("a"), F.unix_micros(F.max("trade_time")).alias("b")).first()
    start = F.greatest(F.unix_micros("open_time"), F.lit(span["a"]).cast("long"))
    end = F.least(F.unix_micros("close_time") + 1000, F.lit(span["b"]).cast("long") + 1)
    parts = (stated.select(*key, start.alias("start"), end.alias("end")).where("start < end")
             .select(*key, F.inline(window_parts(F.col("start"), F.col("end")))))

    minute = _floor(F.col("at"), _MINUTE).alias("block")
    minutes = _merge(counted.select("symbol", minute, *_one_trade()).groupBy("symbol", "block"))
    lengths = F.array(*[F.struct(F.lit(n).cast("long").alias("length"), _floor(F.col("_minute"), n).alias("block"))
                        for n in BLOCKS])
    blocks = _merge(minutes.withColumnRenamed("block", "_minute").select("symbol", F.inline(lengths), *_SUMMED)
                    .groupBy("symbol", "length", "block"))
    whole = parts.where("length > 0").join(blocks, ["symbol", "length", "block"]).select(*key, *_SUMMED)
    edges = (parts.where("length = 0").join(counted.withColumn("block", minute), ["symbol", "block"])
             .where("at >= `from` and at < `to`").select(*key, *_one_trade()))
    own = _merge(whole.unionByName(edges).groupBy(*key)).select(
        *key, F.col("first.price").alias("own_open"), F.col("high").alias("own_high"), F.col("low").alias("own_low"),
        F.col("last.price").alias("own_close"), F.col("volume").alias("own_volume"),
        F.col("trade_count").alias("own_trade_count"))

    same = F.abs(F.col("volume") - F.col("own_volume")) <= VOLUME_TOLERANCE * F.abs(F.col("volume"))
    for name in FIGURES:
        if name != "volume":
            same = same & (F.col(name) == F.col(f"own_{name}"))
    status = (F.when(F.col("own_open").isNull(), "no_trades")
              .when(F.coalesce(same, F.lit(False)), "match").otherwise("differs"))
    return (stated.join(own, key, "left").withColumn("status", status)
            .withColumn("own_volume", F.coalesce("own_volume", F.lit(0.0)))
            .withColumn("own_trade_count", F.coalesce("own_trade_count", F.lit(0)))
            .select(*key, "close_time", *FIGURES, *[f"own_{name}" for name in FIGURES], "status"))
