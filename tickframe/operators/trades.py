"""Queries over the stored trade table: selections, latest trades, trailing
statistics and de-duplication."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tickframe.functions.numbers import exact, exact_average
from tickframe.functions.times import http_date, instant
from tickframe.operators import feeds
from tickframe.operators.ordering import since_newest
from tickframe.schemas import TRADE_COLUMNS

# Newest-first order of trades, with a total tie-break.
def newest_first() -> list[Column]:
    return [F.desc("trade_time"), F.desc("agg_trade_id"), F.desc("seq")]


def filter_symbol(trades: DataFrame, symbol: str) -> DataFrame:
    """Rows of one symbol; the argument is upper-cased, the column is compared as stored."""
    return trades.where(F.col("symbol") == F.upper(F.lit(symbol)))


def _date_bounds(start, end) -> Column | None:
    """A trade_date predicate implied by a literal time range, for partition pruning."""
    if isinstance(start, dt.datetime) and isinstance(end, dt.datetime):
        lo = start.astimezone(dt.timezone.utc).date()
        hi = end.astimezone(dt.timezone.utc).date()
        return F.col("trade_date").between(F.lit(lo), F.lit(hi))
    return None


def _as_datetime(value):
    if isinstance(value, str):
        value = dt.datetime.fromisoformat(value.replace("Z", "+00:00"))
    if isinstance(value, dt.datetime) and value.tzinfo is None:
        value = value.replace(tzinfo=dt.timezone.utc)
    return value


def between_instants(trades: DataFrame, start, end, end_inclusive: bool = True) -> DataFrame:
    """Trades with start <= trade_time <= end (or < end), pruning trade_date too."""
    start, end = _as_datetime(start), _as_datetime(end)
    upper = F.col("trade_time") <= instant(end) if end_inclusive else F.col("trade_time") < instant(end)
    out = trades.where((F.col("trade_time") >= instant(start)) & upper)
    dates = _date_bounds(start, end)
    if dates is not None and "trade_date" in trades.columns:
        out = out.where(dates)
    return out


def filter_trailing(trades: DataFrame, as_of, minutes: int = 5) -> DataFrame:
    """Trades with as_of - minutes <= trade_time <= as_of (both ends included)."""
    as_of = _as_datetime(as_of)
    if isinstance(as_of, dt.datetime):
        return between_instants(trades, as_of - dt.timedelta(minutes=minutes), as_of)
    start = instant(as_of) - F.make_dt_interval(F.lit(0), F.lit(0), F.lit(minutes))
    return trades.where((F.col("trade_time") >= start) & (F.col("trade_time") <= instant(as_of)))


# Parts that the rows of one key are dealt into before the best of them meet.
SPLITS = 64


def rank_rows(df: DataFrame, order: list[Column], n: int, partition_by: list[str] | None = None) -> DataFrame:
    """Keep the first ``n`` rows by ``order`` (per partition key) and number them from 1.

    Without keys this is a top-k (each task keeps its best n, one task merges
    them).  With keys, each key's rows are first cut to n in every one of
    :data:`SPLITS` parts, so that a hot key is never sorted in one task,
    whatever n is.
    """
    if partition_by:
        part = Window.partitionBy(*partition_by, "_part").orderBy(*order)
        df = (df.withColumn("_part", F.pmod(F.spark_partition_id(), F.lit(SPLITS)))
              .withColumn("_place", F.row_number().over(part)).where(F.col("_place") <= n).drop("_part", "_place"))
        w = Window.partitionBy(*partition_by).orderBy(*order)
        return df.withColumn("rank", F.row_number().over(w)).where(F.col("rank") <= n)
    top = df.orderBy(*order).limit(n)
    return top.withColumn("rank", F.row_number().over(Window.orderBy(*order)))


def latest_trades(trades: DataFrame, symbol: str, n: int = 100) -> DataFrame:
    """Newest ``n`` trades of one symbol by trade time; rank from 1."""
    rows = filter_symbol(trades, symbol)
    if "trade_date" in trades.columns:  # whole dates first, for partition pruning
        rows = since_newest(rows, "trade_date", n)
    rows = since_newest(rows, "trade_time", n)
    top = rank_rows(rows, newest_first(), n)
    return top.select("rank", *TRADE_COLUMNS)


def latest_trades_per_symbol(trades: DataFrame, n: int = 100) -> DataFrame:
    """Newest ``n`` trades of every symbol; rank from 1 within the symbol."""
    return rank_rows(trades, newest_first(), n, ["symbol"]).select("rank", *TRADE_COLUMNS)


STAT_COLUMNS = ["symbol", "interval_minutes", "avg_price", "volume", "trade_count", "low_price", "high_price"]


def _stat_aggs() -> list[Column]:
    return [
        F.sum(exact("price")).alias("_sum_price"),
        F.count(F.lit(1)).alias("trade_count"),
        F.sum(exact("quantity")).alias("_sum_qty"),
        F.min("price").alias("low_price"),
        F.max("price").alias("high_price"),
    ]


def _finish_stats(df: DataFrame, interval_minutes: int, symbol: Column) -> DataFrame:
    return df.select(
        symbol.alias("symbol"),
        F.lit(interval_minutes).cast("int").alias("interval_minutes"),
        exact_average("_sum_price", "trade_count", 2).alias("avg_price"),
        F.round(F.col("_sum_qty"), 4).cast("double").alias("volume"),
        "trade_count", "low_price", "high_price",
    )


def trade_statistics(trades: DataFrame, symbol: str, as_of, interval_minutes: int = 5) -> DataFrame:
    """Trailing-window statistics of one symbol; always exactly one row.

    avg_price is the unweighted mean price (exact decimal, half up, 2 places),
    volume the summed quantity (4 places), trade_count the number of rows.
    An empty window gives trade_count 0 and NULL measures.
    """
    rows = filter_trailing(filter_symbol(trades, symbol), as_of, interval_minutes)
    return _finish_stats(rows.agg(*_stat_aggs()), interval_minutes, F.upper(F.lit(symbol)))


def trade_statistics_all_symbols(trades: DataFrame, as_of, interval_minutes: int = 5) -> DataFrame:
    """The trade_statistics measures for every symbol with trades in the window."""
    rows = filter_trailing(trades, as_of, interval_minutes)
    return _finish_stats(rows.groupBy("symbol").agg(*_stat_aggs()), interval_minutes, F.col("symbol"))


def dedupe_trades(trades: DataFrame) -> DataFrame:
    """Each (symbol, agg_trade_id) once, taken from its copy with the smallest seq.

    One aggregation on the key, so copies in the same task collapse before
    the shuffle and no group is larger than its copies.  The kept row is a
    struct holding text, so Spark runs this as a sort-based aggregate.
    """
    others = [c for c in trades.columns if c not in ("symbol", "agg_trade_id")]
    first = F.min_by(F.struct(*others), F.col("seq")).alias("_row")
    return (trades.groupBy("symbol", "agg_trade_id").agg(first)
            .select("symbol", "agg_trade_id", *[F.col(f"_row.{c}").alias(c) for c in others]))


def filter_trade_watchlist(trades: DataFrame, watchlist: DataFrame, exclude: bool = False,
                           feed: str = "futures") -> DataFrame:
    """Trades of the symbols subscribed on the futures feed (or, with ``exclude``, of all others)."""
    subs = watchlist.where(F.col("feed") == feed).select(F.col("symbol").alias("_sym")).distinct()
    how = "left_anti" if exclude else "left_semi"
    return trades.join(subs, trades["symbol"] == subs["_sym"], how)


FORMATTED_TRADE_COLUMNS = ["rank"] + TRADE_COLUMNS


def format_trades(feed: DataFrame, n: int = 100) -> DataFrame:
    """The latest-trades route over the landing log.

    Takes the newest ``n`` aggTrade messages by arrival (seq), numbers them,
    then drops those trade ingest would reject, so fewer than ``n`` rows may
    remain.  Times are HTTP-style UTC text.
    """
    tagged = feeds.messages_of_kind(feed, "aggTrade").select("seq", "stream", "received_at", "data")
    newest = rank_rows(tagged, [F.desc("seq")], n)
    ranked = feeds.decode_trades(newest, keep=("rank",)).where(F.col("reason").isNull())
    return ranked.select(
        F.col("rank").cast("int").alias("rank"), "event_type", http_date("event_time").alias("event_time"),
        "symbol", "agg_trade_id", "price", "quantity", "first_trade_id", "last_trade_id",
        http_date("trade_time").alias("trade_time"), "is_buyer_maker")
