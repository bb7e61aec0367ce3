"""Streaming jobs run to completion over the stored tables.

Each job starts its checkpointed stream with an available-now trigger over a
stored table (read as a stream with its declared schema), waits until all
input is consumed, and returns what the stream wrote.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tickframe import schemas
from tickframe.operators.feedlog import FEED_COLUMNS
from tickframe.plans import params as P
from tickframe.session import fresh_path, join_path
from tickframe.sources.tables import table_path
from tickframe.sources.writers import read_books, read_trades
from tickframe.streaming import alerts, candles, increments, ingest, liquidations, views

VIEW_TRADE_COLUMNS = ["rank"] + schemas.TRADE_COLUMNS
VIEW_BOOK_COLUMNS = ["rank"] + schemas.BOOK_COLUMNS


def _run(query) -> None:
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()


def ingest_trade_stream(spark: SparkSession, base_dir: str) -> DataFrame:
    root = fresh_path(spark, "ingest-trades")
    _run(ingest.ingest_trade_stream(
        spark, table_path(base_dir, "feed_log"), join_path(root, "agg_trades"),
        join_path(root, "quarantine"), join_path(root, "_checkpoint")))
    return read_trades(spark, join_path(root, "agg_trades"))


def ingest_book_stream(spark: SparkSession, base_dir: str) -> DataFrame:
    root = fresh_path(spark, "ingest-books")
    _run(ingest.ingest_book_stream(
        spark, table_path(base_dir, "feed_log"), join_path(root, "book_snapshots"),
        join_path(root, "quarantine"), join_path(root, "_checkpoint"), host=P.STORING_HOST, tz=P.BOOK_TZ))
    return read_books(spark, join_path(root, "book_snapshots"))


def stream_latest_trades(spark: SparkSession, base_dir: str) -> DataFrame:
    root = fresh_path(spark, "view-latest-trades")
    view = join_path(root, "view")
    _run(views.stream_latest_trades(spark, table_path(base_dir, "agg_trades"), view,
                                    join_path(root, "_checkpoint"), P.LATEST_TRADES))
    return views.read_view(spark, view).select(*VIEW_TRADE_COLUMNS)


def stream_latest_books(spark: SparkSession, base_dir: str) -> DataFrame:
    root = fresh_path(spark, "view-latest-books")
    view = join_path(root, "view")
    _run(views.stream_latest_books(spark, table_path(base_dir, "book_snapshots"), view,
                                   join_path(root, "_checkpoint"), P.OVERVIEW_BOOKS))
    return views.read_view(spark, view).select(*VIEW_BOOK_COLUMNS)


def stream_ticker_board(spark: SparkSession, base_dir: str) -> DataFrame:
    root = fresh_path(spark, "view-ticker-board")
    view = join_path(root, "view")
    _run(views.stream_ticker_board(spark, table_path(base_dir, "ticker_snapshots"), view,
                                   join_path(root, "_checkpoint")))
    return views.read_view(spark, view, schemas.TICKER_SNAPSHOTS)


def stream_klines(spark: SparkSession, base_dir: str) -> DataFrame:
    root = fresh_path(spark, "stream-klines")
    out = join_path(root, "candles")
    _run(candles.stream_klines(spark, table_path(base_dir, "agg_trades"), out,
                               join_path(root, "_checkpoint"), interval="1m", lateness="3 hours"))
    return spark.read.parquet(out)


def stream_klines_all_intervals(spark: SparkSession, base_dir: str) -> DataFrame:
    """Candles of all fifteen intervals, revised by every trade however late."""
    root = fresh_path(spark, "stream-candles")
    _run(candles.stream_klines_all_intervals(spark, table_path(base_dir, "agg_trades"), root,
                                             join_path(root, "_checkpoint")))
    return candles.read_candles(spark, root)


def deliver_feed(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every record of every landing stream, in deliveries of at most 100."""
    root = fresh_path(spark, "delivered")
    out = join_path(root, "records")
    _run(increments.deliver_feed(spark, table_path(base_dir, "feed_log"), out, join_path(root, "_checkpoint")))
    return increments.read_delivered(spark, out).select(*FEED_COLUMNS, "batch")


def liquidation_bursts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every symbol's bursts of forced liquidations, however late their orders landed."""
    root = fresh_path(spark, "bursts")
    _run(liquidations.stream_liquidation_bursts(spark, table_path(base_dir, "feed_log"), root,
                                                join_path(root, "_checkpoint")))
    return liquidations.read_bursts(spark, root)


def stream_price_alerts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every trade whose price moved by half a percent within five minutes."""
    root = fresh_path(spark, "price-alerts")
    _run(alerts.stream_price_alerts(spark, table_path(base_dir, "agg_trades"), root, join_path(root, "_checkpoint")))
    return alerts.read_alerts(spark, root)
