"""Jobs over the landing log."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tickframe.operators import depth, feedlog, feeds, health, marks, reconcile, reports, shapes, trades
from tickframe.plans import params as P
from tickframe.session import fresh_path, join_path
from tickframe.sources.tables import read_table, read_tables
from tickframe.sources.writers import read_trades, write_trades


def _feed(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, "feed_log")


def route_events(spark: SparkSession, base_dir: str) -> DataFrame:
    return feeds.route_events(_feed(spark, base_dir))


def unknown_events(spark: SparkSession, base_dir: str) -> DataFrame:
    return feeds.unknown_events(_feed(spark, base_dir))


def decode_mark_price(spark: SparkSession, base_dir: str) -> DataFrame:
    return feeds.decode_mark_price(_feed(spark, base_dir))


def decode_klines(spark: SparkSession, base_dir: str) -> DataFrame:
    return feeds.decode_klines(_feed(spark, base_dir))


def decode_depth_updates(spark: SparkSession, base_dir: str) -> DataFrame:
    return feeds.decode_depth_updates(_feed(spark, base_dir))


def decode_book_tickers(spark: SparkSession, base_dir: str) -> DataFrame:
    return feeds.decode_book_tickers(_feed(spark, base_dir))


def decode_continuous_klines(spark: SparkSession, base_dir: str) -> DataFrame:
    return feeds.decode_continuous_klines(_feed(spark, base_dir))


def decode_mini_tickers(spark: SparkSession, base_dir: str) -> DataFrame:
    return feeds.decode_mini_tickers(_feed(spark, base_dir))


def decode_tickers(spark: SparkSession, base_dir: str) -> DataFrame:
    return feeds.decode_tickers(_feed(spark, base_dir))


def decode_liquidations(spark: SparkSession, base_dir: str) -> DataFrame:
    return feeds.decode_liquidations(_feed(spark, base_dir))


def decode_composite_index(spark: SparkSession, base_dir: str) -> DataFrame:
    return feeds.decode_composite_index(_feed(spark, base_dir))


def latest_mark_prices(spark: SparkSession, base_dir: str) -> DataFrame:
    return feeds.latest_mark_prices(_feed(spark, base_dir))


def feed_tag_counts(spark: SparkSession, base_dir: str) -> DataFrame:
    return feeds.feed_tag_counts(_feed(spark, base_dir))


def rejected_records(spark: SparkSession, base_dir: str) -> DataFrame:
    """The quarantine of both ingest jobs, written to its own table and read back."""
    path = fresh_path(spark, "quarantine")
    feeds.rejected_records(_feed(spark, base_dir)).write.parquet(path)
    return spark.read.parquet(path)


def format_trades(spark: SparkSession, base_dir: str) -> DataFrame:
    return trades.format_trades(_feed(spark, base_dir), P.LATEST_TRADES)


def tail_feed(spark: SparkSession, base_dir: str) -> DataFrame:
    return feedlog.tail_feed(_feed(spark, base_dir), "trades", 100)


def feed_summary(spark: SparkSession, base_dir: str) -> DataFrame:
    return feedlog.feed_summary(_feed(spark, base_dir))


def read_feed_increment(spark: SparkSession, base_dir: str) -> DataFrame:
    return feedlog.read_feed_increment(_feed(spark, base_dir), P.INCREMENT_STREAM, None, P.INCREMENT_BATCH)


def retain_latest(spark: SparkSession, base_dir: str) -> DataFrame:
    """Retention written to a new location (never over the input) and read back."""
    path = fresh_path(spark, "feed-log-retained")
    feedlog.retain_latest(_feed(spark, base_dir), P.RETAIN_MAX_SIZE).write.parquet(path)
    return spark.read.parquet(path)


def pending_records(spark: SparkSession, base_dir: str) -> DataFrame:
    """Pending messages; the log trimmed to the oldest pending seq is written as a new version."""
    feed = _feed(spark, base_dir)
    pending = feedlog.pending_records(
        feed, read_table(spark, base_dir, "agg_trades"), read_table(spark, base_dir, "book_snapshots"))
    root = fresh_path(spark, "pending")
    pending.write.parquet(join_path(root, "pending"))
    stored = spark.read.parquet(join_path(root, "pending"))
    feedlog.trim_to_pending(feed, stored).write.parquet(join_path(root, "feed_log"))
    return stored


def ingest_lag(spark: SparkSession, base_dir: str) -> DataFrame:
    return health.ingest_lag(_feed(spark, base_dir))


def normalize_trades(spark: SparkSession, base_dir: str) -> DataFrame:
    return feeds.normalize_trades(_feed(spark, base_dir)).drop("trade_date")


def drop_control_frames(spark: SparkSession, base_dir: str) -> DataFrame:
    return feeds.drop_control_frames(_feed(spark, base_dir)).select("seq", "received_at", "data", "cmd_id")


def flatten_book(spark: SparkSession, base_dir: str) -> DataFrame:
    return feeds.flatten_books(_feed(spark, base_dir), tz=P.BOOK_TZ).drop("HostName")


def trades_with_mark_price(spark: SparkSession, base_dir: str) -> DataFrame:
    return marks.trades_with_mark_price(read_table(spark, base_dir, "agg_trades"), _feed(spark, base_dir))


def recover_pending(spark: SparkSession, base_dir: str) -> DataFrame:
    """New versions of both stored tables with every pending message added; returns the trades."""
    feed, stored_trades, stored_books = read_tables(spark, base_dir, "feed_log", "agg_trades", "book_snapshots")
    root = fresh_path(spark, "recovered")
    pending = feedlog.pending_records(feed, stored_trades, stored_books).select("seq")
    missing = feed.join(pending, "seq", "left_semi")
    books = feeds.flatten_books(missing, host=P.STORING_HOST, tz=P.BOOK_TZ)
    stored_books.unionByName(books).write.partitionBy("Date").parquet(join_path(root, "book_snapshots"))
    write_trades(stored_trades.unionByName(feeds.normalize_trades(missing)), join_path(root, "agg_trades"))
    return read_trades(spark, join_path(root, "agg_trades"))


def rebuild_futures_books(spark: SparkSession, base_dir: str) -> DataFrame:
    """The order book of every futures symbol as its depth updates leave it."""
    return depth.rebuild_futures_books(_feed(spark, base_dir))


def depth_gaps(spark: SparkSession, base_dir: str) -> DataFrame:
    """Breaks in the chain of depth updates, after which a rebuilt book may be wrong."""
    return depth.depth_gaps(_feed(spark, base_dir))


def reconcile_klines(spark: SparkSession, base_dir: str) -> DataFrame:
    """The exchange's closed candles checked against the stored trades."""
    return reconcile.reconcile_klines(_feed(spark, base_dir), read_table(spark, base_dir, "agg_trades"))


def message_shapes(spark: SparkSession, base_dir: str) -> DataFrame:
    """Fields and types of the messages that no decoder takes."""
    return shapes.message_shapes(_feed(spark, base_dir))


def daily_futures_report(spark: SparkSession, base_dir: str) -> DataFrame:
    """Candle, last mark price and liquidated value of every symbol and day."""
    return reports.daily_futures_report(read_table(spark, base_dir, "agg_trades"), _feed(spark, base_dir))
