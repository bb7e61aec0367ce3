"""Streaming jobs: stream equals batch, restarts add nothing, snapshots are whole."""

from __future__ import annotations

import datetime as dt
import os

from pyspark.sql import functions as F

from tickframe import schemas
from tickframe.operators import books as B
from tickframe.operators import feeds, trades as T
from tickframe.sources.tables import read_table
from tickframe.sources.writers import read_books, read_trades
from tickframe.streaming import batches, ingest, views
from tickframe.streaming.candles import read_candles, stream_klines, stream_klines_all_intervals


def split_into_files(df, path: str, files: int, order: str) -> str:
    df.repartitionByRange(files, order).write.parquet(path)
    return path


def rows(df, cols=None):
    return sorted(tuple(r) for r in df.select(*(cols or df.columns)).collect())


def test_trade_ingest_stream_equals_batch_and_restart_adds_nothing(spark, sf_small, scratch):
    log = read_table(spark, sf_small, "feed_log")
    src = split_into_files(log, os.path.join(scratch, "log"), 4, "seq")
    table, quarantine, ck = (os.path.join(scratch, p) for p in ("trades", "quarantine", "ck"))
    for _ in range(2):  # the second run resumes from the checkpoint and must add nothing
        q = ingest.ingest_trade_stream(spark, src, table, quarantine, ck, max_files_per_trigger=1)
        q.awaitTermination()
    decoded = feeds.decode_trades(log)
    assert rows(read_trades(spark, table)) == rows(feeds.accepted_trades(decoded))
    stored_rejects = spark.read.parquet(quarantine).select(*feeds.REJECT_COLUMNS)
    assert rows(stored_rejects) == rows(feeds.rejects(decoded))
    assert {p.split("=")[0] for p in os.listdir(table) if "=" in p} == {"trade_date"}


def test_book_ingest_stream_is_partitioned_and_sorted(spark, sf_small, scratch):
    log = read_table(spark, sf_small, "feed_log")
    src = split_into_files(log, os.path.join(scratch, "log"), 3, "seq")
    table = os.path.join(scratch, "books")
    q = ingest.ingest_book_stream(spark, src, table, os.path.join(scratch, "quarantine"),
                                  os.path.join(scratch, "ck"), host="node-1-1-0", tz="Asia/Shanghai",
                                  max_files_per_trigger=1)
    q.awaitTermination()
    expected = feeds.accepted_books(feeds.decode_books(log, host="node-1-1-0", tz="Asia/Shanghai"))
    stored = read_books(spark, table)
    assert rows(stored) == rows(expected)
    assert dict(stored.dtypes)["Date"] == "string"
    files = [r.f for r in stored.select(F.col("_metadata.file_path").alias("f")).distinct().collect()]
    for f in files:
        keys = [(r.DateTimeStr, r.Symbol) for r in spark.read.parquet(f).collect()]
        assert keys == sorted(keys)


def test_batch_writes_are_idempotent(spark, scratch):
    path = os.path.join(scratch, "t")
    df = spark.createDataFrame([(1, "a"), (2, "b")], "x long, Date string")
    for _ in range(3):
        batches.write_batch(df, path, ["Date"], 7, "one")
    batches.write_batch(df.limit(1), path, ["Date"], 8, "one")
    batches.write_batch(df, path, ["Date"], 7, "two")
    assert spark.read.parquet(path).count() == 5


def test_latest_trade_view_equals_batch(spark, sf_small, scratch):
    trades = read_table(spark, sf_small, "agg_trades")
    src = split_into_files(trades, os.path.join(scratch, "src"), 4, "seq")
    view = os.path.join(scratch, "view")
    q = views.stream_latest_trades(spark, src, view, os.path.join(scratch, "ck"), n=3, max_files_per_trigger=1)
    q.awaitTermination()
    expected = T.latest_trades_per_symbol(trades, 3)
    got = views.read_view(spark, view).select(*expected.columns)
    assert rows(got) == rows(expected)
    assert sum(name.startswith("v0") for name in os.listdir(view)) == 4


def test_latest_book_view_and_ticker_board(spark, sf_small, scratch):
    books = read_table(spark, sf_small, "book_snapshots")
    src = split_into_files(books, os.path.join(scratch, "books"), 3, "LongTimestamp")
    view = os.path.join(scratch, "bview")
    views.stream_latest_books(spark, src, view, os.path.join(scratch, "bck"), n=20,
                              max_files_per_trigger=1).awaitTermination()
    expected = B.latest_books(books, 20)
    assert rows(views.read_view(spark, view).select(*expected.columns)) == rows(expected)

    tick = read_table(spark, sf_small, "ticker_snapshots")
    later = tick.withColumn("captured_at", F.col("captured_at") + F.expr("INTERVAL 1 HOUR")).where("symbol < 'M'")
    both = tick.unionByName(later)
    tsrc = os.path.join(scratch, "tick")
    tick.write.parquet(os.path.join(tsrc, "a"))
    later.write.parquet(os.path.join(tsrc, "b"))
    tview = os.path.join(scratch, "tview")
    views.stream_ticker_board(spark, os.path.join(tsrc, "*"), tview, os.path.join(scratch, "tck"),
                              max_files_per_trigger=1).awaitTermination()
    board = views.read_view(spark, tview, schemas.TICKER_SNAPSHOTS)
    newest = both.groupBy("symbol").agg(F.max("captured_at").alias("captured_at"))
    assert rows(board) == rows(both.join(newest, ["symbol", "captured_at"]).select(*board.columns))


def test_board_read_from_the_ticker_view_equals_the_table_board(spark, sf_small, scratch):
    from tickframe.operators.tickers import top_turnover
    tick = read_table(spark, sf_small, "ticker_snapshots")
    view = os.path.join(scratch, "tview")
    views.stream_ticker_board(spark, os.path.join(sf_small, "ticker_snapshots.parquet"), view,
                              os.path.join(scratch, "ck")).awaitTermination()
    from_view = top_turnover(views.read_view(spark, view, schemas.TICKER_SNAPSHOTS))
    assert rows(from_view) == rows(top_turnover(tick))


def test_ingested_micro_batches_compact_into_one_sorted_table(spark, sf_small, scratch):
    from tickframe.sources.writers import write_trades
    log = read_table(spark, sf_small, "feed_log")
    src = split_into_files(log, os.path.join(scratch, "log"), 4, "seq")
    table, quarantine, ck = (os.path.join(scratch, p) for p in ("trades", "quarantine", "ck"))
    ingest.ingest_trade_stream(spark, src, table, quarantine, ck, max_files_per_trigger=1).awaitTermination()
    compacted = os.path.join(scratch, "trades-compacted")
    write_trades(read_trades(spark, table), compacted, num_partitions=1)

    def data_files(root):
        return [f for _, _, fs in os.walk(root) for f in fs if f.endswith(".parquet")]

    assert rows(read_trades(spark, compacted)) == rows(read_trades(spark, table))
    assert len(data_files(compacted)) < len(data_files(table))
    assert all("ingest_batch" not in d for d in os.listdir(compacted))
