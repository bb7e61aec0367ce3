"""Mark prices, completed tables, several streams into one table, and restarts between write and commit."""

from __future__ import annotations

import os
import shutil

from pyspark.sql import functions as F

from tickframe.operators import feeds, trades as T
from tickframe.operators.marks import trades_with_mark_price
from tickframe.operators.ordering import since_newest
from tickframe.plans import feed_jobs
from tickframe.sources.tables import read_table
from tickframe.sources.writers import locate_books, read_trades, write_books, write_trades
from tickframe.streaming import ingest, views


def rows(df):
    return sorted(map(tuple, df.collect()), key=repr)


def test_kept_stock_messages_are_those_counted_as_books(spark, sf_small):
    counted = feed_jobs.feed_tag_counts(spark, sf_small).where("stream = 'cn_stock' AND kind = 'book'").first()
    kept = feed_jobs.drop_control_frames(spark, sf_small)
    assert kept.columns == ["seq", "received_at", "data", "cmd_id"]
    assert kept.count() == counted.messages > 0
    assert kept.where("cmd_id IS NULL OR cmd_id IN (20003, 22003)").isEmpty()


def test_mark_price_in_force_crosses_hours_and_takes_the_later_of_equal_times(spark):
    hour = 3_600_000
    message = '{{"e":"markPriceUpdate","E":{},"s":"{}","p":"{}","r":"0.1"}}'
    feed = spark.createDataFrame(
        [(1, "trades", None, message.format(hour, "A", 10)), (2, "trades", None, message.format(hour, "A", 20)),
         (3, "trades", None, message.format(9 * hour, "A", 0))],
        "seq long, stream string, received_at timestamp, data string")
    trades = spark.createDataFrame(
        [("A", 1, hour - 1, 30.0), ("A", 2, hour, 30.0), ("A", 3, 5 * hour, 30.0), ("A", 4, 9 * hour + 1, 30.0),
         ("B", 5, 5 * hour, 30.0), (None, 6, 5 * hour, 30.0), ("A", 7, None, 30.0), ("A", 3, 5 * hour, 30.0)],
        "symbol string, agg_trade_id long, ms long, price double").select(
        "symbol", "agg_trade_id", F.timestamp_millis("ms").alias("trade_time"), "price",
        F.lit(1.0).alias("quantity"), F.col("agg_trade_id").alias("seq"))
    found = trades_with_mark_price(trades, feed).select("seq", "mark_price", "premium")
    assert rows(found) == [(1, None, None), (2, 20.0, 0.5), (3, 20.0, 0.5), (3, 20.0, 0.5), (4, 0.0, None),
                           (5, None, None), (6, None, None), (7, None, None)]


def test_every_book_names_the_file_that_holds_it(spark, sf_small, scratch):
    write_books(read_table(spark, sf_small, "book_snapshots"), os.path.join(scratch, "books"), "host")
    located = locate_books(spark, os.path.join(scratch, "books"))
    for row in located.groupBy("ReadFrom").agg(F.count("*").alias("n"), F.count_distinct("Date").alias("d")).collect():
        assert (spark.read.parquet(row.ReadFrom).count(), 1) == (row.n, row.d)


def test_newest_rows_are_complete_with_ties_nulls_and_few_rows(spark):
    df = spark.createDataFrame([(1, "a"), (2, "b"), (3, "b"), (4, "c"), (5, None)], "id int, at string")
    assert {n: rows(since_newest(df, "at", n).select("id")) for n in (0, 1, 2, 4, 5)} == {
        0: [(1,), (2,), (3,), (4,), (5,)], 1: [(4,)], 2: [(2,), (3,), (4,)], 4: [(1,), (2,), (3,), (4,)],
        5: [(1,), (2,), (3,), (4,), (5,)]}


def test_latest_trades_read_only_recent_dates(spark, sf_mid, scratch):
    path = os.path.join(scratch, "trades")
    write_trades(read_table(spark, sf_mid, "agg_trades"), path)
    latest = T.latest_trades(read_trades(spark, path), "axousdt", 5)
    scan = latest._jdf.queryExecution().executedPlan().toString()
    assert "GreaterThanOrEqual(trade_time" in scan
    assert "trade_date" in scan.split("PartitionFilters: [")[1].split("]")[0]
    assert rows(latest) == rows(T.latest_trades(read_table(spark, sf_mid, "agg_trades"), "axousdt", 5))


def test_two_streams_share_one_table(spark, sf_small, scratch):
    log = read_table(spark, sf_small, "feed_log")
    table, quarantine = os.path.join(scratch, "trades"), os.path.join(scratch, "quarantine")
    for part in (0, 1):
        source = os.path.join(scratch, f"log{part}")
        log.where(F.col("seq") % 2 == part).write.parquet(source)
        ingest.ingest_trade_stream(spark, source, table, quarantine, f"{source}-checkpoint").awaitTermination()
    decoded = feeds.decode_trades(log)
    assert rows(read_trades(spark, table)) == rows(feeds.accepted_trades(decoded))
    assert rows(spark.read.parquet(quarantine).select(*feeds.REJECT_COLUMNS)) == rows(feeds.rejects(decoded))


def test_view_survives_a_stop_between_publishing_and_commit(spark, sf_small, scratch):
    trades = read_table(spark, sf_small, "agg_trades")
    source, view, checkpoint = (os.path.join(scratch, p) for p in ("trades", "view", "checkpoint"))
    trades.repartitionByRange(3, "seq").write.parquet(source)

    def run():
        views.stream_latest_trades(spark, source, view, checkpoint, 7, max_files_per_trigger=1).awaitTermination()

    run()
    # As if the job had stopped before it could commit its last batch.
    resumed = os.path.join(scratch, "resumed")
    last = max(int(name) for name in os.listdir(os.path.join(checkpoint, "commits")) if name.isdigit())
    shutil.copytree(checkpoint, resumed, ignore=lambda folder, names: [
        n for n in names if folder.endswith("commits") and n.strip(".").split(".")[0] == str(last)])
    checkpoint = resumed
    run()
    assert sum(name.startswith(f"v{last:012d}") for name in os.listdir(view)) == 2
    expected = T.latest_trades_per_symbol(trades, 7)
    assert rows(views.read_view(spark, view).select(*expected.columns)) == rows(expected)


def test_replaced_snapshots_expire_after_their_time(spark, sf_small, scratch):
    trades = read_table(spark, sf_small, "agg_trades")
    source = os.path.join(scratch, "trades")
    trades.repartitionByRange(4, "seq").write.parquet(source)
    expected = T.latest_trades_per_symbol(trades, 7)
    for keep_minutes, left in [(0, 2), (60, 4)]:
        view = os.path.join(scratch, f"view-{keep_minutes}")
        views.stream_latest_trades(spark, source, view, f"{view}-checkpoint", 7, max_files_per_trigger=1,
                                   keep_minutes=keep_minutes).awaitTermination()
        # The version before the newest stays, as a repeated micro-batch starts from it.
        assert sum(name.startswith("v0") for name in os.listdir(view)) == left
        assert rows(views.read_view(spark, view).select(*expected.columns)) == rows(expected)
