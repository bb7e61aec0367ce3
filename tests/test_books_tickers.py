"""Book, leaderboard and storage queries on hand-made rows (invented values)."""

from __future__ import annotations

import datetime as dt

import pytest

from pyspark.sql import functions as F

from tests.messages import book, feed
from tickframe.operators import books as B
from tickframe.operators import feeds, storage, tickers
from tickframe.schemas import BOOK_COLUMNS, BOOK_SNAPSHOTS, TICKER_SNAPSHOTS

UTC = dt.timezone.utc


def example_books(spark):
    log = feed(spark, [(1, "cn_stock", book(zero_bid=4)), (2, "cn_stock", book(code="300750.SZ", tick="1704124800999")),
                       (3, "cn_stock", book(code="000001.SZ", tick="1704124800999"))])
    return feeds.accepted_books(feeds.decode_books(log, host="node-0-1-0", tz="UTC"))


def test_ladder_has_nine_rows_for_one_zero_bid(spark):
    ladder = B.book_ladder(example_books(spark)).where("seq = 1").orderBy("position").collect()
    assert len(ladder) == 9
    assert [(r.side, r.level) for r in ladder[:6]] == [("ask", 5), ("ask", 4), ("ask", 3), ("ask", 2), ("ask", 1), ("bid", 1)]
    assert [r.position for r in ladder] == [1, 2, 3, 4, 5, 6, 7, 8, 9]


def test_ladder_flattens_back_to_positive_levels(spark):
    books = example_books(spark)
    ladder = B.book_ladder(books)
    back = ladder.groupBy("seq").pivot("position", list(range(1, 11))).agg(F.first("price"))
    for b, r in zip(books.orderBy("seq").collect(), back.orderBy("seq").collect()):
        for level in range(1, 6):
            ask, bid = b[f"AskPrice{level}"], b[f"BidPrice{level}"]
            assert r[str(6 - level)] == (ask if ask > 0 else None)
            assert r[str(5 + level)] == (bid if bid > 0 else None)


def test_symbol_ladder_uses_newest_snapshot(spark):
    books = example_books(spark).unionByName(example_books(spark).withColumn("seq", F.col("seq") + 10)
                                             .withColumn("LongTimestamp", F.col("LongTimestamp") - 1))
    out = B.symbol_ladder(books, "600519.SH").collect()
    assert len(out) == 9 and {r.LongTimestamp for r in out} == {1704124800123}
    assert B.symbol_ladder(books, "nope").count() == 0


def test_names_overview_and_distribution(spark):
    names = spark.createDataFrame([("600519.SH", "贵州茅台"), ("300750.SZ", "宁德时代 ")], "Symbol string, Name string")
    books = example_books(spark)
    named = {r.Symbol: r.Name for r in B.enrich_symbol_names(books, names).collect()}
    assert named == {"600519.SH": "贵州茅台", "300750.SZ": "宁德时代 ", "000001.SZ": "Unknown"}
    page = B.book_overview(books, names, 2)
    rows = page.book.orderBy("rank").collect()
    assert [(r["rank"], r.Symbol) for r in rows] == [(1, "000001.SZ"), (2, "300750.SZ")]
    assert {r.HostName for r in rows} == {"shard1, replica2"}
    assert [tuple(r) for r in page.stat.collect()] == [("node-0-1-0", 3, "2024-01-01", "2024-01-01")]


def test_latest_book_per_symbol_breaks_ties(spark):
    base = example_books(spark).where("seq = 1")
    later_seq = base.withColumn("seq", F.lit(5)).withColumn("HostName", F.lit("z"))
    other_host = base.withColumn("seq", F.lit(5)).withColumn("HostName", F.lit("a"))
    names = spark.createDataFrame([], "Symbol string, Name string")
    out = B.latest_book_per_symbol(base.unionByName(later_seq).unionByName(other_host), names).collect()
    assert len(out) == 1 and out[0].HostName == "a" and out[0].Name == "Unknown"


def test_watchlist_depth_cut_and_exclude(spark):
    books = example_books(spark)
    wl = spark.createDataFrame([("600519.SH", "cn_stock", 2, None), ("300750.SZ", "cn_stock", None, None),
                                ("000001.SZ", "futures", None, None)],
                               "symbol string, feed string, depth_level long, added_at timestamp")
    kept = {r.Symbol: r for r in B.filter_watchlist(books, wl).collect()}
    assert set(kept) == {"600519.SH", "300750.SZ"}
    assert kept["600519.SH"].BidPrice2 is not None and kept["600519.SH"].BidPrice3 is None
    assert kept["600519.SH"].AskSize3 is None and kept["300750.SZ"].AskSize5 is not None
    assert [r.Symbol for r in B.filter_watchlist(books, wl, exclude=True).collect()] == ["000001.SZ"]


def ticker_rows(spark, rows):
    at = dt.datetime(2024, 1, 2, tzinfo=UTC)
    full = [(at, s, "0", r, "1", "1", "1", "1", "1", "1", "1", qv, 1704067200000, 1704153599999, 1, 2, 3)
            for s, r, qv in rows]
    return spark.createDataFrame(full, TICKER_SNAPSHOTS)


def test_top_turnover_truncates_before_ordering(spark):
    t = ticker_rows(spark, [("BBBUSDT", "1.5", "100.9"), ("AAAUSDT", "-2", "100.1"), ("ETHUSDC", "0", "900"),
                            ("USDTX", "0", "900"), ("XUSDT_250328", "0", "900"), ("ZZZUSDT", "0", "abc")])
    board = tickers.top_turnover(t).orderBy("rank").collect()
    assert [(r.Symbol, r.Amt) for r in board] == [("AAAUSDT", 100), ("BBBUSDT", 100)]
    assert board[0].OpenTime == "2024-01-01 00:00:00" and board[0].CloseTime == "2024-01-01 23:59:59"


def test_pages_concatenate_to_the_board(spark):
    t = ticker_rows(spark, [(f"S{i:03d}USDT", "0", str(1000 - i)) for i in range(45)])
    board = tickers.top_turnover(t)
    pages = [tickers.paginate(board, p, 20).collect() for p in (1, 2, 3, 4)]
    assert [len(p) for p in pages] == [20, 20, 5, 0]
    assert {r.page_count for p in pages for r in p} == {3}
    assert [r["rank"] for p in pages for r in p] == list(range(1, 46))


def test_storage_reports(spark):
    at = dt.datetime(2025, 2, 1, tzinfo=UTC)
    cat = spark.createDataFrame([
        ("h1", "db", "t", "p", "a", True, "p", 10, "d", 1, 2, 3, 1024, at),
        ("h1", "db", "t", "p", "b", True, "p", 5, "d", 1, 2, 3, 512, at + dt.timedelta(hours=1)),
        ("h1", "db", "t", "p", "c", False, "p", 7, "d", 1, 2, 3, 9999, at + dt.timedelta(hours=2)),
        ("h1", "system", "q", "p", "d", True, "p", 1, "d", 1, 2, 3, 1, at),
    ], "host_name string, database string, table string, partition string, name string, active boolean, "
       "partition_id string, rows long, disk_name string, data_compressed_bytes long, "
       "data_uncompressed_bytes long, marks_bytes long, bytes_on_disk long, modification_time timestamp")
    sizes = storage.table_size_report(cat, "db").collect()
    assert [(r.size, r.size_bytes, r.total_rows) for r in sizes] == [("1.50 KiB", 1536, 15)]
    assert storage.partition_report(cat, "db").count() == 3
    recent = storage.recent_files(cat, "db", 2).orderBy("rank").collect()
    assert [(r.name, r.part_size) for r in recent] == [("c", "9.76 KiB"), ("b", "512.00 B")]


def test_book_columns_in_table_order():
    assert BOOK_COLUMNS == [f.name for f in BOOK_SNAPSHOTS.fields][:25]


def test_book_spread_summary(spark):
    from tickframe.operators.health import book_spread_summary
    books = example_books(spark)
    one_sided = books.where("seq = 1").withColumn("seq", F.lit(9)).withColumn("AskPrice1", F.lit(0.0)) \
        .withColumn("LongTimestamp", F.col("LongTimestamp") + 5)
    out = {r.Symbol: r for r in book_spread_summary(books.unionByName(one_sided)).collect()}
    s = out["600519.SH"]
    assert (s.snapshots, s.two_sided) == (2, 1)
    assert s.min_spread == pytest.approx(0.01) and s.open_mid == s.close_mid == pytest.approx(10.045)


def test_drop_control_frames_and_trade_watchlist(spark):
    from tickframe.operators.trades import filter_trade_watchlist
    log = feed(spark, [(1, "cn_stock", book()), (2, "cn_stock", '{"cmd_id":20003}'), (3, "cn_stock", '{"x":1}'),
                       (4, "trades", '{"cmd_id":1}')])
    assert [r.seq for r in feeds.drop_control_frames(log).collect()] == [1]
    t = spark.createDataFrame([("AUSDT", 1), ("BUSDT", 2)], "symbol string, agg_trade_id long")
    wl = spark.createDataFrame([("AUSDT", "futures"), ("BUSDT", "cn_stock")], "symbol string, feed string")
    assert [r.symbol for r in filter_trade_watchlist(t, wl).collect()] == ["AUSDT"]
    assert [r.symbol for r in filter_trade_watchlist(t, wl, exclude=True).collect()] == ["BUSDT"]
