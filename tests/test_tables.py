"""Writes, catalog tasks, JSON export, ticker files and landing, on small built inputs."""

from __future__ import annotations

import json
import os

import pytest
from pyspark.sql import functions as F

from tickframe.operators import books as B
from tickframe.sources import catalog, landing, tickers, writers
from tickframe.sources.tables import read_table


def rows(df, cols=None):
    return sorted(tuple(r) for r in df.select(*(cols or df.columns)).collect())


def test_trade_table_round_trip_and_append(spark, sf_small, scratch):
    trades = read_table(spark, sf_small, "agg_trades")
    path = os.path.join(scratch, "agg_trades")
    writers.write_trades(trades, path)
    back = writers.read_trades(spark, path)
    assert rows(back) == rows(trades)
    assert sorted(os.listdir(path))[0].startswith("_") or any(p.startswith("trade_date=") for p in os.listdir(path))
    writers.write_trades(trades.limit(10), path)
    assert writers.read_trades(spark, path).count() == trades.count() + 10
    pruned = writers.read_trades(spark, path).where(F.col("trade_date") == "2025-02-03")
    assert "PartitionFilters: [isnotnull(trade_date" in pruned._jdf.queryExecution().executedPlan().toString()


def test_book_table_keeps_host_or_stamps_it(spark, sf_small, scratch):
    books = read_table(spark, sf_small, "book_snapshots")
    a, b = os.path.join(scratch, "a"), os.path.join(scratch, "b")
    writers.write_books(books.drop("HostName"), a, "store-1-0-0")
    writers.write_books(books, b, "ignored")
    back = writers.read_books(spark, a)
    assert dict(back.dtypes)["Date"] == "string"
    assert {r.HostName for r in back.select("HostName").distinct().collect()} == {"store-1-0-0"}
    assert rows(writers.read_books(spark, b)) == rows(books)


def test_append_by_name(spark, scratch):
    db = "t_append"
    catalog.create_database(spark, db, os.path.join(scratch, db))
    catalog.create_table(spark, f"{db}.users", {"id": "bigint", "username": "string", "note": "string"})
    spark.createDataFrame([(1, "a", "x")], "id long, username string, note string").write.insertInto(f"{db}.users")
    writers.append_table(spark, f"{db}.users", spark.createDataFrame([("b", 2)], "username string, id long"))
    assert rows(spark.table(f"{db}.users")) == [(1, "a", "x"), (2, "b", None)]
    with pytest.raises(ValueError):
        writers.append_table(spark, f"{db}.users", spark.createDataFrame([(3, "c", 1)], "id long, username string, extra int"))
    assert spark.table(f"{db}.users").count() == 2
    catalog.drop_tables(spark, f"{db}.users")


def test_describe_registered_tables(spark, sf_small, scratch):
    db = "t_describe"
    catalog.create_database(spark, db, os.path.join(scratch, db))
    for name in ("feed_log", "users"):
        catalog.register_table(spark, f"{db}.{name}", os.path.join(sf_small, f"{name}.parquet"))
    catalog.init_market_tables(spark, db, os.path.join(scratch, db))
    out = [tuple(r) for r in catalog.describe_tables(spark, db).orderBy("table_name", "position").collect()]
    # Spark lists partition columns after the data columns.
    assert out[:2] == [("book_snapshots", 1, "HostName", "string", False),
                       ("book_snapshots", 2, "DateTimeStr", "string", False)]
    assert ("book_snapshots", 25, "Date", "string", True) in out
    assert [r for r in out if r[0] == "feed_log"] == [
        ("feed_log", 1, "seq", "bigint", False), ("feed_log", 2, "stream", "string", False),
        ("feed_log", 3, "received_at", "timestamp", False), ("feed_log", 4, "data", "string", False)]


def test_run_sql_binds_parameters(spark, sf_small):
    read_table(spark, sf_small, "users").createOrReplaceTempView("users_t")
    out = catalog.run_sql(spark, "SELECT count(*) AS n FROM users_t WHERE id >= :lo", {"lo": 0}).first()
    assert out.n == read_table(spark, sf_small, "users").count()


def test_json_records_round_trip(spark, sf_small, scratch):
    page = B.book_overview(read_table(spark, sf_small, "book_snapshots"), read_table(spark, sf_small, "symbol_names"))
    book = page.book.withColumn("Name", F.when(F.col("rank") == 1, F.lit(None)).otherwise(F.lit("贵州茅台")))
    out = catalog.export_json_records(book).orderBy("rank").collect()
    originals = {r["rank"]: r.asDict() for r in book.collect()}
    for r in out:
        parsed = json.loads(r.json)
        assert list(parsed) == book.columns and parsed == originals[r["rank"]]
    assert "\\u" not in out[1].json and "贵州茅台" in out[1].json and '"Name":null' in out[0].json
    path = os.path.join(scratch, "json")
    catalog.write_json_records(book, path)
    assert spark.read.json(path).count() == book.count()


def test_ticker_files_keep_sixteen_fields(spark, scratch):
    # Made-up snapshot file: two tickers with an extra key and one missing key.
    path = os.path.join(scratch, "snap")
    os.makedirs(path)
    with open(os.path.join(path, "capture-1.json"), "w") as fh:
        fh.write('[\n{"symbol":"AUSDT","lastPrice":"1.50","openTime":1,"count":3,"markPrice":"9"},\n'
                 '{"symbol":"BUSDT","priceChange":"-0.1","lastPrice":"2","quoteVolume":"100.9","openTime":2,'
                 '"closeTime":3,"firstId":-1,"lastId":-1,"count":0}\n]')
    out = tickers.scan_ticker_snapshot(spark, path)
    assert len(out.columns) == 16 and "markPrice" not in out.columns
    got = {r.symbol: r for r in out.collect()}
    assert got["AUSDT"].lastPrice == "1.50" and got["AUSDT"].closeTime is None and got["BUSDT"].firstId == -1


def test_landing_is_exactly_once(spark, scratch):
    incoming = os.path.join(scratch, "in")
    os.makedirs(incoming)
    lines = [{"seq": 1, "data": '{"e":"aggTrade"}'}, {"seq": 2, "data": "not json ü"}, {"seq": 3, "data": "not json ü"}]
    with open(os.path.join(incoming, "part-1.json"), "w") as fh:
        fh.write("\n".join(json.dumps(x, ensure_ascii=False) for x in lines))
    log, ck = os.path.join(scratch, "log"), os.path.join(scratch, "ck")
    for _ in range(2):
        landing.land_raw_feed(spark, incoming, "trades", log, ck).awaitTermination()
    got = rows(landing.read_log(spark, log), ["seq", "stream", "data"])
    assert got == [(1, "trades", '{"e":"aggTrade"}'), (2, "trades", "not json ü"), (3, "trades", "not json ü")]


def test_file_report_and_origin(spark, sf_small, scratch):
    from tickframe.operators.storage import stored_file_report
    from tickframe.sources.tables import with_origin
    path = os.path.join(scratch, "agg_trades")
    writers.write_trades(read_table(spark, sf_small, "agg_trades"), path, num_partitions=3)
    table = writers.read_trades(spark, path)
    report = stored_file_report(table, ["trade_date"]).collect()
    assert sum(r.rows for r in report) == table.count()
    assert all(r.bytes_on_disk > 0 and r.file_path.endswith(".parquet") for r in report)
    origins = with_origin(table).select("ReadFrom").distinct().count()
    assert origins == len(report)
