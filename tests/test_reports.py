"""Shapes of undecoded messages, size quantiles from stored sketches, and price alerts over many micro-batches."""

from __future__ import annotations

import datetime as dt
import json
from collections import defaultdict

import numpy as np
from pyspark.sql import functions as F

from tickframe.operators import shapes, sizes
from tickframe.operators.trades import dedupe_trades
from tickframe.schemas import AGG_TRADES, FEED_LOG
from tickframe.session import join_path
from tickframe.sources.tables import read_table
from tickframe.streaming import alerts

AT = dt.datetime(2025, 3, 1, tzinfo=dt.timezone.utc)


def test_shapes_of_made_up_messages(spark):
    deep = '{"e":"new","v":' + "[" * 300 + "1" + "]" * 300 + "}"
    messages = [
        ("trades", '{"e":"new","a":{"b":[1,"x",null,{"c":true}]},"A":[]}'),
        ("trades", '{"A":[],"e":"new","a":{"b":[2.5]}}'),
        ("trades", '{"e":"aggTrade","s":"\\u0041","p":"1"}'),
        ("trades", '{"e":"kline","k":{}}'), ("trades", '{"x":1}'), ("trades", "not json"), ("trades", '{"e":"new","e":1}'),
        ("cn_stock", '{"cmd_id":22999,"data":{"code":' + "9" * 30 + "}}"), ("cn_stock", '{"cmd_id":20003}'),
        ("trades", deep)]
    feed = spark.createDataFrame([(i, s, AT, d) for i, (s, d) in enumerate(messages)], FEED_LOG)
    rows = {(r["stream"], r["tag"], ".".join(r["path"]), r["type"]): (r["messages"], r["first_seq"], r["last_seq"])
            for r in shapes.message_shapes(feed).where(F.size("path") < 9).collect()}
    new = {key[2:]: value for key, value in rows.items() if key[1] == "new" and not key[2].startswith("v")}
    assert new == {
        ("e", "string"): (3, 0, 9), ("a", "object"): (2, 0, 1), ("A", "array"): (2, 0, 1), ("a.b", "array"): (2, 0, 1),
        ("a.b.[]", "number"): (2, 0, 1), ("a.b.[]", "string"): (1, 0, 0), ("a.b.[]", "null"): (1, 0, 0),
        ("a.b.[]", "object"): (1, 0, 0), ("a.b.[].c", "boolean"): (1, 0, 0)}
    assert {key[2:] for key in rows if key[1] == "aggTrade"} == {("e", "string"), ("s", "string"), ("p", "string")}
    assert {key[2:] for key in rows if key[1] == "22999"} == {("cmd_id", "number"), ("data", "object"), ("data.code", "number")}
    assert {key[1] for key in rows} == {"new", "aggTrade", "22999"}
    assert shapes.message_shapes(feed).agg(F.max(F.size("path"))).first()[0] == 301


def test_every_top_level_field_of_unknown_messages_is_counted(spark, sf_mid):
    feed = read_table(spark, sf_mid, "feed_log")
    expected = defaultdict(int)
    for row in shapes.undecoded_messages(feed).collect():
        for key in json.loads(row["data"]):
            expected[row["stream"], row["tag"], key] += 1
    found = (shapes.message_shapes(feed).where(F.size("path") == 1)
             .groupBy("stream", "tag", F.col("path")[0].alias("key")).agg(F.sum("messages").alias("n")).collect())
    assert expected and {(r["stream"], r["tag"], r["key"]): r["n"] for r in found} == expected


def test_size_quantiles_stay_within_their_error(spark, sf_mid, scratch):
    trades = read_table(spark, sf_mid, "agg_trades")
    sizes.store_hourly_sizes(trades, scratch)
    first, last = trades.agg(F.min("trade_time"), F.max("trade_time")).first()
    middle = (first + (last - first) / 3).replace(minute=0, second=0, microsecond=0)
    for start, end in [(None, None), (middle, middle + dt.timedelta(hours=30))]:
        span = trades if start is None else trades.where((F.col("trade_time") >= F.lit(start)) & (F.col("trade_time") < F.lit(end)))
        exact = {r["symbol"]: np.sort(r["q"]) for r in span.groupBy("symbol").agg(F.collect_list("quantity").alias("q")).collect()}
        found = sizes.trade_size_quantiles(spark, scratch, start, end).collect()
        assert {r["symbol"]: r["trades"] for r in found} == {s: len(q) for s, q in exact.items()}
        for row in found:
            q = exact[row["symbol"]]
            for name, share in sizes.QUANTILES.items():
                assert np.searchsorted(q, row[name], "left") / len(q) <= share + 0.01
                assert np.searchsorted(q, row[name], "right") / len(q) >= share - 0.01
            assert q[0] <= row["p50"] <= row["p90"] <= row["p99"] <= q[-1]


def _trade(symbol: str, number: int, at: dt.timedelta, price: float, seq: int) -> tuple:
    return ("aggTrade", AT + at, symbol, number, price, 1.0, number, number, AT + at, False, (AT + at).date(), seq)


def test_alerts_do_not_depend_on_arrival(spark, scratch):
    """Late trades, copies and a trade whose first copy moves it to another hour; one file a micro-batch."""
    rng = np.random.default_rng(5)
    rows = [_trade("AB"[i % 2], i, dt.timedelta(seconds=int(rng.integers(0, 4 * 3600))), 100 + round(rng.normal(), 2), 1000 + i)
            for i in range(400)]
    rows += rows[:20]
    rows += [_trade("A", 0, dt.timedelta(hours=3, minutes=59), 90.0, 5), _trade("B", 1, dt.timedelta(minutes=58), 0.0, 6)]
    order = rng.permutation(len(rows))
    table = join_path(scratch, "trades")
    root = join_path(scratch, "alerts")
    for part in np.array_split(order, 4):
        spark.createDataFrame([rows[i] for i in part], AGG_TRADES).coalesce(1).write.mode("append").parquet(table)
        # Each run resumes from the checkpoint of the one before.
        alerts.stream_price_alerts(spark, table, root, join_path(root, "_checkpoint"), minutes=5, percent=0.5,
                                   max_files_per_trigger=1).awaitTermination()
    kept = {}
    for row in sorted(rows, key=lambda r: -r[-1]):
        kept[row[2], row[3]] = row
    expected = set()
    for (symbol, number), row in kept.items():
        near = [r[4] for r in kept.values() if r[2] == symbol and dt.timedelta(0) <= row[8] - r[8] <= dt.timedelta(minutes=5)]
        low, high, price = min(near), max(near), row[4]
        rise, fall = low and 100 * (price - low) / low, high and 100 * (high - price) / high
        if rise >= 0.5 or fall >= 0.5:
            expected.add((symbol, number, price, low, high))
    found = alerts.read_alerts(spark, root).select("symbol", "agg_trade_id", "price", "low_price", "high_price").collect()
    assert len(found) == len(expected) and {tuple(r) for r in found} == expected
