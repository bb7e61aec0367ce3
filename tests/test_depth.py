"""Order books and gaps from depth updates, and candle windows cut into blocks.  All messages are made up for the tests."""

from __future__ import annotations

import datetime as dt
import json
import random

import pytest
from pyspark.sql import functions as F

from tests.messages import feed
from tickframe.operators import depth
from tickframe.operators.ordering import key_before
from tickframe.operators.reconcile import reconcile_klines, window_parts
from tickframe.operators.trades import dedupe_trades
from tickframe.schemas import AGG_TRADES


def update(symbol="A", first=1, last=1, before=0, bids=(), asks=()) -> str:
    return json.dumps({"e": "depthUpdate", "E": 5, "s": symbol, "U": first, "u": last, "pu": before,
                       "b": [list(x) for x in bids], "a": [list(x) for x in asks]})


def rows(df):
    return sorted(map(tuple, df.collect()), key=repr)


def test_book_keeps_the_newest_word_on_each_price(spark):
    log = feed(spark, [
        (1, "trades", update(last=5, bids=[("10.0", "1"), ("9", "2"), ("8", "3"), ("7", "4"), ("6", "5"), ("5", "6")])),
        (2, "trades", update(last=7, bids=[("10", "0"), ("11", "1")], asks=[(10.5, 4), ("10.50", "6"), ("12", "x")])),
        (3, "trades", update(last=6, bids=[("10", "9"), ("9.00", "7")])),        # late: only what 7 left alone
        (4, "trades", update(last=6, bids=[("9", "8")])),                         # landed later, same id
        (5, "trades", update(symbol=None, last=9, bids=[("1", "1")])),
        (6, "trades", update(last=None, bids=[("1", "1")])),
        (7, "trades", '{"e":"depthUpdate","s":"B","u":1,"b":"none","a":[[1],{"0":1},[2,3]]}'),
    ])
    assert rows(depth.rebuild_futures_books(log)) == sorted([
        ("A", "ask", 1, 10.5, 6.0, 7, 2),                                         # bids above asks stay
        ("A", "bid", 1, 11.0, 1.0, 7, 2), ("A", "bid", 2, 9.0, 8.0, 6, 4), ("A", "bid", 3, 8.0, 3.0, 5, 1),
        ("A", "bid", 4, 7.0, 4.0, 5, 1), ("A", "bid", 5, 6.0, 5.0, 5, 1), ("A", "bid", 6, 5.0, 6.0, 5, 1),
        ("B", "ask", 1, 2.0, 3.0, 1, 7)], key=repr)


def test_gaps_do_not_depend_on_arrival_or_copies(spark):
    chain = [(10, 0), (20, 10), (30, 25), (40, 30), (50, 45), (60, 50)]
    messages = [update(last=u, before=p) for u, p in chain]
    messages += [update(symbol="B", last=15, before=1), update(last=70, before=None)]
    for seed in range(2):
        landed = messages + messages[:4]
        random.Random(seed).shuffle(landed)
        found = depth.depth_gaps(feed(spark, [(i, "trades", m) for i, m in enumerate(landed)]))
        assert rows(found.select("symbol", "previous_update_id", "pu", "last_update_id")) == [
            ("A", 20, 25, 30), ("A", 40, 45, 50)]


def test_neighbours_are_found_across_ranges(spark):
    keys = random.Random(3).sample(range(10_000), 700)
    df = spark.createDataFrame([(g, k) for g in "ab" for k in keys[: 400 if g == "a" else 700]], "g string, k long")
    got = {(r.g, r.k): r.before for r in key_before(df, "k", "before", within="g").collect()}
    for g, n in (("a", 400), ("b", 700)):
        order = sorted(keys[:n])
        assert [got[g, k] for k in order] == [None, *order[:-1]]


@pytest.mark.parametrize("start,length", [(0, 1), (59_999_999, 2), (3, 60_000_000), (7, 200_000_000_000),
                                          (86_400_000_000, 3 * 86_400_000_000), (3_540_000_000, 7_200_000_000)])
def test_window_parts_cover_a_window_once(spark, start, length):
    found = spark.range(1).select(F.inline(window_parts(F.lit(start), F.lit(start + length)))).collect()
    spans = sorted((r["from"], r["to"]) for r in found)
    assert spans[0][0] == start and spans[-1][1] == start + length
    assert all(a[1] == b[0] for a, b in zip(spans, spans[1:]))
    assert all(r.length in (0, r["to"] - r["from"]) and r.block % (r.length or 60_000_000) == 0 for r in found)


def test_exchange_candles_match_differ_or_lack_trades(spark):
    base = dt.datetime(2025, 2, 3, 23, 58, 30, tzinfo=dt.timezone.utc)
    rng = random.Random(1)
    trades = []
    for i in range(400):
        at = base + dt.timedelta(milliseconds=rng.randrange(7_300_000))
        trades.append(("aggTrade", at, "A", i, float(rng.randrange(1, 50)), 1.5, i, i + rng.randrange(3), at, False,
                       at.date(), i))
    trades.append(trades[5][:4] + (99.0,) + trades[5][5:-1] + (1000,))            # landed again: counts once
    trades = spark.createDataFrame(trades, AGG_TRADES)
    ms = int(base.timestamp() * 1000)
    once = dedupe_trades(trades).collect()

    def stated(seq, start, length, change=0.0, closed=True, symbol="A", interval="7m"):
        inside = sorted((t for t in once if ms + start <= t.trade_time.replace(tzinfo=dt.timezone.utc).timestamp() * 1000
                         < ms + start + length), key=lambda t: (t.trade_time, t.agg_trade_id, t.seq))
        price = [t.price for t in inside] or [1.0]
        k = {"t": ms + start, "T": ms + start + length - 1, "s": symbol, "i": interval, "x": closed, "o": price[0],
             "c": price[-1], "h": str(max(price)), "l": min(price), "v": 1.5 * len(inside) + change,
             "n": sum(t.last_trade_id - t.first_trade_id + 1 for t in inside)}
        return seq, "trades", json.dumps({"e": "kline", "E": 1, "s": symbol, "k": k})

    log = feed(spark, [stated(1, 12_345, 420_000), stated(2, 90_000, 3_600_000, interval="1h"),
                       stated(3, 0, 7_300_000, interval="all"), stated(4, 100, 777, interval="short"),
                       stated(5, 500_000, 420_000, change=9.0), stated(6, 500_000, 420_000),     # the later word holds
                       stated(7, 700_000, 420_000, change=0.1), stated(8, 1, 60_000, closed=False),
                       stated(9, 0, 60_000, symbol="B"), stated(10, -10 ** 10, 10 ** 12, interval="ages"),
                       stated(11, 8_000_000, 60_000, interval="after")])
    found = reconcile_klines(log, trades).orderBy("open_time").collect()
    sevens = [r.status for r in found if (r.symbol, r.interval) == ("A", "7m")]
    result = {r.interval if r.symbol == "A" else "B": r for r in found if (r.symbol, r.interval) != ("A", "7m")}
    short = any(ms + 100 <= t.trade_time.replace(tzinfo=dt.timezone.utc).timestamp() * 1000 < ms + 877 for t in once)
    assert {k: r.status for k, r in result.items()} == {
        "1h": "match", "all": "match", "ages": "match", "short": "match" if short else "no_trades",
        "after": "no_trades", "B": "no_trades"}
    assert (result["B"].own_open, result["B"].own_volume, result["B"].own_trade_count) == (None, 0.0, 0)
    assert sevens == ["match", "match", "differs"]
