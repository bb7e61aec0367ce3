"""Streams over a log that the library landed itself, and bursts of liquidations.  All messages are made up for the tests."""

from __future__ import annotations

import datetime as dt
import json
import os
import random

from pyspark.sql import functions as F

from tests.messages import feed, trade
from tickframe.operators import feeds
from tickframe.sources.landing import land_raw_feed, read_log
from tickframe.sources.writers import read_trades
from tickframe.streaming import ingest
from tickframe.streaming.increments import LEDGER, deliver_feed, read_delivered
from tickframe.streaming.liquidations import read_bursts, stream_liquidation_bursts


def land(spark, scratch, seqs, files=3):
    """Land messages of these seqs, dealt over several incoming files in no order."""
    rows = spark.createDataFrame([(s, trade(a=s)) for s in seqs], "seq long, data string")
    rows.repartition(files).write.mode("append").json(os.path.join(scratch, "incoming"))
    log = os.path.join(scratch, "log")
    land_raw_feed(spark, os.path.join(scratch, "incoming"), "trades", log, os.path.join(scratch, "landing")).awaitTermination()
    return log


def test_streams_pass_over_files_that_landing_never_committed(spark, scratch):
    log = land(spark, scratch, range(20))
    read_log(spark, log).limit(5).withColumn("seq", F.col("seq") + 500).coalesce(1).write.parquet(os.path.join(scratch, "stray"))
    stray = next(n for n in os.listdir(os.path.join(scratch, "stray")) if n.startswith("part-"))
    os.link(os.path.join(scratch, "stray", stray), os.path.join(log, stray))  # as an attempt that failed leaves it
    table, out = os.path.join(scratch, "trades"), os.path.join(scratch, "delivered")
    ingest.ingest_trade_stream(spark, log, table, os.path.join(scratch, "bad"), os.path.join(scratch, "a")).awaitTermination()
    deliver_feed(spark, log, out, os.path.join(scratch, "b")).awaitTermination()
    expected = sorted(r.seq for r in feeds.normalize_trades(read_log(spark, log)).collect())
    assert expected == list(range(20))
    assert sorted(r.seq for r in read_trades(spark, table).collect()) == expected
    assert sorted(r.seq for r in read_delivered(spark, out).collect()) == expected


def test_landed_log_is_delivered_in_seq_order_over_many_triggers(spark, scratch):
    out, checkpoint = os.path.join(scratch, "delivered"), os.path.join(scratch, "checkpoint")
    for first, last in ((0, 23), (23, 24), (24, 61)):
        log = land(spark, scratch, range(first, last))
        deliver_feed(spark, log, out, checkpoint, batch_size=7).awaitTermination()
        found = [(r.seq, r.batch) for r in read_delivered(spark, out).orderBy("seq").collect()]
        batches = [b for _, b in found]
        assert [s for s, _ in found] == list(range(last))
        assert batches == sorted(batches) and max(map(batches.count, batches)) <= 7
    ledgers = sorted(os.listdir(os.path.join(out, LEDGER)), key=lambda n: int(n.rsplit("-", 1)[1]))
    newest = spark.read.parquet(os.path.join(out, LEDGER, ledgers[-1])).collect()
    assert len(ledgers) == 3 and [(r.stream, r.next_batch, r.last_seq) for r in newest] == [("trades", batches[-1] + 1, 60)]


MINUTE = 60_000
START = int(dt.datetime(2025, 2, 3, 22, tzinfo=dt.timezone.utc).timestamp() * 1000)


def order(at, symbol="A", side="SELL", price=2.0, quantity=3.0):
    return json.dumps({"e": "liquidationOrder", "E": at, "o": {"s": symbol, "S": side, "p": price, "q": quantity, "T": at}})


def expected_bursts(messages, quiet):
    """By hand: sort each symbol's distinct orders and cut where the quiet time has passed."""
    orders = {}
    for message in set(messages):
        o = json.loads(message)["o"]
        if None not in (o["s"], o["T"], o["p"], o["q"]):
            orders.setdefault(o["s"], []).append((o["T"], o["S"], o["p"], o["q"]))
    bursts = []
    for symbol, found in orders.items():
        found.sort()
        runs = [[found[0]]]
        for before, this in zip(found, found[1:]):
            if this[0] - before[0] < quiet * MINUTE:
                runs[-1].append(this)
            else:
                runs.append([this])
        for run in runs:
            value = {s: sum(p * q for _, side, p, q in run if side == s) for s in ("SELL", "BUY")}
            bursts.append((symbol, run[0][0], run[-1][0], len(run), min(r[2] for r in run), max(r[2] for r in run),
                           value["SELL"], value["BUY"]))
    return sorted(bursts)


def test_bursts_equal_brute_force_with_late_and_repeated_orders(spark, scratch):
    rng = random.Random(5)
    messages = [order(START), order(START + 30 * MINUTE), order(START + 60 * MINUTE - 1), order(START + 90 * MINUTE - 2),
                order(START, symbol="B", side="sell"), order(START, symbol=None), order(START, price=None)]
    messages += [order(START + rng.randrange(2000) * MINUTE, rng.choice("ABC"), rng.choice(["SELL", "BUY"]),
                       float(rng.randrange(1, 9)), 0.5) for _ in range(150)]
    landed = messages + rng.sample(messages, 30)
    rng.shuffle(landed)
    log, root, checkpoint = (os.path.join(scratch, p) for p in ("log", "bursts", "checkpoint"))
    for part in range(3):
        rows = [(i, "trades", m) for i, m in enumerate(landed) if i % 3 == part]
        feed(spark, rows).coalesce(1).write.mode("append").parquet(log)
        stream_liquidation_bursts(spark, log, root, checkpoint).awaitTermination()
        so_far = [m for i, m in enumerate(landed) if i % 3 <= part]
        got = read_bursts(spark, root).select(
            "symbol", F.unix_millis("start_time"), F.unix_millis("end_time"), "orders", "low_price", "high_price",
            "sell_value", "buy_value")
        assert sorted(map(tuple, got.collect())) == expected_bursts(so_far, 30)
