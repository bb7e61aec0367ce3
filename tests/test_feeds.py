"""Routing, decoding and rejection of landing-log messages."""

from __future__ import annotations

from pyspark.sql import functions as F

from tests.messages import DROP, book, feed, trade
from tickframe.operators import feeds


def test_trade_decoding_accepts_quoted_and_bare_numbers(spark):
    log = feed(spark, [(1, "trades", trade()), (2, "trades", trade(p=104.0, q=3, a="2"))])
    rows = {r.seq: r for r in feeds.accepted_trades(feeds.decode_trades(log)).collect()}
    assert rows[1].price == 100.0 and rows[1].quantity == 1.0 and rows[1].agg_trade_id == 1
    assert rows[2].price == 104.0 and rows[2].quantity == 3.0 and rows[2].agg_trade_id == 2
    assert rows[1].trade_date.isoformat() == "2024-01-01"
    assert rows[1].event_type == "aggTrade" and rows[1].is_buyer_maker is False


def test_trade_rejections_are_per_message(spark):
    log = feed(spark, [
        (1, "trades", trade()),
        (2, "trades", trade(q=DROP)),                # missing quantity
        (3, "trades", trade(p="abc")),               # unconvertible price
        (4, "trades", trade(m=None)),                # null maker flag
        (5, "trades", trade(m="false")),             # text, not a JSON boolean
        (6, "trades", trade(E="n/a")),               # text event time
        (7, "trades", '{"e":"aggTrade","E":1'),      # truncated JSON
        (8, "trades", '{"e":"aggTrade","e":"x"}'),   # repeated key
        (9, "trades", '{"result":null,"id":1}'),     # no tag: ignored
        (10, "trades", trade(e="markPriceUpdate")),  # other kind: ignored
        (11, "trades", "[1,2,3]"),                   # JSON, but not an object
    ])
    decoded = {r.seq: r.reason for r in feeds.decode_trades(log).collect()}
    assert decoded == {1: None, 2: "bad_trade", 3: "bad_trade", 4: "bad_trade", 5: "bad_trade",
                       6: "bad_trade", 7: "invalid_json", 8: "invalid_json", 9: "ignored",
                       10: "ignored", 11: "invalid_json"}


def test_keys_differing_by_case_are_distinct(spark):
    msg = '{"e":"markPriceUpdate","E":1704067200000,"s":"BTCUSDT","p":"1.5","P":"9.9","i":"1.4","r":"0.0001","T":1704096000000}'
    row = feeds.decode_mark_price(feed(spark, [(1, "trades", msg)])).first()
    assert row.mark_price == 1.5 and row.estimated_settle_price == 1.4 and row.funding_rate == 0.0001
    assert row.event_time.timestamp() == 1704067200.0 and row.next_funding_time.timestamp() == 1704096000.0


def test_route_events_and_unknown(spark):
    log = feed(spark, [
        (1, "trades", trade()), (2, "trades", '{"e":"KLINE","x":1}'), (3, "trades", '{"e":5}'),
        (4, "trades", '{"E":"kline"}'), (5, "trades", "not json"), (6, "cn_stock", book()),
        (7, "trades", '{"e":"gridUpdate","pad":"' + "x" * 5000 + '"}'),
    ])
    routed = {r.seq: (r.event_type, r.kind) for r in feeds.route_events(log).collect()}
    assert routed == {1: ("aggTrade", "aggTrade"), 2: ("KLINE", "unknown"), 7: ("gridUpdate", "unknown")}
    unknown = {r.seq: r for r in feeds.unknown_events(log).collect()}
    assert set(unknown) == {2, 7} and len(unknown[7].data) > 5000


def test_book_flattening(spark):
    log = feed(spark, [
        (1, "cn_stock", book()), (2, "cn_stock", book(levels=4)), (3, "cn_stock", book(levels=10)),
        (4, "cn_stock", book(zero_bid=4)), (5, "cn_stock", '{"cmd_id":20003,"ret":200}'),
        (6, "cn_stock", '{"cmd_id":22003,"data":{}}'), (7, "cn_stock", '{"ret":429}'),
        (8, "cn_stock", '{"cmd_id":22999,"data":{"code":"x"'), (9, "cn_stock", book(tick="oops")),
        (10, "cn_stock", '{"cmd_id":"22999","data":{}}'),
    ])
    decoded = feeds.decode_books(log, host="h-0-1-0", tz="Asia/Shanghai")
    reasons = {r.seq: r.reason for r in decoded.collect()}
    assert reasons == {1: None, 2: "bad_book", 3: None, 4: None, 5: "ignored", 6: "ignored",
                       7: "ignored", 8: "invalid_json", 9: "bad_book", 10: "ignored"}
    rows = {r.seq: r for r in feeds.accepted_books(decoded).collect()}
    one = rows[1]
    assert (one.HostName, one.Symbol, one.LongTimestamp) == ("h-0-1-0", "600519.SH", 1704124800123)
    assert (one.Date, one.DateTimeStr) == ("2024-01-02", "2024-01-02 00:00:00.123")
    assert (one.BidPrice1, one.BidSize1, one.AskPrice5, one.AskSize5) == (10.04, 100.0, 10.09, 550.0)
    assert rows[3].BidPrice5 == rows[1].BidPrice5 and rows[4].BidPrice5 == 0.0
    utc = feeds.accepted_books(feeds.decode_books(log, host="h", tz="UTC")).where("seq = 1").first()
    assert (utc.Date, utc.DateTimeStr) == ("2024-01-01", "2024-01-01 16:00:00.123")


def test_accepted_rejected_ignored_partition_the_log(spark, sf_mid):
    from tickframe.sources.tables import read_table
    log = read_table(spark, sf_mid, "feed_log")
    for stream, decode in (("trades", feeds.decode_trades), ("cn_stock", feeds.decode_books)):
        counts = {r.reason: r["count"] for r in decode(log).groupBy("reason").count().collect()}
        assert sum(counts.values()) == log.where(F.col("stream") == stream).count()
    tags = feeds.feed_tag_counts(log)
    per_stream = {r.stream: r.n for r in tags.groupBy("stream").agg(F.sum("messages").alias("n")).collect()}
    assert per_stream == {r.stream: r["count"] for r in log.groupBy("stream").count().collect()}


def test_depth_updates_keep_first_five_entries(spark):
    bids = [[f"{1 - i / 100:.2f}", "2"] for i in range(8)]
    msg = ('{"e":"depthUpdate","E":1704067200000,"s":"X","U":1,"u":2,"pu":0,"b":'
           + str(bids).replace("'", '"') + ',"a":[["1.5","abc"]]}')
    empty = '{"e":"depthUpdate","E":1,"s":"Y","U":1,"u":2,"pu":0,"b":[],"a":[]}'
    rows = feeds.decode_depth_updates(feed(spark, [(1, "trades", msg), (2, "trades", empty)])).collect()
    assert sorted((r.side, r.level) for r in rows) == [("ask", 1)] + [("bid", i) for i in range(1, 6)]
    ask = [r for r in rows if r.side == "ask"][0]
    assert ask.price == 1.5 and ask.quantity is None


def test_decoders_keep_rows_with_bad_fields(spark):
    msg = '{"e":"kline","E":1,"s":"X","k":{"t":"bad","T":2,"s":"X","i":"1m","o":"1","c":"2","h":"3","l":"0.5","v":"9","n":4,"x":"true","q":"1","V":"2","Q":"3"}}'
    row = feeds.decode_klines(feed(spark, [(1, "trades", msg)])).first()
    assert row.open_time is None and row.close is not None and row.is_closed is None and row.trade_count == 4


def test_ingest_lag_against_exact_figures(spark, sf_small):
    from tickframe.operators.health import ingest_lag
    from tickframe.sources.tables import read_table
    log = read_table(spark, sf_small, "feed_log")
    got = {(r.stream, r.kind): r for r in ingest_lag(log).collect()}
    trades = feeds.classify(log).where("stream = 'trades'").select(
        "kind", (F.unix_millis("received_at") - F.try_variant_get("msg", "$.E", "bigint")).alias("lag"))
    exact = {}
    for r in trades.where("lag IS NOT NULL").collect():
        exact.setdefault(r.kind, []).append(r.lag)
    for kind, lags in exact.items():
        lags.sort()
        g = got[("trades", kind)]
        assert g.messages == len(lags) and g.max_lag_ms == lags[-1]
        assert g.p50_lag_ms in lags
        first, last = lags.index(g.p50_lag_ms), len(lags) - 1 - lags[::-1].index(g.p50_lag_ms)
        target, slack = (len(lags) - 1) / 2, len(lags) * 0.01 + 1
        assert first - slack <= target <= last + slack
