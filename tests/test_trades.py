"""Trade queries on hand-made trades (invented values)."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from tickframe.operators import trades
from tickframe.schemas import AGG_TRADES

UTC = dt.timezone.utc


def ts(s: str) -> dt.datetime:
    return dt.datetime.fromisoformat(s).replace(tzinfo=UTC)


def make_trades(spark, rows):
    """rows: (symbol, id, price, qty, first, last, trade_time, maker, seq)."""
    full = [("aggTrade", t + dt.timedelta(milliseconds=5), s, a, p, q, f, l, t, m, t.date(), seq)
            for s, a, p, q, f, l, t, m, seq in rows]
    return spark.createDataFrame(full, AGG_TRADES)


@pytest.fixture
def three(spark):
    return make_trades(spark, [
        ("BTCUSDT", 1, 100.0, 1.0, 10, 11, ts("2024-01-01 00:00:00.100"), False, 1),
        ("BTCUSDT", 2, 104.0, 3.0, 12, 12, ts("2024-01-01 00:00:30"), True, 2),
        ("BTCUSDT", 3, 99.0, 0.5, 13, 15, ts("2024-01-01 00:00:30"), False, 3),
    ])


AS_OF = ts("2024-01-01 00:01:00")


def test_latest_trades_order_and_case(three):
    out = trades.latest_trades(three, "btcusdt", 100).orderBy("rank").collect()
    assert [(r["rank"], r.agg_trade_id) for r in out] == [(1, 3), (2, 2), (3, 1)]
    assert trades.latest_trades(three, "btcusdt", 2).count() == 2


def test_trade_statistics(three):
    r = trades.trade_statistics(three, "btcusdt", AS_OF, 5).first()
    assert (r.symbol, r.interval_minutes, r.avg_price, r.volume, r.trade_count, r.low_price, r.high_price) == \
        ("BTCUSDT", 5, 101.0, 4.5, 3, 99.0, 104.0)


def test_trade_statistics_empty_window_gives_one_row(three):
    r = trades.trade_statistics(three, "ETHUSDT", AS_OF, 5).collect()
    assert len(r) == 1 and r[0].trade_count == 0 and r[0].avg_price is None and r[0].volume is None


def test_trailing_window_includes_both_ends(spark, three):
    # The first trade is exactly 59.9 s before as_of; a window ending 100 ms earlier still holds it.
    edge = ts("2024-01-01 00:01:00.100")
    assert trades.filter_trailing(three, edge, 1).count() == 3
    assert trades.filter_trailing(three, edge + dt.timedelta(milliseconds=1), 1).count() == 2


def test_dedupe_keeps_earliest_copy_and_is_idempotent(spark):
    t0 = ts("2024-01-02 10:00:00")
    rows = make_trades(spark, [
        ("X", 7, 1.0, 1.0, 1, 1, t0, False, 20), ("X", 7, 1.0, 1.0, 1, 1, t0, False, 9),
        ("X", 7, 1.0, 1.0, 1, 1, t0, False, 9), ("Y", 7, 2.0, 1.0, 1, 1, t0, True, 30),
    ])
    once = trades.dedupe_trades(rows)
    assert sorted((r.symbol, r.seq) for r in once.collect()) == [("X", 9), ("Y", 30)]
    assert sorted(once.collect()) == sorted(trades.dedupe_trades(once).select(*once.columns).collect())


def test_latest_per_symbol_equals_single_symbol(spark, sf_small):
    from tickframe.sources.tables import read_table
    t = read_table(spark, sf_small, "agg_trades")
    per = trades.latest_trades_per_symbol(t, 5)
    for sym in [r.symbol for r in t.select("symbol").distinct().limit(5).collect()]:
        one = trades.latest_trades(t, sym, 5).collect()
        assert sorted(one) == sorted(per.where(F.col("symbol") == sym).collect())


def brute_force_candle(rows, interval_start, interval_end):
    inside = sorted((r for r in rows if interval_start <= r.trade_time < interval_end),
                    key=lambda r: (r.trade_time, r.agg_trade_id, r.seq))
    return (inside[0].price, max(r.price for r in inside), min(r.price for r in inside), inside[-1].price,
            sum(r.quantity for r in inside), sum(r.last_trade_id - r.first_trade_id + 1 for r in inside))


def test_format_trades_limits_before_dropping(spark):
    from tests.messages import DROP, feed, trade
    log = feed(spark, [(1, "trades", trade(a=1)), (2, "trades", trade(a=2)), (3, "trades", trade(a=3, q=DROP)),
                       (4, "trades", '{"e":"bookTicker"}')])
    out = trades.format_trades(log, 2).collect()
    assert [(r["rank"], r.agg_trade_id) for r in out] == [(2, 2)]
    assert out[0].trade_time == "Mon, 01 Jan 2024 00:00:00 GMT"
