"""Hand-made feed messages for unit tests (invented values, not captured traffic)."""

from __future__ import annotations

import json

TRADE = {"e": "aggTrade", "E": 1704067200105, "s": "BTCUSDT", "a": 1, "p": "100.00", "q": "1.0",
         "f": 10, "l": 11, "T": 1704067200100, "m": False}


def trade(**changes) -> str:
    msg = dict(TRADE)
    for k, v in changes.items():
        if v is _DROP:
            msg.pop(k)
        else:
            msg[k] = v
    return json.dumps(msg)


_DROP = object()
DROP = _DROP


def book(levels: int = 5, cmd_id=22999, code="600519.SH", tick="1704124800123", zero_bid: int | None = None) -> str:
    bids = [{"price": f"{10.04 - 0.01 * i:.2f}", "volume": str(100 * (i + 1))} for i in range(levels)]
    asks = [{"price": f"{10.05 + 0.01 * i:.2f}", "volume": str(150 + 100 * i)} for i in range(levels)]
    if zero_bid is not None:
        bids[zero_bid] = {"price": "0", "volume": "0"}
    return json.dumps({"cmd_id": cmd_id, "data": {"code": code, "tick_time": tick, "bids": bids, "asks": asks}})


def feed(spark, rows: list[tuple[int, str, str]]):
    """A landing-log DataFrame from (seq, stream, data) triples."""
    import datetime as dt
    at = dt.datetime(2024, 1, 1, tzinfo=dt.timezone.utc)
    return spark.createDataFrame([(s, st, at, d) for s, st, d in rows],
                                 "seq long, stream string, received_at timestamp, data string")
