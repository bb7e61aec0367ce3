"""Routing and decoding of the landing log.

The log holds two streams: ``trades`` (futures feed, messages tagged by the
case-sensitive key ``e``) and ``cn_stock`` (stock books, tagged by an integer
``cmd_id``).  Each message is parsed once to a variant; routing, decoding and
rejection are column expressions over that variant, so a whole log is one
scan and one projection, with no shuffle and no Python evaluation.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tickframe.functions import json as J
from tickframe.functions.times import DATE, DATETIME_MS, from_epoch_ms, local_time_text, utc_date
from tickframe.schemas import BOOK_COLUMNS, LEVELS

TRADES_STREAM = "trades"
BOOKS_STREAM = "cn_stock"

# The ten event kinds of the futures feed, by their exact tag text.
KNOWN_KINDS = [
    "aggTrade", "markPriceUpdate", "kline", "depthUpdate", "bookTicker",
    "continuous_kline", "24hrMiniTicker", "24hrTicker", "liquidationOrder", "compositeIndex",
]
# Control frames of the stock feed: heartbeat reply and subscription reply.
HEARTBEAT_CMD_ID = 20003
SUBSCRIPTION_CMD_ID = 22003
CONTROL_CMD_IDS = [HEARTBEAT_CMD_ID, SUBSCRIPTION_CMD_ID]


def with_message(feed: DataFrame) -> DataFrame:
    """Add ``msg`` (the parsed variant) and ``is_object``."""
    msg = J.parse("data")
    return feed.withColumn("msg", msg).withColumn("is_object", J.is_object("data", F.col("msg")))


def settle(decoded: DataFrame) -> DataFrame:
    """The same rows, passed through a one-row generator.

    A filter on a decoded column (such as a reject reason) would otherwise
    be pushed below the projection that decodes it, with the parse inlined,
    so each message would be parsed again for every field the filter reads.
    Filters above this point see plain columns.
    """
    return decoded.select(F.inline(F.array(F.struct(*decoded.columns))))


def _msg() -> Column:
    return F.col("msg")


def tag() -> Column:
    """The futures tag ``e`` when it is a JSON string."""
    return J.string_value(_msg(), "$.e")


def event_kind(tag_col: Column) -> Column:
    return F.when(tag_col.isin(KNOWN_KINDS), tag_col).otherwise(F.lit("unknown"))


def is_book_frame() -> Column:
    """An object with an integer ``cmd_id`` that is not a control frame."""
    cmd = J.integer(_msg(), "$.cmd_id")
    return J.is_integer(_msg(), "$.cmd_id") & ~cmd.isin(CONTROL_CMD_IDS)


def classify(feed: DataFrame) -> DataFrame:
    """Give every landing message one ``kind``.

    trades: 'invalid_json', 'untagged' (no string key e), one of the ten known
    kinds, or 'unknown'.  cn_stock: 'invalid_json', 'untagged' (no integer
    cmd_id), 'heartbeat', 'subscription' or 'book'.  Other streams: 'other'.
    """
    df = with_message(feed)
    cmd = J.integer(_msg(), "$.cmd_id")
    trade_kind = F.when(tag().isNull(), F.lit("untagged")).otherwise(event_kind(tag()))
    book_kind = (
        F.when(~J.is_integer(_msg(), "$.cmd_id"), F.lit("untagged"))
        .when(cmd == HEARTBEAT_CMD_ID, F.lit("heartbeat"))
        .when(cmd == SUBSCRIPTION_CMD_ID, F.lit("subscription"))
        .otherwise(F.lit("book"))
    )
    kind = (
        F.when(~F.col("stream").isin(TRADES_STREAM, BOOKS_STREAM), F.lit("other"))
        .when(~F.col("is_object"), F.lit("invalid_json"))
        .when(F.col("stream") == TRADES_STREAM, trade_kind)
        .otherwise(book_kind)
    )
    return df.withColumn("kind", kind)


def route_events(feed: DataFrame) -> DataFrame:
    """Tagged futures messages with their tag and kind; untagged and invalid ones are dropped.

    Columns: seq, event_type, kind, data.
    """
    df = settle(with_message(feed.where(F.col("stream") == TRADES_STREAM)))
    return (df.where(F.col("is_object"))
            .withColumn("event_type", tag())
            .where(F.col("event_type").isNotNull())
            .select("seq", "event_type", event_kind(F.col("event_type")).alias("kind"), "data"))


def unknown_events(feed: DataFrame) -> DataFrame:
    """Tagged futures messages of no known kind: seq, event_type, data (untouched)."""
    return route_events(feed).where(F.col("kind") == "unknown").select("seq", "event_type", "data")


def messages_of_kind(feed: DataFrame, kind: str) -> DataFrame:
    """Futures messages whose tag equals ``kind`` exactly, with ``msg`` parsed."""
    df = settle(with_message(feed.where(F.col("stream") == TRADES_STREAM)))
    return df.where(F.col("is_object") & (J.text(_msg(), "$.e") == kind))


# Field lists of the futures decoders: (column, JSON path, kind).
MARK_PRICE_FIELDS = [
    ("event_time", "$.E", "time"), ("symbol", "$.s", "string"), ("mark_price", "$.p", "double"),
    ("estimated_settle_price", "$.i", "double"), ("funding_rate", "$.r", "double"),
    ("next_funding_time", "$.T", "time"),
]
KLINE_FIELDS = [
    ("event_time", "$.E", "time"), ("symbol", "$.s", "string"),
    ("open_time", "$.k.t", "time"), ("close_time", "$.k.T", "time"), ("kline_symbol", "$.k.s", "string"),
    ("interval", "$.k.i", "string"), ("first_trade_id", "$.k.f", "long"), ("last_trade_id", "$.k.L", "long"),
    ("open", "$.k.o", "double"), ("close", "$.k.c", "double"), ("high", "$.k.h", "double"),
    ("low", "$.k.l", "double"), ("volume", "$.k.v", "double"), ("trade_count", "$.k.n", "long"),
    ("is_closed", "$.k.x", "bool"), ("quote_volume", "$.k.q", "double"),
    ("taker_buy_volume", "$.k.V", "double"), ("taker_buy_quote_volume", "$.k.Q", "double"),
]
BOOK_TICKER_FIELDS = [
    ("update_id", "$.u", "long"), ("symbol", "$.s", "string"), ("bid_price", "$.b", "double"),
    ("bid_size", "$.B", "double"), ("ask_price", "$.a", "double"), ("ask_size", "$.A", "double"),
]
CONTINUOUS_KLINE_FIELDS = [
    ("event_time", "$.E", "time"), ("pair", "$.ps", "string"), ("contract_type", "$.ct", "string"),
    ("open_time", "$.k.t", "time"), ("close_time", "$.k.T", "time"), ("interval", "$.k.i", "string"),
    ("open", "$.k.o", "double"), ("close", "$.k.c", "double"), ("high", "$.k.h", "double"),
    ("low", "$.k.l", "double"), ("volume", "$.k.v", "double"), ("quote_volume", "$.k.q", "double"),
]
MINI_TICKER_FIELDS = [
    ("event_time", "$.E", "time"), ("symbol", "$.s", "string"), ("close", "$.c", "double"),
    ("open", "$.o", "double"), ("high", "$.h", "double"), ("low", "$.l", "double"),
    ("volume", "$.v", "double"), ("quote_volume", "$.q", "double"),
]
TICKER_FIELDS = MINI_TICKER_FIELDS + [
    ("price_change", "$.p", "double"), ("price_change_percent", "$.P", "double"),
    ("weighted_avg_price", "$.w", "double"), ("last_quantity", "$.Q", "double"),
    ("open_time", "$.O", "time"), ("close_time", "$.C", "time"), ("first_trade_id", "$.F", "long"),
    ("last_trade_id", "$.L", "long"), ("trade_count", "$.n", "long"),
]
LIQUIDATION_FIELDS = [
    ("event_time", "$.E", "time"), ("symbol", "$.o.s", "string"), ("side", "$.o.S", "string"),
    ("order_type", "$.o.o", "string"), ("liquidation_type", "$.o.f", "string"),
    ("price", "$.o.p", "double"), ("quantity", "$.o.q", "double"), ("trade_time", "$.o.T", "time"),
]
COMPOSITE_INDEX_FIELDS = [
    ("event_time", "$.E", "time"), ("symbol", "$.s", "string"), ("index_price", "$.p", "double"),
]


def decode_fields(feed: DataFrame, kind: str, fields: list[tuple[str, str, str]]) -> DataFrame:
    """One typed row per message of ``kind``: seq plus the listed fields.

    A missing or unconvertible field is NULL and the row is kept.
    """
    df = messages_of_kind(feed, kind)
    return df.select("seq", *[J.field(_msg(), path, k).alias(name) for name, path, k in fields])


def decode_mark_price(feed: DataFrame) -> DataFrame:
    return decode_fields(feed, "markPriceUpdate", MARK_PRICE_FIELDS)


def decode_klines(feed: DataFrame) -> DataFrame:
    return decode_fields(feed, "kline", KLINE_FIELDS)


def decode_book_tickers(feed: DataFrame) -> DataFrame:
    return decode_fields(feed, "bookTicker", BOOK_TICKER_FIELDS)


def decode_continuous_klines(feed: DataFrame) -> DataFrame:
    return decode_fields(feed, "continuous_kline", CONTINUOUS_KLINE_FIELDS)


def decode_mini_tickers(feed: DataFrame) -> DataFrame:
    return decode_fields(feed, "24hrMiniTicker", MINI_TICKER_FIELDS)


def decode_tickers(feed: DataFrame) -> DataFrame:
    return decode_fields(feed, "24hrTicker", TICKER_FIELDS)


def decode_liquidations(feed: DataFrame) -> DataFrame:
    return decode_fields(feed, "liquidationOrder", LIQUIDATION_FIELDS)


def decode_composite_index(feed: DataFrame) -> DataFrame:
    return decode_fields(feed, "compositeIndex", COMPOSITE_INDEX_FIELDS)


DEPTH_LEVELS = 5


def decode_depth_updates(feed: DataFrame) -> DataFrame:
    """One row per (message, side, level) for the first five entries of b and a.

    Entries are ``[price, quantity]`` pairs; later entries are ignored and a
    message with both arrays empty gives no row.
    """
    df = messages_of_kind(feed, "depthUpdate")
    m = _msg()
    entries = []
    for side, key in (("bid", "b"), ("ask", "a")):
        for i in range(DEPTH_LEVELS):
            path = f"$.{key}[{i}]"
            entries.append(F.struct(
                F.lit(side).alias("side"), F.lit(i + 1).alias("level"),
                J.number(m, f"{path}[0]").alias("price"), J.number(m, f"{path}[1]").alias("quantity"),
                J.present(m, path).alias("present"),
            ))
    slots = F.filter(F.array(*entries), lambda e: e["present"])
    return (df.select(
                "seq", J.epoch_ms(m, "$.E").alias("event_time"), J.text(m, "$.s").alias("symbol"),
                J.integer(m, "$.U").alias("first_update_id"), J.integer(m, "$.u").alias("last_update_id"),
                J.integer(m, "$.pu").alias("pu"), F.inline(slots))
            .select("seq", "event_time", "symbol", "first_update_id", "last_update_id", "pu",
                    "side", "level", "price", "quantity"))


# ---------------------------------------------------------------- trades

# Wire keys of an aggregate trade and their stored columns.
TRADE_WIRE_FIELDS = [
    ("event_type", "$.e", "string"), ("event_time", "$.E", "time"), ("symbol", "$.s", "string"),
    ("agg_trade_id", "$.a", "long"), ("price", "$.p", "double"), ("quantity", "$.q", "double"),
    ("first_trade_id", "$.f", "long"), ("last_trade_id", "$.l", "long"), ("trade_time", "$.T", "time"),
    ("is_buyer_maker", "$.m", "bool"),
]
STORED_TRADE_COLUMNS = [c for c, _, _ in TRADE_WIRE_FIELDS] + ["trade_date", "seq"]


def trade_columns() -> list[Column]:
    return [J.field(_msg(), path, k).alias(name) for name, path, k in TRADE_WIRE_FIELDS]


def decode_trades(feed: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """Classify and decode the futures stream for trade ingest.

    Returns every trades-stream message with the stored trade columns and a
    ``reason``: NULL for an accepted aggregate trade, 'invalid_json',
    'bad_trade' (a field missing or unconvertible), or 'ignored' for
    untagged messages and other kinds.  Also carries ``stream``,
    ``received_at``, ``data`` and the columns named in ``keep``.
    """
    df = with_message(feed.where(F.col("stream") == TRADES_STREAM))
    df = df.select("seq", "stream", "received_at", "data", *keep, "is_object", "msg", *trade_columns())
    return settle(df.withColumn("reason", trade_reason([F.col(name) for name, _, _ in TRADE_WIRE_FIELDS]))
                  .withColumn("trade_date", utc_date("trade_time"))
                  .drop("msg", "is_object"))


def trade_reason(fields: list[Column] | None = None) -> Column:
    """Why trade ingest would not store a message (NULL when it would).

    ``fields`` are the decoded wire fields; by default they are decoded from
    the parsed message here.
    """
    if fields is None:
        fields = trade_columns()
    complete = F.lit(True)
    for c in fields:
        complete = complete & c.isNotNull()
    return (
        F.when(~F.col("is_object"), F.lit("invalid_json"))
        .when(F.coalesce(J.text(_msg(), "$.e"), F.lit("")) != "aggTrade", F.lit("ignored"))
        .when(~complete, F.lit("bad_trade"))
    )


def accepted_trades(decoded: DataFrame) -> DataFrame:
    """Stored-trade rows of ``decode_trades`` output (the 12 table columns)."""
    return decoded.where(F.col("reason").isNull()).select(*STORED_TRADE_COLUMNS)


def normalize_trades(feed: DataFrame) -> DataFrame:
    """The typed trade rows ingest stores from a landing log (rejects left out)."""
    return accepted_trades(decode_trades(feed))


# ---------------------------------------------------------------- books


def book_columns(tz: str) -> list[Column]:
    m = _msg()
    tick = J.integer(m, "$.data.tick_time")
    ts = from_epoch_ms(tick)
    cols = [
        local_time_text(ts, tz, DATE).alias("Date"),
        local_time_text(ts, tz, DATETIME_MS).alias("DateTimeStr"),
        tick.alias("LongTimestamp"),
        J.text(m, "$.data.code").alias("Symbol"),
    ]
    for side, key in (("Bid", "bids"), ("Ask", "asks")):
        for i in LEVELS:
            cols.append(J.number(m, f"$.data.{key}[{i - 1}].price").alias(f"{side}Price{i}"))
    for side, key in (("Bid", "bids"), ("Ask", "asks")):
        for i in LEVELS:
            cols.append(J.number(m, f"$.data.{key}[{i - 1}].volume").alias(f"{side}Size{i}"))
    return cols


def decode_books(feed: DataFrame, host: str | Column | None = None, tz: str = "UTC") -> DataFrame:
    """Classify and flatten the stock stream for book ingest.

    Every cn_stock message with the 25 book columns, ``seq`` and a ``reason``:
    NULL for an accepted book, 'invalid_json', 'bad_book' (code, tick time or
    any of the first five bid or ask prices and volumes missing or
    unconvertible, which includes fewer than five levels), or 'ignored' for
    control frames and objects without an integer cmd_id.  ``HostName`` is
    ``host``; ``Date`` and ``DateTimeStr`` are the tick time in zone ``tz``.
    """
    df = with_message(feed.where(F.col("stream") == BOOKS_STREAM))
    host_col = host if isinstance(host, Column) else F.lit(host).cast("string")
    df = df.select("seq", "stream", "received_at", "data", "is_object", "msg",
                   host_col.alias("HostName"), *book_columns(tz))
    reason = book_reason([F.col(name) for name in BOOK_COLUMNS if name != "HostName"])
    return settle(df.withColumn("reason", reason).drop("msg", "is_object"))


def book_reason(fields: list[Column] | None = None) -> Column:
    """Why book ingest would not store a message (NULL when it would).

    ``fields`` are the decoded book columns; by default they are decoded from
    the parsed message here.  The zone of the date text does not change
    whether a book is complete.
    """
    if fields is None:
        fields = book_columns("UTC")
    complete = F.lit(True)
    for c in fields:
        complete = complete & c.isNotNull()
    return (
        F.when(~F.col("is_object"), F.lit("invalid_json"))
        .when(~is_book_frame(), F.lit("ignored"))
        .when(~complete, F.lit("bad_book"))
    )


def accepted_books(decoded: DataFrame) -> DataFrame:
    """Stored-book rows of ``decode_books`` output (25 columns plus seq)."""
    return decoded.where(F.col("reason").isNull()).select(*BOOK_COLUMNS, "seq")


def flatten_books(feed: DataFrame, host: str | Column | None = None, tz: str = "UTC") -> DataFrame:
    """The 25-column book rows ingest stores from a landing log (rejects left out)."""
    return accepted_books(decode_books(feed, host, tz))


def drop_control_frames(feed: DataFrame) -> DataFrame:
    """Stock-stream messages with an integer ``cmd_id`` other than the control replies, and that id."""
    df = settle(with_message(feed.where(F.col("stream") == BOOKS_STREAM)))
    kept = df.where(F.col("is_object") & is_book_frame())
    return kept.withColumn("cmd_id", J.integer(_msg(), "$.cmd_id")).drop("msg", "is_object")


REJECT_COLUMNS = ["seq", "stream", "reason", "data"]


def rejects(decoded: DataFrame) -> DataFrame:
    """Rejected rows of a decoder output: seq, stream, reason, data."""
    return decoded.where(F.col("reason").isNotNull() & (F.col("reason") != "ignored")).select(*REJECT_COLUMNS)


def rejected_records(feed: DataFrame) -> DataFrame:
    """Every landing message that trade or book ingest rejects, with a reason.

    One scan and one projection over both streams: each message gets the
    reason of the decoder of its own stream, the same reasons the two
    ingest jobs write to their quarantine.
    """
    df = with_message(feed.where(F.col("stream").isin(TRADES_STREAM, BOOKS_STREAM)))
    reason = (F.when(F.col("stream") == TRADES_STREAM, trade_reason())
              .otherwise(book_reason()))
    return rejects(settle(df.select(*REJECT_COLUMNS[:2], reason.alias("reason"), "data")))


def feed_tag_counts(feed: DataFrame) -> DataFrame:
    """Messages per (stream, kind), with the seq range of each."""
    return (classify(feed).groupBy("stream", "kind")
            .agg(F.count(F.lit(1)).alias("messages"), F.min("seq").alias("first_seq"),
                 F.max("seq").alias("last_seq")))


def latest_mark_prices(feed: DataFrame) -> DataFrame:
    """Newest decoded mark price of every symbol (greatest event_time, then seq)."""
    from pyspark.sql import Window
    marks = decode_mark_price(feed).where(F.col("symbol").isNotNull() & F.col("event_time").isNotNull())
    w = Window.partitionBy("symbol").orderBy(F.desc("event_time"), F.desc("seq"))
    return (marks.withColumn("_rn", F.row_number().over(w)).where(F.col("_rn") == 1)
            .select("symbol", "event_time", "mark_price", "estimated_settle_price",
                    "funding_rate", "next_funding_time", "seq"))
