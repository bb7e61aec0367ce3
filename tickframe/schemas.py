"""Declared schemas of the stored market tables and the landing log.

Streams and partitioned reads always pass these, so no file is sampled for
inference and partition columns keep their declared types (``Date`` stays
text, ``trade_date`` is a date).
"""

from pyspark.sql import types as T

FEED_LOG = T.StructType([
    T.StructField("seq", T.LongType()),
    T.StructField("stream", T.StringType()),
    T.StructField("received_at", T.TimestampType()),
    T.StructField("data", T.StringType()),
])

# The ten trade columns served to readers, in table order.
TRADE_COLUMNS = [
    "event_type", "event_time", "symbol", "agg_trade_id", "price", "quantity",
    "first_trade_id", "last_trade_id", "trade_time", "is_buyer_maker",
]

AGG_TRADES = T.StructType([
    T.StructField("event_type", T.StringType()),
    T.StructField("event_time", T.TimestampType()),
    T.StructField("symbol", T.StringType()),
    T.StructField("agg_trade_id", T.LongType()),
    T.StructField("price", T.DoubleType()),
    T.StructField("quantity", T.DoubleType()),
    T.StructField("first_trade_id", T.LongType()),
    T.StructField("last_trade_id", T.LongType()),
    T.StructField("trade_time", T.TimestampType()),
    T.StructField("is_buyer_maker", T.BooleanType()),
    T.StructField("trade_date", T.DateType()),
    T.StructField("seq", T.LongType()),
])

LEVELS = range(1, 6)
BOOK_PRICE_SIZE_COLUMNS = (
    [f"BidPrice{i}" for i in LEVELS] + [f"AskPrice{i}" for i in LEVELS]
    + [f"BidSize{i}" for i in LEVELS] + [f"AskSize{i}" for i in LEVELS]
)
# The 25 stored book columns, in table order.
BOOK_COLUMNS = ["HostName", "Date", "DateTimeStr", "LongTimestamp", "Symbol"] + BOOK_PRICE_SIZE_COLUMNS

BOOK_SNAPSHOTS = T.StructType(
    [
        T.StructField("HostName", T.StringType()),
        T.StructField("Date", T.StringType()),
        T.StructField("DateTimeStr", T.StringType()),
        T.StructField("LongTimestamp", T.LongType()),
        T.StructField("Symbol", T.StringType()),
    ]
    + [T.StructField(c, T.DoubleType()) for c in BOOK_PRICE_SIZE_COLUMNS]
    + [T.StructField("seq", T.LongType())]
)

# The 16 fields of an exchange 24-hour ticker, in the exchange's order.
TICKER_FIELDS = T.StructType(
    [T.StructField(c, T.StringType()) for c in (
        "symbol", "priceChange", "priceChangePercent", "weightedAvgPrice",
        "lastPrice", "lastQty", "openPrice", "highPrice", "lowPrice",
        "volume", "quoteVolume")]
    + [T.StructField(c, T.LongType()) for c in ("openTime", "closeTime", "firstId", "lastId", "count")]
)

TICKER_SNAPSHOTS = T.StructType([T.StructField("captured_at", T.TimestampType())] + TICKER_FIELDS.fields)

USERS = T.StructType([
    T.StructField("id", T.LongType()),
    T.StructField("username", T.StringType()),
])

SIGNUP_REQUESTS = T.StructType([
    T.StructField("request_id", T.LongType()),
    T.StructField("username", T.StringType()),
    T.StructField("requested_at", T.TimestampType()),
    T.StructField("client_ip", T.StringType()),
])

SYMBOL_NAMES = T.StructType([
    T.StructField("Symbol", T.StringType()),
    T.StructField("Name", T.StringType()),
])

WATCHLIST = T.StructType([
    T.StructField("symbol", T.StringType()),
    T.StructField("feed", T.StringType()),
    T.StructField("depth_level", T.LongType()),
    T.StructField("added_at", T.TimestampType()),
])

STORAGE_CATALOG = T.StructType(
    [T.StructField(c, T.StringType()) for c in ("host_name", "database", "table", "partition", "name")]
    + [T.StructField("active", T.BooleanType()), T.StructField("partition_id", T.StringType()),
       T.StructField("rows", T.LongType()), T.StructField("disk_name", T.StringType())]
    + [T.StructField(c, T.LongType()) for c in (
        "data_compressed_bytes", "data_uncompressed_bytes", "marks_bytes", "bytes_on_disk")]
    + [T.StructField("modification_time", T.TimestampType())]
)

TABLES = {
    "feed_log": FEED_LOG,
    "agg_trades": AGG_TRADES,
    "book_snapshots": BOOK_SNAPSHOTS,
    "ticker_snapshots": TICKER_SNAPSHOTS,
    "users": USERS,
    "signup_requests": SIGNUP_REQUESTS,
    "symbol_names": SYMBOL_NAMES,
    "watchlist": WATCHLIST,
    "storage_catalog": STORAGE_CATALOG,
}
