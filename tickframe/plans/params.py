"""Parameters of the ready-to-run jobs, and the instants derived from the data."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickframe.operators.books import newest_of_symbol

# The futures symbol the single-symbol jobs report on, given in lower case
# to show that the argument is upper-cased.
SYMBOL = "axousdt"
# Trailing window of the statistics jobs, in minutes (one day).
STATS_MINUTES = 1440
# Trailing window of the trailing-trades selection, in minutes.
TRAILING_MINUTES = 60
LATEST_TRADES = 100
LATEST_BOOKS = 100
OVERVIEW_BOOKS = 20
KLINE_INTERVAL = "1h"
# The storage database the catalog reports describe.
DATABASE = "futures_store"
LEADERBOARD_PAGE = 2
PAGE_SIZE = 20
RETAIN_MAX_SIZE = 1000
INCREMENT_STREAM = "trades"
INCREMENT_BATCH = 100
STORING_HOST = "ingest-node-0-1-0"
BOOK_TZ = "UTC"


def end_of_trades(trades: DataFrame) -> dt.datetime:
    """The start of the minute after the latest stored trade: a repeatable as_of.

    The newest ``trade_date`` is found first, from the partitions' names where
    the table has them, and times are read from that date alone.
    """
    newest = trades.agg(F.max("trade_date")).first()[0]
    if newest is not None:
        trades = trades.where(F.col("trade_date") == F.lit(newest))
    # Read the instant as epoch microseconds: collected timestamps would be
    # rendered in the Python process's local zone.
    micros = trades.agg(F.max(F.unix_micros("trade_time"))).first()[0]
    epoch = dt.datetime(1970, 1, 1, tzinfo=dt.timezone.utc)
    if micros is None:
        return epoch
    latest = epoch + dt.timedelta(microseconds=micros)
    return latest.replace(second=0, microsecond=0) + dt.timedelta(minutes=1)


def newest_book_symbol(books: DataFrame) -> str | None:
    """Symbol of the newest stored snapshot (by LongTimestamp, seq, HostName)."""
    row = books.orderBy(*newest_of_symbol()).select("Symbol").first()
    return row[0] if row else None


def first_username(users: DataFrame) -> str | None:
    """Name of the user with the smallest id."""
    row = users.orderBy("id").select("username").first()
    return row[0] if row else None
