"""Queries over stored stock order books: names, ladders, latest snapshots,
per-server distribution and the watchlist filter."""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tickframe.functions.labels import server_label
from tickframe.functions.times import DATE, DATETIME_MS, from_epoch_ms, local_time_text
from tickframe.operators.ordering import since_newest
from tickframe.operators.trades import rank_rows
from tickframe.schemas import BOOK_COLUMNS, LEVELS

UNKNOWN_NAME = "Unknown"
# Newest-first order of book snapshots across symbols (text order of DateTimeStr).
def newest_books() -> list[Column]:
    return [F.desc("DateTimeStr"), F.asc("Symbol"), F.asc("HostName"), F.asc("seq")]
# Newest snapshot of one symbol: greatest LongTimestamp, then greatest seq, then least HostName.
def newest_of_symbol() -> list[Column]:
    return [F.desc("LongTimestamp"), F.desc("seq"), F.asc("HostName")]


def enrich_symbol_names(books: DataFrame, names: DataFrame) -> DataFrame:
    """Add ``Name`` by exact Symbol, defaulting to 'Unknown'.

    A left equi-join: Spark broadcasts the names when their estimated size
    is under the broadcast threshold and falls back to a shuffle join above it.
    """
    lookup = names.select(F.col("Symbol").alias("_sym"), F.col("Name").alias("_name"))
    joined = books.join(lookup, books["Symbol"] == lookup["_sym"], "left")
    return joined.withColumn("Name", F.coalesce(F.col("_name"), F.lit(UNKNOWN_NAME))).drop("_sym", "_name")


LADDER_COLUMNS = ["side", "level", "position", "price", "size"]


def ladder_slots() -> Column:
    """The ten (side, level, position, price, size) slots of a wide snapshot, in ladder order:
    asks level 5 down to 1, then bids 1 to 5; only positive prices."""
    slots = []
    for position, level in enumerate(reversed(LEVELS), start=1):
        slots.append(F.struct(F.lit("ask").alias("side"), F.lit(level).alias("level"),
                              F.lit(position).alias("position"),
                              F.col(f"AskPrice{level}").alias("price"), F.col(f"AskSize{level}").alias("size")))
    for level in LEVELS:
        slots.append(F.struct(F.lit("bid").alias("side"), F.lit(level).alias("level"),
                              F.lit(5 + level).alias("position"),
                              F.col(f"BidPrice{level}").alias("price"), F.col(f"BidSize{level}").alias("size")))
    return F.filter(F.array(*slots), lambda s: s["price"] > 0)


def book_ladder(books: DataFrame) -> DataFrame:
    """One ladder row per positive-priced level of every snapshot."""
    return books.select("seq", "HostName", "Symbol", "LongTimestamp", F.inline(ladder_slots()))


def latest_books(books: DataFrame, n: int = 100) -> DataFrame:
    """Newest ``n`` snapshots across all symbols; rank from 1; without seq."""
    return rank_rows(since_newest(books, "DateTimeStr", n), newest_books(), n).select("rank", *BOOK_COLUMNS)


def latest_book_per_symbol(books: DataFrame, names: DataFrame) -> DataFrame:
    """The newest snapshot of every symbol with its name (25 columns plus Name)."""
    w = Window.partitionBy("Symbol").orderBy(*newest_of_symbol())
    newest = books.withColumn("_rn", F.row_number().over(w)).where(F.col("_rn") == 1)
    return enrich_symbol_names(newest.select(*BOOK_COLUMNS), names)


def symbol_ladder(books: DataFrame, symbol: str) -> DataFrame:
    """Ladder of one stock's newest snapshot (exact symbol text)."""
    newest = books.where(F.col("Symbol") == F.lit(symbol)).orderBy(*newest_of_symbol()).limit(1)
    return newest.select("LongTimestamp", F.inline(ladder_slots())).select(
        "position", "side", "level", "price", "size", "LongTimestamp")


def data_distribution(books: DataFrame, by: str = "HostName") -> DataFrame:
    """Rows per server with the least and greatest Date (as text), ordered by server.

    Rows are first counted per (server, Date), a hash aggregation whose
    buffers are fixed-width; the text minimum and maximum are then taken over
    those few (server, Date) rows instead of sorting the whole table by server.
    """
    per_day = books.groupBy(F.col(by).alias("server"), "Date").agg(F.count(F.lit(1)).alias("_n"))
    return (per_day.groupBy("server")
            .agg(F.sum("_n").alias("row_count"), F.min("Date").alias("min_date"),
                 F.max("Date").alias("max_date"))
            .orderBy("server"))


OVERVIEW_COLUMNS = ["rank", "HostName", "Date", "DateTimeStr", "LongTimestamp", "Symbol", "Name"] + BOOK_COLUMNS[5:]


class BookOverview(NamedTuple):
    book: DataFrame
    stat: DataFrame


def book_overview(books: DataFrame, names: DataFrame, n: int = 20) -> BookOverview:
    """The book page: newest ``n`` snapshots with names and server labels,
    alongside the per-server distribution of the same table (unlabelled).

    The name lookup runs after the top-k, so it joins ``n`` rows only.
    """
    top = rank_rows(since_newest(books, "DateTimeStr", n), newest_books(), n)
    named = enrich_symbol_names(top, names).withColumn("HostName", server_label("HostName"))
    return BookOverview(named.select(*OVERVIEW_COLUMNS), data_distribution(books))


def filter_watchlist(books: DataFrame, watchlist: DataFrame, exclude: bool = False,
                     feed: str = "cn_stock") -> DataFrame:
    """Books of subscribed symbols, with levels deeper than the subscription's depth nulled.

    ``exclude=True`` instead returns the books of symbols not on the list,
    unchanged.  A null depth keeps all levels.
    """
    subs = (watchlist.where(F.col("feed") == feed)
            .groupBy(F.col("symbol").alias("_sym"))
            .agg(F.when(F.count(F.lit(1)) == F.count("depth_level"), F.max("depth_level")).alias("_depth")))
    if exclude:
        return books.join(subs, books["Symbol"] == subs["_sym"], "left_anti")
    kept = books.join(subs, books["Symbol"] == subs["_sym"], "inner")
    cut = []
    for name in books.columns:
        level = _level_of(name)
        if level is None:
            cut.append(F.col(name))
        else:
            keep = F.col("_depth").isNull() | (F.col("_depth") >= level)
            cut.append(F.when(keep, F.col(name)).alias(name))
    return kept.select(*cut)


def _level_of(column: str) -> int | None:
    for prefix in ("BidPrice", "AskPrice", "BidSize", "AskSize"):
        if column.startswith(prefix) and column[len(prefix):].isdigit():
            return int(column[len(prefix):])
    return None


def repair_books(books: DataFrame, tz: str = "UTC") -> DataFrame:
    """One row per landed snapshot, with dates and times written in one zone.

    Of the rows of a ``seq`` the one with the least HostName stays; ``Date``
    and ``DateTimeStr`` follow from LongTimestamp.
    """
    first = F.min(F.struct(F.col("HostName").isNull().alias("unnamed"), *BOOK_COLUMNS)).alias("row")
    instant = from_epoch_ms("LongTimestamp")
    return (books.groupBy("seq").agg(first).select("row.*", "seq")
            .withColumn("Date", local_time_text(instant, tz, DATE))
            .withColumn("DateTimeStr", local_time_text(instant, tz, DATETIME_MS))
            .select(*BOOK_COLUMNS, "seq"))
