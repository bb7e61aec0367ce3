"""Futures order books from their depth updates.

A depth update lists the prices whose standing quantity has changed since the
update before it.  Reduced to the newest word on every price, the updates give
the book as it stands; their chain of ids tells whether any was lost.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickframe.functions import json as J
from tickframe.operators.feeds import messages_of_kind
from tickframe.operators.ordering import key_before, number_rows
from tickframe.sources.tables import stored

BOOK_COLUMNS = ["symbol", "side", "level", "price", "quantity", "update_id", "seq"]
GAP_COLUMNS = ["symbol", "previous_update_id", "pu", "first_update_id", "last_update_id", "event_time", "seq"]


def depth_changes(feed: DataFrame) -> DataFrame:
    """Every entry of every depth update: symbol, side, price, quantity, update_id, seq, place.

    ``place`` is the entry's position in its list.  Messages without a symbol or
    final update id, and entries without a price or quantity, are left out.
    """
    msg = F.col("msg")

    def entries(side: str, key: str):
        found = F.coalesce(F.try_variant_get(msg, f"$.{key}", "array<variant>"), F.array().cast("array<variant>"))
        return F.transform(found, lambda entry, i: F.struct(
            F.lit(side).alias("side"), J.number(entry, "$[0]").alias("price"),
            J.number(entry, "$[1]").alias("quantity"), i.alias("place")))

    updates = messages_of_kind(feed, "depthUpdate").select(
        J.text(msg, "$.s").alias("symbol"), J.integer(msg, "$.u").alias("update_id"), "seq",
        F.concat(entries("bid", "b"), entries("ask", "a")).alias("entries"))
    return (updates.where("symbol is not null and update_id is not null")
            .select("symbol", "update_id", "seq", F.inline("entries"))
            .where("price is not null and quantity is not null"))


def rebuild_futures_books(feed: DataFrame) -> DataFrame:
    """The standing book of every symbol: one row for each price with a quantity left.

    An entry states the whole quantity at its price; the one with the greatest
    (update id, seq, place) holds, and 0 clears the price.  ``level`` counts from
    1 at the best price of a side.  There is no starting book, so prices that no
    update names are absent.

    Updates collapse to one row for each price before the shuffle.  Levels are
    numbered over ranges of prices, so that no symbol's book is sorted in one task.
    """
    last = F.max(F.struct("update_id", "seq", "place", "quantity")).alias("last")
    standing = (depth_changes(feed).groupBy("symbol", "side", "price").agg(last)
                .select("symbol", "side", "price", "last.*").where("quantity <> 0"))
    from_best = F.when(F.col("side") == "bid", -F.col("price")).otherwise(F.col("price"))
    prices = stored(standing.withColumn("from_best", from_best), "standing-prices")
    return (number_rows(prices, "from_best", "level", within=("symbol", "side"))
            .withColumn("level", F.col("level").cast("int")).select(*BOOK_COLUMNS))


def depth_gaps(feed: DataFrame) -> DataFrame:
    """Every update that doesn't follow on the one before it: its ``pu`` isn't that one's last id.

    Updates are ordered by their last id, not by arrival, and one that landed
    several times counts once, by its smallest ``seq``; so late and repeated
    messages open no gap.  A symbol's first update has nothing before it.
    Messages without a symbol or any of the three ids are left out.
    """
    msg = F.col("msg")
    updates = messages_of_kind(feed, "depthUpdate").select(
        J.text(msg, "$.s").alias("symbol"), J.integer(msg, "$.u").alias("last_update_id"), "seq",
        J.integer(msg, "$.U").alias("first_update_id"), J.integer(msg, "$.pu").alias("pu"),
        J.epoch_ms(msg, "$.E").alias("event_time")).dropna(subset=["symbol", "last_update_id", "first_update_id", "pu"])
    first = F.min(F.struct("seq", "first_update_id", "pu", "event_time")).alias("first")
    chain = stored(updates.groupBy("symbol", "last_update_id").agg(first)
                   .select("symbol", "last_update_id", "first.*"), "depth-chain")
    return (key_before(chain, "last_update_id", "previous_update_id", within="symbol")
            .where("pu <> previous_update_id").select(*GAP_COLUMNS))
