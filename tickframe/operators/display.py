"""Display text of the market pages: book board, leaderboard and trade tape."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickframe.functions.labels import aggressor_side, direction_label
from tickframe.functions.numbers import fixed_decimals, grouped_decimals, price_size_label, shortest_decimal_text
from tickframe.functions.times import BOOK_PAGE_TIME, DISPLAY_TZ, SHORT_TIME, from_epoch_ms, local_time_text
from tickframe.schemas import LEVELS


def book_board_text(overview_book: DataFrame, tz: str = DISPLAY_TZ) -> DataFrame:
    """Cells of the book page: time in ``tz`` and each level as 'price|size'."""
    time = F.coalesce(local_time_text(from_epoch_ms("LongTimestamp"), tz, BOOK_PAGE_TIME), F.lit("N/A"))
    levels = [price_size_label(f"BidPrice{i}", f"BidSize{i}").alias(f"bid{i}") for i in LEVELS]
    levels += [price_size_label(f"AskPrice{i}", f"AskSize{i}").alias(f"ask{i}") for i in LEVELS]
    return overview_book.select("rank", "Symbol", "Name", "HostName", time.alias("time"), *levels)


def _utc_text_to_local(text_col: str, tz: str, pattern: str):
    ts = F.to_timestamp(F.concat(F.col(text_col), F.lit("Z")), "yyyy-MM-dd HH:mm:ssX")
    return local_time_text(ts, tz, pattern)


def leaderboard_display(board: DataFrame, tz: str = DISPLAY_TZ) -> DataFrame:
    """Leaderboard text: grouped fixed decimals, return direction, local times."""
    return board.select(
        "rank", "Symbol", grouped_decimals("LastPrice", 2).alias("LastPrice"),
        grouped_decimals("Ret", 3).alias("Ret"), direction_label("Ret").alias("direction"),
        grouped_decimals("VWAP", 2).alias("VWAP"), grouped_decimals("Open", 2).alias("Open"),
        grouped_decimals("High", 2).alias("High"), grouped_decimals("Low", 2).alias("Low"),
        F.format_number(F.col("Amt"), 0).alias("Amt"),
        _utc_text_to_local("OpenTime", tz, SHORT_TIME).alias("OpenTime"),
        _utc_text_to_local("CloseTime", tz, SHORT_TIME).alias("CloseTime"))


TAPE_TIME = SHORT_TIME + " '(UTC+8)'"


def trade_tape_display(latest: DataFrame, tz: str = DISPLAY_TZ) -> DataFrame:
    """Trade tape text: local times, two-decimal price, shortest quantity, aggressor side."""
    return latest.select(
        "rank", "event_type", local_time_text("event_time", tz, TAPE_TIME).alias("event_time"),
        "symbol", "agg_trade_id", fixed_decimals("price", 2).alias("price"),
        shortest_decimal_text("quantity").alias("quantity"), "first_trade_id", "last_trade_id",
        local_time_text("trade_time", tz, TAPE_TIME).alias("trade_time"), "is_buyer_maker",
        aggressor_side("is_buyer_maker").alias("aggressor"))


