"""The 24-hour leaderboard: ticker projection, quote-asset filter, top
turnover and pages."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tickframe.functions.json import NUMBER_TEXT
from tickframe.functions.times import DATETIME_S, from_epoch_ms, instant, local_time_text
from tickframe.operators.candles import ticker_24h
from tickframe.operators.trades import rank_rows

BOARD_SIZE = 100
QUOTE_ASSET = "USDT"
BOARD_COLUMNS = ["Symbol", "LastPrice", "Ret", "VWAP", "Open", "High", "Low", "Amt", "OpenTime", "CloseTime"]
# Leaderboard order: truncated turnover, then symbol.
def board_order() -> list[Column]:
    return [F.desc("Amt"), F.asc("Symbol")]


def _utc_text(ms_col: str):
    return local_time_text(from_epoch_ms(F.col(ms_col)), "UTC", DATETIME_S)


def project_tickers(tickers: DataFrame) -> DataFrame:
    """Every ticker row in the ten leaderboard columns (plus captured_at).

    Prices become doubles (non-numbers NULL), Amt is the quote volume truncated
    toward zero, and the window bounds are UTC 'yyyy-MM-dd HH:mm:ss' text.
    """
    def num(c):
        return F.when(F.col(c).cast("string").rlike(NUMBER_TEXT), F.col(c).cast("string").try_cast("double"))
    return tickers.select(
        "captured_at",
        F.col("symbol").alias("Symbol"),
        num("lastPrice").alias("LastPrice"),
        num("priceChangePercent").alias("Ret"),
        num("weightedAvgPrice").alias("VWAP"),
        num("openPrice").alias("Open"),
        num("highPrice").alias("High"),
        num("lowPrice").alias("Low"),
        F.col("quoteVolume").cast("string").try_cast("decimal(38,18)").try_cast("long").alias("Amt"),
        _utc_text("openTime").alias("OpenTime"),
        _utc_text("closeTime").alias("CloseTime"),
    )


def filter_quote_asset(tickers: DataFrame, quote: str = QUOTE_ASSET, column: str = "symbol") -> DataFrame:
    """Rows whose symbol ends with ``quote`` exactly (case-sensitive, untrimmed)."""
    return tickers.where(F.col(column).endswith(F.lit(quote)))


def latest_capture(tickers: DataFrame, as_of=None) -> DataFrame:
    """Rows of the latest capture not after ``as_of`` (or the latest overall)."""
    eligible = tickers if as_of is None else tickers.where(F.col("captured_at") <= instant(as_of))
    newest = eligible.agg(F.max("captured_at")).scalar()
    return eligible.where(F.col("captured_at") == newest)


def board(rows: DataFrame, quote: str = QUOTE_ASSET, n: int = BOARD_SIZE) -> DataFrame:
    """Rank projected rows by truncated turnover; keep ``n`` of the quote asset."""
    eligible = filter_quote_asset(rows, quote, "Symbol").where(F.col("Amt").isNotNull())
    return rank_rows(eligible, board_order(), n).select("rank", *BOARD_COLUMNS)


def top_turnover(tickers: DataFrame, as_of=None, quote: str = QUOTE_ASSET, n: int = BOARD_SIZE) -> DataFrame:
    """The 24-hour leaderboard of the latest ticker capture."""
    return board(project_tickers(latest_capture(tickers, as_of)), quote, n)


def leaderboard_from_trades(trades: DataFrame, as_of, quote: str = QUOTE_ASSET, n: int = BOARD_SIZE) -> DataFrame:
    """The leaderboard computed from stored trades over the day before ``as_of``."""
    t = ticker_24h(trades, as_of)
    rows = t.select(
        F.col("symbol").alias("Symbol"), F.col("lastPrice").alias("LastPrice"),
        F.col("priceChangePercent").alias("Ret"), F.col("weightedAvgPrice").alias("VWAP"),
        F.col("openPrice").alias("Open"), F.col("highPrice").alias("High"), F.col("lowPrice").alias("Low"),
        F.col("quoteVolume").try_cast("long").alias("Amt"),
        _utc_text("openTime").alias("OpenTime"), _utc_text("closeTime").alias("CloseTime"),
    )
    return board(rows, quote, n)


def paginate(ranked: DataFrame, page: int, size: int = 20, order_col: str = "rank") -> DataFrame:
    """One-based page ``page`` of ``size`` rows of a ranked result, with the page count.

    The page count comes from a scalar count of the input (a partial count
    per task), and the page itself is a range filter on the rank, so paging
    never gathers the whole input in one task.
    """
    total = ranked.select(F.count(F.lit(1))).scalar()
    lo, hi = (page - 1) * size + 1, page * size
    return (ranked.where(F.col(order_col).between(lo, hi))
            .select(F.ceil(total / F.lit(size)).cast("int").alias("page_count"), *ranked.columns))
