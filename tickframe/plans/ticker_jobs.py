"""Leaderboard jobs over saved ticker snapshots and stored trades."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tickframe.operators import display, tickers as K
from tickframe.plans import params as P
from tickframe.sources.tables import read_table


def _tickers(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, "ticker_snapshots")


def project_tickers(spark: SparkSession, base_dir: str) -> DataFrame:
    return K.project_tickers(_tickers(spark, base_dir))


def filter_quote_asset(spark: SparkSession, base_dir: str) -> DataFrame:
    return K.filter_quote_asset(_tickers(spark, base_dir), K.QUOTE_ASSET)


def top_turnover(spark: SparkSession, base_dir: str) -> DataFrame:
    return K.top_turnover(_tickers(spark, base_dir))


def paginate(spark: SparkSession, base_dir: str) -> DataFrame:
    return K.paginate(top_turnover(spark, base_dir), P.LEADERBOARD_PAGE, P.PAGE_SIZE)


def leaderboard_display(spark: SparkSession, base_dir: str) -> DataFrame:
    return display.leaderboard_display(top_turnover(spark, base_dir))


def leaderboard_from_trades(spark: SparkSession, base_dir: str) -> DataFrame:
    trades = read_table(spark, base_dir, "agg_trades")
    return K.leaderboard_from_trades(trades, P.end_of_trades(trades))
