"""Jobs that write stored tables and use the catalog."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tickframe.plans import params as P
from tickframe.session import fresh_path, join_path
from tickframe.sources import catalog
from tickframe.sources.tables import read_table, table_path
from tickframe.sources.writers import read_trades, write_trades as append_trades

MARKET_TABLES = ["agg_trades", "book_snapshots", "feed_log"]


def write_trades(spark: SparkSession, base_dir: str) -> DataFrame:
    """Append the stored trades to an empty table partitioned by trade_date; read it back."""
    path = join_path(fresh_path(spark, "trade-table"), "agg_trades")
    append_trades(read_table(spark, base_dir, "agg_trades"), path)
    return read_trades(spark, path)


def register_market_tables(spark: SparkSession, base_dir: str, database: str) -> None:
    """Register the stored tables in ``database`` under their own names."""
    catalog.create_database(spark, database, join_path(fresh_path(spark, "catalog"), database))
    for name in MARKET_TABLES:
        catalog.register_table(spark, f"{database}.{name}", table_path(base_dir, name))


def describe_tables(spark: SparkSession, base_dir: str) -> DataFrame:
    database = "market_" + fresh_path(spark, "db").rsplit("-", 1)[-1]
    register_market_tables(spark, base_dir, database)
    return catalog.describe_tables(spark, database)


# Caller SQL run by the run_sql job: trade counts and turnover of one symbol per day.
RUN_SQL_QUERY = """
SELECT trade_date, count(*) AS trades, sum(price * quantity) AS turnover,
       (SELECT count(*) FROM {book_snapshots}) AS books
FROM {agg_trades}
WHERE symbol = upper(:symbol)
GROUP BY trade_date
"""


def run_sql(spark: SparkSession, base_dir: str) -> DataFrame:
    return catalog.run_sql(spark, RUN_SQL_QUERY, {"symbol": P.SYMBOL},
                           agg_trades=read_table(spark, base_dir, "agg_trades"),
                           book_snapshots=read_table(spark, base_dir, "book_snapshots"))
