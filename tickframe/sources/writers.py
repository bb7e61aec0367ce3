"""Partitioned Parquet writes of the stored trade and book tables, and
by-name appends to catalog tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickframe.functions.times import utc_date
from tickframe.operators.feeds import STORED_TRADE_COLUMNS
from tickframe.schemas import AGG_TRADES, BOOK_COLUMNS, BOOK_SNAPSHOTS
from tickframe.sources.tables import with_origin


def write_trades(trades: DataFrame, path: str, num_partitions: int | None = None) -> None:
    """Append trades to the table at ``path``, partitioned by trade_date.

    trade_date is set to the UTC date of trade_time.  Rows are range
    partitioned by (trade_date, symbol, trade_time) so a heavy symbol or day
    spreads over many tasks, and each file holds one sorted run, which keeps
    Parquet row-group statistics tight for symbol and time filters.  Spark's
    commit protocol makes a retried task add its rows once.
    """
    rows = trades.withColumn("trade_date", utc_date("trade_time")).select(*STORED_TRADE_COLUMNS)
    keys = ["trade_date", "symbol", "trade_time"]
    ranged = rows.repartitionByRange(num_partitions, *keys) if num_partitions else rows.repartitionByRange(*keys)
    (ranged.sortWithinPartitions(*keys)
     .write.mode("append").partitionBy("trade_date").parquet(path))


def read_trades(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.schema(AGG_TRADES).parquet(path).select(*STORED_TRADE_COLUMNS)


def with_host(books: DataFrame, host: str) -> DataFrame:
    """Stamp books with the storing server unless they already carry HostName."""
    if "HostName" in books.columns:
        return books
    return books.withColumn("HostName", F.lit(host))


def sort_books(books: DataFrame, num_partitions: int | None = None) -> DataFrame:
    """Range partition books by (Date, DateTimeStr, Symbol), sorted within partitions."""
    keys = ["Date", "DateTimeStr", "Symbol"]
    ranged = books.repartitionByRange(num_partitions, *keys) if num_partitions else books.repartitionByRange(*keys)
    return ranged.sortWithinPartitions(*keys)


def write_books(books: DataFrame, path: str, host: str, num_partitions: int | None = None) -> None:
    """Append flat snapshots to the table at ``path``, partitioned by Date.

    Within each Date the files are sorted by DateTimeStr and Symbol; range
    partitioning splits a large day across tasks instead of one per date.
    """
    rows = with_host(books, host).select(*BOOK_COLUMNS, "seq")
    sort_books(rows, num_partitions).write.mode("append").partitionBy("Date").parquet(path)


def read_books(spark: SparkSession, path: str) -> DataFrame:
    """The book table; the declared schema keeps Date as text."""
    return spark.read.schema(BOOK_SNAPSHOTS).parquet(path).select(*BOOK_COLUMNS, "seq")


def locate_books(spark: SparkSession, path: str) -> DataFrame:
    """The book table with ``ReadFrom``, the stored file that each row was read from."""
    return with_origin(spark.read.schema(BOOK_SNAPSHOTS).parquet(path)).select(*BOOK_COLUMNS, "ReadFrom")


def append_table(spark: SparkSession, table: str, frame: DataFrame) -> None:
    """Append ``frame`` to an existing catalog table, matching columns by name.

    A frame column the table lacks fails before anything is written; a table
    column the frame lacks is written as NULL.
    """
    target = spark.table(table).schema
    names = {f.name for f in target.fields}
    extra = [c for c in frame.columns if c not in names]
    if extra:
        raise ValueError(f"columns {extra} are not in table {table}")
    aligned = frame.select(*[
        (F.col(f.name) if f.name in frame.columns else F.lit(None)).cast(f.dataType).alias(f.name)
        for f in target.fields])
    aligned.write.mode("append").insertInto(table)
