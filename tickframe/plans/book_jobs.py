"""Jobs over the stored book table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tickframe.operators import books as B
from tickframe.operators import display, health
from tickframe.plans import params as P
from tickframe.session import fresh_path
from tickframe.sources.catalog import export_json_records as to_json_records
from tickframe.sources.tables import read_table
from tickframe.sources.writers import read_books, write_books


def _books(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, "book_snapshots")


def _names(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, "symbol_names")


def enrich_symbol_names(spark: SparkSession, base_dir: str) -> DataFrame:
    return B.enrich_symbol_names(_books(spark, base_dir), _names(spark, base_dir))


def book_ladder(spark: SparkSession, base_dir: str) -> DataFrame:
    return B.book_ladder(_books(spark, base_dir))


def latest_books(spark: SparkSession, base_dir: str) -> DataFrame:
    return B.latest_books(_books(spark, base_dir), P.LATEST_BOOKS)


def latest_book_per_symbol(spark: SparkSession, base_dir: str) -> DataFrame:
    return B.latest_book_per_symbol(_books(spark, base_dir), _names(spark, base_dir))


def symbol_ladder(spark: SparkSession, base_dir: str) -> DataFrame:
    books = _books(spark, base_dir)
    return B.symbol_ladder(books, P.newest_book_symbol(books))


def data_distribution(spark: SparkSession, base_dir: str) -> DataFrame:
    return B.data_distribution(_books(spark, base_dir))


def book_overview_page(spark: SparkSession, base_dir: str) -> B.BookOverview:
    return B.book_overview(_books(spark, base_dir), _names(spark, base_dir), P.OVERVIEW_BOOKS)


def book_overview(spark: SparkSession, base_dir: str) -> DataFrame:
    return book_overview_page(spark, base_dir).book


def book_board_text(spark: SparkSession, base_dir: str) -> DataFrame:
    return display.book_board_text(book_overview(spark, base_dir))


def export_json_records(spark: SparkSession, base_dir: str) -> DataFrame:
    return to_json_records(book_overview(spark, base_dir), "rank")


def filter_watchlist(spark: SparkSession, base_dir: str) -> DataFrame:
    return B.filter_watchlist(_books(spark, base_dir), read_table(spark, base_dir, "watchlist"))


def book_spread_summary(spark: SparkSession, base_dir: str) -> DataFrame:
    return health.book_spread_summary(_books(spark, base_dir))


def repair_books(spark: SparkSession, base_dir: str) -> DataFrame:
    """The repaired book table, written as a new version partitioned by Date and read back."""
    path = fresh_path(spark, "repaired-books")
    write_books(B.repair_books(read_table(spark, base_dir, "book_snapshots"), P.BOOK_TZ), path, P.STORING_HOST)
    return read_books(spark, path)
