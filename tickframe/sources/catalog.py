"""Catalog tasks: creating databases and tables, dropping them, describing
them, running parameterised SQL and exporting JSON records."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tickframe.schemas import BOOK_COLUMNS, BOOK_SNAPSHOTS


def _quote(name: str) -> str:
    return ".".join(f"`{part.replace('`', '``')}`" for part in name.split("."))


def create_database(spark: SparkSession, database: str, location: str | None = None) -> None:
    where = f" LOCATION '{location}'" if location else ""
    spark.sql(f"CREATE DATABASE IF NOT EXISTS {_quote(database)}{where}")


def create_table(spark: SparkSession, table: str, schema: T.StructType | Mapping[str, str],
                 partition_by: list[str] | None = None, location: str | None = None) -> None:
    """Create a Parquet table if absent, from a StructType or a name -> type map."""
    if isinstance(schema, T.StructType):
        cols = [(f.name, f.dataType.simpleString()) for f in schema.fields]
    else:
        cols = list(schema.items())
    body = ", ".join(f"{_quote(n)} {t}" for n, t in cols)
    parts = f" PARTITIONED BY ({', '.join(_quote(c) for c in partition_by)})" if partition_by else ""
    where = f" LOCATION '{location}'" if location else ""
    spark.sql(f"CREATE TABLE IF NOT EXISTS {_quote(table)} ({body}) USING parquet{parts}{where}")


def register_table(spark: SparkSession, table: str, location: str) -> None:
    """Register existing Parquet data at ``location`` as an external table."""
    spark.sql(f"CREATE TABLE IF NOT EXISTS {_quote(table)} USING parquet LOCATION '{location}'")


def init_market_tables(spark: SparkSession, database: str, location: str) -> None:
    """Create the market database and its Date-partitioned book table; idempotent."""
    create_database(spark, database, location)
    stored = T.StructType([BOOK_SNAPSHOTS[name] for name in BOOK_COLUMNS])
    create_table(spark, f"{database}.book_snapshots", stored, ["Date"])


def drop_tables(spark: SparkSession, *tables: str) -> None:
    for t in tables:
        spark.sql(f"DROP TABLE IF EXISTS {_quote(t)}")


DESCRIBE_SCHEMA = "table_name string, position int, col_name string, data_type string, is_partition boolean"


def describe_tables(spark: SparkSession, database: str) -> DataFrame:
    """One row per (table, column) of a database, with Spark type names.

    Reads catalog metadata only: the rows are bounded by the number of
    columns, not by the data.  Session temporary views are not part of a
    database and are left out.
    """
    rows = []
    tables = [t for t in spark.catalog.listTables(database) if not t.isTemporary]
    for table in sorted(tables, key=lambda t: t.name):
        for pos, col in enumerate(spark.catalog.listColumns(f"{database}.{table.name}"), start=1):
            rows.append((table.name, pos, col.name, col.dataType, bool(col.isPartition)))
    return spark.createDataFrame(rows, DESCRIBE_SCHEMA)


def count_tables(spark: SparkSession, database: str) -> DataFrame:
    """``table_name`` and ``row_count`` of every table of a database."""
    counts = spark.createDataFrame([], "table_name string, row_count bigint")
    for table in spark.catalog.listTables(database):
        if not table.isTemporary:
            rows = spark.table(f"{_quote(database)}.{_quote(table.name)}")
            counts = counts.union(rows.agg(F.count("*")).select(F.lit(table.name), "count(1)"))
    return counts


def run_sql(spark: SparkSession, query: str, params: Mapping[str, object] | None = None,
            **tables: DataFrame) -> DataFrame:
    """Run caller SQL with bound named parameters (``:name``).

    It reads registered tables by name, and the given ``tables`` as ``{name}``
    without registering them.
    """
    return spark.sql(query, args=dict(params or {}), **tables)


def export_json_records(df: DataFrame, key: str = "rank") -> DataFrame:
    """``key`` plus ``json``: every column by name, nulls written, non-ASCII kept."""
    return df.select(key, F.to_json(F.struct(*df.columns), {"ignoreNullFields": "false"}).alias("json"))


def write_json_records(df: DataFrame, path: str) -> None:
    """Write a result as JSON-lines files, nulls included."""
    df.write.option("ignoreNullFields", "false").mode("errorifexists").json(path)
