"""Storage reports over a catalog of stored parts (one row per part per server)."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickframe.functions.numbers import readable_size
from tickframe.operators.trades import rank_rows

PART_COLUMNS = [
    "host_name", "table", "partition", "name", "active", "partition_id", "rows", "disk_name",
    "data_compressed_bytes", "data_uncompressed_bytes", "marks_bytes", "modification_time",
]


def partition_report(catalog: DataFrame, database: str) -> DataFrame:
    """Every part of the database's tables, active or not."""
    return catalog.where(F.col("database") == database).select(*PART_COLUMNS)


def table_size_report(catalog: DataFrame, database: str) -> DataFrame:
    """Per (host, table): readable size, bytes, rows and modification range of active parts."""
    active = catalog.where((F.col("database") == database) & F.col("active"))
    sizes = active.groupBy("host_name", "table").agg(
        F.sum("bytes_on_disk").alias("size_bytes"), F.sum("rows").alias("total_rows"),
        F.min("modification_time").alias("min_mod_time"), F.max("modification_time").alias("max_mod_time"))
    return sizes.select("host_name", "table", readable_size("size_bytes").alias("size"), "size_bytes",
                        "total_rows", "min_mod_time", "max_mod_time")


def recent_files(catalog: DataFrame, database: str, n: int = 5) -> DataFrame:
    """The ``n`` most recently modified parts of the database, with readable size."""
    parts = catalog.where(F.col("database") == database)
    order = [F.desc("modification_time"), F.asc("host_name"), F.asc("table"), F.asc("name")]
    top = rank_rows(parts, order, n)
    return top.select("rank", "host_name", "table", "name", "partition_id",
                      readable_size("bytes_on_disk").alias("part_size"), "rows", "modification_time")


def stored_file_report(df: DataFrame, partition_cols: list[str] | None = None) -> DataFrame:
    """Rows, size and modification time of each file behind a file-based DataFrame.

    Uses Spark's hidden ``_metadata`` column, so it describes our own Parquet
    tables the way the catalog report describes database parts.
    """
    keys = list(partition_cols or [])
    return (df.select(*keys, "_metadata.file_path", "_metadata.file_size", "_metadata.file_modification_time")
            .groupBy(*keys, "file_path")
            .agg(F.count(F.lit(1)).alias("rows"), F.max("file_size").alias("bytes_on_disk"),
                 F.max("file_modification_time").alias("modification_time")))
