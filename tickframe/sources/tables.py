"""Reading the stored tables with their declared schemas."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tickframe import schemas
from tickframe.session import fresh_path, join_path


def table_path(base_dir: str, name: str) -> str:
    """Location of a table stored as ``<base_dir>/<name>.parquet``."""
    return join_path(base_dir, f"{name}.parquet")


def read_table(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    """Read one stored table; known tables are read with their declared schema."""
    reader = spark.read
    schema = schemas.TABLES.get(name)
    if schema is not None:
        reader = reader.schema(schema)
    return reader.parquet(table_path(base_dir, name))


def read_tables(spark: SparkSession, base_dir: str, *names: str) -> list[DataFrame]:
    return [read_table(spark, base_dir, n) for n in names]


def stored(df: DataFrame, name: str) -> DataFrame:
    """``df`` written once under the shared scratch root and read back.

    Several later passes then read the files instead of working out ``df`` again.
    """
    path = fresh_path(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def with_origin(df: DataFrame, name: str = "ReadFrom") -> DataFrame:
    """Add the file each row was read from (lineage in place of a serving host name)."""
    from pyspark.sql import functions as F
    return df.withColumn(name, F.col("_metadata.file_path"))
