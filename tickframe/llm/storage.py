"""Intermediate tables kept under the shared checkpoint folder."""

from __future__ import annotations

from pyspark.sql import DataFrame

from tickframe.session import fresh_path


def stored(df: DataFrame, name: str) -> DataFrame:
    """``df`` written once to the shared folder and read back.

    Later readers start from the files, so a lost executor costs no more than
    the tasks that were reading them.
    """
    spark = df.sparkSession
    path = fresh_path(spark, name)
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)
