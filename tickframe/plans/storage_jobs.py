"""Storage report jobs over the catalog of stored parts."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tickframe.operators import storage as S
from tickframe.plans import params as P
from tickframe.sources.tables import read_table


def _catalog(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, "storage_catalog")


def partition_report(spark: SparkSession, base_dir: str) -> DataFrame:
    return S.partition_report(_catalog(spark, base_dir), P.DATABASE)


def table_size_report(spark: SparkSession, base_dir: str) -> DataFrame:
    return S.table_size_report(_catalog(spark, base_dir), P.DATABASE)


def recent_files(spark: SparkSession, base_dir: str) -> DataFrame:
    return S.recent_files(_catalog(spark, base_dir), P.DATABASE, 5)
