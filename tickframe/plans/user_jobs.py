"""User registry jobs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tickframe.operators import users as U
from tickframe.plans import params as P
from tickframe.session import fresh_path, join_path
from tickframe.sources.tables import read_table


def list_users(spark: SparkSession, base_dir: str) -> DataFrame:
    return U.list_users(read_table(spark, base_dir, "users"))


def find_user(spark: SparkSession, base_dir: str) -> DataFrame:
    users = read_table(spark, base_dir, "users")
    return U.find_user(users, P.first_username(users))


def insert_new_users(spark: SparkSession, base_dir: str) -> DataFrame:
    """Register the signup requests; the new table and the rejects are written as a new version."""
    reg = U.insert_new_users(read_table(spark, base_dir, "users"), read_table(spark, base_dir, "signup_requests"))
    root = fresh_path(spark, "users")
    U.save_user_table(reg.users, join_path(root, "users"))
    reg.rejected.write.parquet(join_path(root, "rejected"))
    return spark.read.parquet(join_path(root, "users"))
