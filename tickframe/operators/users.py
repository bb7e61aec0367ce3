"""The user registry: listing, lookup and batch registration."""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickframe.operators.ordering import number_rows

MAX_USERNAME_LENGTH = 80


def list_users(users: DataFrame) -> DataFrame:
    return users.select("id", "username")


def find_user(users: DataFrame, username: str | None) -> DataFrame:
    """The user with exactly this name (case, space and Unicode form matter), or no row."""
    return users.where(F.col("username") == F.lit(username).cast("string")).select("id", "username").limit(1)


class Registration(NamedTuple):
    users: DataFrame
    rejected: DataFrame


def insert_new_users(users: DataFrame, requests: DataFrame,
                     max_length: int = MAX_USERNAME_LENGTH) -> Registration:
    """Register a batch of signup requests.

    A request is rejected as 'missing_name' (a null or empty username; white
    space alone is a name), 'too_long' (more than ``max_length`` characters),
    'taken' (already a user) or 'repeated' (an earlier request, by
    (requested_at, request_id), asked for the same name).  Each remaining name
    gets id max(users.id) + 1, + 2, ... in binary order of the name.  Returns the whole new user table and the rejects.

    The first request per name comes from a grouped minimum (partial
    aggregation, so a name asked for by many requests stays cheap); numbering
    is a distributed global numbering, not a single-task window.
    """
    req = requests.select("request_id", "username", "requested_at")
    named = req.where(F.col("username") != "")
    first = named.groupBy("username").agg(F.min(F.struct("requested_at", "request_id")).alias("_first"))
    existing = users.select(F.col("username").alias("_taken"), F.lit(True).alias("_is_taken")).distinct()
    # Missing names are rejected before the joins, where they would all meet in one task.
    missing = req.where(F.col("username").isNull() | (F.col("username") == "")).withColumn("reason", F.lit("missing_name"))
    checked = (named.join(first, "username", "left")
               .join(existing, F.col("username") == F.col("_taken"), "left"))
    order_key = F.struct("requested_at", "request_id")
    reason = (F.when(F.length("username") > max_length, F.lit("too_long"))
              .when(F.col("_is_taken").isNotNull(), F.lit("taken"))
              .when(order_key != F.col("_first"), F.lit("repeated")))
    checked = checked.withColumn("reason", reason)
    rejected = checked.where(F.col("reason").isNotNull()).select(*missing.columns).union(missing)
    fresh = checked.where(F.col("reason").isNull()).select("username")
    base = users.select(F.coalesce(F.max("id"), F.lit(0))).scalar()
    numbered = number_rows(fresh, "username", "_n")
    added = numbered.select((base + F.col("_n")).alias("id"), "username")
    return Registration(users.select("id", "username").unionByName(added), rejected)


def save_user_table(table: DataFrame, path: str) -> None:
    """Write a user table as a new version at ``path`` (never over its input)."""
    table.write.mode("errorifexists").parquet(path)
