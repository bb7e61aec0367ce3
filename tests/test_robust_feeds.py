"""Messages, times and numbers at the edges of what the feeds may carry.  All are made up for the tests."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from tickframe.functions import json, times
from tickframe.functions.numbers import exact_average
from tickframe.operators.ordering import number_rows
from tickframe.operators.tickers import project_tickers
from tickframe.operators.trades import rank_rows
from tickframe.streaming import batches


@pytest.mark.parametrize("data, ok", [
    ('{"a":1}', True), (' {"a":1} ', True), ('{"a":1} garbage', False), ('{"a":1}{"a":2}', False),
    ('{"a":1}}', False), ('{"a":1},{"a":2}', False), ('{"a":1', False), ("", False)])
def test_only_whole_messages_parse(spark, data, ok):
    row = spark.createDataFrame([(data,)], "data string").select(json.parse("data").isNotNull().alias("ok")).first()
    assert row["ok"] is ok


@pytest.mark.parametrize("value, number, integer", [
    ("1.5", 1.5, None), ('"1.5"', 1.5, None), ("7", 7.0, 7), ('"7"', 7.0, 7), ("true", None, None),
    ('"1.5d"', None, None), ('"NaN"', None, None), ('"Infinity"', None, None), ("{}", None, None), ("null", None, None)])
def test_numbers_are_strict(spark, value, number, integer):
    df = spark.createDataFrame([(f'{{"p":{value}}}',)], "data string").select(json.parse("data").alias("m"))
    row = df.select(json.number(F.col("m"), "$.p").alias("n"), json.integer(F.col("m"), "$.p").alias("i")).first()
    assert (row["n"], row["i"]) == (number, integer)


def test_oversized_time_is_null(spark):
    row = spark.createDataFrame([(2**63 - 1,), (0,)], "ms long").select(times.from_epoch_ms("ms").isNull().alias("x"))
    assert [r["x"] for r in row.collect()] == [True, False]


def test_time_text_ignores_the_repeated_hour_of_the_session_zone(spark):
    before = spark.conf.get("spark.sql.session.timeZone")
    instant = int(dt.datetime(2024, 11, 3, 6, 30, tzinfo=dt.timezone.utc).timestamp() * 1000)
    try:
        spark.conf.set("spark.sql.session.timeZone", "America/New_York")
        text = spark.createDataFrame([(instant,)], "ms long").select(
            times.local_time_text(times.from_epoch_ms("ms"), "UTC", "yyyy-MM-dd HH:mm").alias("t")).first()["t"]
    finally:
        spark.conf.set("spark.sql.session.timeZone", before)
    assert text == "2024-11-03 06:30"


def test_turnover_is_truncated_exactly(spark, sf_small):
    tickers = spark.read.parquet(f"{sf_small}/ticker_snapshots.parquet").limit(1)
    row = project_tickers(tickers.withColumn("quoteVolume", F.lit("12345678901.99999999"))).first()
    assert row["Amt"] == 12345678901


def test_average_of_a_huge_total(spark):
    df = spark.sql("SELECT CAST(4e18 AS decimal(38,10)) AS total, 2L AS n")
    assert df.select(exact_average("total", "n", 2).alias("a")).first()["a"] == 2e18


def test_numbering_agrees_over_many_ranges(spark):
    df = spark.range(0, 60_000, 1, 7).select((F.col("id") * 3).alias("k"), F.repeat(F.lit("x"), 50).alias("wide"))
    wrong = number_rows(df, "k", "n", 50).where("n != k / 3 + 1 or wide is null")
    assert wrong.count() == 0


def test_top_rows_of_a_hot_key_beyond_the_partial_limit(spark):
    df = spark.range(0, 20_000, 1, 9).select(F.lit("hot").alias("key"), "id")
    got = rank_rows(df, [F.desc("id")], 2000, ["key"]).agg(F.min("id"), F.count("*"), F.max("rank")).first()
    assert tuple(got) == (18_000, 2000, 2000)


def test_replayed_view_merges_below_its_own_version(spark, scratch):
    one, two = (spark.createDataFrame([(k,)], "x long") for k in (1, 2))
    batches.publish_snapshot(spark, scratch, one, 0)
    batches.publish_snapshot(spark, scratch, two, 1)
    assert batches.read_snapshot(spark, scratch, below=1).first()["x"] == 1
    assert batches.read_snapshot(spark, scratch).first()["x"] == 2
