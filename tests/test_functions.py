"""Scalar helpers: time text independent of the session zone, exact rounding, labels."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from tickframe import functions as TF
from tickframe.functions import times


@pytest.fixture
def other_zone(spark):
    """Run a test under a session zone far from UTC; results must not change."""
    before = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "America/Los_Angeles")
    yield
    spark.conf.set("spark.sql.session.timeZone", before)


def test_time_text_ignores_session_zone(spark, other_zone):
    df = spark.createDataFrame([(1704124800123,)], "ms long")
    ts = TF.from_epoch_ms("ms")
    row = df.select(
        TF.local_time_text(ts, "UTC", times.DATETIME_MS).alias("utc"),
        TF.local_time_text(ts, "Asia/Shanghai", times.DATETIME_MS).alias("sh"),
        TF.local_time_text(ts, "Asia/Shanghai", times.DATE).alias("sh_date"),
        TF.http_date(ts).alias("http"),
        TF.utc_date(ts).cast("string").alias("d"),
        F.unix_millis(TF.utc_month_start(ts)).alias("month"),
        F.unix_millis(TF.instant("2024-01-01 16:00:00")).alias("lit"),
    ).first()
    assert row.utc == "2024-01-01 16:00:00.123"
    assert row.sh == "2024-01-02 00:00:00.123"
    assert row.sh_date == "2024-01-02"
    assert row.http == "Mon, 01 Jan 2024 16:00:00 GMT"
    assert row.d == "2024-01-01"
    assert row.month == 1704067200000
    assert row.lit == 1704124800000


@pytest.mark.parametrize("size,text", [
    (0, "0.00 B"), (1023, "1023.00 B"), (1024, "1.00 KiB"), (1536, "1.50 KiB"),
    (1049, "1.02 KiB"), (1029, "1.00 KiB"), (1048575, "1024.00 KiB"), (5 * 1024 ** 3, "5.00 GiB"),
    (3 * 1024 ** 4, "3.00 TiB"), (2 * 1024 ** 5, "2048.00 TiB"),
])
def test_readable_size(spark, size, text):
    assert spark.createDataFrame([(size,)], "b long").select(TF.readable_size("b")).first()[0] == text


def test_number_text(spark):
    rows = [(100.0,), (10.04,), (1e7,), (0.00001,), (-2.675,), (0.0,), (41250.105,)]
    out = spark.createDataFrame(rows, "x double").select(
        TF.shortest_decimal_text("x").alias("s"), TF.fixed_decimals("x", 2).alias("f"),
        TF.grouped_decimals("x", 2).alias("g")).collect()
    assert [r.s for r in out] == ["100", "10.04", "10000000", "0.00001", "-2.675", "0", "41250.105"]
    assert [r.f for r in out] == ["100.00", "10.04", "10000000.00", "0.00", "-2.68", "0.00", "41250.11"]
    assert [r.g for r in out] == ["100.00", "10.04", "10,000,000.00", "0.00", "-2.68", "0.00", "41,250.11"]


def test_price_size_label(spark):
    rows = [(10.04, 100.0), (0.0, 0.0), (None, 1.0), (float("nan"), 1.0)]
    out = spark.createDataFrame(rows, "p double, s double").select(TF.price_size_label("p", "s")).collect()
    assert [r[0] for r in out] == ["10.04|100", "0|0", "-", "-"]


def test_exact_average_rounds_half_up_on_exact_mean(spark):
    # 1.005 is 1.00499999999999989... as a double; its decimal value rounds up.
    # Group b has the mean 1.0049999999666..., which a quotient rounded to ten
    # places first would turn into 1.005 and round up.
    rows = [("a", 1.005), ("b", 1.0049999999), ("b", 1.0049999999), ("b", 1.0050000001)]
    df = (spark.createDataFrame(rows, "k string, p double").groupBy("k")
          .agg(F.sum(F.col("p").try_cast("decimal(38,10)")).alias("s"), F.count("*").alias("n"))
          .select("k", TF.exact_average("s", "n", 2).alias("avg")))
    got = {r.k: r.avg for r in df.collect()}
    assert got == {"a": 1.01, "b": 1.0}


@pytest.mark.parametrize("host,label", [
    ("n-0-1-0", "shard1, replica2"), ("n-2-0-0", "shard1, replica1"), ("n-1-0-0", "shard2, replica1"),
    ("localhost", "localhost"), ("a-b-c", "a-b-c"), ("quotes-dev", "quotes-dev"),
    ("chq-store-cl-1-1-0", "shard2, replica2"),
])
def test_server_label(spark, host, label):
    assert spark.createDataFrame([(host,)], "h string").select(TF.server_label("h")).first()[0] == label


def test_direction_and_aggressor(spark):
    df = spark.createDataFrame([(0.0, True), (-0.001, False)], "r double, m boolean")
    out = df.select(TF.direction_label("r"), TF.aggressor_side("m")).collect()
    assert [tuple(r) for r in out] == [("positive", "sell"), ("negative", "buy")]
