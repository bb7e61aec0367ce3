"""The size-checked broadcast: small sides are broadcast, larger ones shuffle, results agree."""

from __future__ import annotations

from tickframe.operators.joins import sized_broadcast


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_small_side_is_broadcast_and_large_side_is_not(spark):
    big = spark.range(0, 20_000).selectExpr("id", "id % 7 AS k")
    keys = spark.range(0, 7).selectExpr("id AS k", "id * 10 AS v")
    with_hint = big.join(sized_broadcast(keys, max_rows=7), "k")
    without = big.join(sized_broadcast(keys, max_rows=6), "k")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        assert "BroadcastHashJoin" in _plan(with_hint)
        assert "BroadcastHashJoin" not in _plan(without)
        assert sorted(with_hint.collect()) == sorted(without.collect())
        assert with_hint.count() == 20_000
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")
