"""Physical plans: filters reach the scan, top-k stays partial, lookups broadcast,
no Python evaluation, and the all-intervals candles scan the trades once."""

from __future__ import annotations

import pytest

from tickframe.plans import book_jobs, feed_jobs, ticker_jobs


@pytest.fixture(autouse=True)
def full_metadata(spark):
    """Print whole pushed-filter lists in plan strings."""
    before = spark.conf.get("spark.sql.maxMetadataStringLength")
    spark.conf.set("spark.sql.maxMetadataStringLength", "10000")
    yield
    spark.conf.set("spark.sql.maxMetadataStringLength", before)


def plan_of(df) -> str:
    qe = df._jdf.queryExecution()
    return qe.executedPlan().toString() + "\n" + qe.optimizedPlan().toString()


def test_name_lookup_is_a_broadcast_join_after_the_limit(spark, sf_small):
    plan = plan_of(book_jobs.book_overview(spark, sf_small))
    assert "BroadcastHashJoin" in plan and "TakeOrderedAndProject" in plan


@pytest.mark.parametrize("job", [
    feed_jobs.route_events, feed_jobs.decode_depth_updates, feed_jobs.feed_tag_counts, feed_jobs.format_trades,
    book_jobs.book_board_text, ticker_jobs.leaderboard_display,
])
def test_no_python_evaluation(spark, sf_small, job):
    plan = plan_of(job(spark, sf_small))
    assert "EvalPython" not in plan and "PythonUDF" not in plan


def test_distribution_hash_aggregates_the_whole_table(spark, sf_small):
    plan = book_jobs.data_distribution(spark, sf_small)._jdf.queryExecution().executedPlan().toString()
    scan_side = plan[plan.rfind("Exchange hashpartitioning(HostName"):]
    assert "HashAggregate(keys=[HostName" in scan_side and "SortAggregate" not in scan_side


@pytest.mark.parametrize("decoded", ["trades", "books", "rejects", "routed", "tickers"])
def test_each_message_is_parsed_once_under_reject_filters(spark, sf_small, decoded):
    from tickframe.operators import feeds
    from tickframe.sources.tables import read_table
    log = read_table(spark, sf_small, "feed_log")
    df = {"trades": lambda: feeds.accepted_trades(feeds.decode_trades(log)),
          "books": lambda: feeds.accepted_books(feeds.decode_books(log)),
          "rejects": lambda: feeds.rejected_records(log),
          "routed": lambda: feeds.unknown_events(log),
          "tickers": lambda: feeds.decode_tickers(log)}[decoded]()
    plan = df._jdf.queryExecution().executedPlan().toString()
    assert plan.count("parseJson") == 1
    assert "PushedFilters: [" in plan and "stream" in plan[plan.find("PushedFilters"):]
