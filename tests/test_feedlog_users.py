"""Landing-log maintenance and user registration on hand-made rows (invented names)."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from tests.messages import book, feed
from tickframe.operators import users as U

UTC = dt.timezone.utc


def numbered_log(spark, n: int, stream: str = "trades"):
    return feed(spark, [(i * 3, stream, "{}") for i in range(1, n + 1)])


def requests(spark, rows):
    at = dt.datetime(2025, 2, 1, tzinfo=UTC)
    return spark.createDataFrame([(i, name, at + dt.timedelta(seconds=s), "10.0.0.1") for i, name, s in rows],
                                 "request_id long, username string, requested_at timestamp, client_ip string")


def test_registration_rules(spark):
    existing = spark.createDataFrame([(5, "bob"), (9, "Émile")], "id long, username string")
    req = requests(spark, [(1, "Bob", 3), (2, "bob", 1), (3, None, 0), (4, "x" * 81, 0), (5, "zed", 2),
                           (6, "zed", 1), (7, "alice", 2), (8, " alice", 2), (9, "Émile", 0), (10, "x" * 80, 0),
                           (11, "carol", 5), (12, "carol", 5), (13, "", 0), (14, " ", 0)])
    reg = U.insert_new_users(existing, req)
    table = sorted((r.id, r.username) for r in reg.users.collect())
    assert table == [(5, "bob"), (9, "Émile"), (10, " "), (11, " alice"), (12, "Bob"), (13, "alice"),
                     (14, "carol"), (15, "x" * 80), (16, "zed")]
    reasons = {r.request_id: r.reason for r in reg.rejected.collect()}
    assert reasons == {2: "taken", 3: "missing_name", 4: "too_long", 5: "repeated", 9: "taken", 12: "repeated",
                       13: "missing_name"}
    again = U.insert_new_users(reg.users, req).users
    assert again.count() == reg.users.count()


def test_find_user_is_exact(spark):
    users = spark.createDataFrame([(1, "Bob"), (2, "bob")], "id long, username string")
    assert [r.id for r in U.find_user(users, "bob").collect()] == [2]
    assert U.find_user(users, "BOB").count() == 0 and U.find_user(users, None).count() == 0


def test_global_numbering_matches_a_sort(spark):
    from tickframe.operators.ordering import number_rows
    df = spark.range(0, 5000).select(((F.col("id") * 7919) % 5003).alias("k"))
    got = number_rows(df, "k", "n", num_partitions=7).orderBy("n").collect()
    assert [r.n for r in got] == list(range(1, 5001))
    assert [r.k for r in got] == sorted(r.k for r in got)


def test_deliveries_are_bounded_ordered_and_resume_under_the_same_numbers(spark, scratch):
    import os
    from tickframe.streaming.increments import deliver_feed, read_delivered
    log, out, checkpoint = (os.path.join(scratch, p) for p in ("log", "out", "checkpoint"))
    every = numbered_log(spark, 30).unionByName(feed(spark, [(1000, "cn_stock", "{}")]))
    seqs = sorted(r.seq for r in every.collect())

    def land(low, high):
        every.where(F.col("seq").between(seqs[low], seqs[high - 1])).repartition(1).write.mode("append").parquet(log)

    def delivered():
        deliver_feed(spark, log, out, checkpoint, batch_size=4, max_files_per_trigger=1).awaitTermination()
        return sorted((r.stream, r.seq, r.batch, r.data) for r in read_delivered(spark, out).collect())

    land(0, 10)
    land(10, 21)
    first = delivered()
    assert delivered() == first
    # The job stopped after writing its last batch, before confirming it.
    commits = os.path.join(checkpoint, "commits")
    last = max(int(name) for name in os.listdir(commits) if name.isdigit())
    for name in (str(last), f".{last}.crc"):
        os.remove(os.path.join(commits, name))
    assert delivered() == first
    land(21, 31)
    got = delivered()
    assert [r for r in got if r in first] == first
    assert sorted((r[0], r[1], r[3]) for r in got) == sorted((r.stream, r.seq, r.data) for r in every.collect())
    for stream in ("trades", "cn_stock"):
        batches = [r[2] for r in got if r[0] == stream]
        assert batches == sorted(batches) and max(map(batches.count, batches)) <= 4

