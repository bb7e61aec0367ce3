"""Delivery of landing streams to a consumer table, in order and in bounded batches."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tickframe.operators.feedlog import FEED_COLUMNS
from tickframe.operators.ordering import number_rows
from tickframe.schemas import FEED_LOG
from tickframe.session import join_path
from tickframe.sources.files import exists
from tickframe.sources.landing import feed_stream
from tickframe.streaming.batches import BATCH_COLUMN, batch_name, stream_id, write_batch

# Within the delivered table; readers pass over names that start with an underscore.
LEDGER = "_ledger"
LEDGER_SCHEMA = "stream string, next_batch bigint, last_seq bigint"


def read_delivered(spark: SparkSession, path: str) -> DataFrame:
    """Delivered records: the columns of the log and ``batch``."""
    columns = ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in FEED_LOG.fields)
    return spark.read.schema(f"{columns}, batch bigint, {BATCH_COLUMN} string").parquet(path)


def deliver_feed(spark: SparkSession, log_path: str, out_path: str, checkpoint: str,
                 streams: Sequence[str] | None = None, batch_size: int = 100,
                 max_files_per_trigger: int | None = None, available_now: bool = True) -> StreamingQuery:
    """Deliver each record of ``streams`` (all by default) once, resuming from the checkpoint.

    ``batch`` numbers a stream's deliveries of at most ``batch_size`` records, in
    seq order.  A trigger takes all that has landed, however many files that is,
    and cuts it into such batches; it is confirmed once all of them are written.
    One that wasn't confirmed is written again with the same numbers, in place of
    its first attempt.  Numbers continue from the ledger of the trigger before, a
    row for each stream.  ``out_path`` belongs to one checkpoint.

    Tasks that land a micro-batch write its files in no order, so a landing must
    not be split over two triggers.  Set ``max_files_per_trigger`` only for a log
    in which every file holds greater seqs than those before it.
    """
    rows = feed_stream(spark, log_path, max_files_per_trigger, max_bytes_per_trigger=None)
    if streams is not None:
        rows = rows.where(F.col("stream").isin(list(streams)))

    def handle(records: DataFrame, batch_id: int) -> None:
        own = stream_id(spark, checkpoint)
        numbered = number_rows(records.select(*FEED_COLUMNS), "seq", "_position", within="stream")
        batch = F.floor((F.col("_position") - 1) / batch_size).cast("long")
        ledgers = join_path(out_path, LEDGER)
        before = spark.createDataFrame([], LEDGER_SCHEMA) if batch_id == 0 else spark.read.schema(LEDGER_SCHEMA).parquet(
            join_path(ledgers, batch_name(own, batch_id - 1)))
        batch += F.coalesce("next_batch", F.lit(0))
        write_batch(numbered.join(before, "stream", "left").select(*FEED_COLUMNS, batch.alias("batch")),
                    out_path, [], batch_id, own)
        _write_ledger(spark, out_path, before, batch_name(own, batch_id))

    writer = rows.writeStream.foreachBatch(handle).option("checkpointLocation", checkpoint)
    return (writer.trigger(availableNow=True) if available_now else writer).start()


def _write_ledger(spark: SparkSession, out_path: str, before: DataFrame, trigger: str) -> None:
    """Note how far each stream's deliveries have come after ``trigger``."""
    written = join_path(out_path, f"{BATCH_COLUMN}={trigger}")
    if exists(spark, written):  # a trigger without any record writes no folder
        last = spark.read.schema("stream string, seq bigint, batch bigint").parquet(written)
        before = before.unionByName(last.groupBy("stream").agg(
            (F.max("batch") + 1).alias("next_batch"), F.max("seq").alias("last_seq")))
    ledger = before.groupBy("stream").agg(F.max("next_batch").alias("next_batch"), F.max("last_seq").alias("last_seq"))
    ledger.coalesce(1).write.mode("overwrite").parquet(join_path(out_path, LEDGER, trigger))
