"""Continuous ingest of the landing log into the stored trade and book tables.

Both jobs read the log as a stream with its declared schema, decode each
micro-batch once, and write accepted rows to the table and rejected rows,
with a reason, to a quarantine table.  No watermark is used: late trades are
stored like any other.  Stream and batch decoding share the same column
expressions (:mod:`tickframe.operators.feeds`), so their results are equal.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tickframe.operators import feeds
from tickframe.sources.landing import feed_stream
from tickframe.sources.writers import sort_books
from tickframe.streaming.batches import stream_id, write_batch


def _wanted(decoded: DataFrame) -> DataFrame:
    """Decoded messages that are stored or quarantined."""
    return decoded.where(F.col("reason").isNull() | (F.col("reason") != "ignored"))


def _start(stream: DataFrame, handler, checkpoint: str, available_now: bool,
           processing_time: str | None) -> StreamingQuery:
    writer = stream.writeStream.foreachBatch(handler).option("checkpointLocation", checkpoint)
    if available_now:
        writer = writer.trigger(availableNow=True)
    elif processing_time:
        writer = writer.trigger(processingTime=processing_time)
    return writer.start()


def ingest_trade_stream(spark: SparkSession, log_path: str, table_path: str, quarantine_path: str,
                        checkpoint: str, available_now: bool = True,
                        processing_time: str | None = "1 second",
                        max_files_per_trigger: int | None = None) -> StreamingQuery:
    """Decode aggTrade messages into the trade table, partitioned by trade_date."""
    source = feed_stream(spark, log_path, max_files_per_trigger)

    def handle(batch: DataFrame, batch_id: int) -> None:
        decoded = _wanted(feeds.decode_trades(batch)).persist()
        stream = stream_id(spark, checkpoint)
        try:
            write_batch(feeds.accepted_trades(decoded), table_path, ["trade_date"], batch_id, stream)
            write_batch(feeds.rejects(decoded), quarantine_path, ["stream"], batch_id, stream)
        finally:
            decoded.unpersist()

    return _start(source, handle, checkpoint, available_now, processing_time)


def ingest_book_stream(spark: SparkSession, log_path: str, table_path: str, quarantine_path: str,
                       checkpoint: str, host: str, tz: str = "UTC", available_now: bool = True,
                       processing_time: str | None = "2 seconds",
                       max_files_per_trigger: int | None = None) -> StreamingQuery:
    """Flatten stock books into the book table, partitioned by Date and sorted
    by DateTimeStr and Symbol within each partition."""
    source = feed_stream(spark, log_path, max_files_per_trigger)

    def handle(batch: DataFrame, batch_id: int) -> None:
        decoded = _wanted(feeds.decode_books(batch, host=host, tz=tz)).persist()
        stream = stream_id(spark, checkpoint)
        try:
            write_batch(sort_books(feeds.accepted_books(decoded)), table_path, ["Date"], batch_id, stream)
            write_batch(feeds.rejects(decoded), quarantine_path, ["stream"], batch_id, stream)
        finally:
            decoded.unpersist()

    return _start(source, handle, checkpoint, available_now, processing_time)
