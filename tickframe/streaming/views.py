"""Live views kept fresh as stored tables stream in.

Each micro-batch merges the previous snapshot with the new rows and
publishes a new versioned snapshot.  The merged state is bounded by the view
itself (n rows per symbol, n books, one ticker per symbol), never by the
history.  Replaced snapshots are removed after ``keep_minutes``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tickframe import schemas
from tickframe.operators.books import newest_books
from tickframe.operators.trades import newest_first, rank_rows
from tickframe.sources.landing import stream_source
from tickframe.streaming.batches import KEEP_MINUTES, Publisher, read_snapshot

TRADE_STATE = schemas.TRADE_COLUMNS + ["seq"]


def _stream(spark: SparkSession, path: str, schema, max_files_per_trigger: int | None) -> DataFrame:
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(stream_source(spark, path))


def _start(stream: DataFrame, handler, checkpoint: str, available_now: bool,
           processing_time: str | None) -> StreamingQuery:
    writer = stream.writeStream.foreachBatch(handler).option("checkpointLocation", checkpoint)
    if available_now:
        writer = writer.trigger(availableNow=True)
    elif processing_time:
        writer = writer.trigger(processingTime=processing_time)
    return writer.start()


def _state_schema(schema, columns):
    from pyspark.sql import types as T
    by_name = {f.name: f for f in schema.fields}
    return T.StructType([by_name[c] for c in columns])


def stream_latest_trades(spark: SparkSession, trades_path: str, view_root: str, checkpoint: str,
                         n: int = 100, available_now: bool = True, processing_time: str | None = "8 seconds",
                         max_files_per_trigger: int | None = None,
                         keep_minutes: float = KEEP_MINUTES) -> StreamingQuery:
    """Keep the newest ``n`` trades of every symbol; snapshots hold rank + ten columns + seq."""
    state_schema = _state_schema(schemas.AGG_TRADES, TRADE_STATE)
    source = _stream(spark, trades_path, schemas.AGG_TRADES, max_files_per_trigger)

    publisher = Publisher(spark, view_root, keep_minutes)

    def handle(batch: DataFrame, batch_id: int) -> None:
        previous = read_snapshot(spark, view_root, state_schema, below=batch_id)
        merged = previous.select(*TRADE_STATE).unionByName(batch.select(*TRADE_STATE))
        top = rank_rows(merged, newest_first(), n, ["symbol"]).select("rank", *TRADE_STATE)
        publisher.publish(top, batch_id)

    return _start(source, handle, checkpoint, available_now, processing_time)


def stream_latest_books(spark: SparkSession, books_path: str, view_root: str, checkpoint: str,
                        n: int = 20, available_now: bool = True, processing_time: str | None = "4 seconds",
                        max_files_per_trigger: int | None = None,
                         keep_minutes: float = KEEP_MINUTES) -> StreamingQuery:
    """Keep the newest ``n`` books across all symbols; snapshots hold rank + 25 columns + seq."""
    state_cols = schemas.BOOK_COLUMNS + ["seq"]
    state_schema = _state_schema(schemas.BOOK_SNAPSHOTS, state_cols)
    source = _stream(spark, books_path, schemas.BOOK_SNAPSHOTS, max_files_per_trigger)

    publisher = Publisher(spark, view_root, keep_minutes)

    def handle(batch: DataFrame, batch_id: int) -> None:
        previous = read_snapshot(spark, view_root, state_schema, below=batch_id)
        merged = previous.select(*state_cols).unionByName(batch.select(*state_cols))
        top = rank_rows(merged, newest_books(), n).select("rank", *state_cols)
        publisher.publish(top, batch_id)

    return _start(source, handle, checkpoint, available_now, processing_time)


def stream_ticker_board(spark: SparkSession, tickers_path: str, view_root: str, checkpoint: str,
                        available_now: bool = True, processing_time: str | None = "10 seconds",
                        max_files_per_trigger: int | None = None,
                         keep_minutes: float = KEEP_MINUTES) -> StreamingQuery:
    """Keep the newest ticker row of every symbol (all 17 columns).

    Rows of one symbol captured at the same instant are told apart by their
    other columns, so a replayed batch keeps the same row.
    """
    cols = schemas.TICKER_SNAPSHOTS.fieldNames()
    source = _stream(spark, tickers_path, schemas.TICKER_SNAPSHOTS, max_files_per_trigger)
    w = Window.partitionBy("symbol").orderBy(F.desc("captured_at"),
                                             *[F.desc_nulls_last(c) for c in cols if c not in ("symbol", "captured_at")])

    publisher = Publisher(spark, view_root, keep_minutes)

    def handle(batch: DataFrame, batch_id: int) -> None:
        previous = read_snapshot(spark, view_root, schemas.TICKER_SNAPSHOTS, below=batch_id)
        merged = previous.select(*cols).unionByName(batch.select(*cols))
        newest = merged.withColumn("_rn", F.row_number().over(w)).where(F.col("_rn") == 1).select(*cols)
        publisher.publish(newest, batch_id)

    return _start(source, handle, checkpoint, available_now, processing_time)


def read_view(spark: SparkSession, view_root: str, schema=None) -> DataFrame:
    """The newest published snapshot of a view."""
    return read_snapshot(spark, view_root, schema)
