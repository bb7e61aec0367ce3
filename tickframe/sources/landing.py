"""The landing log: raw feed messages appended, unparsed, to a Parquet table.

Incoming messages arrive as newline-delimited JSON files of
``{"seq": n, "data": "<message text>"}`` lines.  A checkpointed stream lands
each file exactly once; the table is the single ordered log all ingest jobs
read from.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tickframe.schemas import FEED_LOG
from tickframe.sources.files import is_file

INCOMING_SCHEMA = "seq BIGINT, data STRING"


def landing_stream(spark: SparkSession, incoming_dir: str, stream: str,
                   max_files_per_trigger: int | None = None) -> DataFrame:
    """The incoming files of one stream as a streaming DataFrame in log columns."""
    reader = spark.readStream.schema(INCOMING_SCHEMA)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    raw = reader.json(incoming_dir)
    return raw.select("seq", F.lit(stream).alias("stream"),
                      F.current_timestamp().alias("received_at"), "data")


def land_raw_feed(spark: SparkSession, incoming_dir: str, stream: str, log_path: str,
                  checkpoint: str, available_now: bool = True,
                  processing_time: str | None = None) -> StreamingQuery:
    """Start landing ``incoming_dir`` into the log at ``log_path``.

    The file sink and its checkpoint make landing exactly-once: a file already
    landed is never landed again, even when the same files are offered again.
    """
    writer = (landing_stream(spark, incoming_dir, stream).writeStream
              .format("parquet").outputMode("append").option("checkpointLocation", checkpoint))
    if available_now:
        writer = writer.trigger(availableNow=True)
    elif processing_time:
        writer = writer.trigger(processingTime=processing_time)
    return writer.start(log_path)


def stream_source(spark: SparkSession, path: str) -> str:
    """What to read as a stream for the table at ``path``.

    A stream reads folders and globs, not single files, so a table that is one
    file becomes a glob that matches it alone.  A folder stays as it is: Spark
    then takes only files that the stream which wrote them has committed, and
    through a glob it would take all.
    """
    return f"{path[:-1]}[{path[-1]}]" if is_file(spark, path) else path


def read_log(spark: SparkSession, log_path: str) -> DataFrame:
    """The landing log table (any files written by the landing stream)."""
    return spark.read.schema(FEED_LOG).parquet(log_path)


# Bytes of log files taken by one micro-batch, unless a number of files is given.
BYTES_PER_TRIGGER = 16 << 30


def feed_stream(spark: SparkSession, log_path: str, max_files_per_trigger: int | None = None,
                max_bytes_per_trigger: int | None = BYTES_PER_TRIGGER) -> DataFrame:
    """The landing log read as a stream with its declared schema.

    A backlog is taken in several micro-batches, each bounded by a number of
    files or else by their size.  Without either bound a micro-batch takes all
    that has been committed.
    """
    reader = spark.readStream.schema(FEED_LOG)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    elif max_bytes_per_trigger:
        reader = reader.option("maxBytesPerTrigger", max_bytes_per_trigger)
    return reader.parquet(stream_source(spark, log_path))
