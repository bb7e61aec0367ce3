"""tickframe: market-data landing, decoding and analytics on Apache Spark.

The library lands raw JSON feeds of futures trades and stock order books,
decodes them into typed tables with bad records set aside, and answers the
usual questions over them -- latest trades and books, trailing statistics,
candles, 24-hour leaderboards, price ladders and storage reports -- in batch
or with Structured Streaming.

Every operator is a plain ``DataFrame -> DataFrame`` function built from
Spark's own expressions, so Catalyst can push filters into the Parquet scans,
prune columns and plan partial aggregation.  Nothing here reads the wall
clock or the host time zone: callers pass ``as_of`` instants and ``tz`` names.
"""

__version__ = "0.1.0"
