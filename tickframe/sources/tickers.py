"""Saved exchange ticker snapshots: one multi-line JSON array file per capture."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tickframe.schemas import TICKER_FIELDS


def scan_ticker_snapshot(spark: SparkSession, path: str) -> DataFrame:
    """Load snapshot files into the 16 fixed ticker columns.

    Each file is a JSON array of ticker objects.  Only the 16 exchange fields
    are read (extra keys are dropped by the declared schema); text stays
    text, and a missing key gives NULL.  A multi-line JSON file cannot be
    split, so each capture is read by one task; a capture is one poll of the
    exchange (a few thousand tickers), and many captures spread over many
    tasks.
    """
    rows = spark.read.schema(TICKER_FIELDS).option("multiLine", True).json(path)
    return rows.select(*TICKER_FIELDS.fieldNames())
