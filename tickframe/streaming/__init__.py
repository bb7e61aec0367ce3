"""Structured Streaming jobs: feed ingest, live views and streaming candles.

Every job is checkpointed, so a stop and restart neither repeats nor loses
input, and none uses a watermark except the candle job, which needs one to
close windows.
"""
