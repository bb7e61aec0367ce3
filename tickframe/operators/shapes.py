"""Which fields and types occur in messages that no decoder takes, to notice new or changed feed formats."""

from __future__ import annotations

import json
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickframe.functions import json as J
from tickframe.operators import feeds

ANY_ITEM = "[]"
_TYPES = {dict: "object", list: "array", str: "string", bool: "boolean", type(None): "null"}
_SHAPE = "stream string, tag string, path array<string>, type string, messages bigint, first_seq bigint, last_seq bigint"
_ARROW = pa.schema([("stream", pa.string()), ("tag", pa.string()), ("path", pa.list_(pa.string())), ("type", pa.string()),
                    ("messages", pa.int64()), ("first_seq", pa.int64()), ("last_seq", pa.int64())])


def undecoded_messages(feed: DataFrame) -> DataFrame:
    """Messages of unknown kinds and broken trades and books: ``stream, tag, seq, data``.

    ``tag`` is what the message says it is: the event type, or a book's ``cmd_id``.
    """
    of_trades = F.col("stream") == feeds.TRADES_STREAM
    unknown = feeds.tag().isNotNull() & ~feeds.tag().isin(feeds.KNOWN_KINDS)
    reason = F.when(of_trades, feeds.trade_reason()).otherwise(feeds.book_reason())
    tag = F.when(of_trades, feeds.tag()).otherwise(J.integer(F.col("msg"), "$.cmd_id").cast("string"))
    rows = feeds.with_message(feed.where(F.col("stream").isin(feeds.TRADES_STREAM, feeds.BOOKS_STREAM)))
    wanted = F.col("is_object") & ((of_trades & unknown) | reason.isin("bad_trade", "bad_book"))
    return (feeds.settle(rows.select("stream", tag.alias("tag"), "seq", "data", wanted.alias("wanted")))
            .where("wanted").drop("wanted"))


def fields_of(text: str) -> set[tuple[tuple[str, ...], str]]:
    """Path and type of every value within a JSON message; ``[]`` stands for any item of an array."""
    # Of a number only the length is taken, so that none is too long to convert.
    found, open_values = set(), [((), json.loads(text, strict=False, parse_int=len, parse_float=len))]
    while open_values:
        path, value = open_values.pop()
        if path:
            found.add((path, _TYPES.get(type(value), "number")))
        if isinstance(value, dict):
            open_values += [((*path, key), item) for key, item in value.items()]
        elif isinstance(value, list):
            open_values += [((*path, ANY_ITEM), item) for item in value]
    return found


def _count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        seen: dict[tuple, list[int]] = {}
        for row in batch.to_pylist():
            for field in fields_of(row["data"]):
                entry = seen.setdefault((row["stream"], row["tag"], *field), [0, row["seq"], row["seq"]])
                entry[:] = entry[0] + 1, min(entry[1], row["seq"]), max(entry[2], row["seq"])
        rows = [(stream, tag, [key.encode("utf-8", "replace").decode() for key in path], kind, *figures)
                for (stream, tag, path, kind), figures in seen.items()]
        yield pa.RecordBatch.from_pylist([dict(zip(_ARROW.names, row)) for row in rows], schema=_ARROW)


def message_shapes(feed: DataFrame) -> DataFrame:
    """How many undecoded messages hold each field with each type, and where in the log they start and end.

    JSON of any depth can't be walked by column expressions, so the few messages
    that no decoder takes are read in Python; each batch passes on counts only.
    """
    return (undecoded_messages(feed).mapInArrow(_count, _SHAPE).groupBy("stream", "tag", "path", "type")
            .agg(F.sum("messages").alias("messages"), F.min("first_seq").alias("first_seq"),
                 F.max("last_seq").alias("last_seq")))
