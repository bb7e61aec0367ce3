"""WARC archives as a Spark data source.

After :func:`register`, ``spark.read.format("warc").load(folder)`` and
``df.write.format("warc").mode("append").save(folder)`` work on folders of
``.warc.gz`` files, one gzip member per record.  Each member notes its own
compressed length in a gzip extra field, so a reader that has seen a record's
headers and doesn't want it, or only wants its headers, goes on to the next one
without unpacking the payload.  Archives without that field can be read too.

Every write commits a list of its files; files of failed or repeated tasks are
on no list and are never read.  A folder without lists is read as it is.
"""

from __future__ import annotations

import json
import struct
import uuid
import zlib
from collections.abc import Iterator
from dataclasses import dataclass

import pyarrow as pa
import pyarrow.fs as pafs
from pyspark.sql import SparkSession
from pyspark.sql.datasource import (
    DataSource, DataSourceReader, DataSourceWriter, EqualTo, Filter, In, InputPartition, StringStartsWith,
    WriterCommitMessage,
)

SCHEMA = ("record_id string, record_type string, target_uri string, record_date string, refers_to string, "
          "payload_digest string, payload_length long, payload binary")
# Columns that are headers of a record, by header name.
HEADERS = {
    "record_id": "WARC-Record-ID", "record_type": "WARC-Type", "target_uri": "WARC-Target-URI",
    "record_date": "WARC-Date", "refers_to": "WARC-Refers-To", "payload_digest": "WARC-Payload-Digest",
}
LISTS = "_files"
_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_FIELD = b"SL"


def _packed(record: bytes) -> bytes:
    """One gzip member whose extra field holds its whole length."""
    deflate = zlib.compressobj(6, zlib.DEFLATED, -zlib.MAX_WBITS)
    body = deflate.compress(record) + deflate.flush()
    head = b"\x1f\x8b\x08\x04" + bytes(5) + b"\xff" + struct.pack("<H2sHQ", 12, _FIELD, 8, 10 + 14 + len(body) + 8)
    return head + body + struct.pack("<II", zlib.crc32(record), len(record) & 0xFFFFFFFF)


def encode_record(row) -> bytes:
    """A record in WARC 1.1 form; header fields that are null are left out.

    A revisit holds no payload, only the digest and length of the one it
    refers to.
    """
    payload = bytes(row["payload"] or b"") if row["record_type"] != "revisit" else b""
    fields = [(name, row[column]) for column, name in HEADERS.items()]
    fields += [("WARC-Profile", _PROFILE if row["record_type"] == "revisit" else None),
               ("X-Payload-Length", row["payload_length"]), ("Content-Length", len(payload))]
    head = "".join(f"{name}: {_one_line(value)}\r\n" for name, value in fields if value is not None)
    return b"WARC/1.1\r\n" + head.encode() + b"\r\n" + payload + b"\r\n\r\n"


def _one_line(value: object) -> str:
    return str(value).replace("\r", " ").replace("\n", " ")


@dataclass
class _Written(WriterCommitMessage):
    path: str | None


class _Writer(DataSourceWriter):
    def __init__(self, folder: str) -> None:
        self.folder = folder

    def write(self, rows: Iterator) -> _Written:
        fs, folder = pafs.FileSystem.from_uri(_uri(self.folder))
        fs.create_dir(folder, recursive=True)
        name = f"{uuid.uuid4().hex}.warc.gz"
        first = next(rows, None)
        if first is None:
            return _Written(None)
        with fs.open_output_stream(f"{folder}/{name}", compression=None) as out:
            out.write(_packed(encode_record(first)))
            for row in rows:
                out.write(_packed(encode_record(row)))
        return _Written(name)

    def commit(self, messages: list[_Written | None]) -> None:
        fs, folder = pafs.FileSystem.from_uri(_uri(self.folder))
        fs.create_dir(f"{folder}/{LISTS}", recursive=True)
        names = [m.path for m in messages if m and m.path]
        with fs.open_output_stream(f"{folder}/{LISTS}/{uuid.uuid4().hex}.json", compression=None) as out:
            out.write(json.dumps(names).encode())

    def abort(self, messages: list[_Written | None]) -> None:
        """Files of an aborted write are on no list."""


def _uri(path: str) -> str:
    return path if "://" in path else f"file://{path.removeprefix('file:')}"


@dataclass
class _File(InputPartition):
    path: str


class _Reader(DataSourceReader):
    def __init__(self, folder: str, columns: list[str]) -> None:
        self.folder, self.columns, self.tests = folder, columns, []

    def pushFilters(self, filters: list[Filter]) -> Iterator[Filter]:
        """Take over comparisons of header columns; the rest stays with Spark."""
        for test in filters:
            if isinstance(test, (EqualTo, In, StringStartsWith)) and len(test.attribute) == 1 \
                    and test.attribute[0] in HEADERS:
                self.tests.append((type(test).__name__, HEADERS[test.attribute[0]], test.value))
            else:
                yield test

    def partitions(self) -> list[_File]:
        fs, folder = pafs.FileSystem.from_uri(_uri(self.folder))
        lists = fs.get_file_info(pafs.FileSelector(f"{folder}/{LISTS}", allow_not_found=True))
        if lists:
            names = [n for info in lists for n in json.loads(fs.open_input_stream(info.path).read())]
            return [_File(f"{folder}/{name}") for name in sorted(names)]
        return [_File(info.path) for info in fs.get_file_info(pafs.FileSelector(folder))
                if info.path.endswith((".warc.gz", ".warc"))]

    def wanted(self, headers: dict[str, str]) -> bool:
        checks = {"EqualTo": lambda a, b: a == b, "In": lambda a, b: a in b,
                  "StringStartsWith": lambda a, b: a is not None and a.startswith(b)}
        return all(checks[kind](headers.get(name.lower()), value) for kind, name, value in self.tests)

    def read(self, partition: _File) -> Iterator[tuple]:
        if partition is None:
            return
        fs, _ = pafs.FileSystem.from_uri(_uri(self.folder))
        with_payload = "payload" in self.columns
        with fs.open_input_file(partition.path) as source:
            for headers, payload in read_records(source, self.wanted, with_payload):
                values = {column: headers.get(name.lower()) for column, name in HEADERS.items()}
                length = headers.get("x-payload-length", headers.get("content-length"))
                values |= {"payload_length": int(length) if length else None, "payload": payload}
                yield tuple(values[c] for c in self.columns)


class _Member:
    """One record of an archive, unpacked only as far as it is read."""

    def __init__(self, source: pa.NativeFile, at: int) -> None:
        self.source, self.start = source, at
        source.seek(at)
        head = source.read(24)
        self.packed = head[:2] == b"\x1f\x8b"
        known = self.packed and len(head) == 24 and head[3] & 4 and head[12:14] == _FIELD
        self.end = at + struct.unpack("<Q", head[16:24])[0] if known else None
        self.inflate = zlib.decompressobj(31)
        self.data = b""
        source.seek(at)

    def more(self) -> bool:
        chunk = self.inflate.unconsumed_tail or self.source.read(1 << 16)
        if not chunk or self.packed and self.inflate.eof:
            return False
        self.data += self.inflate.decompress(chunk) if self.packed else chunk
        return True

    def upto(self, mark: bytes) -> int:
        while (at := self.data.find(mark)) < 0:
            if not self.more():
                return -1
        return at

    def content(self, start: int, length: int) -> bytes:
        parts, have = [self.data], len(self.data)
        while have < start + length:
            self.data = b""
            if not self.more():
                break
            parts.append(self.data)
            have += len(self.data)
        self.data = b"".join(parts)
        return self.data[start:start + length]

    def next_start(self, record_end: int) -> int:
        if self.end is not None:
            return self.end
        if not self.packed:
            return self.start + record_end
        while not self.inflate.eof:
            self.data = b""
            if not self.more():
                break
        return self.source.tell() - len(self.inflate.unused_data)


def read_records(source: pa.NativeFile, wanted=lambda headers: True,
                 with_payload: bool = True) -> Iterator[tuple[dict[str, str], bytes | None]]:
    """Headers, by lower-case name, and payload of each wanted record.

    A truncated last record is an error, not an end.
    """
    at, size = 0, source.size()
    while at < size:
        member = _Member(source, at)
        end = member.upto(b"\r\n\r\n")
        if end < 0:
            raise ValueError(f"WARC record at byte {at} has no end of headers")
        lines = member.data[:end].decode("utf-8", "replace").split("\r\n")
        headers = {k.strip().lower(): v.strip() for k, _, v in (x.partition(":") for x in lines[1:])}
        length = int(headers["content-length"])
        if wanted(headers):
            payload = member.content(end + 4, length) if with_payload else None
            if payload is not None and len(payload) < length:
                raise ValueError(f"WARC record at byte {at} is cut off")
            yield headers, payload
        at = member.next_start(end + 4 + length + 4)


class WarcSource(DataSource):
    """Registered as ``warc``; see the module."""

    @classmethod
    def name(cls) -> str:
        return "warc"

    def schema(self) -> str:
        return SCHEMA

    def reader(self, schema) -> _Reader:
        return _Reader(self.options["path"], schema.fieldNames())

    def writer(self, schema, overwrite: bool) -> _Writer:
        if overwrite:
            raise ValueError("archives are only appended to; write to a new folder instead")
        return _Writer(self.options["path"])


def register(spark: SparkSession) -> None:
    """Make the ``warc`` format known to a session, with filters pushed down to it."""
    spark.conf.set("spark.sql.python.filterPushdown.enabled", "true")
    spark.dataSource.register(WarcSource)
