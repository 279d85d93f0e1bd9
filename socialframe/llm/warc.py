"""WARC archives as a Spark data source, and archiving of web pages with revisit records.

``register`` adds the format ``warc``. Each task writes its own file of
separately compressed records, and the driver names the files of finished
tasks only when all have ended. Every gzip member carries its own length, so a
reader that parsed a record's headers and does not want it jumps to the next
one without decompressing the payload.
"""

from __future__ import annotations

import hashlib
import struct
import uuid
import zlib
from collections.abc import Iterator
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, functions as F
from pyspark.sql.datasource import (DataSource, DataSourceArrowWriter, DataSourceReader, EqualTo, Filter, In,
                                    InputPartition, WriterCommitMessage)

from socialframe.llm.batches import open_folder
from socialframe.session import SavedTable

SCHEMA = ("record_id string, record_type string, target_uri string, payload_digest string, payload_bytes long, "
          "refers_to string, payload binary")
COLUMNS = [part.split()[0] for part in SCHEMA.split(", ")]
HEADERS = {"record_id": "warc-record-id", "record_type": "warc-type", "target_uri": "warc-target-uri",
           "payload_digest": "warc-payload-digest", "refers_to": "warc-refers-to"}
REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
EXTRA = struct.Struct("<H2sHII")
SUFFIX = ".warc.gz"
READ_BYTES = 1 << 16


def _one_line(value: str) -> str:
    return " ".join(value.split())


def format_record(row: dict, date: str) -> bytes:
    """One record as a gzip member whose extra field ``sl`` holds its packed and plain length."""
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {row['payload_bytes']}\r\n\r\n"
    body = http.encode() + (row["payload"] or b"" if row["record_type"] == "response" else b"")
    lines = ["WARC/1.1", f"WARC-Type: {row['record_type']}", f"WARC-Record-ID: <{row['record_id']}>",
             f"WARC-Date: {date}", f"WARC-Payload-Digest: sha256:{row['payload_digest']}"]
    if row["target_uri"] is not None:
        lines.append(f"WARC-Target-URI: {_one_line(row['target_uri'])}")
    if row["refers_to"] is not None:
        lines += [f"WARC-Refers-To: <{row['refers_to']}>", f"WARC-Profile: {REVISIT_PROFILE}"]
    lines += ["Content-Type: application/http; msgtype=response", f"Content-Length: {len(body)}", "", ""]
    plain = "\r\n".join(lines).encode() + body + b"\r\n\r\n"
    packer = zlib.compressobj(6, zlib.DEFLATED, -15)
    packed = packer.compress(plain) + packer.flush()
    total = 10 + EXTRA.size + len(packed) + 8
    head = b"\x1f\x8b\x08\x04\0\0\0\0\0\xff" + EXTRA.pack(12, b"sl", 8, total & 0xFFFFFFFF, len(plain) & 0xFFFFFFFF)
    return head + packed + struct.pack("<II", zlib.crc32(plain), len(plain) & 0xFFFFFFFF)


@dataclass
class Written(WriterCommitMessage):
    name: str | None


class WarcWriter(DataSourceArrowWriter):
    """Writes hidden files and shows them once every task has ended."""

    def __init__(self, options: dict):
        self.path, self.date = options["path"], options.get("date", "1970-01-01T00:00:00Z")

    def write(self, iterator: Iterator[pa.RecordBatch]) -> Written:
        files, folder = open_folder(self.path)
        name, out = uuid.uuid4().hex + SUFFIX, None
        for batch in iterator:
            if out is None and batch.num_rows:
                files.create_dir(folder, recursive=True)
                out = files.open_output_stream(f"{folder}/.{name}", compression=None)
            for k in range(batch.num_rows):
                out.write(format_record({n: batch.column(n)[k].as_py() for n in COLUMNS}, self.date))
        if out is None:
            return Written(None)
        out.close()
        return Written(name)

    def commit(self, messages: list[Written | None]) -> None:
        files, folder = open_folder(self.path)
        files.create_dir(folder, recursive=True)
        for message in messages:
            if message and message.name:
                files.move(f"{folder}/.{message.name}", f"{folder}/{message.name}")

    def abort(self, messages: list[Written | None]) -> None:
        """Files of an unfinished write stay hidden, so no reader sees them."""


class Archive:
    """Reads the records of one archive file in order."""

    def __init__(self, file):
        self.file, self.size = file, file.size()

    def records(self, wanted) -> Iterator[tuple[dict, bytes | None]]:
        """Headers of every record, and its block where ``wanted(headers)`` holds."""
        at = 0
        while at < self.size:
            chunk = self.file.read_at(min(READ_BYTES, self.size - at), at)
            packed = chunk[:2] == b"\x1f\x8b"
            inflate = zlib.decompressobj(31) if packed else None
            taken = len(chunk)
            plain = inflate.decompress(chunk, READ_BYTES) if packed else chunk
            while b"\r\n\r\n" not in plain.lstrip(b"\r\n") and not (packed and inflate.eof):
                rest = inflate.unconsumed_tail if packed else b""
                if not rest:
                    rest = self.file.read_at(min(READ_BYTES, self.size - at - taken), at + taken)
                    taken += len(rest)
                    if not rest:
                        break
                plain += inflate.decompress(rest, READ_BYTES) if packed else rest
            blank = len(plain) - len(plain.lstrip(b"\r\n"))
            end = plain.find(b"\r\n\r\n", blank)
            if end < 0:
                if blank < len(plain) or packed and not inflate.eof:
                    raise ValueError(f"the headers of the record at byte {at} have no end")
                # Blank lines at the end of a file, or a gzip member without a record.
                at += taken - (len(inflate.unused_data) if packed else 0)
                continue
            headers = {}
            for line in plain[blank:end].decode("utf-8", "replace").split("\r\n")[1:]:
                name, _, value = line.partition(":")
                headers[name.strip().lower()] = value.strip()
            start, length = end + 4, int(headers.get("content-length", 0))
            keep = wanted(headers)
            if packed and not keep and chunk[3] & 4 and chunk[12:14] == b"sl":
                at += EXTRA.unpack(chunk[10:10 + EXTRA.size])[3]
                yield headers, None
                continue
            if not packed:
                block = None
                if keep:
                    block = plain[start:start + length]
                    if len(block) < length:
                        block += self.file.read_at(length - len(block), at + len(plain))
                at += start + length + 4
                yield headers, block
                continue
            parts = [plain[start:]]
            while not inflate.eof:
                rest = inflate.unconsumed_tail
                if not rest:
                    rest = self.file.read_at(min(READ_BYTES, self.size - at - taken), at + taken)
                    taken += len(rest)
                    if not rest:
                        break
                part = inflate.decompress(rest, 1 << 20)
                if keep:
                    parts.append(part)
            at += taken - len(inflate.unused_data)
            yield headers, b"".join(parts)[:length] if keep else None


def _value(headers: dict, column: str) -> str | None:
    value = headers.get(HEADERS[column])
    if value is None:
        return None
    return value.removeprefix("sha256:") if column == "payload_digest" else value.strip("<>") if column in (
        "record_id", "refers_to") else value


class WarcReader(DataSourceReader):
    """Plans files into partitions of about ``partition_bytes`` and filters by headers while reading."""

    def __init__(self, options: dict):
        self.path = options["path"]
        self.partition_bytes = int(options.get("partition_bytes", 64 << 20))
        self.payload = options.get("payload", "true").lower() == "true"
        self.allowed: list[tuple[str, frozenset]] = []

    def pushFilters(self, filters: list[Filter]) -> Iterator[Filter]:
        for condition in filters:
            if isinstance(condition, (EqualTo, In)) and condition.attribute[0] in HEADERS:
                values = condition.value if isinstance(condition, In) else [condition.value]
                self.allowed.append((condition.attribute[0], frozenset(values)))
            else:
                yield condition

    def partitions(self) -> list[InputPartition]:
        from pyarrow import fs

        files, folder = open_folder(self.path)
        found = sorted((f.path, f.size) for f in files.get_file_info(fs.FileSelector(folder, recursive=True))
                       if f.is_file and f.base_name.endswith((".warc", SUFFIX)) and f.base_name[0] not in "._")
        parts, size = [[]], 0
        for path, n in found:
            if size and size + n > self.partition_bytes:
                parts.append([])
                size = 0
            parts[-1].append(path)
            size += n
        return [InputPartition(p) for p in parts]

    def read(self, partition: InputPartition) -> Iterator[tuple]:
        files, _ = open_folder(self.path)
        accepted = lambda headers: all(_value(headers, column) in values for column, values in self.allowed)
        for path in partition.value:
            with files.open_input_file(path) as file:
                # Only the length in the HTTP headers tells the payload size of a revisit, so its short block is read.
                for headers, block in Archive(file).records(accepted):
                    if block is None:
                        continue
                    payload, n_bytes = self._payload(headers, block)
                    yield (*(_value(headers, c) for c in COLUMNS[:4]), n_bytes, _value(headers, "refers_to"), payload)

    def _payload(self, headers: dict, block: bytes) -> tuple[bytes | None, int]:
        if "application/http" not in headers.get("content-type", ""):
            return (block if self.payload else None), len(block)
        http, _, payload = block.partition(b"\r\n\r\n")
        if headers.get("warc-type") == "revisit":
            lengths = [int(line.split(b":")[1]) for line in http.split(b"\r\n") if line.lower().startswith(b"content-length:")]
            return None, lengths[0] if lengths else 0
        digest = _value(headers, "payload_digest")
        if headers.get("warc-payload-digest", "").startswith("sha256:") and hashlib.sha256(payload).hexdigest() != digest:
            raise ValueError(f"payload of {headers.get('warc-record-id')} does not match its digest")
        return (payload if self.payload else None), len(payload)


class WarcDataSource(DataSource):
    """``spark.read.format("warc").load(folder)`` and ``df.write.format("warc").save(folder)``.

    Reading takes the options ``payload`` (``false`` leaves payloads out) and
    ``partition_bytes``; writing takes ``date``, the capture time of all records.
    """

    @classmethod
    def name(cls) -> str:
        return "warc"

    def schema(self) -> str:
        return SCHEMA

    def reader(self, schema) -> WarcReader:
        return WarcReader(self.options)

    def writer(self, schema, overwrite: bool) -> WarcWriter:
        return WarcWriter(self.options)


def register(spark: SparkSession) -> None:
    """Make the format known to a session and let Spark push filters down to it."""
    spark.conf.set("spark.sql.python.filterPushdown.enabled", "true")
    spark.dataSource.register(WarcDataSource)


def archive_records(pages: DataFrame, id_col: str = "page_id", url_col: str = "url", html_col: str = "html",
                    least_bytes: int = 100) -> DataFrame:
    """One WARC record per page, with repeated payloads stored once.

    Of pages with equal payloads of at least ``least_bytes`` bytes the one with
    the smallest id is a response, and the others are revisits that refer to it.
    A null page has an empty payload. Rows that share the smallest id are all
    responses; a null id is archived under the name ``null`` and never referred to.
    """
    payload = F.encode(F.coalesce(F.col(html_col), F.lit("")), "utf-8")
    rows = pages.select(F.col(id_col).alias("id"), F.col(url_col).alias("target_uri"), payload.alias("payload")).select(
        "*", F.sha2("payload", 256).alias("payload_digest"), F.octet_length("payload").cast("long").alias("payload_bytes"))
    # Saved first, so that Spark knows its size: a small one is sent to the pages instead of shuffling them.
    repeated = SavedTable(rows.where(F.col("payload_bytes") >= least_bytes).groupBy("payload_digest")
                          .agg(F.min("id").alias("first"), F.count(F.lit(1)).alias("n"))
                          .where("n > 1 AND first IS NOT NULL").drop("n"), "repeated-payloads").df
    revisit = F.col("first").isNotNull() & ~F.col("id").eqNullSafe(F.col("first"))
    name = lambda column: F.concat(F.lit("urn:page:"), F.coalesce(F.col(column).cast("string"), F.lit("null")))
    return rows.join(repeated, "payload_digest", "left").select(
        name("id").alias("record_id"), F.when(revisit, "revisit").otherwise("response").alias("record_type"),
        "target_uri", "payload_digest", "payload_bytes", F.when(revisit, name("first")).alias("refers_to"),
        F.when(~revisit, F.col("payload")).alias("payload"))
