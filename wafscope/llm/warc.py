"""Web archives: WARC files with one zstandard frame per record.

An archive begins with a skippable frame that holds a dictionary; every record
after it is a frame of its own, compressed with that dictionary.  Payloads
that repeat an earlier one are stored as short revisit records.
"""

from __future__ import annotations

import hashlib
import re
import struct
from collections.abc import Iterator
from datetime import datetime, timezone
from urllib.parse import quote

import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

LEAST_REVISIT = 100          # bytes; smaller payloads are always stored
DICTIONARY_BYTES = 64 << 10
SAMPLE_BYTES = 4 << 20       # of the first records of an archive, for its dictionary
_DICTIONARY_MAGIC = 0x184D2A5D
_FRAME_MAGIC = 0xFD2FB528
# Frames are written as lines of text.  What stands between two lines is itself a valid frame: a
# skippable one without content (magic number 0x184D2A50, length 0), which readers pass over.
_BETWEEN = "P*M\x18\x00\x00\x00\x00"
_REVISIT = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_RECORD = "<urn:x-record:{}>"
RECORDS = ("record_id string, record_type string, target_uri string, refers_to string, "
           "payload_bytes long, payload_digest string, payload binary, problem string")


def _record(key, uri, size, digest, refers_to, payload, date: str) -> bytes:
    http = (f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {size}"
            "\r\n\r\n").encode()
    fields = {"WARC-Type": "response" if refers_to is None else "revisit",
              "WARC-Record-ID": _RECORD.format(key), "WARC-Date": date,
              "WARC-Payload-Digest": f"sha256:{digest}",
              "Content-Type": "application/http; msgtype=response"}
    if uri is not None:
        fields["WARC-Target-URI"] = quote(uri, safe="!#$%&'()*+,/:;=?@[]~")
    if refers_to is not None:
        fields |= {"WARC-Refers-To": _RECORD.format(refers_to), "WARC-Profile": _REVISIT}
    block = http + (payload or b"")
    fields["Content-Length"] = str(len(block))
    head = "".join(f"{name}: {value}\r\n" for name, value in fields.items())
    return f"WARC/1.1\r\n{head}\r\n".encode() + block + b"\r\n\r\n"


def _dictionary(records: list[bytes]) -> zstandard.ZstdCompressionDict | None:
    try:
        return zstandard.train_dictionary(DICTIONARY_BYTES, records)
    except zstandard.ZstdError:  # too few or too small records to learn from
        return None


def _frames(records: Iterator[bytes]) -> Iterator[bytes]:
    """The dictionary frame, learnt from the first records, then a frame per record."""
    waiting, size = [], 0
    for record in records:
        waiting.append(record)
        size += len(record)
        if size >= SAMPLE_BYTES:
            break
    if not waiting:
        return
    learnt = _dictionary(waiting)
    if learnt is not None:
        content = learnt.as_bytes()
        yield struct.pack("<II", _DICTIONARY_MAGIC, len(content)) + content
    encoder = zstandard.ZstdCompressor(level=3, dict_data=learnt, write_checksum=True)
    for group in (waiting, records):
        for record in group:
            yield encoder.compress(record)


def write_archives(pages: DataFrame, path: str, key: str = "page_id", uri: str = "url",
                   payload: str = "html") -> None:
    """Write a record per row to archives in ``path``, which must not exist.

    Null payloads are empty.  Of the rows with equal payloads of at least
    ``LEAST_REVISIT`` bytes, the one with the smallest key is stored and the
    others refer to it; rows with a null key, and rows that share that
    smallest key, are all stored.  Each partition becomes one archive, so its
    size follows that of the input's partitions.
    """
    content = F.coalesce(F.col(payload).cast("binary"), F.lit(b""))
    rows = pages.select(F.col(key).cast("string").alias("key"), F.col(key).alias("order"),
                        F.col(uri).cast("string").alias("uri"), content.alias("payload")).select(
        "*", F.octet_length("payload").alias("size"), F.sha2("payload", 256).alias("digest"))
    firsts = (rows.where(F.col("size") >= LEAST_REVISIT).groupBy(F.col("digest").alias("of"))
              .agg(F.min("order").alias("first"), F.count(F.lit(1)).alias("n")).where("n > 1"))
    revisits = F.col("order") != F.col("first")
    marked = rows.join(firsts, F.col("digest") == F.col("of"), "left").select(
        "key", "uri", "size", "digest", F.when(revisits, F.col("first")).cast("string").alias("refers_to"),
        F.when(~F.coalesce(revisits, F.lit(False)), F.col("payload")).alias("payload"))
    date = datetime.now(timezone.utc).strftime("%Y-%m-%dT%H:%M:%SZ")

    def encode(batches):
        rows = (tuple(x.as_py() for x in row) for batch in batches for row in zip(*batch.columns))
        for frame in _frames(_record(*row, date) for row in rows):
            yield pa.RecordBatch.from_arrays([pa.array([frame], pa.binary())], names=["value"])

    (marked.mapInArrow(encode, "value binary").select(F.col("value").cast("string"))
     .write.option("lineSep", _BETWEEN).text(path))


def _frame(data: memoryview, at: int, decoder: zstandard.ZstdDecompressor) -> tuple[bytes, int]:
    """Decode the frame that begins at ``at``; also its end."""
    reader, out, step = decoder.decompressobj(), [], 1 << 16
    while not reader.eof:
        if at >= len(data):
            raise ValueError("the archive ends within a frame")
        out.append(reader.decompress(data[at:at + step]))
        at += step
    return b"".join(out), min(at, len(data)) - len(reader.unused_data)


def archived_records(data: bytes) -> Iterator[bytes]:
    """The decoded records of one archive."""
    view, at = memoryview(data), 0
    decoder = zstandard.ZstdDecompressor()
    while at < len(view):
        if at + 8 > len(view):
            raise ValueError("the archive ends within a frame header")
        magic, size = struct.unpack_from("<II", view, at)
        if magic >> 4 == _DICTIONARY_MAGIC >> 4:
            if at + 8 + size > len(view):
                raise ValueError("the archive ends within a skippable frame")
            if at == 0 and magic == _DICTIONARY_MAGIC:
                content = bytes(view[8:8 + size])
                if content[:4] == struct.pack("<I", _FRAME_MAGIC):  # it may itself be compressed
                    content = _frame(memoryview(content), 0, decoder)[0]
                decoder = zstandard.ZstdDecompressor(dict_data=zstandard.ZstdCompressionDict(content))
            at += 8 + size
        elif magic == _FRAME_MAGIC:
            record, at = _frame(view, at, decoder)
            yield record
        else:
            raise ValueError(f"no frame begins at byte {at}")


def parse_record(record: bytes) -> tuple:
    """The values of a ``RECORDS`` row; ``problem`` tells what a faulty record breaks."""
    head, mark, rest = record.partition(b"\r\n\r\n")
    version, *lines = head.decode("utf-8", "replace").split("\r\n")
    fields = {name.strip().lower(): value.strip() for name, _, value in (x.partition(":") for x in lines)}
    kind, length = fields.get("warc-type"), fields.get("content-length", "")
    row = [fields.get("warc-record-id"), kind, fields.get("warc-target-uri"), fields.get("warc-refers-to")]
    problem = None
    if not re.fullmatch(r"WARC/1\.[01]", version) or not mark:
        problem = "no WARC header"
    elif missing := [x for x in ("warc-type", "warc-record-id", "warc-date", "content-length")
                     if x not in fields]:
        problem = f"missing field {missing[0]}"
    elif not re.fullmatch(r"[0-9]+", length) or int(length) + 4 != len(rest) or rest[-4:] != b"\r\n\r\n":
        problem = f"content-length {length} does not match the record"
    if problem:
        return (*row, None, None, None, problem)
    block = rest[:-4]
    if fields.get("content-type", "").startswith("application/http"):
        http, _, payload = block.partition(b"\r\n\r\n")
        told = re.search(rb"(?im)^content-length:[ \t]*([0-9]+)", http)
        size = int(told[1]) if told else len(payload)
    else:
        payload, size = block, len(block)
    digest = fields.get("warc-payload-digest", "")
    if kind == "revisit":
        return (*row, size, digest.removeprefix("sha256:") or None, None, None)
    found = hashlib.sha256(payload).hexdigest()
    if size != len(payload):
        problem = f"the payload has {len(payload)} bytes instead of {size}"
    elif digest.startswith("sha256:") and digest != f"sha256:{found}":
        problem = "the payload does not match its digest"
    return (*row, len(payload), found, payload, problem)


def read_archives(spark: SparkSession, path: str, payloads: bool = True, strict: bool = True) -> DataFrame:
    """The records of all archives in ``path``, one row each (``RECORDS``).

    Headers, lengths and SHA-256 digests are checked.  A fault ends the job
    with an error if ``strict``; else ``problem`` tells it, and a damaged frame
    ends the reading of its archive.  Without ``payloads`` that column is null.
    """
    files = (spark.read.format("binaryFile").load(path).where("length > 0").select("path", "content"))

    def rows_of(name: str, data: bytes):
        try:
            for record in archived_records(data):
                yield parse_record(record)
        except (ValueError, zstandard.ZstdError) as error:
            yield (*[None] * 7, str(error))

    def decode(batches):
        for batch in batches:
            for name, data in zip(*batch.columns):
                rows, size = [], 0
                for row in rows_of(name.as_py(), data.as_buffer()):
                    if strict and row[-1]:
                        raise ValueError(f"{name.as_py()}, record {row[0]}: {row[-1]}")
                    rows.append(row if payloads else (*row[:6], None, row[7]))
                    size += len(rows[-1][6] or b"") + 500
                    if size > SAMPLE_BYTES:
                        yield _batch(rows)
                        rows, size = [], 0
                if rows:
                    yield _batch(rows)

    return files.mapInArrow(decode, RECORDS)


def _batch(rows: list[tuple]) -> pa.RecordBatch:
    names = [x.split()[0] for x in RECORDS.split(", ")]
    kinds = [pa.int64() if n == "payload_bytes" else pa.binary() if n == "payload" else pa.string()
             for n in names]
    return pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(zip(*rows), kinds)], names=names)


def key_of(record: str):
    """The key in a record id that ``write_archives`` made, as text."""
    return F.regexp_extract(record, r"^<urn:x-record:(.*)>$", 1)
