"""Web archives (WARC 1.1) of individually compressed records that share a Zstandard dictionary."""

from __future__ import annotations

import base64
import hashlib
import io
import re
import struct
import uuid
from collections.abc import Iterator
from datetime import UTC, datetime
from urllib.parse import quote, unquote

import pyarrow as pa
import zstandard
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gridlens.llm.shared import filesystem, new_folder, one_per_task, stored

#: Magic number of the skippable frame that holds the dictionary, by the .warc.zst convention.
DICTIONARY_FRAME = 0x184D2A5D
#: Bytes of records to learn a dictionary from, and its largest size.
SAMPLE_BYTES, DICTIONARY_BYTES = 2_000_000, 65_536
_REVISIT = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_COLUMNS = ["payload_bytes", "payload_digest", "record_type", "refers_to"]


def write_archives(pages: DataFrame, id_col: str = "page_id", url_col: str = "url", payload_col: str = "html") -> DataFrame:
    """Write a record for each page into archives in a new shared folder; returns their list (``file``).

    Of pages with equal payloads, that with the largest id is archived as a response; the others
    become revisits that refer to it and hold no payload.  Each task learns a dictionary from its
    first records, puts it in front of its archive and compresses every record on its own, so that
    single records can be read.  A null payload is empty; pages without an id are responses; rows
    that repeat the largest id are responses too.  Other columns are ignored.
    """
    payload = F.coalesce(F.col(payload_col), F.lit("")).cast("binary")
    pages = pages.select(F.col(id_col).alias("id"), F.col(url_col).alias("url"), payload.alias("payload"))
    pages = pages.withColumn("digest", F.sha1("payload"))
    copied = pages.groupBy("digest").agg(F.max("id").alias("response"), F.count("*").alias("n")).where("n > 1")
    records = pages.join(copied, "digest", "left").select(
        "id", "url", "payload", "digest", F.when(F.col("response") != F.col("id"), F.col("response")).alias("refers_to")
    )
    folder, now = new_folder(pages.sparkSession, "archives"), datetime.now(UTC).strftime("%Y-%m-%dT%H:%M:%SZ")
    return stored(records.mapInArrow(lambda batches: _written(batches, folder, now), "file string"), "archive-list")


def read_archives(files: DataFrame, id_type: str = "bigint", id_col: str = "page_id") -> DataFrame:
    """One row per record of the listed archives.

    Columns: the page's id, ``payload_bytes`` and ``payload_digest`` (base32 SHA-1) of the full payload,
    ``record_type`` (response or revisit) and ``refers_to``, the id of a revisit's response.
    """
    schema = "id string, payload_bytes bigint, payload_digest string, record_type string, refers_to string"
    records = one_per_task(files).mapInArrow(_read, schema)
    return records.select(
        F.col("id").cast(id_type).alias(id_col), *_COLUMNS[:3], F.col("refers_to").cast(id_type).alias("refers_to")
    )


def _record(row: dict, now: str) -> bytes:
    """A response with its payload, or a revisit with the HTTP header alone."""
    size, refers = len(row["payload"]), row["refers_to"]
    name = lambda key: f"<urn:page:{quote('' if key is None else str(key), safe='')}>"
    address = re.sub(r"[\x00-\x20\x7f]", lambda c: quote(c[0]), row["url"] or "") or name(row["id"])[1:-1]
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {size}\r\n\r\n".encode()
    block = http if refers is not None else http + row["payload"]
    digest = base64.b32encode(bytes.fromhex(row["digest"])).decode()
    fields = {
        "WARC-Type": "response" if refers is None else "revisit",
        "WARC-Record-ID": name(row["id"]),
        "WARC-Date": now,
        "WARC-Target-URI": address,
        "WARC-Payload-Digest": f"sha1:{digest}",
        **({} if refers is None else {"WARC-Profile": _REVISIT, "WARC-Refers-To": name(refers)}),
        "Content-Type": "application/http; msgtype=response",
        "Content-Length": len(block),
    }
    head = "WARC/1.1\r\n" + "".join(f"{k}: {v}\r\n" for k, v in fields.items()) + "\r\n"
    return head.encode() + block + b"\r\n\r\n"


def _dictionary(samples: list[bytes]) -> zstandard.ZstdCompressionDict:
    size = min(DICTIONARY_BYTES, sum(map(len, samples)) // 10)
    try:
        return zstandard.train_dictionary(size, samples, k=256, d=8)
    except zstandard.ZstdError:  # too few or too short to train on: their end serves as it is
        return zstandard.ZstdCompressionDict(b"".join(samples)[-DICTIONARY_BYTES:])


def _written(batches: Iterator[pa.RecordBatch], folder: str, now: str) -> Iterator[pa.RecordBatch]:
    records = (_record(row, now) for batch in batches for row in batch.to_pylist())
    samples: list[bytes] = []
    size = 0
    for record in records:
        samples.append(record)
        size += len(record)
        if size >= SAMPLE_BYTES:
            break
    if not samples:
        return
    learned = _dictionary(samples)
    compressor = zstandard.ZstdCompressor(level=3, dict_data=learned)
    # A repeated task writes an archive of its own; only one of them is listed.
    file = f"{folder}/part-{TaskContext.get().partitionId():05d}-{uuid.uuid4().hex}.warc.zst"
    system, path = filesystem(file)
    system.create_dir(path.rpartition("/")[0], recursive=True)
    with system.open_output_stream(path) as out:
        out.write(struct.pack("<II", DICTIONARY_FRAME, len(learned)) + learned.as_bytes())
        for part in (samples, records):
            for record in part:
                out.write(compressor.compress(record))
    yield pa.RecordBatch.from_arrays([pa.array([file])], ["file"])


def read_records(file: str) -> Iterator[tuple[dict[str, str], bytes]]:
    """Header fields and block of each record of an archive."""
    system, path = filesystem(file)
    with system.open_input_stream(path) as source:
        magic, size = struct.unpack("<II", source.read(8))
        if magic != DICTIONARY_FRAME:
            raise ValueError(f"{file} doesn't start with a dictionary")
        learned = zstandard.ZstdCompressionDict(source.read(size))
        frames = zstandard.ZstdDecompressor(dict_data=learned).stream_reader(source, read_across_frames=True)
        with io.BufferedReader(frames, 1 << 20) as records:
            while records.readline():
                fields = {}
                while (line := records.readline().strip()):
                    key, _, value = line.decode().partition(": ")
                    fields[key] = value
                yield fields, records.read(int(fields["Content-Length"]))
                records.read(4)


def _read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    key = lambda name: unquote(name[len("<urn:page:") : -1]) or None
    for batch in batches:
        for file in batch.column("file").to_pylist():
            rows = []
            for fields, block in read_records(file):
                http, _, payload = block.partition(b"\r\n\r\n")
                size, digest = len(payload), base64.b32encode(hashlib.sha1(payload).digest()).decode()
                if fields["WARC-Type"] == "revisit":
                    size = int(re.search(rb"Content-Length: (\d+)", http)[1])
                    digest = fields["WARC-Payload-Digest"].removeprefix("sha1:")
                refers = fields.get("WARC-Refers-To")
                rows.append((key(fields["WARC-Record-ID"]), size, digest, fields["WARC-Type"], refers and key(refers)))
            kinds = [pa.string(), pa.int64(), pa.string(), pa.string(), pa.string()]
            columns = zip(*rows, strict=True)
            yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(columns, kinds, strict=True)], ["id", *_COLUMNS])
