"""WARC archives with records compressed one by one against a dictionary of their own.

A ``.warc.zst`` file starts with a skippable frame that holds a Zstandard dictionary
built from the file's first records.  Each record follows as a frame of its own, so a
reader can start at any record and small records still compress well.  A payload that
occurs again is written as a revisit record, which refers to the first one.
"""

from __future__ import annotations

import struct
from collections.abc import Callable, Iterator
from datetime import datetime, timezone
from hashlib import sha256
from itertools import chain
from urllib.parse import quote
from uuid import UUID, uuid4, uuid5

import pandas as pd
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from bayesmill.llm.storage import locate, new_file, numbered, one_each, stored
from bayesmill.session import work_folder

DICTIONARY = 0x184D2A5D   # skippable frame that holds the dictionary
DICTIONARY_BYTES = 32 << 10
SAMPLE_BYTES = 2 << 20    # records that the dictionary is built from
LEAST_REVISIT = 100       # bytes from which on a repeated payload is left out
READ_BYTES = 1 << 16
NO_PAGE = "none"          # page field of a record whose page_id is null
REVISIT = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"


def warc_record(record: UUID, page_id: str | None, url: str | None, payload: bytes, date: str,
                refers_to: UUID | None = None, refers_to_page: str | None = None) -> bytes:
    """A response record, or a revisit record without the payload when ``refers_to`` names the record that has it."""
    kind, digest = "response" if refers_to is None else "revisit", sha256(payload).hexdigest()
    body = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n".encode()
    fields = {"WARC-Type": kind, "WARC-Record-ID": f"<{record.urn}>", "WARC-Date": date,
              "WARC-Target-URI": quote(url, safe=":/?#[]@!$&'()*+,;=%") if url else f"urn:page:{page_id}" if page_id else record.urn,
              "WARC-Payload-Digest": f"sha256:{digest}", "Content-Type": "application/http; msgtype=response",
              "X-Page-ID": page_id or NO_PAGE}
    if refers_to is None:
        body += payload
    else:
        fields |= {"WARC-Profile": REVISIT, "WARC-Refers-To": f"<{refers_to.urn}>", "X-Refers-To-Page-ID": refers_to_page or NO_PAGE}
    head = "".join(f"{name}: {value}\r\n" for name, value in (fields | {"Content-Length": len(body)}).items())
    return f"WARC/1.1\r\n{head}\r\n".encode() + body + b"\r\n\r\n"


def build_dictionary(records: list[bytes]) -> zstandard.ZstdCompressionDict:
    """Train a dictionary; records too few or too alike to train on serve as one themselves."""
    try:
        return zstandard.train_dictionary(DICTIONARY_BYTES, records, k=1024, d=8)
    except zstandard.ZstdError:
        raw = b"".join(records)[-DICTIONARY_BYTES:]
        return zstandard.ZstdCompressionDict(raw, dict_type=zstandard.DICT_TYPE_RAWCONTENT)


def write_archive(path: str, records: Iterator[bytes]) -> int:
    """Write records to a new archive and return their number."""
    sample, size = [], 0
    for record in records:
        sample.append(record)
        size += len(record)
        if size >= SAMPLE_BYTES:
            break
    dictionary, count = build_dictionary(sample), 0
    compress = zstandard.ZstdCompressor(dict_data=dictionary, write_checksum=True).compress
    with new_file(path) as out:
        content = dictionary.as_bytes()
        out.write(struct.pack("<II", DICTIONARY, len(content)) + content)
        for record in chain(sample, records):
            out.write(compress(record))
            count += 1
    return count


def read_archive(path: str) -> Iterator[tuple[dict[str, str], bytes]]:
    """The WARC fields and the block of every record of an archive."""
    system, inner = locate(path)
    with system.open_input_stream(inner, compression=None) as file:
        magic, size = struct.unpack("<II", file.read(8))
        if magic != DICTIONARY:
            raise ValueError(f"{path} doesn't start with a dictionary")
        decompressor = zstandard.ZstdDecompressor(dict_data=zstandard.ZstdCompressionDict(file.read(size)))
        rest = file.read(READ_BYTES)
        while rest:
            frame, parts = decompressor.decompressobj(), []
            while True:
                parts.append(frame.decompress(rest))
                if frame.eof:
                    break
                if not (rest := file.read(READ_BYTES)):
                    raise ValueError(f"{path} ends within a record")
            rest = frame.unused_data or file.read(READ_BYTES)
            head, _, block = b"".join(parts).partition(b"\r\n\r\n")
            fields = dict(line.split(": ", 1) for line in head.decode().split("\r\n")[1:])
            yield fields, block[:int(fields["Content-Length"])]


def _archiver(folder: str, date: str) -> Callable:
    names = uuid4()  # record ids are made of this and a page's key, so a repeated task gives the same ones

    def archive(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        rows = (row for batch in batches for row in zip(*(batch[c] for c in ("key", "page_id", "url", "payload", "first", "first_page"))))
        records = (warc_record(uuid5(names, str(key)), page, url, payload, date, None if first < 0 else uuid5(names, str(first)), first_page)
                   for key, page, url, payload, first, first_page in rows)
        if (head := next(records, None)) is not None:
            path = f"{folder}/pages-{uuid4().hex}.warc.zst"
            yield pd.DataFrame({"path": [path], "records": [write_archive(path, chain([head], records))]})

    return archive


def write_warc(pages: DataFrame, folder: str | None = None, date: datetime | None = None) -> DataFrame:
    """Archive pages (page_id, url, html) and return a row with path and records for each file.

    Every row gets a record.  Of equal payloads of at least LEAST_REVISIT bytes one with
    the smallest page_id, null last, becomes the response and the others revisits.  Null
    html is an empty payload, a null url is named after the page, or the record if that is
    null too.  Only files of successful attempts are listed.  ``folder`` must be reachable by all executors and
    defaults to a new one below the checkpoint folder.
    """
    folder = folder or work_folder(pages.sparkSession, "warc")
    stamp = (date or datetime.now(timezone.utc)).strftime("%Y-%m-%dT%H:%M:%SZ")
    rows = numbered(pages, "page_id", "url", F.coalesce(F.col("html"), F.lit("")).cast("binary").alias("payload"))
    digests = stored(rows.where(F.length("row.payload") >= LEAST_REVISIT)
                     .select("key", "row.page_id", F.sha2("row.payload", 256).alias("digest")), "digests")
    first = F.min(F.struct(F.isnull("page_id").alias("unnamed"), "page_id", "key")).alias("response")
    repeated = stored(digests.groupBy("digest").agg(first, F.count("*").alias("n")).where("n > 1")
                      .select("digest", F.col("response.key").alias("first"), F.col("response.page_id").cast("string").alias("first_page")), "repeated")
    revisits = digests.join(repeated, "digest").where("key <> first").select("key", "first", "first_page")
    rows = (rows.select("key", F.col("row.page_id").cast("string").alias("page_id"), "row.url", "row.payload").join(revisits, "key", "left")
            .withColumn("first", F.coalesce("first", F.lit(-1))))
    return stored(rows.mapInPandas(_archiver(folder, stamp), "path string, records long"), "archives")


def read_warc(archives: DataFrame) -> DataFrame:
    """A row for each record of the archives in column path: its page, payload size and digest, type and reference.

    The payload of a response is measured itself; a revisit states that of the page it refers to.
    A page without an id is null, as is the reference to one.
    """

    def page(field: str | None) -> int | None:
        return None if field in (None, NO_PAGE) else int(field)

    def read(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for path in (p for batch in batches for p in batch["path"]):
            rows = []
            for fields, block in read_archive(path):
                head, _, payload = block.partition(b"\r\n\r\n")
                size, digest = int(head.rpartition(b"Content-Length: ")[2]), fields["WARC-Payload-Digest"].removeprefix("sha256:")
                if fields["WARC-Type"] == "response" and (len(payload), sha256(payload).hexdigest()) != (size, digest):
                    raise ValueError(f"{path}: the payload of page {fields['X-Page-ID']} is damaged")
                rows.append((page(fields["X-Page-ID"]), size, digest, fields["WARC-Type"], page(fields.get("X-Refers-To-Page-ID"))))
            frame = pd.DataFrame(rows, columns=["page_id", "payload_bytes", "payload_digest", "record_type", "refers_to"], dtype=object)
            yield frame.astype({"page_id": "Int64", "payload_bytes": "int64", "refers_to": "Int64"})

    files = one_each(archives.select("path"))
    return files.mapInPandas(read, "page_id long, payload_bytes long, payload_digest string, record_type string, refers_to long")
