"""Web archives with a two-level capture index.

Archives are WARC files of gzip members, one per record, so any record can be
read by its byte range. The capture index lists all records in order of their
reversed-host address; its lines are packed into compressed blocks, and a small
directory holds the first key and the byte range of every block. A lookup
searches the directory, reads one or a few blocks, and then only the records.
"""

from __future__ import annotations

import json
import re
import uuid
import zlib
from bisect import bisect_left, bisect_right
from collections.abc import Iterator
from datetime import UTC, datetime
from typing import NamedTuple

import pandas as pd
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wayfare.llm.words import stored

LINE = "\r\n"
CAPTURES = "key string, page_id long, file string, offset long, length long"
DIRECTORY = "first_key string, last_key string, file string, offset long, length long, captures long"
RECORDS = ("page_id long, url string, record_type string, payload_digest string, payload_bytes long, "
           "refers_to long, payload binary")


def url_key(url: str | None) -> str:
    """``http://www.example.com/a`` as ``com,example,www)/a``: pages of one site sort together."""
    found = re.match(r"(?s)[^:/?#]*://([^/?#]*)(.*)", url or "")
    if not found:
        return url or ""
    return ",".join(reversed(found[1].lower().split("."))) + ")" + found[2]


def _gzip(data: bytes) -> bytes:
    packer = zlib.compressobj(6, zlib.DEFLATED, 31)
    return packer.compress(data) + packer.flush()


def _files(path: str) -> tuple[fs.FileSystem, str]:
    """The storage that holds ``path`` and the path within it."""
    return fs.FileSystem.from_uri(path if "://" in path else re.sub(r"^file:", "", path))


def record_bytes(page: int, url: str | None, payload: bytes, digest: str, refers_to: int | None, date: str) -> bytes:
    """One WARC record; a revisit names the record that holds its payload instead of repeating it."""
    fields = ["WARC/1.1", f"WARC-Type: {'response' if refers_to is None else 'revisit'}",
              f"WARC-Record-ID: <urn:page:{page}>", f"WARC-Date: {date}", f"WARC-Payload-Digest: sha1:{digest}",
              f"WARC-Payload-Length: {len(payload)}"]
    if url is not None:
        fields.append("WARC-Target-URI: " + url.encode("unicode_escape").decode("ascii"))
    if refers_to is not None:
        fields += [f"WARC-Refers-To: <urn:page:{refers_to}>",
                   "WARC-Profile: http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"]
        payload = b""
    fields.append(f"Content-Length: {len(payload)}")
    return (LINE.join(fields) + 2 * LINE).encode() + payload + (2 * LINE).encode()


def parse_record(data: bytes) -> tuple:
    """The columns of ``RECORDS`` from one uncompressed record."""
    head, _, rest = data.partition((2 * LINE).encode())
    fields = dict(line.split(": ", 1) for line in head.decode().split(LINE)[1:])
    number = lambda name: int(fields[name][len("<urn:page:"):-1]) if name in fields else None
    url = fields.get("WARC-Target-URI")
    kind = fields["WARC-Type"]
    return (number("WARC-Record-ID"), url and url.encode("ascii").decode("unicode_escape"), kind,
            fields["WARC-Payload-Digest"].removeprefix("sha1:"), int(fields["WARC-Payload-Length"]),
            number("WARC-Refers-To"), rest[:int(fields["Content-Length"])] if kind == "response" else None)


def find_revisits(pages: DataFrame, id_column: str, html_column: str, min_bytes: int) -> DataFrame:
    """``page, refers_to`` for each page whose payload another page's response holds."""
    payload = F.coalesce(F.col(html_column), F.lit("")).cast("binary")
    digests = stored(pages.select(F.col(id_column).alias("page"), F.sha1(payload).alias("digest"))
                     .where(F.octet_length(payload) >= min_bytes), "payload-digests")
    shared = stored(digests.groupBy("digest").agg(F.min("page").alias("low"), F.max("page").alias("refers_to"))
                    .where("low < refers_to").withColumnRenamed("digest", "of"), "payload-responses")
    return (digests.join(shared, F.col("digest") == F.col("of")).where("page < refers_to")
            .select("page", "refers_to").distinct())


def write_archives(pages: DataFrame, folder: str, id_column: str = "page_id", url_column: str = "url",
                   html_column: str = "html", *, min_shared_bytes: int = 1000, captured: datetime | None = None) -> DataFrame:
    """Write one record per page and return the captures: key, page and byte range.

    Of pages with equal payloads of at least ``min_shared_bytes`` bytes, the one
    with the greatest id is a response and the others revisit it. Null pages
    have an empty payload, null addresses an empty key. ``captured`` is the time of
    capture that all records state, by default now. Every attempt of a task
    writes a file of its own, and only files of tasks that finished are listed,
    so a lost executor leaves no wrong records.
    """
    date = (captured or datetime.now(UTC)).astimezone(UTC).strftime("%Y-%m-%dT%H:%M:%SZ")
    revisits = stored(find_revisits(pages, id_column, html_column, min_shared_bytes), "payload-revisits")
    rows = (pages.select(F.col(id_column).cast("long").alias("page_id"), F.col(url_column).alias("url"),
                         F.col(html_column).alias("html"))
            .join(revisits, F.col("page_id") == F.col("page"), "left").select("page_id", "url", "html", "refers_to"))

    def write(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        from hashlib import sha1
        store, root = _files(folder)
        name = f"{root}/archive-{uuid.uuid4().hex}.warc.gz"
        out, offset = None, 0
        for batch in batches:
            if out is None:
                store.create_dir(root, recursive=True)
                out = store.open_output_stream(name, compression=None)
            captures = []
            for page, url, html, refers_to in batch.itertuples(index=False, name=None):
                payload = (html or "").encode("utf-8", "surrogatepass")
                record = _gzip(record_bytes(page, url, payload, sha1(payload).hexdigest(),
                                            None if pd.isna(refers_to) else int(refers_to), date))
                out.write(record)
                captures.append((url_key(url), page, name.rpartition("/")[2], offset, len(record)))
                offset += len(record)
            yield pd.DataFrame(captures, columns=["key", "page_id", "file", "offset", "length"])
        if out is not None:
            out.close()

    return stored(rows.mapInPandas(write, CAPTURES), "captures")


def write_index(captures: DataFrame, folder: str, *, captures_per_block: int = 3000) -> DataFrame:
    """Write the captures in key order as compressed blocks and return the directory of blocks."""
    def write(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        store, root = _files(folder)
        name = f"{root}/index-{uuid.uuid4().hex}.gz"
        out, offset, waiting = None, 0, []
        blocks = []

        def end_block() -> None:
            nonlocal offset
            block = _gzip("\n".join(json.dumps(line) for line in waiting).encode())
            out.write(block)
            blocks.append((waiting[0][0], waiting[-1][0], name.rpartition("/")[2], offset, len(block), len(waiting)))
            offset += len(block)
            waiting.clear()

        for batch in batches:
            if out is None:
                store.create_dir(root, recursive=True)
                out = store.open_output_stream(name, compression=None)
            for capture in batch.itertuples(index=False, name=None):
                waiting.append(capture)
                if len(waiting) == captures_per_block:
                    end_block()
        if waiting:
            end_block()
        if out is not None:
            out.close()
        yield pd.DataFrame(blocks, columns=["first_key", "last_key", "file", "offset", "length", "captures"])

    ordered = captures.repartitionByRange("key", "page_id").sortWithinPartitions("key", "page_id")
    return stored(ordered.mapInPandas(write, DIRECTORY), "capture-directory")


def read_range(folder: str, file: str, offset: int, length: int) -> bytes:
    store, root = _files(folder)
    with store.open_input_file(f"{root}/{file}") as f:
        return f.read_at(length, offset)


class Capture(NamedTuple):
    key: str
    page_id: int
    file: str
    offset: int
    length: int


def _captures_in(block: bytes) -> list[Capture]:
    return [Capture(*json.loads(line)) for line in zlib.decompress(block, 31).split(b"\n")]


def look_up(folder: str, directory: list, url: str) -> list[tuple]:
    """All records of one address, by binary search in the directory's rows and then in its blocks.

    ``directory`` has the rows of ``write_index`` in order of ``first_key``.
    """
    key, found = url_key(url), []
    at = bisect_left(directory, key, key=lambda block: block.last_key)
    while at < len(directory) and directory[at].first_key <= key:
        block = directory[at]
        captures = _captures_in(read_range(folder, block.file, block.offset, block.length))
        for capture in captures[bisect_left(captures, key, key=lambda c: c.key):
                                bisect_right(captures, key, key=lambda c: c.key)]:
            found.append(parse_record(zlib.decompress(
                read_range(folder, capture.file, capture.offset, capture.length), 31)))
        at += 1
    return found


def read_archives(spark: SparkSession, folder: str, directory: DataFrame) -> DataFrame:
    """Read every record that the index lists.

    Index blocks are read by their ranges, then the captures are dealt out by
    archive and sorted by offset, so that each archive is read once from front
    to back. Returns the columns of ``RECORDS``.
    """
    def captures(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for file, offset, length in zip(batch["file"], batch["offset"], batch["length"]):
                yield pd.DataFrame(_captures_in(read_range(folder, file, offset, length)))

    def records(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        store, root = _files(folder)
        name, source = None, None
        for batch in batches:
            for at in range(0, len(batch), 500):
                rows = []
                for file, offset, length in batch.iloc[at:at + 500].itertuples(index=False, name=None):
                    if file != name:
                        if source is not None:
                            source.close()
                        name, source = file, store.open_input_file(f"{root}/{file}")
                    rows.append(parse_record(zlib.decompress(source.read_at(length, offset), 31)))
                df = pd.DataFrame(rows, columns=[c.split()[0] for c in RECORDS.split(", ")])
                yield df.astype({"refers_to": "Int64"})
        if source is not None:
            source.close()

    listed = directory.select("file", "offset", "length").repartition("file", "offset") \
        .mapInPandas(captures, CAPTURES)
    # A given number of parts keeps Spark from joining these small rows, each of which stands for a record to read.
    parts = int(spark.conf.get("spark.sql.shuffle.partitions"))
    return (listed.select("file", "offset", "length").repartition(parts, "file").sortWithinPartitions("file", "offset")
            .mapInPandas(records, RECORDS))
