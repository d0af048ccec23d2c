"""Web archives in WARC format, compressed record by record with one shared dictionary."""

from __future__ import annotations

import hashlib
import io
import struct
from collections.abc import Iterator
from typing import BinaryIO

import pyarrow as pa
import zstandard
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, functions as F

from callcorpus.llm.words import small_slices
from callcorpus.session import new_run_dir, store
from callcorpus.sources.files import opened_file, qualified, written_file
from callcorpus.sources.tables import read_table

DICTIONARY_MARK = 0x184D2A5D  # starts the skippable frame, followed by the dictionary's length
SAMPLE_PAGES = 500
DICTIONARY_BYTES = 64 << 10
SAME_PAYLOAD = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
PAGE = "urn:page:"


def page_record(page_id: int, url: str | None, payload: bytes, refers_to: int | None, date: str) -> bytes:
    """One record: the page as a response, or a revisit without payload if it repeats another page."""
    http = b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: %d\r\n\r\n" % len(payload)
    block = http + (payload if refers_to is None else b"")
    head = ["WARC/1.1", f"WARC-Type: {'response' if refers_to is None else 'revisit'}", f"WARC-Record-ID: <{PAGE}{page_id}>",
            f"WARC-Date: {date}", f"WARC-Payload-Digest: sha256:{hashlib.sha256(payload).hexdigest()}",
            "Content-Type: application/http; msgtype=response", f"Content-Length: {len(block)}"]
    if url is not None:
        head.append("WARC-Target-URI: " + "".join(c if c > " " else f"%{ord(c):02X}" for c in url))
    if refers_to is not None:
        head += [f"WARC-Refers-To: <{PAGE}{refers_to}>", f"WARC-Profile: {SAME_PAYLOAD}"]
    return "\r\n".join(head).encode() + b"\r\n\r\n" + block + b"\r\n\r\n"


def read_records(source: BinaryIO) -> Iterator[tuple[dict[str, str], bytes]]:
    """The header fields (names in lower case) and block of every record of one archive."""
    mark, size = struct.unpack("<II", source.read(8))
    if mark != DICTIONARY_MARK:
        raise ValueError("the archive does not start with its dictionary")
    words = zstandard.ZstdCompressionDict(source.read(size)) if size else None
    plain = io.BufferedReader(zstandard.ZstdDecompressor(dict_data=words).stream_reader(source, read_across_frames=True), 1 << 16)
    while plain.readline():
        fields = {}
        while line := plain.readline().strip():
            name, _, value = line.decode().partition(":")
            fields[name.lower()] = value.strip()
        yield fields, plain.read(int(fields["content-length"]))
        plain.read(4)


def record_dictionary(pages: DataFrame, sample: int = SAMPLE_PAGES, date: str = "") -> bytes:
    """A Zstandard dictionary trained on the records of about ``sample`` pages.

    The sample only affects how small the archives get, and holds the first ``DICTIONARY_BYTES`` characters of a page at most. With too few pages to train on, the
    records themselves serve as the dictionary; without any it is empty.
    """
    n = pages.count()
    some = pages.withColumn("html", F.substring("html", 1, DICTIONARY_BYTES)).sample(min(1.0, sample / max(n, 1)), 17).limit(2 * sample).collect()
    records = [page_record(r["page_id"], r["url"], (r["html"] or "").encode(), None, date) for r in some]
    try:
        return zstandard.train_dictionary(DICTIONARY_BYTES, records).as_bytes()
    except (zstandard.ZstdError, ValueError):
        return b"".join(records)[-DICTIONARY_BYTES:]


def repeated_pages(pages: DataFrame, min_bytes: int = 100) -> DataFrame:
    """page_id, refers_to for pages whose payload, of at least ``min_bytes``, a smaller page_id has too."""
    payloads = pages.select("page_id", F.octet_length("html").alias("n"), F.sha2("html", 256).alias("digest")).where(
        F.col("n") >= min_bytes)
    # Written first, so that the join can split the partition of a very common payload.
    firsts = store(payloads.groupBy("digest", "n").agg(F.min("page_id").alias("refers_to"), F.count("*").alias("times"))
                   .where("times > 1"), "repeated-payloads")
    return payloads.join(firsts, ["digest", "n"]).where("page_id > refers_to").select("page_id", "refers_to")


def write_archives(pages: DataFrame, folder: str, date: str = "2000-01-01T00:00:00Z") -> DataFrame:
    """Write ``pages`` (page_id, url, html) as archives, one for each partition; returns their paths.

    page_id must be unique. A null html has an empty payload. Every archive starts with a
    skippable frame that holds the dictionary, and each record is a frame of its own, so that a
    reader can jump to it. ``date`` is when the pages were fetched.
    """
    pages = pages.select("page_id", "url", "html")
    dictionary, folder = record_dictionary(pages, date=date), qualified(pages.sparkSession, folder)

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        path = f"{folder}/pages-{TaskContext.get().partitionId():06d}.warc.zst"
        words = zstandard.ZstdCompressionDict(dictionary) if dictionary else None
        compress = zstandard.ZstdCompressor(dict_data=words, write_checksum=True).compress
        with written_file(path) as out:
            out.write(struct.pack("<II", DICTIONARY_MARK, len(dictionary)) + dictionary)
            for part in small_slices(batches, "html"):
                for r in part.to_pylist():
                    out.write(compress(page_record(r["page_id"], r["url"], (r["html"] or "").encode(), r["refers_to"], date)))
        yield pa.RecordBatch.from_pydict({"path": [path]})

    return store(pages.join(repeated_pages(pages).hint("merge"), "page_id", "left").mapInArrow(write, "path string"), "archives")


def read_archives(archives: DataFrame) -> DataFrame:
    """page_id, payload_bytes, payload_digest, record_type, refers_to, url, html of every archived page.

    Size and digest are of the full payload, also for revisits, whose html is null.
    """
    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for path in (p for batch in batches for p in batch.column("path").to_pylist()):
            with opened_file(path) as source:
                for fields, block in read_records(source):
                    head, _, payload = block.partition(b"\r\n\r\n")
                    kind, other = fields["warc-type"], fields.get("warc-refers-to")
                    digest = fields["warc-payload-digest"].removeprefix("sha256:")
                    if kind == "response" and hashlib.sha256(payload).hexdigest() != digest:
                        raise ValueError(f"damaged record {fields['warc-record-id']} in {path}")
                    page = lambda name: int(name.strip("<>").removeprefix(PAGE))
                    yield pa.RecordBatch.from_pylist([{
                        "page_id": page(fields["warc-record-id"]), "payload_bytes": int(head.rpartition(b":")[2]),
                        "payload_digest": digest, "record_type": kind, "refers_to": other and page(other),
                        "url": fields.get("warc-target-uri"), "html": payload.decode() if kind == "response" else None}], schema=rows)

    rows = pa.schema([("page_id", pa.int64()), ("payload_bytes", pa.int64()), ("payload_digest", pa.string()),
                      ("record_type", pa.string()), ("refers_to", pa.int64()), ("url", pa.string()), ("html", pa.string())])
    return archives.repartition(max(1, archives.count())).mapInArrow(read, (
        "page_id long, payload_bytes long, payload_digest string, record_type string, refers_to long, url string, html string"))


def archived_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """What the archives of all pages hold: size, digest and kind of each page's record."""
    archives = write_archives(read_table(spark, data_dir, "pages"), new_run_dir(spark, "archives-data"))
    return read_archives(archives).drop("url", "html")
