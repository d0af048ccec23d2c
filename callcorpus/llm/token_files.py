"""Writes documents as compressed files of token ids and reads them back.

A file holds blocks, each with a header, the doc_ids (64-bit), their token counts (32-bit), the words
of each coder stream (32-bit) and the coded words (16-bit), all little-endian. The header has a
mark, the numbers of documents, ids, streams and words, the alphabet size, and two checksums:
of the ids and of the coded parts. Every block can be read without the others.
"""

from __future__ import annotations

import struct
import zlib
from collections.abc import Iterator
from typing import BinaryIO

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, functions as F

from callcorpus.llm import token_coder
from callcorpus.llm.tokens import TEXT_BYTES, default_vocabulary, read_vocabulary, word_tokenizer
from callcorpus.llm.words import small_slices
from callcorpus.session import new_run_dir, store
from callcorpus.sources.files import opened_file, qualified, written_file
from callcorpus.sources.tables import read_table

MARK = b"TOKBLK01"
HEADER = struct.Struct("<8s6QII")  # mark, documents, ids, streams, words, alphabet, spare, two checksums
BLOCK_IDS = 4_000_000


def write_block(out: BinaryIO, doc_ids: list[int], texts_ids: list[bytes]) -> None:
    ids = np.frombuffer(b"".join(texts_ids), "<u4")
    alphabet = int(ids.max(initial=0)) + 1
    words, sizes = token_coder.encode(ids, alphabet)
    body = (np.array(doc_ids, "<i8").tobytes() + np.array([len(t) // 4 for t in texts_ids], "<u4").tobytes()
            + sizes.astype("<u4").tobytes() + words.astype("<u2").tobytes())
    out.write(HEADER.pack(MARK, len(doc_ids), len(ids), len(sizes), len(words), alphabet, 0, zlib.crc32(ids), zlib.crc32(body)))
    out.write(body)


def read_blocks(source: BinaryIO) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """doc_ids, token counts and all ids of each block; raises ValueError on damaged ones."""
    while header := source.read(HEADER.size):
        mark, docs, n, streams, n_words, alphabet, _, ids_sum, body_sum = HEADER.unpack(header)
        body = source.read(12 * docs + 4 * streams + 2 * n_words)
        if mark != MARK or zlib.crc32(body) != body_sum:
            raise ValueError("damaged block of token ids")
        parts = np.split(np.frombuffer(body, np.uint8), np.cumsum([8 * docs, 4 * docs, 4 * streams]))
        doc_ids, counts, sizes, words = (p.view(t) for p, t in zip(parts, ("<i8", "<u4", "<u4", "<u2")))
        ids = token_coder.decode(words, sizes, n, alphabet)
        if zlib.crc32(ids) != ids_sum:
            raise ValueError("token ids differ from the written ones")
        yield doc_ids, counts, ids


def write_token_files(documents: DataFrame, vocabulary_path: str, folder: str, end_id: int = 2) -> DataFrame:
    """Write all documents in ascending doc_id order; returns part, path, n_docs, n_tokens per file.

    ``end_id`` follows each document, and a null text is empty. Later parts hold larger doc_ids.
    """
    vocabulary, end, folder = read_vocabulary(vocabulary_path), np.uint32(end_id).tobytes(), qualified(documents.sparkSession, folder)

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        part, totals = TaskContext.get().partitionId(), [0, 0]
        path = f"{folder}/part-{part:06d}.tokens"
        doc_ids, ids, waiting = [], [], 0
        with written_file(path) as out:
            for docs in small_slices(batches, limit=TEXT_BYTES):
                encoded = word_tokenizer(vocabulary).encode(docs.column("text"))
                for doc_id, text in zip(docs.column("doc_id").to_pylist(), encoded):
                    doc_ids.append(doc_id)
                    ids.append(text + end)
                    waiting += len(ids[-1]) // 4
                    totals = [totals[0] + 1, totals[1] + len(ids[-1]) // 4]
                    if waiting >= BLOCK_IDS:
                        write_block(out, doc_ids, ids)
                        doc_ids, ids, waiting = [], [], 0
            if doc_ids:
                write_block(out, doc_ids, ids)
        yield pa.RecordBatch.from_pydict({"part": [part], "path": [path], "n_docs": [totals[0]], "n_tokens": [totals[1]]})

    ordered = documents.select("doc_id", "text").repartitionByRange("doc_id").sortWithinPartitions("doc_id")
    return store(ordered.mapInArrow(write, "part long, path string, n_docs long, n_tokens long"), "token-files")


def read_token_files(files: DataFrame) -> DataFrame:
    """doc_id, start, n_tokens, ids_crc32 of every document in ``files`` (part, path, n_tokens).

    ``start`` counts the ids of all documents before it, in the order of the parts. The list of
    files, one short row each, is put in order on the driver; the files are read by the tasks.
    """
    spark, start, parts = files.sparkSession, 0, []
    for row in files.where("n_docs > 0").orderBy("part").select("path", "n_tokens").toLocalIterator():
        parts.append((row["path"], start))
        start += row["n_tokens"]

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for file in batch.to_pylist():
                at = file["start"]
                with opened_file(file["path"]) as source:
                    for doc_ids, counts, ids in read_blocks(source):
                        ends = np.cumsum(counts, dtype=np.int64)
                        sums = [zlib.crc32(ids[e - n:e]) for e, n in zip(ends.tolist(), counts.tolist())]
                        yield pa.RecordBatch.from_arrays(
                            [pa.array(doc_ids), pa.array(at + ends - counts), pa.array(counts.astype(np.int64)), pa.array(sums, pa.int64())],
                            names=["doc_id", "start", "n_tokens", "ids_crc32"])
                        at += int(ends[-1])

    listed = spark.createDataFrame(parts, "path string, start long").repartition(max(1, len(parts)))
    return listed.mapInArrow(read, "doc_id long, start long, n_tokens long, ids_crc32 long")


def tokenized_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Where each document's byte-level tokens lie in the written files, with a checksum."""
    files = write_token_files(read_table(spark, data_dir, "documents"), default_vocabulary("byte_bpe_50k.json"),
                              new_run_dir(spark, "token-files-data"))
    return read_token_files(files)
