"""Packs tokenized documents into as few training sequences of a fixed length as possible."""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, functions as F

from callcorpus.llm.tokens import TEXT_BYTES, default_vocabulary, read_vocabulary, word_tokenizer
from callcorpus.llm.words import small_slices
from callcorpus.session import store
from callcorpus.sources.tables import read_table

PIECES_PER_PARTITION = 50_000


def token_pieces(documents: DataFrame, vocabulary_path: str, capacity: int, end_id: int = 0) -> DataFrame:
    """doc_id, piece, start, length, ids_crc32: every document's ids, cut only beyond ``capacity``.

    ``end_id`` follows each document; a null text is empty and so has that id alone.
    """
    vocabulary, end = read_vocabulary(vocabulary_path), np.uint32(end_id).tobytes()

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode = word_tokenizer(vocabulary).encode
        for part in small_slices(batches, limit=TEXT_BYTES):
            rows = []
            for doc_id, ids in zip(part.column("doc_id").to_pylist(), encode(part.column("text"))):
                ids += end
                rows += [(doc_id, at // capacity, at, len(piece) // 4, zlib.crc32(piece))
                         for at in range(0, len(ids) // 4, capacity) for piece in [ids[4 * at:4 * (at + capacity)]]]
            kinds = (pa.int64(), pa.int32(), pa.int64(), pa.int64(), pa.int64())
            yield pa.RecordBatch.from_arrays([pa.array(c, kind) for c, kind in zip(zip(*rows), kinds)],
                                             names=["doc_id", "piece", "start", "length", "ids_crc32"])
    return documents.select("doc_id", "text").mapInArrow(
        cut, "doc_id long, piece int, start long, length long, ids_crc32 long")


def best_fit_decreasing(lengths: np.ndarray, capacity: int) -> np.ndarray:
    """The bin of each length: longest first, each into the fullest bin that still takes it."""
    bins, used = np.empty(len(lengths), np.int64), 0
    open_bins = [[] for _ in range(capacity + 1)]  # by the room left
    rooms = 0  # bit r is set while some bin has room r
    for i in np.argsort(-lengths, kind="stable").tolist():
        length = int(lengths[i])
        fits = rooms >> length
        if fits:
            room = length + (fits & -fits).bit_length() - 1
            b = open_bins[room].pop()
            if not open_bins[room]:
                rooms ^= 1 << room
        else:
            b, room, used = used, capacity, used + 1
        bins[i], room = b, room - length
        if room:
            open_bins[room].append(b)
            rooms |= 1 << room
    return bins


def fewest_bins(lengths: np.ndarray, capacity: int) -> int:
    """A number of bins that no packing can go below, from dual feasible functions.

    Such a function maps lengths so that whatever fits into one bin still has a sum of at most
    one. Used are the plain share of the capacity; for each ``a``, the function that rounds
    lengths above capacity - a up to one and drops those below a; and for each ``k``, the one
    that rounds down to multiples of 1/k. Sums are exact fractions.
    """
    count = np.bincount(lengths, minlength=capacity + 1).astype(np.int64)
    size = np.arange(capacity + 1, dtype=np.int64)
    total, upto = np.cumsum(count * size), np.cumsum(count)
    a = np.arange(capacity // 2 + 1)
    middle = total[capacity - a] - np.where(a > 0, total[a - 1], 0)
    best = int((-(-middle // capacity) + upto[-1] - upto[capacity - a]).max())
    for k in range(1, 21):
        whole = (k + 1) * size % capacity == 0
        scaled = np.where(whole, k * size, (k + 1) * size // capacity * capacity)
        best = max(best, int(-(-(count * scaled).sum() // (k * capacity))))
    return best


def _pack_partition(capacity: int):
    def pack(pieces: pd.DataFrame) -> pd.DataFrame:
        pieces = pieces.sort_values(["doc_id", "piece"], ignore_index=True)
        lengths = pieces["length"].to_numpy()
        pieces["bin"] = best_fit_decreasing(lengths, capacity)
        filled = pieces.groupby("bin")["length"]
        pieces["offset"] = filled.cumsum() - lengths
        pieces["loose"] = filled.transform("sum") < capacity
        pieces["gap"] = int(pieces["bin"].max()) + 1 - fewest_bins(lengths, capacity)
        return pieces
    return pack


def pack_pieces(pieces: DataFrame, capacity: int, per_partition: int = PIECES_PER_PARTITION) -> DataFrame:
    """``pieces`` (doc_id, piece, length, ...) with sequence_id and offset, each sequence gapless from 0.

    Each partition packs its own pieces by best fit decreasing and compares its number of
    sequences with a lower bound. A partition that meets the bound is certified and done. The
    others put the pieces of their unfilled sequences together, deal them out anew and pack them
    again, for as long as this saves sequences. (doc_id, piece) must be unique.
    """
    columns = pieces.columns
    fields = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in pieces.schema)
    done, left, turn, before = [], pieces, 0, None
    while True:
        n = left.count()
        parts = max(1, -(-n // per_partition))
        part = F.pmod(F.xxhash64("doc_id", "piece", F.lit(turn)), F.lit(parts))
        packed = store(left.withColumn("part", part).groupBy("part").applyInPandas(
            _pack_partition(capacity), f"{fields}, part long, bin long, offset long, loose boolean, gap long").withColumn(
            "sequence_id", F.shiftleft(F.lit(turn).cast("long"), 56) + F.shiftleft("part", 32) + F.col("bin")),
            "packed-pieces")
        again = packed.where("gap > 0 and loose")
        if before is not None:
            old, bins = before
            if packed.select("sequence_id").distinct().count() >= bins:
                done.append(old)
                break
        bins = again.select("sequence_id").distinct().count() if parts > 1 else 0
        if not bins:
            done.append(packed)
            break
        done.append(packed.where("not (gap > 0 and loose)"))
        before, left, turn = (again, bins), again.select(columns), turn + 1
    out = done[0]
    for other in done[1:]:
        out = out.union(other)
    return out.select(*columns, "sequence_id", "offset")


def pack_documents(documents: DataFrame, vocabulary_path: str, capacity: int = 2048) -> DataFrame:
    """doc_id, piece, start, length, ids_crc32, sequence_id, offset for every piece of every document."""
    return pack_pieces(store(token_pieces(documents, vocabulary_path, capacity), "token-pieces"), capacity)


def packed_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """All documents in sequences of 2048 tokens of a lower-case word vocabulary."""
    return pack_documents(read_table(spark, data_dir, "documents"), default_vocabulary("word_bpe_49k.json"))
