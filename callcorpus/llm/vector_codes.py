"""Compresses vectors to short codes: one byte for each part of a vector, by codebooks fitted to all of them."""

from __future__ import annotations

import hashlib
import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, functions as F

from callcorpus.session import store
from callcorpus.sources.tables import read_table

SCALE = 1024  # vectors are compared as whole multiples of 1/SCALE, so that all sums are exact


def whole_parts(vectors: pa.Array, parts: int) -> np.ndarray:
    """Vectors of one length as integers, with the axes vector, part and component."""
    flat = vectors.flatten().to_numpy().astype(np.float64)
    return np.floor(SCALE * flat).reshape(len(vectors), parts, -1)


def nearest(rows: np.ndarray, entries: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The index of the entry closest to each row, the lower one of equals, and its squared distance."""
    found, distance = np.empty(len(rows), np.int64), np.empty(len(rows))
    for at in range(0, len(rows), 4096):
        some = rows[at:at + 4096]
        apart = (entries**2).sum(axis=1) - 2 * some @ entries.T
        found[at:at + 4096] = apart.argmin(axis=1)
        distance[at:at + 4096] = apart.min(axis=1) + (some**2).sum(axis=1)
    return found, distance.astype(np.int64)


def _usable(width: int) -> Column:
    """Whether a vector is complete, finite and small enough for exact squared distances in 64-bit floats."""
    limit = math.sqrt(2**51 / width) / SCALE
    vector = F.col("embedding")
    return (F.size(vector) > 0) & (F.size(F.array_compact(vector)) == F.size(vector)) & (F.array_max(vector) < limit) & (F.array_min(vector) > -limit)


def _first_parts(books: np.ndarray):
    """(salt, embedding) -> every part of every vector with its nearest entry; ``came_from`` is -1."""
    def split(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            values = whole_parts(batch.column("embedding"), len(books))
            for position, entries in enumerate(books):
                entry, _ = nearest(values[:, position], entries)
                yield _part_rows(np.full(len(entry), position), entry, np.full(len(entry), -1), batch.column("salt"), values[:, position])
    return split


def _part_rows(position, entry, came_from, salt, values) -> pa.RecordBatch:
    width = values.shape[1]
    ends = np.arange(len(values) + 1, dtype=np.int32) * width
    return pa.RecordBatch.from_arrays(
        [pa.array(position.astype(np.int32)), pa.array(entry.astype(np.int32)), pa.array(came_from.astype(np.int32)), salt,
         pa.ListArray.from_arrays(pa.array(ends), pa.array(values.ravel().astype(np.int32)))],
        names=["position", "entry", "came_from", "salt", "part"])


def _leaving(books: list[np.ndarray]):
    """The resident parts that the latest of ``books`` gives another entry.

    The other books are those since the parts arrived, in order. A part that one of them gave
    another entry has left already; its new owner holds it.
    """
    def leave(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            position, entry = (batch.column(c).to_numpy() for c in ("position", "entry"))
            values = batch.column("part").flatten().to_numpy().astype(np.float64).reshape(len(batch), -1)
            for p in range(len(books[0])):
                rows = np.flatnonzero(position == p)
                for book in books[:-1]:
                    rows = rows[nearest(values[rows], book[p])[0] == entry[rows]]
                new, _ = nearest(values[rows], books[-1][p])
                gone = new != entry[rows]
                rows, new = rows[gone], new[gone]
                yield _part_rows(position[rows], new, entry[rows], batch.column("salt").take(pa.array(rows)), values[rows])
    return leave


def _changes(width: int):
    """Arriving parts -> what they add to their entry's count and sums, and take from the one they left."""
    names = ["position", "entry", "n", *(f"s{i}" for i in range(width))]

    def change(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            position, entry, old = (batch.column(c).to_numpy().astype(np.int64) for c in ("position", "entry", "came_from"))
            values = np.c_[np.ones(len(batch)), batch.column("part").flatten().to_numpy().reshape(len(batch), -1)]
            left = old >= 0
            keys = np.r_[position << 32 | entry, position[left] << 32 | old[left]]
            owners, row = np.unique(keys, return_inverse=True)
            sums = [np.bincount(row, np.r_[v, -v[left]]).astype(np.int64) for v in values.T]
            yield pa.RecordBatch.from_arrays([pa.array(c) for c in (owners >> 32, owners & 0xFFFFFFFF, *sums)], names=names)
    return change, ", ".join(f"{n} long" for n in names)


def fit_codebooks(vectors: DataFrame, parts: int, entries: int, rounds: int) -> np.ndarray | None:
    """Codebooks with the axes part, entry and component for ``vectors`` (vec_id, embedding) of one length.

    They start as the parts of the ``entries`` vectors with the smallest vec_id. In each round every part
    goes to its nearest entry, and every entry with parts becomes their mean, rounded down. None without vectors.

    Parts live with the owner of their entry, a partition by (position, entry, salt); the salt
    spreads the members of a popular entry over tasks. In each round only the parts that change
    their entry are shuffled, to their new owner, and written there. Written parts are never moved or
    rewritten: whether one has left since follows from the codebooks. Counts and sums are kept
    for each entry, and corrected by the parts that come and go.
    """
    spark = vectors.sparkSession
    first = vectors.orderBy(F.col("vec_id").asc_nulls_last(), "embedding").limit(entries).select("embedding").toArrow()
    if not len(first):
        return None
    book = whole_parts(first.column("embedding").combine_chunks(), parts).swapaxes(0, 1)
    width = book.shape[2]
    totals = np.zeros((parts, len(first), 1 + width), np.int64)
    salts = int(spark.conf.get("spark.sql.shuffle.partitions"))
    schema = "position int, entry int, came_from int, salt int, part array<int>"
    change, change_schema = _changes(width)
    books, residents = [], []
    for _ in range(rounds):
        books.append(book)
        if not residents:
            salted = vectors.select(F.pmod(F.xxhash64("vec_id"), F.lit(salts)).cast("int").alias("salt"), "embedding")
            moving = salted.mapInArrow(_first_parts(book), schema)
        else:
            moving = None
            for arrived, held in enumerate(residents):
                some = held.mapInArrow(_leaving(books[arrived + 1:]), schema)
                moving = some if moving is None else moving.union(some)
        residents.append(store(moving.repartition("position", "entry", "salt"), "vector-parts"))
        sums = residents[-1].mapInArrow(change, change_schema).groupBy("position", "entry").agg(
            *(F.sum(c).alias(c) for c in ("n", *(f"s{i}" for i in range(width)))))
        changed = sums.toArrow()
        if not len(changed):
            break
        position, entry, *columns = (c.to_numpy() for c in changed.columns)
        totals[position, entry] += np.stack(columns, axis=1)
        count = totals[:, :, :1]
        book = np.where(count > 0, totals[:, :, 1:] // np.maximum(count, 1), book).astype(np.float64)
    return book


def compress_vectors(vectors: DataFrame, parts: int = 4, entries: int = 256, rounds: int = 4) -> DataFrame:
    """vec_id, label, code, error, codebooks_sha256 for every usable row of ``vectors`` (vec_id, embedding, label).

    Components count as multiples of 1/1024, rounded down. A vector is cut into ``parts`` equal parts;
    its code has two hex digits for each, the index of the nearest entry (at most 256) in that part's
    codebook, and ``error`` is the sum of the squared distances. Left out are vectors that are null or empty,
    hold null, non-finite or huge components (thousands), or differ in length from the usable one with the smallest
    vec_id. Rows may repeat; other columns are ignored. ``codebooks_sha256`` names the codebooks.
    """
    usable = vectors.select("vec_id", "embedding", "label").where(_usable(1))
    shortest = usable.orderBy(F.col("vec_id").asc_nulls_last(), "embedding").select(F.size("embedding")).first()
    length = shortest[0] if shortest else parts
    if length % parts:
        raise ValueError(f"vectors of {length} components cannot be cut into {parts} equal parts")
    usable = vectors.select("vec_id", "embedding", "label").where(_usable(length // parts) & (F.size("embedding") == length))
    books = fit_codebooks(usable, parts, entries, rounds)
    digest = hashlib.sha256(",".join(str(int(x)) for x in books.ravel()).encode()).hexdigest() if books is not None else None

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            values = whole_parts(batch.column("embedding"), parts)
            found = [nearest(values[:, p], books[p]) for p in range(parts)]
            digits = np.stack([entry for entry, _ in found], axis=1).astype(np.uint8).tobytes().hex()
            codes = [digits[i:i + 2 * parts] for i in range(0, len(digits), 2 * parts)]
            yield pa.RecordBatch.from_arrays([batch.column("vec_id"), batch.column("label"), pa.array(codes, pa.string()),
                                              pa.array(sum(distance for _, distance in found))], names=["vec_id", "label", "code", "error"])

    kind = {f.name: f.dataType.simpleString() for f in usable.schema}
    return usable.mapInArrow(encode, f"vec_id {kind['vec_id']}, label {kind['label']}, code string, error long").withColumn(
        "codebooks_sha256", F.lit(digest).cast("string"))


def with_label_errors(coded: DataFrame) -> DataFrame:
    """``coded`` with label_error, the error summed over all rows of the same label; null is one label."""
    coded = store(coded, "vector-codes")
    # Written first, so that the join can split the partition of a very common label.
    totals = store(coded.groupBy("label").agg(F.sum("error").alias("label_error")), "label-errors").withColumnRenamed("label", "of")
    return coded.join(totals, F.col("label").eqNullSafe(F.col("of"))).drop("of")


def compressed_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Four-byte codes of all embeddings, with the error of each and of each label."""
    coded = compress_vectors(read_table(spark, data_dir, "embeddings"))
    return with_label_errors(coded).select("vec_id", "code", "error", "label_error", "codebooks_sha256")
