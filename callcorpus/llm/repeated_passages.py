"""Finds passages that documents share, exactly or nearly, wherever they stand in the texts."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, functions as F

from callcorpus.llm.words import mix, shingle_hashes, small_slices, word_hashes
from callcorpus.session import store, store_in_buckets
from callcorpus.sources.tables import read_table

SHINGLE = 5
HASHES = 3  # a passage similar by 0.8 is missed by all of them with a probability below 0.01
PLACE_BITS = 28  # for the place of a shingle in its text
SPLITS = (3, 5, 10)  # hashes in each of the keys for the text around a shared shingle; more of them part closer versions


def compact_windows(values: np.ndarray, texts: np.ndarray, shortest: int) -> np.ndarray:
    """Rows text, first, place, last of every window whose smallest value stands at ``place``.

    ``texts`` says where each text starts in ``values``, and where the last one ends. Each run of positions within
    first..last that holds ``place`` has its minimum there. The windows are the nodes of the Cartesian tree of a text's
    values, without those of fewer than ``shortest`` positions. Of equal values, the first is the smallest.
    """
    sizes = np.diff(texts)
    long = np.flatnonzero(sizes >= shortest)
    if not len(long):
        return np.zeros((4, 0), np.int64)
    # The place in the lower bits tells equal values apart.
    place = np.arange(len(values), dtype=np.uint64) - np.repeat(texts[:-1], sizes).astype(np.uint64)
    least, width = values >> np.uint64(PLACE_BITS) << np.uint64(PLACE_BITS) | place, 1
    while width < shortest:
        step = min(width, shortest - width)
        least, width = np.minimum(least[:-step], least[step:]), width + step
    # The smallest value of a window is that of a stretch of ``shortest`` positions too, and so are its smaller neighbours.
    stretches = sizes[long] - shortest + 1
    text = np.repeat(long, stretches)
    least = least[np.arange(len(text)) + np.repeat(texts[long] - np.cumsum(stretches) + stretches, stretches)]
    new = np.r_[True, (least[1:] != least[:-1]) | (text[1:] != text[:-1])]
    least, text = least[new], text[new]
    place = (least & np.uint64((1 << PLACE_BITS) - 1)).astype(np.int64)
    first, last, ends, rising, now = [], (sizes[text] - 1).tolist(), place.tolist(), [], -1
    low = least.tolist()
    for i, (value, of) in enumerate(zip(low, text.tolist())):
        if of != now:
            rising, now = [], of
        while rising and low[rising[-1]] > value:
            last[rising.pop()] = ends[i] - 1
        first.append(ends[rising[-1]] + 1 if rising else 0)
        rising.append(i)
    return np.stack([text, np.array(first, np.int64), place, np.array(last, np.int64)])


def passage_windows(documents: DataFrame, shortest: int) -> DataFrame:
    """key, doc_id, first, place, last: the compact windows of all documents under each hash."""
    def windows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in small_slices(batches):
            hashes, first = shingle_hashes(*word_hashes(part.column("text")), SHINGLE)
            columns = [[], [], []]
            for salt in range(HASHES):
                values = mix(hashes + np.uint64(salt * 0x9E3779B97F4A7C15 % 2**64))
                doc, low, place, high = compact_windows(values, first, shortest)
                columns[0].append(values[first[doc] + place])
                columns[1].append(doc)
                columns[2].append(np.stack([low, place, high]))
            low, place, high = np.concatenate(columns[2], axis=1).astype(np.int32)
            yield pa.RecordBatch.from_arrays(
                [pa.array(np.concatenate(columns[0]).view(np.int64)), part.column("doc_id").take(pa.array(np.concatenate(columns[1]))),
                 pa.array(low), pa.array(place), pa.array(high)], names=["key", "doc_id", "first", "place", "last"])
    return documents.select("doc_id", "text").mapInArrow(windows, "key long, doc_id long, first int, place int, last int")


def _split_keys(shortest: int):
    """Give windows new keys that also depend on the text around their smallest shingle.

    That text is two thirds as long as the shortest passage. It is taken at several places, so that one of
    them lies within the passage wherever the shingle stands in it.
    """
    width = max(1, 2 * shortest // 3)
    before = sorted({*range(0, width, shortest - width + 1), width - 1})

    def split(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in small_slices(batches):
            hashes, start = shingle_hashes(*word_hashes(part.column("text")), SHINGLE)
            lists = part.column("windows")
            doc = np.repeat(np.arange(len(part)), lists.value_lengths().to_numpy())
            key, first, place, last, asks = (lists.flatten().field(i).to_numpy(zero_copy_only=False) for i in range(5))
            fits = [np.flatnonzero((place - n >= first) & (place - n + width - 1 <= last)) for n in before]
            for table, n_hashes in enumerate(SPLITS):
                keys = [mix(key[of].view(np.uint64) + np.uint64(table * width + n)) for of, n in zip(fits, before)]
                for n in range(n_hashes):
                    least, reach = hashes * (mix(np.uint64([1000 * (table + 1) + n])) | np.uint64(1)), 1
                    while reach < width:
                        step = min(reach, width - reach)
                        least, reach = np.minimum(least[:-step], least[step:]), reach + step
                    keys = [mix(k ^ least[start[doc[of]] + place[of] - shift]) for k, of, shift in zip(keys, fits, before)]
                for k, of in zip(keys, fits):
                    yield pa.RecordBatch.from_arrays(
                        [pa.array(k.view(np.int64)), part.column("doc_id").take(pa.array(doc[of])), *(pa.array(c[of]) for c in (first, place, last, asks))],
                        names=["key", "doc_id", "first", "place", "last", "asks"])
    return split


def _join_intervals(shortest: int):
    """Arrow batches of (a, b, pairs of windows) -> regions of b that lie over regions of a."""
    def join(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            lists = batch.column("windows")
            starts, flat = lists.offsets.to_numpy(), lists.values
            first_a, place_a, last_a, first_b, place_b, last_b = (
                flat.field(i).to_numpy(zero_copy_only=False).astype(np.int64) for i in range(6))
            before, after = np.minimum(place_a - first_a, place_b - first_b), np.minimum(last_a - place_a, last_b - place_b)
            for a, b, s, e in zip(batch.column("a").to_pylist(), batch.column("b").to_pylist(), starts, starts[1:]):
                shift = place_b[s:e] - place_a[s:e]
                low, high = place_b[s:e] - before[s:e], place_b[s:e] + after[s:e]
                regions = []
                for i in np.lexsort((-high, low, shift)).tolist():  # a total order, so that reruns agree
                    last = regions[-1] if regions else None
                    if last and low[i] <= last[1] and last[0] <= high[i] and shift[i] - last[3] <= shortest // 5:
                        last[0], last[1], last[3] = min(last[0], low[i]), max(last[1], high[i]), shift[i]
                    else:
                        regions.append([low[i], high[i], shift[i], shift[i]])
                rows += [(a, max(0, low - most), high - least, b, low, high) for low, high, least, most in regions if high - low + 1 >= shortest]
            yield pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in zip(*rows)] or [pa.array([], pa.int64())] * 6,
                                             names=["a", "a_first", "a_last", "b", "b_first", "b_last"])
    return join


def _cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The shingle hashes of the asked regions of each text, cut to 32 bits to move less."""
    for part in small_slices(batches):
        hashes, first = shingle_hashes(*word_hashes(part.column("text")), SHINGLE)
        short = (hashes >> np.uint64(32)).astype(np.uint32).view(np.int32)
        for doc_id, spans, start, end in zip(part.column("doc_id").to_pylist(), part.column("spans").to_pylist(), first, first[1:]):
            cut = [short[start + s["first"]:min(end, start + s["last"] + 1)] for s in spans]
            yield pa.RecordBatch.from_arrays([pa.array([doc_id] * len(spans), pa.int64()), pa.array([s["first"] for s in spans], pa.int64()),
                                              pa.array([s["last"] for s in spans], pa.int64()), pa.array(cut, pa.list_(pa.int32()))],
                                             names=["doc_id", "first", "last", "shingles"])


def _verify(shortest: int):
    """Keep the stretches of region b of which any ``shortest`` shingles are similar to region a.

    ``copied`` says that a has all of their shingles; whatever is similar to such a stretch is similar to a as well.
    """
    needed = -(-8 * shortest // 9)  # shared of equally many shingles for a Jaccard similarity of 0.8

    def verify(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            a_sets, b_sets = batch.column("a_shingles"), batch.column("b_shingles")
            for i, (a, b, start) in enumerate(zip(*(batch.column(c).to_pylist() for c in ("a", "b", "b_first")))):
                shared = np.isin(b_sets[i].values.to_numpy(), a_sets[i].values.to_numpy())
                sums = np.r_[0, np.cumsum(shared)]
                good = np.flatnonzero(sums[shortest:] - sums[:-shortest] >= needed)
                for run in np.split(good, np.flatnonzero(np.diff(good) > shortest) + 1) if len(good) else []:
                    low, high = int(run[0]), int(run[-1]) + shortest
                    rows.append((b, start + low, high - low + SHINGLE - 1, a, bool(sums[high] - sums[low] == high - low)))
            columns = list(zip(*rows)) or [[]] * 5
            yield pa.RecordBatch.from_arrays([*(pa.array(c, pa.int64()) for c in columns[:4]), pa.array(columns[4], pa.bool_())],
                                             names=["doc_id", "start_word", "n_words", "twin_doc_id", "copied"])
    return verify


def _window() -> Column:
    return F.struct("doc_id", "first", "place", "last")


def _with_earliest(windows: DataFrame) -> DataFrame:
    """Every window together with the earliest one under its key, ``a``, where a later document asks."""
    # Written first, so that the join can split the partition of a very common passage.
    earliest = store(windows.groupBy("key").agg(F.min(_window()).alias("a"), F.max(F.when(F.col("asks"), F.col("doc_id"))).alias("last_asking"))
                     .where("last_asking > a.doc_id").drop("last_asking"), "passage-keys")
    return windows.join(earliest, "key")


def _after(windows: DataFrame, found: DataFrame) -> DataFrame:
    """``windows`` without those in copied passages; those in other passages found stop asking, but still answer."""
    passages = found.groupBy("doc_id").agg(F.collect_set(F.struct("start_word", "n_words", "copied")).alias("passages"))
    inside = lambda p: F.col("place").between(p["start_word"], p["start_word"] + p["n_words"] - SHINGLE)
    has = lambda test: F.coalesce(F.exists("passages", test), F.lit(False))
    return windows.join(passages, "doc_id", "left").where(~has(lambda p: p["copied"] & inside(p))).withColumn(
        "asks", F.col("asks") & ~has(inside)).select("key", "doc_id", "first", "place", "last", "asks")


def _compare(documents: DataFrame, pairs: DataFrame, shortest: int) -> DataFrame:
    """The passages of b that a has as well, for pairs of windows (a, b) of two documents."""
    places = [F.col(f"{side}.{c}").alias(f"{side}_{c}") for side in "ab" for c in ("first", "place", "last")]
    pairs = pairs.select(F.col("a.doc_id").alias("a"), F.col("b.doc_id").alias("b"), F.struct(*places).alias("w"))
    regions = store(pairs.groupBy("a", "b").agg(F.collect_list("w").alias("windows")).mapInArrow(
        _join_intervals(shortest), "a long, a_first long, a_last long, b long, b_first long, b_last long"), "passage-regions")

    spans = regions.select("a", "a_first", "a_last").union(regions.select("b", "b_first", "b_last")).toDF("doc_id", "first", "last")
    spans = spans.distinct().groupBy("doc_id").agg(F.collect_list(F.struct("first", "last")).alias("spans"))
    cut = store(spans.join(documents.hint("merge"), "doc_id").mapInArrow(
        _cut, "doc_id long, first long, last long, shingles array<int>"), "passage-shingles")
    side = lambda name: cut.toDF(name, f"{name}_first", f"{name}_last", f"{name}_shingles")
    both = regions.join(side("a"), ["a", "a_first", "a_last"]).join(side("b"), ["b", "b_first", "b_last"])
    return store(both.mapInArrow(_verify(shortest), "doc_id long, start_word long, n_words long, twin_doc_id long, copied boolean"), "passages")


def find_repeated_passages(documents: DataFrame, words: int = 50) -> DataFrame:
    """doc_id, start_word, n_words, twin_doc_id: passages that an earlier document has as well.

    ``documents`` has a unique doc_id and a text; null or shorter texts hold no passage. A passage has
    at least ``words`` words, and its five-word shingles are similar to the twin's by 0.8 or more.
    A passage that many documents hold is reported once for each of them, against the
    smallest doc_id among them, and not for every pair.

    Under each of three hashes, the compact windows of a document say which shingle is the
    smallest in any stretch of its text. Stretches with the same smallest shingle meet by that
    value, each with the earliest one; overlapping ones are joined to regions, whose shingles are then
    compared in full. The earliest may share no more than a phrase. Stretches left without a twin therefore meet again,
    under several keys that also depend on the text around that shingle. Those that are only similar to their twin go on
    answering. No stretch is ever compared with more than one other under a key, however many share it.
    """
    shortest = words - SHINGLE + 1
    # Texts are laid out by doc_id once, so that only what is asked of them moves later.
    documents = store_in_buckets(documents.select("doc_id", "text"), "passage-texts", "doc_id")
    windows = store(passage_windows(documents, shortest), "passage-windows").withColumn("asks", F.lit(True))
    met = _with_earliest(windows)
    found = _compare(documents, met.where("doc_id > a.doc_id").select("a", _window().alias("b")), shortest)
    left = store(_after(met.where("doc_id <> a.doc_id or place <> a.place").select(windows.columns), found), "passage-windows")
    left = _with_earliest(left).groupBy("doc_id").agg(F.collect_list(F.struct("key", "first", "place", "last", "asks")).alias("windows"))
    parted = store(left.join(documents.hint("merge"), "doc_id").mapInArrow(
        _split_keys(shortest), "key long, doc_id long, first int, place int, last int, asks boolean"), "passage-windows")
    pairs = _with_earliest(parted).where("asks and doc_id > a.doc_id").select("a", _window().alias("b")).distinct()
    return found.union(_compare(documents, pairs, shortest)).drop("copied").distinct()


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Passages of 50 and more words that several documents hold."""
    return find_repeated_passages(read_table(spark, data_dir, "documents"))
