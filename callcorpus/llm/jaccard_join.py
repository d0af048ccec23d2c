"""Joins documents whose word-shingle sets are similar and gives each connected family one id."""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, functions as F

from callcorpus.llm.signature_tree import link_families
from callcorpus.llm.words import distinct_per_text, mix, shingle_hashes, small_slices, word_hashes
from callcorpus.operators.graph import connected_components
from callcorpus.session import store
from callcorpus.sources.tables import read_table

BLOCK_DOCUMENTS = 4000  # documents compared in one task's tree
SHARED_DOCUMENTS = 64  # documents of a large cluster that all its blocks hold


def band_shape(percent: int, miss: float = 1e-6) -> tuple[int, int]:
    """Bands and MinHash values per band that lose a link with a probability below ``miss``."""
    t = percent / 100
    rows = max(4, round(math.log(0.48) / math.log(t))) if t < 1 else 4
    return (max(1, math.ceil(math.log(miss) / math.log(1 - t**rows))) if t < 1 else 1), rows


def _sketches(words: int, bands: int, rows: int):
    """Arrow batches of (doc_id, text) -> shingle count, 128-bit digest of the set, band keys."""
    rng = np.random.default_rng(11)
    a = rng.integers(0, 2**31, bands * rows, dtype=np.uint32) * np.uint32(2) + np.uint32(1)
    b = rng.integers(0, 2**32, bands * rows, dtype=np.uint32)

    def sketch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in small_slices(batches):
            hashes, first = distinct_per_text(*shingle_hashes(*word_hashes(part.column("text")), words))
            counts = np.diff(first)
            full = np.flatnonzero(counts)
            digest = np.zeros((2, len(part)), np.uint64)
            keys = np.zeros((len(full), bands), np.uint64)
            if len(full):
                starts = first[:-1][full]
                digest[0, full] = np.add.reduceat(mix(hashes), starts)
                digest[1, full] = np.add.reduceat(mix(~hashes), starts)
                short = (hashes >> np.uint64(32)).astype(np.uint32)
                for i in range(bands * rows):
                    least = np.minimum.reduceat(short * a[i] + b[i], starts)
                    keys[:, i // rows] = mix(keys[:, i // rows] + least + np.uint64(i))
            ends = np.r_[0, np.cumsum((counts > 0) * bands)].astype(np.int32)
            yield pa.RecordBatch.from_arrays([
                part.column("doc_id"), pa.array(counts.astype(np.int64)), pa.array(digest[0].view(np.int64)),
                pa.array(digest[1].view(np.int64)),
                pa.ListArray.from_arrays(pa.array(ends), pa.array(keys.ravel().view(np.int64)))],
                names=["doc_id", "n_shingles", "h1", "h2", "bands"])
    return sketch


def _families(words: int, percent: int):
    """One unit of (doc_id, cluster, label, text) -> (doc_id, first document of its family)."""
    def compare(unit: pd.DataFrame) -> pd.DataFrame:
        out = []
        for _, docs in unit.sort_values(["cluster", "doc_id"]).groupby("cluster"):
            ids, sets = docs["doc_id"].to_numpy(), []
            for part in small_slices(iter([pa.RecordBatch.from_pandas(docs[["text"]], preserve_index=False)])):
                hashes, first = distinct_per_text(*shingle_hashes(*word_hashes(part.column("text")), words))
                sets += np.split(hashes, first[1:-1])
            family = link_families(sets, percent, docs["label"].to_numpy())
            out.append(pd.DataFrame({"a": ids, "b": ids[family]}))
        return pd.concat(out)
    return compare


def similar_documents(documents: DataFrame, words: int = 5, percent: int = 80,
                      block: int = BLOCK_DOCUMENTS) -> DataFrame:
    """doc_id, n_shingles, component_id for every document of ``documents`` (doc_id, text).

    A document's set holds its distinct shingles of ``words`` words, A-Z in lower case; a
    shorter text is one shingle, and a null or blank one has none and links with nothing. Two
    documents link when 100 * shared >= ``percent`` * united shingles. ``component_id`` is the
    smallest doc_id reachable over links. doc_id must be unique; other columns are ignored.

    1. Documents with equal sets become one class, which goes on as its smallest doc_id.
    2. Classes that agree on a band of MinHash values fall into one cluster. ``band_shape``
       makes enough bands to lose a link with a probability below one in a million.
    3. Each cluster is joined with itself over a signature tree, whose nodes hold the
       OR-combined bitmap and the size range of the sets below. Clusters larger than ``block``
       are dealt out in blocks that share a few documents; pairs of blocks are compared only
       where families of one cluster are still apart.
    """
    spark = documents.sparkSession
    bands, rows = band_shape(percent)
    sketches = store(documents.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
                     .mapInArrow(_sketches(words, bands, rows),
                                 "doc_id long, n_shingles long, h1 long, h2 long, bands array<long>"), "jaccard-sketches")
    same = ["n_shingles", "h1", "h2"]
    classes = store(sketches.where("n_shingles > 0").groupBy(*same)
                    .agg(F.min(F.struct("doc_id", "bands")).alias("first"))
                    .select(*same, "first.*"), "jaccard-classes")
    keys = classes.select("doc_id", F.posexplode("bands").alias("band", "key"))
    # Written first, so that the join can split the partition of a very common key.
    hubs = store(keys.groupBy("band", "key").agg(F.min("doc_id").alias("b"), F.count("*").alias("n")).where("n > 1"), "jaccard-hubs")
    touching = keys.join(hubs, ["band", "key"]).where("doc_id <> b").select(F.col("doc_id").alias("a"), "b")
    clusters = connected_components(touching).withColumnRenamed("component", "cluster")

    sizes = clusters.groupBy("cluster").agg(F.count("*").alias("size"))
    dealt = store(clusters.join(sizes, "cluster").select(
        F.col("node").alias("doc_id"), "cluster", F.ceil(F.col("size") / block).cast("int").alias("blocks"),
        F.pmod(F.xxhash64("node"), F.ceil(F.col("size") / block)).cast("int").alias("block"),
        (F.pmod(F.xxhash64("node", F.lit(1)), F.col("size")) < SHARED_DOCUMENTS).alias("everywhere")), "jaccard-clusters")
    # Joined by shuffle at every size: the clustered documents grow with the input.
    texts = documents.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text")).hint("merge")
    units = max(1, dealt.count() // block)

    def compare(members: DataFrame) -> DataFrame:
        """Small clusters share a unit; each block or pair of blocks has its own."""
        unit = F.when(F.col("blocks") == 1, F.concat(F.lit("s"), F.pmod(F.xxhash64("cluster"), F.lit(units)))
                      ).otherwise(F.concat_ws(":", "cluster", "i", "j"))
        return (members.withColumn("unit", unit).join(texts, "doc_id").select("unit", "cluster", "doc_id", "label", "text")
                .groupBy("unit").applyInPandas(_families(words, percent), "a long, b long").where("a <> b"))

    spread = F.when(F.col("everywhere"), F.sequence(F.lit(0), F.col("blocks") - 1)).otherwise(F.array("block"))
    links = store(compare(dealt.withColumn("i", F.explode(spread)).withColumn("j", F.col("i"))
                          .withColumn("label", F.col("doc_id"))), "jaccard-links")
    families = connected_components(links)

    large = dealt.where("blocks > 1").join(families.withColumnRenamed("node", "doc_id"), "doc_id", "left").withColumn(
        "label", F.coalesce("component", "doc_id"))
    apart = large.groupBy("cluster").agg(F.min("label").alias("x"), F.max("label").alias("y")).where("x <> y")
    apart = store(large.join(apart.select("cluster"), "cluster", "left_semi"), "jaccard-apart")
    if not apart.isEmpty():
        others = F.array_remove(F.sequence(F.lit(0), F.col("blocks") - 1), F.col("block"))
        paired = apart.withColumn("other", F.explode(others)).withColumn("i", F.least("block", "other")).withColumn(
            "j", F.greatest("block", "other"))
        families = connected_components(store(links.union(compare(paired)), "jaccard-links"))

    named = classes.select(*same, "doc_id").join(families.withColumnRenamed("node", "doc_id"), "doc_id", "left").select(
        *same, F.coalesce("component", "doc_id").alias("component_id"))
    return sketches.select("doc_id", *same).join(named, same, "left").select(
        "doc_id", "n_shingles", F.coalesce("component_id", "doc_id").alias("component_id"))


def similar_document_families(spark: SparkSession, data_dir: str) -> DataFrame:
    """Families of documents that share nine tenths of their three-word shingles."""
    return similar_documents(read_table(spark, data_dir, "documents"), words=3, percent=90)
