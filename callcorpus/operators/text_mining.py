"""Text analytics over stored transcripts: duplicate families, near duplicates, term
statistics, topic clusters and a cheap surrogate of the scoring model."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window, functions as F
from pyspark.sql.types import ArrayType, LongType, StructField, StructType

from callcorpus.functions.text import word_counts, words
from callcorpus.operators.analytics import text_digest
from callcorpus.operators.graph import connected_components
from callcorpus.operators.sizing import broadcast_if_small
from callcorpus.session import store

SHINGLE_WORDS = 5
MINHASH_SEED = 20240607
#: Shingles hashed at a time, so that a very long text takes no more memory.
SHINGLES_AT_ONCE = 2048


def minhash_sketches(shingled: DataFrame, bands: int, rows_per_band: int) -> DataFrame:
    """``shingled`` with ``buckets``, one value for each band, and ``bits`` instead of its shingle hashes ``sh``.

    Each of the bands x rows_per_band hash functions is a random odd-multiplier affine map modulo 2**64, a bijection
    on the already uniformly spread shingle hashes. Sets have equal MinHash values with the probability of their Jaccard
    similarity. A bucket stands for all values of its band, and ``bits`` holds one bit of every value, 64 to a long.
    """
    rng = np.random.default_rng(MINHASH_SEED)
    n = bands * rows_per_band
    a, c = rng.integers(1, 2**63, size=(2, n), dtype=np.uint64) * np.uint64(2) + np.uint64(1)
    b = rng.integers(0, 2**63, size=n, dtype=np.uint64)

    def sketch(hashes: np.ndarray | None) -> tuple[np.ndarray | None, np.ndarray | None]:
        if hashes is None:
            return None, None
        x, least = np.asarray(hashes, dtype=np.int64).view(np.uint64), np.full(n, 2**64 - 1, dtype=np.uint64)
        for start in range(0, len(x), SHINGLES_AT_ONCE):
            least = np.minimum(least, (a[:, None] * x[None, start:start + SHINGLES_AT_ONCE] + b[:, None]).min(axis=1))
        bits = np.packbits((least >> np.uint64(20) & np.uint64(1)).astype(np.uint8))
        buckets = (least * c).reshape(bands, rows_per_band).sum(axis=1, dtype=np.uint64)
        return buckets.view(np.int64), np.pad(bits, (0, -len(bits) % 8)).view(np.int64)

    def sketch_all(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            sketches = [sketch(hashes) for hashes in batch["sh"]]
            yield batch.drop(columns="sh").assign(buckets=[s[0] for s in sketches], bits=[s[1] for s in sketches])
    kept = shingled.drop("sh")
    schema = StructType([*kept.schema.fields, *(StructField(name, ArrayType(LongType())) for name in ("buckets", "bits"))])
    return shingled.select(*kept.columns, "sh").mapInPandas(sketch_all, schema)


def _first_of_each_key(rows: DataFrame) -> DataFrame:
    firsts = rows.groupBy("folder", "file").agg(F.min("path").alias("path"))
    return rows.join(firsts.select("path"), "path", "left_semi")


def one_document_per_key(documents: DataFrame) -> DataFrame:
    """Readable documents, one per (folder, file): the one with the smallest path."""
    return _first_of_each_key(documents.where(F.col("text").isNotNull()))


# -- families of duplicates -------------------------------------------------------------

def duplicate_transcript_groups(documents: DataFrame) -> DataFrame:
    """path, group_id, group_size: connected components of paths linked by equal text or a
    shared (folder, file) key, for components of at least two paths.

    Every path links to the smallest path with its text and to the smallest with its key.
    """
    nodes = documents.where(F.col("text").isNotNull()).select("path", "folder", "file", text_digest().alias("d"))
    edges = None
    for shared in (["d"], ["folder", "file"]):
        first = nodes.groupBy(*shared).agg(F.min("path").alias("b"))
        linked = nodes.join(first, shared).select(F.col("path").alias("a"), "b")
        edges = linked if edges is None else edges.union(linked)
    groups = connected_components(edges)
    sizes = groups.groupBy("component").agg(F.count("*").cast("bigint").alias("group_size"))
    return groups.join(sizes, "component").select(F.col("node").alias("path"), F.col("component").alias("group_id"), "group_size")


def _materialize(spark: SparkSession, df: DataFrame) -> DataFrame:
    from callcorpus.session import materialize
    return materialize(df)


# -- near duplicates --------------------------------------------------------------------

def shingle_hashes(text_col: str = "text", k: int = SHINGLE_WORDS):
    """Distinct 64-bit hashes of the k-word shingles of a text; null when it has fewer than k words.

    The word array is bound once per row (a one-element ``transform`` acts as a let), so
    the per-position lambda reads it instead of splitting the text again. A shingle's hash
    chains the hashes of its k words in order, read by position, so no slice or joined
    string is built per position.
    """
    def from_words(w):
        n = F.size(w)
        shingles = F.transform(F.sequence(F.lit(1), n - k + 1),
                               lambda i: F.xxhash64(*[F.element_at(w, i + j) for j in range(k)]))
        return F.when(n >= k, F.array_distinct(shingles))
    return F.transform(F.array(words(text_col)), from_words)[0]


def near_duplicate_transcripts(documents: DataFrame, threshold: float = 0.7, bands: int = 32,
                               rows_per_band: int = 8, agreement: float = 0.6) -> DataFrame:
    """path_a, path_b, similarity for document pairs whose shingle sets have Jaccard >= threshold.

    Every text is reduced to a small sketch of its MinHash values. Documents sharing a band of values are compared by
    one bit of each value inside the join, and only pairs that seem to agree on at least ``agreement`` of the values
    leave it. So calls that share no more than set phrases cost no shuffle, however many there are. The Jaccard similarity
    of the remaining pairs is computed exactly from their two shingle-hash sets. With 32 bands of 8 rows a pair
    at 0.8 is found with probability 0.997. Texts that are exactly equal are collapsed first and their pairs
    added back at similarity 1.
    """
    readable = documents.where(F.col("text").isNotNull())
    shingled = readable.select("path", "folder", "file", text_digest().alias("digest"), shingle_hashes().alias("sh"))
    sketched = store(minhash_sketches(shingled, bands, rows_per_band), "near-duplicate-sketches")
    docs = _first_of_each_key(sketched).where(F.col("buckets").isNotNull())
    reps = docs.groupBy("digest").agg(F.min("path").alias("rep"))
    members = docs.join(reps, "digest").select("digest", "path", "rep")
    buckets = docs.join(reps.select(F.col("rep").alias("path")), "path", "left_semi").select(
        "path", "bits", F.posexplode("buckets").alias("band", "bucket"))
    a, b = buckets.alias("a"), buckets.alias("b")
    n_hashes = bands * rows_per_band
    differing = sum(F.bit_count(F.col("a.bits")[i].bitwiseXOR(F.col("b.bits")[i])) for i in range(-(-n_hashes // 64)))
    # Values that differ still have equal bits half the time.
    near = (a.join(b, (F.col("a.band") == F.col("b.band")) & (F.col("a.bucket") == F.col("b.bucket"))
                   & (F.col("a.path") < F.col("b.path")) & (differing <= int((1 - agreement) / 2 * n_hashes)))
            .select(F.col("a.path").alias("ra"), F.col("b.path").alias("rb")).distinct())
    near = store(near, "near-duplicate-candidates")
    compared = broadcast_if_small(near.select(F.explode(F.array("ra", "rb")).alias("path")).distinct())
    sets = store(readable.join(compared, "path", "left_semi").select("path", shingle_hashes().alias("sh")), "near-duplicate-shingles")
    sa, sb = sets.alias("sa"), sets.alias("sb")
    inter = F.size(F.array_intersect("sa.sh", "sb.sh"))
    scored = (near.join(sa, F.col("ra") == F.col("sa.path")).join(sb, F.col("rb") == F.col("sb.path"))
              .select("ra", "rb", (inter / (F.size("sa.sh") + F.size("sb.sh") - inter)).alias("similarity"))
              .where(F.col("similarity") >= threshold))
    ma, mb = members.alias("ma"), members.alias("mb")
    across = (scored.join(ma, F.col("ra") == F.col("ma.rep")).join(mb, F.col("rb") == F.col("mb.rep"))
              .select(F.col("ma.path").alias("p1"), F.col("mb.path").alias("p2"), "similarity"))
    within = (ma.join(mb, (F.col("ma.digest") == F.col("mb.digest")) & (F.col("ma.path") < F.col("mb.path")))
              .select(F.col("ma.path").alias("p1"), F.col("mb.path").alias("p2"), F.lit(1.0).alias("similarity")))
    pairs = across.unionByName(within)
    return pairs.select(F.least("p1", "p2").alias("path_a"), F.greatest("p1", "p2").alias("path_b"),
                        F.col("similarity").cast("double"))


# -- term statistics --------------------------------------------------------------------

def term_document_frequency(quarter_docs: DataFrame) -> DataFrame:
    """year, quarter, term, n_docs, n_occurrences.

    A document's words are counted within its row, so tasks hold the words of the quarters, not those of each document.
    """
    per_doc = quarter_docs.select("year", "quarter", F.inline(word_counts("text")))
    return per_doc.groupBy("year", "quarter", "term").agg(
        F.count("*").cast("bigint").alias("n_docs"), F.sum("n").cast("bigint").alias("n_occurrences"))


def company_term_weights(documents: DataFrame) -> DataFrame:
    """folder, term, df, weight of every word of every company: weight is tf * ln(N / df) over companies."""
    docs = one_document_per_key(documents)
    n_companies = docs.select("folder").distinct().count()
    tf = (docs.select("folder", F.explode(words("text")).alias("term"))
          .groupBy("folder", "term").agg(F.count("*").alias("tf")))
    df = tf.groupBy("term").agg(F.count("*").alias("df"))
    return tf.join(df, "term").select(
        "folder", "term", "df", (F.col("tf") * F.log(F.lit(float(n_companies)) / F.col("df"))).alias("weight"))


def top_terms_by_company(documents: DataFrame, top: int = 10) -> DataFrame:
    """symbol, rank, term, weight: the top terms of each company by tf * ln(N / df)."""
    w = Window.partitionBy("folder").orderBy(F.desc("weight"), F.asc("term"))
    return (company_term_weights(documents).withColumn("rank", F.row_number().over(w)).where(F.col("rank") <= top)
            .select(F.col("folder").alias("symbol"), F.col("rank").cast("int"), "term", "weight"))


# -- models -----------------------------------------------------------------------------

def _tfidf_stages(places: int = 1 << 18):
    """Word frequencies hashed into a number of places, so that no vocabulary is gathered or cut."""
    from pyspark.ml.feature import IDF, HashingTF, Normalizer
    return [HashingTF(numFeatures=places, inputCol="words", outputCol="tf"), IDF(inputCol="tf", outputCol="tfidf"),
            Normalizer(inputCol="tfidf", outputCol="features")]


def _cluster_terms(clustered: DataFrame, n: int) -> DataFrame:
    """cluster, cluster_terms: the words most frequent in a cluster against all documents."""
    terms = clustered.select("cluster", F.explode(F.array_distinct("words")).alias("term")).groupBy("cluster", "term").agg(
        F.count("*").alias("inside"))
    everywhere = terms.groupBy("term").agg(F.sum("inside").alias("all"))
    weight = F.col("inside") * F.log((F.lit(clustered.count()) + 1) / F.col("all"))
    order = Window.partitionBy("cluster").orderBy(F.desc("weight"), "term")
    return (terms.join(everywhere, "term").withColumn("weight", weight).withColumn("rank", F.row_number().over(order))
            .where(F.col("rank") <= n).groupBy("cluster").agg(F.array_sort(F.collect_list(F.struct("rank", "term"))).alias("t"))
            .select("cluster", F.array_join("t.term", " ").alias("cluster_terms")))


def transcript_topic_clusters(documents: DataFrame, k: int = 8, seed: int = 7, terms_per_cluster: int = 8) -> DataFrame:
    """path, folder, file, cluster, cluster_terms: k-means over normalised TF-IDF vectors.

    cluster_terms names a cluster by its most distinctive words, so that themes can be
    read and compared with scores. The word arrays are checkpointed once, as the document
    frequencies and the clustering both pass over them.
    """
    from pyspark.ml import Pipeline
    from pyspark.ml.clustering import KMeans
    docs = one_document_per_key(documents).select("path", "folder", "file", words("text").alias("words"))
    docs = _materialize(documents.sparkSession, docs)
    model = Pipeline(stages=_tfidf_stages() + [KMeans(k=k, seed=seed, featuresCol="features", predictionCol="cluster")]).fit(docs)
    out = _materialize(documents.sparkSession, model.transform(docs).select(
        "path", "folder", "file", F.col("cluster").cast("int"), "words"))
    return out.drop("words").join(_cluster_terms(out, terms_per_cluster), "cluster", "left").select(
        "path", "folder", "file", "cluster", F.coalesce("cluster_terms", F.lit("")).alias("cluster_terms"))


def score_surrogate_model(documents: DataFrame, scores: DataFrame, targets: DataFrame, reg: float = 0.1,
                          places: int = 1024) -> DataFrame:
    """path, folder, file and predicted innov/proact/risk scores for the target documents.

    A ridge regression per dimension over TF-IDF features, trained on documents that
    already have scores (joined by folder and file). The word arrays are checkpointed
    once, since the document frequencies and both feature passes read them. Words are hashed into
    ``places``; up to 4096 of them, each regression is solved from sums taken in one pass over the rows.
    """
    from pyspark.ml import Pipeline
    from pyspark.ml.regression import LinearRegression
    docs = one_document_per_key(documents).select("path", "folder", "file", words("text").alias("words"))
    docs = _materialize(documents.sparkSession, docs)
    train = docs.join(scores.select("folder", "file", "innov_score", "proact_score", "risk_score"),
                      ["folder", "file"])
    features = Pipeline(stages=_tfidf_stages(places)).fit(train)
    train_f = features.transform(train).select("features", "innov_score", "proact_score", "risk_score").cache()
    target_docs = docs.join(targets.select("folder", "file").distinct(), ["folder", "file"], "left_semi")
    out = features.transform(target_docs).select("path", "folder", "file", "features")
    for label, name in (("innov_score", "pred_innov"), ("proact_score", "pred_proact"), ("risk_score", "pred_risk")):
        lr = LinearRegression(featuresCol="features", labelCol=label, predictionCol=name,
                              regParam=reg, elasticNetParam=0.0, maxIter=50)
        model = lr.fit(train_f.withColumn(label, F.col(label).cast("double")))
        out = model.transform(out)
    train_f.unpersist()
    return out.select("path", "folder", "file", *[_clip(c, 0.0, 10.0).alias(c)
                                                  for c in ("pred_innov", "pred_proact", "pred_risk")])


def _clip(name: str, low: float, high: float):
    return F.least(F.greatest(F.col(name), F.lit(low)), F.lit(high))
