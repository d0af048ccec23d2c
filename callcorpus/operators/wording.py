"""Comparing calls by their words: a company with itself a year before, and with other companies."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, GroupedData, Window, functions as F

from callcorpus.functions.text import quarter_of_file, word_counts
from callcorpus.operators.text_mining import company_term_weights
from callcorpus.session import store

QUARTER = ["symbol", "year", "quarter"]
#: Companies compared with each other in one task, on average.
BLOCK = 2000
#: Words whose weights are multiplied at a time.
WORDS_AT_ONCE = 2048


def wording_changes(documents: DataFrame) -> DataFrame:
    """symbol, year, quarter, similarity, n_new, n_dropped for every call with one for the same quarter a year before.

    ``similarity`` is the cosine between the calls' word counts, null if either has no words. A company's
    quarter counts once, with the smallest file name, then path. Each call's words are counted within its row
    and stored, and the counts of the two calls meet in one row.
    """
    year, quarter = quarter_of_file("file")
    readable = documents.where(F.col("text").isNotNull() & F.col("folder").isNotNull() & year.isNotNull())
    readable = readable.select(F.col("folder").alias("symbol"), year.alias("year"), quarter.alias("quarter"), "file", "path", "text")
    firsts = readable.groupBy(*QUARTER).agg(F.min(F.struct("file", "path")).alias("first")).select("first.path")
    counts = F.map_from_entries(word_counts("text"))
    calls = store(readable.join(firsts, "path", "left_semi").select(*QUARTER, counts.alias("now")), "wording_changes")
    earlier = calls.select("symbol", (F.col("year") + 1).alias("year"), "quarter", F.col("now").alias("before"))

    def total(values: Column) -> Column:
        return F.aggregate(values, F.lit(0).cast("long"), lambda so_far, n: so_far + n)
    squares = [total(F.transform(F.map_values(c), lambda n: n * n)) for c in ("now", "before")]
    products = F.filter(F.map_values(F.map_zip_with("now", "before", lambda term, now, before: now * before)), lambda n: n.isNotNull())
    pairs = calls.join(earlier, QUARTER).select(
        *QUARTER, F.size("now").alias("n_now"), F.size("before").alias("n_before"), products.alias("both"),
        F.sqrt(squares[0].cast("double") * squares[1]).alias("length"))
    return pairs.select(
        *QUARTER, F.when(F.col("length") > 0, total(F.col("both")) / F.col("length")).alias("similarity"),
        *((F.col(c) - F.size("both")).cast("long").alias(name) for c, name in (("n_now", "n_new"), ("n_before", "n_dropped"))))


def company_peers(documents: DataFrame, n: int = 10) -> DataFrame:
    """symbol, peer, similarity: the ``n`` companies whose words are most like a company's.

    The similarity is the cosine between the weights of all words, to 12 decimals; ties go to the smaller
    symbol, and companies without a common weighted word are no peers. The result is exact. Companies are
    dealt into blocks, each pair of blocks is compared once as a product of matrices, and only the best
    of each block leave the task. A block travels as one row for each word with the weights of its companies, which
    takes much less room than its companies' words. Words of a single company count for its length alone and stay behind.
    """
    weights = company_term_weights(documents).where(F.col("folder").isNotNull() & (F.col("weight") > 0))
    weights = store(weights.select(F.col("folder").alias("symbol"), "term", "df", "weight"), "company_peers")
    blocks = -(-weights.select("symbol").distinct().count() // BLOCK) or 1
    own = F.pmod(F.xxhash64("symbol"), F.lit(blocks)).cast("int")
    companies = weights.groupBy("symbol").agg(F.sqrt(F.sum(F.col("weight") * F.col("weight"))).alias("length")).withColumn("own", own)
    place = F.row_number().over(Window.partitionBy("own").orderBy("symbol")) - 1
    companies = store(companies.withColumn("place", place), "company_peers")
    words = (weights.where("df > 1").join(companies, "symbol").groupBy("own", "term").agg(F.collect_list(F.struct("place", "weight")).alias("v"))
             .select(F.col("own").alias("own"), F.xxhash64("term").alias("term"), F.col("v.place").alias("places"), F.col("v.weight").alias("weights")))

    def met(rows: DataFrame) -> GroupedData:
        other = rows.withColumn("other", F.explode(F.sequence(F.lit(0), F.lit(blocks - 1))))
        return other.withColumn("low", F.least("own", "other")).withColumn("high", F.greatest("own", "other")).drop("other").groupBy("low", "high")

    def best_of_blocks(key: tuple[int, int], words: pd.DataFrame, companies: pd.DataFrame) -> pd.DataFrame:
        companies = companies.sort_values("place")
        a, b = (companies[companies["own"] == block] for block in key)
        if not len(a) or not len(b) or not len(words):
            return pd.DataFrame({"symbol": [], "peer": [], "similarity": []})
        dots = _products(*(words[words["own"] == block] for block in key), len(a), len(b))
        found = np.round(dots / a["length"].to_numpy()[:, None] / b["length"].to_numpy()[None, :], 12)
        ways = [(a, b, found)] if key[0] == key[1] else [(a, b, found), (b, a, found.T)]
        return pd.concat([part for way in ways for part in _best(*way, n)])

    best = met(words).cogroup(met(companies)).applyInPandas(best_of_blocks, "symbol string, peer string, similarity double")
    order = Window.partitionBy("symbol").orderBy(F.desc("similarity"), "peer")
    return best.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= n).drop("rank")


def _products(a: pd.DataFrame, b: pd.DataFrame, n_a: int, n_b: int) -> np.ndarray:
    """The product of every company of one block with every one of the other, over the words that both blocks have."""
    common = a.merge(b, on="term").sort_values("term")
    dots = np.zeros((n_a, n_b))
    for start in range(0, len(common), WORDS_AT_ONCE):
        some, dense = common.iloc[start:start + WORDS_AT_ONCE], []
        for side, n_rows in (("_x", n_a), ("_y", n_b)):
            places, part = some[f"places{side}"], np.zeros((n_rows, len(some)))
            part[np.concatenate(places.to_list()), np.repeat(np.arange(len(some)), places.map(len))] = np.concatenate(some[f"weights{side}"].to_list())
            dense.append(part)
        dots += dense[0] @ dense[1].T
    return dots


def _best(a: pd.DataFrame, b: pd.DataFrame, similarity: np.ndarray, n: int) -> Iterator[pd.DataFrame]:
    """The ``n`` rows of ``b`` most like each row of ``a``; ``b`` is in the order of its symbols, which settles ties."""
    peers = b["symbol"].to_numpy()
    for symbol, row in zip(a["symbol"], similarity):
        able = np.flatnonzero((row > 0) & (peers != symbol))
        top = able[np.argsort(-row[able], kind="stable")[:n]]
        yield pd.DataFrame({"symbol": symbol, "peer": peers[top], "similarity": row[top]})
