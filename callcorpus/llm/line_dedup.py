"""Drops lines that many documents repeat, over sorted runs of line hashes kept in levels."""

from __future__ import annotations

import string

from pyspark.sql import DataFrame, SparkSession, functions as F

from callcorpus.session import store, store_in_buckets
from callcorpus.sources.tables import read_table

KEY = ["h1", "h2"]
RUNS_PER_LEVEL = 2


def _line_key(line):
    """What lines are compared by: without outer white space, A-Z in lower case."""
    return F.btrim(F.translate(line, string.ascii_uppercase, string.ascii_lowercase), F.lit(" \t\n\x0b\x0c\r"))


def _merged(runs: list[DataFrame]) -> DataFrame:
    together = runs[0]
    for run in runs[1:]:
        together = together.unionByName(run)
    return together.groupBy(*KEY).agg(F.sum("n").alias("n"), F.max("last").alias("last"))


class LineRuns:
    """Which line hashes were seen, in how many documents (n), and the largest doc_id (last).

    Every batch adds one run, a table bucketed and sorted by hash, so that runs merge and join
    without moving again. When a level holds ``RUNS_PER_LEVEL`` runs they are compacted into one
    run of the next level. A hash that a run already knows from enough documents, none smaller
    than the batch's, can learn nothing more and is left out of the batch's run.
    """

    def __init__(self, min_documents: int):
        self.min_documents = min_documents
        self.levels: list[list[DataFrame]] = [[]]

    def add(self, lines: DataFrame) -> None:
        """Take in one batch of lines (doc_id, h1, h2); a document belongs to one batch."""
        own = lines.select("doc_id", *KEY).distinct().groupBy(*KEY).agg(F.count("*").alias("n"), F.max("doc_id").alias("last"))
        for run in (r for level in self.levels for r in level):
            settled = run.where(F.col("n") >= self.min_documents).select(*KEY, F.col("last").alias("known"))
            own = own.join(settled, [own[k] == settled[k] for k in KEY] + [settled["known"] >= own["last"]], "left_anti")
        self.levels[0].append(store_in_buckets(own, "line-runs", *KEY))
        for depth, level in enumerate(self.levels):
            if len(level) >= RUNS_PER_LEVEL:
                if depth + 1 == len(self.levels):
                    self.levels.append([])
                self.levels[depth + 1].append(store_in_buckets(_merged(level), "line-runs", *KEY))
                level.clear()

    def repeated(self) -> DataFrame:
        """h1, h2, last of every hash found in at least ``min_documents`` documents."""
        return _merged([r for level in self.levels for r in level]).where(F.col("n") >= self.min_documents).drop("n")


def drop_repeated_lines(documents: DataFrame, min_documents: int = 3, min_chars: int = 20, batches: int = 4) -> DataFrame:
    """``documents`` with repeated lines taken out of ``text``, plus n_lines and n_dropped.

    Lines end at \\n; a null or empty text is one empty line, and its text becomes ''. Lines are
    compared without outer white space and with A-Z in lower case. A line of at least
    ``min_chars`` characters that at least ``min_documents`` documents hold stays only in the
    one with the largest doc_id, there in every place. All other lines stay as they are.
    doc_id must be unique. Documents enter in ``batches`` of about equal size, largest ids first;
    their number changes only the work, not the result. Columns already named
    n_lines or n_dropped are replaced.
    """
    texts = documents.withColumn("text", F.coalesce(F.col("text").cast("string"), F.lit("")))
    cuts = documents.select(F.col("doc_id").cast("double").alias("d")).approxQuantile(
        "d", [i / batches for i in range(1, batches)], 0.01) if batches > 1 else []
    batch = F.lit(0)
    for cut in cuts:
        batch = batch + (F.col("doc_id") <= F.lit(cut)).cast("int")
    lines = (texts.select("doc_id", batch.alias("batch"), F.posexplode(F.split("text", "\n")).alias("at", "line"))
             .select("doc_id", "batch", "at", _line_key(F.col("line")).alias("line")).where(F.length("line") >= min_chars)
             .select("doc_id", "batch", "at", F.xxhash64("line").alias("h1"), F.xxhash64(F.lit(1), "line").alias("h2")))
    lines = store(lines, "line-hashes")
    runs = LineRuns(min_documents)
    for number in range(len(cuts) + 1):
        runs.add(lines.where(F.col("batch") == number))

    # Written first, so that the join below can split the partition of a very common line.
    dropped = (lines.join(store(runs.repeated(), "repeated-lines"), KEY).where("doc_id < last").groupBy("doc_id")
               .agg(F.collect_list("at").alias("__dropped")))

    def kept(line):
        """The lines left: positions are subtracted as a set, so long documents stay linear."""
        left = F.array_except(F.sequence(F.lit(0), F.size(line) - 1), F.col("__dropped"))
        return F.array_join(F.transform(left, lambda i: F.get(line, i)), "\n")
    return texts.join(dropped, "doc_id", "left").withColumns({
        "n_lines": (F.length("text") - F.length(F.translate("text", "\n", "")) + 1).cast("long"),
        "n_dropped": F.when(F.col("__dropped").isNull(), 0).otherwise(F.size("__dropped")).cast("long"),
        "text": F.when(F.col("__dropped").isNull(), F.col("text")).otherwise(
            F.transform(F.array(F.split("text", "\n")), kept)[0]),
    }).select(*[c for c in documents.columns if c not in ("n_lines", "n_dropped")], "n_lines", "n_dropped")


def documents_without_repeated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per document, how many lines it had and lost, and a digest of the text that is left."""
    cleaned = drop_repeated_lines(read_table(spark, data_dir, "documents").select("doc_id", "text"))
    return cleaned.select("doc_id", "n_lines", "n_dropped", F.sha2("text", 256).alias("kept_sha256"))
