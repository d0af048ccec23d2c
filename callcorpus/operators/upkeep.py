"""Keeping the stored corpus whole: merging archives and finding what needs repair."""

from __future__ import annotations

from pyspark.sql import DataFrame, functions as F

from callcorpus.operators.analytics import text_digest
from callcorpus.operators.scoring import KEY, read_transcripts
from callcorpus.session import store


def archive_statuses(corpus_files: DataFrame, archive_files: DataFrame) -> DataFrame:
    """path, folder, file, status, match: what a merge does with every '.md' file of an archive.

    ``unusable``: no readable text. ``copy``: the corpus has this text. ``known``: it has this
    company-quarter. Of the rest, ``repeat`` has the text of a file with a smaller path, and ``older`` the
    key of a later file; all others are ``added``. ``match`` is the file that decided it. Texts are
    compared by digest, so no text is shuffled.
    """
    def keyed(files: DataFrame) -> DataFrame:
        return read_transcripts(files).select("path", *KEY, F.when(F.col("text") != "", text_digest()).alias("digest"))

    corpus = store(keyed(corpus_files), "merge-archive")
    times = archive_files.select("path", "modified_at")
    texts = corpus.where("digest is not null").groupBy("digest").agg(F.min("path").alias("copy_of"))
    keys = corpus.groupBy(*KEY).agg(F.min("path").alias("known_as")).withColumnsRenamed({"folder": "fo", "file": "fi"})
    same_key = F.col("folder").eqNullSafe(F.col("fo")) & F.col("file").eqNullSafe(F.col("fi"))
    files = store(keyed(archive_files).join(texts, "digest", "left").join(keys, same_key, "left").drop("fo", "fi"), "merge-archive")

    new = files.where("digest is not null and copy_of is null and known_as is null")
    firsts = new.groupBy("digest").agg(F.min("path").alias("first_path"))
    latest = (new.join(firsts, F.col("path") == F.col("first_path"), "left_semi").join(times, "path")
              .groupBy(*KEY).agg(F.max_by("path", F.struct("modified_at", "path")).alias("latest_path"))
              .withColumnsRenamed({"folder": "fo", "file": "fi"}))
    judged = files.join(firsts, "digest", "left").join(latest, same_key, "left")
    status = (F.when(F.col("digest").isNull(), "unusable").when(F.col("copy_of").isNotNull(), "copy")
              .when(F.col("known_as").isNotNull(), "known").when(F.col("path") != F.col("first_path"), "repeat")
              .when(F.col("path") != F.col("latest_path"), "older").otherwise("added"))
    match = (F.when(F.col("status") == "copy", F.col("copy_of")).when(F.col("status") == "known", F.col("known_as"))
             .when(F.col("status") == "repeat", F.col("first_path")).when(F.col("status") == "older", F.col("latest_path")))
    return judged.withColumn("status", status).select("path", *KEY, "status", match.alias("match"))


def reconcile_corpus(link_keys: DataFrame, documents: DataFrame, ledger: DataFrame, results: DataFrame) -> DataFrame:
    """folder, file, linked, stored, in_ledger, in_results, action for every key that any source holds.

    ``action`` names the repair: ``add_to_ledger``, ``download``, ``lost``, ``replace``, ``rescore`` or
    ``score``; it is null for a key with a result and a ledger entry.
    """
    flags = ["linked", "stored", "readable", "in_ledger", "in_results"]

    def source(keys: DataFrame, **found) -> DataFrame:
        return keys.select(*KEY, *[found.get(f, F.lit(False)).alias(f) for f in flags])

    yes = F.lit(True)
    linked = link_keys.select(F.col("symbol").alias("folder"), F.concat("period", F.lit(".md")).alias("file"))
    keys = (source(linked, linked=yes).union(source(documents, stored=yes, readable=F.col("text").isNotNull()))
            .union(source(ledger, in_ledger=yes)).union(source(results, in_results=yes))
            .groupBy(*KEY).agg(*[F.max(f).alias(f) for f in flags]))
    action = (F.when(F.col("in_results"), F.when(~F.col("in_ledger"), "add_to_ledger"))
              .when(~F.col("stored"), F.when(F.col("linked"), "download").otherwise("lost"))
              .when(~F.col("readable"), "replace").when(F.col("in_ledger"), "rescore").otherwise("score"))
    return keys.select(*KEY, "linked", "stored", "in_ledger", "in_results", action.alias("action"))
