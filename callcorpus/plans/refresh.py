"""The whole corpus refresh as one job: discover links, explode them, download what is
not stored yet, and score every pending document. Takes ``(spark, data_dir)``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F

from callcorpus.operators import corpus as cp
from callcorpus.operators import links as lk
from callcorpus.operators import scoring as sc
from callcorpus.plans.corpus import build_corpus
from callcorpus.plans.scoring import run_scoring
from callcorpus.session import new_run_dir
from callcorpus.sources.tables import Tables

CORPUS_ROOT = "/data/corpus/transcripts"


def refresh_corpus(spark: SparkSession, tables: Tables, root: str, corpus_root: str = CORPUS_ROOT) -> DataFrame:
    """Run every stage in order under ``root``; returns the score rows new in this run.

    Each stage reads what the previous one wrote, so lineage stays short, and every
    stage skips what earlier runs stored, so a rerun after a stop adds nothing.
    """
    packed = lk.discover_transcript_links(tables.companies, tables.quote_pages)
    packed.write.mode("overwrite").parquet(f"{root}/transcript_links")
    packed = spark.read.parquet(f"{root}/transcript_links")
    lk.link_summary(packed).write.mode("overwrite").parquet(f"{root}/link_summary")
    lk.explode_links(packed).write.mode("overwrite").parquet(f"{root}/exploded_links")

    stored = cp.stored_keys(tables.transcript_files.select("path"))
    build_corpus(spark, packed, tables.article_pages, stored, f"{root}/documents")
    new_docs = spark.read.parquet(f"{root}/documents").select(
        F.concat(F.lit(corpus_root.rstrip("/") + "/"), "symbol", F.lit("/"), "period", F.lit(".md")).alias("path"),
        F.col("symbol").alias("folder"), F.concat("period", F.lit(".md")).alias("file"), "text",
        F.lit(None).cast("string").alias("error"))
    documents = sc.read_transcripts(tables.transcript_files.select("path", "content")).unionByName(new_docs)
    return run_scoring(spark, documents, sc.ledger_keys(tables.processed_ledger), tables.analysis_results,
                       tables.model_responses, f"{root}/scoring")


def refresh_corpus_end_to_end(spark: SparkSession, data_dir: str) -> DataFrame:
    return refresh_corpus(spark, Tables(spark, data_dir), new_run_dir(spark, "refresh_corpus_end_to_end"))
