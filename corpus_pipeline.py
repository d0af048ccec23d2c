"""Cleans a table of documents stage by stage and packs what is left into training sequences.

Each stage takes (spark, docs, data_dir) and works on all documents the stage before it kept.
All but the last return documents with the columns they came with.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F

from callcorpus.llm.decontamination import find_contamination
from callcorpus.llm.jaccard_join import similar_documents
from callcorpus.llm.line_dedup import drop_repeated_lines
from callcorpus.llm.packing import pack_documents
from callcorpus.llm.quality_rules import judge_documents
from callcorpus.llm.tokens import default_vocabulary
from callcorpus.session import store
from callcorpus.sources.tables import read_table


def good_documents(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents that the quality rules keep."""
    return docs.join(judge_documents(docs).where("kept").select("doc_id"), "doc_id", "left_semi")


def without_repeated_lines(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents without the lines that three or more of them repeat."""
    own = {c: f"own_{c}" for c in docs.columns if c in ("n_lines", "n_dropped")}  # counts of the step itself have these names
    return drop_repeated_lines(docs.withColumnsRenamed(own)).select(
        *(F.col(own.get(c, c)).alias(c) for c in docs.columns))


def without_near_copies(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """One document of each family of near copies: the one with the smallest doc_id.

    Documents share four fifths of their five-word shingles with another one of their family.
    """
    first = similar_documents(docs).where("component_id = doc_id").select("doc_id")
    return docs.join(first, "doc_id", "left_semi")


def without_benchmark_items(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents that contain no benchmark item."""
    found = find_contamination(docs, read_table(spark, data_dir, "benchmark")).select("doc_id").distinct()
    return docs.join(found, "doc_id", "left_anti")


def packed(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Every piece of every document with its place in a sequence of 2048 tokens."""
    return pack_documents(docs, default_vocabulary("word_bpe_49k.json"))


STAGES = [
    ("quality rules", good_documents),
    ("line dedup", without_repeated_lines),
    ("near copies", without_near_copies),
    ("benchmark decontamination", without_benchmark_items),
    ("packing", packed),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """All stages in order over the documents table; each result is written and read again."""
    docs = read_table(spark, data_dir, "documents")
    for _, stage in STAGES:
        docs = store(stage(spark, docs, data_dir), "pipeline")
    return docs
