"""Streaming jobs run once over the tables in ``data_dir``, each taking ``(spark, data_dir)``.

The tables are read as file streams; each run keeps its checkpoints and outputs in a new
run folder and stops when everything available has been processed.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from callcorpus.operators import scoring as sc
from callcorpus.session import new_run_dir
from callcorpus.sources.tables import Tables, table_path
from callcorpus.streaming import jobs


def score_transcripts_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    t = Tables(spark, data_dir)
    return jobs.score_transcripts_stream(
        spark, table_path(data_dir, "transcript_files"), sc.ledger_keys(t.processed_ledger),
        t.analysis_results, t.model_responses, new_run_dir(spark, "score_transcripts_stream"))


def ingest_request_log_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    return jobs.ingest_request_log_stream(spark, table_path(data_dir, "request_log"),
                                          Tables(spark, data_dir).model_catalog,
                                          new_run_dir(spark, "ingest_request_log_stream"))


def quota_usage_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean the log as a stream, then maintain window usage over the clean stream."""
    catalog = Tables(spark, data_dir).model_catalog
    root = new_run_dir(spark, "quota_usage_stream")
    jobs.ingest_request_log_stream(spark, table_path(data_dir, "request_log"), catalog, f"{root}/ingest")
    return jobs.quota_usage_stream(spark, f"{root}/ingest/clean", catalog, f"{root}/usage")
