"""Jobs that keep the corpus and its scores whole over time. Each takes ``(spark, data_dir)``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F
from pyspark.sql.types import _parse_datatype_string

from callcorpus.functions.text import is_blank
from callcorpus.operators import answers, links, run_plan, speakers, upkeep
from callcorpus.operators.scoring import KEY, ledger_keys, read_transcripts
from callcorpus.plans.scoring import RESULT_SCHEMA, pending_transcripts
from callcorpus.session import new_run_dir, store
from callcorpus.sources import project_folder as pf
from callcorpus.sources.csv_tables import read_csv
from callcorpus.sources.tables import Tables, read_if_written


def speaker_turns(spark: SparkSession, data_dir: str) -> DataFrame:
    return speakers.speaker_turns(read_transcripts(Tables(spark, data_dir).transcript_files))


def score_history(spark: SparkSession, data_dir: str) -> DataFrame:
    return answers.score_history(Tables(spark, data_dir).model_responses)


def scorer_agreement(spark: SparkSession, data_dir: str) -> DataFrame:
    return answers.scorer_agreement(Tables(spark, data_dir).model_responses)


def harmonize_scores(spark: SparkSession, data_dir: str, root: str | None = None) -> DataFrame:
    """Transcripts' scores without the models' leanings; the leanings are written to ``root``/leanings."""
    first = store(answers.first_answers(Tables(spark, data_dir).model_responses), "harmonize_scores")
    written = f"{root or new_run_dir(spark, 'harmonize_scores')}/leanings"
    answers.model_leanings(first).write.parquet(written)
    return answers.harmonize_scores(first, spark.read.parquet(written))


def evidence_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    return speakers.evidence_passages(speaker_turns(spark, data_dir))


def plan_scoring_run(spark: SparkSession, data_dir: str) -> DataFrame:
    return run_plan.plan_scoring_run(pending_transcripts(spark, data_dir), Tables(spark, data_dir).model_catalog)


def reconcile_corpus(spark: SparkSession, data_dir: str) -> DataFrame:
    t = Tables(spark, data_dir)
    return upkeep.reconcile_corpus(links.transcript_keys(links.explode_links(t.transcript_links)),
                                   read_transcripts(t.transcript_files), ledger_keys(t.processed_ledger), t.analysis_results)


def merge_archive(spark: SparkSession, data_dir: str, root: str | None = None) -> DataFrame:
    """Each archive file's status; the added files are stored under ``root``.

    With the ``root`` of an earlier run, its files count as part of the corpus, so a rerun adds nothing.
    """
    t = Tables(spark, data_dir)
    added = f"{root or new_run_dir(spark, 'merge_archive')}/files"
    columns = ["path", "content", "modified_at"]
    corpus, earlier = t.transcript_files.select(*columns), read_if_written(spark, added)
    if earlier is not None:
        corpus = corpus.unionByName(earlier)
    judged = store(upkeep.archive_statuses(corpus, t.archive_files), "merge_archive")
    (t.archive_files.select(*columns).join(judged.where("status = 'added'").select("path"), "path", "left_semi")
     .write.mode("append").parquet(added))
    return judged


def resume_project_folder(spark: SparkSession, folder: str) -> DataFrame:
    """folder, file, text, exchange, state, model for every transcript of a project folder of plain files.

    ``state`` is ``scored``, ``processed`` (in the ledger only) or ``pending``. Pending ones name the
    model to go on with: the one with the largest daily quota, then minute quota, then by ranking.
    """
    documents = read_transcripts(pf.read_transcript_tree(spark, f"{folder}/transcripts"))
    exchanges = (pf.read_company_csv(spark, f"{folder}/exchanges.csv").where(~is_blank("exchange"))
                 .groupBy(F.col("symbol").alias("folder")).agg(F.min("exchange").alias("exchange")))
    scored = read_csv(spark, f"{folder}/analysis_output.csv", _parse_datatype_string(RESULT_SCHEMA)).select(*KEY).distinct()
    ledger = ledger_keys(pf.read_ledger_json(spark, f"{folder}/processed.json"))
    best = (pf.read_catalog_json(spark, f"{folder}/models.json").where("requests_per_day > 0 and requests_per_minute > 0")
            .orderBy(F.desc("requests_per_day"), F.desc("requests_per_minute"), "ranking", "entry_no").select("name").first())
    state = F.when(F.col("scored"), "scored").when(F.col("processed"), "processed").otherwise("pending")
    return (documents.join(exchanges, "folder", "left").join(scored.withColumn("scored", F.lit(True)), KEY, "left")
            .join(ledger.withColumn("processed", F.lit(True)), KEY, "left").withColumn("state", state)
            .select(*KEY, "text", "exchange", "state",
                    F.when(F.col("state") == "pending", F.lit(best and best[0]).cast("string")).alias("model")))
