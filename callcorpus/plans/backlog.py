"""Scoring with the caller's models: calls, checked answers, results and ledger of a run under one folder."""

from __future__ import annotations

from collections.abc import Callable
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession, functions as F

from callcorpus.functions.validation import VALUE_COLUMNS, validate_responses
from callcorpus.operators import scoring as sc
from callcorpus.operators.model_calls import first_recorded_answers, replay_client_factory, score_with_model
from callcorpus.plans.scoring import keep_ledger
from callcorpus.session import new_run_dir, store
from callcorpus.sources.tables import Tables, read_if_written
from callcorpus.sources.versioned import read_latest


class Scorer(NamedTuple):
    """A model to call: its name, what makes a client in each task, and which errors mean that its quota is spent.

    ``context`` holds further columns for some (folder, file), which the client gets with the prompt.
    """

    name: str
    client_factory: Callable
    quota_errors: tuple[type[Exception], ...] = ()
    context: DataFrame | None = None


class ScoringRun:
    """Calls models for ``documents`` and keeps what comes of it in tables under ``root``.

    ``calls`` has a row for every call, with its answer and whether that is valid; ``analysis_results`` the valid analyses,
    and ``ledger`` the processed keys. They are written in this order, and each step first adds what an
    earlier one that was stopped left out. So a run goes on under the same ``root`` without a repeated row.
    """

    def __init__(self, spark: SparkSession, documents: DataFrame, ledger: DataFrame, results: DataFrame, root: str, parallelism: int = 10):
        self.spark, self.root, self.parallelism = spark, root, parallelism
        self.ledger, self.results = ledger.select(*sc.KEY), results.select(*sc.KEY)
        self._keep()
        waiting = sc.pending_transcripts(documents, self._done())
        firsts = waiting.groupBy(*sc.KEY).agg(F.min("path").alias("path"))
        self.prompts = store(sc.build_prompts(waiting.join(firsts, [*sc.KEY, "path"], "left_semi")), "scoring-prompts")

    def calls(self) -> DataFrame | None:
        return read_if_written(self.spark, f"{self.root}/calls")

    def last_round(self) -> int:
        calls = self.calls()
        return (calls.agg(F.max("round")).first()[0] or 0) if calls is not None else 0

    def _done(self) -> DataFrame:
        done = sc.done_keys(self.ledger, self.results)
        for kept in (read_if_written(self.spark, f"{self.root}/analysis_results"), read_latest(self.spark, f"{self.root}/ledger")):
            done = done if kept is None else done.unionByName(kept.select(*sc.KEY))
        return done.distinct()

    def _keep(self) -> None:
        """Store valid answers that the results lack, then keys that the ledger lacks."""
        calls = self.calls()
        if calls is None:
            return
        path = f"{self.root}/analysis_results"
        kept = read_if_written(self.spark, path)
        valid = calls.where("valid").select(*sc.RESULT_COLUMNS)
        (valid if kept is None else valid.join(kept.select(*sc.KEY), sc.KEY, "left_anti")).write.mode("append").parquet(path)
        ledger = read_latest(self.spark, f"{self.root}/ledger")
        keep_ledger(self.spark, self.ledger.unionByName(self.results) if ledger is None else ledger, self.spark.read.parquet(path), f"{self.root}/ledger")

    def pending(self, untried_since: int = 0, model: str | None = None) -> DataFrame:
        """Prompts without a valid answer, and without a call by ``model``, or by any, from round ``untried_since`` on."""
        calls = self.calls()
        if calls is None:
            return self.prompts
        tried = F.col("round") >= untried_since
        tried = tried & (F.col("model") == model) if model is not None else tried
        return self.prompts.join(calls.where(F.col("valid") | tried).select(*sc.KEY).distinct(), sc.KEY, "left_anti")

    def call(self, prompts: DataFrame, scorer: Scorer, number: int) -> None:
        """One round: call the model once for every prompt, then check and store what it answers."""
        columns = ()
        if scorer.context is not None:
            columns = tuple(c for c in scorer.context.columns if c not in sc.KEY)
            prompts = prompts.join(scorer.context, sc.KEY, "left")
        calls = score_with_model(prompts, scorer.client_factory, scorer.name, self.parallelism, columns, scorer.quota_errors)
        checked = validate_responses(calls.withColumnRenamed("error", "failure"))
        checked.withColumn("round", F.lit(number)).write.mode("append").parquet(f"{self.root}/calls")
        self._keep()


def analyze_corpus(spark: SparkSession, documents: DataFrame, ledger: DataFrame, results: DataFrame, scorer: Scorer, root: str,
                   n: int = 20, parallelism: int = 10) -> DataFrame:
    """Score pending documents in key order until ``n`` have a valid answer; returns this run's calls.

    Each round calls the model for as many untried keys as valid answers are still missing. A key that fails is not
    called again in this run and stays pending for the next. The run also ends when no key or no quota is left.
    """
    run = ScoringRun(spark, documents, ledger, results, root, parallelism)
    first = number = run.last_round() + 1
    missing = n
    while missing > 0:
        batch = run.pending(first).orderBy(*sc.KEY).limit(missing)
        if batch.isEmpty():
            break
        run.call(batch, scorer, number)
        made = run.calls().where(F.col("round") == number).agg(
            F.count_if("valid").alias("valid"), F.count_if(F.col("outcome") == "exhausted").alias("exhausted")).first()
        missing, number = missing - made["valid"], number + 1
        if made["exhausted"]:
            break
    calls = run.calls()
    return calls.where(F.col("round") >= first) if calls is not None else spark.createDataFrame([], _CALLS)


_CALLS = ("path string, folder string, file string, model string, prompt_chars bigint, requested_at timestamp, latency_ms int, outcome string, "
          "response string, failure string, valid boolean, " + ", ".join(
              f"{c} {'int' if c.endswith('_score') else 'boolean' if c.endswith('_present') else 'string'}" for c in VALUE_COLUMNS)
          + ", error string, error_kind string, round int")


def score_in_rounds(run: ScoringRun, scorers: list[Scorer]) -> DataFrame:
    """Give every pending document to one model after another until one answers validly; returns all calls.

    No model is called twice for a key, also not when a stopped run goes on.
    """
    for number, scorer in enumerate(scorers, 1):
        prompts = run.pending(model=scorer.name)
        if not prompts.isEmpty():
            run.call(prompts, scorer, number)
    calls = run.calls()
    return calls if calls is not None else run.spark.createDataFrame([], _CALLS)


def models_in_turn(catalog: DataFrame) -> list[str]:
    """The names of the models with a quota, the largest daily quota first. A catalog has few rows."""
    usable = catalog.where("requests_per_day > 0 and requests_per_minute > 0")
    return [r.name for r in usable.orderBy(F.desc("requests_per_day"), F.desc("requests_per_minute"), "ranking", "entry_no").select("name").collect()]


def score_backlog_in_rounds(spark: SparkSession, data_dir: str, root: str | None = None) -> DataFrame:
    """Every call that scoring the whole backlog takes, with recorded answers standing in for the models."""
    t = Tables(spark, data_dir)
    run = ScoringRun(spark, sc.read_transcripts(t.transcript_files), sc.ledger_keys(t.processed_ledger), t.analysis_results,
                     root or new_run_dir(spark, "score_backlog_in_rounds"))
    scorers = [Scorer(name, replay_client_factory(), context=first_recorded_answers(t.model_responses.where(F.col("model") == name)))
               for name in models_in_turn(t.model_catalog)]
    calls = score_in_rounds(run, scorers)
    return calls.select(*sc.KEY, "round", "model", F.when(F.col("valid"), "ok").otherwise("error").alias("outcome"),
                        "innov_score", "proact_score", "risk_score")
