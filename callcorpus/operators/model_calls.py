"""Calling a language model once per prompt, with the caller's client, inside Spark tasks.

``scorer_factory`` is called once per task to build a client; the client is called once
per row as ``client(prompt, context)`` and returns the raw answer text. An exception
fails only its row: the row is recorded with outcome ``error`` and stays pending. The
number of partitions bounds the number of concurrent calls.

The caller says which exceptions mean a spent quota. Such a call has the outcome ``exhausted``, and
its task makes no further calls; prompts that were not sent have no row.

Spark may run a task again after a failure, so calls are at least once. Write the result
of this operator to a table once, then validate and account from that table.
"""

from __future__ import annotations

import time
from datetime import datetime, timezone
from typing import Callable, Iterator

import pandas as pd
from pyspark.sql import DataFrame, functions as F

CALL_SCHEMA = ("path string, folder string, file string, model string, prompt_chars bigint, "
               "requested_at timestamp, latency_ms int, outcome string, response string, error string")


def score_with_model(prompts: DataFrame, scorer_factory: Callable[[], Callable[[str, dict], str]],
                     model: str, parallelism: int = 10, context_columns: tuple[str, ...] = (),
                     quota_errors: tuple[type[Exception], ...] = ()) -> DataFrame:
    """One row per call: its answer or error, with timing for quota accounting."""
    cols = ["path", "folder", "file", "prompt", "prompt_chars", *context_columns]
    rows = prompts.select(*cols).repartition(parallelism)

    def call(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        client, outcome = scorer_factory(), None
        for pdf in batches:
            out = []
            for rec in pdf.to_dict("records"):
                if outcome == "exhausted":
                    break
                context = {c: rec[c] for c in context_columns}
                started = datetime.now(timezone.utc)
                t0 = time.monotonic()
                try:
                    answer = client(rec["prompt"], context)
                    outcome, error = "ok", None
                except Exception as exc:
                    answer, error = None, f"{type(exc).__name__}: {exc}"
                    outcome = "exhausted" if isinstance(exc, quota_errors) else "error"
                latency = int((time.monotonic() - t0) * 1000)
                out.append((rec["path"], rec["folder"], rec["file"], model, rec["prompt_chars"], started,
                            latency if outcome == "ok" else None, outcome, answer, error))
            yield pd.DataFrame(out, columns=["path", "folder", "file", "model", "prompt_chars", "requested_at",
                                             "latency_ms", "outcome", "response", "error"]).astype(
                {"latency_ms": "Int32", "prompt_chars": "Int64"})

    return rows.mapInPandas(call, CALL_SCHEMA)


def calls_as_log(calls: DataFrame, account: str) -> DataFrame:
    """The calls of one account as rows of the request log, for the quota jobs to count."""
    number = F.xxhash64("model", "folder", "file", F.unix_micros("requested_at"))
    return calls.select(number.alias("request_id"), F.lit(account).alias("account"), "model", F.col("requested_at").alias("ts"),
                        F.col("requested_at").alias("ingested_at"), "outcome", F.col("prompt_chars").cast("int").alias("prompt_chars"), "latency_ms")


class NoRecordedAnswer(LookupError):
    """The replay client has no recorded answer for a document."""


def replay_client_factory(column: str = "recorded_response"):
    """A client that answers with a previously recorded response carried in the row.

    Used to re-run validation and accounting over stored answers without calling a model.
    """
    def factory():
        def client(prompt: str, context: dict) -> str:
            answer = context.get(column)
            if answer is None:
                raise NoRecordedAnswer("no recorded answer for this document")
            return answer
        return client
    return factory


def first_recorded_answers(responses: DataFrame) -> DataFrame:
    """folder, file, recorded_response: each key's earliest recorded answer (any validity)."""
    from callcorpus.functions.paths import file_of, folder_of
    keyed = responses.select(folder_of("path").alias("folder"), file_of("path").alias("file"),
                             F.struct("responded_at", "response_id").alias("o"), "response")
    return keyed.groupBy("folder", "file").agg(F.min_by("response", "o").alias("recorded_response"))
