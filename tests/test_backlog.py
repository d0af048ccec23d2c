"""Scoring with a caller's models; the answers and errors are made up for the tests."""

import json

from pyspark.sql import functions as F

from callcorpus.operators import quota as qt
from callcorpus.operators.model_calls import calls_as_log
from callcorpus.plans.backlog import Scorer, ScoringRun, analyze_corpus, score_in_rounds
from callcorpus.sources import versioned
from table_rows import rows

RESULTS = "folder string, file string"


def answer(score):
    return json.dumps({d: {"score": score, "reason_description": "r", "present": True} for d in ("innovativeness", "proactiveness", "risk_taking")})


def scorer(name, good, quota=()):
    """Answers for texts that end in a digit of ``good``; other answers are no JSON, and digits of ``quota`` spend the quota."""
    valid = answer(5)

    def factory():
        def client(prompt, context):
            if prompt[-1] in quota:
                raise PermissionError("429")
            return valid if prompt[-1] in good else "sorry"
        return client
    return Scorer(name, factory, (PermissionError,))


def documents(spark, n):
    return spark.createDataFrame([(f"{root}/S/q{i:02}.md", "S", f"q{i:02}.md", f"text {i}", None) for i in range(n) for root in ("/a", "/b")],
                                 "path string, folder string, file string, text string, error string")


def test_tops_up_until_enough_answers_are_valid(spark, scratch):
    docs, none = documents(spark, 30), spark.createDataFrame([], RESULTS)
    done = spark.createDataFrame([("S", "q01.md")], RESULTS)
    calls = analyze_corpus(spark, docs, done, none, scorer("m", "13579"), scratch, n=8)
    assert calls.where("valid").count() == 8
    assert calls.count() == calls.select("folder", "file").distinct().count() < 30
    assert calls.where("file = 'q01.md'").isEmpty() and calls.agg(F.max("round")).first()[0] > 1
    results = spark.read.parquet(f"{scratch}/analysis_results")
    assert rows(results.select("folder", "file")) == rows(calls.where("valid").select("folder", "file"))
    assert versioned.read_latest(spark, f"{scratch}/ledger").count() == 9
    # The next run tries failed keys again, but no scored ones; then only failing keys are left.
    again = analyze_corpus(spark, docs, done, none, scorer("m", "13579"), scratch, n=100)
    assert again.where("valid").count() == 6 and again.count() == 30 - 9
    assert analyze_corpus(spark, docs, done, none, scorer("m", "13579"), scratch, n=0).isEmpty()


def test_models_take_turns_and_a_stopped_run_goes_on(spark, scratch):
    docs, none = documents(spark, 10), spark.createDataFrame([], RESULTS)
    models = [scorer("a", "012"), scorer("b", "234"), scorer("c", "9")]
    first = ScoringRun(spark, docs, none, none, scratch)
    score_in_rounds(first, models[:1])
    # A stop after the calls were stored, but not their results, is made up by storing calls alone.
    kept = first._keep
    first._keep = lambda: None
    first.call(first.pending(model="b"), models[1], 2)
    first._keep = kept
    got = score_in_rounds(ScoringRun(spark, docs, none, none, scratch), models)
    calls = {(int(r.file[1:3]), r.round, r.model, r.valid) for r in got.collect()}
    assert calls == ({(i, 1, "a", i < 3) for i in range(10)} | {(i, 2, "b", i < 5) for i in range(3, 10)} | {(i, 3, "c", i == 9) for i in range(5, 10)})
    assert got.count() == len(calls)
    assert sorted(r.file for r in spark.read.parquet(f"{scratch}/analysis_results").collect()) == [f"q{i:02}.md" for i in (0, 1, 2, 3, 4, 9)]


def test_a_spent_quota_ends_the_calls_and_changes_the_ranking(spark, scratch):
    docs, none = documents(spark, 10), spark.createDataFrame([], RESULTS)
    calls = analyze_corpus(spark, docs, none, none, scorer("m1", "0123456789", quota="4"), scratch, n=10, parallelism=1)
    assert calls.where("outcome = 'exhausted'").count() == 1 and calls.where("valid").count() < 9
    catalog = spark.createDataFrame([("m1", 10, 1000, 1, 1, 0), ("m2", 5, 500, 2, 1, 1)],
                                    "name string, requests_per_minute int, requests_per_day int, ranking int, top_k int, entry_no int")
    log = calls_as_log(calls, "acct")
    now = log.agg(F.max("ts")).first()[0]
    before = qt.rank_models(log.where("outcome <> 'exhausted'"), catalog, now).where("rank = 1").first().model
    after = qt.rank_models(log, catalog, now).collect()
    assert before == "m1" and [r.model for r in after] == ["m2"]


def test_batches_of_a_table_merge_and_survive_a_stop(spark, scratch):
    root = f"{scratch}/ledger"
    versioned.write_version(spark.range(3), root)
    for i in range(4):
        versioned.add_batch(spark.range(3 + i, 4 + i), root)
    spark.range(1).coalesce(1).write.option("mapreduce.fileoutputcommitter.marksuccessfuljobs", "false").parquet(
        f"{root}/version={versioned.new_version_id()}")  # a merge that was stopped
    assert rows(versioned.read_latest(spark, root)) == [(i,) for i in range(7)]
    assert not versioned.merge_batches(spark, root, most=4) and versioned.merge_batches(spark, root, most=3)
    versioned.add_batch(spark.range(7, 8), root)
    assert rows(versioned.read_latest(spark, root)) == [(i,) for i in range(8)]
