import json

from callcorpus.operators import scoring as sc
from callcorpus.plans.scoring import run_scoring
from table_rows import rows

RESULT_DDL = ("line_no long, folder string, file string, innov_score int, innov_reason string, innov_present boolean, "
              "proact_score int, proact_reason string, proact_present boolean, "
              "risk_score int, risk_reason string, risk_present boolean")


def answer(score):
    return json.dumps({d: {"score": score, "reason_description": f"reason {score}", "present": score >= 5}
                       for d in ("innovativeness", "proactiveness", "risk_taking")})


def fixtures(spark):
    docs = spark.createDataFrame([(f"/c/S/q{i}-2024.md", "S", f"q{i}-2024.md", f"text {i}", None) for i in range(1, 5)]
                                 + [("/old/S/q1-2024.md", "S", "q1-2024.md", "text 1", None)],
                                 "path string, folder string, file string, text string, error string")
    ledger = spark.createDataFrame([("S", "q1-2024.md")], "folder string, file string")
    results = spark.createDataFrame([(1, "S", "q2-2024.md", 3, "r", False, 3, "r", False, 3, "r", False)], RESULT_DDL)
    responses = spark.createDataFrame([
        (1, "/c/S/q3-2024.md", "2026-01-01 00:00:00", "not json"),
        (2, "/c/S/q3-2024.md", "2026-01-02 00:00:00", answer(8)),
        (3, "/c/S/q3-2024.md", "2026-01-03 00:00:00", answer(9)),
        (4, "/x/S/q4-2024.md", "2026-01-01 00:00:00", answer(11)),
        (5, "/c/S/q1-2024.md", "2026-01-01 00:00:00", answer(1)),
    ], "response_id long, path string, responded_at string, response string").selectExpr(
        "response_id", "path", "cast(responded_at as timestamp) responded_at", "response")
    return docs, ledger, results, responses


def test_score_transcripts_takes_earliest_valid_answer(spark):
    docs, ledger, results, responses = fixtures(spark)
    done = sc.done_keys(ledger, results)
    got = rows(sc.score_transcripts(docs, done, responses))
    assert got == [("S", "q3-2024.md", 8, "reason 8", True, 8, "reason 8", True, 8, "reason 8", True)]
    summary = sc.scoring_summary(docs, done, sc.score_transcripts(docs, done, responses), n=20).first()
    assert (summary.scored, summary.skipped, summary.unreadable, summary.failed, summary.short_of_target) == (
        1, 3, 0, 1, True)


def test_rerun_adds_nothing_and_failures_stay_pending(spark, scratch):
    docs, ledger, results, responses = fixtures(spark)
    first = run_scoring(spark, docs, ledger, results, responses, scratch)
    assert first.count() == 1
    again = run_scoring(spark, docs, ledger, results, responses, scratch)
    assert again.count() == 0
    kept = spark.read.parquet(f"{scratch}/analysis_results")
    assert kept.count() == 1
    pending = sc.pending_transcripts(docs, sc.done_keys(ledger.unionByName(kept.select("folder", "file")), results))
    assert [r.file for r in pending.collect()] == ["q4-2024.md"]


def test_batch_order_and_zero(spark):
    docs, _, _, _ = fixtures(spark)
    batch = sc.take_scoring_batch(docs, 2)
    assert [(r.file, r.path) for r in batch.collect()] == [("q1-2024.md", "/c/S/q1-2024.md"),
                                                           ("q2-2024.md", "/c/S/q2-2024.md")]
    assert sc.take_scoring_batch(docs, 0).count() == 0


def test_prompt_holds_whole_text(spark):
    docs, _, _, _ = fixtures(spark)
    p = sc.build_prompts(docs, rubric="R").where("path = '/c/S/q4-2024.md'").first()
    assert p.prompt == "R\n\nTranscript:\ntext 4" and p.prompt_chars == 1 + 14 + 6


def test_dedupe_flags_conflicts_and_upsert_is_idempotent(spark):
    rows_in = [(1, "S", "a.md", 1, "r", True, 1, "r", True, 1, None, True),
               (2, "S", "a.md", 1, "r", True, 1, "r", True, 1, None, True),
               (3, "S", "b.md", 1, "r", True, 1, "r", True, 1, "x", True),
               (4, "S", "b.md", 2, "r", True, 1, "r", True, 1, "x", True)]
    results = spark.createDataFrame(rows_in, RESULT_DDL)
    d = {r.file: (r.line_no, r.copies, r.conflicting) for r in sc.dedupe_analysis_results(results).collect()}
    assert d == {"a.md": (1, 2, False), "b.md": (3, 2, True)}
    new = spark.createDataFrame([("S", "c.md", 5, "n", True, 5, "n", True, 5, "n", True)],
                                RESULT_DDL.split(", ", 1)[1])
    merged = sc.upsert_analysis_results(results, new)
    assert merged.count() == 3
    assert rows(sc.upsert_analysis_results(merged.withColumn("line_no", __import__("pyspark").sql.functions.lit(1)),
                                           new)) == rows(merged)


def test_export_csv_round_trip(spark, scratch):
    from pyspark.sql.types import _parse_datatype_string

    from callcorpus.plans.scoring import RESULT_SCHEMA
    from callcorpus.sources.csv_tables import read_csv, write_csv
    data = [("S", "a.md", 1, ' lead, "quoted"\nnext', True, 2, "", False, 3, "é", True)]
    df = spark.createDataFrame(data, RESULT_SCHEMA)
    write_csv(df, f"{scratch}/csv", python_booleans=True)
    text = "\n".join(r[0] for r in spark.read.text(f"{scratch}/csv").collect())
    assert ",True," in text and ",False," in text
    assert rows(read_csv(spark, f"{scratch}/csv", _parse_datatype_string(RESULT_SCHEMA))) == data


def test_model_calls_record_errors_per_row(spark):
    from callcorpus.operators.model_calls import score_with_model

    prompts = spark.createDataFrame([("p1", "S", "a.md", "hello", 5), ("p2", "S", "b.md", "boom", 4)],
                                    "path string, folder string, file string, prompt string, prompt_chars long")

    def factory():
        def client(prompt, context):
            if prompt == "boom":
                raise RuntimeError("model unavailable")
            return prompt.upper()
        return client
    got = {r.path: (r.outcome, r.response, r.error is None) for r in score_with_model(prompts, factory, "m", 2).collect()}
    assert got == {"p1": ("ok", "HELLO", True), "p2": ("error", None, False)}
