"""Small inputs made up for the tests, with results worked out by hand."""

from datetime import date, datetime, timezone
from callcorpus.operators import corpus as cp
from callcorpus.operators import quota as qt
from callcorpus.operators import scoring as sc
from callcorpus.operators.companies import quote_urls
from callcorpus.plans.refresh import refresh_corpus
from test_scoring import RESULT_DDL, answer
from table_rows import rows


def scores(spark, *keyed):
    """Result rows (folder, file, score) with the same score in all dimensions, present from 5 on."""
    return spark.createDataFrame([(i, folder, file, *(s, "r", s >= 5) * 3) for i, (folder, file, s) in enumerate(keyed)], RESULT_DDL)


def test_answers_by_outcome_and_changed_files(spark):
    at = lambda day: datetime(2026, 1, day, tzinfo=timezone.utc)
    responses = spark.createDataFrame([(1, "/r/A/a.md", "m", at(2), answer(3)), (2, "/r/A/b.md", "m", at(2), "no"), (3, "/r/A/b.md", "n", at(3), "{}"),
                                       (4, "/r/A/b.md", "n", at(5), answer(11))], "response_id long, path string, model string, responded_at timestamp, response string")
    assert rows(sc.response_rejects_by_model(responses)) == [("m", "not_json", 1), ("m", "valid", 1), ("n", "bad_value", 1), ("n", "missing_field", 1)]
    assert rows(sc.flatten_analysis(sc.validate_model_responses(responses)).select("response_id", "folder", "file", "innov_score", "risk_present")) == [(1, "A", "a.md", 3, False)]
    files = spark.createDataFrame([("/r/A/a.md", at(3)), ("/old/A/a.md", at(1)), ("/r/A/b.md", at(9))], "path string, modified_at timestamp")
    assert rows(sc.rescore_candidates(files, responses).select("path")) == [("/r/A/a.md",)]


def test_ledger_keys_and_download_outcomes(spark):
    ledger = spark.createDataFrame([("/r/A/a.md",), ("/old/A/a.md",), ("a.md",), ("B/b.md",)], "path string")
    assert rows(sc.ledger_keys(ledger)) == [("A", "a.md"), ("B", "b.md")]
    t = datetime(2026, 1, 1)
    pages = spark.createDataFrame([("ok", t, 200, '<div class="article-body">x</div>'), ("gone", t, 404, None), ("gone", datetime(2025, 1, 1), 200, "<p>x</p>"),
                                   ("wall", t, 200, "<p>x</p>"), ("slow", t, None, None), ("other", t, 200, "x")],
                                  "url string, fetched_at timestamp, http_status int, html string").selectExpr("*", "cast(null as string) as error")
    urls = spark.createDataFrame([("ok",), ("gone",), ("wall",), ("slow",), ("never",)], "url string")
    assert rows(cp.fetch_failure_report(urls, pages)) == [("http_404", 1), ("network_error", 1), ("no_body", 1), ("not_fetched", 1), ("ok", 1)]


def test_usage_by_day_and_late_rows(spark):
    at = lambda h, m=0, s=0: datetime(2026, 3, 1, h, m, s, tzinfo=timezone.utc)
    log = spark.createDataFrame([(1, "a", "m", at(1, 0, 5), at(1, 0, 6), "ok", 10, 1), (2, "a", "m", at(1, 0, 59), at(1, 30), "ok", 20, 1),
                                 (3, "b", "m", at(1, 1), at(1, 1), "exhausted", None, None), (4, "a", "m", at(2), datetime(2026, 3, 3, tzinfo=timezone.utc), "ok", 5, 1)],
                                "request_id long, account string, model string, ts timestamp, ingested_at timestamp, outcome string, prompt_chars int, latency_ms int")
    catalog = spark.createDataFrame([("m", 1, 60, 1, 1, 0)], "name string, requests_per_minute int, requests_per_day int, ranking int, top_k int, entry_no int")
    day = date(2026, 3, 1)
    assert rows(qt.daily_model_usage(log)) == [("m", day, 3, 0, 1, 2, 35)]
    peak = qt.peak_minute_usage(log, catalog).selectExpr("account", "model", "day", "peak", "unix_seconds(peak_minute)", "minutes_over")
    assert rows(peak) == [("a", "m", day, 2, int(at(1).timestamp()), 1)]
    assert rows(qt.late_log_arrivals(log)) == [(day, 4, 2, 1, 46 * 3600)]


def test_refresh_runs_every_stage_once(spark, scratch):
    t, page = datetime(2026, 1, 1), '<section id="quote-earnings-transcripts"><a href="/earnings/q1-2024-earnings-call-transcript">x</a></section>'
    site = "https://www.callnotes.example"

    class Made:
        companies = spark.createDataFrame([("AA", "NYSE")], "symbol string, exchange string")
        quote_pages = spark.createDataFrame([(url, t, 200, page) for (url,) in rows(quote_urls(companies).select("url"))],
                                            "url string, fetched_at timestamp, http_status int, html string").selectExpr("*", "cast(null as string) as error")
        article_pages = spark.createDataFrame([(f"{site}/earnings/q1-2024-earnings-call-transcript", t, 200, '<div class="article-body">Hello.</div>')],
                                              "url string, fetched_at timestamp, http_status int, html string").selectExpr("*", "cast(null as string) as error")
        transcript_files = spark.createDataFrame([("/r/BB/q2-2024.md", bytearray(b"text"))], "path string, content binary")
        processed_ledger = spark.createDataFrame([("/r/BB/q9.md",)], "path string")
        analysis_results = spark.createDataFrame([], RESULT_DDL)
        model_responses = spark.createDataFrame([(i, p, t, answer(4)) for i, p in enumerate(["/x/AA/q1-2024.md", "/x/BB/q2-2024.md", "/x/CC/q2-2024.md"])],
                                                "response_id long, path string, responded_at timestamp, response string")
    got = refresh_corpus(spark, Made, scratch)
    assert rows(got.select("folder", "file", "innov_score")) == [("AA", "q1-2024.md", 4), ("BB", "q2-2024.md", 4)]
    assert rows(spark.read.parquet(f"{scratch}/documents").select("symbol", "period", "text")) == [("AA", "q1-2024", "Hello.")]
    assert refresh_corpus(spark, Made, scratch).count() == 0
