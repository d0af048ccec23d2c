"""The physical plans keep the intended shape: built-in steps stay on the JVM, filters and
column pruning reach the Parquet scan, and keys are skipped before any Python step."""

from callcorpus.operators import links as lk
from callcorpus.operators import quota as qt
from callcorpus.operators import scoring as sc
from callcorpus.plans import corpus, links, quota


def plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


def test_built_in_steps_have_no_python(spark, sf001):
    for df in (links.quote_urls(spark, sf001), links.explode_transcript_links(spark, sf001),
               links.transcript_keys(spark, sf001), corpus.pending_downloads(spark, sf001)):
        text = plan(df)
        assert "Python" not in text and "ArrowEval" not in text


def test_scan_reads_only_needed_columns_and_pushes_filters(spark, sf001):
    files = spark.read.parquet(f"{sf001}/transcript_files.parquet")
    text = plan(sc.read_transcripts(files.select("path", "content")))
    assert "PushedFilters: [IsNotNull(path), StringEndsWith(path,.md)]" in text
    assert "modified_at" not in text.split("ReadSchema:")[1].split("\n")[0]
    pages = spark.read.parquet(f"{sf001}/quote_pages.parquet")
    text = plan(lk.read_quote_pages(pages))
    assert "EqualTo(http_status,200)" in text and "fetched_at" not in text.split("ReadSchema:")[1].split("\n")[0]


def test_done_keys_are_removed_before_prompts_are_built(spark, sf001):
    from callcorpus.plans import scoring
    text = plan(scoring.build_prompts(spark, sf001))
    assert "LeftAnti" in text and "Python" not in text


def test_catalog_join_is_broadcast_after_size_check(spark, sf001):
    log = spark.read.parquet(f"{sf001}/request_log.parquet")
    catalog = spark.read.parquet(f"{sf001}/model_catalog.parquet")
    clean, _, _ = qt.ingest_request_log(log, catalog)
    assert "BroadcastHashJoin" in plan(clean) or "BroadcastExchange" in plan(clean)


def test_kept_clean_log_has_only_what_model_choice_uses(spark, sf001):
    for job in (quota.quota_headroom, quota.rank_models, quota.fallback_model, quota.select_scoring_model):
        text = plan(job(spark, sf001))
        kept = [line for line in text.splitlines() if "Scan ExistingRDD" in line and "request_id#" in line]
        assert kept and not any(c in line for line in kept for c in ("ingested_at", "prompt_chars", "latency_ms"))
