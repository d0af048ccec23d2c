import datetime
import json
import os
import random
import shutil

from pyspark.sql import functions as F

from callcorpus.operators import quota as qt
from callcorpus.operators import scoring as sc
from callcorpus.plans import streams
from callcorpus.streaming import jobs
from table_rows import rows


def answer(score):
    return json.dumps({d: {"score": score, "reason_description": "r", "present": True}
                       for d in ("innovativeness", "proactiveness", "risk_taking")})


def test_scoring_stream_equals_batch_and_survives_restart(spark, scratch):
    files = [(f"/c/S{i % 3}/q{i % 4 + 1}-202{i // 12}.md", bytearray(f"text {i}".encode())) for i in range(24)]
    files.append(("/old/S0/q1-2020.md", bytearray(b"older copy")))
    files.append(("/c/S9/q1-2020.md", bytearray(b"\xff bad utf8")))
    files_df = spark.createDataFrame(files, "path string, content binary").selectExpr(
        "path", "current_timestamp() AS modified_at", "CAST(length(content) AS BIGINT) AS size_bytes", "content")
    source = f"{scratch}/files"
    # Several files so that micro-batches of one file each really happen.
    for part in range(4):
        files_df.where(F.abs(F.hash("path")) % 4 == part).write.mode("append").parquet(source)
    responses = spark.createDataFrame(
        [(i, p, f"2026-01-0{1 + i % 3} 00:00:00", answer(i % 12)) for i, (p, _) in enumerate(files)],
        "response_id long, path string, responded_at string, response string").selectExpr(
        "response_id", "path", "CAST(responded_at AS TIMESTAMP) AS responded_at", "response")
    ledger = spark.createDataFrame([("S1", "q2-2020.md")], "folder string, file string")
    results = spark.createDataFrame([], "folder string, file string, innov_score int, innov_reason string, "
                                        "innov_present boolean, proact_score int, proact_reason string, "
                                        "proact_present boolean, risk_score int, risk_reason string, "
                                        "risk_present boolean")
    root = f"{scratch}/stream"
    out = jobs.score_transcripts_stream(spark, source, ledger, results, responses, root, max_files_per_trigger=1)
    batch = sc.score_transcripts(sc.read_transcripts(files_df), sc.done_keys(ledger, results), responses)
    assert rows(out) == rows(batch)
    again = jobs.score_transcripts_stream(spark, source, ledger, results, responses, root, max_files_per_trigger=1)
    assert again.count() == out.count()
    assert again.select("folder", "file").distinct().count() == again.count()


def test_log_streams_equal_batch(spark, sf001, scratch):
    log = spark.read.parquet(f"{sf001}/request_log.parquet")
    catalog = spark.read.parquet(f"{sf001}/model_catalog.parquet")
    source = f"{scratch}/log"
    # Arrival order: earlier ingest days land in earlier files.
    day = F.date_trunc("month", "ingested_at")
    for (d,) in log.select(day).distinct().orderBy(1).collect():
        log.where(day == d).write.mode("append").parquet(source)
    clean_stream = jobs.ingest_request_log_stream(spark, source, catalog, f"{scratch}/ingest")
    clean_batch, _, _ = qt.ingest_request_log(log, catalog)
    got = {r.request_id: r for r in clean_stream.collect()}
    want = {r.request_id: r for r in clean_batch.collect()}
    assert set(want) <= set(got)
    # Conflicting copies are only checked in batch; the stream keeps their first copy.
    assert all(got[k] == want[k] for k in want)
    usage_batch = rows(qt.quota_usage(clean_stream, catalog).drop("requests_per_minute", "requests_per_day"))
    for files in (1000, 40):
        usage = jobs.quota_usage_stream(spark, f"{scratch}/ingest/clean", catalog, f"{scratch}/usage{files}", files)
        assert rows(usage) == usage_batch


def test_usage_stream_takes_late_requests_of_a_busy_key(spark, scratch):
    # Requests made up for the test: one busy key and a small one, arriving in shuffled order.
    rng = random.Random(5)
    start = datetime.datetime(2026, 3, 1, tzinfo=datetime.timezone.utc)
    log = [(i, "busy" if i % 9 else "small", "m", start + datetime.timedelta(seconds=rng.choice([i, i * 40, i * 400])),
            start, rng.choice(["ok", "ok", "error", "exhausted"]), 10, None) for i in range(400)]
    rng.shuffle(log)
    df = spark.createDataFrame(log, jobs.LOG_SCHEMA)
    for part in range(4):
        spark.createDataFrame(log[part::4], jobs.LOG_SCHEMA).coalesce(1).write.mode("append").parquet(f"{scratch}/clean")
    catalog = spark.createDataFrame([("m", 5, 60, 1, 1, 0)], "name string, requests_per_minute int, requests_per_day int, "
                                                             "ranking int, top_k int, entry_no int")
    expected = rows(qt.quota_usage(df, catalog).drop("requests_per_minute", "requests_per_day"))
    assert rows(jobs.quota_usage_stream(spark, f"{scratch}/clean", catalog, f"{scratch}/root", 1)) == expected


def test_log_stream_goes_on_after_a_stop_between_its_writes(spark, scratch):
    # A stop after the quarantine was written is made up by writing the quarantine alone.
    at = datetime.datetime(2026, 3, 1, tzinfo=datetime.timezone.utc)
    log = spark.createDataFrame([(1, "a", "m", at, at, "ok", 1, 1), (2, "a", "gone", at, at, "ok", 1, 1)], jobs.LOG_SCHEMA)
    log.write.parquet(f"{scratch}/log")
    catalog = spark.createDataFrame([("m",)], "name string")
    log.where("request_id = 2").selectExpr("*", "'unknown_model' as reason", "0 as batch_id").write.parquet(f"{scratch}/root/quarantine")
    assert [r.request_id for r in jobs.ingest_request_log_stream(spark, f"{scratch}/log", catalog, f"{scratch}/root").collect()] == [1]
    assert spark.read.parquet(f"{scratch}/root/quarantine").count() == 1


def test_usage_stream_reads_no_older_days_and_no_other_keys(spark, scratch):
    # Requests made up for the test: one on each day, then the next day's. Old usage is made unreadable in between.
    start = datetime.datetime(2026, 3, 1, 23, 59, 30, tzinfo=datetime.timezone.utc)
    log = [(i, "a", "m", start + datetime.timedelta(hours=23 * i), start, "ok", 10, None) for i in range(6)]
    catalog = spark.createDataFrame([("m", 5, 60, 1, 1, 0)], "name string, requests_per_minute int, requests_per_day int, "
                                                             "ranking int, top_k int, entry_no int")
    spark.createDataFrame(log[:5], jobs.LOG_SCHEMA).coalesce(1).write.parquet(f"{scratch}/clean")
    jobs.quota_usage_stream(spark, f"{scratch}/clean", catalog, f"{scratch}/root")
    for folder, _, files in os.walk(f"{scratch}/root/usage"):
        for name in files:
            if "day=" in folder and name.endswith(".parquet"):
                with open(f"{folder}/{name}", "wb") as f:
                    f.write(b"not a table")
                os.path.exists(f"{folder}/.{name}.crc") and os.remove(f"{folder}/.{name}.crc")
    spark.createDataFrame(log[5:], jobs.LOG_SCHEMA).coalesce(1).write.mode("append").parquet(f"{scratch}/clean")
    jobs.quota_usage_stream(spark, f"{scratch}/clean", catalog, f"{scratch}/root")
    got = spark.read.schema("request_id long, minute_used int, day_used int").parquet(f"{scratch}/root/usage/day=2026-03-06").collect()
    want = qt.quota_usage(spark.createDataFrame(log, jobs.LOG_SCHEMA), catalog).where("request_id = 5").first()
    assert [(r.request_id, r.minute_used, r.day_used) for r in got] == [(5, want.minute_used, want.day_used)]


def test_log_stream_reads_a_table_of_one_file_or_many(spark, scratch):
    # Requests made up for the test, stored once as a single file and once as a folder with the same kind of name.
    at = datetime.datetime(2026, 3, 1, tzinfo=datetime.timezone.utc)
    log = spark.createDataFrame([(i, "a", "m", at, at, "ok", 1, 1) for i in range(6)], jobs.LOG_SCHEMA)
    log.repartition(3).write.parquet(f"{scratch}/many/request_log.parquet")
    log.coalesce(1).write.parquet(f"{scratch}/written")
    os.mkdir(f"{scratch}/one")
    part = next(name for name in os.listdir(f"{scratch}/written") if name.endswith(".parquet"))
    shutil.copy(f"{scratch}/written/{part}", f"{scratch}/one/request_log.parquet")
    catalog = spark.createDataFrame([("m",)], "name string")
    for kind in ("one", "many"):
        clean = jobs.ingest_request_log_stream(spark, f"{scratch}/{kind}/request_log.parquet", catalog, f"{scratch}/{kind}-root")
        assert sorted(r.request_id for r in clean.collect()) == list(range(6))


def test_usage_job_reads_a_log_of_many_files(spark, sf001, scratch):
    for name in ("request_log", "model_catalog"):
        spark.read.parquet(f"{sf001}/{name}.parquet").limit(3000).repartition(2).write.parquet(f"{scratch}/{name}.parquet")
    usage = streams.quota_usage_stream(spark, scratch)
    catalog = spark.read.parquet(f"{scratch}/model_catalog.parquet")
    valid = spark.read.parquet(f"{scratch}/request_log.parquet").join(catalog, F.col("model") == F.col("name"), "left_semi")
    valid = valid.where(F.col("outcome").isin(*qt.OUTCOMES)).dropna(subset=["request_id", "account", "ts", "ingested_at"])
    assert usage.count() == valid.select("request_id").distinct().count() > 0
