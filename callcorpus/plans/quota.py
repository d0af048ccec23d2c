"""Jobs over the model request log and catalog. Each takes ``(spark, data_dir)``.

Jobs that answer "at a given time" take ``as_of``; left out, it is the time of the latest
clean request, so the answer describes the state at the end of the log.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession, functions as F

from callcorpus.operators import quota as qt
from callcorpus.functions.text import utc_date
from callcorpus.session import materialize, new_run_dir
from callcorpus.sources.tables import Tables


def _clean(spark: SparkSession, data_dir: str, reused: bool = False) -> tuple[DataFrame, DataFrame]:
    """The clean log and the catalog. ``reused``: the job reads the clean log several times
    (the time of the last request, the replay, the account list), so it is checkpointed once
    instead of being judged again from the raw log each time. A checkpoint computes every column,
    so only those that these jobs use are left in it."""
    t = Tables(spark, data_dir)
    clean, _, _ = qt.ingest_request_log(t.request_log, t.model_catalog)
    return (materialize(clean.select(*qt.REPLAY_COLUMNS)) if reused else clean), t.model_catalog


def latest_request_time(clean: DataFrame) -> datetime | None:
    """A single timestamp: the latest request time of the log."""
    return clean.agg(F.max("ts")).first()[0]


def _as_of(clean: DataFrame, as_of):
    return latest_request_time(clean) if as_of is None else as_of


def read_model_catalog(spark: SparkSession, data_dir: str) -> DataFrame:
    return qt.read_model_catalog(Tables(spark, data_dir).model_catalog)


def ingest_request_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean the log; write clean rows partitioned by UTC day, the quarantine and the repeat count."""
    t = Tables(spark, data_dir)
    out = new_run_dir(spark, "ingest_request_log")
    qt.judge_request_log(t.request_log, t.model_catalog).write.parquet(f"{out}/judged")
    clean, quarantine, repeats = qt.split_judged_log(spark.read.parquet(f"{out}/judged"))
    # Range-partitioning on (day, request_id) gives each task a contiguous run of days
    # and splits a busy day over several tasks, so each day folder gets few files.
    (clean.withColumn("day", utc_date("ts")).repartitionByRange("day", "request_id")
     .write.partitionBy("day").parquet(f"{out}/clean"))
    quarantine.write.parquet(f"{out}/quarantine")
    repeats.agg(F.count("*").alias("dropped_repeats")).write.parquet(f"{out}/dropped_repeats")
    return spark.read.parquet(f"{out}/clean").select(*qt.LOG_COLUMNS)


def quota_usage(spark: SparkSession, data_dir: str) -> DataFrame:
    clean, catalog = _clean(spark, data_dir)
    return qt.quota_usage(clean, catalog).drop("requests_per_minute", "requests_per_day")


def exhaustion_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    return qt.exhaustion_counts(_clean(spark, data_dir)[0])


def quota_headroom(spark: SparkSession, data_dir: str, as_of=None) -> DataFrame:
    clean, catalog = _clean(spark, data_dir, reused=True)
    return qt.quota_headroom(clean, catalog, _as_of(clean, as_of)).drop("ranking", "entry_no")


def rank_models(spark: SparkSession, data_dir: str, as_of=None) -> DataFrame:
    clean, catalog = _clean(spark, data_dir, reused=True)
    return qt.rank_models(clean, catalog, _as_of(clean, as_of))


def fallback_model(spark: SparkSession, data_dir: str, as_of=None) -> DataFrame:
    clean, catalog = _clean(spark, data_dir, reused=True)
    return qt.fallback_model(clean, catalog, _as_of(clean, as_of))


def select_scoring_model(spark: SparkSession, data_dir: str, as_of=None) -> DataFrame:
    t = Tables(spark, data_dir)
    clean, catalog = _clean(spark, data_dir, reused=True)
    accounts = t.request_log.where(F.col("account").isNotNull()).select("account").distinct()
    ranked = qt.rank_models(clean, catalog, _as_of(clean, as_of), accounts)
    return qt.select_scoring_model(accounts, ranked)


def quota_overruns(spark: SparkSession, data_dir: str) -> DataFrame:
    clean, catalog = _clean(spark, data_dir)
    return qt.quota_overruns(qt.quota_usage(clean, catalog))


def daily_model_usage(spark: SparkSession, data_dir: str) -> DataFrame:
    return qt.daily_model_usage(_clean(spark, data_dir)[0])


def peak_minute_usage(spark: SparkSession, data_dir: str) -> DataFrame:
    clean, catalog = _clean(spark, data_dir)
    return qt.peak_minute_usage(clean, catalog)


def request_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    return qt.request_sessions(_clean(spark, data_dir)[0])


def late_log_arrivals(spark: SparkSession, data_dir: str) -> DataFrame:
    return qt.late_log_arrivals(Tables(spark, data_dir).request_log)


def latency_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    return qt.latency_quantiles(_clean(spark, data_dir)[0])


def distinct_accounts_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    return qt.distinct_accounts_daily(_clean(spark, data_dir)[0])


# Reference SQL (DuckDB). CLEAN_LOG_SQL is the shared first step.

CLEAN_LOG_SQL = """
WITH judged AS (
  SELECT r.*,
         (r.request_id IS NULL OR r.account IS NULL OR r.model IS NULL OR r.ts IS NULL
          OR r.ingested_at IS NULL OR r.outcome IS NULL OR r.outcome NOT IN ('ok', 'error', 'exhausted')
          OR c.name IS NULL) AS invalid
  FROM request_log r LEFT JOIN model_catalog c ON r.model = c.name
), per_id AS (
  SELECT request_id, bool_or(invalid) AS any_invalid,
         count(DISTINCT (account, model, ts, outcome, prompt_chars, latency_ms)) AS variants
  FROM judged WHERE request_id IS NOT NULL GROUP BY request_id
), firsts AS (
  SELECT j.*, row_number() OVER (PARTITION BY j.request_id ORDER BY j.ingested_at) AS rn
  FROM judged j JOIN per_id p USING (request_id)
  WHERE NOT p.any_invalid AND p.variants = 1
)
SELECT request_id, account, model, ts, ingested_at, outcome, prompt_chars, latency_ms
FROM firsts WHERE rn = 1
"""

EXHAUSTION_COUNTS_SQL = f"""
WITH clean AS ({CLEAN_LOG_SQL})
SELECT account, model, CAST(count(*) FILTER (WHERE outcome = 'exhausted') AS BIGINT) AS n_exhausted,
       max(ts) FILTER (WHERE outcome = 'exhausted') AS last_exhausted_ts
FROM clean GROUP BY account, model
"""

DAILY_MODEL_USAGE_SQL = f"""
WITH clean AS ({CLEAN_LOG_SQL})
SELECT model, CAST(timezone('UTC', ts) AS DATE) AS day,
       CAST(count(*) FILTER (WHERE outcome = 'ok') AS BIGINT) AS n_ok,
       CAST(count(*) FILTER (WHERE outcome = 'error') AS BIGINT) AS n_error,
       CAST(count(*) FILTER (WHERE outcome = 'exhausted') AS BIGINT) AS n_exhausted,
       CAST(count(DISTINCT account) AS BIGINT) AS n_accounts,
       CAST(coalesce(sum(prompt_chars), 0) AS BIGINT) AS total_prompt_chars
FROM clean GROUP BY ALL
"""

PEAK_MINUTE_USAGE_SQL = f"""
WITH clean AS ({CLEAN_LOG_SQL}),
per_minute AS (
  SELECT account, model, date_trunc('minute', timezone('UTC', ts)) AS minute_utc, count(*) AS n
  FROM clean WHERE outcome = 'ok' GROUP BY ALL
)
SELECT account, model, CAST(minute_utc AS DATE) AS day, CAST(max(n) AS BIGINT) AS peak,
       timezone('UTC', arg_min(minute_utc, (-n, minute_utc))) AS peak_minute,
       CAST(count(*) FILTER (WHERE n > c.requests_per_minute) AS BIGINT) AS minutes_over
FROM per_minute JOIN model_catalog c ON per_minute.model = c.name
GROUP BY account, model, CAST(minute_utc AS DATE)
"""

REQUEST_SESSIONS_SQL = f"""
WITH clean AS ({CLEAN_LOG_SQL}),
marked AS (
  SELECT *, CASE WHEN lag(ts) OVER w IS NULL OR ts - lag(ts) OVER w >= INTERVAL 30 MINUTE THEN 1 ELSE 0 END AS s
  FROM clean WINDOW w AS (PARTITION BY account ORDER BY ts, request_id)
), numbered AS (
  SELECT *, sum(s) OVER (PARTITION BY account ORDER BY ts, request_id ROWS UNBOUNDED PRECEDING) AS sid FROM marked
)
SELECT account, min(ts) AS session_start, max(ts) AS session_end, CAST(count(*) AS BIGINT) AS n_requests,
       CAST(count(DISTINCT model) AS BIGINT) AS n_models,
       CAST(count(*) FILTER (WHERE outcome <> 'ok') AS BIGINT) AS n_failed
FROM numbered GROUP BY account, sid
"""

LATE_LOG_ARRIVALS_SQL = """
SELECT CAST(timezone('UTC', ts) AS DATE) AS day, CAST(count(*) AS BIGINT) AS n_rows,
       CAST(count(*) FILTER (WHERE ingested_at - ts > INTERVAL 10 MINUTE) AS BIGINT) AS n_late_10m,
       CAST(count(*) FILTER (WHERE ingested_at - ts > INTERVAL 24 HOUR) AS BIGINT) AS n_late_1d,
       CAST(floor(max(epoch_us(ingested_at) - epoch_us(ts)) / 1000000) AS BIGINT) AS max_lateness_s
FROM request_log WHERE ts IS NOT NULL AND ingested_at IS NOT NULL
GROUP BY 1
"""

INGEST_REQUEST_LOG_SQL = CLEAN_LOG_SQL
