"""Model quota analytics over the request log: cleaning, replay, headroom and model choice."""

from __future__ import annotations

from typing import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window, functions as F

from callcorpus.functions.quota_replay import EXHAUSTED, ERROR, OK, QuotaState, replay
from callcorpus.functions.text import utc_date, utc_minute
from callcorpus.operators.sizing import broadcast_if_small

OUTCOMES = ("ok", "error", "exhausted")
LOG_COLUMNS = ["request_id", "account", "model", "ts", "ingested_at", "outcome", "prompt_chars", "latency_ms"]
BODY_COLUMNS = [c for c in LOG_COLUMNS if c not in ("request_id", "ingested_at")]
#: What usage, headroom and the choice of a model need to know of a request.
REPLAY_COLUMNS = ["request_id", "account", "model", "ts", "outcome"]
CATALOG_FIELDS = ["name", "requests_per_minute", "requests_per_day", "ranking", "top_k"]


class CatalogError(ValueError):
    """A catalog entry misses a required field."""


def read_model_catalog(catalog: DataFrame) -> DataFrame:
    """name, the four limits and ranks, and position = entry_no; fails on a missing field."""
    missing = [c for c in CATALOG_FIELDS + ["entry_no"] if c not in catalog.columns]
    if missing:
        raise CatalogError(f"model catalog lacks field(s): {', '.join(missing)}")
    incomplete = catalog.where(F.greatest(*[F.col(c).isNull().cast("int") for c in CATALOG_FIELDS]) == 1)
    if incomplete.limit(1).count():
        raise CatalogError("a model catalog entry misses a required field")
    return catalog.select(*CATALOG_FIELDS, F.col("entry_no").cast("int").alias("position"))


def _catalog(catalog: DataFrame) -> DataFrame:
    """The catalog as the quota jobs use it, broadcast when it is measured small."""
    return broadcast_if_small(catalog.select(F.col("name").alias("model"), "requests_per_minute",
                                             "requests_per_day", "ranking", "entry_no"))


def _checked_rows(log: DataFrame, catalog: DataFrame) -> DataFrame:
    """The raw rows with ``invalid_reason``, which is null when the row by itself is valid."""
    names = _catalog(catalog).select(F.col("model").alias("_m"))
    reason = (F.when(F.col("request_id").isNull() | F.col("account").isNull() | F.col("model").isNull()
                     | F.col("ts").isNull() | F.col("ingested_at").isNull() | F.col("outcome").isNull(),
                     F.lit("missing_field"))
              .when(~F.col("outcome").isin(*OUTCOMES), F.lit("unknown_outcome"))
              .when(F.col("_m").isNull(), F.lit("unknown_model")))
    return log.join(names, F.col("model") == F.col("_m"), "left").withColumn("invalid_reason", reason).drop("_m")


def judge_request_log(log: DataFrame, catalog: DataFrame) -> DataFrame:
    """Every raw row with ``reason`` (null when usable) and ``copy_no`` (1 for the earliest
    ingested copy of its request_id, 2 for the others).

    A row is valid when its key fields are present, its outcome is known and its model is
    in the catalog. Copies of one request_id that agree on everything but ingested_at are
    one request; a request with an invalid or disagreeing copy has a reason on every row.

    The per-request facts are a grouped aggregate, combined map-side before the shuffle,
    and joined back to the rows; a request_id with very many copies is then one
    aggregate row, and AQE splits the skewed side of the join. Rows are numbered at the
    scan, so copies ingested at the same instant are told apart the same way on a rerun.
    """
    rows = _checked_rows(log.select(*LOG_COLUMNS).withColumn("_row", F.monotonically_increasing_id()), catalog)
    # Rows without a request_id cannot be grouped; they are invalid on their own.
    no_id = rows.where(F.col("request_id").isNull()).select(
        *LOG_COLUMNS, F.col("invalid_reason").alias("reason"), F.lit(1).alias("copy_no"))
    with_id = rows.where(F.col("request_id").isNotNull())
    body = F.struct(*BODY_COLUMNS)
    per_request = with_id.groupBy("request_id").agg(
        F.max(F.col("invalid_reason").isNotNull()).alias("_any_invalid"),
        (F.min(body) != F.max(body)).alias("_conflict"),
        F.min(F.struct("ingested_at", "_row"))["_row"].alias("_first"))
    judged = with_id.join(per_request, "request_id")
    final_reason = (F.when(F.col("invalid_reason").isNotNull(), F.col("invalid_reason"))
                    .when(F.col("_any_invalid"), F.lit("invalid_copy"))
                    .when(F.col("_conflict"), F.lit("conflicting_copies")))
    copy_no = F.when(F.col("_row") == F.col("_first"), F.lit(1)).otherwise(F.lit(2))
    return judged.select(*LOG_COLUMNS, final_reason.alias("reason"), copy_no.alias("copy_no")).unionByName(no_id)


def usable_requests(log: DataFrame, catalog: DataFrame) -> DataFrame:
    """The earliest ingested copy of each usable request, as ``judge_request_log`` judges them.

    Copies of a usable request differ in ingested_at alone, so one aggregate per request_id gives the
    whole row and the log's rows are neither shuffled by themselves nor joined.
    """
    rows = _checked_rows(log.select(*LOG_COLUMNS), catalog).where(F.col("request_id").isNotNull())
    body = F.struct(*BODY_COLUMNS)
    requests = rows.groupBy("request_id").agg(
        F.max(F.col("invalid_reason").isNotNull()).alias("any_invalid"),
        F.min(body).alias("body"), F.max(body).alias("other_body"), F.min("ingested_at").alias("ingested_at"))
    usable = requests.where(~F.col("any_invalid") & (F.col("body") == F.col("other_body")))
    return usable.select("request_id", "body.*", "ingested_at").select(*LOG_COLUMNS)


def split_judged_log(judged: DataFrame) -> tuple[DataFrame, DataFrame, DataFrame]:
    """(clean, quarantine, dropped_repeats) of judged rows."""
    usable = F.col("reason").isNull()
    clean = judged.where(usable & (F.col("copy_no") == 1)).select(*LOG_COLUMNS)
    quarantine = judged.where(~usable).select(*LOG_COLUMNS, "reason")
    repeats = judged.where(usable & (F.col("copy_no") > 1)).select(*LOG_COLUMNS)
    return clean, quarantine, repeats


def ingest_request_log(log: DataFrame, catalog: DataFrame) -> tuple[DataFrame, DataFrame, DataFrame]:
    """(clean, quarantine, dropped_repeats) of the raw request log; every raw row lands in
    exactly one of them. Clean rows are the earliest-ingested copy of each usable request."""
    _, quarantine, repeats = split_judged_log(judge_request_log(log, catalog))
    return usable_requests(log, catalog), quarantine, repeats


def _with_limits(clean: DataFrame, catalog: DataFrame) -> DataFrame:
    return clean.join(_catalog(catalog), "model")


USAGE_SCHEMA = ("request_id bigint, account string, model string, ts timestamp, outcome string, "
                "minute_start timestamp, minute_used int, day_start timestamp, day_used int, "
                "requests_per_minute int, requests_per_day int")


KEY_ORDER = ("account", "model", "us", "request_id")  # us: ts in microseconds

STATE = "state"
STATE_COLUMNS = ["from_minute_start", "from_minute_used", "from_day_start", "from_day_used"]
SUMMARY_SCHEMA = ("pid int, minute_start bigint, minute_used bigint, day_start bigint, day_used bigint")


def _replay_partition(batches: Iterator[pd.DataFrame], entries: dict | None = None,
                      summary: bool = False) -> Iterator[pd.DataFrame]:
    """Replay one range partition, sorted by (account, model, ts, request_id).

    ``entries`` maps a partition id to ((account, model), QuotaState): the state its first
    key carries in from the partition before. With ``summary`` only the state after the
    partition's last row is returned, and segments that cannot be the last are skipped. A row with
    the outcome ``state`` comes first of its key and holds the state to start from.
    """
    entries = entries or {}
    states: dict[tuple, QuotaState] = {}
    last_key = None
    pid = None
    codes = {"ok": OK, "error": ERROR, "exhausted": EXHAUSTED}
    for pdf in batches:
        if pdf.empty:
            continue
        if pid is None:
            pid = int(pdf["pid"].iat[0])
            seed = entries.get(pid)
            if seed is not None:
                last_key, states = seed[0], {seed[0]: seed[1]}
        ts = pdf["us"].to_numpy()
        outcome = pdf["outcome"].map(codes).fillna(ERROR).astype("int64").to_numpy()
        acct = pdf["account"].to_numpy()
        model = pdf["model"].to_numpy()
        change = np.ones(len(pdf), dtype=bool)
        change[1:] = (acct[1:] != acct[:-1]) | (model[1:] != model[:-1])
        bounds = list(np.flatnonzero(change)) + [len(pdf)]
        segments = list(zip(bounds[:-1], bounds[1:]))
        if summary:
            segments = segments[-1:]
        cols = {k: np.zeros(len(pdf), dtype=np.int64) for k in ("ms", "mu", "ds", "du")}
        for a, b in segments:
            key = (acct[a], model[a])
            if key != last_key:
                states = {}
            state = states.get(key)
            if pdf["outcome"].iat[a] == STATE:
                states[key] = state = QuotaState(*(int(pdf[c].iat[a]) for c in STATE_COLUMNS))
                last_key, a = key, a + 1
                if a == b:
                    continue
            ms, mu, ds, du, new_state = replay(ts[a:b], outcome[a:b], int(pdf["requests_per_minute"].iat[a]),
                                               int(pdf["requests_per_day"].iat[a]), state)
            states[key] = new_state
            last_key = key
            cols["ms"][a:b], cols["mu"][a:b], cols["ds"][a:b], cols["du"][a:b] = ms, mu, ds, du
        if summary:
            continue
        out = pdf[["request_id", "account", "model", "outcome", "requests_per_minute", "requests_per_day"]].copy()
        out["ts"] = pd.to_datetime(ts, unit="us", utc=True)
        out["minute_start"] = pd.to_datetime(cols["ms"], unit="us", utc=True)
        out["minute_used"] = cols["mu"].astype("int32")
        out["day_start"] = pd.to_datetime(cols["ds"], unit="us", utc=True)
        out["day_used"] = cols["du"].astype("int32")
        yield out.loc[out["outcome"] != STATE, ["request_id", "account", "model", "ts", "outcome", "minute_start", "minute_used",
                                                "day_start", "day_used", "requests_per_minute", "requests_per_day"]]
    if summary and pid is not None:
        end = states[last_key]
        yield pd.DataFrame({"pid": [pid], "minute_start": [end.minute_start], "minute_used": [end.minute_used],
                            "day_start": [end.day_start], "day_used": [end.day_used]})


def _entry_states(bounds: list, exits: dict) -> dict:
    """Entry state of every partition whose first key continues the previous partition's last."""
    entries = {}
    for prev, cur in zip(bounds[:-1], bounds[1:]):
        if prev.last_key == cur.first_key and prev.pid in exits:
            entries[cur.pid] = (tuple(cur.first_key), exits[prev.pid])
    return entries


def quota_usage(clean: DataFrame, catalog: DataFrame, partitions: int | None = None, earlier: DataFrame | None = None) -> DataFrame:
    """Every clean request with its key's minute and day window state right after it.

    ``earlier`` may hold the usage right after an earlier request of some keys (account, model, ts, minute_start, minute_used,
    day_start, day_used), to go on from there without the requests up to then.

    Rows are range-partitioned by (account, model, ts, request_id), so a key with many
    requests is cut by time into several partitions instead of running in one task, and
    checkpointed in that layout. The windows of a key are a chain, so a partition that
    continues a key needs the state after the previous partition:

    1. The first and last key of every partition come from a JVM aggregate.
    2. Partitions whose last key runs on into the next report the state after their last
       row (a Python pass over only those partitions). When that partition holds only the
       one key, its end state depends on its own entry state, so those are replayed again
       with the corrected entry until no entry changes. Chains started at different
       points meet at a common window start and agree from there on, so this almost
       always settles after one extra pass; at worst it takes one pass per partition of
       the longest key.
    3. Every partition is replayed once with its entry state.

    The states passed between passes are one row per partition. Also carries the key's two
    limits.
    """
    from callcorpus.session import materialize
    spark = clean.sparkSession
    # Times travel once, as microseconds, which mean the same to Python in every session time zone.
    rows = clean.select("request_id", "account", "model", F.unix_micros("ts").alias("us"), "outcome")
    if earlier is not None:
        rows = rows.unionByName(earlier.select(
            F.lit(None).cast("long").alias("request_id"), "account", "model", F.unix_micros("ts").alias("us"), F.lit(STATE).alias("outcome"),
            F.unix_micros("minute_start").alias(STATE_COLUMNS[0]), F.col("minute_used").alias(STATE_COLUMNS[1]),
            F.unix_micros("day_start").alias(STATE_COLUMNS[2]), F.col("day_used").alias(STATE_COLUMNS[3])), allowMissingColumns=True)
    rows = _with_limits(rows, catalog)
    n = partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    ordered = materialize(rows.repartitionByRange(n, *KEY_ORDER).sortWithinPartitions(*KEY_ORDER))
    ordered = ordered.withColumn("pid", F.spark_partition_id())

    def replayed(entries: dict, summary: bool, only=None) -> DataFrame:
        src = ordered if only is None else ordered.where(F.col("pid").isin(sorted(only)))
        return src.mapInPandas(lambda it: _replay_partition(it, entries, summary),
                               SUMMARY_SCHEMA if summary else USAGE_SCHEMA)

    key = F.struct("account", "model")
    bounds = sorted(ordered.groupBy("pid").agg(F.min(key).alias("first_key"), F.max(key).alias("last_key"))
                    .collect(), key=lambda r: r.pid)
    single = {b.pid for b in bounds if b.first_key == b.last_key}
    handing_on = {prev.pid for prev, cur in zip(bounds[:-1], bounds[1:]) if prev.last_key == cur.first_key}
    exits: dict = {}
    used_entry: dict = {}
    todo = handing_on
    while todo:
        entries = _entry_states(bounds, exits)
        for r in replayed({p: entries[p] for p in todo if p in entries}, True, todo).collect():
            exits[r.pid] = QuotaState(r.minute_start, r.minute_used, r.day_start, r.day_used)
        used_entry.update({p: entries.get(p) for p in todo})
        entries = _entry_states(bounds, exits)
        todo = {p for p in handing_on & single if entries.get(p) != used_entry.get(p)}
    return replayed(_entry_states(bounds, exits), False)


def exhaustion_counts(clean: DataFrame) -> DataFrame:
    """account, model, n_exhausted, last_exhausted_ts over the whole log."""
    exhausted = F.col("outcome") == "exhausted"
    return clean.groupBy("account", "model").agg(
        F.count_if(exhausted).cast("bigint").alias("n_exhausted"),
        F.max(F.when(exhausted, F.col("ts"))).alias("last_exhausted_ts"))


def quota_headroom(clean: DataFrame, catalog: DataFrame, as_of, accounts: DataFrame | None = None) -> DataFrame:
    """account, model, minute_left, day_left, available, eligible at ``as_of``.

    ``accounts`` names further accounts, which may have no clean rows; their quotas are unused. The state of a pair depends only on its requests up to ``as_of``, so later rows are
    filtered out before the replay.
    """
    as_of_col = F.lit(as_of).cast("timestamp")
    upto = clean.where(F.col("ts") <= as_of_col)
    usage = quota_usage(upto, catalog)
    last = usage.groupBy("account", "model").agg(
        F.max_by(F.struct("minute_start", "minute_used", "day_start", "day_used"),
                 F.struct("ts", "request_id")).alias("s"))
    known = clean.select("account")
    accounts = (known if accounts is None else known.union(accounts.select("account"))).distinct()
    # Every account against every catalog model: the catalog is small and size-checked.
    pairs = accounts.crossJoin(_catalog(catalog))
    j = pairs.join(last, ["account", "model"], "left")
    minute_live = (as_of_col - F.col("s.minute_start")) < F.expr("INTERVAL 60 SECONDS")
    day_live = (as_of_col - F.col("s.day_start")) < F.expr("INTERVAL 24 HOURS")
    m_used = F.when(F.col("s").isNotNull() & minute_live, F.col("s.minute_used")).otherwise(F.lit(0))
    d_used = F.when(F.col("s").isNotNull() & day_live, F.col("s.day_used")).otherwise(F.lit(0))
    minute_left = (F.col("requests_per_minute") - m_used).cast("int")
    day_left = (F.col("requests_per_day") - d_used).cast("int")
    return j.select("account", "model", minute_left.alias("minute_left"), day_left.alias("day_left"),
                    F.least(minute_left, day_left).alias("available"),
                    ((m_used < F.col("requests_per_minute")) & (d_used < F.col("requests_per_day"))).alias("eligible"),
                    "ranking", "entry_no")


def rank_models(clean: DataFrame, catalog: DataFrame, as_of, accounts: DataFrame | None = None) -> DataFrame:
    """account, model, rank, day_left, minute_left, n_exhausted for eligible models at ``as_of``.

    ``accounts`` may name accounts without clean rows, as in ``quota_headroom``.
    """
    head = quota_headroom(clean, catalog, as_of, accounts).where("eligible")
    exh = exhaustion_counts(clean.where(F.col("ts") <= F.lit(as_of).cast("timestamp"))).select(
        "account", "model", "n_exhausted")
    j = head.join(exh, ["account", "model"], "left").withColumn(
        "n_exhausted", F.coalesce(F.col("n_exhausted"), F.lit(0)).cast("bigint"))
    w = Window.partitionBy("account").orderBy(F.desc("day_left"), F.desc("minute_left"), F.asc("n_exhausted"),
                                              F.asc("ranking"), F.asc("entry_no"))
    return j.select("account", "model", F.row_number().over(w).cast("int").alias("rank"),
                    "day_left", "minute_left", "n_exhausted")


def select_scoring_model(accounts: DataFrame, ranked: DataFrame) -> DataFrame:
    """account, model: the top-ranked model per account, null when none is eligible."""
    best = ranked.where(F.col("rank") == 1).select("account", "model")
    return accounts.select("account").distinct().join(best, "account", "left")


def current_models(clean: DataFrame, as_of) -> DataFrame:
    """account, current: the model of each account's latest request up to ``as_of``."""
    upto = clean.where(F.col("ts") <= F.lit(as_of).cast("timestamp"))
    return upto.groupBy("account").agg(F.max_by("model", F.struct("ts", "request_id")).alias("current"))


def fallback_model(clean: DataFrame, catalog: DataFrame, as_of) -> DataFrame:
    """account, current, fallback: the best eligible model other than the current one."""
    ranked = rank_models(clean, catalog, as_of)
    cur = current_models(clean, as_of)
    j = ranked.join(cur, "account")
    other = j.where(F.col("model") != F.col("current")).groupBy("account").agg(
        F.min_by("model", "rank").alias("other"))
    cur_ok = j.where(F.col("model") == F.col("current")).select("account", F.lit(True).alias("cur_ok"))
    out = cur.join(other, "account", "left").join(cur_ok, "account", "left")
    return out.select("account", "current",
                      F.coalesce(F.col("other"), F.when(F.col("cur_ok"), F.col("current"))).alias("fallback"))


def quota_overruns(usage: DataFrame) -> DataFrame:
    """account, model, minute_overruns, day_overruns, first_overrun_ts."""
    ok = F.col("outcome") == "ok"
    m_over = ok & (F.col("minute_used") > F.col("requests_per_minute"))
    d_over = ok & (F.col("day_used") > F.col("requests_per_day"))
    agg = usage.where(m_over | d_over).groupBy("account", "model").agg(
        F.count_if(m_over).cast("bigint").alias("minute_overruns"),
        F.count_if(d_over).cast("bigint").alias("day_overruns"),
        F.min("ts").alias("first_overrun_ts"))
    return agg


def daily_model_usage(clean: DataFrame) -> DataFrame:
    """model, day, n_ok, n_error, n_exhausted, n_accounts, total_prompt_chars."""
    o = F.col("outcome")
    return clean.groupBy("model", utc_date("ts").alias("day")).agg(
        F.count_if(o == "ok").cast("bigint").alias("n_ok"),
        F.count_if(o == "error").cast("bigint").alias("n_error"),
        F.count_if(o == "exhausted").cast("bigint").alias("n_exhausted"),
        F.count_distinct("account").cast("bigint").alias("n_accounts"),
        F.coalesce(F.sum("prompt_chars"), F.lit(0)).cast("bigint").alias("total_prompt_chars"))


def peak_minute_usage(clean: DataFrame, catalog: DataFrame) -> DataFrame:
    """account, model, day, peak, peak_minute, minutes_over of successful calls."""
    ok = clean.where(F.col("outcome") == "ok")
    per_minute = ok.groupBy("account", "model", utc_minute("ts").alias("minute")).agg(F.count("*").alias("n"))
    j = per_minute.join(_catalog(catalog).select("model", "requests_per_minute"), "model")
    per_day = j.groupBy("account", "model", utc_date("minute").alias("day")).agg(
        F.max("n").alias("peak"),
        F.min(F.struct(-F.col("n"), F.col("minute"))).alias("first_peak"),
        F.count_if(F.col("n") > F.col("requests_per_minute")).alias("minutes_over"))
    return per_day.select("account", "model", "day", F.col("peak").cast("bigint"),
                          F.col("first_peak.minute").alias("peak_minute"),
                          F.col("minutes_over").cast("bigint"))


def request_sessions(clean: DataFrame, gap_minutes: int = 30, bucket: str = "hour") -> DataFrame:
    """account, session_start, session_end, n_requests, n_models, n_failed.

    A session breaks at a silence of at least ``gap_minutes``. To keep a busy account
    from landing in one task, rows are ordered only inside (account, time bucket)
    partitions; what a bucket needs from earlier ones (the previous request time and the
    open session's start) comes from a per-bucket summary, which is small.
    """
    gap = F.expr(f"INTERVAL {gap_minutes} MINUTES")
    rows = clean.select("account", "ts", "model", "outcome", "request_id",
                        F.date_trunc(bucket, "ts").alias("bucket"))
    local = Window.partitionBy("account", "bucket").orderBy("ts", "request_id")
    rows = rows.withColumn("_prev", F.lag("ts").over(local))
    summary = rows.groupBy("account", "bucket").agg(F.max("ts").alias("b_last"), F.min("ts").alias("b_first"))
    across = Window.partitionBy("account").orderBy("bucket")
    summary = summary.withColumn("carry_prev", F.lag("b_last").over(across))
    rows = rows.join(summary.select("account", "bucket", "carry_prev"), ["account", "bucket"])
    prev = F.coalesce(F.col("_prev"), F.col("carry_prev"))
    rows = rows.withColumn("_start", prev.isNull() | ((F.col("ts") - prev) >= gap))
    starts = rows.withColumn("_start_ts", F.when(F.col("_start"), F.col("ts")))
    starts = starts.withColumn("_local_start", F.max("_start_ts").over(
        local.rowsBetween(Window.unboundedPreceding, Window.currentRow)))
    b_starts = starts.groupBy("account", "bucket").agg(F.max("_start_ts").alias("b_start"))
    b_starts = b_starts.withColumn("carry_start", F.max("b_start").over(
        across.rowsBetween(Window.unboundedPreceding, -1)))
    starts = starts.join(b_starts.select("account", "bucket", "carry_start"), ["account", "bucket"])
    session = F.coalesce(F.col("_local_start"), F.col("carry_start"))
    return starts.groupBy("account", session.alias("session_start")).agg(
        F.max("ts").alias("session_end"),
        F.count("*").cast("bigint").alias("n_requests"),
        F.count_distinct("model").cast("bigint").alias("n_models"),
        F.count_if(F.col("outcome") != "ok").cast("bigint").alias("n_failed"))


def late_log_arrivals(log: DataFrame) -> DataFrame:
    """day, n_rows, n_late_10m, n_late_1d, max_lateness_s over all raw rows."""
    rows = log.where(F.col("ts").isNotNull() & F.col("ingested_at").isNotNull())
    late_us = F.unix_micros("ingested_at") - F.unix_micros("ts")
    return rows.groupBy(utc_date("ts").alias("day")).agg(
        F.count("*").cast("bigint").alias("n_rows"),
        F.count_if(late_us > 10 * 60 * 1_000_000).cast("bigint").alias("n_late_10m"),
        F.count_if(late_us > 24 * 3600 * 1_000_000).cast("bigint").alias("n_late_1d"),
        F.floor(F.max(late_us) / F.lit(1_000_000)).cast("bigint").alias("max_lateness_s"))


def latency_quantiles(clean: DataFrame, accuracy: int = 10000) -> DataFrame:
    """model, n, p50, p95, p99 of successful call latency (approximate percentiles)."""
    ok = clean.where((F.col("outcome") == "ok") & F.col("latency_ms").isNotNull())
    q = F.percentile_approx("latency_ms", [0.5, 0.95, 0.99], accuracy)
    return ok.groupBy("model").agg(F.count("*").cast("bigint").alias("n"), q.alias("q")).select(
        "model", "n", F.col("q")[0].cast("int").alias("p50"), F.col("q")[1].cast("int").alias("p95"),
        F.col("q")[2].cast("int").alias("p99"))


def distinct_accounts_daily(clean: DataFrame) -> DataFrame:
    """model, day, n_requests, n_accounts, all exact: an estimate would be off even for few accounts."""
    return clean.groupBy("model", utc_date("ts").alias("day")).agg(
        F.count("*").cast("bigint").alias("n_requests"),
        F.count_distinct("account").cast("bigint").alias("n_accounts"))


