import random
from datetime import datetime, timedelta

import numpy as np

from callcorpus.functions.quota_replay import replay
from callcorpus.operators import quota as qt
from table_rows import rows

T0 = datetime(2026, 3, 1, 0, 0, 0)
LOG_DDL = ("request_id long, account string, model string, ts timestamp, ingested_at timestamp, outcome string, "
           "prompt_chars int, latency_ms int")


def catalog(spark, rpm=2, rpd=25):
    return spark.createDataFrame([(n, rpm, rpd, i + 1, 30, i) for i, n in enumerate(["m1", "m2", "m3"])],
                                 "name string, requests_per_minute int, requests_per_day int, ranking int, "
                                 "top_k int, entry_no int")


def log(spark, events):
    data = [(i, a, m, T0 + timedelta(seconds=s), T0 + timedelta(seconds=s + 1), o, 10, 5 if o == "ok" else None)
            for i, (a, m, s, o) in enumerate(events)]
    return spark.createDataFrame(data, LOG_DDL)


def brute_force(ts, outcome, rpm, rpd):
    """Row-by-row replay of the window rules, for comparison."""
    out, ms, mu, ds, du = [], None, 0, None, 0
    for t, o in zip(ts, outcome):
        if ms is None:
            ms, ds = t, t
        if t - ms >= 60_000_000:
            ms, mu = t, 0
        if t - ds >= 86_400_000_000:
            ds, du = t, 0
        if o == 0:
            mu, du = mu + 1, du + 1
        elif o == 2:
            mu, du = rpm, rpd
        out.append((ms, mu, ds, du))
    return out


def test_vectorised_replay_matches_row_by_row_in_any_batching():
    rng = random.Random(7)
    for _ in range(30):
        n = rng.randint(1, 300)
        ts = np.cumsum([rng.choice([0, 1, 5, 20, 59, 60, 61, 3600, 86_400]) * 1_000_000 for _ in range(n)]) + 10**15
        outcome = np.array([rng.choice([0, 0, 0, 1, 2]) for _ in range(n)])
        expected = brute_force(ts, outcome, 3, 7)
        cut = rng.randint(1, n)
        got, state = [], None
        for a, b in ((0, cut), (cut, n)):
            if a == b:
                continue
            ms, mu, ds, du, state = replay(ts[a:b], outcome[a:b], 3, 7, state)
            got += list(zip(ms.tolist(), mu.tolist(), ds.tolist(), du.tolist()))
        assert got == expected


def test_minute_windows_restart_at_first_late_request(spark):
    # Successes at 0:30, 1:29 and 1:30 give minute usage 1, 2 and 1.
    clean = log(spark, [("a", "m1", 30, "ok"), ("a", "m1", 89, "ok"), ("a", "m1", 90, "ok")])
    usage = qt.quota_usage(clean, catalog(spark)).orderBy("ts").collect()
    assert [u.minute_used for u in usage] == [1, 2, 1]
    assert usage[2].minute_start == T0 + timedelta(seconds=90)
    assert [u.day_used for u in usage] == [1, 2, 3]


def test_exhausted_saturates_and_counts(spark):
    clean = log(spark, [("a", "m1", 0, "exhausted"), ("a", "m1", 1, "error"), ("a", "m1", 2, "ok")])
    usage = qt.quota_usage(clean, catalog(spark)).orderBy("ts").collect()
    assert [(u.minute_used, u.day_used) for u in usage] == [(2, 25), (2, 25), (3, 26)]
    assert rows(qt.exhaustion_counts(clean)) == [("a", "m1", 1, T0)]
    over = qt.quota_overruns(qt.quota_usage(clean, catalog(spark))).collect()
    assert [(o.minute_overruns, o.day_overruns) for o in over] == [(1, 1)]


def test_headroom_expires_and_ranks(spark):
    clean = log(spark, [("a", "m1", 0, "exhausted"), ("a", "m2", 10, "ok"), ("b", "m3", 10, "ok")])
    cat = catalog(spark)
    soon = T0 + timedelta(seconds=20)
    head = {(r.account, r.model): (r.minute_left, r.day_left, r.eligible)
            for r in qt.quota_headroom(clean, cat, soon).collect()}
    assert head[("a", "m1")] == (0, 0, False)
    assert head[("a", "m2")] == (1, 24, True)
    assert head[("a", "m3")] == (2, 25, True)
    assert len(head) == 6
    ranked = [(r.model, r.rank) for r in qt.rank_models(clean, cat, soon).where("account = 'a'").orderBy("rank").collect()]
    assert ranked == [("m3", 1), ("m2", 2)]
    later = T0 + timedelta(hours=25)
    ranked_later = [r.model for r in qt.rank_models(clean, cat, later).where("account = 'a'").orderBy("rank").collect()]
    # After a day every window has expired; ties fall to fewer quota errors, then catalog ranking.
    assert ranked_later == ["m2", "m3", "m1"]
    fb = {r.account: (r.current, r.fallback) for r in qt.fallback_model(clean, cat, soon).collect()}
    assert fb == {"a": ("m2", "m3"), "b": ("m3", "m1")}


def test_headroom_and_choice_over_a_raw_log_with_odd_rows(spark, scratch):
    # Requests made up for the test: a repeated one, one without size or latency, and accounts with invalid rows only or none.
    from callcorpus.plans import quota as plans
    data = [(1, "a", "m1", T0, T0, "exhausted", 1, None), (1, "a", "m1", T0, T0, "exhausted", 1, None),
            (2, "a", "m2", T0, T0, "ok", None, None), (3, "b", "gone", T0, T0, "ok", 1, 1), (4, None, "m1", T0, T0, "ok", 1, 1)]
    spark.createDataFrame(data, LOG_DDL).write.parquet(f"{scratch}/request_log.parquet")
    catalog(spark).write.parquet(f"{scratch}/model_catalog.parquet")
    assert rows(plans.quota_headroom(spark, scratch)) == [
        ("a", "m1", 0, 0, 0, False), ("a", "m2", 1, 24, 1, True), ("a", "m3", 2, 25, 2, True)]
    assert rows(plans.select_scoring_model(spark, scratch)) == [("a", "m3"), ("b", "m1")]


def test_ingest_keeps_first_copy_and_quarantines_conflicts(spark):
    data = [(1, "a", "m1", T0, T0 + timedelta(minutes=5), "ok", 1, 1),
            (1, "a", "m1", T0, T0 + timedelta(minutes=1), "ok", 1, 1),
            (2, "a", "m1", T0, T0, "ok", 1, 1), (2, "a", "m1", T0, T0, "error", 1, None),
            (3, "a", "retired", T0, T0, "ok", 1, 1), (4, "a", "m1", T0, T0, "weird", 1, 1),
            (None, "a", "m1", T0, T0, "ok", 1, 1), (5, "a", "m1", T0, T0, "ok", None, None)]
    clean, quarantine, repeats = qt.ingest_request_log(spark.createDataFrame(data, LOG_DDL), catalog(spark))
    assert [(r.request_id, r.ingested_at) for r in clean.orderBy("request_id").collect()] == [
        (1, T0 + timedelta(minutes=1)), (5, T0)]
    assert sorted(r.reason for r in quarantine.collect()) == [
        "conflicting_copies", "conflicting_copies", "missing_field", "unknown_model", "unknown_outcome"]
    assert repeats.count() == 1
    assert clean.count() + quarantine.count() + repeats.count() == len(data)


def test_clean_rows_are_those_judged_usable_and_need_one_shuffle(spark):
    # Requests made up for the test: copies that agree, tie, differ only by a null or have an invalid copy, and one with many copies.
    later = T0 + timedelta(minutes=1)
    data = [(1, "a", "m1", T0, later, "ok", None, 1), (1, "a", "m1", T0, T0, "ok", None, 1),
            (2, "a", "m1", T0, T0, "ok", 1, None), (2, "a", "m1", T0, T0, "ok", 1, None),
            (3, "a", "m1", T0, T0, "ok", 1, None), (3, "a", "m1", T0, later, "ok", 1, 1),
            (4, "a", "m1", T0, T0, "ok", 1, 1), (4, "a", "m1", T0, None, "ok", 1, 1),
            (5, None, "m1", T0, T0, "ok", 1, 1), (None, "a", "m1", T0, T0, "ok", 1, 1),
            (6, "", "m2", T0, T0, "", 1, 1), (7, "", "m2", T0, T0, "error", 0, 0)]
    data += [(8, "b", "m3", T0, T0 + timedelta(seconds=i), "exhausted", 1, None) for i in range(300, 0, -1)]
    raw = spark.createDataFrame(data, LOG_DDL).repartition(5)
    clean, _, _ = qt.ingest_request_log(raw, catalog(spark))
    plan = clean._jdf.queryExecution().executedPlan().toString()
    assert plan.count("hashpartitioning(request_id") == 1 and "SortMergeJoin" not in plan
    judged, _, _ = qt.split_judged_log(qt.judge_request_log(raw, catalog(spark)))
    assert clean.columns == judged.columns
    assert rows(clean) == rows(judged)
    assert [(r.request_id, r.ingested_at) for r in clean.orderBy("request_id").collect()] == [
        (1, T0), (2, T0), (7, T0), (8, T0 + timedelta(seconds=1))]


def test_sessions_split_on_silence_across_buckets(spark):
    # Gaps of 29 and 30 minutes, crossing hour buckets, and a second account.
    clean = log(spark, [("a", "m1", 0, "ok"), ("a", "m2", 29 * 60, "error"), ("a", "m1", 59 * 60, "ok"),
                        ("a", "m1", 89 * 60 + 1, "ok"), ("b", "m1", 10, "ok")])
    got = rows(qt.request_sessions(clean))
    assert got == [("a", T0, T0 + timedelta(minutes=29), 2, 2, 1),
                   ("a", T0 + timedelta(minutes=59), T0 + timedelta(minutes=59), 1, 1, 0),
                   ("a", T0 + timedelta(seconds=89 * 60 + 1), T0 + timedelta(seconds=89 * 60 + 1), 1, 1, 0),
                   ("b", T0 + timedelta(seconds=10), T0 + timedelta(seconds=10), 1, 1, 0)]


def test_read_model_catalog_requires_fields(spark):
    import pytest
    bad = spark.createDataFrame([("m", 1, None, 1, 1, 0)], "name string, requests_per_minute int, "
                                "requests_per_day int, ranking int, top_k int, entry_no int")
    with pytest.raises(qt.CatalogError):
        qt.read_model_catalog(bad)
    assert qt.read_model_catalog(catalog(spark)).columns[-1] == "position"


def test_approximate_aggregates_are_within_bounds(spark, sf001):
    from callcorpus.plans import quota as plans
    exact = spark.read.parquet(f"{sf001}/request_log.parquet")
    got = {(r.model, r.day): r.n_accounts for r in plans.distinct_accounts_daily(spark, sf001).collect()}
    clean = plans.ingest_request_log(spark, sf001)
    from callcorpus.functions.text import utc_date
    from pyspark.sql import functions as F
    truth = {(r.model, r.day): r.n for r in clean.groupBy("model", utc_date("ts").alias("day"))
             .agg(F.countDistinct("account").alias("n")).collect()}
    assert got == truth and exact.count() > 0
    lat = {r.model: r for r in plans.latency_quantiles(spark, sf001).collect()}
    values = {}
    for r in clean.where("outcome = 'ok' AND latency_ms IS NOT NULL").select("model", "latency_ms").collect():
        values.setdefault(r.model, []).append(r.latency_ms)
    for model, vals in values.items():
        vals.sort()
        n = len(vals)
        for q, name in ((0.5, "p50"), (0.95, "p95"), (0.99, "p99")):
            value = getattr(lat[model], name)
            ranks = [i for i, v in enumerate(vals) if v == value]
            target = q * n
            assert ranks and min(abs(i - target) for i in ranks) <= 0.01 * n + 1


def test_busy_key_split_over_many_partitions_matches_row_by_row(spark):
    # One busy key spread over many range partitions, one key 12 hours apart (window chains
    # from neighbouring rows never meet) and a few small keys.
    rng = random.Random(11)
    events, t = [], 0
    for _ in range(300):
        t += rng.choice([1, 30, 59, 60, 61, 3600, 43_200])
        events.append(("busy", "m1", t, rng.choice(["ok", "ok", "error", "exhausted"])))
    events += [("even", "m2", 43_200 * i, "ok") for i in range(60)]
    events += [("a%d" % (i % 7), "m3", rng.randint(0, 300_000), rng.choice(["ok", "exhausted"])) for i in range(80)]
    clean = log(spark, events)
    codes = {"ok": 0, "error": 1, "exhausted": 2}
    expected = {}
    for key in {(a, m) for a, m, _, _ in events}:
        mine = sorted((s, i, o) for i, (a, m, s, o) in enumerate(events) if (a, m) == key)
        states = brute_force([s * 1_000_000 for s, _, _ in mine], [codes[o] for _, _, o in mine], 2, 25)
        for (_, i, _), (ms, mu, ds, du) in zip(mine, states):
            expected[i] = (ms // 1_000_000, mu, ds // 1_000_000, du)
    for parts in (1, 5, 24):
        got = {r.request_id: (int((r.minute_start - T0).total_seconds()), r.minute_used,
                              int((r.day_start - T0).total_seconds()), r.day_used)
               for r in qt.quota_usage(clean, catalog(spark), partitions=parts).collect()}
        assert got == expected


def test_replay_of_an_empty_log_is_empty(spark):
    clean = log(spark, [("a", "m1", 0, "ok")]).limit(0)
    assert qt.quota_usage(clean, catalog(spark)).count() == 0


def test_replay_orders_rows_that_hold_their_time_once(spark):
    # Requests made up for the test: equal times are told apart by request_id, and one is from before 1970.
    clean = log(spark, [("a", "m1", 30, "ok"), ("a", "m1", 30, "exhausted"), ("a", "m1", 30, "ok"), ("a", "m1", -2_000_000_000, "ok")])
    usage = qt.quota_usage(clean, catalog(spark), partitions=3)
    plan = usage._jdf.queryExecution().executedPlan().toString()
    kept = next(line for line in plan.splitlines() if "Scan ExistingRDD" in line)
    assert "us#" in kept and "ts#" not in kept
    assert [(u.request_id, u.ts, u.minute_used, u.day_used) for u in usage.orderBy("ts", "request_id").collect()] == [
        (3, T0 - timedelta(seconds=2_000_000_000), 1, 1), (0, T0 + timedelta(seconds=30), 1, 1),
        (1, T0 + timedelta(seconds=30), 2, 25), (2, T0 + timedelta(seconds=30), 3, 26)]
