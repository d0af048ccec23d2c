"""Behaviour after stops, on long chains and with odd answers and settings."""

import datetime

import pytest

from callcorpus.functions.html import article_text
from callcorpus.functions.validation import check_answer
from callcorpus.operators import quota as qt
from callcorpus.operators import text_mining as tm
from callcorpus.operators.graph import connected_components
from callcorpus.operators.model_calls import score_with_model
from callcorpus.sources import versioned
from callcorpus.sources.transcript_tree import write_transcript_tree
from table_rows import rows


def test_a_long_chain_is_one_group(spark):
    n = 150
    docs = spark.createDataFrame([(f"/r/{i:03}", f"F{(i + 1) // 2}", "q.md", f"text {i // 2}") for i in range(n)],
                                 "path string, folder string, file string, text string")
    assert {(r.group_id, r.group_size) for r in tm.duplicate_transcript_groups(docs).collect()} == {("/r/000", n)}


def test_components_with_hubs_loops_and_nulls(spark):
    edges = [(5, 5), (None, 1), (9, 8), (8, 7), (100, 1)] + [(i, 50) for i in range(20, 40)]
    got = rows(connected_components(spark.createDataFrame(edges, "a long, b long")))
    assert got == sorted([(7, 7), (8, 7), (9, 7), (1, 1), (100, 1), (50, 20)] + [(i, 20) for i in range(20, 40)], key=repr)


def test_half_a_version_is_not_the_table(spark, scratch):
    root = f"{scratch}/table"
    assert versioned.read_latest(spark, root) is None
    versioned.write_version(spark.range(10), root)
    spark.range(3).coalesce(1).write.option("mapreduce.fileoutputcommitter.marksuccessfuljobs", "false").parquet(
        f"{root}/version={versioned.new_version_id()}")
    assert versioned.read_latest(spark, root).count() == 10


def test_answer_cut_inside_an_emoji():
    part = '{"score": 5, "reason_description": "good \\ud83d", "present": true}'
    got = check_answer('{"innovativeness": %s, "proactiveness": %s, "risk_taking": %s}' % (part, part, part))
    assert got["valid"] and got["innov_reason"] == "good \ufffd"


@pytest.mark.parametrize("tag", ["span", "label"])
def test_stray_inline_end_tags_are_ignored(tag):
    assert article_text(f'<{tag}><div class="article-body">a</{tag}>b</div></{tag}>') == (True, "ab")


def test_whole_error_text_is_kept(spark):
    def client():
        def fail(prompt, context):
            raise ValueError("x" * 5000)
        return fail
    prompts = spark.createDataFrame([("/a/S/q.md", "S", "q.md", "p", 1)], "path string, folder string, file string, prompt string, prompt_chars long")
    assert len(score_with_model(prompts, client, "m", 1).first().error) == 5000 + len("ValueError: ")


def test_folder_with_backslash_is_written(spark, scratch):
    docs = spark.createDataFrame([("A\\B c%", "q.md", "text é")], "folder string, file string, text string")
    assert rows(write_transcript_tree(docs, scratch)) == [("A\\B c%/q.md", 7)]
    with open(f"{scratch}/A\\B c%/q.md", encoding="utf-8") as f:
        assert f.read() == "text é"


def test_quota_replay_in_a_zone_with_daylight_saving(spark):
    # Requests made up for the test, in the hour that New York's clocks run through twice.
    at = datetime.datetime(2026, 11, 1, 5, 30, tzinfo=datetime.timezone.utc)
    log = spark.createDataFrame([(i, "a", "m", at + datetime.timedelta(minutes=30 * i), "ok") for i in range(4)],
                                "request_id long, account string, model string, ts timestamp, outcome string")
    catalog = spark.createDataFrame([("m", 5, 60, 1, 0)], "name string, requests_per_minute int, requests_per_day int, ranking int, entry_no int")
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    try:
        got = qt.quota_usage(log, catalog).selectExpr("request_id", "unix_seconds(ts)", "unix_seconds(minute_start)", "day_used")
        assert rows(got) == [(i, int(at.timestamp()) + 1800 * i, int(at.timestamp()) + 1800 * i, i + 1) for i in range(4)]
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")


def test_accounts_are_counted_exactly(spark):
    at = datetime.datetime(2026, 3, 1, tzinfo=datetime.timezone.utc)
    log = spark.createDataFrame([(f"m{m}", at, f"account-{m}-{a}") for m in range(40) for a in range(99)], "model string, ts timestamp, account string")
    assert {r.n_accounts for r in qt.distinct_accounts_daily(log).collect()} == {99}
