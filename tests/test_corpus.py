from datetime import datetime

import pyarrow as pa
import pytest

from callcorpus.operators import corpus as cp
from callcorpus.operators import links as lk
from callcorpus.operators import scoring as sc
from callcorpus.plans import corpus as jobs
from callcorpus.sources.transcript_tree import _writer, pick_latest_file, safe_folder, write_transcript_tree
from table_rows import rows

T = datetime(2026, 5, 1)


def body(*lines):
    return '<div class="article-body">' + "".join(f"<p>{x}</p>" for x in lines) + "</div>"


def test_article_status_uses_latest_fetch(spark):
    pages = spark.createDataFrame([
        ("u1", datetime(2026, 1, 1), 200, body("old")),
        ("u1", datetime(2026, 2, 1), 200, body("new")),
        ("u2", T, 404, None), ("u3", T, 200, "<p>paywall</p>"), ("u4", T, 200, body()),
        ("u5", datetime(2026, 1, 1), 200, body("ok")), ("u5", datetime(2026, 3, 1), None, None),
    ], "url string, fetched_at timestamp, http_status int, html string").selectExpr("*", "CAST(NULL AS STRING) AS error")
    got = {r.url: (r.status, r.text, r.n_chars) for r in cp.extract_article_text(pages).collect()}
    assert got == {"u1": ("ok", "new", 3), "u2": ("fetch_failed", None, None), "u3": ("no_body", None, None),
                   "u4": ("ok", "", 0), "u5": ("fetch_failed", None, None)}


def test_one_document_per_key_stored_keys_and_crawl_counts(spark):
    packed = spark.createDataFrame([("A", "a/q1-2024-x;a/q1-2024-y;a/q2-2024;a/none", 4), ("B", None, 0)],
                                   "symbol string, links string, n_links int")
    texts = spark.createDataFrame([("a/q1-2024-x", "ok", "X"), ("a/q1-2024-y", "ok", "Y"),
                                   ("a/q2-2024", "no_body", None), ("a/none", "ok", "N")],
                                  "url string, status string, text string")
    stored = spark.createDataFrame([("A", "article_body_only.md")], "folder string, file string")
    docs = cp.build_transcript_corpus(packed, None, stored, texts)
    assert rows(docs) == [("A", "q1-2024", "a/q1-2024-y", "Y")]
    summary = cp.crawl_summary(lk.explode_links(packed), stored, texts)
    # q1 x and y succeed, q2 fails, the stored key succeeds, B's null row fails.
    assert rows(summary) == [(3, 2)]
    rerun_stored = stored.unionByName(docs.selectExpr("symbol AS folder", "period || '.md' AS file"))
    assert cp.build_transcript_corpus(packed, None, rerun_stored, texts).count() == 0


def test_read_transcripts_rules(spark):
    files = spark.createDataFrame([
        ("/r/A/q1-2024.md", bytearray(b"a\r\nb")), ("/r/A/q2-2024.MD", bytearray(b"x")),
        ("/r/A/q3-2024.md", bytearray(b"caf\xe9")), ("/r/A/q4-2024.md", bytearray(b"")),
        ("/r/A/notes.txt", bytearray(b"x")), ("/r/A/q1-2025.md", bytearray(b"\xef\xbb\xbfhi")),
    ], "path string, content binary")
    got = {r.path: (r.folder, r.file, r.text, r.error) for r in sc.read_transcripts(files).collect()}
    assert got == {"/r/A/q1-2024.md": ("A", "q1-2024.md", "a\nb", None),
                   "/r/A/q3-2024.md": ("A", "q3-2024.md", None, "invalid_utf8"),
                   "/r/A/q4-2024.md": ("A", "q4-2024.md", "", None),
                   "/r/A/q1-2025.md": ("A", "q1-2025.md", "﻿hi", None)}


def test_transcript_tree_round_trip_and_unsafe_folders(spark, scratch):
    import os
    docs = spark.createDataFrame([
        ("/old/A/q1.md", "A", "q1.md", "old", datetime(2026, 1, 1)),
        ("/new/A/q1.md", "A", "q1.md", "new é", datetime(2026, 2, 1)),
        ("/r/../q2.md", "..", "q2.md", "bad", T),
    ], "path string, folder string, file string, text string, modified_at timestamp")
    chosen = pick_latest_file(docs)
    written = write_transcript_tree(chosen.where(safe_folder(chosen["folder"])), f"{scratch}/tree")
    assert rows(written) == [("A/q1.md", len("new é".encode()))]
    with open(os.path.join(scratch, "tree", "A", "q1.md"), encoding="utf-8") as fh:
        assert fh.read() == "new é"
    assert not os.path.exists(os.path.join(scratch, "q2.md"))


def test_fetch_article_pages(spark):
    urls = spark.createDataFrame([("u1",), ("u2",), ("u3",)], "url string")
    pages = spark.createDataFrame([
        ("u1", datetime(2026, 1, 1), 200, "h1", None), ("u1", datetime(2026, 2, 1), None, None, "timeout"),
        ("u2", T, 404, None, "not found"), ("u9", T, 200, "x", None),
    ], "url string, fetched_at timestamp, http_status int, html string, error string")
    assert rows(cp.fetch_article_pages(urls, pages)) == [
        ("u1", True, "h1", None), ("u2", False, None, "not found"), ("u3", False, None, "not_fetched")]


def test_fetch_row_without_status_is_a_failure_not_a_missing_page(spark):
    urls = spark.createDataFrame([("u1",)], "url string")
    pages = spark.createDataFrame([("u1", T, None, "<html>partial</html>", None)],
                                  "url string, fetched_at timestamp, http_status int, html string, error string")
    assert rows(cp.fetch_article_pages(urls, pages)) == [("u1", False, None, None)]


@pytest.mark.parametrize("job", ["extract_article_text", "fetch_failure_report", "crawl_summary"])
def test_pages_are_read_in_small_batches(spark, sf001, job):
    plan = getattr(jobs, job)(spark, sf001)._jdf.queryExecution().executedPlan().toString()
    assert "BatchEvalPython" in plan and "ArrowEvalPython" not in plan


def test_texts_are_written_from_their_batch(scratch):
    batch = pa.RecordBatch.from_pydict({"folder": ["S", "T"], "file": ["q1-2024.md", "q2-2024.md"], "text": ["caf\u00e9", ""]})
    written = next(_writer(f"file://{scratch}")(iter([batch])))
    assert written.to_pydict() == {"rel_path": ["S/q1-2024.md", "T/q2-2024.md"], "n_bytes": [5, 0]}
    with open(f"{scratch}/S/q1-2024.md", encoding="utf-8") as file:
        assert file.read() == "caf\u00e9"
