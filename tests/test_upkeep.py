"""Turns, score versions, agreement, run plans, archive merges and repairs on small inputs made up for the tests."""

import datetime as dt
import json
import random

from callcorpus.operators.answers import score_history, scorer_agreement
from callcorpus.operators.run_plan import plan_scoring_run
from callcorpus.operators.speakers import speaker_turns
from callcorpus.operators.upkeep import archive_statuses, reconcile_corpus
from callcorpus.sources.project_folder import read_catalog_json, read_company_csv, read_ledger_json, read_transcript_tree

DAY = dt.datetime(2024, 1, 1)


def test_speaker_turns(spark):
    texts = {
        "a": "\ufeffIntro 10:30 \n\nJane Doe, CFO, Acme : Thank you.\r\nMore: not http://x\n  \nOperator:\nBob:x y\n" + "n" * 101 + ": z\n :q",
        "b": "", "c": " \n", "d": None, "e": "Ann:", "f": "no turn at all"}
    docs = spark.createDataFrame(list(texts.items()), "path string, text string")
    found = sorted(tuple(r) for r in speaker_turns(docs).collect())
    assert found == [
        ("a", 1, None, None, "Intro 10:30", 2),
        ("a", 2, "Jane Doe", "CFO, Acme", "Thank you.", 2),
        ("a", 3, "More", None, "not http://x", 2),
        ("a", 4, "Operator", None, "Bob:x y\n" + "n" * 101 + ": z\n :q", 5),
        ("e", 1, "Ann", None, "", 0),
        ("f", 1, None, None, "no turn at all", 4)]


def _answers(spark, given):
    """given: (path, model, minute, three scores); the answers are made up for the test."""
    out = []
    for i, (path, model, minute, scores) in enumerate(given):
        parts = zip(("innovativeness", "proactiveness", "risk_taking"), scores)
        answer = json.dumps({k: {"score": s, "reason_description": f"r{i}", "present": s > 0} for k, s in parts})
        out.append((f"r{i:03}", path, model, DAY + dt.timedelta(minutes=minute), answer))
    return spark.createDataFrame(out, "response_id string, path string, model string, responded_at timestamp, response string")


def test_score_history_starts_a_version_at_every_change(spark):
    a, b = (1, 2, 3), (4, 2, 3)
    answers = _answers(spark, [("/x/A/q.md", "m", 5, a), ("/y/A/q.md", "n", 1, a), ("/x/A/q.md", "m", 7, b), ("/x/A/q.md", "m", 9, a)])
    found = [(r.version, r.valid_from, r.valid_to, r.n_answers, r.innov_score) for r in score_history(answers).orderBy("version").collect()]
    at = [DAY + dt.timedelta(minutes=m) for m in (1, 7, 9)]
    assert found == [(1, at[0], at[1], 2, 1), (2, at[1], at[2], 1, 4), (3, at[2], None, 1, 1)]


def test_scorer_agreement_equals_all_combinations(spark):
    rng = random.Random(4)
    given = [(f"/x/C{i}/q.md", m, i, [rng.randint(0, 10), rng.randint(3, 6), 7]) for i in range(12) for m in ("a", "b")]
    found = {r.dimension: r for r in scorer_agreement(_answers(spark, given + [("/x/C0/q.md", "a", 99, (9, 9, 9))])).collect()}
    for place, name in enumerate(("innovativeness", "proactiveness")):
        a, b = ([s[place] for _, m, _, s in given if m == model] for model in "ab")
        apart = sum((x - y) ** 2 for x, y in zip(a, b)) / 12
        chance = sum((x - y) ** 2 for x in a for y in b) / 144
        row = found[name]
        assert row.n == 12 and abs(row.kappa - (1 - apart / chance)) < 1e-9
        assert abs(row.bias - (sum(b) - sum(a)) / 12) < 1e-9 and row.same == sum(x == y for x, y in zip(a, b)) / 12
    assert found["risk_taking"].kappa is None


def _plan(keys, models):
    """The plan call by call."""
    out, minute, day, used = [], 0, {}, {}
    for key in sorted(keys):
        while True:
            free = [(m[2] - day.get(i, 0), m[1] - used.get(i, 0), -m[3], -m[4], i) for i, m in enumerate(models)
                    if m[2] > day.get(i, 0) and m[1] > used.get(i, 0)]
            if free:
                break
            minute, used = minute + 1, {}
            day = {} if minute % 1440 == 0 else day
        best = max(free)[-1]
        day[best], used[best] = day.get(best, 0) + 1, used.get(best, 0) + 1
        out.append((*key, len(out) + 1, minute, models[best][0]))
    return out


def test_plan_equals_placing_calls_one_by_one(spark):
    keys = [(f"C{i % 7}", f"q{i}.md") for i in range(90)]
    pending = spark.createDataFrame(keys + keys[:5], "folder string, file string")
    schema = "name string, requests_per_minute int, requests_per_day int, ranking int, entry_no int"
    for models in ([("a", 3, 10, 1, 1), ("b", 2, 11, 1, 2), ("c", 5, 4, 0, 3), ("off", 0, 9, 0, 4)], [("a", 200, 100, 1, 1), ("b", 2, 99, 1, 2)]):
        found = plan_scoring_run(pending, spark.createDataFrame(models, schema)).orderBy("call_no").collect()
        assert [tuple(r) for r in found] == _plan(keys, models)
    assert plan_scoring_run(pending, spark.createDataFrame([("a", 0, 5, 1, 1)], schema)).count() == 0
    assert plan_scoring_run(pending.limit(0), spark.createDataFrame([("a", 1, 5, 1, 1)], schema)).count() == 0


def test_archive_statuses(spark):
    def files(*given):
        return spark.createDataFrame([(p, bytearray(c), DAY + dt.timedelta(days=d)) for p, c, d in given],
                                     "path string, content binary, modified_at timestamp")
    corpus = files(("/c/A/q1.md", b"one", 0), ("/c/A/q2.md", b"\xff", 0))
    archive = files(("/z/B/q9.md", b"one", 0), ("/z/A/q2.md", b"two", 0), ("/z/B/q1.md", b"", 0), ("/z/B/q2.md", b"\xff", 0),
                    ("/z/C/q1.md", b"new", 0), ("/z/D/q1.md", b"new", 5), ("/y/C/q1.md", b"later", 3), ("/z/D/q2.txt", b"x", 0))
    assert {r.path: (r.status, r.match) for r in archive_statuses(corpus, archive).collect()} == {
        "/z/B/q9.md": ("copy", "/c/A/q1.md"), "/z/A/q2.md": ("known", "/c/A/q2.md"), "/z/B/q1.md": ("unusable", None),
        "/z/B/q2.md": ("unusable", None), "/z/C/q1.md": ("older", "/y/C/q1.md"), "/z/D/q1.md": ("repeat", "/z/C/q1.md"),
        "/y/C/q1.md": ("added", None)}


def test_reconcile_names_each_repair(spark):
    def keys(text, names="folder string, file string"):
        return spark.createDataFrame([(k, "q1.md") for k in text], names)
    links = spark.createDataFrame([("a", "q1"), ("d", "q1"), ("d", "q1")], "symbol string, period string")
    docs = spark.createDataFrame([(k, "q1.md", None if k == "r" else "t") for k in "brsxx"], "folder string, file string, text string")
    found = reconcile_corpus(links, docs, keys("bgls"), keys("ag")).collect()
    assert {r.folder: r.action for r in found} == {"a": "add_to_ledger", "b": "rescore", "d": "download", "g": None, "l": "lost",
                                                   "r": "replace", "s": "rescore", "x": "score"}


def test_project_folder_readers(spark, tmp_path):
    (tmp_path / "c.csv").write_text('SYMBOL,exchange\nNA,NYSE\n"B,C",\n')
    assert {tuple(r) for r in read_company_csv(spark, str(tmp_path / "c.csv")).collect()} in ({("NA", "NYSE"), ("B,C", None)}, {("NA", "NYSE"), ("B,C", "")})
    models = [{"name": n, "requests_per_minute": 1, "requests_per_day": 2, "ranking": 3, "top_k": 4} for n in "ab"]
    for name, content in (("bare", models), ("named", {"models": models})):
        (tmp_path / f"{name}.json").write_text("\n " + json.dumps(content, indent=1))
        found = read_catalog_json(spark, str(tmp_path / f"{name}.json")).orderBy("entry_no").collect()
        assert [tuple(r) for r in found] == [("a", 1, 2, 3, 4, 1), ("b", 1, 2, 3, 4, 2)]
    assert read_ledger_json(spark, str(tmp_path / "none.json")).count() == 0
    for name, content in (("_q1.md", b"x"), (".q2.md", b""), ("q3.txt", b"y")):
        (tmp_path / "tree" / "A B").mkdir(parents=True, exist_ok=True)
        (tmp_path / "tree" / "A B" / name).write_bytes(content)
    found = {r.path.rpartition("/")[2]: bytes(r.content) for r in read_transcript_tree(spark, str(tmp_path / "tree")).collect()}
    assert found == {"_q1.md": b"x", ".q2.md": b""}
