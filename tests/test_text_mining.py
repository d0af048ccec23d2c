import glob
import os
import random

from callcorpus.functions.text import word_counts
from callcorpus.operators import text_mining as tm
from callcorpus.session import shared_dir

DOC_DDL = "path string, folder string, file string, text string"

# Made-up call text for the tests.
VOCAB = ("revenue margin growth market product launch pilot risk debt expansion region customer demand "
         "supply pricing outlook guidance capital plant software team partner quarter cash").split()


def text(seed, n=60):
    rng = random.Random(seed)
    return " ".join(rng.choice(VOCAB) + str(rng.randint(0, 50)) for _ in range(n))


def shingles(t, k=5):
    import regex
    w = [x.lower() for x in regex.findall(r"\p{L}+", t)]
    return {" ".join(w[i:i + k]) for i in range(len(w) - k + 1)}


def test_near_duplicates_against_brute_force(spark):
    # Ten made-up texts, lightly edited copies of some, one exact copy and one short text.
    base = [text(i) for i in range(10)]
    edited = []
    for i in range(4):
        w = base[i].split()
        w[10 + i] = "changed"
        edited.append(" ".join(w))
    corpus = base + edited + [base[0], "too short text"]
    data = [(f"/r/S{i}/q1-2024.md", f"S{i}", "q1-2024.md", t) for i, t in enumerate(corpus)]
    got = {(a, b): s for a, b, s in tm.near_duplicate_transcripts(spark.createDataFrame(data, DOC_DDL)).collect()}
    truth = {}
    for i in range(len(data)):
        for j in range(len(data)):
            a, b = data[i][0], data[j][0]
            sa, sb = shingles(data[i][3]), shingles(data[j][3])
            if a < b and sa and sb:
                truth[(a, b)] = len(sa & sb) / len(sa | sb)
    for pair, sim in got.items():
        assert truth[pair] >= 0.7 and abs(truth[pair] - sim) <= 0.1
    wanted = [p for p, j in truth.items() if j >= 0.8]
    assert wanted and sum(p in got for p in wanted) >= 0.95 * len(wanted)


def test_calls_that_share_set_phrases_are_not_kept_as_candidates(spark):
    # Made-up calls: a third of every text is the same opening.
    opening = text(99, 30)
    data = [(f"/r/S{i}/q1-2024.md", f"S{i}", "q1-2024.md", f"{opening} {text(i, 70)}") for i in range(150)]
    assert tm.near_duplicate_transcripts(spark.createDataFrame(data, DOC_DDL)).count() == 0
    kept = max(glob.glob(f"{shared_dir(spark).removeprefix('file:')}/callcorpus/near-duplicate-candidates/*"), key=os.path.getmtime)
    assert spark.read.schema("ra string, rb string").parquet(kept).count() == 0


def test_surrogate_model_learns_from_words(spark):
    rng = random.Random(3)
    docs, scores = [], []
    for i in range(120):
        level = rng.randint(0, 10)
        body = " ".join(["bold"] * level + ["steady"] * (10 - level) + [rng.choice(VOCAB) for _ in range(10)])
        docs.append((f"/r/S{i}/q1-2024.md", f"S{i}", "q1-2024.md", body))
        scores.append((f"S{i}", "q1-2024.md", level, level, level))
    d = spark.createDataFrame(docs, DOC_DDL)
    s = spark.createDataFrame(scores, "folder string, file string, innov_score int, proact_score int, risk_score int")
    train, held = s.where("folder < 'S8'"), s.where("folder >= 'S8'")
    pred = tm.score_surrogate_model(d, train, held.select("folder", "file"))
    joined = pred.join(held, ["folder", "file"]).collect()
    assert joined
    mae = sum(abs(r.pred_innov - r.innov_score) for r in joined) / len(joined)
    assert mae < 1.5


def test_topic_clusters_cover_every_document(spark):
    docs = spark.createDataFrame([(f"/r/S{i}/q1.md", f"S{i}", "q1.md", text(i % 3, 80)) for i in range(12)], DOC_DDL)
    out = tm.transcript_topic_clusters(docs, k=3).collect()
    assert len(out) == 12 and all(r.cluster_terms for r in out)
    by_text = {}
    for r in out:
        by_text.setdefault(int(r.folder[1:]) % 3, set()).add(r.cluster)
    assert all(len(c) == 1 for c in by_text.values())


def test_words_are_counted_within_each_text(spark):
    texts = ["b a b, B", "", "...", "one", None, "x y x z z z"]
    docs = spark.createDataFrame([(2024, 1, f"p{i}", t) for i, t in enumerate(texts)], "year int, quarter int, path string, text string")
    got = {r.path: r.c and [tuple(c) for c in r.c] for r in docs.select("path", word_counts("text").alias("c")).collect()}
    assert got == {"p0": [("a", 1), ("b", 3)], "p1": [], "p2": [], "p3": [("one", 1)], "p4": None, "p5": [("x", 2), ("y", 1), ("z", 3)]}
    # One grouping, by quarter and word: none holds every document's words.
    plan = tm.term_document_frequency(docs)._jdf.queryExecution().executedPlan().toString()
    assert plan.split("== Initial Plan ==")[0].count("Exchange hashpartitioning") == 1
