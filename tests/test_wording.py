"""Peers, wording changes, evidence and harmonized scores against brute-force versions; all texts are made up for the tests."""

import math
import random
from collections import Counter

import numpy as np
import pandas as pd
import pytest
import regex

from callcorpus.operators import wording
from callcorpus.operators.answers import first_answers, harmonize_scores, model_leanings
from callcorpus.operators.speakers import SEED_WORDS, evidence_passages, speaker_turns
from test_upkeep import _answers

DOC_DDL = "path string, folder string, file string, text string"
VOCAB = [a + b for a in "bcdfghklmn" for b in ("ab", "éc", "od", "um", "ix", "ap")]


def counts(text):
    return Counter(w.lower() for w in regex.findall(r"\p{L}+", text or ""))


def cosine(a, b):
    length = math.sqrt(sum(x * x for x in a.values()) * sum(x * x for x in b.values()))
    return sum(x * b.get(w, 0) for w, x in a.items()) / length if length else None


def test_wording_changes_moves_calls_not_words(spark):
    docs = spark.createDataFrame([(f"/r/A/q1-{year}.md", "A", f"q1-{year}.md", "growth margin") for year in (2023, 2024)], DOC_DDL)
    plan = wording.wording_changes(docs)._jdf.queryExecution().optimizedPlan().toString()
    assert "Join" in plan and "Generate" not in plan and "Aggregate" not in plan


def test_wording_changes(spark):
    given = [("A", "q1-2023.md", "Growth, growth 7 margin"), ("A", "Q1-2024.md", "margin GROWTH growth"), ("A", "q1-2024.md", "other text"),
             ("A", "q1-2025.md", "growth debt"), ("A", "q2-2025.md", "alone"), ("B", "q1-2023.md", "12 3"), ("B", "q1-2024.md", "new words"),
             ("C", "q1-2023.md", None), ("C", "q1-2024.md", "no earlier text"), ("C", "notes.md", "x"), (None, "q1-2023.md", "x"), (None, "q1-2024.md", "x")]
    docs = spark.createDataFrame([(f"/r/{f}/{n}", f, n, t) for f, n, t in given] + [("/s/A/q1-2023.md", "A", "q1-2023.md", "another root")], DOC_DDL)
    found = {tuple(r)[:3]: tuple(r)[3:] for r in wording.wording_changes(docs).collect()}
    assert found == {("A", 2024, 1): (1.0, 0, 0), ("A", 2025, 1): (pytest.approx(2 / math.sqrt(10)), 1, 1), ("B", 2024, 1): (None, 2, 0)}
    assert wording.wording_changes(docs.limit(0)).count() == 0


@pytest.mark.parametrize("block", [500, 7])
def test_company_peers_equal_all_pairs(spark, monkeypatch, block):
    monkeypatch.setattr(wording, "BLOCK", block)
    monkeypatch.setattr(wording, "WORDS_AT_ONCE", 16)
    rng = random.Random(5)
    texts = {f"S{i:02}": " ".join(rng.choice(VOCAB[i % 5 * 9:][:25]) for _ in range(40)) for i in range(30)}
    texts |= {"TWIN": texts["S03"], "EMPTY": "", "OWN": "nobodyelse"}
    docs = spark.createDataFrame([(f"/r/{s}/q1.md", s, "q1.md", t) for s, t in texts.items()], DOC_DDL)
    tf = {s: counts(t) for s, t in texts.items()}
    df = Counter(w for c in tf.values() for w in c)
    weights = {s: {w: n * math.log(len(texts) / df[w]) for w, n in c.items()} for s, c in tf.items()}
    truth = {}
    for a in texts:
        near = sorted((-round(cosine(weights[a], weights[b]) or 0, 12), b) for b in texts if b != a)
        truth |= {(a, b): -s for s, b in near[:10] if s < 0}
    found = {(r.symbol, r.peer): r.similarity for r in wording.company_peers(docs).collect()}
    assert found == pytest.approx(truth, abs=1e-9) and found["S03", "TWIN"] == pytest.approx(1)
    assert all(found.get((b, a), s) == s for (a, b), s in found.items())
    assert wording.company_peers(docs.limit(0)).count() == 0


def test_blocks_are_multiplied_by_their_common_words(monkeypatch):
    monkeypatch.setattr(wording, "WORDS_AT_ONCE", 1)
    a = pd.DataFrame({"term": [1, 2, 3], "places": [[0, 1], [1], [0]], "weights": [[1.0, 2.0], [3.0], [9.0]]})
    b = pd.DataFrame({"term": [2, 1], "places": [[0], [2, 0]], "weights": [[5.0], [1.0, 4.0]]})
    assert wording._products(a, b, 2, 3).tolist() == [[4, 0, 1], [23, 0, 2]]


def test_evidence_passages(spark):
    rng = random.Random(2)
    seeds = [w for group in SEED_WORDS.values() for w in group]
    texts = {"none": None, "blank": " "}
    for i in range(8):
        said = [" ".join(rng.choices(seeds + VOCAB[:30], k=12)) for _ in range(9)]
        texts[f"p{i}"] = "Demand ahead\n" + "\n".join(f"{rng.choice(['Operator', 'OPERATOR', 'Ann, CFO', 'Bo'])}: {t.upper() if j % 2 else t}" for j, t in enumerate(said))
    turns = speaker_turns(spark.createDataFrame(list(texts.items()), "path string, text string"))
    passages = [(r.path, r.turn, r.text, counts(r.text)) for r in turns.collect() if (r.speaker or "").lower() != "operator"]
    df = Counter(w for *_, c in passages for w in c)
    truth = []
    for path in texts:
        for name, group in SEED_WORDS.items():
            weighed = [(-round(sum((1 + math.log(c[w])) * math.log(len(passages) / df[w]) for w in group if w in c), 6), turn, text)
                       for p, turn, text, c in passages if p == path]
            truth += [(path, name, i + 1, turn, -w, text) for i, (w, turn, text) in enumerate(sorted(weighed)[:3]) if w < 0]
    found = sorted(tuple(r) for r in evidence_passages(turns).collect())
    assert len(found) > 60 and [r[:4] + r[5:] for r in found] == [r[:4] + r[5:] for r in sorted(truth)]
    assert [r[4] for r in found] == pytest.approx([r[4] for r in sorted(truth)], abs=2e-6)
    assert evidence_passages(turns.limit(0)).count() == 0


def test_harmonized_scores_are_the_least_squares(spark):
    rng = random.Random(8)
    given = [(f"/x/C{i}/q.md", m, i, [min(10, rng.randint(0, 7) + lean) for _ in range(3)])
             for i in range(25) for m, lean in (("a", 0), ("b", 2), ("c", 3), ("d", 1)) if rng.random() < 0.5]
    given += [("/x/T1/q.md", "a", 1, (4, 4, 4)), ("/x/T2/q.md", "a", 1, (4, 4, 4)), ("/x/T2/q.md", "a", 2, (9, 9, 9))]
    first = first_answers(_answers(spark, given))
    found = {(r.folder, r.dimension): r for r in harmonize_scores(first, model_leanings(first)).collect()}
    answers = given[:-1]
    folders = sorted({p.split("/")[2] for p, *_ in answers})
    system = np.zeros((len(answers) + 4, len(folders) + 4))
    for i, (path, model, *_) in enumerate(answers):
        system[i, [folders.index(path.split("/")[2]), len(folders) + "abcd".index(model)]] = 1
    system[len(answers):, len(folders):] = np.eye(4)
    for place, name in enumerate(("innovativeness", "proactiveness", "risk_taking")):
        levels = np.linalg.lstsq(system, np.array([s[place] for *_, s in answers] + [0] * 4, float), rcond=None)[0]
        for i, folder in enumerate(folders):
            scores = [s[place] for p, _, _, s in answers if p.split("/")[2] == folder]
            row = found[folder, name]
            assert row.level == pytest.approx(levels[i], abs=6e-5) and row.raw == pytest.approx(np.mean(scores)) and row.n_models == len(scores)
    assert found["T1", "risk_taking"].level == found["T2", "risk_taking"].level
    none = first.limit(0)
    assert harmonize_scores(none, model_leanings(none)).count() == 0
