import random

import numpy as np
import pytest

from callcorpus.llm import jaccard_join
from callcorpus.llm.signature_tree import link_families


def brute_force(docs, words, percent):
    """Components by comparing every pair of shingle sets."""
    sets = {}
    for i, text in docs:
        w = (text or "").encode().translate(bytes(b + 32 if 65 <= b <= 90 else b for b in range(256))).split()
        sets[i] = {tuple(w[p:p + words]) for p in range(max(1, len(w) - words + 1))} if w else set()
    parent = {i: i for i, _ in docs}

    def find(i):
        while parent[i] != i:
            i = parent[i]
        return i
    ids = sorted(parent)
    for n, i in enumerate(ids):
        for j in ids[n + 1:]:
            shared = len(sets[i] & sets[j])
            if shared and 100 * shared >= percent * len(sets[i] | sets[j]):
                a, b = sorted((find(i), find(j)))
                parent[b] = a
    return {i: (len(sets[i]), find(i)) for i in ids}


def made_up_documents():
    """Families of edited copies with chains between them, and odd texts, made up for the test."""
    rng = random.Random(3)
    word = lambda: "".join(rng.choice("abcdeé") for _ in range(4))
    docs = []
    for _ in range(25):
        text = [word() for _ in range(rng.randint(20, 120))]
        for _ in range(rng.randint(1, 9)):
            docs.append(" ".join(text))
            text[rng.randrange(len(text))] = word()
    docs += [None, "", " \n\t", "one", "ONE", "one two", "two one", "É a b c", "é a b c", "long " * 30000]
    rng.shuffle(docs)
    return [(i * 3, t) for i, t in enumerate(docs)]


@pytest.mark.parametrize("words, percent, block", [(3, 90, 4000), (5, 80, 4000), (3, 90, 3)])
def test_components_equal_brute_force(spark, words, percent, block):
    docs = made_up_documents()
    df = spark.createDataFrame([(i, t, "x") for i, t in docs], "doc_id long, text string, cluster string")
    got = {r.doc_id: (r.n_shingles, r.component_id)
           for r in jaccard_join.similar_documents(df, words, percent, block).collect()}
    assert got == brute_force(docs, words, percent)


def test_no_documents(spark):
    df = spark.createDataFrame([], "doc_id long, text string")
    assert jaccard_join.similar_documents(df).collect() == []


def test_tree_finds_every_family():
    rng = np.random.default_rng(1)
    sets = []
    for _ in range(60):
        base = rng.integers(0, 2**63, rng.integers(1, 200), dtype=np.uint64)
        for _ in range(10):
            keep = base[rng.random(len(base)) > 0.05]
            sets.append(np.unique(np.r_[keep, rng.integers(0, 2**63, 2, dtype=np.uint64)]))
    family = np.arange(len(sets))
    changed = True
    while changed:
        changed = False
        for i in range(len(sets)):
            for j in range(i):
                if family[i] != family[j]:
                    shared = len(np.intersect1d(sets[i], sets[j]))
                    if 100 * shared >= 80 * (len(sets[i]) + len(sets[j]) - shared):
                        family[family == max(family[i], family[j])] = min(family[i], family[j])
                        changed = True
    assert (link_families(sets, 80) == family).all()
