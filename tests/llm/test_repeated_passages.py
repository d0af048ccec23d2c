import random
from itertools import permutations

import numpy as np
import pyarrow as pa

from callcorpus.llm import repeated_passages
from callcorpus.llm.repeated_passages import _join_intervals, compact_windows, find_repeated_passages


def test_windows_cover_every_long_stretch_once():
    rng = np.random.default_rng(1)
    for _ in range(30):
        values = rng.integers(0, 30, 40)
        values = values.astype(np.uint64) << np.uint64(40)
        text, *windows = compact_windows(np.r_[values[:5], values], np.array([0, 5, 45]), 7).tolist()
        windows = list(zip(*windows))
        assert set(text) == {1}
        for i in range(40):
            for j in range(i + 6, 40):
                holds = [w for w in windows if w[0] <= i <= w[1] <= j <= w[2]]
                assert [w[1] for w in holds] == [i + values[i:j + 1].argmin()]


def test_regions_do_not_depend_on_the_order_of_windows():
    windows = [dict(zip("123456", w)) for w in [(20, 25, 30, 20, 25, 30), (4, 6, 9, 5, 7, 10), (4, 7, 49, 5, 8, 50)]]
    results = {str(next(_join_intervals(5)([pa.RecordBatch.from_pylist([{"a": 1, "b": 2, "windows": list(order)}])])).to_pylist())
               for order in permutations(windows)}
    assert len(results) == 1


def test_finds_shared_passages_only(spark):
    # Documents and passages made up for the test.
    rng = random.Random(4)
    word = lambda: "".join(rng.choice("abcdefgh") for _ in range(4))
    text = lambda n: [word() for _ in range(n)]
    passages = [text(rng.randint(60, 150)) for _ in range(12)]
    docs, holders = {-1: None, -2: "", -3: "a b c", -4: " ".join(text(3000))}, {}
    for i in range(150):
        body = text(rng.randint(0, 200))
        if i % 2:
            p, at = i % 24 // 2, rng.randint(0, len(body))
            copy = list(passages[p])
            if i % 3 == 0:
                copy[len(copy) // 2] = word()
            body[at:at] = copy
            holders.setdefault(p, []).append((i, at, len(copy)))
        docs[i] = " ".join(body)
    docs[200] = docs[201] = " ".join(text(70))
    df = spark.createDataFrame([(i, t, 1) for i, t in docs.items()], "doc_id long, text string, place int")
    got = {}
    for r in find_repeated_passages(df).collect():
        got.setdefault(r.doc_id, []).append(r)
    assert set(got) == {i for held in holders.values() for i, _, _ in held[1:]} | {201}
    for held in holders.values():
        for i, at, n in held[1:]:
            assert any(r.start_word <= at + 5 and r.start_word + r.n_words >= at + n - 5 for r in got[i])
            assert all(at - 10 <= r.start_word and r.start_word + r.n_words <= at + n + 10 for r in got[i])


def test_holders_meet_whatever_earlier_documents_share_with_them(spark):
    # Made up for the test: ten earlier versions with a word changed every 22 words, then two exact copies.
    rng = random.Random(5)
    word = lambda: "".join(rng.choice("abcdefgh") for _ in range(5))
    docs = []
    for p in range(30):
        passage = [word() for _ in range(120)]
        for v in range(12):
            copy = [word() if v < 10 and i % 22 == (7 * v) % 22 else w for i, w in enumerate(passage)]
            docs.append((p * 100 + v, " ".join([word() for _ in range(20)] + copy + [word() for _ in range(20)])))
    found = find_repeated_passages(spark.createDataFrame(docs, "doc_id long, text string")).collect()
    assert {r.doc_id for r in found} >= {p * 100 + 11 for p in range(30)}


def test_chains_of_versions_keep_their_links(spark):
    # Made up for the test: in each chain the second text is like the first, and the third only like the second.
    rng = random.Random(6)
    word = lambda: "".join(rng.choice("abcdefgh") for _ in range(5))
    docs = []
    for p in range(100):
        first = [word() for _ in range(90)]
        second = [word() if i % 45 == 20 else w for i, w in enumerate(first)]
        third = [word() if i % 45 == 43 else w for i, w in enumerate(second)]
        docs += [(10 * p + v, " ".join([word() for _ in range(20)] + text + [word() for _ in range(20)])) for v, text in enumerate((first, second, third))]
    found = {r.doc_id for r in find_repeated_passages(spark.createDataFrame(docs, "doc_id long, text string")).collect()}
    assert len(found & {10 * p + 2 for p in range(100)}) >= 99


def test_a_passage_repeated_inside_a_text_costs_no_rounds(spark):
    # Made up for the test.
    rng = random.Random(7)
    word = lambda: "".join(rng.choice("abcdefgh") for _ in range(5))
    passage = " ".join(word() for _ in range(30))
    docs = [(i, " ".join(f"{passage} {word()}" for _ in range(500))) for i in range(3)]
    tables = set()
    original = repeated_passages.store
    def counted(df, job):
        tables.add((job, len(tables)))
        return original(df, job)
    repeated_passages.store = counted
    try:
        find_repeated_passages(spark.createDataFrame(docs, "doc_id long, text string")).collect()
    finally:
        repeated_passages.store = original
    assert sum(job == "passage-keys" for job, _ in tables) <= 5


def test_empty_table(spark):
    assert find_repeated_passages(spark.createDataFrame([], "doc_id long, text string")).collect() == []
