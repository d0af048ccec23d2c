import random

import pyarrow as pa
import pytest

from callcorpus.llm.decontamination import ItemIndex, find_contamination, least_edits
from callcorpus.llm.words import word_hashes


def edit_distance_to_part(item, passage):
    row = [0] * (len(passage) + 1)
    for i, a in enumerate(item, 1):
        new = [i]
        for j, b in enumerate(passage, 1):
            new.append(min(row[j] + 1, new[-1] + 1, row[j - 1] + (a != b)))
        row = new
    return min(row)


def test_edits_equal_the_distance_table():
    rng = random.Random(1)
    for _ in range(300):
        item, passage = ([rng.randrange(4) for _ in range(n)] for n in (rng.randint(1, 12), rng.randint(1, 20)))
        assert least_edits(item, passage) == edit_distance_to_part(item, passage)


def test_finds_edited_items_and_nothing_else(spark):
    # Items and documents made up for the test.
    rng = random.Random(2)
    word = lambda: "".join(rng.choice("abcdefgh") for _ in range(3))
    items = {i: [word() for _ in range(rng.randint(12, 60))] for i in range(40)}
    docs, expected = [(-1, None), (-2, ""), (-3, "a b")], set()
    for n in range(300):
        text = [word() for _ in range(rng.randint(5, 200))]
        if n % 2:
            i, copy = n % 40, list(items[n % 40])
            for _ in range(rng.randint(0, len(copy) // 5)):
                at, kind = rng.randrange(len(copy)), rng.randrange(3)
                copy[at:at + (kind != 0)] = [word()] * (kind != 1)
            at = rng.choice([0, len(text), rng.randint(0, len(text))])
            text[at:at] = copy
            expected.add((n, i))
        docs.append((n, " ".join(text).upper()))
    bench = [(i, " ".join(t)) for i, t in items.items()] + [(90, None), (91, ""), (92, "abc abc")]
    df = spark.createDataFrame([(i, t, i) for i, t in docs], "doc_id long, text string, item_id long")
    for size in (20_000, 15):
        got = {(r.doc_id, r.item_id) for r in find_contamination(
            df, spark.createDataFrame(bench, "item_id long, text string"), items_per_pass=size).collect()}
        assert got <= expected and len(got) >= 0.98 * len(expected)


def test_finds_long_items_among_many_short_ones(spark):
    # Items and documents made up for the test; each document holds a copy with the most edits allowed.
    rng = random.Random(3)
    word = lambda: "".join(rng.choice("abcdefgh") for _ in range(5))
    items = [[word() for _ in range(8 if i % 10 else (59, 200)[i // 10 % 2])] for i in range(2000)]
    docs = []
    for i in range(0, 2000, 10):
        copy = list(items[i])
        for _ in range(len(copy) // 5):
            at, kind = rng.randrange(len(copy)), rng.randrange(3)
            copy[at:at + (kind != 0)] = [word()] * (kind != 1)
        docs.append((i, " ".join([word() for _ in range(30)] + copy + [word() for _ in range(30)])))
    bench = spark.createDataFrame([(i, " ".join(t)) for i, t in enumerate(items)], "item_id long, text string")
    found = {(r.doc_id, r.item_id) for r in find_contamination(spark.createDataFrame(docs, "doc_id long, text string"), bench).collect()}
    for length in (59, 200):
        asked = {(i, i) for i, _ in docs if len(items[i]) == length}
        assert len(asked & found) >= 0.98 * len(asked)


def test_empty_tables(spark):
    docs = spark.createDataFrame([(1, "a b c d")], "doc_id long, text string")
    items = spark.createDataFrame([], "item_id long, text string")
    assert find_contamination(docs, items).collect() == []
    assert find_contamination(docs.limit(0), spark.createDataFrame([(1, "a b c d")], items.schema)).collect() == []


@pytest.mark.parametrize("size", [15, 59, 200])
def test_copies_with_the_most_edits_are_found(size):
    # Items and their edited copies are made up for the test.
    rng = random.Random(size)
    word = lambda: "".join(rng.choice("abcdefghij") for _ in range(6))
    items = [[word() for _ in range(size)] for _ in range(300)]
    texts = []
    for item in items:
        copy = list(item)
        for _ in range(size // 5):
            at, kind = rng.randrange(len(copy)), rng.randrange(3)
            copy[at:at + (kind != 0)] = [word()] * (kind != 1)
        texts.append(" ".join([word() for _ in range(30)] + copy + [word() for _ in range(30)]))
    index = ItemIndex(list(range(300)), pa.array(" ".join(i) for i in items), 0.99)
    found = [(t, i) for t, i, _, _ in index.search(*word_hashes(pa.array(texts)))]
    assert all(t == i for t, i in found) and len(set(found)) >= 0.99 * 300
