import hashlib
import math
from collections import defaultdict

import pytest

from callcorpus.llm.vector_codes import compress_vectors, with_label_errors


def plain_codes(rows, parts, entries, rounds):
    """Lloyd's method row by row in whole numbers."""
    kept = sorted((i, [math.floor(1024 * x) for x in v], label) for i, v, label in rows
                  if v and all(x is not None and math.isfinite(x) for x in v))
    width = len(kept[0][1]) // parts
    cut = lambda v, p: v[p * width:(p + 1) * width]
    books = [[cut(v, p) for _, v, _ in kept[:entries]] for p in range(parts)]
    apart = lambda a, b: sum((x - y) ** 2 for x, y in zip(a, b))
    best = lambda v, p: min((apart(cut(v, p), e), i) for i, e in enumerate(books[p]))
    for _ in range(rounds):
        new = []
        for p in range(parts):
            members = defaultdict(list)
            for _, v, _ in kept:
                members[best(v, p)[1]].append(cut(v, p))
            new.append([[sum(c) // len(c) for c in zip(*members[i])] if i in members else e for i, e in enumerate(books[p])])
        books = new
    out, per_label = [], defaultdict(int)
    for i, v, label in kept:
        found = [best(v, p) for p in range(parts)]
        out.append((i, "".join(f"{e:02x}" for _, e in found), sum(d for d, _ in found), label))
        per_label[label] += out[-1][2]
    digest = hashlib.sha256(",".join(str(x) for b in books for e in b for x in e).encode()).hexdigest()
    return sorted((i, code, error, per_label[label], digest) for i, code, error, label in out)


@pytest.mark.parametrize("n, entries, rounds", [(400, 16, 4), (400, 256, 3), (7, 256, 4)])
def test_equals_row_by_row_version(spark, n, entries, rounds):
    import random
    rng = random.Random(n + entries)
    # Vectors made up for the test: clusters, copies of one vector, and unusable ones.
    centres = [[rng.gauss(0, 1) for _ in range(8)] for _ in range(12)]
    rows = [(i, [float(round(c + rng.gauss(0, 0.2), 3)) for c in rng.choice(centres)], rng.choice([None, 1, 2])) for i in range(n)]
    rows += [(1000 + i, [0.25] * 8, 3) for i in range(n // 3)]
    rows += [(-1, None, 1), (-2, [float("nan")] * 8, 1), (-3, [None] + [0.5] * 7, 1), (-4, [float("inf")] + [0.5] * 7, None), (-5, [], 1)]
    df = spark.createDataFrame(rows, "vec_id long, embedding array<double>, label int").repartition(5)
    got = with_label_errors(compress_vectors(df, 4, entries, rounds))
    got = sorted((r.vec_id, r.code, r.error, r.label_error, r.codebooks_sha256) for r in got.collect())
    assert got == plain_codes(rows, 4, entries, rounds)


def test_tables_without_usable_vectors(spark):
    for rows in ([], [(1, None, 1), (2, [float("nan")] * 4, 1)]):
        df = spark.createDataFrame(rows, "vec_id long, embedding array<float>, label int")
        assert with_label_errors(compress_vectors(df)).collect() == []


def test_repeated_rows_and_other_columns(spark):
    rows = [(1, [0.1, 0.2, 0.3, 0.4], 1, "x"), (1, [0.1, 0.2, 0.3, 0.4], 1, "y"), (2, [0.5, 0.6, 0.7, 0.8], None, "z")]
    got = compress_vectors(spark.createDataFrame(rows, "vec_id long, embedding array<float>, label int, code string")).collect()
    assert sorted(r.vec_id for r in got) == [1, 1, 2] and all(r.error == 0 for r in got)
