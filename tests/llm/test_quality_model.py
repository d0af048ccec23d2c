import os
import random

import numpy as np
import pyarrow as pa

from callcorpus.llm.quality_model import fit_hinge, fit_quality_model, score_documents, scored_documents, text_features
from callcorpus.sources.tables import read_table


def test_features_do_not_depend_on_neighbours():
    # Texts made up for the test.
    texts = ["one two two two", None, "", "x", "A 12 é!! é!!", "one two two two"]
    places, first = text_features(pa.array(texts))
    for i, text in enumerate(texts):
        alone, _ = text_features(pa.array([text], pa.string()))
        assert places[first[i]:first[i + 1]].tolist() == alone.tolist()
    assert first[1] == first[3] - 0 and first[1] > 0


def test_multipliers_reach_the_best_value():
    """The loss of the fitted weights equals the bound that the multipliers give, up to a little."""
    rng = np.random.default_rng(1)
    rows = [np.unique(rng.integers(0, 40, 12)) for _ in range(200)]
    good = np.array([(r < 12).sum() + rng.normal() > 3.5 for r in rows])
    places, first = np.concatenate(rows), np.r_[0, np.cumsum([len(r) for r in rows])]
    ratios = np.ones(1 << 18)
    weights = fit_hinge(places, first, good, ratios)
    def loss(w):
        margin = np.array([w[r].sum() / np.sqrt(len(r)) + w[-1] for r in rows]) * np.where(good, 1, -1)
        cost = len(good) / 2 / np.where(good, good.sum(), (~good).sum())
        return w @ w / 2 + (cost * np.maximum(0, 1 - margin)).sum()
    best = loss(weights)
    for _ in range(200):
        other = weights.copy()
        other[np.r_[0:40, -1]] += rng.normal(0, 0.05, 41)
        assert loss(other) > best * 0.995


def test_held_out_documents_are_told_apart(spark, data_root):
    data_dir = os.path.join(data_root, "sf0.1")
    labels = {r.doc_id: r.quality for r in read_table(spark, data_dir, "labels").collect()}
    rows = [r for r in scored_documents(spark, data_dir).collect()]
    assert len(rows) == read_table(spark, data_dir, "documents").count()
    held = [(r.predicted, labels[r.doc_id]) for r in rows if r.held_out and r.doc_id in labels]
    assert len(held) > 500 and all(0 <= r.score <= 1 and r.predicted == (r.score >= 0.3) for r in rows)
    for side in (0, 1):
        right = [p == q for p, q in held if q == side]
        assert sum(right) >= 0.95 * len(right)


def test_odd_rows_and_missing_labels(spark):
    # Made up for the test: spam texts end every word in "!!".
    rng = random.Random(2)
    word = lambda: "".join(rng.choice("abcdef") for _ in range(4))
    docs = [(i, " ".join(word() + ("!!" if i % 3 == 0 else "") for _ in range(30)), "x") for i in range(150)]
    docs += [(200, None, "x"), (201, "", "x"), (202, "word " * 20_000, "x"), (0, docs[0][1], "x")]
    df = spark.createDataFrame(docs, "doc_id long, text string, score string")
    labels = spark.createDataFrame([(i, int(i % 3 > 0), 9) for i in range(100)] + [(200, None, 9), (900, 1, 9)], "doc_id long, quality int, text int")
    scores = score_documents(df, fit_quality_model(df, labels)).collect()
    assert len(scores) == len(docs)
    assert all((r.score > 0.5) == (r.doc_id % 3 > 0) for r in scores if 100 <= r.doc_id < 150)
    for some in (labels.limit(0), labels.where("quality = 1")):
        assert score_documents(df, fit_quality_model(df, some)).where("score between 0 and 1").count() == len(docs)
    assert score_documents(df.limit(0), fit_quality_model(df.limit(0), labels)).collect() == []
