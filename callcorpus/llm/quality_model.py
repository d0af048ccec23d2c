"""Scores the quality of texts by a linear model over word and character n-grams, learnt from labelled documents."""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, functions as F

from callcorpus.llm.words import mix, shingle_hashes, small_slices, text_bytes, word_hashes
from callcorpus.sources.tables import read_table

BUCKETS = 1 << 18  # places that n-grams are hashed to
LEARNT_ROWS = 12_000  # labelled documents that the model is fitted to, at most
SMOOTHING = 1.0  # added to the count of every n-gram in both classes
PASSES, COST = 8, 1.0  # of the fit over its documents, and of a document on the wrong side of the margin

# Letters and digits count by their kind; other characters up to code 127 as they are.
_KIND = np.arange(256, dtype=np.uint64)
_KIND[[9, 11, 12, 13]] = 32
_KIND[48:58] = 48
_KIND[65:91] = 65
_KIND[97:123] = 97
_KIND[128:] = 97


def text_features(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The places of every text's distinct n-grams, and each text's first one in that list.

    N-grams are words, pairs of words, runs of four kinds of characters, and runs of three words
    that say which of them repeat the word before.
    """
    data, offsets = text_bytes(texts)
    words, first = word_hashes(texts)
    kinds = _KIND[data]
    runs, run_first = shingle_hashes(kinds, offsets, 4)
    again = np.r_[False, words[1:] == words[:-1]][:len(words)].astype(np.uint64)
    again[first[:-1][first[:-1] < len(words)]] = 0
    lists = [(words, first), shingle_hashes(words, first, 2), (runs, run_first), shingle_hashes(again, first, 3)]
    keys = []
    for salt, (hashes, starts) in enumerate(lists):
        place = mix(hashes + np.uint64(salt)) % np.uint64(BUCKETS)
        keys.append(np.repeat(np.arange(len(texts), dtype=np.uint64), np.diff(starts)) * np.uint64(BUCKETS) + place)
    found = np.unique(np.concatenate(keys)).astype(np.int64)
    return found % BUCKETS, np.searchsorted(found, np.arange(len(texts) + 1) * BUCKETS)


def class_ratios(places: np.ndarray, first: np.ndarray, good: np.ndarray) -> np.ndarray:
    """The log of how much more often each n-gram stands in good documents than in bad ones."""
    label = np.repeat(good, np.diff(first))
    counts = [np.bincount(places[label == side], minlength=BUCKETS) + SMOOTHING for side in (True, False)]
    return np.log(counts[0] / counts[0].sum()) - np.log(counts[1] / counts[1].sum())


def fit_hinge(places: np.ndarray, first: np.ndarray, good: np.ndarray, ratios: np.ndarray) -> np.ndarray:
    """Weights of a linear model with hinge loss, by dual coordinate descent over n-grams scaled by ``ratios``.

    The last weight is the constant. Each document has a multiplier between 0 and its cost, and a step sets
    one of them to its best value while the others stand still. The rarer class costs more, so that both weigh the same.
    """
    rng, n = np.random.default_rng(3), len(good)
    sign = np.where(good, 1.0, -1.0)
    most = COST * n / 2 / np.where(good, max(1, good.sum()), max(1, n - good.sum()))
    # Texts of every length weigh the same: each row is scaled to length one.
    norm = np.sqrt(np.maximum(1e-12, np.add.reduceat(np.r_[ratios[places]**2, 0], np.minimum(first[:-1], len(places))) * (np.diff(first) > 0)))
    weights, constant, dual = np.zeros(BUCKETS), 0.0, np.zeros(n)
    rows = [places[a:b] for a, b in zip(first, first[1:])]
    values = [ratios[r] / s for r, s in zip(rows, norm)]
    for _ in range(PASSES):
        for i in rng.permutation(n).tolist():
            row, x = rows[i], values[i]
            slope = sign[i] * (weights[row] @ x + constant) - 1
            new = min(max(dual[i] - slope / (2.0 if len(row) else 1.0), 0.0), most[i])
            if new != dual[i]:
                step = (new - dual[i]) * sign[i]
                weights[row] += step * x
                constant += step
                dual[i] = new
    return np.r_[weights, constant]


class QualityModel(NamedTuple):
    """What scoring needs: n-gram ratios, weights with the constant last, and the slope and offset of the score's curve."""

    ratios: np.ndarray
    weights: np.ndarray
    slope: float
    offset: float

    def margins(self, places: np.ndarray, first: np.ndarray) -> np.ndarray:
        """How far each text lies on the good side."""
        sums = lambda v: np.diff(np.r_[0.0, np.cumsum(v)][first])
        norm = np.sqrt(np.maximum(1e-12, sums(self.ratios[places]**2)))
        return sums((self.weights[:-1] * self.ratios)[places]) / norm + self.weights[-1]

    def scores(self, texts: pa.Array) -> np.ndarray:
        return 1 / (1 + np.exp(-np.clip(self.slope * self.margins(*text_features(texts)) + self.offset, -500, 500)))


def score_curve(margin: np.ndarray, good: np.ndarray) -> tuple[float, float]:
    """Slope and offset of the logistic curve that gives the share of good documents at each margin.

    Aims are kept off 0 and 1 by one imagined document of each class, so that well parted classes get a finite slope.
    """
    aim = np.where(good, (good.sum() + 1) / (good.sum() + 2), 1 / ((~good).sum() + 2))
    x, found = np.stack([margin, np.ones(len(margin))], axis=1), np.zeros(2)
    loss = lambda at: np.logaddexp(0, x @ at).sum() - aim @ (x @ at) + 1e-6 * at @ at
    for _ in range(100):
        share = 1 / (1 + np.exp(-np.clip(x @ found, -500, 500)))
        slope = x.T @ (share - aim) + 2e-6 * found
        step = np.linalg.solve((x * (share * (1 - share))[:, None]).T @ x + 2e-6 * np.eye(2), slope)
        while loss(found - step) > loss(found) and np.abs(step).max() > 1e-9:
            step /= 2
        found = found - step
        if np.abs(step).max() < 1e-9:
            break
    return float(found[0]), float(found[1])


def learn(rows: list[np.ndarray], good: np.ndarray) -> QualityModel:
    """A model from the n-gram places of labelled texts; every fifth text only serves to set the score's curve."""
    part = lambda mask: (np.concatenate([np.zeros(0, np.int64), *(rows[i] for i in np.flatnonzero(mask))]),
                         np.r_[0, np.cumsum([len(rows[i]) for i in np.flatnonzero(mask)], dtype=np.int64)].astype(np.int64), good[mask])
    spared = np.arange(len(good)) % 5 == 4
    places, first, label = part(~spared)
    ratios = class_ratios(places, first, label)
    model = QualityModel(ratios, fit_hinge(places, first, label, ratios), 1.0, 0.0)
    places, first, label = part(spared if spared.any() else ~spared)
    slope, offset = score_curve(model.margins(places, first), label)
    return model._replace(slope=max(0.0, slope), offset=offset)


def fit_quality_model(documents: DataFrame, labels: DataFrame, most: int = LEARNT_ROWS) -> QualityModel:
    """Learn from ``documents`` (doc_id, text) what ``labels`` (doc_id, quality) marks with 1.

    At most ``most`` labelled documents are used, chosen by a hash of doc_id. Their n-grams are gathered
    in one task. Labels that are null count as missing; of rows with one doc_id, one is used.
    """
    chosen = (labels.where("quality is not null and doc_id is not null").groupBy("doc_id").agg(F.max("quality").alias("quality"))
              .orderBy(F.xxhash64("doc_id"), "doc_id").limit(most))

    def features(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in small_slices(batches):
            places, first = text_features(part.column("text"))
            yield pa.RecordBatch.from_arrays([part.column("doc_id"), part.column("quality"), pa.ListArray.from_arrays(
                pa.array(first.astype(np.int32)), pa.array(places.astype(np.int32)))], names=["doc_id", "quality", "places"])

    def fit(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = sorted((i, q, p) for batch in batches for i, q, p in zip(
            batch.column("doc_id").to_pylist(), batch.column("quality").to_pylist(), map(lambda p: p.values.to_numpy(), batch.column("places"))))
        rows = sorted(rows, key=lambda r: mix(np.uint64([r[0] % 2**64]))[0])
        model = learn([p.astype(np.int64) for _, _, p in rows], np.array([q == 1 for _, q, _ in rows], bool))
        yield pa.RecordBatch.from_pydict({"ratios": [model.ratios.tobytes()], "weights": [model.weights.tobytes()],
                                          "slope": [model.slope], "offset": [model.offset]})

    known = documents.select("doc_id", "text").join(F.broadcast(chosen), "doc_id").dropDuplicates(["doc_id"])
    fitted = (known.mapInArrow(features, "doc_id long, quality int, places array<int>").repartition(1)
              .mapInArrow(fit, "ratios binary, weights binary, slope double, offset double").first())
    return QualityModel(np.frombuffer(fitted["ratios"]), np.frombuffer(fitted["weights"]), fitted["slope"], fitted["offset"])


def score_documents(documents: DataFrame, model: QualityModel) -> DataFrame:
    """doc_id, score for every row of ``documents`` (doc_id, text): between 0 and 1, the higher the better.

    Whole texts are scored; null and empty ones get the score of a text without n-grams.
    """
    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in small_slices(batches):
            yield pa.RecordBatch.from_arrays([part.column("doc_id"), pa.array(model.scores(part.column("text")))], names=["doc_id", "score"])
    return documents.select("doc_id", "text").mapInArrow(score, "doc_id long, score double")


def scored_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quality scores of all documents by a model that never saw the labels of one in five of them."""
    documents, labels = (read_table(spark, data_dir, name) for name in ("documents", "labels"))
    held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 5 == 0
    model = fit_quality_model(documents, labels.where(~held_out))
    return score_documents(documents, model).select(
        "doc_id", held_out.alias("held_out"), "score", (F.col("score") >= 0.3).cast("int").alias("predicted"))
