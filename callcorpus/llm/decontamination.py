"""Finds benchmark items, also slightly edited ones, inside documents."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, functions as F

from callcorpus.llm.words import mix, shingle_hashes, small_slices, word_hashes
from callcorpus.sources.tables import read_table

GRAM = 3
ITEMS_PER_PASS = 20_000  # items that one pass over the documents carries to every task
SAMPLED = 3  # embedding positions in one hash key
RECALL = 0.99
PART_WORDS = 30  # longer items are looked for by parts of at most this length
TRIED = 1000  # edited copies that tell how many keys items of one length need


def allowed_edits(n_words):
    """Word edits up to which a passage still counts as the item: a fifth of its words."""
    return np.where(np.asarray(n_words) < 6, 0, np.asarray(n_words) // 5)


def embedding_keys(words: np.ndarray, starts: np.ndarray, ends: np.ndarray, size: int, repetition: int) -> np.ndarray:
    """A hash of sampled positions of the random-walk embedding of each window of ``size`` words.

    Windows begin at ``starts``; beyond ``ends``, the ends of their texts, they hold nothing.

    The walk writes the word it stands on three times ``size`` times over. Before each step a
    random bit, drawn by position and word, says whether it moves on. Two windows a few edits
    apart soon walk in step again, so their outputs differ in few positions. The key is 0 where the
    walk was over before all sampled positions; it then says nothing.
    """
    rng = np.random.default_rng([size, repetition])
    sampled = set(rng.choice(2 * size, SAMPLED, replace=False).tolist())
    salts = rng.integers(1, 2**63, 3 * size, dtype=np.uint64)
    at, key = np.zeros(len(starts), np.int64), np.full(len(starts), size * 1000 + repetition, np.uint64)
    anything = np.zeros(len(starts), bool)
    for step in range(max(sampled) + 1):
        word = np.where((at < size) & (starts + at < ends), words[np.minimum(starts + at, len(words) - 1)], np.uint64(0))
        if step in sampled:
            key = mix(key ^ word)
            anything |= word != 0
        at += ((word ^ salts[step]) * np.uint64(0x9E3779B97F4A7C15) >> np.uint64(63)).astype(np.int64)
    return np.where(anything, key, np.uint64(0))


def least_edits(item: list[int], passage: list[int]) -> int:
    """The smallest word edit distance between ``item`` and any part of ``passage``.

    Columns of the distance table are kept as bit vectors of their upward and downward steps.
    """
    full, top, places = (1 << len(item)) - 1, 1 << (len(item) - 1), {}
    for i, w in enumerate(item):
        places[w] = places.get(w, 0) | 1 << i
    up, down, here, best = full, 0, len(item), len(item)
    for w in passage:
        equal = places.get(w, 0)
        level = (((equal & up) + up) ^ up) | equal
        rise, fall = down | (full & ~(level | up)), up & level
        here += bool(rise & top) - bool(fall & top)
        rise, fall, steep = rise << 1 & full, fall << 1 & full, equal | down
        up, down = fall | (full & ~(steep | rise)), rise & steep
        best = min(best, here)
    return best


class ItemIndex:
    """Benchmark items as word hashes, with the word grams and embedding keys of their parts.

    Of a copy's parts, at least one has no more than its own share of the allowed edits. So items of any
    length are found by their parts, and then compared in full.
    """

    def __init__(self, item_ids: list, texts: pa.Array, recall: float):
        words, first = word_hashes(texts)
        sizes = np.diff(first)
        keep = np.flatnonzero(sizes >= GRAM)
        self.ids = [item_ids[i] for i in keep]
        self.items = [words[first[i]:first[i + 1]] for i in keep]
        if not len(keep):
            return
        parts = -(-sizes[keep] // PART_WORDS)
        self.item = np.repeat(np.arange(len(keep)), parts)
        number, size = np.arange(len(self.item)) - np.repeat(np.cumsum(parts) - parts, parts), sizes[keep][self.item]
        self.offset = number * size // parts[self.item]
        self.sizes = (number + 1) * size // parts[self.item] - self.offset
        owner = np.repeat(np.arange(len(self.item)), self.sizes - GRAM + 1)
        place = np.concatenate([np.arange(n - GRAM + 1) for n in self.sizes])
        flat, together = np.r_[0, np.cumsum(self.sizes)], np.concatenate(self.items)
        grams, _ = shingle_hashes(together, flat, GRAM)
        order = np.argsort(grams, kind="stable")
        self.grams, self.owner, self.place = grams[order], owner[order], place[order]
        self.repetitions = {n: self._repetitions(n, recall) for n in np.unique(self.sizes).tolist()}
        needed = np.array([self.repetitions[n] for n in self.sizes.tolist()])
        self.keys = []
        for r in range(needed.max()):
            held = np.flatnonzero(needed > r)
            keys = np.zeros(len(held), np.uint64)
            for size in np.unique(self.sizes[held]):
                of = np.flatnonzero(self.sizes[held] == size)
                at = flat[held[of]]
                keys[of] = embedding_keys(together, at, at + size, int(size), r)
            order = np.argsort(keys, kind="stable")
            self.keys.append((keys[order], held[order]))

    def _repetitions(self, size: int, recall: float) -> int:
        """Enough keys to find the asked share of copies of ``size`` words with the most edits allowed.

        Random copies are looked for with the very keys that the search uses.
        """
        rng = np.random.default_rng([7, size])
        items = rng.integers(1, 2**63, (TRIED, size), dtype=np.uint64)
        copies = np.zeros_like(items)
        for item, row in zip(items, copies):
            copy = item.tolist()
            for _ in range(int(allowed_edits(size))):
                at, kind = int(rng.integers(len(copy))), int(rng.integers(3))
                copy[at:at + (kind != 0)] = [int(rng.integers(2**63))] * (kind != 1)
            row[:len(copy)] = copy[:size]
        starts, missed, r = np.arange(TRIED) * size, np.ones(TRIED, bool), 0
        while missed.mean() > (1 - recall) / 2:  # half, as the copies are only a sample
            one, other = (embedding_keys(x.ravel(), starts, starts + size, size, r) for x in (items, copies))
            missed &= (one != other) | (one == 0)
            r += 1
        return r

    def _ranges(self, sorted_keys: np.ndarray, keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Every (index into keys, index into sorted_keys) of equal values."""
        low, high = np.searchsorted(sorted_keys, keys), np.searchsorted(sorted_keys, keys, side="right")
        found = np.repeat(np.arange(len(keys)), high - low)
        return found, np.arange(len(found)) - np.repeat(np.cumsum(high - low) - high, high - low)

    def search(self, words: np.ndarray, first: np.ndarray) -> Iterator[tuple[int, int, int, int]]:
        """(text, item, window start, edits) for every text and item that it contains."""
        grams, gram_first = shingle_hashes(words, first, GRAM)
        text = np.repeat(np.arange(len(first) - 1), np.diff(gram_first))
        hit = np.flatnonzero(self.grams[np.minimum(np.searchsorted(self.grams, grams), len(self.grams) - 1)] == grams)
        found, entry = self._ranges(self.grams, grams[hit])
        gram, owner = hit[found], self.owner[entry]
        text, size, start = text[gram], self.sizes[owner], gram - gram_first[text[gram]] - self.place[entry]
        edits = allowed_edits(size)
        # An edit spoils at most GRAM grams, so a copy keeps at least this many of the item's. It shifts
        # them against each other by at most one word, so the kept ones start close together.
        _, pair = np.unique(text * len(self.item) + owner, return_inverse=True)
        line = pair * (len(words) + 4 * int(self.sizes.max())) + start
        order = np.argsort(line, kind="stable")
        line = line[order]
        text, owner, size, start, edits = (x[order] for x in (text, owner, size, start, edits))
        together = np.searchsorted(line, line + 2 * edits, side="right") - np.searchsorted(line, line)
        enough = together >= size - GRAM + 1 - GRAM * edits
        text, owner, size, start, edits = (x[enough] for x in (text, owner, size, start, edits))
        seen = set()
        for t, part, at in self._candidates(words, first, text, size, start, edits):
            i, at = int(self.item[part]), at - int(self.offset[part])
            if (t, i, at) in seen or (t, i) in seen:
                continue
            seen.add((t, i, at))
            n, most = len(self.items[i]), int(allowed_edits(len(self.items[i])))
            low, high = first[t] + max(0, at - 2 * most), min(first[t + 1], first[t] + at + n + 2 * most)
            fewest = least_edits(self.items[i].tolist(), words[low:high].tolist())
            if fewest <= most:
                seen.add((t, i))
                yield t, i, max(0, at), fewest

    def _candidates(self, words, first, text, size, start, edits) -> Iterator[tuple[int, int, int]]:
        """(text, part of an item, window start) where an edited copy may stand, given where kept grams put its start."""
        # An edited copy may be shifted against the part by as many words as there are edits.
        spread = 2 * edits + 1
        shift = np.arange(spread.sum()) - np.repeat(np.cumsum(spread) - spread + edits, spread)
        t, s = np.repeat(text, spread), np.repeat(size, spread)
        at = np.clip(np.repeat(start, spread) + shift, 0, np.diff(first)[t] - 1)
        windows = np.unique(np.stack([s, t, at]), axis=1)
        for size in np.unique(windows[0]).tolist():
            _, t, at = windows[:, windows[0] == size]
            for r in range(self.repetitions[size]):
                keys, order = self.keys[r]
                found = embedding_keys(words, first[t] + at, first[t + 1], size, r)
                told = np.flatnonzero(found)
                window, entry = self._ranges(keys, found[told])
                yield from zip(t[told[window]].tolist(), order[entry].tolist(), at[told[window]].tolist())


def find_contamination(documents: DataFrame, benchmark: DataFrame, recall: float = RECALL,
                       items_per_pass: int = ITEMS_PER_PASS) -> DataFrame:
    """doc_id, item_id, start_word, edits: every benchmark item that a document contains.

    ``documents`` has doc_id and text, ``benchmark`` item_id and text; null texts hold nothing.
    Texts are compared word by word with A-Z in lower case. A document contains an item if some
    passage is at most a fifth of the item's words in edits away (none for items under six
    words). Items of one or two words prove nothing and are never found.

    Such a passage shares many runs of three words with the item. Around these places, windows of the
    item's size are embedded by random walks that turn edits into differing positions; hashes of
    a few sampled positions, repeated until ``recall`` is reached for items of that length, give the
    candidates, whose edit distance is then computed exactly. Items of over 30 words are embedded by parts. Rows with
    the same doc_id are searched one by one. Tasks carry at most ``items_per_pass`` items; larger
    benchmarks take more passes over the documents.
    """
    parts = max(1, -(-benchmark.count() // items_per_pass))
    found = None
    for part in range(parts):
        items = benchmark.where(F.pmod(F.xxhash64("item_id"), F.lit(parts)) == part).select("item_id", "text").toArrow()
        index = ItemIndex(items.column("item_id").to_pylist(), items.column("text").combine_chunks(), recall)

        def search(batches: Iterator[pa.RecordBatch], index: ItemIndex = index) -> Iterator[pa.RecordBatch]:
            for docs in small_slices(batches, limit=4 << 20):
                words, first = word_hashes(docs.column("text"))
                if index.ids and len(words) >= GRAM:
                    rows = [(docs.column("doc_id")[t].as_py(), index.ids[i], at, edits)
                            for t, i, at, edits in index.search(words, first)]
                    if rows:
                        yield pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in zip(*rows)],
                                                         names=["doc_id", "item_id", "start_word", "edits"])
        one = documents.select("doc_id", "text").mapInArrow(search, "doc_id long, item_id long, start_word long, edits long")
        found = one if found is None else found.union(one)
    return found


def contaminated_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which documents contain which benchmark items."""
    return find_contamination(read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "benchmark"))
