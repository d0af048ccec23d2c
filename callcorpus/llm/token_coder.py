"""A range coder for token ids with an adaptive mixture of order-0 to order-2 predictions.

A block of ids is cut into many streams that are coded side by side, one id of each at a time, so
that every step is a numpy operation over all streams. The streams share one model, which
learns after each step from all the ids just coded. A block starts from an empty model and so can
be read alone.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np

STREAMS = 16384  # at most 65536
U = np.uint64
TOP, LOW = U(1 << 48), U(1 << 32)
SCALE_BITS = 31
SLOTS = 1 << 20  # order-2 contexts kept, by hash
MOST = 1 << 24  # order-0 counts are halved beyond this sum
REFRESH = 4  # steps between updates of the order-0 counts


class Model:
    """Order-0 counts, and for orders 1 and 2 the id that last followed a context.

    An id's code lies in the share of the order-2 prediction if that is right, else in that of order
    1, else in that of order 0. The shares follow how often each was right before, given how many
    times in a row (up to 3) both predictions had been right.
    """

    def __init__(self, alphabet: int):
        self.counts, self.waiting = np.ones(alphabet, np.int64), []
        self.below = np.arange(alphabet + 1)
        self.guesses = [np.zeros(alphabet, np.int32), np.zeros(SLOTS, np.int32)]  # 4 * id + times right in a row
        self.seen = np.tile([1, 1, 4, 0], 16)  # codes by both runs (16) and share: order 2, order 1, order 0, none
        self.starts, self.lengths = np.zeros(64, np.int64), np.zeros(64, np.int64)  # of the shares, by the same places

    def predict(self, last: np.ndarray, before: np.ndarray) -> None:
        """Look up each stream's two predicted ids and set all shares."""
        self.at = [last, (before * 0x9E3779B1 + last * 0x85EBCA77) >> 7 & SLOTS - 1]
        found = [guesses[at] for guesses, at in zip(self.guesses, self.at)]
        self.ids, self.runs = [f >> 2 for f in found], [f & 3 for f in found]
        self.case = 16 * self.runs[1] + 4 * self.runs[0]
        seen, total = self.seen.reshape(16, 4), self.below[-1]
        starts, lengths = self.starts.reshape(16, 4), self.lengths.reshape(16, 4)
        np.maximum(1, ((1 << SCALE_BITS) - total - 2) * seen[:, :2] // seen.sum(axis=1, keepdims=True), out=lengths[:, :2])
        np.cumsum(lengths[:, :2], axis=1, out=starts[:, 1:3])
        lengths[:, 2] = ((1 << SCALE_BITS) - starts[:, 2]) // total  # for each order-0 count

    def interval(self, ids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Start and length of each id's code, in units of the whole range / 2**SCALE_BITS."""
        self.hits = [guess == ids for guess in self.ids]
        self.share = self.case + np.where(self.hits[1], 0, 2 - self.hits[0])
        start, length = self.starts[self.share], self.lengths[self.share]
        other = np.flatnonzero(~(self.hits[0] | self.hits[1]))
        rare, share = ids[other], length[other]
        start[other] += share * self.below[rare]
        length[other] = share * self.counts[rare]
        return start.view(U), length.view(U)

    def find(self, value: np.ndarray) -> np.ndarray:
        """The id whose code holds each value."""
        ids = np.where(value < self.starts[self.case + 1], self.ids[1], self.ids[0]).astype(np.int64)
        start = self.starts[self.case + 2]
        other = np.flatnonzero(value >= start)
        count = (value[other] - start[other]) // self.lengths[self.case[other] + 2]
        top = (count >> max(0, int(self.below[-1]).bit_length() - 16)).astype(np.uint16)
        order = np.argsort(top, kind="stable")  # searches are faster when each is near the last one
        ids[other[order]] = np.searchsorted(self.below[1:-1], count[order], side="right")
        return ids

    def learn(self, ids: np.ndarray) -> None:
        """Take in the ids that ``interval`` was last asked for."""
        self.seen += np.bincount(self.share, minlength=64)
        shifted = 4 * ids.astype(np.int32)
        for guesses, at, run, hit in zip(self.guesses, self.at, self.runs, self.hits):
            guesses[at] = shifted + np.minimum(run + 1, 3) * hit
        self.waiting.append(ids)
        if len(self.waiting) == REFRESH:
            np.add.at(self.counts, np.concatenate(self.waiting), 16)
            self.waiting = []
            np.cumsum(self.counts, out=self.below[1:])
            while self.below[-1] > max(MOST, 2 * len(self.counts)):
                self.counts = (self.counts + 1) >> 1
                np.cumsum(self.counts, out=self.below[1:])


def _layout(n: int) -> tuple[int, int]:
    """Streams and ids per stream; the last streams may be shorter or empty."""
    steps = -(-n // min(STREAMS, max(1, n // 64)))
    return -(-n // steps), steps


def _settled(low: np.ndarray, span: np.ndarray) -> Iterator[np.ndarray]:
    """Streams whose top 16 bits are settled, after cutting spans that lie across a border.

    They are shifted by 16 bits after each turn, until no stream has settled bits.
    """
    some, lows, spans = np.arange(len(low)), low, span
    while len(some):
        settled = (lows ^ (lows + spans)) < TOP
        short = np.flatnonzero(~settled & (spans < LOW))
        span[some[short]] = (~lows[short] + U(1)) & (LOW - U(1))
        settled[short] = True
        some = some[np.flatnonzero(settled)]
        if len(some):
            yield some
            lows, spans = low[some] << U(16), span[some] << U(16)
            low[some], span[some] = lows, spans


def encode(ids: np.ndarray, alphabet: int) -> tuple[np.ndarray, np.ndarray]:
    """16-bit words of all streams one after another, and the words of each stream."""
    if not len(ids):
        return np.zeros(0, np.uint16), np.zeros(0, np.uint32)
    streams, steps = _layout(len(ids))
    model, low, span = Model(alphabet), np.zeros(streams, U), np.full(streams, ~U(0))
    last, before = np.zeros(streams, np.int64), np.zeros(streams, np.int64)
    owners, words = [], []
    for step in range(steps):
        now = ids[step::steps].astype(np.int64)
        n = len(now)
        model.predict(last[:n], before[:n])
        start, length = model.interval(now)
        part = span[:n] >> U(SCALE_BITS)
        low[:n] += part * start
        span[:n] = part * length
        for some in _settled(low[:n], span[:n]):
            owners.append(some.astype(np.uint16))
            words.append((low[some] >> U(48)).astype(np.uint16))
        model.learn(now)
        before[:n], last[:n] = last[:n], now
    for shift in (48, 32, 16, 0):
        owners.append(np.arange(streams, dtype=np.uint16))
        words.append((low >> U(shift)).astype(np.uint16))
    owner = np.concatenate(owners)
    return np.concatenate(words)[np.argsort(owner, kind="stable")], np.bincount(owner, minlength=streams).astype(np.uint32)


def decode(words: np.ndarray, sizes: np.ndarray, n_ids: int, alphabet: int) -> np.ndarray:
    """The ids that ``encode`` was given."""
    if not n_ids:
        return np.zeros(0, np.uint32)
    streams = len(sizes)
    steps = -(-n_ids // streams)
    out = np.zeros((steps, streams), np.uint32)
    model, low, span = Model(alphabet), np.zeros(streams, U), np.full(streams, ~U(0))
    last, before = np.zeros(streams, np.int64), np.zeros(streams, np.int64)
    at = np.r_[0, np.cumsum(sizes[:-1], dtype=np.int64)]
    words, code = np.r_[words, np.zeros(4, np.uint16)], np.zeros(streams, U)
    for _ in range(4):
        code = code << U(16) | words[at]
        at += 1
    for step in range(steps):
        n = len(range(step, n_ids, steps))
        model.predict(last[:n], before[:n])
        part = span[:n] >> U(SCALE_BITS)
        now = model.find(((code[:n] - low[:n]) // part).view(np.int64))
        start, length = model.interval(now)
        low[:n] += part * start
        span[:n] = part * length
        for some in _settled(low[:n], span[:n]):
            place = at[some]
            code[some] = code[some] << U(16) | words[np.minimum(place, len(words) - 1)]
            at[some] = place + 1
        model.learn(now)
        before[:n], last[:n] = last[:n], now
        out[step, :n] = now
    return out.T.ravel()[:n_ids]
