"""Replaying the quota windows of one (account, model) over its requests in time order.

A window is neither clock-aligned nor sliding: it starts at the first request and restarts
at the first request at least its length after the current start. The minute and day
windows restart independently. An ``ok`` request adds one to both counters, ``exhausted``
saturates them at the model's limits, ``error`` changes nothing.

The replay is vectorised: window starts are found with binary search (one Python step per
window, not per request) and the counters with cumulative sums. ``QuotaState`` carries a
key's state from one Arrow batch to the next, so a key may span any number of batches and
memory stays bounded by the batch size.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

MINUTE_US = 60 * 1_000_000
DAY_US = 24 * 60 * 60 * 1_000_000

OK, ERROR, EXHAUSTED = 0, 1, 2


@dataclass
class QuotaState:
    minute_start: int
    minute_used: int
    day_start: int
    day_used: int


def _window_starts(ts: np.ndarray, length: int, current: int | None) -> np.ndarray:
    """Index of the first row of each window in ``ts`` (sorted). Row 0 starts a window when
    there is no current window or the current one has expired by then."""
    n = len(ts)
    starts = []
    i = 0
    if current is None or ts[0] - current >= length:
        start_ts = ts[0]
        starts.append(0)
    else:
        start_ts = current
    while True:
        i = int(np.searchsorted(ts, start_ts + length, side="left"))
        if i >= n:
            break
        starts.append(i)
        start_ts = ts[i]
    return np.asarray(starts, dtype=np.int64)


def _counters(outcome: np.ndarray, starts: np.ndarray, carried_used: int, limit: int) -> np.ndarray:
    """Usage after each row given the rows that open a window."""
    n = len(outcome)
    idx = np.arange(n)
    is_ok = (outcome == OK).astype(np.int64)
    ok_cum = np.cumsum(is_ok)
    # first row of the window each row belongs to (-1: the window carried in)
    seg_first = np.full(n, -1, dtype=np.int64)
    if len(starts):
        marks = np.zeros(n, dtype=np.int64)
        marks[starts] = 1
        seg_no = np.cumsum(marks) - 1
        seg_first = np.where(seg_no >= 0, starts[np.maximum(seg_no, 0)], -1)
    last_exh = np.maximum.accumulate(np.where(outcome == EXHAUSTED, idx, -1))
    ok_before_seg = np.where(seg_first > 0, ok_cum[np.maximum(seg_first - 1, 0)], 0)
    base = np.where(seg_first >= 0, 0, carried_used)
    plain = base + ok_cum - ok_before_seg
    exh_in_seg = last_exh >= np.maximum(seg_first, 0)
    saturated = limit + ok_cum - ok_cum[np.maximum(last_exh, 0)]
    return np.where(exh_in_seg, saturated, plain)


def replay(ts: np.ndarray, outcome: np.ndarray, rpm: int, rpd: int, state: QuotaState | None):
    """Windows and usage after each request of one key's consecutive rows.

    Returns (minute_start, minute_used, day_start, day_used, new_state).
    """
    m_starts = _window_starts(ts, MINUTE_US, None if state is None else state.minute_start)
    d_starts = _window_starts(ts, DAY_US, None if state is None else state.day_start)

    def start_ts(starts, carried):
        n = len(ts)
        marks = np.zeros(n, dtype=np.int64)
        marks[starts] = 1
        seg_no = np.cumsum(marks) - 1
        at = ts[starts][np.maximum(seg_no, 0)] if len(starts) else np.zeros(n, dtype=np.int64)
        return np.where(seg_no >= 0, at, carried if carried is not None else 0)

    minute_start = start_ts(m_starts, None if state is None else state.minute_start)
    day_start = start_ts(d_starts, None if state is None else state.day_start)
    minute_used = _counters(outcome, m_starts, 0 if state is None else state.minute_used, rpm)
    day_used = _counters(outcome, d_starts, 0 if state is None else state.day_used, rpd)
    new_state = QuotaState(int(minute_start[-1]), int(minute_used[-1]), int(day_start[-1]), int(day_used[-1]))
    return minute_start, minute_used, day_start, day_used, new_state
