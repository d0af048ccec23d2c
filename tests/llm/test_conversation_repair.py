import hashlib
import random
import re
import sys
from functools import lru_cache

import numpy as np
import pytest

from callcorpus.llm.conversation_repair import AT_END, CHUNK, cheapest_edits, repair_report, repaired_turns, audit_conversations

SPACE = " \t\n\x0b\f\r"


def plain_repair(turns):
    """(gaps, blank, duplicate, truncated, illegal, cost, audit, repaired turns) by trying all edits turn by turn."""
    sys.setrecursionlimit(10_000)
    numbers = [t for t, _, _ in turns if t is not None]
    gaps = max(numbers) - min(numbers) + 1 - len(set(numbers)) if numbers else 0
    faults, seen = [], set()
    for _, role, text in turns:
        end = text.strip(SPACE)
        faults.append("blank" if not end else "duplicate" if (role, text) in seen else "truncated" if end[-1] not in ".!?" else None)
        seen.add((role, text))
    illegal = sum((a[1][:1] + b[1][:1]) not in ("su", "ua", "au") for a, b in zip(turns, turns[1:]))
    follows = {"": "su", "s": "u", "u": "a", "a": "u"}

    @lru_cache(None)
    def best(i, last, inserts):
        """(cost, edits, repaired turns) from turn i on."""
        found = [(0, "", ())] if i == len(turns) and last in ("", "a") else []
        if inserts < 3:
            for role in ("user", "assistant"):
                if role[0] in follows[last]:
                    cost, edits, rest = best(i, role[0], inserts + 1)
                    found.append((cost + 5, "I" + edits, ((role, ""), *rest)))
        if i < len(turns):
            cost, edits, rest = best(i + 1, last, 0)
            found.append((cost + 2, "D" + edits, rest))
            if faults[i] not in ("blank", "duplicate"):
                _, role, text = turns[i]
                for letter, new, price in (("K", role, 0), ("R", "user", 1), ("R", "assistant", 1)):
                    if new[:1] and new[0] in follows[last]:
                        cost, edits, rest = best(i + 1, new[0], 0)
                        found.append((cost + price + 5 * (faults[i] == "truncated"), letter + edits, ((new, text), *rest)))
        return min(found, default=(10**9, "", ()))
    cost, audit, rest = best(0, "", 0)
    return (gaps, *(faults.count(f) for f in ("blank", "duplicate", "truncated")), illegal, cost, audit, list(rest))


def made_up(rng, n, tidy=0.5):
    """Conversation turns invented for the test, some of them damaged on purpose."""
    out, turn = [], rng.choice([0, 0, 3])
    for i in range(n):
        role = ("user", "assistant")[i % 2] if rng.random() < tidy else rng.choice(["system", "user", "assistant", "tool", ""])
        text = rng.choice([f"Line {i}.", f"Line {i}!\n", f"Line {i}", "", " \t", "Yes.", "No?"])
        out.append((turn, role, text))
        turn += rng.choice([1, 1, 1, 2, 5])
    return out


@pytest.mark.parametrize("partitions", [1, 7])
def test_equals_a_search_over_all_edits(spark, partitions):
    rng = random.Random(partitions)
    conversations = {i: made_up(rng, rng.choice([1, 2, 3, 5, 9, 14]), rng.choice([0.3, 0.9])) for i in range(120)}
    conversations[None], conversations[500] = made_up(rng, 6), made_up(rng, 300, 0.95)
    conversations[501] = [(None, "user", "First."), *made_up(rng, 5)]
    rows = [(i, t, r, x, "z") for i, turns in conversations.items() for t, r, x in turns]
    rng.shuffle(rows)
    df = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string, audit string")
    before = spark.conf.get("spark.sql.shuffle.partitions")
    spark.conf.set("spark.sql.shuffle.partitions", partitions)
    try:
        got = {r.conv_id: r for r in repair_report(df).collect()}
        texts = {}
        for r in repaired_turns(df, audit_conversations(df)).orderBy("place").collect():
            texts.setdefault(r.conv_id, []).append((r.role, r.text))
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)
    assert set(got) == set(conversations)
    for i, turns in conversations.items():
        *counts, repaired = plain_repair(turns)
        r = got[i]
        assert [r.gaps, r.blank, r.duplicate, r.truncated, r.illegal, r.cost, r.audit] == counts
        assert texts.get(i, []) == repaired
        assert r.repaired_sha256 == hashlib.sha256("\n".join(f"{a}:{b}" for a, b in repaired).encode()).hexdigest()
        assert re.fullmatch("(s?(ua)+)?", "".join(a[0] for a, _ in repaired))


def test_chunks_agree_with_one_long_run():
    rng = np.random.default_rng(2)
    for n in (1, CHUNK, 5 * CHUNK + 3):
        kinds, last = rng.integers(0, 9, n), rng.random(n) < 0.01
        choice, head = cheapest_edits(kinds, last, AT_END)
        tail = AT_END
        for at in range(n - 1, -1, -1):  # one turn at a time, so that no chunk needs a guess
            one, tail = cheapest_edits(kinds[at:at + 1], last[at:at + 1], tail)
            assert (one[0] == choice[at]).all()
        assert (tail == head).all()


def test_repeated_rows_nulls_and_empty_tables(spark):
    schema = "conv_id long, turn long, role string, text string"
    rows = [(1, 0, "user", "Hi."), (1, 0, "user", "Hi."), (1, 0, "user", "Hi."), (1, 1, "assistant", "Hello."), (2, None, None, None)]
    got = {r.conv_id: r for r in repair_report(spark.createDataFrame(rows, schema)).collect()}
    assert (got[1].duplicate, got[1].illegal, got[1].audit, got[1].cost) == (2, 2, "KDDK", 4)
    assert (got[2].blank, got[2].audit, got[2].gaps) == (1, "D", 0)
    assert got[2].repaired_sha256 == hashlib.sha256(b"").hexdigest()
    assert repair_report(spark.createDataFrame([], schema)).collect() == []
