from collections import defaultdict

import pytest

from callcorpus.llm.line_dedup import drop_repeated_lines

SPACE = " \t\n\x0b\x0c\r"


def key(line):
    return "".join(c.lower() if "A" <= c <= "Z" else c for c in line.strip(SPACE))


def brute_force(docs):
    holders = defaultdict(set)
    for i, text in docs:
        for line in (text or "").split("\n"):
            holders[key(line)].add(i)
    out = {}
    for i, text in docs:
        lines = (text or "").split("\n")
        kept = [x for x in lines if len(key(x)) < 20 or len(holders[key(x)]) < 3 or max(holders[key(x)]) == i]
        out[i] = ("\n".join(kept), len(lines), len(lines) - len(kept))
    return out


@pytest.mark.parametrize("batches", [1, 7])
def test_lines_equal_brute_force(spark, batches):
    # Lines made up for the test; some differ only in case, outer white space or by one letter.
    common, pair = "Subscribe to our NEWSLETTER today", "only two documents hold this line"
    docs = [(i, f"own line number {i} of a document\n {common.lower()}\t\nshort\n\n{common}") for i in range(40)]
    docs += [(50, None), (51, ""), (52, common), (53, pair), (54, pair + "\n" + pair), (55, "É" * 20), (56, "é" * 20),
             (57, "É" * 20), (58, "\n" * 5), (59, "É" * 20 + "\xa0"), (60, "\n".join([common, "x"] * 3000)), (61, "x" * 19),
             (62, "x" * 19), (63, "x" * 19 + "\r\n"), (-5, common + "\n")]
    df = spark.createDataFrame([(i, t, 1, "z") for i, t in docs], "doc_id long, text string, at int, h1 string")
    got = drop_repeated_lines(df, batches=batches)
    assert got.columns == ["doc_id", "text", "at", "h1", "n_lines", "n_dropped"]
    assert {r.doc_id: (r.text, r.n_lines, r.n_dropped) for r in got.collect()} == brute_force(docs)


def test_empty_table(spark):
    assert drop_repeated_lines(spark.createDataFrame([], "doc_id long, text string")).collect() == []
