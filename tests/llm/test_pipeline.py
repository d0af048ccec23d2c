"""All stages of the pipeline over documents made up for the test."""

import random

import pytest

import corpus_pipeline


@pytest.fixture()
def tables(spark, scratch):
    rng = random.Random(8)
    word = lambda: "".join(rng.choice("abcdefgh") for _ in range(rng.randint(3, 8)))
    prose = lambda n: "\n".join(" ".join(word() for _ in range(12)) + "." for _ in range(n))
    item = " ".join(word() for _ in range(20))
    notice = "This very notice stands in many documents."
    docs = {i: prose(12) for i in range(30)}
    docs[30], docs[31] = docs[0], docs[1].replace("a", "a", 1) + " more"  # an exact copy and a near copy
    docs[32] = prose(6) + "\n" + item + "\n" + prose(6)  # holds a benchmark item
    for i in (2, 3, 4):
        docs[i] += "\n" + notice
    docs |= {40: None, 41: "", 42: "too short", 43: "same words " * 200}
    rows = [(i, t, "en", i * 10, f"x{i}") for i, t in docs.items()]
    spark.createDataFrame(rows, "doc_id long, text string, lang string, n_lines int, component_id string").write.parquet(f"{scratch}/documents.parquet")
    spark.createDataFrame([(1, item), (2, None), (3, "")], "item_id long, text string").write.parquet(f"{scratch}/benchmark.parquet")
    return scratch, docs, notice


def test_every_stage_does_its_part(spark, tables):
    folder, docs, notice = tables
    kept, seen = spark.read.parquet(f"{folder}/documents.parquet"), {}
    columns = kept.columns
    for name, stage in corpus_pipeline.STAGES[:-1]:
        kept = stage(spark, kept, folder)
        assert kept.columns == columns
        seen[name] = {r.doc_id: r for r in kept.collect()}
    assert set(seen["quality rules"]) == set(range(33))
    assert [i for i, r in seen["line dedup"].items() if notice in r.text] == [4]
    assert all(r.n_lines == 10 * i and r.component_id == f"x{i}" for i, r in seen["line dedup"].items())
    assert set(seen["near copies"]) == set(range(33)) - {30, 31}
    assert set(seen["benchmark decontamination"]) == set(range(30))
    packed = corpus_pipeline.run(spark, folder).collect()
    assert {r.doc_id for r in packed} == set(range(30)) and max(r.offset + r.length for r in packed) <= 2048


def test_empty_tables(spark, tables, tmp_path):
    folder, *_ = tables
    for name in ("documents", "benchmark"):
        spark.read.parquet(f"{folder}/{name}.parquet").limit(0).write.parquet(f"{tmp_path}/{name}.parquet")
    assert corpus_pipeline.run(spark, str(tmp_path)).collect() == []
