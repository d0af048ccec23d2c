import os
import zlib
from collections import defaultdict

import numpy as np
import pytest
from tokenizers import Tokenizer

from callcorpus.llm.packing import best_fit_decreasing, fewest_bins, pack_documents, pack_pieces
from callcorpus.llm.tokens import WordTokenizer, default_vocabulary, read_vocabulary

TEXTS = ["", "a", "  two  spaces \n\n and\tmore  ", "Don't stop | now|here |", "é è́ ÀÉ x y", "x\x1cy \x1f z",
         "<|endoftext|> is one id", "x<|endoftext|>y a  <|endoftext|>\n b", "One <|ENDOFTEXT|> Two<|startoftext|>", " \n", "a\n b\n  c\n\n\nd", "日本語 text 123 4,5", "the cat " * 50, "\r\n\x85 a"]


@pytest.mark.parametrize("name", ["byte_bpe_50k.json", "word_bpe_49k.json"])
def test_ids_equal_the_library(name):
    path = default_vocabulary(name)
    plain = Tokenizer.from_file(path)
    own = WordTokenizer(read_vocabulary(path))
    for _ in range(2):
        got = [np.frombuffer(b, np.uint32).tolist() for b in own.encode(TEXTS)]
        assert got == [plain.encode(t, add_special_tokens=False).ids for t in TEXTS]


def check(rows, capacity):
    """Every sequence is gapless from 0 and within its capacity; returns their number."""
    places = defaultdict(list)
    for r in rows:
        places[r.sequence_id].append((r.offset, r.length))
    for parts in places.values():
        end = 0
        for offset, length in sorted(parts):
            assert offset == end
            end += length
        assert end <= capacity
    return len(places)


def test_documents_round_trip(spark):
    docs = list(enumerate([None, *TEXTS, "many words here " * 900]))
    df = spark.createDataFrame([(i, t, 5) for i, t in docs], "doc_id long, text string, piece int")
    rows = pack_documents(df, default_vocabulary("word_bpe_49k.json"), 128).collect()
    check(rows, 128)
    plain = Tokenizer.from_file(default_vocabulary("word_bpe_49k.json"))
    for i, text in docs:
        ids = plain.encode(text or "", add_special_tokens=False).ids + [0]
        mine = sorted((r for r in rows if r.doc_id == i), key=lambda r: r.piece)
        assert [(r.piece, r.start, r.length, r.ids_crc32) for r in mine] == [
            (k, at, len(ids[at:at + 128]), zlib.crc32(np.array(ids[at:at + 128], "<u4").tobytes()))
            for k, at in enumerate(range(0, len(ids), 128))]


def test_exchange_saves_sequences(spark):
    lengths = np.random.default_rng(2).integers(20, 60, 3000)
    df = spark.createDataFrame([(i, 0, int(n)) for i, n in enumerate(lengths)], "doc_id long, piece long, length long")
    rows = pack_pieces(df, 100, per_partition=100).collect()
    assert sorted((r.doc_id, r.length) for r in rows) == [(i, n) for i, n in enumerate(lengths)]
    assert fewest_bins(lengths, 100) <= check(rows, 100) <= 1.03 * fewest_bins(lengths, 100)


def test_bound_never_exceeds_a_packing():
    rng = np.random.default_rng(4)
    for _ in range(300):
        lengths = rng.integers(1, 101, rng.integers(1, 40))
        assert -(-lengths.sum() // 100) <= fewest_bins(lengths, 100) <= best_fit_decreasing(lengths, 100).max() + 1
    assert fewest_bins(np.array([51] * 10), 100) == 10 and fewest_bins(np.array([34] * 9), 100) == 5


def test_empty_table(spark):
    df = spark.createDataFrame([], "doc_id long, text string")
    assert pack_documents(df, default_vocabulary("word_bpe_49k.json")).collect() == []
