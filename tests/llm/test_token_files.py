import io
import zlib

import numpy as np
import pyarrow as pa
import pytest
from tokenizers import Tokenizer

from callcorpus.llm import token_coder
from callcorpus.llm.token_files import read_blocks, read_token_files, write_block, write_token_files
from callcorpus.llm.tokens import WordTokenizer, default_vocabulary, read_vocabulary


def test_coder_round_trip():
    rng = np.random.default_rng(0)
    for n, alphabet in ((0, 1), (1, 1), (1, 5), (63, 10), (1000, 300), (1_300_000, 300), (70_000, 50_257)):
        ids = np.minimum(rng.zipf(1.3, n) - 1, alphabet - 1).astype(np.uint32)
        words, sizes = token_coder.encode(ids, alphabet)
        assert (token_coder.decode(words, sizes, n, alphabet) == ids).all()
    assert 2 * len(words) < 2 * n


def test_blocks_of_other_widths_are_read(monkeypatch):
    ids = np.random.default_rng(1).integers(0, 90, 30_001).astype(np.uint32)
    for streams in (1, 7, 100, 4096):
        monkeypatch.setattr(token_coder, "STREAMS", streams)
        written = token_coder.encode(ids, 90)
        monkeypatch.undo()
        assert (token_coder.decode(*written, len(ids), 90) == ids).all()


def test_damage_is_noticed():
    out = io.BytesIO()
    write_block(out, [1, 2], [np.arange(50, dtype="<u4").tobytes(), b""])
    data = bytearray(out.getvalue())
    data[-3] ^= 1
    with pytest.raises(ValueError):
        list(read_blocks(io.BytesIO(data)))


def test_documents_round_trip(spark, scratch):
    texts = {5: "some words here", -3: None, 9: "", 2: "# #\n  two", 7: "long text " * 5000, 8: "é 日本"}
    df = spark.createDataFrame([(i, t, 0) for i, t in texts.items()], "doc_id long, text string, start int").repartition(4)
    path = default_vocabulary("byte_bpe_50k.json")
    got = {r.doc_id: (r.start, r.n_tokens, r.ids_crc32) for r in read_token_files(write_token_files(df, path, scratch + "/t")).collect()}
    plain, start, expected = Tokenizer.from_file(path), 0, {}
    for i in sorted(texts):
        ids = np.array(plain.encode(texts[i] or "", add_special_tokens=False).ids + [2], "<u4")
        expected[i] = (start, len(ids), zlib.crc32(ids.tobytes()))
        start += len(ids)
    assert got == expected


def test_empty_table(spark, scratch):
    df = spark.createDataFrame([], "doc_id long, text string")
    assert read_token_files(write_token_files(df, default_vocabulary("byte_bpe_50k.json"), scratch + "/e")).collect() == []


@pytest.mark.parametrize("name", ["byte_bpe_50k.json", "word_bpe_49k.json"])
def test_words_encode_as_whole_texts_do(name):
    texts = ["", "Some WORDS, some words.", "ΟΔΟΣ ΑΣA İI Å ß ẞ", "DON'T I'll\n\n  x \t\n y ", "a\x1cB <b> | $, $"]
    path = default_vocabulary(name)
    tokenizer, plain = WordTokenizer(read_vocabulary(path)), Tokenizer.from_file(path)
    expected = [np.array(plain.encode(t, add_special_tokens=False).ids, "<u4").tobytes() for t in texts]
    assert tokenizer.encode(texts) == expected
    assert tokenizer.encode(texts) == expected  # now from memory


@pytest.mark.parametrize("name", ["byte_bpe_50k.json", "word_bpe_49k.json"])
def test_random_texts_encode_as_the_library_does(name):
    rng, path = np.random.default_rng(3), default_vocabulary(name)
    parts = ["a", "the", "É", "ß", "×", "σ", "Σ", "é", "\u0301", "日", "7", "½", "'", "'s", "'LL", ",", ".", "|", "<", "_", "€", " ", " ", " ", "\n", "\n",
             "\t", "\r\n", "\x1c", "\x85", "\xa0", "\u2003", "\u3000", "“", "<|endoftext|>", "<|ENDOFTEXT|>"]
    texts = ["".join(rng.choice(parts, n)) for n in rng.integers(0, 25, 4000)]
    plain = Tokenizer.from_file(path)
    expected = [np.array(e.ids, "<u4").tobytes() for e in plain.encode_batch(texts, add_special_tokens=False)]
    assert WordTokenizer(read_vocabulary(path)).encode(pa.array([*texts, None])) == [*expected, b""]


def test_letters_go_straight_to_the_merge_model():
    tokenizer = WordTokenizer(read_vocabulary(default_vocabulary("byte_bpe_50k.json")))
    asked, encode = [], tokenizer._ids
    tokenizer._ids = lambda text: asked.append(text) or encode(text)
    tokenizer.encode(["Some words, some\nmore: déjà vu."])
    assert not any(c.isalpha() for text in asked for c in text)
    assert {" words", ",", "\n", "more", " déjà"} <= tokenizer.known.keys()
