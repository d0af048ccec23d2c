"""Fast exact use of a ``tokenizers`` vocabulary inside tasks."""

from __future__ import annotations

import os
import re
from array import array
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer

from callcorpus.llm.words import text_bytes

CACHED_WORDS = 1_000_000  # words a worker remembers before it starts afresh
TEXT_BYTES = 8 << 20  # a good size of column to encode at once: most words are there several times
_OTHER, _SPACE, _LETTER, _MARK, _LEAD = range(5)  # kinds of bytes; a lead may start white space beyond ASCII
_WIDE_SPACE = re.compile(  # white space beyond ASCII, in UTF-8
    rb"\xc2[\x85\xa0]|\xe1\x9a\x80|\xe2\x80[\x80-\x8a\xa8\xa9\xaf]|\xe2\x81\x9f|\xe3\x80\x80").match
_WIDE_SECOND = np.isin(np.arange(256), [0x80, 0x81, 0x85, 0x9A, 0xA0])
_ALL_LETTERS = re.compile(" ?[A-Za-zÀ-ÖØ-öø-ÿ]+").fullmatch


def read_vocabulary(path: str) -> str:
    """A tokenizer file's text, read on the driver and sent to the tasks, which may not have it."""
    with open(path, encoding="utf-8") as f:
        return f.read()


def default_vocabulary(name: str) -> str:
    """The file ``name`` in the folder that the environment variable TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


class WordTokenizer:
    """Encodes texts word by word and remembers each word's ids.

    These vocabularies never merge across the start of white space, after a single line end or
    between a letter and a mark behind it, so a text's ids are those of the words cut there, one
    after another. A word keeps its leading white space. Each distinct word of a column is looked
    up once. New words of letters alone go straight to the library's merge model. Others are encoded
    together, parted by a line or a bar that has one id of its own. Words that hold a special
    token's string are encoded alone, as that string cuts the text around it.
    """

    def __init__(self, vocabulary: str):
        self.tokenizer = Tokenizer.from_str(vocabulary)
        special = [token.content for token in self.tokenizer.get_added_tokens_decoder().values()]
        self.special = "|".join(map(re.escape, special)) or r"\b\B"
        self.kinds = bytes(_SPACE if b in b" \t\n\v\f\r" else _LETTER if b < 128 and chr(b).isalpha()
                           else _MARK if 32 < b < 127 and not chr(b).isdigit() and chr(b) not in "".join(special)
                           else _LEAD if b in b"\xc2\xe1\xe2\xe3" else _OTHER for b in range(256))
        self.known: dict[str, bytes] = {}
        self.bar = "\n" if self._ids("\n").size == 1 else " | "
        self.bar_id = self._ids(self.bar)[0]
        self.one_case = "Lowercase" in repr(self.tokenizer.normalizer)
        self.model = self.tokenizer.model
        self.spelling = {ord(c): "".join(self._pieces(c)) for c in map(chr, range(256)) if c == " " or _ALL_LETTERS(c)}
        self.whole_words = self._pieces(" aéZ") == [" aéZ".translate(self.spelling)]

    def _ids(self, text: str) -> np.ndarray:
        return np.array(self.tokenizer.encode_batch_fast([text], add_special_tokens=False)[0].ids, np.uint32)

    def _pieces(self, text: str) -> list[str]:
        """What the merge model is given for a text."""
        normalizer, cutter = self.tokenizer.normalizer, self.tokenizer.pre_tokenizer
        text = normalizer.normalize_str(text) if normalizer else text
        return [piece for piece, _ in cutter.pre_tokenize_str(text)] if cutter else [text]

    def _learn(self, words: list[str]) -> None:
        bar, special = self.bar.strip() or self.bar, re.compile(self.special).search
        simple = [w for w in words if _ALL_LETTERS(w) and not special(w)] if self.whole_words else []
        for w, piece in zip(simple, "\n".join(simple).translate(self.spelling).split("\n")):
            self.known[w] = array("I", [token.id for token in self.model.tokenize(piece)]).tobytes()
        words = set(words).difference(simple)
        plain = [w for w in words if bar not in w and not w[w[0] == " ":][:1].isspace() and w != " " and not special(w)]
        for w in words.difference(plain):
            self.known[w] = self._ids(w).tobytes()
        for at in range(0, len(plain), 1000):
            some = plain[at:at + 1000]
            ids = self._ids(self.bar.join(some))
            bars = (4 * np.flatnonzero(ids == self.bar_id)).tolist()
            if len(bars) != len(some) - 1:
                raise ValueError("the vocabulary joins words across white space")
            flat = ids.tobytes()
            self.known.update((w, flat[i:j]) for w, i, j in zip(some, [0, *(b + 4 for b in bars)], [*bars, len(flat)]))

    def _cuts(self, data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """Where words start in the bytes of all texts, and the end."""
        kinds = np.frombuffer(bytearray(data).translate(self.kinds), np.uint8)
        leads = np.flatnonzero(kinds == _LEAD)
        if len(leads):
            for wide in leads[_WIDE_SECOND[data[leads + 1]]].tolist():
                if found := _WIDE_SPACE(data, wide):
                    kinds[wide:found.end()] = _SPACE
        space, letter = kinds == _SPACE, kinds == _LETTER
        letter[1:] |= (data[:-1] == 0xC3) & (data[1:] & 0xDF != 0x97)  # from À to ÿ, but for × and ÷
        cut = np.zeros(len(data) + 1, bool)
        cut[1:-1] = space[1:] > space[:-1]
        cut[1:-1] |= letter[:-1] & (kinds[1:] == _MARK)
        lines = np.flatnonzero(data[1:-1] == 10) + 1
        cut[lines[~(space[lines - 1] | space[lines + 1])] + 1] = True
        cut[offsets] = True
        return np.flatnonzero(cut)

    def encode(self, texts: pa.Array | list[str]) -> list[bytes]:
        """The ids of each text as little-endian unsigned 32-bit numbers; a null text has none."""
        texts = pc.fill_null(pa.array(texts, pa.large_string()) if isinstance(texts, list) else texts, "")
        if self.one_case:  # A-Z are folded here already, to have fewer words to remember
            folded = pc.ascii_lower(texts)  # special tokens are told apart by case
            texts = pc.if_else(pc.match_substring_regex(folded, self.special), texts, folded)
        data, offsets = text_bytes(texts)
        if not len(data):
            return [b""] * len(texts)
        cuts = self._cuts(data, offsets)
        units = pa.LargeStringArray.from_buffers(len(cuts) - 1, pa.py_buffer(cuts), pa.py_buffer(data)).dictionary_encode()
        words, places = units.dictionary.to_numpy(zero_copy_only=False).tolist(), units.indices
        found = list(map(self.known.get, words))
        new = [i for i, ids in enumerate(found) if ids is None]
        if len(self.known) + len(new) > CACHED_WORDS:
            self.known.clear()
        self._learn([words[i] for i in new])
        for i in new:
            found[i] = self.known[words[i]]
        ids = pa.array(found, pa.large_binary()).take(places)
        ends = np.frombuffer(ids.buffers()[1], np.int64)[np.searchsorted(cuts, offsets)].tolist()
        flat = memoryview(ids.buffers()[2])
        return [bytes(flat[i:j]) for i, j in zip(ends, ends[1:])]


@lru_cache(maxsize=2)
def word_tokenizer(vocabulary: str) -> WordTokenizer:
    """One tokenizer for each vocabulary and worker process."""
    return WordTokenizer(vocabulary)
