"""Rejects poor texts with a cascade of rules, cheapest rejections first."""

from __future__ import annotations

import re
import time
from collections import Counter
from collections.abc import Callable, Iterator
from functools import cached_property
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, functions as F

from callcorpus.llm.words import small_slices
from callcorpus.sources.tables import read_table

SAMPLE_DOCUMENTS = 1000  # documents whose rule costs and rejections are measured
_letters = re.compile(r"[^\W\d_]").search


class Text:
    """A text with its counts, each worked out when a rule first asks for it."""

    def __init__(self, text: str | None):
        self.text = text or ""

    @cached_property
    def words(self) -> list[bytes]:
        """Runs of characters other than space and the control characters 9 to 13."""
        return self.text.encode("utf-8", "replace").split()

    @cached_property
    def word_chars(self) -> int:
        return len(self.text) - sum(map(self.text.count, " \t\n\x0b\x0c\r"))

    @cached_property
    def n_symbols(self) -> int:
        return sum(map(self.text.count, "#*$%&|<>"))

    @cached_property
    def lines(self) -> list[str]:
        """Lines that hold a word."""
        return [line for line in self.text.split("\n") if line.strip(" \t\x0b\x0c\r")]

    @cached_property
    def n_dup_lines(self) -> int:
        return len(self.lines) - len(set(self.lines))

    @cached_property
    def n_repeat_words(self) -> int:
        """Words inside three-word windows that the text holds more than once."""
        windows = list(zip(self.words, self.words[1:], self.words[2:]))
        if len(set(windows)) == len(windows):
            return 0
        times, covered, total = Counter(windows), 0, 0
        for at, window in enumerate(windows):
            if times[window] > 1:
                total += at + 3 - max(covered, at)
                covered = at + 3
        return total

    @property
    def base_failed(self) -> bool:
        """Too short to judge, or mostly repetition."""
        return len(self.words) < 50 or 100 * self.n_repeat_words > 50 * len(self.words)


class Rule(NamedTuple):
    name: str
    rejects: Callable[[Text], bool]


RULES = (
    Rule("symbols", lambda t: 10 * t.n_symbols > len(t.words)),
    Rule("word_length", lambda t: not 2 * len(t.words) <= t.word_chars <= 12 * len(t.words)),
    Rule("repeated_lines", lambda t: 2 * t.n_dup_lines > len(t.lines)),
    Rule("few_letters", lambda t: 10 * sum(map(bool, map(_letters, t.text.split()))) < 7 * len(t.words)),
    Rule("shouting", lambda t: 2 * sum(map(str.isupper, t.text.split())) > len(t.words)),
    Rule("exclamations", lambda t: 5 * t.text.count("!") > len(t.words)),
    Rule("few_distinct_words", lambda t: len(set(t.words)) ** 2 < len(t.words)),
)


def rank_rules(documents: DataFrame, rules: tuple[Rule, ...] = RULES, sample: int = SAMPLE_DOCUMENTS) -> tuple[Rule, ...]:
    """The rules by rejections per second, most first, measured on about ``sample`` documents.

    The sample only sets the order. Whatever the order, a document is kept if no rule rejects it.
    """
    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = batch.column("text").to_pylist()
            for i, rule in enumerate(rules):
                began = time.thread_time()
                n = sum(rule.rejects(Text(t)) for t in texts)
                yield pa.RecordBatch.from_pydict({"rule": [i], "seconds": [time.thread_time() - began], "rejected": [n]})

    some = documents.select("text").sample(min(1.0, sample / max(1, documents.count())), 5)
    measured = some.mapInArrow(measure, "rule long, seconds double, rejected long").groupBy("rule").agg(
        (F.sum("rejected") / (F.sum("seconds") + 1e-6)).alias("gain")).collect()
    gain = {row["rule"]: row["gain"] for row in measured}
    return tuple(rules[i] for i in sorted(range(len(rules)), key=lambda i: -gain.get(i, 0.0)))


def judge_documents(documents: DataFrame, rules: tuple[Rule, ...] = RULES) -> DataFrame:
    """doc_id, the base counts, base_failed, kept and rejected_by for every document.

    ``documents`` has doc_id and text; other columns are ignored. A null text has no words, so it
    fails the base test. Documents that pass it go through the rules in the order of
    ``rank_rules`` until one rejects them; ``rejected_by`` names it and is null for the others.
    """
    cascade = rank_rules(documents, rules)

    def judge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in small_slices(batches):
            rows = []
            for doc_id, text in zip(part.column("doc_id").to_pylist(), map(Text, part.column("text").to_pylist())):
                by = None if text.base_failed else next((r.name for r in cascade if r.rejects(text)), None)
                rows.append((doc_id, len(text.words), text.word_chars, text.n_symbols, text.n_dup_lines,
                             text.n_repeat_words, text.base_failed, not text.base_failed and by is None, by))
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(
                zip(*rows), [pa.int64()] * 6 + [pa.bool_(), pa.bool_(), pa.string()])],
                names=["doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
                       "base_failed", "kept", "rejected_by"])
    return documents.select("doc_id", "text").mapInArrow(judge, (
        "doc_id long, n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long, "
        "base_failed boolean, kept boolean, rejected_by string"))


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Word, symbol and repetition counts of every document and whether it is kept."""
    return judge_documents(read_table(spark, data_dir, "documents")).drop("rejected_by")
