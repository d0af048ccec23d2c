"""Splitting stored calls into the turns of their speakers, and finding the turns that bear out a score."""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, Window, functions as F

from callcorpus.functions.text import is_blank, trim_unicode, words
from callcorpus.session import store

_SPACE = r"\s\x1c-\x1f"
# The start of a line that names a speaker: 1 to 100 characters, not all white space, then a colon
# with white space or the line's end after it. Only a line feed ends a line.
_TURN_START = rf"(?dmU)^(?=[^:\n]{{1,100}}:(?:[{_SPACE}]|$))(?=[^:\n]*[^:{_SPACE}])"


def speaker_turns(documents: DataFrame) -> DataFrame:
    """path, turn, speaker, role, text, n_words for every turn of every readable document.

    A turn starts at a line such as ``Jane Doe, CFO: Thank you.`` and holds all lines up to the next
    one. Words before the first turn are a turn without speaker and role. Blank texts have no turns.
    """
    text = F.regexp_replace("text", "^\ufeff", "")
    pieces = F.filter(F.split(text, _TURN_START, -1), lambda piece: ~is_blank(piece))
    turns = documents.where(F.col("text").isNotNull()).select("path", F.posexplode(pieces).alias("pos", "piece"))
    named = F.col("piece").rlike(_TURN_START.replace("^", r"\A", 1))
    colon = F.locate(":", F.col("piece"))
    turns = turns.select(
        "path", (F.col("pos") + 1).alias("turn"),
        F.when(named, F.substring_index("piece", ":", 1)).alias("who"),
        trim_unicode(F.when(named, F.substr("piece", colon + 1)).otherwise(F.col("piece"))).alias("text"))
    role = F.when(F.contains("who", F.lit(",")), trim_unicode(F.substr("who", F.locate(",", F.col("who")) + 1)))
    return turns.select("path", "turn", trim_unicode(F.substring_index("who", ",", 1)).alias("speaker"), role.alias("role"),
                        "text", F.regexp_count("text", F.lit(rf"(?U)[^{_SPACE}]+")).alias("n_words"))


#: Words that speak to each scored dimension, after its definition in the scoring rubric.
SEED_WORDS = {
    "innovativeness": ["creativity", "experimentation", "new", "products", "technological", "research"],
    "proactiveness": ["opportunity", "forward", "ahead", "competition", "anticipate", "demand"],
    "risk_taking": ["bold", "unknown", "debt", "committing", "uncertain", "ventures"],
}


def evidence_passages(turns: DataFrame, seeds: dict[str, list[str]] = SEED_WORDS, n: int = 3) -> DataFrame:
    """path, dimension, rank, turn, weight, text: the ``n`` turns of each call that speak most to each dimension.

    A turn weighs the sum of (1 + ln(tf)) * ln(N / df) over the dimension's seed words in it, with df and N
    counted over all turns but the operator's. Ties go to the earlier turn; turns that weigh nothing are left out.
    The texts are split into words once; text is stored only for turns with a seed word.
    """
    every = sorted({w for group in seeds.values() for w in group})
    passages = turns.where(F.coalesce(F.lower("speaker") != "operator", F.lit(True)))
    passages = passages.select("path", "turn", "text", F.filter(words("text"), lambda w: w.isin(every)).alias("hits"))
    passages = store(passages.select("path", "turn", "hits", F.when(F.size("hits") > 0, F.col("text")).alias("text")), "evidence_passages")
    counted = passages.agg(F.count("*").alias("N"), *(F.count_if(F.array_contains("hits", w)).alias(f"df_{i}")
                                                      for i, w in enumerate(every))).first()
    rarity = {w: math.log(counted["N"] / counted[f"df_{i}"]) for i, w in enumerate(every) if counted[f"df_{i}"]}

    def weight(word: str) -> Column:
        tf = F.size(F.filter("hits", lambda w: w == word))
        return F.when(tf > 0, (1 + F.log(tf)) * rarity[word]).otherwise(0.0)

    weights = [F.struct(F.lit(name).alias("dimension"),
                        F.round(sum((weight(w) for w in group if w in rarity), F.lit(0.0)), 6).alias("weight"))
               for name, group in seeds.items()]
    order = Window.partitionBy("path", "dimension").orderBy(F.desc("weight"), "turn")
    return (passages.where(F.size("hits") > 0).select("path", "turn", "text", F.inline(F.array(*weights))).where("weight > 0")
            .withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= n)
            .select("path", "dimension", "rank", "turn", "weight", "text"))
