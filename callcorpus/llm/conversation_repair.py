"""Repairs the structure of conversations with the fewest edits, and says which ones.

A repaired conversation is empty, or has an optional system turn and then turns of user and
assistant in alternation, ending with the assistant. Edits, with their letters: keep a turn (K, free), give it the
role user or assistant (R, 1), delete it (D, 2), or insert an empty turn of user or assistant (I, 5). A truncated turn
that stays costs 5 more; a blank or repeated one must go.

Which edits are cheapest depends on all later turns. The cost of every way to go on is therefore
carried from the end to the start (the Viterbi algorithm), in chunks that begin with guessed costs. After a few
turns the guess only shifts all costs by a constant, which changes no choice. Chunks whose guess was wrong run
again until nothing but constants changes, so that a conversation of any length is spread over tasks.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, functions as F

from callcorpus.session import materialize, store

SPACE = " \t\n\x0b\f\r"
CHUNK = 64  # turns in one chunk; a task runs all its chunks side by side
# What stands last in the repaired conversation: nothing, the system turn, a user's or an assistant's turn.
NOTHING, SYSTEM, USER, ASSISTANT = range(4)
EXPECTED = [USER, USER, ASSISTANT, USER]
CLOSING = ["", "II", "I", ""]
AT_END = np.array([0, 10, 5, 0])
OTHER, CUT, DELETE, PAD = 3, 4, 8, 9  # a turn's kind is 0-3 for s, u, a, other; 4 more if truncated; or one of the last two
OPTIONS = 6


def _edit_tables() -> tuple[np.ndarray, np.ndarray, list]:
    """Cost, next state and letters of the edits for each kind of turn and state, in the order of the letters."""
    cost, after = np.full((10, 4, OPTIONS), 10**6), np.zeros((10, 4, OPTIONS), np.int64)
    letters = [[[""] * OPTIONS for _ in range(4)] for _ in range(10)]
    for kind in range(10):
        for state in range(4):
            found = [("", 0, state)] if kind == PAD else []
            for inserted in (0, 1) if kind != PAD else ():
                at = EXPECTED[state] if inserted else state
                found.append(("I" * inserted + "D", 5 * inserted + 2, at))
                if kind == DELETE:
                    continue
                extra, role = 5 * inserted + 5 * (kind >= CUT), kind % CUT
                keeps = at == NOTHING if role == 0 else role != OTHER and role + 1 == EXPECTED[at]
                if keeps:
                    found.append(("I" * inserted + "K", extra, role + 1))
                found.append(("I" * inserted + "R", extra + 1, EXPECTED[at]))
            for i, (text, price, to) in enumerate(sorted(found)):
                cost[kind, state, i], after[kind, state, i], letters[kind][state][i] = price, to, text
    return cost, after, letters


COST, AFTER, LETTERS = _edit_tables()


def cheapest_edits(kinds: np.ndarray, last: np.ndarray, tail: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The best option of every turn for each state before it, and the costs of going on from the first turn.

    ``last`` marks the turns that end a conversation, ``tail`` is the cost of going on after the final
    turn. Costs are relative to the first state, so that vectors that differ by a constant are equal.
    """
    chunks = max(1, -(-len(kinds) // CHUNK))
    kinds = np.r_[kinds, np.full(chunks * CHUNK - len(kinds), PAD)]
    last = np.r_[last, np.zeros(len(kinds) - len(last), bool)]
    choice, costs = np.zeros((len(kinds), 4), np.int8), np.full((len(kinds) + 1, 4), -(10**9))
    entered = np.zeros((chunks, 4), np.int64)
    entered[-1] = costs[-1] = tail - tail[0]
    todo = np.arange(chunks)
    while len(todo):
        now, vector = todo, entered[todo]
        for step in range(CHUNK - 1, -1, -1):
            at = now * CHUNK + step
            vector = np.where(last[at, None], AT_END, vector)
            total = COST[kinds[at]] + vector[np.arange(len(at))[:, None, None], AFTER[kinds[at]]]
            choice[at], vector = total.argmin(axis=2), total.min(axis=2)
            vector = vector - vector[:, :1]
            changed = (vector != costs[at]).any(axis=1)
            costs[at] = vector
            now, vector = now[changed], vector[changed]  # the rest of the others stands as it is
            if not len(now):
                break
        true = costs[(np.arange(chunks) + 1) * CHUNK]
        todo = np.flatnonzero((true != entered).any(axis=1))
        entered = true.copy()
    return choice, costs[0]


class _Run:
    """The turns of one partition in order, with what the partitions beside it say."""

    def __init__(self, batches: Iterator[pa.RecordBatch], tails: dict[int, list[int]]):
        batches = [b for b in batches if len(b)]
        self.empty = not batches
        if self.empty:
            return
        self.table = table = pa.Table.from_batches(batches)
        self.part = table["part"][0].as_py()
        code = table["conv_id"].combine_chunks().dictionary_encode(null_encoding="encode").indices.to_numpy()
        self.starts = np.r_[True, code[1:] != code[:-1]]
        self.kind, self.copies, self.role = (table[c].to_numpy() for c in ("kind", "copies", "role"))
        last = np.r_[self.starts[1:], self.part not in tails]
        self.choice, self.head = cheapest_edits(self.kind, last, np.array(tails.get(self.part, AT_END)))
        self.last = last

    def states(self, entry: int, first: int = 0) -> list[int]:
        """The state before each turn from ``first`` on, and after the final one."""
        rows = slice(first, len(self.kind))
        after = np.take_along_axis(AFTER[self.kind[rows]], self.choice[rows, :, None].astype(np.int64), axis=2)[:, :, 0]
        state, out = entry, []
        for starts, to in zip(self.starts[rows].tolist(), after.tolist()):
            if starts and out:
                state = NOTHING
            out.append(state)
            state = to[state]
        return out + [state]


def _summary(tails: dict[int, list[int]], schema: pa.Schema):
    """One row for each partition: its first and last conversation, the costs at its start and the states at its end."""
    def summarise(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        run = _Run(batches, tails)
        if run.empty:
            return
        begun = int(np.flatnonzero(run.starts)[-1])
        ends = [run.states(entry if begun == 0 else NOTHING, begun)[-1] for entry in range(4)]
        yield pa.RecordBatch.from_pylist([{
            "part": run.part, "first_id": run.table["conv_id"][0].as_py(), "last_id": run.table["conv_id"][-1].as_py(), "head": run.head.tolist(),
            "ends": ends, "whole": begun == 0, "turn": run.table["turn"][-1].as_py(), "role": int(run.role[-1])}], schema=schema)
    return summarise


def _audits(tails: dict[int, list[int]], before: dict[int, tuple], schema: pa.Schema):
    """One row for each conversation in a partition: its counts, cost and edits there."""
    def audit(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        run = _Run(batches, tails)
        if run.empty:
            return
        entry, turn, role = before.get(run.part, (NOTHING, None, None))
        states = run.states(entry)
        begins = np.flatnonzero(run.starts)
        turns = run.table["turn"].combine_chunks()
        known, turns = ~turns.is_null().to_numpy(zero_copy_only=False), turns.fill_null(0).to_numpy()
        pairs = ~run.starts
        if run.part in before:
            pairs[0] = True
        known_before, turn_before = np.r_[turn is not None, known[:-1]], np.r_[turn or 0, turns[:-1]]
        gaps = np.where(pairs & known & known_before, np.maximum(turns - turn_before - 1, 0), 0)
        roles = np.r_[OTHER if role is None else role, run.role]
        legal = np.isin(roles[:-1] * 4 + run.role, [0 * 4 + 1, 1 * 4 + 2, 2 * 4 + 1])
        picked = run.choice[np.arange(len(run.kind)), states[:-1]].astype(np.int64)
        cost = COST[run.kind, states[:-1], picked] + 2 * (run.copies - 1)
        edits = [LETTERS[k][s][c] + "D" * (n - 1) for k, s, c, n in zip(run.kind.tolist(), states, picked.tolist(), run.copies.tolist())]
        after = AFTER[run.kind, states[:-1], picked]
        for i in np.flatnonzero(run.last & (AT_END[after] > 0)).tolist():
            edits[i] += CLOSING[after[i]]
            cost[i] += AT_END[after[i]]
        blank = run.table["blank"].to_numpy()
        repeated = np.where(blank, 0, np.where(run.kind == DELETE, run.copies, run.copies - 1))
        columns = {"gaps": gaps, "blank": np.where(blank, run.copies, 0), "duplicate": repeated,
                   "truncated": (run.kind >= CUT) & (run.kind < DELETE), "illegal": (pairs & ~legal) + run.copies - 1, "cost": cost}
        sums = [pa.array(np.add.reduceat(c.astype(np.int64), begins)) for c in columns.values()]
        texts = ["".join(edits[a:b]) for a, b in zip(begins, [*begins[1:], len(edits)])]
        yield pa.RecordBatch.from_arrays([run.table["conv_id"].combine_chunks().take(pa.array(begins)), pa.array([run.part] * len(begins), pa.int32()),
                                          *sums, pa.array(texts, pa.string())], schema=schema)
    return audit


def _with_marks(turns: DataFrame) -> DataFrame:
    """Each turn with a digest of its role and text; a null role or text counts as empty."""
    role, text = (F.coalesce(F.col(c).cast("string"), F.lit("")) for c in ("role", "text"))
    return turns.select("conv_id", F.col("turn").cast("long").alias("turn"), role.alias("role"), text.alias("text")).withColumn(
        "mark", F.unhex(F.md5(F.concat(F.length("role").cast("string"), F.lit(":"), "role", "text"))))


def _role_code(role: str) -> Column:
    initial = F.substring(role, 1, 1)
    return F.when(initial == "s", 0).when(initial == "u", 1).when(initial == "a", 2).otherwise(OTHER)


def audit_conversations(turns: DataFrame) -> DataFrame:
    """conv_id, gaps, blank, duplicate, truncated, illegal, cost, audit for every conversation in ``turns``.

    ``turns`` has conv_id, turn, role and text; other columns are ignored. A conversation is read by turn, nulls
    first; turns of one number come in the order of a digest of role and text. Rows without conv_id are one conversation.
    ``gaps`` counts missing turn numbers. Of a turn's faults only the first counts: ``blank`` (nothing but white space),
    ``duplicate`` (role and text stood before), ``truncated`` (does not end in a full stop, exclamation or question mark).
    ``illegal`` counts neighbours whose roles cannot follow each other. ``audit`` has the letters of the cheapest
    edits in order, the alphabetically first of equally cheap ones.
    """
    spark = turns.sparkSession
    conv = turns.schema["conv_id"].dataType.simpleString()
    ended = F.rtrim("text", F.lit(SPACE))
    closed = ended.endswith(".") | ended.endswith("!") | ended.endswith("?")
    marked = _with_marks(turns).select("conv_id", "turn", "mark", _role_code("role").alias("role"), (ended == "").alias("blank"), closed.alias("closed"))
    # Copies with one turn number are counted, not moved.
    rows = store(marked.groupBy(*marked.columns).agg(F.count("*").alias("copies")), "conversation-turns")
    repeated = (rows.where("not blank").groupBy("conv_id", "mark").agg(F.min(F.struct("turn")).alias("first"), F.count("*").alias("times"))
                .where("times > 1").select(F.col("conv_id").alias("_conv"), F.col("mark").alias("_mark"), "first"))
    later = F.col("first").isNotNull() & ~F.col("turn").eqNullSafe(F.col("first.turn"))
    kind = F.when(F.col("blank") | later, DELETE).otherwise(F.col("role") + F.when(F.col("closed"), 0).otherwise(CUT))
    rows = rows.join(repeated, F.col("conv_id").eqNullSafe(F.col("_conv")) & (F.col("mark") == F.col("_mark")), "left").select(
        "conv_id", "turn", "mark", "role", "blank", "copies", kind.alias("kind"))
    order = ["conv_id", "turn", "mark"]
    parts = int(spark.conf.get("spark.sql.shuffle.partitions"))
    ordered = materialize(rows.repartitionByRange(parts, *order).sortWithinPartitions(*order).drop("mark")).withColumn("part", F.spark_partition_id())

    arrow = {f.name: f.type for f in ordered.limit(0).toArrow().schema}
    summary = pa.schema([("part", pa.int32()), ("first_id", arrow["conv_id"]), ("last_id", arrow["conv_id"]), ("head", pa.list_(pa.int64())),
                         ("ends", pa.list_(pa.int64())), ("whole", pa.bool_()), ("turn", pa.int64()), ("role", pa.int64())])
    summary_ddl = f"part int, first_id {conv}, last_id {conv}, head array<long>, ends array<long>, whole boolean, turn long, role long"
    tails, found, asked = {}, {}, ordered
    while True:
        found |= {r.part: r for r in asked.mapInArrow(_summary(tails, summary), summary_ddl).collect()}
        chain = [found[p] for p in sorted(found)]
        goes_on = [(a, b) for a, b in zip(chain, chain[1:]) if a.last_id == b.first_id]
        changed = [a.part for a, b in goes_on if tails.get(a.part) != b.head]
        tails = {a.part: b.head for a, b in goes_on}
        if not changed:
            break
        asked = ordered.where(F.col("part").isin(changed))
    before, state = {}, {}
    for a in chain:
        state[a.part] = a.ends[before[a.part][0] if a.part in before and a.whole else NOTHING]
        for b in (b for x, b in goes_on if x is a):
            before[b.part] = (state[a.part], a.turn, a.role)

    counts = ["gaps", "blank", "duplicate", "truncated", "illegal", "cost"]
    piece = pa.schema([("conv_id", arrow["conv_id"]), ("part", pa.int32()), *((c, pa.int64()) for c in counts), ("audit", pa.string())])
    pieces = ordered.mapInArrow(_audits(tails, before, piece), f"conv_id {conv}, part int, {', '.join(f'{c} long' for c in counts)}, audit string")
    return pieces.groupBy("conv_id").agg(*(F.sum(c).alias(c) for c in counts), F.array_join(
        F.array_sort(F.collect_list(F.struct("part", "audit")))["audit"], "").alias("audit"))


def _repaired(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[dict, str | None, str | None]]:
    """(conversation, role, text) for every turn that stays or is new, and (conversation, None, None) after the last one."""
    now, edits, at, speaker = None, "", 0, None

    def next_role() -> str:
        return "assistant" if speaker == "u" else "user"

    for row in (row for batch in batches for row in batch.to_pylist()):
        if now is not None:
            while edits[at:at + 1] == "I":
                role = next_role()
                at, speaker = at + 1, role[0]
                yield now, role, ""
        if row["is_turn"]:
            edit, at = edits[at], at + 1
            role = next_role() if edit == "R" else row["role"]
            if edit != "D":
                speaker = role[0]
                yield now, role, row["text"]
        else:
            if now is not None:
                yield now, None, None
            now, edits, at, speaker = row, row["audit"], 0, None
    if now is not None:
        for _ in edits[at:]:
            role = next_role()
            speaker = role[0]
            yield now, role, ""
        yield now, None, None


def _edits_with_turns(turns: DataFrame, audits: DataFrame) -> DataFrame:
    """Every conversation's row of ``audits``, directly followed by its turns in order."""
    rows = audits.withColumn("is_turn", F.lit(False)).unionByName(_with_marks(turns).withColumn("is_turn", F.lit(True)), allowMissingColumns=True)
    return rows.repartition("conv_id").sortWithinPartitions("conv_id", "is_turn", "turn", "mark").drop("turn", "mark")


def repaired_turns(turns: DataFrame, audits: DataFrame) -> DataFrame:
    """conv_id, place, role, text: the turns of all conversations after the edits in ``audits``, counted from 0."""
    def repair(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows, place = [], 0
        for conversation, role, text in _repaired(batches):
            if role is None:
                place = 0
                continue
            rows.append({"conv_id": conversation["conv_id"], "place": place, "role": role, "text": text})
            place += 1
            if len(rows) == 1000:
                yield pa.RecordBatch.from_pylist(rows, schema=schema)
                rows = []
        yield pa.RecordBatch.from_pylist(rows, schema=schema)

    kind = turns.schema["conv_id"].dataType.simpleString()
    schema = pa.schema([turns.select("conv_id").limit(0).toArrow().schema.field(0), ("place", pa.int64()), ("role", pa.string()), ("text", pa.string())])
    return _edits_with_turns(turns, audits).mapInArrow(repair, f"conv_id {kind}, place long, role string, text string")


def repair_report(turns: DataFrame) -> DataFrame:
    """The audit of every conversation with repaired_sha256, a hash of its repaired turns.

    Hashed are the lines ``role:text`` of the repaired turns, joined by \\n. Such a hash needs the text from start to end, so
    each conversation streams through one task, a batch at a time.
    """
    audits = audit_conversations(turns)

    def digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows, total, between = [], hashlib.sha256(), b""
        for conversation, role, text in _repaired(batches):
            if role is not None:
                total.update(between + f"{role}:{text}".encode())
                between = b"\n"
                continue
            rows.append({f.name: conversation.get(f.name) for f in schema} | {"repaired_sha256": total.hexdigest()})
            total, between = hashlib.sha256(), b""
            if len(rows) == 1000:
                yield pa.RecordBatch.from_pylist(rows, schema=schema)
                rows = []
        yield pa.RecordBatch.from_pylist(rows, schema=schema)

    columns = ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in audits.schema)
    schema = pa.schema([turns.select("conv_id").limit(0).toArrow().schema.field(0), *((f.name, pa.string() if f.name == "audit" else pa.int64()) for f in audits.schema.fields[1:]),
                        ("repaired_sha256", pa.string())])
    return _edits_with_turns(turns, audits).mapInArrow(digest, f"{columns}, repaired_sha256 string")
