"""Repair of conversations whose turns don't alternate, with the cheapest list of edits.

A sound conversation is empty, or an optional system turn followed by pairs of user and assistant turn.
Each turn is kept (0), given the role user or assistant (2), or deleted (3); turns with that role and no
text can be put in anywhere (2). Blank turns and repetitions have to go. A turn that breaks off costs 1
if it stays. The audit is the list of edits by their initials (K, R, D, I); of several cheapest lists
the smallest in ASCII order is taken.

The cheapest costs come from a Viterbi search over the four states of a conversation (nothing yet,
system, user, assistant). So that one huge conversation doesn't keep a single task busy, conversations
are cut into chunks that are searched at the same time, from their ends backwards. A chunk starts from a
guess of the costs behind it. Costs forget where they started: mostly the guess leads to the same
differences between the states as the true costs, and only differences decide. Chunks for which the
next one has shown other differences run again, until none is left. The edits are then read off
forwards, for each state in which a chunk can begin, and stitched together.

Turns are taken in the order of their numbers, null first; turns with the same number by role, then by
text. Null roles and texts count as one space. A role is known by its first character. Repeated rows are
repetitions. An empty table gives an empty result, and further columns are never looked at. Only the
checksum of a repaired conversation needs its texts one after another; they stream through one task.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window, functions as F
from pyspark.sql import types as T

from gradlens.llm.tables import stored

NOTHING, SYSTEM, USER, ASSISTANT = range(4)     # state: what the conversation ends in so far
INITIALS = {"u": 1, "a": 2, "s": 3}             # class of a turn by the first character of its role, else 0
FOLLOWING = np.array([USER, USER, ASSISTANT, USER])  # state after the turn that has to come next
NONE = 4                                        # no state: not allowed
KEPT = np.array([[NONE, USER, NONE, SYSTEM], [NONE, USER, NONE, NONE],
                 [NONE, NONE, ASSISTANT, NONE], [NONE, USER, NONE, NONE]])  # state, class of a kept turn -> state
REROLE, DELETE, INSERT, BROKEN = 2, 3, 2, 1     # costs
CUT, GONE, PAD = 4, 8, 16                       # marks of a turn beside its class: breaks off, has to go, no turn
FAR = 1 << 40
AT_END, GUESS = [0, 2 * INSERT, INSERT, 0], [0, 0, 0, 0]
CHUNK_BITS = 12                                 # chunks have up to 4096 turns
CELLS = 1 << 18                                 # turns, padding included, that are searched at once


def _known(turns: DataFrame, conv: str, turn: str, role: str, text: str) -> DataFrame:
    """The turns under fixed names, with what orders them and tells repetitions apart."""
    named = turns.select(F.col(conv).alias("_conv"), F.col(turn).alias("_turn"),
                         F.coalesce(F.col(role), F.lit(" ")).alias("_role"), F.coalesce(F.col(text), F.lit(" ")).alias("_text"))
    return named.select("*", F.left("_text", F.lit(64)).alias("_begin"),
                        F.unhex(F.sha2(F.concat_ws(":", F.length("_role"), "_role", "_text"), 256)).alias("_same"))


ORDER = ["_conv", "_turn", "_role", "_begin", "_same"]  # ascending, nulls first


def _coded(known: DataFrame) -> DataFrame:
    """_conv, _turn, at (ascending in the order of turns), fault and code. Texts are left behind here."""
    visible = F.regexp_replace("_text", r"[\x20\x09-\x0D]+$", "")
    kind = F.coalesce(*[F.when(F.col("_role").startswith(c), F.lit(k)) for c, k in INITIALS.items()], F.lit(0))
    small = stored(known.select("_conv", "_turn", "_role", "_begin", "_same", kind.alias("_kind"), (visible == "").alias("_blank"),
                                (~F.right(visible, F.lit(1)).isin(".", "!", "?")).alias("_cut")), "repair-turns")
    ordered = stored(small.repartitionByRange(*ORDER).sortWithinPartitions(*ORDER).select(
        "_conv", "_turn", "_same", "_kind", "_blank", "_cut", F.monotonically_increasing_id().alias("at")), "repair-ordered")
    repeated = (ordered.groupBy("_conv", "_same").agg(F.min("at").alias("_first"), F.count(F.lit(1)).alias("_n"))
                .filter("_n > 1").select(F.col("_conv").alias("_c"), F.col("_same").alias("_s"), "_first"))
    seen = ordered.join(repeated, F.col("_conv").eqNullSafe(F.col("_c")) & (F.col("_same") == F.col("_s")), "left")
    fault = (F.when(F.col("_blank"), "blank").when(F.col("at") > F.col("_first"), "duplicate").when(F.col("_cut"), "truncated"))
    code = F.col("_kind") + F.when(fault == "truncated", CUT).when(fault.isNotNull(), GONE).otherwise(0)
    return seen.select("_conv", "_turn", "at", fault.alias("fault"), code.cast("byte").alias("code"))


def _aligned(batch: pa.RecordBatch) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Numbers of rows with similar length, and their codes as a matrix aligned to the right."""
    codes = batch.column("codes")
    lengths, flat = pc.list_value_length(codes).to_numpy(), codes.flatten().to_numpy()
    starts, order, at = np.cumsum(lengths) - lengths, np.argsort(lengths, kind="stable"), 0
    while at < len(order):
        stop = at + 1
        while stop < len(order) and (stop + 1 - at) * lengths[order[stop]] <= CELLS:
            stop += 1
        rows = order[at:stop]
        width = int(lengths[rows[-1]])
        place = np.arange(width) - (width - lengths[rows])[:, None]
        yield rows, np.where(place >= 0, flat[np.maximum(starts[rows][:, None] + place, 0)], PAD)
        at = stop


def _options(code: np.ndarray, after: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Costs to the end if the turn is deleted, kept or given the role that has to follow, by state."""
    fixed = np.where(code & GONE, FAR, np.where(code & CUT, BROKEN, 0))[:, None]
    wide = np.concatenate([after, np.full((len(after), 1), FAR)], axis=1)
    return after + DELETE, fixed + np.take_along_axis(wide, KEPT[:, code & 3].T, 1), fixed + REROLE + after[:, FOLLOWING]


def costs_backwards(codes: np.ndarray, end: np.ndarray) -> list[np.ndarray]:
    """Costs to the end before each column of turns (rows are chunks) and behind the last, by state."""
    costs = [end]
    for code in codes.T[::-1]:
        best = np.minimum.reduce(_options(code, costs[-1]))
        for _ in range(3):  # turns put in before this one
            best = np.minimum(best, INSERT + best[:, FOLLOWING])
        costs.append(np.where((code == PAD)[:, None], costs[-1], best))
    return costs[::-1]


def edits_forwards(codes: np.ndarray, costs: list[np.ndarray], state: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The least list of edits that the costs allow: letters (0: none), the state behind it, its cost."""
    letters, price, row = np.zeros((*codes.shape, 4), np.uint8), np.zeros(len(codes), np.int64), np.arange(len(codes))
    for i, code in enumerate(codes.T):
        here, turn = costs[i], code != PAD
        deleted, kept, _ = _options(code, costs[i + 1])
        for slot in range(3):
            put_in = turn & (deleted[row, state] != here[row, state]) & (INSERT + here[row, FOLLOWING[state]] == here[row, state])
            letters[put_in, i, slot] = ord("I")
            price += INSERT * put_in
            state = np.where(put_in, FOLLOWING[state], state)
        drop = turn & (deleted[row, state] == here[row, state])
        keep = turn & ~drop & (kept[row, state] == here[row, state])
        change = turn & ~drop & ~keep
        letters[:, i, 3] = np.select([drop, keep, change], [ord("D"), ord("K"), ord("R")], 0)
        price += DELETE * drop + REROLE * change + BROKEN * ((keep | change) & (code & CUT > 0))
        state = np.select([keep, change], [KEPT[state, code & 3], FOLLOWING[state]], state)
    return letters, state, price


def _vectors(column: pa.Array) -> np.ndarray:
    return column.flatten().to_numpy().reshape(-1, 4)


def _start_costs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Adds the costs at the start of each chunk, less the smallest of them."""
    for batch in batches:
        out, end = np.zeros((len(batch), 4), np.int64), _vectors(batch.column("end")) if len(batch) else None
        for rows, codes in _aligned(batch):
            out[rows] = costs_backwards(codes, end[rows])[0]
        out -= out.min(axis=1, keepdims=True) if len(batch) else 0
        yield pa.RecordBatch.from_arrays([*(batch.column(c) for c in ("_conv", "chunk", "end")), pa.array(out.tolist(), pa.list_(pa.int64()))],
                                         ["_conv", "chunk", "end", "start"])


def _settled(chunks: DataFrame) -> DataFrame:
    """_conv, chunk, end: for chunks of cut conversations, costs behind them that are right but for a constant."""
    def run(table: DataFrame) -> DataFrame:
        costs = T.ArrayType(T.LongType())
        schema = T.StructType([table.schema["_conv"], table.schema["chunk"]]).add("end", costs).add("start", costs)
        return table.select("_conv", "chunk", "codes", "end").mapInArrow(_start_costs, schema)

    def vector(numbers):
        return F.array(*[F.lit(n).cast("long") for n in numbers])

    state = run(chunks.withColumn("end", F.when(F.col("last"), vector(AT_END)).otherwise(vector(GUESS))))
    while True:
        shown = F.lead("start").over(Window.partitionBy("_conv").orderBy("chunk"))
        state = stored(state.withColumn("shown", shown).withColumn("stale", F.coalesce(F.col("shown") != F.col("end"), F.lit(False))),
                       "repair-costs")
        stale = state.filter("stale").select(F.col("_conv").alias("_c"), F.col("chunk").alias("_k"), F.col("shown").alias("end"))
        if stale.isEmpty():
            return state.select("_conv", "chunk", "end")
        again = chunks.join(stale, F.col("_conv").eqNullSafe(F.col("_c")) & (F.col("chunk") == F.col("_k")))
        state = state.filter("NOT stale").select("_conv", "chunk", "end", "start").unionByName(run(again))


PATHS = T.ArrayType(T.StructType().add("audit", T.StringType()).add("state", T.IntegerType()).add("cost", T.LongType()))


def _trace(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Per chunk: its edits for each state it can begin in, pairs of roles that can't follow each other,
    and the classes of its first and last turn."""
    legal = np.zeros((4, 4), bool)
    legal[[3, 1, 2], [1, 2, 1]] = True
    for batch in batches:
        paths, pairs = [[] for _ in range(len(batch))], np.zeros(len(batch), np.int64)
        ends = np.zeros((len(batch), 2), np.int32)
        first, last = (batch.column(c).to_numpy(zero_copy_only=False) for c in ("first", "last"))
        for rows, codes in _aligned(batch):
            a, b = codes[:, :-1], codes[:, 1:]
            pairs[rows] = ((a != PAD) & ~legal[a & 3, b & 3]).sum(axis=1)
            ends[rows] = np.stack([codes[np.arange(len(rows)), (codes != PAD).argmax(axis=1)] & 3, codes[:, -1] & 3], axis=1)
            costs = costs_backwards(codes, _vectors(batch.column("end"))[rows])
            for begin in range(4):
                some = np.flatnonzero(~first[rows]) if begin else np.arange(len(rows))  # a conversation begins with nothing
                if not len(some):
                    continue
                letters, state, price = edits_forwards(codes[some], [c[some] for c in costs], np.full(len(some), begin))
                for i, row in enumerate(rows[some]):
                    missing = {SYSTEM: 2, USER: 1}.get(int(state[i]), 0) if last[row] else 0
                    found = letters[i].ravel()
                    paths[row].append({"audit": found[found > 0].tobytes().decode() + "I" * missing, "state": int(state[i]),
                                       "cost": int(price[i]) + INSERT * missing})
        yield pa.RecordBatch.from_arrays(
            [batch.column("_conv"), batch.column("chunk"), pa.array(pairs), pa.array(ends[:, 0]), pa.array(ends[:, 1]),
             pa.array(paths, pa.list_(pa.struct([("audit", pa.string()), ("state", pa.int32()), ("cost", pa.int64())])))],
            ["_conv", "chunk", "illegal", "head", "tail", "paths"])


def _audits(coded: DataFrame, chunk_bits: int) -> DataFrame:
    """_conv, illegal, cost, audit."""
    line = Window.partitionBy("_conv").orderBy("chunk")
    chunks = stored(coded.groupBy("_conv", F.shiftright("at", chunk_bits).alias("chunk"))
                    .agg(F.array_sort(F.collect_list(F.struct("at", "code"))).alias("turns"))
                    .select("_conv", "chunk", F.col("turns.code").alias("codes"), F.lag("chunk").over(line).isNull().alias("first"),
                            F.lead("chunk").over(line).isNull().alias("last")), "repair-chunks")
    cut = chunks.filter("NOT (first AND last)")
    whole = chunks.filter("first AND last").withColumn("end", F.array(*[F.lit(n).cast("long") for n in AT_END]))
    if not cut.isEmpty():
        ends = _settled(cut).select(F.col("_conv").alias("_c"), F.col("chunk").alias("_k"), "end")
        whole = whole.unionByName(cut.join(ends, F.col("_conv").eqNullSafe(F.col("_c")) & (F.col("chunk") == F.col("_k")))
                                  .drop("_c", "_k"))
    schema = T.StructType([chunks.schema["_conv"], chunks.schema["chunk"]])
    for name, kind in [("illegal", T.LongType()), ("head", T.IntegerType()), ("tail", T.IntegerType()), ("paths", PATHS)]:
        schema = schema.add(name, kind)
    traced = whole.mapInArrow(_trace, schema)
    begin = F.struct(F.lit(0).alias("state"), F.lit("").alias("audit"), F.lit(0).cast("long").alias("cost"),
                     F.lit(0).cast("long").alias("illegal"), F.lit(None).cast("int").alias("tail"))

    def stitch(so_far, chunk):
        path = F.element_at(chunk["paths"], so_far["state"] + 1)
        meeting = so_far["tail"] * 4 + chunk["head"]
        bad = F.when(so_far["tail"].isNotNull() & ~meeting.isin(3 * 4 + 1, 1 * 4 + 2, 2 * 4 + 1), 1).otherwise(0)
        return F.struct(path["state"].alias("state"), F.concat(so_far["audit"], path["audit"]).alias("audit"),
                        (so_far["cost"] + path["cost"]).alias("cost"),
                        (so_far["illegal"] + chunk["illegal"] + bad).alias("illegal"), chunk["tail"].alias("tail"))

    whole = traced.groupBy("_conv").agg(F.array_sort(F.collect_list(F.struct("chunk", "illegal", "head", "tail", "paths"))).alias("_all"))
    return (whole.select("_conv", F.aggregate("_all", begin, stitch).alias("_sum"))
            .select("_conv", F.col("_sum.illegal").alias("illegal"), F.col("_sum.cost").alias("cost"), F.col("_sum.audit").alias("audit")))


class _Repaired:
    """The checksum of one conversation's turns after its edits, taken turn by turn."""

    def __init__(self, audit: str):
        self.audit, self.at, self.state, self.sum, self.turns = audit, 0, NOTHING, hashlib.sha256(), 0

    def _add(self, role: str, text: str) -> None:
        self.sum.update(("\n" * (self.turns > 0) + f"{role}:{text}").encode())
        self.turns += 1

    def _follow(self, text: str) -> None:
        self.state = int(FOLLOWING[self.state])
        self._add("user" if self.state == USER else "assistant", text)

    def insertions(self) -> None:
        while self.audit[self.at:self.at + 1] == "I":
            self._follow("")
            self.at += 1

    def turn(self, role: str, text: str) -> None:
        self.insertions()
        edit, self.at = self.audit[self.at], self.at + 1
        if edit == "R":
            self._follow(text)
        elif edit == "K":
            self.state = int(KEPT[self.state, INITIALS[role[0]]])
            self._add(role, text)


def _digests(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Conversations, each a row with its audit followed by its turns -> the rows with the audits, with checksums."""
    waiting, current = None, None

    def finished(heads: list[pa.RecordBatch], sums: list[str]) -> Iterator[pa.RecordBatch]:
        if heads:
            table = pa.Table.from_batches(heads).drop_columns(["_role", "_text"])
            yield from table.append_column("repaired_sha256", pa.array(sums)).combine_chunks().to_batches()

    for batch in batches:
        heads, sums = [], []
        audits, roles, texts = (batch.column(c).to_pylist() for c in ("audit", "_role", "_text"))
        for i, audit in enumerate(audits):
            if audit is None:
                current.turn(roles[i], texts[i])
                continue
            if current:
                current.insertions()
                heads.append(waiting)
                sums.append(current.sum.hexdigest())
            waiting, current = batch.slice(i, 1), _Repaired(audit)
        yield from finished(heads, sums)
    if current:
        current.insertions()
        yield from finished([waiting], [current.sum.hexdigest()])


def repair_conversations(turns: DataFrame, conv_col: str = "conv_id", turn_col: str = "turn", role_col: str = "role",
                         text_col: str = "text", chunk_bits: int = CHUNK_BITS) -> DataFrame:
    """One row per conversation: ``_conv``, gaps (missing turn numbers), blank, duplicate and truncated (turns
    by their first fault), illegal (neighbours whose roles can't follow each other), cost, audit and
    repaired_sha256 (of the repaired turns as lines ``role:text``)."""
    known = _known(turns, conv_col, turn_col, role_col, text_col)
    coded = stored(_coded(known), "repair-coded")
    numbers = F.max("_turn") - F.min("_turn") + 1 - F.count_distinct("_turn")
    counts = coded.groupBy("_conv").agg(F.coalesce(numbers, F.lit(0)).cast("long").alias("gaps"),
                                        *[F.count_if(F.coalesce(F.col("fault") == f, F.lit(False))).alias(f) for f in ("blank", "duplicate", "truncated")])
    audits = _audits(coded, chunk_bits).withColumnRenamed("_conv", "_c")
    heads = counts.join(audits, F.col("_conv").eqNullSafe(F.col("_c"))).drop("_c")
    rows = _with_turns(heads, known)
    schema = T.StructType([f for f in rows.schema if f.name not in ("_role", "_text")]).add("repaired_sha256", T.StringType())
    return stored(rows.mapInArrow(_digests, schema), "repair-results")


def _with_turns(heads: DataFrame, known: DataFrame) -> DataFrame:
    """Each conversation in one task: the row with its audit, then its turns in order."""
    both = heads.withColumn("_head", F.lit(0)).unionByName(known.withColumn("_head", F.lit(1)), allowMissingColumns=True)
    return (both.repartition("_conv").sortWithinPartitions(ORDER[0], "_head", *ORDER[1:])
            .select(*heads.columns, "_role", "_text"))
