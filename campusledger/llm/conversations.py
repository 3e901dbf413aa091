"""Repair of broken conversations by the cheapest edits.

A sound conversation is an optional system turn and then pairs of a user's and an
assistant's turn, or nothing. Turns may be kept, given another role, deleted or
inserted. What the rest of a conversation costs depends on the state before it
alone: four costs, of which only the differences matter, and few differences ever
occur. So tables hold, for each such vector and each block of a few turns, the
vector before the block and the state after it (the Four Russians' method). A
conversation is then read block by block, from its end for the costs and from its
start for the states. Within the blocks, all at once, the costs are worked out
turn by turn from the end of the block, and the edits chosen from its start.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache
from hashlib import sha256

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from campusledger.session import ship_package, stored

#: Costs of the edits. A turn that breaks off costs 1 more unless it is deleted.
KEEP, REROLE, DELETE, INSERT, BROKEN_OFF = 0, 2, 3, 2, 1

#: Turns looked up at a time, and blocks worked out at a time.
_BLOCK, _AT_ONCE = 4, 1 << 18

# States: nothing yet, after the system turn, after a user's turn, after an assistant's turn.
_START, _SYSTEM, _USER, _ASSISTANT = range(4)
_NEXT = (_USER, _USER, _ASSISTANT, _USER)  # the turn that must come next
_ENDS = (0, 2 * INSERT, INSERT, 0)

# Kinds of turns: to be deleted; whole ones by role; broken off ones by role; none, which fills up blocks.
_KINDS, _NONE = 10, 9
_ROLES = "sua"  # initials of system, user and assistant; any other role comes after them
_FAULTS = ("", "blank", "duplicate", "truncated")


def _kept(state: int, role: int) -> int | None:
    """The state after a turn that keeps its role, if it may."""
    if role == 0:
        return _SYSTEM if state == _START else None
    return role + 1 if role < 3 and _NEXT[state] == role + 1 else None


def _choices(after: tuple[int, ...], kind: int, state: int) -> list[tuple[str, int, int]]:
    """Edits of a turn by letter, with the cost from there on and the state that follows."""
    found = [("D", DELETE + after[state], state)]
    if kind:
        role, broken = (kind - 1) % 4, BROKEN_OFF * (kind > 4)
        if (kept := _kept(state, role)) is not None:
            found.append(("K", KEEP + broken + after[kept], kept))
        found.append(("R", REROLE + broken + after[_NEXT[state]], _NEXT[state]))
    return found


def _before(after: tuple[int, ...], kind: int) -> tuple[int, ...]:
    """Costs before a turn, from those after it."""
    if kind == _NONE:
        return after
    plain = [min(cost for _, cost, _ in _choices(after, kind, state)) for state in range(4)]
    for _ in range(2):  # a turn or two may be inserted first
        plain = [min(cost, INSERT + plain[_NEXT[state]]) for state, cost in enumerate(plain)]
    return tuple(plain)


def _edits(after: tuple[int, ...], kind: int, state: int) -> tuple[str, int]:
    """The least letters among the cheapest edits up to a turn, and the state that follows."""
    before, letters = _before(after, kind), ""
    while kind != _NONE:
        inserted = ("I", INSERT + before[_NEXT[state]], _NEXT[state])
        letter, _, follows = min(c for c in [*_choices(after, kind, state), inserted] if c[1] == before[state])
        letters, state = letters + letter, follows
        if letter != "I":
            break
    return letters, state


class RepairTables:
    """Transitions of cost vectors and states for single turns and for blocks of them."""

    def __init__(self):
        vectors, known = [_ENDS], {_ENDS: 0}
        steps: list[list[tuple[int, int]]] = []
        for vector in vectors:  # grows while new vectors turn up
            steps.append([])
            for kind in range(_KINDS):
                costs = _before(vector, kind)
                least = tuple(c - min(costs) for c in costs)
                if least not in known:
                    known[least] = len(vectors)
                    vectors.append(least)
                steps[-1].append((known[least], min(costs)))
        self.vectors = np.array(vectors)
        self.vector, self.cost = np.moveaxis(np.array(steps), 2, 0)
        self.state = np.zeros((len(vectors), _KINDS, 4), np.int8)
        self.letters = np.zeros((len(vectors), _KINDS, 4, 3), np.uint8)
        for at in np.ndindex(self.state.shape):
            letters, self.state[at] = _edits(vectors[at[0]], at[1], at[2])
            self.letters[at][: len(letters)] = list(letters.encode())
        vector, cost = np.arange(len(vectors))[:, None], np.zeros((len(vectors), 1), np.int64)
        state = np.broadcast_to(np.arange(4), (len(vectors), 1, 4))
        kinds, rows = np.arange(_KINDS)[None, :, None], np.arange(len(vectors))[:, None, None]
        for _ in range(_BLOCK):  # one more turn in front of all blocks
            first = self.state[vector[:, None, :], kinds]
            state = state[rows[..., None], np.arange(vector.shape[1])[:, None], first].reshape(len(vectors), -1, 4)
            cost = (cost[:, None, :] + self.cost[vector[:, None, :], kinds]).reshape(len(vectors), -1)
            vector = self.vector[vector[:, None, :], kinds].reshape(len(vectors), -1)
        self.block_vector, self.block_cost, self.block_state = vector.astype(np.int16), cost, state

    def repair(self, turns: list[np.ndarray]) -> list[tuple[int, bytes]]:
        """Cost and edits of conversations given by the kinds of their turns."""
        sizes = np.array([-(-len(t) // _BLOCK) for t in turns])
        order = np.argsort(-sizes, kind="stable")
        first = np.cumsum(sizes) - sizes
        kinds = np.full(sizes.sum() * _BLOCK, _NONE, np.uint8)
        for turn, at in zip(turns, first * _BLOCK):
            kinds[at : at + len(turn)] = turn
        kinds = kinds.reshape(-1, _BLOCK)
        blocks = kinds.astype(np.int32) @ _KINDS ** np.arange(_BLOCK)[::-1]
        longest = sizes.max(initial=0)
        still = np.searchsorted(-sizes[order], -np.arange(longest), side="left")  # conversations with more blocks than 0, 1, ...
        vector, cost, state = np.zeros(len(turns), np.int16), np.zeros(len(turns), np.int64), np.zeros(len(turns), np.int8)
        right, left = np.zeros(len(blocks), np.int16), np.zeros(len(blocks), np.int8)
        for step in range(longest):
            some = order[: still[step]]
            at = first[some] + sizes[some] - 1 - step
            right[at] = vector[some]
            cost[some] += self.block_cost[vector[some], blocks[at]]
            vector[some] = self.block_vector[vector[some], blocks[at]]
        for step in range(longest):
            some = order[: still[step]]
            at = first[some] + step
            left[at] = state[some]
            state[some] = self.block_state[right[at], blocks[at], state[some]]
        cost += self.vectors[vector, _START]
        letters, lengths = [], []
        for at in range(0, len(blocks), _AT_ONCE):
            some, now = slice(at, at + _AT_ONCE), left[at : at + _AT_ONCE]
            after = [right[some]]
            for turn in range(_BLOCK - 1, 0, -1):
                after.append(self.vector[after[-1], kinds[some, turn]])
            chosen = np.zeros((len(now), _BLOCK, 3), np.uint8)
            for turn in range(_BLOCK):
                where = after[_BLOCK - 1 - turn], kinds[some, turn], now
                chosen[:, turn], now = self.letters[where], self.state[where]
            letters.append(chosen[chosen > 0].tobytes())
            lengths.append((chosen > 0).sum((1, 2)))
        text = b"".join(letters)
        ends = np.concatenate([[0], np.cumsum(np.concatenate([*lengths, []]))]).astype(np.int64)
        last = [b"I" * (_ENDS[s] // INSERT) for s in state]
        return [(int(c), text[ends[f] : ends[f + n]] + i) for c, f, n, i in zip(cost, first, sizes, last)]


@lru_cache(maxsize=1)
def _tables() -> RepairTables:
    return RepairTables()


def _conversations(batch: pa.RecordBatch) -> Iterator[np.ndarray]:
    """For each conversation the codes of its turns: 4 times the role, plus the fault."""
    for parts in batch["parts"]:
        yield np.frombuffer("".join(p["codes"] for p in parts.as_py()).encode(), np.uint8) - ord("A")


def _audit(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    sound = np.zeros((4, 4), bool)
    sound[[0, 1, 2], [1, 2, 1]] = True
    for batch in batches:
        codes = list(_conversations(batch))
        kinds = [np.where(c % 4 == 0, 1 + c // 4, np.where(c % 4 == 3, 5 + c // 4, 0)).astype(np.uint8) for c in codes]
        repaired = _tables().repair(kinds)
        faults = np.array([np.bincount(c % 4, minlength=4)[1:] for c in codes], np.int64).reshape(-1, 3)
        illegal = [int((~sound[c[:-1] // 4, c[1:] // 4]).sum()) for c in codes]
        counts = [*faults.T, np.array(illegal, np.int64), np.array([cost for cost, _ in repaired], np.int64)]
        audits = pa.array([edits.decode() for _, edits in repaired], pa.string())
        yield pa.record_batch([*batch.columns, *map(pa.array, counts), audits], [*batch.schema.names, *_FAULTS[1:], "illegal", "cost", "audit"])


def _placed_edits(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """A row for each turn of the repaired conversations; inserted ones have a negative ``row``."""
    for batch in batches:
        for one in (batch.slice(at, 256) for at in range(0, len(batch), 256)):
            found = []
            for parts, edits in zip(one["parts"].to_pylist(), one["audit"].to_pylist()):
                letters = np.frombuffer(edits.encode(), np.uint8)
                rows = np.full(len(letters), -1)
                rows[letters != ord("I")] = np.concatenate([np.arange(p["row"], p["row"] + len(p["codes"])) for p in parts] or [[]])
                rows = np.where(rows < 0, -1 - np.arange(len(rows)), rows)[letters != ord("D")]
                letters = letters[letters != ord("D")]
                place = np.arange(len(letters))
                answer = (place - len(letters) % 2) % 2 == 1  # an odd number of turns begins with the system's
                found.append((rows, place, np.where(letters == ord("K"), 0, 1 + answer)))
            lengths = [len(f[0]) for f in found]
            rows, place, role = (np.concatenate(c).astype(np.int64) for c in zip(*found))
            roles = pa.array([None, "user", "assistant"]).take(pa.array(role))
            name = one["conversation"].take(pa.array(np.repeat(np.arange(len(one)), lengths)))
            yield pa.record_batch([name, pa.array(rows), pa.array(place), roles], ["conversation", "row", "place", "new_role"])


def _line_hashes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    name, lines = None, None

    def done() -> pa.RecordBatch:
        return pa.record_batch([name, pa.array([lines.hexdigest()])], ["conversation", "sha256"])

    for batch in batches:
        for at, (first, line) in enumerate(zip(batch["first"].to_pylist(), batch["line"])):
            if first:
                if lines:
                    yield done()
                name, lines = batch["conversation"].slice(at, 1), sha256()
            else:
                lines.update(b"\n")
            lines.update(line.as_py())
    if lines:
        yield done()


class Repair:
    """Conversations read in order, with their faults and the cheapest edits that mend them.

    ``turns`` has the conversation's id, ``turn``, ``role`` and ``text``; other columns
    are not read. Turns are taken by number, nulls first, and equal numbers by role
    and text. A null role or text counts as one space; null ids are one conversation.
    The turns are sorted over all tasks, and only a letter for each goes to the task
    that repairs a conversation, so a very long one is no bottleneck.
    """

    def __init__(self, turns: DataFrame, conversation: str = "conv_id"):
        ship_package(turns.sparkSession)
        self.id, self.type = conversation, turns.schema[conversation].dataType.simpleString()
        space = lambda c: F.coalesce(c, F.lit(" "))
        rows = turns.select(F.col(conversation).alias("conversation"), "turn", space("role").alias("role"), space("text").alias("text"))
        order = ["conversation", "turn", "role"]
        spread = rows.repartitionByRange(*order, F.left("text", F.lit(40))).sortWithinPartitions(*order, "text")
        self.turns = stored(spread.withColumn("row", F.monotonically_increasing_id()), "turns")
        self.conversations = stored(self._audited(), "conversations")

    def _codes(self) -> DataFrame:
        """Every turn with a letter for its role and its first fault."""
        end = F.right(F.rtrim("text", F.lit(" \t\n\x0b\x0c\r")), F.lit(1))
        turns = self.turns.select("conversation", "row", "role", F.sha2("text", 256).alias("hash"), end.alias("end"))
        first = turns.groupBy("conversation", "role", "hash").agg(F.min("row").alias("row")).select("row", F.lit(True).alias("new"))
        fault: Column = F.when(F.col("end") == "", 1).when(F.col("new").isNull(), 2).when(F.col("end").isin(*".!?"), 0).otherwise(3)
        role = F.position(F.left("role", F.lit(1)), F.lit(_ROLES))
        role = F.when((F.col("role") == "") | (role == 0), 3).otherwise(role - 1)
        return turns.join(first, "row", "left").select("conversation", "row", F.char(ord("A") + 4 * role + fault).alias("code"))

    def _audited(self) -> DataFrame:
        codes = F.array_sort(F.collect_list(F.struct("row", "code")))
        # rows are numbered without gaps in each sorted part, so 4,096 neighbours make a string
        parts = self._codes().groupBy("conversation", F.shiftright("row", 12).alias("part")).agg(
            F.min("row").alias("row"), F.array_join(F.transform(codes, lambda c: c["code"]), "").alias("codes")
        )
        whole = parts.groupBy("conversation").agg(F.array_sort(F.collect_list(F.struct("row", "codes"))).alias("parts"))
        counts = "blank bigint, duplicate bigint, truncated bigint, illegal bigint, cost bigint, audit string"
        audited = whole.mapInArrow(_audit, f"conversation {self.type}, parts array<struct<row: bigint, codes: string>>, {counts}")
        gaps = F.max("turn") - F.min("turn") + 1 - F.count_distinct("turn")
        gaps = self.turns.groupBy(F.col("conversation").alias("of")).agg(F.coalesce(gaps, F.lit(0)).cast("bigint").alias("gaps"))
        return audited.join(gaps, F.col("of").eqNullSafe(F.col("conversation"))).drop("of")

    def audits(self) -> DataFrame:
        """For each conversation its ``gaps`` in the turn numbers, its turns by first fault, and the edits.

        Faults are ``blank``, ``duplicate`` and ``truncated`` turns; ``illegal`` counts
        neighbours whose roles don't follow each other. ``audit`` spells the edits in
        order: K keep, R other role, D delete, I insert. Of equally cheap ones it is
        the least string.
        """
        names = ["gaps", *_FAULTS[1:], "illegal", "cost", "audit"]
        return self.conversations.select(F.col("conversation").alias(self.id), *names)

    def repaired(self) -> DataFrame:
        """The turns of the repaired conversations by ``place`` from 0, with their old ``turn`` numbers; inserted ones are empty."""
        edits = self.conversations.select("conversation", "parts", "audit").mapInArrow(
            _placed_edits, f"conversation {self.type}, row bigint, place bigint, new_role string"
        )
        found = edits.join(self.turns.drop("conversation"), "row", "left")
        return found.select(
            F.col("conversation").alias(self.id), "place", "turn",
            F.coalesce("new_role", "role").alias("role"), F.coalesce("text", F.lit("")).alias("text"),
        )

    def fingerprints(self) -> DataFrame:
        """The SHA-256 of each repaired conversation, a line ``role:text`` for each turn; those without turns are left out.

        A hash needs its text in order, so one task reads a conversation, line by line.
        """
        line = F.concat("role", F.lit(":"), "text").cast("binary").alias("line")
        lines = self.repaired().select(F.col(self.id).alias("conversation"), "place", (F.col("place") == 0).alias("first"), line)
        sorted_lines = lines.repartition("conversation").sortWithinPartitions("conversation", "place").drop("place")
        hashes = sorted_lines.mapInArrow(_line_hashes, f"conversation {self.type}, sha256 string")
        return hashes.withColumnRenamed("conversation", self.id)
