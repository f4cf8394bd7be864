"""Repairing conversations so that a chat model can be trained on them.

A usable conversation is an optional system turn followed by pairs of a user and an assistant turn.
Damaged ones are repaired by the cheapest edits: keep a turn, give it the other role, delete it, or
insert an empty one. Blank turns and repeats of an earlier turn must go; a turn that breaks off in
the middle of a sentence may stay at a price.

All turns of a conversation stream through one task in order, as both the edits and the checksum of
the repaired text depend on everything before. Only the costs of four states are carried from turn
to turn, across Arrow batches. For every turn four bytes say how each state was best reached; these
and the turns that may stay go to a temporary file once they outgrow a memory limit, which the same
task reads back. A conversation of any length therefore needs bounded memory, but for the list of
its edits. Repeats are found before that by a window on the same shuffle, whose sort spills.
"""

from __future__ import annotations

import hashlib
import pickle
from collections.abc import Callable, Iterator
from functools import lru_cache
from tempfile import SpooledTemporaryFile
from typing import NamedTuple

import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

KEEP, REROLE, DELETE, INSERT = "KRDI"
COSTS = {KEEP: 0, REROLE: 1, DELETE: 2, INSERT: 5}
TRUNCATED_COST = 5
#: Memory that one conversation may take for its turns, and for how they were reached.
SPILL_BYTES = 8 << 20
OUT_ROWS = 4096

_NO_TURN = -(1 << 63)  # stands for a missing turn number, which sorts first
_FAR = 1 << 30
# What the repaired turns so far end with: nothing yet, a system, a user or an assistant turn.
_NOTHING, _SYSTEM, _USER, _ASSISTANT = range(4)
_KEPT = {
    (_NOTHING, "s"): _SYSTEM, (_NOTHING, "u"): _USER, (_SYSTEM, "u"): _USER,
    (_ASSISTANT, "u"): _USER, (_USER, "a"): _ASSISTANT,
}
_NEXT = (_USER, _USER, _ASSISTANT, _USER)  # where a turn with a chosen role leads
_ROLES = {_USER: "user", _ASSISTANT: "assistant"}
_EDITS = (DELETE, KEEP, REROLE, INSERT + DELETE, INSERT + KEEP, INSERT + REROLE)
_CLOSING = {_NOTHING: "", _ASSISTANT: "", _USER: INSERT, _SYSTEM: 2 * INSERT}


class Repaired(NamedTuple):
    """A turn of a repaired conversation; deleted turns are listed too."""

    edit: str
    role: str
    text: str


def _after(state: int, edits: str, initial: str) -> int | None:
    """The state that ``edits`` lead to, or None where they aren't possible."""
    for edit in edits:
        if edit == KEEP:
            state = _KEPT.get((state, initial))
        elif edit != DELETE:
            state = _NEXT[state]
    return state


@lru_cache(maxsize=1 << 16)
def _advance(
    costs: tuple[int, ...], ranks: tuple[int, ...], initial: str, must_go: bool, truncated: bool
) -> tuple[int, tuple[int, ...], tuple[int, ...], bytes]:
    """One turn of the dynamic programme.

    ``costs`` are those of the best edits that end in each state, less the smallest of them, and
    ``ranks`` their alphabetical order, which settles ties. Returns what the smallest cost grew by,
    the new costs and ranks, and how each state was reached. Few combinations occur, so that nearly
    every turn is one look-up.
    """
    best = [(_FAR, 0, "", 0)] * 4
    for state in range(4):
        if costs[state] >= _FAR:
            continue
        for code, edits in enumerate(_EDITS):
            if must_go and not edits.endswith(DELETE):
                continue
            end = _after(state, edits, initial)
            if end is not None:
                late = TRUNCATED_COST if truncated and not edits.endswith(DELETE) else 0
                cost = costs[state] + sum(map(COSTS.get, edits)) + late
                best[end] = min(best[end], (cost, ranks[state], edits, state * 8 + code))
    order = sorted(range(4), key=lambda s: best[s][1:3])
    least = min(b[0] for b in best)
    return (
        least, tuple(b[0] - least if b[0] < _FAR else _FAR for b in best),
        tuple(order.index(s) for s in range(4)), bytes(b[3] for b in best),
    )


class _Conversation:
    """The turns of one conversation as they stream by."""

    def __init__(self, name: str | None, spill_bytes: int):
        self.name = name
        self.gaps = self.blank = self.duplicate = self.truncated = self.illegal = self.cost = 0
        self._turn, self._initial = _NO_TURN, None
        self._costs, self._ranks = (0, _FAR, _FAR, _FAR), (0, 1, 2, 3)
        self._turns = SpooledTemporaryFile(spill_bytes)
        self._reached = SpooledTemporaryFile(spill_bytes)

    def add(self, turn: int, role: str, text: str, repeated: bool, blank: bool, broken: bool) -> None:
        if self._turn != _NO_TURN and turn > self._turn:
            self.gaps += turn - self._turn - 1
        initial = role[:1]
        if self._initial is not None and self._initial + initial not in ("su", "ua", "au"):
            self.illegal += 1
        self._turn, self._initial = turn, initial
        duplicate = repeated and not blank
        truncated = broken and not blank and not duplicate
        self.blank += blank
        self.duplicate += duplicate
        self.truncated += truncated
        grown, self._costs, self._ranks, reached = _advance(
            self._costs, self._ranks, initial, blank or duplicate, truncated
        )
        self.cost += grown
        self._reached.write(reached)
        pickle.dump((role, text), self._turns)

    def finish(self) -> str:
        """Close the conversation and return its edits, one letter each."""
        end = min(
            (s for s in range(4) if self._costs[s] < _FAR),
            key=lambda s: (self._costs[s] + COSTS[INSERT] * len(_CLOSING[s]), self._ranks[s]),
        )
        self.cost += self._costs[end] + COSTS[INSERT] * len(_CLOSING[end])
        backwards, state = [_CLOSING[end]], end
        at, block = self._reached.tell(), 1 << 16
        while at:
            start = max(0, at - block)
            self._reached.seek(start)
            part = self._reached.read(at - start)
            for i in range(len(part) - 4, -1, -4):
                state, code = divmod(part[i + state], 8)
                backwards.append(_EDITS[code])
            at = start
        self._reached.close()
        return "".join(reversed(backwards))

    def repaired(self, edits: str) -> Iterator[Repaired]:
        """The turns in order, each with its edit."""
        self._turns.seek(0)
        state = _NOTHING
        for edit in edits:
            role, text = ("", "") if edit == INSERT else pickle.load(self._turns)
            state = _after(state, edit, role[:1])
            yield Repaired(edit, _ROLES[state] if edit in (REROLE, INSERT) else role, text)
        self._turns.close()


def _in_order(turns: DataFrame) -> DataFrame:
    """Every conversation in one partition, its turns in order and marked with their faults."""
    text = F.coalesce("text", F.lit(""))
    last = F.regexp_extract(text, r"([^\x20\x09-\x0D])[\x20\x09-\x0D]*\z", 1)
    named = turns.select(
        F.col("conv_id").cast("string").alias("conversation"),
        F.coalesce(F.col("turn").cast("long"), F.lit(_NO_TURN)).alias("turn"),
        F.coalesce("role", F.lit("")).alias("role"), text.alias("text"),
        (last == "").alias("blank"), (~last.isin("", ".", "!", "?")).alias("broken"),
    ).repartition("conversation")
    same = Window.partitionBy("conversation", "role", "text").orderBy("turn")
    return named.withColumn("repeated", F.row_number().over(same) > 1).sortWithinPartitions(
        "conversation", "turn", "role", "text", "repeated"
    )


def _streamed(
    turns: DataFrame, results: Callable[[_Conversation], Iterator[tuple]], schema: str, spill_bytes: int
) -> DataFrame:
    """Stream ordered turns through ``results``, which is given each conversation when it is complete."""
    columns = [field.split()[0] for field in schema.split(", ")]

    def finished(batches: Iterator[pd.DataFrame]) -> Iterator[tuple]:
        current = None
        for rows in batches:
            for name, *turn in rows.itertuples(index=False, name=None):
                if current is None or name != current.name:
                    if current is not None:
                        yield from results(current)
                    current = _Conversation(name, spill_bytes)
                current.add(*turn)
        if current is not None:
            yield from results(current)

    def per_partition(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        out = []
        for row in finished(batches):
            out.append(row)
            if len(out) == OUT_ROWS:
                yield pd.DataFrame(out, columns=columns)
                out = []
        if out:
            yield pd.DataFrame(out, columns=columns)

    ordered = _in_order(turns).select("conversation", "turn", "role", "text", "repeated", "blank", "broken")
    id_type = turns.schema["conv_id"].dataType
    return ordered.mapInPandas(per_partition, schema).select(
        F.col("conversation").cast(id_type).alias("conv_id"), *columns[1:]
    )


def repair_conversations(turns: DataFrame, spill_bytes: int = SPILL_BYTES) -> DataFrame:
    """``(conv_id, position, edit, role, text)``: the repaired turns of ``turns(conv_id, turn, role,
    text)``, numbered from 1 in each conversation.

    ``edit`` is K for a turn that is kept, R for one that got another role and I for an inserted one.
    Of the cheapest repairs the one whose edits come first in the alphabet is taken. Turns without a
    number come first, turns that share one are ordered by role and text. Null texts are blank, and a
    null role is none of the three known ones. Rows without a conv_id form one conversation. A
    conversation of which nothing can be kept returns no rows.
    """

    def results(conversation: _Conversation) -> Iterator[tuple]:
        kept = (r for r in conversation.repaired(conversation.finish()) if r.edit != DELETE)
        for position, turn in enumerate(kept, 1):
            yield conversation.name, position, *turn

    schema = "conversation string, position long, edit string, role string, text string"
    return _streamed(turns, results, schema, spill_bytes)


def repair_report(turns: DataFrame, spill_bytes: int = SPILL_BYTES) -> DataFrame:
    """One row per conversation with its faults and its repair, from the same turns as
    ``repair_conversations``.

    ``gaps`` counts missing turn numbers between the first and the last, ``illegal`` neighbouring
    turns whose roles don't follow each other. ``blank``, ``duplicate`` and ``truncated`` count turns
    by their first fault. ``audit`` lists the edits, deletions (D) included, and ``repaired_sha256``
    is the checksum of the repaired ``role:text`` lines.
    """

    def results(conversation: _Conversation) -> Iterator[tuple]:
        audit = conversation.finish()
        digest, separator = hashlib.sha256(), ""
        for turn in conversation.repaired(audit):
            if turn.edit != DELETE:
                digest.update(f"{separator}{turn.role}:{turn.text}".encode())
                separator = "\n"
        c = conversation
        yield (c.name, c.gaps, c.blank, c.duplicate, c.truncated, c.illegal, c.cost, audit, digest.hexdigest())

    schema = (
        "conversation string, gaps long, blank long, duplicate long, truncated long, illegal long, "
        "cost long, audit string, repaired_sha256 string"
    )
    return _streamed(turns, results, schema, spill_bytes)
