"""Conversation repair against a search over all edits, on made-up chat turns with faults."""

import hashlib
import heapq
import random
import re

import pytest

from starhouse.llm import conversations

SCHEMA = "conv_id long, turn long, role string, text string, edit string"
COLUMNS = ["gaps", "blank", "duplicate", "truncated", "illegal", "cost", "audit", "repaired_sha256"]


def by_search(turns):
    """The report of one conversation, trying edits from the cheapest on."""
    turns = sorted(turns, key=lambda t: (t[0] is not None, t[0] or 0, t[1] or "", t[2] or ""))
    turns = [(turn, role or "", text or "") for turn, role, text in turns]
    faults = []
    for i, (_, role, text) in enumerate(turns):
        words = text.strip(" \t\n\v\f\r")
        seen = (role, text) in [t[1:] for t in turns[:i]]
        faults.append("blank" if not words else "duplicate" if seen else "" if words[-1] in ".!?" else "truncated")
    queue, done = [(0, "", 0, ())], set()
    while queue:
        cost, audit, i, kept = heapq.heappop(queue)
        initials = "".join(role[:1] or "?" for role, _ in kept)
        if (i, initials) in done or not re.fullmatch("(s?(ua)*u?)?", initials):
            continue
        done.add((i, initials))
        if i == len(turns) and re.fullmatch("(s?(ua)+)?", initials):
            break
        for role in ("user", "assistant"):
            heapq.heappush(queue, (cost + 5, audit + "I", i, kept + ((role, ""),)))
        if i < len(turns):
            _, role, text = turns[i]
            heapq.heappush(queue, (cost + 2, audit + "D", i + 1, kept))
            if faults[i] in ("", "truncated"):
                late = 5 * (faults[i] == "truncated")
                heapq.heappush(queue, (cost + late, audit + "K", i + 1, kept + ((role, text),)))
                for other in ("user", "assistant"):
                    heapq.heappush(queue, (cost + late + 1, audit + "R", i + 1, kept + ((other, text),)))
    numbers = {turn for turn, _, _ in turns if turn is not None}
    pairs = [a[1][:1] + b[1][:1] for a, b in zip(turns, turns[1:])]
    return kept, (
        max(numbers) - min(numbers) + 1 - len(numbers) if numbers else 0,
        *[faults.count(f) for f in ("blank", "duplicate", "truncated")],
        sum(p not in ("su", "ua", "au") for p in pairs), cost, audit,
        hashlib.sha256("\n".join(map(":".join, kept)).encode()).hexdigest(),
    )


@pytest.fixture(scope="module")
def made_up():
    rng = random.Random(4)
    roles = ["system", "user", "assistant", "user", "assistant", "tool", "User", "", None]
    texts = ["yes.", "no!", "why? ", "well", "", " \n", None, "é　", "one. two", "ok."]
    rows = []
    for conversation in range(300):
        number = 0
        for _ in range(rng.randint(1, 7)):
            number += rng.choice([0, 1, 1, 1, 3])
            rows.append((conversation, rng.choice([number] * 9 + [None]), rng.choice(roles), rng.choice(texts), "clash"))
    return rows + [(None, 1, "user", "a.", None), (None, 2, "assistant", "b.", None), rows[0], rows[0]]


@pytest.fixture(params=[3, 10_000])
def batch_rows(spark, request):
    name = "spark.sql.execution.arrow.maxRecordsPerBatch"
    before = spark.conf.get(name)
    spark.conf.set(name, request.param)
    yield request.param
    spark.conf.set(name, before)


def test_repairs_are_the_cheapest_in_any_batches(spark, made_up, batch_rows):
    frame = spark.createDataFrame(made_up, SCHEMA)
    spill = 10 if batch_rows == 3 else conversations.SPILL_BYTES
    report = {r.conv_id: r for r in conversations.repair_report(frame, spill).collect()}
    turns = {}
    for r in conversations.repair_conversations(frame, spill).orderBy("position").collect():
        turns.setdefault(r.conv_id, []).append((r.role, r.text))
    groups = {}
    for name, *turn, _ in made_up:
        groups.setdefault(name, []).append(turn)
    assert report.keys() == groups.keys()
    for name, group in groups.items():
        kept, want = by_search(group)
        assert tuple(report[name][c] for c in COLUMNS) == want, group
        assert turns.get(name, []) == list(kept)


def test_a_long_conversation_spills_and_stays_whole(spark):
    rows = [(7, i, ("user", "assistant")[i % 2], f"made up {i}" + "." * (i % 50 > 0), None) for i in range(30_001)]
    frame = spark.createDataFrame(rows, SCHEMA)
    spilled, kept = (conversations.repair_report(frame, n).collect() for n in (1000, 1 << 30))
    assert spilled == kept and kept[0].truncated == 601 and len(kept[0].audit) >= len(rows)


def test_no_turns_give_no_conversations(spark):
    empty = spark.createDataFrame([], SCHEMA)
    assert conversations.repair_report(empty).count() == conversations.repair_conversations(empty).count() == 0
