"""Benchmark items in documents against a comparison of all windows, on made-up texts."""

import random
import re

from starhouse.llm import decontamination

WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")
DOCS, ITEMS = "doc_id long, text string, item_id string", "item_id long, text string, doc_id string"


def words_of(text):
    return WORD.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))


def by_windows(docs, items):
    owners = {}
    for item_id, text, _ in items:
        words = words_of(text)
        length = min(10, len(words))
        for i in range(len(words) - length + 1 if length else 0):
            owners.setdefault(tuple(words[i : i + length]), set()).add(item_id)
    out = []
    for doc_id, text, _ in docs:
        words, hit, found = words_of(text), set(), set()
        for length in set(map(len, owners)):
            for i in range(len(words) - length + 1):
                if (window := tuple(words[i : i + length])) in owners:
                    hit |= set(range(i, i + length))
                    found |= {str(o) for o in owners[window] if o is not None}
        out.append((doc_id, len(words), len(hit), sorted(found)))
    return sorted(out, key=str)


def test_every_shared_stretch_is_found(spark):
    rng = random.Random(9)
    vocabulary = ["a", "B", "Été", "été", "7", "c3", "word", "Other"]
    prose = lambda n: "".join(rng.choice(vocabulary) + rng.choice([" ", ", ", "\n", "-"]) for _ in range(n))
    items = [(i, prose(rng.choice([3, 6, 9, 10, 11, 25, 60])), "clash") for i in range(25)]
    items += [(30, items[0][1].upper(), None), items[1], (31, None, None), (32, " ?! ", None), (None, items[2][1], None)]
    docs = []
    for i in range(150):
        stretch = (rng.choice(items)[1] or "").split(" ")
        start = rng.randint(0, len(stretch))
        part = " ".join(stretch[start : start + rng.randint(1, 30)])
        docs.append((i, prose(rng.randint(0, 30)) + part + " " + prose(rng.randint(0, 30)), "clash"))
    docs += [docs[0], docs[0], (None, docs[1][1], None), (200, None, None), (201, "", None), (202, items[3][1] * 300, None)]
    got = decontamination.find_benchmark_items(spark.createDataFrame(docs, DOCS), spark.createDataFrame(items, ITEMS))
    assert sorted((tuple(r) for r in got.collect()), key=str) == by_windows(docs, items)


def test_only_long_items_leave_shorter_stretches_alone(spark):
    words = [f"w{i}" for i in range(40)]  # made up
    docs = [(1, " ".join(words[5:14]), None), (2, " ".join(words[5:15]), None), (3, "x " + " ".join(words[29:40]), None)]
    items = [(8, " ".join(words), None)]
    got = decontamination.find_benchmark_items(spark.createDataFrame(docs, DOCS), spark.createDataFrame(items, ITEMS))
    assert {r.doc_id: (r.n_hit, r.item_ids) for r in got.collect()} == {1: (0, []), 2: (10, ["8"]), 3: (11, ["8"])}


def test_empty_tables(spark):
    docs, items = spark.createDataFrame([(1, "a b c", None)], DOCS), spark.createDataFrame([], ITEMS)
    assert [tuple(r) for r in decontamination.find_benchmark_items(docs, items).collect()] == [(1, 3, 0, [])]
    assert decontamination.find_benchmark_items(docs.limit(0), items).count() == 0
