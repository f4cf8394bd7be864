"""Runs of equal values do not depend on how a key's rows are cut into chunks."""

import random

import pytest

from starhouse.operators.runs import number_runs


@pytest.mark.parametrize("chunks", [1, 7, 40])
def test_runs_are_numbered_across_chunks(spark, chunks):
    rng = random.Random(2)
    rows = [(k, i, rng.choice(["a", "a", "a", "b", None])) for k in (1, 1, 2, None) for i in rng.sample(range(400), 90)]
    rows = sorted({row[:2]: row for row in rows}.values(), key=lambda r: (r[0] or 0, r[1]))
    rows += [(5, i, "same") for i in range(300)]  # one run over many chunks
    want, before = {}, None
    for k, i, value in rows:
        if before is None or before[0] != k:
            run = 1
        elif before[1] != value:
            run += 1
        want[k, i], before = run, (k, value)
    shuffled = spark.createDataFrame(rng.sample(rows, len(rows)), "k long, i long, v string")
    assert {(r.k, r.i): r.run for r in number_runs(shuffled, "k", ["i"], "v", chunks).collect()} == want
