"""Whitening against numpy, on made-up vectors far from zero with copies."""

import numpy as np
import pytest

from starhouse.llm import whitening

SCHEMA = "vec_id long, vector array<long>, component string"


def test_whitened_vectors_match_numpy(spark):
    rng = np.random.default_rng(5)
    vectors = (rng.normal(size=(300, 6)) @ rng.normal(size=(6, 6)) * 30).astype(int) + 1_000_000
    rows = [(i, v.tolist(), "clash") for i, v in enumerate(vectors)]
    rows += [rows[0]] * 200 + [(900, rows[1][1], None), (901, None, None), (None, rows[2][1], None)]
    got = whitening.whiten(spark.createDataFrame(rows, SCHEMA), components=4, block_rows=16).collect()
    assert len(got) == 4 * (len(rows) - 1)

    fit = np.unique(vectors, axis=0)
    n, total = len(fit), fit.sum(0)
    off = (n * fit - total) / n
    variances, axes = np.linalg.eigh(off.T @ off / n)
    variances, axes = variances[::-1], axes[:, ::-1]
    for r in got:
        own = n * vectors[{900: 1, None: 2}.get(r.vec_id, r.vec_id)] - total
        i = r.component - 1
        assert (r.n, r.deviation) == (n, int((own**2).sum()))
        assert abs(r.whitened) == pytest.approx(abs(own / n @ axes[:, i]) / variances[i] ** 0.5, abs=1e-9)
        assert r.explained == pytest.approx(variances[i] / variances.sum())
        assert r.identity_error < 1e-9
    ones = {r.vec_id: r.whitened for r in got if r.component == 1}
    assert ones[900] == ones[1]  # copies agree, sign included


def test_without_variance_there_are_no_components(spark):
    frame = lambda rows: spark.createDataFrame(rows, SCHEMA)
    assert whitening.whiten(frame([])).count() == 0
    assert whitening.whiten(frame([(1, [3, 4], None), (2, [3, 4], None)])).count() == 0
    assert whitening.whiten(frame([(1, [], None), (2, None, None)])).count() == 0
    got = whitening.whiten(frame([(1, [3, 4], None), (2, [5, 4], None)])).collect()
    assert [(r.component, abs(r.whitened), r.explained) for r in got] == [(1, 1.0, 1.0)] * 2


def test_only_usable_embeddings_take_part(spark, tmp_path):
    rows = [(1, [0.5, float("nan")]), (2, [0.5, None]), (3, None), (4, [0.5, 0.25]), (5, [-0.01, 0.0])]
    spark.createDataFrame(rows, "vec_id long, embedding array<float>").write.parquet(f"{tmp_path}/embeddings.parquet")
    got = whitening.run_whitening(spark, str(tmp_path)).collect()
    assert {(r.vec_id, r.n, r.deviation) for r in got} == {(4, 2, 33**2 + 16**2), (5, 2, 33**2 + 16**2)}
