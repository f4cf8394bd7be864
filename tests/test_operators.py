"""Generic operators against brute-force results on made-up rows."""

import datetime as dt
import random

import pytest
from pyspark.sql import functions as F

from starhouse.functions.text import contains_term
from starhouse.operators.asof import asof_join


def test_asof_join_with_a_hot_key_spanning_many_chunks(spark):
    # Made-up history: key 1 holds most rows, so it is spread over many range chunks.
    rnd = random.Random(5)
    base = dt.date(2015, 1, 1)
    right = {}
    for _ in range(600):
        k = 1 if rnd.random() < 0.7 else rnd.randint(2, 6)
        right[(k, base + dt.timedelta(days=rnd.randint(0, 3000)))] = rnd.randint(1, 10**6)
    left = []
    for i in range(900):
        k = 1 if rnd.random() < 0.7 else rnd.randint(2, 7)
        day = None if i % 97 == 0 else base + dt.timedelta(days=rnd.randint(-30, 3100))
        left.append((k, day, i))
    left += left[:20]  # repeated rows stay repeated
    right_df = spark.createDataFrame([(k, d, v) for (k, d), v in right.items()], "k bigint, d date, v bigint")
    left_df = spark.createDataFrame(left, "k bigint, t date, i bigint")
    got = sorted(
        ((r.k, r.t, r.i, r.vd, r.vv)
         for r in asof_join(left_df, right_df, "k", "t", "d", "v", "vd", "vv", chunks=16).collect()),
        key=str,
    )

    def brute(k, t):
        if t is None:
            return None, None
        best = max((d for (kk, d) in right if kk == k and d <= t), default=None)
        return (best, right[(k, best)]) if best else (None, None)

    expected = sorted(((k, t, i, *brute(k, t)) for k, t, i in left), key=str)
    assert got == expected


def test_asof_join_shuffles_whole_rows_once_and_keeps_keys_together(spark):
    left = spark.createDataFrame([(1, dt.date(2020, 1, 2), "row")], "k bigint, t date, i string")
    right = spark.createDataFrame([(1, dt.date(2020, 1, 1), 5)], "k bigint, d date, v bigint")
    joined = asof_join(left, right, "k", "t", "d", "v", "vd", "vv")
    for frame in (joined, joined.groupBy("k").agg(F.max("vv"))):
        assert frame._jdf.queryExecution().executedPlan().toString().count("Exchange hashpartitioning") == 1
    assert [tuple(r) for r in joined.collect()] == [(1, dt.date(2020, 1, 2), "row", dt.date(2020, 1, 1), 5)]


@pytest.mark.parametrize("codes", [0, 2_000_000])
def test_copies_collapse_however_many_keys_repeat(spark, monkeypatch, codes):
    from starhouse.operators import quality

    monkeypatch.setattr(quality, "BROADCAST_CODES", codes)
    rows = [("a", 1), ("b", 2), ("b", 2), ("c", 3), ("c", 4), ("c", 4), ("d", None), ("d", None), (None, 5), (None, 5)]
    kept, conflicting = quality.collapse_copies(spark.createDataFrame(rows, "id string, v int"), "id")
    assert sorted(map(tuple, kept.collect()), key=str) == sorted([("a", 1), ("b", 2), ("d", None), (None, 5)], key=str)
    assert sorted(map(tuple, conflicting.collect())) == [("c", 3, 1), ("c", 4, 2)]


def test_single_table_checks_agree_with_the_cross_table_pipelines(spark, data_root):
    from starhouse.operators.quality import (
        key_violations, key_violations_across, orphan_counts, orphans_across,
    )
    from starhouse.sources.formats import multiset_equal
    from starhouse.sources.tables import read_tables

    tables = read_tables(spark, f"{data_root}/odd", ["appearances", "players", "transfers"])
    single = key_violations(tables["appearances"], ["appearance_id"], "appearances")
    across = key_violations_across({"appearances": (tables["appearances"], ["appearance_id"])})
    assert multiset_equal(single, across)
    one = orphan_counts(tables["transfers"], "player_id", tables["players"], "player_id", "transfers.player_id")
    many = orphans_across(tables, [("transfers", "player_id", "players", "player_id")])
    assert multiset_equal(one, many)


def test_a_backslash_in_a_search_term_is_a_plain_character(spark):
    names = spark.createDataFrame([("a\\b",), ("ab",), ("a%b",)], "name string")  # made-up names
    assert [r.name for r in names.filter(contains_term("name", "a\\")).collect()] == ["a\\b"]


def test_large_tables_are_written_as_several_files(spark, tmp_path, monkeypatch):
    from starhouse.sources import formats

    monkeypatch.setattr(formats, "ROWS_PER_FILE", 100)
    rows = spark.range(0, 1000, 1, 1).selectExpr("id", "concat('line one\n', id) AS note")
    formats.write_as(rows, f"{tmp_path}/csv", "csv")
    back = formats.read_as(spark, f"{tmp_path}/csv", "csv", rows.schema)
    assert len(formats.data_files(spark, f"{tmp_path}/csv", ".csv")) == 10
    assert formats.multiset_equal(back, rows)


def test_rows_that_differ_only_in_where_they_are_null_are_different(spark):
    from starhouse.operators.quality import key_violations_across

    rows = spark.createDataFrame([(1, "x", None), (1, None, "x"), (1, None, "x")], "k int, a string, b string")
    found = key_violations_across({"t": (rows, ["k"])}).first()
    assert (found.row_count, found.distinct_rows) == (3, 2)
