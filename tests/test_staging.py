"""Staging and data-quality jobs against brute-force computations in plain Python."""

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from starhouse.plans import staging as S
from starhouse.schemas import RAW_TABLES, STAGING_SPECS, text_length_limit
from starhouse.session import work_dir
from starhouse.sources.formats import multiset_equal
from starhouse.sources.tables import read_tables


def _rows(data_dir, table):
    return pq.read_table(f"{data_dir}/{table}.parquet").to_pylist()


def _int_text_ok(v):
    if v is None or v == "":
        return True
    core = v[:-2] if v.endswith(".0") else v
    return core.isdigit() and core.isascii()


def _date_text_ok(v):
    import datetime
    if v is None or v == "":
        return True
    for fmt in ("%Y-%m-%d", "%d.%m.%Y"):
        try:
            datetime.datetime.strptime(v, fmt)
            if len(v) == 10:
                return True
        except ValueError:
            pass
    return False


def _rejected(row, table):
    spec = STAGING_SPECS[table]
    if any(row[c] is None for c in spec.required):
        return True
    if any(isinstance(v, str) and len(v) > text_length_limit(c) for c, v in row.items()):
        return True
    if any(not _int_text_ok(row[c]) for c in spec.integer_text):
        return True
    return any(not _date_text_ok(row[c]) for c in spec.date_text)


@pytest.mark.parametrize("dataset", ["odd", "sf0.01"])
def test_conform_counts_match_row_by_row_rules(spark, data_root, dataset):
    data_dir = f"{data_root}/{dataset}"
    got = {r.table_name: (r.valid_rows, r.rejected_rows) for r in S.run_conform_staging(spark, data_dir).collect()}
    for table in RAW_TABLES:
        rows = _rows(data_dir, table)
        rejected = sum(_rejected(r, table) for r in rows)
        assert got[table] == (len(rows) - rejected, rejected), table


def test_conform_quarantines_with_reasons(spark):
    # Made-up clubs: one valid, one without id, one with an over-long url.
    df = spark.createDataFrame(
        [(1, "A", "u"), (None, "B", "u"), (3, "C", "x" * 501)], "club_id bigint, name string, url string"
    )
    folder = work_dir(spark, "test-conform")
    out = S.conform_table(df, "clubs", folder).first()
    assert (out.valid_rows, out.rejected_rows) == (1, 2)
    reasons = {tuple(x) for r in spark.read.parquet(folder).filter("status = 'rejected'").collect()
               for x in r.rejections}
    assert reasons == {("required", "club_id"), ("longer than 500", "url")}


@pytest.mark.parametrize("dataset", ["odd", "sf0.01"])
def test_primary_key_check_matches_python(spark, data_root, dataset):
    data_dir = f"{data_root}/{dataset}"
    got = {(r.table_name, r.key_value): (r.row_count, r.distinct_rows)
           for r in S.run_primary_key_check(spark, data_dir).collect()}
    expected = {}
    for table in RAW_TABLES:
        keys = STAGING_SPECS[table].primary_key
        if not keys:
            continue
        groups = {}
        for r in _rows(data_dir, table):
            parts = [r[k] for k in keys]
            kv = None if any(p is None for p in parts) else "|".join(str(p) for p in parts)
            groups.setdefault(kv, []).append(tuple(sorted((k, str(v)) for k, v in r.items())))
        for kv, members in groups.items():
            if kv is None or len(members) > 1:
                expected[(table, kv)] = (len(members), len(set(members)))
    assert got == expected


@pytest.mark.parametrize("dataset", ["odd", "sf0.01"])
def test_foreign_key_check_matches_python(spark, data_root, dataset):
    data_dir = f"{data_root}/{dataset}"
    got = {r.relation: (r.orphan_rows, r.orphan_values) for r in S.run_foreign_key_check(spark, data_dir).collect()}
    expected = {}
    for child, col, parent, pcol in S.FOREIGN_KEYS:
        parents = {r[pcol] for r in _rows(data_dir, parent)}
        values = [r[col] for r in _rows(data_dir, child) if r[col] is not None and r[col] not in parents]
        expected[f"{child}.{col}"] = (len(values), len(set(values)))
    assert got == expected


def test_cascade_delete_removes_players_and_their_transfers(spark, data_root):
    data_dir = f"{data_root}/odd"
    players, transfers = _rows(data_dir, "players"), _rows(data_dir, "transfers")
    gone = {p["player_id"] for p in players if p["last_season"] == 2012}
    got = {r.table_name: (r.rows_before, r.rows_after) for r in S.run_cascade_delete_players(spark, data_dir).collect()}
    assert got == {
        "players": (len(players), sum(p["player_id"] not in gone for p in players)),
        "transfers": (len(transfers), sum(t["player_id"] not in gone for t in transfers)),
    }


def test_staging_dedupe_collapses_copies_and_drops_conflicts(spark, data_root):
    data_dir = f"{data_root}/odd"
    groups = {}
    for r in _rows(data_dir, "appearances"):
        groups.setdefault(r["appearance_id"], set()).add(tuple(sorted((k, str(v)) for k, v in r.items())))
    expected = {k for k, v in groups.items() if len(v) == 1}
    out = S.run_staging_dedupe(spark, data_dir)
    ids = [r.appearance_id for r in out.select("appearance_id").collect()]
    assert sorted(ids) == sorted(expected)
    assert out.columns == spark.read.parquet(f"{data_dir}/appearances.parquet").columns


def test_staging_dedupe_quarantines_every_row_of_a_conflicting_id(spark, tmp_path):
    rows = spark.createDataFrame(
        [("a", 1), ("a", 1), ("b", 1), ("b", 1), ("b", None), ("c", None)], "appearance_id string, goals int"
    )
    kept = S.staging_dedupe(rows, f"{tmp_path}/quarantine")
    assert sorted(map(tuple, kept.collect())) == [("a", 1), ("c", None)]
    held = spark.read.parquet(f"{tmp_path}/quarantine")
    assert multiset_equal(held, rows.filter("appearance_id = 'b'"))


def test_stage_raw_tables_appends_typed_rows_and_is_resumable(spark, data_root):
    data_dir = f"{data_root}/odd"
    sources = read_tables(spark, data_dir)
    root = work_dir(spark, "test-staging")
    report = {r.table_name: (r.rows, r.status) for r in S.stage_raw_tables(spark, sources, root, load_id="a").collect()}
    assert report == {name: (sources[src].count(), "loaded") for src, name in S.DEFAULT_MANIFEST}
    for src, name in S.DEFAULT_MANIFEST:
        assert multiset_equal(S.read_staged(spark, root, name), S.to_staging_types(sources[src], src)), name
    games = S.read_staged(spark, root, "games")
    assert dict(games.dtypes)["home_club_id"] == "bigint" and dict(games.dtypes)["attendance"] == "bigint"
    assert dict(S.read_staged(spark, root, "club_games").dtypes)["is_win"] == "boolean"
    assert dict(S.read_staged(spark, root, "player_valuations").dtypes)["date"] == "date"
    # The same load again changes nothing; a new load appends.
    S.stage_raw_tables(spark, sources, root, load_id="a").collect()
    assert S.read_staged(spark, root, "clubs").count() == sources["clubs"].count()
    S.stage_raw_tables(spark, sources, root, [("clubs", "clubs")], load_id="b").collect()
    assert S.read_staged(spark, root, "clubs").count() == 2 * sources["clubs"].count()


def test_stage_continues_past_a_failed_table(spark, data_root):
    data_dir = f"{data_root}/odd"
    sources = read_tables(spark, data_dir)
    sources["clubs"] = sources["clubs"].withColumn("club_id", F.raise_error(F.lit("unreadable")))
    report = {r.table_name: (r.rows, r.status)
              for r in S.stage_raw_tables(spark, sources, work_dir(spark, "test-staging")).collect()}
    assert report["clubs"] == (0, "failed")
    assert report["players"][1] == "loaded" and report["transfer"][1] == "loaded"


def test_append_with_identity_numbers_after_the_largest_id(spark, tmp_path):
    # Made-up transfers: an existing table with ids 1..2 and a batch including a repeated row.
    cols = "player_id bigint, transfer_date date, transfer_season string, from_club_id bigint, " \
           "to_club_id bigint, from_club_name string, to_club_name string, transfer_fee double, " \
           "market_value_in_eur double, player_name string"
    import datetime as dt
    d = dt.date
    existing = spark.createDataFrame(
        [(1, 1, d(2019, 1, 1), "18/19", 10, 20, "A", "B", 5.0, 1.0, "x"),
         (2, 2, d(2019, 2, 1), "18/19", 20, 10, "B", "A", None, 2.0, "y")],
        "transfer_id bigint, " + cols,
    )
    table = str(tmp_path / "t")
    existing.write.parquet(table)
    batch = spark.createDataFrame(
        [(3, d(2021, 1, 1), "20/21", None, 10, None, "A", 1.0, 1.0, "z"),
         (3, d(2020, 6, 1), "19/20", 10, 30, "A", "C", 0.0, None, "z"),
         (3, d(2020, 6, 1), "19/20", 10, 30, "A", "C", 0.0, None, "z")], cols)
    out = S.append_with_identity(spark, table, batch)
    rows = sorted((r.transfer_id, str(r.transfer_date)) for r in out.collect())
    assert rows == [(1, "2019-01-01"), (2, "2019-02-01"), (3, "2020-06-01"), (4, "2020-06-01"), (5, "2021-01-01")]


def test_rerun_replaces_a_partial_partition(spark, data_root):
    data_dir = f"{data_root}/odd"
    sources = read_tables(spark, data_dir)
    root = work_dir(spark, "test-staging")
    # A stopped attempt left part of the clubs load behind without recording it as done.
    S.to_staging_types(sources["clubs"].limit(3), "clubs").withColumn("load_id", F.lit("x")) \
        .write.partitionBy("load_id").parquet(f"{root}/clubs")
    report = S.stage_raw_tables(spark, sources, root, [("clubs", "clubs")], load_id="x").first()
    assert (report.rows, report.status) == (sources["clubs"].count(), "loaded")
    assert multiset_equal(S.read_staged(spark, root, "clubs"), S.to_staging_types(sources["clubs"], "clubs"))


def test_empty_tables_load_and_numbers_that_do_not_fit_become_null(spark, data_root):
    games = spark.read.parquet(f"{data_root}/odd/games.parquet")
    # A made-up score that no integer holds.
    large = games.limit(1).withColumn("home_club_goals", F.lit("99999999999"))
    root = work_dir(spark, "test-staging")
    sources = {"games": large, "clubs": spark.read.parquet(f"{data_root}/odd/clubs.parquet").limit(0)}
    report = S.stage_raw_tables(spark, sources, root, [("games", "game"), ("clubs", "club")]).collect()
    assert [tuple(r) for r in report] == [("game", 1, "loaded"), ("club", 0, "loaded")]
    assert S.read_staged(spark, root, "game").first().home_club_goals is None
    conformed = S.conform_staging({"clubs": sources["clubs"]}, work_dir(spark, "test-conform")).collect()
    assert [tuple(r) for r in conformed] == [("clubs", 0, 0)]
