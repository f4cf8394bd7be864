"""Warehouse jobs: every written copy reads back as the model it came from, in every format."""

import pytest
from pyspark.sql import functions as F

from starhouse.plans import warehouse as W
from starhouse.schemas import CORE_STAR_TABLES, STAR_BUILD_ORDER, STAR_TABLES
from starhouse.session import work_dir
from starhouse.sources.formats import FORMATS, multiset_equal
from starhouse.sources.tables import read_tables


@pytest.fixture(scope="module")
def built(spark, data_root):
    raw = read_tables(spark, f"{data_root}/odd", W.STAR_INPUTS)
    root = work_dir(spark, "test-warehouse")
    counts = {(r.table_name, r.file_format): r.rows for r in W.build_warehouse(raw, root).collect()}
    return raw, root, counts


def test_build_writes_every_table_in_every_format(spark, built):
    raw, root, counts = built
    models = W.star_tables(raw)
    assert set(counts) == {(t, f) for t in STAR_BUILD_ORDER for f in FORMATS}
    for name, df in models.items():
        expected = df.count()
        for fmt in FORMATS:
            assert counts[(name, fmt)] == expected, (name, fmt)
            back = W.read_star(spark, root, name, fmt)
            assert back.schema.simpleString() == STAR_TABLES[name].schema.simpleString()
            assert multiset_equal(back, df.select(*back.columns)), (name, fmt)


def test_rebuild_replaces_earlier_build(spark, built):
    raw, root, counts = built
    again = {(r.table_name, r.file_format): r.rows
             for r in W.build_warehouse(raw, root, ["club_dim"]).collect()}
    assert again[("club_dim", "csv")] == counts[("club_dim", "csv")]


def test_load_star_reports_missing_and_rejects_unknown_format(spark, built, tmp_path):
    _, root, counts = built
    loaded = {r.table_name: (r.loaded, r.rows) for r in W.load_star(spark, root, "avro").collect()}
    assert loaded == {t: (True, counts[(t, "avro")]) for t in CORE_STAR_TABLES}
    empty = {r.table_name: (r.loaded, r.rows) for r in W.load_star(spark, str(tmp_path), "csv").collect()}
    assert empty == {t: (False, 0) for t in CORE_STAR_TABLES}
    with pytest.raises(ValueError):
        W.load_star(spark, root, "orc")


def test_register_counts_through_the_catalog(spark, built):
    _, root, counts = built
    rows = {r.catalog_table: r.rows for r in W.register_warehouse(spark, root).collect()}
    assert rows == {f"{t}_{f}": counts[(t, f)] for t in STAR_BUILD_ORDER for f in FORMATS}
    listed = {r.tableName for r in spark.sql("SHOW TABLES").collect()}
    assert {f"{t}_{f}" for t in STAR_BUILD_ORDER for f in FORMATS} <= listed
    # Declaring again replaces the earlier declaration.
    again = {r.catalog_table: r.rows for r in W.register_warehouse(spark, root, ["time_dim"]).collect()}
    assert again["time_dim_csv"] == counts[("time_dim", "csv")]


def test_publish_and_verify(spark, built):
    _, root, counts = built
    target = work_dir(spark, "test-published")
    published = {(r.table_name, r.file_format): (r.rows, r.status)
                 for r in W.publish_tables(spark, root, target).collect()}
    assert published == {(t, f): (counts[(t, f)], "copied") for t in STAR_BUILD_ORDER for f in ("csv", "parquet")}
    verified = W.verify_publish(spark, root, target).collect()
    assert all(r.ok for r in verified) and len(verified) == 2 * len(STAR_BUILD_ORDER)


def test_publish_reports_missing_inputs(spark, built):
    _, root, _ = built
    target = work_dir(spark, "test-published")
    missing_root = work_dir(spark, "test-nothing")
    rows = W.publish_tables(spark, missing_root, target, ["club_dim"]).collect()
    assert {(r.file_format, r.rows, r.status) for r in rows} == {("csv", 0, "missing"), ("parquet", 0, "missing")}
    verified = W.verify_publish(spark, root, target, ["club_dim"]).collect()
    assert not any(r.ok for r in verified) and all(r.published_rows == 0 for r in verified)


REQUIRED = {
    "Club": {"club_id", "name"},
    "Competition": {"competition_id", "name", "type", "country_name", "confederation", "is_major_national_league"},
    "Player": {"player_id", "name"},
    "Time": {"time_id", "full_date", "year", "quarter", "month", "day"},
    "Transfer": {"player_id", "transfer_year"},
}


def test_csv_to_avro_converts_every_valid_record(spark, built):
    _, root, counts = built
    out = {r.record: (r.rows, r.status) for r in W.csv_to_avro(spark, root, work_dir(spark, "test-avro")).collect()}
    expected = {}
    for record, table, fields in W.AVRO_RECORDS:
        assert {name for name, _, required in fields if required} == REQUIRED[record]
        source = W.read_star(spark, root, table, "csv")
        if record == "Competition":
            source = source.fillna({"country_name": ""})
        broken = source.filter(" OR ".join(f"{c} IS NULL" for c in REQUIRED[record])).count()
        expected[record] = (0, "failed") if broken else (counts[(table, "csv")], "converted")
    assert out == expected
    assert sum(status == "converted" for _, status in out.values()) >= 4


def test_csv_to_avro_continues_past_a_failed_table(spark, built):
    _, root, _ = built
    broken_root = work_dir(spark, "test-broken")
    # A made-up club dimension whose second row lacks the required club name.
    bad = spark.createDataFrame(
        [(1, "Alpha", None, None, 10, 25.0, 2, 20.0, 1, 2020), (2, None, None, None, 5, 22.0, 0, None, 0, 2021)],
        STAR_TABLES["club_dim_enriched"].schema,
    )
    W.write_star(bad, broken_root, "club_dim_enriched", ("parquet", "csv"))
    dateless = spark.createDataFrame([(0, None, None, None, None, None)], STAR_TABLES["time_dim"].schema)
    W.write_star(dateless, broken_root, "time_dim", ("parquet", "csv"))
    for name in ("competition_dim", "player_career_dim", "transfer_fact"):
        W.write_star(W.read_star(spark, root, name, "parquet"), broken_root, name, ("parquet", "csv"))
    out = {r.record: (r.rows, r.status) for r in W.csv_to_avro(spark, broken_root, work_dir(spark, "test-avro")).collect()}
    assert out["Club"] == out["Time"] == (0, "failed")
    assert all(out[record][1] == "converted" for record in ("Player", "Transfer"))


def test_avro_record_narrows_and_fills(spark, built):
    _, root, _ = built
    fields = dict((rec, f) for rec, _, f in W.AVRO_RECORDS)
    comp = W.to_record(W.read_star(spark, root, "competition_dim", "csv"), "Competition", fields["Competition"])
    assert comp.filter(F.col("country_name").isNull()).count() == 0
    assert dict(comp.dtypes)["is_major_national_league"] == "int"
    club = W.to_record(W.read_star(spark, root, "club_dim_enriched", "csv"), "Club", fields["Club"])
    assert dict(club.dtypes)["average_age"] == "float"


def test_format_comparison_agrees(spark, built):
    _, root, _ = built
    rows = W.format_comparison(spark, root, f"{root}/_timings").collect()
    assert len(rows) == 12 and all(r.same_as_parquet for r in rows)
    timings = spark.read.json(f"{root}/_timings").collect()
    assert len(timings) == 12


def test_multi_format_save_round_trips_odd_text(spark, tmp_path):
    # Made-up rows exercising NULL versus empty text, quotes, commas, line breaks and repeats.
    rows = [(1, None, 1.5), (2, "", None), (3, 'He said "hi", ok', 0.1), (4, "Über\nline", 1e300),
            (5, "\\N", 2.0), (6, "Жук,", float("nan")), (7, " ", -0.0), (7, " ", -0.0)]
    df = spark.createDataFrame(rows, "id bigint, s string, x double")
    out = {r.file_format: (r.rows, r.same) for r in W.multi_format_save(df, "odd", str(tmp_path)).collect()}
    assert out == {"csv": (8, True), "parquet": (8, True), "avro": (8, True)}


def test_multi_format_save_on_transfers(spark, data_root, tmp_path):
    out = W.run_multi_format_save(spark, f"{data_root}/odd").collect()
    assert all(r.same for r in out) and len(out) == 3


def test_scan_infers_csv_types_and_reads_self_describing_formats(spark, built):
    from starhouse.sources.formats import scan

    _, root, counts = built
    inferred = scan(spark, W.table_folder(root, "club_dim", "csv"), "csv")
    types = dict(inferred.dtypes)
    assert types["club_id"] in ("int", "bigint") and types["average_age"] == "double"
    assert inferred.count() == counts[("club_dim", "csv")]
    for fmt in ("parquet", "avro"):
        assert scan(spark, W.table_folder(root, "time_dim", fmt), fmt).count() == counts[("time_dim", fmt)]
