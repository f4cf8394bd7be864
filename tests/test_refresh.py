"""Refreshing the published warehouse: repeats change nothing, and a failed check keeps what is there."""

from pyspark.sql import functions as F

from starhouse.plans import refresh, warehouse
from starhouse.schemas import STAR_BUILD_ORDER
from starhouse.session import work_dir
from starhouse.sources.formats import multiset_equal
from starhouse.sources.tables import read_tables


def report(df):
    return {r.table_name: (r.rows, r.control_total) for r in df.collect()}, {r.published for r in df.collect()}


def test_versions_change_together_or_not_at_all(spark, data_root):
    raw = read_tables(spark, f"{data_root}/odd", warehouse.STAR_INPUTS)
    published = work_dir(spark, "test-published")
    first, done = report(refresh.refresh_warehouse(raw, published))
    assert done == {True} and set(first) == set(STAR_BUILD_ORDER)
    number, folder = refresh.published_version(spark, published)
    assert number == 1

    fees = first["transfer_fact_detail"][1]
    clean = refresh.clean_tables({"transfers": raw["transfers"]}, work_dir(spark, "test-clean"))["transfers"]
    assert fees == clean.agg(F.sum("transfer_fee")).first()[0] and first["transfer_fact_detail"][0] == clean.count()
    conflicts = spark.read.parquet(f"{published}/quarantine/{folder.split('/')[-1]}/appearances_conflicts")
    assert conflicts.filter("rejections[0].column = 'appearance_id'").count() == conflicts.count() > 0

    # A made-up second delivery: the same rows in another order, some repeated.
    again = {name: df.unionByName(df.filter(F.rand(1) < 0.3)).repartition(5) for name, df in raw.items()}
    assert report(refresh.refresh_warehouse(again, published)) == (first, {True})
    newer = refresh.published_version(spark, published)
    assert newer[0] == 2
    for table in ("player_dim", "transfer_fact_detail"):
        old, new = (warehouse.read_star(spark, root, table, "parquet") for root in (folder, newer[1]))
        assert multiset_equal(old, new)

    # A made-up broken one: a club id with two different rows.
    broken = raw | {"clubs": raw["clubs"].unionByName(raw["clubs"].limit(1).withColumn("squad_size", F.lit(99)))}
    assert report(refresh.refresh_warehouse(broken, published)) == (first, {False})
    assert refresh.published_version(spark, published) == newer
    nothing, done = report(refresh.refresh_warehouse(broken, work_dir(spark, "test-published")))
    assert done == {False} and set(nothing.values()) == {(0, None)}
