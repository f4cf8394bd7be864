"""Streaming jobs end equal to their batch counterparts, also across restarts and replays."""

import pytest
import os

from pyspark.sql import functions as F

from starhouse.plans import models, valuations
from starhouse.session import work_dir
from starhouse.sources.formats import multiset_equal
from starhouse.sources.partitioned import upsert_by_key
from starhouse.streaming import jobs


def _rounded(df):
    return df.select(*[F.round(c, 6).alias(c) if t == "double" else F.col(c) for c, t in df.dtypes])


@pytest.mark.parametrize("dataset", ["odd", "sf0.01"])
def test_streams_equal_batch_results(spark, data_root, dataset):
    data_dir = f"{data_root}/{dataset}"
    pairs = [
        (jobs.run_stream_player_year_stats, models.run_player_year_stats),
        (jobs.run_stream_club_net_record, models.run_club_net_record),
        (jobs.run_stream_latest_valuation, valuations.run_latest_player_valuation),
    ]
    for stream_run, batch_run in pairs:
        got, expected = stream_run(spark, data_dir), batch_run(spark, data_dir)
        assert got.columns == expected.columns
        assert multiset_equal(_rounded(got), _rounded(expected)), stream_run.__name__
    events = jobs.run_stream_game_event_counts(spark, data_dir)
    exact = (spark.read.parquet(f"{data_dir}/game_events.parquet").groupBy("game_id", "type")
             .agg(F.countDistinct("game_event_id").alias("events")))
    assert multiset_equal(events, exact)


def test_restart_picks_up_new_files_without_double_counting(spark, data_root):
    appearances = spark.read.parquet(f"{data_root}/odd/appearances.parquet")
    source = work_dir(spark, "test-stream-source")
    root = work_dir(spark, "test-stream")
    # Three files in arrival order; the last holds repeats of rows already streamed.
    parts = [appearances.filter(F.year("date") < 2016), appearances.filter(F.year("date") >= 2016),
             appearances.filter(F.year("date") == 2015)]
    for part in parts[:2]:
        part.coalesce(1).write.mode("append").parquet(source)
    schema = appearances.schema

    def run_once():
        stream = jobs.file_stream(spark, source, "*.parquet", schema).select(*appearances.columns)
        return jobs.stream_player_year_stats(stream, f"{root}/table", f"{root}/checkpoint")

    first = run_once()
    assert multiset_equal(first, models.player_year_stats(appearances))
    parts[2].coalesce(1).write.mode("append").parquet(source)
    second = run_once()
    assert multiset_equal(second, models.player_year_stats(appearances.unionByName(parts[2])))
    third = run_once()
    assert multiset_equal(third, second)


def test_replayed_commit_changes_nothing(spark):
    table = work_dir(spark, "test-keyed")
    schema = jobs.EVENT_COUNT_SCHEMA
    # Made-up event counts, one with a NULL type to exercise NULL-safe keys.
    rows = spark.createDataFrame([(1, "Goals", 2), (1, None, 1)], schema)
    assert upsert_by_key(spark, table, rows, ["game_id", "type"], "c1", 4, schema)
    newer = spark.createDataFrame([(1, None, 5), (2, "Cards", 1)], schema)
    assert upsert_by_key(spark, table, newer, ["game_id", "type"], "c2", 4, schema)
    assert not upsert_by_key(spark, table, newer, ["game_id", "type"], "c2", 4, schema)
    got = sorted((r.game_id, r.type or "", r.events) for r in jobs.read_keyed(spark, table, schema).collect())
    assert got == [(1, "", 5), (1, "Goals", 2), (2, "Cards", 1)]


def test_repeated_events_in_later_batches_count_once(spark, data_root):
    events = spark.read.parquet(f"{data_root}/odd/game_events.parquet")
    source = work_dir(spark, "test-event-source")
    root = work_dir(spark, "test-event-stream")
    # Arrival order: the first half, the second half, then copies of some already-seen events.
    first, second = events.filter(F.col("game_id") % 2 == 0), events.filter(F.col("game_id") % 2 != 0)
    for part in (first, second, first.limit(50)):
        part.coalesce(1).write.mode("append").parquet(source)
    stream = jobs.file_stream(spark, source, "*.parquet", events.schema)
    got = jobs.stream_game_event_counts(stream, f"{root}/table", f"{root}/checkpoint")
    exact = events.groupBy("game_id", "type").agg(F.countDistinct("game_event_id").alias("events"))
    assert multiset_equal(got, exact)


def _net_record(spark, data_dir, root, checkpoint="checkpoint"):
    stream = jobs.table_stream(spark, data_dir, "transfers")
    return jobs.stream_club_net_record(stream, f"{root}/table", f"{root}/{checkpoint}")


def test_a_table_may_be_a_folder_and_a_stop_between_commits_loses_nothing(spark, data_root):
    transfers = spark.read.parquet(f"{data_root}/odd/transfers.parquet")
    data_dir, root = work_dir(spark, "test-folder-table"), work_dir(spark, "test-folder-stream")
    transfers.repartition(3).write.parquet(f"{data_dir}/transfers.parquet")
    exact = models.club_net_record(transfers).select("club_id", "year", "net_transfer_record").collect()
    same = lambda df: sorted(map(str, df.collect())) == sorted(map(str, exact))
    assert same(_net_record(spark, data_dir, root))
    # As after a stop once the table was written but before the stream noted the batch as done.
    commits = root.removeprefix("file:") + "/checkpoint/commits"
    for name in os.listdir(commits):
        if name.strip(".").startswith("0"):
            os.remove(f"{commits}/{name}")
    assert same(_net_record(spark, data_dir, root))
    assert same(_net_record(spark, data_dir, root, "new-checkpoint"))


@pytest.mark.parametrize("ahead", ["events", "lineups"])
def test_joined_streams_equal_the_batch_join(spark, data_root, ahead):
    """One stream has all its files before the other has any; a restart lies between, and both repeat rows."""
    tables = {"events": "game_events", "lineups": "game_lineups"}
    full = {name: spark.read.parquet(f"{data_root}/odd/{table}.parquet") for name, table in tables.items()}
    root = work_dir(spark, "test-joined-streams")
    behind = "lineups" if ahead == "events" else "events"

    def deliver(name, *parts):
        for part in parts:
            full[name].filter(part).coalesce(1).write.mode("append").parquet(f"{root}/{name}")

    def run():
        streams = [jobs.file_stream(spark, f"{root}/{name}", "*.parquet", full[name].schema, 1) for name in ("events", "lineups")]
        return jobs.stream_lineup_events(*streams, f"{root}/table", f"{root}/checkpoint")

    deliver(ahead, "game_id % 3 = 0", "game_id % 3 > 0", "game_id % 5 = 0")
    deliver(behind, "false")
    assert run().count() == 0
    deliver(behind, "game_id % 2 = 0")
    assert run().count() > 0
    deliver(behind, "game_id % 2 = 1", "game_id % 7 = 0")
    events = full["events"].dropDuplicates(["game_event_id"]).withColumnRenamed("type", "event_type")
    lineups = full["lineups"].dropDuplicates(["game_lineups_id"]).withColumnRenamed("type", "lineup_type").drop("date")
    found = run()
    expected = events.drop("club_id").join(lineups, ["game_id", "player_id"]).select(*found.columns)
    rows = lambda df: sorted(map(str, df.collect()))
    assert rows(found) == rows(expected) == rows(run())
