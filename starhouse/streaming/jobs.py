"""Streaming versions of the warehouse aggregates, kept current in keyed tables.

Each job reads a raw table as a file stream, aggregates it with Structured Streaming's stateful
operators and upserts every micro-batch's changed rows into a keyed Parquet table
(``starhouse.sources.partitioned``):

* no watermark: rows may arrive arbitrarily late and none is ever dropped, so the state keeps one
  entry per result key (the size of the result itself, spread over the state store partitions);
* output mode ``update``: a micro-batch emits only the keys it changed, with their full values,
  so the upsert replaces rows and never adds to them;
* the checkpoint records source offsets and state; a restarted query resumes from it, and a
  micro-batch replayed after a stop is recognised by its commit id in the table's ledger, so
  nothing is lost or counted twice.
"""

from __future__ import annotations

import hashlib

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from starhouse.plans.models import club_net_flows, player_year_stats
from starhouse.plans.valuations import latest_player_valuation
from starhouse.session import work_dir
from starhouse.sources.formats import is_folder
from starhouse.sources.partitioned import commit_state, read_keyed, upsert_by_key
from starhouse.sources.tables import table_path

DEFAULT_BUCKETS = 16
FILES_PER_BATCH = 1000


def file_stream(
    spark: SparkSession, folder: str, file_glob: str, schema: T.StructType, files_per_batch: int = FILES_PER_BATCH
) -> DataFrame:
    """The Parquet files matching ``file_glob`` in ``folder`` as a stream, in file order."""
    return (
        spark.readStream.schema(schema)
        .option("pathGlobFilter", file_glob)
        .option("maxFilesPerTrigger", files_per_batch)
        .parquet(folder)
    )


def table_stream(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    """A raw table as a stream, whether it is one file or a folder of part files. A missing table
    raises an error, as it does for a batch read."""
    path = table_path(data_dir, table)
    schema = spark.read.parquet(path).schema
    if is_folder(spark, path):
        return file_stream(spark, path, "*.parquet", schema)
    return file_stream(spark, data_dir, f"{table}.parquet", schema)


def keep_current(
    aggregated: DataFrame, table: str, checkpoint: str, keys: list[str], schema: T.StructType,
    buckets: int = DEFAULT_BUCKETS,
) -> None:
    """Run ``aggregated`` (a streaming aggregate) until the available input is processed,
    upserting each micro-batch into the keyed table at ``table``.

    Commits carry the checkpoint's name, so a new checkpoint on an existing table, which reads all
    input again, replaces rows instead of being taken for a replay.
    """
    stream = hashlib.sha256(checkpoint.encode()).hexdigest()[:16]

    def upsert(batch: DataFrame, batch_id: int) -> None:
        commit = f"{stream}-batch-{batch_id}"
        replayed = commit_state(batch.sparkSession, table, commit) is not None
        upsert_by_key(batch.sparkSession, table, batch, keys, commit, buckets, schema)
        if replayed:
            # The table has the rows, but the stream's own state must still be brought up to date.
            batch.write.format("noop").mode("overwrite").save()

    query = (
        aggregated.writeStream.outputMode("update")
        .foreachBatch(upsert)
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()


# --- the four streams ------------------------------------------------------------------------

PLAYER_YEAR_SCHEMA = T.StructType([
    T.StructField("player_id", T.LongType()), T.StructField("year", T.IntegerType()),
    T.StructField("total_goals", T.LongType()), T.StructField("total_assists", T.LongType()),
    T.StructField("total_minutes_played", T.LongType()),
])
NET_FLOW_SCHEMA = T.StructType([
    T.StructField("club_id", T.LongType()), T.StructField("year", T.IntegerType()),
    T.StructField("null_side", T.StringType()), T.StructField("net_transfer_record", T.DoubleType()),
])
LATEST_VALUATION_SCHEMA = T.StructType([
    T.StructField("player_id", T.LongType()), T.StructField("valuation_date", T.DateType()),
    T.StructField("market_value_in_eur", T.LongType()),
])
EVENT_COUNT_SCHEMA = T.StructType([
    T.StructField("game_id", T.LongType()), T.StructField("type", T.StringType()),
    T.StructField("events", T.LongType()),
])


def stream_player_year_stats(appearances: DataFrame, table: str, checkpoint: str, buckets=DEFAULT_BUCKETS) -> DataFrame:
    """Yearly goals, assists and minutes per player, kept current as appearances arrive."""
    keep_current(player_year_stats(appearances), table, checkpoint, ["player_id", "year"], PLAYER_YEAR_SCHEMA, buckets)
    return read_keyed(appearances.sparkSession, table, PLAYER_YEAR_SCHEMA)


def stream_club_net_record(transfers: DataFrame, table: str, checkpoint: str, buckets=DEFAULT_BUCKETS) -> DataFrame:
    """Each club's yearly net transfer record, kept current as transfers arrive."""
    keep_current(
        club_net_flows(transfers), table, checkpoint, ["club_id", "year", "null_side"], NET_FLOW_SCHEMA, buckets
    )
    return read_keyed(transfers.sparkSession, table, NET_FLOW_SCHEMA).select(
        "club_id", "year", "net_transfer_record"
    )


def stream_latest_valuation(valuations: DataFrame, table: str, checkpoint: str, buckets=DEFAULT_BUCKETS) -> DataFrame:
    """Each player's latest valuation; a late, older row never replaces a newer one because the
    state keeps the maximum (date, value) per player."""
    keep_current(
        latest_player_valuation(valuations), table, checkpoint, ["player_id"], LATEST_VALUATION_SCHEMA, buckets
    )
    return read_keyed(valuations.sparkSession, table, LATEST_VALUATION_SCHEMA)


def stream_game_event_counts(events: DataFrame, table: str, checkpoint: str, buckets=DEFAULT_BUCKETS) -> DataFrame:
    """Distinct events per game and type; a repeated event id counts once across micro-batches."""
    counts = (
        events.dropDuplicates(["game_event_id"])
        .groupBy("game_id", "type")
        .agg(F.count(F.lit(1)).alias("events"))
    )
    keep_current(counts, table, checkpoint, ["game_id", "type"], EVENT_COUNT_SCHEMA, buckets)
    return read_keyed(events.sparkSession, table, EVENT_COUNT_SCHEMA)


LINEUP_EVENT_SCHEMA = (
    "game_event_id string, game_lineups_id string, game_id bigint, player_id bigint, minute int, "
    "event_type string, club_id bigint, lineup_type string, position string, number string"
)


def stream_lineup_events(events: DataFrame, lineups: DataFrame, table: str, checkpoint: str) -> DataFrame:
    """Match events with their player's line-up role, position and shirt number, joined as both arrive.

    Either stream may run ahead: rows wait in the join's state for a partner, without a watermark, so
    none is ever too late and the state holds both tables' distinct rows. A repeated event or line-up
    id counts once, also in a later batch. Every pair is final once it is found, so the file sink
    appends it exactly once, whatever happens between batches.
    """
    left = events.filter("player_id IS NOT NULL").select(
        "game_event_id", "game_id", "player_id", "minute", F.col("type").alias("event_type")
    ).dropDuplicates(["game_event_id"])
    right = lineups.select(
        "game_lineups_id", "game_id", "player_id", "club_id", F.col("type").alias("lineup_type"), "position", "number"
    ).dropDuplicates(["game_lineups_id"])
    columns = [field.split()[0] for field in LINEUP_EVENT_SCHEMA.split(", ")]
    (
        left.join(right, ["game_id", "player_id"]).select(*columns)
        .writeStream.format("parquet").outputMode("append")
        .option("checkpointLocation", checkpoint).trigger(availableNow=True).start(table)
    ).awaitTermination()
    return events.sparkSession.read.schema(LINEUP_EVENT_SCHEMA).parquet(table)


# --- runs over a data folder ------------------------------------------------------------------

def _run(spark: SparkSession, data_dir: str, table: str, job, name: str) -> DataFrame:
    root = work_dir(spark, name)
    return job(table_stream(spark, data_dir, table), f"{root}/table", f"{root}/checkpoint")


def run_stream_player_year_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    return _run(spark, data_dir, "appearances", stream_player_year_stats, "stream-player-year-stats")


def run_stream_club_net_record(spark: SparkSession, data_dir: str) -> DataFrame:
    return _run(spark, data_dir, "transfers", stream_club_net_record, "stream-club-net-record")


def run_stream_latest_valuation(spark: SparkSession, data_dir: str) -> DataFrame:
    return _run(spark, data_dir, "player_valuations", stream_latest_valuation, "stream-latest-valuation")


def run_stream_game_event_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    return _run(spark, data_dir, "game_events", stream_game_event_counts, "stream-game-event-counts")


def run_stream_lineup_events(spark: SparkSession, data_dir: str) -> DataFrame:
    root = work_dir(spark, "stream-lineup-events")
    events, lineups = (table_stream(spark, data_dir, t) for t in ("game_events", "game_lineups"))
    return stream_lineup_events(events, lineups, f"{root}/table", f"{root}/checkpoint")
