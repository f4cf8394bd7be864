"""Staging: typed loads of the raw tables, validation, key checks, deletes and identity appends.

A relational staging area enforces types, lengths, keys and cascades for free; Spark's file
tables enforce none of them, so each is a job here:

* ``stage_raw_tables`` converts each raw table to its staging types and appends it to a staging
  table, one table after another, reporting a status per table and carrying on past failures.
  Every load appends its own ``load_id=<id>`` partition and is recorded in a progress ledger once
  complete, so a stopped load can be rerun with the same id: finished tables are skipped, a
  half-written partition is replaced, and no row lands twice.
* ``conform_staging`` passes valid rows on and quarantines the others with their reasons.
* ``primary_key_check`` / ``foreign_key_check`` report key duplicates and orphan references.
* ``cascade_delete`` writes new snapshots of a parent and its child without the removed keys.
* ``append_with_identity`` appends rows numbered after the current largest id.
* ``staging_dedupe`` collapses exact copies of an appearance and quarantines conflicting ids.
"""

from __future__ import annotations

import logging
import uuid

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from starhouse.functions.keys import with_dense_key
from starhouse.functions.text import parse_date_text, parse_integer_text
from starhouse.operators.quality import (
    collapse_copies, key_violations_across, orphans_across, rejection_reasons,
)
from starhouse.plans.models import TRANSFER_ORDER, TRANSFER_TIE_BREAK
from starhouse.schemas import RAW_TABLES, STAGING_SPECS
from starhouse.session import work_dir
from starhouse.sources.formats import data_files
from starhouse.sources.tables import read_table, read_tables

_log = logging.getLogger(__name__)

# Source table -> staging table, in load order.
DEFAULT_MANIFEST = [(name, STAGING_SPECS[name].staging_name) for name in RAW_TABLES]

# Declared references between the raw tables: child table, child column, parent table, column.
FOREIGN_KEYS = [
    ("transfers", "player_id", "players", "player_id"),
    ("appearances", "player_id", "players", "player_id"),
    ("game_lineups", "player_id", "players", "player_id"),
    ("player_valuations", "player_id", "players", "player_id"),
    ("transfers", "from_club_id", "clubs", "club_id"),
    ("transfers", "to_club_id", "clubs", "club_id"),
    ("players", "current_club_id", "clubs", "club_id"),
    ("appearances", "player_club_id", "clubs", "club_id"),
    ("club_games", "club_id", "clubs", "club_id"),
    ("appearances", "game_id", "games", "game_id"),
    ("club_games", "game_id", "games", "game_id"),
    ("game_events", "game_id", "games", "game_id"),
    ("game_lineups", "game_id", "games", "game_id"),
    ("appearances", "competition_id", "competitions", "competition_id"),
    ("games", "competition_id", "competitions", "competition_id"),
    ("clubs", "domestic_competition_id", "competitions", "competition_id"),
]

# Columns of the games table holding integers as text, with their staging types.
GAMES_INTEGER_TYPES = {
    "home_club_id": "bigint", "away_club_id": "bigint",
    "home_club_goals": "int", "away_club_goals": "int", "attendance": "bigint",
}


# --- typed staging loads ---------------------------------------------------------------------

def to_staging_types(df: DataFrame, table: str) -> DataFrame:
    """Convert a raw table to staging types; no row is dropped, merged or added.

    0/1 flags become booleans; text integers (an optional trailing ``.0`` allowed) become numbers;
    valuation dates are parsed from ``YYYY-MM-DD`` or ``DD.MM.YYYY``; anything unparsable is NULL.
    """
    spec = STAGING_SPECS[table]
    columns = []
    for name in df.columns:
        col = F.col(name)
        if name in spec.boolean_ints:
            col = F.when(col == 1, True).when(col == 0, False)
        elif name in spec.integer_text:
            col = parse_integer_text(col).try_cast(GAMES_INTEGER_TYPES.get(name, "bigint"))
        elif name in spec.date_text:
            col = parse_date_text(col)
        columns.append(col.alias(name))
    return df.select(*columns)


def _ledger_path(staging_root: str) -> str:
    return f"{staging_root.rstrip('/')}/_progress"


def completed_loads(spark: SparkSession, staging_root: str, load_id: str) -> dict[str, int]:
    """Staging tables already completed by ``load_id``, with the rows each appended."""
    try:
        ledger = spark.read.schema("load_id string, table_name string, rows bigint").json(
            _ledger_path(staging_root)
        )
    except AnalysisException:
        return {}
    done = ledger.filter(F.col("load_id") == load_id).groupBy("table_name").agg(F.max("rows").alias("rows"))
    return {r.table_name: r.rows for r in done.collect()}


def stage_table(df: DataFrame, staging_root: str, table: str, staging_name: str, load_id: str) -> int:
    """Append one converted table to its staging table as partition ``load_id``.

    A first attempt appends. If an earlier attempt of the same load stopped after writing part of
    its partition, the retry replaces just that partition (dynamic partition overwrite), so the
    partial rows never stay beside the complete ones and every other load is left untouched.
    """
    spark = df.sparkSession
    target = f"{staging_root.rstrip('/')}/{staging_name}"
    partial = data_files(spark, f"{target}/load_id={load_id}", ".parquet")
    staged = to_staging_types(df, table).withColumn("load_id", F.lit(load_id))
    writer = staged.write.partitionBy("load_id")
    if partial:
        writer.mode("overwrite").option("partitionOverwriteMode", "dynamic").parquet(target)
    else:
        writer.mode("append").parquet(target)
    # An empty table leaves no file to read the schema from.
    rows = spark.read.schema(staged.schema).parquet(target).filter(F.col("load_id") == load_id).count()
    spark.createDataFrame([(load_id, staging_name, rows)], "load_id string, table_name string, rows bigint") \
        .coalesce(1).write.mode("append").json(_ledger_path(staging_root))
    return rows


def stage_raw_tables(
    spark: SparkSession,
    sources: dict[str, DataFrame],
    staging_root: str,
    manifest: list[tuple[str, str]] | None = None,
    load_id: str | None = None,
) -> DataFrame:
    """Load every manifest entry, one after another; a failed table does not stop the others.

    Returns (table_name, rows, status) per entry, table_name being the staging name. Rerunning
    with the same ``load_id`` resumes: completed tables are reported with their rows and skipped.
    """
    load_id = load_id or uuid.uuid4().hex
    done = completed_loads(spark, staging_root, load_id)
    report = []
    for source, staging_name in manifest or DEFAULT_MANIFEST:
        if staging_name in done:
            report.append((staging_name, done[staging_name], "loaded"))
            continue
        try:
            rows = stage_table(sources[source], staging_root, source, staging_name, load_id)
            report.append((staging_name, rows, "loaded"))
        except Exception:  # the failure is reported per table and the next table still loads
            _log.exception("staging %s failed", staging_name)
            report.append((staging_name, 0, "failed"))
    return spark.createDataFrame(report, "table_name string, rows bigint, status string")


def read_staged(
    spark: SparkSession, staging_root: str, staging_name: str, schema: T.StructType | None = None
) -> DataFrame:
    """A staging table with all its loads (the partition column dropped). A table that only ever
    loaded empty sources has no files, so it is read with a given ``schema``."""
    reader = spark.read.schema(schema) if schema else spark.read
    return reader.parquet(f"{staging_root.rstrip('/')}/{staging_name}").drop("load_id")


def staging_report(
    spark: SparkSession, sources: dict[str, DataFrame], staging_root: str, manifest=None
) -> DataFrame:
    """(table_name, source_rows, staged_rows) per manifest entry, named by staging table."""
    frames = []
    for source, staging_name in manifest or DEFAULT_MANIFEST:
        schema = to_staging_types(sources[source], source).schema
        staged = read_staged(spark, staging_root, staging_name, schema).select(F.count(F.lit(1))).scalar()
        frames.append(
            sources[source].agg(F.count(F.lit(1)).alias("source_rows")).select(
                F.lit(staging_name).alias("table_name"), "source_rows", staged.alias("staged_rows")
            )
        )
    out = frames[0]
    for frame in frames[1:]:
        out = out.unionByName(frame)
    return out


# --- validation ------------------------------------------------------------------------------

def conform_table(df: DataFrame, table: str, folder: str) -> DataFrame:
    """Check one raw table against its staging rules in a single pass.

    Rows are written once to ``<folder>/status=valid`` and ``<folder>/status=rejected``; rejected
    rows keep all their columns plus the table name and every (rule, column) they break.
    Returns (table_name, valid_rows, rejected_rows) counted from the written rows.
    """
    spark = df.sparkSession
    reasons = rejection_reasons(df, STAGING_SPECS[table])
    checked = df.withColumn("rejections", reasons).withColumn("table_name", F.lit(table)).withColumn(
        "status", F.when(F.size("rejections") > 0, "rejected").otherwise("valid")
    )
    checked.write.mode("overwrite").partitionBy("status").parquet(folder)
    written = spark.read.schema(checked.schema).parquet(folder)
    return written.agg(
        F.count_if(F.col("status") == "valid").alias("valid_rows"),
        F.count_if(F.col("status") == "rejected").alias("rejected_rows"),
    ).select(F.lit(table).alias("table_name"), "valid_rows", "rejected_rows")


def conform_staging(sources: dict[str, DataFrame], root: str) -> DataFrame:
    frames = [conform_table(df, table, f"{root.rstrip('/')}/{table}") for table, df in sources.items()]
    out = frames[0]
    for frame in frames[1:]:
        out = out.unionByName(frame)
    return out


def primary_key_check(sources: dict[str, DataFrame]) -> DataFrame:
    """Violating key values of every table with a declared primary key, in one pipeline."""
    return key_violations_across(
        {table: (df, list(STAGING_SPECS[table].primary_key))
         for table, df in sources.items() if STAGING_SPECS[table].primary_key}
    )


def foreign_key_check(sources: dict[str, DataFrame], relations=FOREIGN_KEYS) -> DataFrame:
    """Orphan rows and values for every declared reference, one row each (zeros when clean)."""
    return orphans_across(sources, relations)


# --- deletes, identity appends, dedupe ---------------------------------------------------------

def cascade_delete(
    players: DataFrame, transfers: DataFrame, player_ids: DataFrame, folder: str
) -> DataFrame:
    """Write new snapshots of players and transfers without the given player ids.

    Nothing else changes: repeated rows of kept players stay, and ids that match nothing are
    ignored. The sources are not touched. Returns (table_name, rows_before, rows_after) with
    rows_after counted from the written snapshot.
    """
    spark = players.sparkSession
    ids = player_ids.select("player_id").filter(F.col("player_id").isNotNull()).distinct()
    frames = []
    for name, df in (("players", players), ("transfers", transfers)):
        target = f"{folder.rstrip('/')}/{name}"
        df.join(ids, "player_id", "left_anti").select(*df.columns).write.mode("overwrite").parquet(target)
        before = df.select(F.count(F.lit(1))).scalar()
        frames.append(
            spark.read.parquet(target).agg(F.count(F.lit(1)).alias("rows_after")).select(
                F.lit(name).alias("table_name"), before.alias("rows_before"), "rows_after"
            )
        )
    return frames[0].unionByName(frames[1])


def players_last_seen_in(players: DataFrame, season: int = 2012) -> DataFrame:
    """The default deletion set: players whose last season is ``season``."""
    return players.filter(F.col("last_season") == season).select("player_id")


TRANSFER_IDENTITY_ORDER = TRANSFER_ORDER + TRANSFER_TIE_BREAK


def append_with_identity(
    spark: SparkSession, table_path: str, batch: DataFrame, id_column: str = "transfer_id",
    order=TRANSFER_IDENTITY_ORDER,
) -> DataFrame:
    """Append ``batch`` to the identity-keyed table at ``table_path``.

    New rows are numbered from the current largest id + 1 (1 for an empty or absent table) in
    ``order``; repeated rows get consecutive ids and all stay. The existing files are never
    rewritten: the batch is written in append mode. Returns the whole table after the append.
    """
    try:
        existing = spark.read.parquet(table_path)
        largest = existing.select(F.max(id_column)).first()[0] or 0
    except AnalysisException as error:
        if error.getCondition() not in ("PATH_NOT_FOUND", "UNABLE_TO_INFER_SCHEMA"):
            raise
        largest = 0
    numbered = with_dense_key(batch, [F.asc_nulls_first(c) for c in order], id_column, start=largest + 1)
    numbered.write.mode("append").parquet(table_path)
    return spark.read.parquet(table_path)


def staging_dedupe(appearances: DataFrame, quarantine: str | None = None) -> DataFrame:
    """One row per appearance_id: exact copies collapse; ids whose rows differ are left out and,
    when ``quarantine`` is given, all their rows are written there."""
    kept, conflicting = collapse_copies(appearances, "appearance_id")
    if quarantine:
        every_row = conflicting.withColumn("copy", F.explode(F.sequence(F.lit(1), "copies")))
        every_row.select(*appearances.columns).write.mode("overwrite").parquet(quarantine)
    return kept


# --- runs over a data folder ------------------------------------------------------------------

def run_stage_raw_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    return stage_raw_tables(spark, read_tables(spark, data_dir), work_dir(spark, "staging"))


def run_conform_staging(spark: SparkSession, data_dir: str) -> DataFrame:
    return conform_staging(read_tables(spark, data_dir), work_dir(spark, "conformed"))


def run_primary_key_check(spark: SparkSession, data_dir: str) -> DataFrame:
    return primary_key_check(read_tables(spark, data_dir))


def run_foreign_key_check(spark: SparkSession, data_dir: str) -> DataFrame:
    return foreign_key_check(read_tables(spark, data_dir))


def run_cascade_delete_players(spark: SparkSession, data_dir: str, season: int = 2012) -> DataFrame:
    players = read_table(spark, data_dir, "players")
    transfers = read_table(spark, data_dir, "transfers")
    return cascade_delete(players, transfers, players_last_seen_in(players, season), work_dir(spark, "snapshots"))


def run_staging_dedupe(spark: SparkSession, data_dir: str) -> DataFrame:
    return staging_dedupe(
        read_table(spark, data_dir, "appearances"), f"{work_dir(spark, 'dedupe')}/quarantine"
    )
