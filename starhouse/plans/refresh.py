"""Taking a raw delivery into the published warehouse, all tables or none.

Every run builds its own version of the star tables beside the published one. Readers follow the
newest entry of a small log of versions, and an entry is only added once the new tables have passed
their checks. So all tables change together, a run that stops or fails leaves the earlier version in
place, and a rerun starts afresh.
"""

from __future__ import annotations

import math
import uuid

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starhouse.operators.quality import REJECTION, collapse_copies
from starhouse.plans.staging import conform_table
from starhouse.plans.warehouse import STAR_INPUTS, build_warehouse, read_star
from starhouse.schemas import STAR_BUILD_ORDER
from starhouse.session import work_dir
from starhouse.sources.tables import read_tables

#: What must be unique in each star table, and the column whose sum is reported.
STAR_KEYS = {
    "club_dim": ("club_id",), "competition_dim": ("competition_id",), "player_dim": ("player_id", "year"),
    "time_dim": ("full_date",), "player_career_dim": ("player_id",), "club_dim_enriched": ("club_id",),
    "transfer_fact": ("player_id", "transfer_year"), "transfer_fact_detail": ("transfer_id",),
    "transfer_fact_merged": ("player_id", "transfer_year", "from_club_id", "to_club_id"),
}
FEES = {
    "transfer_fact": "total_transfer_fee", "transfer_fact_detail": "transfer_fee",
    "transfer_fact_merged": "total_transfer_fee",
}
GOALS = {"player_dim": "total_goals", "player_career_dim": "goals"}

_LOG = "number int, version string"


def clean_tables(raw: dict[str, DataFrame], folder: str) -> dict[str, DataFrame]:
    """The rows to build from: those that keep the staging rules, each once.

    Rows that break a rule, and appearances whose id has rows that differ, are left in
    ``<folder>/<table>`` with the table and their reasons.
    """
    clean = {}
    for table, df in raw.items():
        target = f"{folder}/{table}"
        conform_table(df, table, target)
        valid = df.sparkSession.read.parquet(target).filter("status = 'valid'").select(*df.columns)
        if table == "appearances":
            clean[table], conflicting = collapse_copies(valid, "appearance_id")
            reason = F.array(F.struct(F.lit("rows differ").alias("rule"), F.lit("appearance_id").alias("column")).cast(REJECTION))
            conflicting.withColumns({"rejections": reason, "table_name": F.lit(table)}).write.parquet(f"{folder}/{table}_conflicts")
        else:
            clean[table] = valid.distinct()
    return clean


def published_version(spark: SparkSession, published: str) -> tuple[int, str | None]:
    """Number and folder of the version that readers see; ``(0, None)`` before the first."""
    try:
        entries = spark.read.schema(_LOG).json(f"{published}/log")
        newest = entries.orderBy(F.desc("number")).first()
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        newest = None
    return (newest.number, f"{published}/versions/{newest.version}") if newest else (0, None)


def _summary(spark: SparkSession, root: str) -> dict[str, tuple[int, float | None, int]]:
    """Per star table: rows, control total, and how many rows share their key with an earlier one."""
    out = None
    for table in STAR_BUILD_ORDER:
        total = (FEES | GOALS).get(table)
        per_key = read_star(spark, root, table, "parquet").groupBy(*STAR_KEYS[table]).agg(
            F.count(F.lit(1)).alias("n"), (F.sum(total).cast("double") if total else F.lit(None).cast("double")).alias("total")
        )
        row = per_key.select(
            F.lit(table).alias("table_name"), F.coalesce(F.sum("n"), F.lit(0)).alias("rows"),
            F.sum("total").alias("control_total"), (F.coalesce(F.sum("n"), F.lit(0)) - F.count(F.lit(1))).alias("repeated"),
        )
        out = row if out is None else out.unionByName(row)
    return {r.table_name: tuple(r)[1:] for r in out.collect()}  # one row per star table


def refresh_warehouse(raw: dict[str, DataFrame], published: str) -> DataFrame:
    """Clean ``raw``, build the star tables and publish them under ``published`` if they pass.

    They pass if no two rows of a table share its key and the fees of every transfer fact add up to
    those of the clean transfers. Returns ``(table_name, rows, control_total, published)`` of what
    readers see afterwards; ``published`` tells whether that is this run's version.
    """
    spark = next(iter(raw.values())).sparkSession
    published = published.rstrip("/")
    number, current = published_version(spark, published)
    version = f"{number + 1}-{uuid.uuid4().hex[:8]}"
    clean = clean_tables(raw, f"{published}/quarantine/{version}")
    build_warehouse(clean, f"{published}/versions/{version}")
    found = _summary(spark, f"{published}/versions/{version}")
    fees = clean["transfers"].agg(F.coalesce(F.sum("transfer_fee"), F.lit(0.0))).first()[0]
    passed = not any(repeated for _, _, repeated in found.values()) and all(
        math.isclose(found[table][1] or 0.0, fees, rel_tol=1e-9) for table in FEES
    )
    if passed:
        spark.createDataFrame([(number + 1, version)], _LOG).coalesce(1).write.mode("append").json(f"{published}/log")
    elif current:
        found = _summary(spark, current)
    else:
        found = dict.fromkeys(found, (0, None, 0))
    return spark.createDataFrame(
        [(table, rows, total, passed) for table, (rows, total, _) in found.items()],
        "table_name string, rows long, control_total double, published boolean",
    )


def run_refresh_warehouse(spark: SparkSession, data_dir: str) -> DataFrame:
    return refresh_warehouse(read_tables(spark, data_dir, STAR_INPUTS), work_dir(spark, "published"))
