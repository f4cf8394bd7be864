"""Questions about single transfers: totals at every level, missing club ids, and how a signing went."""

from __future__ import annotations

import unicodedata

import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from starhouse.operators.asof import asof_join
from starhouse.sources.tables import read_table

CUBE_LEVELS = ("year", "league", "position")


def transfer_cube(transfers: DataFrame, clubs: DataFrame, players: DataFrame) -> DataFrame:
    """Transfer counts, fees and market values for every subset of year, buying league and position.

    ``level`` names the subset a row belongs to, so a subtotal and a row whose league or position is
    unknown stay apart. At every level ``transfers`` adds up to the number of transfers. Transfers are
    added up per year, club and position before the club's league is attached and before Spark repeats
    the rows for the eight levels, so a club with very many transfers is a few rows there.
    """
    positions = players.groupBy("player_id").agg(F.min("position").alias("position"))
    leagues = clubs.groupBy(F.col("club_id").alias("to_club_id")).agg(F.min("domestic_competition_id").alias("league"))
    per_club = (
        transfers.join(positions, "player_id", "left")
        .groupBy(F.year("transfer_date").alias("year"), "to_club_id", "position")
        .agg(
            F.count(F.lit(1)).alias("n"), F.sum("transfer_fee").alias("fee"),
            F.sum("market_value_in_eur").alias("value"),
        )
    )
    totals = per_club.join(leagues, "to_club_id", "left").cube(*CUBE_LEVELS).agg(
        F.grouping_id().alias("left_out"), F.sum("n").alias("transfers"),
        F.sum("fee").alias("total_transfer_fee"), F.sum("value").alias("total_market_value"),
    )
    named = F.concat_ws(",", *[
        F.when(F.col("left_out").bitwiseAND(4 >> i) == 0, name) for i, name in enumerate(CUBE_LEVELS)
    ])
    return totals.select(
        F.when(named == "", "all").otherwise(named).alias("level"), *CUBE_LEVELS,
        "transfers", "total_transfer_fee", "total_market_value",
    )


TRANSFER_CUBE_SQL = """
WITH t AS (
  SELECT CAST(year(transfer_date) AS INTEGER) AS year, league, position, transfer_fee, market_value_in_eur
  FROM transfers
  LEFT JOIN (SELECT club_id, min(domestic_competition_id) AS league FROM clubs GROUP BY club_id) c
    ON c.club_id = to_club_id
  LEFT JOIN (SELECT player_id, min(position) AS position FROM players GROUP BY player_id) p USING (player_id))
SELECT CASE grouping(year, league, position)
         WHEN 7 THEN 'all' WHEN 3 THEN 'year' WHEN 5 THEN 'league' WHEN 6 THEN 'position'
         WHEN 1 THEN 'year,league' WHEN 2 THEN 'year,position' WHEN 4 THEN 'league,position'
         ELSE 'year,league,position' END AS level,
       year, league, position, count(*) AS transfers, sum(transfer_fee) AS total_transfer_fee,
       sum(market_value_in_eur) AS total_market_value
FROM t GROUP BY CUBE (year, league, position)
"""


@F.pandas_udf(StringType())
def _plain_name(names: pd.Series) -> pd.Series:
    """Names without differences in case, blanks and the encoding of accents; None for blank ones.
    Spark has no function for Unicode composition."""
    return names.map(lambda n: " ".join(unicodedata.normalize("NFC", n).lower().split()) or None, na_action="ignore")


def resolve_transfer_clubs(transfers: DataFrame, clubs: DataFrame) -> DataFrame:
    """Every transfer with missing club ids filled in from the club names, and how each id came about.

    A name belongs to the ids that clubs or transfers show beside it. ``from_club_status`` and
    ``to_club_status`` are 'given', 'resolved' (exactly one id bears the name), 'ambiguous' or
    'unknown'. Each distinct name is brought into plain form once, and only transfers that lack an id
    are joined to the names.
    """
    seen = (
        clubs.select("name", "club_id")
        .union(transfers.select("from_club_name", "from_club_id"))
        .union(transfers.select("to_club_name", "to_club_id"))
        .filter("name IS NOT NULL").distinct()
    )
    plain = seen.select("name").distinct().withColumn("plain", _plain_name("name")).filter("plain IS NOT NULL")
    bearers = (
        seen.join(plain, "name").groupBy("plain")
        .agg(F.min("club_id").alias("first"), F.max("club_id").alias("last"))
        .filter("first IS NOT NULL")
    )
    ids = plain.join(bearers, "plain").select("name", "first", "last")

    complete = F.col("from_club_id").isNotNull() & F.col("to_club_id").isNotNull()
    done = transfers.filter(complete).withColumns({f"{s}_club_status": F.lit("given") for s in ("from", "to")})
    opened = transfers.filter(~complete)
    for side in ("from", "to"):
        given, only = F.col(f"{side}_club_id"), F.col("first") == F.col("last")
        opened = opened.join(ids.withColumnRenamed("name", f"{side}_club_name"), f"{side}_club_name", "left").withColumns({
            f"{side}_club_status": F.when(given.isNotNull(), "given").when(only, "resolved")
            .when(F.col("first").isNotNull(), "ambiguous").otherwise("unknown"),
            f"{side}_club_id": F.coalesce(given, F.when(only, F.col("first"))),
        }).drop("first", "last")
    return done.unionByName(opened)


RESOLVE_TRANSFER_CLUBS_SQL = r"""
WITH seen AS (
  SELECT name, club_id FROM clubs UNION SELECT from_club_name, from_club_id FROM transfers
  UNION SELECT to_club_name, to_club_id FROM transfers),
bearers AS (
  SELECT trim(regexp_replace(lower(nfc_normalize(name)), '\s+', ' ', 'g')) AS plain,
         count(DISTINCT club_id) AS n, min(club_id) AS id
  FROM seen WHERE club_id IS NOT NULL GROUP BY plain HAVING plain <> '')
SELECT t.player_id, t.transfer_date, t.transfer_season,
       coalesce(t.from_club_id, CASE WHEN f.n = 1 THEN f.id END) AS from_club_id,
       coalesce(t.to_club_id, CASE WHEN b.n = 1 THEN b.id END) AS to_club_id,
       t.from_club_name, t.to_club_name, t.transfer_fee, t.market_value_in_eur, t.player_name,
       CASE WHEN t.from_club_id IS NOT NULL THEN 'given' WHEN f.n = 1 THEN 'resolved'
            WHEN f.n > 1 THEN 'ambiguous' ELSE 'unknown' END AS from_club_status,
       CASE WHEN t.to_club_id IS NOT NULL THEN 'given' WHEN b.n = 1 THEN 'resolved'
            WHEN b.n > 1 THEN 'ambiguous' ELSE 'unknown' END AS to_club_status
FROM transfers t
LEFT JOIN bearers f ON f.plain = trim(regexp_replace(lower(nfc_normalize(t.from_club_name)), '\s+', ' ', 'g'))
LEFT JOIN bearers b ON b.plain = trim(regexp_replace(lower(nfc_normalize(t.to_club_name)), '\s+', ' ', 'g'))
"""


def transfer_outcome(transfers: DataFrame, appearances: DataFrame) -> DataFrame:
    """Every signing with the player's record at the buying club until their next transfer, and the
    fee the club then got.

    Copies of a row count once. A player's transfer dates cut their career into periods; each
    appearance is given its period by an as-of join and added up per player, club and period, so
    appearances are never paired with transfers they don't belong to, and a player with very many
    rows is spread over many tasks.
    """
    moves = transfers.dropDuplicates()
    dates = moves.select("player_id", "transfer_date").distinct()
    # One row per player and date, so no player has more than there are days.
    following = F.lead("transfer_date").over(Window.partitionBy("player_id").orderBy("transfer_date"))
    periods = dates.withColumn("end_date", following)
    played = (
        appearances.dropDuplicates().filter("player_club_id IS NOT NULL")
        .groupBy("player_id", F.col("player_club_id").alias("to_club_id"), "date")
        .agg(F.count(F.lit(1)).alias("appearances"), *[
            F.sum(c).cast("long").alias(c) for c in ("goals", "assists", "minutes_played")
        ])
    )
    record = (
        asof_join(
            played, periods, key="player_id", left_date="date", right_date="transfer_date",
            right_value="end_date", out_date="transfer_date", out_value="end_date",
        )
        .groupBy("player_id", "transfer_date", "to_club_id")
        .agg(*[F.sum(c).alias(c) for c in ("appearances", "goals", "assists", "minutes_played")])
    )
    sales = moves.groupBy(
        "player_id", F.col("transfer_date").alias("end_date"), F.col("from_club_id").alias("to_club_id")
    ).agg(F.max("transfer_fee").alias("resale_fee"))
    return (
        moves.select("player_id", "transfer_date", "from_club_id", "to_club_id", "transfer_fee")
        .join(periods, ["player_id", "transfer_date"], "left")
        .join(record, ["player_id", "transfer_date", "to_club_id"], "left")
        .join(sales, ["player_id", "end_date", "to_club_id"], "left")
        .select(
            "player_id", "transfer_date", "from_club_id", "to_club_id", "transfer_fee", "end_date",
            *[F.coalesce(c, F.lit(0).cast("long")).alias(c) for c in ("appearances", "goals", "assists", "minutes_played")],
            "resale_fee", (F.col("resale_fee") - F.col("transfer_fee")).alias("fee_profit"),
        )
    )


TRANSFER_OUTCOME_SQL = """
WITH t AS (SELECT DISTINCT * FROM transfers), a AS (SELECT DISTINCT * FROM appearances),
m AS (
  SELECT row_number() OVER () AS id, t.*,
         (SELECT min(n.transfer_date) FROM t n WHERE n.player_id = t.player_id AND n.transfer_date > t.transfer_date)
           AS end_date
  FROM t),
r AS (
  SELECT m.id, count(*) AS appearances, coalesce(sum(a.goals), 0) AS goals, coalesce(sum(a.assists), 0) AS assists,
         coalesce(sum(a.minutes_played), 0) AS minutes_played
  FROM m JOIN a ON a.player_id = m.player_id AND a.player_club_id = m.to_club_id AND a.date >= m.transfer_date
                   AND (m.end_date IS NULL OR a.date < m.end_date)
  GROUP BY m.id),
s AS (
  SELECT m.id, max(n.transfer_fee) AS resale_fee
  FROM m JOIN t n ON n.player_id = m.player_id AND n.transfer_date = m.end_date AND n.from_club_id = m.to_club_id
  GROUP BY m.id)
SELECT player_id, transfer_date, from_club_id, to_club_id, transfer_fee, end_date,
       coalesce(appearances, 0) AS appearances, CAST(coalesce(goals, 0) AS BIGINT) AS goals,
       CAST(coalesce(assists, 0) AS BIGINT) AS assists, CAST(coalesce(minutes_played, 0) AS BIGINT) AS minutes_played,
       resale_fee, resale_fee - transfer_fee AS fee_profit
FROM m LEFT JOIN r USING (id) LEFT JOIN s USING (id)
"""


def run_transfer_cube(spark: SparkSession, data_dir: str) -> DataFrame:
    return transfer_cube(*[read_table(spark, data_dir, t) for t in ("transfers", "clubs", "players")])


def run_resolve_transfer_clubs(spark: SparkSession, data_dir: str) -> DataFrame:
    transfers = read_table(spark, data_dir, "transfers")
    resolved = resolve_transfer_clubs(transfers, read_table(spark, data_dir, "clubs"))
    return resolved.select(*transfers.columns, "from_club_status", "to_club_status")


def run_transfer_outcome(spark: SparkSession, data_dir: str) -> DataFrame:
    return transfer_outcome(read_table(spark, data_dir, "transfers"), read_table(spark, data_dir, "appearances"))
