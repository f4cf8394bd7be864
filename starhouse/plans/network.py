"""The transfer network: money flows between clubs, player careers, club clusters, rank and core."""

from __future__ import annotations

import math

from pyspark.ml.fpm import PrefixSpan
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starhouse.operators.graph import connected_components, core_numbers, pagerank
from starhouse.sources.tables import read_table


def club_money_flow(transfers: DataFrame) -> DataFrame:
    """Per ordered (seller, buyer) pair with both ids known: transfers, paid transfers, total fee."""
    return (
        transfers.filter(F.col("from_club_id").isNotNull() & F.col("to_club_id").isNotNull())
        .groupBy("from_club_id", "to_club_id")
        .agg(
            F.count(F.lit(1)).alias("transfers"),
            F.count_if(F.col("transfer_fee") > 0).alias("paid_transfers"),
            F.sum("transfer_fee").alias("total_fee"),
        )
    )


CLUB_MONEY_FLOW_SQL = """
SELECT from_club_id, to_club_id, count(*) AS transfers,
       count(*) FILTER (WHERE transfer_fee > 0) AS paid_transfers, sum(transfer_fee) AS total_fee
FROM transfers WHERE from_club_id IS NOT NULL AND to_club_id IS NOT NULL
GROUP BY from_club_id, to_club_id
"""


def player_career_path(transfers: DataFrame) -> DataFrame:
    """Each player's destination clubs in transfer order (date, then club id).

    Exact copies of a transfer row count once; rows without a destination are skipped. The list
    is one player's career, gathered per player after a map-side dedup.
    """
    moves = transfers.dropDuplicates().filter(F.col("to_club_id").isNotNull())
    path = moves.groupBy("player_id").agg(
        F.sort_array(F.collect_list(F.struct("transfer_date", "to_club_id"))).alias("steps"),
        F.min("transfer_date").alias("first_transfer_date"),
        F.max("transfer_date").alias("last_transfer_date"),
    )
    return path.select(
        "player_id",
        F.transform("steps", lambda s: s["to_club_id"]).alias("clubs"),
        F.size("steps").alias("moves"),
        "first_transfer_date",
        "last_transfer_date",
    )


PLAYER_CAREER_PATH_SQL = """
SELECT player_id, list(to_club_id ORDER BY transfer_date, to_club_id) AS clubs,
       CAST(count(*) AS INTEGER) AS moves, min(transfer_date) AS first_transfer_date,
       max(transfer_date) AS last_transfer_date
FROM (SELECT DISTINCT * FROM transfers) WHERE to_club_id IS NOT NULL GROUP BY player_id
"""


def club_transfer_components(clubs: DataFrame, transfers: DataFrame) -> DataFrame:
    """Clubs grouped into connected components of the seller-buyer network (direction ignored).

    Nodes are every club and every club id named by a transfer; a club without links is its own
    component. ``component_id`` is the smallest club id of the component.
    """
    ids = (
        clubs.select(F.col("club_id").alias("id"))
        .unionByName(transfers.select(F.col("from_club_id").alias("id")))
        .unionByName(transfers.select(F.col("to_club_id").alias("id")))
        .filter(F.col("id").isNotNull())
        .distinct()
    )
    links = transfers.select(F.col("from_club_id").alias("src"), F.col("to_club_id").alias("dst"))
    components = connected_components(ids, links)
    sizes = components.groupBy("component_id").agg(F.count(F.lit(1)).alias("component_size"))
    return components.join(sizes, "component_id").select(
        F.col("id").alias("club_id"), "component_id", "component_size"
    )


def club_fee_rank(transfers: DataFrame, damping: float = 0.85) -> DataFrame:
    """PageRank over transfer money: each buying club passes weight to the clubs it paid.

    Edge weight is the summed positive fee of the ordered (buyer -> seller) pair; repeats count.
    """
    paid = transfers.filter(
        F.col("from_club_id").isNotNull() & F.col("to_club_id").isNotNull()
        & (F.col("from_club_id") != F.col("to_club_id")) & (F.col("transfer_fee") > 0)
    )
    edges = paid.groupBy(
        F.col("to_club_id").alias("src"), F.col("from_club_id").alias("dst")
    ).agg(F.sum("transfer_fee").alias("weight")).filter(F.col("weight") > 0)
    return pagerank(edges, damping=damping).select(
        F.col("id").alias("club_id"), F.col("rank").alias("fee_rank")
    )


def run_club_money_flow(spark: SparkSession, data_dir: str) -> DataFrame:
    return club_money_flow(read_table(spark, data_dir, "transfers"))


def run_player_career_path(spark: SparkSession, data_dir: str) -> DataFrame:
    return player_career_path(read_table(spark, data_dir, "transfers"))


def run_club_transfer_components(spark: SparkSession, data_dir: str) -> DataFrame:
    return club_transfer_components(read_table(spark, data_dir, "clubs"), read_table(spark, data_dir, "transfers"))


def run_club_fee_rank(spark: SparkSession, data_dir: str) -> DataFrame:
    return club_fee_rank(read_table(spark, data_dir, "transfers"))


def league_transfer_balance(transfers: DataFrame, clubs: DataFrame) -> DataFrame:
    """What the clubs of each domestic league paid and received for players per calendar year.

    A transfer counts for the buyer's and for the seller's league, each only where it is known.
    Fees are added up per club and year before the join, so a busy club is one row per year there.
    """
    fee, none = F.coalesce("transfer_fee", F.lit(0.0)), F.lit(0.0)
    sides = transfers.select(
        F.year("transfer_date").alias("year"),
        F.explode(F.array(
            F.struct(F.col("from_club_id").alias("club_id"), fee.alias("income"), none.alias("expenditure")),
            F.struct(F.col("to_club_id").alias("club_id"), none.alias("income"), fee.alias("expenditure")),
        )).alias("side"),
    ).select("year", "side.*")
    per_club = sides.filter(F.col("club_id").isNotNull()).groupBy("club_id", "year").agg(
        F.sum("income").alias("income"), F.sum("expenditure").alias("expenditure")
    )
    leagues = clubs.select("club_id", "domestic_competition_id").dropna().distinct()
    return (
        per_club.join(leagues, "club_id")
        .groupBy("domestic_competition_id", "year")
        .agg(F.sum("income").alias("total_income"), F.sum("expenditure").alias("total_expenditure"))
        .withColumn("net_spend", F.col("total_expenditure") - F.col("total_income"))
    )


LEAGUE_TRANSFER_BALANCE_SQL = """
WITH sides AS (
  SELECT from_club_id AS club_id, transfer_date, coalesce(transfer_fee, 0) AS income, 0 AS expenditure FROM transfers
  UNION ALL
  SELECT to_club_id, transfer_date, 0, coalesce(transfer_fee, 0) FROM transfers)
SELECT domestic_competition_id, CAST(year(transfer_date) AS INTEGER) AS year,
       CAST(sum(income) AS DOUBLE) AS total_income, CAST(sum(expenditure) AS DOUBLE) AS total_expenditure,
       CAST(sum(expenditure) - sum(income) AS DOUBLE) AS net_spend
FROM sides JOIN (SELECT DISTINCT club_id, domestic_competition_id FROM clubs) USING (club_id)
WHERE domestic_competition_id IS NOT NULL
GROUP BY domestic_competition_id, year(transfer_date)
"""


def run_league_transfer_balance(spark: SparkSession, data_dir: str) -> DataFrame:
    return league_transfer_balance(read_table(spark, data_dir, "transfers"), read_table(spark, data_dir, "clubs"))


def club_trading_core(transfers: DataFrame, clubs: DataFrame) -> DataFrame:
    """How deep each club sits in the group of clubs that all trade with many others of the group.

    Two clubs of ``clubs`` are partners if one ever sold to the other. ``core`` is the largest k for
    which some group contains the club and gives each of its clubs at least k partners inside.
    """
    known = clubs.select("club_id").distinct()
    pairs = (
        transfers.select(F.col("from_club_id").alias("src"), F.col("to_club_id").alias("dst")).distinct()
        .join(known.toDF("src"), "src", "left_semi").join(known.toDF("dst"), "dst", "left_semi")
    )
    return core_numbers(pairs).select(
        F.col("id").alias("club_id"), F.col("neighbours").alias("partners"), F.col("core").cast("int").alias("core")
    )


MIN_ROUTE_SHARE = 0.01
MIN_ROUTE_PLAYERS = 5


def league_careers(transfers: DataFrame, clubs: DataFrame) -> DataFrame:
    """``(player_id, leagues)``: the leagues a player moved to, in order. Clubs that are unknown or
    have no league are skipped, and a move within a league adds nothing."""
    leagues = clubs.groupBy(F.col("club_id").alias("to_club_id")).agg(F.min("domestic_competition_id").alias("league"))
    moves = transfers.dropDuplicates().join(leagues.filter("league IS NOT NULL"), "to_club_id")
    careers = moves.groupBy("player_id").agg(
        F.sort_array(F.collect_list(F.struct("transfer_date", "to_club_id", "league"))).alias("steps")
    ).select("player_id", F.col("steps.league").alias("steps"))
    new = F.filter("steps", lambda league, i: (i == 0) | (league != F.get("steps", i - 1)))
    return careers.select("player_id", new.alias("leagues"))


def common_career_moves(
    transfers: DataFrame, clubs: DataFrame, min_share: float = MIN_ROUTE_SHARE, min_players: int = MIN_ROUTE_PLAYERS
) -> DataFrame:
    """Routes of two or more leagues that at least ``min_players`` players, and ``min_share`` of all with a
    career, followed in this order, whatever lay between: ``(route, players)``."""
    careers = league_careers(transfers, clubs)
    players, longest = careers.select(F.count(F.lit(1)), F.max(F.size("leagues"))).first()
    least = max(min_players, math.ceil(players * min_share - 1e-9))
    if players < least:
        return transfers.sparkSession.createDataFrame([], "route array<string>, players long")
    # The share is set half a player lower, so that rounding can't raise the least number.
    routes = PrefixSpan(minSupport=(least - 0.5) / players, maxPatternLength=longest, sequenceCol="sequence")
    found = routes.findFrequentSequentialPatterns(
        careers.select(F.transform("leagues", lambda league: F.array(league)).alias("sequence"))
    )
    return found.filter(F.size("sequence") > 1).select(F.flatten("sequence").alias("route"), F.col("freq").alias("players"))


def run_club_trading_core(spark: SparkSession, data_dir: str) -> DataFrame:
    return club_trading_core(read_table(spark, data_dir, "transfers"), read_table(spark, data_dir, "clubs"))


def run_common_career_moves(spark: SparkSession, data_dir: str) -> DataFrame:
    return common_career_moves(read_table(spark, data_dir, "transfers"), read_table(spark, data_dir, "clubs"))
