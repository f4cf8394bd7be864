"""Who was on the pitch, and what happened meanwhile."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from starhouse.functions.text import parse_integer_text
from starhouse.operators.asof import asof_join
from starhouse.operators.quality import collapse_copies
from starhouse.plans.matches import INTEGER_TEXT_SQL
from starhouse.plans.valuations import DAILY_VALUATIONS_SQL, daily_valuations
from starhouse.plans.warehouse import store_star
from starhouse.sources.tables import read_table


def player_plus_minus(game_lineups: DataFrame, game_events: DataFrame) -> DataFrame:
    """Goals for and against each player's club while the player was on the pitch.

    Starters are on from the start, others from their first substitution on; a goal in the minute of a
    substitution counts for the player who leaves, not for the one who enters. Games without a
    starting line-up, or with a goal or substitution whose minute is unknown, are left out. A game's
    goals are added up per minute and club and carried beside each player as one short list, so
    players and goals are never multiplied into rows.
    """
    events = game_events.filter(F.col("type").isin("Goals", "Substitutions")).select(
        "game_event_id", "game_id", "minute", "type", "club_id", "player_id", "player_in_id"
    ).dropDuplicates(["game_event_id"])
    starters = game_lineups.filter("type = 'starting_lineup'").select("game_id", "club_id", "player_id")
    unclear = events.filter("minute IS NULL OR minute < 0").select("game_id").distinct()
    games = starters.select("game_id").distinct().join(unclear, "game_id", "left_anti")

    none = F.lit(None).cast("int")
    changes = events.filter("type = 'Substitutions'").select("game_id", "club_id", F.explode(F.array(
        F.struct("player_id", none.alias("enters"), F.col("minute").alias("leaves")),
        F.struct(F.col("player_in_id").alias("player_id"), F.col("minute").alias("enters"), none.alias("leaves")),
    )).alias("side")).select("game_id", "club_id", "side.*", F.lit(False).alias("started"))
    moves = starters.select("*", none.alias("enters"), none.alias("leaves"), F.lit(True).alias("started")).unionByName(changes)
    played = (
        moves.filter("game_id IS NOT NULL AND club_id IS NOT NULL AND player_id IS NOT NULL")
        .groupBy("game_id", "club_id", "player_id")
        .agg(
            F.max("started").alias("started"), F.min("enters").alias("enters"),
            F.collect_set("leaves").alias("leaves"),  # minutes of one game
        )
        .filter("started OR enters IS NOT NULL")
        .withColumn("enters", F.when(~F.col("started"), F.col("enters")))
        .withColumn("left", F.array_min(F.filter("leaves", lambda m: F.col("started") | (m >= F.col("enters")))))
    )
    goals = (
        events.filter("type = 'Goals' AND club_id IS NOT NULL")
        .groupBy("game_id", "club_id", "minute").agg(F.count(F.lit(1)).alias("n"))
        .groupBy("game_id").agg(F.collect_list(F.struct("minute", "club_id", "n")).alias("goals"))
    )

    def seen(condition) -> Column:
        during = lambda g: (F.col("started") | (g["minute"] > F.col("enters"))) & (
            F.col("left").isNull() | (g["minute"] <= F.col("left"))
        )
        counted = F.filter("goals", lambda g: during(g) & condition(g["club_id"]))
        return F.coalesce(F.aggregate(counted, F.lit(0).cast("long"), lambda total, g: total + g["n"]), F.lit(0))

    return (
        played.join(games, "game_id", "left_semi").join(goals, "game_id", "left")
        .select(
            "player_id", "club_id", seen(lambda club: club == F.col("club_id")).alias("scored"),
            seen(lambda club: club != F.col("club_id")).alias("conceded"),
        )
        .groupBy("player_id", "club_id")
        .agg(
            F.count(F.lit(1)).alias("games"), F.sum("scored").alias("goals_for"),
            F.sum("conceded").alias("goals_against"),
        )
        .withColumn("plus_minus", F.col("goals_for") - F.col("goals_against"))
    )


PLAYER_PLUS_MINUS_SQL = """
WITH e AS (
  SELECT DISTINCT ON (game_event_id) * FROM game_events WHERE type IN ('Goals', 'Substitutions')),
g AS (
  SELECT DISTINCT game_id FROM game_lineups WHERE type = 'starting_lineup'
  EXCEPT SELECT game_id FROM e WHERE minute IS NULL OR minute < 0),
s AS (
  SELECT DISTINCT game_id, club_id, player_id, NULL AS enters FROM game_lineups WHERE type = 'starting_lineup'),
i AS (
  SELECT game_id, club_id, player_in_id AS player_id, min(minute) AS enters
  FROM e WHERE type = 'Substitutions' AND player_in_id IS NOT NULL AND club_id IS NOT NULL
  GROUP BY ALL),
p AS (
  SELECT * FROM s UNION ALL SELECT i.* FROM i ANTI JOIN s USING (game_id, club_id, player_id)),
t AS (
  SELECT p.*, (SELECT min(minute) FROM e WHERE type = 'Substitutions' AND e.game_id = p.game_id
                 AND e.club_id = p.club_id AND e.player_id = p.player_id
                 AND (p.enters IS NULL OR e.minute >= p.enters)) AS leaves
  FROM p JOIN g USING (game_id))
SELECT t.player_id, t.club_id, count(DISTINCT t.game_id) AS games,
       count(*) FILTER (WHERE e.club_id = t.club_id) AS goals_for,
       count(*) FILTER (WHERE e.club_id <> t.club_id) AS goals_against,
       count(*) FILTER (WHERE e.club_id = t.club_id) - count(*) FILTER (WHERE e.club_id <> t.club_id) AS plus_minus
FROM t LEFT JOIN e ON e.type = 'Goals' AND e.game_id = t.game_id AND (t.enters IS NULL OR e.minute > t.enters)
                  AND (t.leaves IS NULL OR e.minute <= t.leaves)
GROUP BY t.player_id, t.club_id
"""


def player_match_fact(
    appearances: DataFrame, games: DataFrame, game_lineups: DataFrame, players: DataFrame, player_valuations: DataFrame
) -> DataFrame:
    """One row per appearance with its season, opponent, score, line-up role, and the player's age and
    market value that day.

    Copies of an appearance count once, and an appearance id whose rows differ is left out. Every table
    that is looked up has one row per key, so no appearance is lost or repeated; what finds no match
    is NULL.
    """
    kept, _ = collapse_copies(appearances, "appearance_id")
    sides = games.groupBy("game_id").agg(*[
        F.min(c).alias(c) for c in ("season", "home_club_id", "away_club_id", "home_club_goals", "away_club_goals")
    ]).select("game_id", "season", *[
        parse_integer_text(f"{side}_club_{what}").alias(f"{side}_{what}") for side in ("home", "away") for what in ("id", "goals")
    ])
    roles = (
        game_lineups.filter(F.col("type").isin("starting_lineup", "substitutes"))
        .groupBy("game_id", "player_id").agg(F.min("type").alias("lineup_role"))  # a start comes first
    )
    births = players.groupBy("player_id").agg(F.min("date_of_birth").alias("born"))
    valued = asof_join(
        kept, daily_valuations(player_valuations), key="player_id", left_date="date", right_date="valuation_date",
        right_value="market_value_in_eur", out_date="valuation_date", out_value="market_value_in_eur",
    )
    club = F.col("player_club_id")
    home, away = (F.coalesce(F.col(f"{side}_id") == club, F.lit(False)) for side in ("home", "away"))
    one = lambda at_home, at_away: F.when(home & ~away, at_home).when(away & ~home, at_away)
    return (
        # Births first: the rows are still together by player.
        valued.join(births, "player_id", "left").join(sides, "game_id", "left").join(roles, ["game_id", "player_id"], "left")
        .select(
            "appearance_id", "game_id", "player_id", club.alias("club_id"),
            one(F.col("away_id"), F.col("home_id")).alias("opponent_id"), "date", "competition_id", "season",
            one(F.lit(True), F.lit(False)).alias("is_home"),
            one(F.col("home_goals"), F.col("away_goals")).cast("int").alias("goals_for"),
            one(F.col("away_goals"), F.col("home_goals")).cast("int").alias("goals_against"),
            "lineup_role", (F.year("date") - F.year("born")).alias("age"), "market_value_in_eur",
            "yellow_cards", "red_cards", "goals", "assists", "minutes_played",
        )
    )


PLAYER_MATCH_FACT_SQL = f"""
WITH d AS (SELECT DISTINCT * FROM appearances),
a AS (SELECT * FROM d QUALIFY count(*) OVER (PARTITION BY appearance_id) = 1),
g AS (
  SELECT game_id, season, {INTEGER_TEXT_SQL.format(c="home_club_id")} AS h, {INTEGER_TEXT_SQL.format(c="away_club_id")} AS w,
         {INTEGER_TEXT_SQL.format(c="home_club_goals")} AS hg, {INTEGER_TEXT_SQL.format(c="away_club_goals")} AS wg
  FROM games),
l AS (SELECT game_id, player_id, min(type) AS lineup_role FROM game_lineups GROUP BY game_id, player_id),
j AS (
  SELECT a.*, g.*, l.lineup_role, p.date_of_birth, v.market_value_in_eur,
         CASE WHEN h = player_club_id AND w IS DISTINCT FROM player_club_id THEN true
              WHEN w = player_club_id AND h IS DISTINCT FROM player_club_id THEN false END AS is_home
  FROM a LEFT JOIN g ON g.game_id = a.game_id
  LEFT JOIN l ON l.game_id = a.game_id AND l.player_id = a.player_id
  LEFT JOIN players p ON p.player_id = a.player_id
  ASOF LEFT JOIN ({DAILY_VALUATIONS_SQL}) v ON v.player_id = a.player_id AND a.date >= v.valuation_date)
SELECT appearance_id, game_id, player_id, player_club_id AS club_id, CASE WHEN is_home THEN w WHEN NOT is_home THEN h END AS opponent_id,
       date, competition_id, season, is_home,
       CAST(CASE WHEN is_home THEN hg WHEN NOT is_home THEN wg END AS INTEGER) AS goals_for,
       CAST(CASE WHEN is_home THEN wg WHEN NOT is_home THEN hg END AS INTEGER) AS goals_against,
       lineup_role, CAST(year(date) - year(date_of_birth) AS INTEGER) AS age, market_value_in_eur,
       yellow_cards, red_cards, goals, assists, minutes_played
FROM j
"""


def run_player_plus_minus(spark: SparkSession, data_dir: str) -> DataFrame:
    return player_plus_minus(read_table(spark, data_dir, "game_lineups"), read_table(spark, data_dir, "game_events"))


def run_player_match_fact(spark: SparkSession, data_dir: str) -> DataFrame:
    """The match fact, written to the warehouse in every format."""
    tables = ("appearances", "games", "game_lineups", "players", "player_valuations")
    return store_star(player_match_fact(*[read_table(spark, data_dir, t) for t in tables]), "player_match_fact")
