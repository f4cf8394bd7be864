"""Periods in time: which club a player belonged to, what squads were worth, who managed a club."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from starhouse.functions.text import parse_date_text
from starhouse.operators.runs import number_runs
from starhouse.plans.valuations import VALUATION_DATE_SQL
from starhouse.plans.warehouse import store_star
from starhouse.sources.tables import read_table

MAX_VALUATION_AGE = 365


def player_club_history(player_valuations: DataFrame) -> DataFrame:
    """The club of every player over time, as periods without gaps or overlaps.

    A period is an unbroken run of valuation dates with one club; it ends the day before the next
    begins, and the last one is open. Where a date names several clubs the smallest id counts.
    Valuations are first reduced to one per player and date, so no player has more rows than there are
    days, whatever was delivered.
    """
    daily = (
        player_valuations.select("player_id", parse_date_text("date").alias("valid_from"), "current_club_id")
        .filter("valid_from IS NOT NULL AND current_club_id IS NOT NULL")
        .groupBy("player_id", "valid_from").agg(F.min("current_club_id").alias("club_id"))
    )
    in_time = Window.partitionBy("player_id").orderBy("valid_from")
    begun = daily.withColumn("before", F.lag("club_id").over(in_time)).filter("before IS DISTINCT FROM club_id")
    following = F.lead("valid_from").over(in_time)
    return begun.select(
        "player_id", "club_id", "valid_from", F.date_sub(following, 1).alias("valid_to"),
        following.isNull().alias("is_current"),
    )


PLAYER_CLUB_HISTORY_SQL = f"""
WITH d AS (
  SELECT player_id, valid_from, min(current_club_id) AS club_id
  FROM (SELECT player_id, current_club_id, {VALUATION_DATE_SQL} AS valid_from FROM player_valuations)
  WHERE valid_from IS NOT NULL AND current_club_id IS NOT NULL GROUP BY player_id, valid_from),
b AS (
  SELECT * FROM d QUALIFY lag(club_id) OVER (PARTITION BY player_id ORDER BY valid_from) IS DISTINCT FROM club_id)
SELECT player_id, club_id, valid_from,
       lead(valid_from) OVER (PARTITION BY player_id ORDER BY valid_from) - 1 AS valid_to,
       lead(valid_from) OVER (PARTITION BY player_id ORDER BY valid_from) IS NULL AS is_current
FROM b
"""


def squad_value_history(player_valuations: DataFrame, max_age: int = MAX_VALUATION_AGE) -> DataFrame:
    """Number and total value of every club's players at the end of each month.

    A player counts with their latest valuation on or before that day, for the club it names, unless
    it is older than ``max_age`` days. Each valuation is turned into the few month ends that it counts
    for, so months are never compared with valuations one by one.
    """
    usable = player_valuations.select(
        "player_id", parse_date_text("date").alias("day"), F.col("market_value_in_eur").alias("value"), "current_club_id"
    ).filter("day IS NOT NULL AND value IS NOT NULL")
    best = F.min(F.struct(
        (-F.col("value")).alias("less"), F.col("current_club_id").isNull().alias("no_club"), "current_club_id"
    ))
    daily = usable.groupBy("player_id", "day").agg(best.alias("best"))
    last_month = usable.select(F.last_day(F.max("day"))).scalar()
    following = F.lead("day").over(Window.partitionBy("player_id").orderBy("day"))
    counted = daily.withColumn(
        "until", F.least(F.date_sub(following, 1), F.date_add("day", max_age), last_month)
    ).filter("best.current_club_id IS NOT NULL")
    months = F.sequence(F.trunc("day", "month"), F.trunc("until", "month"), F.expr("INTERVAL 1 MONTH"))
    return (
        counted.select(
            F.col("best.current_club_id").alias("club_id"), (-F.col("best.less")).alias("value"), "until",
            F.explode(F.transform(months, lambda m: F.last_day(m))).alias("month_end"),
        )
        .filter("month_end <= until").groupBy("club_id", "month_end")
        .agg(F.count(F.lit(1)).alias("players"), F.sum("value").alias("squad_value"))
    )


SQUAD_VALUE_HISTORY_SQL = f"""
WITH u AS (
  SELECT player_id, {VALUATION_DATE_SQL} AS day, market_value_in_eur AS value, current_club_id AS club_id
  FROM player_valuations WHERE market_value_in_eur IS NOT NULL),
d AS (
  SELECT * FROM u WHERE day IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY player_id, day ORDER BY value DESC, club_id NULLS LAST) = 1),
m AS (
  SELECT last_day(CAST(unnest(generate_series(
    date_trunc('month', min(day)), date_trunc('month', max(day)), INTERVAL 1 MONTH)) AS DATE)) AS month_end FROM d),
c AS (
  SELECT m.month_end, d.* FROM m JOIN d ON d.day <= m.month_end
  QUALIFY row_number() OVER (PARTITION BY d.player_id, m.month_end ORDER BY d.day DESC) = 1)
SELECT club_id, month_end, count(*) AS players, CAST(sum(value) AS BIGINT) AS squad_value
FROM c WHERE club_id IS NOT NULL AND month_end - day <= {MAX_VALUATION_AGE} GROUP BY club_id, month_end
"""


def manager_spells(club_games: DataFrame, games: DataFrame) -> DataFrame:
    """Every manager's spells at a club, with points per game beside those of the spell before.

    A spell is an unbroken run of the club's games under one name. Copies of a club's side of a game
    count once; games without a score, a manager or an entry in ``games`` are left out.
    """
    own, other = F.col("own_goals"), F.col("opponent_goals")
    played = (
        club_games.filter(own.isNotNull() & other.isNotNull() & F.col("own_manager_name").isNotNull())
        .dropDuplicates(["game_id", "club_id"])
        .join(games.select("game_id", "date").dropDuplicates(["game_id"]), "game_id")
        .select(
            "club_id", "date", "game_id", F.col("own_manager_name").alias("manager_name"),
            F.when(own > other, 3).when(own == other, 1).otherwise(0).alias("points"),
        )
    )
    spells = (
        number_runs(played, "club_id", ["date", "game_id"], "manager_name")
        .groupBy("club_id", F.col("run").alias("spell"), "manager_name")
        .agg(
            F.min("date").alias("first_game"), F.max("date").alias("last_game"),
            F.count(F.lit(1)).alias("games"), F.avg("points").alias("points_per_game"),
        )
    )
    before = F.lag("points_per_game").over(Window.partitionBy("club_id").orderBy("spell"))
    return spells.withColumn("previous_points_per_game", before)


MANAGER_SPELLS_SQL = """
WITH p AS (
  SELECT c.club_id, g.date, g.game_id, any_value(own_manager_name) AS manager_name,
         any_value(CASE WHEN own_goals > opponent_goals THEN 3 WHEN own_goals = opponent_goals THEN 1 ELSE 0 END) AS points
  FROM club_games c JOIN games g USING (game_id)
  WHERE own_goals IS NOT NULL AND opponent_goals IS NOT NULL AND own_manager_name IS NOT NULL
  GROUP BY c.club_id, g.date, g.game_id),
n AS (
  SELECT *, CAST(lag(manager_name) OVER w IS DISTINCT FROM manager_name AS INTEGER) AS new
  FROM p WINDOW w AS (PARTITION BY club_id ORDER BY date, game_id)),
r AS (SELECT *, CAST(sum(new) OVER (PARTITION BY club_id ORDER BY date, game_id) AS INTEGER) AS spell FROM n),
s AS (
  SELECT club_id, spell, manager_name, min(date) AS first_game, max(date) AS last_game, count(*) AS games,
         avg(points) AS points_per_game
  FROM r GROUP BY club_id, spell, manager_name)
SELECT *, lag(points_per_game) OVER (PARTITION BY club_id ORDER BY spell) AS previous_points_per_game FROM s
"""


def run_player_club_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """The player-to-club dimension, written to the warehouse in every format."""
    return store_star(player_club_history(read_table(spark, data_dir, "player_valuations")), "player_club_history")


def run_squad_value_history(spark: SparkSession, data_dir: str) -> DataFrame:
    return squad_value_history(read_table(spark, data_dir, "player_valuations"))


def run_manager_spells(spark: SparkSession, data_dir: str) -> DataFrame:
    return manager_spells(read_table(spark, data_dir, "club_games"), read_table(spark, data_dir, "games"))
