"""Queries over games, line-ups, events and appearances.

Raw game records keep club ids, goals and attendance as text; they are parsed leniently here
(digits with an optional ``.0``; anything else is NULL) so that bad text never fails a job.
Repeated rows are handled as each question states: exact copies of one event, line-up or club
side count once, while appearance rows count as delivered unless said otherwise.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from starhouse.functions.text import parse_integer_text
from starhouse.sources.tables import read_table

INTEGER_TEXT_SQL = "CASE WHEN regexp_full_match({c}, '[0-9]+(\\.0)?') THEN TRY_CAST(regexp_extract({c}, '^([0-9]+)', 1) AS BIGINT) END"


def _int_text_sql(column: str) -> str:
    return INTEGER_TEXT_SQL.format(c=column)


def club_season_standings(club_games: DataFrame, games: DataFrame) -> DataFrame:
    """League table per domestic league and season, decided by goals.

    Each (game, club) side counts once however often it was delivered; sides with a missing score
    are left out. Sides are deduplicated before the join so the join and the aggregation see one
    row per side; the final aggregation is combined map-side per club.
    """
    sides = (
        club_games.filter(F.col("own_goals").isNotNull() & F.col("opponent_goals").isNotNull())
        .select("game_id", "club_id", "own_goals", "opponent_goals")
        .dropDuplicates(["game_id", "club_id"])
    )
    leagues = games.filter(F.col("competition_type") == "domestic_league").select(
        "game_id", "competition_id", "season"
    )
    own, opp = F.col("own_goals"), F.col("opponent_goals")
    table = sides.join(leagues, "game_id").groupBy("competition_id", "season", "club_id").agg(
        F.count(F.lit(1)).alias("played"),
        F.count_if(own > opp).alias("wins"),
        F.count_if(own == opp).alias("draws"),
        F.count_if(own < opp).alias("losses"),
        F.sum(own).cast("bigint").alias("goals_for"),
        F.sum(opp).cast("bigint").alias("goals_against"),
    )
    return table.select(
        "*",
        (F.col("goals_for") - F.col("goals_against")).alias("goal_difference"),
        (F.col("wins") * 3 + F.col("draws")).alias("points"),
    )


CLUB_SEASON_STANDINGS_SQL = """
WITH sides AS (
  SELECT game_id, club_id, any_value(own_goals) AS own_goals, any_value(opponent_goals) AS opp
  FROM club_games WHERE own_goals IS NOT NULL AND opponent_goals IS NOT NULL
  GROUP BY game_id, club_id)
SELECT g.competition_id, g.season, s.club_id, count(*) AS played,
       count(*) FILTER (WHERE own_goals > opp) AS wins,
       count(*) FILTER (WHERE own_goals = opp) AS draws,
       count(*) FILTER (WHERE own_goals < opp) AS losses,
       CAST(sum(own_goals) AS BIGINT) AS goals_for, CAST(sum(opp) AS BIGINT) AS goals_against,
       CAST(sum(own_goals) - sum(opp) AS BIGINT) AS goal_difference,
       3 * count(*) FILTER (WHERE own_goals > opp) + count(*) FILTER (WHERE own_goals = opp) AS points
FROM sides s JOIN games g ON s.game_id = g.game_id
WHERE g.competition_type = 'domestic_league'
GROUP BY g.competition_id, g.season, s.club_id
"""


def game_goal_reconciliation(games: DataFrame, game_events: DataFrame) -> DataFrame:
    """Each game's recorded score beside the number of distinct goal events of each side.

    Goal events are counted per (game, club) first; the games are then joined on game_id alone
    and folded back to one row per game, so the join and the fold share one partitioning.
    """
    goals = (
        game_events.filter(F.col("type") == "Goals")
        .groupBy("game_id", "club_id")
        .agg(F.countDistinct("game_event_id").alias("n"))
    )
    parsed = games.select(
        "game_id",
        parse_integer_text("home_club_id").alias("home_id"),
        parse_integer_text("away_club_id").alias("away_id"),
        parse_integer_text("home_club_goals").try_cast("int").alias("home_goals"),
        parse_integer_text("away_club_goals").try_cast("int").alias("away_goals"),
    )
    joined = parsed.join(goals, "game_id", "left")
    per_game = joined.groupBy("game_id", "home_goals", "away_goals").agg(
        F.coalesce(F.sum(F.when(F.col("club_id") == F.col("home_id"), F.col("n"))), F.lit(0))
        .cast("bigint").alias("home_goal_events"),
        F.coalesce(F.sum(F.when(F.col("club_id") == F.col("away_id"), F.col("n"))), F.lit(0))
        .cast("bigint").alias("away_goal_events"),
    )
    return per_game.select(
        "game_id", "home_goals", "away_goals", "home_goal_events", "away_goal_events",
        F.coalesce(
            (F.col("home_goals") == F.col("home_goal_events"))
            & (F.col("away_goals") == F.col("away_goal_events")),
            F.lit(False),
        ).alias("matches"),
    )


GAME_GOAL_RECONCILIATION_SQL = f"""
WITH g AS (
  SELECT game_id, {_int_text_sql('home_club_id')} AS home_id, {_int_text_sql('away_club_id')} AS away_id,
         CAST({_int_text_sql('home_club_goals')} AS INTEGER) AS home_goals,
         CAST({_int_text_sql('away_club_goals')} AS INTEGER) AS away_goals
  FROM games),
e AS (SELECT game_id, club_id, count(DISTINCT game_event_id) AS n FROM game_events
      WHERE type = 'Goals' GROUP BY game_id, club_id),
c AS (
  SELECT g.game_id, g.home_goals, g.away_goals,
         coalesce((SELECT n FROM e WHERE e.game_id = g.game_id AND e.club_id = g.home_id), 0) AS h,
         coalesce((SELECT n FROM e WHERE e.game_id = g.game_id AND e.club_id = g.away_id), 0) AS a
  FROM g)
SELECT game_id, home_goals, away_goals, CAST(h AS BIGINT) AS home_goal_events,
       CAST(a AS BIGINT) AS away_goal_events,
       coalesce(home_goals = h AND away_goals = a, false) AS matches
FROM c
"""


def lineup_appearance_gaps(game_lineups: DataFrame, appearances: DataFrame) -> DataFrame:
    """Starters without an appearance row, and appearances without any line-up row, in games
    that have a line-up.

    Both tables are stacked and folded to one row of flags per (game, player). A row without a game
    or player matches nothing.
    """
    pairs = game_lineups.select(
        "game_id", "player_id", F.lit(True).alias("listed"), F.lit(False).alias("played"),
        F.coalesce(F.col("type") == "starting_lineup", F.lit(False)).alias("started"),
    ).unionByName(appearances.select(
        "game_id", "player_id", F.lit(False).alias("listed"), F.lit(True).alias("played"),
        F.lit(False).alias("started"),
    ))
    flags = pairs.groupBy("game_id", "player_id").agg(
        *[F.max(c).alias(c) for c in ("listed", "played", "started")]
    )
    has_lineup = F.max("listed").over(Window.partitionBy("game_id")) & F.col("game_id").isNotNull()
    both = F.col("listed") & F.col("played") & F.col("game_id").isNotNull() & F.col("player_id").isNotNull()
    issues = F.array_compact(F.array(
        F.when(F.col("started") & ~both, F.lit("lineup_only")),
        F.when(F.col("played") & F.col("has_lineup") & ~both, F.lit("appearance_only")),
    ))
    return flags.withColumn("has_lineup", has_lineup).select("game_id", "player_id", F.explode(issues).alias("issue"))


LINEUP_APPEARANCE_GAPS_SQL = """
SELECT DISTINCT l.game_id, l.player_id, 'lineup_only' AS issue FROM game_lineups l
WHERE l.type = 'starting_lineup'
  AND NOT EXISTS (SELECT 1 FROM appearances a WHERE a.game_id = l.game_id AND a.player_id = l.player_id)
UNION ALL
SELECT DISTINCT a.game_id, a.player_id, 'appearance_only' FROM appearances a
WHERE a.game_id IN (SELECT game_id FROM game_lineups)
  AND NOT EXISTS (SELECT 1 FROM game_lineups l WHERE l.game_id = a.game_id AND l.player_id = a.player_id)
"""


def club_home_attendance(games: DataFrame) -> DataFrame:
    """Home games, games with a usable attendance, and mean and max attendance per club and season."""
    parsed = games.select(
        parse_integer_text("home_club_id").alias("home_club_id"),
        "season",
        parse_integer_text("attendance").alias("attendance"),
    ).filter(F.col("home_club_id").isNotNull())
    return parsed.groupBy("home_club_id", "season").agg(
        F.count(F.lit(1)).alias("home_games"),
        F.count("attendance").alias("counted_games"),
        F.avg("attendance").alias("avg_attendance"),
        F.max("attendance").alias("max_attendance"),
    )


CLUB_HOME_ATTENDANCE_SQL = f"""
SELECT home_club_id, season, count(*) AS home_games, count(att) AS counted_games,
       avg(att) AS avg_attendance, max(att) AS max_attendance
FROM (SELECT {_int_text_sql('home_club_id')} AS home_club_id, season,
             {_int_text_sql('attendance')} AS att FROM games)
WHERE home_club_id IS NOT NULL GROUP BY home_club_id, season
"""


def player_discipline(appearances: DataFrame) -> DataFrame:
    """Cards and minutes per player and competition with cards per 90 minutes.

    Exact copies of an appearance row count once; differing rows with one appearance_id count
    separately.
    """
    rows = appearances.dropDuplicates()
    stats = rows.groupBy("player_id", "competition_id").agg(
        F.count(F.lit(1)).alias("appearances"),
        F.sum("yellow_cards").alias("yellow_cards"),
        F.sum("red_cards").alias("red_cards"),
        F.sum("minutes_played").alias("minutes_played"),
    )
    cards = F.col("yellow_cards") + F.col("red_cards")
    return stats.withColumn(
        "cards_per_90",
        F.when(F.col("minutes_played") > 0, cards * 90.0 / F.col("minutes_played")),
    )


PLAYER_DISCIPLINE_SQL = """
SELECT player_id, competition_id, count(*) AS appearances,
       CAST(sum(yellow_cards) AS BIGINT) AS yellow_cards, CAST(sum(red_cards) AS BIGINT) AS red_cards,
       CAST(sum(minutes_played) AS BIGINT) AS minutes_played,
       CASE WHEN sum(minutes_played) > 0
            THEN (sum(yellow_cards) + sum(red_cards)) * 90.0 / sum(minutes_played) END AS cards_per_90
FROM (SELECT DISTINCT * FROM appearances) GROUP BY player_id, competition_id
"""


def run_club_season_standings(spark: SparkSession, data_dir: str) -> DataFrame:
    return club_season_standings(read_table(spark, data_dir, "club_games"), read_table(spark, data_dir, "games"))


def run_game_goal_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    return game_goal_reconciliation(read_table(spark, data_dir, "games"), read_table(spark, data_dir, "game_events"))


def run_lineup_appearance_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    return lineup_appearance_gaps(
        read_table(spark, data_dir, "game_lineups"), read_table(spark, data_dir, "appearances")
    )


def run_club_home_attendance(spark: SparkSession, data_dir: str) -> DataFrame:
    return club_home_attendance(read_table(spark, data_dir, "games"))


def run_player_discipline(spark: SparkSession, data_dir: str) -> DataFrame:
    return player_discipline(read_table(spark, data_dir, "appearances"))


def player_minutes_share(appearances: DataFrame) -> DataFrame:
    """Each player's share of the minutes their club played per calendar year.

    Minutes are summed per (club, year, player) first; the club totals are an aggregate of those
    sums, so a hot club is one partial row per task before it meets its players again.
    Appearances without a club or minutes do not count.
    """
    played = (
        appearances.filter(F.col("player_club_id").isNotNull() & F.col("minutes_played").isNotNull())
        .groupBy(F.col("player_club_id").alias("club_id"), F.year("date").alias("year"), "player_id")
        .agg(F.count(F.lit(1)).alias("appearances"), F.sum("minutes_played").alias("minutes_played"))
    )
    clubs = played.groupBy("club_id", "year").agg(F.sum("minutes_played").alias("club_minutes"))
    return played.join(clubs, ["club_id", "year"]).select(
        "club_id", "year", "player_id", "appearances", "minutes_played", "club_minutes",
        F.when(F.col("club_minutes") > 0, F.col("minutes_played") / F.col("club_minutes")).alias("minutes_share"),
    )


PLAYER_MINUTES_SHARE_SQL = """
WITH p AS (
  SELECT player_club_id AS club_id, CAST(year(date) AS INTEGER) AS year, player_id,
         count(*) AS appearances, CAST(sum(minutes_played) AS BIGINT) AS minutes_played
  FROM appearances WHERE player_club_id IS NOT NULL AND minutes_played IS NOT NULL
  GROUP BY player_club_id, year(date), player_id)
SELECT club_id, year, player_id, appearances, minutes_played,
       CAST(sum(minutes_played) OVER (PARTITION BY club_id, year) AS BIGINT) AS club_minutes,
       CASE WHEN sum(minutes_played) OVER (PARTITION BY club_id, year) > 0
            THEN minutes_played / sum(minutes_played) OVER (PARTITION BY club_id, year) END AS minutes_share
FROM p
"""


def run_player_minutes_share(spark: SparkSession, data_dir: str) -> DataFrame:
    return player_minutes_share(read_table(spark, data_dir, "appearances"))


def club_season_form(club_games: DataFrame, games: DataFrame, window_games: int = 5) -> DataFrame:
    """Rolling league form: for every league game of a club, the points it earned and the points
    over its last ``window_games`` league games of the season (the game itself included).

    Sides are deduplicated and decided by goals as in the league table. The window runs over one
    club's games of one season, a few dozen rows, ordered by date and then game id.
    """
    sides = (
        club_games.filter(F.col("own_goals").isNotNull() & F.col("opponent_goals").isNotNull())
        .select("game_id", "club_id", "own_goals", "opponent_goals")
        .dropDuplicates(["game_id", "club_id"])
    )
    leagues = games.filter(F.col("competition_type") == "domestic_league").select(
        "game_id", "competition_id", "season", "date"
    )
    own, opp = F.col("own_goals"), F.col("opponent_goals")
    played = sides.join(leagues, "game_id").withColumn(
        "points", F.when(own > opp, 3).when(own == opp, 1).otherwise(0)
    )
    recent = (
        Window.partitionBy("competition_id", "season", "club_id")
        .orderBy("date", "game_id")
        .rowsBetween(-(window_games - 1), 0)
    )
    return played.select(
        "competition_id", "season", "club_id", "game_id", "date", "points",
        F.sum("points").over(recent).cast("bigint").alias("form_points"),
        F.count(F.lit(1)).over(recent).alias("form_games"),
    )


CLUB_SEASON_FORM_SQL = """
WITH sides AS (
  SELECT game_id, club_id, any_value(own_goals) AS own_goals, any_value(opponent_goals) AS opp
  FROM club_games WHERE own_goals IS NOT NULL AND opponent_goals IS NOT NULL
  GROUP BY game_id, club_id),
p AS (
  SELECT g.competition_id, g.season, s.club_id, s.game_id, g.date,
         CASE WHEN own_goals > opp THEN 3 WHEN own_goals = opp THEN 1 ELSE 0 END AS points
  FROM sides s JOIN games g ON s.game_id = g.game_id WHERE g.competition_type = 'domestic_league')
SELECT competition_id, season, club_id, game_id, date, points,
       CAST(sum(points) OVER w AS BIGINT) AS form_points, count(*) OVER w AS form_games
FROM p
WINDOW w AS (PARTITION BY competition_id, season, club_id ORDER BY date, game_id
             ROWS BETWEEN 4 PRECEDING AND CURRENT ROW)
"""


def run_club_season_form(spark: SparkSession, data_dir: str) -> DataFrame:
    return club_season_form(read_table(spark, data_dir, "club_games"), read_table(spark, data_dir, "games"))


def player_goal_involvement_per_90(
    appearances: DataFrame, games: DataFrame, min_minutes: int = 270
) -> DataFrame:
    """Goals plus assists per 90 minutes for every player and season.

    Exact copies of an appearance count once. The rate is NULL below ``min_minutes``, where a single
    goal would decide it. Appearances in unknown games count under season NULL.
    """
    total = lambda c: F.coalesce(F.sum(c), F.lit(0)).cast("bigint").alias(c)
    totals = (
        appearances.distinct()
        .join(games.select("game_id", "season").distinct(), "game_id", "left")
        .groupBy("player_id", "season")
        .agg(total("goals"), total("assists"), total("minutes_played"))
    )
    enough = (F.col("minutes_played") > 0) & (F.col("minutes_played") >= min_minutes)
    rate = (F.col("goals") + F.col("assists")) * 90 / F.col("minutes_played")
    return totals.withColumn("goal_involvement_per_90", F.when(enough, rate))


PLAYER_GOAL_INVOLVEMENT_PER_90_SQL = """
SELECT player_id, season, CAST(goals AS BIGINT) AS goals, CAST(assists AS BIGINT) AS assists,
       CAST(minutes AS BIGINT) AS minutes_played,
       CASE WHEN minutes >= 270 THEN (goals + assists) * 90.0::DOUBLE / minutes END AS goal_involvement_per_90
FROM (
  SELECT a.player_id, g.season, coalesce(sum(a.goals), 0) AS goals, coalesce(sum(a.assists), 0) AS assists,
         coalesce(sum(a.minutes_played), 0) AS minutes
  FROM (SELECT DISTINCT * FROM appearances) a
  LEFT JOIN (SELECT DISTINCT game_id, season FROM games) g ON a.game_id = g.game_id
  GROUP BY a.player_id, g.season)
"""


def run_player_goal_involvement_per_90(spark: SparkSession, data_dir: str) -> DataFrame:
    return player_goal_involvement_per_90(
        read_table(spark, data_dir, "appearances"), read_table(spark, data_dir, "games")
    )
