"""Exploration queries over the raw tables: search, value statistics, rankings and peer comparison.

Every function takes DataFrames and returns a lazy DataFrame; ``run_*`` functions read the raw
tables from a data folder. The ``*_SQL`` constants state the same results in plain SQL over
tables named as the raw tables; the test-suite runs them on DuckDB and compares.

Searches follow SQL ``LIKE '%term%'``: case-sensitive on the raw text, with ``%`` and ``_`` in the
term acting as wildcards. Every top-k orders by its measure and then by the key, so results are
reproducible.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from starhouse.functions.text import contains_term
from starhouse.operators.ranking import top_k, top_ranked, value_stats
from starhouse.sources.tables import read_table

# Search terms and report date used by the sample runs.
SAMPLE_CLUB_TERM = "burg"
SAMPLE_PLAYER_TERM = "Vand"
SAMPLE_SECOND_PLAYER_TERM = "Kor"
SAMPLE_TEAM_TERM = "City"
SAMPLE_AS_OF = "2020-01-01"

POSITION_STATS = {"mean": "mean_market_value", "max": "max_market_value", "min": "min_market_value"}


# --- searches --------------------------------------------------------------------------------

def club_search(clubs: DataFrame, term: str) -> DataFrame:
    """Clubs whose name contains ``term``; all columns unchanged."""
    return clubs.filter(contains_term("name", term))


def player_search(players: DataFrame, term: str) -> DataFrame:
    """Players whose name contains ``term``; all columns unchanged."""
    return players.filter(contains_term("name", term))


def team_transfers(transfers: DataFrame, term: str | None) -> DataFrame:
    """Transfers whose buying club name contains ``term``; an empty or missing term keeps all."""
    if not term:
        return transfers
    return transfers.filter(contains_term("to_club_name", term))


CLUB_SEARCH_SQL = f"SELECT * FROM clubs WHERE name LIKE '%{SAMPLE_CLUB_TERM}%'"
PLAYER_SEARCH_SQL = f"SELECT * FROM players WHERE name LIKE '%{SAMPLE_PLAYER_TERM}%'"
TEAM_TRANSFERS_SQL = f"SELECT * FROM transfers WHERE to_club_name LIKE '%{SAMPLE_TEAM_TERM}%'"


def expiring_contracts(
    players: DataFrame, as_of: str | None = None, days: int = 180, include_expired: bool = True
) -> DataFrame:
    """Players whose contract ends at most ``days`` after ``as_of`` (default: today).

    By default there is no lower bound, so contracts that have already ended are listed too;
    ``include_expired=False`` keeps only contracts ending on or after ``as_of``.
    """
    day = F.current_date() if as_of is None else F.to_date(F.lit(as_of))
    left = F.datediff("contract_expiration_date", day)
    keep = F.col("contract_expiration_date").isNotNull() & (left <= days)
    if not include_expired:
        keep = keep & (left >= 0)
    return players.filter(keep).select("player_id", "name", "contract_expiration_date")


EXPIRING_CONTRACTS_SQL = f"""
SELECT player_id, name, contract_expiration_date FROM players
WHERE contract_expiration_date IS NOT NULL
  AND contract_expiration_date - DATE '{SAMPLE_AS_OF}' <= 180
"""


def above_average_squads(clubs: DataFrame, n: int | None = 10) -> DataFrame:
    """Clubs whose squad is strictly larger than the mean squad over all clubs (empty squads count)."""
    mean_squad = clubs.select(F.avg("squad_size")).scalar()
    bigger = clubs.filter(F.col("squad_size") > mean_squad).select("club_id", "name", "squad_size")
    return top_k(bigger, [F.desc("squad_size"), F.asc("club_id")], n)


ABOVE_AVERAGE_SQUADS_SQL = """
SELECT club_id, name, squad_size FROM clubs
WHERE squad_size > (SELECT avg(squad_size) FROM clubs)
ORDER BY squad_size DESC, club_id ASC LIMIT 10
"""


# --- group statistics ------------------------------------------------------------------------

def position_value_stats(players: DataFrame) -> DataFrame:
    """Mean, max and min market value per position (NULL position is its own group)."""
    return value_stats(players, ["position"], "market_value_in_eur", POSITION_STATS)


POSITION_VALUE_STATS_SQL = """
SELECT position, avg(market_value_in_eur) AS mean_market_value,
       max(market_value_in_eur) AS max_market_value, min(market_value_in_eur) AS min_market_value
FROM players GROUP BY position
"""


def team_value_stats(transfers: DataFrame, term: str | None = None) -> DataFrame:
    """Market value max, min and mean of incoming transfers per buying club name (raw text)."""
    return value_stats(
        team_transfers(transfers, term),
        ["to_club_name"],
        "market_value_in_eur",
        {"max": "max_market_value", "min": "min_market_value", "mean": "mean_market_value"},
    )


TEAM_VALUE_STATS_SQL = """
SELECT to_club_name, max(market_value_in_eur) AS max_market_value,
       min(market_value_in_eur) AS min_market_value, avg(market_value_in_eur) AS mean_market_value
FROM transfers GROUP BY to_club_name
"""

BENCHMARK_COLUMNS = [
    "avg_total_market_value", "max_total_market_value", "min_total_market_value",
    "avg_squad_size", "avg_average_age", "avg_foreigners_percentage", "avg_national_team_players",
]


def competition_benchmarks(clubs: DataFrame) -> DataFrame:
    """Per domestic competition: market value spread and average squad, age, foreigners, internationals."""
    return clubs.groupBy("domestic_competition_id").agg(
        F.avg("total_market_value").alias("avg_total_market_value"),
        F.max("total_market_value").alias("max_total_market_value"),
        F.min("total_market_value").alias("min_total_market_value"),
        F.avg("squad_size").alias("avg_squad_size"),
        F.avg("average_age").alias("avg_average_age"),
        F.avg("foreigners_percentage").alias("avg_foreigners_percentage"),
        F.avg("national_team_players").alias("avg_national_team_players"),
    )


COMPETITION_BENCHMARKS_SQL = """
SELECT domestic_competition_id,
       avg(total_market_value) AS avg_total_market_value,
       max(total_market_value) AS max_total_market_value,
       min(total_market_value) AS min_total_market_value,
       avg(squad_size) AS avg_squad_size, avg(average_age) AS avg_average_age,
       avg(foreigners_percentage) AS avg_foreigners_percentage,
       avg(national_team_players) AS avg_national_team_players
FROM clubs GROUP BY domestic_competition_id
"""


def clubs_by_season(clubs: DataFrame) -> DataFrame:
    """Number of clubs per last season, ascending, NULL season last."""
    return (
        clubs.groupBy("last_season")
        .agg(F.count(F.lit(1)).alias("num_clubs"))
        .orderBy(F.asc_nulls_last("last_season"))
    )


CLUBS_BY_SEASON_SQL = """
SELECT last_season, count(*) AS num_clubs FROM clubs GROUP BY last_season
ORDER BY last_season ASC NULLS LAST
"""


def competitions_by_type(competitions: DataFrame) -> DataFrame:
    """Number of competitions per type (raw text)."""
    return competitions.groupBy("type").agg(F.count(F.lit(1)).alias("num_competitions"))


COMPETITIONS_BY_TYPE_SQL = "SELECT type, count(*) AS num_competitions FROM competitions GROUP BY type"


# --- rankings --------------------------------------------------------------------------------

def club_age_rank(clubs: DataFrame, n: int | None = 10) -> DataFrame:
    """Clubs with the oldest squads; ties share a rank and leave gaps; NULL ages rank last."""
    return top_ranked(
        clubs.select("club_id", "name", "average_age"),
        rank_by=[F.desc_nulls_last("average_age")],
        tie_break=[F.asc("club_id")],
        rank_name="age_rank",
        n=n,
    ).withColumn("age_rank", F.col("age_rank").cast("int"))


CLUB_AGE_RANK_SQL = """
SELECT club_id, name, average_age,
       CAST(rank() OVER (ORDER BY average_age DESC NULLS LAST) AS INTEGER) AS age_rank
FROM clubs ORDER BY age_rank, club_id LIMIT 10
"""


def top_players_by_value(players: DataFrame, n: int | None = 10) -> DataFrame:
    return top_k(
        players.select("player_id", "name", "market_value_in_eur"),
        [F.desc_nulls_last("market_value_in_eur"), F.asc("player_id")],
        n,
    )


TOP_PLAYERS_BY_VALUE_SQL = """
SELECT player_id, name, market_value_in_eur FROM players
ORDER BY market_value_in_eur DESC NULLS LAST, player_id LIMIT 10
"""


def top_transfers_by_value(
    transfers: DataFrame, term: str | None = None, n: int | None = 10
) -> DataFrame:
    """Transfers with the highest player market value; a player or identical row may repeat."""
    return top_k(
        team_transfers(transfers, term),
        [
            F.desc_nulls_last("market_value_in_eur"),
            F.asc_nulls_last("transfer_date"),
            F.asc_nulls_last("player_id"),
            F.asc_nulls_last("from_club_id"),
            F.asc_nulls_last("to_club_id"),
        ],
        n,
    ).select("player_id", "player_name", "transfer_date", "market_value_in_eur")


TOP_TRANSFERS_BY_VALUE_SQL = """
SELECT player_id, player_name, transfer_date, market_value_in_eur FROM transfers
ORDER BY market_value_in_eur DESC NULLS LAST, transfer_date ASC NULLS LAST,
         player_id ASC NULLS LAST, from_club_id ASC NULLS LAST, to_club_id ASC NULLS LAST
LIMIT 10
"""


def top_clubs_by_spending(transfers: DataFrame, n: int | None = 10) -> DataFrame:
    """Buying clubs by summed fee, unknown and NULL club ids kept as groups."""
    spending = transfers.groupBy("to_club_id").agg(F.sum("transfer_fee").alias("total_spending"))
    return top_k(
        spending, [F.desc_nulls_last("total_spending"), F.asc_nulls_last("to_club_id")], n
    )


TOP_CLUBS_BY_SPENDING_SQL = """
SELECT to_club_id, sum(transfer_fee) AS total_spending FROM transfers GROUP BY to_club_id
ORDER BY total_spending DESC NULLS LAST, to_club_id ASC NULLS LAST LIMIT 10
"""


def top_clubs_by_count(transfers: DataFrame, clubs: DataFrame, n: int | None = 10) -> DataFrame:
    """Buying clubs, grouped by club name, by number of transfers received.

    Transfers are counted per buying club id before the join, so a hot club is one partial count
    per task instead of a skewed join key; transfers to ids absent from ``clubs`` drop out.
    """
    per_club = (
        transfers.filter(F.col("to_club_id").isNotNull())
        .groupBy("to_club_id")
        .agg(F.count(F.lit(1)).alias("transfers"))
    )
    named = per_club.join(
        clubs.select(F.col("club_id").alias("to_club_id"), "name"), "to_club_id", "inner"
    )
    totals = named.groupBy("name").agg(F.sum("transfers").alias("total_transfers"))
    return top_k(totals, [F.desc("total_transfers"), F.asc("name")], n)


TOP_CLUBS_BY_COUNT_SQL = """
SELECT c.name, count(*) AS total_transfers
FROM transfers t JOIN clubs c ON t.to_club_id = c.club_id
GROUP BY c.name ORDER BY total_transfers DESC, name ASC LIMIT 10
"""


# --- peer comparison -------------------------------------------------------------------------

CLUB_VS_COMPETITION_COLUMNS = [
    "club_id", "name", "domestic_competition_id", "total_market_value", "squad_size",
    "average_age", "foreigners_percentage", "national_team_players",
]


def club_vs_competition(clubs: DataFrame, term: str) -> DataFrame:
    """The lowest-id club matching ``term`` beside its domestic competition's benchmarks.

    One lazy plan: the top-1 match, a semi-join that keeps only that competition's clubs, their
    benchmarks, and a left join (no benchmarks when the club has no competition).
    """
    chosen = top_k(club_search(clubs, term), [F.asc("club_id")], 1).select(
        *CLUB_VS_COMPETITION_COLUMNS
    )
    peers = clubs.join(chosen.select("domestic_competition_id"), "domestic_competition_id", "left_semi")
    return chosen.join(competition_benchmarks(peers), "domestic_competition_id", "left").select(
        *CLUB_VS_COMPETITION_COLUMNS, *BENCHMARK_COLUMNS
    )


CLUB_VS_COMPETITION_SQL = f"""
WITH chosen AS (
  SELECT * FROM clubs WHERE name LIKE '%{SAMPLE_CLUB_TERM}%' ORDER BY club_id LIMIT 1
), bench AS ({COMPETITION_BENCHMARKS_SQL})
SELECT c.club_id, c.name, c.domestic_competition_id, c.total_market_value, c.squad_size,
       c.average_age, c.foreigners_percentage, c.national_team_players,
       b.avg_total_market_value, b.max_total_market_value, b.min_total_market_value,
       b.avg_squad_size, b.avg_average_age, b.avg_foreigners_percentage, b.avg_national_team_players
FROM chosen c LEFT JOIN bench b ON c.domestic_competition_id = b.domestic_competition_id
"""


def player_vs_position(players: DataFrame, term: str) -> DataFrame:
    """Every player matching ``term`` beside the value statistics of all players in that position."""
    matches = player_search(players, term).select("player_id", "name", "position", "market_value_in_eur")
    return matches.join(position_value_stats(players), "position", "left").select(
        "player_id", "name", "position", "market_value_in_eur", *POSITION_STATS.values()
    )


PLAYER_VS_POSITION_SQL = f"""
SELECT p.player_id, p.name, p.position, p.market_value_in_eur,
       s.mean_market_value, s.max_market_value, s.min_market_value
FROM players p LEFT JOIN ({POSITION_VALUE_STATS_SQL}) s ON p.position = s.position
WHERE p.name LIKE '%{SAMPLE_PLAYER_TERM}%'
"""

COMPARE_COLUMNS = [
    ("status", "string"), ("position", "string"),
    ("player1_id", "bigint"), ("player1_name", "string"), ("player1_market_value", "double"),
    ("player2_id", "bigint"), ("player2_name", "string"), ("player2_market_value", "double"),
    ("mean_market_value", "double"), ("max_market_value", "double"), ("min_market_value", "double"),
]


def compare_players(players: DataFrame, term1: str, term2: str) -> DataFrame:
    """Compare the players matching ``term1`` with those matching ``term2`` within a position.

    The lowest-id match of each side decides: a side without match gives one 'not found' row;
    differing positions (or exactly one NULL) give one 'different position' row; two NULL
    positions give no rows. Otherwise every side-1 match is paired with each side-2 match in the
    same non-NULL position (or kept once without partner), beside that position's statistics.
    The decision is a one-row global aggregate used as a scalar subquery.
    """
    m1, m2 = contains_term("name", term1), contains_term("name", term2)

    def first(match):
        # The struct orders by player_id first, so min() picks the lowest-id match.
        return F.min(F.when(match, F.struct("player_id", "position")))

    decision = players.agg(
        F.count_if(m1).alias("n1"), F.count_if(m2).alias("n2"),
        first(m1).alias("f1"), first(m2).alias("f2"),
    ).select(
        F.when((F.col("n1") == 0) | (F.col("n2") == 0), "not found")
        .when(F.col("f1.position").isNull() & F.col("f2.position").isNull(), "none")
        .when(~F.col("f1.position").eqNullSafe(F.col("f2.position")), "different position")
        .otherwise("compared")
        .alias("status")
    )
    status = decision.scalar()

    def side(match, i):
        return players.filter(match).select(
            F.col("position").alias(f"p{i}_position"),
            F.col("player_id").alias(f"player{i}_id"),
            F.col("name").alias(f"player{i}_name"),
            F.col("market_value_in_eur").alias(f"player{i}_market_value"),
        )

    stats = position_value_stats(players).withColumnRenamed("position", "stats_position")
    compared = (
        side(m1, 1)
        .join(side(m2, 2), F.col("p1_position") == F.col("p2_position"), "left")
        .join(stats, F.col("p1_position") == F.col("stats_position"), "left")
        .filter(status == "compared")
        .select(
            F.lit("compared").alias("status"),
            F.col("p1_position").alias("position"),
            *[c for c, _ in COMPARE_COLUMNS[2:]],
        )
    )
    verdict = decision.filter(F.col("status").isin("not found", "different position")).select(
        "status", *[F.lit(None).cast(t).alias(c) for c, t in COMPARE_COLUMNS[1:]]
    )
    return verdict.unionByName(compared)


COMPARE_PLAYERS_SQL = f"""
WITH s1 AS (SELECT * FROM players WHERE name LIKE '%{SAMPLE_PLAYER_TERM}%'),
     s2 AS (SELECT * FROM players WHERE name LIKE '%{SAMPLE_SECOND_PLAYER_TERM}%'),
     d AS (
  SELECT CASE
    WHEN (SELECT count(*) FROM s1) = 0 OR (SELECT count(*) FROM s2) = 0 THEN 'not found'
    WHEN (SELECT position FROM s1 ORDER BY player_id LIMIT 1) IS NULL
     AND (SELECT position FROM s2 ORDER BY player_id LIMIT 1) IS NULL THEN 'none'
    WHEN (SELECT position FROM s1 ORDER BY player_id LIMIT 1) IS DISTINCT FROM
         (SELECT position FROM s2 ORDER BY player_id LIMIT 1) THEN 'different position'
    ELSE 'compared' END AS status)
SELECT status, NULL::VARCHAR AS position, NULL::BIGINT AS player1_id, NULL::VARCHAR AS player1_name,
       NULL::DOUBLE AS player1_market_value, NULL::BIGINT AS player2_id,
       NULL::VARCHAR AS player2_name, NULL::DOUBLE AS player2_market_value,
       NULL::DOUBLE AS mean_market_value, NULL::DOUBLE AS max_market_value,
       NULL::DOUBLE AS min_market_value
FROM d WHERE status IN ('not found', 'different position')
UNION ALL
SELECT 'compared', a.position, a.player_id, a.name, a.market_value_in_eur,
       b.player_id, b.name, b.market_value_in_eur,
       st.mean_market_value, st.max_market_value, st.min_market_value
FROM s1 a LEFT JOIN s2 b ON a.position = b.position
LEFT JOIN ({POSITION_VALUE_STATS_SQL}) st ON a.position = st.position
WHERE (SELECT status FROM d) = 'compared'
"""


# --- table profile and reports -----------------------------------------------------------------

def table_profile(df: DataFrame, table_name: str) -> dict[str, DataFrame]:
    """Columns and types in order with the table's row count, plus five sample rows.

    The column list comes from the schema (metadata, not data); the row count is a scalar
    subquery over the table, so the profile stays one lazy plan.
    """
    spark = df.sparkSession
    columns = spark.createDataFrame(
        [(table_name, i + 1, f.name, f.dataType.simpleString()) for i, f in enumerate(df.schema.fields)],
        "table_name string, ordinal int, column_name string, data_type string",
    )
    row_count = df.select(F.count(F.lit(1))).scalar()
    return {"profile": columns.withColumn("row_count", row_count), "sample": df.limit(5)}


def _numbered(top: DataFrame, *ties: str) -> DataFrame:
    """The few rows of a top list with their ``place``, highest market value first."""
    order = Window.orderBy(F.desc_nulls_last("market_value_in_eur"), *[F.asc_nulls_last(c) for c in ties])
    return top.withColumn("place", F.row_number().over(order))


def player_report(players: DataFrame, as_of: str | None = None, n: int = 10) -> dict[str, DataFrame]:
    """Profile of the players table, its most valuable players and contracts expiring in 180 days."""
    return {
        **table_profile(players, "players"),
        "top_players": _numbered(top_players_by_value(players, n), "player_id"),
        "expiring_contracts": expiring_contracts(players, as_of),
    }


def transfer_report(transfers: DataFrame, term: str | None = None, n: int = 10) -> dict[str, DataFrame]:
    """Profile of the whole transfers table, then top values and club statistics after the filter."""
    return {
        **table_profile(transfers, "transfers"),
        "top_transfers": _numbered(top_transfers_by_value(transfers, term, n), "transfer_date", "player_id"),
        "club_value_stats": team_value_stats(transfers, term),
    }


def report_as_rows(report: dict[str, DataFrame]) -> DataFrame:
    """All sections of a report stacked into one frame with a ``section`` column."""
    frames = [
        df.select(F.lit(name).alias("section"), "*")
        for name, df in report.items()
        if name != "sample"
    ]
    out = frames[0]
    for frame in frames[1:]:
        out = out.unionByName(frame, allowMissingColumns=True)
    return out


# --- runs over a data folder ------------------------------------------------------------------

def run_club_search(spark: SparkSession, data_dir: str, term: str = SAMPLE_CLUB_TERM) -> DataFrame:
    return club_search(read_table(spark, data_dir, "clubs"), term)


def run_player_search(spark: SparkSession, data_dir: str, term: str = SAMPLE_PLAYER_TERM) -> DataFrame:
    return player_search(read_table(spark, data_dir, "players"), term)


def run_team_transfers(spark: SparkSession, data_dir: str, term: str = SAMPLE_TEAM_TERM) -> DataFrame:
    return team_transfers(read_table(spark, data_dir, "transfers"), term)


def run_expiring_contracts(spark: SparkSession, data_dir: str, as_of: str | None = SAMPLE_AS_OF) -> DataFrame:
    return expiring_contracts(read_table(spark, data_dir, "players"), as_of)


def run_above_average_squads(spark: SparkSession, data_dir: str) -> DataFrame:
    return above_average_squads(read_table(spark, data_dir, "clubs"))


def run_position_value_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    return position_value_stats(read_table(spark, data_dir, "players"))


def run_team_value_stats(spark: SparkSession, data_dir: str, term: str | None = None) -> DataFrame:
    return team_value_stats(read_table(spark, data_dir, "transfers"), term)


def run_competition_benchmarks(spark: SparkSession, data_dir: str) -> DataFrame:
    return competition_benchmarks(read_table(spark, data_dir, "clubs"))


def run_clubs_by_season(spark: SparkSession, data_dir: str) -> DataFrame:
    return clubs_by_season(read_table(spark, data_dir, "clubs"))


def run_competitions_by_type(spark: SparkSession, data_dir: str) -> DataFrame:
    return competitions_by_type(read_table(spark, data_dir, "competitions"))


def run_club_age_rank(spark: SparkSession, data_dir: str) -> DataFrame:
    return club_age_rank(read_table(spark, data_dir, "clubs"))


def run_top_players_by_value(spark: SparkSession, data_dir: str) -> DataFrame:
    return top_players_by_value(read_table(spark, data_dir, "players"))


def run_top_transfers_by_value(spark: SparkSession, data_dir: str, term: str | None = None) -> DataFrame:
    return top_transfers_by_value(read_table(spark, data_dir, "transfers"), term)


def run_top_clubs_by_spending(spark: SparkSession, data_dir: str) -> DataFrame:
    return top_clubs_by_spending(read_table(spark, data_dir, "transfers"))


def run_top_clubs_by_count(spark: SparkSession, data_dir: str) -> DataFrame:
    return top_clubs_by_count(read_table(spark, data_dir, "transfers"), read_table(spark, data_dir, "clubs"))


def run_club_vs_competition(spark: SparkSession, data_dir: str, term: str = SAMPLE_CLUB_TERM) -> DataFrame:
    return club_vs_competition(read_table(spark, data_dir, "clubs"), term)


def run_player_vs_position(spark: SparkSession, data_dir: str, term: str = SAMPLE_PLAYER_TERM) -> DataFrame:
    return player_vs_position(read_table(spark, data_dir, "players"), term)


def run_compare_players(
    spark: SparkSession, data_dir: str,
    term1: str = SAMPLE_PLAYER_TERM, term2: str = SAMPLE_SECOND_PLAYER_TERM,
) -> DataFrame:
    return compare_players(read_table(spark, data_dir, "players"), term1, term2)


def run_table_profile(spark: SparkSession, data_dir: str, table: str = "appearances") -> DataFrame:
    return table_profile(read_table(spark, data_dir, table), table)["profile"]


def run_player_report(spark: SparkSession, data_dir: str, as_of: str | None = SAMPLE_AS_OF) -> DataFrame:
    return report_as_rows(player_report(read_table(spark, data_dir, "players"), as_of))


def run_transfer_report(spark: SparkSession, data_dir: str, term: str | None = None) -> DataFrame:
    return report_as_rows(transfer_report(read_table(spark, data_dir, "transfers"), term))
