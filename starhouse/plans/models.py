"""Star-schema models: dimensions, facts and the club money-flow aggregates they use.

Grain is stated for every table and each transfer is counted once, unless a function says it
reproduces the inflated sums of joining transfers to the yearly player dimension on player_id
alone (``transfer_fact_fanout``). Keys are dense from 0 (or 1 for transfer ids) in natural-key
order and never depend on partitioning (see ``starhouse.functions.keys``).

Three tables are defined by this library's own formulas:
``transfer_fact_detail`` (one row per transfer with club net spend and the player's output at the
selling club), ``player_career_dim`` (career sums, one row per player) and
``transfer_fact_merged`` (yearly measures per player, seller and buyer).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from starhouse.functions.keys import with_dense_key
from starhouse.sources.tables import read_table

PLAYER_ATTRIBUTES = [
    "player_id", "name", "country_of_birth", "position", "sub_position", "last_season",
    "height_in_cm", "current_club_id", "current_club_name", "country_of_citizenship",
    "agent_name", "image_url", "url",
]
CLUB_DIM_COLUMNS = [
    "club_id", "name", "squad_size", "average_age", "foreigners_number",
    "foreigners_percentage", "national_team_players", "last_season",
]


def _fee_measures(fee: Column, value: Column) -> list[Column]:
    """Total fee, total market value, profit or loss and fee ratio from two summed columns."""
    return [
        fee.alias("total_transfer_fee"),
        value.alias("total_market_value"),
        (fee - value).alias("transfer_profit_loss"),
        F.when(value > 0, F.try_divide(fee, value)).alias("transfer_fee_ratio"),
    ]


# --- dimensions ------------------------------------------------------------------------------

def club_dim(clubs: DataFrame, with_key: bool = False) -> DataFrame:
    """One row per club with eight typed attributes, values as in the source; ``with_key`` adds
    ``club_sk`` first (dense from 0 in club_id order)."""
    dim = clubs.select(*CLUB_DIM_COLUMNS)
    return with_dense_key(dim, [F.asc_nulls_last("club_id")], "club_sk") if with_key else dim


CLUB_DIM_SQL = f"SELECT {', '.join(CLUB_DIM_COLUMNS)} FROM clubs"


def club_surrogate_key(clubs: DataFrame) -> DataFrame:
    """``club_sk`` dense from 0 in club_id order (NULL ids last), beside club_id."""
    return with_dense_key(clubs.select("club_id"), [F.asc_nulls_last("club_id")], "club_sk")


SURROGATE_KEY_SQL = """
SELECT CAST(row_number() OVER (ORDER BY club_id ASC NULLS LAST) - 1 AS BIGINT) AS club_sk, club_id
FROM clubs
"""


def competition_dim(competitions: DataFrame) -> DataFrame:
    """Surrogate key dense from 0 in competition_id order, and six attributes."""
    return with_dense_key(
        competitions.select(
            "competition_id", "name", "type", "country_name", "confederation",
            "is_major_national_league",
        ),
        [F.asc_nulls_last("competition_id")],
        "competition_sk",
    )


COMPETITION_DIM_SQL = """
SELECT CAST(row_number() OVER (ORDER BY competition_id) - 1 AS BIGINT) AS competition_sk,
       competition_id, name, type, country_name, confederation, is_major_national_league
FROM competitions
"""


def competition_category(competitions: DataFrame) -> DataFrame:
    """Every competition labelled Domestic Cup, International Cup or Other (leagues, NULL too)."""
    return competition_dim(competitions).select(
        "competition_sk", "competition_id", "name",
        F.when(F.col("type") == "domestic_cup", "Domestic Cup")
        .when(F.col("type") == "international_cup", "International Cup")
        .otherwise("Other")
        .alias("competition_category"),
    )


COMPETITION_CATEGORY_SQL = f"""
SELECT competition_sk, competition_id, name,
       CASE WHEN type = 'domestic_cup' THEN 'Domestic Cup'
            WHEN type = 'international_cup' THEN 'International Cup' ELSE 'Other' END
       AS competition_category
FROM ({COMPETITION_DIM_SQL})
"""


def player_year_stats(appearances: DataFrame) -> DataFrame:
    """Goals, assists and minutes per player and calendar year, over every appearance row."""
    return appearances.groupBy("player_id", F.year("date").alias("year")).agg(
        F.sum("goals").alias("total_goals"),
        F.sum("assists").alias("total_assists"),
        F.sum("minutes_played").alias("total_minutes_played"),
    )


PLAYER_YEAR_STATS_SQL = """
SELECT player_id, CAST(year(date) AS INTEGER) AS year,
       CAST(sum(goals) AS BIGINT) AS total_goals, CAST(sum(assists) AS BIGINT) AS total_assists,
       CAST(sum(minutes_played) AS BIGINT) AS total_minutes_played
FROM appearances GROUP BY player_id, year(date)
"""


def player_dim(players: DataFrame, appearances: DataFrame) -> DataFrame:
    """One row per player and appearance year; a player without appearances keeps one row with
    NULL year and totals. ``player_sk`` is dense in (player_id, year NULL last) order."""
    joined = players.select(
        *PLAYER_ATTRIBUTES,
        F.col("current_club_domestic_competition_id").alias("player_club_domestic_competition_id"),
        "date_of_birth",
    ).join(player_year_stats(appearances), "player_id", "left")
    keyed = with_dense_key(
        joined, [F.asc("player_id"), F.asc_nulls_last("year")], "player_sk"
    )
    return keyed.select(
        "player_sk", *PLAYER_ATTRIBUTES, "total_goals", "total_assists", "total_minutes_played",
        "year", "player_club_domestic_competition_id", "date_of_birth",
    )


PLAYER_DIM_SQL = f"""
SELECT CAST(row_number() OVER (ORDER BY p.player_id, s.year NULLS LAST) - 1 AS BIGINT) AS player_sk,
       {', '.join('p.' + c for c in PLAYER_ATTRIBUTES)},
       s.total_goals, s.total_assists, s.total_minutes_played, s.year,
       p.current_club_domestic_competition_id AS player_club_domestic_competition_id,
       p.date_of_birth
FROM players p LEFT JOIN ({PLAYER_YEAR_STATS_SQL}) s ON p.player_id = s.player_id
"""


def time_dim(transfers: DataFrame) -> DataFrame:
    """Each distinct transfer date with its parts; ``time_id`` dense in date order, NULL last."""
    dates = transfers.select(F.col("transfer_date").alias("full_date")).distinct()
    keyed = with_dense_key(dates, [F.asc_nulls_last("full_date")], "time_id")
    return keyed.select(
        "time_id", "full_date",
        F.year("full_date").alias("year"), F.quarter("full_date").alias("quarter"),
        F.month("full_date").alias("month"), F.dayofmonth("full_date").alias("day"),
    )


TIME_DIM_SQL = """
SELECT CAST(row_number() OVER (ORDER BY full_date NULLS LAST) - 1 AS BIGINT) AS time_id, full_date,
       CAST(year(full_date) AS INTEGER) AS year, CAST(quarter(full_date) AS INTEGER) AS quarter,
       CAST(month(full_date) AS INTEGER) AS month, CAST(day(full_date) AS INTEGER) AS day
FROM (SELECT DISTINCT transfer_date AS full_date FROM transfers)
"""


def player_career_dim(players: DataFrame, appearances: DataFrame) -> DataFrame:
    """One row per player with career goals, assists and minutes over all appearance rows."""
    career = appearances.groupBy("player_id").agg(
        F.sum("goals").alias("goals"),
        F.sum("assists").alias("assists"),
        F.sum("minutes_played").alias("minutes_played"),
    )
    return players.join(career, "player_id", "left").select(
        "player_id", "name", "country_of_birth", "date_of_birth", "position", "sub_position",
        "last_season", "height_in_cm", "current_club_id", "current_club_name",
        "country_of_citizenship", "agent_name", "image_url", "url",
        "goals", "assists", "minutes_played",
        F.col("current_club_domestic_competition_id").alias("player_club_domestic_competition_id"),
    )


PLAYER_CAREER_DIM_SQL = """
SELECT p.player_id, p.name, p.country_of_birth, p.date_of_birth, p.position, p.sub_position,
       p.last_season, p.height_in_cm, p.current_club_id, p.current_club_name,
       p.country_of_citizenship, p.agent_name, p.image_url, p.url,
       CAST(a.goals AS BIGINT) AS goals, CAST(a.assists AS BIGINT) AS assists,
       CAST(a.minutes_played AS BIGINT) AS minutes_played,
       p.current_club_domestic_competition_id AS player_club_domestic_competition_id
FROM players p LEFT JOIN (
  SELECT player_id, sum(goals) AS goals, sum(assists) AS assists, sum(minutes_played) AS minutes_played
  FROM appearances GROUP BY player_id) a ON p.player_id = a.player_id
"""


def club_dim_enriched(clubs: DataFrame, competitions: DataFrame) -> DataFrame:
    """The club dimension with its domestic competition's type and country.

    ``competitions`` is a fixed list of about sixty rows that does not grow with the data, so it
    is broadcast: the clubs side is never shuffled.
    """
    comp = competitions.select(
        F.col("competition_id").alias("domestic_competition_id"),
        F.col("type").alias("competition_type"),
        F.col("country_name").alias("competition_country"),
    )
    return clubs.join(F.broadcast(comp), "domestic_competition_id", "left").select(
        "club_id", "name", "competition_type", "competition_country", *CLUB_DIM_COLUMNS[2:]
    )


CLUB_DIM_ENRICHED_SQL = """
SELECT c.club_id, c.name, k.type AS competition_type, k.country_name AS competition_country,
       c.squad_size, c.average_age, c.foreigners_number, c.foreigners_percentage,
       c.national_team_players, c.last_season
FROM clubs c LEFT JOIN competitions k ON c.domestic_competition_id = k.competition_id
"""


# --- club money flows ------------------------------------------------------------------------

def _club_flow(transfers: DataFrame, club: str, name: str) -> DataFrame:
    return transfers.groupBy(
        F.col(club).alias("club_id"), F.year("transfer_date").alias("year")
    ).agg(F.sum(F.coalesce("transfer_fee", F.lit(0.0))).alias(name))


def club_income(transfers: DataFrame) -> DataFrame:
    """Fees received per selling club and year; an undisclosed fee counts as 0."""
    return _club_flow(transfers, "from_club_id", "total_income")


def club_expenditure(transfers: DataFrame) -> DataFrame:
    """Fees paid per buying club and year; an undisclosed fee counts as 0."""
    return _club_flow(transfers, "to_club_id", "total_expenditure")


CLUB_INCOME_SQL = """
SELECT from_club_id AS club_id, CAST(year(transfer_date) AS INTEGER) AS year,
       sum(coalesce(transfer_fee, 0)) AS total_income
FROM transfers GROUP BY from_club_id, year(transfer_date)
"""
CLUB_EXPENDITURE_SQL = """
SELECT to_club_id AS club_id, CAST(year(transfer_date) AS INTEGER) AS year,
       sum(coalesce(transfer_fee, 0)) AS total_expenditure
FROM transfers GROUP BY to_club_id, year(transfer_date)
"""


def club_net_flows(transfers: DataFrame) -> DataFrame:
    """Net record per (club_id, year, null_side); ``null_side`` is only set for a NULL club id
    ('seller' or 'buyer') so that NULL sellers and NULL buyers stay apart."""
    fee = F.coalesce("transfer_fee", F.lit(0.0))
    year = F.year("transfer_date")
    sides = transfers.select(
        F.explode(
            F.array(
                F.struct(F.col("from_club_id").alias("club_id"), year.alias("year"),
                         F.lit("seller").alias("side"), fee.alias("amount")),
                F.struct(F.col("to_club_id").alias("club_id"), year.alias("year"),
                         F.lit("buyer").alias("side"), (-fee).alias("amount")),
            )
        ).alias("flow")
    ).select("flow.*")
    return sides.groupBy(
        "club_id", "year", F.when(F.col("club_id").isNull(), F.col("side")).alias("null_side")
    ).agg(F.sum("amount").alias("net_transfer_record"))


def club_net_record(transfers: DataFrame) -> DataFrame:
    """Fees received minus fees paid per club and year; positive means net seller.

    Equivalent to a full outer join of income and expenditure on (club_id, year), computed as a
    single aggregation: every transfer contributes +fee to its seller and -fee to its buyer. A NULL
    club id never matches another, so NULL sellers and NULL buyers stay apart through a side tag
    that is only set for NULL ids. One shuffle, combined map-side even for the hottest club.
    """
    return club_net_flows(transfers).select("club_id", "year", "net_transfer_record")


CLUB_NET_RECORD_SQL = f"""
SELECT coalesce(i.club_id, e.club_id) AS club_id, coalesce(i.year, e.year) AS year,
       coalesce(i.total_income, 0) - coalesce(e.total_expenditure, 0) AS net_transfer_record
FROM ({CLUB_INCOME_SQL}) i FULL OUTER JOIN ({CLUB_EXPENDITURE_SQL}) e
  ON i.club_id = e.club_id AND i.year = e.year
"""


# --- facts -----------------------------------------------------------------------------------

def transfer_fact(transfers: DataFrame) -> DataFrame:
    """Per player and transfer year: fee, market value, profit or loss and fee ratio.

    Each transfer row counts once; sums skip NULLs and stay NULL when every value is NULL.
    """
    grouped = transfers.groupBy("player_id", F.year("transfer_date").alias("transfer_year")).agg(
        F.sum("transfer_fee").alias("fee"), F.sum("market_value_in_eur").alias("value")
    )
    return grouped.select("player_id", "transfer_year", *_fee_measures(F.col("fee"), F.col("value")))


TRANSFER_FACT_SQL = """
SELECT player_id, transfer_year, fee AS total_transfer_fee, val AS total_market_value,
       fee - val AS transfer_profit_loss, CASE WHEN val > 0 THEN fee / val END AS transfer_fee_ratio
FROM (SELECT player_id, CAST(year(transfer_date) AS INTEGER) AS transfer_year,
             sum(transfer_fee) AS fee, sum(market_value_in_eur) AS val
      FROM transfers GROUP BY player_id, year(transfer_date))
"""


def transfer_fact_fanout(transfers: DataFrame, appearances: DataFrame) -> DataFrame:
    """The yearly fact with each transfer counted once per player-dimension row of its player.

    k is the number of distinct appearance years of the player (1 without appearances); fee,
    value and profit are k-weighted sums and the ratio is their quotient. This reproduces what a
    join of transfers to the yearly player dimension on player_id alone yields.
    """
    years = (
        appearances.select("player_id", F.year("date").alias("year"))
        .distinct()
        .groupBy("player_id")
        .agg(F.count(F.lit(1)).alias("k"))
    )
    # k is constant per player, so transfers are summed first and one row per player and year is joined.
    yearly = transfers.groupBy("player_id", F.year("transfer_date").alias("transfer_year")).agg(
        F.sum("transfer_fee").alias("fee"), F.sum("market_value_in_eur").alias("value")
    )
    k = F.coalesce("k", F.lit(1))
    return yearly.join(years, "player_id", "left").select(
        "player_id", "transfer_year", *_fee_measures(F.col("fee") * k, F.col("value") * k)
    )


TRANSFER_FACT_FANOUT_SQL = """
WITH k AS (SELECT player_id, count(DISTINCT year(date)) AS k FROM appearances GROUP BY player_id),
g AS (
  SELECT t.player_id, CAST(year(t.transfer_date) AS INTEGER) AS transfer_year,
         sum(t.transfer_fee * coalesce(k.k, 1)) AS fee,
         sum(t.market_value_in_eur * coalesce(k.k, 1)) AS val
  FROM transfers t LEFT JOIN k ON t.player_id = k.player_id
  GROUP BY t.player_id, year(t.transfer_date))
SELECT player_id, transfer_year, fee AS total_transfer_fee, val AS total_market_value,
       fee - val AS transfer_profit_loss, CASE WHEN val > 0 THEN fee / val END AS transfer_fee_ratio
FROM g
"""


def transfer_fact_merged(transfers: DataFrame) -> DataFrame:
    """Yearly transfer measures per player, selling club and buying club (NULL ids are groups)."""
    grouped = transfers.groupBy(
        "player_id", F.year("transfer_date").alias("transfer_year"), "from_club_id", "to_club_id"
    ).agg(F.sum("transfer_fee").alias("fee"), F.sum("market_value_in_eur").alias("value"))
    return grouped.select(
        "player_id", "transfer_year", "from_club_id", "to_club_id",
        *_fee_measures(F.col("fee"), F.col("value")),
    )


TRANSFER_FACT_MERGED_SQL = """
SELECT player_id, transfer_year, from_club_id, to_club_id, fee AS total_transfer_fee,
       val AS total_market_value, fee - val AS transfer_profit_loss,
       CASE WHEN val > 0 THEN fee / val END AS transfer_fee_ratio
FROM (SELECT player_id, CAST(year(transfer_date) AS INTEGER) AS transfer_year, from_club_id,
             to_club_id, sum(transfer_fee) AS fee, sum(market_value_in_eur) AS val
      FROM transfers GROUP BY player_id, year(transfer_date), from_club_id, to_club_id)
"""


def player_club_totals(
    players: DataFrame, transfers: DataFrame, appearances: DataFrame, basis: str = "transfers"
) -> DataFrame:
    """Goals, assists and minutes per player and selling club.

    ``basis="transfers"`` (the default) multiplies the player's career totals by the number of the
    player's transfers from each selling club, one row per player and selling club (a NULL club
    for players without transfers). That weighting keeps totals comparable with warehouses built
    that way; it does not look at the club the appearances were made for.
    ``basis="appearances"`` instead sums the appearances actually made for each selling club
    (``player_club_id``), one row per player and selling club the player has appearances for.
    """
    names = ["goals_for_player_in_club", "assists_for_player_in_club", "minutes_for_player_in_club"]
    if basis == "appearances":
        sellers = transfers.select("player_id", "from_club_id").filter(F.col("from_club_id").isNotNull()).distinct()
        played = appearances.groupBy("player_id", F.col("player_club_id").alias("from_club_id")).agg(
            F.sum("goals").alias(names[0]), F.sum("assists").alias(names[1]),
            F.sum("minutes_played").alias(names[2]),
        )
        return played.join(sellers, ["player_id", "from_club_id"], "left_semi").join(
            players.select("player_id"), "player_id", "left_semi"
        ).select("player_id", "from_club_id", *names)
    if basis != "transfers":
        raise ValueError(f"unknown basis {basis!r}; expected 'transfers' or 'appearances'")
    moves = transfers.groupBy("player_id", "from_club_id").agg(F.count(F.lit(1)).alias("c"))
    career = appearances.groupBy("player_id").agg(
        F.sum("goals").alias("g"), F.sum("assists").alias("a"), F.sum("minutes_played").alias("m")
    )
    return (
        players.select("player_id")
        .join(moves, "player_id", "left")
        .join(career, "player_id", "left")
        .select(
            "player_id", "from_club_id",
            (F.col("g") * F.col("c")).alias(names[0]),
            (F.col("a") * F.col("c")).alias(names[1]),
            (F.col("m") * F.col("c")).alias(names[2]),
        )
    )


PLAYER_CLUB_TOTALS_SQL = """
WITH moves AS (SELECT player_id, from_club_id, count(*) AS c FROM transfers GROUP BY ALL),
career AS (SELECT player_id, sum(goals) AS g, sum(assists) AS a, sum(minutes_played) AS m
           FROM appearances GROUP BY player_id)
SELECT p.player_id, mv.from_club_id, CAST(cr.g * mv.c AS BIGINT) AS goals_for_player_in_club,
       CAST(cr.a * mv.c AS BIGINT) AS assists_for_player_in_club,
       CAST(cr.m * mv.c AS BIGINT) AS minutes_for_player_in_club
FROM players p LEFT JOIN moves mv ON p.player_id = mv.player_id
LEFT JOIN career cr ON p.player_id = cr.player_id
"""

TRANSFER_ORDER = [
    "transfer_date", "player_id", "from_club_id", "to_club_id", "transfer_fee",
    "market_value_in_eur", "player_name",
]
# Remaining columns break the last ties so the numbering is fully reproducible.
TRANSFER_TIE_BREAK = ["transfer_season", "from_club_name", "to_club_name"]


def number_transfers(transfers: DataFrame, start: int = 1, key: str = "transfer_id") -> DataFrame:
    """Transfers numbered ``start, start+1, ...`` in (date, player, seller, buyer, fee, value,
    name) order, NULLs first; identical rows receive consecutive numbers."""
    order = [F.asc_nulls_first(c) for c in TRANSFER_ORDER + TRANSFER_TIE_BREAK]
    return with_dense_key(transfers, order, key, start=start)


def transfer_fact_detail(
    transfers: DataFrame, players: DataFrame, appearances: DataFrame
) -> DataFrame:
    """One row per transfer with age, profit, ratio, club net spend and output at the seller.

    * ``highest_market_value_in_eur`` and the birth year come from ``players``;
    * ``club_net_spend`` is the seller's minus the buyer's ``club_net_record`` in the transfer year;
    * ``from_club_*`` sum the player's appearances for the selling club over all dates.

    The player-level lookups (profile and per-club output) are folded into one row per player
    holding a club -> totals map, so the transfers are joined on player_id once; the per-club map
    is bounded by the number of clubs a player appeared for.
    """
    per_club = (
        appearances.filter(F.col("player_club_id").isNotNull())
        .groupBy("player_id", "player_club_id")
        .agg(
            F.struct(
                F.sum("goals").alias("goals"),
                F.sum("assists").alias("assists"),
                F.sum("minutes_played").alias("minutes"),
            ).alias("totals")
        )
        .groupBy("player_id")
        .agg(F.map_from_entries(F.collect_list(F.struct("player_club_id", "totals"))).alias("by_club"))
    )
    lookup = players.select(
        "player_id", "highest_market_value_in_eur", F.year("date_of_birth").alias("birth_year")
    ).join(per_club, "player_id", "full")
    net = club_net_record(transfers).filter(F.col("club_id").isNotNull())
    seller_net = net.select(
        F.col("club_id").alias("from_club_id"), F.col("year").alias("transfer_year"),
        F.col("net_transfer_record").alias("seller_net"),
    )
    buyer_net = net.select(
        F.col("club_id").alias("to_club_id"), F.col("year").alias("transfer_year"),
        F.col("net_transfer_record").alias("buyer_net"),
    )
    numbered = number_transfers(transfers).withColumn("transfer_year", F.year("transfer_date"))
    at_seller = F.col("by_club")[F.col("from_club_id")]
    fee, value = F.col("transfer_fee"), F.col("market_value_in_eur")
    return (
        numbered.join(lookup, "player_id", "left")
        .join(seller_net, ["from_club_id", "transfer_year"], "left")
        .join(buyer_net, ["to_club_id", "transfer_year"], "left")
        .select(
            "transfer_id", "player_id", "from_club_id", "to_club_id", "transfer_date",
            "transfer_season", "transfer_fee", "market_value_in_eur", "highest_market_value_in_eur",
            (F.col("transfer_year") - F.col("birth_year")).alias("player_age_at_transfer"),
            (fee - value).alias("transfer_profit_loss"),
            F.when(value > 0, F.try_divide(fee, value)).alias("transfer_fee_ratio"),
            (F.col("seller_net") - F.col("buyer_net")).alias("club_net_spend"),
            at_seller["goals"].alias("from_club_goals"),
            at_seller["assists"].alias("from_club_assists"),
            at_seller["minutes"].alias("from_club_total_minutes"),
        )
    )


TRANSFER_FACT_DETAIL_SQL = f"""
WITH numbered AS (
  SELECT CAST(row_number() OVER (ORDER BY transfer_date NULLS FIRST, player_id NULLS FIRST,
      from_club_id NULLS FIRST, to_club_id NULLS FIRST, transfer_fee NULLS FIRST,
      market_value_in_eur NULLS FIRST, player_name NULLS FIRST, transfer_season NULLS FIRST,
      from_club_name NULLS FIRST, to_club_name NULLS FIRST) AS BIGINT) AS transfer_id, *
  FROM transfers),
net AS (SELECT * FROM ({CLUB_NET_RECORD_SQL}) WHERE club_id IS NOT NULL),
club_out AS (SELECT player_id, player_club_id, sum(goals) AS g, sum(assists) AS a,
                    sum(minutes_played) AS m
             FROM appearances GROUP BY player_id, player_club_id)
SELECT t.transfer_id, t.player_id, t.from_club_id, t.to_club_id, t.transfer_date, t.transfer_season,
       t.transfer_fee, t.market_value_in_eur, p.highest_market_value_in_eur,
       CAST(year(t.transfer_date) - year(p.date_of_birth) AS INTEGER) AS player_age_at_transfer,
       t.transfer_fee - t.market_value_in_eur AS transfer_profit_loss,
       CASE WHEN t.market_value_in_eur > 0 THEN t.transfer_fee / t.market_value_in_eur END
         AS transfer_fee_ratio,
       s.net_transfer_record - b.net_transfer_record AS club_net_spend,
       CAST(o.g AS BIGINT) AS from_club_goals, CAST(o.a AS BIGINT) AS from_club_assists,
       CAST(o.m AS BIGINT) AS from_club_total_minutes
FROM numbered t
LEFT JOIN players p ON t.player_id = p.player_id
LEFT JOIN net s ON s.club_id = t.from_club_id AND s.year = year(t.transfer_date)
LEFT JOIN net b ON b.club_id = t.to_club_id AND b.year = year(t.transfer_date)
LEFT JOIN club_out o ON o.player_id = t.player_id AND o.player_club_id = t.from_club_id
"""


# --- queries over the models -----------------------------------------------------------------

def top_goal_scorers(career: DataFrame, n: int | None = 10) -> DataFrame:
    """Top career goal scorers among players whose last season is the latest one.

    The latest season is a scalar subquery; the filter selects players, not that season's goals.
    """
    latest = career.select(F.max("last_season")).scalar()
    current = career.filter(F.col("last_season") == latest)
    ordered = current.orderBy(F.desc_nulls_last("goals"), F.asc("player_id"))
    return (ordered if n is None else ordered.limit(n)).select(
        "player_id", "name", "goals", "last_season"
    )


TOP_GOAL_SCORERS_SQL = f"""
SELECT player_id, name, goals, last_season FROM ({PLAYER_CAREER_DIM_SQL})
WHERE last_season = (SELECT max(last_season) FROM players)
ORDER BY goals DESC NULLS LAST, player_id LIMIT 10
"""


def top_transfers_by_fee(merged: DataFrame, n: int | None = 10) -> DataFrame:
    """The largest yearly fee totals per player, selling club and buying club."""
    ordered = merged.orderBy(
        F.desc_nulls_last("total_transfer_fee"),
        *[F.asc_nulls_last(c) for c in ("player_id", "transfer_year", "from_club_id", "to_club_id")],
    )
    return (ordered if n is None else ordered.limit(n)).select(
        "player_id", "transfer_year", "from_club_id", "to_club_id", "total_transfer_fee"
    )


TOP_TRANSFERS_BY_FEE_SQL = f"""
SELECT player_id, transfer_year, from_club_id, to_club_id, total_transfer_fee
FROM ({TRANSFER_FACT_MERGED_SQL})
ORDER BY total_transfer_fee DESC NULLS LAST, player_id NULLS LAST, transfer_year NULLS LAST,
         from_club_id NULLS LAST, to_club_id NULLS LAST
LIMIT 10
"""


# --- runs over a data folder ------------------------------------------------------------------

def _read(spark: SparkSession, data_dir: str, *names: str) -> list[DataFrame]:
    return [read_table(spark, data_dir, name) for name in names]


def run_club_dim(spark, data_dir):
    return club_dim(*_read(spark, data_dir, "clubs"))


def run_surrogate_key(spark, data_dir):
    return club_surrogate_key(*_read(spark, data_dir, "clubs"))


def run_competition_dim(spark, data_dir):
    return competition_dim(*_read(spark, data_dir, "competitions"))


def run_competition_category(spark, data_dir):
    return competition_category(*_read(spark, data_dir, "competitions"))


def run_player_year_stats(spark, data_dir):
    return player_year_stats(*_read(spark, data_dir, "appearances"))


def run_player_dim(spark, data_dir):
    return player_dim(*_read(spark, data_dir, "players", "appearances"))


def run_time_dim(spark, data_dir):
    return time_dim(*_read(spark, data_dir, "transfers"))


def run_player_career_dim(spark, data_dir):
    return player_career_dim(*_read(spark, data_dir, "players", "appearances"))


def run_club_dim_enriched(spark, data_dir):
    return club_dim_enriched(*_read(spark, data_dir, "clubs", "competitions"))


def run_club_income(spark, data_dir):
    return club_income(*_read(spark, data_dir, "transfers"))


def run_club_expenditure(spark, data_dir):
    return club_expenditure(*_read(spark, data_dir, "transfers"))


def run_club_net_record(spark, data_dir):
    return club_net_record(*_read(spark, data_dir, "transfers"))


def run_transfer_fact(spark, data_dir):
    return transfer_fact(*_read(spark, data_dir, "transfers"))


def run_transfer_fact_fanout(spark, data_dir):
    return transfer_fact_fanout(*_read(spark, data_dir, "transfers", "appearances"))


def run_transfer_fact_merged(spark, data_dir):
    return transfer_fact_merged(*_read(spark, data_dir, "transfers"))


def run_player_club_totals(spark, data_dir):
    return player_club_totals(*_read(spark, data_dir, "players", "transfers", "appearances"))


def run_transfer_fact_detail(spark, data_dir):
    return transfer_fact_detail(*_read(spark, data_dir, "transfers", "players", "appearances"))


def run_top_goal_scorers(spark, data_dir):
    return top_goal_scorers(player_career_dim(*_read(spark, data_dir, "players", "appearances")))


def run_top_transfers_by_fee(spark, data_dir):
    return top_transfers_by_fee(transfer_fact_merged(*_read(spark, data_dir, "transfers")))
