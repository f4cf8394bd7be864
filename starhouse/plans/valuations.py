"""Market valuation history: latest value, value at transfer time and year-on-year change.

A valuation's date is text in ``YYYY-MM-DD`` or ``DD.MM.YYYY``; rows whose date is missing or
unparsable, or whose value is missing, are unusable and ignored. Several usable rows of one player
on one date (re-scrapes) collapse to the largest value. Late-arriving rows count like any other.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from starhouse.functions.text import parse_date_text
from starhouse.operators.asof import asof_join
from starhouse.sources.tables import read_table

VALUATION_DATE_SQL = (
    "CASE WHEN regexp_full_match(date, '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN try_strptime(date, '%Y-%m-%d')::DATE "
    "WHEN regexp_full_match(date, '[0-9]{2}\\.[0-9]{2}\\.[0-9]{4}') THEN try_strptime(date, '%d.%m.%Y')::DATE END"
)
DAILY_VALUATIONS_SQL = f"""
SELECT player_id, valuation_date, max(market_value_in_eur) AS market_value_in_eur
FROM (SELECT player_id, {VALUATION_DATE_SQL} AS valuation_date, market_value_in_eur FROM player_valuations)
WHERE valuation_date IS NOT NULL AND market_value_in_eur IS NOT NULL
GROUP BY player_id, valuation_date
"""


def daily_valuations(player_valuations: DataFrame) -> DataFrame:
    """One usable valuation per player and date: (player_id, valuation_date, market_value_in_eur)."""
    return (
        player_valuations.select(
            "player_id", parse_date_text("date").alias("valuation_date"), "market_value_in_eur"
        )
        .filter(F.col("valuation_date").isNotNull() & F.col("market_value_in_eur").isNotNull())
        .groupBy("player_id", "valuation_date")
        .agg(F.max("market_value_in_eur").alias("market_value_in_eur"))
    )


def latest_player_valuation(player_valuations: DataFrame) -> DataFrame:
    """Each player's latest usable valuation (largest value on that date).

    ``max`` over a (date, value) struct is an ordinary aggregate, so it is combined map-side and a
    player with a long history never needs a sort of its rows.
    """
    usable = player_valuations.select(
        "player_id", parse_date_text("date").alias("d"), F.col("market_value_in_eur").alias("v")
    ).filter(F.col("d").isNotNull() & F.col("v").isNotNull())
    latest = usable.groupBy("player_id").agg(F.max(F.struct("d", "v")).alias("best"))
    return latest.select(
        "player_id",
        F.col("best.d").alias("valuation_date"),
        F.col("best.v").alias("market_value_in_eur"),
    )


LATEST_PLAYER_VALUATION_SQL = f"""
SELECT player_id, max(valuation_date) AS valuation_date,
       arg_max(market_value_in_eur, valuation_date) AS market_value_in_eur
FROM ({DAILY_VALUATIONS_SQL}) GROUP BY player_id
"""


def player_value_at_transfer(transfers: DataFrame, player_valuations: DataFrame) -> DataFrame:
    """Every transfer (repeats kept) with the player's latest usable valuation on or before it."""
    return asof_join(
        transfers.select("player_id", "transfer_date", "from_club_id", "to_club_id", "transfer_fee"),
        daily_valuations(player_valuations),
        key="player_id",
        left_date="transfer_date",
        right_date="valuation_date",
        right_value="market_value_in_eur",
        out_date="valuation_date",
        out_value="valuation_value",
    )


PLAYER_VALUE_AT_TRANSFER_SQL = f"""
SELECT t.player_id, t.transfer_date, t.from_club_id, t.to_club_id, t.transfer_fee,
       v.valuation_date, v.market_value_in_eur AS valuation_value
FROM transfers t ASOF LEFT JOIN ({DAILY_VALUATIONS_SQL}) v
  ON t.player_id = v.player_id AND t.transfer_date >= v.valuation_date
"""


def valuation_yearly_change(player_valuations: DataFrame) -> DataFrame:
    """Year-end value per player and calendar year, with the change from the previous valued year.

    The per-player window runs over one row per valued year (a dozen or so), never over raw rows.
    """
    yearly = (
        daily_valuations(player_valuations)
        .groupBy("player_id", F.year("valuation_date").alias("year"))
        .agg(F.max(F.struct("valuation_date", "market_value_in_eur")).alias("last"))
        .select("player_id", "year", F.col("last.market_value_in_eur").alias("year_end_value"))
    )
    previous = F.lag("year_end_value").over(Window.partitionBy("player_id").orderBy("year"))
    return yearly.withColumn("previous_value", previous).withColumn(
        "change", F.col("year_end_value") - F.col("previous_value")
    )


VALUATION_YEARLY_CHANGE_SQL = f"""
WITH y AS (
  SELECT player_id, CAST(year(valuation_date) AS INTEGER) AS year,
         arg_max(market_value_in_eur, valuation_date) AS year_end_value
  FROM ({DAILY_VALUATIONS_SQL}) GROUP BY player_id, year(valuation_date))
SELECT player_id, year, year_end_value,
       lag(year_end_value) OVER (PARTITION BY player_id ORDER BY year) AS previous_value,
       year_end_value - lag(year_end_value) OVER (PARTITION BY player_id ORDER BY year) AS change
FROM y
"""


def run_latest_player_valuation(spark: SparkSession, data_dir: str) -> DataFrame:
    return latest_player_valuation(read_table(spark, data_dir, "player_valuations"))


def run_player_value_at_transfer(spark: SparkSession, data_dir: str) -> DataFrame:
    return player_value_at_transfer(
        read_table(spark, data_dir, "transfers"), read_table(spark, data_dir, "player_valuations")
    )


def run_valuation_yearly_change(spark: SparkSession, data_dir: str) -> DataFrame:
    return valuation_yearly_change(read_table(spark, data_dir, "player_valuations"))


def valuation_peak_drawdown(player_valuations: DataFrame) -> DataFrame:
    """Per player: the peak valuation, the largest drop from an earlier (or same-day) peak to a
    later valuation, and the dates of that peak and trough.

    A running maximum per player over the usable daily valuations gives each valuation's drop
    from the best value seen so far; the largest drop wins (earliest trough on ties). The window
    runs over one player's valuation history, never over a club or the whole table.
    """
    daily = daily_valuations(player_valuations)
    history = Window.partitionBy("player_id").orderBy("valuation_date").rowsBetween(Window.unboundedPreceding, 0)
    with_peak = daily.select(
        "player_id", "valuation_date", "market_value_in_eur",
        F.max(F.struct(F.col("market_value_in_eur"), F.col("valuation_date"))).over(history).alias("peak"),
    )
    drops = with_peak.select(
        "player_id",
        (F.col("peak.market_value_in_eur") - F.col("market_value_in_eur")).alias("drop"),
        F.col("peak.valuation_date").alias("peak_date"), F.col("valuation_date").alias("trough_date"),
        F.col("market_value_in_eur"),
    )
    worst = drops.groupBy("player_id").agg(
        F.max("market_value_in_eur").alias("peak_value"),
        F.max(F.struct(F.col("drop"), F.negative(F.datediff("trough_date", F.lit("1970-01-01"))).alias("order"),
                       "peak_date", "trough_date")).alias("w"),
    )
    return worst.select(
        "player_id", "peak_value", F.col("w.drop").alias("max_drawdown"),
        F.when(F.col("w.drop") > 0, F.col("w.peak_date")).alias("drawdown_peak_date"),
        F.when(F.col("w.drop") > 0, F.col("w.trough_date")).alias("drawdown_trough_date"),
    )


VALUATION_PEAK_DRAWDOWN_SQL = f"""
WITH d AS ({DAILY_VALUATIONS_SQL}),
r AS (
  SELECT player_id, valuation_date, market_value_in_eur,
         max(market_value_in_eur) OVER (PARTITION BY player_id ORDER BY valuation_date
                                        ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS peak
  FROM d),
w AS (
  SELECT player_id, max(peak - market_value_in_eur) AS max_drawdown, max(market_value_in_eur) AS peak_value
  FROM r GROUP BY player_id),
t AS (
  SELECT r.player_id, min(r.valuation_date) AS trough
  FROM r JOIN w ON r.player_id = w.player_id AND r.peak - r.market_value_in_eur = w.max_drawdown
  GROUP BY r.player_id),
pk AS (
  SELECT t.player_id, t.trough, max(d.valuation_date) AS peak_date
  FROM t JOIN r ON r.player_id = t.player_id AND r.valuation_date = t.trough
  JOIN d ON d.player_id = t.player_id AND d.valuation_date <= t.trough AND d.market_value_in_eur = r.peak
  GROUP BY t.player_id, t.trough)
SELECT w.player_id, w.peak_value, w.max_drawdown,
       CASE WHEN w.max_drawdown > 0 THEN pk.peak_date END AS drawdown_peak_date,
       CASE WHEN w.max_drawdown > 0 THEN pk.trough END AS drawdown_trough_date
FROM w JOIN pk ON w.player_id = pk.player_id
"""


def run_valuation_peak_drawdown(spark: SparkSession, data_dir: str) -> DataFrame:
    return valuation_peak_drawdown(read_table(spark, data_dir, "player_valuations"))
