"""Learned models: they learn a planted relation on made-up rows, score every row of the real
tables, and are never worse than the training-mean baseline on held-out rows."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from starhouse.plans import learning as L
from starhouse.sources.formats import multiset_equal
from starhouse.sources.tables import read_table


@pytest.fixture(scope="module")
def tables(spark, data_root):
    data_dir = f"{data_root}/sf0.01"
    return {name: read_table(spark, data_dir, name)
            for name in ("players", "appearances", "clubs", "transfers", "player_valuations")}


def _planted(spark, n=1500):
    """Made-up tables where a player's value is 1000 x (minutes played) and a transfer's fee is
    twice the player's last valuation, so a model that learns must beat the mean clearly."""
    players, appearances, transfers, valuations = [], [], [], []
    clubs = [(c, f"Club {c}", "L1", 1e8, 25, 25.0, 5, 20.0, 3) for c in range(1, 6)]
    for i in range(1, n + 1):
        minutes = (i * 37) % 900 + 10
        players.append((i, f"Player {i}", "Attack" if i % 2 else "Defender", None, dt.date(1995, 1, 1),
                        1 + i % 5, "L1", 2024, 180, float(minutes * 1000), float(minutes * 2000)))
        appearances.append((i, dt.date(2024, 5, 1), 1 + i % 5, minutes % 3, 1, minutes))
        value = (i * 53) % 5000 * 1000 + 1000
        valuations.append((i, "2023-06-01", value))
        transfers.append((i, dt.date(2024, 7, 1), 1 + i % 5, 1 + (i + 1) % 5, float(2 * value), float(value)))
    p = spark.createDataFrame(players, "player_id bigint, name string, position string, sub_position string, "
                              "date_of_birth date, current_club_id bigint, current_club_domestic_competition_id string, "
                              "last_season int, height_in_cm int, market_value_in_eur double, "
                              "highest_market_value_in_eur double")
    a = spark.createDataFrame(appearances, "player_id bigint, date date, player_club_id bigint, goals int, "
                              "assists int, minutes_played int")
    c = spark.createDataFrame(clubs, "club_id bigint, name string, domestic_competition_id string, "
                              "total_market_value double, squad_size int, average_age double, "
                              "national_team_players int, foreigners_percentage double, foreigners_number int")
    t = spark.createDataFrame(transfers, "player_id bigint, transfer_date date, from_club_id bigint, "
                              "to_club_id bigint, transfer_fee double, market_value_in_eur double")
    v = spark.createDataFrame(valuations, "player_id bigint, date string, market_value_in_eur bigint")
    return p, a, c, t, v


def test_models_learn_a_planted_relation(spark):
    p, a, c, t, v = _planted(spark)
    market = L.market_value_model(p.drop("highest_market_value_in_eur").withColumn(
        "highest_market_value_in_eur", F.lit(None).cast("double")), a, c)["evaluation"].first()
    assert market.model_rmse < 0.5 * market.baseline_rmse
    fee = L.transfer_fee_model(t, v, p, a, c)["evaluation"].first()
    assert fee.model_rmse < 0.5 * fee.baseline_rmse


def test_market_value_model_scores_every_player(tables):
    out = L.market_value_model(tables["players"], tables["appearances"], tables["clubs"])
    assert out["scores"].count() == tables["players"].count()
    assert out["scores"].filter(F.col("predicted_market_value").isNull()).count() == 0
    ev = out["evaluation"].first()
    assert ev.test_rows > 20 and ev.model_rmse < ev.baseline_rmse


def test_transfer_fee_model_scores_every_transfer(tables):
    out = L.transfer_fee_model(tables["transfers"], tables["player_valuations"], tables["players"],
                               tables["appearances"], tables["clubs"])
    assert out["scores"].count() == tables["transfers"].count()
    ev = out["evaluation"].first()
    assert ev.test_rows > 20
    # The sample tables draw fees independently of every feature, so the model can only match
    # the mean there; it must not do materially worse than it.
    assert ev.model_rmse <= 1.05 * ev.baseline_rmse


def test_games_after_a_transfer_do_not_change_its_features(spark):
    players, games, clubs, transfers, valuations = _planted(spark, 20)
    # Made-up games on the day of every transfer and a month after it.
    later = [games.withColumn("date", F.lit(day).cast("date")).withColumn("goals", F.lit(9))
             for day in ("2024-07-01", "2024-08-01")]
    features = [
        L.transfer_features(transfers, valuations, players, a, clubs)
        for a in (games, games.union(later[0]).union(later[1]))
    ]
    assert features[0].filter("games = 1 AND recent_games = 1 AND minutes > 0").count() == 20
    assert multiset_equal(*features)
