"""A hand-worked example on small made-up tables, and invariants that must hold on any data.

The rows are invented for the test: clubs 10 and 20 exist, club 99 does not; one fee is NULL
(undisclosed), one market value is 0, one player has no appearances and one has no position.
"""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from starhouse.functions.keys import with_dense_key
from starhouse.plans import insights, models
from starhouse.sources.tables import read_table

D = dt.date


@pytest.fixture(scope="module")
def example(spark):
    players = spark.createDataFrame(
        [(1, "Ana Ruiz", "Attack", 100.0, D(2000, 12, 31)), (2, "Bo Ruiz", "Attack", 50.0, D(1995, 1, 1)),
         (3, "Cy Dunn", "Defender", None, None), (4, "Di Eko", None, 20.0, D(1999, 5, 5))],
        "player_id bigint, name string, position string, market_value_in_eur double, date_of_birth date",
    ).withColumn("highest_market_value_in_eur", F.col("market_value_in_eur") * 2)
    appearances = spark.createDataFrame(
        [(1, D(2020, 3, 1), 10, 2, 1, 90), (1, D(2020, 4, 1), 10, 1, 0, 45),
         (1, D(2021, 3, 1), 20, 4, 2, 90), (2, D(2021, 5, 1), 20, 0, 1, 30)],
        "player_id bigint, date date, player_club_id bigint, goals int, assists int, minutes_played int",
    )
    transfers = spark.createDataFrame(
        [(1, D(2020, 7, 1), 10, 20, 30.0, 20.0), (1, D(2021, 7, 1), 20, 10, None, 40.0),
         (1, D(2021, 8, 1), 10, 20, 50.0, 60.0), (2, D(2021, 7, 1), 20, 99, 10.0, 0.0),
         (3, D(2022, 1, 15), None, 10, None, None)],
        "player_id bigint, transfer_date date, from_club_id bigint, to_club_id bigint, "
        "transfer_fee double, market_value_in_eur double",
    ).withColumn("player_name", F.lit("x")).withColumn("transfer_season", F.lit("s")) \
     .withColumn("from_club_name", F.lit("a")).withColumn("to_club_name", F.lit("b"))
    clubs = spark.createDataFrame([(10, "Ten"), (20, "Twenty")], "club_id bigint, name string")
    return players, appearances, transfers, clubs


def _rows(df, *cols):
    return sorted((tuple(r[c] for c in cols) for r in df.collect()), key=str)


def test_player_year_stats(example):
    _, appearances, _, _ = example
    assert _rows(models.player_year_stats(appearances), "player_id", "year", "total_goals", "total_assists",
                 "total_minutes_played") == [(1, 2020, 3, 1, 135), (1, 2021, 4, 2, 90), (2, 2021, 0, 1, 30)]


def test_transfer_fact_counts_each_transfer_once(example):
    _, appearances, transfers, _ = example
    cols = ("player_id", "transfer_year", "total_transfer_fee", "total_market_value",
            "transfer_profit_loss", "transfer_fee_ratio")
    assert _rows(models.transfer_fact(transfers), *cols) == sorted([
        (1, 2020, 30.0, 20.0, 10.0, 1.5), (1, 2021, 50.0, 100.0, -50.0, 0.5),
        (2, 2021, 10.0, 0.0, 10.0, None), (3, 2022, None, None, None, None)], key=str)
    fanout = {(r.player_id, r.transfer_year): (r.total_transfer_fee, r.total_market_value, r.transfer_fee_ratio)
              for r in models.transfer_fact_fanout(transfers, appearances).collect()}
    assert fanout[(1, 2020)] == (60.0, 40.0, 1.5) and fanout[(1, 2021)] == (100.0, 200.0, 0.5)
    assert fanout[(2, 2021)] == (10.0, 0.0, None)


def test_club_money_flows(example):
    _, _, transfers, _ = example
    net = _rows(models.club_net_record(transfers), "club_id", "year", "net_transfer_record")
    assert sorted(net, key=str) == sorted([(10, 2020, 30.0), (20, 2020, -30.0), (10, 2021, 50.0), (20, 2021, -40.0),
                                           (99, 2021, -10.0), (10, 2022, 0.0), (None, 2022, 0.0)], key=str)


def test_player_club_totals(example):
    players, appearances, transfers, _ = example
    got = _rows(models.player_club_totals(players, transfers, appearances), "player_id", "from_club_id",
                "goals_for_player_in_club")
    assert sorted(got, key=str) == sorted([(1, 10, 14), (1, 20, 7), (2, 20, 0), (3, None, None), (4, None, None)], key=str)


def test_transfer_fact_detail(example):
    players, appearances, transfers, _ = example
    detail = models.transfer_fact_detail(transfers, players, appearances)
    got = {(r.player_id, r.transfer_date): (r.player_age_at_transfer, r.club_net_spend, r.from_club_goals)
           for r in detail.collect()}
    assert got == {
        (1, D(2020, 7, 1)): (20, 60.0, 3), (1, D(2021, 7, 1)): (21, -90.0, 4), (1, D(2021, 8, 1)): (21, 90.0, 3),
        (2, D(2021, 7, 1)): (26, -30.0, 0), (3, D(2022, 1, 15)): (None, None, None),
    }
    assert sorted(r.transfer_id for r in detail.collect()) == [1, 2, 3, 4, 5]


def test_dimensions(example):
    players, appearances, transfers, _ = example
    players_full = players.select(
        "*", *[F.lit(None).cast(t).alias(c) for c, t in [
            ("country_of_birth", "string"), ("sub_position", "string"), ("last_season", "int"),
            ("height_in_cm", "int"), ("current_club_id", "bigint"), ("current_club_name", "string"),
            ("country_of_citizenship", "string"), ("agent_name", "string"), ("image_url", "string"),
            ("url", "string"), ("current_club_domestic_competition_id", "string")]])
    assert _rows(models.player_dim(players_full, appearances), "player_sk", "player_id", "year") == sorted(
        [(0, 1, 2020), (1, 1, 2021), (2, 2, 2021), (3, 3, None), (4, 4, None)], key=str)
    assert _rows(models.time_dim(transfers), "time_id", "full_date", "quarter") == [
        (0, D(2020, 7, 1), 3), (1, D(2021, 7, 1), 3), (2, D(2021, 8, 1), 3), (3, D(2022, 1, 15), 1)]


def test_rankings_and_comparisons(example):
    players, _, transfers, clubs = example
    assert [tuple(r) for r in insights.top_clubs_by_spending(transfers).collect()] == [(20, 80.0), (99, 10.0), (10, None)]
    assert sorted(tuple(r) for r in insights.top_clubs_by_count(transfers, clubs).collect()) == [("Ten", 2), ("Twenty", 2)]
    versus = _rows(insights.player_vs_position(players, "Ruiz"), "player_id", "mean_market_value",
                   "max_market_value", "min_market_value")
    assert versus == [(1, 75.0, 100.0, 50.0), (2, 75.0, 100.0, 50.0)]
    assert [r.status for r in insights.compare_players(players, "Ana", "Bo").collect()] == ["compared"]
    assert [r.status for r in insights.compare_players(players, "Ana", "Cy").collect()] == ["different position"]
    assert [r.status for r in insights.compare_players(players, "Ana", "Zed").collect()] == ["not found"]


@pytest.mark.parametrize("dataset", ["odd", "sf0.01"])
def test_club_nets_sum_to_zero_each_year(spark, data_root, dataset):
    net = models.run_club_net_record(spark, f"{data_root}/{dataset}")
    worst = net.groupBy("year").agg(F.abs(F.sum("net_transfer_record")).alias("s")).agg(F.max("s")).first()[0]
    assert worst < 1e-3


@pytest.mark.parametrize("dataset", ["odd", "sf0.01"])
def test_dense_keys_do_not_depend_on_partitioning(spark, data_root, dataset):
    clubs = read_table(spark, f"{data_root}/{dataset}", "clubs")
    baseline = {r.club_id: r.club_sk for r in models.club_surrogate_key(clubs).collect()}
    for parts in (1, 3, 17):
        shuffled = clubs.repartition(parts).orderBy(F.rand(seed=parts))
        again = {r.club_id: r.club_sk for r in models.club_surrogate_key(shuffled).collect()}
        assert again == baseline
    assert sorted(baseline.values()) == list(range(len(baseline)))


def test_dense_key_start_and_ties(spark):
    # Made-up values with repeats: repeated rows take consecutive keys.
    df = spark.createDataFrame([(5,), (1,), (5,), (None,), (3,)], "v bigint").repartition(3)
    keyed = with_dense_key(df, [F.asc_nulls_last("v")], "k", start=1)
    assert sorted((r.k, r.v) for r in keyed.collect()) == [(1, 1), (2, 3), (3, 5), (4, 5), (5, None)]


def test_player_club_totals_by_appearances(example):
    players, appearances, transfers, _ = example
    got = _rows(models.player_club_totals(players, transfers, appearances, basis="appearances"),
                "player_id", "from_club_id", "goals_for_player_in_club")
    assert got == [(1, 10, 3), (1, 20, 4), (2, 20, 0)]


def test_options_of_dimensions_and_contracts(spark, example):
    players, _, _, clubs = example
    keyed = models.club_dim(clubs.select("club_id", "name", *[F.lit(None).cast(t).alias(c) for c, t in [
        ("squad_size", "int"), ("average_age", "double"), ("foreigners_number", "int"),
        ("foreigners_percentage", "double"), ("national_team_players", "int"), ("last_season", "int")]]),
        with_key=True)
    assert keyed.columns[0] == "club_sk" and _rows(keyed, "club_sk", "club_id") == [(0, 10), (1, 20)]
    # Made-up contracts: one ended a year ago, one ends next month, one in two years.
    contracts = spark.createDataFrame(
        [(1, "A", D(2019, 1, 1)), (2, "B", D(2020, 2, 1)), (3, "C", D(2022, 1, 1))],
        "player_id bigint, name string, contract_expiration_date date")
    assert _rows(insights.expiring_contracts(contracts, "2020-01-01"), "player_id") == [(1,), (2,)]
    assert _rows(insights.expiring_contracts(contracts, "2020-01-01", include_expired=False), "player_id") == [(2,)]


@pytest.mark.parametrize("dataset", ["odd", "sf0.01"])
def test_fact_fees_sum_to_source_fees_and_detail_keeps_every_transfer(spark, data_root, dataset):
    data_dir = f"{data_root}/{dataset}"
    transfers = read_table(spark, data_dir, "transfers")
    source_total = transfers.agg(F.sum("transfer_fee")).first()[0]
    for fact in (models.run_transfer_fact(spark, data_dir), models.run_transfer_fact_merged(spark, data_dir)):
        assert fact.agg(F.sum("total_transfer_fee")).first()[0] == pytest.approx(source_total, rel=1e-12)
    detail = models.run_transfer_fact_detail(spark, data_dir)
    assert detail.count() == transfers.count()
    assert detail.select("transfer_id").distinct().count() == transfers.count()
    assert detail.agg(F.sum("transfer_fee")).first()[0] == pytest.approx(source_total, rel=1e-12)


def test_search_is_case_sensitive_with_like_wildcards(spark):
    # Made-up club names covering case, blanks, wildcard characters and a missing name.
    clubs = spark.createDataFrame(
        [(1, "Hamburg"), (2, "HAMBURG"), (3, "A_B"), (4, "AxB"), (5, " Wolfsburg "), (6, None), (7, "50% off")],
        "club_id bigint, name string",
    )

    def ids(term):
        return sorted(r.club_id for r in insights.club_search(clubs, term).collect())

    assert ids("burg") == [1, 5]
    assert ids("A_B") == [2, 3, 4]  # "HAMBURG" holds A, any one character, B
    assert ids("%") == [1, 2, 3, 4, 5, 7]
    assert ids(" Wolfs") == [5]
    transfers = clubs.select(F.col("club_id").alias("player_id"), F.col("name").alias("to_club_name"))
    assert insights.team_transfers(transfers, "").count() == 7
    assert insights.team_transfers(transfers, None).count() == 7


def test_table_profile_lists_columns_in_order_with_the_row_count(example):
    _, _, _, clubs = example
    report = insights.table_profile(clubs, "clubs")
    assert [tuple(r) for r in report["profile"].orderBy("ordinal").collect()] == [
        ("clubs", 1, "club_id", "bigint", 2), ("clubs", 2, "name", "string", 2),
    ]
    assert report["sample"].count() == 2


def test_player_report_numbers_the_top_players_and_lists_ending_contracts(example):
    players = example[0].withColumn(
        "contract_expiration_date", F.when(F.col("player_id") == 3, F.lit("2024-06-30").cast("date"))
    )
    rows = insights.report_as_rows(insights.player_report(players, as_of="2024-03-01", n=3)).collect()
    top = sorted((r.place, r.player_id, r.market_value_in_eur) for r in rows if r.section == "top_players")
    assert top == [(1, 1, 100.0), (2, 2, 50.0), (3, 4, 20.0)]
    assert [r.player_id for r in rows if r.section == "expiring_contracts"] == [3]
    assert {r.row_count for r in rows if r.section == "profile"} == {4}


def test_transfer_report_numbers_the_top_transfers_and_sums_up_each_club(example):
    rows = insights.report_as_rows(insights.transfer_report(example[2], n=2)).collect()
    top = sorted((r.place, r.transfer_date, r.market_value_in_eur) for r in rows if r.section == "top_transfers")
    assert top == [(1, D(2021, 8, 1), 60.0), (2, D(2021, 7, 1), 40.0)]
    stats = [(r.to_club_name, r.max_market_value, r.min_market_value, r.mean_market_value)
             for r in rows if r.section == "club_value_stats"]
    assert stats == [("b", 60.0, 0.0, 30.0)]
