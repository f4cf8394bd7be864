"""Physical-plan checks: queries stay inside the JVM, prune and push down, and never pair rows."""

import pytest

from starhouse.plans import insights, matches, models, network, valuations

QUERIES = {
    "top_clubs_by_spending": insights.run_top_clubs_by_spending,
    "top_clubs_by_count": insights.run_top_clubs_by_count,
    "top_players_by_value": insights.run_top_players_by_value,
    "club_search": insights.run_club_search,
    "expiring_contracts": insights.run_expiring_contracts,
    "club_age_rank": insights.run_club_age_rank,
    "compare_players": insights.run_compare_players,
    "club_net_record": models.run_club_net_record,
    "transfer_fact": models.run_transfer_fact,
    "top_goal_scorers": models.run_top_goal_scorers,
    "club_season_standings": matches.run_club_season_standings,
    "player_value_at_transfer": valuations.run_player_value_at_transfer,
    "club_money_flow": network.run_club_money_flow,
}


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("name", sorted(QUERIES))
def test_no_python_and_no_pairing(spark, sf001, name):
    plan = _plan(QUERIES[name](spark, sf001))
    for node in ("BatchEvalPython", "ArrowEvalPython", "FlatMapGroupsInPandas", "CartesianProduct",
                 "BroadcastNestedLoopJoin"):
        assert node not in plan, (name, node)


@pytest.mark.parametrize("name", ["top_clubs_by_spending", "top_players_by_value", "top_goal_scorers",
                                  "club_age_rank"])
def test_top_k_is_take_ordered(spark, sf001, name):
    assert "TakeOrderedAndProject" in _plan(QUERIES[name](spark, sf001))


def test_rank_filter_limits_rows_before_the_global_window(spark, sf001):
    assert "WindowGroupLimit" in _plan(insights.run_club_age_rank(spark, sf001))


def test_filters_and_columns_reach_the_scan(spark, sf001):
    plan = _plan(insights.run_club_search(spark, sf001))
    assert "StringContains(name,burg)" in plan
    plan = _plan(insights.run_expiring_contracts(spark, sf001))
    assert "IsNotNull(contract_expiration_date)" in plan
    assert "ReadSchema: struct<player_id:bigint,name:string,contract_expiration_date:date>" in plan
    plan = _plan(models.run_transfer_fact(spark, sf001))
    assert "ReadSchema: struct<player_id:bigint,transfer_date:date,transfer_fee:double,market_value_in_eur:double>" in plan


def test_club_net_record_shuffles_once(spark, sf001):
    plan = _plan(models.run_club_net_record(spark, sf001))
    assert plan.count("Exchange hashpartitioning") == 1
    assert "Join" not in plan
