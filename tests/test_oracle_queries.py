"""Each query against its plain-SQL statement on DuckDB, on the sample data and the odd copy."""

import pytest

from starhouse.plans import history as H
from starhouse.plans import insights as I
from starhouse.plans import lineups as L
from starhouse.plans import matches as G
from starhouse.plans import models as M
from starhouse.plans import network as N
from starhouse.plans import transfers as T
from starhouse.plans import valuations as V
from tests.oracle import assert_same, duck

# (run function, reference SQL, compare in order)
CASES = {
    "club_search": (I.run_club_search, I.CLUB_SEARCH_SQL, False),
    "player_search": (I.run_player_search, I.PLAYER_SEARCH_SQL, False),
    "team_transfers": (I.run_team_transfers, I.TEAM_TRANSFERS_SQL, False),
    "expiring_contracts": (I.run_expiring_contracts, I.EXPIRING_CONTRACTS_SQL, False),
    "above_average_squads": (I.run_above_average_squads, I.ABOVE_AVERAGE_SQUADS_SQL, True),
    "position_value_stats": (I.run_position_value_stats, I.POSITION_VALUE_STATS_SQL, False),
    "team_value_stats": (I.run_team_value_stats, I.TEAM_VALUE_STATS_SQL, False),
    "competition_benchmarks": (I.run_competition_benchmarks, I.COMPETITION_BENCHMARKS_SQL, False),
    "clubs_by_season": (I.run_clubs_by_season, I.CLUBS_BY_SEASON_SQL, True),
    "competitions_by_type": (I.run_competitions_by_type, I.COMPETITIONS_BY_TYPE_SQL, False),
    "club_age_rank": (I.run_club_age_rank, I.CLUB_AGE_RANK_SQL, True),
    "top_players_by_value": (I.run_top_players_by_value, I.TOP_PLAYERS_BY_VALUE_SQL, True),
    "top_transfers_by_value": (I.run_top_transfers_by_value, I.TOP_TRANSFERS_BY_VALUE_SQL, False),
    "top_clubs_by_spending": (I.run_top_clubs_by_spending, I.TOP_CLUBS_BY_SPENDING_SQL, True),
    "top_clubs_by_count": (I.run_top_clubs_by_count, I.TOP_CLUBS_BY_COUNT_SQL, True),
    "club_vs_competition": (I.run_club_vs_competition, I.CLUB_VS_COMPETITION_SQL, False),
    "player_vs_position": (I.run_player_vs_position, I.PLAYER_VS_POSITION_SQL, False),
    "compare_players": (I.run_compare_players, I.COMPARE_PLAYERS_SQL, False),
    "club_dim": (M.run_club_dim, M.CLUB_DIM_SQL, False),
    "surrogate_key": (M.run_surrogate_key, M.SURROGATE_KEY_SQL, False),
    "competition_dim": (M.run_competition_dim, M.COMPETITION_DIM_SQL, False),
    "competition_category": (M.run_competition_category, M.COMPETITION_CATEGORY_SQL, False),
    "player_year_stats": (M.run_player_year_stats, M.PLAYER_YEAR_STATS_SQL, False),
    "player_dim": (M.run_player_dim, M.PLAYER_DIM_SQL, False),
    "time_dim": (M.run_time_dim, M.TIME_DIM_SQL, False),
    "player_career_dim": (M.run_player_career_dim, M.PLAYER_CAREER_DIM_SQL, False),
    "club_dim_enriched": (M.run_club_dim_enriched, M.CLUB_DIM_ENRICHED_SQL, False),
    "club_income": (M.run_club_income, M.CLUB_INCOME_SQL, False),
    "club_expenditure": (M.run_club_expenditure, M.CLUB_EXPENDITURE_SQL, False),
    "club_net_record": (M.run_club_net_record, M.CLUB_NET_RECORD_SQL, False),
    "transfer_fact": (M.run_transfer_fact, M.TRANSFER_FACT_SQL, False),
    "transfer_fact_fanout": (M.run_transfer_fact_fanout, M.TRANSFER_FACT_FANOUT_SQL, False),
    "transfer_fact_merged": (M.run_transfer_fact_merged, M.TRANSFER_FACT_MERGED_SQL, False),
    "player_club_totals": (M.run_player_club_totals, M.PLAYER_CLUB_TOTALS_SQL, False),
    "transfer_fact_detail": (M.run_transfer_fact_detail, M.TRANSFER_FACT_DETAIL_SQL, False),
    "top_goal_scorers": (M.run_top_goal_scorers, M.TOP_GOAL_SCORERS_SQL, True),
    "top_transfers_by_fee": (M.run_top_transfers_by_fee, M.TOP_TRANSFERS_BY_FEE_SQL, True),
    "club_season_standings": (G.run_club_season_standings, G.CLUB_SEASON_STANDINGS_SQL, False),
    "game_goal_reconciliation": (G.run_game_goal_reconciliation, G.GAME_GOAL_RECONCILIATION_SQL, False),
    "lineup_appearance_gaps": (G.run_lineup_appearance_gaps, G.LINEUP_APPEARANCE_GAPS_SQL, False),
    "club_home_attendance": (G.run_club_home_attendance, G.CLUB_HOME_ATTENDANCE_SQL, False),
    "player_discipline": (G.run_player_discipline, G.PLAYER_DISCIPLINE_SQL, False),
    "latest_player_valuation": (V.run_latest_player_valuation, V.LATEST_PLAYER_VALUATION_SQL, False),
    "player_value_at_transfer": (V.run_player_value_at_transfer, V.PLAYER_VALUE_AT_TRANSFER_SQL, False),
    "valuation_yearly_change": (V.run_valuation_yearly_change, V.VALUATION_YEARLY_CHANGE_SQL, False),
    "club_money_flow": (N.run_club_money_flow, N.CLUB_MONEY_FLOW_SQL, False),
    "player_career_path": (N.run_player_career_path, N.PLAYER_CAREER_PATH_SQL, False),
    "player_minutes_share": (G.run_player_minutes_share, G.PLAYER_MINUTES_SHARE_SQL, False),
    "club_season_form": (G.run_club_season_form, G.CLUB_SEASON_FORM_SQL, False),
    "player_goal_involvement_per_90": (
        G.run_player_goal_involvement_per_90, G.PLAYER_GOAL_INVOLVEMENT_PER_90_SQL, False),
    "league_transfer_balance": (N.run_league_transfer_balance, N.LEAGUE_TRANSFER_BALANCE_SQL, False),
    "transfer_cube": (T.run_transfer_cube, T.TRANSFER_CUBE_SQL, False),
    "resolve_transfer_clubs": (T.run_resolve_transfer_clubs, T.RESOLVE_TRANSFER_CLUBS_SQL, False),
    "transfer_outcome": (T.run_transfer_outcome, T.TRANSFER_OUTCOME_SQL, False),
    "player_plus_minus": (L.run_player_plus_minus, L.PLAYER_PLUS_MINUS_SQL, False),
    "player_match_fact": (L.run_player_match_fact, L.PLAYER_MATCH_FACT_SQL, False),
    "player_club_history": (H.run_player_club_history, H.PLAYER_CLUB_HISTORY_SQL, False),
    "squad_value_history": (H.run_squad_value_history, H.SQUAD_VALUE_HISTORY_SQL, False),
    "manager_spells": (H.run_manager_spells, H.MANAGER_SPELLS_SQL, False),
    "valuation_peak_drawdown": (V.run_valuation_peak_drawdown, V.VALUATION_PEAK_DRAWDOWN_SQL, False),
}


@pytest.mark.parametrize("dataset", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", sorted(CASES))
def test_query_matches_sql(spark, data_root, dataset, name):
    run, sql, ordered = CASES[name]
    data_dir = f"{data_root}/{dataset}"
    assert_same(run(spark, data_dir), duck(data_dir), sql, ordered=ordered)
