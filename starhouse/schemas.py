"""Declared schemas: raw tables, staging rules, star tables and Avro records.

One ``StructType`` per table is the single source of truth. Catalog DDL, CSV reads and Avro
record schemas are derived from it, so the formats cannot drift apart.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import types as T


_TYPES = {
    "string": T.StringType(), "int": T.IntegerType(), "bigint": T.LongType(),
    "double": T.DoubleType(), "float": T.FloatType(), "boolean": T.BooleanType(),
    "date": T.DateType(),
}


def _schema(spec: str) -> T.StructType:
    """Build a nullable StructType from ``"name type, name type, ..."`` (flat, simple types)."""
    fields = []
    for item in spec.split(","):
        name, type_name = item.split()
        fields.append(T.StructField(name, _TYPES[type_name], True))
    return T.StructType(fields)


# --- raw tables, as the scraper delivers them -------------------------------------------------

RAW_SCHEMAS: dict[str, T.StructType] = {
    "competitions": _schema(
        "competition_id string, competition_code string, name string, sub_type string, type string, "
        "country_id int, country_name string, domestic_league_code string, confederation string, "
        "url string, is_major_national_league boolean"
    ),
    "clubs": _schema(
        "club_id bigint, club_code string, name string, domestic_competition_id string, "
        "total_market_value double, squad_size int, average_age double, foreigners_number int, "
        "foreigners_percentage double, national_team_players int, stadium_name string, "
        "stadium_seats int, net_transfer_record string, coach_name string, last_season int, "
        "filename string, url string"
    ),
    "players": _schema(
        "player_id bigint, first_name string, last_name string, name string, last_season int, "
        "current_club_id bigint, player_code string, country_of_birth string, city_of_birth string, "
        "country_of_citizenship string, date_of_birth date, sub_position string, position string, "
        "foot string, height_in_cm int, contract_expiration_date date, agent_name string, "
        "image_url string, url string, current_club_domestic_competition_id string, "
        "current_club_name string, market_value_in_eur double, highest_market_value_in_eur double"
    ),
    "transfers": _schema(
        "player_id bigint, transfer_date date, transfer_season string, from_club_id bigint, "
        "to_club_id bigint, from_club_name string, to_club_name string, transfer_fee double, "
        "market_value_in_eur double, player_name string"
    ),
    "games": _schema(
        "game_id bigint, competition_id string, season string, round string, date date, "
        "home_club_id string, away_club_id string, home_club_goals string, away_club_goals string, "
        "home_club_position string, away_club_position string, home_club_manager_name string, "
        "away_club_manager_name string, stadium string, attendance string, referee string, url string, "
        "home_club_formation string, away_club_formation string, home_club_name string, "
        "away_club_name string, aggregate string, competition_type string"
    ),
    "club_games": _schema(
        "game_id bigint, club_id bigint, own_goals int, own_position string, own_manager_name string, "
        "opponent_id bigint, opponent_goals int, opponent_position string, "
        "opponent_manager_name string, hosting string, is_win int"
    ),
    "appearances": _schema(
        "appearance_id string, game_id bigint, player_id bigint, player_club_id bigint, "
        "player_current_club_id bigint, date date, player_name string, competition_id string, "
        "yellow_cards int, red_cards int, goals int, assists int, minutes_played int"
    ),
    "game_events": _schema(
        "game_event_id string, date date, game_id bigint, minute int, type string, club_id bigint, "
        "player_id bigint, description string, player_in_id bigint, player_assist_id bigint"
    ),
    "game_lineups": _schema(
        "game_lineups_id string, date date, game_id bigint, player_id bigint, club_id bigint, "
        "player_name string, type string, position string, number string, team_captain int"
    ),
    "player_valuations": _schema(
        "player_id bigint, date string, market_value_in_eur bigint, current_club_id bigint, "
        "player_club_domestic_competition_id string"
    ),
}

RAW_TABLES = list(RAW_SCHEMAS)


# --- staging rules --------------------------------------------------------------------------

# Declared maximum text lengths, in characters. Every other text column allows 255.
LONG_TEXT_COLUMNS = {"url": 500, "image_url": 500, "description": 500}
SHORT_TEXT_COLUMNS = {
    "club_code": 50, "competition_code": 50, "player_code": 50, "domestic_league_code": 50,
    "season": 50, "transfer_season": 50, "foot": 50, "number": 50,
    "home_club_formation": 50, "away_club_formation": 50,
}
DEFAULT_TEXT_LENGTH = 255
POSITION_TEXT_LENGTH = 100


def text_length_limit(column: str) -> int:
    if column in LONG_TEXT_COLUMNS:
        return LONG_TEXT_COLUMNS[column]
    if column in SHORT_TEXT_COLUMNS:
        return SHORT_TEXT_COLUMNS[column]
    if column.endswith("position"):
        return POSITION_TEXT_LENGTH
    return DEFAULT_TEXT_LENGTH


@dataclass(frozen=True)
class StagingSpec:
    """What staging demands of one raw table."""

    required: tuple[str, ...]
    primary_key: tuple[str, ...] = ()
    integer_text: tuple[str, ...] = ()   # text columns that must hold an integer (".0" allowed)
    date_text: tuple[str, ...] = ()      # text columns that must hold YYYY-MM-DD or DD.MM.YYYY
    boolean_ints: tuple[str, ...] = ()   # 0/1 integer columns staged as boolean
    staging_name: str = ""


STAGING_SPECS: dict[str, StagingSpec] = {
    "competitions": StagingSpec(("competition_id",), ("competition_id",), staging_name="competitions"),
    "clubs": StagingSpec(("club_id",), ("club_id",), staging_name="clubs"),
    "players": StagingSpec(("player_id",), ("player_id",), staging_name="players"),
    "transfers": StagingSpec(("player_id", "transfer_date"), staging_name="transfer"),
    "games": StagingSpec(
        ("game_id",), ("game_id",),
        integer_text=("home_club_id", "away_club_id", "home_club_goals", "away_club_goals", "attendance"),
        staging_name="games",
    ),
    "club_games": StagingSpec((), boolean_ints=("is_win",), staging_name="club_games"),
    "appearances": StagingSpec(
        ("appearance_id", "competition_id"), ("appearance_id",), staging_name="appearances"
    ),
    "game_events": StagingSpec(("game_event_id",), ("game_event_id",), staging_name="game_events"),
    "game_lineups": StagingSpec(
        ("game_lineups_id",), ("game_lineups_id",), boolean_ints=("team_captain",),
        staging_name="game_lineups",
    ),
    "player_valuations": StagingSpec(
        ("player_id",), ("player_id", "date"), date_text=("date",), staging_name="player_valuations"
    ),
}


# --- star tables ----------------------------------------------------------------------------

@dataclass(frozen=True)
class StarTable:
    name: str
    schema: T.StructType
    partition_by: tuple[str, ...] = field(default=())
    core: bool = False  # one of the five tables the warehouse loader serves


STAR_TABLES: dict[str, StarTable] = {
    t.name: t
    for t in [
        StarTable(
            "club_dim",
            _schema(
                "club_id bigint, name string, squad_size int, average_age double, "
                "foreigners_number int, foreigners_percentage double, national_team_players int, "
                "last_season int"
            ),
            core=True,
        ),
        StarTable(
            "competition_dim",
            _schema(
                "competition_sk bigint, competition_id string, name string, type string, "
                "country_name string, confederation string, is_major_national_league boolean"
            ),
            core=True,
        ),
        StarTable(
            "player_dim",
            _schema(
                "player_sk bigint, player_id bigint, name string, country_of_birth string, "
                "position string, sub_position string, last_season int, height_in_cm int, "
                "current_club_id bigint, current_club_name string, country_of_citizenship string, "
                "agent_name string, image_url string, url string, total_goals bigint, "
                "total_assists bigint, total_minutes_played bigint, year int, "
                "player_club_domestic_competition_id string, date_of_birth date"
            ),
            core=True,
        ),
        StarTable(
            "time_dim",
            _schema("time_id bigint, full_date date, year int, quarter int, month int, day int"),
            core=True,
        ),
        StarTable(
            "transfer_fact",
            _schema(
                "player_id bigint, transfer_year int, total_transfer_fee double, "
                "total_market_value double, transfer_profit_loss double, transfer_fee_ratio double"
            ),
            partition_by=("transfer_year",),
            core=True,
        ),
        StarTable(
            "transfer_fact_detail",
            _schema(
                "transfer_id bigint, player_id bigint, from_club_id bigint, to_club_id bigint, "
                "transfer_date date, transfer_season string, transfer_fee double, "
                "market_value_in_eur double, highest_market_value_in_eur double, "
                "player_age_at_transfer int, transfer_profit_loss double, transfer_fee_ratio double, "
                "club_net_spend double, from_club_goals bigint, from_club_assists bigint, "
                "from_club_total_minutes bigint"
            ),
            partition_by=("transfer_year",),
        ),
        StarTable(
            "player_career_dim",
            _schema(
                "player_id bigint, name string, country_of_birth string, date_of_birth date, "
                "position string, sub_position string, last_season int, height_in_cm int, "
                "current_club_id bigint, current_club_name string, country_of_citizenship string, "
                "agent_name string, image_url string, url string, goals bigint, assists bigint, "
                "minutes_played bigint, player_club_domestic_competition_id string"
            ),
        ),
        StarTable(
            "club_dim_enriched",
            _schema(
                "club_id bigint, name string, competition_type string, competition_country string, "
                "squad_size int, average_age double, foreigners_number int, "
                "foreigners_percentage double, national_team_players int, last_season int"
            ),
        ),
        StarTable(
            "transfer_fact_merged",
            _schema(
                "player_id bigint, transfer_year int, from_club_id bigint, to_club_id bigint, "
                "total_transfer_fee double, total_market_value double, transfer_profit_loss double, "
                "transfer_fee_ratio double"
            ),
        ),
        StarTable(
            "player_club_history",
            _schema("player_id bigint, club_id bigint, valid_from date, valid_to date, is_current boolean"),
        ),
        StarTable(
            "player_match_fact",
            _schema(
                "appearance_id string, game_id bigint, player_id bigint, club_id bigint, "
                "opponent_id bigint, date date, competition_id string, season string, is_home boolean, "
                "goals_for int, goals_against int, lineup_role string, age int, "
                "market_value_in_eur bigint, yellow_cards int, red_cards int, goals int, assists int, "
                "minutes_played int"
            ),
        ),
    ]
}

# Build order of the warehouse around transfers: dimensions before facts. The player history and the
# match fact come from other raw tables and are built on their own.
STAR_BUILD_ORDER = [
    "club_dim", "competition_dim", "player_dim", "time_dim", "player_career_dim",
    "club_dim_enriched", "transfer_fact", "transfer_fact_detail", "transfer_fact_merged",
]
CORE_STAR_TABLES = [name for name in STAR_BUILD_ORDER if STAR_TABLES[name].core]


# --- Avro records for the CSV-to-Avro conversion ----------------------------------------------
# Field lists of the five declared records: (record, source star table, [(field, avro type,
# required)]). Ids are 64-bit because the source ids are; money, ages, percentages and height
# are narrowed to 32-bit float as declared.

AVRO_RECORDS: list[tuple[str, str, list[tuple[str, str, bool]]]] = [
    ("Club", "club_dim_enriched", [
        ("club_id", "long", True), ("name", "string", True),
        ("competition_type", "string", False), ("competition_country", "string", False),
        ("squad_size", "int", False), ("average_age", "float", False),
        ("foreigners_number", "int", False), ("foreigners_percentage", "float", False),
        ("national_team_players", "int", False), ("last_season", "int", False),
    ]),
    ("Competition", "competition_dim", [
        ("competition_id", "string", True), ("name", "string", True), ("type", "string", True),
        ("country_name", "string", True), ("confederation", "string", True),
        ("is_major_national_league", "int", True),
    ]),
    ("Player", "player_career_dim", [
        ("player_id", "long", True), ("name", "string", True),
        ("country_of_birth", "string", False), ("date_of_birth", "string", False),
        ("position", "string", False), ("sub_position", "string", False),
        ("last_season", "int", False), ("height_in_cm", "float", False),
        ("current_club_id", "long", False), ("current_club_name", "string", False),
        ("country_of_citizenship", "string", False), ("agent_name", "string", False),
        ("image_url", "string", False), ("url", "string", False),
        ("goals", "int", False), ("assists", "int", False), ("minutes_played", "int", False),
        ("player_club_domestic_competition_id", "string", False),
    ]),
    ("Time", "time_dim", [
        ("time_id", "long", True), ("full_date", "string", True), ("year", "int", True),
        ("quarter", "int", True), ("month", "int", True), ("day", "int", True),
    ]),
    ("Transfer", "transfer_fact", [
        ("player_id", "long", True), ("transfer_year", "int", True),
        ("total_transfer_fee", "float", False), ("total_market_value", "float", False),
        ("transfer_profit_loss", "float", False), ("transfer_fee_ratio", "float", False),
    ]),
]
