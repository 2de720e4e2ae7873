"""Declared schemas of the raw feeds and of the warehouse tables.

Every reader passes one of these, so no job pays for schema inference and a
drifting file cannot silently change a column's type.
"""

from __future__ import annotations

from pyspark.sql import types as T

_S = T.StringType()
_L = T.LongType()
_I = T.IntegerType()
_D = T.DoubleType()
_B = T.BooleanType()
_TS = T.TimestampNTZType()


def _struct(*fields: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(n, t, True) for n, t in fields])


COMPETITIONS = _struct(
    ("competition_id", _L),
    ("season_id", _L),
    ("country_name", _S),
    ("competition_name", _S),
    ("competition_gender", _S),
    ("competition_youth", _B),
    ("competition_international", _B),
    ("season_name", _S),
    ("match_updated", _TS),
    ("match_updated_360", _TS),
    ("match_available", _TS),
    ("match_available_360", _TS),
    ("source", _S),
)

# The fifteen columns a match delivery carries, in feed order.
MATCH_FEED_COLUMNS = [
    "match_id",
    "match_date",
    "kick_off",
    "competition",
    "season",
    "home_team",
    "away_team",
    "home_score",
    "away_score",
    "match_week",
    "competition_stage",
    "stadium",
    "referee",
    "home_managers",
    "away_managers",
]

MATCHES = _struct(
    ("match_id", _L),
    ("match_date", _S),
    ("kick_off", _S),
    ("competition", _S),
    ("season", _S),
    ("home_team", _S),
    ("away_team", _S),
    ("home_score", _L),
    ("away_score", _L),
    ("match_week", _L),
    ("competition_stage", _S),
    ("stadium", _S),
    ("referee", _S),
    ("home_managers", _S),
    ("away_managers", _S),
    ("competition_id", _L),
    ("season_id", _L),
    ("last_updated", _TS),
    ("source", _S),
)

# The fifteen match columns as exported to CSV.
MATCH_FEED = T.StructType([MATCHES[c] for c in MATCH_FEED_COLUMNS])

# The 27 provider columns of an event, in feed order.
EVENT_FEED = _struct(
    ("player", _S),
    ("player_id", _D),
    ("match_id", _L),
    ("team", _S),
    ("team_id", _L),
    ("timestamp", _S),
    ("minute", _L),
    ("type", _S),
    ("location", T.ArrayType(_D, True)),
    ("play_pattern", _S),
    ("counter_press", _B),
    ("foul_committed_card", _S),
    ("foul_committed_offensive", _B),
    ("foul_committed_penalty", _B),
    ("foul_committed_type", _S),
    ("foul_won_defensive", _B),
    ("foul_won_penalty", _B),
    ("pass_type", _S),
    ("pass_goal_assist", _B),
    ("pass_shot_assist", _B),
    ("pass_outcome", _S),
    ("pass_cross", _B),
    ("position", _S),
    ("possession", _L),
    ("possession_team", _S),
    ("interception_outcome", _S),
    ("shot_outcome", _S),
)
EVENT_FEED_COLUMNS = EVENT_FEED.fieldNames()
EVENT_TEXT_COLUMNS = [f.name for f in EVENT_FEED.fields if isinstance(f.dataType, T.StringType)]

MATCH_EVENTS = T.StructType(
    EVENT_FEED.fields + [T.StructField("source", _S, True), T.StructField("ingested_at", _TS, True)]
)

# The provider's newer event format: an event id, the half, and where each move ended.
DETAILED_EVENTS = _struct(
    ("event_id", _L),
    ("match_id", _L),
    ("period", _L),
    ("timestamp", _S),
    ("minute", _L),
    ("type", _S),
    ("team", _S),
    ("team_id", _L),
    ("player", _S),
    ("player_id", _D),
    ("possession", _L),
    ("possession_team", _S),
    ("play_pattern", _S),
    ("location", T.ArrayType(_D, True)),
    ("end_location", T.ArrayType(_D, True)),
    ("under_pressure", _B),
    ("pass_outcome", _S),
    ("shot_outcome", _S),
    ("source", _S),
    ("ingested_at", _TS),
)

PASSENGERS = _struct(
    ("passenger_id", _L),
    ("survived", _L),
    ("pclass", _L),
    ("name", _S),
    ("sex", _S),
    ("age", _D),
    ("sib_sp", _L),
    ("parch", _L),
    ("ticket", _S),
    ("fare", _D),
    ("cabin", _S),
    ("embarked", _S),
)

# Warehouse outputs -------------------------------------------------------

TEAM_DIM = _struct(("team_id", _I), ("team", _S))
STADIUM_DIM = _struct(("stadium_id", _L), ("stadium", _S))
REFEREE_DIM = _struct(("referee_id", _L), ("referee", _S))
MANAGER_DIM = _struct(("manager", _S), ("manager_id", _L))
PLAYER_DIM = _struct(("player_id", _I), ("player", _S))

EVENT_FACT = _struct(
    ("event_id", _S),
    ("player_id", _I),
    ("match_id", _I),
    ("team_id", _I),
    ("event_type", _S),
    ("event_timestamp", _TS),
    ("event_minute", _L),
    ("event_location", _S),
    ("play_pattern", _S),
    ("position", _S),
    ("pass_outcome", _S),
    ("pass_cross", _B),
    ("pass_goal_assist", _B),
    ("pass_shot_assist", _B),
    ("foul_committed_type", _S),
    ("foul_committed_card", _S),
    ("foul_committed_offensive", _B),
    ("foul_won_defensive", _B),
    ("foul_committed_penalty", _B),
    ("foul_won_penalty", _B),
    ("shot_outcome", _S),
    ("interception_outcome", _S),
    ("possession", _L),
    ("possession_team_id", _I),
    ("zone", _S),
)
EVENT_FACT_COLUMNS = EVENT_FACT.fieldNames()
# The event attributes that follow the keys, carried unchanged into reporting.
EVENT_ATTRIBUTES = EVENT_FACT_COLUMNS[4:]

PLAYER_MEASURES = [
    "total_passes",
    "total_dribble",
    "total_shots",
    "total_blocks",
    "total_interceptions",
    "total_out_passes",
    "total_incomplete_passes",
    "total_offside_passes",
    "total_pass_goal_assist",
    "total_fouls",
    "total_yellow_cards",
    "total_red_cards",
    "total_goals",
    "total_outside_shots",
    "total_succcessfully_interceptions",
    "total_wrong_interceptions",
]
