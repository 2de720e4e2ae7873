"""Event, match and player facts."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from matchlake import schemas
from matchlake.functions.dates import clock_on, clock_on_epoch, parse_date
from matchlake.functions.football import goals_scored, penalties_status, pitch_zone
from matchlake.functions.keys import hash_key
from matchlake.operators.dedupe import latest_deliveries, smallest_per_key
from matchlake.operators.lookup import Dimension, lookup_ids
from matchlake.sources.feeds import conform_events

def event_candidates(events: DataFrame, teams: Dimension, carry: Sequence[str] = ()) -> DataFrame:
    """Player events shaped as event_fact rows, before deduplication on the key.

    Feed columns named in ``carry`` follow unchanged, with ``carried_`` before their names.

    Team ids come from the team dimension by exact name, for the acting and
    the possessing team; the feed's own team_id is ignored.
    """
    ev = conform_events(events).where(F.col("player_id").isNotNull())
    ev = ev.drop("team_id")
    ev = lookup_ids(ev, teams, "team", "team", "team_id", "team_id")
    ev = lookup_ids(ev, teams, "possession_team", "team", "team_id", "possession_team_id")
    player_id = F.col("player_id").try_cast("bigint")
    # The key is player, match, looked-up team, type and clock text; the minute is not part of it.
    return ev.select(
        hash_key(
            player_id, F.col("match_id"), F.col("team_id"), F.col("type"), F.col("timestamp")
        ).alias("event_id"),
        player_id.try_cast("int").alias("player_id"),
        F.col("match_id").try_cast("int").alias("match_id"),
        F.col("team_id").cast("int").alias("team_id"),
        F.col("type").alias("event_type"),
        clock_on_epoch(F.col("timestamp")).alias("event_timestamp"),
        F.col("minute").alias("event_minute"),
        F.col("location").cast("string").alias("event_location"),
        "play_pattern",
        "position",
        "pass_outcome",
        "pass_cross",
        "pass_goal_assist",
        "pass_shot_assist",
        "foul_committed_type",
        "foul_committed_card",
        "foul_committed_offensive",
        "foul_won_defensive",
        "foul_committed_penalty",
        "foul_won_penalty",
        "shot_outcome",
        "interception_outcome",
        "possession",
        F.col("possession_team_id").cast("int").alias("possession_team_id"),
        pitch_zone(F.col("location")).alias("zone"),
        *[F.col(c).alias(f"carried_{c}") for c in carry],
    )


# Events one task sorts at a time: about 400 MB in memory.
EVENTS_PER_TASK = 250_000


def event_fact(events: DataFrame, teams: Dimension, in_match_order: bool = False) -> DataFrame:
    """One row per event key: of rows sharing it, the smallest on the output columns.

    The match is part of the key, so the feed's rows are shuffled once by match
    and keyed after that; a match has a few thousand. With ``in_match_order``
    every task gets a range of matches, ready to be written by match. Shaped
    rows take many times the room of shuffled ones, so a large feed is dealt to
    tasks by its number of events, few enough to be sorted in memory.
    """
    feed = events.where(F.col("player_id").isNotNull()).drop("player", "counter_press", "pass_type", "source", "ingested_at")
    tasks = feed.count() // EVENTS_PER_TASK
    by = [tasks, "match_id"] if tasks > feed.sparkSession.sparkContext.defaultParallelism else ["match_id"]
    dealt = feed.repartitionByRange(*by) if in_match_order else feed.repartition(*by)
    candidates = event_candidates(dealt, teams, carry=["match_id"])
    return smallest_per_key(candidates, ["carried_match_id", "event_id"]).drop("carried_match_id")


def match_dim(matches: DataFrame) -> DataFrame:
    """Calendar and stage of every match at its latest delivery; needs no join."""
    latest = latest_deliveries(matches)
    day = parse_date(F.col("match_date"))
    return latest.select(
        F.col("match_id").try_cast("int").alias("match_id"),
        day.alias("match_date"),
        F.col("match_week").try_cast("int").alias("match_week"),
        clock_on(day, F.col("kick_off")).alias("kick_off"),
        "competition_stage",
    )


def resolve_match_keys(
    matches: DataFrame,
    teams: Dimension,
    managers: Dimension,
    stadiums: Dimension,
    referees: Dimension,
) -> DataFrame:
    """Latest deliveries with their six names replaced by dimension ids."""
    m = latest_deliveries(matches)
    m = lookup_ids(m, teams, "home_team", "team", "team_id", "home_team_id")
    m = lookup_ids(m, teams, "away_team", "team", "team_id", "away_team_id")
    m = lookup_ids(m, managers, "home_managers", "manager", "manager_id", "home_manager_id")
    m = lookup_ids(m, managers, "away_managers", "manager", "manager_id", "away_manager_id")
    m = lookup_ids(m, stadiums, "stadium", "stadium", "stadium_id", "stadium_id_")
    m = lookup_ids(m, referees, "referee", "referee", "referee_id", "referee_id_")
    return m


def match_fact(
    matches: DataFrame,
    teams: Dimension,
    managers: Dimension,
    stadiums: Dimension,
    referees: Dimension,
) -> DataFrame:
    """Dimension keys, scores, total goals and penalty status of each match."""
    m = resolve_match_keys(matches, teams, managers, stadiums, referees)
    home = F.col("home_score").try_cast("int")
    away = F.col("away_score").try_cast("int")
    goals = goals_scored(home, away)
    return m.select(
        F.col("match_id").try_cast("int").alias("match_id"),
        F.col("home_team_id").cast("int").alias("home_team_id"),
        F.col("away_team_id").cast("int").alias("away_team_id"),
        F.col("home_manager_id").try_cast("int").alias("home_manager_id"),
        F.col("away_manager_id").try_cast("int").alias("away_manager_id"),
        F.col("stadium_id_").try_cast("int").alias("stadium_id"),
        F.col("referee_id_").try_cast("int").alias("referee_id"),
        home.alias("home_score"),
        away.alias("away_score"),
        goals.alias("goals_scored"),
        penalties_status(F.col("competition_stage"), goals).alias("penalties_finished"),
    )


def match_wide(match_dim_df: DataFrame, match_fact_df: DataFrame) -> DataFrame:
    """match_fact rows with the calendar and stage of their match."""
    fact = match_fact_df.alias("f")
    dim = match_dim_df.alias("d")
    return fact.join(dim, F.col("f.match_id") == F.col("d.match_id"), "left").select(
        F.col("f.match_id").alias("match_id"),
        "d.match_date",
        "d.match_week",
        "d.kick_off",
        "d.competition_stage",
        *[
            F.col(f"f.{c}")
            for c in [
                "home_team_id",
                "away_team_id",
                "home_manager_id",
                "away_manager_id",
                "stadium_id",
                "referee_id",
                "home_score",
                "away_score",
                "goals_scored",
                "penalties_finished",
            ]
        ],
    )


# The event attributes the sixteen player measures are counted from.
COUNTED_COLUMNS = [
    "event_type",
    "pass_outcome",
    "pass_goal_assist",
    "foul_committed_type",
    "foul_committed_card",
    "shot_outcome",
    "interception_outcome",
]


def player_counts(event_fact_df: DataFrame) -> DataFrame:
    """Per player id: their events and the sixteen measures."""
    t = F.col("event_type")
    po = F.col("pass_outcome")
    card = F.col("foul_committed_card")
    shot = F.col("shot_outcome")
    icp = F.col("interception_outcome")
    measures = [
        t == "Pass",
        t == "Dribble",
        t == "Shot",
        t == "Block",
        t == "Interception",
        po == "Out",
        po == "Incomplete",
        po == "Pass Offside",
        F.col("pass_goal_assist") == F.lit(True),
        F.col("foul_committed_type").isNotNull(),
        card.isin("Yellow Card", "Second Yellow"),
        card == "Red Card",
        shot == "Goal",
        shot.isin("Off T", "Saved", "Blocked", "Saved Off Target", "Saved to Post", "Wayward", "Post"),
        icp.isin("Won", "Success In Play", "Success Out"),
        icp.isin("Lost Out", "Lost In Play"),
    ]
    return event_fact_df.groupBy("player_id").agg(
        F.count(F.lit(1)).alias("events"),
        *[F.count_if(p).alias(name) for p, name in zip(measures, schemas.PLAYER_MEASURES)],
    )


def player_aggregated_fact(event_fact_df: DataFrame, player_dim_df: DataFrame) -> DataFrame:
    """Sixteen tournament counts per player dimension row.

    Counts are aggregated per player id before the join (map-side combined),
    so a frequent player costs one row in the shuffle, and an id with two
    spellings gets both rows with the same counts.
    """
    return players_with_counts(player_dim_df, player_counts(event_fact_df))


def players_with_counts(player_dim_df: DataFrame, counts: DataFrame) -> DataFrame:
    """Player dimension rows with the measures of their id; players without events are left out."""
    return player_dim_df.join(counts, "player_id", "inner").select(
        "player_id", "player", *schemas.PLAYER_MEASURES
    )


def duplicate_event_keys(candidates: DataFrame) -> DataFrame:
    """Per event key held by two or more candidate rows: how many, how many distinct, minute span.

    Identical candidates are first combined by grouping on all columns, so
    the audit never compares rows pairwise. Rows are hash-partitioned on the
    event key once; both groupings are finer than or equal to it, so neither
    needs another shuffle.
    """
    same = (
        candidates.repartition("event_id")
        .groupBy(*candidates.columns)
        .agg(F.count(F.lit(1)).alias("__n"))
    )
    per_key = same.groupBy("event_id").agg(
        F.sum("__n").alias("candidate_rows"),
        F.count(F.lit(1)).alias("distinct_rows"),
        F.min("event_minute").alias("min_minute"),
        F.max("event_minute").alias("max_minute"),
    )
    return per_key.where(F.col("candidate_rows") >= 2)
