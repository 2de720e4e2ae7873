"""Questions answered from the event feed.

Most of these count distinct feed events, so repeated rows and re-deliveries
count once. Every grouping is a hash aggregate with a map-side partial step,
so a team or player holding a large share of all rows costs one partial row
per task in the shuffle, not its raw rows.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from matchlake.functions.football import pitch_zone
from matchlake.operators.dedupe import latest_deliveries
from matchlake.sources.feeds import conform_events, feed_events

SEASON = ["competition_id", "season_id"]


def distinct_events(events: DataFrame, absent_as_null: bool = False, keep: Sequence[str] | None = None) -> DataFrame:
    """Distinct feed events; with ``absent_as_null`` the ``'NA'`` mark is read as null first.

    Rows that differ only in holding ``'NA'`` or null are one event when the
    mark is read as null, and two otherwise. With ``keep``, only those columns
    of each event are returned; if the match is one of them, a match's few
    thousand events come to one task, ready to be grouped there.
    """
    together = ["match_id"] if keep and "match_id" in keep else None
    return feed_events(conform_events(events) if absent_as_null else events, keep, together)


def is_type(name: str):
    return F.col("type") == name


def is_goal():
    return F.col("shot_outcome") == "Goal"


def is_yellow():
    return F.col("foul_committed_card").isin("Yellow Card", "Second Yellow")


def is_red():
    return F.col("foul_committed_card") == "Red Card"


def team_match_stats(events: DataFrame) -> DataFrame:
    """Per match and acting team: events, passes, shots, goals, fouls, cards, possessions.

    The distinct events are shuffled once and folded per possession; each fold
    then counts for its acting team and marks a possession of its owner.
    """
    kept = ["match_id", "team", "type", "pass_outcome", "shot_outcome", "foul_committed_card", "possession_team", "possession"]
    measures = {
        "events": F.lit(True),
        "passes": is_type("Pass"),
        "completed_passes": is_type("Pass") & F.col("pass_outcome").isNull(),
        "shots": is_type("Shot"),
        "goals": is_goal(),
        "fouls": is_type("Foul Committed"),
        "yellow_cards": is_yellow(),
        "red_cards": is_red(),
    }
    folded = (
        distinct_events(events, absent_as_null=True, keep=kept)
        .groupBy("match_id", "team", "possession_team", "possession")
        .agg(*[F.count_if(measure).alias(name) for name, measure in measures.items()])
    )
    acting = F.struct("team", *measures, F.lit(None).cast("bigint").alias("possession"))
    owning = F.struct(F.col("possession_team").alias("team"), *[F.lit(0).cast("bigint").alias(m) for m in measures], "possession")
    return (
        folded.select("match_id", F.inline(F.array(acting, owning)))
        .groupBy("match_id", "team")
        .agg(*[F.sum(m).alias(m) for m in measures], F.count_distinct("possession").alias("possessions"))
        .where(F.col("events") > 0)
    )


def player_match_stats(events: DataFrame) -> DataFrame:
    """Per match and player: events, passes, shots, goals, assists and minute span."""
    kept = ["match_id", "player_id", "player", "type", "shot_outcome", "pass_goal_assist", "minute"]
    ev = distinct_events(events, keep=kept).where(F.col("player_id").isNotNull())
    return ev.groupBy("match_id", F.col("player_id").try_cast("bigint").alias("player_id")).agg(
        F.min("player").alias("player"),
        F.count(F.lit(1)).alias("events"),
        F.count_if(is_type("Pass")).alias("passes"),
        F.count_if(is_type("Shot")).alias("shots"),
        F.count_if(is_goal()).alias("goals"),
        F.count_if(F.col("pass_goal_assist") == F.lit(True)).alias("assists"),
        F.min("minute").alias("first_minute"),
        F.max("minute").alias("last_minute"),
    )


def possession_summary(events: DataFrame) -> DataFrame:
    """One row per possession sequence of a match.

    The distinct events of a match come to one task and are aggregated per
    possession and (owning team, play pattern); the totals and both most frequent
    values, ties to the smallest text, need no further shuffle.
    """
    keys = ["match_id", "possession"]
    kept = [*keys, "possession_team", "play_pattern", "type", "minute"]
    fine = distinct_events(events, keep=kept).groupBy(*keys, "possession_team", "play_pattern").agg(
        F.count(F.lit(1)).alias("n"),
        F.count_if(is_type("Pass")).alias("passes"),
        F.min("minute").alias("start_minute"),
        F.max("minute").alias("end_minute"),
        F.max(is_type("Shot")).alias("has_shot"),
    )
    owners = ["possession_team", "play_pattern"]
    counted = fine
    for col in owners:
        counted = counted.withColumn(f"{col}_n", F.sum("n").over(Window.partitionBy(*keys, col)))
    most_frequent = [F.min_by(c, F.struct((-F.col(f"{c}_n")).alias("n"), F.col(c).alias("v"))).alias(c) for c in owners]
    return counted.groupBy(*keys).agg(
        *most_frequent,
        F.sum("n").alias("events"),
        F.sum("passes").alias("passes"),
        F.min("start_minute").alias("start_minute"),
        F.max("end_minute").alias("end_minute"),
        F.coalesce(F.max("has_shot"), F.lit(False)).alias("has_shot"),
    )


def zone_activity(events: DataFrame) -> DataFrame:
    """Share of each team's player events in each third of the pitch."""
    players = events.where(F.col("player_id").isNotNull())
    ev = distinct_events(players.withColumn("zone", pitch_zone(F.col("location"))), keep=["team", "zone"])
    per = ev.groupBy("team", "zone").agg(
        F.count(F.lit(1)).alias("events")
    )
    # At most three rows per team reach this window.
    team_total = F.sum("events").over(Window.partitionBy("team"))
    return per.select("team", "zone", "events", (F.col("events") / team_total).alias("share"))


def pass_completion_by_player(events: DataFrame) -> DataFrame:
    """Passing volume and completion of every player."""
    ev = distinct_events(events).where(is_type("Pass") & F.col("player_id").isNotNull())
    passes = F.count(F.lit(1))
    completed = F.count_if(F.col("pass_outcome").isNull())
    return ev.groupBy(F.col("player_id").try_cast("bigint").alias("player_id")).agg(
        F.min("player").alias("player"),
        passes.alias("passes"),
        completed.alias("completed"),
        (completed / passes).alias("completion_rate"),
        F.count_if(F.col("pass_cross") == F.lit(True)).alias("crosses"),
        F.count_if(F.col("pass_goal_assist") == F.lit(True)).alias("goal_assists"),
    )


GOAL_X = 120.0
GOAL_Y = 40.0
BAND_WIDTH = 6


def shot_distance_band(location) -> F.Column:
    """6-unit band of the distance from (x, y) to the goal centre; null without two elements."""
    x = F.get(location, 0)
    y = F.get(location, 1)
    dist = F.sqrt((x - F.lit(GOAL_X)) ** 2 + (y - F.lit(GOAL_Y)) ** 2)
    band = (F.floor(dist / F.lit(BAND_WIDTH)) * F.lit(BAND_WIDTH)).try_cast("int")
    return F.when(F.size(location) >= 2, band)


def shot_zones(events: DataFrame) -> DataFrame:
    """Shots, goals and conversion per team and distance band."""
    ev = distinct_events(events).where(is_type("Shot"))
    shots = F.count(F.lit(1))
    goals = F.count_if(is_goal())
    return ev.groupBy("team", shot_distance_band(F.col("location")).alias("band")).agg(
        shots.alias("shots"), goals.alias("goals"), (goals / shots).alias("conversion")
    )


def event_type_counts(events: DataFrame) -> DataFrame:
    """Distribution of event types with player and location coverage."""
    ev = distinct_events(events.withColumn("located", F.col("location").isNotNull()), keep=["type", "player_id", "located"])
    per = ev.groupBy("type").agg(
        F.count(F.lit(1)).alias("events"),
        F.count("player_id").alias("with_player"),
        F.count_if("located").alias("with_location"),
    )
    # One row per event type reaches this window.
    total = F.sum("events").over(Window.partitionBy())
    return per.select("type", "events", "with_player", "with_location", (F.col("events") / total).alias("share"))


WINDOW_MINUTES = 15


def windowed_event_counts(events: DataFrame, minutes: int = WINDOW_MINUTES) -> DataFrame:
    """Events, passes, shots and goals per match in fixed windows of match time."""
    ev = distinct_events(events, keep=["match_id", "minute", "type", "shot_outcome"]).where(F.col("minute").isNotNull())
    start = (F.floor(F.col("minute") / minutes) * minutes).cast("bigint")
    return ev.groupBy("match_id", start.alias("window_start")).agg(
        F.count(F.lit(1)).alias("events"),
        F.count_if(is_type("Pass")).alias("passes"),
        F.count_if(is_type("Shot")).alias("shots"),
        F.count_if(is_goal()).alias("goals"),
    )


def season_of_match(matches: DataFrame) -> DataFrame:
    """(match_id, competition_id, season_id) at each match's latest delivery."""
    return latest_deliveries(matches).select("match_id", *SEASON)


def top_scorers(matches: DataFrame, events: DataFrame, k: int = 10) -> DataFrame:
    """The k players with most goals per season; ties go to the smaller player id."""
    goals = distinct_events(events).where(is_goal() & F.col("player_id").isNotNull())
    goals = goals.join(season_of_match(matches), "match_id", "inner")
    per = goals.groupBy(*SEASON, F.col("player_id").try_cast("bigint").alias("player_id")).agg(
        F.count(F.lit(1)).alias("goals"), F.min("player").alias("player")
    )
    w = Window.partitionBy(*SEASON).orderBy(F.col("goals").desc(), F.col("player_id").asc())
    ranked = per.withColumn("rank", F.row_number().over(w)).where(F.col("rank") <= k)
    return ranked.select(*SEASON, "rank", "player_id", "player", "goals")


def referee_discipline(matches: DataFrame, events: DataFrame) -> DataFrame:
    """Fouls and cards per referee, and cards per match."""
    refs = latest_deliveries(matches).where(F.col("referee").isNotNull()).select("match_id", "referee")
    per_ref = refs.groupBy("referee").agg(F.count(F.lit(1)).alias("matches"))
    offences = events.where(is_type("Foul Committed") | is_yellow() | is_red())
    ev = distinct_events(offences, absent_as_null=True).join(refs, "match_id", "inner")
    cards = ev.groupBy("referee").agg(
        F.count_if(is_type("Foul Committed")).alias("fouls"),
        F.count_if(is_yellow()).alias("yellow_cards"),
        F.count_if(is_red()).alias("red_cards"),
    )
    out = per_ref.join(cards, "referee", "left").select(
        "referee",
        "matches",
        F.coalesce("fouls", F.lit(0)).alias("fouls"),
        F.coalesce("yellow_cards", F.lit(0)).alias("yellow_cards"),
        F.coalesce("red_cards", F.lit(0)).alias("red_cards"),
    )
    return out.withColumn(
        "cards_per_match", (F.col("yellow_cards") + F.col("red_cards")) / F.col("matches")
    )


PLAYER_FORM_LENGTH = 5


def player_form_rolling(matches: DataFrame, events: DataFrame, length: int = PLAYER_FORM_LENGTH) -> DataFrame:
    """Each player's goals and shots per match and over their last ``length`` matches.

    Events are the distinct feed events with a player; a match counts when it
    is in the match feed with a valid date at its latest delivery. A player's
    matches are ordered by date, kick-off text (nulls first) and match id.
    Frequent players are spread over all tasks by ``trailing_sums`` instead
    of a window partitioned by player.
    """
    from matchlake.functions.dates import parse_date
    from matchlake.operators.rolling import trailing_sums

    per_match = (
        distinct_events(events, keep=["match_id", "player_id", "type", "shot_outcome"])
        .where(F.col("player_id").isNotNull())
        .groupBy("match_id", F.col("player_id").try_cast("bigint").alias("player_id"))
        .agg(F.count_if(is_goal()).alias("goals"), F.count_if(is_type("Shot")).alias("shots"))
    )
    dated = (
        latest_deliveries(matches)
        .select("match_id", parse_date(F.col("match_date")).alias("match_date"), "kick_off")
        .where(F.col("match_date").isNotNull())
    )
    rows = per_match.join(dated, "match_id", "inner")
    order = [F.col("match_date").asc(), F.col("kick_off").asc_nulls_first(), F.col("match_id").asc()]
    rolled = trailing_sums(rows, "player_id", order, ["goals", "shots"], length, count_col="window_matches")
    return rolled.select(
        "player_id",
        "match_id",
        "match_date",
        "goals",
        "shots",
        F.col("goals_trailing").alias("form_goals"),
        F.col("shots_trailing").alias("form_shots"),
        F.col("window_matches").cast("int").alias("window_matches"),
    )
