"""Questions answered from the match feed at each match's latest delivery."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from matchlake.functions.dates import parse_date
from matchlake.functions.football import GROUP_STAGE, points, side_outcome
from matchlake.operators.dedupe import latest_deliveries, smallest_per_key
from matchlake.operators.rolling import trailing_sums
from matchlake.sources.feeds import feed_events

SEASON = ["competition_id", "season_id"]


def both_scored(df: DataFrame) -> DataFrame:
    return df.where(F.col("home_score").isNotNull() & F.col("away_score").isNotNull())


def match_sides(matches: DataFrame, *extra: str) -> DataFrame:
    """Two rows per match, one per side: team, opponent, own and other score, manager.

    ``extra`` columns of the match are carried onto both rows.
    """
    home = F.struct(
        F.lit("home").alias("side"),
        F.col("home_team").alias("team"),
        F.col("away_team").alias("opponent"),
        F.col("home_score").alias("own"),
        F.col("away_score").alias("other"),
        F.col("home_managers").alias("manager"),
    )
    away = F.struct(
        F.lit("away").alias("side"),
        F.col("away_team").alias("team"),
        F.col("home_team").alias("opponent"),
        F.col("away_score").alias("own"),
        F.col("home_score").alias("other"),
        F.col("away_managers").alias("manager"),
    )
    return matches.select(*extra, F.inline(F.array(home, away)))


def tournament_totals(matches: DataFrame) -> DataFrame:
    """Matches played and goals scored per competition season."""
    m = latest_deliveries(matches)
    known = F.col("home_score").isNotNull() & F.col("away_score").isNotNull()
    return m.groupBy(*SEASON).agg(
        F.count(F.lit(1)).alias("matches"),
        F.coalesce(
            F.sum(F.when(known, F.col("home_score") + F.col("away_score"))), F.lit(0)
        ).alias("goals"),
        F.count_if(~known).alias("unscored_matches"),
    )


def top_scoring_teams(matches: DataFrame, k: int = 5) -> DataFrame:
    """The k teams with most goals in each season; ties go to the smaller name."""
    sides = match_sides(latest_deliveries(matches), *SEASON)
    per_team = sides.groupBy(*SEASON, "team").agg(
        F.sum(F.coalesce(F.col("own"), F.lit(0))).alias("goals"),
        F.count(F.lit(1)).alias("matches"),
    )
    w = Window.partitionBy(*SEASON).orderBy(F.col("goals").desc(), F.col("team").asc())
    ranked = per_team.withColumn("rank", F.row_number().over(w)).where(F.col("rank") <= k)
    return ranked.select(*SEASON, "rank", "team", "goals", "matches")


def team_summary(matches: DataFrame) -> DataFrame:
    """Played, won, drawn, lost, goals for and against per team over all matches."""
    sides = match_sides(latest_deliveries(matches))
    won = F.count_if(F.col("own") > F.col("other"))
    lost = F.count_if(F.col("own") < F.col("other"))
    played = F.count(F.lit(1))
    return sides.groupBy("team").agg(
        played.alias("played"),
        won.alias("won"),
        (played - won - lost).alias("drawn"),
        lost.alias("lost"),
        F.coalesce(F.sum("own"), F.lit(0)).cast("bigint").alias("goals_for"),
        F.coalesce(F.sum("other"), F.lit(0)).cast("bigint").alias("goals_against"),
    )


def league_table(matches: DataFrame) -> DataFrame:
    """Group-stage standings per season, positions from 1 without gaps."""
    m = both_scored(latest_deliveries(matches)).where(F.col("competition_stage") == GROUP_STAGE)
    sides = match_sides(m, *SEASON).withColumn("outcome", side_outcome(F.col("own"), F.col("other")))
    table = sides.groupBy(*SEASON, "team").agg(
        F.count(F.lit(1)).alias("played"),
        F.count_if(F.col("outcome") == "W").alias("won"),
        F.count_if(F.col("outcome") == "D").alias("drawn"),
        F.count_if(F.col("outcome") == "L").alias("lost"),
        F.sum("own").alias("goals_for"),
        F.sum("other").alias("goals_against"),
    )
    table = table.withColumn("goal_difference", F.col("goals_for") - F.col("goals_against"))
    table = table.withColumn("points", 3 * F.col("won") + F.col("drawn"))
    w = Window.partitionBy(*SEASON).orderBy(
        F.col("points").desc(),
        F.col("goal_difference").desc(),
        F.col("goals_for").desc(),
        F.col("team").asc(),
    )
    return table.select(
        *SEASON,
        F.row_number().over(w).cast("int").alias("position"),
        "team",
        "played",
        "won",
        "drawn",
        "lost",
        "goals_for",
        "goals_against",
        "goal_difference",
        "points",
    )


def head_to_head(matches: DataFrame) -> DataFrame:
    """Record of every unordered pair of teams that met."""
    m = both_scored(latest_deliveries(matches)).where(F.col("home_team") != F.col("away_team"))
    a = F.least("home_team", "away_team")
    home_is_a = F.col("home_team") == a
    a_goals = F.when(home_is_a, F.col("home_score")).otherwise(F.col("away_score"))
    b_goals = F.when(home_is_a, F.col("away_score")).otherwise(F.col("home_score"))
    pairs = m.select(
        a.alias("team_a"),
        F.greatest("home_team", "away_team").alias("team_b"),
        a_goals.alias("ga"),
        b_goals.alias("gb"),
    )
    return pairs.groupBy("team_a", "team_b").agg(
        F.count(F.lit(1)).alias("matches"),
        F.count_if(F.col("ga") > F.col("gb")).alias("team_a_wins"),
        F.count_if(F.col("ga") < F.col("gb")).alias("team_b_wins"),
        F.count_if(F.col("ga") == F.col("gb")).alias("draws"),
        F.sum("ga").alias("team_a_goals"),
        F.sum("gb").alias("team_b_goals"),
    )


def manager_records(matches: DataFrame) -> DataFrame:
    """Won, drawn and lost per manager text over home and away matches."""
    sides = match_sides(both_scored(latest_deliveries(matches))).where(F.col("manager").isNotNull())
    won = F.count_if(F.col("own") > F.col("other"))
    lost = F.count_if(F.col("own") < F.col("other"))
    return sides.groupBy("manager").agg(
        F.count(F.lit(1)).alias("matches"),
        won.alias("won"),
        F.count_if(F.col("own") == F.col("other")).alias("drawn"),
        lost.alias("lost"),
    )


def stadium_goal_rates(matches: DataFrame) -> DataFrame:
    """Matches, goals and goals per match at each stadium text."""
    m = both_scored(latest_deliveries(matches)).where(F.col("stadium").isNotNull())
    goals = F.sum(F.col("home_score") + F.col("away_score"))
    n = F.count(F.lit(1))
    return m.groupBy("stadium").agg(
        n.alias("matches"),
        goals.alias("goals"),
        (goals / n).alias("goals_per_match"),
        F.count_if(F.col("home_score") > F.col("away_score")).alias("home_wins"),
    )


def tournament_date_span(matches: DataFrame) -> DataFrame:
    """First and last valid match date, span and match days per season."""
    m = latest_deliveries(matches).withColumn("d", parse_date(F.col("match_date")))
    m = m.where(F.col("d").isNotNull())
    return m.groupBy(*SEASON).agg(
        F.min("d").alias("first_date"),
        F.max("d").alias("last_date"),
        (F.datediff(F.max("d"), F.min("d")) + 1).cast("int").alias("days"),
        F.count_distinct("d").alias("match_days"),
    )


FORM_LENGTH = 5


def team_form_rolling(matches: DataFrame, length: int = FORM_LENGTH) -> DataFrame:
    """Each side's result and its points over its last ``length`` matches.

    A team can play a large share of all matches, so the rolling sum uses
    ``trailing_sums`` (a distributed sort and an equi-join on the team's
    match position) rather than a window partitioned by team.
    """
    m = both_scored(latest_deliveries(matches)).withColumn("d", parse_date(F.col("match_date")))
    m = m.where(F.col("d").isNotNull())
    sides = match_sides(m, "match_id", "d", "kick_off").withColumn(
        "result", side_outcome(F.col("own"), F.col("other"))
    )
    sides = sides.select(
        "team", "match_id", "d", "kick_off", "result", points(F.col("result")).alias("points")
    )
    order = [
        F.col("d").asc(),
        F.col("kick_off").asc_nulls_first(),
        F.col("match_id").asc(),
        F.col("result").asc(),
    ]
    rolled = trailing_sums(sides, "team", order, ["points"], length, count_col="window_matches")
    return rolled.select(
        "team",
        "match_id",
        F.col("d").alias("match_date"),
        "result",
        F.col("points").cast("int").alias("points"),
        F.col("points_trailing").cast("int").alias("form_points"),
        F.col("window_matches").cast("int").alias("window_matches"),
    )


def matches_without_events(matches: DataFrame, events: DataFrame) -> DataFrame:
    """Latest deliveries of matches that no event row names."""
    seen = events.select("match_id").distinct()
    return latest_deliveries(matches).join(seen, "match_id", "left_anti").select(
        "match_id", "match_date", "home_team", "away_team"
    )


def season_summary(matches: DataFrame, events: DataFrame) -> DataFrame:
    """Per competition season: matches, teams, players, events, goals per match, level knockouts.

    Matches are taken at their latest delivery; events are the distinct feed
    events of those matches. ``level_knockout_share`` is the share of scored
    knockout matches that ended level, the ones a shoot-out would decide.
    """
    m = latest_deliveries(matches)
    scored = F.col("home_score").isNotNull() & F.col("away_score").isNotNull()
    knockout = F.col("competition_stage") != GROUP_STAGE
    per_match = m.groupBy(*SEASON).agg(
        F.count(F.lit(1)).alias("matches"),
        F.count_if(scored).alias("scored_matches"),
        F.sum(F.when(scored, F.col("home_score") + F.col("away_score"))).alias("goals"),
        F.count_if(scored & knockout).alias("knockouts"),
        F.count_if(scored & knockout & (F.col("home_score") == F.col("away_score"))).alias("level"),
    )
    teams = (
        match_sides(m, *SEASON)
        .groupBy(*SEASON)
        .agg(F.count_distinct("team").alias("teams"))
    )
    ev = feed_events(events, keep=["match_id", "player_id"])
    per_event = ev.join(m.select("match_id", *SEASON), "match_id", "inner").groupBy(*SEASON).agg(
        F.count(F.lit(1)).alias("events"), F.count_distinct("player_id").alias("players")
    )
    out = per_match.join(teams, SEASON, "left").join(per_event, SEASON, "left")
    return out.select(
        *SEASON,
        "matches",
        "teams",
        F.coalesce("players", F.lit(0)).alias("players"),
        F.coalesce("events", F.lit(0)).alias("events"),
        F.try_divide(F.coalesce("goals", F.lit(0)), F.col("scored_matches")).cast("double").alias("goals_per_match"),
        F.try_divide(F.col("level"), F.col("knockouts")).cast("double").alias("level_knockout_share"),
    )


def match_history(matches: DataFrame) -> DataFrame:
    """Every version of a match record with the time it was valid.

    Deliveries of a match in order of ``last_updated`` form one version as long
    as nothing else changes; a value that returns after a change starts a new
    one. ``valid_to`` is exclusive and null for the current version. Repeats of
    a delivery and the order of the rows make no difference.
    """
    deliveries = smallest_per_key(matches, ["match_id", "last_updated"])
    values = [c for c in matches.columns if c not in ("match_id", "last_updated")]
    record = F.struct(*values)
    in_time = Window.partitionBy("match_id").orderBy("last_updated")
    starts = deliveries.withColumn("__before", F.lag(record).over(in_time)).where(
        F.col("__before").isNull() | ~record.eqNullSafe(F.col("__before"))
    )
    return starts.select(
        "match_id",
        F.row_number().over(in_time).alias("version"),
        F.col("last_updated").alias("valid_from"),
        F.lead("last_updated").over(in_time).alias("valid_to"),
        *values,
    )
