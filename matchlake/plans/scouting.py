"""Comparing players by how they play: profiles, nearest players, ranks by position."""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce
from operator import add

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from matchlake import schemas
from matchlake.session import ensure_checkpoint_dir

MEASURES = schemas.PLAYER_MEASURES


def one_row_per_player(player_fact: DataFrame) -> DataFrame:
    """Each player id once, under its smallest name; rows of one id carry equal counts."""
    return player_fact.groupBy("player_id").agg(
        F.min("player").alias("player"), *[F.max(m).alias(m) for m in MEASURES]
    )


def playing_profiles(player_fact: DataFrame) -> DataFrame:
    """(player_id, player, profile): the measures as shares of their sum, standardised over all players.

    Players without any counted action have no profile. A measure that is the
    same for everyone says nothing and becomes 0.
    """
    players = one_row_per_player(player_fact)
    total = reduce(add, [F.col(m) for m in MEASURES])
    shares = players.where(total > 0).select("player_id", "player", *[(F.col(m) / total).alias(m) for m in MEASURES])
    ensure_checkpoint_dir(player_fact.sparkSession)
    shares = shares.checkpoint()  # read twice; a row per player, made from all events
    spread = shares.agg(
        *[F.avg(m).alias(f"{m}_mean") for m in MEASURES],
        *[F.when(F.max(m) > F.min(m), F.stddev_pop(m)).alias(f"{m}_spread") for m in MEASURES],
    )
    standard = [
        F.coalesce((F.col(m) - F.col(f"{m}_mean")) / F.col(f"{m}_spread"), F.lit(0.0)) for m in MEASURES
    ]
    # One row of means and spreads meets every player.
    return shares.join(F.broadcast(spread)).select("player_id", "player", F.array(*standard).alias("profile"))


def similar_players(player_fact: DataFrame, players: Sequence[int], k: int = 10) -> DataFrame:
    """The ``k`` players whose profiles are nearest to each chosen player's, ties to the smaller id.

    The chosen players are a short list, so each partition of profiles is
    compared with all of them and passes on its ``k`` nearest only.
    """
    chosen_ids = sorted({int(p) for p in players if p is not None})
    profiles = playing_profiles(player_fact)
    ensure_checkpoint_dir(profiles.sparkSession)
    profiles = profiles.checkpoint()
    chosen = profiles.where(F.col("player_id").isin(chosen_ids)).select(
        F.col("player_id").alias("chosen_id"), F.col("profile").alias("chosen_profile")
    )
    squares = F.zip_with("profile", "chosen_profile", lambda a, b: (a - b) * (a - b))
    distance = F.sqrt(F.aggregate(squares, F.lit(0.0), lambda total, s: total + s))
    nearest = Window.partitionBy("chosen_id").orderBy("distance", "player_id")
    return (
        profiles.join(F.broadcast(chosen), F.col("player_id") != F.col("chosen_id"))
        .withColumn("distance", distance)
        .withColumn("rank", F.row_number().over(nearest))
        .where(F.col("rank") <= k)
        .select(
            F.col("chosen_id").alias("player_id"),
            "rank",
            F.col("player_id").alias("similar_player_id"),
            F.col("player").alias("similar_player"),
            "distance",
        )
    )


def positions_and_matches(event_fact: DataFrame) -> DataFrame:
    """Per player: the position most of their events name (ties to the smallest text) and their matches.

    Players without any position are left out.
    """
    per_match = event_fact.groupBy("player_id", "match_id", "position").agg(F.count(F.lit(1)).alias("n"))
    ensure_checkpoint_dir(event_fact.sparkSession)
    per_match = per_match.checkpoint()  # read twice; a row per player, match and position
    usual = (
        per_match.where(F.col("position").isNotNull())
        .groupBy("player_id", "position")
        .agg(F.sum("n").alias("n"))
        .groupBy("player_id")
        .agg(F.min_by("position", F.struct((-F.col("n")).alias("n"), "position")).alias("position"))
    )
    played = per_match.groupBy("player_id").agg(F.count_distinct("match_id").alias("matches"))
    return usual.join(played, "player_id")


def scouting_report(event_fact: DataFrame, player_fact: DataFrame) -> DataFrame:
    """Per player and measure: the value per match and the share of the position's players below it.

    Players are first counted by value, so ranking a position looks at its
    distinct values and not at all of its players.
    """
    long = (
        one_row_per_player(player_fact)
        .join(positions_and_matches(event_fact), "player_id")
        .select(
            "player_id",
            "player",
            "position",
            "matches",
            F.inline(F.array(*[F.struct(F.lit(m).alias("measure"), F.col(m).alias("value")) for m in MEASURES])),
        )
        .withColumn("per_match", F.col("value") / F.col("matches"))
        .checkpoint()
    )
    group = ["position", "measure"]
    below = Window.partitionBy(*group).orderBy("per_match").rowsBetween(Window.unboundedPreceding, -1)
    ranked = (
        long.groupBy(*group, "per_match")
        .agg(F.count(F.lit(1)).alias("n"))
        .withColumn("percentile", 100 * F.coalesce(F.sum("n").over(below), F.lit(0)) / F.sum("n").over(Window.partitionBy(*group)))
        .drop("n")
    )
    return long.join(ranked, [*group, "per_match"]).select(
        "player_id", "measure", "player", "position", "matches", "per_match", "percentile"
    )
