"""Dashboard questions over the player fact and the team dimension."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from matchlake import schemas

DEFAULT_PLAYERS = (5000, 5001, 5002)
DEFAULT_TEAM_IDS = (777,)


def compare_players(player_fact: DataFrame, players: Sequence[int] = DEFAULT_PLAYERS) -> DataFrame:
    """The player fact rows of the chosen player ids, side by side."""
    ids = [int(p) for p in players if p is not None]
    return player_fact.where(F.col("player_id").isin(ids))


def player_overview(player_fact: DataFrame) -> DataFrame:
    """Per measure: its total over player ids and the leading player.

    Rows of one player id carry equal counts, so the fact is first reduced to
    one row per id (its smallest name). The leader is the largest value, ties
    to the smallest id, found with a map-side combined ``min_by``.
    """
    per_id = player_fact.groupBy("player_id").agg(
        F.min("player").alias("player"), *[F.max(m).alias(m) for m in schemas.PLAYER_MEASURES]
    )
    long = per_id.select(
        "player_id",
        "player",
        F.inline(
            F.array(
                *[F.struct(F.lit(m).alias("measure"), F.col(m).alias("value")) for m in schemas.PLAYER_MEASURES]
            )
        ),
    )
    leader = F.min_by(
        F.struct("player_id", "player", "value"), F.struct((-F.col("value")).alias("v"), F.col("player_id"))
    )
    out = long.groupBy("measure").agg(F.sum("value").alias("total"), leader.alias("leader"))
    return out.select(
        "measure",
        "total",
        F.col("leader.player_id").cast("int").alias("leader_player_id"),
        F.col("leader.player").alias("leader_player"),
        F.col("leader.value").alias("leader_value"),
    )


def dimension_lookup_by_ids(team_dim: DataFrame, ids: Sequence[int] = DEFAULT_TEAM_IDS) -> DataFrame:
    """Team dimension rows whose id is in ``ids``; a null id matches nothing."""
    wanted = sorted({int(i) for i in ids if i is not None})
    return team_dim.where(F.col("team_id").isin(wanted))
