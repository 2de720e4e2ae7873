"""Questions that need an event's id, half and end point, which only the newer event format has.

Every event counts once, at its latest delivery. The feed is reduced to counts
by Spark before anything is solved: a pitch has 96 cells whatever the number of
events, and a team's passing has one row per pair of its players.
"""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from matchlake.operators.dedupe import latest_per_key
from matchlake.session import ensure_checkpoint_dir

PITCH = (120, 80)
CELL = 10
CELLS = (PITCH[0] // CELL) * (PITCH[1] // CELL)


def latest_events(detailed: DataFrame) -> DataFrame:
    """Each event id once, at its latest delivery."""
    return latest_per_key(detailed, ["event_id"], "ingested_at")


# Threat: what moving the ball is worth -------------------------------------


def pitch_cell(point: Column) -> Column:
    """Number of the square cell a point lies in, counted along the pitch first.

    Points on the far edges or outside belong to the nearest cell; a point
    without two finite leading numbers has none.
    """
    places = []
    for i, length in enumerate(PITCH):
        inside = F.least(F.greatest(F.get(point, i), F.lit(0.0)), F.lit(float(length)))
        places.append(F.least(F.floor(inside / CELL), F.lit(length // CELL - 1)))
    finite = [F.abs(F.get(point, i)) < F.lit(float("inf")) for i in range(2)]
    return F.when(finite[0] & finite[1], places[1] * (PITCH[0] // CELL) + places[0]).cast("int")


def ball_paths(detailed: DataFrame) -> DataFrame:
    """Shots and moves counted by player, start cell and, for completed moves, end cell.

    One row holds ``actions`` and the ``goals`` among them. Its ``end`` is null
    for shots and for moves that were not completed.
    """
    shot = F.col("type") == "Shot"
    start, end = pitch_cell(F.col("location")), pitch_cell(F.col("end_location"))
    acts = latest_events(detailed).where(F.col("type").isin("Shot", "Pass", "Carry"))
    acts = acts.where(start.isNotNull() & (shot | end.isNotNull()))
    return acts.groupBy(
        F.col("player_id").try_cast("bigint").alias("player_id"),
        start.alias("start"),
        F.when(~shot & F.col("pass_outcome").isNull(), end).alias("end"),
    ).agg(F.count(F.lit(1)).alias("actions"), F.count_if(shot & (F.col("shot_outcome") == "Goal")).alias("goals"))


def scoring_chances(actions: np.ndarray, goals: np.ndarray, moves: np.ndarray) -> np.ndarray:
    """Per cell, the chance that play from there ends in a goal.

    A cell's value is (goals + the values its completed moves lead to) /
    actions. Cells from which no chain of moves leads to a goal are worth 0;
    among the others every chain can end, so the equations have one solution.
    It is refined with residuals of higher precision until it no longer improves.
    """
    values = np.zeros(len(actions))
    leads = goals > 0
    while True:
        more = leads | (moves[:, leads].sum(axis=1) > 0)
        if (more == leads).all():
            break
        leads = more
    at = np.flatnonzero(leads)
    if len(at) == 0:
        return values
    system = np.diag(actions[at]) - moves[np.ix_(at, at)]
    exact = system.astype(np.longdouble)
    found = np.linalg.solve(system, goals[at]).astype(np.longdouble)
    for _ in range(3):
        found += np.linalg.solve(system, (goals[at] - exact @ found).astype(float))
    values[at] = found
    return values


def cell_value_table(spark: SparkSession, paths: DataFrame) -> DataFrame:
    """The value of each of the pitch's cells, with the counts it follows from."""
    actions, goals, moves = np.zeros(CELLS), np.zeros(CELLS), np.zeros((CELLS, CELLS))
    # At most one row per pair of cells, however many events were played.
    for r in paths.groupBy("start", "end").agg(F.sum("actions").alias("n"), F.sum("goals").alias("goals")).collect():
        actions[r["start"]] += r["n"]
        goals[r["start"]] += r["goals"]
        if r["end"] is not None:
            moves[r["start"], r["end"]] += r["n"]
    values = scoring_chances(actions, goals, moves)
    along = PITCH[0] // CELL
    rows = [
        (c, CELL * (c % along), CELL * (c // along), int(actions[c]), int(goals[c]), float(values[c])) for c in range(CELLS)
    ]
    return spark.createDataFrame(rows, "cell int, x_from int, y_from int, actions bigint, goals bigint, value double")


def player_threat_added(detailed: DataFrame, store: Callable[[DataFrame], DataFrame]) -> DataFrame:
    """Per player: completed passes and carries, and how much they raised the chance of a goal.

    ``store`` writes the cell values as a table and returns it as read back.
    Moves that lower the chance add nothing.
    """
    ensure_checkpoint_dir(detailed.sparkSession)
    paths = ball_paths(detailed).checkpoint()
    cells = store(cell_value_table(detailed.sparkSession, paths)).select("cell", "value")
    starts = F.broadcast(cells.toDF("start", "from_value"))
    ends = F.broadcast(cells.toDF("end", "to_value"))
    gain = F.greatest(F.col("to_value") - F.col("from_value"), F.lit(0.0))
    return (
        paths.where(F.col("player_id").isNotNull() & F.col("end").isNotNull())
        .join(starts, "start")
        .join(ends, "end")
        .groupBy("player_id")
        .agg(F.sum("actions").alias("moves"), F.sum(F.col("actions") * gain).alias("threat"))
    )


# Passing networks ------------------------------------------------------------

DAMPING = 0.85


def pass_links(detailed: DataFrame) -> DataFrame:
    """How often each player of a team passed to each other one.

    A completed pass is a link when the team's next event in the same half is
    another player receiving the ball.
    """
    turn = Window.partitionBy("match_id", "period", "team").orderBy("timestamp", "event_id")
    player = F.col("player_id").try_cast("bigint")
    following = latest_events(detailed).select(
        "team",
        player.alias("passer"),
        ((F.col("type") == "Pass") & F.col("pass_outcome").isNull()).alias("passed"),
        F.lead("type").over(turn).alias("next_type"),
        F.lead(player).over(turn).alias("receiver"),
    )
    links = following.where(
        F.col("passed") & (F.col("next_type") == "Ball Receipt*") & (F.col("passer") != F.col("receiver"))
    )
    return links.groupBy("team", "passer", "receiver").agg(F.count(F.lit(1)).alias("links"))


def _influences(links: pd.DataFrame) -> pd.DataFrame:
    """Influence of every player of one team, from one row per pair of its players."""
    players, places = np.unique(np.concatenate([links["passer"], links["receiver"]]), return_inverse=True)
    n = len(players)
    giver, taker = places[: len(links)], places[len(links) :]
    count = links["links"].to_numpy(dtype=float)
    given = np.bincount(giver, count, n)
    share = count / given[giver]
    now = np.full(n, 1 / n)
    while True:
        handed = np.bincount(taker, now[giver] * share, n) + now[given == 0].sum() / n
        new = (1 - DAMPING) / n + DAMPING * handed
        moved = np.abs(new - now).sum()
        now = new
        if moved < 1e-14 * n:
            break
    return pd.DataFrame(
        {
            "team": [links["team"].iloc[0]] * n,
            "player_id": players,
            "given": given.astype("int64"),
            "received": np.bincount(taker, count, n).astype("int64"),
            "influence": now / now.sum(),
        }
    )


def pass_network(links: DataFrame) -> DataFrame:
    """Per team and player: links given and received, and the player's influence.

    Influence is the long-run share of the ball a player sees when it follows
    the team's links and is now and then handed to anyone. Teams are solved in
    parallel; a task holds the pairs of players of one team, never its events.
    """
    return links.groupBy("team").applyInPandas(
        _influences, "team string, player_id bigint, given bigint, received bigint, influence double"
    )


# Play while leading, level or trailing ------------------------------------


def play_by_score_state(detailed: DataFrame) -> DataFrame:
    """Per team and state of the score: passes, shots and goals of the team and of its opponents.

    The score changes only at goals, so a match is first cut into stretches
    that end with a goal, and its events are counted by stretch and team. Only
    those few rows are looked at from each team's side.
    """
    goal = (F.col("shot_outcome") == "Goal").cast("int")
    played = Window.partitionBy("match_id").orderBy("period", "timestamp", "event_id")
    stretches = (
        latest_events(detailed)
        .select(
            "match_id",
            "team",
            "type",
            F.coalesce(goal, F.lit(0)).alias("goal"),
            F.coalesce(F.sum(goal).over(played.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)).alias("stretch"),
        )
        .groupBy("match_id", "stretch", "team")
        .agg(
            F.count_if(F.col("type") == "Pass").alias("passes"),
            F.count_if(F.col("type") == "Shot").alias("shots"),
            F.sum("goal").alias("goals"),
        )
    )
    whole_match = Window.partitionBy("match_id")
    sides = stretches.withColumn("sides", F.collect_set("team").over(whole_match)).withColumn("side", F.explode("sides"))
    own = F.col("team") == F.col("side")
    counts = ["passes", "shots", "goals"]
    per_stretch = sides.groupBy("match_id", "side", "stretch").agg(
        *[F.sum(F.when(own, F.col(c)).otherwise(0)).alias(c) for c in counts],
        *[F.sum(F.when(own, 0).otherwise(F.col(c))).alias(f"opponent_{c}") for c in counts],
    )
    before = Window.partitionBy("match_id", "side").orderBy("stretch").rowsBetween(Window.unboundedPreceding, -1)
    lead = F.coalesce(F.sum(F.col("goals") - F.col("opponent_goals")).over(before), F.lit(0))
    state = F.when(lead > 0, "leading").when(lead < 0, "trailing").otherwise("level")
    all_counts = counts + [f"opponent_{c}" for c in counts]
    return (
        per_stretch.withColumn("state", state)
        .groupBy("side", "state", "match_id")
        .agg(*[F.sum(c).alias(c) for c in all_counts])
        .groupBy(F.col("side").alias("team"), "state")
        .agg(F.count(F.lit(1)).alias("matches"), *[F.sum(c).alias(c) for c in all_counts])
    )
