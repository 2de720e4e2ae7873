"""Team graph and sequential team ratings.

Elo ratings are a recurrence: a match's update depends on both teams'
ratings after their previous matches. Teams that never meet, directly or
through a chain of opponents, never influence each other, so matches are
grouped by the connected component of their teams and each component is
replayed in date order by one ``applyInPandas`` call. Only the narrow
per-match columns (teams, scores, order keys) travel to that task, never
event rows, and components are processed in parallel.
"""

from __future__ import annotations

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from matchlake.functions.dates import parse_date
from matchlake.operators.dedupe import latest_deliveries
from matchlake.operators.graph import connected_components, undirected_edges

START_RATING = 1500.0
K_FACTOR = 20.0


def team_connected_groups(matches: DataFrame) -> DataFrame:
    """Each team with the smallest team name of its component and the component's size."""
    teams = matches.select(F.explode(F.array("home_team", "away_team")).alias("vertex")).where(
        F.col("vertex").isNotNull()
    )
    edges = undirected_edges(matches, "home_team", "away_team")
    comp = connected_components(teams, edges)
    sizes = comp.groupBy("component").agg(F.count(F.lit(1)).alias("group_size"))
    return comp.join(sizes, "component").select(
        F.col("vertex").alias("team"), F.col("component").alias("group"), "group_size"
    )


def rated_matches(matches: DataFrame) -> DataFrame:
    """Latest deliveries with both scores and a valid date, in replay order columns."""
    m = latest_deliveries(matches).withColumn("d", parse_date(F.col("match_date")))
    return m.where(
        F.col("home_score").isNotNull() & F.col("away_score").isNotNull() & F.col("d").isNotNull()
    ).select("match_id", "d", "kick_off", "home_team", "away_team", "home_score", "away_score")


def _with_components(m: DataFrame) -> DataFrame:
    edges = undirected_edges(m, "home_team", "away_team")
    teams = m.select(F.explode(F.array("home_team", "away_team")).alias("vertex"))
    comp = connected_components(teams, edges)
    c = comp.select(F.col("vertex").alias("home_team"), "component")
    return m.join(c, "home_team")


REPLAY_SCHEMA = (
    "match_id bigint, home_team string, away_team string, home_before double, away_before double, "
    "home_after double, away_after double, home_played bigint, away_played bigint, "
    "home_points_before double, away_points_before double, home_gd_before double, away_gd_before double, "
    "home_shots_before double, away_shots_before double"
)


def _replay(pdf: pd.DataFrame) -> pd.DataFrame:
    """Replay one component's matches in order, keeping pre- and post-match state."""
    pdf = pdf.assign(_ko=pdf["kick_off"].fillna(""), _has_ko=pdf["kick_off"].notna())
    pdf = pdf.sort_values(["d", "_has_ko", "_ko", "match_id"], kind="mergesort")
    rating: dict[str, float] = {}
    played: dict[str, int] = {}
    pts: dict[str, float] = {}
    gd: dict[str, float] = {}
    shots: dict[str, float] = {}
    rows = []
    for r in pdf.itertuples(index=False):
        h, a = r.home_team, r.away_team
        rh, ra = rating.get(h, START_RATING), rating.get(a, START_RATING)
        ph, pa = played.get(h, 0), played.get(a, 0)
        mean_pts_h = pts.get(h, 0.0) / ph if ph else 0.0
        mean_pts_a = pts.get(a, 0.0) / pa if pa else 0.0
        mean_gd_h = gd.get(h, 0.0) / ph if ph else 0.0
        mean_gd_a = gd.get(a, 0.0) / pa if pa else 0.0
        mean_sh_h = shots.get(h, 0.0) / ph if ph else 0.0
        mean_sh_a = shots.get(a, 0.0) / pa if pa else 0.0
        shots[h] = shots.get(h, 0.0) + float(r.home_shots)
        shots[a] = shots.get(a, 0.0) + float(r.away_shots)
        expected = 1.0 / (1.0 + 10.0 ** ((ra - rh) / 400.0))
        hs, as_ = int(r.home_score), int(r.away_score)
        score = 1.0 if hs > as_ else 0.5 if hs == as_ else 0.0
        delta = K_FACTOR * (score - expected)
        rating[h], rating[a] = rh + delta, ra - delta
        played[h], played[a] = ph + 1, pa + 1
        pts[h] = pts.get(h, 0.0) + (3 if hs > as_ else 1 if hs == as_ else 0)
        pts[a] = pts.get(a, 0.0) + (3 if as_ > hs else 1 if hs == as_ else 0)
        gd[h] = gd.get(h, 0.0) + hs - as_
        gd[a] = gd.get(a, 0.0) + as_ - hs
        rows.append(
            (
                r.match_id, h, a, rh, ra, rating[h], rating[a], ph, pa,
                mean_pts_h, mean_pts_a, mean_gd_h, mean_gd_a, mean_sh_h, mean_sh_a,
            )
        )
    return pd.DataFrame(rows, columns=[c.split()[0] for c in REPLAY_SCHEMA.split(", ")])


def replay_matches(matches: DataFrame, shots: DataFrame | None = None) -> DataFrame:
    """Per rated match: both teams' ratings and form before and after it.

    ``shots`` optionally gives (match_id, team, shots) from the event feed so
    that the replay also tracks each team's mean shots in earlier matches.
    """
    m = _with_components(rated_matches(matches))
    if shots is None:
        m = m.withColumn("home_shots", F.lit(0)).withColumn("away_shots", F.lit(0))
    else:
        hs = shots.select("match_id", F.col("team").alias("home_team"), F.col("shots").alias("home_shots"))
        as_ = shots.select("match_id", F.col("team").alias("away_team"), F.col("shots").alias("away_shots"))
        m = m.join(hs, ["match_id", "home_team"], "left").join(as_, ["match_id", "away_team"], "left")
        m = m.fillna(0, ["home_shots", "away_shots"])
    return m.groupBy("component").applyInPandas(_replay, REPLAY_SCHEMA)


def team_elo_ratings(matches: DataFrame) -> DataFrame:
    """Each team's Elo rating after its last match and its number of matches."""
    replay = replay_matches(matches)
    sides = replay.select(
        F.inline(
            F.array(
                F.struct(
                    F.col("home_team").alias("team"),
                    F.col("home_after").alias("rating"),
                    F.col("home_played").alias("before"),
                ),
                F.struct(
                    F.col("away_team").alias("team"),
                    F.col("away_after").alias("rating"),
                    F.col("away_played").alias("before"),
                ),
            )
        )
    )
    # The side with the most earlier matches is the team's last match.
    last = sides.groupBy("team").agg(
        F.max_by("rating", "before").alias("rating"), (F.max("before") + 1).alias("matches")
    )
    return last.select("team", "rating", F.col("matches").cast("bigint").alias("matches"))
