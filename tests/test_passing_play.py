from datetime import datetime

import numpy as np
import pytest
from pyspark.sql import functions as F

from matchlake.plans import passing_play as play

from .helpers import detailed_df


def test_cells_of_the_pitch(spark):
    points = {(0.0, 0.0): 0, (9.9, 10.0): 12, (120.0, 80.0): 95, (-3.0, 81.0): 84, (130.0, 5.0): 11}
    rows = [(list(p), cell) for p, cell in points.items()]
    rows += [(None, None), ([], None), ([1.0], None), ([1.0, None], None), ([float("nan"), 1.0], None), ([1.0, float("inf")], None)]
    df = spark.createDataFrame(rows, "point array<double>, want int")
    assert [r[0] for r in df.select(play.pitch_cell(F.col("point"))).collect()] == [cell for _, cell in rows]


def test_values_equal_repeated_substitution():
    rng = np.random.default_rng(5)
    for _ in range(20):
        moves = rng.integers(0, 6, (6, 6)).astype(float)
        moves[4:, :4] = 0  # play in the last two cells never leaves them
        goals = np.array([3.0, 0, 0, 1, 0, 0])
        lost = np.array([2.0, 1, 0, 4, 0, 0])  # the last cells never lose the ball either
        actions = moves.sum(axis=1) + goals + lost
        found = play.scoring_chances(actions, goals, moves)
        values = np.zeros(6)
        for _ in range(20_000):
            values = (goals + moves @ values) / np.maximum(actions, 1)
        assert np.abs(found - values).max() < 1e-9
        assert (found[4:] == 0).all()


def test_threat_of_a_small_match(spark):
    near, far, mid = [115.0, 40.0], [5.0, 5.0], [65.0, 45.0]
    rows = [
        # Near goal: one goal and three missed shots, so the cell is worth a quarter.
        *[dict(type="Shot", location=near, shot_outcome=o, player_id=9.0) for o in ("Goal", "Saved", "Off T", "Post")],
        # Midfield: one ball arrives near goal, one is lost: worth an eighth.
        dict(location=mid, end_location=near, player_id=7.0),
        dict(location=mid, end_location=near, player_id=7.0, pass_outcome="Incomplete"),
        # From the back everything arrives in midfield: an eighth too, so moving on gains nothing.
        dict(type="Carry", location=far, end_location=mid, player_id=7.0),
        # Counts for nobody, and one without an end point doesn't count at all.
        dict(location=far, end_location=mid, player_id=None),
        dict(location=mid, end_location=None, player_id=7.0),
        # An event delivered again with another end counts there, once.
        dict(event_id=50, location=near, end_location=mid, player_id=3.0),
        dict(event_id=50, location=far, end_location=mid, player_id=3.0, ingested_at=datetime(2026, 2, 1)),
    ]
    tables = []
    out = play.player_threat_added(detailed_df(spark, rows), lambda cells: tables.append(cells) or cells)
    assert {r["player_id"]: (r["moves"], pytest.approx(r["threat"])) for r in out.collect()} == {7: (2, 0.125), 3: (1, 0.0)}
    assert {r["value"] for r in tables[0].collect()} == {0.0, 0.125, 0.25}


def _pass(giver, taker, **kw):
    return [dict(player_id=giver, **kw), dict(type="Ball Receipt*", player_id=taker, **kw)]


def test_links_need_the_next_event_of_the_team_to_receive(spark):
    rows = [
        *_pass(1.0, 2.0),
        *_pass(1.0, 1.0),  # to themselves
        *_pass(1.0, None),
        dict(player_id=1.0, pass_outcome="Out"),
        dict(type="Ball Receipt*", player_id=2.0),
        dict(player_id=2.0),
        dict(type="Pressure", team="B", player_id=8.0),  # the other team's events don't come between
        dict(type="Ball Receipt*", player_id=3.0),
        dict(player_id=3.0),  # the half ends
        dict(type="Ball Receipt*", player_id=1.0, period=2),
    ]
    links = play.pass_links(detailed_df(spark, rows))
    assert {tuple(r) for r in links.collect()} == {("A", 1, 2, 1), ("A", 2, 3, 1)}


def test_influence_solves_its_equations(spark):
    pairs = [("A", 1, 2, 3), ("A", 1, 3, 1), ("A", 2, 1, 2), ("A", 4, 1, 1), ("B", 5, 6, 2)]  # 3 and 6 never pass
    out = play.pass_network(spark.createDataFrame(pairs, "team string, passer bigint, receiver bigint, links bigint")).collect()
    a = {r["player_id"]: r for r in out if r["team"] == "A"}
    w = {p: r["influence"] for p, r in a.items()}
    assert {p: (r["given"], r["received"]) for p, r in a.items()} == {1: (4, 3), 2: (2, 3), 3: (0, 1), 4: (1, 0)}
    base = 0.15 / 4 + 0.85 * w[3] / 4
    assert w[1] == pytest.approx(base + 0.85 * (w[2] + w[4]), abs=1e-12)
    assert w[2] == pytest.approx(base + 0.85 * w[1] * 3 / 4, abs=1e-12)
    assert w[3] == pytest.approx(base + 0.85 * w[1] / 4, abs=1e-12)
    assert w[4] == pytest.approx(base, abs=1e-12)
    assert sum(r["influence"] for r in out if r["team"] == "B") == pytest.approx(1)


def test_states_of_a_match(spark):
    shot = dict(type="Shot")
    rows = [
        dict(team="A"),
        dict(team="B", shot_outcome="Goal", **shot),  # scored while level
        dict(team="A"),
        dict(team="A", shot_outcome="Goal", **shot),  # scored while trailing
        dict(team="B", period=2),
    ]
    out = play.play_by_score_state(detailed_df(spark, rows)).collect()
    counts = ["matches", "passes", "shots", "goals", "opponent_passes", "opponent_shots", "opponent_goals"]
    assert {(r["team"], r["state"]): tuple(r[c] for c in counts) for r in out} == {
        ("A", "level"): (1, 1, 0, 0, 1, 1, 1),
        ("B", "level"): (1, 1, 1, 1, 1, 0, 0),
        ("A", "trailing"): (1, 1, 1, 1, 0, 0, 0),
        ("B", "leading"): (1, 0, 0, 0, 1, 1, 1),
    }
