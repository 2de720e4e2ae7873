from datetime import datetime

from matchlake.plans import audits, match_analytics

from .helpers import event_row, events_df, match_row, matches_df


def test_versions_of_a_match(spark):
    def delivery(day, **kw):
        return match_row(match_id=1, last_updated=datetime(2024, 1, day), **kw)

    rows = [
        delivery(1, referee=None),
        delivery(2, referee=None),  # nothing changed: the same version
        delivery(3, referee="R"),
        delivery(3, referee="S"),  # a rival of the same time counts for nothing
        delivery(4, referee=None),  # back to an earlier value: a version of its own
        delivery(4, referee=None),
        delivery(5, referee="R "),
        match_row(match_id=2),
    ]
    out = match_analytics.match_history(matches_df(spark, list(reversed(rows)))).collect()
    got = sorted((r["match_id"], r["version"], r["valid_from"].day, r["valid_to"] and r["valid_to"].day, r["referee"]) for r in out)
    assert got == [(1, 1, 1, 3, None), (1, 2, 3, 4, "R"), (1, 3, 4, 5, None), (1, 4, 5, None, "R "), (2, 1, 15, None, "R")]


def test_own_goals_count_for_the_other_side(spark):
    matches = matches_df(
        spark,
        [
            match_row(match_id=1, home_score=9, away_score=9, last_updated=datetime(2023, 1, 1)),  # replaced below
            match_row(match_id=1, home_score=2, away_score=1),
            match_row(match_id=2, home_score=0, away_score=0),
            match_row(match_id=3, home_score=0, away_score=0),  # without events
            match_row(match_id=4, home_score=None, away_score=1),
        ],
    )
    goal, own = dict(type="Shot", shot_outcome="Goal"), dict(type="Own Goal Against")
    events = events_df(
        spark,
        [
            event_row(match_id=1, team="A", minute=3, **goal),
            event_row(match_id=1, team="A", minute=3, ingested_at=datetime(2024, 2, 1), **goal),  # delivered again
            event_row(match_id=1, team="B", minute=9, **own),
            event_row(match_id=1, team="A", minute=12, **own),
            event_row(match_id=1, team="a", minute=20, **goal),  # neither side's exact name
            event_row(match_id=2, team="B", minute=5, **goal),
            event_row(match_id=4, team="B", minute=5, **goal),
        ],
    )
    out = {r["match_id"]: tuple(r)[1:] for r in audits.reconcile_scores(matches, events).collect()}
    assert out == {1: (2, 1, 2, 1, True), 2: (0, 0, 0, 1, False)}


def test_lookups_that_miss_or_repeat(spark):
    fact = spark.createDataFrame([(1, 10), (1, 11), (2, None), (3, 12)], "team_id int, player_id int")
    teams = spark.createDataFrame([(1,), (1,), (2,)], "team_id int")
    players = spark.createDataFrame([(10,), (11,), (None,), (None,)], "player_id int")
    empty = spark.createDataFrame([], "match_id int")
    out = audits.lookup_faults(
        {"f": fact, "g": empty},
        {"teams": (teams, "team_id"), "players": (players, "player_id")},
        [("f", "team_id", "teams"), ("f", "player_id", "players"), ("g", "match_id", "teams")],
    )
    assert {tuple(r) for r in out.collect()} == {
        ("f", "team_id", 4, 0, 1, 2),
        ("f", "player_id", 4, 1, 1, 0),
        ("g", "match_id", 0, 0, 0, 0),
    }
