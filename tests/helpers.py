"""Small frames built in tests, shaped like the feeds."""

from __future__ import annotations

from datetime import datetime

from matchlake import schemas


def match_row(**kw):
    base = dict(
        match_id=1,
        match_date="2024-01-14",
        kick_off="19:00:00.000",
        competition="Cup",
        season="2024",
        home_team="A",
        away_team="B",
        home_score=1,
        away_score=0,
        match_week=1,
        competition_stage="Group Stage",
        stadium="S",
        referee="R",
        home_managers="MA",
        away_managers="MB",
        competition_id=1,
        season_id=1,
        last_updated=datetime(2024, 1, 15),
        source="matches",
    )
    base.update(kw)
    return tuple(base[c] for c in schemas.MATCHES.fieldNames())


def event_row(**kw):
    base = {c: None for c in schemas.MATCH_EVENTS.fieldNames()}
    base.update(
        player="P1",
        player_id=1.0,
        match_id=2,
        team="A",
        team_id=5,
        timestamp="00:00:01.000",
        minute=0,
        type="Pass",
        location=[50.0, 40.0],
        play_pattern="Regular Play",
        possession=1,
        possession_team="A",
        source="match_events",
        ingested_at=datetime(2024, 1, 1),
    )
    base.update(kw)
    return tuple(base[c] for c in schemas.MATCH_EVENTS.fieldNames())


def matches_df(spark, rows):
    return spark.createDataFrame(rows, schemas.MATCHES)


def events_df(spark, rows):
    return spark.createDataFrame(rows, schemas.MATCH_EVENTS)


def detailed_row(**kw):
    base = {c: None for c in schemas.DETAILED_EVENTS.fieldNames()}
    base.update(
        event_id=1,
        match_id=1,
        period=1,
        timestamp="00:00:01.000",
        minute=0,
        type="Pass",
        team="A",
        player_id=1.0,
        possession=1,
        possession_team="A",
        play_pattern="Regular Play",
        source="detailed_events",
        ingested_at=datetime(2026, 1, 1),
    )
    base.update(kw)
    return tuple(base[c] for c in schemas.DETAILED_EVENTS.fieldNames())


def detailed_df(spark, rows):
    """One row per dict of values; ids follow the order unless given."""
    numbered = [detailed_row(**{"event_id": i, "timestamp": f"00:{i:02d}:00.000", **r}) for i, r in enumerate(rows, 1)]
    return spark.createDataFrame(numbered, schemas.DETAILED_EVENTS)
