"""Distinct events are told apart by fingerprints of the columns a question does not need."""

import pytest

from matchlake import schemas
from matchlake.operators.dedupe import distinct_rows
from matchlake.plans import event_analytics, match_analytics
from matchlake.plans.event_analytics import distinct_events

from .helpers import event_row, events_df, match_row, matches_df


def test_places_of_nulls_tell_events_apart(spark):
    rows = [
        event_row(),
        event_row(),  # a repeat
        event_row(pass_cross=True),
        event_row(counter_press=True),
        event_row(location=[50.0, None]),
        event_row(location=[None, 50.0]),
        event_row(location=[50.0]),
        event_row(location=[]),
        event_row(location=None),
        event_row(location=[0.0, 1.0]),
        event_row(location=[-0.0, 1.0]),  # equal to the one before
        event_row(pass_type="A", pass_outcome=None),
        event_row(pass_type=None, pass_outcome="A"),
    ]
    events = events_df(spark, rows)
    assert distinct_events(events, keep=["type"]).count() == distinct_events(events).count() == 11
    assert distinct_rows(events, schemas.EVENT_FEED_COLUMNS, ["match_id"], ["match_id"]).count() == 11


def _shuffles(df) -> list[str]:
    plan = df._jdf.queryExecution().executedPlan().toString()
    return [line for line in plan.splitlines() if "Exchange hashpartitioning" in line]


@pytest.mark.parametrize("question", [
    "player_match_stats",
    "possession_summary",
    "event_type_counts",
    "player_form_rolling",
    "zone_activity",
    "windowed_event_counts",
    "season_summary",
])
def test_questions_do_not_shuffle_columns_they_do_not_need(spark, question):
    events, matches = events_df(spark, [event_row()]), matches_df(spark, [match_row()])
    if question == "season_summary":
        answer = match_analytics.season_summary(matches, events)
    elif question == "player_form_rolling":
        answer = event_analytics.player_form_rolling(matches, events)
    else:
        answer = getattr(event_analytics, question)(events)
    assert not [line for line in _shuffles(answer) if "interception_outcome" in line]


def test_team_stats_shuffle_events_once(spark):
    events = events_df(spark, [event_row(), event_row(team="B", possession_team=None, possession=2), event_row(team=None)])
    stats = event_analytics.team_match_stats(events)
    assert len(_shuffles(stats)) == 1
    got = {r["team"]: (r["events"], r["possessions"]) for r in stats.collect()}
    assert got == {"A": (1, 1), "B": (1, 0), None: (1, 1)}
