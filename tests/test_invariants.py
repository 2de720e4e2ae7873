"""Laws that hold whatever the input order or partitioning."""

from pyspark.sql import functions as F

from matchlake.operators.lookup import materialize
from matchlake.plans import dimensions, facts, match_analytics
from matchlake.sources import feeds


def _rows(df):
    return sorted(map(tuple, df.collect()), key=str)


def test_facts_do_not_depend_on_partitioning(spark, small_lake):
    matches = feeds.read_matches(spark, small_lake)
    events = feeds.read_match_events(spark, small_lake)
    results = []
    for parts in (1, 7):
        m, e = matches.repartition(parts), events.repartition(parts, "ingested_at")
        teams = materialize(dimensions.team_dim(m, dimensions.team_ids_from_events(e)))
        ef = facts.event_fact(e, teams)
        paf = facts.player_aggregated_fact(ef, dimensions.player_dim(e))
        results.append((_rows(teams.frame), _rows(ef), _rows(paf), _rows(dimensions.stadium_dim(m))))
    assert results[0] == results[1]


def test_team_goals_add_up_to_tournament_goals(spark, small_lake):
    matches = feeds.read_matches(spark, small_lake)
    goals_for = match_analytics.team_summary(matches).agg(F.sum("goals_for")).first()[0]
    totals = match_analytics.tournament_totals(matches).agg(F.sum("goals"), F.sum("unscored_matches")).first()
    if totals[1] == 0:
        assert goals_for == totals[0]
    else:
        assert goals_for >= totals[0]


def test_dimension_keys_are_unique(spark, small_lake):
    matches = feeds.read_matches(spark, small_lake)
    for dim, key in (
        (dimensions.stadium_dim(matches), "stadium_id"),
        (dimensions.referee_dim(matches), "referee_id"),
        (dimensions.manager_dim(matches), "manager_id"),
    ):
        assert dim.count() == dim.select(key).distinct().count()
