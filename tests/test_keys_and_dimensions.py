import hashlib

from pyspark.sql import functions as F

from matchlake.operators.ids import dense_index, name_ordered_ids
from matchlake.operators.lookup import Dimension, materialize
from matchlake.plans import dimensions, facts
from matchlake.plans.model import FeedModel

from .helpers import event_row, events_df, match_row, matches_df


def test_filler_team_ids_follow_largest_known_id_in_name_order(spark):
    matches = matches_df(
        spark,
        [
            match_row(match_id=1, home_team="X"),
            match_row(match_id=2, home_team="Y"),
            match_row(match_id=3, home_team="B"),
            match_row(match_id=4, home_team="A"),
        ],
    )
    events = events_df(spark, [event_row(team="X", team_id=5), event_row(team="Y", team_id=9)])
    dim = dimensions.team_dim(matches, dimensions.team_ids_from_events(events))
    assert sorted(map(tuple, dim.collect())) == [(5, "X"), (9, "Y"), (10, "A"), (11, "B")]


def test_team_name_with_two_ids_gives_two_rows(spark):
    matches = matches_df(spark, [match_row(home_team="X")])
    events = events_df(spark, [event_row(team="X", team_id=5), event_row(team="X", team_id=6)])
    dim = dimensions.team_dim(matches, dimensions.team_ids_from_events(events))
    assert sorted(map(tuple, dim.collect())) == [(5, "X"), (6, "X")]


def test_dense_ids_are_name_ordered_with_null_last_whatever_the_partitioning(spark):
    rows = [("b",), ("a",), ("a ",), (None,), ("a",)]
    for parts in (1, 8):
        df = spark.createDataFrame(rows, "stadium string").repartition(parts)
        ids = {r["stadium"]: r["stadium_id"] for r in name_ordered_ids(df, "stadium", "stadium_id").collect()}
        assert ids == {"a": 0, "a ": 1, "b": 2, None: 3}


def test_dense_index_matches_python_sort(spark):
    values = [(i * 7919) % 1000 for i in range(3000)]
    df = spark.createDataFrame([(v, i) for i, v in enumerate(values)], "v int, i int").repartition(13)
    got = dense_index(df, [F.col("v"), F.col("i")], "pos").select("i", "pos").collect()
    want = {i: p for p, (v, i) in enumerate(sorted((v, i) for i, v in enumerate(values)))}
    assert {r["i"]: r["pos"] for r in got} == want


def test_event_key_writes_missing_team_as_none(spark):
    matches = matches_df(spark, [match_row(home_team="A")])
    events = events_df(spark, [event_row(player_id=1.0, match_id=2, team="Unknown", type="Pass", timestamp="00:00:01.000")])
    teams = materialize(dimensions.team_dim(matches, dimensions.team_ids_from_events(events)))
    row = facts.event_fact(events, teams).first()
    assert row["event_id"] == hashlib.md5(b"1_2_None_Pass_00:00:01.000").hexdigest()
    assert row["team_id"] is None


def test_same_key_keeps_lower_minute_in_any_order(spark):
    matches = matches_df(spark, [match_row(home_team="A")])
    for minutes in ([3, 48], [48, 3]):
        events = events_df(spark, [event_row(minute=m) for m in minutes])
        teams = materialize(dimensions.team_dim(matches, dimensions.team_ids_from_events(events)))
        rows = facts.event_fact(events, teams).collect()
        assert [r["event_minute"] for r in rows] == [3]


def test_zones_clock_and_location_text(spark):
    matches = matches_df(spark, [match_row(home_team="A")])
    locs = [[39.9, 1.0], [40.0, 1.0], [79.9, 1.0], [80.0, 1.0], None, [], [float("nan"), 1.0]]
    events = events_df(spark, [event_row(location=loc, minute=i) for i, loc in enumerate(locs)])
    # Made-up clocks: one valid, one malformed.
    events = events.withColumn("timestamp", F.when(F.col("minute") == 0, "00:61:00.000").otherwise(F.col("timestamp")))
    teams = materialize(dimensions.team_dim(matches, dimensions.team_ids_from_events(events)))
    cand = facts.event_candidates(events, teams).orderBy("event_minute").collect()
    assert [r["zone"] for r in cand] == ["Defense", "Midfield", "Midfield", "Attack", "Defense", "Defense", "Defense"]
    assert cand[0]["event_timestamp"] is None
    assert str(cand[1]["event_timestamp"]) == "1970-01-01 00:00:01"
    assert cand[3]["event_location"] == "[80.0, 1.0]"


def test_player_dim_keeps_both_spellings_and_fact_counts_them_fully(spark):
    matches = matches_df(spark, [match_row(home_team="A")])
    # Made-up player spelled two ways: without and with a decomposed accent.
    plain, accented = "Zoe", "Zoe\u0301"
    events = events_df(
        spark,
        [
            event_row(player=plain, minute=1, timestamp="00:00:01.000"),
            event_row(player=accented, minute=2, timestamp="00:00:02.000", type="Shot", shot_outcome="Saved"),
            event_row(player=plain, type="Foul Committed", foul_committed_card="Second Yellow", timestamp="00:00:03.000"),
        ],
    )
    teams = materialize(dimensions.team_dim(matches, dimensions.team_ids_from_events(events)))
    ef = facts.event_fact(events, teams)
    paf = facts.player_aggregated_fact(ef, dimensions.player_dim(events)).collect()
    assert sorted(r["player"] for r in paf) == sorted([plain, accented])
    for r in paf:
        assert (r["total_passes"], r["total_shots"], r["total_outside_shots"]) == (1, 1, 1)
        assert (r["total_yellow_cards"], r["total_red_cards"], r["total_fouls"]) == (1, 0, 0)


def test_event_fact_is_shuffled_once_by_match(spark):
    teams = Dimension(spark.createDataFrame([("A", 5)], "team string, team_id bigint"), 1)
    for in_match_order, kind in ((False, "hashpartitioning"), (True, "rangepartitioning")):
        fact = facts.event_fact(events_df(spark, [event_row()]), teams, in_match_order)
        plan = fact._jdf.queryExecution().executedPlan().toString()
        shuffles = [line for line in plan.splitlines() if "partitioning(" in line and "Exchange" in line]
        assert len(shuffles) == 1 and f"{kind}(match_id" in shuffles[0]


def test_a_large_feed_is_dealt_to_tasks_by_its_number_of_events(spark, small_lake, monkeypatch):
    model = FeedModel(spark, small_lake)
    monkeypatch.setattr(facts, "EVENTS_PER_TASK", 200, raising=False)
    rows = model.events.where("player_id is not null").count()
    assert model.event_fact().rdd.getNumPartitions() == rows // 200 > 8
