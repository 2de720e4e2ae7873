from pyspark.sql import functions as F

from matchlake import schemas
from matchlake.plans import validation
from matchlake.sources import feeds, lake

from .helpers import event_row, events_df, match_row, matches_df


def test_csv_round_trip_keeps_text_byte_for_byte(spark, scratch):
    # Made-up names with spaces, commas, quotes and an empty text.
    names = ["Stade  ", " lead", 'Le "Grand", Stade', "", None, "d'Ôbaré", "line,\nbreak"]
    rows = [match_row(match_id=i, stadium=n) for i, n in enumerate(names)]
    df = matches_df(spark, rows).select(*schemas.MATCH_FEED_COLUMNS)
    lake.export_csv(df, f"{scratch}/csv")
    schema = schemas.MATCH_FEED
    back = lake.read_csv(spark, f"{scratch}/csv", schema)
    assert sorted(map(tuple, back.collect()), key=str) == sorted(map(tuple, df.collect()), key=str)


def test_missing_columns_read_as_typed_nulls_and_na_becomes_null(spark, scratch):
    spark.createDataFrame([("P", 1.0, 7, "NA", "x")], "player string, player_id double, match_id bigint, foul_committed_card string, extra string").write.parquet(f"{scratch}/part1")
    ev = feeds.read_parquet(spark, f"{scratch}/part1", schemas.MATCH_EVENTS)
    conformed = feeds.conform_events(ev)
    row = conformed.first()
    assert conformed.columns == schemas.MATCH_EVENTS.fieldNames()
    assert row["foul_committed_card"] is None and row["location"] is None and row["player"] == "P"


def test_landing_keeps_every_row_and_counts_marks(spark, scratch):
    comps = spark.createDataFrame([(1, 2, "C", "2024")], "competition_id bigint, season_id bigint, competition_name string, season_name string")
    matches = matches_df(spark, [match_row(), match_row()])
    events = events_df(spark, [event_row(foul_committed_card="NA"), event_row(foul_committed_card="NA"), event_row()])
    out = {r["dataset"]: (r["rows"], r["na_replaced"]) for r in lake.land_feeds(comps, matches, events, scratch).collect()}
    assert out == {"competitions": (1, 0), "matches": (2, 0), "match_events": (3, 2)}
    landed = lake.VersionedTable(spark, f"{scratch}/match_events").read()
    assert landed.where(F.col("foul_committed_card") == "NA").count() == 0
    assert {r["source"] for r in landed.collect()} == {"match_events"}


def test_match_rules_and_quarantine(spark, scratch):
    m = matches_df(
        spark,
        [
            match_row(match_id=1),
            match_row(match_id=None),
            match_row(match_id=3, match_date="2024-02-30", kick_off="24:00:00.000"),
            match_row(match_id=4, away_team="A", home_score=-1, away_score=None),
        ],
    )
    out = {r["rule"]: (r["rows"], r["matches"]) for r in validation.validate_matches(m, f"{scratch}/q", f"{scratch}/a").collect()}
    assert out == {
        "null_match_id": (1, 0),
        "bad_date": (1, 1),
        "bad_kick_off": (1, 1),
        "same_teams": (1, 1),
        "negative_score": (1, 1),
        "half_score": (1, 1),
    }
    assert spark.read.parquet(f"{scratch}/a").count() == 1
    assert spark.read.parquet(f"{scratch}/q").count() == 3


def test_event_rules(spark, scratch):
    m = matches_df(spark, [match_row(match_id=2, home_team="A", away_team="B")])
    e = events_df(
        spark,
        [
            event_row(),
            event_row(player=None),
            event_row(player_id=1.5),
            event_row(timestamp="0:00:01.000"),
            event_row(minute=151),
            event_row(location=[121.0, 3.0]),
            event_row(match_id=99),
            event_row(team="C"),
        ],
    )
    checked = validation.validate_match_events(m, e, f"{scratch}/q", lambda rows: rows.write.parquet(f"{scratch}/a"))
    out = {r["rule"]: r["rows"] for r in checked.collect()}
    assert out == {
        "player_mismatch": 1,
        "player_id_not_whole": 1,
        "bad_clock": 1,
        "bad_minute": 1,
        "bad_location": 1,
        "unknown_match": 1,
        "team_not_in_match": 1,
    }
    assert spark.read.parquet(f"{scratch}/a").count() == 1


def test_checked_events_are_not_held_in_memory(spark, scratch):
    plans = []
    accept = lambda rows: plans.append(rows._jdf.queryExecution().executedPlan().toString())
    validation.validate_match_events(matches_df(spark, [match_row()]), events_df(spark, [event_row()]), f"{scratch}/q", accept)
    assert "InMemoryTableScan" not in plans[0]
