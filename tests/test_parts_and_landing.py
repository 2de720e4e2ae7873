import pytest
from pyspark.sql import functions as F

from matchlake import schemas
from matchlake.plans import incremental, sql_reports
from matchlake.plans.model import FeedModel
from matchlake.sources import feeds, lake
from matchlake.sources.parts import PartStore

from .helpers import detailed_df, event_row, events_df, match_row, matches_df


def _rows(df):
    return sorted(map(tuple, df.collect()), key=str)


class Stopped(Exception):
    pass


def test_a_merge_stopped_before_its_marker_changes_nothing(spark, scratch, monkeypatch):
    rows = lambda *pairs: spark.createDataFrame(list(pairs), "k string, v int")
    largest = lambda df: df.groupBy("k").agg(F.max("v").alias("v"))
    store = PartStore(spark, f"{scratch}/t")
    store.merge(rows(("a", 1), ("b", 1)), F.col("k"), largest, "one")
    untouched = store.folders()["b"]
    commit = PartStore.commit
    monkeypatch.setattr(PartStore, "commit", lambda *_: (_ for _ in ()).throw(Stopped()))
    with pytest.raises(Stopped):
        store.merge(rows(("a", 2), ("c", 2)), F.col("k"), largest, "two")
    monkeypatch.setattr(PartStore, "commit", commit)
    schema = rows(("a", 1)).schema
    assert _rows(store.read(schema)) == [("a", 1), ("b", 1)]
    assert store.batches() == {"one"}
    for _ in range(2):  # again after the stop, and once more as if the marker's news was lost
        store.merge(rows(("a", 2), ("c", 2)), F.col("k"), largest, "two")
        assert _rows(store.read(schema)) == [("a", 2), ("b", 1), ("c", 2)]
    assert store.folders()["b"] == untouched


def test_event_merges_go_on_after_a_stop(spark, small_lake, scratch, monkeypatch):
    model = FeedModel(spark, small_lake)
    merge, calls = PartStore.merge, []

    def stop_in_the_third(self, *args):
        calls.append(args[-1])
        if len(calls) == 3:
            monkeypatch.setattr(PartStore, "commit", lambda *_: (_ for _ in ()).throw(Stopped()))
        merge(self, *args)

    commit = PartStore.commit
    monkeypatch.setattr(PartStore, "merge", stop_in_the_third)
    with pytest.raises(Stopped):
        incremental.merge_event_batches(spark, model.events, model.teams, f"{scratch}/f", "quarter")
    monkeypatch.setattr(PartStore, "commit", commit)
    monkeypatch.setattr(PartStore, "merge", merge)
    assert PartStore(spark, f"{scratch}/f").batches() == set(calls[:2])
    got = incremental.merge_event_batches(spark, model.events, model.teams, f"{scratch}/f", "quarter")
    assert _rows(got) == _rows(model.event_fact())


def test_a_season_lands_with_its_events_only(spark, scratch):
    matches = matches_df(
        spark, [match_row(match_id=1), match_row(match_id=1), match_row(match_id=1), match_row(match_id=2), match_row(match_id=3, season_id=9)]
    )
    events = events_df(spark, [event_row(match_id=1), event_row(match_id=1), event_row(match_id=3), event_row(match_id=8)])
    assert lake.busiest_season(matches) == (1, 1)
    assert lake.busiest_season(matches.limit(0)) is None
    store = PartStore(spark, f"{scratch}/season")
    assert _rows(lake.land_season(matches, events, 1, 1, store)) == [(1, 3, 2), (2, 1, 0)]
    assert _rows(lake.land_season(matches, events, 1, 9, store)) == [(3, 1, 1)]
    assert [r["match_id"] for r in store.read(schemas.MATCH_EVENTS, ["match_events"]).collect()] == [3]
    assert _rows(lake.land_season(matches, events, 7, 7, store)) == []
    assert store.read(schemas.MATCHES, ["matches"]).count() == 0


def test_feeds_of_both_formats_in_one_dataset(spark):
    old = feeds.conform_events(events_df(spark, [event_row(foul_committed_card="NA", source="NA"), event_row()]))
    new = detailed_df(spark, [dict(pass_outcome="NA", end_location=[1.0, 2.0])])
    both = feeds.append_event_feeds(old, new)
    assert set(both.columns) == set(schemas.MATCH_EVENTS.fieldNames()) | set(schemas.DETAILED_EVENTS.fieldNames())
    assert _rows(both) == _rows(feeds.append_event_feeds(new, old).select(*both.columns))
    by_source = {r["source"]: r for r in both.collect()}
    assert len(by_source) == 3 and by_source["NA"]["foul_committed_card"] is None
    assert by_source["detailed_events"]["pass_outcome"] == "NA" and by_source["detailed_events"]["position"] is None
    assert by_source["match_events"]["end_location"] is None


def test_reports_leave_the_callers_names_alone(spark, scratch):
    spark.range(3).createOrReplaceTempView("matches")
    readers = {"Matches": lambda session: session.range(5).withColumn("stadium", F.lit(None).cast("string"))}
    reports = {"a/b": "SELECT DISTINCT stadium FROM mAtches", "all": "SELECT id FROM MATCHES"}
    out = sql_reports.run_sql_reports(spark, readers, reports, f"{scratch}/good")
    assert _rows(out) == [("a/b", 1), ("all", 5)]
    with pytest.raises(Exception, match="no_such_table"):
        sql_reports.run_sql_reports(spark, readers, {"bad": "SELECT * FROM no_such_table"}, f"{scratch}/bad")
    assert spark.table("matches").count() == 3
    assert [t.name for t in spark.catalog.listTables() if t.isTemporary] == ["matches"]
    spark.catalog.dropTempView("matches")
