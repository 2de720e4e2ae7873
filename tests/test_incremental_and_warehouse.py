from datetime import datetime

from pyspark.sql import functions as F

from matchlake import jobs
from matchlake.plans import incremental, warehouse
from matchlake.plans.model import FeedModel
from matchlake.sources.lake import VersionedTable

from .helpers import match_row, matches_df


def _rows(df):
    return sorted(map(tuple, df.collect()), key=str)


def test_upsert_is_order_free_and_idempotent(spark, scratch):
    deliveries = [
        match_row(match_id=1, home_score=0, last_updated=datetime(2024, 1, 1)),
        match_row(match_id=1, home_score=2, last_updated=datetime(2024, 3, 1)),
        match_row(match_id=2, referee=None, last_updated=datetime(2024, 1, 2)),
        match_row(match_id=2, referee="R2", last_updated=datetime(2024, 1, 3)),
    ]
    df = matches_df(spark, deliveries)
    batches = [("b1", df.where("last_updated < '2024-01-03'")), ("b2", df.where("last_updated >= '2024-01-03'"))]
    forward = incremental.upsert_matches(VersionedTable(spark, f"{scratch}/f"), batches)
    backward = incremental.upsert_matches(VersionedTable(spark, f"{scratch}/b"), list(reversed(batches)))
    replay = incremental.merge_latest(forward, batches[0][1])
    assert _rows(forward) == _rows(backward) == _rows(replay)
    assert {r["match_id"]: (r["home_score"], r["referee"]) for r in forward.collect()} == {1: (2, "R"), 2: (1, "R2")}


def test_a_later_delivery_in_a_committed_quarter_is_merged(spark, scratch):
    table = VersionedTable(spark, f"{scratch}/late")
    early = match_row(match_id=1, home_score=0, last_updated=datetime(2024, 1, 1))
    late = match_row(match_id=1, home_score=4, last_updated=datetime(2024, 3, 1))
    for rows, score in (([early], 0), ([early, late], 4), ([early, late], 4)):
        batches = incremental.calendar_batches(matches_df(spark, rows), "last_updated", "quarter")
        assert [r["home_score"] for r in incremental.upsert_matches(table, batches).collect()] == [score]
    assert len(table.commits()) == 2


def test_every_row_is_in_one_batch(spark):
    # Clocks in Asuncion skipped the first hour of 2023-10-01.
    times = [datetime(2023, 9, 30, 23), datetime(2023, 10, 1, 0, 30), datetime(2023, 12, 31, 23), datetime(2024, 1, 1), None]
    rows = spark.createDataFrame([(i, t) for i, t in enumerate(times)], "id int, at timestamp_ntz")
    zone = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "America/Asuncion")
    try:
        for period, wanted in (("quarter", [[0], [1, 2], [3], [4]]), ("day", [[0], [1], [2], [3], [4]])):
            batches = incremental.calendar_batches(rows, "at", period)
            assert [sorted(r["id"] for r in batch.collect()) for _, batch in batches] == wanted
    finally:
        spark.conf.set("spark.sql.session.timeZone", zone)


def test_incremental_event_fact_equals_batch_build_and_resumes(spark, small_lake, scratch):
    model = FeedModel(spark, small_lake)
    want = _rows(model.event_fact())
    path = f"{scratch}/fact"
    # Merge part of every quarter, then restart over the whole feed: committed quarters have gained rows.
    first = model.events.where(F.dayofmonth("ingested_at") < 15)
    assert 0 < first.count() < model.events.count()
    incremental.merge_event_batches(spark, first, model.teams, path, "quarter")
    got = incremental.merge_event_batches(spark, model.events, model.teams, path, "quarter")
    assert _rows(got) == want


def test_refresh_is_repeatable_and_matches_queries(spark, small_lake):
    db = "matchlake_test_refresh"
    first = {r["table_name"]: r["rows"] for r in warehouse.refresh_warehouse(spark, small_lake, db).collect()}
    snapshot = _rows(warehouse.read_table(spark, db, "event_fact"))
    second = {r["table_name"]: r["rows"] for r in warehouse.refresh_warehouse(spark, small_lake, db).collect()}
    assert first == second
    assert snapshot == _rows(warehouse.read_table(spark, db, "event_fact"))
    assert set(first) == set(warehouse.ALL_OUTPUTS)
    assert first["event_fact"] == jobs.event_fact(spark, small_lake).count()
    assert first["player_aggregated_fact"] == jobs.player_aggregated_fact(spark, small_lake).count()
    assert first["match_fact_reporting"] == jobs.match_fact_reporting(spark, small_lake).count()
    layout = warehouse.partition_layout(warehouse.read_table(spark, db, "event_fact")).collect()
    assert sum(r["rows"] for r in layout) == first["event_fact"]


def test_view_reflects_rebuilt_tables_but_stored_table_does_not(spark, small_lake):
    db = "matchlake_test_view"
    warehouse.refresh_warehouse(spark, small_lake, db)
    stored = warehouse.read_table(spark, db, "event_fact_reporting").count()
    schema = warehouse.read_table(spark, db, "match_fact").schema
    warehouse.write_table(spark.createDataFrame([], schema), db, "match_fact")
    assert warehouse.read_table(spark, db, "match_fact_reporting").count() == 0
    assert warehouse.read_table(spark, db, "event_fact_reporting").count() == stored


def test_hexadecimal_keys_are_stored_in_little_more_than_their_bits(spark):
    db = "matchlake_test_size"
    warehouse.ensure_database(spark, db)
    keys = spark.range(0, 50_000, 1, 1).select(F.md5(F.col("id").cast("string")).alias("event_id"))
    assert warehouse.write_table(keys, db, "keys") == 50_000
    [stored] = warehouse.read_table(spark, db, "keys").select("_metadata.file_size").distinct().collect()
    assert stored[0] < 20 * 50_000  # a key has 32 digits and 16 bytes of content


def test_missing_tables_are_built_without_the_others(spark, small_lake):
    db = "matchlake_test_upstream"
    warehouse.match_models(spark, small_lake, db)
    assert not warehouse.table_exists(spark, db, "event_fact")
    warehouse.player_fact(spark, small_lake, db)
    spark.sql(f"DROP TABLE {db}.match_dim")
    files = set(warehouse.read_table(spark, db, "event_fact").inputFiles())
    reports = {r["table_name"]: r["rows"] for r in warehouse.reporting_layer(spark, small_lake, db).collect()}
    assert set(warehouse.read_table(spark, db, "event_fact").inputFiles()) == files
    assert reports["event_fact_reporting"] == jobs.event_fact_reporting(spark, small_lake).count()
    assert reports["match_fact_reporting"] == jobs.match_fact_reporting(spark, small_lake).count()
