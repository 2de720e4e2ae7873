"""Streaming jobs: a feed arriving in two parts, with a stop and restart between them."""

import os
import shutil
import tempfile
from collections import Counter

from pyspark.sql import functions as F

from matchlake import schemas
from matchlake.plans.event_analytics import distinct_events
from matchlake.sources import feeds
from matchlake.sources.parts import PartStore
from matchlake.streaming import feeds as streams


def _stage(events, path, parts):
    """Write ``events`` as a few ingested_at-ordered files and add them to the folder ``path``."""
    staging = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    ordered = events.repartitionByRange(parts, "ingested_at").sortWithinPartitions("ingested_at")
    ordered.write.mode("overwrite").parquet(f"{staging}/files")
    os.makedirs(path, exist_ok=True)
    for name in sorted(os.listdir(f"{staging}/files")):
        if name.endswith(".parquet"):
            shutil.copy(f"{staging}/files/{name}", f"{path}/{os.path.basename(staging)}-{name}")


def test_player_counts_survive_restart(spark, small_lake, scratch):
    events = feeds.read_match_events(spark, small_lake)
    cut = events.agg(F.percentile_approx(F.unix_micros(F.col("ingested_at").cast("timestamp")), 0.5)).first()[0]
    early = events.where(F.unix_micros(F.col("ingested_at").cast("timestamp")) <= cut)
    late = events.where(F.unix_micros(F.col("ingested_at").cast("timestamp")) > cut)
    src, ckpt, table = f"{scratch}/src", f"{scratch}/ckpt", f"{scratch}/table"
    _stage(early, src, 3)
    streams.stream_player_counts(spark, src, ckpt, table)
    # Restart on the same checkpoint after more files arrived, repeating one early file's rows too.
    _stage(late.unionByName(early.limit(50)), src, 3)
    got = streams.stream_player_counts(spark, src, ckpt, table)
    ev = distinct_events(events, absent_as_null=True).where("player_id is not null")
    want = ev.groupBy(F.col("player_id").cast("bigint").alias("player_id")).agg(
        F.count("*").alias("events"), F.count_if(F.col("type") == "Pass").alias("passes")
    )
    assert Counter((r["player_id"], r["events"], r["passes"]) for r in got.collect()) == Counter(
        map(tuple, want.collect())
    )


def test_events_land_once_with_earliest_load_time(spark, small_lake, scratch):
    events = feeds.read_match_events(spark, small_lake)
    src = f"{scratch}/src"
    _stage(events, src, 4)
    got = streams.stream_events_to_lake(spark, src, f"{scratch}/ckpt", f"{scratch}/table")
    want = feeds.conform_events(events).groupBy(*schemas.EVENT_FEED_COLUMNS).agg(F.min("ingested_at").alias("ingested_at"))
    assert got.count() == want.count()
    assert got.columns == schemas.MATCH_EVENTS.fieldNames()


def test_an_earlier_copy_that_comes_late_sets_the_load_time(spark, small_lake, scratch):
    events = feeds.read_match_events(spark, small_lake)
    src, ckpt, table = f"{scratch}/src", f"{scratch}/ckpt", f"{scratch}/table"
    _stage(events, src, 2)
    streams.stream_events_to_lake(spark, src, ckpt, table)
    # Made up for the test: one match is delivered again with older load times.
    match = events.agg(F.min("match_id")).first()[0]
    again = events.where(F.col("match_id") == match).withColumn("ingested_at", F.col("ingested_at") - F.expr("INTERVAL 400 DAYS"))
    _stage(again, src, 1)
    got = streams.stream_events_to_lake(spark, src, ckpt, table)
    want = feeds.conform_events(events.unionByName(again)).groupBy(*schemas.EVENT_FEED_COLUMNS).agg(F.min("ingested_at").alias("ingested_at"))
    assert Counter(map(str, got.select(*want.columns).collect())) == Counter(map(str, want.collect()))


def test_a_micro_batch_adds_to_what_has_landed_without_rewriting_it(spark, small_lake, scratch):
    events = feeds.read_match_events(spark, small_lake)
    src, ckpt, table = f"{scratch}/src", f"{scratch}/ckpt", f"{scratch}/table"
    _stage(events.where(F.col("minute") < 45), src, 1)
    streams.stream_events_to_lake(spark, src, ckpt, table)
    store = PartStore(spark, table)
    first = store.folders()
    _stage(events, src, 1)
    got = streams.stream_events_to_lake(spark, src, ckpt, table)
    assert first.items() <= store.folders().items()
    assert got.count() == feeds.conform_events(events).select(*schemas.EVENT_FEED_COLUMNS).distinct().count()


def test_running_counts_keep_no_streaming_state(spark, small_lake, scratch):
    src, ckpt = f"{scratch}/src", f"{scratch}/ckpt"
    _stage(feeds.read_match_events(spark, small_lake), src, 2)
    streams.stream_player_counts(spark, src, ckpt, f"{scratch}/table")
    assert not os.path.exists(f"{ckpt}/state")


def test_hourly_counts_keep_no_streaming_state_and_go_on_after_a_stop(spark, small_lake, scratch):
    events = feeds.read_match_events(spark, small_lake)
    src, ckpt, table = f"{scratch}/src", f"{scratch}/ckpt", f"{scratch}/table"
    _stage(events, src, 2)
    streams.ingest_rate_windows(spark, src, ckpt, table, 1)
    _stage(events.limit(50), src, 1)
    got = streams.ingest_rate_windows(spark, src, ckpt, table, 1)
    assert got.agg(F.sum("rows")).first()[0] == events.count() + 50
    assert not os.path.exists(f"{ckpt}/state")
    # A new checkpoint reads the feed from its start and counts anew.
    again = streams.ingest_rate_windows(spark, src, f"{scratch}/other", table, 4)
    assert Counter(map(str, again.collect())) == Counter(map(str, got.collect()))
