"""Structured Streaming jobs over the event feed.

Every job reads landed event files as a stream with a declared schema,
keeps its progress in a checkpoint folder and writes through ``foreachBatch``
into a ``PartStore``, which takes on each micro-batch whole or not at all. A
stop and restart neither loses nor double-counts rows.

A re-delivery of an event may come weeks later, so no watermark bounds what
must be remembered. The memory is the stored table itself, not streaming
state: a micro-batch is compared with the fingerprints of the events stored for
the parts its matches belong to, in one shuffle, and adds only what is new.
"""

from __future__ import annotations

import uuid
from collections import Counter
from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from matchlake import schemas
from matchlake.functions.keys import row_fingerprint
from matchlake.plans.incremental import match_part
from matchlake.sources.feeds import conform_events
from matchlake.sources.parts import PART, PartStore

FILES_PER_TRIGGER = 4


def read_event_stream(spark: SparkSession, source_dir: str, files_per_trigger: int = FILES_PER_TRIGGER) -> DataFrame:
    """The landed event files as a stream, oldest files first."""
    return (
        spark.readStream.schema(schemas.MATCH_EVENTS)
        .option("maxFilesPerTrigger", files_per_trigger)
        .option("latestFirst", "false")
        .parquet(source_dir)
    )


def _run(rows: DataFrame, sink: Callable[[DataFrame, int], None], checkpoint_dir: str, name: str) -> None:
    q = (
        rows.writeStream.outputMode("append")
        .option("checkpointLocation", checkpoint_dir)
        .foreachBatch(sink)
        .trigger(availableNow=True)
        .queryName(name)
        .start()
    )
    q.awaitTermination()
    if q.exception() is not None:
        raise RuntimeError(str(q.exception()))


PRINTS = ["__print_0", "__print_1"]
KNOWN = "__known"
# A part kept in more folders than this is written anew as one.
MOST_PIECES = 50


def fingerprinted(events: DataFrame, keep: Sequence[str]) -> DataFrame:
    """The part, match and fingerprint over the 27 feed columns of each event, and the columns ``keep``."""
    prints = row_fingerprint(events, schemas.EVENT_FEED_COLUMNS)
    return events.select(match_part().alias(PART), "match_id", *[p.alias(n) for p, n in zip(prints, PRINTS)], *keep)


def unseen_events(arrived: DataFrame, seen: DataFrame, order: Sequence[Column] = ()) -> DataFrame:
    """Each event of ``arrived`` once, but for those ``seen`` has; both are ``fingerprinted``.

    With an ``order``, the first row of an event under it counts, and an event
    that comes before the seen one is returned too, marked as ``KNOWN``. Rows
    are dealt to tasks by part, ready to be written.
    """
    known = F.col(KNOWN)
    both = seen.withColumn(KNOWN, F.lit(True)).unionByName(arrived.withColumn(KNOWN, F.lit(False)), allowMissingColumns=True)
    rows = Window.partitionBy(PART, *PRINTS, "match_id").orderBy(*order, known.desc())
    again = F.max(known).over(rows.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing))
    ranked = both.repartition(PART).withColumns({"__first": F.row_number().over(rows) == 1, "__again": again})
    return ranked.where(F.col("__first") & ~known).withColumn(KNOWN, F.col("__again")).drop("__first", "__again")


def _parts(rows: DataFrame) -> set[str]:
    return {r[0] for r in rows.select(match_part()).distinct().collect()}


def _running_table(
    stream: DataFrame,
    tally: Callable[[DataFrame], DataFrame],
    totals: Mapping[str, Callable[[str], Column]],
    keep: Sequence[str],
    store: PartStore,
    checkpoint_dir: str,
    name: str,
) -> DataFrame:
    """Keep ``tally`` over the distinct events of ``stream`` up to date; returns the table after the stream.

    ``totals`` says how to add up each column of two tallies; the other columns
    are their keys. New events are stored with the columns ``keep`` and put in
    place together with the table that counts them, so a micro-batch that runs
    again finds nothing new.
    """
    columns = fingerprinted(stream, keep).drop(PART).schema
    table = tally(store.spark.createDataFrame([], columns)).schema
    keys = [c for c in table.fieldNames() if c not in totals]

    def sink(arrived: DataFrame, batch_id: int) -> None:
        seen = store.read(StructType([columns[c] for c in ["match_id", *PRINTS]]), store.pieces(_parts(arrived)))
        new = unseen_events(fingerprinted(arrived, keep), seen.withColumn(PART, match_part()))
        written = store.write_parts(new.drop(KNOWN), F.col(PART), dealt=True)
        if written:
            tallied = tally(store.spark.read.schema(columns).parquet(*written.values()))
            both = store.read(table, ["table"]).unionByName(tallied)
            folder = store.new_folder()
            both.groupBy(*keys).agg(*[add(c).alias(c) for c, add in totals.items()]).write.parquet(folder)
            pieces = {f"{part}/{uuid.uuid4().hex}": where for part, where in written.items()}
            store.commit(f"batch-{batch_id}", {"table": folder, **pieces})

    _run(stream, sink, checkpoint_dir, name)
    return store.read(table, ["table"])


def stream_player_counts(
    spark: SparkSession, source_dir: str, checkpoint_dir: str, table_dir: str, files_per_trigger: int = FILES_PER_TRIGGER
) -> DataFrame:
    """Running per-player counts of distinct events; returns the table after the stream."""
    counted = {
        "events": F.lit(True),
        "passes": F.col("type") == "Pass",
        "shots": F.col("type") == "Shot",
        "goals": F.col("shot_outcome") == "Goal",
        "yellow_cards": F.col("foul_committed_card").isin("Yellow Card", "Second Yellow"),
        "red_cards": F.col("foul_committed_card") == "Red Card",
    }

    def tally(events: DataFrame) -> DataFrame:
        return events.groupBy(F.col("player_id").cast("bigint").alias("player_id")).agg(
            F.min("player").alias("player"), *[F.count_if(what).alias(name) for name, what in counted.items()]
        )

    events = conform_events(read_event_stream(spark, source_dir, files_per_trigger)).where(F.col("player_id").isNotNull())
    totals = {"player": F.min, **dict.fromkeys(counted, F.sum)}
    keep = ["player_id", "player", "type", "shot_outcome", "foul_committed_card"]
    return _running_table(events, tally, totals, keep, PartStore(spark, table_dir), checkpoint_dir, "player_counts")


def stream_live_scores(
    spark: SparkSession, source_dir: str, checkpoint_dir: str, table_dir: str, files_per_trigger: int = FILES_PER_TRIGGER
) -> DataFrame:
    """Running goals per match and acting team; returns the final tallies."""
    goal = F.col("shot_outcome") == "Goal"

    def tally(events: DataFrame) -> DataFrame:
        return events.groupBy("match_id", "team").agg(
            F.count_if(goal).alias("goals"),
            F.max(F.when(goal, F.col("minute"))).alias("last_goal_minute"),
            F.count(F.lit(1)).alias("events"),
        )

    events = read_event_stream(spark, source_dir, files_per_trigger)
    totals = {"goals": F.sum, "last_goal_minute": F.max, "events": F.sum}
    keep = ["team", "minute", "shot_outcome"]
    return _running_table(events, tally, totals, keep, PartStore(spark, table_dir), checkpoint_dir, "live_scores")


def rows_per_hour(windows: DataFrame) -> DataFrame:
    """Rows, matches and players per hour from counts per hour, match and player."""
    return windows.groupBy("window_start", "window_end").agg(
        F.sum("rows").alias("rows"),
        F.count_distinct("match_id").alias("matches"),
        F.count_distinct("player_id").alias("players"),
    )


def ingest_rate_windows(
    spark: SparkSession, source_dir: str, checkpoint_dir: str, table_dir: str, files_per_trigger: int = FILES_PER_TRIGGER
) -> DataFrame:
    """Rows, matches and players landed per hour of load time; late rows are never dropped.

    Each micro-batch stores its own counts per hour, match and player, and the
    hours are added up from all of them, so nothing is held in memory between
    micro-batches. One that runs again replaces its counts, and a stream that
    starts from a new checkpoint replaces all of them.
    """
    store = PartStore(spark, table_dir)
    stream = read_event_stream(spark, source_dir, files_per_trigger)
    hour = F.window("ingested_at", "1 hour").alias("hour")

    def hourly(events: DataFrame) -> DataFrame:
        counts = events.groupBy(hour, "match_id", "player_id").agg(F.count(F.lit(1)).alias("rows"))
        start, end = F.col("hour.start").alias("window_start"), F.col("hour.end").alias("window_end")
        return counts.select(start, end, "match_id", "player_id", "rows")

    def sink(arrived: DataFrame, batch_id: int) -> None:
        folder = store.new_folder()
        hourly(arrived).write.parquet(folder)
        outdated = {part: None for part in store.folders() if int(part) >= batch_id}
        store.commit(f"batch-{batch_id}", outdated | {str(batch_id): folder})

    _run(stream, sink, checkpoint_dir, "ingest_rate")
    return rows_per_hour(store.read(hourly(stream).schema))


def keep_earliest_load(rows: DataFrame) -> DataFrame:
    """Each distinct event once, with its earliest load time."""
    return rows.groupBy(*schemas.EVENT_FEED_COLUMNS, "source").agg(F.min("ingested_at").alias("ingested_at"))


def stream_events_to_lake(
    spark: SparkSession, source_dir: str, checkpoint_dir: str, table_dir: str, files_per_trigger: int = FILES_PER_TRIGGER
) -> DataFrame:
    """Each distinct event landed once with its earliest load time, in parts by match range.

    A micro-batch adds its new events to the parts of its matches. Only where
    an event comes again with an earlier load time, or a part lies in many
    folders, is the part written anew. Run again after a stop, a micro-batch
    leaves the same rows.
    """
    store = PartStore(spark, table_dir)
    columns = schemas.MATCH_EVENTS.fieldNames()
    earliest = [F.col("ingested_at").asc_nulls_last()]

    def sink(arrived: DataFrame, batch_id: int) -> None:
        pieces = store.pieces(_parts(arrived))
        landed = fingerprinted(store.read(schemas.MATCH_EVENTS, pieces), ["ingested_at"])
        new = unseen_events(fingerprinted(arrived, [c for c in columns if c != "match_id"]), landed, earliest)
        written = store.write_parts(new.drop(*PRINTS), F.col(PART), dealt=True)
        if not written:
            return
        added = spark.read.schema(StructType([*schemas.MATCH_EVENTS.fields]).add(KNOWN, "boolean")).parquet(*written.values())
        held = Counter(piece.split("/")[0] for piece in pieces)
        anew = _parts(added.where(KNOWN)) | {part for part in written if held[part] >= MOST_PIECES}
        changes = {}
        if anew:
            replaced = [piece for piece in pieces if piece.split("/")[0] in anew]
            both = store.read(schemas.MATCH_EVENTS, replaced).unionByName(added.where(match_part().isin(*anew)).drop(KNOWN))
            written |= store.write_parts(keep_earliest_load(both), match_part())
            changes = dict.fromkeys(replaced)
        changes |= {f"{part}/{uuid.uuid4().hex}": folder for part, folder in written.items()}
        store.commit(f"batch-{batch_id}", changes)

    arriving = conform_events(read_event_stream(spark, source_dir, files_per_trigger)).withColumn("source", F.lit("match_events"))
    _run(arriving, sink, checkpoint_dir, "events_to_lake")
    return store.read(schemas.MATCH_EVENTS)
