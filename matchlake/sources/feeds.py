"""Readers for the landed feeds, each with a declared schema.

A column that an input file lacks comes back as a typed null, so files from
matches whose feed drifted read as one table with one schema. Columns are
pruned and filters pushed down by Spark's Parquet scan.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from matchlake import schemas
from matchlake.operators.dedupe import distinct_rows

# The feed's mark for a column it did not deliver for a whole match.
ABSENT_MARK = "NA"


def table_path(root: str, name: str) -> str:
    """Location of one landed table below a lake root."""
    return f"{root.rstrip('/')}/{name}.parquet"


def read_parquet(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """Read a Parquet dataset with a declared schema."""
    return spark.read.schema(schema).parquet(path)


def read_competitions(spark: SparkSession, root: str) -> DataFrame:
    return read_parquet(spark, table_path(root, "competitions"), schemas.COMPETITIONS)


def read_matches(spark: SparkSession, root: str) -> DataFrame:
    return read_parquet(spark, table_path(root, "matches"), schemas.MATCHES)


def read_match_events(spark: SparkSession, root: str) -> DataFrame:
    return read_parquet(spark, table_path(root, "match_events"), schemas.MATCH_EVENTS)


def read_detailed_events(spark: SparkSession, root: str) -> DataFrame:
    return read_parquet(spark, table_path(root, "detailed_events"), schemas.DETAILED_EVENTS)


def read_passengers(spark: SparkSession, root: str) -> DataFrame:
    return read_parquet(spark, table_path(root, "passengers"), schemas.PASSENGERS)


def absent_as_null(c: Column | str) -> Column:
    """The feed's ``'NA'`` mark as null; any other text unchanged."""
    col = F.col(c) if isinstance(c, str) else c
    return F.when(col == F.lit(ABSENT_MARK), F.lit(None).cast("string")).otherwise(col)


def conform(df: DataFrame, schema: T.StructType) -> DataFrame:
    """Project ``df`` onto ``schema``: extra columns go, missing ones become typed nulls."""
    have = set(df.columns)
    cols = [
        (F.col(f.name).cast(f.dataType) if f.name in have else F.lit(None).cast(f.dataType)).alias(
            f.name
        )
        for f in schema.fields
    ]
    return df.select(*cols)


def conform_events(events: DataFrame) -> DataFrame:
    """Events in feed order plus ``source`` and ``ingested_at``, with ``'NA'`` as null."""
    events = conform(events, schemas.MATCH_EVENTS)
    text = set(schemas.EVENT_TEXT_COLUMNS)
    return events.select(
        *[absent_as_null(c).alias(c) if c in text else F.col(c) for c in events.columns]
    )


def tag_source(df: DataFrame, tag: str) -> DataFrame:
    """Set the provenance column ``source`` to ``tag``."""
    return df.withColumn("source", F.lit(tag))


def matches_of_season(matches: DataFrame, competition_id: int, season_id: int) -> DataFrame:
    """The match feed rows of one competition season (filter pushed to the scan)."""
    return matches.where(
        (F.col("competition_id") == F.lit(competition_id)) & (F.col("season_id") == F.lit(season_id))
    )


def events_of_matches(events: DataFrame, matches: DataFrame) -> DataFrame:
    """Event rows whose match is among ``matches``; each event row is kept once."""
    return events.join(matches.select("match_id").distinct(), "match_id", "left_semi")


def append_event_feeds(*feeds: DataFrame) -> DataFrame:
    """Append event feeds of different formats by column name, keeping every row.

    The result has each column that any of the feeds has; where a feed lacks
    one, its rows hold null. The order of the feeds makes no difference to the rows.
    """
    out = feeds[0]
    for feed in feeds[1:]:
        out = out.unionByName(feed, allowMissingColumns=True)
    return out


def feed_events(
    events: DataFrame, keep: Sequence[str] | None = None, together: Sequence[str] | None = None
) -> DataFrame:
    """Distinct events over the 27 feed columns: repeats and re-deliveries count once.

    With ``keep``, only those columns of each event are returned and shuffled,
    events with equal ``together`` to one task.
    """
    if keep is None:
        return events.select(*schemas.EVENT_FEED_COLUMNS).distinct()
    return distinct_rows(events, schemas.EVENT_FEED_COLUMNS, keep, together)
