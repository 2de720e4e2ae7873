"""Landing feeds, exporting CSV, and tables that advance by committed versions.

``VersionedTable`` keeps each state of a table in its own folder and records
a commit marker after the folder is complete. Readers take the newest
committed version, so a reader never sees a half-written state, and a job
that stops part way resumes from the last commit. Markers are written and
read with Spark itself; no file-system calls are made from Python.
"""

from __future__ import annotations

import uuid
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from matchlake import schemas
from matchlake.sources.feeds import ABSENT_MARK, conform, conform_events, events_of_matches, matches_of_season, tag_source
from matchlake.sources.parts import PartStore, replace_together

FEED_TAGS = ("competitions", "matches", "match_events")

VERSION_MARKER_SCHEMA = "version bigint, batch string, rows bigint, folder string"


@dataclass(frozen=True)
class VersionedTable:
    """A table stored as numbered, committed versions under ``path``."""

    spark: SparkSession
    path: str

    def _markers(self) -> DataFrame | None:
        try:
            return (
                self.spark.read.schema(VERSION_MARKER_SCHEMA)
                .option("recursiveFileLookup", "true")
                .json(f"{self.path}/_commits")
            )
        except Exception as exc:  # no commit yet
            if "PATH_NOT_FOUND" in str(exc) or "Path does not exist" in str(exc):
                return None
            raise

    def _committed(self) -> dict[int, tuple[str, int, str]]:
        """Version -> (batch, rows, folder); a retried version keeps one of its equal attempts."""
        markers = self._markers()
        if markers is None:
            return {}
        out: dict[int, tuple[str, int, str]] = {}
        for r in markers.collect():
            out.setdefault(r["version"], (r["batch"], r["rows"], r["folder"]))
        return out

    def commits(self) -> list[tuple[int, str, int]]:
        """Committed (version, batch, rows), oldest first; one row per version."""
        return sorted((v, b, n) for v, (b, n, _f) in self._committed().items())

    def current_version(self) -> int | None:
        committed = self._committed()
        return max(committed) if committed else None

    def read(self, version: int | None = None) -> DataFrame | None:
        committed = self._committed()
        if not committed:
            return None
        version = max(committed) if version is None else version
        return self.spark.read.parquet(committed[version][2])

    def commit(self, df: DataFrame, version: int, batch: str, partition_by: list[str] | None = None) -> int:
        """Write ``df`` as ``version`` into a new folder, then mark it committed; returns its rows.

        Every attempt writes its own folder and marker, so a retried commit
        never touches what an earlier attempt wrote.
        """
        attempt = uuid.uuid4().hex
        folder = f"{self.path}/data/v{version:010d}-{attempt}"
        writer = df.write.mode("errorifexists")
        if partition_by:
            writer = writer.partitionBy(*partition_by)
        writer.parquet(folder)
        rows = self.spark.read.parquet(folder).count()
        marker = self.spark.createDataFrame([(version, batch, rows, folder)], VERSION_MARKER_SCHEMA)
        marker.coalesce(1).write.mode("errorifexists").json(f"{self.path}/_commits/v{version:010d}-{attempt}")
        return rows


def land_feeds(
    competitions: DataFrame, matches: DataFrame, events: DataFrame, lake_root: str
) -> DataFrame:
    """Land the three feeds as conformed, source-tagged Parquet datasets named by tag.

    Every input row is written once; in event text columns the ``'NA'`` mark
    becomes null. Each dataset is a ``VersionedTable``: a landing commits a
    new version that replaces the earlier one for readers. Returns per
    dataset the rows written and marks replaced.
    """
    spark = events.sparkSession
    text = schemas.EVENT_TEXT_COLUMNS
    na_count = events.agg(
        sum((F.count_if(F.col(c) == ABSENT_MARK) for c in text), F.lit(0)).alias("n")
    ).first()["n"]
    frames = {
        "competitions": tag_source(conform(competitions, schemas.COMPETITIONS), "competitions"),
        "matches": tag_source(conform(matches, schemas.MATCHES), "matches"),
        "match_events": tag_source(conform_events(events), "match_events"),
    }
    rows = []
    for tag in FEED_TAGS:
        dataset = VersionedTable(spark, f"{lake_root.rstrip('/')}/{tag}")
        version = (dataset.current_version() or 0) + 1
        written = dataset.commit(frames[tag], version, tag)
        rows.append((tag, written, int(na_count) if tag == "match_events" else 0))
    return spark.createDataFrame(rows, "dataset string, rows bigint, na_replaced bigint")


def busiest_season(matches: DataFrame) -> tuple[int, int] | None:
    """The (competition_id, season_id) with most matches, ties to the smallest ids; None without any."""
    season = ["competition_id", "season_id"]
    sizes = matches.dropna(subset=season).groupBy(*season).agg(F.count_distinct("match_id").alias("n"))
    first = sizes.orderBy(F.col("n").desc(), *season).first()
    return first and (first["competition_id"], first["season_id"])


def land_season(
    matches: DataFrame, events: DataFrame, competition_id: int, season_id: int, store: PartStore
) -> DataFrame:
    """Land one season's match rows and the event rows of those matches, replacing an earlier season.

    Both datasets keep every delivery as it came and change together, so a
    reader never pairs the matches of one landing with the events of another.
    Returns the rows landed per match. An unknown season lands two empty datasets.
    """
    season = matches_of_season(matches, competition_id, season_id)
    frames = {"matches": season, "match_events": events_of_matches(events, season)}
    replace_together(store, frames, f"season-{competition_id}-{season_id}")
    landed = {
        name: store.read(frame.schema, [name]).groupBy("match_id").agg(F.count(F.lit(1)).alias("n"))
        for name, frame in frames.items()
    }
    return (
        landed["matches"]
        .withColumnRenamed("n", "match_rows")
        .join(landed["match_events"].withColumnRenamed("n", "event_rows"), "match_id", "left")
        .select("match_id", "match_rows", F.coalesce("event_rows", F.lit(0)).alias("event_rows"))
    )


# Quotes are doubled inside quoted fields; leading and trailing spaces are kept;
# null is an empty field and the empty text is written as a quoted "".
CSV_OPTIONS = {
    "header": "true",
    "quote": '"',
    "escape": '"',
    "nullValue": "",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "encoding": "UTF-8",
}


def export_csv(df: DataFrame, path: str) -> None:
    """Write ``df`` as CSV with a header; spaces, quotes and commas survive, null is empty."""
    df.write.mode("errorifexists").options(**CSV_OPTIONS, emptyValue='""').csv(path)


# Placeholder the reader gives a quoted empty field, so that it is told apart from
# an empty (null) field and turned back into the empty text.
_EMPTY_MARK = "\u0001"


def read_csv(spark: SparkSession, path: str, schema) -> DataFrame:
    """Read a CSV folder written by ``export_csv`` with a declared schema."""
    df = spark.read.schema(schema).options(
        **CSV_OPTIONS, emptyValue=_EMPTY_MARK, multiLine="true", mode="FAILFAST"
    ).csv(path)
    text = {f.name for f in schema.fields if f.dataType.typeName() == "string"}
    return df.select(
        *[
            F.when(F.col(c) == _EMPTY_MARK, F.lit("")).otherwise(F.col(c)).alias(c) if c in text else F.col(c)
            for c in df.columns
        ]
    )
