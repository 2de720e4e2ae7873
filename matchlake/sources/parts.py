"""Folders that change together: one commit marker names everything a change replaced.

A ``PartStore`` keeps a table as parts, each in a folder of its own. A change
writes new folders for the parts it touches and then one marker that lists
them all. Readers follow the markers, so they see all of a change or none of
it, a job that stops before its marker has changed nothing, and parts that a
change does not touch are neither read nor rewritten. Markers are read and
written by Spark; folders that are no longer named stay until an operator
removes them. A store has one writer at a time.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable, Iterable, Mapping
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructType

MARKER = "version bigint, batch string, part string, folder string"
PART = "__part"


@dataclass(frozen=True)
class PartStore:
    """A table under ``path`` whose parts are replaced by all-or-nothing commits."""

    spark: SparkSession
    path: str

    def _markers(self) -> list:
        try:
            found = self.spark.read.schema(MARKER).option("recursiveFileLookup", "true").json(f"{self.path}/_commits")
            return found.collect()  # one short row per part and change
        except Exception as exc:  # nothing committed yet
            if "PATH_NOT_FOUND" in str(exc) or "Path does not exist" in str(exc):
                return []
            raise

    def batches(self) -> set[str]:
        """Names of the committed changes."""
        return {r["batch"] for r in self._markers()}

    def folders(self) -> dict[str, str]:
        """The current folder of every part."""
        current = {}
        for r in sorted(self._markers(), key=lambda r: r["version"]):
            if r["part"] is not None:
                current[r["part"]] = r["folder"]
        return {part: folder for part, folder in current.items() if folder is not None}

    def pieces(self, parts: Iterable[str]) -> list[str]:
        """Names of the current parts that are pieces of ``parts``, as ``a/1`` and ``a/2`` are of ``a``."""
        return sorted(name for name in self.folders() if name.split("/")[0] in parts)

    def new_folder(self) -> str:
        """A folder no commit names yet."""
        return f"{self.path}/data/{uuid.uuid4().hex}"

    def commit(self, batch: str, folders: Mapping[str, str | None]) -> None:
        """Make ``folders`` the current ones of their parts, all at once; None removes a part."""
        version = max((r["version"] for r in self._markers()), default=0) + 1
        rows = [(version, batch, part, folder) for part, folder in folders.items()] or [(version, batch, None, None)]
        marker = self.spark.createDataFrame(rows, MARKER).coalesce(1)
        marker.write.mode("errorifexists").json(f"{self.path}/_commits/v{version:010d}-{uuid.uuid4().hex}")

    def read(self, schema: StructType, parts: Iterable[str] | None = None) -> DataFrame:
        """The rows of all parts, or of the named ones."""
        folders = self.folders()
        chosen = sorted(folders.values()) if parts is None else [folders[p] for p in sorted(parts) if p in folders]
        if not chosen:
            return self.spark.createDataFrame([], schema)
        return self.spark.read.schema(schema).parquet(*chosen)

    def write_parts(self, rows: DataFrame, part: Column, dealt: bool = False) -> dict[str, str]:
        """Write ``rows`` into new folders by ``part``, a text that is never null; nothing is committed.

        Large parts are split over several tasks and files, small ones share a
        task. Rows that are ``dealt`` to tasks by part already are written from there.
        """
        folder = self.new_folder()
        placed = rows.withColumn(PART, part)
        placed = placed if dealt else placed.hint("rebalance", F.col(PART))
        placed.write.partitionBy(PART).parquet(folder)
        written = self.spark.read.schema(StructType().add(PART, StringType())).parquet(folder).distinct()
        return {r[PART]: f"{folder}/{PART}={r[PART]}" for r in written.collect()}

    def merge(self, rows: DataFrame, part: Column, combine: Callable[[DataFrame], DataFrame], batch: str) -> None:
        """Combine ``rows`` with the stored rows of the parts they belong to and commit the result as ``batch``.

        ``combine`` keeps what the merged table should hold; when it is
        idempotent, merging the same rows again changes nothing.
        """
        rows = rows.persist()  # read for its parts, then merged
        try:
            touched = {r[0] for r in rows.select(part).distinct().collect()}
            merged = combine(self.read(rows.schema, touched).unionByName(rows))
            written = self.write_parts(merged, part)
            self.commit(batch, {p: written.get(p) for p in touched})
        finally:
            rows.unpersist()


def replace_together(store: PartStore, frames: Mapping[str, DataFrame], batch: str) -> None:
    """Write each frame as the part of its name and put all of them in place at once."""
    folders = {name: store.new_folder() for name in frames}
    for name, frame in frames.items():
        frame.write.parquet(folders[name])
    store.commit(batch, folders)
