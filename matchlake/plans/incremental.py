"""Incremental maintenance: merging match deliveries and event batches into tables.

Both merges keep, per key, the row a total order prefers, so merging is
commutative, associative and idempotent: the final table does not depend on
how rows were split into batches, on batch order, or on a batch being
applied twice after a restart.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from matchlake import schemas
from matchlake.operators.dedupe import latest_per_key, smallest_per_key
from matchlake.operators.lookup import Dimension
from matchlake.plans.facts import event_candidates
from matchlake.sources.lake import VersionedTable
from matchlake.sources.parts import PartStore


def merge_latest(current: DataFrame | None, batch: DataFrame) -> DataFrame:
    """Each match once, at its latest delivery among the current table and the batch."""
    both = batch if current is None else current.unionByName(batch)
    return latest_per_key(both, ["match_id"], "last_updated")


def upsert_matches(table: VersionedTable, batches: Iterable[tuple[str, DataFrame]]) -> DataFrame:
    """Merge named batches of deliveries into ``table``; names already committed are skipped.

    A name must change with its batch's rows, as those of ``calendar_batches`` do.
    """
    done = {b for _, b, _ in table.commits()}
    version = table.current_version() or 0
    for name, batch in batches:
        if name in done:
            continue
        merged = merge_latest(table.read(), batch)
        version += 1
        table.commit(merged, version, name)
        done.add(name)
    return table.read()


PERIOD_LENGTH = {
    "day": "INTERVAL 1 DAY",
    "week": "INTERVAL 7 DAYS",
    "month": "INTERVAL 1 MONTH",
    "quarter": "INTERVAL 3 MONTHS",
    "year": "INTERVAL 1 YEAR",
}


def _in_period(column: str, period: str, start: str | None) -> F.Column:
    """Rows of one period as a half-open time range, which Parquet scans can skip on."""
    if start is None:
        return F.col(column).isNull()
    first = F.lit(start).cast("timestamp_ntz")
    return (F.col(column) >= first) & (F.col(column) < first + F.expr(PERIOD_LENGTH[period]))


def calendar_batches(df: DataFrame, column: str, period: str) -> list[tuple[str, DataFrame]]:
    """``df`` cut into named batches by calendar period of the zone-less time ``column``, oldest first.

    A name holds the period's first day and a digest of the batch's rows. Rows
    that arrive later in a period give its batch a new name, so a merge that
    skips committed names takes the period up again. Rows without a time are a
    batch of their own. Periods follow the date alone, whatever the session's
    time zone. The list is bounded by the calendar.
    """
    day = F.col(column).cast("date")
    start = (day if period == "day" else F.trunc(day, period)).cast("string")
    digest = F.sum(F.xxhash64(*df.columns).cast("decimal(38,0)"))
    found = df.groupBy(start.alias("start")).agg(F.count(F.lit(1)).alias("rows"), digest.alias("digest")).collect()
    return [
        (f"{r['start'] or 'undated'}-{r['rows']}-{int(r['digest']) % 2**64:016x}", df.where(_in_period(column, period, r["start"])))
        for r in sorted(found, key=lambda r: (r["start"] is None, r["start"]))
    ]


# Neighbouring matches, which often arrive together, share a part, so a batch of a
# few matches rewrites few parts. Their number is fixed, so a batch of many matches
# writes few large folders and not one per handful of matches.
MERGE_INTERVAL = 100
MERGE_PARTS = 64


def match_part(interval: int = MERGE_INTERVAL, parts: int = MERGE_PARTS) -> F.Column:
    """The part a match belongs to: blocks of ``interval`` ids are dealt to the parts in turn."""
    block = F.floor(F.col("match_id") / interval)
    return F.coalesce(F.pmod(block, F.lit(parts)).cast("string"), F.lit("other"))


def keep_preferred_events(rows: DataFrame) -> DataFrame:
    """One row per event key, by the same rule as a full build of the event fact."""
    return smallest_per_key(rows, ["event_id"], prethin=False)


def merge_event_batches(
    spark: SparkSession,
    events: DataFrame,
    teams: Dimension,
    fact_path: str,
    period: str = "month",
) -> DataFrame:
    """Apply event batches, grouped by load-time period, in load order into the fact.

    Every key lives in the part of its match, so a batch reads and rewrites
    only the parts it has rows for. Each batch is committed whole: a job that
    stops within one leaves the table as it was before it and, started again
    on the same folder, goes on from there. A committed period that has gained
    rows since is merged again.
    """
    store = PartStore(spark, fact_path)
    done = store.batches()
    for name, batch in calendar_batches(events, "ingested_at", period):
        if name not in done:
            store.merge(event_candidates(batch, teams), match_part(), keep_preferred_events, name)
    return store.read(schemas.EVENT_FACT)
