"""Full-refresh builds of the warehouse as catalog tables and a view.

Tables live in one database per lake, located under the session's
checkpoint folder unless a location is given. Every build writes a table
whole into a new folder and then points the catalog entry at it (tables are
external, so the switch deletes no files), so a reader sees either the old
or the new table, never a partial one, and no table mixes rows of two runs. Inputs are deterministic, so
running a build again, or again after it was stopped part way, leaves the
same tables. Later stages read earlier stages back from their tables, which
cuts lineage between stages and makes each stage restartable on its own.
"""

from __future__ import annotations

import hashlib
import uuid
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from matchlake import schemas
from matchlake.operators.lookup import Dimension, materialize
from matchlake.plans import facts
from matchlake.plans.audits import lookup_faults
from matchlake.plans.model import FeedModel
from matchlake.session import work_path

# Event fact layout: half-open match_id ranges [start, end) of width interval.
RANGE_START = 3_800_000
RANGE_END = 23_800_000
RANGE_INTERVAL = 10_000
BUCKET_COLUMN = "match_bucket"

DIMENSIONS = ["team_dim", "stadium_dim", "referee_dim", "manager_dim", "player_dim"]
ALL_OUTPUTS = DIMENSIONS + [
    "event_fact",
    "match_dim",
    "match_fact",
    "player_aggregated_fact",
    "event_fact_reporting",
    "match_fact_reporting",
]


def database_for(root: str) -> str:
    """A database name unique to one lake root."""
    return "matchlake_" + hashlib.sha1(root.rstrip("/").encode()).hexdigest()[:12]


def ensure_database(spark: SparkSession, database: str, location: str | None = None) -> None:
    location = location or work_path(spark, "warehouse", database)
    spark.sql(f"CREATE DATABASE IF NOT EXISTS `{database}` LOCATION '{location}'")


def table_exists(spark: SparkSession, database: str, name: str) -> bool:
    return spark.catalog.tableExists(f"{database}.{name}")


def write_table(df: DataFrame, database: str, name: str, partition_by: list[str] | None = None) -> int:
    """Replace ``database.name`` with ``df``; returns the rows written.

    The rows are written completely into a new folder first; only then is the
    catalog entry switched to it (the table is external, so dropping the old
    entry leaves earlier files untouched). Event keys are hexadecimal text, which
    zstd stores in half the room and Parquet's usual codec in full.
    """
    spark = df.sparkSession
    target = f"`{database}`.`{name}`"
    folder = work_path(spark, "warehouse", database, name, f"v-{uuid.uuid4().hex}")
    writer = df.write.mode("errorifexists").format("parquet").option("compression", "zstd")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.save(folder)
    spark.sql(f"DROP TABLE IF EXISTS {target}")
    spark.catalog.createTable(f"{database}.{name}", path=folder, source="parquet")
    if partition_by:
        spark.catalog.recoverPartitions(f"{database}.{name}")
    return spark.table(target).count()


def read_table(spark: SparkSession, database: str, name: str) -> DataFrame:
    return spark.table(f"`{database}`.`{name}`")


def range_bucket(col: str, start: int, end: int, interval: int) -> F.Column:
    """Bucket of a half-open id range; null (the overflow partition) outside [start, end)."""
    c = F.col(col).cast("bigint")
    inside = (c >= F.lit(start)) & (c < F.lit(end))
    return F.when(inside, F.floor((c - F.lit(start)) / F.lit(interval)).cast("bigint"))


def write_range_partitioned(
    df: DataFrame,
    database: str,
    name: str,
    col: str,
    start: int = RANGE_START,
    end: int = RANGE_END,
    interval: int = RANGE_INTERVAL,
) -> int:
    """Write ``df`` partitioned on ranges of ``col``; out-of-range rows share one overflow partition.

    Each task of ``df`` should hold a range of ``col``: it then writes a
    contiguous run of buckets, and a large bucket is still split over several
    tasks.
    """
    bucketed = df.withColumn(BUCKET_COLUMN, range_bucket(col, start, end, interval))
    return write_table(bucketed, database, name, partition_by=[BUCKET_COLUMN])


def partition_layout(
    event_fact_table: DataFrame, start: int = RANGE_START, interval: int = RANGE_INTERVAL
) -> DataFrame:
    """One row per non-empty partition of a range-partitioned table."""
    per = event_fact_table.groupBy(F.col(BUCKET_COLUMN).alias("bucket")).agg(
        F.count(F.lit(1)).alias("rows")
    )
    range_start = F.lit(start) + F.col("bucket") * F.lit(interval)
    return per.select(
        "bucket",
        range_start.cast("bigint").alias("range_start"),
        (range_start + F.lit(interval)).cast("bigint").alias("range_end"),
        "rows",
    )


def _counts(spark: SparkSession, counts: dict[str, int]) -> DataFrame:
    return spark.createDataFrame(list(counts.items()), "table_name string, rows bigint")


def _dim(spark: SparkSession, database: str, name: str) -> Dimension:
    return materialize(read_table(spark, database, name))


def build_dimensions(model: FeedModel, database: str, names: Sequence[str]) -> dict[str, int]:
    """Write the named dimensions."""
    members = {
        "team_dim": lambda: model.teams,
        "stadium_dim": lambda: model.stadiums,
        "referee_dim": lambda: model.referees,
        "manager_dim": lambda: model.managers,
        "player_dim": lambda: model.players,
    }
    return {name: write_table(members[name]().frame, database, name) for name in names}


def build_dimensions_and_event_fact(
    spark: SparkSession,
    root: str,
    database: str,
    start: int = RANGE_START,
    end: int = RANGE_END,
    interval: int = RANGE_INTERVAL,
) -> dict[str, int]:
    """Write the five dimensions, then the event fact keyed against the written team_dim."""
    model = FeedModel(spark, root)
    counts = build_dimensions(model, database, DIMENSIONS)
    teams = _dim(spark, database, "team_dim")
    ef = facts.event_fact(model.events, teams, in_match_order=True)
    counts["event_fact"] = write_range_partitioned(ef, database, "event_fact", "match_id", start, end, interval)
    return counts


def build_match_models(spark: SparkSession, root: str, database: str) -> dict[str, int]:
    """Write match_dim and match_fact from the match feed and the written dimensions."""
    matches = FeedModel(spark, root).matches
    dims = {n: _dim(spark, database, n) for n in ["team_dim", "manager_dim", "stadium_dim", "referee_dim"]}
    return {
        "match_dim": write_table(facts.match_dim(matches), database, "match_dim"),
        "match_fact": write_table(
            facts.match_fact(
                matches, dims["team_dim"], dims["manager_dim"], dims["stadium_dim"], dims["referee_dim"]
            ),
            database,
            "match_fact",
        ),
    }


def event_fact_table(spark: SparkSession, database: str) -> DataFrame:
    """The written event fact in its own column order, without the layout column."""
    return read_table(spark, database, "event_fact").select(*schemas.EVENT_FACT_COLUMNS)


def build_player_fact(spark: SparkSession, database: str) -> dict[str, int]:
    """Write player_aggregated_fact from the written event fact and player dimension."""
    paf = facts.player_aggregated_fact(
        event_fact_table(spark, database), read_table(spark, database, "player_dim")
    )
    return {"player_aggregated_fact": write_table(paf, database, "player_aggregated_fact")}


MATCH_FACT_REPORTING_VIEW = """
SELECT f.match_id,
       ht.team AS home_team,
       awt.team AS away_team,
       hm.manager AS home_manager,
       am.manager AS away_manager,
       sd.stadium,
       rd.referee,
       f.home_score,
       f.away_score,
       f.goals_scored,
       f.penalties_finished,
       CASE WHEN f.home_score > f.away_score THEN 'Win'
            WHEN f.home_score < f.away_score THEN 'Loss'
            ELSE 'Draw' END AS match_result
FROM `{db}`.match_fact f
LEFT JOIN `{db}`.team_dim ht ON f.home_team_id = ht.team_id
LEFT JOIN `{db}`.team_dim awt ON f.away_team_id = awt.team_id
LEFT JOIN `{db}`.manager_dim hm ON f.home_manager_id = hm.manager_id
LEFT JOIN `{db}`.manager_dim am ON f.away_manager_id = am.manager_id
LEFT JOIN `{db}`.stadium_dim sd ON f.stadium_id = sd.stadium_id
LEFT JOIN `{db}`.referee_dim rd ON f.referee_id = rd.referee_id
"""


def build_reporting_layer(spark: SparkSession, database: str) -> DataFrame:
    """Store event_fact_reporting as a table; define match_fact_reporting as a view."""
    from matchlake.plans.reporting import event_fact_reporting

    efr = event_fact_reporting(
        event_fact_table(spark, database),
        _dim(spark, database, "match_dim"),
        _dim(spark, database, "player_dim"),
        _dim(spark, database, "team_dim"),
    )
    table_rows = write_table(efr, database, "event_fact_reporting")
    spark.sql(
        f"CREATE OR REPLACE VIEW `{database}`.match_fact_reporting AS "
        + MATCH_FACT_REPORTING_VIEW.format(db=database)
    )
    view_rows = read_table(spark, database, "match_fact_reporting").count()
    return spark.createDataFrame(
        [("event_fact_reporting", "table", table_rows), ("match_fact_reporting", "view", view_rows)],
        "table_name string, kind string, rows bigint",
    )


def _ensure_upstream(spark: SparkSession, root: str, database: str, needed: list[str]) -> None:
    """Write the ``needed`` tables if one is missing, and no table that nobody needs.

    The event fact takes nearly all of the work, so it is not built for the
    dimensions' sake, nor again when only match tables are missing. Facts hold
    ids of the dimensions and are written anew along with them.
    """
    ensure_database(spark, database)
    missing = {n for n in needed if not table_exists(spark, database, n)}
    anew = not missing.isdisjoint([*DIMENSIONS, "event_fact"])
    if anew and ("event_fact" in needed or table_exists(spark, database, "event_fact")):
        build_dimensions_and_event_fact(spark, root, database)
    elif anew:
        build_dimensions(FeedModel(spark, root), database, [n for n in DIMENSIONS if n in needed])
    match_tables = {"match_dim", "match_fact"}.intersection(needed)
    if match_tables and (anew or match_tables & missing):
        build_match_models(spark, root, database)


def model_dimensions_and_event_fact(spark: SparkSession, root: str, database: str | None = None) -> DataFrame:
    database = database or database_for(root)
    ensure_database(spark, database)
    return _counts(spark, build_dimensions_and_event_fact(spark, root, database))


def event_fact_partitions(spark: SparkSession, root: str, database: str | None = None) -> DataFrame:
    """Write the event fact partitioned by match_id range and report its partitions."""
    database = database or database_for(root)
    ensure_database(spark, database)
    build_dimensions_and_event_fact(spark, root, database)
    return partition_layout(read_table(spark, database, "event_fact"))


def match_models(spark: SparkSession, root: str, database: str | None = None) -> DataFrame:
    database = database or database_for(root)
    _ensure_upstream(spark, root, database, ["team_dim", "manager_dim", "stadium_dim", "referee_dim"])
    return _counts(spark, build_match_models(spark, root, database))


def player_fact(spark: SparkSession, root: str, database: str | None = None) -> DataFrame:
    database = database or database_for(root)
    _ensure_upstream(spark, root, database, ["event_fact", "player_dim"])
    return _counts(spark, build_player_fact(spark, database))


def reporting_layer(spark: SparkSession, root: str, database: str | None = None) -> DataFrame:
    database = database or database_for(root)
    _ensure_upstream(spark, root, database, DIMENSIONS + ["event_fact", "match_dim", "match_fact"])
    return build_reporting_layer(spark, database)


def refresh_warehouse(spark: SparkSession, root: str, database: str | None = None) -> DataFrame:
    """Rebuild every warehouse output in dependency order and report row counts."""
    database = database or database_for(root)
    ensure_database(spark, database)
    counts = build_dimensions_and_event_fact(spark, root, database)
    counts.update(build_match_models(spark, root, database))
    counts.update(build_player_fact(spark, database))
    for r in build_reporting_layer(spark, database).collect():
        counts[r["table_name"]] = r["rows"]
    return _counts(spark, {n: counts[n] for n in ALL_OUTPUTS})


# Every id the two reporting models look up: fact, its column, dimension.
REPORT_LOOKUPS = [
    ("match_fact", "home_team_id", "team_dim"),
    ("match_fact", "away_team_id", "team_dim"),
    ("match_fact", "home_manager_id", "manager_dim"),
    ("match_fact", "away_manager_id", "manager_dim"),
    ("match_fact", "stadium_id", "stadium_dim"),
    ("match_fact", "referee_id", "referee_dim"),
    ("event_fact", "match_id", "match_dim"),
    ("event_fact", "player_id", "player_dim"),
    ("event_fact", "team_id", "team_dim"),
]


def check_warehouse(spark: SparkSession, root: str, database: str | None = None) -> DataFrame:
    """How many rows of the written facts don't find exactly one row in each dimension they name."""
    database = database or database_for(root)
    tables = {t for fact, _, dimension in REPORT_LOOKUPS for t in (fact, dimension)}
    _ensure_upstream(spark, root, database, sorted(tables))
    written = {t: read_table(spark, database, t) for t in tables}
    return lookup_faults(
        {t: written[t] for t in ("match_fact", "event_fact")},
        {t: (written[t], t.replace("_dim", "_id")) for t in tables if t.endswith("_dim")},
        REPORT_LOOKUPS,
    )
