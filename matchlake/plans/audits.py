"""Data-quality audits of the feeds and of the event-key deduplication."""

from __future__ import annotations

import unicodedata
from collections.abc import Mapping, Sequence
from functools import reduce

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from matchlake import schemas
from matchlake.operators.dedupe import latest_deliveries
from matchlake.sources.feeds import ABSENT_MARK, feed_events

LATENESS_DAYS = 7


def events_without_player(events: DataFrame) -> DataFrame:
    """Event rows without a player, counted per match and type."""
    return (
        events.where(F.col("player_id").isNull())
        .groupBy("match_id", "type")
        .agg(F.count(F.lit(1)).alias("rows"))
    )


def events_without_match(matches: DataFrame, events: DataFrame) -> DataFrame:
    """Event rows whose match_id is absent from the match feed (null included)."""
    known = matches.select("match_id").distinct()
    orphans = events.join(known, "match_id", "left_anti")
    return orphans.groupBy("match_id").agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_distinct("team").alias("teams"),
        F.min("ingested_at").alias("first_ingested_at"),
    )


def player_name_conflicts(events: DataFrame) -> DataFrame:
    """Player ids spelled in more than one way."""
    ev = events.where(F.col("player_id").isNotNull() & F.col("player").isNotNull())
    per = ev.groupBy(F.col("player_id").try_cast("bigint").alias("player_id")).agg(
        F.sort_array(F.collect_set("player")).alias("names"), F.count(F.lit(1)).alias("rows")
    )
    return per.where(F.size("names") >= 2)


def team_id_conflicts(events: DataFrame) -> DataFrame:
    """Team names with several ids and ids with several names."""
    pairs = (
        events.where(F.col("team").isNotNull() & F.col("team_id").isNotNull())
        .select("team", "team_id")
        .distinct()
    )
    by_name = (
        pairs.groupBy("team")
        .agg(F.sort_array(F.collect_list("team_id")).alias("ids"))
        .where(F.size("ids") >= 2)
        .select(
            F.lit("name").alias("kind"),
            F.col("team").alias("name"),
            "ids",
            F.array("team").alias("names"),
        )
    )
    by_id = (
        pairs.groupBy("team_id")
        .agg(F.sort_array(F.collect_list("team")).alias("names"))
        .where(F.size("names") >= 2)
        .select(
            F.lit("id").alias("kind"),
            F.lit(None).cast("string").alias("name"),
            F.array("team_id").alias("ids"),
            "names",
        )
    )
    return by_name.unionByName(by_id)


def schema_drift_report(events: DataFrame) -> DataFrame:
    """Per match and text column, rows holding the ``'NA'`` absent-column mark."""
    text = schemas.EVENT_TEXT_COLUMNS
    per_match = events.groupBy("match_id").agg(
        F.count(F.lit(1)).alias("__all"),
        *[F.count_if(F.col(c) == ABSENT_MARK).alias(c) for c in text],
    )
    long = per_match.select(
        "match_id",
        "__all",
        F.inline(
            F.array(*[F.struct(F.lit(c).alias("column_name"), F.col(c).alias("rows")) for c in text])
        ),
    )
    return long.where(F.col("rows") > 0).select(
        "match_id", "column_name", "rows", (F.col("rows") == F.col("__all")).alias("all_rows")
    )


def late_event_arrivals(events: DataFrame, lateness_days: int = LATENESS_DAYS) -> DataFrame:
    """Per match, rows that arrived more than ``lateness_days`` after its first delivery.

    A late row is a duplicate when a row equal in all 27 feed columns arrived
    in time; that is decided by grouping on the feed columns, so no pairwise
    comparison is made. Rows are hash-partitioned on match_id once; the
    per-match bounds, the join with them and both groupings all reuse that
    partitioning. A match holds a bounded number of events, so no key is hot.
    """
    events = events.repartition("match_id")
    firsts = events.groupBy("match_id").agg(
        F.min("ingested_at").alias("first_ingested_at"), F.max("ingested_at").alias("last_ingested_at")
    )
    ev = events.join(firsts, "match_id").withColumn(
        "__late",
        F.col("ingested_at") > F.col("first_ingested_at") + F.expr(f"INTERVAL {int(lateness_days)} DAYS"),
    )
    per_row = ev.groupBy(*schemas.EVENT_FEED_COLUMNS).agg(
        F.count_if("__late").alias("__late_n"), F.max(~F.col("__late")).alias("__in_time")
    )
    per_match = per_row.groupBy("match_id").agg(
        F.sum("__late_n").alias("late_rows"),
        F.sum(F.when(F.col("__in_time"), F.col("__late_n")).otherwise(F.lit(0))).alias("late_duplicates"),
    )
    return (
        per_match.where(F.col("late_rows") > 0)
        .join(firsts, "match_id")
        .select("match_id", "first_ingested_at", "last_ingested_at", "late_rows", "late_duplicates")
    )


def key_profile(df: DataFrame, table_name: str, columns: list[str]) -> DataFrame:
    """Rows, non-null, null and distinct counts of key columns of one table (NaN is not null)."""
    aggs = [F.count(F.lit(1)).alias("__rows")]
    for c in columns:
        aggs += [F.count(c).alias(f"{c}__nn"), F.count_distinct(c).alias(f"{c}__dv")]
    row = df.agg(*aggs)
    return row.select(
        F.inline(
            F.array(
                *[
                    F.struct(
                        F.lit(table_name).alias("table_name"),
                        F.lit(c).alias("column_name"),
                        F.col("__rows").alias("rows"),
                        F.col(f"{c}__nn").alias("non_null"),
                        (F.col("__rows") - F.col(f"{c}__nn")).alias("nulls"),
                        F.col(f"{c}__dv").alias("distinct_values"),
                    )
                    for c in columns
                ]
            )
        )
    )


def null_key_profile(
    competitions: DataFrame, matches: DataFrame, events: DataFrame, passengers: DataFrame
) -> DataFrame:
    """Null profile of every key column of the feeds."""
    parts = [
        key_profile(competitions, "competitions", ["competition_id", "season_id"]),
        key_profile(matches, "matches", ["match_id"]),
        key_profile(events, "match_events", ["match_id", "player_id", "team_id"]),
        key_profile(passengers, "passengers", ["passenger_id"]),
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def name_key_text(text: str | None) -> str | None:
    """Comparison key of a name: accents, apostrophe style, case and spacing removed."""
    if text is None:
        return None
    decomposed = unicodedata.normalize("NFD", text)
    stripped = "".join(ch for ch in decomposed if not unicodedata.combining(ch))
    stripped = stripped.replace("\u2019", "'")
    return " ".join(stripped.split()).casefold()


@F.pandas_udf(T.StringType())
def name_key(texts: pd.Series) -> pd.Series:
    """Vectorised ``name_key_text`` over an Arrow batch."""
    return texts.map(name_key_text)


NAME_DOMAINS = {
    "team": [("matches", "home_team"), ("matches", "away_team"), ("match_events", "team"), ("match_events", "possession_team")],
    "manager": [("matches", "home_managers"), ("matches", "away_managers")],
    "stadium": [("matches", "stadium")],
    "referee": [("matches", "referee")],
    "player": [("match_events", "player")],
}


def name_variants(matches: DataFrame, events: DataFrame) -> DataFrame:
    """Groups of distinct texts that share a normalised name key.

    Texts are made distinct per domain first (map-side combined), so the
    Python normaliser sees each distinct text once, not once per row.
    """
    tables = {"matches": matches, "match_events": events}
    texts = None
    for domain, cols in NAME_DOMAINS.items():
        for table, col in cols:
            part = tables[table].select(F.lit(domain).alias("domain"), F.col(col).alias("text"))
            texts = part if texts is None else texts.unionByName(part)
    distinct_texts = texts.where(F.col("text").isNotNull()).distinct()
    keyed = distinct_texts.withColumn("key", name_key(F.col("text")))
    grouped = keyed.groupBy("domain", "key").agg(
        F.sort_array(F.collect_list("text")).alias("variants")
    )
    return grouped.where(F.size("variants") >= 2).select(
        "domain", "key", "variants", F.size("variants").cast("int").alias("n")
    )


def reconcile_scores(matches: DataFrame, events: DataFrame) -> DataFrame:
    """Each match's official score beside the goals in its event feed.

    A side's event goals are its own plus the own goals the feed lists under
    the other side. Repeats and re-deliveries of an event count once. Matches
    without a score or without any event are left out.
    """
    goal, own_goal = F.col("shot_outcome") == "Goal", F.col("type") == "Own Goal Against"
    per_team = (
        feed_events(events.where(goal | own_goal))
        .groupBy("match_id", "team")
        .agg(F.count_if(goal).alias("goals"), F.count_if(own_goal).alias("own_goals"))
    )
    scored = latest_deliveries(matches).where(F.col("home_score").isNotNull() & F.col("away_score").isNotNull())
    covered = scored.join(events.select("match_id").distinct(), "match_id", "left_semi")
    home, away = F.col("team") == F.col("home_team"), F.col("team") == F.col("away_team")
    per_match = (
        covered.join(per_team, "match_id", "left")
        .groupBy("match_id", "home_score", "away_score")
        .agg(
            F.sum(F.when(home, F.col("goals")).otherwise(0) + F.when(away, F.col("own_goals")).otherwise(0)).alias("home_event_goals"),
            F.sum(F.when(away, F.col("goals")).otherwise(0) + F.when(home, F.col("own_goals")).otherwise(0)).alias("away_event_goals"),
        )
    )
    agrees = (F.col("home_score") == F.col("home_event_goals")) & (F.col("away_score") == F.col("away_event_goals"))
    return per_match.withColumn("agrees", agrees)


def lookup_faults(
    facts: Mapping[str, DataFrame],
    dimensions: Mapping[str, tuple[DataFrame, str]],
    lookups: Sequence[tuple[str, str, str]],
) -> DataFrame:
    """Per lookup (fact, its column, dimension): how many fact rows don't find exactly one dimension row.

    ``dimensions`` names each dimension's id column. A fact is read once and
    reduced to counts per column and value before it meets the dimensions.
    """
    keys, members = [], []
    for name, fact in facts.items():
        columns = [(column, dimension) for table, column, dimension in lookups if table == name]
        pairs = [
            F.struct(F.lit(c).alias("column_name"), F.lit(d).alias("dimension"), F.col(c).cast("bigint").alias("id"))
            for c, d in columns
        ]
        combined = fact.groupBy(*[c for c, _ in columns]).agg(F.count(F.lit(1)).alias("n"))
        keys.append(combined.select(F.lit(name).alias("table_name"), F.inline(F.array(*pairs)), "n"))
    for name, (dimension, column) in dimensions.items():
        ids = dimension.select(F.lit(name).alias("dimension"), F.col(column).cast("bigint").alias("id"))
        members.append(ids.groupBy("dimension", "id").agg(F.count(F.lit(1)).alias("found")))
    per_value = reduce(DataFrame.unionByName, keys).groupBy("table_name", "column_name", "dimension", "id").agg(F.sum("n").alias("n"))
    found = F.coalesce("found", F.lit(0))
    present = F.col("id").isNotNull()
    counted = (
        per_value.join(reduce(DataFrame.unionByName, members), ["dimension", "id"], "left")
        .groupBy("table_name", "column_name")
        .agg(
            F.sum("n").alias("rows"),
            F.sum(F.when(~present, F.col("n")).otherwise(0)).alias("nulls"),
            F.sum(F.when(present & (found == 0), F.col("n")).otherwise(0)).alias("missing"),
            F.sum(F.when(present & (found > 1), F.col("n")).otherwise(0)).alias("repeated"),
        )
    )
    every = next(iter(facts.values())).sparkSession.createDataFrame(
        [(table, column) for table, column, _ in lookups], "table_name string, column_name string"
    )
    counts = [F.coalesce(c, F.lit(0)).alias(c) for c in ("rows", "nulls", "missing", "repeated")]
    return every.join(counted, ["table_name", "column_name"], "left").select("table_name", "column_name", *counts)
