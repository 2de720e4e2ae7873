"""The shared dimensions of the warehouse.

Every id is deterministic: names are compared as exact text and numbered in
code-point order with the null member last, so a rebuild on the same feeds
gives the same ids whatever the partitioning.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from matchlake.functions.dates import parse_date
from matchlake.operators.ids import dense_index, name_ordered_ids


def team_ids_from_events(events: DataFrame) -> DataFrame:
    """Distinct (team, team_id) pairs the event feed states, nulls left out."""
    return (
        events.where(F.col("team").isNotNull() & F.col("team_id").isNotNull())
        .select("team", "team_id")
        .distinct()
    )


def _members(matches: DataFrame, home: str, away: str, alias: str, sides: str) -> DataFrame:
    if sides == "home":
        return matches.select(F.col(home).alias(alias))
    if sides == "both":
        return matches.select(F.explode(F.array(home, away)).alias(alias))
    raise ValueError(f"sides must be 'home' or 'both', not {sides!r}")


def team_dim(matches: DataFrame, team_ids: DataFrame, sides: str = "home") -> DataFrame:
    """Home teams with their provider ids; teams the events never identify get filler ids.

    ``team_ids`` is ``team_ids_from_events``. A team with two stated ids gets
    two rows. Filler ids continue after the largest stated id of any member
    (0 if none), in name order. ``sides="both"`` also admits teams seen only
    away.
    """
    members = _members(matches, "home_team", "away_team", "team", sides).distinct()
    known = members.join(team_ids, "team", "inner").select(
        F.col("team_id").cast("int").alias("team_id"), "team"
    )
    largest = known.agg(F.coalesce(F.max("team_id"), F.lit(0)).alias("m")).first()["m"]
    unknown = members.join(team_ids, "team", "left_anti")
    filler = dense_index(unknown, [F.col("team").asc_nulls_last()], "r").select(
        (F.lit(largest) + F.col("r") + 1).cast("int").alias("team_id"), "team"
    )
    return known.unionByName(filler)


def stadium_dim(matches: DataFrame) -> DataFrame:
    """Every distinct stadium text, numbered in name order (trailing spaces matter)."""
    return name_ordered_ids(matches, "stadium", "stadium_id").select("stadium_id", "stadium")


def referee_dim(matches: DataFrame) -> DataFrame:
    """Every distinct referee text, numbered in name order; spellings are not merged."""
    return name_ordered_ids(matches, "referee", "referee_id").select("referee_id", "referee")


def manager_dim(matches: DataFrame, sides: str = "home") -> DataFrame:
    """Every distinct home manager text, never split, numbered in name order.

    ``sides="both"`` also admits managers seen only away.
    """
    texts = _members(matches, "home_managers", "away_managers", "manager", sides)
    return name_ordered_ids(texts, "manager", "manager_id").select("manager", "manager_id")


def player_dim(events: DataFrame) -> DataFrame:
    """Distinct (player id, name) pairs; an id with two spellings gives two rows."""
    return (
        events.where(F.col("player_id").isNotNull())
        .select(F.col("player_id").try_cast("int").alias("player_id"), "player")
        .distinct()
    )


def date_dim(matches: DataFrame, pad_days: int = 0) -> DataFrame:
    """One row per day from the first to the last valid match date, with calendar parts.

    Only the two bounds reach the driver; the days are generated by a
    distributed ``range``.
    """
    spark = matches.sparkSession
    d = parse_date(F.col("match_date"))
    bounds = matches.agg(F.min(d).alias("lo"), F.max(d).alias("hi")).first()
    if bounds["lo"] is None:
        return spark.createDataFrame([], "id int, date date, year int, month int, day_of_week int")
    days = (bounds["hi"] - bounds["lo"]).days + 1 + 2 * pad_days
    first = F.date_sub(F.lit(bounds["lo"]), pad_days)
    day = F.date_add(first, F.col("id").cast("int"))
    return spark.range(days).select(
        F.col("id").cast("int").alias("id"),
        day.alias("date"),
        F.year(day).alias("year"),
        F.month(day).alias("month"),
        F.dayofweek(day).alias("day_of_week"),
    )
