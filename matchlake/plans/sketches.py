"""Approximate answers from mergeable sketches computed map-side."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from matchlake.operators.dedupe import latest_deliveries

# Relative standard deviation of the HyperLogLog++ distinct counts.
DISTINCT_RSD = 0.01
# Rank accuracy of the quantile sketch: error about n / QUANTILE_ACCURACY.
QUANTILE_ACCURACY = 10_000
HEAVY_HITTER_SHARE = 0.002


def approx_distinct_players(matches: DataFrame, events: DataFrame) -> DataFrame:
    """HyperLogLog++ estimate of distinct players per competition season."""
    seasons = latest_deliveries(matches).select("match_id", "competition_id", "season_id")
    ev = events.where(F.col("player_id").isNotNull()).join(seasons, "match_id", "inner")
    return ev.groupBy("competition_id", "season_id").agg(
        F.approx_count_distinct("player_id", DISTINCT_RSD).cast("double").alias("players_est")
    )


def approx_location_quantiles(events: DataFrame) -> DataFrame:
    """Exact count and sketched quartiles of how far up the pitch each type happens."""
    x = F.get(F.col("location"), 0)
    ev = events.select("type", x.alias("x")).where(F.col("x").isNotNull() & ~F.isnan("x"))
    q = F.percentile_approx("x", [0.25, 0.5, 0.75], QUANTILE_ACCURACY)
    out = ev.groupBy("type").agg(F.count(F.lit(1)).alias("n"), q.alias("q"))
    return out.select("type", "n", F.col("q")[0].alias("q25"), F.col("q")[1].alias("q50"), F.col("q")[2].alias("q75"))


def approx_heavy_hitter_players(events: DataFrame, phi: float = HEAVY_HITTER_SHARE) -> DataFrame:
    """Players with at least ``phi`` of all player events.

    Counting per player with a map-side combined aggregate is exact and
    cheaper than a sketch here, since only one row per player and task is
    shuffled; the threshold needs only the global row count.
    """
    ev = events.where(F.col("player_id").isNotNull())
    total = ev.count()
    counts = ev.groupBy(F.col("player_id").try_cast("bigint").alias("player_id")).agg(
        F.count(F.lit(1)).alias("n")
    )
    return counts.where(F.col("n") >= F.lit(phi * total)).select(
        "player_id", F.col("n").cast("double").alias("events_est")
    )
