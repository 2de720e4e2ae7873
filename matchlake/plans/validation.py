"""Rule-based validation of the feeds with a quarantine for failing rows.

Each rule is a column expression evaluated on every row in one pass. Failing
rows are written to a quarantine folder with the names of the rules they
break; the others are written on as accepted rows. The summary always lists
every rule, with zero counts where nothing failed.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from matchlake.functions.dates import CLOCK_PATTERN, parse_date

# Kick-off clock: hours below 24, minutes and seconds below 60, milliseconds.
KICK_OFF_PATTERN = r"^([01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9]\.[0-9]{3}$"
MAX_MINUTE = 150
PITCH_LENGTH = 120.0
PITCH_WIDTH = 80.0


def match_rules() -> dict[str, Column]:
    home, away = F.col("home_score"), F.col("away_score")
    return {
        "null_match_id": F.col("match_id").isNull(),
        "bad_date": parse_date(F.col("match_date")).isNull(),
        "bad_kick_off": F.col("kick_off").isNotNull() & ~F.col("kick_off").rlike(KICK_OFF_PATTERN),
        "same_teams": F.coalesce(F.col("home_team") == F.col("away_team"), F.lit(False)),
        "negative_score": F.coalesce(home < 0, F.lit(False)) | F.coalesce(away < 0, F.lit(False)),
        "half_score": home.isNull() != away.isNull(),
    }


def _bad_location(location: Column) -> Column:
    x, y = F.get(location, 0), F.get(location, 1)
    broken = (
        (F.size(location) < 2)
        | x.isNull()
        | y.isNull()
        | F.isnan(x)
        | F.isnan(y)
        | (x < 0)
        | (x > PITCH_LENGTH)
        | (y < 0)
        | (y > PITCH_WIDTH)
    )
    return location.isNotNull() & F.coalesce(broken, F.lit(True))


def event_rules(known_match: Column, team_in_match: Column) -> dict[str, Column]:
    pid = F.col("player_id")
    return {
        "player_mismatch": F.col("player").isNull() != pid.isNull(),
        "player_id_not_whole": pid.isNotNull() & (F.isnan(pid) | (pid != F.floor(pid))),
        "bad_clock": ~F.coalesce(F.col("timestamp").rlike(CLOCK_PATTERN), F.lit(False)),
        "bad_minute": F.col("minute").isNull() | (F.col("minute") < 0) | (F.col("minute") > MAX_MINUTE),
        "bad_location": _bad_location(F.col("location")),
        "unknown_match": ~known_match,
        "team_not_in_match": known_match & ~team_in_match,
    }


def _apply(
    df: DataFrame,
    rules: dict[str, Column],
    quarantine_path: str,
    accept: Callable[[DataFrame], object],
    columns: list[str] | None = None,
) -> DataFrame:
    spark = df.sparkSession
    names = list(rules)
    keep = columns or df.columns
    failed = F.filter(
        F.array(*[F.when(rules[n], F.lit(n)) for n in names]), lambda r: r.isNotNull()
    )
    # The rules are checked once for each output: keeping the checked rows would hold the whole feed uncompressed.
    tagged = df.select(*keep, failed.alias("failed_rules"))
    tagged.where(F.size("failed_rules") > 0).write.mode("errorifexists").parquet(quarantine_path)
    accept(tagged.where(F.size("failed_rules") == 0).drop("failed_rules"))
    quarantined = spark.read.parquet(quarantine_path)
    per_rule = (
        quarantined.select("match_id", F.explode("failed_rules").alias("rule"))
        .groupBy("rule")
        .agg(F.count(F.lit(1)).alias("rows"), F.count_distinct("match_id").alias("matches"))
    )
    all_rules = spark.createDataFrame([(n, i) for i, n in enumerate(names)], "rule string, ord int")
    return (
        all_rules.join(per_rule, "rule", "left")
        .orderBy("ord")
        .select(
            "rule",
            F.coalesce("rows", F.lit(0)).alias("rows"),
            F.coalesce("matches", F.lit(0)).alias("matches"),
        )
    )


def validate_matches(matches: DataFrame, quarantine_path: str, accepted_path: str) -> DataFrame:
    """Check every match row; returns failing rows and distinct matches per rule."""
    return _apply(
        matches, match_rules(), quarantine_path, lambda rows: rows.write.mode("errorifexists").parquet(accepted_path)
    )


def validate_match_events(
    matches: DataFrame, events: DataFrame, quarantine_path: str, accept: Callable[[DataFrame], object]
) -> DataFrame:
    """Check every event row against the rules and against the match feed.

    ``accept`` writes the rows that fail no rule on to where they belong.

    The match feed is reduced to distinct (match_id, team) pairs of all its
    deliveries, at most two per delivery, before it meets the events.
    """
    known = matches.select("match_id").where(F.col("match_id").isNotNull()).distinct()
    sides = (
        matches.select("match_id", F.explode(F.array("home_team", "away_team")).alias("team"))
        .where(F.col("team").isNotNull())
        .distinct()
    )
    ev = events.alias("e")
    joined = ev.join(
        known.select(F.col("match_id").alias("__km"), F.lit(True).alias("__known")),
        F.col("e.match_id") == F.col("__km"),
        "left",
    ).join(
        sides.select(
            F.col("match_id").alias("__sm"), F.col("team").alias("__st"), F.lit(True).alias("__in")
        ),
        (F.col("e.match_id") == F.col("__sm")) & (F.col("e.team") == F.col("__st")),
        "left",
    )
    rules = event_rules(
        F.coalesce(F.col("__known"), F.lit(False)), F.coalesce(F.col("__in"), F.lit(False))
    )
    checked = joined.select("e.*", *[r.alias(f"__rule_{n}") for n, r in rules.items()])
    flags = {n: F.col(f"__rule_{n}") for n in rules}
    return _apply(checked, flags, quarantine_path, accept, columns=events.columns)
