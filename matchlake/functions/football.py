"""Football rules as native column expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Pitch zones: x runs 0..120 toward the acting team's attacking goal.
MIDFIELD_FROM = 40.0
ATTACK_FROM = 80.0

GROUP_STAGE = "Group Stage"


def first_coordinate(location: Column) -> Column:
    """Element 0 of a location array; null when the array is null or empty."""
    return F.get(location, 0)


def pitch_zone(location: Column, unknown: str = "Defense") -> Column:
    """``Attack`` from x = 80, ``Midfield`` from x = 40, otherwise ``Defense``.

    A missing location, an empty array, a null x and NaN get ``unknown``,
    which is ``Defense`` unless another label is asked for.
    """
    x = first_coordinate(location)
    valid = x.isNotNull() & ~F.isnan(x)
    return (
        F.when(valid & (x >= ATTACK_FROM), F.lit("Attack"))
        .when(valid & (x >= MIDFIELD_FROM), F.lit("Midfield"))
        .when(valid, F.lit("Defense"))
        .otherwise(F.lit(unknown))
    )


def goals_scored(home: Column, away: Column) -> Column:
    """Total goals of a match; null when either score is unknown."""
    return home + away


def penalties_status(
    stage: Column, goals: Column, home: Column | None = None, away: Column | None = None, rule: str = "goalless"
) -> Column:
    """Penalty flag of a match.

    Group matches cannot go to penalties. Under the default ``goalless`` rule
    only a goalless knockout match is taken to be settled on penalties; under
    ``rule="level"`` every level knockout match is (pass both scores). Every
    other match, a null stage included, is not.
    """
    if rule == "level":
        if home is None or away is None:
            raise ValueError("rule='level' needs both scores")
        decided = home == away
    elif rule == "goalless":
        decided = goals == F.lit(0)
    else:
        raise ValueError(f"unknown penalty rule {rule!r}")
    return (
        F.when(stage == F.lit(GROUP_STAGE), F.lit("No_Penalties_Allowed"))
        .when(stage.isNotNull() & decided, F.lit("Penalties_Finished"))
        .otherwise(F.lit("No_Penalties_Finished"))
    )


def match_result(home: Column, away: Column) -> Column:
    """``Win``, ``Loss`` or ``Draw`` from the home side's view; a null score is a draw."""
    return (
        F.when(home > away, F.lit("Win"))
        .when(home < away, F.lit("Loss"))
        .otherwise(F.lit("Draw"))
    )


def side_outcome(own: Column, other: Column) -> Column:
    """``W``, ``D`` or ``L`` for one side; a null score counts as drawn."""
    return F.when(own > other, F.lit("W")).when(own < other, F.lit("L")).otherwise(F.lit("D"))


def points(outcome: Column) -> Column:
    """League points of a side outcome: 3 per win, 1 per draw."""
    return F.when(outcome == "W", F.lit(3)).when(outcome == "D", F.lit(1)).otherwise(F.lit(0))
