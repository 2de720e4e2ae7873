"""Trailing sums over each key's last n rows without a window partitioned by key.

A key (a team, a player) can hold a large share of all rows, and a window
partitioned by it would send all of them to one task. Instead every row gets
its global position in (key, order) from ``dense_index`` (a distributed
sort), where a key's rows lie next to each other, and the trailing window
becomes an equi-join on (key, position): each row contributes its values to
itself and to the next ``length - 1`` positions; those past the key's last row
belong to another key and match nothing. Both the contributions and the join
are hashed on (key, position), which is unique per row, so one key's rows
spread over all tasks.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from matchlake.operators.ids import dense_index


def trailing_sums(
    df: DataFrame,
    key: str,
    order: Sequence[Column],
    values: Sequence[str],
    length: int,
    count_col: str = "window_rows",
    suffix: str = "_trailing",
) -> DataFrame:
    """``df`` plus, per row, the sums of ``values`` over the key's last ``length`` rows.

    ``order`` orders rows within a key and, together with the key, must be
    total. Each value's sum is named ``value + suffix``; ``count_col`` holds
    how many rows were summed (fewer than ``length`` at the start of a key).
    """
    ranked = dense_index(df, [F.col(key).asc(), *order], "__pos")
    contributions = ranked.select(
        key,
        "__pos",
        F.explode(F.sequence(F.lit(0), F.lit(length - 1))).alias("__step"),
        *[F.col(v).alias(f"__v_{v}") for v in values],
    ).select(key, (F.col("__pos") + F.col("__step")).alias("__pos"), *[f"__v_{v}" for v in values])
    window = contributions.groupBy(key, "__pos").agg(
        *[F.sum(f"__v_{v}").alias(f"{v}{suffix}") for v in values],
        F.count(F.lit(1)).alias(count_col),
    )
    return ranked.join(window, [key, "__pos"]).drop("__pos")
