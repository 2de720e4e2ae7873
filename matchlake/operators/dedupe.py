"""Keep one row per key by an explicit, total order.

Ties on the key are broken on every remaining column, so the survivor never
depends on input order or partitioning. By default Spark plans
``row_number() == 1`` with a partial window group limit before the shuffle,
so repeats of a key are thinned out map-side and only one candidate per key
and task crosses the network; that keeps a key holding a large share of the
rows from flooding one task. For keys that are hashes with a handful of rows
each, that map-side sort buys nothing, and ``prethin=False`` shuffles on the
key first and sorts only once, on the reduce side.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from matchlake.functions.keys import row_fingerprint

_RN = "__rank_in_key"


def ascending_nulls_last(columns: Sequence[str]) -> list[Column]:
    return [F.col(c).asc_nulls_last() for c in columns]


def first_per_key(
    df: DataFrame, keys: Sequence[str], order: Sequence[Column], prethin: bool = True
) -> DataFrame:
    """The first row of every key under ``order``."""
    w = Window.partitionBy(*keys).orderBy(*order)
    if not prethin:
        df = df.repartition(*keys)
    return df.withColumn(_RN, F.row_number().over(w)).where(F.col(_RN) == 1).drop(_RN)


def smallest_per_key(df: DataFrame, keys: Sequence[str], prethin: bool = True) -> DataFrame:
    """Per key, the row smallest on the remaining columns in order, ascending, nulls last."""
    rest = [c for c in df.columns if c not in keys]
    return first_per_key(df, keys, ascending_nulls_last(rest), prethin)


def latest_per_key(df: DataFrame, keys: Sequence[str], version: str) -> DataFrame:
    """Per key, the row with the largest ``version``; ties go to the smallest remaining columns."""
    rest = [c for c in df.columns if c not in keys and c != version]
    return first_per_key(df, keys, [F.col(version).desc_nulls_last(), *ascending_nulls_last(rest)])


def latest_deliveries(matches: DataFrame) -> DataFrame:
    """Each match once, at its latest delivery (largest ``last_updated``)."""
    return latest_per_key(matches, ["match_id"], "last_updated")


def distinct_rows(
    df: DataFrame, columns: Sequence[str], keep: Sequence[str], together: Sequence[str] | None = None
) -> DataFrame:
    """The columns ``keep`` of the distinct rows of ``df`` over ``columns``, which include them.

    The other columns only tell rows apart, so 16 bytes of fingerprint travel in
    their place. As nearly all rows differ, they are shuffled as they are:
    combining them first would fill memory and save nothing. Rows with the same
    values of ``together``, some columns of ``keep``, meet in one task, so that
    grouping by those needs no further shuffle; their groups should be small.
    """
    prints = {f"__print_{i}": p for i, p in enumerate(row_fingerprint(df, columns))}
    narrow = df.select(*keep, *[p.alias(name) for name, p in prints.items()])
    return narrow.repartition(*(together or prints)).distinct().select(*keep)
