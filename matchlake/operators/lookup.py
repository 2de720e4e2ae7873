"""Dimension lookups that broadcast only what is proven small.

A dimension is first materialised (persisted and counted once), so every
join in a run reuses one computation and its exact row count is known.
Dimensions are deterministic functions of the feeds, so blocks lost with an
executor are recomputed to the same content. Only a dimension under the row limit is broadcast;
a larger one is joined by shuffle, where adaptive execution can still split
skewed keys.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Largest dimension, in rows, that is shipped to every executor.
BROADCAST_ROW_LIMIT = 1_000_000


@dataclass(frozen=True)
class Dimension:
    """A materialised dimension and its exact size."""

    frame: DataFrame
    rows: int

    @property
    def small(self) -> bool:
        return self.rows <= BROADCAST_ROW_LIMIT

    def for_join(self) -> DataFrame:
        """The frame, with a broadcast hint only when it is under the limit."""
        return F.broadcast(self.frame) if self.small else self.frame


def materialize(df: DataFrame) -> Dimension:
    """Persist ``df`` and count it once."""
    frame = df.persist()
    return Dimension(frame, frame.count())


def lookup_ids(
    df: DataFrame,
    dim: Dimension,
    name_col: str,
    dim_name: str,
    dim_id: str,
    out_col: str,
) -> DataFrame:
    """Add ``out_col`` = the id of the member whose ``dim_name`` equals ``df[name_col]``.

    A left join on exact text: no member, or a null name, gives null; a name
    with several ids repeats the row once per id.
    """
    right = dim.frame.select(F.col(dim_name).alias("__lk_name"), F.col(dim_id).alias(out_col))
    right = F.broadcast(right) if dim.small else right
    joined = df.join(right, df[name_col] == right["__lk_name"], "left")
    return joined.drop("__lk_name")
