"""Dense surrogate ids that do not depend on partitioning.

``dense_index`` numbers rows 0, 1, 2, ... in a total order without sending
everything to one task: a range-partitioned sort spreads the rows, each row
takes its position inside its sort partition, and a table with one row per
partition (bounded by the partition count, so it is safe to broadcast) gives
every partition its offset. The order must be total: then the sort places
every row in the same partition and position on any recomputation, so the
persisted sorted rows, the counts and the rows they number always agree,
even when an executor is lost and a stage is rerun.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

_PART = "__sort_part"
_POS = "__sort_pos"


def dense_index(df: DataFrame, order: Sequence[Column], id_col: str) -> DataFrame:
    """Add ``id_col`` = 0-based position of each row in ``order`` (which must be total)."""
    ordered = (
        df.orderBy(*order)
        .withColumn(_PART, F.spark_partition_id())
        .withColumn(_POS, F.monotonically_increasing_id())
        .persist()
    )
    per_part = ordered.groupBy(_PART).agg(
        F.count(F.lit(1)).alias("__n"), F.min(_POS).alias("__first")
    )
    before = Window.orderBy(_PART).rowsBetween(Window.unboundedPreceding, -1)
    offsets = per_part.select(
        _PART,
        "__first",
        F.coalesce(F.sum("__n").over(before), F.lit(0)).alias("__offset"),
    )
    numbered = ordered.join(F.broadcast(offsets), _PART).withColumn(
        id_col, (F.col("__offset") + F.col(_POS) - F.col("__first")).cast("bigint")
    )
    return numbered.drop(_PART, _POS, "__first", "__offset")


def name_ordered_ids(values: DataFrame, name_col: str, id_col: str) -> DataFrame:
    """Distinct values of ``name_col`` numbered in code-point order, null last."""
    members = values.select(name_col).distinct()
    return dense_index(members, [F.col(name_col).asc_nulls_last()], id_col)
