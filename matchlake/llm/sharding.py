"""Rendezvous sharding: stable shards for stable keys.

Every shard draws a score for every key from a hash of the two, scaled by the
shard's weight, and the highest score wins. A key's scores on the existing
shards do not change when another shard joins, so a new shard only takes rows
into itself and no row moves between old shards.

Rows get a gapless slot within their shard without gathering a shard in one
task: rows are numbered inside small hash buckets and a table of bucket sizes,
at most ``BUCKETS`` rows a shard, gives each bucket its first slot.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

BUCKETS = 1024

_BUCKET, _TIES, _FIRST = "__llm_bucket", "__llm_ties", "__llm_first"


def rendezvous_shard(key: Column, weights: Sequence[float]) -> Column:
    """Index of the shard whose weighted score for ``key`` is highest.

    A null key is a key like any other: all rows without one share a shard.
    """
    scores = []
    for shard, weight in enumerate(weights):
        bits = F.shiftrightunsigned(F.xxhash64(key, F.lit(shard)), 11)
        uniform = (bits + F.lit(0.5)) / F.lit(float(2**53))
        scores.append(F.struct((-F.lit(float(weight)) / F.log(uniform)).alias("s"), F.lit(shard).alias("i")))
    return F.array_max(F.array(*scores))["i"]


def shard_rows(
    docs: DataFrame,
    weights: Sequence[float],
    key: str = "doc_id",
    ties: Column | None = None,
    added_weight: float = 1.0,
) -> DataFrame:
    """Add ``shard``, ``slot`` and ``grown_shard`` to every row of ``docs``.

    ``slot`` counts 0, 1, 2, ... without gaps inside a shard, in an order that
    depends on the rows alone. ``grown_shard`` is the shard the row has once a
    shard of ``added_weight`` joins. ``ties`` orders rows with equal keys and
    defaults to a checksum of ``text``. Repeated rows keep their number and get
    slots of their own; an empty table gives an empty result; columns of
    ``docs`` that bear one of the three names are replaced.
    """
    docs = docs.drop("shard", "slot", "grown_shard")
    ties = F.crc32(F.coalesce("text", F.lit(""))) if ties is None else ties
    placed = (
        docs.withColumn(_TIES, ties)
        .withColumn("shard", rendezvous_shard(F.col(key), weights))
        .withColumn("grown_shard", rendezvous_shard(F.col(key), [*weights, added_weight]))
        .withColumn(_BUCKET, F.pmod(F.xxhash64(F.col(key), F.col(_TIES)), F.lit(BUCKETS)).cast("int"))
    )
    before = Window.partitionBy("shard").orderBy(_BUCKET).rowsBetween(Window.unboundedPreceding, -1)
    firsts = (
        placed.groupBy("shard", _BUCKET)
        .count()
        .select("shard", _BUCKET, F.coalesce(F.sum("count").over(before), F.lit(0)).alias(_FIRST))
    )
    within = Window.partitionBy("shard", _BUCKET).orderBy(F.col(key), _TIES)
    return (
        placed.withColumn("slot", F.row_number().over(within) - 1)
        .join(F.broadcast(firsts), ["shard", _BUCKET])  # at most len(weights) * BUCKETS rows
        .withColumn("slot", (F.col("slot") + F.col(_FIRST)).cast("long"))
        .select(*docs.columns, "shard", "slot", "grown_shard")
    )
