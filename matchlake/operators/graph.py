"""Connected components of an undirected graph held as DataFrames.

Min-label propagation with pointer jumping: every vertex starts with its own
name as label; each round a vertex takes the smallest of its label, its
neighbours' labels and its label's label. Rounds stop when no label changes,
which takes O(diameter) rounds and usually far fewer thanks to the jumps.
Each round is a join and a map-side combined ``groupBy`` on the vertex, and
its result is checkpointed so lineage stays short however many rounds run.
Edges are distinct vertex pairs, so a vertex's work is bounded by its number
of distinct neighbours, not by how often the pair occurs in the data.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from matchlake.session import ensure_checkpoint_dir

MAX_ROUNDS = 200


def undirected_edges(pairs: DataFrame, a: str, b: str) -> DataFrame:
    """Distinct (src, dst) in both directions, without self loops or nulls."""
    e = pairs.select(F.col(a).alias("src"), F.col(b).alias("dst")).where(
        F.col("src").isNotNull() & F.col("dst").isNotNull() & (F.col("src") != F.col("dst"))
    )
    both = e.unionByName(e.select(F.col("dst").alias("src"), F.col("src").alias("dst")))
    return both.distinct()


def connected_components(vertices: DataFrame, edges: DataFrame) -> DataFrame:
    """(vertex, component): component is the smallest vertex of the vertex's component.

    ``vertices`` has one column ``vertex``; ``edges`` has ``src`` and ``dst``.
    """
    ensure_checkpoint_dir(edges.sparkSession)
    edges = edges.checkpoint(eager=True)
    labels = vertices.select("vertex").distinct().withColumn("label", F.col("vertex"))
    labels = labels.checkpoint(eager=True)
    for _ in range(MAX_ROUNDS):
        from_neighbours = edges.join(labels, edges["src"] == labels["vertex"]).select(
            edges["dst"].alias("vertex"), labels["label"]
        )
        lab_of_lab = labels.alias("l").join(
            labels.alias("m"), F.col("l.label") == F.col("m.vertex")
        ).select(F.col("l.vertex").alias("vertex"), F.col("m.label").alias("label"))
        new = (
            labels.unionByName(from_neighbours)
            .unionByName(lab_of_lab)
            .groupBy("vertex")
            .agg(F.min("label").alias("label"))
            .checkpoint(eager=True)
        )
        changed = (
            new.alias("n")
            .join(labels.alias("o"), "vertex")
            .where(F.col("n.label") != F.col("o.label"))
            .limit(1)
            .count()
        )
        labels = new
        if changed == 0:
            break
    else:
        raise RuntimeError("connected components did not converge")
    return labels.withColumnRenamed("label", "component")
