import random

import pytest
from pyspark.sql import functions as F

from matchlake.llm.mixing import cycled_weights, mix_sources, water_fill

SCHEMA = "doc_id long, text string, source string, Size string"


def test_excess_of_clamped_sources_is_shared_again_by_weight(spark):
    sources = spark.createDataFrame(
        [("a", 100, 3.0), ("b", 1000, 1.0), ("c", 1000, 2.0), ("d", 500, 0.0), ("e", 0, 5.0)],
        "source string, source_size long, weight double",
    )
    targets = {r["source"]: r["target"] for r in water_fill(sources, 1500.0, 2.0).collect()}
    assert targets == pytest.approx({"a": 200.0, "b": 1300 / 3, "c": 2600 / 3, "d": 0.0, "e": 0.0})


def test_no_source_passes_its_limit_when_the_total_is_too_high(spark):
    sources = spark.createDataFrame([("a", 10, 1.0), ("b", 30, 1.0)], "source string, source_size long, weight double")
    assert {r["target"] for r in water_fill(sources, 1e6, 2.0).collect()} == {20.0, 60.0}


def test_taken_words_meet_the_targets_and_reruns_agree(spark):
    rows = [(i, " ".join(["w"] * (1 + i % 40)), f"s{i % 3}", "old") for i in range(900)]
    docs = spark.createDataFrame(rows, SCHEMA)
    mixed = mix_sources(docs, cycled_weights([3, 1, 2]))
    per_source = mixed.groupBy("source").agg(
        F.first("target").alias("target"), F.sum(F.col("size") * F.col("epochs")).alias("taken")
    )
    for r in per_source.collect():
        assert abs(r["taken"] - r["target"]) <= 5
    key = lambda rows: sorted((r["doc_id"], r["epochs"]) for r in rows)
    first = key(mixed.collect())
    assert {e for _, e in first} <= {0, 1, 2}
    assert first == key(mix_sources(docs.repartition(7), cycled_weights([3, 1, 2])).collect())


def test_odd_rows(spark):
    rows = [(None, None, None, None), (1, "", None, None), (2, "a b", None, None), (2, "a b", None, None), (3, "c", "x", None)]
    mixed = mix_sources(spark.createDataFrame(rows, SCHEMA), cycled_weights([1.0])).collect()
    assert len(mixed) == 5
    assert {r["size"] for r in mixed} == {0, 1, 2}
    assert len({r["epochs"] for r in mixed if r["doc_id"] == 2}) == 1
    assert mix_sources(spark.createDataFrame([], SCHEMA), cycled_weights([1.0])).collect() == []


def test_small_sources_come_as_near_as_their_documents_allow(spark):
    draw = random.Random(8)
    sizes = {f"s{i}": [draw.choice([1, 3, 40, 90, 250]) + draw.randrange(9) for _ in range(draw.randint(1, 9))] for i in range(12)}
    rows = [(n, "w " * size, s, "old") for s, group in sizes.items() for n, size in enumerate(group)]
    docs = spark.createDataFrame(rows, "cut long, text string, whole string, gap string")
    mixed = mix_sources(docs, cycled_weights([3, 1, 2]), key="cut", source="whole").collect()
    for source, group in sizes.items():
        mine = [r for r in mixed if r["whole"] == source]
        sums = {0}
        for size in group:
            sums = {total + n * size for total in sums for n in range(3)}
        target = mine[0]["target"]
        assert max(r["epochs"] for r in mine) <= 2
        taken = sum(r["size"] * r["epochs"] for r in mine)
        assert abs(taken - target) <= min(abs(total - target) for total in sums) + 1
