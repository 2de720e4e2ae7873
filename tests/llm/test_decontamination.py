import random
from collections import Counter

import pytest
from pyspark.sql import functions as F

from matchlake.llm import decontamination as module
from matchlake.llm.decontamination import find_items, simhash, weighted_similarity

ITEM = [f"item{i}" for i in range(50)]
FILL = [f"fill{i}" for i in range(80)]


def _found(spark, docs, items):
    docs = spark.createDataFrame(docs, "doc_id int, text string, item_id string")
    items = spark.createDataFrame(items, "item_id int, text string, similarity string")
    return {(r["doc_id"], r["item_id"]): r for r in find_items(docs, items).collect()}


def test_passages_are_found_whole_edited_or_cut_and_weaker_ones_are_not(spark):
    edited = [*ITEM[:30], "changed", *ITEM[31:]]
    longer = [*ITEM[:2], "added", *ITEM[2:]]
    docs = [
        (1, " ".join(FILL + ITEM + FILL), None),
        (2, "Words: " + ", ".join(FILL[:7] + [w.upper() for w in edited]) + "!", None),
        (3, " ".join(longer + FILL), None),
        (4, " ".join(FILL + ITEM[:45]), None),
        (5, " ".join(FILL + ITEM[:30] + FILL), None),
        (6, " ".join(ITEM[:45]), None),
        (7, " ".join(FILL), None),
    ]
    found = _found(spark, docs, [(9, " ".join(ITEM), None)])
    assert {doc for doc, _ in found} == {1, 2, 3, 4, 6}
    assert (found[1, 9]["similarity"], found[1, 9]["word"]) == (1.0, 80)
    assert abs(found[2, 9]["similarity"] - 41 / 51) < 1e-9


def test_odd_rows(spark):
    text = " ".join(ITEM)
    docs = [(None, text, "x"), (1, text, None), (1, text, None), (2, None, None), (3, "", None), (4, "a b c", None)]
    items = [(1, text, None), (1, text, None), (None, text, None), (2, None, None), (3, "a b c", None), (4, "same " * 40, None)]
    assert set(_found(spark, docs, items)) == {(None, 1), (1, 1), (None, None), (1, None)}
    assert set(_found(spark, [(5, "same " * 50_000, None)], items)) == {(5, 4)}
    assert _found(spark, [], items) == {} == _found(spark, docs, [])


def test_similarity_weighs_repeated_shingles_and_simhash_takes_majorities(spark):
    a, b = [1, 1, 1, 2, 3], [1, 1, 2, 2, 4]
    shared = sum((Counter(a) & Counter(b)).values())
    row = spark.range(1).select(
        weighted_similarity(F.lit(a), F.lit(b)).alias("s"), simhash(F.lit([3, 1, 5, -1]).cast("array<long>")).alias("h")
    ).first()
    assert row["s"] == shared / (10 - shared)
    assert row["h"] == 1


def _best_windows(docs, items):
    """The similarity of the best window of an item's length, for every document and item at the threshold."""
    shingles = lambda words: Counter(tuple(words[i : i + 5]) for i in range(len(words) - 4))
    best = {}
    for doc, words in docs:
        for item, wanted in items:
            own = shingles(wanted)
            for start in range(max(1, len(words) - len(wanted) + 1)):
                window = shingles(words[start : start + len(wanted)])
                shared = sum((own & window).values())
                similarity = shared / (own.total() + window.total() - shared)
                if similarity >= 0.8:
                    best[doc, item] = max(similarity, best.get((doc, item), 0))
    return best


@pytest.mark.parametrize("broadcast", [1_000_000, 0])
def test_nearly_all_windows_at_the_threshold_are_found(spark, monkeypatch, broadcast):
    monkeypatch.setattr(module, "BROADCAST_SHINGLES", broadcast)
    draw = random.Random(6)
    common = [f"c{i}" for i in range(12)]  # every item begins with the same words
    items = [(i, common + [f"w{draw.randrange(400)}" for _ in range(draw.randint(20, 60))]) for i in range(12)]
    docs = []
    for doc in range(170):
        copy = list(items[doc % 12][1])
        for _ in range(doc % 4):
            copy[draw.randrange(len(copy))] = "edited"
        docs.append((doc, [f"f{draw.randrange(99)}" for _ in range(draw.randrange(40))] + copy + ["end"] * (doc % 3)))
    found = _found(spark, [(d, " ".join(w), None) for d, w in docs], [(i, " ".join(w), None) for i, w in items])
    wanted = _best_windows(docs, items)
    assert len(wanted) > 60 and set(found) <= set(wanted)
    assert len(found) >= 0.97 * len(wanted)
    assert sum(abs(r["similarity"] - wanted[pair]) < 1e-9 for pair, r in found.items()) >= 0.97 * len(found)
