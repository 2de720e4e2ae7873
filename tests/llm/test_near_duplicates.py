import random

import pytest

from matchlake.llm import near_duplicates
from matchlake.llm.near_duplicates import choose_bands, near_duplicate_groups, one_of_each_group

SCHEMA = "doc_id int, text string, Class_Id string"


def _shingles(text):
    words = text.split()
    return {tuple(words[i : i + 5]) for i in range(max(1, len(words) - 4))} if words else set()


def _groups_by_all_pairs(texts):
    sets, group = [_shingles(t) for t in texts], list(range(len(texts)))
    for i, a in enumerate(sets):
        for j in range(i):
            b = sets[j]
            if texts[i] == texts[j] or (a | b and len(a & b) >= 0.8 * len(a | b)):
                old, new = group[i], group[j]
                group = [new if g == old else g for g in group]
    return {frozenset(i for i, g in enumerate(group) if g == name) for name in group}


@pytest.mark.parametrize("small_band, part", [(near_duplicates.SMALL_BAND, near_duplicates.PART), (3, 4), (1, 256)])
def test_groups_match_a_comparison_of_all_pairs(spark, monkeypatch, small_band, part):
    monkeypatch.setattr(near_duplicates, "SMALL_BAND", small_band)
    monkeypatch.setattr(near_duplicates, "PART", part)
    draw = random.Random(6)
    texts = []
    for _ in range(12):
        base = [f"w{draw.randrange(5000)}" for _ in range(90)]
        for _ in range(draw.choice([1, 2, 9, 14])):
            copy = list(base)
            for _ in range(draw.randrange(4)):
                copy[draw.randrange(90)] = f"new{draw.randrange(5000)}"
            texts.append(" ".join(copy))
    texts += texts[:5] + ["one two", "one  two", "one two three", "", " "]
    docs = spark.createDataFrame([(i, t, None) for i, t in enumerate(texts)], SCHEMA)
    found = {}
    for r in near_duplicate_groups(docs).collect():
        found.setdefault(r["class_id"], set()).add(r["doc_id"])
    assert {frozenset(g) for g in found.values()} == _groups_by_all_pairs(texts)


@pytest.mark.parametrize("small_band, part", [(near_duplicates.SMALL_BAND, near_duplicates.PART), (3, 4)])
def test_every_link_inside_a_group_counts(spark, monkeypatch, small_band, part):
    monkeypatch.setattr(near_duplicates, "SMALL_BAND", small_band)
    monkeypatch.setattr(near_duplicates, "PART", part)
    rows = []
    for copies in (4, 30):
        words = [f"w{copies}_{i}" for i in range(300)]
        rows += [(copies, " ".join([*words, f"end{i}"]), None) for i in range(copies)]
    found = near_duplicate_groups(spark.createDataFrame(rows + rows[:2], SCHEMA)).collect()
    assert {(r["doc_id"], r["n_links"]) for r in found} == {(4, 3), (30, 29)}


def test_bands_reach_the_recall():
    bands, rows = choose_bands(0.8, 0.999, 128)
    assert bands * rows <= 128
    assert 1 - (1 - 0.8**rows) ** bands >= 0.999


def test_one_row_of_each_group_stays(spark):
    text = " ".join(f"w{i}" for i in range(60))
    rows = [(3, text, "x"), (2, text + " more", "y"), (None, text, None), (2, text + " more", "y"), (5, "else", None)]
    rows += [(None, None, None), (7, "", None)]
    kept = one_of_each_group(spark.createDataFrame(rows, SCHEMA))
    assert kept.columns == ["doc_id", "text", "Class_Id"]
    assert sorted((r["doc_id"], r["Class_Id"]) for r in kept.collect()) == [(2, "y"), (5, None), (7, None)]
    assert one_of_each_group(spark.createDataFrame([], SCHEMA)).collect() == []


def test_whole_rows_are_shuffled_once_to_keep_one_of_each_group(spark):
    before = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        kept = one_of_each_group(spark.createDataFrame([(1, "a b c", "x"), (2, "a b c", "y")], SCHEMA))
        plan = kept._jdf.queryExecution().executedPlan().toString()
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", before)
    # One shuffle of the rows and one of the keys that go.
    assert plan.count("Exchange hashpartitioning") == 2


def test_columns_may_have_any_names(spark):
    names = ["doc_id", "text", "source", "group", "id", "key", "f_key", "line", "count", "band"]
    docs = spark.createDataFrame([tuple("abcdefghij"), tuple("abcdefghij")], names)
    assert [r["group"] + r["f_key"] for r in near_duplicate_groups(docs).collect()] == ["dg", "dg"]
