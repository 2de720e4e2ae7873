from matchlake.llm.sharding import shard_rows

SCHEMA = "doc_id long, text string, Shard string"


def _rows(spark, rows, shards=4):
    return shard_rows(spark.createDataFrame(rows, SCHEMA), [1.0] * shards).collect()


def test_slots_have_no_gaps_and_growth_moves_rows_only_to_the_new_shard(spark):
    rows = _rows(spark, [(i, f"text {i}", "old") for i in range(400)])
    slots = {}
    for r in rows:
        slots.setdefault(r["shard"], []).append(r["slot"])
        assert r["grown_shard"] in (r["shard"], 4)
    assert sorted(slots) == [0, 1, 2, 3]
    assert all(sorted(s) == list(range(len(s))) for s in slots.values())
    assert 40 <= sum(r["grown_shard"] == 4 for r in rows) <= 120
    grown = {r["doc_id"]: r["shard"] for r in _rows(spark, [(i, f"text {i}", None) for i in range(400)], 5)}
    assert all(grown[r["doc_id"]] == r["grown_shard"] for r in rows)


def test_weights_set_the_share_of_a_shard(spark):
    docs = spark.range(4000).selectExpr("id as doc_id", "'' as text")
    counts = {r["shard"]: r["count"] for r in shard_rows(docs, [3.0, 1.0]).groupBy("shard").count().collect()}
    assert 0.7 < counts[0] / 4000 < 0.8


def test_odd_rows_keep_their_number(spark):
    rows = _rows(spark, [(None, None, None), (None, "a", "x"), (7, "b", None), (7, "b", None), (8, "", "y")])
    assert len(rows) == 5
    assert len({r["shard"] for r in rows if r["doc_id"] is None}) == 1
    assert len({(r["shard"], r["slot"]) for r in rows}) == 5
    assert _rows(spark, []) == []
