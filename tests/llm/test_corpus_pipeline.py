import os
import random

import corpus_pipeline


def test_each_stage_takes_out_what_it_should(spark, scratch):
    draw = random.Random(5)
    prose = lambda n: " ".join(f"w{draw.randrange(9000)}" for _ in range(n))
    clean = [prose(120) for _ in range(40)]
    leaked = prose(60)
    texts = clean + [clean[0] + " more", clean[1]] + [f"{prose(50)} {leaked} {prose(50)}", "too short", "again and again " * 50]
    # Names that the stages use for their own columns.
    names = "doc_id long, text string, source string, size string, n_words string, target int, epochs string, `group` string"
    rows = [(i, t, f"s{i % 2}", "L", "many", i, "e", "g") for i, t in enumerate(texts)]
    spark.createDataFrame(rows, names).write.parquet(f"{scratch}/documents.parquet")
    spark.createDataFrame([(1, leaked)], "item_id long, text string").write.parquet(f"{scratch}/benchmark.parquet")
    stored = f"{spark.conf.get('spark.checkpoint.dir')}/matchlake/llm"
    tables = lambda: {f"{folder}/{name}" for folder, _, names in os.walk(stored) for name in names}
    before = tables()
    out = corpus_pipeline.run(spark, scratch).collect()
    assert {(r["size"], r["n_words"], r["epochs"], r["group"]) for r in out} == {("L", "many", "e", "g")}
    assert all(r["target"] == r["doc_id"] and r["text"] == texts[r["doc_id"]] for r in out)
    kept = {r["doc_id"] for r in out}
    assert kept <= set(range(40)) and len(kept) > 30
    assert len(out) > 50  # the mix takes some of them twice
    for shard in {r["shard"] for r in out}:
        slots = sorted(r["slot"] for r in out if r["shard"] == shard)
        assert slots == list(range(len(slots)))
    assert tables() == before
