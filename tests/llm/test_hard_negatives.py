import numpy as np
import pytest
from pyspark.sql import functions as F

from matchlake.llm import hard_negatives as module
from matchlake.llm.hard_negatives import MultiIndex, hard_negatives


def _by_full_comparison(rows, is_anchor, count=5):
    """Every anchor against every row, from (id, label, grid vector)."""
    out = set()
    for a, label, v in rows:
        if not is_anchor(a):
            continue
        scored = sorted((-int(v @ w), i, other) for i, other, w in rows if i != a)
        for score, p in [(-s, i) for s, i, other in scored if other == label][:count]:
            hard = [(-s, i) for s, i, other in scored if other != label and 80 * score <= -100 * s <= 100 * score]
            out |= {(a, p, rank, n, score, s) for rank, (s, n) in enumerate(hard[:count], 1)}
    return out


def test_results_equal_a_full_comparison(spark, monkeypatch):
    rng = np.random.default_rng(2)
    centres = rng.normal(size=(6, 7))
    vectors = np.round(centres[rng.integers(0, 6, 700)] + 0.3 * rng.normal(size=(700, 7)), 1)  # many ties
    vectors[100:300] = vectors[100]  # a large group of copies
    rows = [(i, int(rng.integers(0, 3)), [float(c) for c in v], "old") for i, v in enumerate(vectors)]
    odd = [(900, None, rows[0][2], None), (None, 1, rows[0][2], None), (910, 1, None, None), (920, 1, [float("nan")] * 7, None)]
    odd += [rows[10], rows[10]]  # delivered again
    table = spark.createDataFrame(rows + odd, "vec_id int, label int, embedding array<float>, rank string")
    monkeypatch.setattr(module, "CHUNK_ROWS", 150)
    got = hard_negatives(table.repartition(3), F.col("vec_id") % 10 == 0)
    grid = [(i, label, np.floor(256 * np.float32(v).astype(float)).astype(int)) for i, label, v, _ in rows]
    found = [tuple(r) for r in got.collect()]
    assert len(found) == len(set(found))
    assert set(found) == _by_full_comparison(grid, lambda i: i % 10 == 0)
    assert hard_negatives(table.limit(0), F.col("vec_id") % 10 == 0).collect() == []


def test_searches_stop_where_nothing_more_can_follow():
    rng = np.random.default_rng(4)
    centres = 1000 * rng.normal(size=(8, 8))
    vectors = (centres[rng.integers(0, 8, 8000)] + rng.normal(size=(8000, 8))).astype(np.int64)
    index = MultiIndex(np.arange(8000), np.arange(8000) % 2, vectors)
    seen = []
    for a, anchor in enumerate(index.prepare(vectors[:20])):
        suits = lambda ids, labels: seen.append(len(ids)) or ids != a
        ((scores, ids),) = index.windows(anchor, suits, [(-np.inf, np.inf)], 5)
        want = sorted((-int(vectors[a] @ v), i) for i, v in enumerate(vectors) if i != a)[:5]
        assert [(-s, i) for s, i in zip(scores, ids)] == want
    assert sum(seen) < 0.5 * 20 * 8000


@pytest.mark.parametrize("size", [1, 2**20, 2**31])
def test_scores_are_exact_for_large_numbers(size):
    vectors = np.array([[size, 1], [size, 2], [-size, 3]], np.int64)
    index = MultiIndex(np.arange(3), np.zeros(3, np.int64), vectors)
    ((scores, ids),) = index.windows(index.prepare(vectors[:1])[0], lambda ids, labels: ids >= 0, [(-np.inf, np.inf)], 3)
    assert scores.tolist() == [size * size + 2, size * size + 1, 3 - size * size] and ids.tolist() == [1, 0, 2]
